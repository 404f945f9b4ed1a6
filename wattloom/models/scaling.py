"""Z-score standardization using training set statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from wattloom.runtime import create_small_dataframe

# Columns with a standard deviation below this are treated as constant: centred but not scaled.
MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class Scaler:
    """Per-column mean and population standard deviation. If fitted on an empty DataFrame, every z-score is null."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        stats_df = train_df.selectExpr(
            *[f"array(avg({name}), stddev_pop({name})) AS {name}" for name in columns]
        )
        stats = stats_df.first().asDict()
        means = {name: mean for name, (mean, _) in stats.items()}
        stddevs = {
            name: stddev if (stddev or 0) >= MIN_STDDEV else 1.0
            for name, (_, stddev) in stats.items()
        }
        return cls(means, stddevs)

    def z_score(self, name: str) -> Column:
        return (col(name).cast("double") - lit(self.means[name])) / self.deviations[
            name
        ]

    def vector(self, names: Sequence[str]) -> Column:
        return array(*map(self.z_score, names))

    def restore(self, name: str, z_score: Column) -> Column:
        """Convert a z-score back to the original units of the named column."""
        return z_score * self.deviations[name] + lit(self.means[name])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.z_score(name) for name in self.means})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, mean, self.deviations[name]) for name, mean in self.means.items()
        ]
        return create_small_dataframe(
            spark, rows, "column_name string, mean double, deviation double"
        )
