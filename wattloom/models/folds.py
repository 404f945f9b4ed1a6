"""Time series cross-validation folds, so that a model is never validated on rows older than its training data.

MLlib's ``CrossValidator`` cannot do this: it trains on all other folds, including later ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from wattloom.operators.series import Series, with_row_number, with_running_total
from wattloom.runtime import materialize, create_small_dataframe
from wattloom.schema import TS

N_FOLDS = 3


def _timestamp_from_micros(micros: int) -> Column:
    return timestamp_micros(lit(micros))


class Fold(NamedTuple):
    """A training period and the validation period that follows it. Timestamps are epoch microseconds."""

    number: int
    train_end: int
    valid_start: int
    valid_end: int
    n_train: int
    n_valid: int

    @property
    def is_training(self) -> Column:
        return col(TS) <= _timestamp_from_micros(self.train_end)

    @property
    def is_validation(self) -> Column:
        return col(TS).between(
            _timestamp_from_micros(self.valid_start),
            _timestamp_from_micros(self.valid_end),
        )


def _build_timeline(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the distinct timestamps, their count and the total row count.

    Each timestamp has a 1-based rank (``place``) and a cumulative row count (``rows_so_far``).
    """
    time_counts = (
        df.groupBy(unix_micros(TS).alias("time")).count().withColumn("_line", lit(0))
    )
    time_counts = materialize(time_counts, "times")
    n_times, n_rows = time_counts.agg(count("*"), F.sum("count")).first()
    ranked = with_running_total(
        with_row_number(Series.of(time_counts, ["_line"], ["time"]), "place"),
        "count",
        "rows_so_far",
    )
    return ranked.rows, n_times, n_rows or 0


def time_series_folds(train_df: DataFrame, n_folds: int = N_FOLDS) -> list[Fold]:
    """Build expanding-window folds with the same number of distinct timestamps in each validation period.

    Returns an empty list if there are too few timestamps.
    """
    timeline, n_times, _ = _build_timeline(train_df)
    fold_size = n_times // (n_folds + 1)
    if fold_size == 0:
        return []
    cutoffs = [
        n_times - fold_size * periods_left for periods_left in range(n_folds, -1, -1)
    ]
    by_rank = {
        row.place: row
        for row in timeline.where(
            col("place").isin(*cutoffs, *[c + 1 for c in cutoffs])
        ).collect()
    }
    folds = []
    for fold_no, cutoff in enumerate(cutoffs[:-1]):
        train_end = by_rank[cutoff]
        valid_start = by_rank[cutoff + 1]
        valid_end = by_rank[cutoff + fold_size]
        n_valid = valid_end.rows_so_far - train_end.rows_so_far
        folds.append(
            Fold(
                fold_no,
                train_end.time,
                valid_start.time,
                valid_end.time,
                train_end.rows_so_far,
                n_valid,
            )
        )
    return folds


def fold_table(spark: SparkSession, folds: Sequence[Fold]) -> DataFrame:
    timestamp_fields = (
        "train_end_ts timestamp, valid_start_ts timestamp, valid_end_ts timestamp"
    )
    return create_small_dataframe(
        spark, folds, f"fold_no int, {timestamp_fields}, n_train long, n_valid long"
    )


def latest_fraction_filter(df: DataFrame, fraction: float) -> Column:
    """Return a predicate matching at most the latest ``fraction`` of rows, without splitting tied timestamps."""
    timeline, _, n_rows = _build_timeline(df)
    cutoff = (
        timeline.where(col("rows_so_far") >= n_rows - int(n_rows * fraction))
        .agg(F.min("time"))
        .first()[0]
    )
    return lit(False) if cutoff is None else col(TS) > _timestamp_from_micros(cutoff)
