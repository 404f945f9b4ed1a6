"""Jobs that prepare model inputs and the metadata needed to interpret them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattloom.models.experiment import Experiment
from wattloom.operators.features import HOLDOUT_START, SPLIT, build_recent_hourly_grid
from wattloom.runtime import materialize
from wattloom.schema import FEEDS, LOAD, SEQ, TS, ZONE
from wattloom.sources.tables import publish_tables, read_table, read_tables


def standardize(
    spark: SparkSession, source: str, output: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Return load and features as z-scores, and publish the training-set ``scaler`` for inverse transforms."""
    experiment = Experiment.on_feeds(*read_tables(spark, source, *FEEDS), holdout_start)
    publish_tables({"scaler": experiment.scaler.to_frame(spark)}, output)
    return experiment.scaler.transform(experiment.frame).select(
        SEQ, ZONE, TS, SPLIT, LOAD, *experiment.features
    )


def publish_trailing_history(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Publish each zone's last nine days as hourly ``history``. Zones with too few records go to ``refused_zones``."""
    hourly_grid = materialize(
        build_recent_hourly_grid(read_table(spark, source, "energy_demand")),
        "recent-hours",
    )
    tables = {
        "history": hourly_grid.where(~col("is_short")).select(
            ZONE, TS, "n_records", LOAD
        ),
        "refused_zones": hourly_grid.where("is_short")
        .groupBy(ZONE)
        .agg(F.sum("n_records").alias("n_records")),
    }
    return publish_tables(tables, output)["history"]
