"""Skew-aware joins that stay balanced when a hot key holds a large share of the rows."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DateType,
    NumericType,
    TimestampType,
)

from wattloom.runtime import cached, get_cluster_parallelism, materialize

MIN_BLOCK_ROWS_CONF = "spark.wattloom.minBlockRows"
ROWS_PER_TASK_CONF = "spark.wattloom.rowsPerTask"
MAX_BROADCAST_ROWS_CONF = "spark.wattloom.maxBroadcastRows"
MAX_BROADCAST_BYTES_CONF = "spark.wattloom.maxBroadcastBytes"
SALT = "_lane"

SAMPLES_PER_BLOCK = 64
_BLOCKS_PER_PARTITION = 8
_DEFAULT_MIN_BLOCK_ROWS = 50_000
_DEFAULT_ROWS_PER_TASK = 500_000
_MIN_FANOUT_BLOCK_ROWS = 500
_LARGE_BLOCK_ROWS = 1_000_000
_BLOCK_COUNT_SOFT_LIMIT = 100_000
_DEFAULT_BROADCAST_ROWS = 200_000
_DEFAULT_BROADCAST_BYTES = 32 << 20
_SEED = 7
_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)


def get_min_block_rows(
    spark: SparkSession, default: int = _DEFAULT_MIN_BLOCK_ROWS
) -> int:
    return int(spark.conf.get(MIN_BLOCK_ROWS_CONF, str(default)))


def compute_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return a task count that uses every core and lets each task sort or group its partition in memory."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
    return max(get_cluster_parallelism(spark), math.ceil(n_rows / rows_per_task))


def _target_block_rows(spark: SparkSession, total_rows: float) -> float:
    """Return the target block size: an eighth of a shuffle partition, or less if that would strain task memory.

    The block count is capped at ``_BLOCK_COUNT_SOFT_LIMIT`` or eight per partition, whichever is greater.
    """
    n_blocks = _BLOCKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return total_rows / max(
        n_blocks, min(total_rows / _LARGE_BLOCK_ROWS, _BLOCK_COUNT_SOFT_LIMIT)
    )


class SkewEstimate(NamedTuple):
    """An estimated row count and a sample of about ``SAMPLES_PER_BLOCK`` rows per block (None if no key fills two blocks)."""

    n_rows: float
    sample: DataFrame | None


def estimate_skew(
    df: DataFrame, keys: Sequence[str], min_block_rows: int = _DEFAULT_MIN_BLOCK_ROWS
) -> SkewEstimate:
    """Estimate the row count and key skew from a sample. This affects only partitioning, never results."""
    spark = df.sparkSession
    min_block_rows = get_min_block_rows(spark, min_block_rows)
    fraction = min(1.0, SAMPLES_PER_BLOCK / min_block_rows)
    key_sizes = (
        df.select(*keys)
        .sample(fraction, _SEED)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("size"))
    )
    total_rows, max_key_rows = key_sizes.agg(F.sum("size"), F.max("size")).first()
    block_rows = max(min_block_rows, _target_block_rows(spark, total_rows or 0))
    if (max_key_rows or 0) < 2 * block_rows:
        return SkewEstimate(total_rows or 0, None)
    sample = df.sample(min(1.0, SAMPLES_PER_BLOCK / block_rows), _SEED)
    return SkewEstimate(
        total_rows,
        sample.withColumn(
            "_samples_per_block", lit(int(min(SAMPLES_PER_BLOCK, block_rows)))
        ),
    )


def sample_if_skewed(
    df: DataFrame, keys: Sequence[str], min_block_rows: int = _DEFAULT_MIN_BLOCK_ROWS
) -> DataFrame | None:
    """Return the ``SkewEstimate`` sample, or None if no key fills two blocks."""
    return estimate_skew(df, keys, min_block_rows).sample


def _collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds the row or byte limit.

    The size of variable-width columns, such as strings and nested types, is checked before collecting.
    """
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    max_rows = min(max_rows, max_bytes // (8 * len(df.columns)))
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    if (
        variable_width_cols
        and (
            df.agg(F.sum(octet_length(to_json(struct(*variable_width_cols))))).first()[
                0
            ]
            or 0
        )
        > max_bytes
    ):
        return None
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows and head.nbytes <= max_bytes else None


class MaterializedFrame(NamedTuple):
    """A materialized DataFrame. If small enough, ``rows`` has a broadcast hint and ``small`` holds a driver-side copy."""

    rows: DataFrame
    small: pa.Table | None

    def joined_to(self, facts: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        return (
            balanced_join(facts, self.rows, on, how)
            if self.small is None
            else facts.join(self.rows, list(on), how)
        )


def broadcast_or_materialize(
    df: DataFrame, max_rows: int | None = None
) -> MaterializedFrame:
    """Compute ``df`` once, then mark it for broadcast if it is small enough or write it to shared storage otherwise."""
    spark = df.sparkSession
    with cached(df) as cached_df:
        collected = _collect_if_small(
            cached_df,
            max_rows
            or int(
                spark.conf.get(MAX_BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS))
            ),
        )
        rows = (
            materialize(cached_df, "lookup")
            if collected is None
            else broadcast(spark.createDataFrame(collected, df.schema))
        )
    return MaterializedFrame(rows, collected)


def materialize_block_summary(block_summary: DataFrame) -> DataFrame:
    """Materialize a table with a few rows per block. It is broadcast unless it exceeds the byte limit."""
    return broadcast_or_materialize(block_summary, sys.maxsize).rows


def salt_skewed_keys(
    many: DataFrame,
    few: DataFrame,
    on: Sequence[str],
    min_block_rows: int = _DEFAULT_MIN_BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``many`` and replicate the matching rows of ``few`` for each salt value.

    Returns both sides and their join keys. Rows with non-skewed keys are not replicated.
    """
    sample = sample_if_skewed(many.select(*on), on, min_block_rows)
    if sample is None:
        return many, few, list(on)
    required_salts = floor(count("*") / F.max("_samples_per_block")).cast("int")
    salt_counts = materialize_block_summary(
        sample.groupBy(*on).agg(required_salts.alias("_lanes")).where("_lanes > 1")
    )
    n_salts = coalesce("_lanes", lit(1))
    row_hash = xxhash64(
        *[field.name for field in many.schema if isinstance(field.dataType, AtomicType)]
    )
    salted = many.join(salt_counts, list(on), "left").withColumn(
        SALT, pmod(row_hash, n_salts).cast("int")
    )
    replicated = few.join(salt_counts, list(on), "left").withColumn(
        SALT, explode(sequence(lit(0), n_salts - 1))
    )
    return salted.drop("_lanes"), replicated.drop("_lanes"), [*on, SALT]


def balanced_join(
    many: DataFrame, few: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``many`` to spread them across tasks."""
    many, few, join_keys = salt_skewed_keys(many, few, on)
    return many.join(few, join_keys, how).drop(SALT)


def fanout_join(
    many: DataFrame, few: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``balanced_join`` when the output is far larger than the inputs, as when joining requests to results.

    The skew threshold is much lower, and Spark must not broadcast or coalesce partitions based on input size.
    """
    many, few, join_keys = salt_skewed_keys(many, few, on, _MIN_FANOUT_BLOCK_ROWS)
    return (
        many.repartition(get_cluster_parallelism(many.sparkSession), *join_keys)
        .join(few.hint("merge"), join_keys, how)
        .drop(SALT)
    )


def repartition_and_group(
    df: DataFrame, keys: Sequence[str], min_tasks: int = 1
) -> GroupedData:
    """Group rows for compute-intensive work. An explicit partition count stops Spark from coalescing small partitions."""
    return df.repartition(
        max(min_tasks, get_cluster_parallelism(df.sparkSession)), *keys
    ).groupBy(*keys)


def salted_cogroup(
    many: DataFrame, few: DataFrame, on: Sequence[str], min_tasks: int = 1
) -> PandasCogroupedOps:
    """Cogroup by key, salting the hot keys of ``many``. Each salted group gets all of its key's rows from ``few``."""
    many, few, keys = salt_skewed_keys(many, few, on)
    return repartition_and_group(many, keys, min_tasks).cogroup(
        repartition_and_group(few.toDF(*few.columns), keys, min_tasks)
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table that is usually small, such as one row per zone.

    The lookup is broadcast if its measured size allows, which avoids shuffling the facts.
    Otherwise a salted shuffle join gives the same result. Either way the lookup is computed once.
    """
    return broadcast_or_materialize(lookup).joined_to(facts, on, how)
