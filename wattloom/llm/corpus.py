"""DataFrame helpers shared by the corpus operators. All run in the JVM, without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from wattloom.runtime import get_cluster_parallelism, materialize

BROADCAST_SETTING = "spark.wattloom.llm.maxLookupBytes"

_DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return exactly one row per ID, keeping only ``doc_id``, ``text`` and ``extra_cols``.

    Rows with a null ID are dropped. For duplicate IDs, the row with the lexicographically greatest text is kept.
    If there are no duplicates, only the IDs are shuffled.
    """
    value_cols = [
        "text",
        *(name for name in extra_cols if name not in ("doc_id", "text")),
    ]
    df = docs.select(col("doc_id").cast("long"), *map(column, value_cols)).where(
        col("doc_id").isNotNull()
    )
    if not df.groupBy("doc_id").count().where("count > 1").count():
        return df
    row = struct(*map(column, value_cols))
    max_row = max_by(row, struct("text", to_json(row)))
    return df.groupBy("doc_id").agg(max_row.alias("row")).select("doc_id", "row.*")


def fits_broadcast(df: DataFrame, payload_bytes: Column | None = None) -> bool:
    """Check whether a materialized table's measured size is within the broadcast threshold.

    ``payload_bytes`` is the size of a row's variable-length data.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    payload = lit(0) if payload_bytes is None else coalesce(payload_bytes, lit(0))
    return (
        df.agg(F.sum(payload.cast("long") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(df: DataFrame, payload_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is within the threshold."""
    return broadcast(df) if fits_broadcast(df, payload_bytes) else df


def skew_aware_left_join(
    df: DataFrame, lookup: DataFrame, key: str, payload_bytes: Column, salt: Column
) -> DataFrame:
    """Left-join ``df`` to a materialized lookup table with one row per join key.

    A small lookup table is broadcast. Otherwise, hot keys (those with more than one task's share of the rows) are
    split into buckets by ``salt``. There are fewer hot keys than tasks, so they can always be broadcast.
    """
    if fits_broadcast(lookup, payload_bytes):
        return df.join(broadcast(lookup), key, "left")
    bucket_col = unique_column_name(df, "_lane")
    n_buckets_col = unique_column_name(df, "_lanes")
    rows_per_task = max(1.0, df.count() / get_cluster_parallelism(df.sparkSession))
    bucket_counts = df.groupBy(key).agg(
        ceil(count("*") / rows_per_task).alias(n_buckets_col)
    )
    hot_keys = broadcast(
        materialize(bucket_counts.where(col(n_buckets_col) > 1), "heavy-keys")
    )
    n_buckets = coalesce(n_buckets_col, lit(1))
    salted = (
        df.join(hot_keys, key, "left")
        .withColumn(bucket_col, pmod(xxhash64(salt), n_buckets))
        .drop(n_buckets_col)
    )
    replicated = (
        lookup.join(hot_keys, key, "left")
        .withColumn(bucket_col, explode(sequence(lit(0), n_buckets - 1)))
        .drop(n_buckets_col)
    )
    return salted.join(replicated, [key, bucket_col], "left").drop(bucket_col)
