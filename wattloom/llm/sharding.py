"""Split documents into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Tasks count the exact bytes and rows below each candidate boundary. Boundaries outside their tolerance are refined
with more candidates. The search reads only keys and sizes; the documents are shuffled once, at the end.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from wattloom.llm.corpus import deduplicate_documents, unique_column_name
from wattloom.runtime import (
    get_cluster_parallelism,
    intermediates,
    ship_task_code,
    write_parquet,
)
from wattloom.sources.versions import publish

RECORD_OVERHEAD = 16

_PROBES_PER_TARGET = 16
_MAX_PART_BYTES = 1 << 30
_PART_TOLERANCE = 0.1


class Boundary(NamedTuple):
    """A split key with the exact byte and row counts of all smaller keys."""

    key: int
    n_bytes: int
    n_rows: int


def _compute_boundaries(sizes: DataFrame, keys: Sequence[int]) -> list[Boundary]:
    probes = np.array(keys, np.int64)

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = np.searchsorted(probes, batch["key"].to_numpy(), side="right")
            yield pa.record_batch({"gap": buckets, "size": batch["size"]})

    bucket_stats = (
        sizes.mapInArrow(assign_buckets, "gap long, size long")
        .groupBy("gap")
        .agg(F.sum("size"), count("*"))
    )
    buckets, *totals = (column.to_numpy() for column in bucket_stats.toArrow().columns)
    histogram = np.zeros((2, len(probes) + 1), np.int64)
    histogram[:, buckets] = totals
    return list(map(Boundary, keys, *histogram.cumsum(axis=1)[:, :-1].tolist()))


def find_splitters(
    sizes: DataFrame, key_range: tuple[Boundary, Boundary], targets: Sequence[tuple]
) -> list[Boundary]:
    """Find a boundary for each ``(byte offset, tolerance in bytes)`` target.

    ``key_range`` must cover all keys in ``sizes``. If a single key holds too many bytes to meet the tolerance, the
    boundary just before or after it is used, whichever is closer to the target.
    """
    boundaries = list(key_range)
    while True:
        splitters, probes_per_range = [], Counter()
        for target, tolerance_bytes in targets:
            index = bisect_left(
                boundaries, target, lo=1, key=lambda boundary: boundary.n_bytes
            )
            low, high = boundaries[index - 1], boundaries[index]
            splitters.append(
                low if target - low.n_bytes <= high.n_bytes - target else high
            )
            is_splittable = high.n_rows - low.n_rows > 1 and high.key - low.key > 1
            if is_splittable and abs(splitters[-1].n_bytes - target) > tolerance_bytes:
                probes_per_range[low.key, high.key] += _PROBES_PER_TARGET
        if not probes_per_range:
            return splitters
        probes = {
            low + 1 + (high - low - 1) * step // (n_probes + 1)
            for (low, high), n_probes in probes_per_range.items()
            for step in range(1, n_probes + 1)
        }
        boundaries = sorted(boundaries + _compute_boundaries(sizes, sorted(probes)))


def _plan_partitions(
    sizes: DataFrame, n_shards: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each partition's first key, shard and first slot. Shards are split into partitions to keep tasks small."""
    min_key, max_key, n_bytes, n_rows = sizes.agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    ).first()
    if not n_rows:
        return np.zeros(1, np.int64), np.zeros(1, np.int32), np.zeros(1, np.int64)
    key_range = Boundary(min_key, 0, 0), Boundary(max_key + 1, n_bytes, n_rows)
    shard_bytes = n_bytes / n_shards
    targets = [
        (shard * shard_bytes, tolerance * shard_bytes / 2)
        for shard in range(1, n_shards)
    ]
    shard_starts = [key_range[0], *find_splitters(sizes, key_range, targets)]

    # Compute partition boundaries separately so that shard boundaries do not depend on cluster size.
    partitions_per_shard = math.ceil(
        max(
            get_cluster_parallelism(sizes.sparkSession) / n_shards,
            shard_bytes / _MAX_PART_BYTES,
        )
    )
    partition_bytes = shard_bytes / partitions_per_shard
    targets = [
        (i * partition_bytes, _PART_TOLERANCE * partition_bytes)
        for i in range(n_shards * partitions_per_shard)
        if i % partitions_per_shard
    ]
    partition_starts = sorted(
        {*shard_starts, *find_splitters(sizes, key_range, targets)} - {key_range[1]}
    )

    keys, _, row_offsets = np.array(partition_starts, np.int64).T
    shard_keys, _, shard_row_offsets = np.array(
        [start for start in shard_starts if start != key_range[1]], np.int64
    ).T
    shards = np.searchsorted(shard_keys, keys, side="right") - 1
    return keys, shards.astype(np.int32), row_offsets - shard_row_offsets[shards]


def shard_by_bytes(
    docs: DataFrame, n_shards: int, key: Column | None = None, tolerance: float = 0.001
) -> DataFrame:
    """Sort documents by a 64-bit ``key`` and range-partition them into shards of nearly equal byte size.

    Returns all input columns plus ``size`` (UTF-8 bytes plus 16), ``shard`` and ``slot`` (consecutive from 0 in
    key order), overwriting existing columns with those names. A shard deviates from the mean size by at most the
    fraction ``tolerance`` or by one document, whichever is larger. The default key is a collision-free hash of the
    id, which randomizes the corpus order and distributes duplicate texts like any others.

    A null text has size 16. Null keys sort first, and rows with equal keys stay in one shard, ordered by id. Small
    inputs may leave some shards empty. For null and duplicate ids, see ``corpus.deduplicate_documents``.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    ship_task_code()
    sort_key = coalesce(
        (xxhash64("doc_id") if key is None else key).cast("long"), lit(-(1 << 63))
    )
    size = coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD
    deduplicated = deduplicate_documents(docs, *docs.columns)
    with intermediates(docs.sparkSession, "shard-sizes") as store:
        sizes = store(deduplicated.select(sort_key.alias("key"), size.alias("size")))
        first_keys, shards, first_slots = _plan_partitions(sizes, n_shards, tolerance)

    def get_partition_value(values: np.ndarray, return_type: str) -> Column:
        @arrow_udf(return_type)
        def look_up(keys: pa.Array) -> pa.Array:
            return pa.array(
                values[np.searchsorted(first_keys, keys.to_numpy(), side="right") - 1]
            )

        return look_up(sort_key)

    partition_col = unique_column_name(deduplicated, "_part")
    sort_key_col = unique_column_name(deduplicated, "_key")
    assigned = deduplicated.withColumns(
        {
            sort_key_col: sort_key,
            partition_col: get_partition_value(
                np.arange(len(shards), dtype=np.int32), "int"
            ),
            "size": size,
            "shard": get_partition_value(shards, "int"),
            "slot": get_partition_value(first_slots, "long"),
        }
    )
    index_in_partition = (
        row_number().over(
            Window.partitionBy(partition_col).orderBy(sort_key_col, "doc_id")
        )
        - 1
    )
    repartitioned = assigned.repartitionById(len(shards), col(partition_col))
    return repartitioned.withColumn("slot", col("slot") + index_in_partition).drop(
        partition_col, sort_key_col
    )


def write_shards(sharded: DataFrame, folder: str) -> str:
    """Publish ``shard_by_bytes`` output with one folder per shard. Reading its files in name order gives slot order."""
    with publish(sharded.sparkSession, folder) as version:
        write_parquet(sharded.sortWithinPartitions("shard", "slot"), version, ["shard"])
    return version
