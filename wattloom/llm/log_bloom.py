"""A log-frequency Bloom filter (Talbot and Osborne, 2007, "Smoothed Bloom Filter Language Models").

Each count is quantised to its bit length, and the key is inserted once for each level up to that value. A lookup
probes successive levels until the first miss, so false positives can only overestimate a count.

Keys are hash-partitioned into blocks, each an independent filter that one task builds and sizes to its contents.
Within a block, keys are identified by 32-bit fingerprints (``marks``). All bits of a probe fall in one machine word.
Consecutive blocks form a shard (``shelf``). When the filter is too large to broadcast, lookup requests are shuffled
to the shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattloom.llm.texts import (
    RaggedArray,
    sizes_to_bounds,
    mix64,
    positions_within_runs,
    preaggregate_counts,
)
from wattloom.operators.skew import repartition_and_group
from wattloom.runtime import materialize

KEYS_PER_BLOCK = 1 << 17
PARTIAL_COUNTS_SCHEMA = "block long, once binary, oftener binary, counts binary"
LOOKUP_REQUESTS_SCHEMA = "bundle long, shelf long, places binary, marks binary"
# The estimated count for each level: the midpoint of the counts with that bit length.
COUNT_AT_LEVEL = np.array(
    [0, *((2 ** (level - 1) + 2**level - 1) / 2 for level in range(1, 64))]
)

_BITS_PER_PROBE = 5
_BLOCKS_PER_SHARD = 32
_KEYS_PER_LANE = 1 << 23
_KEYS_AT_ONCE = 1 << 18


def _split_keys(keys: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into a block id and a 32-bit fingerprint."""
    return ((keys >> 32) * np.uint64(n_blocks)) >> 32, keys & 0xFFFFFFFF


def compute_addresses(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    """Pack each key's block id and fingerprint into a single address that sorts by block."""
    blocks, fingerprints = _split_keys(keys, n_blocks)
    return blocks << 32 | fingerprints


def _probe(
    marks: np.ndarray, levels: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within the block and the bitmask for each fingerprint and level."""
    hashes = mix64(marks | levels << 32)
    masks = np.zeros(len(hashes), np.uint64)
    for shift in range(0, 6 * _BITS_PER_PROBE, 6):
        masks |= np.uint64(1) << ((hashes >> shift) & 63)
    return (((hashes >> 32) * n_words) >> 32).view(np.int64), masks


def build_block(
    marks: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    n_levels = np.frexp(counts)[1]
    words = np.zeros(int(n_levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    levels = (positions_within_runs(n_levels) + 1).view(np.uint64)
    np.bitwise_or.at(
        words,
        *_probe(
            np.repeat(marks.astype(np.uint64), n_levels), levels, np.uint64(len(words))
        ),
    )
    return words


def lookup_levels(
    words: np.ndarray, bounds: np.ndarray, blocks: np.ndarray, marks: np.ndarray
) -> np.ndarray:
    """Return the number of consecutive probe hits for each key. Block ``i`` is ``words[bounds[i]:bounds[i + 1]]``."""
    levels = np.zeros(len(marks), np.uint8)
    active_indices = np.arange(len(marks))
    block_starts = bounds[blocks]
    n_words = np.diff(bounds).view(np.uint64)[blocks]
    for level in range(1, len(COUNT_AT_LEVEL)):
        word_offsets, masks = _probe(marks, np.uint64(level), n_words)
        hits = np.flatnonzero(words[block_starts + word_offsets] & masks == masks)
        if not len(hits):
            break
        active_indices = active_indices[hits]
        marks = marks[hits]
        block_starts = block_starts[hits]
        n_words = n_words[hits]
        levels[active_indices] = level
    return levels


def compute_partial_counts(keys: Iterable[np.ndarray], n_blocks: int) -> Iterator[dict]:
    """Pre-aggregate a task's keys into ``PARTIAL_COUNTS_SCHEMA`` rows.

    Most keys occur once and are stored as a four-byte fingerprint with no count.
    """
    for addresses, counts in preaggregate_counts(
        compute_addresses(batch, n_blocks) for batch in keys
    ):
        blocks, fingerprints = (addresses >> 32).view(np.int64), addresses.astype(
            np.uint32
        )
        distinct_blocks = blocks[np.diff(blocks, prepend=-1) != 0]

        def serialize_by_block(values: np.ndarray, mask: np.ndarray) -> pa.Array:
            bounds = np.append(
                np.searchsorted(blocks[mask], distinct_blocks), mask.sum()
            )
            return RaggedArray(values[mask], bounds).to_bytes()

        yield {
            "block": distinct_blocks,
            "once": serialize_by_block(fingerprints, counts == 1),
            "oftener": serialize_by_block(fingerprints, counts > 1),
            "counts": serialize_by_block(counts.astype(np.uint32), counts > 1),
        }


def build_lookup_requests(bundle: int, addresses: np.ndarray) -> pa.Table:
    """Encode ascending addresses as ``LOOKUP_REQUESTS_SCHEMA`` rows: one row per shard, five bytes per address."""
    shards, block_offsets = np.divmod(
        (addresses >> 32).view(np.int64), _BLOCKS_PER_SHARD
    )
    shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
    bounds = np.append(shard_starts, len(addresses))
    return pa.table(
        {
            "bundle": np.full(len(shard_starts), bundle),
            "shelf": shards[shard_starts],
            "places": RaggedArray(block_offsets.astype(np.uint8), bounds)
            .to_bytes()
            .cast(pa.binary()),
            "marks": RaggedArray(addresses.astype(np.uint32), bounds)
            .to_bytes()
            .cast(pa.binary()),
        }
    )


def _lookup_shard(requests: pa.Table, shelf: pa.Table) -> pa.Table:
    bits_by_offset = dict(
        zip(
            shelf["block"].to_numpy() % _BLOCKS_PER_SHARD,
            shelf["bits"].to_pylist(),
            strict=True,
        )
    )
    words, bounds = RaggedArray.from_bytes(
        [bits_by_offset.get(offset, bytes(8)) for offset in range(_BLOCKS_PER_SHARD)],
        np.uint64,
    )
    block_offsets = RaggedArray.from_bytes(requests["places"].to_pylist(), np.uint8)
    fingerprints = RaggedArray.from_bytes(
        requests["marks"].to_pylist(), np.uint32
    ).values
    levels = np.zeros(len(fingerprints), np.uint8)
    for start in range(0, len(fingerprints), _KEYS_AT_ONCE):
        chunk = slice(start, start + _KEYS_AT_ONCE)
        levels[chunk] = lookup_levels(
            words,
            bounds,
            block_offsets.values[chunk],
            fingerprints[chunk].astype(np.uint64),
        )
    levels_by_request = (
        RaggedArray(levels, block_offsets.bounds).to_bytes().cast(pa.binary())
    )
    return requests.select(["bundle", "shelf"]).append_column(
        "levels", levels_by_request
    )


class LogBloomFilter(NamedTuple):
    """A filter backed by a materialized table of ``block`` and ``bits``. Empty blocks have no row."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, partial_counts: DataFrame, n_blocks: int, bits_per_entry: int
    ) -> LogBloomFilter:
        """Build the filter by summing the output of ``compute_partial_counts`` exactly, then quantising.

        Each task holds the distinct keys of one block in memory at a time.
        """

        def aggregate_block(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            fingerprints = np.zeros(0, np.uint32)
            counts = np.zeros(0)
            for batch in batches:
                buffers = (
                    b"".join(batch[name].to_pylist())
                    for name in ("once", "oftener", "counts")
                )
                singletons, repeated, repeated_counts = (
                    np.frombuffer(data, np.uint32) for data in buffers
                )
                fingerprints, inverse_indices = np.unique(
                    np.concatenate([fingerprints, singletons, repeated]),
                    return_inverse=True,
                )
                counts = np.bincount(
                    inverse_indices,
                    np.concatenate([counts, np.ones(len(singletons)), repeated_counts]),
                )
            bits = build_block(fingerprints, counts, bits_per_entry).tobytes()
            yield pa.record_batch(
                {"block": [key[0].as_py()], "bits": [bits], "n_bytes": [len(bits)]}
            )

        blocks = partial_counts.groupBy("block").applyInArrow(
            aggregate_block, "block long, bits binary, n_bytes long"
        )
        return cls(materialize(blocks, "bloom-filter"), n_blocks)

    def n_bytes(self) -> int:
        return self.blocks.agg(F.sum("n_bytes")).first()[0] or 0

    def broadcast_parts(self, n_parts: int) -> Iterator[Broadcast]:
        """Split the blocks evenly into parts and broadcast them in turn, destroying each before creating the next."""
        for block_ids in np.array_split(
            np.arange(self.n_blocks), min(n_parts, self.n_blocks)
        ):
            part = self.blocks.sparkSession.sparkContext.broadcast(
                self._fetch(int(block_ids[0]), len(block_ids))
            )
            try:
                yield part
            finally:
                part.destroy(blocking=True)

    def _fetch(
        self, first_block: int, n_blocks: int
    ) -> tuple[int, np.ndarray, np.ndarray]:
        part_blocks = self.blocks.where(
            col("block").between(first_block, first_block + n_blocks - 1)
        )
        block_offset = col("block") - first_block
        sizes = dict(part_blocks.select(block_offset, "n_bytes").collect())
        bounds = sizes_to_bounds(
            [sizes.get(block, 8) // 8 for block in range(n_blocks)]
        )
        words = np.zeros(bounds[-1], np.uint64)
        for block, bits in part_blocks.select(block_offset, "bits").toLocalIterator():
            words[bounds[block] : bounds[block + 1]] = np.frombuffer(bits, np.uint64)
        return first_block, words, bounds

    def answer(self, requests: DataFrame, n_keys: float) -> DataFrame:
        """Return ``bundle``, ``shelf`` and ``levels`` (one byte per address) for each ``LOOKUP_REQUESTS_SCHEMA`` row.

        ``n_keys`` is the estimated total number of requested addresses. If that is too many for one task per shard,
        the requests are salted by bundle and each shard is replicated to every salt bucket.
        """
        n_shards = math.ceil(self.n_blocks / _BLOCKS_PER_SHARD)
        n_salts = max(1, math.ceil(n_keys / (n_shards * _KEYS_PER_LANE)))
        salted_requests = requests.withColumn("lane", col("bundle") % n_salts)
        replicated_blocks = self.blocks.selectExpr(
            "block",
            "bits",
            f"block DIV {_BLOCKS_PER_SHARD} AS shelf",
            f"explode(sequence(0L, {n_salts - 1}L)) AS lane",
        )
        grouped_requests, shards = (
            repartition_and_group(side, ["shelf", "lane"], n_shards * n_salts // 8)
            for side in (salted_requests, replicated_blocks)
        )
        return grouped_requests.cogroup(shards).applyInArrow(
            _lookup_shard, "bundle long, shelf long, levels binary"
        )


def lookup_broadcast_levels(
    part: Broadcast, n_blocks: int, keys: np.ndarray
) -> np.ndarray:
    """Look up key levels in a broadcast part of the filter, returning 0 for keys outside it. Runs inside a task."""
    (first_block, words, bounds), (blocks, fingerprints) = part.value, _split_keys(
        keys, n_blocks
    )
    block_offsets = blocks.view(np.int64) - first_block
    in_part = np.flatnonzero((block_offsets >= 0) & (block_offsets < len(bounds) - 1))
    levels = np.zeros(len(keys), np.uint8)
    levels[in_part] = lookup_levels(
        words, bounds, block_offsets[in_part], fingerprints[in_part]
    )
    return levels
