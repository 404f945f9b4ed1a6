"""Adaptive prefix filtering (Wang, Li and Feng, 2012, "Can We Beat the Prefix Filtering?").

Shingles are sorted in a global order, rarest first. Two sets that share ``overlap`` shingles share at least ``m``
among their first ``size - overlap + m``. Each additional required match reads one more posting list but leaves
fewer candidates to verify, so ``m`` is chosen per document to minimize the estimated cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

from wattloom.llm.texts import (
    CountTable,
    RaggedArray,
    broadcast_counts,
    hash_lowercase_words,
    map_texts,
    mix64,
    positions_within_runs,
    hash_shingles,
    preaggregate_counts,
)
from wattloom.runtime import Store

MAX_MATCHES = 8

_MAX_FREQUENT_SHINGLES = 1 << 20
# Assumed posting list length for a shingle not seen twice, and the cost of verifying one shingle, in postings.
_UNSEEN_PARTNERS = 0.02
_VERIFY_COST = 0.1
_LEVEL_BITS = 5


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    return hash_shingles(hash_lowercase_words(texts), shingle_words).distinct()


def estimate_frequencies(
    docs: DataFrame, shingle_words: int, store: Store
) -> DataFrame:
    """Estimate the document frequency of frequent shingles from the repeats within each task.

    The result is capped at about a million of the most frequent shingles. It only affects performance: any
    shingle order finds every similar pair.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for keys, counts in preaggregate_counts(
            build_shingle_sets(batch["text"], shingle_words).values for batch in batches
        ):
            yield {"key": keys[counts > 1].view(np.int64), "count": counts[counts > 1]}

    partial_counts = map_texts(
        docs.select("text"), count_shingles, "key long, count long"
    )
    totals = store(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))
    level_col = floor(log2("count"))
    remaining_capacity = _MAX_FREQUENT_SHINGLES
    cutoff_level = -1
    for level, n_shingles in sorted(
        totals.groupBy(level_col).count().collect(), reverse=True
    ):
        remaining_capacity -= n_shingles
        if remaining_capacity < 0:
            cutoff_level = level
            break
    return totals.where(level_col > cutoff_level)


def choose_match_counts(
    posting_counts: RaggedArray, min_overlaps: np.ndarray
) -> np.ndarray:
    """Return the lowest-cost match count for each set, given the posting list lengths of its sorted shingles."""
    matches = np.arange(1, MAX_MATCHES + 1)
    sizes = posting_counts.sizes[:, None]
    starts = posting_counts.bounds[:-1, None]
    prefix_lengths = np.minimum(sizes - min_overlaps[:, None] + matches, sizes)
    cumulative_postings = np.concatenate([[0], np.cumsum(posting_counts.values)])
    postings_scanned = (
        cumulative_postings[starts + prefix_lengths] - cumulative_postings[starts]
    )
    # Each candidate accounts for at least `matches` scanned postings and is also a candidate for every shorter prefix.
    candidates = np.minimum.accumulate(postings_scanned / matches, axis=1)
    costs = prefix_lengths + postings_scanned + _VERIFY_COST * sizes * candidates
    return np.where(matches <= min_overlaps[:, None], costs, np.inf).argmin(axis=1) + 1


def compute_set_prefixes(
    sets: RaggedArray, frequencies: CountTable, threshold: Fraction
) -> dict:
    """Return each set's ``size``, 128-bit digest, ``prefix``, required ``matches`` and prefix frequency (``common``)."""
    levels = np.minimum(
        np.frexp(frequencies(sets.values))[1], (1 << _LEVEL_BITS) - 1
    ).astype(np.uint64)
    # Put the frequency level in the high bits so that a numeric sort orders shingles rarest first.
    sorted_sets = RaggedArray(
        levels << (64 - _LEVEL_BITS) | sets.values >> _LEVEL_BITS, sets.bounds
    ).distinct()
    levels = (sorted_sets.values >> (64 - _LEVEL_BITS)).view(np.int64)
    sizes = sorted_sets.sizes
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    matches = choose_match_counts(
        RaggedArray((1 << levels) // 2 + _UNSEEN_PARTNERS, sorted_sets.bounds),
        min_overlaps,
    )
    in_prefix = positions_within_runs(sizes) < np.repeat(
        sizes - min_overlaps + matches, sizes
    )
    prefixes = sorted_sets.where(in_prefix)
    return {
        "size": sets.sizes,
        "digest_low": sets.total(sets.values.view(np.int64)),
        "digest_high": sets.total(mix64(sets.values).view(np.int64)),
        "matches": matches,
        "common": 64
        * prefixes.total(levels[in_prefix])
        // np.maximum(prefixes.sizes, 1),
        "prefix": prefixes.to_lists(),
    }


def build_prefix_table(
    docs: DataFrame, shingle_words: int, threshold: Fraction, store: Store
) -> DataFrame:
    """Materialize a table of ``doc_id`` and the columns from ``compute_set_prefixes``."""
    frequencies = broadcast_counts(estimate_frequencies(docs, shingle_words, store))

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        table = CountTable(*frequencies.value)
        for batch in batches:
            yield {"doc_id": batch["doc_id"]} | compute_set_prefixes(
                build_shingle_sets(batch["text"], shingle_words), table, threshold
            )

    schema = "doc_id long, size long, digest_low long, digest_high long, matches int, common int, prefix array<long>"
    try:
        return store(map_texts(docs, compute_prefixes, schema))
    finally:
        frequencies.destroy()
