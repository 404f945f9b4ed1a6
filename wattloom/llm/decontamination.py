"""Detect benchmark contamination with size-partitioned MinHash containment search. Runs entirely in the JVM.

Jaccard similarity is unsuitable here: it is near zero for a ten-shingle item contained in a book. Instead, as in
LSH Ensemble (Zhu et al., 2016), items are partitioned by size and the search is tuned to each partition's upper
bound. An item's signature is its k smallest shingle hashes, where k exceeds the number of shingles that the
partition's largest item can be missing while still meeting the threshold. A document's sketch holds all its hashes
up to the maximum in any signature, so it grows with the document (Broder, 1997). Pairs that share enough min-hashes
become candidates, with no false negatives. Candidates are then verified against the actual shingles.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from wattloom.llm.corpus import deduplicate_documents, broadcast_if_small
from wattloom.runtime import intermediates, materialize

_EXTRA_MIN_HASHES = 2


def _words(text_col: str) -> Column:
    return array_remove(split(lower(text_col), r"[^a-z\p{L}\p{M}\p{N}]+"), "")


def _shingle_starts(width: int) -> Column:
    return when(size("words") >= width, sequence(lit(0), size("words") - width))


def _shingle_words(start: Column, width: int) -> list[Column]:
    return [col("words")[start + offset] for offset in range(width)]


def _shingles(width: int) -> Column:
    return transform(
        _shingle_starts(width),
        lambda start: concat_ws(" ", *_shingle_words(start, width)),
    )


def _max_missing_shingles(n_shingles: Column, threshold: Fraction) -> Column:
    return floor(
        n_shingles.cast("long")
        * (threshold.denominator - threshold.numerator)
        / threshold.denominator
    )


def compute_item_signatures(
    benchmark: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each distinct item's ``shingles``, ``signature`` and required number of min-hash matches (``needed``)."""
    hashes = transform(
        _shingle_starts(width), lambda start: xxhash64(*_shingle_words(start, width))
    )
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            xxhash64("item_id", "text").alias("item"),
            "item_id",
            _words("text").alias("words"),
        )
        .where(size("words") >= width)
        .withColumns(
            {
                "shingles": array_distinct(_shingles(width)),
                "hashes": sort_array(array_distinct(hashes)),
            }
        )
    )
    partition_bound = F.pow(lit(2), ceil(log2(size("shingles"))))
    signature = F.slice(
        "hashes",
        1,
        (_max_missing_shingles(partition_bound, threshold) + _EXTRA_MIN_HASHES).cast(
            "int"
        ),
    )
    min_matches = size(signature) - _max_missing_shingles(size("shingles"), threshold)
    return items.select(
        "item",
        "item_id",
        "shingles",
        signature.alias("signature"),
        min_matches.alias("needed"),
    )


def _find_candidate_pairs(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    min_hashes = items.select("item", "needed", explode("signature").alias("hash"))
    max_hash = min_hashes.agg(F.max("hash")).first()[0]
    sketches = (
        docs.select("doc_id", _words("text").alias("words"))
        .select("*", explode(_shingle_starts(width)).alias("start"))
        .select("doc_id", xxhash64(*_shingle_words(col("start"), width)).alias("hash"))
        .where(col("hash") <= lit(max_hash))
    )
    matches = sketches.join(broadcast_if_small(min_hashes), "hash").groupBy(
        "doc_id", "item", "needed"
    )
    return (
        matches.agg(size(collect_set("hash")).alias("found"))
        .where("found >= needed")
        .select("doc_id", "item")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Find documents that contain at least a ``threshold`` fraction of a benchmark item's shingles.

    ``benchmark`` must have ``item_id`` and ``text``. Returns ``doc_id``, ``item_id`` and ``containment``.

    Words are lowercased runs of letters and digits, so matching ignores differences in punctuation. Documents and
    items that are null, empty or shorter than one shingle never match, since such a short item is not evidence of a
    leak. Items with duplicate or null ids are searched separately, and the highest containment per id is reported.
    See ``corpus.deduplicate_documents`` for the handling of null or duplicate document ids and extra columns.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    docs = deduplicate_documents(docs)
    min_containment = Fraction(threshold).limit_denominator(10_000)
    with intermediates(docs.sparkSession, "leak-search") as store:
        items = store(
            compute_item_signatures(benchmark, shingle_words, min_containment)
        )
        candidates = store(_find_candidate_pairs(docs, items, shingle_words))
        item_bytes = octet_length(array_join("shingles", " " * 16))
        candidate_docs = (
            docs.join(
                broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
            )
            .select("doc_id", _words("text").alias("words"))
            .select("doc_id", _shingles(shingle_words).alias("present"))
        )
        verified = (
            candidate_docs.join(broadcast_if_small(candidates), "doc_id")
            .join(
                broadcast_if_small(
                    items.select("item", "item_id", "shingles"), item_bytes
                ),
                "item",
            )
            .withColumns(
                {
                    "size": size("shingles"),
                    "found": size(array_intersect("present", "shingles")),
                }
            )
            .groupBy("doc_id", "item_id")
            .agg(F.max(col("found") / col("size")).alias("containment"))
            .where(col("containment") >= float(min_containment))
        )
        return materialize(verified, "leaks")


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, leak count (``n_items``) and max ``containment`` (0 if clean)."""
    leak_stats = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    flagged = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(leak_stats, "doc_id", "left")
        .fillna(0)
    )
    return flagged.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "containment"
    )
