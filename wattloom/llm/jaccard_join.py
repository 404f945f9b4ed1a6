"""Exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

Documents with identical shingle sets are deduplicated before the join. A remaining pair becomes a candidate only if
its prefixes share as many shingles as the shorter prefix scheme requires. Candidates are verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from wattloom.llm.components import connected_components
from wattloom.llm.corpus import deduplicate_documents, broadcast_if_small
from wattloom.llm.prefixes import build_prefix_table, build_shingle_sets
from wattloom.llm.texts import batch_to_columns, map_texts
from wattloom.runtime import Store, intermediates, materialize

_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_POSTING_COLUMNS = ["common", "doc_id", "size", "matches", "position"]
_POSTINGS_PER_SALT_BUCKET = 1024


class _PrefixFilterJoin:
    """Finds similar document pairs using a materialized inverted index of shingle prefixes."""

    def __init__(self, docs: DataFrame, width: int, threshold: float, store: Store):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self.docs = deduplicate_documents(docs)
        self.width = width
        self.store = store
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        prefixes = build_prefix_table(self.docs, width, self.threshold, store)
        self.sizes = prefixes.select("doc_id", col("size").alias("n_shingles"))

        digest_groups = (
            prefixes.where("size > 0")
            .groupBy(_DIGEST_COLUMNS)
            .agg(F.min("doc_id").alias("original"), count("*").alias("n"))
        )
        duplicates = prefixes.join(
            broadcast_if_small(store(digest_groups.where("n > 1"))), _DIGEST_COLUMNS
        ).where("doc_id > original")
        self.copies = broadcast_if_small(store(duplicates.select("doc_id", "original")))

        canonical_docs = prefixes.join(self.copies, "doc_id", "left_anti")
        postings = canonical_docs.select(
            "*", posexplode("prefix").alias("position", "token")
        ).select("token", *_POSTING_COLUMNS)
        shared_tokens = store(
            postings.groupBy("token").count().where("count > 1").select("token")
        )
        self.postings = store(
            postings.join(shared_tokens.hint("merge"), "token", "left_semi")
        )
        entry = struct("token", (col("size") - col("position")).alias("rest"))
        self.shared_prefixes = store(
            self.postings.groupBy("doc_id").agg(collect_list(entry).alias("shared"))
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``original``, the smallest id with the same shingle set."""
        return self.sizes.join(self.copies, "doc_id", "left").withColumn(
            "original", coalesce("original", "doc_id")
        )

    def links_to_centres(self) -> DataFrame:
        """Find similar pairs between each posting list's most typical document and the rest, in linear time."""
        centres = self.store(
            self.postings.groupBy("token").agg(
                F.max(struct(_POSTING_COLUMNS)).alias("b")
            )
        )
        posting_pairs = self.postings.select(
            "token", struct(_POSTING_COLUMNS).alias("a")
        ).join(centres.hint("merge"), "token")
        return self._verified(posting_pairs.where("a.doc_id != b.doc_id"))

    def links_between(self, groups: DataFrame | None) -> DataFrame:
        """Find all similar pairs that span different ``groups``, or all similar pairs if ``groups`` is None.

        Within each posting list, only documents outside the largest group are on the probe side of the join. Long
        lists are salted to spread them across tasks.
        """
        grouped = self.postings.withColumn("group", col("doc_id"))
        if groups is not None:
            with_components = grouped.join(broadcast_if_small(groups), "doc_id", "left")
            grouped = with_components.withColumn(
                "group", coalesce("component_id", "group")
            )
        token_stats = (
            grouped.groupBy("token", "group")
            .count()
            .groupBy("token")
            .agg(
                count("*").alias("n_groups"),
                max_by("group", "count").alias("largest"),
                ceil(F.sum("count") / _POSTINGS_PER_SALT_BUCKET).alias("lanes"),
            )
        )
        multi_group_postings = self.store(
            grouped.join(
                self.store(token_stats.where("n_groups > 1")).hint("merge"), "token"
            )
        )
        posting = struct(
            *_POSTING_COLUMNS, "group", (col("group") != col("largest")).alias("seeks")
        )
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        probe_side = multi_group_postings.where("group != largest").select(
            "token", posting.alias("a"), all_salts.alias("lane")
        )
        index_side = multi_group_postings.select(
            "token", posting.alias("b"), pmod(xxhash64("doc_id"), "lanes").alias("lane")
        )
        posting_pairs = probe_side.join(index_side.hint("merge"), ["token", "lane"])
        return self._verified(
            posting_pairs.where(
                "a.group != b.group AND (NOT b.seeks OR a.doc_id < b.doc_id)"
            )
        )

    def candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the ``low`` and ``high`` ids of posting pairs (``a``, ``b``) whose prefixes share enough shingles.

        The first shingle shared by two similar sets lies within their base prefixes, so only a match there
        generates a pair. The extended prefixes count further matches for those pairs but never add new ones.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = expr(
            f"({numerator} * (a.size + b.size) + {numerator + denominator - 1}) DIV {numerator + denominator}"
        )
        pairs = posting_pairs.where(
            expr("least(a.size - a.position, b.size - b.position)") >= min_overlap
        ).select(
            least("a.doc_id", "b.doc_id").alias("low"),
            greatest("a.doc_id", "b.doc_id").alias("high"),
            least("a.matches", "b.matches").alias("needed"),
            min_overlap.alias("overlap"),
        )
        match_counts = self.store(pairs.groupBy(pairs.columns).count())
        unconfirmed = match_counts.where("count < needed")
        for side in ("low", "high"):
            extended_prefix = F.filter(
                "shared", lambda entry: entry["rest"] > col("overlap") - col("needed")
            )["token"]
            joined = unconfirmed.join(
                self.shared_prefixes.toDF(side, "shared").hint("merge"), side
            )
            unconfirmed = joined.withColumn(f"{side}_prefix", extended_prefix).drop(
                "shared"
            )
        confirmed = unconfirmed.where(
            size(array_intersect("low_prefix", "high_prefix")) >= col("needed")
        )
        return (
            match_counts.where("count >= needed")
            .select("low", "high")
            .union(confirmed.select("low", "high"))
        )

    def _verified(self, posting_pairs: DataFrame) -> DataFrame:
        width, (numerator, denominator) = self.width, self.threshold.as_integer_ratio()

        def compute_overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                left_sets, right_sets = build_shingle_sets(
                    batch["text"], width
                ), build_shingle_sets(batch["other"], width)
                overlap = np.array(
                    [
                        len(np.intersect1d(left_sets.of(i), right_sets.of(i), True))
                        for i in range(len(batch))
                    ]
                )
                yield batch_to_columns(batch) | {
                    "shared": overlap,
                    "either": left_sets.sizes + right_sets.sizes - overlap,
                }

        pair_members = self.store(self.candidates(posting_pairs)).withColumn(
            "doc_id", explode(array("low", "high"))
        )
        by_pair = (
            self.docs.join(broadcast_if_small(pair_members), "doc_id")
            .groupBy("low", "high")
            .agg(collect_list("text").alias("two"))
        )
        texts = by_pair.selectExpr("low", "high", "two[0] AS text", "two[1] AS other")
        overlap_counts = map_texts(
            texts, compute_overlap, "low long, high long, shared long, either long"
        )
        similar_pairs = overlap_counts.where(
            denominator * col("shared") >= numerator * col("either")
        )
        return self.store(
            similar_pairs.selectExpr("low", "high", "shared / either AS similarity")
        )


class SimilarPairs(NamedTuple):
    """Result of the Jaccard self-join.

    ``links`` holds the similar pairs (``low``, ``high``, ``similarity``) of canonical documents, and ``membership``
    maps each document to its canonical id (``original``).
    """

    links: DataFrame
    membership: DataFrame


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, with similarity defined as in ``near_duplicate_groups``.

    The number of pairs is quadratic in the size of a near-duplicate group, so use that function if only the groups
    are needed.
    """
    with intermediates(docs.sparkSession, "jaccard-join") as store:
        join = _PrefixFilterJoin(docs, shingle_words, threshold, store)
        return SimilarPairs(
            materialize(join.links_between(None), "links"),
            materialize(join.membership(), "originals"),
        )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Two documents share an edge if the Jaccard similarity of their word shingle sets, after ASCII lowercasing, is at
    least ``threshold``. The first pass compares documents with the centres of their posting lists. The second checks
    every remaining candidate pair that is not yet connected. This gives exact groups without expanding a large
    group of near-duplicates into all its pairs.

    A text shorter than one shingle is treated as a single shingle. A text that is null or has no words has no
    shingles and matches nothing, not even an identical text. See ``corpus.deduplicate_documents`` for the handling
    of null or duplicate ids and extra columns.
    """
    with intermediates(docs.sparkSession, "jaccard-join") as store:
        join = _PrefixFilterJoin(docs, shingle_words, threshold, store)
        groups = connected_components(join.links_to_centres(), store)
        cross_group_edges = join.links_between(groups).select("low", "high")
        groups = connected_components(
            cross_group_edges.union(groups.select("component_id", "doc_id")), store
        )
        assignments = join.membership().join(
            broadcast_if_small(groups.withColumnRenamed("doc_id", "original")),
            "original",
            "left",
        )
        component = coalesce("component_id", "original").alias("component_id")
        return materialize(
            assignments.select("doc_id", "n_shingles", component), "near-duplicates"
        )
