"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized into ASCII-lowercased words followed by one end token. Unigrams are counted exactly, since there
are few of them and every estimate depends on them. All longer n-grams go into the filter, including singletons.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    nvl,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from wattloom.llm.corpus import deduplicate_documents
from wattloom.llm.log_bloom import (
    COUNT_AT_LEVEL,
    KEYS_PER_BLOCK,
    PARTIAL_COUNTS_SCHEMA,
    LOOKUP_REQUESTS_SCHEMA,
    LogBloomFilter,
    compute_addresses,
    lookup_broadcast_levels,
    compute_partial_counts,
    build_lookup_requests,
)
from wattloom.llm.texts import (
    GOLDEN_RATIO_64,
    CountTable,
    RaggedArray,
    broadcast_counts,
    hash_lowercase_words,
    map_texts,
    hash_ngrams,
    preaggregate_counts,
)
from wattloom.operators.rows import union_all
from wattloom.operators.skew import repartition_and_group
from wattloom.runtime import materialize, ship_task_code

BROADCAST_BYTES = 96 << 20
MAX_PASSES = 8

_END_TOKEN = GOLDEN_RATIO_64
_BYTES_PER_WORD = 16
_BUNDLE_BYTES = 8 << 20
_BUNDLES_PER_TASK = 16
_TEXT_BYTES_PER_TOKEN = 5
# The maximum interpolation weight of a context against lower orders, and the context count that gives half of it.
_MAX_INTERPOLATION_WEIGHT = 0.6
_HALF_WEIGHT_COUNT = 8
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def tokenize_texts(texts: pa.Array) -> RaggedArray:
    words = hash_lowercase_words(texts)
    return RaggedArray(
        np.insert(words.values, words.bounds[1:], _END_TOKEN),
        words.bounds + np.arange(len(words.bounds)),
    )


class ModelStats(NamedTuple):
    """The model's n-gram order and its counts of training texts, tokens and distinct tokens."""

    order: int
    n_texts: int
    n_tokens: int
    n_distinct: int

    def score(self, tokens: RaggedArray, counts_by_order: Sequence[np.ndarray]) -> dict:
        """Interpolate each order's relative frequency with the next lower order, down to add-one smoothed unigrams."""
        counts = counts_by_order[0].astype(float)
        probs = (counts + 1) / (self.n_tokens + self.n_distinct + 1)
        unigram_stats = {
            "n_known": tokens.count_where(counts > 0),
            "base_score": tokens.total(np.log10(probs)),
        }
        for ngram_counts in counts_by_order[1:]:
            context_counts = tokens.previous(counts, self.n_texts)
            # An n-gram cannot be more frequent than its prefix or suffix; this cap removes most false positives.
            counts = np.minimum(ngram_counts, np.minimum(counts, context_counts))
            weights = _MAX_INTERPOLATION_WEIGHT / (context_counts + _HALF_WEIGHT_COUNT)
            probs = weights * counts + (1 - weights * context_counts) * probs
        return unigram_stats | {
            "n_tokens": tokens.sizes,
            "score": tokens.total(np.log10(probs)),
        }


@dataclass(frozen=True)
class BloomLanguageModel:
    totals: ModelStats
    token_counts: DataFrame
    grams: LogBloomFilter

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, bits_per_entry: int = 12
    ) -> BloomLanguageModel:
        """Fit the model by counting all n-grams. At 12 bits per entry, the false positive rate is about 1% per probe.

        A null or empty text contributes only the end token, and duplicate texts are each counted. A model fitted on
        an empty corpus scores every text as 0. See ``corpus.deduplicate_documents`` for the handling of null or
        duplicate ids and extra columns.
        """
        if order < 2:
            raise ValueError("The order must be 2 or more")
        texts = deduplicate_documents(docs).select("text")

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for keys, counts in preaggregate_counts(
                tokenize_texts(batch["text"]).values for batch in batches
            ):
                yield {"key": keys.view(np.int64), "count": counts}

        partial_token_counts = map_texts(texts, count_tokens, "key long, count long")
        token_counts = materialize(
            partial_token_counts.groupBy("key").agg(F.sum("count").alias("count")),
            "token-counts",
        )
        end_token_count = F.sum(
            when(col("key") == int(_END_TOKEN.view(np.int64)), col("count"))
        )
        stats = ModelStats(
            order,
            *(
                n or 0
                for n in token_counts.agg(
                    end_token_count, F.sum("count"), count("*")
                ).first()
            ),
        )
        n_blocks = max(1, math.ceil(stats.n_tokens * (order - 1) / KEYS_PER_BLOCK))

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            keys = (
                ngrams
                for batch in batches
                for ngrams in hash_ngrams(tokenize_texts(batch["text"]), order)[1:]
            )
            return compute_partial_counts(keys, n_blocks)

        partial_ngram_counts = map_texts(texts, count_ngrams, PARTIAL_COUNTS_SCHEMA)
        return cls(
            stats,
            token_counts,
            LogBloomFilter.build(partial_ngram_counts, n_blocks, bits_per_entry),
        )

    def score(
        self,
        docs: DataFrame,
        broadcast_bytes: int = BROADCAST_BYTES,
        max_passes: int = MAX_PASSES,
    ) -> DataFrame:
        """Return each document's log10 probability under the full model (``score``) and unigrams (``base_score``).

        Also returns ``n_tokens`` and the number of in-vocabulary tokens, ``n_known``. Every worker holds its own copy
        of a broadcast, so the filter is broadcast in parts of at most about ``broadcast_bytes``, with one pass over
        the texts per part. If that needs more than ``max_passes``, or the token counts do not fit in one part, the
        n-grams are shuffled to the filter's shards instead. Both strategies give the same scores. Null or empty texts
        and null or duplicate ids are handled as in ``fit``.
        """
        n_parts = self.grams.n_bytes() // broadcast_bytes + 1
        if (
            n_parts > max_passes
            or _BYTES_PER_WORD * self.totals.n_distinct > broadcast_bytes
        ):
            return self._score_by_exchange(deduplicate_documents(docs))
        return self._score_by_broadcast(deduplicate_documents(docs), n_parts)

    def _score_by_broadcast(self, docs: DataFrame, n_parts: int) -> DataFrame:
        stats, n_blocks = self.totals, self.grams.n_blocks

        def probe_filter_part(part: Broadcast) -> DataFrame:
            def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
                for batch in batches:
                    tokens = tokenize_texts(batch["text"])
                    levels = lookup_broadcast_levels(
                        part,
                        n_blocks,
                        np.column_stack(hash_ngrams(tokens, stats.order)[1:]).ravel(),
                    )
                    levels_by_doc = RaggedArray(
                        levels, tokens.bounds * (stats.order - 1)
                    )
                    # Levels are mostly 0 or 1, which zlib compresses better than the fast shuffle and file codecs.
                    compressed = [
                        zlib.compress(levels_by_doc.of(i), 1) for i in range(len(batch))
                    ]
                    yield {"doc_id": batch["doc_id"], "levels": compressed}

            return materialize(
                map_texts(docs, probe_batches, "doc_id long, levels binary"),
                "ngram-levels",
            )

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            count_table = CountTable(*token_counts.value)
            for batch in batches:
                levels_by_doc = [
                    sum(
                        np.frombuffer(zlib.decompress(part), np.uint8) for part in parts
                    )
                    for parts in batch["found"].to_pylist()
                ]
                tokens = tokenize_texts(batch["text"])
                levels = np.concatenate(levels_by_doc).reshape(-1, stats.order - 1).T
                yield {"doc_id": batch["doc_id"]} | stats.score(
                    tokens, [count_table(tokens.values), *COUNT_AT_LEVEL[levels]]
                )

        partial_levels = union_all(
            map(probe_filter_part, self.grams.broadcast_parts(n_parts))
        )
        collected_levels = partial_levels.groupBy("doc_id").agg(
            collect_list("levels").alias("found")
        )
        token_counts = broadcast_counts(self.token_counts)
        return map_texts(
            docs.join(collected_levels, "doc_id"), score_batches, _SCORES_SCHEMA
        )

    def _score_by_exchange(self, docs: DataFrame) -> DataFrame:
        """Score with a shuffle, looking up each distinct token and n-gram once per bundle (a few megabytes of text).

        Documents are assigned to bundles by id alone, and addresses are requested in ascending order. Responses can
        therefore omit the addresses, and a retried task reproduces the same order.
        """
        stats, n_blocks = self.totals, self.grams.n_blocks

        def tokenize_bundle(bundle: pa.Table) -> RaggedArray:
            return tokenize_texts(bundle["text"].combine_chunks())

        def compute_ngram_addresses(tokens: RaggedArray) -> np.ndarray:
            return compute_addresses(
                np.concatenate(hash_ngrams(tokens, stats.order)[1:]), n_blocks
            )

        def build_token_requests(
            key: tuple[pa.Scalar, ...], bundle: pa.Table
        ) -> pa.Table:
            keys = pa.array(tokenize_bundle(bundle).values.view(np.int64)).unique()
            return pa.table({"bundle": np.full(len(keys), key[0].as_py()), "key": keys})

        def build_ngram_requests(
            key: tuple[pa.Scalar, ...], bundle: pa.Table
        ) -> pa.Table:
            addresses, _ = next(
                preaggregate_counts([compute_ngram_addresses(tokenize_bundle(bundle))])
            )
            return build_lookup_requests(key[0].as_py(), addresses)

        def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
            known_tokens = responses.select(["key", "count"]).drop_null().sort_by("key")
            shard_levels = (
                responses.select(["shelf", "levels"]).drop_null().sort_by("shelf")
            )
            tokens = tokenize_bundle(bundle)
            count_table = CountTable(
                known_tokens["key"].to_numpy(), known_tokens["count"].to_numpy()
            )
            _, inverse_indices = np.unique(
                compute_ngram_addresses(tokens), return_inverse=True
            )
            levels = RaggedArray.from_bytes(
                shard_levels["levels"].to_pylist(), np.uint8
            ).values[inverse_indices]
            counts = [
                count_table(tokens.values),
                *COUNT_AT_LEVEL[levels.reshape(stats.order - 1, -1)],
            ]
            return pa.table({"doc_id": bundle["doc_id"]} | stats.score(tokens, counts))

        ship_task_code()
        n_bytes = (
            docs.agg(
                F.sum(nvl(octet_length("text"), lit(0)) + _TEXT_BYTES_PER_TOKEN)
            ).first()[0]
            or 0
        )
        n_bundles = n_bytes // _BUNDLE_BYTES + 1
        n_tasks = n_bundles // _BUNDLES_PER_TASK
        bundled_docs = docs.withColumn(
            "bundle", pmod(xxhash64("doc_id"), lit(n_bundles))
        )
        bundles = repartition_and_group(bundled_docs, ["bundle"], n_tasks)
        token_responses = bundles.applyInArrow(
            build_token_requests, "bundle long, key long"
        ).join(self.token_counts, "key")
        n_keys = n_bytes / _TEXT_BYTES_PER_TOKEN * (stats.order - 1)
        ngram_responses = self.grams.answer(
            bundles.applyInArrow(build_ngram_requests, LOOKUP_REQUESTS_SCHEMA), n_keys
        )
        responses = repartition_and_group(
            token_responses.unionByName(ngram_responses, allowMissingColumns=True),
            ["bundle"],
            n_tasks,
        )
        return bundles.cogroup(responses).applyInArrow(score_bundle, _SCORES_SCHEMA)
