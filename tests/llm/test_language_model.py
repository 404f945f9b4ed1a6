from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows, read_rows
from tests.llm.corpora import (
    generate_prose,
    make_dirty_documents,
    with_edge_case_texts,
    split_words,
)
from wattloom.llm import language_model, log_bloom
from wattloom.llm.language_model import BloomLanguageModel
from wattloom.llm.log_bloom import COUNT_AT_LEVEL, build_block, lookup_levels
from wattloom.llm.queries import language_model_scores

START, END = " start", " end"


def reference_tokens(text: str | None) -> list[str]:
    return [*split_words(text, lower=True), END]


def reference_trigrams(text: str | None) -> list[tuple[str, ...]]:
    tokens = [START, START, *reference_tokens(text)]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def quantize_count(count: int) -> float:
    return count and (2 ** (count.bit_length() - 1) + 2 ** count.bit_length() - 1) / 2


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    fingerprints = rng.choice(1 << 32, 100_000, replace=False).astype(np.uint64)
    counts = np.append(rng.zipf(2, 50_000), np.zeros(50_000, int))
    block = build_block(fingerprints[:50_000], counts[:50_000], 12)
    actual = COUNT_AT_LEVEL[
        lookup_levels(
            block,
            np.array([0, len(block)]),
            np.zeros(len(fingerprints), int),
            fingerprints,
        )
    ]
    expected = np.array([quantize_count(count) for count in counts.tolist()])
    assert (actual >= expected).all() and np.mean(actual > expected) < 0.015


def test_oversized_filter_scores_match_exact_quantized_reference(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KEYS_PER_BLOCK", 200)
    train_texts = with_edge_case_texts(
        [generate_prose(seed % 9, 10 + seed) for seed in range(30)]
    )
    eval_texts = train_texts | {
        100: generate_prose(3, 50),
        101: generate_prose(100, 50),
        102: "one echo echo",
    }
    counts = Counter(
        ngram[-n:]
        for text in train_texts.values()
        for ngram in reference_trigrams(text)
        for n in (1, 2, 3)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + len(unigram_counts) + 1

    def estimate_count(ngram: tuple[str, ...]) -> float:
        if ngram[-1] == START:
            return len(train_texts)
        return (
            counts[ngram]
            if len(ngram) == 1
            else min(
                quantize_count(counts[ngram]),
                estimate_count(ngram[1:]),
                estimate_count(ngram[:-1]),
            )
        )

    def estimate_probability(ngram: tuple[str, ...]) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / smoothed_total
        context_count = estimate_count(ngram[:-1])
        weight = 0.6 * context_count / (context_count + 8)
        return weight * estimate_count(ngram) / max(context_count, 1) + (
            1 - weight
        ) * estimate_probability(ngram[1:])

    model = BloomLanguageModel.fit(
        make_dirty_documents(spark, train_texts), bits_per_entry=20_000
    )
    actual = {
        row.doc_id: row.score
        for row in model.score(make_dirty_documents(spark, eval_texts)).collect()
    }
    expected = {
        doc_id: sum(
            math.log10(estimate_probability(ngram))
            for ngram in reference_trigrams(text)
        )
        for doc_id, text in eval_texts.items()
    }
    assert (
        model.grams.n_bytes() > language_model.BROADCAST_BYTES
        and actual == pytest.approx(expected)
    )


def test_scores_match_when_model_is_too_large_to_broadcast(unbroadcast, monkeypatch):
    monkeypatch.setattr(language_model, "KEYS_PER_BLOCK", 5)
    monkeypatch.setattr(language_model, "_BUNDLE_BYTES", 2_000)
    monkeypatch.setattr(log_bloom, "_KEYS_PER_LANE", 2_000)
    monkeypatch.setattr(log_bloom, "_KEYS_AT_ONCE", 100)
    model = BloomLanguageModel.fit(
        make_dirty_documents(
            unbroadcast, {seed: generate_prose(seed % 2, 20) for seed in range(12)}
        )
    )
    docs = make_dirty_documents(
        unbroadcast,
        with_edge_case_texts([generate_prose(seed, 30) for seed in range(20)]),
    )
    assert_same_rows(model.score(docs, max_passes=0), model.score(docs))


def test_unigram_baseline_is_exact_and_model_outperforms_it_on_holdout(
    spark, sample_folder
):
    tokens_by_id = {
        row["doc_id"]: reference_tokens(row["text"])
        for row in read_rows(sample_folder, "documents")
    }
    holdout_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - holdout_ids
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    rows = language_model_scores(spark, sample_folder).collect()
    assert len(rows) == len(tokens_by_id)
    for row in rows:
        token_counts = np.array([counts[token] for token in tokens_by_id[row.doc_id]])
        assert row[1:5] == (
            row.doc_id in holdout_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 1) / (total + len(counts) + 1)).sum(), rel=1e-12
        )
    assert (
        np.mean([row.base_score < row.score < 0 for row in rows if row.held_out]) > 0.8
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = BloomLanguageModel.fit(make_dirty_documents(spark, {}))
    docs = make_dirty_documents(spark, dict.fromkeys(range(3), "two words"))
    assert model.score(make_dirty_documents(spark, {})).collect() == []
    for max_passes in (0, 1):
        assert {
            row[1:] for row in model.score(docs, max_passes=max_passes).collect()
        } == {(3, 0, 0.0, 0.0)}
