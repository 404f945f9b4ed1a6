from __future__ import annotations

import re
from itertools import product

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    generate_prose,
    make_dirty_documents,
    sliding_windows,
    with_conflicting_columns,
    with_edge_case_texts,
)
from wattloom.llm.decontamination import find_leaks, flag_leaks
from wattloom.llm.queries import benchmark_leaks
from wattloom.llm.statements import BENCHMARK_LEAKS_SQL
from wattloom.runtime import create_small_dataframe

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_shingles(text: str | None) -> set[tuple]:
    return set(sliding_windows(re.findall(r"[^\W_]+", (text or "").lower()), 5))


def test_leak_detection_matches_brute_force(session):
    items = [
        (n_words, generate_prose(n_words, n_words))
        for n_words in (5, 9, 14, 20, 21, 54, 300)
    ]
    # Cover every item prefix near the threshold, plus a full item in a long text with different case and punctuation.
    prefixes = [
        text.split()[: int(0.8 * (n_words - 4)) + offset]
        for n_words, text in items
        for offset in range(2, 7)
    ]
    texts = [
        f"{generate_prose(1000 + seed, 30)} {' '.join(prefix)} {generate_prose(2000 + seed, 30)}"
        for seed, prefix in enumerate(prefixes)
    ]
    texts = with_edge_case_texts(
        [
            *texts,
            f"{generate_prose(7, 20_000)} ({items[2][1].upper().replace(' ', ', ')})",
        ]
    )
    items += [
        items[0],
        (None, items[1][1]),
        (14, generate_prose(8, 12)),
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "echo " * 9),
    ]

    doc_shingles = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    expected = {}
    for doc_id, (item_id, text) in product(texts, items):
        item_shingles = reference_shingles(text)
        if item_shingles and 5 * len(item_shingles & doc_shingles[doc_id]) >= 4 * len(
            item_shingles
        ):
            expected[doc_id, item_id] = len(item_shingles & doc_shingles[doc_id]) / len(
                item_shingles
            )
    assert 0.8 in expected.values() and (35, 14) in expected

    docs = make_dirty_documents(session, texts)
    leaks = find_leaks(
        docs,
        with_conflicting_columns(
            create_small_dataframe(session, items, BENCHMARK_SCHEMA)
        ),
    )
    assert {
        (doc_id, item_id): containment
        for doc_id, item_id, containment in leaks.collect()
    } == expected
    flags = sorted(flag_leaks(docs, leaks).select("doc_id", "contaminated").collect())
    assert flags == [
        (doc_id, any(doc_id == contaminated_id for contaminated_id, _ in expected))
        for doc_id in sorted(texts)
    ]


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_sql(BENCHMARK_LEAKS_SQL, sample_folder)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_leaks(spark, sample_folder), expected)


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    text = generate_prose(1, 30)
    assert (
        find_leaks(
            make_dirty_documents(spark, {}),
            create_small_dataframe(spark, [(1, text)], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_dirty_documents(spark, dict.fromkeys(range(3), text)),
            create_small_dataframe(spark, [], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
