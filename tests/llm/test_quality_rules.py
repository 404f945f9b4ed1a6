from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import read_rows
from tests.llm.corpora import generate_prose, make_dirty_documents, with_edge_case_texts
from tests.llm.test_texts import plain_counts
from wattloom.llm.quality_rules import (
    Rule,
    apply_adaptive_rules,
    quartiles,
    build_quantile_sketch,
)
from wattloom.llm.queries import adaptive_quality


def test_thresholds_adapt_to_document_group(session):
    def generate_code(seed: int) -> str:
        return generate_prose(seed, 80).replace(" ", " <", 40)

    texts = with_edge_case_texts(
        [
            *(generate_prose(seed, 80) for seed in range(120)),
            *map(generate_code, range(30)),
            *[generate_code(99)] * 5,
        ]
    )
    groups = {
        doc_id: ("en", "news") if doc_id < 120 else ("xx", "code")
        for doc_id in range(150)
    }
    # The last three groups are too small to get their own thresholds.
    groups |= dict(
        enumerate(
            [
                ("en", "news"),
                ("xx", "code"),
                ("xx", None),
                ("en", "rare"),
                ("yy", "code"),
            ],
            start=150,
        )
    )

    results = {
        row.doc_id: row
        for row in apply_adaptive_rules(
            make_dirty_documents(session, texts, groups)
        ).collect()
    }
    assert results.keys() == texts.keys()
    assert all(results[doc_id].kept for doc_id in range(150))
    assert [results[doc_id].broken_rules for doc_id in range(150, 155)] == [
        ["symbols"],
        [],
        [],
        ["symbols"],
        ["symbols"],
    ]
    for doc_id, row in results.items():
        assert plain_counts(texts[doc_id]).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and not row.broken_rules)


def test_merged_sketches_approximate_overall_quartiles(spark):
    df = spark.range(1, 4001).withColumns(
        {"group": lit('["en","web"]'), "n_words": col("id") * col("id")}
    )
    rules = [Rule("length", "n_words", 0.0)]
    sketches = build_quantile_sketch(df.where("id < 700"), rules).union(
        build_quantile_sketch(df.where("id >= 700"), rules)
    )
    [(_, q1, q3)] = quartiles(sketches, 30).first().quartiles
    assert [q1, q3] == pytest.approx(
        np.quantile(np.arange(1, 4001) ** 2, [0.25, 0.75]), rel=0.011
    )


def test_adaptive_rules_agree_with_held_out_labels(spark, sample_folder):
    results = {
        row.doc_id: row for row in adaptive_quality(spark, sample_folder).collect()
    }
    labelled = [
        (label["quality"], results[label["doc_id"]])
        for label in read_rows(sample_folder, "labels")
    ]
    assert (
        np.mean(
            [row.kept for quality, row in labelled if quality and not row.base_failed]
        )
        > 0.99
    )
    assert np.mean([row.kept for quality, row in labelled if not quality]) < 0.05


def test_empty_input_returns_no_rows(spark):
    assert apply_adaptive_rules(make_dirty_documents(spark, {})).collect() == []
