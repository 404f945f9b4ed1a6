from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.comparison import read_rows
from tests.llm.corpora import (
    generate_prose,
    make_dirty_documents,
    with_edge_case_texts,
    split_words,
)
from wattloom.llm import quality_classifier
from wattloom.llm.quality_classifier import QualityClassifier
from wattloom.llm.weak_labels import ABSTAIN, LABELLING_FUNCTIONS, LabelModel
from wattloom.sources.tables import read_table


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.97, 0.9, 0.65, 0.6, 0.6])
    y_true = (rng.random((50_000, 1)) < 0.7).astype(int)
    votes = np.where(rng.random((50_000, 5)) < accuracies, y_true, 1 - y_true)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    patterns = (votes * 3 ** np.arange(5)).sum(axis=1)

    model = LabelModel.fit(Counter(patterns.tolist()), 5)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert (
        np.mean((model.posterior(patterns) > 0.5) == y_true[:, 0])
        > np.mean(majority_vote == y_true[:, 0]) + 0.03
    )


def test_classifier_is_accurate_on_held_out_documents(spark, sample_folder):
    docs = read_table(spark, sample_folder, "documents")
    labels = read_rows(sample_folder, "labels")
    classifier = QualityClassifier.fit(
        docs.join(read_table(spark, sample_folder, "labels"), "doc_id", "left_anti")
    )
    predictions = {row.doc_id: row.kept for row in classifier.score(docs).collect()}
    assert (
        np.mean([predictions[label["doc_id"]] for label in labels if label["quality"]])
        > 0.985
    )
    assert (
        np.mean(
            [predictions[label["doc_id"]] for label in labels if not label["quality"]]
        )
        < 0.05
    )
    assert classifier.accuracies.keys() == {
        labelling_fn.name for labelling_fn in LABELLING_FUNCTIONS
    }


def test_keeps_clean_corpus_and_caps_training_sample(spark, monkeypatch):
    sample_sizes = []
    fit_scorer = quality_classifier._fit_scorer
    monkeypatch.setattr(
        quality_classifier,
        "_fit_scorer",
        lambda df: sample_sizes.append(df.count()) or fit_scorer(df),
    )
    texts = with_edge_case_texts(
        [generate_prose(seed % 150, 40 + seed % 150) for seed in range(200)]
    )
    docs = make_dirty_documents(spark, texts)

    results = {
        row.doc_id: row
        for row in QualityClassifier.fit(docs, max_examples=120).score(docs).collect()
    }
    assert sample_sizes == [120] and results.keys() == texts.keys()
    assert all(results[doc_id].kept for doc_id in range(200))
    assert all(0 <= row.score <= 1 for row in results.values())
    assert {
        results[doc_id][1:] for doc_id in texts if not split_words(texts[doc_id])
    } == {(0.0, False)}


def test_empty_training_set_gives_neutral_scores(spark):
    classifier = QualityClassifier.fit(make_dirty_documents(spark, {}))
    assert classifier.score(make_dirty_documents(spark, {})).collect() == []
    assert {
        row.score
        for row in classifier.score(
            make_dirty_documents(spark, dict.fromkeys(range(3), "word"))
        ).collect()
    } == {0.5}
