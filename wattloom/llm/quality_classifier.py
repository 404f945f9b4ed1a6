"""A weakly supervised quality classifier (Ratner et al., 2016, "Data Programming").

Labelling functions vote on every document, a label model estimates their accuracies, and its posteriors train a
logistic regression on hashed features. No hand-labelled data is needed, and the trained model also scores texts
on which the labelling functions abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wattloom.llm.corpus import deduplicate_documents
from wattloom.llm.signals import TextSignals
from wattloom.llm.texts import RaggedArray, map_texts, mix64
from wattloom.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    MAX_LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    encode_vote_patterns,
)
from wattloom.runtime import intermediates

FEATURE_BITS = 14

_MAX_SHAPE_LENGTH = 12
_REG_PARAM = 1e-5
_MAX_ITERATIONS = 40
_EXAMPLES_PER_TASK = 4_000


def hashed_features(signals: TextSignals) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's feature indices and values. A value is the square root of feature count over word count.

    Each word yields four features: the word itself, its first byte and length, its last byte, and its repetition flags.
    """
    data = signals.text.values
    starts = signals.starts
    ends = signals.ends
    word_features = (
        data[starts] | np.minimum(ends - starts, _MAX_SHAPE_LENGTH) << 8,
        data[ends - 1],
        signals.is_echo() + 2 * signals.is_repeated(),
    )
    hashes = [signals.words.values]
    hashes += [
        mix64(feature.astype(np.uint64) + (salt << 32))
        for salt, feature in enumerate(word_features, start=1)
    ]
    row_ids = signals.words.owners.view(np.uint64) << FEATURE_BITS
    keys, counts = np.unique(
        [row_ids | hashed >> (64 - FEATURE_BITS) for hashed in hashes],
        return_counts=True,
    )
    row_ids, features = np.divmod(keys.view(np.int64), 1 << FEATURE_BITS)
    bounds = np.searchsorted(row_ids, np.arange(len(signals.words.bounds)))
    return RaggedArray(features, bounds), np.sqrt(counts / signals.n_words()[row_ids])


def _to_sparse_vectors(features: RaggedArray, values: np.ndarray) -> pa.StructArray:
    """Build MLlib sparse vectors in their Arrow representation."""
    n_texts = len(features.sizes)
    offsets = features.bounds.astype(np.int32)
    arrays = [
        pa.array(np.zeros(n_texts, np.int8)),
        pa.array(np.full(n_texts, 1 << FEATURE_BITS, np.int32)),
        pa.ListArray.from_arrays(offsets, features.values.astype(np.int32)),
        pa.ListArray.from_arrays(offsets, values),
    ]
    fields = list(to_arrow_type(VectorUDT()))
    return pa.StructArray.from_arrays(
        [array.cast(field.type) for array, field in zip(arrays, fields)], fields=fields
    )


def _fit_scorer(examples: DataFrame) -> tuple[np.ndarray, float]:
    """Return the fitted weights and intercept. Each example appears in both classes, weighted by its posterior."""
    n_examples = examples.count()
    if not n_examples:
        return np.zeros(1 << FEATURE_BITS), 0.0
    soft_labels = posexplode(F.array(1 - col("posterior"), col("posterior"))).alias(
        "label", "weight"
    )
    training_data = examples.coalesce(n_examples // _EXAMPLES_PER_TASK + 1).select(
        "features", soft_labels
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM,
        maxIter=_MAX_ITERATIONS,
        standardization=False,
    )
    model = estimator.fit(training_data)
    return model.coefficients.toArray(), model.intercept


@dataclass(frozen=True)
class QualityClassifier:
    """A linear quality model, with the estimated accuracy of each labelling function."""

    weights: np.ndarray
    intercept: float
    accuracies: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_examples: int = 20_000,
    ) -> QualityClassifier:
        """Fit the label model on all documents' votes, and the classifier on a sample of at most ``max_examples``.

        Documents are sampled by a hash of the id. Texts without words are excluded, and duplicate texts count
        separately. For null ids, duplicate ids and extra columns, see ``corpus.deduplicate_documents``.
        """
        if not 1 <= len(labellers) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There must be between 1 and {MAX_LABELLING_FUNCTIONS} labellers"
            )
        docs = deduplicate_documents(docs)
        sample_key = xxhash64("doc_id")

        def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                signals = TextSignals(batch["text"])
                has_words = signals.n_words() > 0
                yield {
                    "doc_id": batch["doc_id"].filter(has_words),
                    "pattern": encode_vote_patterns(signals, labellers)[has_words],
                }

        def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                signals = TextSignals(batch["text"])
                has_words = signals.n_words() > 0
                posterior = label_model.posterior(
                    encode_vote_patterns(signals, labellers)
                )
                yield {
                    "features": _to_sparse_vectors(*hashed_features(signals)).filter(
                        has_words
                    ),
                    "posterior": posterior[has_words],
                }

        with intermediates(docs.sparkSession, "weak-labels") as store:
            votes = store(map_texts(docs, compute_votes, "doc_id long, pattern int"))
            label_model = LabelModel.fit(
                dict(votes.groupBy("pattern").count().collect()), len(labellers)
            )
            sampled_keys = (
                votes.select(sample_key.alias("draw"))
                .orderBy("draw")
                .limit(max_examples)
            )
            sample = docs.where(
                sample_key <= lit(sampled_keys.agg(F.max("draw")).first()[0])
            )
            schema = (
                StructType().add("features", VectorUDT()).add("posterior", "double")
            )
            weights, intercept = _fit_scorer(
                store(map_texts(sample, build_examples, schema))
            )
        names = [labeller.name for labeller in labellers]
        return cls(
            weights,
            intercept,
            dict(zip(names, label_model.accuracies().tolist(), strict=True)),
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability that the text is prose) and ``kept`` (``score >= threshold``).

        Null texts and texts without words score 0. If the training set was empty, all other texts score 0.5.
        """
        weights, intercept = self.weights, self.intercept

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                features, values = hashed_features(TextSignals(batch["text"]))
                margins = features.total(weights[features.values] * values) + intercept
                yield {
                    "doc_id": batch["doc_id"],
                    "score": (features.sizes > 0) * (1 + np.tanh(margins / 2)) / 2,
                }

        scored = map_texts(
            deduplicate_documents(docs), score_batches, "doc_id long, score double"
        )
        return scored.withColumn("kept", col("score") >= threshold)
