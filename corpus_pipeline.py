"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is written to the shared checkpoint directory and read back by the next, so losing an executor
recomputes at most part of one stage. All stages but the last return ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars`` and ignore other columns. Every stage drops rows with a null ID, deduplicates by ID, passes through
nulls in ``lang``, ``source`` and ``n_chars``, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wattloom.llm.corpus import deduplicate_documents, broadcast_if_small
from wattloom.llm.decontamination import find_leaks
from wattloom.llm.jaccard_join import near_duplicate_groups
from wattloom.llm.line_dedup import drop_boilerplate
from wattloom.llm.packing import pack_pieces
from wattloom.llm.quality_classifier import QualityClassifier
from wattloom.llm.queries import BOILERPLATE_RULE, SEQUENCE_TOKENS
from wattloom.llm.tokens import tokenize_into_pieces
from wattloom.runtime import intermediates, materialize
from wattloom.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return deduplicate_documents(docs, *DOCUMENT_COLUMNS).join(
        broadcast_if_small(excluded_docs.select("doc_id")), "doc_id", "left_anti"
    )


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on weak labels from this corpus. Texts with no words are dropped."""
    rejected_docs = QualityClassifier.fit(docs).score(docs).where("NOT kept")
    return _exclude_documents(docs, materialize(rejected_docs, "rejected"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. All documents are kept, even if left empty.

    Identical texts within a source count once. Otherwise a large group of duplicates would be emptied before the
    next stage could keep one of them.
    """
    cleaned_docs = drop_boilerplate(
        deduplicate_documents(docs, *DOCUMENT_COLUMNS),
        "source",
        copies_once=True,
        **BOILERPLATE_RULE,
    )
    return cleaned_docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group.

    The threshold is 80% Jaccard similarity over five-word shingles. Texts with no words are all kept.
    """
    return _exclude_documents(
        docs, near_duplicate_groups(docs).where("doc_id != component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Texts with no words are kept."""
    return _exclude_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's 16-bit token ``ids``, sequence and offset. A null text yields only the end token."""
    return pack_pieces(
        tokenize_into_pieces(docs, SEQUENCE_TOKENS, id_bytes=2), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_prose),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_stage_name, final_stage) = STAGES
    with intermediates(spark, "corpus-pipeline") as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
