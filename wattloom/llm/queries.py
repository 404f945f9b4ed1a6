"""Queries that run each operator with its production settings on a full table from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from wattloom.llm.chunk_dedup import deduplicate_passages
from wattloom.llm.decontamination import find_leaks, flag_leaks
from wattloom.llm.jaccard_join import near_duplicate_groups
from wattloom.llm.language_model import BloomLanguageModel
from wattloom.llm.line_dedup import drop_boilerplate, extract_host, html_to_text
from wattloom.llm.packing import pack_pieces
from wattloom.llm.quality_classifier import QualityClassifier
from wattloom.llm.quality_rules import apply_adaptive_rules
from wattloom.llm.sharding import shard_by_bytes
from wattloom.llm.tokens import tokenize_into_pieces
from wattloom.sources.tables import read_table, read_tables

SEQUENCE_TOKENS = 1024
N_SHARDS = 40

# The ratio is low because a site rotates its menus, advertisements and footers.
BOILERPLATE_RULE = {"max_ratio": 0.02, "min_pages": 3}


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with previously seen passages removed, along with the removed spans."""
    return deduplicate_passages(read_table(spark, folder, "documents"))


def adaptive_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and quality check results, using thresholds for its language and source."""
    results = apply_adaptive_rules(read_table(spark, folder, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "broken_rules")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs, benchmark = read_tables(spark, folder, "documents", "benchmark")
    return flag_leaks(docs, find_leaks(docs, benchmark))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def weak_label_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's score and ``kept`` flag from a weakly supervised classifier trained on this corpus."""
    docs = read_table(spark, folder, "documents")
    return QualityClassifier.fit(docs).score(docs)


def packing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, folder, "documents"), SEQUENCE_TOKENS
    )
    piece_metadata = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(piece_metadata, SEQUENCE_TOKENS)


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's text, dropping lines found on more than 2% of its host's pages and on at least three."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        html_to_text(col("html")).alias("text"),
    )
    return drop_boilerplate(texts, "host", **BOILERPLATE_RULE)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with 1/7 of the documents held out."""
    docs = read_table(spark, folder, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = BloomLanguageModel.fit(docs.where(~held_out))
    train_tokens = lit(model.totals.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in 40 shards of nearly equal byte size, with a post-shuffle text checksum."""
    return shard_by_bytes(read_table(spark, folder, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
