"""Quality rules with thresholds learned per language and source.

Each metric is summarised per group in a logarithmic quantile sketch (Masson, Rim and Lee, "DDSketch", 2019).
Sketches merge by adding bucket counts, so the thresholds do not depend on partitioning, and a large source
shuffles no more data than a small one. Each threshold is a multiple of the interquartile range (IQR) beyond the
group's quartile; unlike a fixed percentile, it rejects nothing from a group without outliers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    expr,
    from_json,
    greatest,
    lit,
    log,
    min_by,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from wattloom.llm.corpus import deduplicate_documents, skew_aware_left_join
from wattloom.llm.signals import TextSignals
from wattloom.llm.texts import batch_to_columns, map_texts
from wattloom.runtime import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_BUCKET_RATIO = 1.02
_MIN_SKETCH_VALUE = 1e-6


class Rule(NamedTuple):
    """A quality rule. ``measure`` is a SQL expression over ``COUNT_COLUMNS``; ``least_spread`` is a floor on the IQR."""

    name: str
    measure: str
    least_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars / n_words", 0.8, two_sided=True),
    Rule("symbols", "n_symbols / n_words", 0.03),
    Rule("capitals", "n_capitals / word_chars", 0.06),
    Rule("duplicate_lines", "n_dup_lines / n_words", 0.01),
    Rule("repetition", "n_repeat_words / n_words", 0.06),
)


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``group`` (language and source as a JSON array) and ``COUNT_COLUMNS`` for each full text."""

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            signals = TextSignals(batch["text"])
            yield batch_to_columns(batch) | {
                name: getattr(signals, name)() for name in COUNT_COLUMNS
            }

    group_key = to_json(array(col("lang").cast("string"), col("source").cast("string")))
    keyed_docs = deduplicate_documents(docs, "lang", "source").select(
        "doc_id", "text", group_key.alias("group")
    )
    return map_texts(
        keyed_docs,
        compute_counts,
        "doc_id long, group string, "
        + ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )


def build_quantile_sketch(
    doc_stats: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the document ``count`` per ``group``, ``rule`` and ``bucket``, excluding documents without words.

    Two sketches can be merged with a union. Each bucket has a relative width of 2%.
    """
    buckets = [
        F.round(
            log(_BUCKET_RATIO, greatest(expr(rule.measure), lit(_MIN_SKETCH_VALUE)))
        ).cast("int")
        for rule in rules
    ]
    entries = doc_stats.where("n_words > 0").select(
        "group", posexplode(array(*buckets)).alias("rule", "bucket")
    )
    return entries.groupBy("group", "rule", "bucket").count()


def _fallback_scopes() -> Column:
    """Explode a group into its fallback scopes, most specific first: the group, its language and the whole corpus."""
    language = to_json(F.slice(from_json("group", "array<string>"), 1, 1))
    return posexplode(array("group", language, lit("[]"))).alias("breadth", "scope")


def quartiles(sketches: DataFrame, min_documents: int) -> DataFrame:
    """Return each ``group`` with its lower and upper ``quartiles`` for every rule.

    Groups smaller than ``min_documents`` fall back to the merged sketches of their language, then of the whole corpus.
    """
    merged = (
        sketches.select("*", _fallback_scopes())
        .groupBy("scope", "rule", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    window = Window.partitionBy("scope", "rule")
    cumulative_counts = merged.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("bucket")),
            "total": F.sum("count").over(window),
        }
    )

    def estimate_quantile(q: float) -> Column:
        return F.pow(
            _BUCKET_RATIO,
            F.min(when(col("reached") >= q * col("total"), col("bucket"))),
        )

    scope_quartiles = (
        cumulative_counts.where(
            (col("total") >= min_documents) | (col("scope") == "[]")
        )
        .groupBy("scope", "rule")
        .agg(
            estimate_quantile(0.25).alias("lower"),
            estimate_quantile(0.75).alias("upper"),
        )
        .groupBy("scope")
        .agg(
            sort_array(collect_list(struct("rule", "lower", "upper"))).alias(
                "quartiles"
            )
        )
    )
    candidates = (
        sketches.select("group")
        .distinct()
        .select("group", _fallback_scopes())
        .join(scope_quartiles, "scope")
    )
    return candidates.groupBy("group").agg(
        min_by("quartiles", "breadth").alias("quartiles")
    )


def _violates_rule(rule: Rule, rule_quartiles: Column, iqr_multiplier: float) -> Column:
    value = expr(rule.measure)
    margin = iqr_multiplier * greatest(
        rule_quartiles["upper"] - rule_quartiles["lower"], lit(rule.least_spread)
    )
    return (value > rule_quartiles["upper"] + margin) | (
        lit(rule.two_sided) & (value < rule_quartiles["lower"] - margin)
    )


def apply_adaptive_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Check documents (``doc_id``, ``text``, ``lang``, ``source``) against thresholds for their language and source.

    Returns ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``broken_rules``. A text fails the base
    check if it has fewer than 10 words or more than 20% of its words are in repeated n-grams. It violates a rule
    if the metric is more than ``iqr_multiplier`` IQRs beyond its group's quartile. A document is kept if it passes
    the base check and every rule.

    Null or empty texts have zero counts and fail the base check. A null language or source is grouped like any
    other value. Duplicate texts count separately. For null ids, duplicate ids and extra columns, see
    ``corpus.deduplicate_documents``.
    """
    doc_stats = materialize(measure(docs), "quality-counts")
    group_quartiles = materialize(
        quartiles(build_quantile_sketch(doc_stats, rules), min_documents),
        "quality-limits",
    )
    joined = skew_aware_left_join(
        doc_stats,
        group_quartiles,
        "group",
        octet_length("group") + 40 * len(rules),
        col("doc_id"),
    )
    violations = [
        when(_violates_rule(rule, col("quartiles")[i], iqr_multiplier), rule.name)
        for i, rule in enumerate(rules)
    ]
    violated_rules = when(
        col("n_words") > 0, array_compact(array(*violations))
    ).otherwise(array())
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    return joined.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (size(violated_rules) == 0)).alias("kept"),
        violated_rules.alias("broken_rules"),
    )
