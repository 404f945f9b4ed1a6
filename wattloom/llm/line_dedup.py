"""Remove boilerplate lines repeated across a site's pages, such as menus and footers. Runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    map_from_entries,
    map_values,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    to_json,
    transform,
    trim,
    try_element_at,
    xxhash64,
)

from wattloom.llm.corpus import skew_aware_left_join, unique_column_name
from wattloom.runtime import intermediates, materialize

# Non-rendered markup, block-level tags that start a new line, and entities that escape markup characters.
_HIDDEN_HTML_PATTERN = (
    r"!--.*?(?:-->|\z)|script\b.*?(?:</script\s*>|\z)|style\b.*?(?:</style\s*>|\z)"
)
_BLOCK_TAGS_PATTERN = "p|br|li|div|h[1-6]|ul|ol|nav|article|section|aside|header|footer|title|table|tr|pre|blockquote|hr"
_HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&amp;": "&"}

_N_DIGEST_BUCKETS = 256


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL without user info or port, or null if there is no host."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def html_to_text(html: Column) -> Column:
    """Extract visible text with one line per block element, since line breaks in HTML source are not meaningful."""
    blocks_only = regexp_replace(
        html,
        rf"<(?is:{_HIDDEN_HTML_PATTERN}|(?!/?(?:{_BLOCK_TAGS_PATTERN})\b)[a-z/!][^<>]*+>)",
        "",
    )
    text = btrim(
        regexp_replace(
            blocks_only, r"<[A-Za-z/][^<>]*+>(?:\s*+<[A-Za-z/][^<>]*+>)*+", "\n"
        ),
        lit("\n"),
    )
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def _hash_line(line: Column) -> Column:
    return xxhash64(trim(line))


def find_boilerplate(
    pages: DataFrame, site: Column, max_ratio: float, min_pages: int, copies_once: bool
) -> DataFrame:
    """Return each ``site`` with its boilerplate line digests, hash-bucketed for fast lookup in the ``shelves`` map.

    A boilerplate line appears on more than ``max_ratio`` of a site's pages, so the number of digests per site is
    bounded by its mean lines per page divided by that ratio, regardless of its page count.
    """
    pages_with_site = pages.select(site.alias("site"), "text").where(col("site") != "")
    digests = array_distinct(transform(split("text", "\n"), _hash_line))
    with intermediates(pages.sparkSession, "site-totals") as store:
        if copies_once:
            # Deduplicate pages by digest to avoid shuffling the text.
            pages_with_site = store(
                pages_with_site.select(
                    "site", xxhash64("text").alias("whole"), digests.alias("digests")
                ).distinct()
            )
            digests = col("digests")
        site_totals = store(
            pages_with_site.groupBy("site").agg(count("*").alias("site_pages"))
        )
        frequent_lines = (
            pages_with_site.select("site", explode(digests).alias("digest"))
            .where(col("digest") != _hash_line(lit("")))
            .groupBy("site", "digest")
            .agg(count("*").alias("line_pages"))
            .where(col("line_pages") >= min_pages)
        )
        by_site = (
            skew_aware_left_join(
                frequent_lines, site_totals, "site", octet_length("site"), col("digest")
            )
            .where(col("line_pages") / col("site_pages") > max_ratio)
            .groupBy("site", pmod("digest", lit(_N_DIGEST_BUCKETS)).alias("shelf"))
            .agg(collect_list("digest").alias("digests"))
            .groupBy("site")
            .agg(
                map_from_entries(collect_list(struct("shelf", "digests"))).alias(
                    "shelves"
                )
            )
        )
        return materialize(by_site, "boilerplate")


def drop_boilerplate(
    pages: DataFrame,
    site: str,
    max_ratio: float = 0.1,
    min_pages: int = 5,
    copies_once: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages of the same ``site``.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all their content. Lines
    are split on line feeds, trimmed of surrounding spaces for comparison, and counted at most once per page.

    Every row counts as a page, including duplicates. With ``copies_once``, identical texts within a site count as one
    page in both the line counts and the site total, so duplication alone never turns a text into boilerplate.

    Returns all input rows and columns plus ``n_lines`` and ``n_dropped_lines``, which overwrite existing columns of
    those names. Blank lines are preserved. A null text stays null and has zero lines, a page containing only
    boilerplate becomes empty, and a page with a null or empty site is unchanged.
    """
    join_key, buckets_col, lines_col, content_col = (
        unique_column_name(pages, name)
        for name in ("_site", "_shelves", "_lines", "_kept")
    )
    site_name = coalesce(col(site).cast("string"), lit(""))
    boilerplate = find_boilerplate(
        pages, site_name, max_ratio, min_pages, copies_once
    ).toDF(join_key, buckets_col)
    n_bytes = aggregate(
        map_values(buckets_col),
        octet_length(join_key),
        lambda acc, bucket: acc + 32 + 8 * size(bucket),
    )

    def is_content(line: Column) -> Column:
        bucket = try_element_at(
            buckets_col, pmod(_hash_line(line), lit(_N_DIGEST_BUCKETS))
        )
        return ~coalesce(array_contains(bucket, _hash_line(line)), lit(False))

    def count_lines(col_name: str) -> Column:
        return coalesce(array_size(col_name), lit(0)).cast("long")

    return (
        skew_aware_left_join(
            pages.withColumn(join_key, site_name),
            boilerplate,
            join_key,
            n_bytes,
            to_json(struct("*")),
        )
        .withColumn(lines_col, split("text", "\n"))
        .withColumn(content_col, F.filter(lines_col, is_content))
        .withColumns(
            {
                "text": array_join(content_col, "\n"),
                "n_lines": count_lines(lines_col),
                "n_dropped_lines": count_lines(lines_col) - count_lines(content_col),
            }
        )
        .drop(join_key, buckets_col, lines_col, content_col)
    )
