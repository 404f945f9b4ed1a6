"""Quarantine rejected rows in a common schema: table name, reason, zone and the row as JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json

from wattloom.functions.text import first_matching_label, strip_name
from wattloom.functions.timestamps import is_time_text
from wattloom.operators.cleaning import PARSED_TIME
from wattloom.operators.rows import with_columns_no_pushdown
from wattloom.operators.series import IS_DUPLICATE
from wattloom.schema import CITY, PARSE_ERROR, REASON, SEQ, RAW_TIME_COLUMNS, ZONE


def to_quarantine_rows(validated_df: DataFrame, table_name: str) -> DataFrame:
    """Convert rows with a rejection ``reason`` to the quarantine schema."""
    row_json = to_json(
        struct(*validated_df.drop(REASON).columns),
        {"ignoreNullFields": "false", "timeZone": "UTC"},
    )
    rejected_df = validated_df.where(col(REASON).isNotNull())
    return rejected_df.select(
        lit(table_name).alias("table_name"), REASON, ZONE, row_json.alias("row")
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(col(REASON).isNull()).drop(REASON)


def quarantine_unparseable_rows(
    feed: DataFrame, table_name: str, city: Column | None = None
) -> DataFrame:
    """Quarantine raw rows with an unparseable timestamp or, if ``city`` is given, a null city.

    A malformed CSV line has no timestamp, so its parse error takes precedence as the reason.
    """
    is_parsed = PARSED_TIME in feed.columns
    error_conditions = {
        "bad_time": (
            col(PARSED_TIME).isNull()
            if is_parsed
            else ~is_time_text(col(RAW_TIME_COLUMNS[table_name]))
        )
    }
    if city is not None:
        error_conditions["missing_city"] = city.isNull()
    reason = (
        coalesce(PARSE_ERROR, first_matching_label(error_conditions))
        if PARSE_ERROR in feed.columns
        else first_matching_label(error_conditions)
    )
    return to_quarantine_rows(
        with_columns_no_pushdown(feed, {REASON: reason}).drop(PARSED_TIME, PARSE_ERROR),
        table_name,
    )


def quarantine_invalid_weather_keys(feed: DataFrame) -> DataFrame:
    """Quarantine raw weather rows with an unparseable timestamp or a null or blank city name."""
    return quarantine_unparseable_rows(feed, "weather_feed", strip_name(col(CITY)))


def quarantine_duplicates(
    cleaned_df: DataFrame, table_name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Quarantine the key and ``ingest_seq`` of each duplicate row. The feed must be cleaned with duplicates retained."""
    return to_quarantine_rows(
        cleaned_df.where(IS_DUPLICATE).select(
            SEQ, *key_cols, lit("duplicate_key").alias(REASON)
        ),
        table_name,
    )
