"""Jobs that ingest raw feed files and saved API responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wattloom.operators.cleaning import (
    parse_energy_readings,
    build_energy_series,
    parse_weather_readings,
    with_parsed_time,
)
from wattloom.operators.quarantine import (
    filter_valid_rows,
    to_quarantine_rows,
    quarantine_unparseable_rows,
)
from wattloom.operators.relational import city_dimension, source_dimension
from wattloom.operators.rows import drop_null, union_all, union_with_label
from wattloom.operators.series import Series, with_row_number
from wattloom.runtime import intermediates, materialize
from wattloom.schema import (
    CITY,
    PARSE_ERROR,
    ENERGY_MEASURES,
    RAW_WEATHER_MEASURES,
    REASON,
    SEQ,
    SPANISH_CITIES,
    TS,
    ZONE,
)
from wattloom.sources.feed_files import (
    drop_malformed_rows,
    read_energy_csv,
    read_weather_csv,
)
from wattloom.sources.history import parse_history, unusable_answers
from wattloom.sources.tables import publish_tables, read_table


def ingest_energy_csv(
    spark: SparkSession,
    source: str,
    output: str,
    source_headers: Mapping[str, str] | None = None,
    zone_id: int | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Parse energy CSV files with headers into typed UTC ``readings``. Unparseable rows go to ``quarantine``.

    With ``multi_line=False``, fields cannot contain line breaks, and a large file with ``ingest_seq`` is read
    in parallel.
    """
    raw_rows = read_energy_csv(spark, source, source_headers, zone_id, multi_line)
    feed = materialize(with_parsed_time(raw_rows, "energy_feed"), "energy-lines")
    tables = {
        "readings": drop_null(parse_energy_readings(feed), [TS]),
        "quarantine": quarantine_unparseable_rows(feed, "energy_feed"),
    }
    return publish_tables(tables, output)["readings"]


def ingest_weather_csv(
    spark: SparkSession,
    source: str,
    output: str,
    zone_id: int | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Parse weather CSV files with headers into typed ``readings``.

    Rows that are malformed or lack a valid timestamp go to ``quarantine``. ``record_no`` numbers all records of
    a zone in file order and is the tiebreaker for downstream deduplication.
    """
    raw_rows = read_weather_csv(spark, source, zone_id, multi_line)
    feed = materialize(with_parsed_time(raw_rows, "weather_feed"), "weather-lines")
    measures = [*RAW_WEATHER_MEASURES, "wind_deg"]
    rows_with_zone = parse_weather_readings(feed, measures).where(col(ZONE).isNotNull())
    numbered = with_row_number(
        Series.of(rows_with_zone, [ZONE], [SEQ]), "record_no"
    ).rows
    readings = numbered.where(col(TS).isNotNull()).select(
        ZONE, "record_no", TS, CITY, *measures
    )
    tables = {
        "readings": readings,
        "quarantine": quarantine_unparseable_rows(feed, "weather_feed"),
    }
    return publish_tables(tables, output)["readings"]


def import_deliveries(
    spark: SparkSession,
    energy_source: str,
    weather_source: str,
    output: str,
    zone_id: int | None = None,
    cities: Mapping[str, tuple[float, float]] = SPANISH_CITIES,
    multi_line: bool = True,
) -> DataFrame:
    """Import raw CSV files and publish both feeds and both dimension tables as input for all other jobs.

    Malformed rows go to ``quarantine``. Returns the row count of each table.
    """
    with intermediates(spark, "delivered-lines") as store:
        feeds = {
            "energy_feed": store(
                read_energy_csv(spark, energy_source, None, zone_id, multi_line)
            ),
            "weather_feed": store(
                read_weather_csv(spark, weather_source, zone_id, multi_line)
            ),
        }
        malformed = [
            to_quarantine_rows(feed.withColumnRenamed(PARSE_ERROR, REASON), name)
            for name, feed in feeds.items()
        ]
        tables = {name: drop_malformed_rows(feed) for name, feed in feeds.items()} | {
            "cities": city_dimension(spark, cities),
            "generation_sources": source_dimension(spark),
            "quarantine": union_all(malformed),
        }
        written = publish_tables(tables, output)
    row_counts = {
        name: table.agg(count("*").alias("n_rows")) for name, table in written.items()
    }
    return union_with_label(row_counts, "table_name")


def ingest_history(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse ``history_responses`` into typed ``records``. Invalid payloads and elements go to ``quarantine``."""
    parsed = materialize(
        parse_history(read_table(spark, source, "history_responses")), "history"
    )
    quarantine = unusable_answers(parsed)
    return publish_tables(
        {
            "records": filter_valid_rows(parsed).drop("raw_text"),
            "quarantine": quarantine,
        },
        output,
    )["records"]


def sort_series(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish the energy feed as ``series``, with row numbers and sorted by zone and time across files."""
    numbered = with_row_number(
        build_energy_series(read_table(spark, source, "energy_feed"))
    ).rows
    rows = numbered.select(ZONE, "row_no", TS, SEQ, *ENERGY_MEASURES)
    return publish_tables({"series": rows.orderBy(ZONE, "row_no")}, output)["series"]
