"""Read raw CSV files into feed tables.

Spark maps CSV columns by position and applies one file's header to all files. This module groups files by
header, so columns are resolved by name even when layouts differ.

Every record produces a row. Malformed rows have ``damage`` and ``raw_text`` set and null timestamps and values, so
downstream jobs reject them. The error codes are ``malformed_line`` (wrong field count), ``bad_number``
(non-numeric text in a numeric column) and ``missing_key`` (no zone or sequence number).
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    shiftleft,
    struct,
    to_csv,
    trim,
    when,
)

from wattloom.functions.text import any_of, first_matching_label
from wattloom.operators.rows import union_all
from wattloom.operators.skew import join_lookup
from wattloom.runtime import create_small_dataframe
from wattloom.schema import (
    PARSE_ERROR,
    GENERATION_SOURCES,
    PUBLISHED_FORECASTS,
    RAW_TEXT,
    SEQ,
    TABLE_SCHEMAS,
    ZONE,
)
from wattloom.sources.files import read_first_lines, escape_glob

# Quoted fields escape quotes by doubling them and may contain line breaks. Backslashes are literal.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_POSITION_BITS = 33
_MALFORMED = "_malformed"


def energy_headers(source_headers: Mapping[str, str] | None = None) -> dict[str, str]:
    """Return CSV header overrides by feed column. Other headers are the column name with spaces for underscores."""
    source_headers = source_headers or {
        source.name: source.csv_header for source in GENERATION_SOURCES
    }
    return {"time_iso": "time"} | {
        f"generation_{name}": header for name, header in source_headers.items()
    }


def read_energy_csv(
    spark: SparkSession,
    path: str,
    source_headers: Mapping[str, str] | None = None,
    zone_id: int | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read energy CSV files with headers into an ``energy_feed`` table. Missing published forecasts are null.

    ``zone_id`` is the default for files without a zone column. Pass ``multi_line=False`` to split files across
    tasks if they have ``ingest_seq`` and no line breaks within fields.
    """
    forecast_cols = [forecast_col for forecast_col, _ in PUBLISHED_FORECASTS.values()]
    return _read_feed(
        spark,
        path,
        "energy_feed",
        energy_headers(source_headers),
        forecast_cols,
        zone_id,
        multi_line,
    )


def read_weather_csv(
    spark: SparkSession, path: str, zone_id: int | None = None, multi_line: bool = True
) -> DataFrame:
    """Read weather CSV files into a ``weather_feed`` table, omitting description columns. See ``read_energy_csv``."""
    return _read_feed(
        spark,
        path,
        "weather_feed",
        {"temp_k": "temp"},
        ["wind_deg"],
        zone_id,
        multi_line,
    )


def _read_feed(
    spark: SparkSession,
    path: str,
    table_name: str,
    header_map: Mapping[str, str],
    optional_cols: list[str],
    zone_id: int | None,
    multi_line: bool,
) -> DataFrame:
    col_types = dict.fromkeys(
        TABLE_SCHEMAS[table_name].names + optional_cols, "double"
    ) | {
        field.name: field.dataType.simpleString() for field in TABLE_SCHEMAS[table_name]
    }
    files_by_header = _group_files_by_header(spark, path)
    if not files_by_header:
        raise FileNotFoundError(f"There are no CSV files with a header in {path}")
    ordered_files = sorted(file for group in files_by_header.values() for file in group)
    file_index_df = create_small_dataframe(
        spark, enumerate(ordered_files), "_file_no long, _file string"
    )

    def read_file_group(header: tuple[str, ...], paths: list[str]) -> DataFrame:
        raw_cols = {
            name: _find_column(header, header_map.get(name, name), name)
            for name in col_types
        }
        defaults = {SEQ: lit(None), **dict.fromkeys(optional_cols, lit(None))}
        if zone_id is not None:
            defaults[ZONE] = lit(zone_id)
        missing_headers = [
            header_map.get(name, name)
            for name, col in raw_cols.items()
            if col is None and name not in defaults
        ]
        if missing_headers:
            raise ValueError(
                f"{paths[0]} lacks the headers {', '.join(missing_headers)}"
            )
        needs_ingest_seq = raw_cols[SEQ] is None
        raw_df = _read_raw_csv(
            spark, paths, len(header), multi_line or needs_ingest_seq
        )
        if needs_ingest_seq:
            raw_df, defaults[SEQ] = _with_ingest_seq(raw_df, file_index_df), F.col(SEQ)
        present_cols = {name: col for name, col in raw_cols.items() if col is not None}
        typed_cols = {
            name: (defaults | present_cols)[name].try_cast(data_type)
            for name, data_type in col_types.items()
        }
        return _flag_malformed_rows(raw_df, len(header), present_cols, typed_cols)

    return union_all(
        read_file_group(header, paths) for header, paths in files_by_header.items()
    )


def _read_raw_csv(
    spark: SparkSession, paths: list[str], n_fields: int, multi_line: bool
) -> DataFrame:
    """Read fields as string columns ``c0``, ``c1``, etc. Column pruning is off so Spark detects wrong field counts."""
    fields_ddl = ", ".join(f"c{index} string" for index in range(n_fields))
    reader = spark.read.schema(f"{fields_ddl}, {_MALFORMED} string").option(
        "columnPruning", False
    )
    escaped_paths = [escape_glob(unquote(file)) for file in paths]
    return reader.csv(
        escaped_paths,
        multiLine=multi_line,
        columnNameOfCorruptRecord=_MALFORMED,
        **CSV_DIALECT,
    )


def _flag_malformed_rows(
    raw_df: DataFrame,
    n_fields: int,
    raw_cols: Mapping[str, Column],
    typed_cols: Mapping[str, Column],
) -> DataFrame:
    error_conditions = {
        "malformed_line": F.col(_MALFORMED).isNotNull(),
        "bad_number": any_of(
            F.col(name).isNull() & (trim(raw_col) != "")
            for name, raw_col in raw_cols.items()
        ),
        "missing_key": F.col(SEQ).isNull() | F.col(ZONE).isNull(),
    }
    csv_options = {name: str(value) for name, value in CSV_DIALECT.items()}
    raw_line = coalesce(
        _MALFORMED,
        to_csv(struct(*[f"c{index}" for index in range(n_fields)]), csv_options),
    )
    is_valid = F.col(PARSE_ERROR).isNull()
    output_cols = [
        F.col(name) if name in (SEQ, ZONE) else when(is_valid, F.col(name)).alias(name)
        for name in typed_cols
    ]
    flagged_df = raw_df.withColumns(typed_cols).withColumn(
        PARSE_ERROR, first_matching_label(error_conditions)
    )
    return flagged_df.select(
        *output_cols, PARSE_ERROR, when(~is_valid, raw_line).alias(RAW_TEXT)
    )


def drop_malformed_rows(feed_df: DataFrame) -> DataFrame:
    return feed_df.where(F.col(PARSE_ERROR).isNull()).drop(PARSE_ERROR, RAW_TEXT)


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the input files that Spark lists by their header row, skipping empty files."""
    input_files = sorted(spark.read.text(path).inputFiles())
    files_by_header: dict[tuple[str, ...], list[str]] = {}
    for file, line in zip(
        input_files,
        read_first_lines(spark, list(map(unquote, input_files))),
        strict=True,
    ):
        if line is not None:
            files_by_header.setdefault(tuple(next(csv.reader([line]))), []).append(file)
    return files_by_header


def _find_column(header: tuple[str, ...], csv_name: str, name: str) -> Column | None:
    for candidate in (csv_name, name.replace("_", " "), name):
        if candidate in header:
            return F.col(f"c{header.index(candidate)}")
    return None


def _with_ingest_seq(raw_df: DataFrame, file_index_df: DataFrame) -> DataFrame:
    """Add an ``ingest_seq`` column that orders rows by file path, then by position within the file.

    Each file is read sequentially by one task, and the low bits of ``monotonically_increasing_id`` hold the
    row number within that task's partition.
    """
    position = monotonically_increasing_id() % (1 << _POSITION_BITS)
    df = raw_df.select(
        "*", F.col("_metadata.file_path").alias("_file"), position.alias("_position")
    )
    # Normalize the join key: a URI without a host is file:///x in the file listing but file:/x in the scan.
    normalized_path = {"_file": regexp_replace("_file", "^([^/]*:)///", "$1/")}
    joined_df = join_lookup(
        df.withColumns(normalized_path),
        file_index_df.withColumns(normalized_path),
        ["_file"],
        "left",
    )
    return joined_df.withColumn(
        SEQ, shiftleft("_file_no", _POSITION_BITS) + F.col("_position")
    )
