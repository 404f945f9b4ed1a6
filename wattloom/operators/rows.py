"""Row selection and reshaping helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, min_by, row_number, struct
from pyspark.sql.types import DataType

from wattloom.functions.timestamps import timestamp_literal, utc_year
from wattloom.schema import TS

YEAR = "year"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown. Use for expensive expressions filtered on later.

    Spark pushes a filter below a projection by inlining the expression, so a string would be parsed
    once per reference. It does not push a filter below the generator that produced the value.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(values))).select(
        *dict.fromkeys([*df.columns, *columns])
    )


def drop_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given computed columns."""
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return with_columns_no_pushdown(df, {name: col(name) for name in columns}).where(
        not_null_sql
    )


def cast_by_type(
    df: DataFrame,
    source_type: DataType,
    target_type: DataType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast every column of ``source_type`` to ``target_type``, except those in ``keep``."""
    matching_cols = [
        field.name
        for field in df.schema
        if field.dataType == source_type and field.name not in keep
    ]
    return df.withColumns({name: col(name).cast(target_type) for name in matching_cols})


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col`` if given.

    For limits up to 1,000, Spark applies the group limit before the shuffle, so skewed groups are safe.
    """
    row_number_col = rank_col or "_rank"
    ranked = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(row_number_col) <= limit).drop("_rank")


def first_per_key(df: DataFrame, keys: Sequence[str], arrival_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``arrival_col``, which must be unique.

    Partial aggregation merges duplicates before the shuffle.
    """
    first_values = [
        min_by(name, arrival_col).alias(name)
        for name in df.columns
        if name not in (*keys, arrival_col)
    ]
    return df.groupBy(*keys).agg(F.min(arrival_col).alias(arrival_col), *first_values)


def filter_iso_time_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Return the rows between two ISO timestamp strings, inclusive."""
    return filter_time_range(df, timestamp_literal(start), timestamp_literal(end))


def filter_time_range(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the rows between two constant timestamps, inclusive. Prunes the year partitions of a stored table."""
    if YEAR in df.columns:
        df = df.where(col(YEAR).between(utc_year(start), utc_year(end)))
    return df.where(col(TS).between(start, end))
