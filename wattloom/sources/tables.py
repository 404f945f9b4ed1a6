"""Read and write tables stored as ``<folder>/<name>.parquet``. The two feeds can also be read from ``<folder>/<name>.csv``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.timestamps import utc_year
from wattloom.operators.rows import YEAR
from wattloom.runtime import run_concurrently, write_parquet
from wattloom.schema import FACT_TABLES, PRIMARY_KEYS, TABLE_SCHEMAS, TS
from wattloom.sources import files
from wattloom.sources.feed_files import read_energy_csv, read_weather_csv
from wattloom.sources.versions import current_version, publish

_CSV_READERS = {"energy_feed": read_energy_csv, "weather_feed": read_weather_csv}
_YEAR_PARTITIONED_TABLES = (*FACT_TABLES, "hourly_records")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a plain or versioned folder. Fails if the table or a required column is missing."""
    return _read_table_version(spark, current_version(spark, folder), name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same version of the folder."""
    version = current_version(spark, folder)
    return run_concurrently(
        spark, [partial(_read_table_version, spark, version, name) for name in names]
    )


def _read_table_version(spark: SparkSession, version: str, name: str) -> DataFrame:
    if files.exists(spark, f"{version}/{name}.parquet"):
        df = spark.read.parquet(f"{version}/{name}.parquet")
    elif name in _CSV_READERS and files.exists(spark, f"{version}/{name}.csv"):
        df = _CSV_READERS[name](spark, f"{version}/{name}.csv")
    else:
        raise FileNotFoundError(f"There is no table {name} in {version}")
    missing_columns = (
        [column for column in TABLE_SCHEMAS[name].names if column not in df.columns]
        if name in TABLE_SCHEMAS
        else []
    )
    if missing_columns:
        raise ValueError(
            f"Table {name} in {version} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def write_table(df: DataFrame, version: str, name: str) -> DataFrame:
    """Write a new table and return a DataFrame backed by the written files.

    Large tables are partitioned by year and sorted by primary key within each file, so that queries
    filtering on time or zone can skip most of the data.
    """
    spark = df.sparkSession
    path = f"{version}/{name}.parquet"
    if name not in _YEAR_PARTITIONED_TABLES:
        write_parquet(df, path)
        return spark.read.schema(df.schema).parquet(path)
    with_year_df = df.withColumn(YEAR, utc_year(col(TS)))
    write_parquet(
        with_year_df.sortWithinPartitions(YEAR, *PRIMARY_KEYS[name]), path, [YEAR]
    )
    if files.find_last_filename(spark, path, YEAR) is None:
        # An empty partitioned write produces no data files, so add a placeholder to preserve the schema for readers.
        write_parquet(
            spark.createDataFrame([], df.drop(YEAR).schema), f"{path}/{YEAR}=0"
        )
    return spark.read.schema(with_year_df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], version: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return DataFrames backed by the written files."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, [partial(write_table, df, version, name) for name, df in tables.items()]
    )
    return dict(zip(tables, written_dfs, strict=True))


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Atomically replace a folder's contents by publishing the tables as a new version."""
    with publish(next(iter(tables.values())).sparkSession, folder) as version:
        return write_tables(tables, version)
