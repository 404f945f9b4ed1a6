"""Spark runtime utilities for shared scratch storage, task serialization and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wattloom
from wattloom.sources.files import TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# The only session settings this library overrides. Spark cannot set them per write or per expression.
SESSION_SETTINGS = {
    # The default, INT96, has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value for duplicate JSON keys. By default, Spark rejects such objects.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Arrow batches are held off-heap in both the JVM and the Python worker. The default limit is 64 MiB.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}

Result = TypeVar("Result")
Store = Callable[[DataFrame], DataFrame]


def configure(spark: SparkSession) -> None:
    """Apply ``SESSION_SETTINGS``. They are not reverted, because returned DataFrames are evaluated lazily."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="wattloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, get_checkpoint_root(spark), label).path


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Write a DataFrame as Parquet. The path must not already exist."""
    configure(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(path)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage so it is not recomputed, even after executor loss."""
    return _write_and_read_back(
        df, f"{create_scratch_folder(df.sparkSession, label)}/rows"
    )


@contextmanager
def intermediates(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a scoped ``materialize`` whose files are deleted on exit. Its DataFrames must not be used afterwards."""
    temp_folder = TemporaryFolder(spark, get_checkpoint_root(spark), label)
    try:
        yield lambda df: _write_and_read_back(
            df, f"{temp_folder.path}/{uuid.uuid4().hex}"
        )
    finally:
        temp_folder.release()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted parameters. Arrow avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block, unless already cached. Lost partitions are recomputed."""
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return a task count large enough to use every core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM, where MLlib assembles its models."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def task_heap_bytes(spark: SparkSession) -> int:
    """Return the JVM heap available per task. If executor cores are unset, assume one executor has all cores."""
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        return get_driver_heap_bytes(spark) // sc.defaultParallelism
    conf = sc._jsc.getConf()
    executor_cores = conf.getInt("spark.executor.cores", sc.defaultParallelism)
    return (conf.getSizeAsMb("spark.executor.memory", "1g") << 20) // executor_cores


def ship_task_code() -> None:
    """Register this package to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(wattloom)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
