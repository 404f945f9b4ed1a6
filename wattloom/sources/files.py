"""File utilities for any Hadoop file system, covering operations that Spark's readers and writers lack."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MAX_OPEN_FILES = 16


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_last_filename(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """Return the lexicographically last filename with the prefix, or None. Relies on Hadoop sorting the matches."""
    fs, pattern = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{prefix}*")
    matches = fs.globStatus(pattern)
    return matches[-1].getPath().getName() if matches else None


def names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    fs, pattern = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{prefix}*")
    return [match.getPath().getName() for match in fs.globStatus(pattern) or ()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str | None]:
    """Read only the first non-blank line of each file (None if absent), decompressing based on the file extension."""
    java_io = spark._jvm.java.io
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )

    def read_first_line(path: str) -> str | None:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        codec = codec_factory.getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        decompressed = stream if codec is None else codec.createInputStream(stream)
        with closing(
            java_io.BufferedReader(java_io.InputStreamReader(decompressed, "UTF-8"))
        ) as reader:
            return next(
                (
                    line.lstrip("\ufeff")
                    for line in iter(reader.readLine, None)
                    if line.strip()
                ),
                None,
            )

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return list(pool.map(read_first_line, paths))


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, which appears atomically even on an object store. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


class TemporaryFolder:
    """A randomly named temporary folder, deleted on ``release`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._made = _resolve_hadoop_path(spark, self.path)
        if self._system.exists(self._made):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def release(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
