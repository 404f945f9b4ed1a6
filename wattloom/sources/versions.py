"""Versioned output folders with atomic commits.

A job writes to a new subfolder, then commits it by creating an empty marker file with the same name. Readers
use the highest-numbered marker, so an interrupted job leaves the previous version current. Nothing is renamed
or deleted, so this also works on object stores. Cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from wattloom.sources import files

MARKER_DIR = "_published"


class Version(NamedTuple):
    number: int
    path: str


def _version_prefix(number: int | None) -> str:
    return "v" if number is None else f"v{number:010d}-"


def find_version(
    spark: SparkSession, folder: str, number: int | None = None
) -> Version | None:
    """Return the committed version with the given number (the latest by default), or None if not found."""
    version_name = files.find_last_filename(
        spark, f"{folder}/{MARKER_DIR}", _version_prefix(number)
    )
    return (
        None
        if version_name is None
        else Version(
            int(version_name[1:].partition("-")[0]), f"{folder}/{version_name}"
        )
    )


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version, or the folder itself if it has none."""
    latest_version = find_version(spark, folder)
    return latest_version.path if latest_version else folder


@contextmanager
def publish(
    spark: SparkSession, folder: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new version path to write to, and commit the version if the block succeeds."""
    if number is None:
        latest_version = find_version(spark, folder)
        number = latest_version.number + 1 if latest_version else 1
    version_name = _version_prefix(number) + uuid.uuid4().hex[:12]
    yield f"{folder}/{version_name}"
    files.create_empty_file(spark, f"{folder}/{MARKER_DIR}/{version_name}")
