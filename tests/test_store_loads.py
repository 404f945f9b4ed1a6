"""Tests that store loads scale their parallelism with row count and check key constraints exactly."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import awkward
from wattloom.plans import audits
from wattloom.schema import LOAD

N_HOURS = 200
CITIES = {f"city {i}": (0, 0) for i in range(14)}


def rows_per_file(folder: Path, table: str) -> list[int]:
    return [
        pq.read_metadata(file).num_rows
        for file in folder.glob(f"**/{table}.parquet/*/*.parquet")
    ]


def test_duplicate_key_check_flags_only_equal_ids_within_record(spark, tmp_path):
    key = {"zone_id": 1, "ts": awkward.HOT_KEY_TIMESTAMP}
    ids = [None, None, 0, 31, 32, 63, 63, 64, 127, -1, -1, -1, -64]
    tables = {
        "cities": [{"city_id": 63, "city_name": "a"}],
        "generation_sources": [],
        "energy_demand": [key | {LOAD: 5}],
        "energy_generation": [],
        "weather_observations": [key | {"city_id": city_id} for city_id in ids],
    }
    awkward.write_tables(tmp_path, tables)
    violations = audits.store_constraint_violations(spark, str(tmp_path)).where(
        "n_violations > 0"
    )
    assert dict(violations.drop("table_name").collect()) == {
        "duplicate_key": 4,
        "missing_value": 2,
        "not_in_cities": 11,
    }
