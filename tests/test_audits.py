from __future__ import annotations

import re

import numpy as np
import pytest

from tests import awkward
from tests.awkward import HOT_KEY_TIMESTAMP
from tests.comparison import read_rows
from wattloom.operators import profiling
from wattloom.plans import audits


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, request, tables):
    folder = request.getfixturevalue(tables)
    feeds = {name: read_rows(folder, name) for name in ("energy_feed", "weather_feed")}
    result = audits.approx_feed_quartiles(spark, folder).collect()
    assert len(result) == 22
    for row in result:
        values = np.array(
            [reading[row.column_name] for reading in feeds[row.table_name]], dtype=float
        )
        values = values[np.isfinite(values)]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_counts_each_constraint_violation_type(spark, tmp_path):
    key = {"zone_id": 1, "ts": HOT_KEY_TIMESTAMP}
    orphan_key = {"zone_id": 2, "ts": HOT_KEY_TIMESTAMP}
    tables = {
        "cities": [
            {"city_id": city_id, "city_name": name}
            for city_id, name in enumerate(["x" * 51, "a", "a"])
        ],
        "generation_sources": [
            {"source_id": 1, "source_name": "solar", "is_renewable": True}
        ],
        "energy_demand": [key | {"total_load_actual": 5}, key, key],
        "energy_generation": [key | {"source_id": 1}, orphan_key | {"source_id": 1}],
        "weather_observations": [key | {"city_id": 9}],
    }
    awkward.write_tables(tmp_path, tables)
    violations = audits.store_constraint_violations(spark, str(tmp_path)).where(
        "n_violations > 0"
    )
    assert set(map(tuple, violations.collect())) == {
        ("cities", "duplicate_name", 1),
        ("cities", "name_too_long", 1),
        ("energy_demand", "duplicate_key", 2),
        ("energy_demand", "missing_value", 2),
        ("energy_generation", "not_in_energy_demand", 1),
        ("weather_observations", "not_in_cities", 1),
    }


@pytest.mark.parametrize("n_copies", [2, 1000])
def test_count_duplicates_scales_partitions_with_row_count(
    small_tasks, capsys, n_copies
):
    values_with_duplicates = [
        0.0,
        -0.0,
        None,
        float("nan"),
        float("inf"),
        *[0.5] * n_copies,
    ]
    rows = [(1, value) for value in values_with_duplicates] + [
        (2, float(value)) for value in range(3000)
    ]
    counts = profiling.count_duplicates(
        small_tasks.createDataFrame(rows, "zone_id long, value double"), ["value"]
    )
    counts.explain()
    assert (
        max(
            map(
                int,
                re.findall(r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out),
            )
        )
        > 30
    )
    assert sorted(map(tuple, counts.collect())) == [
        (1, len(values_with_duplicates), len(values_with_duplicates) - 3),
        (2, 3000, 0),
    ]
