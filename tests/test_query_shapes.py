"""Tests for the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest

from wattloom.jobs.reads import read_zone
from wattloom.plans.catalog import PLANS
from wattloom.sources.tables import publish_tables, read_table


@pytest.fixture
def explain(spark, small_folder, capsys):
    def get_physical_plan(name: str, folder: str = small_folder) -> str:
        PLANS[name](spark, folder).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_plan_nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("unwind_document_weather", 0),
        ("clean_demand", 1),
        ("clean_generation", 1),
        ("clean_weather", 1),
        ("moving_averages", 1),
        ("pivot_generation", 1),
        ("zone_weather", 2),
        ("load_feature_frame", 2),
        ("experiment_feature_frame", 4),
    ],
)
def test_cleaning_and_feature_plans_run_in_jvm_with_bounded_shuffles(
    explain, name, shuffles
):
    plan = explain(name)
    assert count_plan_nodes(plan, "Exchange") <= shuffles
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Pandas|InArrow", plan
    )


def test_timestamp_is_parsed_once_per_row(explain):
    assert explain("clean_weather").count("RLIKE") == 1


def test_scans_prune_columns_and_nested_fields(explain):
    assert "struct<zone_id:bigint,time_iso:string,total_load_actual:double>" in explain(
        "load_feature_frame"
    )
    assert "weather:array<struct<city:string,temp_c:double>>" in explain(
        "city_average_temperature"
    )


def test_top_n_limit_is_applied_before_shuffle(explain):
    assert re.search(r"row_number\(\), 5, Partial", explain("document_peak_hours"))


def test_day_preview_uses_partition_pruning_and_predicate_pushdown(
    spark, small_folder, explain, tmp_path
):
    publish_tables(
        {"energy_demand": read_table(spark, small_folder, "energy_demand")},
        str(tmp_path),
    )
    plan = explain("day_preview", str(tmp_path))
    assert re.search(r"PartitionFilters: .*year#\d+ >= 2018", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThanOrEqual\(ts,", plan
    )


def test_range_read_pushes_down_filters_and_excludes_document_body_from_window(
    spark, small_folder, tmp_path, capsys
):
    published = publish_tables(
        {"hourly_records": read_table(spark, small_folder, "hourly_records")},
        str(tmp_path),
    )
    zone_id, year = (
        published["hourly_records"].select("zone_id", "year").dropna().first()
    )
    date_range = {"start_date": f"{year}-01-01", "end_date": f"{year}-12-31"}
    read_zone(
        spark, str(tmp_path), "documents", "range", zone_id, **date_range
    ).explain("formatted")
    nodes = re.split(r"\n\n(?=\(\d+\) )", capsys.readouterr().out)[1:]
    scans, windows = (
        [node for node in nodes if marker in node]
        for marker in ("hourly_records.parquet", ") Window")
    )
    assert len(scans) == 2 and len(windows) == 1
    for scan in scans:
        assert re.search(r"PartitionFilters: .*year#\d+ >= 20", scan)
        pushed_filters = re.search("PushedFilters: .*", scan)[0]
        assert f"EqualTo(zone_id,{zone_id})" in pushed_filters
        assert (
            "GreaterThanOrEqual(ts" in pushed_filters
            and "LessThanOrEqual(ts" in pushed_filters
        )
    assert not re.search("weather|generation|demand", windows[0])
