"""Tests for the side outputs of batch jobs and their behavior when interrupted."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.comparison import assert_same_rows, read_rows, collect_rows, run_sql
from wattloom import cli
from wattloom.jobs import changes, features, ingest, reads, study
from wattloom.operators.documents import with_generation_entries
from wattloom.plans.statements import build_statement
from wattloom.schema import FEEDS, LOAD
from wattloom.sources.tables import read_table
from wattloom.sources.versions import current_version


def copy_inputs_except_cities(source_dir: str, target_dir) -> None:
    target_dir.mkdir()
    for name in (*FEEDS, "generation_sources"):
        shutil.copyfile(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")


def test_serve_reads_answers_valid_requests_and_quarantines_invalid(
    spark, awkward_folder, tmp_path
):
    for table, n_rows, _ in reads.serve_reads(
        spark, awkward_folder, str(tmp_path)
    ).collect():
        assert n_rows == len(run_sql(build_statement(table), awkward_folder))
    reasons = {
        row.reason for row in read_table(spark, str(tmp_path), "quarantine").collect()
    }
    assert reasons == {"bad_date", "bad_limit", "bad_skip"}


@pytest.mark.parametrize(
    ("store", "route", "answers"),
    [
        ("records", "range", "range_records"),
        ("documents", "list", "page_documents"),
        ("records", "latest", "lookup_records"),
    ],
)
def test_read_zone_matches_logged_request_result(
    spark, awkward_folder, store, route, answers
):
    batch_rows = collect_rows(run_sql(build_statement(answers), awkward_folder))
    row_counts = Counter(row["request_id"] for row in batch_rows)
    logged_requests = [
        row
        for row in read_rows(awkward_folder, "read_requests")
        if row["route"] == route
    ]
    request = max(logged_requests, key=lambda row: row_counts[row["request_id"]])
    request_id = request.pop("request_id")
    assert request["store"] == store
    expected = [row for row in batch_rows if row.pop("request_id") == request_id]
    result_df = reads.read_zone(spark, awkward_folder, **request)
    assert_same_rows(
        with_generation_entries(result_df) if store == "documents" else result_df,
        expected,
    )


def test_read_zone_rejects_invalid_limit_and_returns_empty_for_reversed_range(
    spark, awkward_folder
):
    with pytest.raises(ValueError, match="bad_limit"):
        reads.read_zone(spark, awkward_folder, "records", "list", 1, page_limit=0)
    assert reads.read_zone(
        spark, awkward_folder, "records", "range", 1, None, "2019-01-01", "2015-01-01"
    ).isEmpty()


def test_missing_cells_reports_null_counts_after_cleaning(
    spark, awkward_folder, tmp_path
):
    table = study.build_analysis_frame(spark, awkward_folder, str(tmp_path)).toArrow()
    null_counts = {
        row.column_name: row.n_missing
        for row in read_table(spark, str(tmp_path), "missing_cells").collect()
    }
    assert (
        null_counts == {name: table[name].null_count for name in table.column_names}
        and null_counts[LOAD] > 0
    )


def test_saved_scaler_matches_training_set_statistics(spark, awkward_folder, tmp_path):
    features.standardize(spark, awkward_folder, str(tmp_path))
    train = (
        run_sql(build_statement("experiment_feature_frame"), awkward_folder)
        .to_pandas()
        .query("split_name == 'train'")
    )
    scaler = read_table(spark, str(tmp_path), "scaler").collect()
    assert len(scaler) == 14
    for name, mean, stddev in scaler:
        assert (mean, stddev) == pytest.approx(
            (train[name].mean(), train[name].std(ddof=0))
        )


def test_upsert_quarantines_invalid_timestamps_and_new_keys_without_load(
    spark, tmp_path
):
    readings = [(1, "2018-01-01", 5.0), (2, "soon", 5.0), (3, "2018-01-01", None)]
    feed = [
        {"ingest_seq": zone, "zone_id": zone, "time_iso": time, LOAD: load}
        for zone, time, load in readings
    ]
    awkward.write_tables(tmp_path, {"energy_feed": feed, "energy_demand": []})
    assert [
        row.zone_id
        for row in changes.upsert_feed(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
    ] == [1]
    quarantine_df = read_table(spark, f"{tmp_path}/out", "quarantine").select(
        "zone_id", "reason"
    )
    assert sorted(quarantine_df.collect()) == [(2, "bad_time"), (3, "missing_load")]


def test_sort_series_orders_rows_across_files(spark, awkward_folder, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ingest.sort_series(session, awkward_folder, str(tmp_path))
    part_files = sorted(
        Path(current_version(spark, str(tmp_path))).glob("series.parquet/*.parquet")
    )
    rows = [row for file in part_files for row in pq.read_table(file).to_pylist()]
    keys = [(row["zone_id"], row["ts"], row["ingest_seq"]) for row in rows]
    assert len(part_files) > 1 and keys == sorted(keys)


def test_study_histogram_and_curves_cover_analysis_frame(
    spark, awkward_folder, tmp_path
):
    study.study_demand(spark, awkward_folder, str(tmp_path))
    zone_pdf = (
        run_sql(build_statement("build_analysis_frame"), awkward_folder)
        .to_pandas()
        .query("zone_id == 2")
    )

    def read_output(name: str):
        return (
            read_table(spark, str(tmp_path), name)
            .where("zone_id = 2")
            .orderBy("bin_no")
            .toArrow()
            .to_pandas()
        )

    assert (
        read_output("histogram").n_records.tolist()
        == np.histogram(zone_pdf[LOAD], 60)[0].tolist()
    )
    for name, mean_col, value_col in (
        ("temperature", "mean_load", LOAD),
        ("renewables", "mean_price", "price_actual"),
    ):
        curve = read_output(f"{name}_curve")
        assert len(curve) > 1 and curve.n_pairs.sum() == len(zone_pdf)
        assert np.average(curve[mean_col], weights=curve.n_pairs) == pytest.approx(
            zone_pdf[value_col].mean()
        )


def test_cli_query_runs_plan_and_publishes_result(
    spark, small_folder, tmp_path, capsys
):
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        cli.main(["query", "yearly_mean_load", small_folder, "--output", str(tmp_path)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", original_time_zone)
    assert "mean_load" in capsys.readouterr().out
    published_df = read_table(spark, str(tmp_path), "yearly_mean_load")
    assert_same_rows(
        published_df, run_sql(build_statement("yearly_mean_load"), small_folder)
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert "source" in capsys.readouterr().out
