from __future__ import annotations

import gzip
import json
import math
from datetime import datetime
from decimal import Decimal

import pytest

from tests import awkward
from tests.comparison import assert_same_rows, read_rows, collect_rows
from tests.one_by_one import parse_iso_timestamp, parse_json
from wattloom.jobs import exports, ingest
from wattloom.operators import features
from wattloom.plans.features import response_next_hour_features
from wattloom.plans.feeds import clean_demand
from wattloom.runtime import create_small_dataframe
from wattloom.schema import DEMAND_MEASURES, GENERATION_SOURCES, LOAD
from wattloom.sources.feed_files import read_energy_csv, read_weather_csv
from wattloom.sources.tables import publish_tables, read_table

ENERGY_HEADERS = ["time", "total load actual", "price actual", "price day ahead"]
ENERGY_HEADERS += [source.csv_header for source in GENERATION_SOURCES]
WEATHER_HEADERS = [
    "dt_iso",
    "weather_main",
    "city_name",
    "temp",
    "pressure",
    "humidity",
    "wind_speed",
    "clouds_all",
]


def write_lines(path, *lines: list) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(",".join(map(str, line)) + "\n" for line in lines),
        encoding="utf-8",
        newline="",
    )


def test_energy_columns_are_resolved_by_header_per_file(spark, tmp_path):
    headers = ["ingest_seq", "zone_id", *ENERGY_HEADERS]
    complete_row = [1, 7, "2015-01-01 00:00:00+01:00", *range(17)]
    bad_time_row = [2, 7, "soon", *range(17)]
    row_with_nulls = [3, 7, "2015-01-02", "NaN", "", *range(2, 17)]
    write_lines(tmp_path / "in/a.csv", headers, complete_row, bad_time_row)
    write_lines(
        tmp_path / "in/b [2].csv",
        ["note", *headers[::-1]],
        ["x", *row_with_nulls[::-1]],
    )
    (tmp_path / "in/empty.csv").touch()

    readings = collect_rows(
        ingest.ingest_energy_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out").orderBy(
            "ingest_seq"
        )
    )
    assert [list(row.values()) for row in readings] == [
        [1, 7, datetime(2014, 12, 31, 23), *range(17)],
        [3, 7, datetime(2015, 1, 2), None, None, *range(2, 17)],
    ]
    [quarantined] = read_table(spark, f"{tmp_path}/out", "quarantine").collect()
    assert (quarantined.reason, json.loads(quarantined.row)["time_iso"]) == (
        "bad_time",
        "soon",
    )


def test_weather_records_are_ordered_by_file_name_and_line(spark, tmp_path):
    # Synthetic quoted field whose contents look like a second record.
    multiline_field = '"rain, ""heavy""\\\n2015-01-01,x,Ghost,1,1,1,1,1\r\nends\\"'
    prefixes = [
        ["never", "", "x"],
        ["2015-01-01", "", '""'],
        *[["2015-01-01", multiline_field, " Bilbao\t"]] * 2,
    ]
    lines = [
        [*prefix, temperature, 1, 2, 3, 4]
        for temperature, prefix in enumerate(prefixes, start=281)
    ]
    write_lines(tmp_path / "in/2.csv", WEATHER_HEADERS, *lines[2:])
    write_lines(tmp_path / "in/1.csv", WEATHER_HEADERS, *lines[:2])

    readings = ingest.ingest_weather_csv(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", zone_id=34
    )
    assert sorted(
        map(
            tuple,
            readings.select("zone_id", "record_no", "city_name", "temp_k").collect(),
        )
    ) == [
        (34, 2, None, 282),
        (34, 3, " Bilbao\t", 283),
        (34, 4, " Bilbao\t", 284),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
def test_corrupt_lines_are_quarantined_with_raw_text(spark, tmp_path, multi_line):
    # Synthetic corrupt lines, mapped to their expected quarantine reasons.
    corrupt_lines = {
        "garbage line": "malformed_line",
        "2,7,2015-01-01,rain,Bilbao,28": "malformed_line",
        "3,7,2015-01-01,rain,Bilbao,280,1,2,3,4,5": "malformed_line",
        '4,7,2015-01-01,"rain, hail",Bilbao,28O.5,1,2,,4': "bad_number",
        "5,,2015-01-01,rain,Bilbao,280,1,2,3,4": "missing_key",
    }
    valid_line = "6,7,2015-01-01,rain,Bilbao,280.5,NaN, ,,4"
    write_lines(
        tmp_path / "in/a.csv",
        ["ingest_seq", "zone_id", *WEATHER_HEADERS],
        *zip([*corrupt_lines, valid_line]),
    )

    readings = ingest.ingest_weather_csv(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", multi_line=multi_line
    )
    assert readings.select("record_no", "temp_k", "pressure", "humidity").collect() == [
        (4, 280.5, None, None)
    ]
    quarantined = read_table(spark, f"{tmp_path}/out", "quarantine").collect()
    assert {
        json.loads(row.row)["raw_text"].rstrip("\n"): row.reason for row in quarantined
    } == corrupt_lines
    single_column_df = read_weather_csv(
        spark, f"{tmp_path}/in", multi_line=multi_line
    ).select("temp_k")
    assert single_column_df.dropna().collect() == [(280.5,)]


def test_large_csv_is_splittable_and_header_read_triggers_no_job(spark, tmp_path):
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    lines = [[ingest_seq, 7, "2015-01-01", *range(17)] for ingest_seq in range(1000)]
    write_lines(
        tmp_path / "in/a.csv", ["ingest_seq", "zone_id", *ENERGY_HEADERS], *lines
    )
    (tmp_path / "in/b.csv.gz").write_bytes(
        gzip.compress((tmp_path / "in/a.csv").read_bytes())
    )

    last_job_id = max(tracker.getJobIdsForGroup(), default=None)
    feed_df = read_energy_csv(session, f"{tmp_path}/in", multi_line=False)
    assert max(tracker.getJobIdsForGroup(), default=None) == last_job_id
    assert (
        feed_df.rdd.getNumPartitions() > 4
        and feed_df.where("damage IS NULL").count() == 2000
    )


def test_missing_required_header_raises(spark, tmp_path):
    write_lines(
        tmp_path / "in/a.csv",
        ["zone_id", *[name for name in WEATHER_HEADERS if name != "pressure"]],
    )
    with pytest.raises(ValueError, match="a.csv lacks the headers pressure"):
        read_weather_csv(spark, f"{tmp_path}/in")


def test_feed_can_be_read_from_csv_instead_of_table(spark, tmp_path):
    loads = {"00": 10, "01": "", "04": 50}
    lines = [
        [1, f"2015-01-01 {hour}:00:00", load, *range(16)]
        for hour, load in [*loads.items(), ("01", 99)]
    ]
    write_lines(tmp_path / "energy_feed.csv", ["zone_id", *ENERGY_HEADERS], *lines)
    assert [
        row[LOAD] for row in clean_demand(spark, str(tmp_path)).orderBy("ts").collect()
    ] == [10, 20, 50]


def test_read_table_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table cities"):
        read_table(spark, str(tmp_path), "cities")
    spark.range(1).toDF("city_id").write.parquet(f"{tmp_path}/cities.parquet")
    with pytest.raises(ValueError, match="lacks the columns city_name"):
        read_table(spark, str(tmp_path), "cities")


def test_publish_tables_is_atomic(spark, tmp_path):
    folder = str(tmp_path)
    publish_tables({"a": spark.range(1), "b": spark.range(1)}, folder)
    failing_df = spark.range(2).selectExpr("id + raise_error('stopped') AS id")
    with pytest.raises(Exception, match="stopped"):
        publish_tables({"a": spark.range(2), "b": failing_df}, folder)
    assert [read_table(spark, folder, name).count() for name in "ab"] == [1, 1]
    publish_tables({"a": spark.range(3), "b": spark.range(3)}, folder)
    assert [read_table(spark, folder, name).count() for name in "ab"] == [3, 3]


def test_empty_table_round_trips(spark, tmp_path):
    publish_tables(
        {
            "energy_demand": spark.createDataFrame(
                awkward.to_arrow_table("energy_demand", [])
            )
        },
        str(tmp_path),
    )
    assert read_table(spark, str(tmp_path), "energy_demand").count() == 0


def parse_response_records(folder: str) -> tuple[list[dict], int]:
    """Return the valid records from all responses and the number of invalid payloads and elements."""
    records, n_invalid = [], 0
    for response in {
        row["response_id"]: row for row in read_rows(folder, "history_responses")
    }.values():
        elements = parse_json(response["payload"])
        for element_no, element in enumerate(
            elements if isinstance(elements, list) and elements else [None], start=1
        ):
            if isinstance(element, dict) and parse_iso_timestamp(element.get("ts")):
                numeric_fields = {
                    name: float(value)
                    for name, value in element.items()
                    if isinstance(value, Decimal)
                }
                measures = {name: numeric_fields.get(name) for name in DEMAND_MEASURES}
                keys = {name: response[name] for name in ("response_id", "zone_id")}
                records.append(
                    keys
                    | {
                        "element_no": element_no,
                        "ts": parse_iso_timestamp(element["ts"]),
                    }
                    | measures
                )
            else:
                n_invalid += 1
    return records, n_invalid


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_history_responses_are_parsed_strictly(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    records, n_invalid = parse_response_records(folder)
    assert_same_rows(ingest.ingest_history(spark, folder, str(tmp_path)), records)
    assert read_table(spark, str(tmp_path), "quarantine").count() == n_invalid


def test_forecast_history_uses_latest_response(spark, awkward_folder):
    records = sorted(
        parse_response_records(awkward_folder)[0],
        key=lambda row: (row["response_id"], row["element_no"]),
    )
    latest_loads = {
        (row["zone_id"], row["ts"]): row[LOAD]
        for row in records
        if row[LOAD] is not None
    }
    rows = [(*key, load) for key, load in latest_loads.items()]
    history_df = create_small_dataframe(
        spark, rows, f"zone_id long, ts timestamp, {LOAD} double"
    )
    expected = collect_rows(features.build_next_hour_features(history_df))
    assert {row["status"] for row in expected} == {"ok", "short_history"}
    assert_same_rows(response_next_hour_features(spark, awkward_folder), expected)


def non_finite_to_none(value):
    if isinstance(value, dict):
        return {name: non_finite_to_none(item) for name, item in value.items()}
    if isinstance(value, list):
        return [non_finite_to_none(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value


def test_json_export_preserves_all_document_fields(spark, awkward_folder, tmp_path):
    expected = []
    for document in read_rows(awkward_folder, "hourly_records"):
        generation = document["generation"]
        document |= {
            "id": str(document.pop("record_id")),
            "timestamp": document.pop("ts"),
        }
        expected.append(
            non_finite_to_none(
                document
                | {"generation": None if generation is None else dict(generation)}
            )
        )

    lines = exports.export_documents_json(
        spark, awkward_folder, str(tmp_path)
    ).collect()
    parsed = [json.loads(row.json_line) for row in lines]
    assert [(row.zone_id, row.doc_id) for row in lines] == [
        (doc["zone_id"], doc["id"]) for doc in parsed
    ]
    assert_same_rows(
        [doc | {"timestamp": parse_iso_timestamp(doc["timestamp"])} for doc in parsed],
        expected,
        tolerance=0,
    )
