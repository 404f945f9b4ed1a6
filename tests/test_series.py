"""Tests that ordered operations are independent of block boundaries and that hot keys are spread across tasks."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    unix_seconds,
    when,
)

from tests.comparison import assert_same_rows
from wattloom.operators import gaps, quantiles, rolling, skew
from wattloom.operators.series import (
    BLOCK,
    Series,
    deduplicate_by_arrival,
    with_row_number,
)
from wattloom.runtime import get_cluster_parallelism


@pytest.fixture(scope="module")
def readings() -> pd.DataFrame:
    """Return a long series with a gap spanning several blocks, a short series and an all-null series."""
    rng = np.random.default_rng(5)
    zones = np.repeat([1, 2, 3], [900, 30, 60])
    times = pd.Timestamp("2018-03-24", tz="UTC") + pd.to_timedelta(
        rng.integers(1, 200, len(zones)).cumsum(), "min"
    )
    values = np.where(
        rng.random(len(zones)) < 0.3, np.nan, rng.normal(100, 20, len(zones)).round()
    )
    values[:70], values[300:500], values[850:900], values[930:] = (
        np.nan,
        np.nan,
        np.nan,
        np.nan,
    )
    return pd.DataFrame({"zone_id": zones, "ts": times, "x": values})


def make_series(session, pdf: pd.DataFrame) -> Series:
    df = session.createDataFrame(
        pa.Table.from_pandas(pdf.sample(frac=1, random_state=1), preserve_index=False)
    )
    series = Series.of(df, ["zone_id"], ["ts"])
    assert series.is_cut
    return series


def assert_series_equal(series: Series, expected: pd.DataFrame) -> None:
    assert_same_rows(
        series.to_frame(), pa.Table.from_pandas(expected, preserve_index=False)
    )


@pytest.mark.parametrize(
    ("fill", "method"),
    [(gaps.interpolate_by_time, "time"), (gaps.interpolate_by_position, "linear")],
)
def test_gaps_are_interpolated_across_blocks(cramped, readings, fill, method):
    by_zone = readings.set_index("ts").groupby("zone_id").x
    interpolated = by_zone.transform(
        lambda values: values.interpolate(method, limit_direction="both")
    )
    assert_series_equal(
        fill(make_series(cramped, readings), ["x"]),
        readings.assign(x=interpolated.to_numpy()),
    )


def test_moving_average_windows_span_multiple_blocks(cramped, readings):
    filled = readings.fillna({"x": 7.0})
    means = {
        f"ma{size}": filled.groupby("zone_id").x.rolling(size).mean().to_numpy()
        for size in (5, 24, 168)
    }
    assert_series_equal(
        rolling.moving_averages(make_series(cramped, filled), "x", (5, 24, 168)),
        filled.assign(**means),
    )


def test_row_numbers_are_consecutive_across_blocks(cramped, readings):
    expected = readings.assign(row_no=readings.groupby("zone_id").cumcount() + 1)
    assert_series_equal(with_row_number(make_series(cramped, readings)), expected)


def test_autocorrelation_uses_per_lag_overlap_means(cramped, readings):
    zone_pdf = readings.dropna().query("zone_id == 1")
    result_df = rolling.autocorrelation(
        make_series(cramped, zone_pdf), "x", [1, 24, 192]
    )
    expected = [
        {
            "zone_id": 1,
            "lag_rows": lag,
            "n_pairs": len(zone_pdf) - lag,
            "autocorr": zone_pdf.x.autocorr(lag),
        }
        for lag in (1, 24, 192)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_resample_hourly_averages_then_interpolates(request, session, readings):
    spark = request.getfixturevalue(session)
    zone_pdf = readings.query("zone_id == 1")
    hourly = zone_pdf.set_index("ts").x.resample("h").agg(n_readings="count", x="mean")
    expected = hourly.assign(
        zone_id=1, x=hourly.x.interpolate("time", limit_direction="both")
    ).reset_index()
    assert_series_equal(
        gaps.resample_hourly(
            spark.createDataFrame(pa.Table.from_pandas(zone_pdf)), "x"
        ),
        expected,
    )


def test_resample_hourly_distributes_gap_from_mistyped_year_across_tasks(spark):
    endpoints_df = spark.range(2).selectExpr(
        "1 AS zone_id", "timestamp_seconds(-400000 * 3600 * id) AS ts"
    )
    epoch_hour = unix_seconds("ts") / 3600
    hourly_df = gaps.resample_hourly(endpoints_df.withColumn("x", epoch_hour), "x").rows
    assert hourly_df.agg(
        count("*"), F.max(F.abs(col("x") - epoch_hour)) < 1e-6
    ).first() == (400_001, True)
    assert (
        max_group_size(hourly_df.select(spark_partition_id().alias("task")), ["task"])
        <= 50_001
    )


def test_blocks_are_partitioned_evenly_in_one_shuffle(cramped, readings, capsys):
    series = make_series(cramped, readings.query("zone_id == 1"))
    numbered_df = series.by_block(series.rows).withColumn(
        "place", row_number().over(series.window)
    )
    numbered_df.explain()
    assert len(re.findall(r"\bExchange", capsys.readouterr().out)) == 1
    tasks = (
        numbered_df.select(spark_partition_id().alias("task"), BLOCK)
        .distinct()
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(tasks) == get_cluster_parallelism(cramped)
        and max(n for _, n in tasks) - min(n for _, n in tasks) <= 1
    )


def test_quartiles_are_exact_when_group_spans_blocks(cramped):
    values = np.random.default_rng(2).normal(size=1002).round(2)
    df = cramped.createDataFrame(
        pa.table({"key": np.ones(len(values), int), "value": values})
    )
    summary = quantiles.summarize(quantiles.value_counts(df, ["key"]), ["key"]).first()
    assert [summary.q1, summary.q2, summary.q3] == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75]), abs=1e-12
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame of 1.2 million rows, a third of which are duplicates of one reading."""
    is_duplicate = col("id") % 3 == 0
    zone_id, ts = (
        when(is_duplicate, 0).otherwise(col("id") % cardinality)
        for cardinality in (997, 100_003)
    )
    return spark.range(1_200_000).select(zone_id.alias("zone_id"), ts.alias("ts"), "id")


def max_group_size(df, keys) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_hot_key_is_split_across_blocks_and_deduplicated(lopsided):
    series = Series.of(lopsided, ["zone_id"], ["ts", "id"])
    assert max_group_size(series.rows, series.block_keys) < 100_000
    deduplicated_df = deduplicate_by_arrival(
        lopsided, ["zone_id"], "ts", "id"
    ).to_frame()
    assert [
        row.id for row in deduplicated_df.where("zone_id = 0 AND ts = 0").collect()
    ] == [0]


def test_only_skewed_join_keys_are_salted_and_replicated(spark, lopsided):
    zones_df = spark.range(997).toDF("zone_id")
    salted_df, replicated_df, join_keys = skew.salt_skewed_keys(
        lopsided, zones_df, ["zone_id"]
    )
    assert max_group_size(salted_df, join_keys) < 100_000
    assert replicated_df.where("zone_id > 0").count() == 996
    assert salted_df.join(replicated_df, join_keys).count() == 1_200_000


def test_fanout_join_distributes_hot_key_across_tasks(spark):
    requests_df = spark.range(20_000).select(
        "id", greatest(col("id"), lit(15_000)).alias("page")
    )
    joined_df = skew.fanout_join(
        requests_df, spark.range(20_000).toDF("page"), ["page"]
    )
    assert (
        max_group_size(joined_df.select(spark_partition_id().alias("task")), ["task"])
        < 7_500
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join_when_too_large_to_broadcast(cramped, how):
    facts = cramped.range(600).select(
        when(col("id") > 9, greatest(col("id") % 9, lit(5))).alias("key"), "id"
    )
    lookup = cramped.range(4, 7).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    assert_same_rows(
        skew.join_lookup(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_lookup_is_computed_once_when_too_large_to_broadcast(cramped):
    row_counter = cramped.sparkContext.accumulator(0)
    lookup = cramped.range(50).mapInArrow(
        lambda batches: (row_counter.add(len(b)) or b for b in batches), "id long"
    )
    assert (
        skew.join_lookup(cramped.range(600), lookup, ["id"]).count()
        == row_counter.value
        == 50
    )


def test_broadcast_byte_limit_applies_despite_low_row_count(spark):
    session = spark.newSession()
    session.conf.set(skew.MAX_BROADCAST_BYTES_CONF, "1000")
    small, large = (
        session.range(3).select(array_repeat("id", length).alias("ids"))
        for length in (2, 2000)
    )
    assert (
        skew.materialize_block_summary(small).inputFiles()
        == []
        != skew.materialize_block_summary(large).inputFiles()
    )
    assert sorted(skew.materialize_block_summary(large).collect()) == large.collect()


@pytest.mark.parametrize("n_zones", [1, 600])
def test_row_numbering_parallelism_scales_with_row_count(small_tasks, n_zones):
    df = small_tasks.range(6000).withColumn("zone", col("id") % n_zones)
    numbered = (
        with_row_number(Series.of(df, ["zone"], ["id"]))
        .rows.withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        len(numbered) == 6000 and (numbered.row_no == numbered.id // n_zones + 1).all()
    )
    assert numbered.task.value_counts().max() < 500
