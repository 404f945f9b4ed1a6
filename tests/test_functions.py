from __future__ import annotations

import math
from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import array, col, struct

from tests.awkward import INVALID_TIMESTAMPS
from tests.comparison import collect_rows
from tests.one_by_one import parse_iso_timestamp
from wattloom.functions import aggregates, numbers, text, timestamps
from wattloom.runtime import create_small_dataframe
from wattloom.schema import AMOUNT_TYPE


def evaluate_expression(spark, data_type: str, values: list, expression) -> list:
    df = create_small_dataframe(spark, [[value] for value in values], f"x {data_type}")
    return [
        row["y"] for row in collect_rows(df.select(expression(col("x")).alias("y")))
    ]


def test_parse_utc_accepts_only_strict_iso_format(spark):
    valid_timestamps = [
        "2015-01-01 00:00:00+01:00",
        "2014-12-31T23:00:00",
        "2014-12-31T23:00:00Z",
    ]
    valid_timestamps.append("2014-12-31T05:00:00.000-18:00")
    assert (
        evaluate_expression(spark, "string", valid_timestamps, timestamps.parse_utc)
        == [datetime(2014, 12, 31, 23)] * 4
    )
    assert evaluate_expression(
        spark, "string", INVALID_TIMESTAMPS, timestamps.parse_utc
    ) == [None] * len(INVALID_TIMESTAMPS)


def test_timestamp_parsing_matches_python_on_single_character_mutations(spark):
    # Synthetic timestamp strings, deliberately corrupted for this test.
    originals = [
        "2016-02-29",
        "2016-10-02 02:30:00",
        "2016-12-31T23:59:59.25-08:30",
        "2016-11-30T10:00:00Z",
    ]
    texts = [
        original[:index] + char + original[index + 1 :]
        for original in originals
        for index in range(len(original) + 1)
        for char in [*"012369 -+:.TZ\n٣", ""]
    ]
    texts += INVALID_TIMESTAMPS
    assert evaluate_expression(spark, "string", texts, timestamps.parse_utc) == [
        parse_iso_timestamp(value) for value in texts
    ]
    assert evaluate_expression(spark, "string", texts, timestamps.is_time_text) == [
        bool(parse_iso_timestamp(value)) for value in texts
    ]


def test_calendar_parts_and_labels_use_utc(spark):
    def build_calendar_struct(column):
        ts = timestamps.parse_utc(column)
        calendar = array(
            *timestamps.calendar_parts(ts).values(), timestamps.utc_year(ts)
        )
        labels = array(
            timestamps.month_label(ts),
            *map(timestamps.format_utc, [ts, timestamps.hour_start(ts)]),
        )
        return struct(calendar.alias("calendar"), labels.alias("labels"))

    assert evaluate_expression(
        spark,
        "string",
        ["2018-01-01T00:30:00.5+01:00", "1969-12-29 01:59:59"],
        build_calendar_struct,
    ) == [
        {
            "calendar": [23, 6, 12, 2017],
            "labels": ["2017-12", "2017-12-31 23:30:00.500000", "2017-12-31 23:00:00"],
        },
        {
            "calendar": [1, 0, 12, 1969],
            "labels": ["1969-12", "1969-12-29 01:59:59", "1969-12-29 01:00:00"],
        },
    ]


def test_invalid_timestamp_literal_raises(spark):
    with pytest.raises(Exception, match="Not an ISO date"):
        spark.range(1).select(timestamps.timestamp_literal("1 June")).collect()


def test_strip_name_trims_only_unicode_whitespace(spark):
    names = [
        "Bilbao",
        "\t Bil bao\xa0",
        "\u2003Ávila",
        "Alcalá",
        "\x1fa\u200b",
        " \u3000",
        "",
        None,
    ]
    assert evaluate_expression(spark, "string", names, text.strip_name) == [
        "Bilbao",
        "Bil bao",
        "Ávila",
        "Alcalá",
        "\x1fa\u200b",
        None,
        None,
        None,
    ]


def test_nan_and_infinities_become_null(spark):
    values = [0.0, -1e300, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, "double", values, numbers.known) == [
        0.0,
        -1e300,
        None,
        None,
        None,
        None,
    ]


def test_ties_are_resolved_after_pre_rounding_to_eight_decimals(spark):
    rng = Random(3)
    values = [
        rng.randrange(-(10**digits), 10**digits) / 200
        for digits in range(1, 11)
        for _ in range(200)
    ]
    values += [2.675, 0.125, 280.155 - 273.15, -0.004]

    def round_values(mode: str) -> list[Decimal]:
        return [
            Decimal(repr(value))
            .quantize(Decimal("1e-8"))
            .quantize(Decimal("0.01"), mode)
            for value in values
        ]

    assert evaluate_expression(
        spark, "double", values, lambda x: numbers.to_decimal(x, AMOUNT_TYPE)
    ) == round_values(ROUND_HALF_UP)
    rounded_half_even = evaluate_expression(
        spark, "double", values, lambda x: numbers.round_half_even(x, 2)
    )
    assert rounded_half_even == list(map(float, round_values(ROUND_HALF_EVEN)))


def test_to_decimal_returns_null_on_overflow_after_rounding(spark):
    values = [99999999.994, 99999999.995, -1e300, math.nan]
    result = evaluate_expression(
        spark, "double", values, lambda x: numbers.to_decimal(x, AMOUNT_TYPE)
    )
    assert result == [Decimal("99999999.99"), None, None, None]


def test_exact_mean_avoids_double_rounding(spark):
    below_midpoint_df = spark.range(1_000_001).select(
        (col("id") % 2 / 100).cast(AMOUNT_TYPE).alias("x")
    )
    assert below_midpoint_df.agg(aggregates.exact_mean(col("x"), AMOUNT_TYPE)).first()[
        0
    ] == Decimal("0.00")


def test_statistics_match_pandas_and_are_null_when_undefined(spark):
    pdf = pd.DataFrame(
        {"x": [1.0, 2, 3, 4, 10], "y": [2.0, None, 1, 7, 5], "flat": 0.1}
    )
    x, y, constant = map(col, pdf)
    agg_exprs = [aggregates.sample_skewness(x), aggregates.pearson(x, y)]
    agg_exprs += [aggregates.sample_skewness(constant), aggregates.pearson(x, constant)]
    result = (
        spark.createDataFrame(pdf)
        .withColumn("y", numbers.known(y))
        .agg(*agg_exprs)
        .first()
    )
    assert list(result) == pytest.approx([pdf.x.skew(), pdf.x.corr(pdf.y), None, None])


def test_zero_actuals_are_excluded_only_from_mape(spark):
    pairs = [(100.0, 110.0), (200.0, 180.0), (0.0, 30.0), (5.0, None)]
    df = create_small_dataframe(spark, pairs, "actual double, predicted double")
    metrics = (
        df.agg(*aggregates.regression_metrics(col("actual"), col("predicted")))
        .first()
        .asDict()
    )
    assert metrics == {"mae": 20.0, "rmse": 21.6, "mape_pct": 10.0, "r2": 0.93}


def test_pre_rounding_applies_to_large_and_small_values(spark):
    values = [
        1234.125000002,
        12345678.125000002,
        -12345678.125000002,
        12345678.12500002,
    ]
    rounded = evaluate_expression(
        spark, "double", values, lambda value: numbers.round_half_even(value, 2)
    )
    assert rounded == [1234.12, 12345678.12, -12345678.12, 12345678.13]
