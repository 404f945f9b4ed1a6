"""Test linear models and nearest neighbours against in-memory NumPy reference implementations."""

from __future__ import annotations

import logging
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.comparison import assert_same_rows, run_sql
from wattloom.models.experiment import Experiment
from wattloom.models.folds import latest_fraction_filter
from wattloom.operators.features import EXPERIMENT_FEATURES, LOAD_FEATURES
from wattloom.plans import forecasts
from wattloom.plans.statements import build_statement
from wattloom.schema import LOAD
from wattloom.sources.tables import read_table

FEATURES = list(EXPERIMENT_FEATURES)


def make_experiment(session, rows: pd.DataFrame) -> Experiment:
    table = pa.Table.from_pandas(
        rows.assign(ts=rows.ts.dt.tz_localize("UTC")), preserve_index=False
    )
    return Experiment(session.createDataFrame(table).repartition(3), FEATURES)


@pytest.fixture(scope="module")
def rows(awkward_folder) -> pd.DataFrame:
    """Return the edge-case feature rows plus 200 hourly rows with identical features but different loads.

    March is excluded so that the training set covers only two months, making the month's sine and cosine collinear.
    """
    pdf = run_sql(
        build_statement("experiment_feature_frame"), awkward_folder
    ).to_pandas()
    pdf = pdf[pdf.ts.dt.month != 3].sort_values(["ts", "ingest_seq"])
    copies = pdf.query("zone_id == 1").iloc[::-6][:200].copy()
    copies[FEATURES] = copies[FEATURES].iloc[-1].to_numpy()
    return pd.concat(
        [pdf, copies.assign(ingest_seq=-copies.ingest_seq - 1)]
    ).sort_values(["ts", "ingest_seq"])


@pytest.fixture(scope="module", params=["spark", "cramped"])
def experiment(request, rows) -> Experiment:
    return make_experiment(request.getfixturevalue(request.param), rows)


def split_train_test(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return rows.query("split_name == 'train'"), rows.query("split_name == 'test'")


def folds(rows: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    train, _ = split_train_test(rows)
    ts_rank = train.ts.rank(method="dense") - 1
    n_timestamps = train.ts.nunique()
    starts = [n_timestamps - (3 - fold) * (n_timestamps // 4) for fold in range(3)]
    return [
        (
            train[ts_rank < start],
            train[ts_rank.between(start, start + n_timestamps // 4 - 1)],
        )
        for start in starts
    ]


def standardize_features(
    rows: pd.DataFrame, train: pd.DataFrame, features=FEATURES
) -> np.ndarray:
    stddevs = train[features].std(ddof=0)
    return (
        (rows[features] - train[features].mean()) / stddevs.where(stddevs >= 1e-9, 1)
    ).to_numpy()


def coefficients(train: pd.DataFrame, alpha: float, features=FEATURES) -> np.ndarray:
    design = standardize_features(train, train, features)
    target = train[LOAD] - train[LOAD].mean()
    if alpha == 0:
        return np.linalg.pinv(design, 1e-10) @ target
    return np.linalg.solve(
        design.T @ design + alpha * np.eye(len(features)), design.T @ target
    )


def predict_ridge(train: pd.DataFrame, test: pd.DataFrame, alpha: float) -> np.ndarray:
    return (
        standardize_features(test, train) @ coefficients(train, alpha)
        + train[LOAD].mean()
    )


def find_nearest_neighbours(
    train: pd.DataFrame, test: pd.DataFrame, k: int, same_zone: bool
) -> list[pd.DataFrame]:
    train_points = standardize_features(train, train)
    neighbours = []
    for zone, query_point in zip(test.zone_id, standardize_features(test, train)):
        candidate_indices = np.flatnonzero((train.zone_id == zone) | (not same_zone))
        distances = np.square(train_points[candidate_indices] - query_point).sum(axis=1)
        neighbours.append(
            train.iloc[candidate_indices[np.argsort(distances, kind="stable")[:k]]]
        )
    return neighbours


def assert_forecast(result, test: pd.DataFrame, **expected_columns) -> None:
    expected = test[["ingest_seq", "zone_id", "ts"]].assign(
        actual=test[LOAD], **expected_columns
    )
    assert_same_rows(
        result, pa.Table.from_pandas(expected, preserve_index=False), tolerance=1e-8
    )


def test_latest_fraction_filter_splits_chronologically(experiment):
    splits = experiment.train.groupBy(
        latest_fraction_filter(experiment.train, 0.1).alias("late")
    )
    early, late = sorted(splits.agg(F.min("ts"), F.max("ts"), count("ts")).collect())
    assert early["max(ts)"] < late["min(ts)"]
    assert late["count(ts)"] == pytest.approx(experiment.n_train / 10, abs=5)


@pytest.fixture(scope="module")
def hourly_zones(awkward_folder) -> dict[int, pd.DataFrame]:
    pdf = (
        run_sql(build_statement("load_feature_frame"), awkward_folder)
        .to_pandas()
        .sort_values("ts")
    )
    return {
        zone: zone_pdf
        for zone, zone_pdf in pdf.groupby("zone_id")
        if (zone_pdf.split_name == "train").sum() >= 48
    }


def test_fits_one_ridge_model_per_zone(spark, awkward_folder, hourly_zones):
    expected = []
    for zone, zone_pdf in hourly_zones.items():
        train, _ = split_train_test(zone_pdf)
        for name, coefficient in zip(
            LOAD_FEATURES, coefficients(train, 1.0, list(LOAD_FEATURES))
        ):
            stddev = train[name].std(ddof=0)
            scaling = {
                "feature_mean": train[name].mean(),
                "feature_scale": stddev if stddev >= 1e-9 else 1.0,
            }
            fit = {
                "coefficient": coefficient,
                "intercept": train[LOAD].mean(),
                "n_train": len(train),
            }
            expected.append({"zone_id": zone, "feature": name} | scaling | fit)
    assert_same_rows(
        forecasts.zone_ridge_models(spark, awkward_folder), expected, tolerance=1e-7
    )


def next_step_features(loads: list[float], ts: pd.Timestamp) -> pd.DataFrame:
    angles = [
        math.tau * ts.hour / 24,
        math.tau * ts.weekday() / 7,
        math.tau * ts.month / 12,
    ]
    calendar = [
        ts.weekday() >= 5,
        *[trig_fn(angle) for angle in angles for trig_fn in (math.sin, math.cos)],
    ]
    values = [
        loads[-1],
        loads[-24],
        loads[-168],
        np.mean(loads[-24:]),
        np.mean(loads[-168:]),
        *calendar,
    ]
    return pd.DataFrame([values], columns=LOAD_FEATURES, dtype=float)


def test_day_ahead_rollout_forecasts_recursively(spark, awkward_folder, hourly_zones):
    expected, features = [], list(LOAD_FEATURES)
    for zone, zone_pdf in hourly_zones.items():
        (train, test), actual_by_ts = split_train_test(zone_pdf), dict(
            zip(zone_pdf.ts, zone_pdf[LOAD])
        )
        weights = coefficients(train, 1.0, features)
        for origin in test.ts[test.ts.dt.hour == 0]:
            loads = zone_pdf[LOAD][zone_pdf.ts < origin].tolist()
            for step, ts in enumerate(
                pd.date_range(origin, periods=24, freq="h"), start=1
            ):
                loads.append(
                    (
                        standardize_features(
                            next_step_features(loads, ts), train, features
                        )
                        @ weights
                    )[0]
                    + train[LOAD].mean()
                )
                keys = {"zone_id": zone, "origin_ts": origin, "step_no": step, "ts": ts}
                expected.append(
                    keys | {"predicted": loads[-1], "actual": actual_by_ts.get(ts)}
                )
    assert any(row["actual"] is None for row in expected)
    assert_same_rows(
        forecasts.day_ahead_rollout(spark, awkward_folder), expected, tolerance=1e-7
    )
