"""Tests for run and metric history reports against manually calculated results."""

import math

import pytest

from batchward.operators.anomalies import detect_rolling_anomalies
from batchward.operators.run_history import find_schedule_gaps
from tests.support import hours_after_noon, collect_records, make_df


def test_extreme_historical_value_does_not_mask_anomaly(spark):
    values = [("mean", *point) for point in enumerate([1.0, 2.0, 1e200, 3.0, 1e250])]
    metrics_df = make_df(
        spark, "metric string, point_id int, metric_value double", values
    )
    last_row = (
        detect_rolling_anomalies(metrics_df, ["metric"], ["point_id"])
        .where("point_id = 4")
        .first()
    )
    assert last_row.history_mean == pytest.approx(1e200 / 4)
    assert last_row.history_stddev == pytest.approx(1e200 * math.sqrt(3) / 4)
    assert last_row.is_anomaly


def test_missed_runs_are_counted_using_per_dataset_schedule_interval(spark):
    start_hours = {1: [0, 1, 2, 3, 48, 49, 50, 99, 100], 2: [0, 24.2, 47.9]}
    runs = [
        (dataset_id, hours_after_noon(hour))
        for dataset_id in start_hours
        for hour in start_hours[dataset_id]
    ]
    gap_rows = collect_records(
        find_schedule_gaps(
            make_df(spark, "dataset_id bigint, started_at timestamp_ntz", runs)
        )
    )
    gaps = {
        (row["last_run_at"], row["next_run_at"]): row["missed_runs"] for row in gap_rows
    }
    assert gaps == {
        (hours_after_noon(3), hours_after_noon(48)): 44,
        (hours_after_noon(50), hours_after_noon(99)): 48,
        (hours_after_noon(47.9), None): 1,
    }
    assert all(row["is_regular"] for row in gap_rows)
