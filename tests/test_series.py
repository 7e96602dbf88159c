"""Test that ordered-series operators return the same results whether or not a series is sliced."""

import math
from itertools import accumulate
from random import Random
from statistics import mean, pstdev

import pytest
from pyspark.sql.functions import col, collect_list

from batchward import settings
from batchward.operators import series, statistics
from batchward.operators.clean_baseline import detect_clean_baseline_anomalies
from batchward.queries.history import metric_anomalies_clean_baseline
from batchward.sources.tables import METRIC_HISTORY
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    column,
    group_rows,
    hours_after_noon,
    is_finite,
    collect_records,
    make_df,
    write_table,
)

pytestmark = pytest.mark.usefixtures("either_plan")

# The long series has a null name, so joins on the series key must be null-safe.
LENGTHS = {None: 90, "short": 4, "single": 1}


@pytest.fixture
def steps(spark):
    rows = [
        (name, index, index * index, index if index in (2, 40) else None)
        for name, length in LENGTHS.items()
        for index in range(length)
    ]
    schema = "name string, place int, amount bigint, rare int"
    return make_df(spark, schema, Random(1).sample(rows, len(rows)))


def test_running_totals(steps):
    result_df = series.with_running_totals(steps, ["name"], ["place"], ["amount"])
    totals = group_rows(collect_records(result_df), "name")
    for name, length in LENGTHS.items():
        expected = list(accumulate(index * index for index in range(length)))
        assert column(totals[name], "amount_so_far", "place") == expected
        assert {row["amount_overall"] for row in totals[name]} == {expected[-1]}


def test_forward_fill_propagates_across_all_null_slices(steps):
    result_df = series.with_forward_fill(steps, ["name"], ["place"], "rare", "last")
    filled = group_rows(collect_records(result_df), "name")
    assert column(filled[None], "last", "place") == [None] * 2 + [2] * 38 + [40] * 50
    assert column(filled["short"], "last", "place") == [None, None, 2, 2]


def test_rolling_window_spans_multiple_slices(steps):
    aggregates = {"past": collect_list("amount")}
    results = collect_records(
        series.with_rolling_aggregates(steps, ["name"], ["place"], 30, aggregates)
    )
    assert len(results) == sum(LENGTHS.values())
    for row in results:
        assert row["past"] == [index * index for index in range(row["place"])][-30:]


def test_exact_percentiles(spark):
    rng = Random(2)
    batches = [
        [5.0],
        [None, NAN, INF, -INF, -0.0, 0.0, 1e-300, -1e300],
        [float(rng.randrange(-3, 4)) for _ in range(100)],
        [rng.lognormvariate(0, 5) for _ in range(101)],
        # All values fall in one histogram bucket.
        [1e9 + rng.random() for _ in range(200)],
    ]
    percentiles = {
        f"p{percentile}": percentile for percentile in (0, 1, 7, 25, 50, 99, 100)
    }
    expected = []
    for batch_id, values in enumerate(batches):
        ranked = sorted(filter(is_finite, values))
        percentile_values = {
            n: ranked[max(math.ceil(len(ranked) * p / 100), 1) - 1]
            for n, p in percentiles.items()
        }
        expected.append(
            {"batch_id": batch_id, "value_count": len(ranked), **percentile_values}
        )
    rows = [
        (batch_id, value) for batch_id, values in enumerate(batches) for value in values
    ]
    df = make_df(spark, "batch_id bigint, x double", rows)
    assert_same_rows(
        statistics.compute_percentiles(df, col("x"), percentiles, exact=True), expected
    )


def compute_reference_results(values: list[float]) -> list[dict]:
    baseline = []
    consecutive_anomalies = 0
    results = []
    for index, value in enumerate(values):
        baseline_mean = mean(baseline) if len(baseline) >= 3 else None
        is_anomaly = baseline_mean is not None and abs(
            value - baseline_mean
        ) > 3 * pstdev(baseline) * (1 + 1e-9)
        consecutive_anomalies = consecutive_anomalies + 1 if is_anomaly else 0
        is_level_shift = consecutive_anomalies == 3
        results.append(
            {
                "baseline_mean": baseline_mean,
                "is_anomaly": is_anomaly,
                "new_level": is_level_shift,
            }
        )
        if is_level_shift:
            baseline = values[index - 2 : index + 1]
            consecutive_anomalies = 0
        elif not is_anomaly:
            baseline = [*baseline, value][-7:]
    return results


def test_clean_baseline(spark):
    rng = Random(3)
    values_by_series = {
        "shifting": [
            rng.gauss(100 * (n // 25) + 50 * (n % 11 == 5), 1) for n in range(200)
        ],
        "constant": [0.1] * 8 + [0.2, 0.1] + [0.3] * 7,
        "short": [1.0, 9.0],
    }
    expected = [
        {"name": name, "place": index, "metric_value": values[index], **result}
        for name, values in values_by_series.items()
        for index, result in enumerate(compute_reference_results(values))
    ]
    rows = [
        (row["name"], row["place"], row["metric_value"]) for row in reversed(expected)
    ]
    points_df = make_df(spark, "name string, place int, metric_value double", rows)
    # A small Arrow batch size forces a slice to span multiple record batches.
    with settings.overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        assert_same_rows(
            detect_clean_baseline_anomalies(points_df, ["name"], ["place"]), expected
        )


def test_clean_baseline_query_uses_latest_finite_version_of_each_point(spark, tmp_path):
    measurements = [
        (0, 1.0),
        (1, 2.0),
        (2, NAN),
        (3, 3.0),
        (4, 2.0),
        (5, 2.5),
        (4, 50.0),
    ]
    key = {"dataset_id": 1, "metric": "mean"}
    points = [
        key | {"measured_at": hours_after_noon(hour), "metric_value": x}
        for hour, x in measurements
    ]
    write_table(
        tmp_path, METRIC_HISTORY, [p | {"point_id": n} for n, p in enumerate(points)]
    )
    latest_points = [points[n] for n in (0, 1, 3, 6, 5)]
    results = compute_reference_results(
        [point["metric_value"] for point in latest_points]
    )
    expected = [
        point | result for point, result in zip(latest_points, results, strict=True)
    ]
    assert_same_rows(metric_anomalies_clean_baseline(spark, str(tmp_path)), expected)
