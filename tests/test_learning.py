"""Tests for the ML models: held-out accuracy, no temporal leakage, and robustness to edge cases."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, translate

from batchward.functions.temporal import timestamp_literal
from batchward.learning.batch_anomalies import score_batches
from batchward.learning.cause_clusters import cluster_causes
from batchward.learning.fix_success import predict_success
from batchward.learning.root_cause import predict_causes
from batchward.operators.incidents import get_latest_incidents
from batchward.queries import history_sql, models
from batchward.sources.tables import (
    INCIDENT_WRITES,
    LANDED_ORDERS,
    METRIC_HISTORY,
    ORDER_BATCHES,
)
from tests.support import (
    NAN,
    batch,
    column,
    connect_duckdb,
    make_table_df,
    group_rows,
    hours_after_noon,
    is_finite,
    make_orders,
    collect_records,
    make_df,
    write_table,
)

JUNE = datetime(2025, 6, 1)


def query_with_labels(result_df, data_dir: str, sql: str) -> list[tuple]:
    connection = connect_duckdb(data_dir)
    connection.register("result", result_df.toArrow())
    return connection.sql(sql).fetchall()


def test_metric_bounds_detect_labelled_anomalies(spark, larger_sample_dir):
    sql = """SELECT reviewed_anomaly, avg(is_anomaly::INTEGER)
             FROM result JOIN metric_history USING (dataset_id, metric, measured_at, metric_value)
             GROUP BY 1"""
    result_df = models.learned_metric_bounds(spark, larger_sample_dir)
    flag_rate_by_label = dict(query_with_labels(result_df, larger_sample_dir, sql))
    assert flag_rate_by_label[True] >= 0.8 and flag_rate_by_label[False] <= 0.05


def test_metric_bounds_capture_weekly_seasonality_without_leakage(spark, tmp_path):
    def compute_baseline(day: int) -> float:
        return 100.0 + day + 50 * (day % 7 == 0)

    series = {
        "regular": {day: compute_baseline(day) for day in range(-42, 7)},
        "broken later": {
            day: compute_baseline(day) if day < 0 else 1e9 for day in range(-42, 7)
        },
        "constant": {day: 0.1 for day in range(-3, 2)},
        "too short": {-3: NAN, -2: 1.0, -1: 1.0, 0: 9.0},
        "huge": {-3: 1e300, -2: -1e300, -1: 1e300, 0: 0.0},
    }
    points = [
        {
            "dataset_id": 1,
            "metric": name,
            "measured_at": JUNE + timedelta(day),
            "metric_value": x,
        }
        for name, values in series.items()
        for day, x in values.items()
    ]
    write_table(
        tmp_path, METRIC_HISTORY, [p | {"point_id": n} for n, p in enumerate(points)]
    )
    rows_by_metric = group_rows(
        collect_records(models.learned_metric_bounds(spark, str(tmp_path))), "metric"
    )

    for name in ("regular", "broken later"):
        forecast = column(rows_by_metric[name], "expected", "measured_at")
        assert forecast == pytest.approx([compute_baseline(day) for day in range(7)])
    flagged_metrics = {
        name
        for name, rows in rows_by_metric.items()
        if any(row["is_anomaly"] for row in rows)
    }
    assert flagged_metrics == {"broken later"}
    assert rows_by_metric["too short"][0]["lower_bound"] is None
    assert all(
        is_finite(rows_by_metric["huge"][0][bound])
        for bound in ("lower_bound", "upper_bound")
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_root_cause_predictions_match_held_out_labels(spark, samples, size):
    sql = """SELECT avg((predicted_cause = reviewed_cause)::INTEGER), avg(score)
             FROM result JOIN (SELECT DISTINCT * FROM run_diagnoses) USING (response_id)"""
    data_dir = str(samples / size)
    result_df = models.learned_root_cause(spark, data_dir)
    ((accuracy, confidence),) = query_with_labels(result_df, data_dir, sql)
    assert accuracy >= 0.7
    assert confidence == pytest.approx(accuracy, abs=0.1)


def test_root_cause_prediction_is_case_insensitive_and_requires_labels(spark):
    # Synthetic model responses.
    examples = {
        "sent twice": "duplicates",
        "blank cells": "missing_values",
        None: "duplicates",
    }
    train_df = make_df(
        spark, "diagnosis string, reviewed_cause string", examples.items()
    )
    texts = ["Blank CELLS", "blank cells", "filler " * 9000 + "twice", None]
    responses_df = make_df(spark, "row_id int, diagnosis string", enumerate(texts))

    predictions = collect_records(predict_causes(train_df, responses_df))
    assert (
        column(predictions, "predicted_cause")
        == ["missing_values"] * 2 + ["duplicates"] * 2
    )
    assert len(set(column(predictions, "score")[:2])) == 1
    assert (
        column(predict_causes(train_df.where("false"), responses_df), "score")
        == [None] * 4
    )


def test_large_vocabulary_retains_rare_tokens(spark):
    token_col = translate(col("id").cast("string"), "0123456789", "abcdefghij").alias(
        "diagnosis"
    )
    cause_col = explode(lit(["duplicates", "outliers"])).alias("reviewed_cause")
    rare_tokens_df = make_df(
        spark, "text string, cause string", [("x", "duplicates"), ("y", "outliers")]
    )
    train_df = spark.range(270_000).select(token_col, cause_col).union(rare_tokens_df)
    responses_df = make_df(spark, "row_id int, diagnosis string", enumerate("xy"))
    predictions_df = predict_causes(train_df, responses_df)
    assert column(predictions_df, "predicted_cause") == ["duplicates", "outliers"]


def test_success_probabilities_meet_held_out_auc_and_calibration_targets(
    spark, larger_sample_dir
):
    sql = f"""SELECT outcome, list(success_chance ORDER BY success_chance)
              FROM result JOIN ({history_sql.INCIDENT_STORE_UPSERT})
              USING (incident_id, incident_at) GROUP BY 1"""
    result_df = models.learned_fix_success(spark, larger_sample_dir)
    scores_by_outcome = dict(query_with_labels(result_df, larger_sample_dir, sql))
    positives = scores_by_outcome["SUCCESS"]
    negatives = scores_by_outcome["FAILED"]
    auc = np.searchsorted(negatives, positives).mean() / len(negatives)
    assert auc >= 0.7
    assert mean(positives + negatives) == pytest.approx(
        len(positives) / len(positives + negatives), abs=0.05
    )


@pytest.mark.parametrize(
    ("outcomes", "chance"), [([], None), (["FAILED"], 0), (["SUCCESS"], 1)]
)
def test_success_probability_with_empty_or_single_class_history(
    spark, outcomes, chance
):
    history_df = make_table_df(
        spark, INCIDENT_WRITES, [{"outcome": outcome} for outcome in outcomes]
    )
    attempt_df = make_table_df(
        spark, INCIDENT_WRITES, [{"write_id": 1, "confidence_score": NAN}]
    )
    assert column(
        predict_success(history_df, attempt_df), "success_chance", "write_id"
    ) == [chance]


@pytest.mark.parametrize("clusters", [3, None])
def test_descriptions_of_same_cause_cluster_together_without_shared_tokens(
    spark, clusters
):
    causes_by_fix_type = {
        "fill_nulls": ["blank amounts", "missing totals"],
        "deduplicate": ["rows sent twice", "replayed export"],
        "remove_negatives": ["sign flipped", "refunds mixed"],
    }
    rng = Random(4)
    incident_writes = [
        {
            "incident_id": fix_type,
            "incident_at": hours_after_noon(rng.uniform(0, 500)),
            "outcome": "SUCCESS",
            "root_cause": f"{rng.choice(descriptions)} at the {rng.choice(['kiosk', 'depot'])}",
            "fix_type": rng.choice([fix_type, None]),
            "write_id": write_id,
        }
        for fix_type, descriptions in causes_by_fix_type.items()
        for write_id in range(200)
    ]
    incidents_df = get_latest_incidents(
        make_table_df(spark, INCIDENT_WRITES, incident_writes)
    )
    clustered_rows = collect_records(cluster_causes(incidents_df, clusters))
    pair_counts = Counter(
        (row["incident_id"], row["cluster_id"]) for row in clustered_rows
    )
    assert sorted(cluster_id for _, cluster_id in pair_counts) == [1, 2, 3]
    assert set(pair_counts.values()) == {200}


def test_anomalous_batches_are_flagged_with_top_feature(spark, tmp_path):
    rng = Random(5)

    def generate_totals(count: int = 200, scale: float = 1) -> list[float]:
        return [
            scale * rng.lognormvariate(3, 0.5) for _ in range(count + rng.randrange(9))
        ]

    test_totals = [
        generate_totals(),
        generate_totals(scale=100),
        generate_totals(40),
        generate_totals(100) + [None] * 100,
        generate_totals(),
    ]
    train_totals = [generate_totals() for _ in range(14)]
    orders_by_batch = [
        make_orders(n, order_total=totals)
        for n, totals in enumerate(train_totals + test_totals)
    ]
    batches = [batch(n, arrived_at=JUNE + timedelta(n + 1)) for n in range(19)]
    batches[-1]["feed"] = "without history"
    write_table(
        tmp_path, LANDED_ORDERS, [row for orders in orders_by_batch for row in orders]
    )
    write_table(tmp_path, ORDER_BATCHES, batches)

    scored_rows = collect_records(models.learned_batch_anomalies(spark, str(tmp_path)))
    assert column(scored_rows, "is_anomaly", "batch_id") == [
        False,
        True,
        True,
        True,
        False,
    ]
    expected_top_features = ["total_level", "volume", "total_completeness", None]
    assert column(scored_rows, "top_feature", "batch_id")[1:] == expected_top_features


def test_oldest_batch_in_long_history_affects_anomaly_score(spark):
    def score_last_batch(oldest: float) -> float:
        values = [oldest, *[0.0] * 399, 1.0]
        profiles = [
            (n, "web", hours_after_noon(n), [value] * 9)
            for n, value in enumerate(values)
        ]
        schema = "batch_id bigint, feed string, arrived_at timestamp_ntz, features array<double>"
        cutoff = timestamp_literal(str(hours_after_noon(400)))
        return score_batches(make_df(spark, schema, profiles), cutoff).first().score

    # Scaled by the per-feature floors, the last batch's deviations sum to 1064 and their squares to 201216.
    assert score_last_batch(oldest=0.0) ** 2 == pytest.approx(409 / 9 * 201216)
    assert score_last_batch(oldest=1.0) ** 2 == pytest.approx(
        409 / 9 * (201216 - 1064**2 / 10)
    )


def test_models_return_finite_values_on_edge_case_data(spark, awkward_dir):
    results = {
        "score": models.learned_root_cause(spark, awkward_dir),
        "success_chance": models.learned_fix_success(spark, awkward_dir, "2025-06-15"),
        "cluster_id": models.incident_cause_clusters(spark, awkward_dir),
    }
    for name, result_df in results.items():
        values = column(result_df.select(col(name)), name, name)
        assert values and all(map(is_finite, values))
