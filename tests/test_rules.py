"""Test the seven quality rules on handwritten batches with manually computed outcomes."""

import json

import pytest

from batchward.operators import rules
from batchward.queries import quality, quality_sql
from batchward.sources.tables import LANDED_ORDERS, ORDER_BATCHES, MissingColumnsError
from tests.support import (
    INF,
    NAN,
    batch,
    connect_duckdb,
    make_table_df,
    group_rows,
    hours_after_noon,
    make_orders,
    collect_records,
)

# Each case holds a batch's column values and expected rule violations. Every batch arrives at noon.
CASES = {
    "sound": ({"order_total": [0.0, 1e6, None]}, {}),
    "null id": ({"order_id": [1, None, None]}, {"id_complete": "Failed"}),
    "repeated id": ({"order_id": [1, 1, 2]}, {"id_unique": "Failed"}),
    "one negative in 21": (
        {"order_total": [1.0] * 20 + [-0.01]},
        {"total_min": "Failed"},
    ),
    "one NaN in 20": (
        {"order_total": [1.0] * 19 + [NAN]},
        {"total_max": "Failed", "total_share": "Anomaly"},
    ),
    "infinities": (
        {"order_total": [INF, -INF]},
        {"total_min": "Failed", "total_max": "Failed", "total_share": "Anomaly"},
    ),
    "no totals": ({"order_total": [None, None]}, {}),
    "exactly a day old": (
        {"order_date": [hours_after_noon(-24), hours_after_noon(-90), None]},
        {},
    ),
    "over a day old": (
        {"order_date": [hours_after_noon(-24.001)]},
        {"freshness": "Failed"},
    ),
    "dated in the future": ({"order_date": [hours_after_noon(900)]}, {}),
    "no dates": ({"order_date": [None]}, {"freshness": "Failed"}),
    "empty": ({"order_id": []}, {"freshness": "Failed"}),
}


def get_rule_violations(assessment: dict) -> dict[str, str]:
    return {
        detail["rule"]: detail["outcome"] for detail in assessment["anomaly_details"]
    }


@pytest.fixture(scope="module")
def assessed_cases(spark) -> dict[str, dict]:
    indexed_cases = list(enumerate(CASES))
    rows = [
        row
        for batch_id, name in indexed_cases
        for row in make_orders(batch_id, **CASES[name][0])
    ]
    batches = [
        batch(batch_id, feed=name, arrived_at=hours_after_noon(0))
        for batch_id, name in indexed_cases
    ]
    assessed_df = rules.assess(
        make_table_df(spark, LANDED_ORDERS, rows),
        make_table_df(spark, ORDER_BATCHES, batches),
    )
    return {row["feed"]: row for row in collect_records(assessed_df)}


@pytest.mark.parametrize("name", CASES)
def test_reports_expected_rule_violations(assessed_cases, name):
    assessment = assessed_cases[name]
    assert get_rule_violations(assessment) == CASES[name][1]
    assert (
        assessment["passed_rules"]
        + assessment["failed_rules"]
        + assessment["anomalies_detected"]
        == 7
    )


def test_row_count_baseline_uses_previous_three_batches_including_empty_ones(spark):
    sizes_by_arrival = {7: 0, 6: 20, 5: 9, 4: 1, 3: 10, 2: 6}
    rows = [
        row
        for b, n in sizes_by_arrival.items()
        for row in make_orders(b, order_id=range(n))
    ]
    batches = [
        batch(b, arrived_at=hours_after_noon(index))
        for index, b in enumerate(sizes_by_arrival)
    ]
    assessed_df = rules.assess(
        make_table_df(spark, LANDED_ORDERS, rows),
        make_table_df(spark, ORDER_BATCHES, batches),
    )
    undersized_ids = {
        row["batch_id"]
        for row in collect_records(assessed_df)
        if "row_count" in get_rule_violations(row)
    }
    # Batch 5 has exactly 90% of (0 + 20) / 2, and batch 2 exactly 90% of (9 + 1 + 10) / 3.
    assert undersized_ids == {5, 4, 2}


def test_supports_custom_rule_set(spark):
    custom_rules = [
        rules.AtMost("basket", "item_count", 5),
        rules.IsUnique("one_order", "customer_id"),
    ]
    orders_df = make_table_df(
        spark,
        LANDED_ORDERS,
        make_orders(1, item_count=[5, 6], order_total=[-1.0, -1.0]),
    )
    (assessment,) = collect_records(
        rules.assess(
            orders_df, make_table_df(spark, ORDER_BATCHES, [batch(1)]), custom_rules
        )
    )
    assert (assessment["total_rules"], get_rule_violations(assessment)) == (
        2,
        {"basket": "Failed"},
    )


def test_missing_column_fails_fast(spark):
    orders_df = make_table_df(spark, LANDED_ORDERS, make_orders(1, order_id=[1])).drop(
        "order_date"
    )
    with pytest.raises(MissingColumnsError, match="order_date"):
        rules.assess(orders_df, make_table_df(spark, ORDER_BATCHES, [batch(1)]))


def test_summary_documents_list_violations_in_rule_order(spark, awkward_dir):
    outcomes = collect_records(
        connect_duckdb(awkward_dir).sql(quality_sql.RULE_OUTCOMES)
    )
    by_rule = group_rows(outcomes, "batch_id", "rule_name")
    documents = collect_records(quality.quality_summary_documents(spark, awkward_dir))
    assert len(documents) * 7 == len(outcomes)
    for row in documents:
        batch_outcomes = [
            by_rule[row["batch_id"], rule.name][0] for rule in rules.ORDER_RULES
        ]
        violations = [
            outcome for outcome in batch_outcomes if outcome["outcome"] != "Passed"
        ]
        document = json.loads(row["summary_json"])
        labels = [
            f"{outcome['rule_name']}:{outcome['outcome']}" for outcome in violations
        ]
        assert row["failing_rules"] == ",".join(labels)
        assert row["detail_count"] == 7 - document["passed_rules"] == len(violations)
        for detail, outcome in zip(
            document["anomaly_details"], violations, strict=True
        ):
            reported_value = detail["actual_value"] and float(detail["actual_value"])
            assert detail["rule"] == outcome["rule_name"]
            assert reported_value == pytest.approx(outcome["actual_value"], nan_ok=True)
