"""Compare the iterative repairs with row-by-row Python reference implementations."""

import math
from statistics import mean, pstdev

import pytest

from batchward.queries import repairs
from batchward.sources.tables import LANDED_ORDERS
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    group_rows,
    is_finite,
    make_orders,
    write_table,
)

BATCHES = [
    {"order_total": [0.1] * 7},
    {"order_total": [None, NAN]},
    {"order_total": [INF, None]},
    {"order_total": [-INF, INF, 5.0, None]},
    {"order_total": [2e6, 3e6, None]},
    {"order_total": [0.3] * 9 + [0.7]},
    {"order_total": [-1.0, -9e9, 3.0, NAN, 4.0], "order_id": [1, 1, None, None, 2]},
    {"order_total": [float(n % 9) for n in range(40)] + [-90.0, 3e6, 9e15, None, INF]},
    {"order_total": [1e9 + n / 8 for n in range(30)] + [1e9 + 40]},
    {"order_total": [1.0, 2.0] * 20 + [1.7e308, 1.6e308, 1e200]},
    # Each iteration exposes only one more outlier, until the iteration limit is reached.
    {"order_total": [1.0] * 30 + [1e7 * 10.0**n for n in range(9)] + [None]},
    {"order_total": [-1.0] * 30 + [1e7 * 10.0**n for n in range(9)] + [None]},
    {"order_total": [1.0] * 30 + [1e7 * 10.0**n for n in range(11)]},
]


def write_order_batches(data_dir, batches: list[dict]) -> dict[int, list[dict]]:
    rows = [
        row
        for batch_id, columns in enumerate(batches)
        for row in make_orders(batch_id, **columns)
    ]
    write_table(data_dir, LANDED_ORDERS, rows)
    return group_rows(rows, "batch_id")


def filter_within_three_sigmas(values: list[float]) -> list[float]:
    if not values:
        return []
    mean_value = mean(values)
    max_deviation = 3 * pstdev(values) * (1 + 1e-9)
    return [value for value in values if abs(value - mean_value) <= max_deviation]


def reference_outlier_filter(rows: list[dict]) -> dict:
    values = initial_values = [
        row["order_total"] for row in rows if is_finite(row["order_total"])
    ]
    iterations = 0
    while (inliers := filter_within_three_sigmas(values)) != values and iterations < 30:
        values, iterations = inliers, iterations + 1
    aggregates = {"mean": mean, "stddev": pstdev, "min": min, "max": max}
    return {
        "rounds": iterations,
        "stable": inliers == values,
        "rows_before": len(initial_values),
        "rows_after": len(values),
    } | {f"final_{name}": aggregate(values) for name, aggregate in aggregates.items()}


def find_next_repair(rows: list[tuple]) -> tuple[str, list[tuple]] | None:
    """Return the first applicable repair and its result for (id, total) pairs, with NaN given as None."""
    ids = [key for key, _ in rows]
    deduplicated = [
        row
        for index, row in enumerate(rows)
        if row[0] is None or ids.index(row[0]) == index
    ]
    totals = [total for _, total in rows if total is not None]
    finite = [total for total in totals if math.isfinite(total)]
    if deduplicated != rows:
        return "deduplicate", deduplicated
    if any(total < 0 for total in totals):
        return "absolute", [(key, total and abs(total)) for key, total in rows]
    if any(total > 1e6 for total in totals):
        allowed_totals = {None, *filter_within_three_sigmas(finite)}
        return "outlier", [row for row in rows if row[1] in allowed_totals]
    if len(totals) < len(rows):
        fill_value = mean(finite) if finite else None
        return "fill", [
            (key, fill_value if total is None else total) for key, total in rows
        ]
    return None


def reference_repair_loop(records: list[dict]) -> dict:
    rows = [
        (r["order_id"], None if r["order_total"] is NAN else r["order_total"])
        for r in records
    ]
    applied = []
    while (
        (next_repair := find_next_repair(rows))
        and next_repair[1] != rows
        and len(applied) < 10
    ):
        applied.append(next_repair[0])
        rows = next_repair[1]
    return {
        "status": "stuck" if next_repair else "clean",
        "rounds": len(applied),
        "repairs": ",".join(applied),
        "rows_after": len(rows),
        "total_after": math.fsum(total for _, total in rows if is_finite(total)),
    }


def assert_filter_matches_reference(spark, data_dir, batches: list[dict]) -> None:
    expected = [
        {"batch_id": batch_id} | reference_outlier_filter(rows)
        for batch_id, rows in write_order_batches(data_dir, batches).items()
        if any(is_finite(row["order_total"]) for row in rows)
    ]
    assert_same_rows(
        repairs.filter_outliers_until_stable(spark, str(data_dir)), expected
    )


@pytest.mark.usefixtures("either_plan")
def test_filter_until_stable(spark, tmp_path):
    assert_filter_matches_reference(spark, tmp_path, BATCHES)


def test_filter_stops_after_thirty_iterations(spark, tmp_path):
    batch_totals = [
        [1.0] * 30 + [10.0 ** (n + 1) for n in range(outlier_count)]
        for outlier_count in (30, 31)
    ]
    assert_filter_matches_reference(
        spark, tmp_path, [{"order_total": totals} for totals in batch_totals]
    )


@pytest.mark.usefixtures("either_plan")
def test_repair_until_clean(spark, tmp_path):
    batches = write_order_batches(tmp_path, BATCHES)
    expected = [
        {"batch_id": batch_id} | reference_repair_loop(rows)
        for batch_id, rows in batches.items()
    ]
    assert_same_rows(repairs.repair_until_clean(spark, str(tmp_path)), expected)
