"""Test individual repairs on handwritten batches and compare requested repairs with reference SQL."""

from datetime import date
from decimal import Decimal

import pytest

from batchward.operators.repairs import (
    Deduplicate,
    FillNulls,
    FilterOutliers,
    RemoveNegatives,
    TypeCast,
)
from batchward.plans.outputs import Outputs
from batchward.plans.remediation import remediate, validate_requests
from batchward.queries import repairs, repairs_sql
from batchward.sources.tables import (
    FIX_REQUESTS,
    LANDED_ORDERS,
    ORDER_BATCHES,
    TEXT_COLUMN_TYPES,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    batch,
    column,
    connect_duckdb,
    make_table_df,
    group_rows,
    make_orders,
    collect_records,
    make_df,
    stored,
)

TOTALS = [None, NAN, INF, -4.0, 1.0, 1.0, 2.0, 10.0]


@pytest.mark.parametrize(
    ("repair", "expected"),
    [
        (FillNulls(["order_total"]), [2.0, 2.0, *TOTALS[2:]]),
        (FillNulls(["order_total"], "median"), [1.0, 1.0, *TOTALS[2:]]),
        (FillNulls(["order_total"], "mode"), [1.0, 1.0, *TOTALS[2:]]),
        (
            FillNulls(["order_total"], "constant", {"order_total": 7}),
            [7.0, 7.0, *TOTALS[2:]],
        ),
        (RemoveNegatives(["order_total"]), ["NaN", INF, *TOTALS[4:]]),
        (
            RemoveNegatives(["order_total"], keep_nulls=True),
            [None, "NaN", INF, *TOTALS[4:]],
        ),
        (
            RemoveNegatives(["order_total"], "absolute"),
            [None, "NaN", INF, 4.0, *TOTALS[4:]],
        ),
        (
            RemoveNegatives(["order_total"], "zero"),
            [None, "NaN", INF, 0.0, *TOTALS[4:]],
        ),
        (Deduplicate(["order_total"]), [None, "NaN", INF, -4.0, 1.0, 2.0, 10.0]),
    ],
    ids=str,
)
def test_repair_returns_expected_totals_and_is_idempotent(spark, repair, expected):
    repaired_df = repair.apply(
        make_table_df(spark, LANDED_ORDERS, make_orders(1, order_total=TOTALS))
    )
    assert repaired_df.columns == list(LANDED_ORDERS.columns)
    assert column(repaired_df, "order_total") == expected
    assert column(repair.apply(repaired_df), "order_total") == expected


@pytest.mark.parametrize(
    ("repair", "totals", "kept"),
    [
        (FilterOutliers("order_total"), TOTALS, [1.0, 1.0, 2.0]),
        (
            FilterOutliers("order_total"),
            [-1.0, 2.0, 3.0, 4.0, 7.0],
            [-1.0, 2.0, 3.0, 4.0, 7.0],
        ),
        (FilterOutliers("order_total", "zscore", 1), TOTALS, [1.0, 1.0, 2.0]),
        (FilterOutliers("order_total", "zscore"), [0.1] * 7 + [None], [0.1] * 7),
        (FilterOutliers("order_total", "zscore"), [0.3] * 9 + [0.7], [0.3] * 9 + [0.7]),
        (FilterOutliers("order_total", "zscore"), [0.3] * 10 + [0.7], [0.3] * 10),
        (
            FilterOutliers("order_total", "zscore"),
            [0.3] * 40 + [1.7e308] * 2,
            [0.3] * 40,
        ),
    ],
    ids=[
        "iqr",
        "on the fences",
        "zscore",
        "constant",
        "exactly 3 sigma",
        "beyond 3 sigma",
        "huge",
    ],
)
def test_outlier_bounds_are_inclusive(spark, repair, totals, kept):
    orders_df = make_table_df(spark, LANDED_ORDERS, make_orders(1, order_total=totals))
    assert column(repair.apply(orders_df), "order_total") == kept


def test_fill_nulls_preserves_types_and_imputes_per_batch(spark):
    raw_rows = [
        (1, 1, -1, "1.00"),
        (2, 1, -2, "2.01"),
        (3, 1, None, None),
        (4, 2, None, None),
    ]
    typed_rows = [(*row[:3], row[3] and Decimal(row[3])) for row in raw_rows]
    df = make_df(
        spark, "row_id bigint, batch_id bigint, items int, fee decimal(5,2)", typed_rows
    )
    filled = collect_records(FillNulls(["items", "fee"]).apply(df))
    assert column(filled, "items") == [-1, -2, -1, None]
    assert column(filled, "fee")[2:] == [Decimal("1.51"), None]


def test_type_cast_accepts_only_plain_decimals_and_iso_dates(spark):
    fees = [" 1.005 ", "-1.005", "99999999.995", "1e2", ".5", "", None]
    dates = [
        "2024-02-29 ",
        "0001-01-01",
        "2025-02-29",
        "2025-6-1",
        "0000-01-01",
        "",
        None,
    ]
    repair = TypeCast(TEXT_COLUMN_TYPES)
    orders_df = make_table_df(
        spark, LANDED_ORDERS, make_orders(1, shipping_fee=fees, ship_date=dates)
    )
    cast_df = repair.apply(orders_df, annotate=True)
    assert column(cast_df, "shipping_fee") == [
        Decimal("1.01"),
        Decimal("-1.01"),
        *[None] * 5,
    ]
    assert column(cast_df, "ship_date") == [
        date(2024, 2, 29),
        date(1, 1, 1),
        *[None] * 5,
    ]
    assert column(repair.failure_counts(cast_df), "failed_casts", "column_name") == [
        4,
        4,
    ]


@pytest.mark.parametrize(
    ("kind", "arguments"),
    [
        (Deduplicate, ([],)),
        (Deduplicate, (["order_id"], "any")),
        (FillNulls, (["order_total"], "constant")),
        (RemoveNegatives, (["order_total"], "flip")),
        (FilterOutliers, ("order_total", "iqr", -1)),
        (FilterOutliers, ("order_total", "zscore", NAN)),
    ],
)
def test_repair_rejects_invalid_arguments(kind, arguments):
    with pytest.raises(ValueError):
        kind(*arguments)


def test_requested_repairs_match_sql_and_report_accurate_counts(spark, awkward_dir):
    # Approximate medians and quartiles are exact for batches this small.
    sql = f"SELECT * EXCLUDE order_date FROM ({repairs_sql.EXACTLY_REMEDIATED_ROWS})"
    expected = collect_records(connect_duckdb(awkward_dir).sql(sql))
    assert_same_rows(repairs.remediated_rows(spark, awkward_dir), expected)

    def serialize_amounts(row: dict) -> str:
        return repr(
            (row["order_total"] and row["order_total"] + 0.0, row["item_count"])
        )

    raw_rows = stored(LANDED_ORDERS, awkward_dir)
    raw_amounts = {row["row_id"]: serialize_amounts(row) for row in raw_rows}
    before = group_rows(raw_rows, "batch_id")
    after = group_rows(expected, "batch_id")
    results = collect_records(repairs.remediation_job(spark, awkward_dir))
    due_requests = collect_records(
        connect_duckdb(awkward_dir).sql(repairs_sql.DUE_REQUESTS)
    )
    assert column(results, "status", "batch_id") == column(
        due_requests, "status", "batch_id"
    )
    for result in results:
        written_rows = after[result["batch_id"]]
        changed_count = sum(
            serialize_amounts(row) != raw_amounts[row["row_id"]] for row in written_rows
        )
        expected_counts = (
            (len(written_rows), changed_count) if result["success"] else (None, None)
        )
        assert result["rows_before"] == len(before[result["batch_id"]])
        assert (result["rows_after"], result["values_changed"]) == expected_counts


def test_results_include_repair_details_or_rejection_reason(spark, tmp_path):
    fixes = [
        {"fix_type": "fill_nulls", "column_name": "order_total"},
        {"fix_type": "pray"},
    ]
    requests = [
        {"request_id": n, "batch_id": n, "fix": fix} for n, fix in enumerate(fixes, 1)
    ]
    orders_df = make_table_df(
        spark, LANDED_ORDERS, make_orders(1, order_total=[1.0, None])
    )
    batches_df = make_table_df(spark, ORDER_BATCHES, [batch(1), batch(2)])
    validated_df = validate_requests(
        make_table_df(spark, FIX_REQUESTS, requests), orders_df, batches_df
    )
    results = collect_records(
        remediate(orders_df, validated_df, Outputs(spark, tmp_path)).results
    )
    expected_details = "order_total: gaps closed (mean)"
    expected_error = "The request names no repair that is on offer"
    assert column(results, "details", "batch_id") == [expected_details, None]
    assert column(results, "error", "batch_id") == [None, expected_error]
