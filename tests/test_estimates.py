"""Tests that sketch-based estimates meet their error bounds on batches large enough to stress them."""

import math
from bisect import bisect_left, bisect_right

import pytest

from batchward.queries import profiles, repairs
from tests.support import connect_duckdb, group_rows, collect_records


@pytest.fixture(scope="module", params=["awkward_dir", "larger_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def database(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="module")
def ranked(database) -> dict[int, list[float]]:
    """Return each batch's finite order totals in ascending order."""
    sql = """SELECT batch_id, list(order_total ORDER BY order_total) FROM landed_orders
             WHERE isfinite(order_total) GROUP BY 1"""
    return dict(database.sql(sql).fetchall())


def assert_near_percentile(
    values: list[float], estimate: float, percentile: int
) -> None:
    first_rank = bisect_left(values, estimate) + 1
    last_rank = bisect_right(values, estimate)
    assert first_rank <= last_rank, "the estimate must be one of the values"
    assert last_rank >= (percentile - 1) * len(values) // 100
    assert first_rank <= math.ceil((percentile + 1) * len(values) / 100)


def test_approx_quantiles_are_within_error_bounds(spark, data_dir, ranked):
    estimates = collect_records(profiles.total_quantiles_approx(spark, data_dir))
    assert len(estimates) == 5 * len(ranked)
    for row in estimates:
        assert row["value_count"] == len(ranked[row["batch_id"]])
        assert_near_percentile(ranked[row["batch_id"]], row["estimate"], row["percent"])


def test_missing_values_are_filled_with_approx_median(
    spark, data_dir, database, ranked
):
    database.register("repaired", repairs.fill_nulls_median(spark, data_dir).toArrow())
    comparison = database.sql(
        """SELECT o.batch_id, coalesce(isnan(o.order_total), true) AS was_gap, filled,
                  if(filled, r.order_total, NULL) AS fill,
                  r.order_total IS DISTINCT FROM o.order_total AS changed
           FROM landed_orders o FULL JOIN repaired r USING (row_id) GROUP BY ALL"""
    )
    for (batch_id, was_missing), (row,) in group_rows(
        collect_records(comparison), "batch_id", "was_gap"
    ).items():
        assert row["filled"] == row["changed"] == (was_missing and batch_id in ranked)
        if row["filled"]:
            assert_near_percentile(ranked[batch_id], row["fill"], 50)


def test_iqr_filter_removes_outliers(spark, data_dir, ranked):
    rows_by_batch = group_rows(
        collect_records(repairs.filter_outliers_iqr(spark, data_dir)),
        "batch_id",
        "q1",
        "q3",
    )
    assert sorted(batch_id for batch_id, _, _ in rows_by_batch) == sorted(ranked)
    for (batch_id, q1, q3), rows in rows_by_batch.items():
        values, iqr_margin = ranked[batch_id], 1.5 * (q3 - q1)
        assert_near_percentile(values, q1, 25)
        assert_near_percentile(values, q3, 75)
        inliers = [
            value for value in values if q1 - iqr_margin <= value <= q3 + iqr_margin
        ]
        assert sorted(row["order_total"] for row in rows) == inliers


def test_approx_distinct_customer_counts_are_within_error_bounds(
    spark, data_dir, database
):
    exact_counts = database.sql("""WITH placed AS (
               SELECT *,
                      row_number() OVER (PARTITION BY feed ORDER BY arrived_at, batch_id) AS place
               FROM order_batches)
           SELECT b.batch_id, count(DISTINCT p.batch_id),
                  count(DISTINCT customer_id) FILTER (p.place = b.place),
                  count(DISTINCT customer_id)
           FROM placed b JOIN placed p ON p.feed = b.feed AND b.place - p.place BETWEEN 0 AND 6
           LEFT JOIN landed_orders o ON o.batch_id = p.batch_id
           GROUP BY 1 ORDER BY 1""").fetchall()
    approx_counts = sorted(
        profiles.distinct_customers_approx(spark, data_dir).collect()
    )
    for actual, expected in zip(approx_counts, exact_counts, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_approx_frequent_values_are_within_error_bounds(spark, data_dir, database):
    exact_counts = database.sql(
        """SELECT feed, column_name, value_text, count(*), feed_rows
           FROM (
               SELECT feed, count(*) OVER (PARTITION BY feed) AS feed_rows,
                      COLUMNS(['order_id', 'customer_id', 'item_count', 'payment_method'])::VARCHAR
               FROM landed_orders JOIN order_batches USING (batch_id)
           ) UNPIVOT (value_text FOR column_name IN (COLUMNS(* EXCLUDE (feed, feed_rows))))
           GROUP BY ALL HAVING count(*) * 200 >= feed_rows"""
    ).fetchall()
    allowed = {row[:3]: row[3:] for row in exact_counts}
    actual = {
        row[:3]: row
        for row in profiles.frequent_values_approx(spark, data_dir).collect()
    }
    required = {
        key
        for key, (row_count, feed_rows) in allowed.items()
        if row_count * 100 >= feed_rows
    }
    assert required <= actual.keys() <= allowed.keys()
    for key, row in actual.items():
        row_count, feed_rows = allowed[key]
        assert row.feed_rows == feed_rows
        assert abs(row.estimated_rows - row_count) <= 0.005 * feed_rows
