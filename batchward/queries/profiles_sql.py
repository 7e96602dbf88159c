"""DuckDB SQL equivalents of the ``profiles`` queries."""

from batchward.queries.history_sql import rolling_anomalies_sql
from batchward.queries.repairs_sql import (
    FINITE_TOTAL,
    TOTAL_MEAN,
    TOTAL_STDDEV,
    TYPE_CAST,
)

BATCH_METRICS = f"""
SELECT b.batch_id, count(row_id) AS row_count,
       count(order_total) / nullif(count(row_id), 0) AS total_completeness,
       {TOTAL_MEAN} AS total_mean, {TOTAL_STDDEV} AS total_stddev,
       count(DISTINCT customer_id) AS distinct_customers
FROM order_batches b LEFT JOIN landed_orders USING (batch_id)
GROUP BY 1
"""

BATCH_METRIC_ANOMALIES = f"""
WITH points AS (
    SELECT * FROM (SELECT batch_id, COLUMNS(* EXCLUDE batch_id)::DOUBLE FROM ({BATCH_METRICS}))
        UNPIVOT (metric_value FOR metric IN (COLUMNS(* EXCLUDE batch_id)))
    JOIN order_batches USING (batch_id)
)
SELECT batch_id, metric, metric_value, history_count, history_mean, history_stddev, is_anomaly
FROM ({rolling_anomalies_sql("points", "feed, metric", "arrived_at, batch_id")})
"""

FEED_METRICS_ROLLUP = f"""
WITH periods AS (SELECT *, unnest(['week', 'month']) AS period_kind FROM order_batches)
SELECT feed, period_kind, date_trunc(period_kind, arrived_at)::DATE AS period_start,
       count(DISTINCT p.batch_id) AS batches, count(row_id) AS row_count,
       count(order_total) / nullif(count(row_id), 0) AS total_completeness,
       {TOTAL_MEAN} AS total_mean, {TOTAL_STDDEV} AS total_stddev,
       min({FINITE_TOTAL}) AS total_min, max({FINITE_TOTAL}) AS total_max
FROM periods p LEFT JOIN landed_orders USING (batch_id)
GROUP BY 1, 2, 3
"""

_TEXT_COLUMNS = ("payment_method", "shipping_fee", "ship_date", "note")
_COMPARED_COLUMNS = (
    "customer_id",
    "order_total",
    "order_date",
    "item_count",
    *_TEXT_COLUMNS,
)

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT batch_id, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count({name}) / count(*) AS completeness,
           count(DISTINCT {name}) AS distinct_count,
           count({name}) FILTER (copies = 1) AS once_count,
           {f"max(length({name}))" if name in _TEXT_COLUMNS else "NULL"}::INTEGER AS max_length
    FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, {name}) AS copies FROM landed_orders)
    GROUP BY 1
    """ for name in ("order_id", *_COMPARED_COLUMNS))

TYPE_MISMATCH_PROFILE = f"""
WITH tested AS (
    SELECT o.*, fee_failed, date_failed FROM landed_orders o JOIN ({TYPE_CAST}) USING (row_id)
), cells (batch_id, column_name, cell, failed) AS (
    SELECT batch_id, 'shipping_fee', shipping_fee, fee_failed FROM tested
    UNION ALL SELECT batch_id, 'ship_date', ship_date, date_failed FROM tested
)
SELECT batch_id, column_name, count(cell) AS non_null, count(*) FILTER (failed) AS mismatches,
       mismatches / nullif(non_null, 0) AS mismatch_share,
       first(cell ORDER BY copies DESC, cell) FILTER (failed) AS top_mismatch
FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, column_name, cell) AS copies FROM cells)
GROUP BY 1, 2
"""

DELIVERY_LATENESS = """
SELECT feed, order_date::DATE AS order_day, count(*) AS row_count,
       count(DISTINCT batch_id) AS batches, count(*) FILTER (lag > 24) AS late_rows,
       count(*) FILTER (lag < 0) AS future_rows, max(lag) AS max_lag_hours,
       max(arrived_at) AS last_arrival
FROM (
    SELECT *, (epoch_us(arrived_at) - epoch_us(order_date)) / 3.6e9 AS lag
    FROM landed_orders JOIN order_batches USING (batch_id)
    WHERE order_date IS NOT NULL
)
GROUP BY 1, 2
"""

_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _COMPARED_COLUMNS
)

DUPLICATE_ORDER_KEYS = f"""
SELECT batch_id, order_id, count(*) AS copies, min(row_id) AS first_row_id,
       max(row_id) AS last_row_id, count(DISTINCT ({", ".join(_COMPARED_COLUMNS)})) AS versions,
       concat_ws(',', {_DIFFERING}) AS differing_columns
FROM landed_orders
WHERE order_id IS NOT NULL
GROUP BY 1, 2
HAVING copies > 1
"""

CROSS_BATCH_DUPLICATES = """
SELECT order_id, count(DISTINCT batch_id) AS batches, count(*) AS copies,
       first(batch_id ORDER BY arrived_at, batch_id, row_id) AS first_batch_id,
       first(order_total ORDER BY arrived_at, batch_id, row_id) AS first_total,
       last(batch_id ORDER BY arrived_at, batch_id, row_id) AS last_batch_id,
       last(order_total ORDER BY arrived_at, batch_id, row_id) AS last_total,
       first_total IS DISTINCT FROM last_total AS total_changed
FROM landed_orders JOIN order_batches USING (batch_id)
WHERE order_id IS NOT NULL
GROUP BY 1
HAVING batches > 1
"""

_SORTED_TOTALS = """
SELECT batch_id, count(*) AS n, list(order_total ORDER BY order_total) AS totals
FROM landed_orders WHERE isfinite(order_total) GROUP BY 1
"""

TOTAL_QUANTILES_EXACT = f"""
WITH fences AS (
    SELECT batch_id, n AS value_count, totals[(n + 3) // 4] AS q1, totals[(n + 1) // 2] AS median,
           totals[(3 * n + 3) // 4] AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM ({_SORTED_TOTALS})
)
SELECT fences.*, count(*) FILTER (order_total < lower_fence) AS below_count,
       count(*) FILTER (order_total > upper_fence) AS above_count
FROM fences JOIN landed_orders USING (batch_id)
WHERE isfinite(order_total)
GROUP BY ALL
"""

TOTAL_DISTRIBUTION_DRIFT = f"""
WITH pairs AS (
    SELECT batch_id, n, lag(batch_id) OVER arrivals AS previous_batch_id, lag(n) OVER arrivals AS m
    FROM order_batches JOIN ({_SORTED_TOTALS}) USING (batch_id)
    WINDOW arrivals AS (PARTITION BY feed ORDER BY arrived_at, batch_id)
    QUALIFY m IS NOT NULL
), steps AS (
    SELECT p.*, order_total, m AS step FROM pairs p JOIN landed_orders USING (batch_id)
    UNION ALL
    SELECT p.*, order_total, -n FROM pairs p JOIN landed_orders o ON o.batch_id = previous_batch_id
)
SELECT batch_id, previous_batch_id, n AS value_count, m AS previous_count,
       max(abs(gap)) / (n * m) AS distance, distance > 1.95 * sqrt((n + m) / (n * m)) AS drifted
FROM (
    SELECT *, sum(step) OVER (PARTITION BY batch_id ORDER BY order_total) AS gap
    FROM steps WHERE isfinite(order_total)
)
GROUP BY batch_id, previous_batch_id, n, m
"""

ADAPTIVE_VALUE_RANGES = f"""
WITH bounds AS (
    SELECT feed,
           list_sort(list(totals[(n + 99) // 100]))[(count(*) + 1) // 2] AS lower_bound,
           list_sort(list(totals[(99 * n + 99) // 100]))[(count(*) + 1) // 2] AS upper_bound
    FROM order_batches JOIN ({_SORTED_TOTALS}) USING (batch_id)
    WHERE arrived_at < '2025-06-16'
    GROUP BY 1
)
SELECT b.batch_id, lower_bound, upper_bound, count({FINITE_TOTAL}) AS value_count,
       avg(({FINITE_TOTAL} BETWEEN lower_bound AND upper_bound)::INTEGER) AS in_range_share,
       CASE WHEN in_range_share <= 0.95 THEN 'Anomaly' ELSE 'Passed' END AS outcome
FROM order_batches b LEFT JOIN bounds USING (feed) LEFT JOIN landed_orders USING (batch_id)
WHERE arrived_at >= '2025-06-16'
GROUP BY 1, 2, 3
"""

DANGLING_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS table_name, '{key}' AS column_name, count(*) AS row_count,
           count(lost) AS dangling_rows, count(DISTINCT lost) AS dangling_keys,
           min(lost)::VARCHAR AS first_dangling_key
    FROM (SELECT if({key} IN (SELECT {key} FROM {parent}), NULL, {key}) AS lost FROM {child})
    """
    for child, key, parent in (
        ("landed_orders", "batch_id", "order_batches"),
        ("fix_requests", "batch_id", "order_batches"),
        ("batch_diagnoses", "batch_id", "order_batches"),
        ("quality_rules", "feed", "order_batches"),
        ("run_diagnoses", "run_id", "past_runs"),
    )
)

DELIVERY_SCHEMA_DRIFT = """
WITH types AS (
    SELECT batch_id, lower(entry.column_name) AS column_name,
           array_to_string(list_sort(list(DISTINCT entry.data_type)), '|') AS spelling
    FROM (SELECT batch_id, unnest(file_columns) AS entry FROM delivery_files)
    WHERE entry.column_name IS NOT NULL AND entry.data_type IS NOT NULL
    GROUP BY 1, 2
), pairs AS (
    SELECT batch_id, feed,
           lag(batch_id) OVER (PARTITION BY feed ORDER BY arrived_at, batch_id) AS previous_batch_id
    FROM order_batches
    WHERE batch_id IN (SELECT batch_id FROM delivery_files WHERE file_columns IS NOT NULL)
)
SELECT p.batch_id, n.column_name, feed, previous_batch_id,
       CASE WHEN was.spelling IS NULL THEN 'added' WHEN is_now.spelling IS NULL THEN 'dropped'
            ELSE 'retyped' END AS change_kind,
       was.spelling AS old_type, is_now.spelling AS new_type
FROM pairs p
JOIN (SELECT DISTINCT column_name FROM types) n ON previous_batch_id IS NOT NULL
LEFT JOIN types was ON was.batch_id = previous_batch_id AND was.column_name = n.column_name
LEFT JOIN types is_now ON is_now.batch_id = p.batch_id AND is_now.column_name = n.column_name
WHERE was.spelling IS DISTINCT FROM is_now.spelling
"""
