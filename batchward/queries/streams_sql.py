"""DuckDB SQL equivalents of the queries in ``streams``."""

from batchward.queries.history_sql import rolling_anomalies_sql
from batchward.queries.quality_sql import ORDERS_QUALITY_INCREMENTAL
from batchward.queries.repairs_sql import TOTAL_MEAN, TOTAL_STDDEV
from batchward.queries.runs_sql import DECISIONS, GATED_RUNS

STREAM_QUALITY_GATE = f"""
SELECT batch_id, row_count, failed_rules, anomalies_detected,
       if(failed_rules = 0, 'curated', 'quarantine') AS destination
FROM ({ORDERS_QUALITY_INCREMENTAL})
"""

STREAM_BATCH_METRICS = f"""
SELECT batch_id, count(*) AS row_count, count(order_total) / count(*) AS total_completeness,
       {TOTAL_MEAN} AS total_mean, {TOTAL_STDDEV} AS total_stddev,
       count(DISTINCT customer_id) AS distinct_customers, max(order_date) AS newest_order
FROM landed_orders
GROUP BY 1
"""

STREAM_HOURLY_QUALITY = """
SELECT feed, date_trunc('hour', order_date) AS window_start, count(*) AS row_count,
       count(*) - count(order_id) AS null_ids, count(*) - count(order_total) AS null_totals,
       count(*) FILTER (order_total < 0 OR order_total > 1000000) AS out_of_range,
       count(order_total) > 0 AND out_of_range * 20 >= count(order_total) AS is_anomaly
FROM landed_orders JOIN order_batches USING (batch_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
"""

STREAM_DEDUPLICATE = """
SELECT order_id, row_id, batch_id, customer_id, order_total, order_date FROM landed_orders
WHERE order_id IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)
"""

STREAM_ROW_QUARANTINE = """
SELECT row_id, batch_id, order_id, order_total,
       if(reason IS NULL, 'curated', 'quarantine') AS destination, reason
FROM (
    SELECT *, CASE WHEN order_id IS NULL THEN 'id_complete' WHEN order_total < 0 THEN 'total_min'
                   WHEN order_total > 1000000 THEN 'total_max' END AS reason
    FROM landed_orders
)
"""

STREAM_DIAGNOSIS_DECISIONS = f"""
SELECT run_id, response_id, root_cause, severity, final_action AS recommended_action,
       guardrail_applied
FROM ({DECISIONS})
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC, response_id DESC) = 1
"""

STREAM_DIAGNOSIS_TIMEOUTS = f"""
SELECT r.run_id, started_at, count(DISTINCT response_id) AS timely_responses,
       first(response_id ORDER BY received_at, response_id) AS response_id,
       (epoch_us(min(received_at)) - epoch_us(started_at)) / 1e6 AS wait_seconds,
       timely_responses = 0 AS timed_out
FROM ({GATED_RUNS}) r
LEFT JOIN run_diagnoses d
    ON d.run_id = r.run_id AND received_at BETWEEN started_at AND started_at + INTERVAL 2 HOUR
WHERE gate = 'diagnose'
GROUP BY 1, 2
"""

STREAM_METRIC_ANOMALIES = f"""
WITH points AS (SELECT DISTINCT * FROM metric_history WHERE isfinite(metric_value))
SELECT point_id, dataset_id, metric, metric_value, history_mean, history_stddev, is_anomaly
FROM ({rolling_anomalies_sql("points", "dataset_id, metric", "point_id")})
"""

STREAM_INCIDENT_EPISODES = """
WITH marked AS (
    SELECT *, coalesce(incident_at >= INTERVAL 24 HOUR + lag(incident_at) OVER (
        PARTITION BY dataset_id ORDER BY incident_at), true) AS starts_anew
    FROM (SELECT DISTINCT * FROM incident_writes WHERE dataset_id IS NOT NULL)
), numbered AS (
    SELECT *, count_if(starts_anew) OVER (PARTITION BY dataset_id ORDER BY incident_at) AS episode
    FROM marked
)
SELECT dataset_id, min(incident_at) AS began_at, max(incident_at) AS ended_at, count(*) AS writes,
       count(*) FILTER (severity = 'critical') AS critical_writes
FROM numbered
GROUP BY dataset_id, episode
"""
