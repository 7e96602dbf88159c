"""DuckDB SQL equivalents of the ``quality`` queries."""

from batchward.queries.profiles_sql import BATCH_METRIC_ANOMALIES
from batchward.queries.repairs_sql import (
    FINITE_TOTAL,
    cast_rows_sql,
    exact_repair_sql,
    validate_requests_sql,
    validate_casts_sql,
)
from batchward.queries.runs_sql import (
    GUARDED_ACTION,
    parse_replies_sql,
    quarantine_paths_sql,
)

RULE_OUTCOMES = """
WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, order_id) AS copies FROM landed_orders
), measured AS (
    SELECT b.batch_id, feed, arrived_at, count(row_id) AS n,
           count(order_id) / nullif(count(row_id), 0) AS id_complete,
           count(order_id) FILTER (copies = 1) / nullif(count(order_id), 0) AS id_unique,
           min(order_total) AS total_min, max(order_total) AS total_max,
           count(*) FILTER (order_total BETWEEN 0 AND 1000000) / nullif(count(order_total), 0)
               AS total_share,
           (epoch_us(arrived_at) - epoch_us(max(order_date))) / 3.6e9 AS freshness
    FROM order_batches b LEFT JOIN marked USING (batch_id)
    GROUP BY 1, 2, 3
), compared AS (
    SELECT *, n * count(*) OVER earlier / nullif(sum(n) OVER earlier, 0) AS row_ratio
    FROM measured
    WINDOW earlier AS (
        PARTITION BY feed ORDER BY arrived_at, batch_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    )
), tested (batch_id, rule_name, actual_value, breached, breach) AS (
    SELECT batch_id, 'id_complete', id_complete, id_complete < 1, 'Failed' FROM compared
    UNION ALL SELECT batch_id, 'id_unique', id_unique, id_unique < 1, 'Failed' FROM compared
    UNION ALL SELECT batch_id, 'total_min', total_min, total_min < 0, 'Failed' FROM compared
    UNION ALL SELECT batch_id, 'total_max', total_max, total_max > 1000000, 'Failed' FROM compared
    UNION ALL SELECT batch_id, 'total_share', total_share, total_share <= 0.95, 'Anomaly'
        FROM compared
    UNION ALL SELECT batch_id, 'row_count', row_ratio, row_ratio <= 0.9, 'Anomaly' FROM compared
    UNION ALL SELECT batch_id, 'freshness', freshness, freshness IS NULL OR freshness > 24, 'Failed'
        FROM compared
)
SELECT batch_id, rule_name, CASE WHEN breached THEN breach ELSE 'Passed' END AS outcome,
       actual_value
FROM tested
"""

_CHECKED = f"""
SELECT *, CASE WHEN failed_rules = 0 THEN row_count ELSE 0 END AS curated_rows
FROM (
    SELECT batch_id, count(*) AS total_rules,
           count(*) FILTER (outcome = 'Passed') AS passed_rules,
           count(*) FILTER (outcome = 'Failed') AS failed_rules,
           count(*) FILTER (outcome = 'Anomaly') AS anomalies_detected
    FROM ({RULE_OUTCOMES}) GROUP BY 1
)
JOIN (
    SELECT b.batch_id, arrived_at, input_path, count(row_id) AS row_count
    FROM order_batches b LEFT JOIN landed_orders USING (batch_id) GROUP BY ALL
) USING (batch_id)
"""

ORDERS_QUALITY_JOB = f"""
SELECT batch_id, total_rules, passed_rules, failed_rules, anomalies_detected, curated_rows
FROM ({_CHECKED})
"""

ORDERS_QUALITY_INCREMENTAL = f"""
SELECT batch_id, CASE WHEN arrived_at < '2025-06-16' THEN 1 ELSE 2 END AS start_no,
       row_count, failed_rules, anomalies_detected, curated_rows
FROM ({_CHECKED})
"""


def feed_rule_outcomes_sql(rules: str, orders: str = "landed_orders") -> str:
    """Build SQL that evaluates each rule in the ``rules`` table on every batch of its feed."""
    return f"""
    WITH cells AS (
        SELECT *, count(*) OVER (PARTITION BY batch, name, cell) AS copies
        FROM (
            SELECT batch_id AS batch, COLUMNS(*)::VARCHAR
            FROM (SELECT * REPLACE (if(order_total = 0, 0, order_total) AS order_total)
                  FROM {orders})
        ) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE batch)))
    ), counted AS (
        SELECT batch_id, rule_id, threshold,
               coalesce(
                   kind IN ('complete', 'unique') AND column_name IN (
                       'row_id', 'batch_id', 'order_id', 'customer_id', 'order_total', 'order_date',
                       'item_count', 'payment_method', 'shipping_fee', 'ship_date', 'note')
                   OR kind IN ('min', 'max') AND column_name IN ('order_total', 'item_count')
                       AND isfinite(bound), false) AS usable,
               if(any_value(kind) = 'complete', count(name), count(cell)) AS n,
               count(name) FILTER (CASE kind
                   WHEN 'complete' THEN cell IS NULL
                   WHEN 'unique' THEN cell IS NOT NULL AND copies > 1
                   WHEN 'min' THEN try_cast(cell AS DOUBLE) < bound
                   WHEN 'max' THEN try_cast(cell AS DOUBLE) > bound END) AS bad
        FROM order_batches JOIN {rules} USING (feed)
        LEFT JOIN cells ON batch = batch_id AND name = column_name
        GROUP BY 1, 2, 3, 4
    )
    SELECT batch_id, rule_id, if(usable, n, NULL) AS checked, if(usable, bad, NULL) AS violations,
           CASE WHEN NOT usable THEN 'Error'
                WHEN threshold IS NULL AND bad > 0 THEN 'Failed'
                WHEN n > 0 AND (n - bad) / n <= threshold THEN 'Anomaly'
                ELSE 'Passed' END AS outcome
    FROM counted
    """


CONFIGURED_RULE_OUTCOMES = feed_rule_outcomes_sql("quality_rules")

CURATED_ORDERS = f"""
SELECT * FROM landed_orders
WHERE batch_id IN (SELECT batch_id FROM ({_CHECKED}) WHERE failed_rules = 0)
"""

CURATED_ORDERS_UPSERT = f"""
SELECT order_id, batch_id, row_id, customer_id, order_total, order_date
FROM ({CURATED_ORDERS}) JOIN order_batches USING (batch_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, batch_id DESC) = 1
"""

VIOLATING_ROWS = """
SELECT row_id, batch_id, order_id, order_total,
       concat_ws(',',
           CASE WHEN order_id IS NULL THEN 'id_complete' END,
           CASE WHEN count(order_id) OVER (PARTITION BY batch_id, order_id) > 1
                THEN 'id_unique' END,
           CASE WHEN order_total < 0 THEN 'total_min' END,
           CASE WHEN order_total > 1000000 THEN 'total_max' END) AS broken_rules
FROM landed_orders
QUALIFY broken_rules <> ''
"""

_LATEST_REPLIES = f"""
SELECT * FROM ({parse_replies_sql("batch_diagnoses")})
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY received_at DESC, response_id DESC) = 1
"""

_ROUTE = f"""
CASE WHEN failed_rules + anomalies_detected = 0 THEN 'publish'
     WHEN {GUARDED_ACTION} = 'AUTO_FIX' THEN 'repair'
     WHEN {GUARDED_ACTION} = 'QUARANTINE' THEN 'quarantine'
     ELSE 'alert' END
"""

_ROUTED = f"""
WITH diagnosed AS (SELECT * FROM ({_CHECKED}) LEFT JOIN ({_LATEST_REPLIES}) USING (batch_id))
SELECT *, {_ROUTE} AS route,
       CASE route WHEN 'publish' THEN 'SUCCESS'
                  WHEN 'repair' THEN if(status = 'ok', 'SUCCESS', 'FAILED')
                  WHEN 'quarantine' THEN 'QUARANTINED'
                  ELSE 'ALERTED' END AS outcome,
       if(route = 'quarantine', row_count, 0) AS quarantined_rows
FROM ({validate_requests_sql("diagnosed")})
"""

ORDERS_RUN_END_TO_END = f"""
SELECT batch_id, failed_rules, anomalies_detected, route, outcome,
       CASE WHEN outcome = 'SUCCESS' THEN NULL WHEN severity = 'critical' THEN 'critical'
            ELSE 'alerts' END AS alert_channel,
       curated_rows, quarantined_rows
FROM ({_ROUTED})
"""

ORDERS_RUN_RESTART = f"""
SELECT batch_id, outcome, curated_rows, quarantined_rows,
       1::BIGINT AS summaries, 1::BIGINT AS incidents,
       (outcome = 'QUARANTINED')::BIGINT AS manifests,
       (route = 'repair')::BIGINT AS repair_results,
       (outcome <> 'SUCCESS')::BIGINT AS alerts
FROM ({_ROUTED})
"""

QUARANTINE_JOB = f"""
SELECT batch_id, {quarantine_paths_sql("arrived_at")},
       coalesce(root_cause, 'Unknown') AS reason, coalesce(severity, 'unknown') AS severity,
       failed_rules, anomalies_detected, quarantined_rows
FROM ({_ROUTED})
WHERE route = 'quarantine'
"""

QUARANTINE_RELEASE = """
WITH tested AS (
    SELECT *, order_id IS NULL OR coalesce(order_total NOT BETWEEN 0 AND 1000000, false) AS invalid
    FROM landed_orders
), marked AS (
    SELECT *, NOT invalid AND row_id < max(row_id) OVER (PARTITION BY batch_id, order_id, invalid)
               AS duplicate
    FROM tested
), counted AS (
    SELECT b.batch_id, count(row_id) AS row_count,
           count(*) FILTER (invalid) AS invalid_rows,
           count(*) FILTER (duplicate) AS duplicate_rows,
           count(*) FILTER (order_date >= arrived_at - INTERVAL 24 HOUR) > 0 AS was_fresh,
           count(*) FILTER (
               order_date >= arrived_at - INTERVAL 24 HOUR AND NOT invalid AND NOT duplicate) > 0
               AS released
    FROM order_batches b LEFT JOIN marked USING (batch_id)
    GROUP BY 1
)
SELECT * EXCLUDE was_fresh,
       if(released, row_count - invalid_rows - duplicate_rows, 0) AS released_rows,
       row_count - released_rows AS held_rows
FROM counted
WHERE invalid_rows + duplicate_rows > 0 OR NOT was_fresh
"""

CURATED_ORDERS_ROLLBACK = f"""
WITH withdrawn AS (
    SELECT batch_id FROM ({_LATEST_REPLIES})
    WHERE recommended_action = 'ROLLBACK' AND severity <> 'critical'
), remaining AS (
    SELECT * FROM ({CURATED_ORDERS}) JOIN order_batches USING (batch_id)
    WHERE batch_id NOT IN (FROM withdrawn)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, batch_id DESC) = 1
)
SELECT order_id,
       CASE WHEN r.batch_id = s.batch_id THEN 'kept' WHEN r.batch_id IS NULL THEN 'removed'
            ELSE 'restored' END AS effect,
       if(effect = 'kept', NULL, s.batch_id) AS withdrawn_batch_id,
       r.batch_id, r.row_id, r.customer_id, r.order_total, r.order_date
FROM ({CURATED_ORDERS_UPSERT}) s LEFT JOIN remaining r USING (order_id)
"""

_UNREPAIRED = "customer_id, order_date, payment_method, shipping_fee, ship_date, note"

REPAIR_AND_PUBLISH_RUN = f"""
WITH counted AS (
    SELECT batch_id, input_path, count(*) FILTER (outcome <> 'Error') AS total_rules,
           count(*) FILTER (outcome = 'Failed') AS failed_rules,
           count(*) FILTER (outcome = 'Anomaly') + any_value(odd_metrics) AS anomalies_detected
    FROM order_batches LEFT JOIN ({CONFIGURED_RULE_OUTCOMES}) USING (batch_id)
    JOIN (SELECT batch_id, count(*) FILTER (is_anomaly) AS odd_metrics
          FROM ({BATCH_METRIC_ANOMALIES}) GROUP BY 1) USING (batch_id)
    GROUP BY 1, 2
), routed AS MATERIALIZED (
    SELECT *, response_id AS request_id, {_ROUTE} AS route
    FROM counted LEFT JOIN ({_LATEST_REPLIES}) USING (batch_id)
), due AS (FROM routed WHERE route = 'repair'
), requests AS MATERIALIZED ({validate_requests_sql("due")}
), casts AS MATERIALIZED ({validate_casts_sql("due")}
), repaired_orders AS MATERIALIZED (
    SELECT * EXCLUDE (request_id, repair) FROM ({exact_repair_sql("FROM requests", _UNREPAIRED)})
    UNION ALL BY NAME
    SELECT * EXCLUDE (column_name, old_text, new_text) REPLACE (
               if(column_name = 'ship_date', new_text, ship_date) AS ship_date,
               if(column_name = 'ship_date', shipping_fee, new_text) AS shipping_fee)
    FROM ({cast_rows_sql("FROM casts")})
), rechecked AS (
    SELECT batch_id, count(*) FILTER (outcome = 'Failed') AS failed_after
    FROM (SELECT batch_id, status FROM requests UNION ALL SELECT batch_id, status FROM casts)
    LEFT JOIN ({feed_rule_outcomes_sql("quality_rules", "repaired_orders")}) USING (batch_id)
    WHERE status = 'ok' GROUP BY 1
), decided AS (
    SELECT batch_id, total_rules, failed_rules, anomalies_detected, route, failed_after,
           CASE WHEN route = 'publish' OR failed_after = 0 THEN 'SUCCESS'
                WHEN route = 'repair' THEN 'FAILED'
                WHEN route = 'quarantine' THEN 'QUARANTINED' ELSE 'ALERTED' END AS outcome,
           CASE WHEN failed_after = 0 THEN 'repaired' WHEN failed_rules = 0 THEN 'raw'
                ELSE 'none' END AS published
    FROM routed LEFT JOIN rechecked USING (batch_id)
), versions (published, batch_id, row_id, order_total) AS (
    SELECT 'raw', batch_id, row_id, order_total FROM landed_orders
    UNION ALL SELECT 'repaired', batch_id, row_id, order_total FROM repaired_orders
)
SELECT decided.*, count(row_id) AS curated_rows, coalesce(sum({FINITE_TOTAL}), 0) AS curated_total
FROM decided LEFT JOIN versions USING (batch_id, published)
GROUP BY ALL
"""

VIOLATION_SEGMENTS = """
WITH cells AS (
    SELECT *, unnest(['customer_id', 'payment_method', 'item_count', 'order_hour']) AS dimension,
           unnest([customer_id::VARCHAR, payment_method, item_count::VARCHAR,
                   hour(order_date)::VARCHAR]) AS value_text
    FROM landed_orders
), tested AS (
    SELECT *, unnest(['id_complete', 'total_min', 'total_max']) AS rule_name,
           unnest([order_id IS NULL, order_total < 0, order_total > 1000000]) AS broken
    FROM cells
), segments AS (
    SELECT batch_id, rule_name, dimension, value_text, count(*) AS segment_rows,
           count(*) FILTER (broken) AS violations
    FROM tested GROUP BY ALL
), compared AS (
    SELECT *, sum(violations) OVER whole AS all_violations, sum(segment_rows) OVER whole AS all_rows
    FROM segments
    WINDOW whole AS (PARTITION BY batch_id, rule_name, dimension)
)
SELECT * EXCLUDE (all_violations, all_rows), violations / all_violations AS violation_share,
       violations * (all_rows - segment_rows)
           / nullif(segment_rows * (all_violations - violations), 0) AS risk_ratio
FROM compared
WHERE violations >= 3 AND violations * 5 >= all_violations
"""
