"""DuckDB SQL equivalent of the only ``models`` query that can be expressed in SQL."""

from batchward.queries.quality_sql import feed_rule_outcomes_sql

SUGGESTED_RULES = f"""
WITH ideas (kind, column_name, bound) AS (
    SELECT 'complete', unnest(['order_id', 'customer_id', 'order_total', 'order_date', 'item_count',
                               'payment_method', 'shipping_fee', 'ship_date', 'note']), NULL
    UNION ALL SELECT 'unique', unnest(['order_id', 'customer_id']), NULL
    UNION ALL SELECT 'min', unnest(['order_total', 'item_count']), 0::DOUBLE
), candidates AS (
    SELECT *, kind || column_name AS rule_id, NULL::DOUBLE AS threshold,
           unnest((SELECT list(DISTINCT feed) FROM order_batches)) AS feed
    FROM ideas
), tried AS (
    SELECT feed, kind, column_name, bound,
           count(*) FILTER (arrived_at < '2025-06-16') AS earlier_batches,
           count(*) FILTER (arrived_at < '2025-06-16' AND violations = 0) AS earlier_passes,
           count(*) FILTER (arrived_at >= '2025-06-16') AS later_batches,
           count(*) FILTER (arrived_at >= '2025-06-16' AND violations > 0) AS later_failures
    FROM ({feed_rule_outcomes_sql("candidates")})
    JOIN order_batches USING (batch_id) JOIN candidates USING (feed, rule_id)
    WHERE checked > 0
    GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT 1 FROM quality_rules r
    WHERE r.feed = t.feed AND r.kind = t.kind AND r.column_name = t.column_name) AS is_configured
FROM tried t
WHERE earlier_batches >= 3 AND earlier_passes * 5 >= earlier_batches * 4
"""
