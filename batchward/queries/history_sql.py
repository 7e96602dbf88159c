"""DuckDB SQL reference queries for ``history``."""

from batchward.queries.runs_sql import GATED_RUNS, REPLIES, ROUTED_RUNS

_CAUSE = "trim(regexp_replace(lower(root_cause), ' +', ' ', 'g'), ' ')"


def rolling_anomalies_sql(table: str, partition_by: str, order_by: str) -> str:
    """Build SQL that compares each ``metric_value`` in ``table`` with the previous seven values."""
    return f"""
    SELECT *, coalesce(len(history), 0)::INTEGER AS history_count,
           list_min(history) = list_max(history) AS is_constant,
           CASE WHEN history_count < 3 THEN NULL WHEN is_constant THEN history[1]
                ELSE list_avg(history) END AS history_mean,
           CASE WHEN history_count < 3 THEN NULL WHEN is_constant THEN 0
                ELSE list_stddev_pop(history) END AS history_stddev,
           coalesce(abs(metric_value - history_mean) > 3 * history_stddev * (1 + 1e-9), false)
               AS is_anomaly
    FROM (
        SELECT *, list(metric_value) OVER (
            PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS history
        FROM {table}
    )
    """


INCIDENT_STORE_UPSERT = """
SELECT incident_id, incident_at, * EXCLUDE (incident_id, incident_at) FROM incident_writes
QUALIFY row_number() OVER (PARTITION BY incident_id, incident_at ORDER BY write_id DESC) = 1
"""

_INCIDENTS = f"SELECT *, nullif({_CAUSE}, '') AS cause FROM ({INCIDENT_STORE_UPSERT})"

INCIDENT_LOG_APPEND = f"""
WITH logged AS (
    SELECT 'run-' || run_id AS incident_id, started_at AS incident_at, dataset_id, outcome,
           final_action AS action_taken, root_cause, severity
    FROM ({ROUTED_RUNS})
)
SELECT * FROM logged
UNION ALL
SELECT incident_id, incident_at, dataset_id, outcome, action_taken, root_cause, severity
FROM ({INCIDENT_STORE_UPSERT}) ANTI JOIN logged USING (incident_id, incident_at)
"""

INCIDENT_PATTERNS = f"""
SELECT coalesce(cause, 'unknown') AS cause, coalesce(severity, 'unknown') AS severity,
       coalesce(action_taken, 'unknown') AS action_taken, count(*) AS incidents,
       count(DISTINCT dataset_id) AS datasets,
       (count(dataset_id) - datasets) / nullif(count(dataset_id), 0) AS repeat_rate,
       min(incident_at) AS first_seen, max(incident_at) AS last_seen
FROM ({_INCIDENTS})
GROUP BY 1, 2, 3
"""

FIX_EFFECTIVENESS = f"""
WITH incidents AS ({_INCIDENTS}), attempts AS (
    SELECT *, EXISTS (
        SELECT 1 FROM incidents later
        WHERE later.dataset_id = a.dataset_id AND later.cause = a.cause
          AND later.incident_at > a.incident_at
          AND later.incident_at <= a.incident_at + INTERVAL 7 DAY) AS came_back
    FROM incidents a
    WHERE cause IS NOT NULL AND action_taken = 'AUTO_FIX' AND fix_type IS NOT NULL
)
SELECT cause, fix_type, count(*) AS attempts, count(*) FILTER (outcome = 'SUCCESS') AS successes,
       successes / count(*) AS success_rate,
       count(*) FILTER (outcome = 'SUCCESS' AND came_back) AS relapses
FROM attempts
GROUP BY 1, 2
"""

KNOWN_FIX_LOOKUP = f"""
WITH questions AS (
    SELECT response_id, received_at, dataset_id, {_CAUSE} AS cause
    FROM ({REPLIES}) LEFT JOIN past_runs USING (run_id)
), cures AS (
    SELECT * FROM ({_INCIDENTS})
    WHERE action_taken = 'AUTO_FIX' AND outcome = 'SUCCESS' AND fix_type IS NOT NULL
)
SELECT response_id, q.cause,
       CASE WHEN c.dataset_id = q.dataset_id THEN 'dataset' WHEN write_id IS NOT NULL THEN 'any'
            ELSE 'none' END AS match_scope,
       incident_id, incident_at, fix_type
FROM questions q LEFT JOIN cures c ON c.cause = q.cause AND incident_at <= received_at
QUALIFY row_number() OVER (
    PARTITION BY response_id ORDER BY match_scope <> 'dataset', incident_at DESC, write_id DESC) = 1
"""

INCIDENT_SPIKES = f"""
WITH days AS (
    SELECT cause, incident_at::DATE AS incident_day, count(DISTINCT dataset_id) AS datasets
    FROM ({_INCIDENTS}) WHERE cause IS NOT NULL AND dataset_id IS NOT NULL GROUP BY 1, 2
)
SELECT d.cause, d.incident_day, d.datasets, coalesce(sum(p.datasets), 0) / 14 AS usual_datasets,
       d.datasets >= 3 AND d.datasets > 3 * usual_datasets AS is_spike
FROM days d
LEFT JOIN days p ON p.cause = d.cause AND d.incident_day - p.incident_day BETWEEN 1 AND 14
GROUP BY 1, 2, 3
"""

METRIC_STORE_UPSERT = """
SELECT dataset_id, metric, measured_at, max(point_id) AS point_id,
       last(metric_value ORDER BY point_id) AS metric_value,
       first(metric_value ORDER BY point_id) AS first_value,
       count(DISTINCT point_id) > 1 AS corrected
FROM metric_history
GROUP BY 1, 2, 3
"""

METRIC_HISTORY_ANOMALIES = f"""
WITH points AS (SELECT * FROM ({METRIC_STORE_UPSERT}) WHERE isfinite(metric_value))
SELECT dataset_id, metric, measured_at, metric_value, history_count, history_mean, history_stddev,
       is_anomaly
FROM ({rolling_anomalies_sql("points", "dataset_id, metric", "measured_at")})
"""

CONFIDENCE_CALIBRATION = f"""
WITH attempts AS (
    SELECT *, least(floor(confidence_score * 20 + 1e-8), 19)::INTEGER * 5 AS band
    FROM ({INCIDENT_STORE_UPSERT})
    WHERE action_taken = 'AUTO_FIX' AND outcome IN ('SUCCESS', 'FAILED')
      AND confidence_score BETWEEN 0 AND 1
), bands AS (
    SELECT fix_type, band AS from_percent, count(*) AS attempts,
           count(*) FILTER (outcome = 'SUCCESS') AS successes,
           avg(confidence_score) AS mean_confidence, successes / count(*) AS success_rate
    FROM attempts GROUP BY 1, 2
)
SELECT b.*, count(*) AS attempts_from_here,
       count(*) FILTER (outcome = 'SUCCESS') / count(*) AS success_rate_from_here
FROM bands b JOIN attempts a ON a.fix_type = b.fix_type AND band >= from_percent
GROUP BY ALL
"""

FAILURE_WARNING_SIGNS = f"""
SELECT run_id, r.dataset_id, started_at, metric, measured_at, metric_value, history_mean,
       (epoch_us(started_at) - epoch_us(measured_at)) / 3.6e9 AS lead_hours
FROM ({GATED_RUNS}) r
LEFT JOIN (SELECT * FROM ({METRIC_HISTORY_ANOMALIES}) WHERE is_anomaly) a
    ON a.dataset_id = r.dataset_id
   AND measured_at BETWEEN started_at - INTERVAL 24 HOUR AND started_at
WHERE gate = 'diagnose'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY measured_at DESC, metric DESC) = 1
"""
