"""DuckDB SQL equivalents of the queries in ``runs``."""


def _json_member(document: str, key: str) -> str:
    """Extract a top-level field, using the last duplicate key. DuckDB's lookup uses the first."""
    position_from_end = f"list_position(list_reverse(json_keys({document})), '{key}')"
    return f"json_extract({document}, '$.*')[-{position_from_end}]"


def _json_typed_member(document: str, key: str, json_types: str, sql_type: str) -> str:
    member = _json_member(document, key)
    cast_expr = f"try_cast({member} ->> '$' AS {sql_type})"
    return f"if(json_type({member}) IN ({json_types}), {cast_expr}, NULL)"


def _json_string(document: str, key: str) -> str:
    return _json_typed_member(document, key, "'VARCHAR'", "VARCHAR")


def _json_integer(document: str, key: str) -> str:
    return _json_typed_member(document, key, "'BIGINT', 'UBIGINT'", "BIGINT")


def _json_number(document: str, key: str) -> str:
    return _json_typed_member(document, key, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def _strict_json_object(text: str) -> str:
    """Parse a JSON object, rejecting the trailing commas, NaN and Infinity that DuckDB accepts."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""
    CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
              AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')
         THEN {text} END::JSON
    """


def parse_replies_sql(table: str) -> str:
    """Select distinct replies from ``table`` with their normalised diagnosis and typed ``fix``."""
    return rf"""
    WITH spans AS (
        SELECT DISTINCT *, nullif(regexp_extract(diagnosis, '(?s)\{{.*\}}'), '') AS span
        FROM {table}
    ), documents AS MATERIALIZED (
        SELECT *, {_strict_json_object("span")} AS reply FROM spans
    ), members AS MATERIALIZED (
        SELECT *, reply IS NOT NULL AS parsed, lower(diagnosis) AS prose,
               lower({_json_string("reply", "severity")}) AS said_severity,
               replace(lower({_json_string("reply", "recommended_action")}), ' ', '_') AS said_action,
               {_json_string("reply", "confidence_score")} AS score_text,
               {_json_member("reply", "fix_instructions")} AS plan
        FROM documents
    )
    SELECT *,
           CASE WHEN parsed THEN coalesce({_json_string("reply", "root_cause")}, 'Unknown')
                WHEN regexp_matches(prose, 'null|missing') THEN 'Missing or null values detected'
                WHEN contains(prose, 'negative') THEN 'Negative values in non-negative field'
                WHEN contains(prose, 'duplicate') THEN 'Duplicate records detected'
                WHEN regexp_matches(prose, 'schema|type') THEN 'Schema or data type mismatch'
                ELSE 'Unable to parse' END AS root_cause,
           CASE WHEN said_severity IN ('critical', 'crit') THEN 'critical'
                WHEN said_severity IN ('high', 'hi') THEN 'high'
                WHEN said_severity IN ('low', 'lo') THEN 'low' ELSE 'medium' END AS severity,
           CASE WHEN said_action IN ('auto_fix', 'autofix', 'fix') THEN 'AUTO_FIX'
                WHEN said_action IN ('quarantine', 'isolate') THEN 'QUARANTINE'
                WHEN said_action IN ('rollback', 'revert') THEN 'ROLLBACK'
                ELSE 'ALERT_ONLY' END AS recommended_action,
           CASE WHEN NOT parsed THEN 0.3
                WHEN regexp_full_match(score_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN score_text::DOUBLE
                ELSE coalesce({_json_number("reply", "confidence_score")}, 0.5) END AS confidence_score,
           CASE WHEN len(json_keys(plan)) > 0 THEN struct_pack(
               fix_type := {_json_string("plan", "type")},
               column_name := {_json_string("plan", "column")},
               strategy := {_json_string("plan", "strategy")},
               fill_value := {_json_number("plan", "value")},
               negative_action := {_json_string("plan", "action")},
               key_columns := CASE WHEN json_type({_json_member("plan", "key_columns")}) = 'ARRAY'
                   THEN list_transform(json_extract({_json_member("plan", "key_columns")}, '$[*]'),
                       lambda e: if(json_type(e) = 'VARCHAR', e ->> '$', NULL)) END,
               keep_which := {_json_string("plan", "keep")},
               outlier_method := {_json_string("plan", "method")},
               threshold := {_json_number("plan", "threshold")},
               to_type := {_json_string("plan", "to_type")}) END AS fix
    FROM members
    """


def quarantine_paths_sql(timestamp_expr: str) -> str:
    """Return select expressions for a quarantined run's timestamp, data path and manifest path."""
    location = "replace(input_path, 's3://', '')"
    prefix = f"'s3://' || split_part({location}, '/', 1) || '/quarantine/' || quarantine_timestamp"
    return f"""
    strftime({timestamp_expr}, '%Y%m%d_%H%M%S') AS quarantine_timestamp,
    {prefix} || '/' || regexp_extract({location}, '/([^/]*)$', 1) AS quarantine_path,
    {prefix} || '/manifest.json' AS manifest_path
    """


_TOO_MANY_FAILED = (
    "coalesce(total_rules, 1) > 0 AND failed_rules / coalesce(total_rules, 1) > 0.1"
)
_UNSURE = "recommended_action = 'AUTO_FIX' AND confidence_score < 0.8"

GUARDED_ACTION = f"""
CASE WHEN {_TOO_MANY_FAILED} THEN 'QUARANTINE'
     WHEN severity = 'critical' OR {_UNSURE} THEN 'ALERT_ONLY'
     ELSE coalesce(recommended_action, 'ALERT_ONLY') END
"""

REPLIES = parse_replies_sql("run_diagnoses")

GATED_RUNS = f"""
WITH documents AS MATERIALIZED (
    SELECT *, {_strict_json_object("summary_json")} AS summary FROM past_runs
)
SELECT *, {_json_integer("summary", "total_rules")} AS total_rules,
       {_json_integer("summary", "passed_rules")} AS passed_rules,
       {_json_integer("summary", "failed_rules")} AS failed_rules,
       {_json_integer("summary", "anomalies_detected")} AS anomalies_detected,
       CASE WHEN summary_json IS NULL THEN 'job_failed'
            WHEN failed_rules > 0 OR anomalies_detected > 0 THEN 'diagnose'
            WHEN failed_rules IS NULL OR anomalies_detected IS NULL THEN 'unreadable'
            ELSE 'success' END AS gate
FROM documents
"""

SUMMARY_GATE_JOB = f"""
SELECT run_id, dataset_id, total_rules, passed_rules, failed_rules, anomalies_detected, gate,
       coalesce(passed_rules::HUGEINT + failed_rules + anomalies_detected = total_rules, false)
           AS consistent
FROM ({GATED_RUNS})
"""

DIAGNOSIS_PARSE = f"""
SELECT response_id, run_id, parsed, root_cause, severity, recommended_action, confidence_score
FROM ({REPLIES})
"""

DIAGNOSIS_FIX_PLANS = (
    f"SELECT response_id, run_id, fix.* FROM ({REPLIES}) WHERE fix IS NOT NULL"
)

DIAGNOSIS_PARSE_HEALTH = f"""
SELECT received_at::DATE AS received_day, count(*) AS responses,
       count(*) FILTER (span IS NULL) AS no_json, count(span) FILTER (NOT parsed) AS bad_json,
       count(*) FILTER (parsed) AS valid_json,
       count(*) FILTER (parsed AND coalesce(said_severity, '') NOT IN (
           'critical', 'crit', 'high', 'hi', 'medium', 'med', 'low', 'lo')) AS odd_severity,
       count(*) FILTER (parsed AND coalesce(said_action, '') NOT IN (
           'auto_fix', 'autofix', 'fix', 'quarantine', 'isolate', 'rollback', 'revert', 'alert',
           'alert_only', 'notify')) AS odd_action
FROM ({REPLIES})
GROUP BY 1
"""

DECISIONS = f"""
SELECT *, {GUARDED_ACTION} AS final_action,
       CASE WHEN {_TOO_MANY_FAILED} THEN 'Too many rules failed - quarantining data'
            WHEN severity = 'critical' THEN 'Critical issues require human review'
            WHEN {_UNSURE} THEN 'Confidence too low for auto-fix' END AS guardrail_applied
FROM ({REPLIES}) LEFT JOIN ({GATED_RUNS}) USING (run_id)
"""

DIAGNOSIS_DECISION_JOB = f"""
SELECT response_id, run_id, root_cause, severity, final_action AS recommended_action,
       confidence_score, guardrail_applied
FROM ({DECISIONS})
"""

GUARDRAIL_IMPACT = f"""
SELECT recommended_action AS proposed_action, final_action,
       coalesce(guardrail_applied, 'none') AS guardrail, count(*) AS responses,
       count(DISTINCT run_id) AS runs, avg(confidence_score) AS mean_confidence,
       count(*) / sum(count(*)) OVER (PARTITION BY recommended_action) AS share
FROM ({DECISIONS})
GROUP BY 1, 2, 3
"""

ROUTED_RUNS = f"""
WITH latest AS (
    SELECT run_id, 'diagnose' AS gate, response_id, root_cause, severity, recommended_action,
           confidence_score, fix
    FROM ({REPLIES})
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC, response_id DESC) = 1
)
SELECT *, if(gate = 'diagnose', {GUARDED_ACTION}, NULL) AS final_action,
       CASE WHEN gate = 'success' THEN 'publish' WHEN final_action = 'AUTO_FIX' THEN 'repair'
            WHEN final_action = 'QUARANTINE' THEN 'quarantine' ELSE 'alert' END AS route,
       CASE WHEN route = 'publish' OR route = 'repair' AND fix.fix_type IN (
                'fill_nulls', 'remove_negatives', 'deduplicate', 'filter_outliers') THEN 'SUCCESS'
            WHEN route = 'quarantine' THEN 'QUARANTINED'
            WHEN final_action IN ('ALERT_ONLY', 'ROLLBACK') THEN 'ALERTED'
            ELSE 'FAILED' END AS outcome
FROM ({GATED_RUNS}) LEFT JOIN latest USING (run_id, gate)
"""

RUN_ROUTES = f"SELECT run_id, gate, response_id, final_action, route, outcome FROM ({ROUTED_RUNS})"

ALERT_ROWS = f"""
SELECT run_id, dataset_id, started_at AS raised_at,
       CASE WHEN gate IN ('job_failed', 'unreadable') THEN 'job_failure'
            WHEN route = 'repair' THEN 'repair_failure'
            WHEN route = 'quarantine' THEN 'quarantined' ELSE 'review' END AS alert_kind,
       coalesce(severity, 'unknown') AS severity, coalesce(root_cause, 'Unknown') AS reason,
       if(severity = 'critical', 'critical', 'alerts') AS channel
FROM ({ROUTED_RUNS})
WHERE outcome <> 'SUCCESS'
"""

# Excludes the manifest JSON because its formatting is unspecified.
QUARANTINED_RUN_ADDRESSES = f"""
SELECT *, count(*) OVER (PARTITION BY manifest_path) AS sharing_runs
FROM (
    SELECT run_id, input_path AS original_path, {quarantine_paths_sql("started_at")},
           coalesce(root_cause, 'Unknown') AS reason, coalesce(severity, 'unknown') AS severity
    FROM ({ROUTED_RUNS})
    WHERE route = 'quarantine'
)
"""

FAILING_RULES = f"""
WITH details AS (
    SELECT *, json_extract({_json_member("summary", "anomaly_details")}, '$[*]') AS entries
    FROM ({GATED_RUNS})
), listed AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INTEGER AS entry_no
    FROM details
)
SELECT run_id, entry_no, dataset_id, started_at, {_json_string("entry", "rule")} AS rule_name,
       {_json_string("entry", "outcome")} AS outcome, {_json_string("entry", "actual_value")} AS actual_value
FROM listed
WHERE rule_name IS NOT NULL AND outcome IN ('Failed', 'Anomaly')
"""

RULE_FAILURE_RANKING = f"""
SELECT dataset_id,
       row_number() OVER (PARTITION BY dataset_id ORDER BY tripped_runs DESC, rule_name)::INTEGER
           AS place,
       rule_name, tripped_runs, tripped_runs / all_runs AS trip_rate, last_tripped_at
FROM (
    SELECT dataset_id, rule_name, count(DISTINCT run_id) AS tripped_runs,
           max(started_at) AS last_tripped_at
    FROM ({FAILING_RULES}) GROUP BY 1, 2
)
JOIN (SELECT dataset_id, count(*) AS all_runs FROM past_runs GROUP BY 1) USING (dataset_id)
QUALIFY place <= 3
"""

RULE_COFAILURE_SETS = f"""
WITH RECURSIVE trips AS MATERIALIZED (
    SELECT *, count(DISTINCT run_id) OVER () AS n,
           count(*) OVER (PARTITION BY rule_name) / n AS own_support
    FROM (SELECT DISTINCT run_id, rule_name FROM ({FAILING_RULES}))
), subsets AS (
    SELECT run_id, n, [rule_name] AS rules, own_support AS by_chance FROM trips
    UNION ALL
    SELECT s.run_id, s.n, list_append(rules, rule_name), by_chance * own_support
    FROM subsets s JOIN trips t ON s.run_id = t.run_id AND rule_name > rules[-1]
)
SELECT array_to_string(rules, ' & ') AS rule_set, len(rules)::INTEGER AS set_size,
       count(*) AS runs, count(*) / n AS support, support / any_value(by_chance) AS lift
FROM subsets
WHERE len(rules) > 1
GROUP BY rules, n
HAVING count(*) * 100 >= n
"""

DATASET_SCORECARD = f"""
WITH weeks AS (
    SELECT dataset_id, date_trunc('week', started_at)::DATE AS week_start, count(*) AS runs,
           count(*) FILTER (gate = 'success') AS clean_runs,
           count(*) FILTER (gate = 'diagnose') AS flagged_runs,
           runs - clean_runs - flagged_runs AS broken_runs, clean_runs / runs AS clean_rate
    FROM ({GATED_RUNS}) GROUP BY 1, 2
)
SELECT w.*, p.clean_rate AS previous_clean_rate
FROM weeks w LEFT JOIN weeks p ON p.dataset_id = w.dataset_id AND p.week_start = w.week_start - 7
"""

OUTAGE_RECOVERY = f"""
WITH placed AS (
    SELECT dataset_id, run_id, started_at, gate,
           row_number() OVER in_order AS place, lead(started_at) OVER in_order AS next_start
    FROM ({GATED_RUNS})
    WINDOW in_order AS (PARTITION BY dataset_id ORDER BY started_at, run_id)
), bad AS (
    SELECT *, place - row_number() OVER (PARTITION BY dataset_id ORDER BY place) AS stretch
    FROM placed WHERE gate <> 'success'
)
SELECT dataset_id, arg_min(run_id, place) AS first_run_id, min(started_at) AS began_at,
       count(*) AS bad_runs, last(next_start ORDER BY place) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(began_at)) / 3.6e9 AS hours_to_recover
FROM bad
GROUP BY dataset_id, stretch
"""

MISSED_RUNS = """
WITH gaps AS (
    SELECT dataset_id, started_at AS last_run_at,
           lead(started_at) OVER (PARTITION BY dataset_id ORDER BY started_at) AS next_run_at,
           (epoch_us(coalesce(next_run_at, max(started_at) OVER ())) - epoch_us(started_at)) / 1e6
               AS quiet
    FROM (SELECT DISTINCT dataset_id, started_at FROM past_runs)
), rhythms AS (
    SELECT dataset_id, list(quiet ORDER BY quiet)[(count(*) + 1) // 2] AS usual_gap_seconds,
           list(quiet ORDER BY quiet)[(count(*) + 3) // 4] >= 0.75 * usual_gap_seconds AS is_regular
    FROM gaps WHERE next_run_at IS NOT NULL GROUP BY 1
)
SELECT * EXCLUDE quiet, floor(quiet / usual_gap_seconds - 0.5)::BIGINT AS missed_runs
FROM gaps JOIN rhythms USING (dataset_id)
WHERE missed_runs > 0
"""
