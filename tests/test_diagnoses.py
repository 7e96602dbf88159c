"""Tests for diagnosis parsing, guardrails and requests. All responses and summaries are synthetic."""

import json

import pytest

from batchward.operators import diagnoses
from batchward.operators.diagnoses import (
    CRITICAL_MESSAGE,
    LOW_CONFIDENCE_MESSAGE,
    TOO_MANY_FAILED_MESSAGE,
)
from batchward.queries import runs, runs_sql
from batchward.sources.tables import PAST_RUNS
from tests.awkward_tables import make_response
from tests.support import (
    assert_same_rows,
    column,
    connect_duckdb,
    collect_records,
    make_df,
    stored,
)

FALLBACK = ("medium", "ALERT_ONLY", 0.3)

# Response -> (root cause, severity, action, confidence).
PARSING_CASES = {
    make_response("Auto Fix", "CRIT", "0.85", "Cents"): (
        "Cents",
        "critical",
        "AUTO_FIX",
        0.85,
    ),
    make_response("auto-fix", " high ", "high", 7): (
        "Unknown",
        "medium",
        "ALERT_ONLY",
        0.5,
    ),
    make_response("revert", "lo", 85, ""): ("", "low", "ROLLBACK", 85.0),
    '{"severity": "low", "severity": "hi"}': ("Unknown", "high", "ALERT_ONLY", 0.5),
    '{"severity": "low"} then {"a": 1} DUPLICATE': (
        "Duplicate records detected",
        *FALLBACK,
    ),
    '{"severity": "low"}, {"a": 1}': ("Unable to parse", *FALLBACK),
    "{'cause': 'negative schema'}": (
        "Negative values in non-negative field",
        *FALLBACK,
    ),
    "A prototype was annulled.": ("Missing or null values detected", *FALLBACK),
    "filler " * 50_000 + "type": ("Schema or data type mismatch", *FALLBACK),
    None: ("Unable to parse", *FALLBACK),
}

# (recommended action, severity, confidence, failed rules, total rules) -> (final action, guardrail).
GUARDRAIL_CASES = [
    (("AUTO_FIX", "high", 0.8, 1, 10), ("AUTO_FIX", None)),
    (("AUTO_FIX", "high", 0.79, 0, 7), ("ALERT_ONLY", LOW_CONFIDENCE_MESSAGE)),
    (("AUTO_FIX", "critical", 0.1, 0, 7), ("ALERT_ONLY", CRITICAL_MESSAGE)),
    (("ALERT_ONLY", "critical", 0.9, 0, 7), ("ALERT_ONLY", CRITICAL_MESSAGE)),
    (("AUTO_FIX", "critical", 0.9, 1, 7), ("QUARANTINE", TOO_MANY_FAILED_MESSAGE)),
    (("ROLLBACK", "low", 0.1, 3, 0), ("ROLLBACK", None)),
    (("ROLLBACK", "low", 0.1, 1, None), ("QUARANTINE", TOO_MANY_FAILED_MESSAGE)),
    ((None, None, None, None, None), ("ALERT_ONLY", None)),
]


def test_responses_are_normalised(spark):
    responses_df = make_df(
        spark, "row_id int, diagnosis string", enumerate(PARSING_CASES)
    )
    parsed_df = (
        diagnoses.parse_replies(responses_df)
        .orderBy("row_id")
        .select(*diagnoses.DIAGNOSIS_FIELDS)
    )
    assert [tuple(row) for row in parsed_df.collect()] == list(PARSING_CASES.values())


def test_duplicate_json_keys_are_accepted_in_self_join(spark):
    duplicate_keys = '{"severity": "low", "severity": "high"}'
    deeply_nested = '{"a": 1, "a": ' + "[" * 2000 + "]" * 2000 + "}"
    texts = [
        duplicate_keys,
        duplicate_keys.replace('"high"', "'high'"),
        duplicate_keys.replace("}", ', "a": NaN}'),
        deeply_nested,
    ]
    responses_df = make_df(spark, "row_id int, diagnosis string", enumerate(texts))
    parsed_df = diagnoses.parse_replies(responses_df).select("row_id", "severity")
    self_joined_df = parsed_df.select("row_id").join(parsed_df, "row_id")
    assert column(self_joined_df, "severity", "row_id") == [
        "high",
        "medium",
        "medium",
        "medium",
    ]


def test_json_validation_matches_python_json_parser(spark):
    valid_json = '{"a": [1, -2.5e3, true, null], "b": {"c": "d\\n\\u00e9 }"}, "e": 0}'
    texts = [
        valid_json[:position] + insertion + valid_json[position + delete_count :]
        for position in range(len(valid_json))
        for insertion in ("", ",", "}", "]", '"', "0", "\n", "/**/", "'", "+")
        for delete_count in (0, 1)
    ]

    def is_json(text: str) -> bool:
        try:
            return isinstance(
                json.loads(text[text.index("{") : text.rindex("}") + 1]), dict
            )
        except ValueError:
            return False

    responses_df = make_df(spark, "row_id int, diagnosis string", enumerate(texts))
    assert column(diagnoses.parse_replies(responses_df), "parsed") == [
        is_json(text) for text in texts
    ]


def test_highest_priority_guardrail_determines_final_action(spark):
    schema = (
        "row_id int, recommended_action string, severity string, confidence_score double,"
        " failed_rules bigint, total_rules bigint"
    )
    diagnoses_df = make_df(
        spark, schema, [(n, *case) for n, (case, _) in enumerate(GUARDRAIL_CASES)]
    )
    decisions = diagnoses.apply_guardrails(diagnoses_df).orderBy("row_id").collect()
    assert [(row.final_action, row.guardrail_applied) for row in decisions] == [
        expected for _, expected in GUARDRAIL_CASES
    ]


@pytest.fixture
def summaries(awkward_dir) -> dict[int, str]:
    return {
        run["run_id"]: run["summary_json"] for run in stored(PAST_RUNS, awkward_dir)
    }


def test_requests_contain_full_summary_as_minified_json(spark, awkward_dir, summaries):
    requests = collect_records(runs.diagnosis_requests(spark, awkward_dir))
    sql = f"SELECT run_id FROM ({runs_sql.GATED_RUNS}) WHERE gate = 'diagnose'"
    failing_runs = connect_duckdb(awkward_dir).sql(sql)
    assert column(requests, "run_id", "run_id") == column(
        failing_runs, "run_id", "run_id"
    )
    for request in requests:
        prefix, _, payload = request["prompt"].partition(": ")
        unquoted_segments = (
            payload.replace("\\\\", "").replace('\\"', "").split('"')[::2]
        )
        assert prefix == "Analyze data quality issues"
        assert (request["message_role"], request["max_tokens"]) == ("user", 2048)
        assert json.loads(payload) == json.loads(summaries[request["run_id"]])
        assert not any(char.isspace() for char in "".join(unquoted_segments))


@pytest.mark.usefixtures("either_plan")
def test_manifests_are_preserved_when_paths_collide(spark, awkward_dir, summaries):
    manifests = collect_records(runs.quarantine_manifests(spark, awkward_dir))
    assert max(row["sharing_runs"] for row in manifests) > 1
    for row in manifests:
        manifest = json.loads(row.pop("manifest_json"))
        assert manifest.pop("quality_results") == json.loads(summaries[row["run_id"]])
        assert len(manifest) == 5 and manifest.items() <= row.items()
    assert_same_rows(
        manifests, connect_duckdb(awkward_dir).sql(runs_sql.QUARANTINED_RUN_ADDRESSES)
    )
