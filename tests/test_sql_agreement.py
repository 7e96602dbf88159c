"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from batchward import settings
from batchward.cli import get_jobs
from batchward.queries import (
    history_sql,
    models_sql,
    profiles_sql,
    quality_sql,
    repairs_sql,
    runs_sql,
    streams_sql,
)
from tests.support import (
    LARGE_INPUT_LIMITS,
    assert_same_rows,
    connect_duckdb,
    collect_records,
)

JOBS = get_jobs()
MODULES = (
    quality_sql,
    repairs_sql,
    profiles_sql,
    runs_sql,
    history_sql,
    models_sql,
    streams_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in MODULES
    if hasattr(module, name.upper())
}

# Together, these jobs cover every query plan normally used only for very large inputs.
SIZE_DEPENDENT_JOBS = (
    "orders_run_end_to_end",
    "configured_rule_outcomes",
    "quarantine_release",
    "violating_rows",
    "deduplicate_last",
    "remediation_recheck",
    "repair_change_audit",
    "duplicate_order_keys",
    "cross_batch_duplicates",
    "total_distribution_drift",
    "outage_recovery",
    "fix_effectiveness",
    "known_fix_lookup",
    "failure_warning_signs",
    "metric_history_anomalies",
    "repair_chain",
    "missed_runs",
    "delivery_schema_drift",
)

CASES = [
    *[(name, "awkward", "small_input_plans") for name in STATEMENTS],
    *[(name, "awkward", "large_input_plans") for name in SIZE_DEPENDENT_JOBS],
    *[(name, "sample", "small_input_plans") for name in STATEMENTS],
]


@pytest.fixture(scope="module")
def data_dirs(awkward_dir, sample_dir) -> dict[str, str]:
    return {"awkward": awkward_dir, "sample": sample_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_case(job_name: str, dataset: str, plan_mode: str) -> list[dict]:
        session = spark.newSession()
        # Timestamps are timezone-naive, so a half-hour offset and DST must not affect results.
        session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        limits = LARGE_INPUT_LIMITS if plan_mode == "large_input_plans" else {}
        with settings.overridden(session, limits):
            return collect_records(JOBS[job_name](session, data_dirs[dataset]))

    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_duckdb(results, data_dirs, case):
    job_name, dataset, _ = case
    expected = collect_records(
        connect_duckdb(data_dirs[dataset]).sql(STATEMENTS[job_name])
    )
    assert expected, "an empty result would prove nothing"
    assert_same_rows(results[case].result(), expected)
