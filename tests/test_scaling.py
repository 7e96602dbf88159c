"""Test cluster scalability: scan pruning, skew handling and shared checkpoints."""

from collections import Counter
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, spark_partition_id

from batchward import settings, workspace
from batchward.operators import joins, profiling, series
from batchward.operators.diagnosis_reports import compute_reply_latency
from batchward.operators.keys import mark_duplicates
from batchward.operators.repairs import Deduplicate, FillNulls, FilterOutliers
from batchward.queries import quality, repairs, runs
from batchward.sinks.batch_table import BatchTable
from batchward.sources.tables import (
    FIX_REQUESTS,
    LANDED_ORDERS,
    ORDER_BATCHES,
    PAST_RUNS,
    RUN_DIAGNOSES,
)
from tests.awkward_tables import summary
from tests.support import (
    LARGE_INPUT_LIMITS,
    NOON,
    batch,
    list_files,
    make_table_df,
    write_landing_file,
    make_orders,
    make_df,
    write_table,
)

ROW_COUNT = 24_000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Force large-input plans and yield one batch: half its rows share a key, the rest are in pairs."""
    skew_conf = {settings.HOT_GROUP_ROWS: 100, "spark.sql.adaptive.enabled": "false"}
    key = floor(greatest("id", lit(ROW_COUNT // 2 - 1)) / 2)
    with settings.overridden(spark, LARGE_INPUT_LIMITS | skew_conf):
        yield spark.range(ROW_COUNT).withColumns(
            {"row_id": col("id"), "batch_id": lit(1), "key": key}
        )


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == ROW_COUNT
    return max(sizes) / ROW_COUNT


def test_deduplication_spreads_hot_key_across_partitions(skewed):
    marked_df = workspace.checkpoint_eagerly(mark_duplicates(skewed, [col("key")]))
    assert max_partition_fraction(marked_df) < 1 / 3
    assert marked_df.where(col("copies") == ROW_COUNT // 2).count() == ROW_COUNT // 2


def test_batch_without_duplicates_is_not_shuffled(skewed):
    unique_df = skewed.withColumns({"batch_id": lit(2), "key": col("id")}).coalesce(1)
    df = workspace.checkpoint_eagerly(skewed.coalesce(1).union(unique_df))
    # The hot key fits within the broadcast limit, but the thousands of duplicate pairs do not.
    with settings.overridden(df.sparkSession, {settings.MAX_BROADCAST_BYTES: 1000}):
        marked_df = workspace.checkpoint_eagerly(mark_duplicates(df, [col("key")]))
    assert max_partition_fraction(marked_df.where(col("batch_id") == 1)) < 1 / 3
    assert max_partition_fraction(marked_df.where(col("batch_id") == 2)) == 1


def test_join_spreads_hot_key_across_partitions(skewed):
    joined_df = joins.with_group_stats(
        skewed, skewed.groupBy("key").count(), "key", "count", "row_id"
    )
    assert max_partition_fraction(workspace.checkpoint_eagerly(joined_df)) < 1 / 3


def test_join_splits_skewed_batch_when_stats_exceed_broadcast_limit(skewed):
    joined_df = joins.with_batch_stats(skewed, skewed.groupBy("batch_id").count())
    assert max_partition_fraction(workspace.checkpoint_eagerly(joined_df)) < 1 / 3


def test_range_join_is_exact_for_any_range_width(spark, either_plan):
    min_long, max_long = -(2**63), 2**63 - 1
    bounds = [
        min_long,
        -(2**40),
        -17,
        -1,
        0,
        3,
        4,
        15,
        16,
        255,
        256,
        10**12,
        max_long,
        None,
    ]
    points = list(product((1, 2), bounds))
    ranges = [*product([1], bounds, bounds), (1, 3, 4), (3, min_long, max_long)]
    points_df = make_df(spark, "batch_id bigint, row_id bigint", points)
    ranges_df = make_df(spark, "batch_id bigint, low bigint, high bigint", ranges)
    joined_df = joins.join_ranges(points_df, ranges_df, "row_id", "low", "high")
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (batch_id, row_id, low, high)
        for (batch_id, row_id), (range_batch_id, low, high) in product(points, ranges)
        if batch_id == range_batch_id
        and None not in (row_id, low, high)
        and low <= row_id <= high
    )
    assert joins.join_ranges(
        points_df, ranges_df.limit(0), "row_id", "low", "high"
    ).isEmpty()


def test_range_join_avoids_cartesian_product_within_batch(skewed, monkeypatch):
    starts_df = skewed.where(col("id") % 100 == 0)
    ranges_df = starts_df.selectExpr(
        "batch_id", "id AS low", "if(id = 0, 1e15, id + 99)::bigint AS high"
    )
    # With the final range predicate disabled, the join returns every candidate pair.
    monkeypatch.setattr(type(col("id")), "between", lambda *_: lit(True))
    assert (
        ROW_COUNT
        <= joins.join_ranges(skewed, ranges_df, "row_id", "low", "high").count()
        < 4 * ROW_COUNT
    )


def test_profiling_task_count_scales_with_input_size(spark):
    sc, job_group = spark.sparkContext, "profile"
    df = spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "1 AS batch_id", "id", "'café' AS note"
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    with settings.overridden(
        spark, {"spark.batchward.cellsPerTask": 2 * ROW_COUNT // 40}
    ):
        profile = sorted(
            map(tuple, profiling.profile_columns(df, ["id", "note"]).collect())
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert profile == [
        (1, "id", ROW_COUNT, 0, 1, ROW_COUNT, ROW_COUNT, None),
        (1, "note", ROW_COUNT, 0, 1, 1, 0, 4),
    ]

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    task_counts = [
        [tracker.getStageInfo(s).numTasks for s in sorted(job.stageIds)] for job in jobs
    ]
    # The single input task only repartitions the rows; values are counted before and after a shuffle.
    assert [1, 40, 40] in [stages[:3] for stages in task_counts]
    assert settings.shuffle_partitions(spark) == 8


def test_reused_duplicate_markers_are_not_reshuffled(skewed, plan_of):
    assert "Window" in plan_of(mark_duplicates(skewed, [col("key")]))
    assert "Window" not in plan_of(mark_duplicates(skewed, [col("key")], reused=True))


def test_repair_prunes_partitions_of_other_batches(spark, tmp_path):
    orders_df = make_table_df(
        spark, LANDED_ORDERS, make_orders(1, order_total=[1.0, None])
    )
    orders_df.write.partitionBy("batch_id").parquet(LANDED_ORDERS.path(tmp_path))
    corrupt_partition = Path(LANDED_ORDERS.path(tmp_path), "batch_id=2")
    corrupt_partition.mkdir()
    (corrupt_partition / "a.parquet").write_bytes(
        b"made up so that any read of it fails"
    )
    fix = {"fix_type": "fill_nulls", "column_name": "order_total"}
    write_table(tmp_path, FIX_REQUESTS, [{"request_id": 1, "batch_id": 1, "fix": fix}])
    write_table(tmp_path, ORDER_BATCHES, [batch(1), batch(2)])
    result = repairs.remediation_job(spark, str(tmp_path)).first()
    assert (result.rows_before, result.rows_after, result.values_changed) == (2, 2, 1)


def test_running_totals_spread_long_series_across_partitions(skewed):
    totals_df = series.with_running_totals(skewed, ["key"], ["row_id"], ["id"])
    assert max_partition_fraction(workspace.checkpoint_eagerly(totals_df)) < 1 / 3


@pytest.mark.parametrize("job", ["decisions", "waits"])
def test_aqe_skew_join_splits_run_with_many_responses(spark, tmp_path, plan_of, job):
    run = {"started_at": NOON, "summary_json": summary(failed=1)}
    responses = [
        {"response_id": n, "run_id": min(n, 99), "received_at": NOON}
        for n in range(ROW_COUNT)
    ]
    write_table(
        tmp_path, PAST_RUNS, [run | {"run_id": run_id} for run_id in range(100)]
    )
    for file_index in range(8):
        write_landing_file(tmp_path, RUN_DIAGNOSES, responses[file_index::8])

    aqe_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings.overridden(spark, LARGE_INPUT_LIMITS | aqe_conf):
        if job == "decisions":
            result_df = runs.diagnosis_decision_job(spark, str(tmp_path))
        else:
            result_df = compute_reply_latency(
                *(t.read(spark, tmp_path) for t in (PAST_RUNS, RUN_DIAGNOSES))
            )
        result_df.toArrow()
    assert "skew=true" in plan_of(result_df)


def test_broadcast_size_estimate_includes_string_lengths(spark, plan_of):
    def get_join_plan(text: str) -> str:
        lookup_df = joins.materialize_lookup_table(
            make_df(spark, "id bigint, reason string", [(1, text)])
        )
        return plan_of(spark.range(9).join(lookup_df, "id"))

    with settings.overridden(
        spark, LARGE_INPUT_LIMITS | {settings.MAX_BROADCAST_BYTES: 1000}
    ):
        assert "Broadcast" in get_join_plan("short")
        assert "Broadcast" not in get_join_plan("long" * 250)


def test_rules_prune_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(quality.rule_outcomes(spark, awkward_dir))
    assert "order_total" in plan and "note" not in plan and "customer_id" not in plan


def test_batch_filter_is_pushed_down_to_scan(spark, awkward_dir, plan_of):
    batch_ids_df = make_df(spark, "batch_id bigint", [(3,), (7,)])
    plan = plan_of(
        joins.filter_by_batches(LANDED_ORDERS.read(spark, awkward_dir), batch_ids_df)
    )
    assert "PushedFilters: [In(batch_id, [3,7])]" in plan


@pytest.mark.parametrize(
    "repair",
    [
        FillNulls(["order_total"], "mode"),
        FilterOutliers("order_total"),
        Deduplicate(["order_id"]),
    ],
    ids=lambda repair: type(repair).__name__,
)
def test_repair_does_not_shuffle_wide_rows(spark, awkward_dir, plan_of, repair):
    plan = plan_of(repair.apply(LANDED_ORDERS.read(spark, awkward_dir)))
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan


def test_each_document_is_parsed_once_without_python_udfs(spark, awkward_dir, plan_of):
    plan = plan_of(runs.run_routes(spark, awkward_dir))
    assert plan.count("parseJson") == 2 and "Python" not in plan


def test_large_write_compacts_small_batches_and_splits_skewed_batch(spark, tmp_path):
    batch_id = least(col("id") % 40, lit(20))
    df = spark.range(600_000, numPartitions=16).withColumn("batch_id", batch_id)
    assert BatchTable(spark, str(tmp_path)).replace(df, handled=df).count() == 600_000
    file_counts = Counter(file.parent.name for file in tmp_path.rglob("*.parquet"))
    assert file_counts.pop("batch_id=20") > 1
    assert set(file_counts.values()) == {1}


def test_checkpoints_are_written_to_shared_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = list_files(checkpoint_dir)
    df, total = workspace.checkpoint_with_total(spark.range(5), F.sum("id"))
    assert list_files(checkpoint_dir) - files_before and (df.count(), total) == (5, 10)
    assert Path(workspace.new_scratch_path(spark, "trial")).is_relative_to(
        checkpoint_dir
    )


def test_cluster_requires_checkpoint_directory():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
