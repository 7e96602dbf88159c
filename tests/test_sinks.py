"""Test repeated writes to batch tables, keyed tables and append-only logs."""

from itertools import permutations

import pytest
from pyspark.sql.functions import udf

from batchward.plans import stores
from batchward.sinks.batch_table import BatchTable
from batchward.sinks.keyed_table import KeyedTable, make_keep_latest_merge
from batchward.sinks.record_log import AppendOnlyLog
from batchward.sources import files
from batchward.sources.tables import METRIC_HISTORY
from tests.support import NOON, list_files, make_table_df, collect_records, make_df

CELL_SCHEMA = "batch_id bigint, cell string"


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_replace_overwrites_or_clears_only_handled_batches(
    spark, tmp_path, file_format
):
    table = BatchTable(spark, str(tmp_path), file_format)
    initial_df = make_df(spark, CELL_SCHEMA, [(1, "a"), (2, "b"), (2, "c"), (-3, "d")])
    table.replace(initial_df, handled=initial_df)

    batch_ids_df = make_df(spark, "batch_id bigint", [(2,), (-3,), (4,)])
    written_df = table.replace(make_df(spark, CELL_SCHEMA, [(2, None)]), batch_ids_df)
    assert collect_sorted_rows(written_df) == [(2, None)]
    assert collect_sorted_rows(table.read(CELL_SCHEMA)) == [(1, "a"), (2, None)]


def test_replace_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "batch_id=1").mkdir()
    (tmp_path / "batch_id=1" / "precious").touch()
    df = make_df(spark, CELL_SCHEMA, [(1, "a")])
    with pytest.raises(ValueError, match="other files"):
        BatchTable(spark, str(tmp_path)).replace(df, handled=df)
    assert list_files(tmp_path) == {tmp_path / "batch_id=1" / "precious"}


def test_unwritten_tables_read_as_empty(spark, tmp_path):
    path = str(tmp_path / "nothing")
    keyed_table = KeyedTable(spark, path, make_keep_latest_merge(["batch_id"]))
    for table in (
        BatchTable(spark, path),
        AppendOnlyLog(spark, path, "batch_id"),
        keyed_table,
    ):
        assert table.read(CELL_SCHEMA).collect() == []


def test_log_keeps_first_record_per_key(spark, tmp_path):
    log = AppendOnlyLog(spark, str(tmp_path), "batch_id", partition_by=("cell",))
    log.append(make_df(spark, CELL_SCHEMA, [(1, "a")]))
    log.append(make_df(spark, CELL_SCHEMA, [(1, "revised"), (2, "b")]))
    assert collect_sorted_rows(log.read(CELL_SCHEMA)) == [(1, "a"), (2, "b")]


def test_log_excludes_uncommitted_files_from_killed_writer(spark, tmp_path):
    df = make_df(spark, CELL_SCHEMA, [(1, "a")])
    log = AppendOnlyLog(spark, str(tmp_path), "batch_id")
    df.write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_202506100000_0001_m_000000")
    )
    log.append(df)
    assert collect_sorted_rows(log.read(CELL_SCHEMA)) == [(1, "a")]


def test_upserts_replace_whole_rows_and_compact_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), make_keep_latest_merge(["batch_id"]))
    for rows in ([(1, "a"), (2, "b")], [(3, "c")], [(2, "d")], [], [(3, None)]):
        table.upsert(make_df(spark, CELL_SCHEMA, rows))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "d"), (3, None)]
    assert (table.load_count(), len(table.superseded_folders())) == (5, 3)


def test_version_discovery_needs_no_expired_versions_or_directory_listing(
    spark, tmp_path
):
    for version, value in {1024: "a", 1040: "b", 1041: "c"}.items():
        load_dir = tmp_path / f"version-{version}" / f"load-{version - 1}-abc"
        make_df(spark, CELL_SCHEMA, [(version % 2, value)]).write.parquet(str(load_dir))
    table = KeyedTable(spark, str(tmp_path), make_keep_latest_merge(["batch_id"]))
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(files, "child_names")
        table.upsert(make_df(spark, CELL_SCHEMA, [(2, "d")]))
        assert collect_sorted_rows(table.read()) == [(0, "b"), (1, "c"), (2, "d")]
    assert (table.load_count(), table.superseded_folders()) == (
        1042,
        [f"{tmp_path}/version-1041"],
    )


def test_interrupted_load_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), make_keep_latest_merge(["batch_id"]))
    table.upsert(make_df(spark, CELL_SCHEMA, [(1, "a")]))
    partial_writer = make_df(spark, CELL_SCHEMA, [(1, "half")]).write
    partial_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    partial_writer.parquet(str(tmp_path / "version-2" / "load-1-abc"))
    assert collect_sorted_rows(table.read()) == [(1, "a")]

    table.upsert(make_df(spark, CELL_SCHEMA, [(2, "b")]), number=1)
    table.upsert(make_df(spark, CELL_SCHEMA, [(2, "replayed")]), number=1)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_metric_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    key = {"dataset_id": 1, "metric": "mean", "measured_at": NOON}
    versions = [key | {"point_id": 1, "metric_value": 5.0}, key | {"point_id": 2}]
    for attempt, (first, second) in enumerate(permutations(versions)):
        store = stores.metric_store(spark, str(tmp_path / str(attempt)))
        for version in (first, second, first):
            store.upsert(
                stores.prepare_metric_load(
                    make_table_df(spark, METRIC_HISTORY, [version])
                )
            )
        expected = {
            "point_id": 2,
            "metric_value": None,
            "first_point_id": 1,
            "first_value": 5.0,
        }
        assert collect_records(store.read()) == [key | expected]


@pytest.mark.parametrize(("row_count", "passes"), [(3, 1), (None, 2), (10**9, 2)])
def test_batches_known_to_be_small_are_written_in_one_pass(
    spark, tmp_path, row_count, passes
):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def get_batch_id(_row_id):
        rows_read.add(1)
        return 1

    # The optimizer estimates a million rows, although only three pass the filter.
    df = (
        spark.range(1_000_000)
        .where("id < 3")
        .withColumn("batch_id", get_batch_id("id"))
    )
    table = BatchTable(spark, str(tmp_path))
    table.write(
        df, make_df(spark, "batch_id bigint, row_count bigint", [(1, row_count)])
    )
    assert (table.read().count(), rows_read.value) == (3, 3 * passes)
