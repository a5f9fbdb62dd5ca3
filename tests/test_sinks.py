import shutil

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from slotwise.schema import columns
from slotwise.sinks.merged import MergedTable
from slotwise.sinks.partitioned import PartitionedTable, IncompleteOverwriteError
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.sinks.warehouse import open_warehouse
from tests.comparison import assert_same_rows
from tests.tables import list_data_files, make_df

SCHEMA = "key int, value int, part string"
ROWS = [(1, 10, "a"), (1, 11, "a"), (2, 20, "a"), (3, 30, "b"), (4, 40, "c")]


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), columns(SCHEMA), ["part"])
    table.append(make_df(spark, SCHEMA, ROWS))
    return table


def replace(table, rows, scope):
    table.replace(
        make_df(table.spark, SCHEMA, rows),
        make_df(table.spark, "key int, part string", scope),
        ["key"],
    )


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "value", F.raise_error(F.lit("made to fail")).cast("int")
    )


def test_count_handles_missing_populated_and_empty_tables(spark, table, tmp_path):
    assert (
        PartitionedTable(
            spark, str(tmp_path / "absent"), columns(SCHEMA), ["part"]
        ).count()
        == 0
    )
    assert table.count() == 5
    replace(table, [], [(1, "a"), (2, "a"), (3, "b"), (4, "c")])
    assert table.count() == 0
    table.append(
        make_df(
            spark, SCHEMA, [(None, None, "a"), (None, None, "a"), (None, None, None)]
        )
    )
    assert table.count() == 3


def test_replace_preserves_other_keys_and_skips_unaffected_partitions(table, tmp_path):
    files_before = list_data_files(tmp_path / "part=b")
    replace(table, [(1, 12, "a"), (5, 50, "c")], [(1, "a"), (5, "c")])
    assert_same_rows(
        table.read(),
        [(1, 12, "a"), (2, 20, "a"), (3, 30, "b"), (4, 40, "c"), (5, 50, "c")],
    )
    assert list_data_files(tmp_path / "part=b") == files_before


def test_deleting_last_row_empties_partition_for_external_readers(
    spark, table, tmp_path
):
    for _ in range(2):
        replace(table, [], [(3, "b"), (2, "a")])
        assert_same_rows(
            spark.read.parquet(str(tmp_path)),
            [(1, 10, "a"), (1, 11, "a"), (4, 40, "c")],
        )


def test_new_keys_are_appended_without_rewriting_files(table, tmp_path):
    files_before = list_data_files(tmp_path)
    replace(table, [(5, 50, "a")], [(5, "a")])
    assert files_before < list_data_files(tmp_path)


def test_failed_replace_preserves_existing_rows(spark, table):
    with pytest.raises(PySparkException, match="made to fail"):
        table.replace(
            with_failing_column(make_df(spark, SCHEMA, ROWS)),
            make_df(spark, "key int, part string", [(1, "a")]),
            ["key"],
        )
    assert_same_rows(table.read(), ROWS)


def test_retried_write_tasks_do_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made to fail")

    updates_df = make_df(spark, SCHEMA, [(3, 31, "b"), (5, 50, "d")])
    scope_df = make_df(spark, SCHEMA, ROWS[3:4])
    table.replace(
        updates_df,
        scope_df,
        ["key"],
        derive=lambda df: df.mapInArrow(fail_first_attempt, SCHEMA),
    )
    assert_same_rows(
        table.read(), [*ROWS[:3], (3, 31, "b"), (4, 40, "c"), (5, 50, "d")]
    )


def test_append_does_not_commit_orphaned_task_output(spark, table, tmp_path):
    # Simulate a killed job: output from completed tasks is staged here until the job commits.
    shutil.copytree(
        tmp_path / "part=b",
        tmp_path / "_temporary/0/task_202402281200_0001_m_000000/part=d",
    )
    table.append(make_df(spark, SCHEMA, [(3, 30, "d")]))
    assert_same_rows(table.read(), [*ROWS, (3, 30, "d")])


def test_writes_are_rejected_until_interrupted_overwrite_is_completed(table, tmp_path):
    # Simulate a crash after the old partition is deleted but before the staged one is moved into place.
    staging = tmp_path / ".spark-staging-1"
    staging.mkdir()
    (tmp_path / "part=a").rename(staging / "part=a")
    with pytest.raises(IncompleteOverwriteError, match="only copy"):
        replace(table, [(1, 12, "a")], [(1, "a")])
    (staging / "part=a").rename(tmp_path / "part=a")
    replace(table, [(1, 12, "a")], [(1, "a")])
    assert_same_rows(table.read(), [(1, 12, "a"), *ROWS[2:]])


def test_merged_table_compacts_small_runs_and_applies_increments_idempotently(
    spark, tmp_path
):
    def open_table():
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("value").alias("value"))

        return MergedTable(
            spark,
            str(tmp_path),
            columns("key bigint, value bigint"),
            ["key"],
            sum_by_key,
        )

    def make_increment(num_keys):
        return spark.range(num_keys).select(
            F.nullif("id", F.lit(0)).alias("key"), F.lit(1).alias("value")
        )

    open_table().add(make_increment(50_000), 0)
    [large_run] = tmp_path.iterdir()
    with pytest.raises(PySparkException, match="made to fail"):
        open_table().add(with_failing_column(make_increment(2)), 1)
    for increment_id in (1, 1, 2, 3, 4, 4, 5):
        open_table().add(make_increment(2), increment_id)
    assert_same_rows(
        open_table().read().groupBy("value").count(), [(1, 49_998), (6, 2)]
    )
    active_runs = set(map(str, tmp_path.iterdir())) - set(open_table().superseded())
    assert len(active_runs) == 3
    assert str(large_run) in active_runs
    with pytest.raises(ValueError, match="another stream"):
        open_table().add(make_increment(2), 0)


def test_files_are_gzip_compressed(table, tmp_path):
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(tmp_path)
    } == {"GZIP"}


def test_session_config_overrides_compression_codec(spark, tmp_path, configure):
    configure({"spark.slotwise.compression": "zstd"})
    SnapshotTable(spark, str(tmp_path)).publish(spark.range(3))
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(tmp_path)
    } == {"ZSTD"}


def test_snapshot_is_visible_only_after_commit(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        snapshots.read()
    snapshots.publish(make_df(spark, SCHEMA, ROWS))
    with pytest.raises(PySparkException, match="made to fail"):
        snapshots.publish(with_failing_column(snapshots.read()))
    with pytest.raises(KeyboardInterrupt), snapshots.next_version() as folder:
        spark.range(3).write.parquet(folder)
        raise KeyboardInterrupt
    assert_same_rows(snapshots.read(), ROWS)
    assert snapshots.superseded() == []

    first_version = snapshots.current()
    snapshots.publish(snapshots.read().where("key = 4"))
    assert_same_rows(snapshots.read(), ROWS[-1:])
    assert first_version in snapshots.superseded()
    assert snapshots.current() not in snapshots.superseded()


def test_empty_partitioned_snapshot_preserves_schema(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path))
    snapshots.publish(make_df(spark, SCHEMA, []), partition_by=["part"])
    assert snapshots.read().schema == columns(SCHEMA)


@pytest.mark.parametrize("in_catalog", [False, True])
def test_append_once_inserts_only_new_keys(spark, tmp_path, in_catalog):
    warehouse = open_warehouse(
        spark, "catalog:default" if in_catalog else str(tmp_path)
    )
    warehouse.append_once(
        "results", make_df(spark, SCHEMA, [(1, 10, "a"), (None, 0, "a")]), ["key"]
    )
    warehouse.append_once(
        "results",
        make_df(spark, SCHEMA, [(1, 99, "a"), (None, 99, "a"), (2, 20, "a")]),
        ["key"],
    )
    warehouse.append("results", make_df(spark, SCHEMA, [(2, 20, "a")]))
    assert_same_rows(
        warehouse.read("results", columns("value int")), [(0,), (10,), (20,), (20,)]
    )


def test_folder_warehouse_rejects_schema_mismatch(spark, tmp_path):
    warehouse = open_warehouse(spark, str(tmp_path))
    df = make_df(spark, SCHEMA, ROWS)
    warehouse.append("results", df)
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.append("results", df.withColumnRenamed("value", "other"))


def test_jdbc_warehouse_writes_new_rows_with_session_options(
    spark, monkeypatch, configure
):
    # JDBC reads and writes are mocked. The URL and user name are dummy values.
    configure({"spark.slotwise.jdbc.user": "loader"})
    existing_df = make_df(spark, "KEY int, VALUE int, PART string", ROWS[:1])
    writes = []
    monkeypatch.setattr(DataFrameReader, "load", lambda reader, **options: existing_df)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: writes.append((writer._df, options)),
    )

    warehouse = open_warehouse(spark, "jdbc:example://db.invalid/x")
    warehouse.append_once("results", make_df(spark, SCHEMA, ROWS[1:3]), ["key"])
    [(schema_df, create_options), (appended_df, append_options)] = writes
    assert (schema_df.dtypes, schema_df.count(), create_options["mode"]) == (
        appended_df.dtypes,
        0,
        "ignore",
    )
    assert_same_rows(appended_df, [(2, 20, "a")])
    assert append_options == {
        "format": "jdbc",
        "mode": "append",
        "url": "jdbc:example://db.invalid/x",
        "dbtable": "results",
        "user": "loader",
        "numPartitions": 8,
    }
