"""Check that loads shuffle raw lines only once, whether or not the file listing can be broadcast."""

import re
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from slotwise.plans.batch_etl import run_batch_etl
from slotwise.plans.conversion import convert_drop
from slotwise.plans.landing import LandingZone, land_drop
from slotwise.plans.quarantine import split_rows
from slotwise.relational import routes
from slotwise.relational.chunks import PREPARTITIONED
from slotwise.relational.lookup import lookup_join
from slotwise.relational.routes import PartitionLayout, PartitionRouter
from slotwise.session import with_settings
from slotwise.sinks.warehouse import FolderWarehouse
from tests.comparison import assert_same_rows, get_physical_plan
from tests.tables import (
    Delivery,
    list_data_files,
    make_df,
    slot_filename,
    lines_with_elevations,
    write_drop,
)


@pytest.fixture
def drop(tmp_path):
    names = slot_filename(12, 10), slot_filename(12), slot_filename(13), "odd.csv"
    deliveries = (
        Delivery(name, lines_with_elevations(1, 2), feed=feed)
        for name in names
        for feed in (2, 1)
    )
    return write_drop(tmp_path / "drop", *deliveries)


@pytest.fixture
def text_shuffles(monkeypatch):
    """Collect the shuffles that include raw lines from the physical plan of every write."""
    shuffles, original_save = [], DataFrameWriter.save

    def save_spy(writer, *args, **options):
        shuffles.extend(
            re.findall(
                r"\) Exchange\nInput \[\d+\]: \[.*\bline#",
                get_physical_plan(writer._df),
            )
        )
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return shuffles


@pytest.fixture
def routed(without_broadcasts, configure):
    """Return a function that runs a routed lookup join on ``key`` with about 4,000 rows per task."""
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4000000"})

    def join(df, lookup_df, sizes_df=None):
        sizes_df = (
            df.groupBy("key").agg((1000 * F.count("*")).alias("bytes"))
            if sizes_df is None
            else sizes_df
        )
        router = PartitionRouter(
            "key",
            "id",
            PartitionLayout(F.col("folder"), F.col("key")),
            lambda: sizes_df,
        )
        return lookup_join(df, lookup_df, ["key"], spread_by=["id"], router=router)

    return join


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the keys are 0, a sixth are null, and the rest have ten rows each."""
    id_col = F.col("id")
    return spark.range(60_000).withColumn(
        "key", F.when(id_col % 3 == 0, 0).when(id_col % 6 != 1, F.floor(id_col / 20))
    )


@pytest.fixture
def table(spark):
    lookup_rows = [(key, key % 40) for key in range(3_100) if key % 7 != 3]
    return make_df(
        spark, "key int, folder int", [*lookup_rows, (None, 1), (1, 2), (2, None)]
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_batch_etl_shuffles_raw_lines_once(
    spark, tmp_path, drop, configure, text_shuffles, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    warehouse = FolderWarehouse(spark, str(tmp_path / "warehouse"))
    summary_df = run_batch_etl(
        spark, drop, None, str(tmp_path / "output"), warehouse, "1", "csv/*.csv"
    )
    assert_same_rows(
        summary_df.select("feed_id", "rows_converted", "average_elevation"),
        [(1, 8, 1.5), (2, 8, 1.5)],
    )
    assert len(text_shuffles) == 1


@pytest.mark.parametrize("load", [land_drop, convert_drop, split_rows])
def test_single_step_shuffles_raw_lines_once(
    spark, tmp_path, drop, without_broadcasts, text_shuffles, load
):
    load(spark, drop, str(tmp_path / "output"))
    assert len(text_shuffles) == 1


def test_plain_csv_files_are_shuffled_once(
    spark, tmp_path, without_broadcasts, text_shuffles
):
    (tmp_path / "drop").mkdir()
    for hour in (12, 13):
        (tmp_path / "drop" / slot_filename(hour)).write_text(
            "\n".join(lines_with_elevations(hour))
        )
    converted_df = convert_drop(spark, str(tmp_path / "drop"), str(tmp_path / "output"))
    assert_same_rows(
        converted_df.select("slot_hour", "elevation"),
        [("2024022812", 12), ("2024022813", 13)],
    )
    assert len(text_shuffles) == 1


def test_landed_lines_are_sorted_by_feed_and_file_name(spark, tmp_path, drop):
    land_drop(spark, drop, str(tmp_path / "output"))
    [file] = list_data_files(
        tmp_path / "output/data/slot_day=20240228/slot_hour=2024022812"
    )
    stored_rows = [
        (row["feed_id"], row["file_name"], row["line_no"])
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert stored_rows == list(
        product((1, 2), (slot_filename(12), slot_filename(12, 10)), (1, 2, 3))
    )


def test_read_as_written_uses_one_partition_per_file_and_preserves_session_config(
    spark, tmp_path, drop, configure
):
    configure(
        {"spark.sql.files.minPartitionNum": "1", "spark.slotwise.compression": "zstd"}
    )
    land_drop(spark, drop, str(tmp_path / "output"))
    original_conf = spark.conf.getAll
    lines_df = LandingZone(spark, str(tmp_path / "output")).lines.read_as_written()
    assert (
        lines_df.rdd.getNumPartitions()
        == len(list_data_files(tmp_path / "output/data"))
        == 3
    )
    assert lines_df.sparkSession.conf.get("spark.slotwise.compression") == "zstd"
    assert spark.conf.getAll == original_conf


def test_with_settings_preserves_config_not_modifiable_at_runtime(spark):
    base_session = SparkSession(
        spark.sparkContext,
        spark._jsparkSession.newSession(),
        {"spark.executor.memory": "2g"},
    )
    new_session = with_settings(base_session, {"spark.sql.shuffle.partitions": "3"})
    assert new_session.conf.getAll == {
        **base_session.conf.getAll,
        "spark.sql.shuffle.partitions": "3",
    }


@pytest.mark.parametrize("wrong_sizes", [None, [], [(0, -5), (1, 10**7), (2, None)]])
def test_routed_lookup_matches_plain_join_regardless_of_size_estimates(
    spark, routed, rows, table, wrong_sizes
):
    sizes_df = (
        None
        if wrong_sizes is None
        else make_df(spark, "key bigint, bytes bigint", wrong_sizes)
    )
    assert_same_rows(
        routed(rows, table, sizes_df).where(PREPARTITIONED).drop(PREPARTITIONED),
        rows.join(table, "key"),
    )


def test_routing_splits_hot_key_and_assigns_each_small_folder_to_one_task(
    routed, rows, table
):
    assignments = routed(rows, table).select(F.spark_partition_id(), "folder").collect()
    assert max(Counter(task for task, _ in assignments).values()) < 2 * 4_000
    tasks_per_folder = Counter(folder for _, folder in set(assignments))
    assert {tasks_per_folder[folder] for folder in range(3, 40)} == {1}


def test_routed_lookup_handles_hash_collisions(spark, routed, monkeypatch):
    monkeypatch.setattr(routes, "_BUCKETS", 1)
    grouped_by_hash = spark.range(300_000).groupBy(
        F.expr("shiftright(xxhash64(id, 0L), 32)")
    )
    key_a, key_b = (
        grouped_by_hash.agg(F.collect_list("id").alias("keys"))
        .where("size(keys) = 2")
        .first()["keys"]
    )
    df = make_df(spark, "key bigint, id int", [(key_a, 1), (key_b, 2)])
    lookup_df = make_df(spark, "key bigint, folder int", [(key_a, 10), (key_b, 20)])
    assert_same_rows(routed(df, lookup_df).select("id", "folder"), [(1, 10), (2, 20)])
    assert_same_rows(
        routed(df, lookup_df.where("folder = 10")).select("id", "folder"), [(1, 10)]
    )


@pytest.mark.parametrize("limit", ["_MOST_ROUTES", "_MOST_TASKS"])
def test_falls_back_to_salted_join_when_routing_limit_is_exceeded(
    routed, rows, table, monkeypatch, limit
):
    monkeypatch.setattr(routes, limit, 2)
    assert_same_rows(routed(rows, table), rows.join(table, "key"))
