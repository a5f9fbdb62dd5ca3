"""Tests for the file layout of exported and rewritten data, verified with non-Spark readers."""

import csv
import json
import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slotwise.plans.archive import (
    TimePartitionedArchive,
    compact_archive,
    export_sorted,
    with_position,
)
from slotwise.plans.exports import export_json_records, export_slot_csv
from slotwise.queries.formats import sorted_parquet_export
from slotwise.schema import FIELDS, TABLES
from slotwise.sinks import formats
from slotwise.sources.tables import read_table
from tests.comparison import assert_same_rows, rows_of
from tests.tables import list_data_files, make_df, slot_filename


def make_archive_df(spark, *names_and_ids):
    rows = [
        (1, name, station_id, ' a "b", c ', None, 0.1 + 0.2, 2.5, 7)
        for name, station_id in names_and_ids
    ]
    return make_df(spark, TABLES["station_archive"], rows)


def test_json_export_writes_valid_stations_and_quarantines_invalid(
    spark, tmp_path, any_folder
):
    stations_df = read_table(spark, any_folder, "stations")
    exported_rows = export_json_records(stations_df, str(tmp_path)).collect()
    valid_rows = [
        row
        for row in stations_df.collect()
        if None not in tuple(row) and math.isfinite(row.lon + row.lat)
    ]
    expected = {
        row.id: {**row.asDict(), "name": f'"{row.name}"', "address": f'"{row.address}"'}
        for row in valid_rows
    }
    assert {row.id: json.loads(row.payload) for row in exported_rows} == expected
    assert [{name: row[name] for name in FIELDS} for row in exported_rows] == [
        expected[row.id] for row in exported_rows
    ]

    quarantine_table = pq.read_table(next(tmp_path.glob("*/set_aside")))
    assert len(exported_rows) + quarantine_table.num_rows == stations_df.count()
    assert all(quarantine_table["unfit_fields"].to_pylist())


def test_csv_export_writes_one_file_per_slot_and_overwrites_only_that_partition(
    spark, tmp_path
):
    export_slot_csv(
        make_archive_df(
            spark, (slot_filename(1), 1), (slot_filename(1, 10), 2), ("odd.csv", 3)
        ),
        str(tmp_path),
    )
    export_slot_csv(
        make_archive_df(spark, (slot_filename(1), 4), (slot_filename(1), None)),
        str(tmp_path),
    )
    actual = {
        file.parent.name: list(csv.reader(file.read_text().splitlines()))
        for file in list_data_files(tmp_path)
    }
    values = [' a "b", c ', "", "0.30000000000000004", "2.5", "7"]
    assert actual == {
        "slot_stamp=202402280100": [list(FIELDS), ["4", *values]],
        "slot_stamp=202402280110": [list(FIELDS), ["2", *values]],
    }


def test_sorted_export_contains_all_archive_rows_in_order(spark, any_folder):
    exported_df = sorted_parquet_export(spark, any_folder)
    rows = sorted(exported_df.collect(), key=lambda row: row.position)
    sort_keys = [
        (row.id is None, row.id or 0, row.file_name, row.feed_id) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert_same_rows(
        exported_df.drop("position"), read_table(spark, any_folder, "station_archive")
    )


def test_sorted_export_splits_skewed_key_across_tasks_and_caps_file_size(
    spark, tmp_path, configure, without_broadcasts
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_key = F.when(F.col("id") % 2 == 0, 500).otherwise(F.hash("id") % 1_000)
    spark.range(8_000).select(skewed_key.alias("key")).write.parquet(
        str(tmp_path / "input")
    )
    input_df = spark.read.parquet(str(tmp_path / "input"))
    exported_df = with_position(
        export_sorted(input_df, str(tmp_path / "output"), ["key"], rows_per_file=400)
    )

    keys_by_file = {
        file.name: pq.read_table(file)["key"].to_pylist()
        for file in sorted(list_data_files(tmp_path / "output"))
    }
    keys_in_file_order = [key for keys in keys_by_file.values() for key in keys]
    assert keys_in_file_order == sorted(keys_in_file_order)
    assert_same_rows(exported_df, list(enumerate(keys_in_file_order, start=1)))
    assert max(map(len, keys_by_file.values())) == 400
    assert (
        len({name.split("-")[1] for name, keys in keys_by_file.items() if 500 in keys})
        >= 4
    )


def test_sorted_export_caps_task_count_to_preserve_file_name_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(formats, "MOST_SORTING_TASKS", 3)
    spark.range(1_000, 0, -1).write.parquet(str(tmp_path / "input"))
    exported_df = export_sorted(
        spark.read.parquet(str(tmp_path / "input")), str(tmp_path / "output"), ["id"]
    )
    assert len(list_data_files(tmp_path / "output")) == 3
    assert_same_rows(with_position(exported_df), [(i, i) for i in range(1, 1_001)])


@pytest.mark.parametrize(
    "end", [datetime(2024, 2, 26, 23, 50, 1), datetime(2024, 2, 27)]
)
def test_read_range_prunes_date_partitions(spark, tmp_path, end):
    names = [
        slot_filename(23, 50, 25),
        slot_filename(0, 0, 26),
        slot_filename(23, 50, 26),
        slot_filename(0, 0, 27),
        "odd.csv",
    ]
    archive = TimePartitionedArchive(spark, str(tmp_path))
    archive.store(make_archive_df(spark, *zip(names, range(5))))
    assert spark.read.parquet(str(tmp_path)).count() == 5
    # Corrupt the files in all other partitions so the read fails if it opens any of them.
    for file in list_data_files(tmp_path) - list_data_files(
        tmp_path / "slot_date=2024-02-26"
    ):
        file.write_bytes(b"not parquet")
    assert rows_of(archive.read_range(datetime(2024, 2, 26), end).select("id")) == [
        (1,),
        (2,),
    ]


def test_compaction_writes_one_sorted_file_per_small_partition(
    spark, tmp_path, sample_folder
):
    compact_archive(
        read_table(spark, sample_folder, "station_archive").repartition(40),
        str(tmp_path),
    )
    files = list_data_files(tmp_path)
    assert len(files) == len({file.parent for file in files})
    for file in files:
        ids = pq.ParquetFile(file).read()["id"].drop_null().to_pylist()
        assert ids == sorted(ids)


def test_compaction_splits_large_partition(spark, tmp_path, sample_folder, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    compact_archive(read_table(spark, sample_folder, "station_archive"), str(tmp_path))
    assert len(list_data_files(next(tmp_path.glob("*/slot_date=2024-02-26")))) > 1


def test_sorted_export_overwrites_only_previous_export(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "the input"))
    input_df = spark.read.parquet(str(tmp_path / "the input"))
    for _ in range(2):
        export_sorted(input_df, str(tmp_path / "output"), ["id"])
    assert pq.read_table(tmp_path / "output")["id"].to_pylist() == list(range(5))
    with pytest.raises(ValueError, match="equals or contains"):
        export_sorted(input_df, str(tmp_path / "the input"), ["id"])
    (tmp_path / "output/notes.txt").write_text("kept")
    with pytest.raises(ValueError, match="no part of an earlier export"):
        export_sorted(input_df, str(tmp_path / "output"), ["id"])
