"""Tests for batch load output, reruns and recovery from partial failures."""

import logging
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from slotwise.operators.audit import reconcile_converted_files
from slotwise.operators.completeness import IncompleteBatchError, check_batches
from slotwise.operators.metrics import compute_column_metrics
from slotwise.plans.batch_etl import (
    NoInputError,
    StepFailedError,
    measure_and_convert,
    run_batch_etl,
)
from slotwise.plans.conversion import (
    apply_redeliveries,
    backfill,
    convert_and_measure,
    convert_drop,
    convert_first_deliveries,
)
from slotwise.plans.landing import LandingZone, land_drop, refetch_batches
from slotwise.plans.master_list import merge_deliveries
from slotwise.plans.metrics import DailyMetrics, append_metrics, append_run_history
from slotwise.plans.quarantine import load_complete_batches, repair_rows, split_rows
from slotwise.plans.steps import RunJournal
from slotwise.schema import HEADER, STATION_SCHEMA, TABLES, columns
from slotwise.sinks.file_table import FileTable
from slotwise.sinks.formats import csv_writer
from slotwise.sinks.metric_tables import MetricTables
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.sinks.warehouse import FolderWarehouse
from slotwise.sources.drop import Drop, open_drop
from tests.comparison import assert_same_rows, rows_of
from tests.tables import (
    Delivery,
    list_data_files,
    make_df,
    slot_filename,
    lines_with_elevations,
    write_drop,
)

LATER = datetime(2024, 2, 29, 9)
FIRST, SECOND, THIRD = (slot_filename(12, minute) for minute in (0, 10, 20))


class FailingWarehouse(FolderWarehouse):
    """Warehouse test double that raises on appends to the given table."""

    def __init__(self, spark, folder, table):
        super().__init__(spark, folder)
        self.table = table

    def append(self, table, df):
        if table == self.table:
            raise ConnectionError("made to fail")
        super().append(table, df)


@pytest.fixture
def warehouse(spark, tmp_path):
    return FolderWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads output as plain Parquet, as an external consumer would."""
    return lambda path, *column_names: spark.read.parquet(str(tmp_path / path)).select(
        *column_names
    )


@pytest.fixture
def requests(spark):
    return make_df(
        spark,
        TABLES["batch_requests"],
        [(1, 1, "20240228", "12", LATER), (2, 9, "20240230", "24", LATER)],
    )


def test_append_metrics_is_idempotent_per_run_id(spark, tmp_path, warehouse, stored):
    drop = write_drop(
        tmp_path / "drop",
        Delivery(FIRST, lines_with_elevations(599, 728, "n/a")),
        Delivery(SECOND),
    )
    for run_id in ("monday", "monday", "tuesday"):
        result = append_metrics(
            spark, drop, warehouse, run_id, min_max_table="range", average_table="mean"
        )
        assert_same_rows(result, [(599, 728, 663.5)])
    assert_same_rows(
        stored("warehouse/range", "run_id", "max_elevation"),
        [("monday", 728), ("tuesday", 728)],
    )
    assert_same_rows(
        stored("warehouse/mean", "run_id", "average_elevation"),
        [("monday", 663.5), ("tuesday", 663.5)],
    )


def test_append_metrics_names_metrics_by_column_and_logs_preview(
    spark, tmp_path, warehouse, caplog
):
    drop = write_drop(
        tmp_path / "drop", Delivery(FIRST, lines_with_elevations(*range(60)))
    )
    with caplog.at_level(logging.INFO, "slotwise"):
        result = append_metrics(spark, drop, warehouse, "1", column="lat")
    assert result.first().asDict() == {
        "min_lat": 2.5,
        "max_lat": 2.5,
        "average_lat": 2.5,
    }
    assert caplog.text.count("Hill Road") == 50


def test_preview_skips_newer_empty_files(spark, tmp_path, warehouse, caplog):
    empty_deliveries = (Delivery(f"{i}.csv", [], LATER) for i in range(50))
    drop = write_drop(
        tmp_path / "drop",
        Delivery(FIRST, lines_with_elevations(*range(100))),
        *empty_deliveries,
    )
    with caplog.at_level(logging.INFO, "slotwise"):
        append_metrics(spark, drop, warehouse, "1")
    assert caplog.text.count("Hill Road") == 50


@pytest.mark.parametrize(
    ("names", "message"),
    [(["height"], "unknown"), (["name"], "not numeric"), ([], "at least")],
)
def test_column_metrics_require_numeric_columns(spark, names, message):
    with pytest.raises(ValueError, match=message):
        compute_column_metrics(make_df(spark, TABLES["stations"], []), names)


def test_conversion_rerun_overwrites_only_matching_files(
    spark, tmp_path, output, stored
):
    first_drop = write_drop(
        tmp_path / "first",
        Delivery(FIRST, lines_with_elevations(1, 2)),
        Delivery(FIRST, lines_with_elevations(3), feed=2),
        Delivery(slot_filename(13), lines_with_elevations(4)),
        Delivery("odd.csv", lines_with_elevations(5)),
    )
    second_drop = write_drop(
        tmp_path / "second",
        Delivery(FIRST, lines_with_elevations(6)),
        Delivery(slot_filename(13)),
    )
    for drop in (first_drop, first_drop, second_drop, second_drop):
        convert_drop(spark, drop, output)
    expected = [(1, FIRST, 6), (2, FIRST, 3), (1, "odd.csv", 5)]
    assert_same_rows(
        stored("output/parquet", "feed_id", "file_name", "elevation"), expected
    )


def test_conversion_avoids_skew_on_large_file_of_duplicate_lines(
    spark, tmp_path, output, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    header, line = lines_with_elevations(1)
    convert_drop(
        spark,
        write_drop(tmp_path / "drop", Delivery(FIRST, [header] + [line] * 400_000)),
        output,
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(tmp_path / "output/parquet")
    ]
    assert sum(row_counts) == 400_000
    assert max(row_counts) <= 200_000


def test_reconciliation_detects_stale_missing_and_orphaned_output(
    spark, tmp_path, output
):
    null_address = "1,a,,1,2,3"
    null_name = "1,,a,1,2,3"
    cases = {
        "reordered.csv": (
            [null_address, null_name],
            [null_name, null_address],
            "agrees",
        ),
        "no rows.csv": ([], [], "agrees"),
        "null moved.csv": (
            [null_address, null_address],
            [null_name, null_name],
            "differs",
        ),
        "emptied.csv": ([null_address], [], "differs"),
        "new.csv": (None, [null_address], "absent"),
        "gone.csv": ([null_address], None, "orphaned"),
    }

    def make_drop(version):
        files = {
            name: case[version]
            for name, case in cases.items()
            if case[version] is not None
        }
        return write_drop(
            tmp_path / str(version),
            *(Delivery(name, [HEADER, *rows]) for name, rows in files.items()),
        )

    verdicts = reconcile_converted_files(
        open_drop(spark, make_drop(1)), convert_drop(spark, make_drop(0), output)
    )
    expected = [(name, verdict) for name, (_, _, verdict) in cases.items()]
    assert_same_rows(verdicts.select("file_name", "verdict"), expected)


def test_custom_prefix_output_is_readable_as_plain_parquet(
    spark, tmp_path, output, stored
):
    drop = write_drop(tmp_path / "drop", Delivery(FIRST, lines_with_elevations(1)))
    for _ in range(2):
        convert_drop(spark, drop, output, prefix="typed/")
    assert_same_rows(stored("output/typed", "elevation"), [(1,)])


def test_conversion_rejects_output_path_containing_input(spark, tmp_path):
    drop = write_drop(
        tmp_path / "parquet" / "drop", Delivery(FIRST, lines_with_elevations(1))
    )
    with pytest.raises(ValueError, match="equals or contains"):
        convert_drop(spark, drop, str(tmp_path))


def test_conversion_rejects_field_colliding_with_lineage_column(
    spark, empty_folder, output
):
    with pytest.raises(ValueError, match="rename the fields Line"):
        convert_drop(
            spark, empty_folder, output, schema=columns("stop string, Line int")
        )


def test_conversion_rejects_mixed_partition_grains(spark, tmp_path, output):
    drop = write_drop(tmp_path / "drop", Delivery(FIRST, lines_with_elevations(1)))
    convert_drop(spark, drop, output)
    for grain in ("day", "slot"):
        with pytest.raises(ValueError, match="partitioned by"):
            convert_drop(spark, drop, output, grain=grain)


def test_custom_schema_round_trips_through_csv_and_parquet(spark, tmp_path, output):
    schema = "at timestamp_ntz, note string, value double"
    notes = [
        'a, "b"',
        "two\nlines",
        " padded ",
        "both\r\nends",
        "carriage\rreturn",
        "back\\",
        "#",
        None,
    ]
    rows = [
        (datetime(2024, 1, 1, microsecond=i), note, i / 3)
        for i, note in enumerate(notes)
    ]
    csv_writer(make_df(spark, schema, [*rows, (None, None, None)])).save(
        str(tmp_path / "csv")
    )
    read_schema = columns("at timestamp_ntz, note string, `a.b` double")
    report = convert_and_measure(
        spark, str(tmp_path / "csv"), output, read_schema, "a.b", spans=["at"]
    )
    assert report.columns == [
        "rows_converted",
        "min_at",
        "max_at",
        "min_a.b",
        "max_a.b",
        "average_a.b",
    ]
    assert_same_rows(report, [(9, rows[0][0], rows[-1][0], 0.0, 7 / 3, 3.5 / 3)])
    assert_same_rows(SnapshotTable(spark, output).read(), [*rows, (None, None, None)])


def test_landing_preserves_raw_lines_and_overwrites_by_object_key(
    spark, tmp_path, output, stored
):
    first_drop = write_drop(
        tmp_path / "first",
        Delivery(FIRST, ["old"] * 5),
        Delivery("notes.txt", ["gone"]),
    )
    lines = [HEADER, "", None, " x "]
    second_drop = write_drop(
        tmp_path / "second",
        Delivery("retry/" + FIRST, lines, LATER),
        Delivery("notes.txt", [], LATER),
    )
    for drop in (first_drop, second_drop, second_drop):
        land_drop(spark, drop, output)
    expected = [
        (1, f"data/{FIRST}", line_no, line, LATER)
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(
        stored(
            "output/data", "feed_id", "object_key", "line_no", "line", "modified_at"
        ),
        expected,
    )
    assert_same_rows(
        stored("output/manifest", "file_name", "line_count"),
        [(FIRST, 4), ("notes.txt", 0)],
    )


def test_landing_rerun_copies_only_new_files(spark, tmp_path, output, stored):
    deliveries = [Delivery(FIRST, ["first"]), Delivery(SECOND, ["second"])]
    land_drop(spark, write_drop(tmp_path / "drop", deliveries[0]), output)
    files_before = list_data_files(tmp_path / "output/data")
    manifest = land_drop(spark, write_drop(tmp_path / "grown", *deliveries), output)
    assert_same_rows(manifest.select("file_id", "text_bytes"), [(1, 5), (2, 6)])
    assert_same_rows(stored("output/data", "line"), [("first",), ("second",)])
    assert files_before < list_data_files(tmp_path / "output/data")


def test_refetch_lands_only_missing_files_and_is_idempotent(
    spark, tmp_path, output, requests, stored, caplog
):
    deliveries = (
        Delivery(FIRST, ["stored"]),
        Delivery(SECOND, ["absent"]),
        Delivery(slot_filename(13), ["not asked for"]),
    )
    drop = write_drop(
        tmp_path / "drop", *deliveries, store_objects=[(1, f"data/{FIRST}", 0, LATER)]
    )

    report = refetch_batches(spark, drop, drop, output, requests)
    assert dict(report.groupBy("status").count().collect()) == {
        "present": 1,
        "fetched": 1,
        "missing": 4,
    }
    assert_same_rows(stored("output/data", "line"), [("absent",)])
    assert "1 requests name no batch" in caplog.text
    malformed_df = SnapshotTable(spark, f"{output}/malformed_requests").read()
    assert_same_rows(
        malformed_df.select("run_id", "problem"), [(2, "batch_date,batch_hour")]
    )

    files_before = list_data_files(tmp_path / "output/data")
    rerun_report = refetch_batches(spark, drop, drop, output, ("20240228", "12"))
    assert dict(rerun_report.groupBy("status").count().collect()) == {
        "present": 2,
        "missing": 4,
    }
    assert list_data_files(tmp_path / "output/data") == files_before


def test_incomplete_batches_warn_or_fail_as_configured(
    spark, tmp_path, requests, caplog
):
    deliveries = [Delivery(slot_filename(12, minute)) for minute in range(0, 60, 10)]
    complete_drop = open_drop(spark, write_drop(tmp_path / "complete", *deliveries))
    assert check_batches(requests, complete_drop, "fail").isEmpty()
    incomplete_drop = open_drop(
        spark, write_drop(tmp_path / "incomplete", *deliveries[1:])
    )
    assert check_batches(requests, incomplete_drop).first().missing_minutes == "00"
    assert "1 batches lack" in caplog.text
    with pytest.raises(IncompleteBatchError):
        check_batches(requests, incomplete_drop, "fail")


def test_batch_etl_writes_nothing_without_input(
    spark, tmp_path, output, warehouse, requests
):
    drop = write_drop(
        tmp_path / "drop", Delivery(FIRST), Delivery("notes.txt", ["text"])
    )
    with pytest.raises(NoInputError):
        run_batch_etl(spark, drop, requests, output, warehouse, "1")
    assert [path.name for path in tmp_path.iterdir()] == ["drop"]


def test_incremental_load_skips_unchanged_partitions_and_matches_full_load(
    spark, tmp_path, output, warehouse, stored
):
    deliveries = [
        Delivery(FIRST, lines_with_elevations(1, 2, 3)),
        Delivery(FIRST, lines_with_elevations(900), feed=2),
        Delivery(slot_filename(15), lines_with_elevations(10, ""), feed=2),
    ]
    run_batch_etl(
        spark, write_drop(tmp_path / "first", *deliveries), None, output, warehouse, "1"
    )
    # Corrupt the unchanged hour's partition so the incremental load fails if it reads it.
    backups = {
        file: file.read_bytes()
        for file in list_data_files(tmp_path / "output")
        if "2024022815" in str(file)
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))

    redeliveries = Delivery(FIRST, [], LATER), Delivery(
        FIRST, lines_with_elevations(20), LATER, feed=2
    )
    second_drop = write_drop(tmp_path / "second", *deliveries, *redeliveries)
    expected = [
        (1, "no_input", 0, 0, 0, 0, None, None, None),
        (2, "complete", 2, 3, 1, 0, 10, 20, 15.0),
    ]
    for run_id, folder in (
        ("2", output),
        ("3", output),
        ("fresh", str(tmp_path / "fresh")),
    ):
        assert_same_rows(
            run_batch_etl(spark, second_drop, None, folder, warehouse, run_id), expected
        )
    assert len(set(backups) & list_data_files(tmp_path / "output")) == 2
    for file, content in backups.items():
        file.write_bytes(content)
    assert_same_rows(
        stored("output/parquet", "feed_id", "elevation"), [(2, 10), (2, None), (2, 20)]
    )
    assert_same_rows(stored("output/data", "feed_id").distinct(), [(2,)])


def test_batch_etl_accepts_custom_glob_column_and_table_names(
    spark, tmp_path, output, warehouse, stored
):
    drop = write_drop(
        tmp_path / "drop",
        Delivery(FIRST, lines_with_elevations(1)),
        Delivery(f"retry/{FIRST}", [], LATER),
    )
    summary = run_batch_etl(
        spark, drop, None, output, warehouse, "1", "csv/*.csv", "lat", "range", "mean"
    )
    assert_same_rows(summary.select("rows_converted", "max_lat"), [(1, 2.5)])
    assert_same_rows(
        stored("warehouse/range", "run_id", "feed_id", "min_lat"), [("1", 1, 2.5)]
    )
    assert_same_rows(
        stored("warehouse/mean", "run_id", "feed_id", "average_lat"), [("1", 1, 2.5)]
    )


def test_metrics_failure_does_not_block_conversion_and_is_resumable(
    spark, tmp_path, output, warehouse, requests, stored
):
    drop = write_drop(
        tmp_path / "drop",
        Delivery(FIRST, lines_with_elevations(1, 3, "")),
        Delivery(FIRST, feed=2),
    )
    journal = RunJournal(spark, f"{output}/journal", "night/1")
    with pytest.raises(StepFailedError, match="metrics"):
        run_batch_etl(
            spark,
            drop,
            requests,
            output,
            FailingWarehouse(spark, warehouse.folder, "average"),
            "night/1",
        )
    failed_df = stored(
        "warehouse/run_summary", "feed_id", "status", "rows_converted", "failed_steps"
    ).where("feed_id = 1")
    assert_same_rows(failed_df, [(1, "failed", 3, "metrics")])
    assert not journal.is_complete()

    files_before = list_data_files(tmp_path / "output")
    no_input = ("no_input", 0, 0, 0, 0, None, None, None)
    for _ in range(2):
        summary = run_batch_etl(spark, drop, requests, output, warehouse, "night/1")
        assert_same_rows(
            summary,
            [(1, "complete", 1, 3, 1, 5, 1, 3, 2.0), (2, *no_input), (9, *no_input)],
        )
    assert journal.is_complete()
    assert list_data_files(tmp_path / "output") == files_before
    assert_same_rows(
        LandingZone(spark, output).manifest.read().select("feed_id"), [(1,)]
    )
    assert (
        stored("warehouse/min_max", "run_id").count()
        == stored("warehouse/average", "run_id").count()
        == 1
    )
    entries = spark.read.json(f"{output}/journal").where("step = 'metrics'")
    assert_same_rows(
        entries.select("run_id", "status"), [("night/1", "failed"), ("night/1", "done")]
    )


def test_resumed_run_keeps_average_consistent_with_min_max(
    spark, tmp_path, output, warehouse
):
    journal = RunJournal(spark, f"{output}/journal", "1")
    table = FileTable(spark, f"{output}/parquet", STATION_SCHEMA)
    attempts = {
        "first": (FailingWarehouse(spark, warehouse.folder, "average"), (1, 3)),
        "second": (warehouse, (500,)),
    }
    for name, (target_warehouse, elevations) in attempts.items():
        drop = open_drop(
            spark,
            write_drop(
                tmp_path / name, Delivery(FIRST, lines_with_elevations(*elevations))
            ),
        )
        measure_and_convert(drop, MetricTables(target_warehouse), table, journal)
    assert_same_rows(MetricTables(warehouse).read(), [("1", None, 1, 3, 2.0)])


def test_conversion_failure_does_not_block_metrics(
    spark, tmp_path, output, warehouse, requests, stored
):
    drop = write_drop(tmp_path / "drop", Delivery(FIRST, lines_with_elevations(1, 3)))
    (tmp_path / "output/parquet").mkdir(parents=True)
    (tmp_path / "output/parquet/_temporary").write_text(
        "a file where the writer needs a folder"
    )
    with pytest.raises(StepFailedError, match="convert"):
        run_batch_etl(spark, drop, requests, output, warehouse, "1")
    assert_same_rows(
        stored("warehouse/average", "feed_id", "average_elevation"), [(1, 2.0)]
    )


def test_load_skips_incomplete_batches_sorts_rows_and_is_idempotent(
    spark, tmp_path, output, warehouse, stored
):
    lines = [HEADER, *reversed(lines_with_elevations(10, 20, "?")[1:])]
    deliveries = [
        Delivery(slot_filename(12, minute), lines) for minute in range(0, 60, 10)
    ]
    deliveries.append(Delivery(slot_filename(13), lines))
    for _ in range(2):
        load_complete_batches(
            spark, write_drop(tmp_path / "drop", *deliveries), output, warehouse
        )
    [data_file] = list_data_files(tmp_path / "output/verdict=valid")
    assert pq.ParquetFile(data_file).read()["id"].to_pylist() == [1] * 6 + [2] * 6
    assert_same_rows(
        stored("output/verdict=quarantine", "line", "null_fields"),
        [(lines[1], "elevation")] * 6,
    )
    assert_same_rows(
        stored("warehouse/batch_metrics", "rows_loaded", "max_elevation"), [(12, 20)]
    )

    corrected_drop = write_drop(
        tmp_path / "corrected",
        *deliveries,
        Delivery(FIRST, lines_with_elevations(99), LATER),
    )
    load_complete_batches(spark, corrected_drop, output, warehouse)
    assert_same_rows(
        stored("warehouse/batch_metrics", "rows_loaded", "max_elevation"),
        [(12, 20), (11, 99)],
    )


def test_required_columns_determine_quarantined_rows(spark, tmp_path, output):
    drop = write_drop(
        tmp_path / "drop", Delivery(FIRST, lines_with_elevations(1, "", "n/a"))
    )
    assert [df.count() for df in split_rows(spark, drop, output)] == [1, 2]
    assert [
        df.count() for df in split_rows(spark, drop, output, required=["id", "name"])
    ] == [3, 0]
    with pytest.raises(ValueError, match="height"):
        split_rows(spark, drop, output, required=["height"])


def test_repaired_rows_are_excluded_from_quarantine(spark, tmp_path, output, stored):
    drop = write_drop(
        tmp_path / "drop", Delivery(FIRST, lines_with_elevations("", "", 3))
    )
    repair_rows(
        spark,
        drop,
        make_df(spark, TABLES["stations"], [(1, "Listed", "Elsewhere", 0.5, 0.5, 42)]),
        output,
    )
    assert_same_rows(
        stored("output/verdict=repaired", "id", "name", "elevation"), [(1, "Mast", 42)]
    )
    assert_same_rows(
        stored("output/verdict=quarantine", "id", "outcome"), [(2, "unlisted")]
    )


def test_backfill_loads_only_new_or_changed_files(spark, tmp_path, output, stored):
    deliveries = [
        Delivery(FIRST, lines_with_elevations(1)),
        Delivery(SECOND),
        Delivery(THIRD, lines_with_elevations(3)),
    ]
    store = write_drop(
        tmp_path / "store", store_objects=[(1, f"data/{THIRD}", 0, LATER)]
    )
    drop = write_drop(tmp_path / "drop", *deliveries)
    assert_same_rows(
        backfill(spark, drop, store, output).select("reason", "elevation"), [("new", 1)]
    )
    assert_same_rows(stored("output/loaded", "file_name"), [(FIRST,), (SECOND,)])

    files_before = list_data_files(tmp_path / "output")
    assert backfill(spark, drop, store, output).isEmpty()
    assert list_data_files(tmp_path / "output") == files_before

    updated_drop = write_drop(
        tmp_path / "grown",
        *deliveries,
        Delivery(FIRST, lines_with_elevations(2), LATER),
    )
    assert_same_rows(
        backfill(spark, updated_drop, store, output).select("reason", "elevation"),
        [("changed", 2)],
    )
    assert_same_rows(stored("output/parquet", "elevation"), [(2,)])


def test_redeliveries_overwrite_only_affected_slot_partitions(
    spark, tmp_path, output, stored
):
    folder = write_drop(
        tmp_path / "drop",
        *(
            Delivery(name, lines_with_elevations(value))
            for name, value in ((FIRST, 1), (SECOND, 2), (THIRD, 3))
        ),
        Delivery(FIRST, lines_with_elevations(4), feed=2),
        Delivery(FIRST, lines_with_elevations(5, 6), LATER),
        Delivery(SECOND, [], LATER),
    )
    drop = open_drop(spark, folder)
    table = FileTable(spark, output, STATION_SCHEMA, grain="slot")
    convert_first_deliveries(drop, table)
    files_before = list_data_files(tmp_path / "output")
    for _ in range(2):
        apply_redeliveries(drop, table)
        assert_same_rows(stored("output", "elevation"), [(3,), (4,), (5,), (6,)])
    assert [
        file.parent.name for file in files_before & list_data_files(tmp_path / "output")
    ] == ["slot_stamp=202402281220"]


def test_append_run_history_skips_existing_runs(spark, tmp_path, warehouse, requests):
    drop = open_drop(
        spark,
        write_drop(tmp_path / "drop", Delivery(FIRST, lines_with_elevations(1, 3))),
    )
    tables = MetricTables(warehouse)
    append_run_history(requests.where("run_id = 1"), drop, tables)
    append_run_history(requests, drop, tables)
    assert_same_rows(tables.read(), [("1", 1, 1, 3, 2.0), ("2", 9, None, None, None)])


def test_daily_metrics_retract_max_without_rereading_earlier_lines(
    spark, tmp_path, output
):
    first_day = [
        Delivery(FIRST, lines_with_elevations(900)),
        Delivery(SECOND, lines_with_elevations(10)),
    ]
    drop = open_drop(spark, write_drop(tmp_path / "first", *first_day))
    assert DailyMetrics(spark, output).catch_up(drop) == [date(2024, 2, 28)]

    metadata_only = [delivery._replace(lines=[]) for delivery in first_day]
    drop = open_drop(
        spark,
        write_drop(
            tmp_path / "second",
            *metadata_only,
            Delivery(FIRST, lines_with_elevations(20), LATER),
        ),
    )
    metrics = DailyMetrics(spark, output)
    assert metrics.catch_up(drop) == [LATER.date()]
    assert metrics.catch_up(drop) == []
    metrics.load(drop, LATER.date())
    expected = [
        (date(2024, 2, 28), 2, 2, 2, 10, 900, 455.0),
        (LATER.date(), 1, 2, 2, 10, 20, 15.0),
    ]
    assert_same_rows(metrics.history(), expected)


def test_daily_metrics_load_pending_days_in_single_scan(
    spark, tmp_path, output, monkeypatch
):
    file_counts, original_scan = [], Drop.scan
    monkeypatch.setattr(
        Drop,
        "scan",
        lambda drop, files: file_counts.append(files.count())
        or original_scan(drop, files),
    )
    deliveries = [
        Delivery(FIRST, lines_with_elevations(100 - day), LATER + timedelta(days=day))
        for day in range(11)
    ]
    metrics = DailyMetrics(spark, output)
    for num_days in (10, 11):
        metrics.catch_up(
            open_drop(
                spark, write_drop(tmp_path / str(num_days), *deliveries[:num_days])
            )
        )
    assert file_counts == [10, 1]
    assert_same_rows(
        metrics.history().select("csv_files", "max_elevation"),
        [(1, 100 - day) for day in range(11)],
    )


def test_merge_deliveries_is_idempotent(spark, tmp_path, output):
    drop = write_drop(tmp_path / "drop", Delivery(FIRST, lines_with_elevations(1, 2)))
    master_df = make_df(
        spark,
        TABLES["stations"],
        [(1, None, "Hill Road", 1.5, 2.5, 1), (3, "Weir", None, None, None, 3)],
    )
    first_df = merge_deliveries(spark, drop, master_df, output)
    second_df = merge_deliveries(spark, drop, master_df, output)
    assert rows_of(first_df.select("id", "action")) == [
        (1, "updated"),
        (2, "inserted"),
        (3, "kept"),
    ]
    assert rows_of(second_df.select("id", "action")) == [
        (1, "unchanged"),
        (2, "unchanged"),
        (3, "kept"),
    ]
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
