"""Tests for the restart simulation's report and the number of rows it scans."""

from datetime import datetime

import pytest

from slotwise.plans.batch_etl import measure_and_convert
from slotwise.plans.restart_drill import simulate_restart
from slotwise.plans.steps import RunJournal
from slotwise.schema import HEADER, STATION_SCHEMA
from slotwise.sinks.file_table import FileTable
from slotwise.sinks.metric_tables import MetricTables
from slotwise.sinks.warehouse import FolderWarehouse
from slotwise.sources.drop import open_drop
from tests.comparison import assert_same_rows
from tests.tables import Delivery, slot_filename, lines_with_elevations, write_drop
from tests.work import recorded_stages

FILES, ROWS_PER_FILE = 23, 10


@pytest.fixture(scope="module")
def rows_read(spark, tmp_path_factory):
    """Return the number of rows read by each stage of one restart simulation."""
    folder = tmp_path_factory.mktemp("drill")
    lines = lines_with_elevations(*range(ROWS_PER_FILE))
    drop = write_drop(
        folder / "drop",
        *(Delivery(slot_filename(12), lines, feed=feed) for feed in range(FILES))
    )
    with recorded_stages(spark) as stages:
        report_df = simulate_restart(spark, drop, str(folder / "drill"))
    assert_same_rows(report_df.select("parquet_rows"), [(FILES * ROWS_PER_FILE,)] * 3)
    return [stage.rows_read for stage in stages]


def test_output_is_scanned_only_for_overwrite(rows_read):
    assert rows_read.count(FILES * ROWS_PER_FILE) == 1


def test_both_runs_scan_listing_once_for_size_and_once_for_files(rows_read):
    assert rows_read.count(FILES) == 4


def test_counts_include_malformed_and_duplicate_rows_but_exclude_superseded_files(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    lines = [
        HEADER,
        "1,Mast,Road,1,2,10",
        "1,Mast,Road,1,2,10",
        ",,,,,40",
        "junk",
        None,
        "",
        "  ",
    ]
    superseded = Delivery(
        slot_filename(12), lines_with_elevations(900), at=datetime(2024, 2, 28, 12)
    )
    drop = write_drop(
        tmp_path / "drop",
        superseded,
        Delivery(slot_filename(12), lines),
        Delivery("empty.csv"),
    )
    expected = [
        (1, 1, "failed", "done", 1, 0, 4, None),
        (2, 1, "done", "skipped", 1, 1, 4, 20.0),
        (3, 2, "done", "done", 2, 2, 4, 20.0),
    ]
    assert_same_rows(simulate_restart(spark, drop, str(tmp_path / "drill")), expected)


def test_corrupt_listing_marks_both_steps_failed(spark, tmp_path):
    folder = write_drop(
        tmp_path / "drop", Delivery(slot_filename(12), lines_with_elevations(1))
    )
    # Simulate a corrupt file listing.
    (tmp_path / "drop/drop_files.parquet").write_text("not a Parquet file")
    drop = open_drop(spark, folder)
    tables = MetricTables(FolderWarehouse(spark, str(tmp_path / "warehouse")))
    output = FileTable(spark, str(tmp_path / "parquet"), STATION_SCHEMA)
    statuses = measure_and_convert(
        drop, tables, output, RunJournal(spark, str(tmp_path / "journal"), "1")
    )
    assert statuses == {"metrics": "failed", "convert": "failed"}
