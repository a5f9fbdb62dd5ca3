"""Tests that folders of plain CSV and JSON files behave like the same deliveries stored in tables."""

import os
from datetime import datetime, timezone
from pathlib import Path

import pytest

from slotwise.operators.store import reconcile_conversion, reconcile_landing
from slotwise.plans.batch_etl import NoInputError, run_batch_etl
from slotwise.plans.conversion import backfill, convert_drop
from slotwise.plans.landing import land_drop
from slotwise.plans.metrics import DailyMetrics, append_metrics
from slotwise.plans.quarantine import split_rows
from slotwise.plans.store_check import check_store, needs_processing
from slotwise.queries import catalog
from slotwise.schema import HEADER, STATION_SCHEMA
from slotwise.sinks.warehouse import FolderWarehouse
from slotwise.sources import files
from slotwise.sources.drop import open_drop
from slotwise.sources.files import list_files, read_csv, read_json_lines
from slotwise.sources.objects import read_store_listing
from slotwise.storage import walk
from slotwise.streaming.arrivals import (
    BatchNotices,
    ContinuousConversion,
    stream_arrivals,
)
from slotwise.streaming.increments import catch_up
from tests.awkward import BAD_LINES, GOOD_LINES
from tests.comparison import assert_same_rows, get_physical_plan
from tests.tables import Delivery, slot_filename, lines_with_elevations, write_drop

NOON = datetime(2024, 2, 28, 12)
RECORD = '{"id": 1, "name": "\\"Mast\\"", "address": "\\"Lane\\"", "lon": 1.5, "lat": 2.5, "elevation": 7}'

DELIVERIES = [
    Delivery(
        slot_filename(12, 0),
        [HEADER, *GOOD_LINES, *filter(None, BAD_LINES), "", GOOD_LINES[0]],
    ),
    Delivery(slot_filename(12, 10), lines_with_elevations(1, 2)),
    Delivery("retry/" + slot_filename(12, 10), [], at=datetime(2024, 2, 28, 14)),
    Delivery(slot_filename(12, 20), [HEADER]),
    Delivery(slot_filename(12, 30), GOOD_LINES),
    Delivery(slot_filename(12, 0), lines_with_elevations(5), feed=2),
    Delivery("a+b %20 (cópia).csv", lines_with_elevations(6)),
    Delivery("c+d %20 (vazio).csv"),
    Delivery("notes.txt", lines_with_elevations(9)),
]


def write_file(path: Path, text: str = "", modified_at: datetime = NOON) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    mtime = modified_at.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))


@pytest.mark.parametrize(
    "name",
    [
        "elevation_metrics_job",
        "csv_to_parquet_job",
        "raw_landing_job",
        "quarantine_split",
        "file_quality_report",
        "csv_headerless_read",
        "metrics_per_slot",
        "delivery_gaps",
    ],
)
def test_query_results_match_for_plain_files_and_tables(spark, tmp_path, name):
    for delivery in DELIVERIES:
        text = "".join(f"{line}\n" for line in delivery.lines)
        write_file(
            tmp_path
            / "plain drop"
            / f"feed_id={delivery.feed}"
            / "csv"
            / delivery.name,
            text,
            delivery.at,
        )
    folders = str(tmp_path / "plain drop"), write_drop(tmp_path / "packed", *DELIVERIES)
    plain_df, packed_df = (
        catalog()[name](spark, folder).drop("file_id") for folder in folders
    )
    assert not packed_df.isEmpty()
    assert_same_rows(plain_df, packed_df)


def test_list_files_includes_empty_files_and_feed_ids(spark, tmp_path):
    write_file(tmp_path / "feed_id=7" / "data" / "a.csv", "abc")
    write_file(tmp_path / "feed_id=7" / "data" / "empty one.csv")
    write_file(tmp_path / "loose.txt", "x")
    expected = [
        (7, "data/a.csv", 3, NOON),
        (7, "data/empty one.csv", 0, NOON),
        (0, "loose.txt", 1, NOON),
    ]
    assert_same_rows(list_files(spark, str(tmp_path)).drop("file_id"), expected)


def test_store_listing_includes_success_markers(spark, tmp_path):
    for key in (
        "data/a.csv",
        "parquet/a.csv/part-0",
        "data/b.csv",
        "parquet/b.csv/part-0",
    ):
        write_file(tmp_path / key, "x")
    write_file(tmp_path / "parquet/a.csv/_SUCCESS")
    assert_same_rows(
        catalog()["conversion_backlog"](spark, str(tmp_path)),
        [(0, "b.csv", "unfinished", 1, 1)],
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "1000"})
    lines = ["" if line_no % 7 == 0 else str(line_no) for line_no in range(1, 2_001)]
    write_file(tmp_path / "long.csv", "\n".join(lines))
    drop = open_drop(spark, str(tmp_path))
    assert_same_rows(drop.lines.drop("file_id"), list(enumerate(lines, start=1)))
    assert_same_rows(
        drop.records(["id"]).select("id"), [(int(line),) for line in lines[1:] if line]
    )
    assert "Exchange" not in get_physical_plan(drop.records())


def test_readers_filter_by_file_extension(spark, tmp_path):
    write_file(tmp_path / "a.csv", "\n".join(lines_with_elevations(1, 2)))
    write_file(tmp_path / "deep" / "b.csv", "\n".join(lines_with_elevations(3)))
    write_file(tmp_path / "empty.csv")
    write_file(tmp_path / "c.json", f"{RECORD}\n{RECORD}")
    folder = str(tmp_path)
    assert_same_rows(
        read_csv(spark, folder, STATION_SCHEMA).select("elevation"), [(1,), (2,), (3,)]
    )
    assert read_csv(spark, folder, STATION_SCHEMA, header=False).count() == 5
    assert_same_rows(
        read_json_lines(spark, folder, STATION_SCHEMA).select("elevation"), [(7,), (7,)]
    )


def test_json_files_are_read_as_objects_and_stream_records(spark, tmp_path):
    write_file(tmp_path / "data" / "a.json", RECORD.replace(", ", ",\n"))
    write_file(tmp_path / "data" / "b.json", RECORD[:20])
    write_file(tmp_path / "data" / "c.csv", RECORD)
    objects = catalog()["json_objects_load"](spark, str(tmp_path)).select(
        "object_key", "name", "elevation"
    )
    assert_same_rows(objects, [("data/a.json", "Mast", 7), ("data/b.json", None, None)])
    assert_same_rows(
        catalog()["stream_metrics_job"](spark, str(tmp_path)), [(2, 1, 7, 7, 7.0)]
    )


def test_reading_selected_files_prunes_older_files(spark, tmp_path, without_broadcasts):
    write_file(
        tmp_path / "old.csv", "\n".join(lines_with_elevations(1)), datetime(2024, 2, 27)
    )
    write_file(tmp_path / "new.csv", "\n".join(lines_with_elevations(2)))
    drop = open_drop(spark, str(tmp_path))
    df = drop.records_of(drop.csv_files.where("file_name = 'new.csv'"), ["elevation"])
    # Replace the old file with a directory after listing so the read fails if it opens it.
    (tmp_path / "old.csv").unlink()
    (tmp_path / "old.csv").mkdir()
    assert_same_rows(df.select("elevation"), [(2,)])
    assert "Window" not in get_physical_plan(df)


def test_backfill_loads_only_plain_files_missing_from_store(spark, tmp_path):
    for name in ("stored.csv", "absent.csv"):
        write_file(tmp_path / "drop" / name, "\n".join(lines_with_elevations(1)))
    write_file(tmp_path / "store/data/stored.csv", "x")
    folders = [str(tmp_path / name) for name in ("drop", "store", "output")]
    assert_same_rows(
        backfill(spark, *folders).select("file_name", "reason"), [("absent.csv", "new")]
    )
    assert backfill(spark, *folders).isEmpty()


def test_plain_files_are_converted_on_arrival(spark, tmp_path):
    drop = tmp_path / "drop"
    for path, elevation, hour in (
        ("a.csv", 1, 12),
        ("b.csv", 2, 13),
        ("retry/a.csv", 3, 14),
    ):
        write_file(
            drop / path,
            "\n".join(lines_with_elevations(elevation)),
            NOON.replace(hour=hour),
        )
        job = ContinuousConversion(spark, str(drop), str(tmp_path / "output"))
        report = catch_up(job, stream_arrivals(spark, str(drop), str(tmp_path / "log")))
    assert_same_rows(
        report.select("file_name", "rows_written", "max_elevation"),
        [("a.csv", 1, 3), ("b.csv", 1, 2)],
    )

    write_file(drop / "b.csv", "", NOON.replace(hour=15))
    updated_report = catch_up(
        job, stream_arrivals(spark, str(drop), str(tmp_path / "log"))
    )
    assert_same_rows(
        updated_report.select("file_name", "rows_written"), [("a.csv", 1), ("b.csv", 0)]
    )


def test_empty_files_count_towards_batch_completeness(spark, tmp_path):
    for minute in range(0, 60, 10):
        write_file(
            tmp_path / "drop" / slot_filename(12, minute), "" if minute else HEADER
        )
    arrivals = stream_arrivals(spark, str(tmp_path / "drop"), str(tmp_path / "log"))
    assert_same_rows(
        catch_up(BatchNotices(spark, str(tmp_path / "output")), arrivals).select(
            "batch_start"
        ),
        [(NOON,)],
    )


def test_landing_rejects_output_path_inside_drop(spark, tmp_path):
    write_file(tmp_path / "a.csv", "x")
    with pytest.raises(ValueError, match="lies in the drop"):
        land_drop(spark, str(tmp_path), str(tmp_path / "landed"))


def test_daily_metrics_are_recomputed_after_same_day_overwrite(spark, tmp_path):
    metrics = DailyMetrics(spark, str(tmp_path / "state"))
    for elevation, hour in ((900, 12), (20, 13)):
        write_file(
            tmp_path / "drop/a.csv",
            "\n".join(lines_with_elevations(elevation)),
            NOON.replace(hour=hour),
        )
        assert metrics.catch_up(open_drop(spark, str(tmp_path / "drop"))) == [
            NOON.date()
        ]
    assert_same_rows(metrics.history().select("max_elevation"), [(20,)])


@pytest.mark.parametrize("by_name", [0, 32])
def test_jobs_handle_hidden_files_and_edge_case_lines_consistently(
    spark, tmp_path, monkeypatch, by_name
):
    monkeypatch.setattr(files, "_FILES_BY_NAME", by_name)
    monkeypatch.setattr(files, "_FILES_PER_PAGE", 4)
    file_contents = {
        "blank first [1].csv": "\n1,a,b,1,2,10\n2,a,b,1,2,20\n",
        "wide.csv": f"{HEADER}\n3,a,b,1,2,30{',' * 21_000}\n\ufeff4,a,b,1,2,40",
        "_late.csv": f"{HEADER}\n5,a,b,1,2,901",
        ".retry/.hidden.csv": f"{HEADER}\r\n6,a,b,1,2,60",
        "_day=1/seen.csv": f"{HEADER}\n7,a,b,1,2,59",
    }
    for name, text in file_contents.items():
        write_file(tmp_path / "drop" / name, text)
    drop = str(tmp_path / "drop")
    warehouse = FolderWarehouse(spark, str(tmp_path / "warehouse"))
    valid = [(1, 10), (2, 20), (3, 30), (5, 901), (6, 60), (7, 59)]
    invalid = [(None, 40)]

    assert_same_rows(
        convert_drop(spark, drop, str(tmp_path / "converted")).select(
            "id", "elevation"
        ),
        valid + invalid,
    )
    assert_same_rows(append_metrics(spark, drop, warehouse, "1"), [(10, 901, 160.0)])
    for df, expected in zip(
        split_rows(spark, drop, str(tmp_path / "split")), (valid, invalid)
    ):
        assert_same_rows(df.select("id", "elevation"), expected)
    summary = run_batch_etl(spark, drop, None, str(tmp_path / "loaded"), warehouse, "2")
    assert_same_rows(summary, [(0, "complete", 5, 7, 1, 0, 10, 901, 160.0)])


def test_glob_uses_session_filesystem_config(spark, tmp_path, configure):
    for name, elevation in {
        "data/a.csv": 1,
        "data/_b.csv": 3,
        "data/old/a.csv": 500,
        "other/c.csv": 600,
    }.items():
        write_file(
            tmp_path / "drop" / name, "\n".join(lines_with_elevations(elevation))
        )
    configure(
        {"fs.viewfs.mounttable.deliveries.link./drop": (tmp_path / "drop").as_uri()}
    )
    warehouse = FolderWarehouse(spark, str(tmp_path / "warehouse"))
    assert_same_rows(
        append_metrics(spark, "viewfs://deliveries/drop/data/*.csv", warehouse, "1"),
        [(1, 3, 2.0)],
    )
    with pytest.raises(NoInputError, match="nothing"):
        run_batch_etl(
            spark,
            f"{tmp_path}/drop/*/nothing*.csv",
            None,
            str(tmp_path / "output"),
            warehouse,
            "2",
        )
    assert not (tmp_path / "output").exists()


def test_glob_limits_listing_depth_and_reads_only_matching_files(
    spark, tmp_path, monkeypatch
):
    for elevation, name in enumerate(["new/a.csv", "new/b.csv", "new/archive/a.csv"]):
        write_file(tmp_path / name, "\n".join(lines_with_elevations(elevation)))
    listed_files = []

    def spy_walk(*args):
        listed_files.extend(walk(*args))
        return listed_files

    monkeypatch.setattr(files, "walk", spy_walk)
    monkeypatch.setattr(files, "_FILES_BY_NAME", 0)
    assert_same_rows(
        open_drop(spark, f"{tmp_path}/*/a.csv")
        .records(["elevation"])
        .select("elevation"),
        [(0,)],
    )
    assert sorted(path for path, *_ in listed_files) == ["new/a.csv", "new/b.csv"]


def test_reconciliation_passes_after_landing_and_conversion_until_source_changes(
    spark, tmp_path
):
    for name, text in {
        "a.csv": "\n".join(lines_with_elevations(1)),
        "empty.csv": "",
        "notes.txt": "x",
    }.items():
        write_file(tmp_path / "drop" / name, text)
    drop = str(tmp_path / "drop")
    store = str(tmp_path / "store")
    land_drop(spark, drop, store)
    assert reconcile_conversion(read_store_listing(spark, store)).count() == 2
    convert_drop(spark, drop, store)
    assert reconcile_landing(
        open_drop(spark, drop).current_files, read_store_listing(spark, store)
    ).isEmpty()
    assert reconcile_conversion(read_store_listing(spark, store)).isEmpty()
    assert check_store(spark, drop, store, store).where(needs_processing()).isEmpty()

    write_file(
        tmp_path / "drop/a.csv",
        "\n".join(lines_with_elevations(2)),
        NOON.replace(hour=13),
    )
    findings = check_store(spark, drop, store, store).where(needs_processing())
    assert_same_rows(
        findings.select("file_name", "landing", "conversion"),
        [("a.csv", "outdated", "ok")],
    )
