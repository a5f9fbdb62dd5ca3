"""Streaming jobs match a single batch run regardless of input order, micro-batch boundaries, restarts and failures."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from slotwise.queries import streams
from slotwise.sinks.warehouse import FolderWarehouse
from slotwise.sources.objects import stream_records, stream_source
from slotwise.sources.tables import read_table, stream_table
from slotwise.streaming import increments
from slotwise.streaming.activity import LoadAndLag, StationSessions
from slotwise.streaming.arrivals import BatchNotices, ContinuousConversion
from slotwise.streaming.increments import catch_up
from slotwise.streaming.metrics import RunningMetrics, SlotMetrics, TrailingMetrics
from slotwise.streaming.tables import (
    DistinctRecords,
    LiveMasterList,
    RawRecords,
    RecordTables,
)
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import (
    Delivery,
    add_part_file,
    list_data_files,
    build_drop_tables,
    slot_filename,
    lines_with_elevations,
    write_drop,
)

NOON = datetime(2024, 2, 28, 12)


def running_metrics(spark, folder, _):
    return RunningMetrics(
        FolderWarehouse(spark, f"{folder}/warehouse"), f"{folder}/state"
    )


def master_list(spark, folder, tables):
    job = LiveMasterList(spark, folder)
    job.add_listed(read_table(spark, tables, "stations"))
    return job


def conversion(spark, folder, tables):
    return ContinuousConversion(spark, tables, folder)


def raw_records(spark, folder, _):
    return RawRecords(spark, f"{folder}/landed", f"{folder}/state")


def plain(job_class):
    return lambda spark, folder, _: job_class(spark, folder)


JOBS = {
    "running metrics": (
        running_metrics,
        "stream_records",
        streams.STREAM_METRICS_JOB_SQL,
    ),
    "raw records": (raw_records, "stream_records", streams.STREAM_RAW_LANDING_JOB_SQL),
    "record tables": (
        plain(RecordTables),
        "stream_records",
        streams.STREAM_TABLE_APPEND_SQL,
    ),
    "slot metrics": (
        plain(SlotMetrics),
        "stream_records",
        streams.STREAM_SLOT_METRICS_SQL,
    ),
    "first sightings": (
        plain(DistinctRecords),
        "stream_records",
        streams.STREAM_DEDUP_REPLAY_SQL,
    ),
    "master list": (master_list, "stream_records", streams.STREAM_STATION_UPSERT_SQL),
    "trailing metrics": (
        plain(TrailingMetrics),
        "stream_records",
        streams.STREAM_TRAILING_DAY_METRICS_SQL,
    ),
    "sessions": (
        plain(StationSessions),
        "stream_records",
        streams.STREAM_STATION_SESSIONS_SQL,
    ),
    "load and lag": (
        plain(LoadAndLag),
        "stream_records",
        streams.STREAM_LOAD_AND_LAG_SQL,
    ),
    "conversion": (conversion, "drop_files", streams.STREAM_CSV_CONVERSION_SQL),
    "notices": (plain(BatchNotices), "drop_files", streams.STREAM_BATCH_COMPLETION_SQL),
}


def record(sequence_no, arrival_offset_minutes, elevation=100, sent_at=NOON):
    payload = f'{{"id": 1, "name": "a", "address": "b", "lon": 1, "lat": 2, "elevation": {elevation}}}'
    return (
        sequence_no,
        "1",
        sent_at,
        NOON + timedelta(minutes=arrival_offset_minutes),
        payload,
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends rows to a source table and returns its streaming DataFrame."""

    def append_rows(*rows, table="stream_records"):
        add_part_file(tmp_path / "input", table, rows)
        return stream_table(
            spark, str(tmp_path / "input"), table, files_per_increment=1
        )

    return append_rows


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


def fail_after_writing(patch):
    """Make every micro-batch fail at the worst point: after all its writes but before its checkpoint is committed."""
    original_start = increments.start

    def start_with_failure(stream, write_batch, *args, **kwargs):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise ConnectionError("made to fail")

        return original_start(stream, write_then_fail, *args, **kwargs)

    patch.setattr(increments, "start", start_with_failure)


@pytest.mark.parametrize("name", JOBS)
def test_restarts_and_failures_do_not_change_the_result(
    spark, awkward_folder, feed, folder, name
):
    build_job, table, sql = JOBS[name]
    rows = generate_edge_case_tables()[table]
    random.Random(0).shuffle(rows)

    catch_up(build_job(spark, folder, awkward_folder), feed(*rows[0::3], table=table))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        fail_after_writing(patch)
        catch_up(
            build_job(spark, folder, awkward_folder), feed(*rows[1::3], table=table)
        )
    result_df = catch_up(
        build_job(spark, folder, awkward_folder), feed(*rows[2::3], table=table)
    )
    assert_matches_sql(result_df, sql, awkward_folder)


def test_running_metrics_append_one_row_per_micro_batch(spark, feed, folder):
    catch_up(running_metrics(spark, folder, None), feed(record(1, 0, 10)))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_writing(patch)
        catch_up(running_metrics(spark, folder, None), feed(record(2, 0, 30)))
    catch_up(running_metrics(spark, folder, None), feed(record(3, 0, 50)))
    assert_same_rows(
        spark.read.parquet(f"{folder}/warehouse/min_max").select("max_elevation"),
        [(10,), (30,), (50,)],
    )
    averages_df = spark.read.parquet(f"{folder}/warehouse/average").select(
        "average_elevation"
    )
    assert_same_rows(averages_df, [(10.0,), (20.0,), (30.0,)])


def test_new_state_folder_starts_a_new_stream_in_the_same_tables(spark, feed, folder):
    warehouse = FolderWarehouse(spark, f"{folder}/warehouse")
    stream = feed(record(1, 0))
    for state in ("first", "second"):
        assert_same_rows(
            catch_up(RunningMetrics(warehouse, f"{folder}/{state}"), stream),
            [(1, 1, 100, 100, 100.0)],
        )
    assert spark.read.parquet(f"{folder}/warehouse/average").count() == 2


def test_late_records_and_records_without_event_time_are_quarantined(
    spark, feed, folder
):
    job = SlotMetrics(spark, folder)
    stream = feed(record(1, 20), record(2, 20.001), record(3, 0, sent_at=None))
    assert_same_rows(catch_up(job, stream), [(NOON, 1, 100, 100, 100.0)])
    expected = [(2, "late", record(2, 0)[-1]), (3, "untimed", record(3, 0)[-1])]
    assert_same_rows(
        job.set_aside().select("sequence_no", "destination", "payload"), expected
    )


def test_replayed_records_spanning_many_days_are_counted_once(spark, feed, folder):
    records = [
        record(day, day * 24 * 60, sent_at=NOON + timedelta(days=day))
        for day in range(40)
    ]
    feed(*records[:35])
    counts_df = catch_up(SlotMetrics(spark, folder), feed(*records)).select(
        "slot", "records"
    )
    assert_same_rows(counts_df, [(sent_at, 1) for _, _, sent_at, _, _ in records])


def test_out_of_order_record_merges_two_sessions(spark, feed, folder):
    assert (
        catch_up(
            StationSessions(spark, folder), feed(record(1, 5), record(2, 25))
        ).count()
        == 2
    )
    merged_df = catch_up(StationSessions(spark, folder), feed(record(3, 15, 7)))
    assert_same_rows(merged_df, [(1, record(1, 5)[3], record(2, 25)[3], 3, 7, 100)])


@pytest.mark.parametrize(
    "job",
    [
        RecordTables,
        SlotMetrics,
        LiveMasterList,
        StationSessions,
        TrailingMetrics,
        LoadAndLag,
    ],
)
def test_new_record_after_thirty_days_reads_no_old_files_and_uses_no_state_store(
    spark, tmp_path, feed, folder, job
):
    *history, latest = (
        record(day, day * 24 * 60, sent_at=NOON + timedelta(days=day))
        for day in range(31)
    )
    job(spark, folder).start(feed(*history)).awaitTermination()
    # Deliberately corrupt the existing files so that reading one would fail the micro-batch.
    existing_files = {
        file: file.read_bytes() for file in list_data_files(tmp_path / "output")
    }
    for file, content in existing_files.items():
        file.write_bytes(bytes(len(content)))
    query = job(spark, folder).start(feed(latest))
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert set(existing_files) < list_data_files(tmp_path / "output")


def test_only_the_first_micro_batch_after_startup_reads_the_result_tables(
    spark, feed, folder, monkeypatch
):
    tables_read = []
    original_read = FolderWarehouse.read
    monkeypatch.setattr(
        FolderWarehouse,
        "read",
        lambda *args: tables_read.append(args[1]) or original_read(*args),
    )
    for sequence_no in range(3):
        stream = feed(record(sequence_no, 0))
    running_metrics(spark, folder, None).start(stream).awaitTermination()
    assert tables_read == ["min_max", "average", "stream_progress"]
    assert spark.read.parquet(f"{folder}/warehouse/average").count() == 3


def test_records_landed_from_another_format_feed_downstream_jobs(
    spark, tmp_path, awkward_folder, folder
):
    read_table(spark, awkward_folder, "stream_records").write.orc(str(tmp_path / "bus"))
    catch_up(
        raw_records(spark, folder, None),
        stream_source(spark, "orc", {"path": str(tmp_path / "bus")}),
    )
    typed_df = catch_up(
        RecordTables(spark, f"{folder}/typed"),
        stream_records(spark, f"{folder}/landed"),
    )
    assert_matches_sql(typed_df, streams.STREAM_TABLE_APPEND_SQL, awkward_folder)


def test_source_columns_are_mapped_to_the_record_schema(spark, feed):
    fields = {
        "sequence_no": "value",
        "shard_key": "1",
        "sent_at": "null",
        "arrived_at": "timestamp",
        "payload": "'{}'",
    }
    assert (
        stream_source(spark, "rate", {"rowsPerSecond": 1}, fields).dtypes
        == feed().dtypes
    )
    with pytest.raises(ValueError, match="has no body"):
        stream_source(spark, "rate", {}, {"body": "value"})


def test_job_with_a_trigger_interval_keeps_running(spark, feed, folder):
    job = DistinctRecords(spark, folder)
    query = job.start(feed(record(1, 0)), every=timedelta(seconds=1))
    try:
        query.processAllAvailable()
        feed(record(2, 0), record(3, 0, elevation=7))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(job.read().select("elevation"), [(100,), (7,)])


def test_notice_is_written_by_the_micro_batch_that_completes_the_hour(
    spark, feed, folder
):
    files = build_drop_tables(
        Delivery(slot_filename(12, minute)) for minute in (0, 0, 10, 20, 30, 40, 50)
    )["drop_files"]
    assert catch_up(
        BatchNotices(spark, folder), feed(*files[:6], table="drop_files")
    ).isEmpty()
    notices_df = catch_up(
        BatchNotices(spark, folder), feed(files[6], table="drop_files")
    )
    assert_same_rows(notices_df.select("batch_start", "wait_seconds"), [(NOON, 3_600)])


def test_conversion_skips_processed_and_superseded_deliveries(
    spark, tmp_path, feed, folder
):
    deliveries = [
        Delivery(slot_filename(12), lines_with_elevations(1)),
        Delivery(slot_filename(12), lines_with_elevations(2)),
    ]
    drop_folder, (older, newer) = (
        write_drop(tmp_path / "drop", *deliveries),
        build_drop_tables(deliveries)["drop_files"],
    )
    catch_up(conversion(spark, folder, drop_folder), feed(newer, table="drop_files"))
    existing_files = list_data_files(tmp_path / "output")
    result_df = catch_up(
        conversion(spark, folder, drop_folder), feed(older, newer, table="drop_files")
    )
    assert_same_rows(result_df.select("file_id", "max_elevation"), [(2, 2)])
    assert list_data_files(tmp_path / "output") == existing_files
