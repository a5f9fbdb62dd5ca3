"""Test delivery reports against hand-written rows covering ties, empty files and boundary conditions."""

from datetime import datetime, timedelta

from slotwise.queries.deliveries import (
    delivery_gaps,
    incomplete_batches,
    input_gate,
    listed_size_check,
    missing_slots,
    request_timing,
)
from slotwise.queries.quality import strict_cast_check
from slotwise.queries.stations import dedup_replay
from slotwise.schema import HEADER
from tests.comparison import assert_same_rows
from tests.tables import Delivery, slot_filename, write_drop, write_tables

NON_EMPTY_LINES = [HEADER]
MICROSECOND = timedelta(microseconds=1)


def at(hour, minute=0):
    return datetime(2024, 2, 28, hour, minute)


def make_request(run_id, hour="12", time=at(13), feed=1):
    return run_id, feed, "20240228", hour, time


def make_full_hour_deliveries(hour, **kwargs):
    return [
        Delivery(slot_filename(hour, minute), **kwargs) for minute in range(0, 60, 10)
    ]


def test_input_gate_uses_latest_deliveries_as_of_request_time(spark, tmp_path):
    deliveries = [
        Delivery("", at=at(1)),
        Delivery("a.CSV", NON_EMPTY_LINES, at(2)),
        Delivery("a.csv", NON_EMPTY_LINES, at(3)),
        Delivery("retry/a.csv", [], at(4)),
        *(Delivery("b.csv", lines, at(5)) for lines in (NON_EMPTY_LINES, [])),
        *(Delivery("c.csv", lines, at(6)) for lines in ([], NON_EMPTY_LINES)),
    ]
    cases = {
        "before any row": (at(1) - MICROSECOND, (0, 0, "absent")),
        "a folder marker is a row": (at(1), (0, 0, "empty")),
        "the suffix is in lower case": (at(3) - MICROSECOND, (0, 0, "empty")),
        "a delivery at the very moment counts": (at(3), (1, 1, "open")),
        "an empty file in another folder replaces": (at(4), (1, 0, "empty")),
        "a tie goes to the greater id, which is empty": (at(5), (2, 0, "empty")),
        "a tie goes to the greater id, which is filled": (at(6), (3, 1, "open")),
    }
    requests = [
        make_request(run_id, None, time)
        for run_id, (time, _) in enumerate(cases.values())
    ]
    folder = write_drop(
        tmp_path, *deliveries, batch_requests=[*requests, make_request(-1, feed=2)]
    )
    results = {row.run_id: row[2:] for row in input_gate(spark, folder).collect()}
    for run_id, (description, (_, expected)) in enumerate(cases.items()):
        assert results[run_id] == expected, description
    assert results[-1] == (0, 0, "absent")


def test_missing_slots_spans_requested_range_and_counts_empty_and_late_files_as_delivered(
    spark, tmp_path
):
    deliveries = [
        *make_full_hour_deliveries(10)[1:],
        *make_full_hour_deliveries(11, at=datetime(2024, 3, 9))[:-1],
        Delivery(slot_filename(11, 55)),
        *(
            file._replace(name=f"retry/{file.name}")
            for file in make_full_hour_deliveries(12)[:-1]
        ),
        Delivery(slot_filename(12, 50), feed=2),
    ]
    requests = [
        make_request(1, "10"),
        make_request(2),
        make_request(3),
        make_request(4, "24"),
        make_request(5, "x", feed=2),
    ]
    expected = [
        (1, at(*time), slot_filename(*time)) for time in ((10, 0), (11, 50), (12, 50))
    ]
    assert_same_rows(
        missing_slots(
            spark, write_drop(tmp_path, *deliveries, batch_requests=requests)
        ),
        expected,
    )


def test_incomplete_batches_counts_distinct_slots_not_files(spark, tmp_path):
    deliveries = [
        *make_full_hour_deliveries(10),
        *(
            Delivery(slot_filename(11, minute), NON_EMPTY_LINES)
            for minute in (10, 10, 20, 30, 45, 50)
        ),
        Delivery(slot_filename(11, 20)),
    ]
    folder = write_drop(
        tmp_path,
        *deliveries,
        batch_requests=[
            make_request(1, "10"),
            make_request(2, "7"),
            make_request(3, "07"),
        ],
    )
    expected = [
        (1, at(7), 0, 0, "00,10,20,30,40,50", True),
        (1, at(11), 4, 1, "00,40", False),
    ]
    assert_same_rows(incomplete_batches(spark, folder), expected)


def test_delivery_gaps_are_bounded_by_non_empty_slots(spark, tmp_path):
    non_empty = (
        Delivery(slot_filename(*time), NON_EMPTY_LINES)
        for time in ((12, 0), (12, 10), (12, 30), (12, 50), (13, 10))
    )
    empty = (
        Delivery(slot_filename(*time))
        for time in ((11, 0), (12, 40), (12, 50), (14, 0))
    )
    expected = [(1, at(12, 20), at(12, 20), 1, 0), (1, at(12, 40), at(13), 3, 2)]
    assert_same_rows(
        delivery_gaps(
            spark,
            write_drop(
                tmp_path, *non_empty, *empty, Delivery("a.csv", NON_EMPTY_LINES)
            ),
        ),
        expected,
    )


def test_run_is_ready_at_first_arrival_of_last_file(spark, tmp_path):
    deliveries = [
        *make_full_hour_deliveries(12, at=at(13)),
        Delivery(slot_filename(12), at=at(18)),
        *make_full_hour_deliveries(14, at=at(15))[:5],
    ]
    requests = [
        make_request(1),
        make_request(2, time=at(13) - MICROSECOND),
        make_request(3, "14", at(16)),
        make_request(4, "24"),
    ]
    expected = [
        (1, 1, at(12), 6, "ready", None),
        (2, 1, at(12), 0, "too_early", 1),
        (3, 1, at(14), 5, "incomplete", None),
        (4, 1, None, 0, "malformed", None),
    ]
    assert_same_rows(
        request_timing(
            spark, write_drop(tmp_path, *deliveries, batch_requests=requests)
        ),
        expected,
    )


def test_listed_size_check_tolerates_lf_crlf_and_unreadable_lines(spark, tmp_path):
    # Two lines with three bytes of content take from four bytes (LF, no trailing newline) to seven (CRLF).
    files = [(size, 1, f"{size}.csv", size, at(12)) for size in (0, 1, 3, 4, 7, 8, 99)]
    lines = [
        (size, *line) for size in (3, 4, 7, 8, 99) for line in ((1, "é"), (2, "x"))
    ] + [(99, 3, None)]
    result_df = listed_size_check(
        spark, write_tables(tmp_path, drop_files=files, drop_lines=lines)
    )
    expected = [
        (1, "shorter_than_listed"),
        (3, "longer_than_listed"),
        (8, "shorter_than_listed"),
    ]
    assert_same_rows(result_df.select("size_bytes", "finding"), expected)


def test_strict_cast_check_stops_at_first_invalid_line(spark, tmp_path):
    valid_line = "1,a,b,1.5,2.5,3"
    cases = {
        "header only": ([], (True, None, None, 0)),
        "lenient": ([" 99999999999 ,,,NaN, 2e3, 700,extra"], (True, None, None, 1)),
        "blank": ([valid_line, " ", "x"], (False, 3, "too_few_fields", 1)),
        "unreadable": ([None], (False, 2, "too_few_fields", 0)),
        "quoted comma": (['1,"a,b",1,2,3'], (False, 2, "too_few_fields", 0)),
        "first field": (["1,a,b,,x,635.0", valid_line], (False, 2, "lon", 0)),
        "fraction": (
            [valid_line, valid_line, "1,a,b,1,2,635.0"],
            (False, 4, "elevation", 2),
        ),
    }
    deliveries = (
        Delivery(f"{name}.csv", ["anything", *lines])
        for name, (lines, _) in cases.items()
    )
    expected = [(1, f"{name}.csv", *outcome) for name, (_, outcome) in cases.items()]
    result_df = strict_cast_check(
        spark, write_drop(tmp_path, *deliveries, Delivery("empty.csv"))
    )
    assert_same_rows(result_df, [*expected, (1, "empty.csv", True, None, None, 0)])


def test_dedup_replay_keeps_latest_by_arrival_time_then_sequence_number(
    spark, tmp_path
):
    def make_record(sequence_number, arrival_time, elevation):
        return (
            sequence_number,
            "1",
            None,
            arrival_time,
            f'{{"id":1,"name":"a","address":"b","lon":1,"lat":2,"elevation":{elevation}}}',
        )

    records = [
        make_record(2**63 - 1, at(1), 10),
        make_record(-(2**63), at(1) + MICROSECOND, 20),
        make_record(5, at(0), 20),
    ]
    records += [
        make_record(1 - 2**63, at(1) + MICROSECOND, 30),
        make_record(9, at(2), "null"),
    ] * 2
    expected = [(1, "a", "b", 1.0, 2.0, 30, 4, 3, at(0), at(1) + MICROSECOND)]
    assert_same_rows(
        dedup_replay(spark, write_tables(tmp_path, stream_records=records)), expected
    )
