"""Tests for column functions, using plain Python as the reference. All malformed input is synthetic."""

import csv
import io
import json
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotwise.functions.csv_text import decode_lines, has_min_fields, parse_csv
from slotwise.functions.fields import null_fields, expand_struct
from slotwise.functions.globs import matches_glob
from slotwise.functions.json_text import decode_stations, is_json_object
from slotwise.functions.slots import (
    SLOT,
    extract_file_name,
    slot_to_file_name,
    parse_batch_start,
    parse_slot,
    get_batch_slots,
)
from slotwise.functions.times import (
    EPOCH,
    SECOND,
    as_instant,
    as_wall_clock,
    count_elapsed_units,
    floor_time,
    time_literal,
)
from tests.awkward import BAD_LINES, GOOD_LINES
from tests.comparison import assert_same_rows
from tests.tables import make_df

JSON_TOKENS = [
    *"{}[],: ",
    "1",
    "null",
    "true",
    '"record":',
    ',"whole":',
    ',"lon":2',
    '{"id":2}',
]

hypothesis_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)

integers = st.integers(-(2**31), 2**31 - 1)
decimals = st.floats(allow_nan=False, allow_infinity=False)
texts = st.text(
    st.sampled_from(' ",\\#;') | st.characters(exclude_categories=["Cc", "Cs", "Cn"]),
    min_size=1,
)
stations = st.lists(
    st.tuples(integers, texts, texts, decimals, decimals, integers),
    min_size=20,
    max_size=40,
)


def evaluate(spark, expression, inputs):
    """Evaluate an expression over the string column ``value`` and map each input to its result."""
    return dict(
        make_df(spark, "value string", [(text,) for text in inputs])
        .select("value", expression)
        .collect()
    )


def test_parse_slot_requires_exact_format_and_valid_timestamp(spark):
    expected = {
        "stations.202402291210.csv": datetime(2024, 2, 29, 12, 10),
        "stations.197001010000.csv": EPOCH,
        "stations.202302291210.csv": None,
        "stations.196912312350.csv": None,
        "stations.202402281207.csv": None,
        "stations.202402282400.csv": None,
        "stations.202402281260.csv": None,
        "stations.+20402281210.csv": None,
        "stations. 20402281210.csv": None,
        "stations.2024022812.0.csv": None,
        "stations.2024022812100.csv": None,
        "stationsX202402281210.csv": None,
        "stations.202402281210.csv\n": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, parse_slot(F.col("value")), expected) == expected


def test_slot_file_name_round_trip(spark):
    names = [
        "stations.202403100230.csv",
        "stations.197001010000.csv",
        "stations.999912312350.csv",
    ]
    assert evaluate(
        spark, slot_to_file_name(parse_slot(F.col("value"))), names
    ) == dict(zip(names, names))


def test_extract_file_name_returns_last_path_segment(spark):
    expected = {"data/2024/a.csv": "a.csv", "a.csv": "a.csv", "data/": ""}
    assert evaluate(spark, extract_file_name(F.col("value")), expected) == expected


def test_batch_request_resolves_to_six_slots_or_null(spark):
    batch_start = parse_batch_start(F.lit("20240228"), F.col("value"))
    expected_start = datetime(2024, 2, 28, 7)
    expected = {
        "7": expected_start,
        "07": expected_start,
        "007": None,
        " 7": None,
        "24": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, batch_start, expected) == expected
    assert evaluate(spark, get_batch_slots(batch_start), ["7"]) == {
        "7": [expected_start + step * SLOT for step in range(6)]
    }


def test_time_arithmetic_rounds_down_and_ignores_session_timezone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    times = [
        datetime(2024, 3, 10, 2, 39, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime.max,
        EPOCH,
    ]
    time_col = F.col("time")
    result_df = make_df(
        spark, "time timestamp_ntz", [(value,) for value in times]
    ).select(
        as_wall_clock(as_instant(time_col)),
        floor_time(time_col, SLOT),
        count_elapsed_units(time_literal(EPOCH), time_col, SECOND),
    )
    assert_same_rows(
        result_df,
        [
            (value, value - (value - EPOCH) % SLOT, (value - EPOCH) // SECOND)
            for value in times
        ],
    )


def test_time_literal_converts_aware_datetime_to_utc(spark):
    aware_time = datetime(2024, 2, 28, 7, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(time_literal(aware_time)).first()[0] == datetime(
        2024, 2, 28, 5
    )


@hypothesis_settings
@given(rows=stations, quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_parse_csv_round_trips_csv_writer_output(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(rows)
    lines_df = make_df(
        spark, "line string", [(line,) for line in buffer.getvalue().split("\n")[:-1]]
    )
    assert_same_rows(lines_df.select(expand_struct(parse_csv(F.col("line")))), rows)


def test_parse_csv_nulls_only_unparseable_fields(spark):
    expected = {
        "1,a,b,1,2,3": "",
        "1,a,b,NaN,2e0,+3,extra": "",
        "1,a,b,1,2,635.0": "elevation",
        "1,a,b,1,2, 700": "elevation",
        "2147483648,a,b,1,2,3": "id",
        '1,"", ,x,2,3': "name,lon",
        "1,a,b,1": "lat,elevation",
        "#1,a,b,1,2,3": "id",
        "\ufeff7,a,b,1,2,3": "id",
    }
    lines_df = make_df(spark, "line string", [(line,) for line in expected])
    assert (
        dict(
            lines_df.select("*", expand_struct(parse_csv(F.col("line"))))
            .select("line", null_fields())
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("field", ["id", "elevation"])
def test_single_field_decode_matches_full_decode(spark, field):
    edge_cases = [
        "5",
        "1,2,3,4,5",
        "1,2,3,4,5,6,7",
        "+,a,b,1,2,-",
        "1 ,a,b,1,2,3 ",
        "1e2,,,,,0x10",
        f"{0:030},,,,,{7:030}",
    ]
    edge_cases += ["\ufeff7,a,b,1,2,3", '\ufeff7,"a",b,1,2,3']
    lines_df = make_df(
        spark, "line string", [(line,) for line in GOOD_LINES + BAD_LINES + edge_cases]
    )
    assert_same_rows(
        decode_lines(lines_df, fields=[field]),
        decode_lines(lines_df).select("line", field),
    )


def test_parse_csv_handles_long_fields_and_many_columns(spark):
    address = 'a "b", ' * 20_000
    escaped = address.replace('"', '""')
    lines = [
        f'1,a,"{escaped}",1,2,3',
        "1,a,b,1,2,3" + "," * 30_000,
        "," * 20_479,
        "," * 20_480,
        f'1,"{escaped}"',
    ]
    parsed = evaluate(spark, parse_csv(F.col("value")), lines)
    assert [tuple(parsed[line]) for line in lines] == [
        (1, "a", address, 1.0, 2.0, 3),
        (1, "a", "b", 1.0, 2.0, 3),
        (None,) * 6,
        (None,) * 6,
        (1, address, None, None, None, None),
    ]


def test_has_min_fields_ignores_quoted_commas(spark):
    expected = {
        ",,": True,
        '"a,b",c': False,
        '"a"",""b",c,': True,
        "": False,
        None: False,
    }
    assert evaluate(spark, has_min_fields(F.col("value"), 3), expected) == expected


@hypothesis_settings
@given(rows=stations, ascii_only=st.booleans())
def test_decode_stations_round_trips_producer_format(spark, rows, ascii_only):
    records = [
        {
            "elevation": elevation,
            "name": f'"{name}"',
            "address": f'"{address}"',
            "lon": lon,
            "lat": lat,
            "id": station_id,
        }
        for station_id, name, address, lon, lat, elevation in rows
    ]
    payloads_df = make_df(
        spark,
        "payload string",
        [(json.dumps(record, ensure_ascii=ascii_only),) for record in records],
    )
    assert_same_rows(decode_stations(payloads_df, "payload").drop("payload"), rows)


def test_decode_stations_rejects_truncated_json_and_extra_content(spark):
    valid = '{"id": 7, "lon": "x", "mast": {"id": 2}, "name": "\\"A}\\"", "lat": [1, {}], "elevation": 5}'
    malformed = [valid[:length] for length in range(len(valid))] + [
        valid + suffix for suffix in ("x", "}", ",", " {}", "]")
    ]
    malformed += [
        f'{valid},"id":2',
        f'null,"record":{valid}',
        f'{valid},"whole":true}}',
        f'{valid}],"x":[1',
    ]
    payloads_df = make_df(
        spark, "payload string", [(text,) for text in [f" {valid}\n", *malformed]]
    )
    decoded_df = (
        decode_stations(payloads_df, "payload").drop("payload").dropna(how="all")
    )
    assert_same_rows(decoded_df, [(7, "A}", None, None, None, 5)])


@hypothesis_settings
@given(
    tails=st.lists(
        st.lists(st.sampled_from(JSON_TOKENS), max_size=5).map("".join),
        min_size=150,
        max_size=200,
    )
)
def test_is_json_object_matches_json_loads(spark, tails):
    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    expected = {
        text: is_object(text)
        for tail in tails
        for text in (tail, f'{{"id":1}}{tail}', f'{{"id":{tail}}}')
    }
    assert evaluate(spark, is_json_object(F.col("value")), expected) == expected


@pytest.mark.parametrize(
    ("glob", "matching", "others"),
    [
        (
            "csv/*.csv",
            ["csv/a.csv", "csv/.csv", "csv/_a.csv"],
            ["csv/b/a.csv", "csv/a.CSV", "/csv/a.csv", "csv/acsv"],
        ),
        ("{a,b{c,d}}[0-1]?", ["a0x", "bd1é"], ["b0x", "a2x", "a0/", "a0", "a0x\n"]),
        (r"a[!b]\*,(+}", ["ac*,(+}"], ["ab*,(+}", "a/*,(+}", "acx,(+}"]),
    ],
)
def test_glob_matches_full_path(spark, glob, matching, others):
    expected = dict.fromkeys(matching, True) | dict.fromkeys(others, False)
    assert evaluate(spark, matches_glob(F.col("value"), glob), expected) == expected
