"""Small input tables covering edge cases. All stations and malformed text are synthetic."""

import json
import random
from datetime import datetime, timedelta

from slotwise.schema import HEADER

NAN = float("nan")

# DST starts in New York on this date, so the hour from 02:00 does not exist there.
START = datetime(2024, 3, 10, 0, 0)

HEADERS = [
    *[HEADER] * 8,
    "\ufeff" + HEADER,
    "\ufeff\ufeff" + HEADER,
    "ID, Name , ADDRESS,lon,lat,elevation",
    "İD,name,address,lon,lat,elevation",
    "id,name,address,lat,lon,elevation",
    HEADER + ",",
    '"id",name,address,lon,lat,elevation',
    "id,id,name,address,lon,lat,elevation",
    "9,First,Line,1,2,3",
    "",
    None,
]

GOOD_LINES = [
    "1,Mast,Hill Road,1.5,2.5,100",
    '"1","Mast","Hill Road","1.50","25e-1","+100"',
    "1,Mast,Hill Road,1.5,2.5,100,extra,fields",
    "1,mast,Hill Road,1.5,2.5,100",
    '2,"Weir, Upper"," Quay ""A"" ",-0.5,-0.5,-9999',
    "3,Café,Lane,NaN,.5,7",
    "3,Cafe\u0301,Lane,NaN,5.,007",
    "4, , ,0,0,2147483647",
    "-5,back\\slash,#hash,180,90,-2147483648",
    "6,\U0001f5fb,\uff5e,1,2,3",
]

BAD_LINES = [
    "1,Mast,Hill Road,1.5,2.5,635.0",
    "1,Mast,Hill Road,1.5,2.5, 700",
    "2,Mast,Hill Road,1.5,2.5,n/a",
    '2,,"",1.5,2.5,',
    "2147483648,Mast,Hill Road,1.5,2.5,2147483648",
    " 7 ,Mast,Hill Road,1.5,2.5,900",
    '3,Mast,Hill Road,"1,5",2.5,5',
    "8,Mast,Hill Road,1.5,?,5",
    "99,Mast,Hill Road,1.5",
    '7,"a,b,c,d,e,f"',
    "# note",
    ",,,,,",
    HEADER,
    "",
    "   ",
    None,
]

INVALID_SLOT_FILENAMES = [
    "",
    "notes.txt",
    ".csv",
    "stations.202403100107.csv",
    "stations.202402300100.csv",
    "stations.202403102400.csv",
    "stations.202403100160.csv",
    "stations.196912312350.csv",
    "Stations.202403100100.csv",
    "stations.202403100100.CSV",
    "stations.202403100100.csv\n",
    "stations.202403100100.csv.tmp",
    "stations.٢٠٢٤03100100.csv",
    "a=b %20 (1).csv",
]

JSON_FIELD_VALUES = {
    "id": [1, 1, 1, 2, 3, 4, 50, -5, "1", 1.0, 2**31, None, [1], True],
    "name": [
        '"Mast"',
        '"Mast"',
        '"Mast"',
        "Mast",
        '"Mast',
        '""',
        '"',
        "",
        '""Mast""',
        '"two\nlines"',
        None,
    ],
    "address": ['"Hill Road"', '"Hill Road"', '"Hill Road"', '" Quay "A" "', '"Café"'],
    "lon": [1.5, 1.5, 1.5, 1.5, 2, 1e-7, "1.5", "NaN", {"lon": 1}],
    "lat": [2.5],
    "elevation": [
        100,
        100,
        100,
        7,
        -9999,
        2**31 - 1,
        635.5,
        635.0,
        "700",
        "",
        None,
        10**30,
    ],
}

EXTRA_JSON_FIELDS = {
    "Elevation": 5,
    "mast": {"id": 9, "elevation": 1},
    "tags": [],
    "on": False,
    "a.b": None,
    "": 1,
}

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "ping",
    "17",
    '"text"',
    "{}",
    '[{"id": 1, "elevation": 5}]',
    '{"id": 1, "elevation": 5',
    '{"id": 1, "elevation": 5, "name": "cut',
    '{"id": "x", "elevation": 5, "mast": {"id": 1}',
    '{"id": 1, "elevation": 5} trailing',
    '{"id": 1, "elevation": 5}}',
    '{"id": 1, "elevation": 5}{"id": 2}',
]


def _slot_filename(slot: datetime) -> str:
    return f"stations.{slot:%Y%m%d%H%M}.csv"


def _random_timestamp(rng: random.Random, base_time: datetime = START) -> datetime:
    """Return a timestamp on or near a ten-minute boundary, so that ties and boundary cases are common."""
    slot_offset = rng.choice([-1, 0, 0, 1, 1, 2, 3, 6, 12, 13, 14, 150, 300])
    return base_time + timedelta(
        minutes=10 * slot_offset,
        microseconds=rng.choice([0, 0, 0, 1, -1, 999, 1_000_000]),
    )


def _random_payload(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_PAYLOADS)
    fields = [
        (name, rng.choice(values))
        for name, values in JSON_FIELD_VALUES.items()
        if rng.random() < 0.98
    ]
    fields += [field for field in EXTRA_JSON_FIELDS.items() if rng.random() < 0.05]
    rng.shuffle(fields)
    return json.dumps(
        dict(fields), indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_drop_tables(rng: random.Random) -> dict[str, list[tuple]]:
    slots = [START + timedelta(minutes=10 * step) for step in range(-6, 24)] + [
        datetime(1970, 1, 1)
    ]
    uploads = [
        (feed, _slot_filename(slot), max(slot, START))
        for feed in (1, 2)
        for slot in slots
        if rng.random() < 0.9
    ]
    uploads += [(1, name, START) for name in INVALID_SLOT_FILENAMES] + [
        (1, _slot_filename(START), START)
    ] * 30
    uploads += rng.sample(uploads, 30)
    files = []
    lines = [(0, 1, HEADER), (0, 2, GOOD_LINES[0])]
    for file_id, (feed, name, due_at) in zip(
        rng.sample(range(1, 1000), len(uploads)), uploads
    ):
        line_pool = rng.choice([GOOD_LINES[:1], GOOD_LINES, GOOD_LINES + BAD_LINES])
        file_lines = [
            rng.choice(HEADERS),
            *rng.choices(line_pool, k=rng.choice([0, 1, 1, 2, 12])),
        ]
        file_lines = [] if rng.random() < 0.15 else file_lines
        line_numbers = sorted(
            rng.sample(
                range(1, len(file_lines) + rng.choice([1, 1, 1, 3])), len(file_lines)
            )
        )
        size = len(file_lines) * 40 if rng.random() < 0.9 else rng.choice([0, 9])
        files.append(
            (
                file_id,
                feed,
                rng.choice(["csv/", "csv/retry/", ""]) + name,
                size,
                _random_timestamp(rng, due_at),
            )
        )
        lines += [
            (file_id, line_no, line) for line_no, line in zip(line_numbers, file_lines)
        ]
    # Feed 3 has only a directory marker. Feed 4's only slot file has a listed size of 0 but contains lines.
    files += [
        (1001, 3, "csv/", 0, START),
        (1002, 4, _slot_filename(START), 0, START),
        (1003, 4, "notes.txt", 9, START),
    ]
    lines += [(1002, 1, HEADER), (1002, 2, GOOD_LINES[0])]
    rng.shuffle(lines)
    return {"drop_files": files, "drop_lines": lines}


def _random_store_objects(rng: random.Random, files: list[tuple]) -> list[tuple]:
    patterns = [
        "data/{}",
        "data/{}",
        "data/old/{}",
        "Data/{}",
        "parquet/{}",
        "parquet/{}/",
        "parquet/{}/_SUCCESS",
    ]
    patterns += [
        "parquet/{}/part-0",
        "parquet/{}/tmp/_SUCCESS",
        "data/{}.json",
        "tmp/data/{}",
        "data/{}/",
    ]
    objects = {
        (feed + (rng.random() < 0.05), pattern.format(path.rpartition("/")[2])): (
            size + rng.choice([0, 0, 1]),
            timestamp + timedelta(microseconds=rng.choice([0, 1, -1])),
        )
        for _, feed, path, size, timestamp in files
        for pattern in patterns
        if rng.random() < 0.25
    }
    rows = [(*key, *values) for key, values in objects.items()]
    return rows + rng.sample(rows, 40)


def _random_station(rng: random.Random, station_id: int | None) -> tuple:
    field_choices = (
        ["Mast"] * 9
        + [
            "mast",
            "",
            " ",
            ' a "b", c ',
            "two\nlines",
            "back\\",
            "\U0001f5fb",
            "\uff5e",
            "name",
            None,
        ],
        ["Hill Road"] * 9
        + [
            "address",
            '"',
            "#1",
            "tab\t",
            "null",
            "carriage\rreturn",
            "both\r\nends",
            None,
        ],
        [1.5] * 9
        + [NAN, float("inf"), 0.0, -0.5, 180.0, -180.0, 181.0, 0.1 + 0.2, None],
        [2.5] * 6 + [0.0, 90.0, -1e-9, 2.5003, None],
        [100] * 6 + [7, -9999, 2**31 - 1, None],
    )
    return (station_id, *map(rng.choice, field_choices))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    drop_tables = _random_drop_tables(rng)
    dates = ["20240310"] * 12 + [
        "20240309",
        "20240230",
        "2024-03-10",
        "19691231",
        "2024031",
        "20240310\n",
        None,
    ]
    hours = ["0", "00", "1", "02", "2", "03", "23", "24", " 1", "-1", "001", "", None]
    filenames = [
        _slot_filename(START + timedelta(minutes=10 * step)) for step in range(-3, 15)
    ] + INVALID_SLOT_FILENAMES[:6]
    filenames += [
        _slot_filename(datetime(2024, 2, day, 6) + timedelta(minutes=offset))
        for day in (26, 27)
        for offset in (-10, 0)
    ]
    filenames += [
        _slot_filename(datetime(1970, 1, 1)),
        _slot_filename(datetime(9999, 12, 31, 23, 50)),
    ]
    header_rows = [
        (None, name, address, None, None, None)
        for name in ("name", None)
        for address in ("address", None)
    ]
    station_rows = [
        _random_station(rng, rng.choice([1, 1, 2, 2**40, 2**53, 2**53 + 1, None]))
        for _ in range(400)
    ] + header_rows
    archive_rows = [
        (rng.choice([1, 2]), rng.choice(filenames), *station)
        for station in station_rows
    ]
    records = [
        (
            sequence_no,
            rng.choice(["1", "1", "1 ", ""]),
            sent_at,
            _random_timestamp(rng),
            _random_payload(rng),
        )
        for sequence_no in rng.sample(range(10_000), 600)
        for sent_at in [
            rng.choice(
                [
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                    None,
                    datetime(1969, 12, 31, 23, 59, 59),
                ]
            )
        ]
    ]
    object_keys = [f"data/{i}.json" for i in range(60)] + [
        "data/0.JSON",
        "data/0.csv",
        ".json",
    ]
    return {
        **drop_tables,
        "store_objects": _random_store_objects(rng, drop_tables["drop_files"]),
        "batch_requests": [
            (
                run_id,
                rng.choice([1, 1, 1, 2, 3, 4, 5]),
                rng.choice(dates),
                rng.choice(hours),
                _random_timestamp(rng),
            )
            for run_id in range(120)
        ],
        "stream_records": records + rng.choices(records, k=60) + records[:1] * 200,
        "json_objects": [
            (
                put_id,
                rng.choice([1, 2]),
                rng.choice(object_keys),
                _random_timestamp(rng),
                _random_payload(rng),
            )
            for put_id in range(300)
        ],
        "station_archive": archive_rows
        + rng.choices(archive_rows, k=80)
        + [(3, filenames[0], 9, "Solo", "Lane", 1.0, 1.0, 5)],
        "stations": [
            _random_station(rng, station_id)
            for station_id in [1, 2, 3, 8, 2**40, *range(100, 160)]
        ],
    }
