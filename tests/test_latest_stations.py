"""Tests for selecting the latest valid row per station and the shuffle volume this requires."""

import json
import random
from datetime import datetime

import pytest

from slotwise.operators.stations import latest_station_rows
from slotwise.plans.master_list import merge_deliveries
from slotwise.queries.quality import csv_stream_reconciliation
from slotwise.queries.stations import station_upsert
from slotwise.schema import FIELDS, HEADER, TABLES
from slotwise.session import with_smaller_partitions
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.sources.drop import open_drop
from tests.comparison import assert_same_rows
from tests.tables import (
    Delivery,
    build_drop_tables,
    make_df,
    slot_filename,
    write_drop,
    write_tables,
)
from tests.work import recorded_stages

EARLY = datetime(2024, 2, 28, 12)
LATE = datetime(2024, 2, 29, 9)


def line(station_id, elevation, name="Mast"):
    return f"{station_id},{name},Hill Road,1.5,2.5,{elevation}"


def record(record_id, station_id, elevation):
    payload = {
        "id": station_id,
        "name": "Mast",
        "address": "Hill Road",
        "lon": 1.5,
        "lat": 2.5,
        "elevation": elevation,
    }
    return record_id, "1", None, EARLY, json.dumps(payload)


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def odd_folder(request, tmp_path, configure):
    """Write input tables where stations 1 to 6 each have one latest valid row. All malformed data is synthetic."""
    configure({"spark.sql.autoBroadcastJoinThreshold": request.param})
    tables = build_drop_tables(
        [
            Delivery(
                slot_filename(12, 10),
                [
                    line(9, 0),
                    line(1, 19),
                    line(1, 10),
                    line(1, "n/a"),
                    line(2, 0, ""),
                    None,
                ],
            ),
            Delivery(
                slot_filename(12, 0),
                [HEADER, line(1, 99), line(2, 20), line("", 5), "", "junk"],
                at=LATE,
            ),
            Delivery(
                slot_filename(12, 20),
                [HEADER, line(3, 99), line(4, 99), line(8, 99)],
                at=EARLY,
            ),
            Delivery(slot_filename(12, 20), [HEADER, line(3, 30), line(4, 99)]),
            Delivery(slot_filename(12, 20), [HEADER, line(4, 40), line(5, 49)], feed=2),
            Delivery("no_slot.csv", [HEADER, line(1, 99), line(8, 99)]),
            Delivery(slot_filename(12, 30)),
        ]
    )
    duplicate_key_rows = [
        (5, 3, line(5, 50)),
        (5, 3, line(6, 60)),
        (5, 3, line(6, "", "Weir")),
        (5, 3, None),
    ]
    invalid_key_rows = [
        (None, 2, line(1, 99)),
        (5, None, line(1, 99)),
        (77, 2, line(1, 99)),
    ]
    return write_tables(
        tmp_path / "odd",
        drop_files=tables["drop_files"] * 2,
        drop_lines=tables["drop_lines"] * 2 + duplicate_key_rows + invalid_key_rows,
        stream_records=[
            record(1, 1, 10),
            record(1, 1, 10),
            record(2, 2, 21),
            record(3, 7, 70),
            record(4, None, 1),
        ],
    )


def test_reconciliation_ignores_malformed_duplicate_and_superseded_rows(
    spark, odd_folder
):
    expected = [
        (1, "equal", None, 10, 10),
        (2, "different", "elevation", 20, 21),
        *(
            (station_id, "csv_only", None, 10 * station_id, None)
            for station_id in (3, 4, 5, 6)
        ),
        (7, "stream_only", None, None, 70),
    ]
    assert_same_rows(csv_stream_reconciliation(spark, odd_folder), expected)


def test_reconciliation_does_not_shuffle_superseded_row_text(
    spark, tmp_path, without_broadcasts
):
    rng = random.Random(0)
    deliveries = [
        Delivery(
            slot_filename(hour),
            [
                HEADER,
                *(
                    line(station_id, hour, rng.randbytes(500).hex())
                    for station_id in range(50)
                ),
            ],
        )
        for hour in range(24)
    ]
    folder = write_drop(tmp_path, *deliveries)
    with recorded_stages(spark) as stages:
        reconciled_df = csv_stream_reconciliation(spark, folder)
        assert_same_rows(
            reconciled_df,
            [(station_id, "csv_only", None, 23, None) for station_id in range(50)],
        )
    text_bytes = sum(len(text) for delivery in deliveries for text in delivery.lines)
    assert sum(stage.bytes_shuffled for stage in stages) < text_bytes / 4


def test_merge_preserves_existing_rows_with_null_duplicate_and_bigint_ids(
    spark, odd_folder, tmp_path
):
    # The invalid master list rows are synthetic.
    elevations = [(1, 10), (1, 11), (2, None), (None, 7), (None, 7), (2**32 + 3, 8)]
    rows = [
        (station_id, "Mast", "Hill Road", 1.5, 2.5, elevation)
        for station_id, elevation in elevations
    ]
    merged_df = merge_deliveries(
        spark,
        odd_folder,
        make_df(spark, TABLES["stations"], rows),
        str(tmp_path / "list"),
    )
    expected = [
        (1, 10, "unchanged"),
        (1, 10, "updated"),
        (2, 20, "updated"),
        *((station_id, 10 * station_id, "inserted") for station_id in (3, 4, 5, 6)),
        *((station_id, elevation, "kept") for station_id, elevation in elevations[3:]),
    ]
    assert_same_rows(merged_df.select("id", "elevation", "action"), expected)
    stored_df = SnapshotTable(spark, str(tmp_path / "list")).read()
    assert stored_df.columns == merged_df.columns == [*FIELDS, "action", "source_slot"]


def test_upsert_shuffles_source_and_target_values_once(spark, tmp_path):
    rng, name_bytes = random.Random(0), 2000
    names = [rng.randbytes(name_bytes // 2).hex() for _ in range(200)]
    existing_rows = [
        (station_id, names[station_id], "Hill Road", 1.5, 2.5, 1)
        for station_id in range(100)
    ]
    delivery = Delivery(
        slot_filename(12),
        [
            HEADER,
            *(line(station_id, 1, names[station_id]) for station_id in range(100, 200)),
        ],
    )
    with recorded_stages(spark) as stages:
        merged_df = station_upsert(
            spark, write_drop(tmp_path, delivery, stations=existing_rows)
        )
    assert_same_rows(merged_df.select("id", "name"), list(enumerate(names)))
    assert sum(stage.bytes_shuffled for stage in stages) < 1.25 * name_bytes * len(
        names
    )


def test_latest_station_rows_supports_raw_csv_files(spark, tmp_path):
    (tmp_path / slot_filename(12)).write_text(
        "\n".join([HEADER, line(1, 99), line(2, 20)])
    )
    (tmp_path / slot_filename(13)).write_text(
        "\n".join([HEADER, line(1, 99), "", line(1, 10), line(2, "")])
    )
    assert_same_rows(
        latest_station_rows(open_drop(spark, str(tmp_path))).select("id", "elevation"),
        [(1, 10), (2, 20)],
    )


def test_with_smaller_partitions_does_not_modify_caller_session(spark, configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1MB",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
    )
    df = spark.range(100_000).repartition("id")
    assert with_smaller_partitions(df, 16).rdd.getNumPartitions() == 8
    assert df.rdd.getNumPartitions() == 1
