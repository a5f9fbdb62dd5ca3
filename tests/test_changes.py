"""Tests for snapshot diffs, using Python set comparison as the reference."""

import random
from datetime import datetime

from slotwise.functions.slots import SLOT
from slotwise.queries.stations import snapshot_diff
from slotwise.schema import HEADER
from tests.comparison import assert_same_rows
from tests.tables import Delivery, write_drop


def test_snapshot_diff_compares_all_consecutive_snapshots(spark, tmp_path):
    rng = random.Random(0)
    slots = [
        datetime(2024, 2, 28) + step * SLOT
        for step in sorted(rng.sample(range(400), 200))
    ]
    # Station 0 is in every snapshot. The others are randomly absent or have up to two elevations each.
    snapshots = [
        {0: {1}}
        | {
            station_id: set(rng.sample((1, 2), rng.randint(0, 2)))
            for station_id in range(1, 6)
        }
        for _ in slots
    ]
    deliveries = [
        Delivery(
            f"stations.{slot:%Y%m%d%H%M}.csv",
            [
                HEADER,
                *(
                    f"{station_id},a,b,1,2,{value}"
                    for station_id, values in snapshot.items()
                    for value in values
                ),
            ],
        )
        for slot, snapshot in zip(slots, snapshots)
    ]
    expected = [
        (
            1,
            slot,
            station_id,
            prev_slot,
            (
                "added"
                if not old[station_id]
                else "changed" if new[station_id] else "removed"
            ),
        )
        for prev_slot, slot, old, new in zip(slots, slots[1:], snapshots, snapshots[1:])
        for station_id in new
        if old[station_id] != new[station_id]
    ]
    assert_same_rows(snapshot_diff(spark, write_drop(tmp_path, *deliveries)), expected)
