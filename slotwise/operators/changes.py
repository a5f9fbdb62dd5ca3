"""Station version history and change detection between consecutive snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.fields import has_required_fields
from slotwise.relational.latest import latest_per_key
from slotwise.relational.lookup import lookup_join
from slotwise.schema import FIELDS, VALUE_FIELDS
from slotwise.sources.drop import Drop, filter_slotted_files
from slotwise.storage import checkpoint

# Ordering used to pick one row when a station has conflicting values in the same slot.
_TIE_BREAK_FIELDS = ("elevation", "lon", "lat", "name", "address")
# Sized so that the bitmask, including the preceding snapshot and a one-bit shift, fits in a positive 64-bit integer.
_COMPARISONS_PER_BLOCK = 60


def build_station_versions(archive: DataFrame) -> DataFrame:
    """Build each station's SCD Type 2 history. Reverting to earlier values creates a new version.

    Rows are first deduplicated by station and slot, so a station's window holds at most 144 rows per day.
    """
    valid_rows = filter_slotted_files(archive.where(has_required_fields())).select(
        "slot", *FIELDS
    )
    station_window = Window.partitionBy("id")
    slot_window = station_window.orderBy("slot")
    values = F.struct(*VALUE_FIELDS)
    version_starts = (
        latest_per_key(valid_rows, ["id", "slot"], _TIE_BREAK_FIELDS)
        .withColumns(
            {
                "place": F.row_number().over(slot_window),
                "after_last": F.count("*").over(station_window) + 1,
                "begins": ~values.eqNullSafe(F.lag(values).over(slot_window)),
            }
        )
        .where("begins")
    )
    return version_starts.select(
        *FIELDS,
        F.row_number().over(slot_window).alias("version_no"),
        F.col("slot").alias("valid_from"),
        F.lead("slot").over(slot_window).alias("valid_to"),
        (
            F.coalesce(F.lead("place").over(slot_window), "after_last") - F.col("place")
        ).alias("slots_seen"),
    )


def diff_snapshots(drop: Drop) -> DataFrame:
    """Return the stations ``added``, ``removed`` or ``changed`` since the feed's previous file with a valid row.

    Most rows are unchanged between snapshots, so bitmasks are used instead of pairwise comparisons. Each feed's
    snapshots are numbered, and each distinct row gets a mask of the snapshots that contain it. Adjacent bits differ
    where the row appeared or disappeared, and only those positions are expanded back into rows.
    """
    snapshots = checkpoint(_number_snapshots(drop))
    change_mask = F.col("held_by").bitwiseXOR(F.shiftleft("held_by", 1))
    bit = F.col("bit")
    station_masks = (
        _group_rows_by_block(drop, snapshots)
        .groupBy("feed_id", "block", "id")
        .agg(
            F.bit_or("held_by").alias("listed_by"),
            F.bit_or(change_mask).alias("differs"),
        )
    )
    change_type = (
        F.when(F.getbit("listed_by", bit - 1) == 0, "added")
        .when(F.getbit("listed_by", bit) == 0, "removed")
        .otherwise("changed")
    )
    changes = checkpoint(
        station_masks.withColumn(
            "bit", F.explode(F.sequence(F.lit(1), F.lit(_COMPARISONS_PER_BLOCK)))
        )
        .where(F.getbit("differs", bit) == 1)
        .select(
            "feed_id",
            (F.col("block") + bit).alias("number"),
            "id",
            change_type.alias("change"),
        )
    )
    slot_pairs = snapshots.where(F.col("previous_slot").isNotNull()).drop("file_id")
    joined = lookup_join(
        changes,
        slot_pairs,
        ["feed_id", "number"],
        spread_by=["id"],
        at_most_bytes=drop.per_file_bytes,
    )
    return joined.select("feed_id", "slot", "id", "previous_slot", "change")


def _number_snapshots(drop: Drop) -> DataFrame:
    """Return files that have a slot and a valid row, with a zero-based ``number`` in slot order per feed."""
    valid_file_ids = (
        drop.records().where(has_required_fields()).select("file_id").distinct()
    )
    slot_window = Window.partitionBy("feed_id").orderBy("slot")
    return drop.slotted_files.join(valid_file_ids, "file_id").select(
        "file_id",
        "feed_id",
        "slot",
        F.lag("slot").over(slot_window).alias("previous_slot"),
        (F.row_number().over(slot_window) - 1).alias("number"),
    )


def _group_rows_by_block(drop: Drop, snapshots: DataFrame) -> DataFrame:
    """Build the ``held_by`` bitmask for each feed, ``block`` and distinct valid row.

    Bit n is set if snapshot ``block`` + n contains the row. Consecutive blocks overlap by one snapshot, so that no
    comparison spans two blocks.
    """
    number = F.col("number")
    block_start = number - number % _COMPARISONS_PER_BLOCK
    blocks = F.when(
        number == block_start, F.array(number - _COMPARISONS_PER_BLOCK, number)
    ).otherwise(F.array(block_start))
    snapshot_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), number - F.col("block")
    )
    line_masks = (
        drop.lines_of(snapshots.select("file_id", "feed_id", "number"))
        .withColumn("block", F.explode(blocks))
        .groupBy("feed_id", "block", "line")
        .agg(F.bit_or(snapshot_mask).alias("held_by"))
    )
    valid_rows = drop.parse(line_masks).where(has_required_fields())
    return valid_rows.groupBy("feed_id", "block", *FIELDS).agg(
        F.bit_or("held_by").alias("held_by")
    )
