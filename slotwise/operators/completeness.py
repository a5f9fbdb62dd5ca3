"""Completeness and timeliness checks that compare expected files with deliveries.

All checks compare sets of slots parsed from file names, so six misnamed files never count as a complete batch.
Deliveries are first reduced to one row per feed and slot, so a feed's row count is bounded by the time range
regardless of its delivery volume.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.fields import concat_matching_names, with_column_evaluated_once
from slotwise.functions.slots import (
    SLOT,
    SLOTS_PER_BATCH,
    get_batch_start,
    is_csv,
    slot_to_file_name,
    parse_batch_start,
    get_batch_slots,
)
from slotwise.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    count_elapsed_units,
    floor_time,
    interval_literal,
    build_time_sequence,
)
from slotwise.relational.lookup import lookup_join
from slotwise.schema import FILE_KEY
from slotwise.session import shuffle_partitions
from slotwise.sources.drop import Drop, filter_slotted_files
from slotwise.storage import checkpoint

log = logging.getLogger(__name__)

BATCH_KEY = ("feed_id", "batch_start")
SLOT_MINUTES = tuple(range(0, HOUR // MINUTE, SLOT // MINUTE))


class IncompleteBatchError(RuntimeError):
    """Raised when a batch is missing files and ``on_incomplete`` is ``fail``."""


def build_batch_requests(feeds: DataFrame, date: str, hour: str) -> DataFrame:
    """Build one batch request per distinct feed for the given date and hour."""
    return (
        feeds.select("feed_id")
        .distinct()
        .withColumns({"batch_date": F.lit(date), "batch_hour": F.lit(hour)})
    )


def with_batch_start(requests: DataFrame) -> DataFrame:
    """Add ``batch_start``, which is null for a malformed request."""
    return with_column_evaluated_once(
        requests,
        "batch_start",
        parse_batch_start(F.col("batch_date"), F.col("batch_hour")),
    )


def requested_batches(requests: DataFrame) -> DataFrame:
    """Return the distinct batches referenced by valid requests."""
    return (
        with_batch_start(requests)
        .where(F.col("batch_start").isNotNull())
        .select(*BATCH_KEY)
        .distinct()
    )


def malformed_requests(requests: DataFrame) -> DataFrame:
    """Return unparseable requests, with ``problem`` naming ``batch_date``, ``batch_hour`` or both."""
    invalid_fields = concat_matching_names(
        {
            "batch_date": parse_batch_start(F.col("batch_date"), F.lit("0")).isNull(),
            "batch_hour": parse_batch_start(
                F.lit("19700101"), F.col("batch_hour")
            ).isNull(),
        }
    )
    return with_column_evaluated_once(requests, "problem", invalid_fields).where(
        F.col("problem") != ""
    )


def expected_files(requests: DataFrame) -> DataFrame:
    """Return the six expected slots and file names for each distinct requested batch."""
    slots = requested_batches(requests).withColumn(
        "slot", F.explode(get_batch_slots(F.col("batch_start")))
    )
    return slots.withColumn("file_name", slot_to_file_name(F.col("slot")))


def feeds_with_input(csv_files: DataFrame) -> DataFrame:
    """Return the feeds that have at least one non-empty CSV file."""
    return csv_files.where(F.col("size_bytes") > 0).select("feed_id").distinct()


def find_missing_slots(requests: DataFrame, drop: Drop) -> DataFrame:
    """Find slots with no delivery, from each feed's earliest through its latest requested batch.

    A single mistyped year can produce millions of expected slots for one feed. To avoid skew, each range is exploded
    into days and repartitioned before being exploded into slots.
    """
    time_ranges = (
        with_batch_start(requests)
        .where(F.col("batch_start").isNotNull())
        .groupBy("feed_id")
        .agg(
            F.min("batch_start").alias("first"),
            (F.max("batch_start") + interval_literal(HOUR - SLOT)).alias("last"),
        )
    )
    first_day = floor_time(F.col("first"), DAY)
    days = build_time_sequence(
        first_day, count_elapsed_units(first_day, F.col("last"), DAY) + 1, DAY
    )
    expected = (
        time_ranges.withColumn("day", F.explode(days))
        .repartition(shuffle_partitions(drop.spark), "feed_id", "day")
        .withColumn(
            "slot", F.explode(build_time_sequence(F.col("day"), DAY // SLOT, SLOT))
        )
        .where(F.col("slot").between(F.col("first"), F.col("last")))
    )
    delivered = (
        filter_slotted_files(drop.deliveries).select("feed_id", "slot").distinct()
    )
    missing = expected.join(delivered, ["feed_id", "slot"], "left_anti")
    return missing.select(
        "feed_id", "slot", slot_to_file_name(F.col("slot")).alias("file_name")
    )


def check_batches(
    requests: DataFrame,
    drop: Drop,
    on_incomplete: str = "warn",
    requested_only: bool = False,
) -> DataFrame:
    """Report incomplete batches, logging a warning (``warn``) or raising an error (``fail``) if there are any.

    :param requested_only: whether to ignore partially delivered batches that were not requested.
    """
    if on_incomplete not in ("warn", "fail"):
        raise ValueError(
            f"on_incomplete must be 'warn' or 'fail', not {on_incomplete!r}"
        )
    incomplete_batches = find_incomplete_batches(requests, drop)
    report = checkpoint(
        incomplete_batches.where("requested") if requested_only else incomplete_batches
    )
    if incomplete_count := report.count():
        message = (
            f"{incomplete_count} batches lack some of their {SLOTS_PER_BATCH} files"
        )
        if on_incomplete == "fail":
            raise IncompleteBatchError(message)
        log.warning(message)
    return report


def find_incomplete_batches(requests: DataFrame, drop: Drop) -> DataFrame:
    """Find requested or partially delivered batches with fewer than six slots. Empty files count as present."""
    delivered = drop.slotted_files.select(
        "feed_id",
        get_batch_start(F.col("slot")).alias("batch_start"),
        F.minute("slot").alias("minute"),
        "size_bytes",
    )
    requested = (
        with_batch_start(requests)
        .where(F.col("batch_start").isNotNull())
        .select(*BATCH_KEY)
    )
    missing_by_minute = {
        f"{minute:02d}": F.count_if(F.col("minute") == minute) == 0
        for minute in SLOT_MINUTES
    }
    return (
        delivered.unionByName(requested, allowMissingColumns=True)
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("minute").cast("int").alias("slots_present"),
            F.count_if(F.col("size_bytes") == 0).cast("int").alias("empty_files"),
            concat_matching_names(missing_by_minute).alias("missing_minutes"),
            F.bool_or(F.col("minute").isNull()).alias("requested"),
        )
        .where(F.col("slots_present") < SLOTS_PER_BATCH)
    )


def find_unexpected_files(requests: DataFrame, drop: Drop) -> DataFrame:
    """Find current files not in any requested batch, labelled ``not_csv``, ``bad_name`` or ``not_requested``."""
    reason = (
        F.when(~is_csv(F.col("file_name")), "not_csv")
        .when(F.col("slot").isNull(), "bad_name")
        .otherwise("not_requested")
    )
    unexpected = drop.current_files.join(
        expected_files(requests), list(FILE_KEY), "left_anti"
    )
    return unexpected.select(*FILE_KEY, "file_id", "slot", reason.alias("reason"))


def find_delivery_gaps(drop: Drop) -> DataFrame:
    """Find gaps between each feed's non-empty slots, and count the empty files delivered in each gap."""
    slot_window = Window.partitionBy("feed_id").orderBy("slot")
    return (
        drop.slotted_files.withColumn("place", F.row_number().over(slot_window))
        .where(F.col("size_bytes") > 0)
        .select(
            "feed_id",
            (F.lag("slot").over(slot_window) + interval_literal(SLOT)).alias(
                "gap_start"
            ),
            (F.col("slot") - interval_literal(SLOT)).alias("gap_end"),
            (
                count_elapsed_units(
                    F.lag("slot").over(slot_window), F.col("slot"), SLOT
                )
                - 1
            ).alias("gap_slots"),
            (F.col("place") - F.lag("place").over(slot_window) - 1)
            .cast("bigint")
            .alias("empty_files"),
        )
        .where(F.col("gap_slots") > 0)
    )


def batch_arrivals(deliveries: DataFrame) -> DataFrame:
    """Return the earliest arrival per slot for each batch with a delivery. Supports batch and streaming input.

    ``arrivals`` holds the arrival times of the delivered slots. ``completed_at`` is the latest of them, or null until
    all six slots have arrived.
    """
    first_arrivals = (
        F.min(F.when(F.minute("slot") == minute, F.col("modified_at")))
        for minute in SLOT_MINUTES
    )
    return (
        filter_slotted_files(deliveries)
        .groupBy("feed_id", get_batch_start(F.col("slot")).alias("batch_start"))
        .agg(F.array_compact(F.array(*first_arrivals)).alias("arrivals"))
        .withColumn(
            "completed_at",
            F.when(F.size("arrivals") == SLOTS_PER_BATCH, F.array_max("arrivals")),
        )
    )


def check_request_timing(requests: DataFrame, drop: Drop) -> DataFrame:
    """Report, per run, how many slots had arrived at request time and whether the batch completed later.

    The ``finding`` is ``malformed``, ``ready``, ``too_early`` (by ``wait_seconds``, rounded up) or, if the batch
    is still missing files, ``incomplete``.
    """
    requested_at = F.col("requested_at")
    completed_at = F.col("completed_at")
    runs = lookup_join(
        with_batch_start(requests),
        batch_arrivals(drop.deliveries),
        BATCH_KEY,
        spread_by=["run_id"],
        how="left",
    )
    slots_arrived = F.zeroifnull(
        F.array_size(F.filter("arrivals", lambda arrival: arrival <= requested_at))
    )
    finding = (
        F.when(F.col("batch_start").isNull(), "malformed")
        .when(completed_at <= requested_at, "ready")
        .when(completed_at > requested_at, "too_early")
        .otherwise("incomplete")
    )
    wait_seconds = F.when(
        completed_at > requested_at,
        -count_elapsed_units(completed_at, requested_at, SECOND),
    )
    return runs.select(
        "run_id",
        *BATCH_KEY,
        slots_arrived.alias("slots_arrived"),
        finding.alias("finding"),
        wait_seconds.alias("wait_seconds"),
    )


def slot_arrivals(drop: Drop) -> DataFrame:
    """Return the first delivery's delay in seconds and the delivery count for each feed and slot."""
    arrivals = drop.deliveries.groupBy(*FILE_KEY).agg(
        F.min("modified_at").alias("first_at"), F.count("*").alias("deliveries")
    )
    return filter_slotted_files(arrivals).withColumn(
        "delay", count_elapsed_units(F.col("slot"), F.col("first_at"), SECOND)
    )


def daily_lateness(drop: Drop) -> DataFrame:
    """Count the late (arriving after the next slot was due), early and redelivered slots per feed and day."""
    delay = F.col("delay")
    return (
        slot_arrivals(drop)
        .groupBy("feed_id", F.col("slot").cast("date").alias("slot_date"))
        .agg(
            F.count("*").alias("slots_delivered"),
            F.count_if(delay > SLOT // SECOND).alias("late_slots"),
            F.count_if(delay < 0).alias("early_slots"),
            F.count_if(F.col("deliveries") > 1).alias("redelivered_slots"),
            F.max(delay).alias("max_delay_seconds"),
            F.avg(delay).alias("average_delay_seconds"),
        )
    )
