"""Point-in-time reports on a feed's files as of each triggered run's request time.

A delivery is visible from its arrival until another with the same name replaces it. Joining every run with every
earlier delivery of its feed would be quadratic, so both reports use each feed's event timeline instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.measures import ELEVATION
from slotwise.operators.metrics import summarize_files
from slotwise.relational.latest import latest_per_key
from slotwise.relational.lookup import lookup_join, measure_size_bytes
from slotwise.relational.ranges import (
    BLOCK,
    explode_position_blocks,
    explode_range_blocks,
)
from slotwise.relational.timeline import running_sums, with_next_value
from slotwise.schema import FILE_KEY
from slotwise.sources.drop import Drop, deliveries_from_listing, filter_csv_files
from slotwise.storage import checkpoint


def evaluate_input_gate(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each run's total and non-empty CSV file counts and its gate status: ``absent``, ``empty`` or ``open``."""
    versions = _csv_versions(listing).withColumn(
        "filled", (F.col("size_bytes") > 0).cast("int")
    )
    versions = with_next_value(
        versions, FILE_KEY, "modified_at", "modified_at", "replaced_at"
    )
    add_event, remove_event = (
        F.struct(
            F.col(time_column).alias("at"),
            F.lit(sign).alias("csv"),
            (F.col("filled") * sign).alias("filled"),
        )
        for time_column, sign in (("modified_at", 1), ("replaced_at", -1))
    )
    runs = requests.select("run_id", "feed_id", F.col("requested_at").alias("at"))
    first_entries = listing.groupBy("feed_id").agg(
        F.min("modified_at").alias("at"), F.lit(1).alias("listed")
    )
    events = (
        versions.select("feed_id", F.inline(F.array(add_event, remove_event)))
        .where(F.col("at").isNotNull())
        .unionByName(first_entries, allowMissingColumns=True)
        .unionByName(
            runs.select("feed_id", "at", F.lit(1).alias("runs")),
            allowMissingColumns=True,
        )
    )
    gate_status = (
        F.when(F.col("running_listed") == 0, "absent")
        .when(F.col("running_filled") > 0, "open")
        .otherwise("empty")
    )
    states = (
        running_sums(events, ["feed_id"], "at", ["csv", "filled", "listed", "runs"])
        .where(F.col("runs") > 0)
        .select(
            "feed_id",
            "at",
            F.col("running_csv").alias("csv_files"),
            F.col("running_filled").alias("filled_files"),
            gate_status.alias("gate"),
        )
    )
    run_states = lookup_join(runs, states, ["feed_id", "at"], spread_by=["run_id"])
    return run_states.select("run_id", "feed_id", "csv_files", "filled_files", "gate")


def metrics_as_of_runs(requests: DataFrame, drop: Drop) -> DataFrame:
    """Return the number of CSV files visible to each run and the elevation metrics of their rows.

    A replaced file's values cannot be retracted from a running minimum. Instead, each feed's distinct request times
    are indexed, each delivery is mapped to the index range in which it was visible, and ranges are aggregated by block.
    """
    versions = _csv_versions(drop.listing).select(
        *FILE_KEY, "file_id", F.col("modified_at").alias("at")
    )
    runs = requests.select("run_id", "feed_id", F.col("requested_at").alias("at"))
    time_index = checkpoint(_index_event_times(runs, versions))
    size_bytes = measure_size_bytes(time_index)

    indexed_files = lookup_join(
        versions,
        time_index,
        ["feed_id", "at"],
        spread_by=["file_id"],
        at_most_bytes=size_bytes,
    )
    visible_ranges = (
        with_next_value(indexed_files, FILE_KEY, "at", "moment", "until")
        .select(
            "feed_id",
            "file_id",
            "moment",
            F.coalesce("until", "moments").alias("until"),
        )
        .where(F.col("moment") < F.col("until"))
    )
    blocks = (
        explode_range_blocks(
            summarize_files(drop.records(["elevation"]), visible_ranges),
            "moment",
            "until",
        )
        .groupBy("feed_id", *BLOCK)
        .agg(F.count("*").alias("csv_files"), *ELEVATION.merged_summary())
    )
    indexed_runs = lookup_join(
        runs,
        time_index,
        ["feed_id", "at"],
        spread_by=["run_id"],
        at_most_bytes=size_bytes,
    )
    probes = explode_position_blocks(indexed_runs, "moment", "moments")
    return (
        lookup_join(
            probes, blocks, ["feed_id", *BLOCK], spread_by=["run_id"], how="left"
        )
        .groupBy("run_id", "feed_id")
        .agg(
            F.zeroifnull(F.sum("csv_files")).alias("csv_files"),
            ELEVATION.merged_count().alias("elevations"),
            *ELEVATION.merged_metrics(),
        )
    )


def _csv_versions(listing: DataFrame) -> DataFrame:
    """Return every CSV delivery that was ever current, breaking ties on name and time by the highest ``file_id``."""
    return latest_per_key(
        filter_csv_files(deliveries_from_listing(listing)),
        [*FILE_KEY, "modified_at"],
        ["file_id"],
    )


def _index_event_times(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """For each event time, count its feed's earlier (``moment``) and total (``moments``) distinct request times."""
    request_times = (
        runs.select("feed_id", "at").distinct().withColumn("asked", F.lit(1))
    )
    events = request_times.unionByName(
        versions.select("feed_id", "at", F.lit(0).alias("asked"))
    )
    return running_sums(events, ["feed_id"], "at", ["asked"]).select(
        "feed_id",
        "at",
        (F.col("running_asked") - F.col("asked")).alias("moment"),
        F.col("total_asked").alias("moments"),
    )
