"""Approximate daily statistics computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.json_text import decode_stations
from slotwise.functions.slots import extract_stamp
from slotwise.sources.drop import Drop, filter_slotted_files
from slotwise.storage import checkpoint

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# 2**14 registers: about 8 kB per sketch and a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def daily_station_sketches(archive: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of station ids for each day (``period``)."""
    return (
        filter_slotted_files(archive.where(F.col("id").isNotNull()))
        .groupBy(extract_stamp(F.col("file_name"), "day").alias("period"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_stations(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct station count per day and overall (period ``all``) using only the daily sketches."""
    overall = sketches.agg(
        F.lit("all").alias("period"),
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return sketches.unionByName(overall).select(
        "period",
        F.zeroifnull("row_count").alias("row_count"),
        F.zeroifnull(F.hll_sketch_estimate("sketch")).alias("station_estimate"),
    )


def daily_percentiles(drop: Drop, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Estimate the elevation percentiles of each day's CSV rows. Every estimate is a value observed that day."""
    estimates = F.percentile_approx(
        "elevation", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    return (
        drop.csv_rows(["elevation"])
        .where(F.col("slot").isNotNull() & F.col("elevation").isNotNull())
        .groupBy(F.col("slot").cast("date").alias("slot_date"))
        .agg(
            F.count("*").alias("elevations"),
            F.lit(list(percents)).alias("percent"),
            estimates.alias("elevation"),
        )
        .select(
            "slot_date", "elevations", F.inline(F.arrays_zip("percent", "elevation"))
        )
        .select("slot_date", "percent", "elevations", "elevation")
    )


def find_heavy_hitters(records: DataFrame, k: int = 500) -> DataFrame:
    """Find the stations that account for at least ``1 / k`` of the stream's records. There are at most ``k``.

    The counts are exact. Parsing dominates the cost, and a frequent-items sketch would parse every payload a second
    time to count its candidates, whereas partial aggregation shuffles only one count per station and task.
    """
    records_with_id = decode_stations(records, "payload", ["id"]).where(
        F.col("id").isNotNull()
    )
    counts = checkpoint(
        records_with_id.groupBy("id").agg(F.count("*").alias("records_estimate"))
    )
    with_total = counts.withColumn(
        "total_records", counts.agg(F.sum("records_estimate")).scalar()
    )
    return with_total.where(F.col("records_estimate") * k >= F.col("total_records"))
