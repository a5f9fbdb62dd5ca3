"""Min, max and mean metrics for deliveries at several grains.

Raw lines are aggregated map-side to one summary per file. Only the summaries are joined with the listing, so lines
are never shuffled and a very large file adds only scan cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.geo import has_valid_coordinates
from slotwise.functions.measures import ELEVATION, Measure
from slotwise.functions.slots import extract_stamp
from slotwise.relational.lookup import lookup_join
from slotwise.schema import FILE_KEY
from slotwise.sources.drop import Drop, with_slot


def compute_column_metrics(
    df: DataFrame, column_names: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the min, max and mean of the given columns in one pass. Raises on unknown or non-numeric columns."""
    if not column_names:
        raise ValueError("name at least one column to measure")
    measures = [Measure.of(df.schema, name) for name in column_names]
    return df.groupBy(*group_by).agg(
        *(metric for measure in measures for metric in measure.metrics())
    )


def summarize_files(
    records: DataFrame, files: DataFrame, measure: Measure = ELEVATION
) -> DataFrame:
    """Add the ``csv_rows`` count and the measure's summary to each file. Both are null for files without rows."""
    summaries = records.groupBy("file_id").agg(
        F.count("*").alias("csv_rows"), *measure.summary()
    )
    return files.join(summaries, "file_id", "left")


def compute_drop_metrics(
    drop: Drop, measure: Measure = ELEVATION, csv_files: DataFrame | None = None
) -> DataFrame:
    """Return one row with the min, max and mean over all CSV rows. All three are null if there are no values.

    :param csv_files: the drop's CSV files, if already computed.
    """
    files = drop.csv_files if csv_files is None else csv_files
    return summarize_files(drop.records([measure.column]), files, measure).agg(
        *measure.merged_metrics()
    )


def slot_metrics(drop: Drop, measure: Measure = ELEVATION) -> DataFrame:
    """Compute metrics per slot across all feeds. A slot with only empty files gets a row with null metrics."""
    return (
        summarize_files(drop.records([measure.column]), drop.slotted_files, measure)
        .groupBy("slot")
        .agg(
            F.count("*").alias("csv_files"),
            F.zeroifnull(F.sum("csv_rows")).alias("csv_rows"),
            *measure.merged_metrics(),
        )
    )


def period_metrics(archive: DataFrame) -> DataFrame:
    """Compute hourly, daily and overall elevation metrics per feed. Rows without a slot count only toward overall."""
    per_file = (
        archive.where(F.col("elevation").isNotNull())
        .groupBy(*FILE_KEY)
        .agg(*ELEVATION.summary())
    )
    overall = F.struct(F.lit("all").alias("period"), F.lit("all").alias("grain"))
    time_buckets = (
        F.struct(
            extract_stamp(F.col("file_name"), grain).alias("period"),
            F.lit(grain).alias("grain"),
        )
        for grain in ("hour", "day")
    )
    periods = F.when(F.col("slot").isNull(), F.array(overall)).otherwise(
        F.array(*time_buckets, overall)
    )
    return (
        with_slot(per_file)
        .select("*", F.inline(periods))
        .groupBy("feed_id", "period", "grain")
        .agg(ELEVATION.merged_count().alias("elevations"), *ELEVATION.merged_metrics())
    )


def stations_at_extremes(archive: DataFrame) -> DataFrame:
    """Return the stations at each feed's minimum and maximum elevation, including ties."""
    rows = archive.where(F.col("id").isNotNull() & F.col("elevation").isNotNull())
    ranges = rows.groupBy("feed_id").agg(
        F.min("elevation").alias("min"), F.max("elevation").alias("max")
    )
    extremes = F.array(
        *(
            F.when(F.col("elevation") == F.col(extreme), extreme)
            for extreme in ("min", "max")
        )
    )
    readings = rows.groupBy("feed_id", "id", "elevation").agg(
        F.count("*").alias("row_count"), F.min("file_name").alias("first_file_name")
    )
    return (
        lookup_join(
            readings, ranges, ["feed_id"], spread_by=["id", "elevation"], census=rows
        )
        .select(
            "feed_id",
            F.explode(extremes).alias("extreme"),
            "id",
            "elevation",
            "row_count",
            "first_file_name",
        )
        .where(F.col("extreme").isNotNull())
    )


def cell_metrics(stations: DataFrame) -> DataFrame:
    """Compute elevation metrics per one-degree grid cell for stations with valid coordinates."""
    cell_keys = (
        F.floor(axis).cast("int").alias(f"cell_{axis}") for axis in ("lon", "lat")
    )
    return (
        stations.where(has_valid_coordinates())
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("station_count"),
            F.count("elevation").alias("elevations"),
            *ELEVATION.metrics(),
        )
    )
