"""Row-level CSV operations: previews, sampling, reading headerless files and filling null fields."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.csv_text import has_text
from slotwise.functions.fields import has_required_fields
from slotwise.relational.lookup import lookup_join, measure_size_bytes
from slotwise.schema import FIELDS, FILE_KEY, HEADER, VALUE_FIELDS
from slotwise.session import shuffle_partitions
from slotwise.sources.drop import Drop, filter_data_lines

PREVIEW_ROWS = 50


def first_rows(drop: Drop, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first CSV rows ordered by feed, file name and line number, with their ``position``.

    These rows must come from the first ``num_rows`` files that have data rows, so only those files are joined with the
    lines. Only the returned lines are parsed.
    """
    rows = filter_data_lines(drop.lines)
    files = drop.csv_files.select("file_id", *FILE_KEY).join(
        rows.select("file_id").distinct(), "file_id"
    )
    first_files = files.orderBy(*FILE_KEY).limit(num_rows)
    first_lines = (
        rows.join(F.broadcast(first_files), "file_id")
        .orderBy(*FILE_KEY, "line_no")
        .limit(num_rows)
    )
    ordered = first_lines.agg(
        F.sort_array(F.collect_list(F.struct(*FILE_KEY, "line_no", "line"))).alias(
            "rows"
        )
    )
    numbered = ordered.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("position"), "col.*"
    )
    return drop.parse(numbered).drop("line")


def sample_per_feed(
    drop: Drop, num_rows: int = PREVIEW_ROWS, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of each feed's CSV rows, deterministic for the same data and seed.

    Selects the rows with the lowest hashes. For rank filters of up to 1,000 rows, Spark applies a window group limit
    in each task before the shuffle. Larger samples are first limited within hash buckets of each feed. Both paths
    avoid shuffling all of a feed's rows to one partition.
    """
    rows = filter_data_lines(drop.lines)
    files = drop.csv_files.select("file_id", *FILE_KEY)

    def take_lowest_hashes(df: DataFrame, *bucket_keys: Column) -> DataFrame:
        window = Window.partitionBy("feed_id", *bucket_keys).orderBy(
            "ticket", "file_name", "line_no"
        )
        return df.withColumn("place", F.row_number().over(window)).where(
            F.col("place") <= num_rows
        )

    candidates = drop.attach(rows, files).withColumn(
        "ticket", F.xxhash64(F.lit(seed), *FILE_KEY, "line_no")
    )
    if num_rows > int(
        drop.spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        candidates = take_lowest_hashes(
            candidates, F.pmod("ticket", F.lit(shuffle_partitions(drop.spark)))
        )
    sampled = take_lowest_hashes(candidates)
    per_file = rows.groupBy("file_id").count()
    feed_counts = (
        files.join(per_file, "file_id")
        .groupBy("feed_id")
        .agg(F.sum("count").alias("feed_rows"))
    )
    return drop.parse(sampled.join(feed_counts, "feed_id")).select(
        *FILE_KEY, "line_no", *drop.schema.names, "feed_rows"
    )


def headerless_rows(drop: Drop) -> DataFrame:
    """Return all rows, including the first, of CSV files that start with a station record instead of a header."""
    first_lines = drop.lines.where((F.col("line_no") == 1) & (F.col("line") != HEADER))
    headerless_file_ids = (
        drop.parse(first_lines, ["id"]).where(F.col("id").isNotNull()).select("file_id")
    )
    files = drop.csv_files.select("file_id", *FILE_KEY).join(
        headerless_file_ids, "file_id"
    )
    return drop.parse(
        drop.attach(drop.lines.where(has_text(F.col("line"))), files)
    ).select(*FILE_KEY, *FIELDS)


def refill(rejected: DataFrame, stations: DataFrame) -> DataFrame:
    """Fill null fields in CSV rows from the master list. Non-null values are never overwritten.

    Adds ``fields_filled`` and the ``outcome``: ``no_id``, ``unlisted``, ``repaired`` or ``incomplete``.
    """
    station_lookup = stations.select("id", F.struct(*VALUE_FIELDS).alias("listed"))
    joined = lookup_join(
        rejected.withColumn("id", F.col("id").cast("bigint")),
        station_lookup,
        ["id"],
        spread_by=["file_id", "line_no"],
        how="left",
        at_most_bytes=measure_size_bytes(stations),
    )
    fill_flags = (
        (F.col(name).isNull() & F.col("listed")[name].isNotNull()).cast("int")
        for name in VALUE_FIELDS
    )
    filled = {name: F.coalesce(name, F.col("listed")[name]) for name in VALUE_FIELDS}
    outcome = (
        F.when(F.col("id").isNull(), "no_id")
        .when(F.col("listed").isNull(), "unlisted")
        .when(has_required_fields(), "repaired")
        .otherwise("incomplete")
    )
    return (
        joined.withColumns({**filled, "fields_filled": sum(fill_flags)})
        .withColumn("outcome", outcome)
        .drop("listed")
    )
