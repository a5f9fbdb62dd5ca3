"""JSON station records from single-record objects and from the stream, where producers replay their full list."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.fields import has_required_fields, with_column_evaluated_once
from slotwise.functions.json_text import decode_stations, is_json_object, json_type
from slotwise.functions.measures import ELEVATION
from slotwise.functions.slots import is_json
from slotwise.functions.times import (
    EPOCH,
    MICROSECOND,
    count_elapsed_units,
    time_literal,
)
from slotwise.relational.latest import latest_per_key
from slotwise.schema import FIELDS, TEXT_FIELDS, VALUE_FIELDS

STREAM_ORDER = ("arrived_at", "sequence_no")


def current_objects(uploads: DataFrame) -> DataFrame:
    """Decode the latest upload for each ``.json`` key. Malformed uploads are kept with all six fields null."""
    key = ["feed_id", "object_key"]
    json_uploads = uploads.where(is_json(F.col("object_key")))
    latest = latest_per_key(
        json_uploads, key, ["put_at", "put_id"], F.count("*").alias("uploads")
    )
    return decode_stations(latest, "body").select(*key, "put_id", "uploads", *FIELDS)


def find_overwritten_records(uploads: DataFrame) -> DataFrame:
    """Return valid station records that a feed uploaded but that are no longer in any of its current objects.

    Producers name objects by upload minute, so a record overwrites earlier ones from the same minute.
    """
    uploaded = decode_stations(
        uploads.where(is_json(F.col("object_key"))), "body"
    ).select("feed_id", *FIELDS, "put_at")
    current = current_objects(uploads).select(
        "feed_id", *FIELDS, F.lit(True).alias("held")
    )
    return (
        uploaded.unionByName(current, allowMissingColumns=True)
        .where(has_required_fields())
        .groupBy("feed_id", *FIELDS)
        .agg(
            F.count("put_at").alias("uploads"),
            F.max("put_at").alias("last_put_at"),
            F.count("held").alias("held"),
        )
        .where(F.col("held") == 0)
        .drop("held")
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Decode the payloads of a batch or streaming DataFrame and keep the rows that have all six fields."""
    return decode_stations(records, "payload").where(has_required_fields())


def deduplicate_replays(records: DataFrame) -> DataFrame:
    """Return one row per station with its latest values, message count and number of distinct variants.

    Grouping sets aggregate by sequence number and by values in a single pass, so text is shuffled once per variant
    and task, and each message is keyed by just two numbers.
    """
    # Pack the timestamp and sequence number into one decimal, since max() over a struct would require a sort.
    micros = count_elapsed_units(
        time_literal(EPOCH), F.col("arrived_at"), MICROSECOND
    ).cast("decimal(18, 0)")
    with_order_key = valid_records(records).withColumn(
        "place", micros * F.lit(Decimal(2**64)) + F.col("sequence_no")
    )
    groups = with_order_key.groupingSets(
        [("id", "sequence_no"), FIELDS], *FIELDS, "sequence_no"
    ).agg(
        F.max("place").alias("place"),
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
    )
    is_variant = F.col("sequence_no").isNull()
    stations = groups.groupBy("id").agg(
        F.max_by(F.struct(*VALUE_FIELDS), F.when(is_variant, F.col("place"))).alias(
            "latest"
        ),
        F.count("sequence_no").alias("times_sent"),
        F.count_if(is_variant).alias("variants"),
        F.min("first_at").alias("first_arrived_at"),
        F.max("last_at").alias("last_arrived_at"),
    )
    return stations.select(
        "id",
        "latest.*",
        "times_sent",
        "variants",
        "first_arrived_at",
        "last_arrived_at",
    )


def daily_station_metrics(records: DataFrame) -> DataFrame:
    """Compute daily metrics deduplicated by station, alongside the raw mean, which is biased by replays."""
    readings = valid_records(records).select(
        F.col("arrived_at").cast("date").alias("arrival_date"),
        "id",
        *STREAM_ORDER,
        "elevation",
    )
    return (
        latest_per_key(
            readings, ["arrival_date", "id"], STREAM_ORDER, *ELEVATION.summary()
        )
        .groupBy("arrival_date")
        .agg(
            ELEVATION.merged_count().alias("records"),
            ELEVATION.merged_average().alias("raw_average_elevation"),
            F.count("*").alias("station_count"),
            *ELEVATION.metrics(),
        )
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Report each top-level field and JSON type observed in the payloads, and whether it matches the schema."""
    deduplicated = records.select("sequence_no", "arrived_at", "payload").distinct()
    # Producers replay the same payload many times, so parse each distinct payload only once.
    payloads = deduplicated.groupBy("payload").agg(
        F.count("*").alias("records"),
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
    )
    objects = with_column_evaluated_once(
        payloads, "whole", is_json_object(F.col("payload"))
    ).where("whole")
    members = F.explode(
        F.try_parse_json("payload").try_cast("map<string, variant>")
    ).alias("member_name", "value")
    name = F.col("member_name")
    declared_type = F.when(name.isin(*TEXT_FIELDS), "string").when(
        name.isin(*FIELDS), "number"
    )
    return (
        objects.select("records", "first_at", "last_at", members)
        .groupBy(
            name,
            F.when(F.col("value").isNull(), "null")
            .otherwise(json_type(F.col("value")))
            .alias("json_type"),
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first_at").alias("first_arrived_at"),
            F.max("last_at").alias("last_arrived_at"),
        )
        .withColumn("as_declared", declared_type.eqNullSafe(F.col("json_type")))
    )
