"""Merge and reconcile station data from files, objects, the stream and the master list.

Each source is reduced to one row per station before joining, so joins are one-to-one regardless of how often a
station was sent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.fields import has_required_fields, concat_matching_names
from slotwise.functions.json_text import decode_stations
from slotwise.operators.records import STREAM_ORDER, current_objects, valid_records
from slotwise.relational.latest import latest_per_key
from slotwise.relational.lookup import bloom_prefilter
from slotwise.schema import FIELDS, VALUE_FIELDS
from slotwise.session import with_smaller_partitions
from slotwise.sources.drop import Drop
from slotwise.storage import checkpoint

_DELIVERY_ORDER = ("slot", "file_id", "line_no")
# Partitions are coalesced by compressed size, and a row of four numbers expands by roughly this factor in a sort.
_POSITION_EXPANSION_FACTOR = 8


def latest_station_rows(drop: Drop, id_type: str | None = None) -> DataFrame:
    """Return each station's latest valid CSV row by slot, so late-arriving files never override newer slots.

    The first pass compares row positions only, to avoid shuffling or sorting outdated values. A second scan fetches
    the selected lines through a Bloom filter, and a final deduplication removes the false positives.

    :param id_type: the id type required by a downstream join. Casting later would cause an extra shuffle.
    """
    rows = drop.csv_rows().where(has_required_fields() & F.col("slot").isNotNull())
    latest = latest_per_key(
        rows.select("id", *_DELIVERY_ORDER), ["id"], _DELIVERY_ORDER
    )
    positions = checkpoint(
        with_smaller_partitions(latest.drop("id"), _POSITION_EXPANSION_FACTOR)
    )
    lines = drop.lines_of(positions.select("file_id", "slot").distinct())
    candidates = drop.parse(
        bloom_prefilter(lines, positions, ["file_id", "line_no"], positions.count())
    ).where(has_required_fields())
    if id_type is not None:
        candidates = candidates.withColumn("id", F.col("id").cast(id_type))
    return latest_per_key(
        candidates.select(*_DELIVERY_ORDER, *FIELDS), ["id"], _DELIVERY_ORDER
    )


def upsert_stations(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (one row per station) into the master list, recording the ``action`` for each station."""
    target, source = F.col("listed"), F.col("arrived")
    action = (
        F.when(target.isNull(), "inserted")
        .when(source.isNull(), "kept")
        .when(_differing_fields(target, source) == "", "unchanged")
        .otherwise("updated")
    )
    incoming = updates.select(
        F.col("id").cast("bigint"),
        _values_struct("arrived"),
        F.col("slot").alias("source_slot"),
    )
    return (
        stations.select("id", _values_struct("listed"))
        .join(incoming, "id", "full")
        .withColumn("merged", F.coalesce(source, target))
        .select("id", "merged.*", action.alias("action"), "source_slot")
    )


def reconcile_csv_and_stream(drop: Drop, records: DataFrame) -> DataFrame:
    """Compare each station's latest valid CSV row with its latest valid stream record."""
    latest_records = latest_per_key(
        valid_records(records).select(*STREAM_ORDER, *FIELDS), ["id"], STREAM_ORDER
    )
    csv, stream = F.col("csv"), F.col("stream")
    differing = _differing_fields(csv, stream)
    status = (
        F.when(stream.isNull(), "csv_only")
        .when(csv.isNull(), "stream_only")
        .when(differing == "", "equal")
        .otherwise("different")
    )
    return (
        latest_station_rows(drop)
        .select("id", _values_struct("csv"))
        .join(latest_records.select("id", _values_struct("stream")), "id", "full")
        .select(
            "id",
            status.alias("status"),
            F.when(status == "different", differing).alias("differing_fields"),
            csv["elevation"].alias("csv_elevation"),
            stream["elevation"].alias("stream_elevation"),
        )
    )


def check_station_coverage(
    stations: DataFrame, drop: Drop, records: DataFrame
) -> DataFrame:
    """Find master list stations with no data (``silent``) and delivered stations missing from it (``unlisted``)."""
    messages = (
        decode_stations(records, "payload", ["id"])
        .select("sequence_no", "id")
        .distinct()
    )
    ids_by_source = (
        _with_source(stations.select("id"), "list")
        .unionByName(_with_source(drop.csv_rows(["id"]).select("id"), "csv"))
        .unionByName(_with_source(messages.select("id"), "stream"))
    )
    finding = F.when(F.col("listed") == 0, "unlisted").when(
        F.col("csv_rows") + F.col("stream_count") == 0, "silent"
    )
    return (
        ids_by_source.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            _count_from_source("list").alias("listed"),
            _count_from_source("csv").alias("csv_rows"),
            _count_from_source("stream").alias("stream_count"),
        )
        .select("id", finding.alias("finding"), "csv_rows", "stream_count")
        .where(F.col("finding").isNotNull())
    )


def combine_formats(drop: Drop, uploads: DataFrame) -> DataFrame:
    """Return the distinct valid station records from CSV files and JSON objects, with a count per format.

    The file extension determines the format. Feeds repeat the same lines across slots, so lines are counted first and
    each distinct line is parsed only once.
    """
    lines = (
        drop.lines_of(drop.csv_files.select("file_id"))
        .groupBy("line")
        .agg(F.count("*").alias("csv_rows"))
    )
    from_csv = drop.parse(lines).select(
        *FIELDS, "csv_rows", F.lit(0).alias("json_rows")
    )
    from_json = current_objects(uploads).select(
        *FIELDS, F.lit(0).alias("csv_rows"), F.lit(1).alias("json_rows")
    )
    return (
        from_csv.unionByName(from_json)
        .where(has_required_fields())
        .groupBy(*FIELDS)
        .agg(F.sum("csv_rows").alias("csv_rows"), F.sum("json_rows").alias("json_rows"))
    )


def _values_struct(alias: str) -> Column:
    return F.struct(*VALUE_FIELDS).alias(alias)


def _differing_fields(left: Column, right: Column) -> Column:
    return concat_matching_names(
        {name: ~left[name].eqNullSafe(right[name]) for name in VALUE_FIELDS}
    )


def _with_source(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("source", F.lit(source))


def _count_from_source(source: str) -> Column:
    return F.count_if(F.col("source") == source)
