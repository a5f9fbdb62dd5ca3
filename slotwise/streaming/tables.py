"""Tables populated from the JSON record stream: all records, distinct station records, and the master list."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.functions.fields import has_required_fields
from slotwise.functions.json_text import decode_stations
from slotwise.functions.times import HOUR, floor_time
from slotwise.operators.records import valid_records
from slotwise.relational.latest import latest_per_key
from slotwise.schema import FIELDS, MASTER_STATION_SCHEMA, STATION_SCHEMA, columns
from slotwise.sinks.merged import MergedTable
from slotwise.sinks.partitioned import PartitionedTable
from slotwise.sinks.warehouse import FolderWarehouse
from slotwise.sources.tables import table_path
from slotwise.storage import join_path
from slotwise.streaming import increments
from slotwise.streaming.ledger import RecordLedger


class RawRecords:
    """Archives deduplicated raw records by arrival date, preserving them beyond the stream's retention period.

    Writes a ``stream_records`` table to the landing directory, which can then be the source of any other streaming job.
    """

    def __init__(self, spark: SparkSession, landing_folder: str, state_folder: str):
        value_schema = "shard_key string, sent_at timestamp_ntz, payload string"
        self._records = RecordLedger(
            spark, table_path(landing_folder, "stream_records"), value_schema
        )
        self._state_folder = state_folder

    def start(
        self, records_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, appending records that have not been ingested yet."""
        return increments.start(
            records_df,
            lambda df, _: self._records.append_unseen(df),
            self._state_folder,
            every,
        )

    def read(self) -> DataFrame:
        """Return ingestion statistics per shard key and arrival hour."""
        hour = floor_time(F.col("arrived_at"), HOUR).alias("arrival_hour")
        return (
            self._records.read()
            .groupBy("shard_key", hour)
            .agg(
                F.count("*").alias("records"),
                F.count_if(F.col("payload").isNull()).alias("null_payloads"),
                F.zeroifnull(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
                F.min("sequence_no").alias("first_sequence_no"),
                F.max("sequence_no").alias("last_sequence_no"),
            )
        )


class RecordTables:
    """Writes each record exactly once: valid records to ``records/destination=table``, partitioned by arrival date,
    and invalid records to ``records/destination=quarantine`` with their parseable fields and raw payload.
    """

    def __init__(self, spark: SparkSession, path: str):
        value_schema = columns(STATION_SCHEMA, "raw_payload string")
        self._records = RecordLedger(
            spark, join_path(path, "records"), value_schema, split_by="destination"
        )
        self._state_folder = join_path(path, "state")

    def start(
        self, records_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, appending records that are not yet in either table."""
        projected_df = records_df.select("sequence_no", "arrived_at", "payload")
        return increments.start(projected_df, self._append, self._state_folder, every)

    def read(self) -> DataFrame:
        """Return both valid and quarantined rows, each with its ``destination``."""
        return self._records.read().select(
            "sequence_no", "arrived_at", *FIELDS, "destination", "raw_payload"
        )

    def _append(self, batch_df: DataFrame, _: int) -> None:
        routing_cols = {
            "destination": F.when(has_required_fields(), "table").otherwise(
                "quarantine"
            ),
            "raw_payload": F.when(~has_required_fields(), F.col("payload")),
        }
        self._records.append_unseen(
            batch_df,
            lambda df: decode_stations(df, "payload").withColumns(routing_cols),
        )


class DistinctRecords:
    """Appends each distinct valid station record when first seen. Duplicates are dropped; changed records are kept.

    ``dropDuplicates`` would shuffle every duplicate of a record to the single task that holds its state, whereas an
    aggregation combines them map-side. It tracks each record's first-seen and last-seen timestamps, which are equal
    only in the micro-batch where the record first appears. The state has one entry per output row.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = columns(STATION_SCHEMA, "increment bigint")
        self._table = PartitionedTable(
            spark, join_path(path, "records"), schema, ["increment"]
        )
        self._state_folder = join_path(path, "state")

    def start(
        self, records_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, writing each micro-batch's new records to a separate partition."""
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across retries.
        flagged_df = (
            valid_records(records_df)
            .withColumn("seen_at", F.current_timestamp())
            .groupBy(*FIELDS)
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        )
        return increments.start(
            flagged_df.where("is_new"),
            self._append,
            self._state_folder,
            every,
            mode="update",
        )

    def read(self) -> DataFrame:
        """Return the distinct records written so far."""
        return self._table.read().select(*FIELDS)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.overwrite_partitions(
            batch_df.withColumn("increment", F.lit(batch_id))
        )


class LiveMasterList:
    """Maintains the station master list by upserting valid records. Each row identifies its source record.

    A record's timestamp is the earlier of ``sent_at`` and ``arrived_at``, which guards against fast producer clocks. A
    stored row is replaced only by a record with a later timestamp, with ties going to the higher sequence number.
    Merging is therefore order-independent and idempotent. Each micro-batch writes only the stations it contains to
    ``reported/``; the initial seed stations are in ``listed/``.
    """

    _ORDER = ("as_of", "sequence_no")

    def __init__(self, spark: SparkSession, path: str):
        schema = columns(
            MASTER_STATION_SCHEMA, "as_of timestamp_ntz, sequence_no bigint"
        )
        self._tables = FolderWarehouse(spark, path)
        self._reported = MergedTable(
            spark,
            join_path(path, "reported"),
            schema,
            ["id"],
            lambda df: latest_per_key(df, ["id"], self._ORDER),
        )
        self._state_folder = join_path(path, "state")

    def add_listed(self, stations_df: DataFrame) -> None:
        """Insert seed stations that are not already listed. Any streamed record takes precedence over seed values."""
        self._tables.append_once(
            "listed", stations_df.to(MASTER_STATION_SCHEMA), ["id"]
        )

    def start(
        self, records_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, merging each micro-batch into the table."""
        updates_df = valid_records(records_df).select(
            *FIELDS, F.least("sent_at", "arrived_at").alias("as_of"), "sequence_no"
        )
        return increments.start(
            updates_df, self._reported.add, self._state_folder, every
        )

    def read(self) -> DataFrame:
        """Return every station with the timestamp and sequence number of its source record, if any."""
        reported_df = self._reported.read()
        unreported_df = self._tables.read("listed", MASTER_STATION_SCHEMA).join(
            reported_df, "id", "left_anti"
        )
        return reported_df.unionByName(unreported_df, allowMissingColumns=True)
