"""Helpers for starting streaming queries whose micro-batches are written with ``foreachBatch``."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slotwise.functions.times import SECOND
from slotwise.sinks.partitioned import PartitionedTable

_ADAPTIVE = "spark.sql.adaptive.enabled"


class StreamingJob(Protocol):
    """Common interface for streaming jobs. A job recreated on the same directory resumes from its checkpoint."""

    def start(
        self, stream: DataFrame, /, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with the given trigger interval. If omitted, process all available data and stop."""

    def read(self) -> DataFrame:
        """Return the job's current output."""


def catch_up(job: StreamingJob, stream: DataFrame) -> DataFrame:
    """Run a job over all currently available data and return its output."""
    job.start(stream).awaitTermination()
    return job.read()


def _format_interval(interval: timedelta) -> str:
    return f"{interval // SECOND} seconds"


def start(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    state_folder: str,
    every: timedelta | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write`` with each micro-batch and its batch ID, checkpointing to ``state_folder``.

    A failed micro-batch is replayed after a restart with the same rows and batch ID, so ``write`` must be
    idempotent.

    :param every: the trigger interval. If omitted, the query processes all available data and stops.
    """
    original_aqe = stream.sparkSession.conf.get(_ADAPTIVE)

    def write_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query disables AQE for its whole session, but the writers need it to size output files.
        conf = batch_df.sparkSession.conf
        streaming_aqe = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, original_aqe)
        try:
            write(batch_df, batch_id)
        finally:
            conf.set(_ADAPTIVE, streaming_aqe)

    writer = stream.writeStream.foreachBatch(write_with_aqe).outputMode(mode)
    writer = (
        writer.trigger(processingTime=_format_interval(every))
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", state_folder).start()


def start_upsert_stream(
    agg_df: DataFrame,
    table: PartitionedTable,
    key_cols: Sequence[str],
    state_folder: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Each micro-batch rewrites only the partitions with changed rows."""
    return start(
        agg_df,
        lambda updates_df, _: table.upsert(updates_df, key_cols),
        state_folder,
        every,
        mode="update",
    )
