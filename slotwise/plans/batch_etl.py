"""End-to-end batch ETL: check input, land raw files, run metrics and conversion in parallel, then write a summary."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.functions.fields import has_required_fields
from slotwise.functions.measures import ELEVATION, Measure
from slotwise.functions.times import as_wall_clock
from slotwise.operators.completeness import expected_files, feeds_with_input
from slotwise.operators.metrics import compute_drop_metrics
from slotwise.plans.conversion import TrackedConversion, convert_files
from slotwise.plans.landing import LandingZone
from slotwise.plans.steps import FAILED, RunJournal, compute_once, run_steps
from slotwise.relational.lookup import lookup_join
from slotwise.schema import FILE_KEY, STATION_SCHEMA, TABLES, columns
from slotwise.sinks.file_table import FileLedger, FileTable
from slotwise.sinks.metric_tables import AVERAGE_TABLE, MIN_MAX_TABLE, MetricTables
from slotwise.sinks.warehouse import Warehouse
from slotwise.sources.drop import Drop, filter_csv_files, filter_data_lines, open_drop
from slotwise.storage import checkpoint, no_rows, validate_no_overlap, join_path

SUMMARY_TABLE = "run_summary"

_COUNT_COLUMNS = ["files_landed", "rows_converted", "rows_invalid", "slots_missing"]


class NoInputError(RuntimeError):
    """Raised before any output is written when no feed has a non-empty CSV file."""


class StepFailedError(RuntimeError):
    """Raised when a step fails. Retry with the same run ID to resume the run."""


def run_batch_etl(
    spark: SparkSession,
    input_folder: str,
    requests: DataFrame | None,
    output_folder: str,
    warehouse: Warehouse,
    run_id: str,
    glob: str | None = None,
    column: str = "elevation",
    min_max_table: str = MIN_MAX_TABLE,
    average_table: str = AVERAGE_TABLE,
) -> DataFrame:
    """Run or resume the batch ETL and return a summary with one row per feed.

    Writes ``data/`` and ``manifest/`` (landing), ``parquet/`` and ``loaded/`` (conversion), ``measured/`` and
    ``journal/`` to the output folder. The metrics and conversion steps see the same rows: the current landed files of
    the feeds that pass the input check. Both are incremental, storing per-file statistics and parsing only unprocessed
    deliveries. Missing slots are counted but do not fail the run. If either step fails, the other still finishes and
    the summary is appended before the error is raised.

    :param requests: batch requests used to count missing slots, if any.
    :param glob: path filter for deliveries. For plain files, the input folder path may also end in a glob pattern.
    :param column: the column to aggregate. The summary is written to ``run_summary``, or to ``run_summary_COLUMN`` for
        a non-default column.
    """
    measure = Measure.of(STATION_SCHEMA, column)
    requests = (
        no_rows(spark, columns(TABLES["batch_requests"]))
        if requests is None
        else requests
    )
    validate_no_overlap(spark, output_folder, input_folder)
    drop = open_drop(spark, input_folder, glob=glob)
    files = checkpoint(drop.current_files)
    active_feeds = checkpoint(feeds_with_input(filter_csv_files(files)))
    if active_feeds.isEmpty():
        raise NoInputError(
            f"no feed has a CSV file with content in {join_path(input_folder, glob or '')}"
        )

    journal = RunJournal(spark, join_path(output_folder, "journal"), run_id)
    tables = MetricTables(warehouse, min_max_table, average_table)
    run = _EtlRun(drop, files, active_feeds, output_folder)
    _raise_if_failed(
        journal, _format_failed_steps(run_steps(journal, {"land": run.land}))
    )
    steps = {
        "metrics": lambda: _append_run_metrics(
            journal, tables, run.measure(measure), measure
        ),
        "convert": run.convert,
    }
    failed_steps = _format_failed_steps(run_steps(journal, steps))

    metrics = tables.read(measure, STATION_SCHEMA[column].dataType).where(
        F.col("run_id") == run_id
    )
    feed_stats = run.counts(requests).withColumn(
        "status", F.lit(FAILED if failed_steps else "complete")
    )
    summary = summarize_feeds(
        drop, requests, feed_stats.join(metrics, "feed_id", "left"), measure
    )
    audit_columns = {
        "run_id": F.lit(run_id),
        "failed_steps": F.lit(failed_steps),
        "ended_at": as_wall_clock(F.current_timestamp()),
    }
    summary_table = (
        SUMMARY_TABLE if measure == ELEVATION else f"{SUMMARY_TABLE}_{column}"
    )
    warehouse.append_once(
        summary_table,
        summary.withColumns(audit_columns),
        ["run_id", "feed_id", "failed_steps"],
        run_id,
    )
    _raise_if_failed(journal, failed_steps)
    journal.record_completion()

    stored = warehouse.read(
        summary_table,
        columns(_summary_schema(measure), "run_id string, failed_steps string"),
    )
    return stored.where(
        (F.col("run_id") == run_id) & (F.col("failed_steps") == "")
    ).drop("run_id", "failed_steps")


def _summary_schema(measure: Measure) -> StructType:
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return columns(
        "feed_id bigint, status string",
        counts_ddl,
        measure.metric_columns(STATION_SCHEMA[measure.column].dataType),
    )


def summarize_feeds(
    drop: Drop,
    requests: DataFrame,
    feed_stats: DataFrame | None = None,
    measure: Measure = ELEVATION,
) -> DataFrame:
    """Return a summary row per delivered or requested feed, marking those not in ``feed_stats`` as ``no_input``."""
    feeds = drop.listing.select("feed_id").union(requests.select("feed_id")).distinct()
    if feed_stats is not None:
        feeds = feeds.join(feed_stats, "feed_id", "left")
    return feeds.to(_summary_schema(measure)).fillna(
        {"status": "no_input", **dict.fromkeys(_COUNT_COLUMNS, 0)}
    )


def measure_and_convert(
    drop: Drop, tables: MetricTables, output: FileTable, journal: RunJournal
) -> dict[str, str]:
    """Attempt metrics and conversion once, directly from a drop and across all feeds, and return each step's status."""
    # Skip the checkpoint once conversion is done, since the file list is no longer shared.
    # Metrics already saved in the journal do not need the files at all.
    get_files = compute_once(
        lambda: (
            drop.csv_files if journal.is_done("convert") else checkpoint(drop.csv_files)
        )
    )
    steps = {
        "metrics": lambda: _append_run_metrics(
            journal, tables, compute_drop_metrics(drop, csv_files=get_files())
        ),
        "convert": lambda: convert_files(drop, get_files(), output),
    }
    statuses = run_steps(journal, steps)
    if not _format_failed_steps(statuses):
        journal.record_completion()
    return statuses


class _EtlRun:
    """The steps of one ETL run over the drop's current files and active feeds (those that passed the input check)."""

    def __init__(self, drop: Drop, files: DataFrame, feeds: DataFrame, folder: str):
        self.drop = drop
        self.files = files
        self.feeds = feeds
        self.folder = folder
        self.zone = LandingZone(drop.spark, folder)
        self.output = TrackedConversion(drop.spark, folder)
        # On the initial load, all stored data belongs to this run, so reads need no filtering.
        self.is_first = not any(
            table.exists()
            for table in (self.zone.lines, self.zone.manifest, self.output.rows)
        )

    def land(self) -> None:
        """Copy the current files of active feeds to the landing zone."""
        self._withdraw(self.zone.manifest, self.zone.lines)
        self.zone.land(self.drop, self._files_of_feeds("left_semi"))

    def measure(self, measure: Measure) -> DataFrame:
        """Compute summaries for CSV files that have none yet, and return the metrics for each active feed."""
        summary_schema = measure.summary_columns(
            STATION_SCHEMA[measure.column].dataType
        )
        ledger = FileLedger(
            self.drop.spark,
            join_path(self.folder, "measured", measure.column),
            summary_schema,
        )
        if (pending_files := self._due(ledger, measure.name("count"))) is not None:
            rows = self.drop.parse(self._landed_rows(pending_files), [measure.column])
            summaries = pending_files.join(
                rows.groupBy(*FILE_KEY).agg(*measure.summary()), list(FILE_KEY), "left"
            )
            ledger.replace_files(
                summaries.fillna(0, measure.name("count")), pending_files
            )
        metrics = self._own(ledger).groupBy("feed_id").agg(*measure.merged_metrics())
        return self.feeds.join(metrics, "feed_id", "left")

    def convert(self) -> None:
        """Convert new or changed landed CSV files to Parquet, overwriting their old output, and record row counts."""
        table = self.output.rows
        ledger = self.output.ledger
        self._withdraw(ledger, table)
        if (pending_files := self._due(ledger, "rows_converted")) is not None:
            table.replace_files(
                self._landed_rows(pending_files), pending_files, derive=self.drop.parse
            )
            by_file = (
                table.read() if self.is_first else table.rows_of(pending_files)
            ).groupBy(*FILE_KEY)
            counts = by_file.agg(
                F.count("*").alias("rows_converted"),
                F.count_if(~has_required_fields()).alias("rows_invalid"),
            )
            ledger.replace_files(
                pending_files.join(counts, list(FILE_KEY), "left").fillna(
                    0, self.output.COUNTS
                ),
                pending_files,
            )

    def counts(self, requests: DataFrame) -> DataFrame:
        """Return the summary counts for each active feed, read from the steps' persisted output."""
        missing = expected_files(requests).join(
            self._landed, list(FILE_KEY), "left_anti"
        )
        counts = (
            self._own(self.output.ledger)
            .select("feed_id", *self.output.COUNTS)
            .unionByName(
                self._landed.select("feed_id", F.lit(1).alias("files_landed")),
                allowMissingColumns=True,
            )
            .unionByName(
                missing.select("feed_id", F.lit(1).alias("slots_missing")),
                allowMissingColumns=True,
            )
            .groupBy("feed_id")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        return self.feeds.join(counts, "feed_id", "left")

    def _files_of_feeds(self, how: str) -> DataFrame:
        max_bytes = self.drop.per_file_bytes
        return lookup_join(
            self.files,
            self.feeds,
            ["feed_id"],
            spread_by=["file_id"],
            how=how,
            at_most_bytes=max_bytes,
        )

    def _withdraw(self, ledger: FileLedger, table: FileTable) -> None:
        """Delete the rows and ledger entries of superseded CSV files for feeds skipped because they have no input."""
        if ledger.exists():
            stale_files = checkpoint(
                ledger.outdated(filter_csv_files(self._files_of_feeds("left_anti")))
            )
            if not stale_files.isEmpty():
                table.remove_files(stale_files)
                ledger.remove_files(stale_files)

    def _own(self, ledger: FileLedger) -> DataFrame:
        """Return the ledger entries for the current files of active feeds."""
        if self.is_first:
            return ledger.read()
        return ledger.read().join(
            self._files_of_feeds("left_semi"), list(FILE_KEY), "left_semi"
        )

    @cached_property
    def _landed(self) -> DataFrame:
        return self._own(self.zone.manifest)

    def _due(self, ledger: FileLedger, result_column: str) -> DataFrame | None:
        if not ledger.exists():
            return filter_csv_files(self._landed)
        pending_files = checkpoint(
            ledger.lacking(filter_csv_files(self._landed), result_column)
        )
        return None if pending_files.isEmpty() else pending_files

    def _landed_rows(self, pending_files: DataFrame) -> DataFrame:
        return filter_data_lines(
            filter_csv_files(self.zone.lines.read_as_written())
            if self.is_first
            else self.zone.lines.rows_of(pending_files)
        )


def _append_run_metrics(
    journal: RunJournal,
    tables: MetricTables,
    metrics: DataFrame,
    measure: Measure = ELEVATION,
) -> None:
    """Append the same journaled metrics to both tables, even if the run is interrupted between the two appends."""
    tables.append(journal.keep("metrics", metrics), measure, journal.run_id)


def _format_failed_steps(statuses: dict[str, str]) -> str:
    return ",".join(step for step, status in statuses.items() if status == FAILED)


def _raise_if_failed(journal: RunJournal, failed_steps: str) -> None:
    if failed_steps:
        raise StepFailedError(
            f"run {journal.run_id} failed in {failed_steps}; the errors are recorded in {journal.folder}"
        )
