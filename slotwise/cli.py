"""Command-line interface for running jobs from a scheduler. A failed job exits with a non-zero status."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.slots import CONVERTED_PREFIX, STAMP_DIGITS
from slotwise.operators.audit import VERDICT_AGREES, reconcile_converted_files
from slotwise.operators.completeness import (
    check_batches,
    requested_batches,
    build_batch_requests,
)
from slotwise.operators.rows import PREVIEW_ROWS
from slotwise.plans.archive import STATION_ORDER, compact_archive, export_sorted
from slotwise.plans.batch_etl import run_batch_etl
from slotwise.plans.conversion import backfill, convert_drop
from slotwise.plans.exports import export_json_records, export_slot_csv
from slotwise.plans.landing import land_drop, refetch_batches
from slotwise.plans.master_list import merge_deliveries
from slotwise.plans.metrics import DailyMetrics, append_metrics
from slotwise.plans.quarantine import load_complete_batches, split_rows
from slotwise.plans.store_check import check_store, needs_processing
from slotwise.queries import catalog
from slotwise.schema import FIELDS, STATION_SCHEMA, TABLES, columns
from slotwise.session import build_session
from slotwise.sinks.file_table import FileTable
from slotwise.sinks.metric_tables import AVERAGE_TABLE, MIN_MAX_TABLE
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.sinks.warehouse import open_warehouse
from slotwise.sources.drop import open_drop
from slotwise.sources.objects import stream_records, stream_source
from slotwise.sources.tables import read_table
from slotwise.storage import checkpoint, no_rows, validate_no_overlap, join_path
from slotwise.streaming.activity import LoadAndLag, StationSessions
from slotwise.streaming.arrivals import (
    BatchNotices,
    ContinuousConversion,
    record_arrivals,
    stream_arrivals,
)
from slotwise.streaming.increments import StreamingJob
from slotwise.streaming.metrics import RunningMetrics, SlotMetrics, TrailingMetrics
from slotwise.streaming.tables import (
    DistinctRecords,
    LiveMasterList,
    RawRecords,
    RecordTables,
)

RECORD_JOBS = {
    "tables": RecordTables,
    "first-sightings": DistinctRecords,
    "master-list": LiveMasterList,
    "slot-metrics": SlotMetrics,
    "trailing-metrics": TrailingMetrics,
    "sessions": StationSessions,
    "load-and-lag": LoadAndLag,
}

ARGUMENTS = {
    "input": {
        "help": "folder with plain files or with the input tables, or a glob over plain files"
    },
    "output": {"help": "folder that the job writes to"},
    "table": {"help": "a Parquet file or a folder of them"},
    "store": {
        "help": "the object store, or a folder with its listing as table store_objects"
    },
    "job": {"choices": RECORD_JOBS},
    "name": {"help": "one of the queries that docs/queries.md describes"},
    "--warehouse": {
        "required": True,
        "help": "where result tables are: a folder, catalog:NAMESPACE or a jdbc: URL",
    },
    "--run-id": {
        "required": True,
        "help": "names the run; give the same one to retry it",
    },
    "--column": {"default": "elevation", "help": "the column to measure"},
    "--schema": {"help": "the files' columns as DDL, if they are not stations"},
    "--min-max-table": {"default": MIN_MAX_TABLE},
    "--average-table": {"default": AVERAGE_TABLE},
    "--prefix": {
        "default": CONVERTED_PREFIX,
        "help": "where in the output folder the Parquet files go",
    },
    "--grain": {
        "default": "hour",
        "choices": STAMP_DIGITS,
        "help": "the period that one output folder holds",
    },
    "--sort-by": {
        "nargs": "+",
        "default": (),
        "metavar": "COLUMN",
        "help": "sort each output file by these",
    },
    "--required": {
        "nargs": "+",
        "default": FIELDS,
        "choices": FIELDS,
        "help": "the fields that must be filled",
    },
    "--requests": {"help": "folder with the table batch_requests"},
    "--batch": {
        "nargs": 2,
        "metavar": ("DATE", "HOUR"),
        "help": "one batch for every feed, as in 20240228 7",
    },
    "--on-incomplete": {
        "default": "warn",
        "choices": ("warn", "fail"),
        "help": "what a batch that lacks files does",
    },
    "--by": {
        "nargs": "+",
        "default": STATION_ORDER,
        "metavar": "COLUMN",
        "help": "the sort columns",
    },
    "--stations": {"help": "folder with the table stations, if the input has none"},
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running; without it, stop when caught up",
    },
    "--glob": {
        "help": "load only the deliveries whose path matches, as in 'csv/*.csv'"
    },
    "--state": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the stream's progress is kept",
    },
    "--format": {
        "help": "read the stream from this Spark source, with the input as its path, or - for none"
    },
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "an option of that source",
    },
    "--field": {
        "action": "append",
        "default": [],
        "metavar": "COLUMN=SQL",
        "help": "where it has a record's column",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "publish the whole result there as Parquet",
    },
}


def _run_metrics(spark: SparkSession, given: Namespace) -> DataFrame:
    """Append a column's min, max and average to the two result tables."""
    warehouse = open_warehouse(spark, given.warehouse)
    schema = columns(given.schema or STATION_SCHEMA)
    return append_metrics(
        spark,
        given.input,
        warehouse,
        given.run_id,
        given.column,
        given.min_max_table,
        given.average_table,
        schema,
    )


def _convert(spark: SparkSession, given: Namespace) -> DataFrame:
    """Convert the CSV files to Parquet, overwriting their previous output."""
    schema = columns(given.schema or STATION_SCHEMA)
    return convert_drop(
        spark,
        given.input,
        given.output,
        given.prefix,
        schema,
        given.grain,
        given.sort_by,
    )


def _run_audit(spark: SparkSession, given: Namespace) -> DataFrame:
    """Reconcile the converted output with the CSV files and fail on any mismatch."""
    schema = columns(given.schema or STATION_SCHEMA)
    converted = FileTable(
        spark, join_path(given.output, given.prefix), schema, given.grain
    ).read()
    audit_df = checkpoint(
        reconcile_converted_files(open_drop(spark, given.input, schema), converted)
    )
    mismatches = audit_df.where(F.col("verdict") != VERDICT_AGREES)
    if count := mismatches.count():
        _show_preview(mismatches)
        raise SystemExit(f"the output disagrees with the drop on {count} files")
    return audit_df.agg(
        F.count("*").alias("files_checked"), F.sum("csv_rows").alias("rows_checked")
    )


def _run_land(spark: SparkSession, given: Namespace) -> DataFrame:
    """Copy every delivered file to the landing zone unchanged."""
    return land_drop(spark, given.input, given.output)


def _run_check_store(spark: SparkSession, given: Namespace) -> DataFrame:
    """List files whose landed or converted copy in the output directory is missing or stale."""
    return check_store(
        spark, given.input, given.output, given.output, given.grain
    ).where(needs_processing())


def _run_check(spark: SparkSession, given: Namespace) -> DataFrame:
    """Report requested or started batches that are missing any of their six files."""
    drop = open_drop(spark, given.input)
    if not given.batch:
        return check_batches(
            _read_batch_requests(spark, given), drop, given.on_incomplete
        )
    requests = build_batch_requests(drop.listing, *given.batch)
    if requested_batches(requests).isEmpty():
        raise SystemExit(
            f"nothing to check: {' '.join(given.batch)} names no batch, or {given.input} is empty"
        )
    return check_batches(requests, drop, given.on_incomplete, requested_only=True)


def _read_batch_requests(spark: SparkSession, given: Namespace) -> DataFrame:
    if given.requests:
        return read_table(spark, given.requests, "batch_requests")
    return no_rows(spark, columns(TABLES["batch_requests"]))


def _run_refetch(spark: SparkSession, given: Namespace) -> DataFrame:
    """Land the files of the requested batches that are missing from the store."""
    requests = tuple(given.batch or ()) or read_table(
        spark, given.requests or given.input, "batch_requests"
    )
    return refetch_batches(spark, given.input, given.store, given.output, requests)


def _run_etl(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run or resume the full batch ETL pipeline."""
    warehouse = open_warehouse(spark, given.warehouse)
    options = given.glob, given.column, given.min_max_table, given.average_table
    return run_batch_etl(
        spark,
        given.input,
        _read_batch_requests(spark, given),
        given.output,
        warehouse,
        given.run_id,
        *options,
    )


def _run_validated_load(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load only valid rows from complete hourly batches, in sorted order."""
    return load_complete_batches(
        spark, given.input, given.output, open_warehouse(spark, given.warehouse)
    )


def _run_backfill(spark: SparkSession, given: Namespace) -> DataFrame:
    """Convert only the CSV files that are missing or stale in the store."""
    return backfill(spark, given.input, given.store, given.output)


def _run_quarantine(spark: SparkSession, given: Namespace) -> DataFrame:
    """Split the input into valid and rejected rows, and count rejected rows by reason."""
    _, rejected = split_rows(spark, given.input, given.output, given.required)
    return rejected.groupBy("null_fields").count().orderBy(F.desc("count"))


def _run_refresh(spark: SparkSession, given: Namespace) -> DataFrame:
    """Incrementally refresh the overall metrics from the days that have new deliveries."""
    metrics = DailyMetrics(spark, given.output)
    metrics.catch_up(open_drop(spark, given.input))
    return metrics.history().orderBy(F.desc("load_date"))


def _merge(spark: SparkSession, given: Namespace) -> DataFrame:
    """Merge the latest delivered values into the master list, and count the stations by action."""
    stations = read_table(spark, given.stations or given.input, "stations")
    return (
        merge_deliveries(spark, given.input, stations, given.output)
        .groupBy("action")
        .count()
    )


def _table(spark: SparkSession, given: Namespace) -> DataFrame:
    validate_no_overlap(spark, given.output, given.table)
    return spark.read.parquet(given.table)


def _run_sort(spark: SparkSession, given: Namespace) -> DataFrame:
    """Rewrite a Parquet table sorted within and across its files."""
    return export_sorted(_table(spark, given), given.output, given.by)


def _run_compact(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compact converted or archived rows into a few files per day, dropping header rows and duplicates."""
    return compact_archive(_table(spark, given), given.output)


def _run_export_csv(spark: SparkSession, given: Namespace) -> DataFrame:
    """Export converted or archived rows as CSV files by slot."""
    return export_slot_csv(_table(spark, given), given.output)


def _run_export_json(spark: SparkSession, given: Namespace) -> DataFrame:
    """Export stations as JSON records in the source format."""
    return export_json_records(_table(spark, given), given.output)


def _run_stream_metrics(spark: SparkSession, given: Namespace) -> DataFrame:
    """Append the running metrics of the JSON stream to the two result tables."""
    job = RunningMetrics(
        open_warehouse(spark, given.warehouse),
        given.output,
        given.min_max_table,
        given.average_table,
    )
    return _consume_record_stream(spark, job, given)


def _run_stream_land(spark: SparkSession, given: Namespace) -> DataFrame:
    """Land the stream's records unchanged. The output can be used as input to the other streaming jobs."""
    return _consume_record_stream(
        spark, RawRecords(spark, given.output, given.state), given
    )


def _run_stream(spark: SparkSession, given: Namespace) -> DataFrame:
    """Maintain one of the tables derived from the JSON stream."""
    job = RECORD_JOBS[given.job](spark, given.output)
    if isinstance(job, LiveMasterList):
        job.add_listed(read_table(spark, given.stations or given.input, "stations"))
    return _consume_record_stream(spark, job, given)


def _run_stream_convert(spark: SparkSession, given: Namespace) -> DataFrame:
    """Convert CSV files as they arrive."""
    return _consume_file_stream(
        spark, ContinuousConversion(spark, given.input, given.output), given
    )


def _run_stream_notices(spark: SparkSession, given: Namespace) -> DataFrame:
    """Write a completion notice for each batch as soon as its sixth file arrives."""
    return _consume_file_stream(spark, BatchNotices(spark, given.output), given)


def _consume_record_stream(
    spark: SparkSession, job: StreamingJob, given: Namespace
) -> DataFrame:
    if given.format:
        options, fields = (
            dict(pair.partition("=")[::2] for pair in pairs)
            for pairs in (given.option, given.field)
        )
        path_option = {} if given.input == "-" else {"path": given.input}
        records = stream_source(spark, given.format, path_option | options, fields)
    elif given.option or given.field:
        raise SystemExit("--option and --field need a --format")
    else:
        records = stream_records(spark, given.input)
    job.start(records, _get_trigger_interval(given)).awaitTermination()
    return job.read()


def _consume_file_stream(
    spark: SparkSession, job: StreamingJob, given: Namespace
) -> DataFrame:
    log_dir = join_path(given.output, "arrivals")
    query = job.start(
        stream_arrivals(spark, given.input, log_dir), _get_trigger_interval(given)
    )
    while given.every and not query.awaitTermination(given.every):
        record_arrivals(spark, given.input, log_dir)
    query.awaitTermination()
    return job.read()


def _get_trigger_interval(given: Namespace) -> timedelta | None:
    return timedelta(seconds=given.every) if given.every else None


def _run_query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a query by name."""
    queries = catalog()
    if given.name not in queries:
        raise SystemExit(
            f"unknown query {given.name!r}; choose from {', '.join(queries)}"
        )
    result = queries[given.name](spark, given.input)
    return SnapshotTable(spark, given.save).publish(result) if given.save else result


_STREAM_ARGUMENTS = "--every --format --option --field"

COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], DataFrame], str]] = {
    "metrics": (
        _run_metrics,
        "input --warehouse --run-id --column --schema --min-max-table --average-table",
    ),
    "convert": (_convert, "input output --prefix --schema --grain --sort-by"),
    "audit": (_run_audit, "input output --prefix --schema --grain"),
    "land": (_run_land, "input output"),
    "check": (_run_check, "input --batch --requests --on-incomplete"),
    "check-store": (_run_check_store, "input output --grain"),
    "refetch": (_run_refetch, "input store output --batch --requests"),
    "etl": (
        _run_etl,
        "input output --warehouse --run-id --requests --glob --column --min-max-table --average-table",
    ),
    "validated-load": (_run_validated_load, "input output --warehouse"),
    "backfill": (_run_backfill, "input store output"),
    "quarantine": (_run_quarantine, "input output --required"),
    "refresh": (_run_refresh, "input output"),
    "merge": (_merge, "input output --stations"),
    "sort": (_run_sort, "table output --by"),
    "compact": (_run_compact, "table output"),
    "export-csv": (_run_export_csv, "table output"),
    "export-json": (_run_export_json, "table output"),
    "stream-metrics": (
        _run_stream_metrics,
        f"input output --warehouse --min-max-table --average-table {_STREAM_ARGUMENTS}",
    ),
    "stream-land": (_run_stream_land, f"input output --state {_STREAM_ARGUMENTS}"),
    "stream": (_run_stream, f"job input output --stations {_STREAM_ARGUMENTS}"),
    "stream-convert": (_run_stream_convert, "input output --every"),
    "stream-notices": (_run_stream_notices, "input output --every"),
    "query": (_run_query, "name input --save"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="slotwise", description="Load, check, measure and convert station lists."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("slotwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"slotwise {args.command}")
    _show_preview(args.run(spark, args))


def _show_preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=60)
