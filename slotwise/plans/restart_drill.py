"""Simulate recovery from the worst-case failure: a run that stops between its two metric appends."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.slots import CONVERTED_PREFIX
from slotwise.plans.batch_etl import measure_and_convert
from slotwise.plans.steps import RunJournal
from slotwise.schema import STATION_SCHEMA
from slotwise.sinks.file_table import FileTable
from slotwise.sinks.metric_tables import AVERAGE_TABLE, MetricTables
from slotwise.sinks.warehouse import FolderWarehouse
from slotwise.sources.drop import open_drop
from slotwise.storage import checkpoint, has_data, join_path


class _FailingAverageWarehouse(FolderWarehouse):
    def append(self, table: str, rows: DataFrame) -> None:
        if table == AVERAGE_TABLE:
            raise ConnectionError(f"the drill has taken table {table} down")
        super().append(table, rows)


def simulate_restart(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Fail a run, resume it, start a new run, and report the output state after each of the three attempts.

    Attempts share only the output folder, which must start empty, so the second resumes solely from the journal.
    """
    if has_data(spark, output_folder):
        raise ValueError(
            f"the drill needs an empty folder, but {output_folder} is in use"
        )
    attempts = [
        (1, _FailingAverageWarehouse),
        (1, FolderWarehouse),
        (2, FolderWarehouse),
    ]
    reports = [
        _run_attempt(spark, input_folder, output_folder, run_no, warehouse_cls).select(
            F.lit(attempt_no).alias("attempt"), "*"
        )
        for attempt_no, (run_no, warehouse_cls) in enumerate(attempts, start=1)
    ]
    return reduce(DataFrame.union, reports)


def _run_attempt(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_no: int,
    warehouse_cls: type[FolderWarehouse],
) -> DataFrame:
    tables = MetricTables(warehouse_cls(spark, join_path(output_folder, "warehouse")))
    output = FileTable(
        spark, join_path(output_folder, CONVERTED_PREFIX), STATION_SCHEMA
    )
    journal = RunJournal(spark, join_path(output_folder, "journal"), str(run_no))
    statuses = measure_and_convert(
        open_drop(spark, input_folder), tables, output, journal
    )

    run_average = F.max(
        F.when(F.col("run_id") == journal.run_id, F.col("average_elevation"))
    )
    averages = tables.read_average().agg(
        F.count("*").alias("average_rows"), run_average.alias("average_elevation")
    )
    report = averages.select(
        F.lit(run_no).alias("run_no"),
        *(F.lit(status).alias(f"{step}_status") for step, status in statuses.items()),
        tables.read_min_max().select(F.count("*")).scalar().alias("min_max_rows"),
        "average_rows",
        F.lit(output.count()).cast("bigint").alias("parquet_rows"),
        "average_elevation",
    )
    return checkpoint(report)
