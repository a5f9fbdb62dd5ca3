"""Read-only reconciliation of the landing and conversion outputs against the drop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.slots import is_csv
from slotwise.plans.conversion import TrackedConversion
from slotwise.plans.landing import LandingZone
from slotwise.schema import FILE_KEY
from slotwise.sinks.file_table import DELIVERY_FIELDS
from slotwise.sources.drop import open_drop

OK = "ok"


def check_store(
    spark: SparkSession,
    drop_folder: str,
    landing_folder: str,
    conversion_folder: str,
    grain: str = "hour",
) -> DataFrame:
    """Return one row per file in the drop or the store, with the IDs of its landed and converted deliveries.

    ``landing`` is ``not_landed``, ``outdated`` if the landed copy is not the drop's current version, or ``ok``. For a
    landed CSV file, ``conversion`` is ``unconverted``, ``outdated`` if the Parquet output and the landed copy come from
    different deliveries, or ``ok``. ``rows_converted`` is counted directly from the Parquet output.
    """
    zone = LandingZone(spark, landing_folder)
    conversion = TrackedConversion(spark, conversion_folder, grain=grain)

    def select_deliveries(files_df: DataFrame, alias: str) -> DataFrame:
        return files_df.select(*FILE_KEY, F.struct(*DELIVERY_FIELDS).alias(alias))

    def get_status(actual: str, expected: str, if_missing: str) -> Column:
        return (
            F.when(F.col(actual).isNull(), if_missing)
            .when(F.col(actual) == F.col(expected), OK)
            .otherwise("outdated")
        )

    join_keys = list(FILE_KEY)
    joined_df = (
        select_deliveries(open_drop(spark, drop_folder).current_files, "current")
        .join(select_deliveries(zone.manifest.read(), "landed"), join_keys, "full")
        .join(
            select_deliveries(conversion.ledger.read(), "converted"), join_keys, "full"
        )
        .join(conversion.rows.read().groupBy(join_keys).count(), join_keys, "full")
    )
    is_landed_csv = F.col("landed").isNotNull() & is_csv(F.col("file_name"))
    return joined_df.select(
        *FILE_KEY,
        F.col("landed.file_id").alias("landed_file_id"),
        F.col("converted.file_id").alias("converted_file_id"),
        get_status("landed", "current", "not_landed").alias("landing"),
        F.when(is_landed_csv, get_status("converted", "landed", "unconverted")).alias(
            "conversion"
        ),
        F.zeroifnull("count").alias("rows_converted"),
    )


def needs_processing() -> Column:
    """Return a predicate matching the ``check_store`` rows whose files still need landing or conversion."""
    return (F.col("landing") != OK) | (F.coalesce("conversion", F.lit(OK)) != OK)
