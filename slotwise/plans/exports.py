"""Export stations in their source formats: JSON records and CSV files partitioned by slot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.fields import (
    is_finite,
    has_required_fields,
    concat_matching_names,
    expand_struct,
)
from slotwise.functions.json_text import parse_json, build_source_json_fields
from slotwise.functions.slots import stamp_to_file_name
from slotwise.schema import FIELDS, MASTER_STATION_SCHEMA, columns
from slotwise.sinks.file_table import slot_partition_columns, slot_partition_values
from slotwise.sinks.formats import ROWS_PER_FILE, csv_writer, parquet_writer
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.sources.drop import filter_slotted_files, with_slot
from slotwise.sources.files import read_csv
from slotwise.storage import join_path


def export_json_records(stations: DataFrame, output_folder: str) -> DataFrame:
    """Write stations as JSON Lines in the source format, and return each written line with its parsed fields.

    The new output version contains ``records/`` and ``set_aside/``. Stations with a null field or a non-finite
    coordinate, which JSON cannot represent, go to ``set_aside/`` with the invalid fields listed in ``unfit_fields``.
    """
    spark = stations.sparkSession
    invalid_flags = {name: F.col(name).isNull() for name in FIELDS}
    invalid_flags |= {
        axis: invalid_flags[axis] | ~is_finite(F.col(axis)) for axis in ("lon", "lat")
    }
    is_valid = has_required_fields() & is_finite(F.col("lon")) & is_finite(F.col("lat"))
    with SnapshotTable(spark, output_folder).next_version() as folder:
        records_path = join_path(folder, "records")
        records = stations.where(is_valid).select(build_source_json_fields())
        records.write.option("maxRecordsPerFile", ROWS_PER_FILE).json(records_path)
        rejected = stations.where(~is_valid).withColumn(
            "unfit_fields", concat_matching_names(invalid_flags)
        )
        parquet_writer(rejected).save(join_path(folder, "set_aside"))
    payload = F.col("value")
    return spark.read.text(records_path).select(
        expand_struct(parse_json(payload, MASTER_STATION_SCHEMA)),
        payload.alias("payload"),
    )


def export_slot_csv(archive: DataFrame, output_folder: str) -> DataFrame:
    """Write rows that have an ID and a slot as CSV partitioned by slot, and return the full output.

    Re-exporting a slot overwrites only that slot's partition.
    """
    partition_columns = slot_partition_columns("slot")
    rows = filter_slotted_files(archive.where(F.col("id").isNotNull())).withColumns(
        slot_partition_values("slot")
    )
    csv_writer(rows.select(*FIELDS, *partition_columns), partition_columns).mode(
        "overwrite"
    ).save(output_folder)

    schema = columns(
        MASTER_STATION_SCHEMA, ", ".join(f"{name} string" for name in partition_columns)
    )
    written = read_csv(
        archive.sparkSession, output_folder, schema, line_breaks=True, partitioned=True
    )
    with_file_name = written.withColumn(
        "file_name", stamp_to_file_name(F.col(partition_columns[-1]))
    )
    return with_slot(with_file_name).select("slot", "file_name", *FIELDS)
