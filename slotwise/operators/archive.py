"""Data quality checks and deduplication for the typed rows archived by earlier loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from slotwise.functions.fields import named, concat_matching_names
from slotwise.functions.slots import parse_slot
from slotwise.schema import FIELDS, FILE_KEY, TEXT_FIELDS, VALUE_FIELDS


def find_conflicts_within_files(archive: DataFrame) -> DataFrame:
    """Find stations with conflicting non-null values within a file, and list the conflicting fields.

    A field has multiple values exactly when its min and max differ, which avoids a distinct count.
    """
    conflicting_fields = concat_matching_names(
        {name: F.min(name) != F.max(name) for name in VALUE_FIELDS}
    )
    return (
        archive.where(F.col("id").isNotNull())
        .groupBy(*FILE_KEY, "id")
        .agg(
            F.count("*").alias("row_count"),
            conflicting_fields.alias("conflicting_fields"),
        )
        .where(F.col("conflicting_fields") != "")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one profile row per column: null and distinct counts, NaNs for floats, padding and length for strings.

    Value frequencies for all given columns are computed in a single pass, and the metrics are derived from them.
    """
    fields = [df.schema[name] for name in columns]
    by_value = df.select(F.inline(F.array(*map(_to_profile_struct, fields)))).groupBy(
        "column_name", "whole", "real", "text"
    )
    # Ensure every column gets an output row even if the input is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    value_counts = by_value.count().unionByName(placeholders, allowMissingColumns=True)

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def restrict_to_types(
        data_types: type | tuple[type, ...], metric: Column
    ) -> Column:
        matching_columns = [
            field.name for field in fields if isinstance(field.dataType, data_types)
        ]
        return F.when(F.col("column_name").isin(matching_columns), metric)

    text = F.col("text")
    has_value = (
        F.col("whole").isNotNull() | F.col("real").isNotNull() | text.isNotNull()
    )
    return value_counts.groupBy("column_name").agg(
        count_where(F.lit(True)).alias("row_count"),
        count_where(~has_value).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        restrict_to_types((DoubleType, FloatType), count_where(F.isnan("real"))).alias(
            "nan_count"
        ),
        restrict_to_types(
            StringType, count_where(text.startswith(" ") | text.endswith(" "))
        ).alias("padded_count"),
        restrict_to_types(StringType, F.max(F.length(text))).alias("max_length"),
    )


def _to_profile_struct(field: StructField) -> Column:
    """Wrap a column's value losslessly in a struct whose schema is the same for all columns."""
    if isinstance(field.dataType, IntegralType):
        target_name = "whole"
    else:
        target_name = (
            "real" if isinstance(field.dataType, (DoubleType, FloatType)) else "text"
        )
    typed_values = (
        (named(field.name) if name == target_name else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in (
            ("whole", "bigint"),
            ("real", "double"),
            ("text", "string"),
        )
    )
    return F.struct(F.lit(field.name).alias("column_name"), *typed_values)


def is_stored_header() -> Column:
    """Match headers ingested as data: numeric fields are null, and text fields hold their column names or are all null."""
    all_numeric_null = F.coalesce(
        *(name for name in FIELDS if name not in TEXT_FIELDS)
    ).isNull()
    matches_column_names = F.col("name").eqNullSafe("name") & F.col(
        "address"
    ).eqNullSafe("address")
    return all_numeric_null & (matches_column_names | F.coalesce(*TEXT_FIELDS).isNull())


def deduplicate_archive(archive: DataFrame) -> DataFrame:
    """Drop stored headers and duplicate rows, adding each row's slot date and occurrence count (``copies``)."""
    deduplicated = (
        archive.where(~is_stored_header())
        .groupBy(*FILE_KEY, *FIELDS)
        .agg(F.count("*").alias("copies"))
    )
    return deduplicated.select(
        *FILE_KEY,
        *FIELDS,
        parse_slot(F.col("file_name")).cast("date").alias("slot_date"),
        "copies"
    )
