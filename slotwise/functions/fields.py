"""Helpers for referencing, casting and validating columns."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.schema import FIELDS


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats it literally, even if it contains dots or spaces."""
    return "`{}`".format(name.replace("`", "``"))


def named(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.col(quoted(name))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the schema. A missing column raises instead of becoming null."""
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        [
            (
                quoted(field.name)
                if source_types.get(field.name) == field.dataType
                else named(field.name).cast(field.dataType)
            )
            for field in schema
        ]
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expensive expression only once per row.

    The optimizer inlines a regular column's expression into every filter on it and pushes the filter down to the scan.
    Wrapping the column in a generator blocks this predicate pushdown.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(named(name))))


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns. As in ``with_column_evaluated_once``, filters do not re-evaluate the struct."""
    return F.inline(F.array(struct_col))


def has_required_fields(required: Sequence[str] = FIELDS) -> Column:
    """Return whether all required fields are non-null. Spark's readers do not enforce nullability."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in required), F.lit(True)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in mapping order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def null_fields(required: Sequence[str] = FIELDS) -> Column:
    """Return the comma-separated names of the required fields that are null."""
    return concat_matching_names({name: F.col(name).isNull() for name in required})


def is_finite(number: Column) -> Column:
    """Return whether a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def map_values(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small, static mapping, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )
