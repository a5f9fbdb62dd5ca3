"""Parse and build JSON station records in the source format, which wraps name and address in literal double quotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from slotwise.functions.fields import map_values, expand_struct
from slotwise.schema import FIELDS, STATION_SCHEMA, TEXT_FIELDS

_STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def wrap_quotes(text: Column) -> Column:
    """Wrap a string in double quotes, even if it is already quoted."""
    return F.concat(F.lit('"'), text, F.lit('"'))


def unwrap_quotes(text: Column) -> Column:
    """Strip one pair of enclosing double quotes, if present. An empty result becomes null."""
    is_quoted = text.startswith('"') & text.endswith('"') & (text != '"')
    return F.when(
        ~text.isin("", '""'),
        F.when(is_quoted, text.substr(F.lit(2), F.length(text) - 2)).otherwise(text),
    )


def parse_json(text: Column, schema: StructType = STATION_SCHEMA) -> Column:
    """Parse exactly one complete JSON object into a struct, or return null. A type mismatch nulls only that field.

    Spark's parser stops at the object's closing brace and ignores trailing content. To detect such content, the text
    is nested in an envelope object before a sentinel field, which the parser only reaches if the text ends cleanly.
    A suffix such as ``, "lon": 1`` would parse as another envelope field, so the text must also form a single-element
    array when wrapped in brackets.
    """
    envelope = StructType(
        [StructField("record", schema), StructField("whole", BooleanType())]
    )
    parsed = F.from_json(
        F.concat(F.lit('{"record":'), text, F.lit(',"whole":true}')),
        envelope,
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.get(
        F.filter(
            F.array(parsed), lambda candidate: candidate["whole"] & is_single_value
        ),
        0,
    )["record"]


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object, regardless of its fields."""
    return parse_json(text, STATION_SCHEMA[:1]).isNotNull()


def decode_stations(
    df: DataFrame, json_col: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Parse the station records in ``json_col`` and add the selected fields. Supports batch and streaming input."""
    decoded = df.select(
        "*",
        expand_struct(
            parse_json(
                F.col(json_col), StructType([STATION_SCHEMA[name] for name in fields])
            )
        ),
    )
    return decoded.withColumns(
        {name: unwrap_quotes(F.col(name)) for name in fields if name in TEXT_FIELDS}
    )


def build_source_json_fields() -> list[Column]:
    """Return the six station columns in the source JSON format."""
    return [
        wrap_quotes(F.col(name)).alias(name) if name in TEXT_FIELDS else F.col(name)
        for name in FIELDS
    ]


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    type_names = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(map_values(spark_type, type_names), F.lit("number"))
