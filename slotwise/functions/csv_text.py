"""Parse individual CSV lines into typed columns by position, using Spark's built-in CSV parser."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from slotwise.functions.fields import named, expand_struct, with_column_evaluated_once
from slotwise.schema import STATION_SCHEMA

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
QUOTING = {"quote": '"', "escape": '"'}

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# The parser fails the whole task on a line with this many fields.
_PARSER_FIELD_LIMIT = 20480


def build_field_pattern(separator: str = ",") -> str:
    """Build a regex that matches one quoted or unquoted field."""
    return rf'(?>"(?:[^"]++|"")*+"(?=[{separator}]|\z)|[^{separator}]*+)'


def _build_leading_fields_pattern(count: int, separator: str = ",") -> str:
    field_pattern = build_field_pattern(separator)
    return rf"\A(?:{field_pattern}[{separator}]){{{count - 1}}}{field_pattern}"


def has_text(line: Column) -> Column:
    """Return whether a line contains anything besides spaces. Unreadable (null) lines return false, not null."""
    return line.isNotNull() & (F.trim(line) != "")


def is_data_row(line_no: Column, line: Column) -> Column:
    """Return whether a line is a non-blank data row. The first line is always treated as the header."""
    return (line_no != 1) & has_text(line)


def has_min_fields(line: Column, count: int, separator: str = ",") -> Column:
    """Return whether a line has at least ``count`` fields, including empty ones."""
    return F.coalesce(
        line.rlike(_build_leading_fields_pattern(count, separator)), F.lit(False)
    )


def build_partially_typed_schema(
    schema: StructType, names: Collection[str]
) -> StructType:
    """Return the schema with fields not in ``names`` typed as strings, so the parser skips converting them."""
    return StructType(
        [
            field if field.name in names else StructField(field.name, StringType())
            for field in schema
        ]
    )


def parse_csv(line: Column, schema: StructType = STATION_SCHEMA) -> Column:
    """Parse a line into a struct, ignoring extra fields. Only missing, empty or malformed fields become null."""
    may_overflow = (F.octet_length(line) >= _PARSER_FIELD_LIMIT - 1) & has_min_fields(
        line, len(schema)
    )
    truncated = F.when(
        may_overflow,
        F.regexp_extract(line, _build_leading_fields_pattern(len(schema)), 0),
    ).otherwise(line)
    # The parser strips a leading byte order mark (BOM), so prepend an extra one to preserve the original.
    extra_bom = F.when(line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK).otherwise("")
    return F.from_csv(F.concat(extra_bom, truncated), F.lit(schema.json()), QUOTING)


def decode_lines(
    df: DataFrame,
    schema: StructType = STATION_SCHEMA,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Parse the CSV text in the ``line`` column and add the selected fields (all by default) as columns."""
    fields = schema.names if fields is None else fields
    if len(fields) == 1 and isinstance(schema[fields[0]].dataType, IntegralType):
        return _decode_integer(df, schema, fields[0])
    parsed = df.select(
        "*",
        expand_struct(
            parse_csv(F.col("line"), build_partially_typed_schema(schema, fields))
        ),
    )
    return parsed.drop(*(name for name in schema.names if name not in fields))


def _decode_integer(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Extract one integer field, as the metrics need. Unquoted lines are split directly, at half the parser's cost."""
    line = F.col("line")
    position = schema.names.index(name)
    padded = F.concat(line, F.lit("," * position))
    raw_field = F.substring_index(F.substring_index(padded, ",", position + 1), ",", -1)
    text = F.when(
        line.contains('"'),
        parse_csv(line, build_partially_typed_schema(schema, ()))[name],
    ).otherwise(raw_field)
    digits = F.when(named(name).rlike(rf"\A{INTEGER_PATTERN}\z"), named(name))
    return with_column_evaluated_once(df, name, text).withColumn(
        name, digits.try_cast(schema[name].dataType)
    )
