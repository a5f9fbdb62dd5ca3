"""Detect the dialect of each CSV file and parse the file with it.

The separator is the one that splits the most lines into six fields. Column order comes from the header if it names the
fields, and is otherwise inferred from each column's value type. The decimal mark is the one that most numbers use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from slotwise.functions.csv_text import (
    BYTE_ORDER_MARK,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    build_field_pattern,
    has_min_fields,
    has_text,
)
from slotwise.functions.fields import has_required_fields, map_values
from slotwise.functions.geo import MAX_ELEVATION_METRES
from slotwise.operators.file_checks import parse_header_names
from slotwise.relational.lookup import lookup_join
from slotwise.schema import FIELDS, FILE_KEY, HEADER, STATION_SCHEMA
from slotwise.sources.drop import Drop
from slotwise.storage import checkpoint

# In order of preference: the declared separator wins a tie.
SEPARATORS = (",", ";", "\t", "|")

# Alternative header names for the declared fields.
COLUMN_ALIASES = {
    "station_id": "id",
    "station": "name",
    "station_name": "name",
    "longitude": "lon",
    "lng": "lon",
    "latitude": "lat",
    "altitude": "elevation",
    "height": "elevation",
}

DIALECT_COLUMNS = ("separator", "has_header", "column_order", "decimal_mark")

_DECLARED_POSITIONS = list(range(len(FIELDS)))
_DECIMAL_COMMA_PATTERN = r'[";\t|] *+[+-]?[0-9]++,[0-9]++°? *+(?:[";\t|]|\z)'
_UNIT_SUFFIX_PATTERN = r" *+(?:°|m)? *+\z"


def detect_dialects(drop: Drop) -> DataFrame:
    """Return the dialect of each CSV file that the declared layout would parse incorrectly.

    ``positions`` holds the zero-based column index of each declared field, or null if the file lacks it.
    """
    candidates_df = checkpoint(_find_candidate_files(drop))
    header_names = F.transform(
        parse_header_names(F.col("first_line"), F.col("separator")),
        lambda name: _normalize_column_name(F.btrim(name, F.lit('" '))),
    )
    header_positions = F.array(
        *(
            F.nullif(F.array_position("names", field), F.lit(0)).cast("int") - 1
            for field in FIELDS
        )
    )
    headers_df = candidates_df.withColumn("names", header_names).withColumn(
        "has_header",
        F.size(F.array_intersect("names", F.lit(list(FIELDS)))) > len(FIELDS) // 2,
    )
    inferred_positions_df = _infer_field_positions(
        drop, headers_df.where(~F.col("has_header")).select("file_id", "separator")
    )
    positions = F.when(F.col("has_header"), header_positions).otherwise(
        F.coalesce("by_values", F.lit(_DECLARED_POSITIONS))
    )
    sorted_fields = F.array_sort(
        F.arrays_zip(F.col("positions"), F.lit(list(FIELDS)).alias("field"))
    )
    present_fields = F.filter(
        sorted_fields, lambda column: column["positions"].isNotNull()
    )
    differs_from_declared = (
        (F.col("separator") != SEPARATORS[0])
        | (F.col("decimal_mark") != ".")
        | (F.col("positions") != F.lit(_DECLARED_POSITIONS))
        | F.col("starts_with_row")
    )
    return (
        headers_df.join(inferred_positions_df, "file_id", "left")
        .fillna({"starts_with_row": False})
        .withColumn("positions", positions)
        .withColumn("column_order", F.array_join(present_fields["field"], ","))
        .where(differs_from_declared)
        .select("file_id", *FILE_KEY, *DIALECT_COLUMNS, "positions", "starts_with_row")
    )


def recover_rows(drop: Drop, dialects_df: DataFrame) -> DataFrame:
    """Parse each given file with its detected dialect. Rows with all six fields are flagged as ``recovered``."""
    lines_df = _with_cells(drop, dialects_df).where(
        (F.col("line_no") != 1) | F.col("starts_with_row")
    )
    parsers = {IntegerType(): _parse_integer, DoubleType(): _parse_decimal}
    fields = (
        parsers.get(field.dataType, _parse_text)(
            F.get("cells", F.col("positions")[index])
        ).alias(field.name)
        for index, field in enumerate(STATION_SCHEMA)
    )
    return lines_df.select(*FILE_KEY, "line_no", *DIALECT_COLUMNS, *fields).withColumn(
        "recovered", has_required_fields()
    )


def _find_candidate_files(drop: Drop) -> DataFrame:
    """Find the few files that need full dialect detection, in one cheap pass over all lines."""
    line = F.col("line")
    match_counts = F.array(
        *(F.count_if(_splits_into_fields(line, separator)) for separator in SEPARATORS)
    )
    best_separator = F.get(
        F.lit(list(SEPARATORS)),
        F.array_position(match_counts, F.array_max(match_counts)).cast("int") - 1,
    )
    uses_decimal_comma = F.count_if(
        line.rlike(_DECIMAL_COMMA_PATTERN)
    ) * 2 > F.count_if(F.col("line_no") != 1)
    layouts_df = (
        drop.lines.where(has_text(line))
        .groupBy("file_id")
        .agg(
            best_separator.alias("separator"),
            F.when(uses_decimal_comma, ",").otherwise(".").alias("decimal_mark"),
        )
    )
    first_lines_df = drop.lines.where(F.col("line_no") == 1).select(
        "file_id", line.alias("first_line")
    )
    matches_declared = (
        F.col("first_line").eqNullSafe(HEADER)
        & (F.col("separator") == SEPARATORS[0])
        & (F.col("decimal_mark") == ".")
    )
    candidates_df = layouts_df.join(first_lines_df, "file_id", "left").where(
        ~matches_declared
    )
    return candidates_df.join(drop.csv_files.select("file_id", *FILE_KEY), "file_id")


def _splits_into_fields(line: Column, separator: str) -> Column:
    """Check whether a line splits into at least six fields. Only quoted lines with enough separators need the regex."""
    has_enough_separators = F.substring_index(line, separator, len(FIELDS) - 1) != line
    return (
        line.contains(separator)
        & has_enough_separators
        & (~line.contains('"') | has_min_fields(line, len(FIELDS), separator))
    )


def _normalize_column_name(name: Column) -> Column:
    return F.coalesce(map_values(name, COLUMN_ALIASES), name)


def _with_cells(drop: Drop, files_df: DataFrame) -> DataFrame:
    """Return the lines of the given files, split on each file's ``separator`` into unquoted ``cells``."""
    patterns = {
        separator: f"[{separator}]({build_field_pattern(separator)})"
        for separator in SEPARATORS
    }
    text = F.concat("separator", F.regexp_replace("line", rf"\A{BYTE_ORDER_MARK}", ""))
    raw_cells = F.regexp_extract_all(text, map_values(F.col("separator"), patterns))

    def unquote(cell: Column) -> Column:
        inner = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"') & cell.endswith('"'), inner).otherwise(cell)

    non_blank_df = drop.lines.where(has_text(F.col("line")))
    lines_df = lookup_join(
        non_blank_df,
        files_df,
        ["file_id"],
        spread_by=["line_no"],
        census=drop.lines,
        selective=True,
    )
    return lines_df.withColumn("cells", F.transform(raw_cells, unquote))


def _infer_field_positions(drop: Drop, files_df: DataFrame) -> DataFrame:
    """Infer the positions of the six fields from the column types: two integer, two decimal and two text columns.

    If a type has more than two columns, row numbers and lower-case words, such as a state, get the lowest priority.
    Each pair is assigned in the declared order, unless its second column is too large for an elevation or a latitude.
    Files whose columns do not match these types get null positions.
    """
    cell = F.col("cell")
    is_decimal = _parse_decimal(cell).isNotNull() & cell.rlike("[.,][0-9]*[1-9]")
    is_integer = _parse_decimal(cell).isNotNull() & ~is_decimal
    # Blank and duplicate lines can make a row number lag behind the line number.
    is_row_number = _parse_decimal(cell).between(
        0.8 * F.col("line_no") - 2, F.col("line_no")
    )
    is_lowercase_word = cell.rlike(r"\A[a-z_]*+\z")
    inferred_type = (
        F.when(F.count_if(is_decimal) * 2 > F.count("*"), "decimal")
        .when(F.count_if(is_integer | is_decimal) * 2 > F.count("*"), "integer")
        .otherwise("text")
    )
    column_stats_df = (
        _with_cells(drop, files_df)
        .where(F.size("cells") >= len(FIELDS))
        .select("file_id", "line_no", F.posexplode("cells").alias("position", "cell"))
        .groupBy("file_id", "position")
        .agg(
            inferred_type.alias("kind"),
            (
                F.count_if(
                    F.when(is_integer, is_row_number).otherwise(is_lowercase_word)
                )
                * 2
                > F.count("*")
            ).alias("is_extra"),
            F.percentile_approx(F.abs(_parse_decimal(cell)), 0.5, 100).alias(
                "magnitude"
            ),
            F.bool_or((F.col("line_no") == 1) & (is_integer | is_decimal)).alias(
                "number_in_first_line"
            ),
        )
    )
    file_stats_df = column_stats_df.groupBy("file_id").agg(
        F.array_sort(
            F.collect_list(F.struct("is_extra", "position", "kind", "magnitude"))
        ).alias("columns"),
        F.bool_or("number_in_first_line").alias("starts_with_row"),
    )

    def select_column_pair(column_type: str) -> tuple[Column, Column]:
        top_candidates = F.slice(
            F.filter("columns", lambda column: column["kind"] == column_type), 1, 2
        )
        sorted_candidates = F.array_sort(
            F.transform(top_candidates, lambda column: column.dropFields("is_extra"))
        )
        return F.get(sorted_candidates, 0), F.get(sorted_candidates, 1)

    def order_pair(
        first: Column, second: Column, swap: Column
    ) -> tuple[Column, Column]:
        return F.when(swap, second).otherwise(first), F.when(swap, first).otherwise(
            second
        )

    integers, decimals, (name, address) = (
        select_column_pair("integer"),
        select_column_pair("decimal"),
        select_column_pair("text"),
    )
    second_is_id = (
        integers[1]["magnitude"] > integers[0]["magnitude"] + MAX_ELEVATION_METRES
    )
    station_id, elevation = order_pair(*integers, swap=second_is_id)
    lon, lat = order_pair(*decimals, swap=decimals[1]["magnitude"] > 90)
    inferred_positions = F.array(station_id, name, address, lon, lat, elevation)[
        "position"
    ]
    is_complete = F.size(F.array_compact(inferred_positions)) == len(FIELDS)
    return file_stats_df.select(
        "file_id",
        F.when(is_complete, inferred_positions).alias("by_values"),
        "starts_with_row",
    )


def _parse_text(cell: Column) -> Column:
    return F.when(cell != "", cell)


def _parse_decimal(cell: Column) -> Column:
    """Parse a number with either decimal mark, allowing padding and a unit suffix."""
    return F.regexp_extract(
        F.translate(cell, ",", "."),
        rf"\A *+({DECIMAL_PATTERN}|NaN){_UNIT_SUFFIX_PATTERN}",
        1,
    ).try_cast("double")


def _parse_integer(cell: Column) -> Column:
    """Parse an integer, allowing padding, thousands separators, a zero fraction and a unit suffix."""
    normalized = F.when(
        F.col("decimal_mark") == ",", F.translate(cell, ",.", ".,")
    ).otherwise(cell)
    ungrouped = F.regexp_replace(normalized, r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", "")
    return F.regexp_extract(
        ungrouped, rf"\A *+({INTEGER_PATTERN})(?:\.0*+)?{_UNIT_SUFFIX_PATTERN}", 1
    ).try_cast("int")
