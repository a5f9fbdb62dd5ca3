"""File-level CSV quality checks: header drift, size mismatches, row counts and strict parsing."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from slotwise.functions.csv_text import (
    BYTE_ORDER_MARK,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    build_field_pattern,
    has_min_fields,
    is_data_row,
)
from slotwise.functions.fields import has_required_fields
from slotwise.schema import FIELDS, FILE_KEY, HEADER, STATION_SCHEMA
from slotwise.sources.drop import Drop
from slotwise.storage import checkpoint

_STRICT_NUMBER_PATTERNS = {
    IntegerType(): INTEGER_PATTERN,
    DoubleType(): f"{DECIMAL_PATTERN}|NaN",
}
_PARSE_ERRORS = [
    "too_few_fields",
    *(
        field.name
        for field in STATION_SCHEMA
        if field.dataType in _STRICT_NUMBER_PATTERNS
    ),
]


def parse_header_names(line: Column, separator: Column | str = ",") -> Column:
    """Split a header into trimmed, ASCII-lowercased names with the BOM removed. A null line yields an empty array."""
    without_bom = F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")
    lowercased = F.translate(
        without_bom, string.ascii_uppercase, string.ascii_lowercase
    )
    names = F.split(lowercased, F.concat(F.lit("["), F.lit(separator), F.lit("]")))
    return F.coalesce(
        F.transform(names, lambda name: F.trim(name)), F.array().cast("array<string>")
    )


def detect_header_drift(drop: Drop) -> DataFrame:
    """Return CSV files whose first line is not the expected header. Positional parsing could silently misread them."""
    expected = F.lit(list(FIELDS))
    names = F.col("names")
    drift = (
        F.when(names == expected, "cosmetic")
        .when(F.sort_array(names) == F.sort_array(expected), "reordered")
        .when(F.slice(names, 1, len(FIELDS)) == expected, "extended")
        .otherwise("unrecognized")
    )
    return (
        drop.lines.where((F.col("line_no") == 1) & ~F.col("line").eqNullSafe(HEADER))
        .join(drop.csv_files, "file_id")
        .withColumn("names", parse_header_names(F.col("line")))
        .select(
            *FILE_KEY,
            F.col("line").alias("header"),
            drift.alias("drift"),
            F.size(F.array_except(expected, names)).alias("names_missing"),
        )
    )


def check_strict_parsing(drop: Drop) -> DataFrame:
    """For each CSV file, report the first line that a fail-fast parser would reject, and the reason."""
    body_lines = drop.lines.where(F.col("line_no") != 1)
    error_line_no = F.when(F.col("problem_no").isNotNull(), F.col("line_no"))
    per_file = (
        body_lines.withColumn("problem_no", _parse_error_index(F.col("line")))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("checked"),
            F.min(error_line_no).alias("first_bad_line"),
            F.min_by("problem_no", error_line_no).alias("problem_no"),
        )
    )
    results = checkpoint(
        drop.csv_files.select("file_id", *FILE_KEY).join(per_file, "file_id", "left")
    )

    # Line numbers may have gaps, so count the accepted lines explicitly. This pass does not read the line text.
    first_errors = results.where(F.col("first_bad_line").isNotNull()).select(
        "file_id", "first_bad_line"
    )
    accepted_counts = (
        drop.attach(body_lines.select("file_id", "line_no"), first_errors)
        .groupBy("file_id")
        .agg(
            F.count_if(F.col("line_no") < F.col("first_bad_line")).alias("before_stop")
        )
    )
    return results.join(accepted_counts, "file_id", "left").select(
        *FILE_KEY,
        F.col("first_bad_line").isNull().alias("passed"),
        "first_bad_line",
        F.get(F.lit(_PARSE_ERRORS), F.col("problem_no")).alias("problem"),
        F.coalesce("before_stop", "checked", F.lit(0)).alias("rows_accepted"),
    )


def _parse_error_index(line: Column) -> Column:
    """Return an index into ``_PARSE_ERRORS``, or null for a valid line (the common case, needing one regex match)."""

    def strict_field_pattern(field: StructField) -> str:
        if field.dataType not in _STRICT_NUMBER_PATTERNS:
            return build_field_pattern()
        number_pattern = f" *+(?:{_STRICT_NUMBER_PATTERNS[field.dataType]}) *+"
        return f'(?:{number_pattern}|"{number_pattern}")'

    def is_valid_through(name: str) -> Column:
        prefix_pattern = ",".join(
            map(strict_field_pattern, STATION_SCHEMA[: FIELDS.index(name) + 1])
        )
        return line.rlike(rf"\A{prefix_pattern}(?:,|\z)")

    error_index = F.when(is_valid_through(FIELDS[-1]), None).when(
        ~has_min_fields(line, len(FIELDS)), 0
    )
    for index, name in enumerate(_PARSE_ERRORS[1:], start=1):
        error_index = error_index.when(~is_valid_through(name), index)
    return error_index


def find_size_mismatches(drop: Drop) -> DataFrame:
    """Return deliveries whose content cannot match the listed size, regardless of line endings.

    ``longer_than_listed`` means the file was still being written when it was listed. ``shorter_than_listed`` means
    data was lost in transit; it is not reported for files with an unreadable line, whose length is unknown.
    """
    line_count = F.col("line_count")
    text_bytes = F.col("text_bytes")
    listed_bytes = F.col("size_bytes")
    totals = drop.lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.count("line").alias("readable"),
        F.sum(F.octet_length("line")).alias("text_bytes"),
    )
    # A line terminator is at most two bytes, and the last line may not have one.
    is_longer = listed_bytes < text_bytes + line_count - 1
    is_shorter = (listed_bytes > text_bytes + 2 * line_count) & (
        F.col("readable") == line_count
    )
    finding = F.when(is_longer, "longer_than_listed").otherwise("shorter_than_listed")
    return (
        drop.deliveries.join(totals, "file_id", "left")
        .fillna(0, ["line_count", "readable", "text_bytes"])
        .where(is_longer | is_shorter)
        .select(
            "file_id",
            *FILE_KEY,
            "size_bytes",
            "line_count",
            "text_bytes",
            finding.alias("finding"),
        )
    )


def summarize_file_quality(drop: Drop) -> DataFrame:
    """Count lines, rows, invalid rows, distinct ids and duplicates per CSV file, and derive an overall ``state``.

    Aggregates in three stages (by values, by id, by file) so that no task collects all rows of a file or station.
    """
    row_text = F.when(is_data_row(F.col("line_no"), F.col("line")), F.col("line"))
    lines = drop.parse(drop.lines.select("file_id", row_text.alias("line")))
    occurrences = F.col("copies")
    per_station = (
        lines.groupBy("file_id", *FIELDS)
        .agg(F.count("*").alias("line_count"), F.count("line").alias("copies"))
        .groupBy("file_id", "id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(occurrences).alias("csv_rows"),
            F.sum(F.when(~has_required_fields(), occurrences)).alias("invalid_rows"),
            F.sum(F.when(has_required_fields(), occurrences - 1)).alias(
                "repeated_rows"
            ),
        )
        .withColumn("distinct_ids", F.col("id").isNotNull().cast("int"))
    )
    count_columns = [
        "line_count",
        "csv_rows",
        "invalid_rows",
        "distinct_ids",
        "repeated_rows",
    ]
    per_file = per_station.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    state = (
        F.when(F.col("line_count") == 0, "empty")
        .when(F.col("csv_rows") == 0, "no_rows")
        .when(F.col("invalid_rows") + F.col("repeated_rows") == 0, "clean")
        .otherwise("dirty")
    )
    file_stats = drop.csv_files.join(per_file, "file_id", "left").fillna(
        0, count_columns
    )
    return file_stats.select(*FILE_KEY, *count_columns, state.alias("state"))
