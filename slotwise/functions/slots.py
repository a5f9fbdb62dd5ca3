"""Convert between file names, the ten-minute slots they encode, and hourly batches."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions.times import EPOCH, HOUR, floor_time, build_time_sequence

SLOT = timedelta(minutes=10)
SLOTS_PER_BATCH = HOUR // SLOT

# Slot files are named stations.YYYYmmddHHMM.csv. Raw files land under data/ and converted output goes under parquet/.
NAME_PREFIX = "stations."
CSV_SUFFIX = ".csv"
JSON_SUFFIX = ".json"
LANDED_PREFIX = "data/"
CONVERTED_PREFIX = "parquet/"
SUCCESS_MARKER = "_SUCCESS"

# Siblings of data/ and parquet/ in which jobs record which delivery of each file has been landed and converted.
MANIFEST_FOLDER = "manifest"
LEDGER_FOLDER = "loaded"

# Length of the YYYYmmddHHMM prefix that identifies a period at each grain.
STAMP_DIGITS = {"day": 8, "hour": 10, "slot": 12}

_NAME_BYTES = len(NAME_PREFIX) + STAMP_DIGITS["slot"] + len(CSV_SUFFIX)


def extract_file_name(path: Column) -> Column:
    """Return the part of a path after the last slash, which is empty for a directory marker."""
    return F.substring_index(path, "/", -1)


def is_csv(name: Column) -> Column:
    """Return whether a file name or object key ends in ``.csv`` (case-sensitive)."""
    return name.endswith(CSV_SUFFIX)


def is_json(name: Column) -> Column:
    """Return whether a file name or object key ends in ``.json`` (case-sensitive)."""
    return name.endswith(JSON_SUFFIX)


def build_landing_key(file_name: Column) -> Column:
    """Build a file's object key in the landing zone."""
    return F.concat(F.lit(LANDED_PREFIX), file_name)


def _parse_timestamp(stamp: Column) -> Column:
    """Parse a 12-character YYYYmmddHHMM string. Return null unless it is a valid timestamp in 1970 or later.

    The cast also accepts a sign and whitespace, but those leave too few digits to pass the year check.
    """
    number = stamp.try_cast("bigint")
    year, *rest = (
        F.call_function("div", number, F.lit(100**exponent))
        for exponent in (4, 3, 2, 1, 0)
    )
    return F.try_make_timestamp_ntz(
        F.when(year >= EPOCH.year, year), *(part % 100 for part in rest), F.lit(0)
    )


def extract_stamp(file_name: Column, grain: str = "slot") -> Column:
    """Extract the digits identifying the day, hour or slot from a valid slot file name."""
    return file_name.substr(len(NAME_PREFIX) + 1, STAMP_DIGITS[grain])


def parse_slot(file_name: Column) -> Column:
    """Parse the slot timestamp from a file name. Invalid names return null instead of raising."""
    matches_format = file_name.startswith(NAME_PREFIX) & file_name.endswith(
        f"0{CSV_SUFFIX}"
    )
    return _parse_timestamp(
        F.when(
            matches_format & (F.octet_length(file_name) == _NAME_BYTES),
            extract_stamp(file_name),
        )
    )


def format_stamp(timestamp: Column, grain: str = "slot") -> Column:
    """Format a timestamp as YYYYmmddHHMM, truncated to the given grain."""
    return F.translate(timestamp.cast("string"), "-: ", "").substr(
        1, STAMP_DIGITS[grain]
    )


def stamp_to_file_name(stamp: Column) -> Column:
    """Return the file name for a slot given as YYYYmmddHHMM."""
    return F.concat(F.lit(NAME_PREFIX), stamp, F.lit(CSV_SUFFIX))


def slot_to_file_name(slot: Column) -> Column:
    """Return the expected file name for a slot timestamp."""
    return stamp_to_file_name(format_stamp(slot))


def get_batch_start(slot: Column) -> Column:
    """Return the start of the hourly batch that contains a slot."""
    return floor_time(slot, HOUR)


def get_batch_slots(batch_start: Column) -> Column:
    """Return an array of the six slots in an hourly batch."""
    return build_time_sequence(batch_start, SLOTS_PER_BATCH, SLOT)


def parse_batch_start(date: Column, hour: Column) -> Column:
    """Parse a date (YYYYmmdd) and an hour (one or two digits) into a batch start time, or null if malformed."""
    well_formed = date.rlike(r"\A[0-9]{8}\z") & hour.rlike(r"\A[0-9]{1,2}\z")
    return _parse_timestamp(
        F.when(well_formed, F.concat(date, F.lpad(hour, 2, "0"), F.lit("00")))
    )
