"""Helpers for building small input tables in tests."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slotwise.schema import HEADER, TABLES

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Delivery(NamedTuple):
    name: str
    lines: Sequence[str | None] = ()
    at: datetime = datetime(2024, 2, 28, 13)
    feed: int = 1


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write every input table to the folder as Parquet. Tables not given in ``rows`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def add_part_file(folder: Path, name: str, rows: Iterable[tuple]) -> None:
    """Append a Parquet part file to a table directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLES[name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def build_drop_tables(deliveries: Iterable[Delivery]) -> dict[str, list[tuple]]:
    """Build the ``drop_files`` and ``drop_lines`` rows, assigning file IDs from 1 in input order."""
    files, lines = [], []
    for file_id, delivery in enumerate(deliveries, start=1):
        size_bytes = sum(len((line or "").encode()) + 1 for line in delivery.lines)
        files.append(
            (file_id, delivery.feed, f"csv/{delivery.name}", size_bytes, delivery.at)
        )
        lines += [
            (file_id, line_no, line)
            for line_no, line in enumerate(delivery.lines, start=1)
        ]
    return {"drop_files": files, "drop_lines": lines}


def write_drop(
    folder: Path, *deliveries: Delivery, **other_tables: Iterable[tuple]
) -> str:
    return write_tables(folder, **build_drop_tables(deliveries), **other_tables)


def slot_filename(hour: int, minute: int = 0, day: int = 28) -> str:
    return f"stations.202402{day:02d}{hour:02d}{minute:02d}.csv"


def lines_with_elevations(*elevations: object) -> list[str]:
    """Return a CSV header followed by one station line per elevation."""
    return [
        HEADER,
        *(
            f"{station_id},Mast,Hill Road,1.5,2.5,{value}"
            for station_id, value in enumerate(elevations, start=1)
        ),
    ]


def list_data_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("part-*") if path.is_file()}
