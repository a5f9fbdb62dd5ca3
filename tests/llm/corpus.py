"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(2)


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns, plus one with a dotted name."""
    return df.withColumns({name: F.lit("extra") for name in (*col_names, "a.b")})


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def stored_rows(data_dir: str, table: str, *col_names: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(col_names))
            .to_pydict()
            .values()
        )
    )
