"""DataFrame and column helpers shared by the text operators."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.fields import with_column_evaluated_once
from slotwise.relational.lookup import lookup_join
from slotwise.session import get_size_setting_bytes
from slotwise.sources.tables import read_table, table_path
from slotwise.storage import get_size_bytes, new_work_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_RESOURCE_SPARK_CONF = {
    # Delete shuffle files when their action ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small, since the JVM and Python hold several copies of each.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table whose rows are much more expensive to process than to scan.

    A scan cannot split a row group, so a table with few files may leave most cores idle. Repartition only in that case.
    """
    df = read_table(spark, folder, name)
    cores = spark.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) >= cores:
        return df
    estimated_splits = get_size_bytes(
        spark, table_path(folder, name)
    ) / get_size_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return df if 2 * estimated_splits >= cores else df.repartition(cores)


def null_to_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Evaluate an expensive struct once and add its fields as columns, replacing any with the same names."""
    temp_name = get_unused_column_name(df, "fields")
    with_struct = with_column_evaluated_once(df, temp_name, struct_column)
    return with_struct.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join the documents on ``doc_id``. No text is shuffled if the measured size of ``exclusions`` is small."""
    packed = documents.select("doc_id", F.struct("*").alias("row"))
    filtered = lookup_join(
        packed,
        exclusions.select("doc_id"),
        ["doc_id"],
        spread_by=["row.text"],
        how="left_anti",
    )
    return filtered.select("row.*")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back. Far smaller than a checkpoint."""
    folder = new_work_folder(df.sparkSession, purpose)
    with frugal(df.sparkSession):
        df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce disk and memory usage without affecting results."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SPARK_CONF}
    try:
        for name, value in _LOW_RESOURCE_SPARK_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def read_vocabulary_bytes(path: str) -> bytes:
    """Read a tokenizer file so it can be shipped with tasks. Relative paths resolve against ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), "rb") as file:
        return file.read()
