"""Test that text tables are read with enough partitions to use all cores."""

import pytest

from slotwise.llm.frames import read_texts
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import documents, random_text

ROWS = [(doc_id, random_text(doc_id, 5)) for doc_id in range(500)]


@pytest.fixture
def cores(spark):
    if spark.sparkContext.defaultParallelism <= 2:
        pytest.skip("one file already keeps half of the cores busy")
    return spark.sparkContext.defaultParallelism


def write_and_read_texts(spark, data_dir, files):
    documents(spark, ROWS).repartition(files).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return read_texts(spark, str(data_dir), "documents")


def test_single_small_file_is_repartitioned_across_all_cores(spark, tmp_path, cores):
    df = write_and_read_texts(spark, tmp_path, files=1)
    assert df.selectExpr("spark_partition_id()").distinct().count() == cores
    assert_same_rows(df, ROWS)


def test_table_with_many_files_is_not_shuffled(spark, tmp_path, cores):
    assert "Exchange" not in get_physical_plan(
        write_and_read_texts(spark, tmp_path, files=cores)
    )


def test_file_with_many_splits_is_not_shuffled(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    assert "Exchange" not in get_physical_plan(
        write_and_read_texts(spark, tmp_path, files=1)
    )
