"""Build a training mixture from raw documents: language filtering, two deduplication passes, decontamination, mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. The first stage drops texts that are null, blank or contain no letters; in later
stages, the handling of such texts and of duplicate rows depends on the operator. Empty input yields an empty mixture.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.decontamination import drop_contaminated
from slotwise.llm.frames import WORD_PATTERN, frugal, read_texts
from slotwise.llm.language import (
    fit_language_model,
    has_letter,
    filter_by_language_score,
)
from slotwise.llm.mixing import with_texts
from slotwise.llm.queries import build_standard_mixture
from slotwise.llm.simhash import drop_near_duplicates
from slotwise.llm.substring_dedup import deduplicate_substrings
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.sources.tables import read_table, table_path
from slotwise.storage import join_path, new_work_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages, or almost entirely in two.

    If ``lang`` is null in every row, there is no training data and only texts without letters are dropped.
    """
    model = fit_language_model(docs)
    return (
        filter_by_language_score(docs, model)
        if model.languages
        else docs.where(has_letter(F.col("text")))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, drop texts with no words left and recompute ``n_chars``."""
    deduped = deduplicate_substrings(docs).where(F.col("text").rlike(WORD_PATTERN))
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the standard mixture's pieces with their texts. ``slot`` and ``offset`` define the training order."""
    return with_texts(build_standard_mixture(docs).pieces, docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory and reading it back."""
    return run_with_checkpoints(spark, sf_dir, new_work_folder(spark, "corpus"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the pipeline, checkpointing each stage under ``folder`` so a rerun resumes after the last committed stage.

    If any input file has changed, all stages are rerun in a different subdirectory.
    """
    checkpoint_root = join_path(
        folder, f"input-{_compute_input_fingerprint(spark, sf_dir)}"
    )
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = SnapshotTable(spark, join_path(checkpoint_root, name))
        if stage_table.current() is None:
            stage_df = stage(spark, docs, sf_dir)
            with stage_table.next_version() as version_path, frugal(spark):
                stage_df.write.parquet(version_path, compression="zstd")
        docs = stage_table.read()
    return docs


def _compute_input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    table_paths = [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    files = spark.read.load(table_paths, format="binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]
