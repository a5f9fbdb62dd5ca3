"""Table-level queries for the text operators. Each query takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.decontamination import detect_contamination
from slotwise.llm.frames import null_to_empty, read_texts
from slotwise.llm.language import fit_language_model, with_language
from slotwise.llm.main_text import fit_content_model, main_text
from slotwise.llm.mixing import Mixture, mix_sources
from slotwise.llm.quality import LINE_RULES, with_quality_metrics
from slotwise.llm.simhash import find_near_duplicate_groups
from slotwise.llm.substring_dedup import remove_spans, find_repeated_spans
from slotwise.llm.token_counts import get_max_prefix_length, with_token_counts
from slotwise.sources.tables import read_table

CONTEXT_TOKENS = 4096


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap in words, its matched items and a contamination flag."""
    report = detect_contamination(
        read_texts(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_cols = F.size("item_ids").cast("long").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return report.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal stats and a digest of the kept bytes."""
    documents = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    return remove_spans(documents, find_repeated_spans(documents)).select(
        "doc_id",
        (F.octet_length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_texts(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(documents.where(~F.col("held_out")))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages with article markup and on sample layouts."""
    pages = read_texts(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", main_text("html", fit_content_model(pages)).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, flagging those over the context limit with the character offset to truncate at."""
    documents = read_texts(spark, data_dir, "documents")
    sized_df = documents.select(
        "doc_id",
        "text",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    truncate_at = get_max_prefix_length(
        F.when(over_limit, F.col("token_steps")), F.lit(CONTEXT_TOKENS)
    )
    return with_token_counts(sized_df).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit.alias("over_limit"),
        truncate_at.alias("cut_at_char"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (Hamming distance up to 3)."""
    groups = find_near_duplicate_groups(
        read_texts(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and counts of what line cleaning would remove."""
    metrics_df = with_quality_metrics(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removed_line_cols = (
        F.col("removed_lines")[rule].alias(f"{rule}_lines") for rule in LINE_RULES
    )
    return metrics_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "lost_chars", *removed_line_cols
    )


def build_standard_mixture(documents: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the total word count, cycling source weights 5, 2 and 1, capped at two epochs each."""
    return mix_sources(documents, weights=(5, 2, 1), total_share=1.5, max_epochs=2)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document by the standard mixture, with its source's size and target."""
    mixture = build_standard_mixture(read_texts(spark, data_dir, "documents"))
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )
