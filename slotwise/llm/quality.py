"""Quality filters that remove low-quality lines, then reject documents that had too much text removed.

All rules are row-level column expressions, so there is no shuffle and no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.frames import (
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    with_struct_fields,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
LINE_RULES = ("boilerplate", "navigation", "symbols", "shouting", "punctuation")

# Case-insensitive patterns for notices and other page boilerplate.
BOILERPLATE_PHRASES = (
    "accept (all )?cookies",
    "all rights reserved",
    "click here",
    "cookie (policy|settings)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the .{1,40} licen[cs]e",
    "(sign up for|subscribe to) our",
    "skip to (main )?content",
    "terms (and conditions|of service|of use)",
    "uses? cookies",
)

_SENTENCE_END_PATTERN = r"[.!?…。！？؟।:;][\"'”’»)\]]*\s*\z"
_MENU_SEPARATOR_PATTERN = r"[|›·•]| [>»] "
_REPEAT_WORDS = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality rules."""

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    min_words_per_separator: int = 5
    max_symbols_per_word: float = 0.5
    min_shouted_words: int = 4
    min_unpunctuated_words: int = 12

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_percent: int = 50


def get_first_failed_rule(
    line: Column, n_words: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return the name of the first rule that a non-blank line fails, or null if it passes them all.

    - ``boilerplate``: the line is short and contains a boilerplate phrase.
    - ``navigation``: it has two or more menu separators with few words between them.
    - ``symbols``: its symbol-to-word ratio is too high.
    - ``shouting``: it has several words and is all uppercase.
    - ``punctuation``: it lacks terminal punctuation, unless it is long and contains a sentence boundary.
    """
    boilerplate_pattern = "(?i)" + "|".join(thresholds.boilerplate_phrases or ["(?!)"])
    n_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN))
    is_uppercase = (
        (n_words >= thresholds.min_shouted_words)
        & ~line.rlike(r"[\p{Ll}\p{Lo}]")
        & line.rlike(r"\p{Lu}{2}")
    )
    is_prose = (n_words >= thresholds.min_unpunctuated_words) & line.rlike(r"[.!?] ")
    return (
        F.when(
            (n_words <= thresholds.max_boilerplate_words)
            & line.rlike(boilerplate_pattern),
            "boilerplate",
        )
        .when(
            n_separators
            >= F.greatest(F.lit(2), n_words / thresholds.min_words_per_separator),
            "navigation",
        )
        .when(
            F.regexp_count(line, F.lit(SYMBOL_PATTERN))
            > thresholds.max_symbols_per_word * n_words,
            "symbols",
        )
        .when(is_uppercase, "shouting")
        .when(~is_prose & ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
    )


def repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate 8-grams, including their first occurrences.

    A fast hash check rules out duplicates in most texts. For the rest, the n-grams themselves are sorted and compared.
    """
    starts = F.sequence(F.lit(1), F.size(words) - _REPEAT_WORDS + 1)
    ngram_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, _REPEAT_WORDS))
    )
    ngram_texts = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, _REPEAT_WORDS))
    )
    ngrams = F.arrays_zip(ngram_texts.alias("text"), starts.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(offsets: Column) -> Column:
        ngram_size = F.lit(_REPEAT_WORDS)
        return _sum_array(
            F.transform(
                offsets,
                lambda start, i: F.least(start - F.get(offsets, i - 1), ngram_size),
            )
        )

    may_have_duplicates = (F.size(words) > _REPEAT_WORDS) & (
        F.size(F.array_distinct(ngram_hashes)) <= F.size(words) - _REPEAT_WORDS
    )
    return F.when(
        may_have_duplicates,
        bind_once(
            bind_once(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)


def _sum_array(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def assessment(
    text: str | Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return a struct of metrics, ``clean_text`` and pass/fail flags. See ``with_quality_metrics`` for the fields."""
    text = null_to_empty(text)

    def evaluate_line(line: Column) -> Column:
        def build_line_struct(words: Column) -> Column:
            failure = F.when(
                F.size(words) > 0,
                get_first_failed_rule(line, F.size(words), thresholds),
            )
            return F.struct(
                line.alias("text"), words.alias("words"), failure.alias("failure")
            )

        return bind_once(
            F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0), build_line_struct
        )

    def count_word_chars(lines: Column) -> Column:
        return _sum_array(
            F.transform(lines, lambda line: F.length(F.concat_ws("", line["words"])))
        )

    def count_failures(lines: Column, rule: str) -> Column:
        return F.size(
            F.filter(lines["failure"], lambda failure: failure == rule)
        ).alias(rule)

    def compute_metrics(lines: Column) -> Column:
        non_blank_lines = F.filter(lines, lambda line: F.size(line["words"]) > 0)[
            "text"
        ]
        return F.struct(
            _sum_array(F.transform(lines, lambda line: F.size(line["words"]))).alias(
                "n_words"
            ),
            count_word_chars(lines).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)))
            .cast("long")
            .alias("n_dup_lines"),
            bind_once(F.flatten(lines["words"]), repeated_words).alias(
                "n_repeat_words"
            ),
            F.struct(*(count_failures(lines, rule) for rule in LINE_RULES)).alias(
                "removed_lines"
            ),
            count_word_chars(
                F.filter(lines, lambda line: line["failure"].isNotNull())
            ).alias("lost_chars"),
            F.array_join(
                F.filter(lines, lambda line: line["failure"].isNull())["text"], "\n"
            ).alias("clean_text"),
        )

    def with_quality_flags(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        base_failed = (n_words < thresholds.min_words) | (
            100 * n_repeated > thresholds.max_repeat_percent * n_words
        )
        exceeds_loss_limit = (
            100 * metrics["lost_chars"]
            > thresholds.max_lost_percent * metrics["word_chars"]
        )
        return metrics.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & ~exceeds_loss_limit
        )

    return bind_once(
        bind_once(F.transform(F.split(text, "\n"), evaluate_line), compute_metrics),
        with_quality_flags,
    )


def with_quality_metrics(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality columns computed from the full ``text``, replacing existing columns with the same names.

    - ``n_words`` (split on ASCII whitespace), ``word_chars`` (characters in those words) and ``n_symbols``.
    - ``n_dup_lines`` (non-blank duplicates of earlier lines) and ``n_repeat_words`` (words in duplicate 8-grams).
    - ``removed_lines`` (count per rule), ``lost_chars`` (word characters removed) and ``clean_text`` (remaining text).
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``kept``: the document passes the base checks and no more than ``max_lost_percent`` of it was removed.

    Null text is treated as empty, so its counts are 0 and it is rejected. Rows are evaluated independently, so
    duplicates get the same result.
    """
    return with_struct_fields(documents, assessment("text", thresholds))


def filter_and_clean_documents(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the documents that pass, with their original columns and with failed lines removed from ``text``."""
    passed_df = with_quality_metrics(
        documents.select("text", F.struct("*").alias("row")), thresholds
    ).where("kept")
    return passed_df.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")
