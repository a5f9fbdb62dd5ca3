"""Check quality metrics against plain Python, and line rules against hand-labelled synthetic examples."""

import random
import re
from collections import Counter

import pytest

from slotwise.llm.quality import (
    LINE_RULES,
    filter_and_clean_documents,
    with_quality_metrics,
)
from slotwise.llm.queries import document_quality
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text):
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_for_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "\n \n \n",
        "a " * 8,
        "a " * 9,
        "x\nx\n x\nx\r\n",
        "😀\xa0é <|>",
        random_text(0, 19),
        random_text(0, 20),
    ]
    texts += [
        f"{random_text(1, 9)} {random_text(2, n_filler_words)} {random_text(1, 9)}"
        for n_filler_words in (41, 42)
    ]
    texts += ["".join(rng.choices(["a ", "b ", "a\n"], k=60)) for _ in range(40)]
    texts += [random_text(3, 100_000) * 2, "same line\n" * 30_000, "x" * 1_000_000]
    rows = [*enumerate(texts), (4, texts[4]), (None, "a")]
    metrics_df = with_quality_metrics(
        with_conflicting_columns(
            documents(spark, rows), "n_words", "assessment", "kept"
        )
    )
    assert_same_rows(
        metrics_df.select(*METRIC_COLUMNS), [brute_force(*row) for row in rows]
    )
    assert with_quality_metrics(documents(spark, [])).collect() == []


def test_lines_trigger_expected_rules(spark):
    expected = {
        "The tide rose.": None,
        "“Did it?”\r": None,
        "潮が満ちた。": None,
        "NASA & ESA agreed on 5% of it.": None,
        f"{random_text(0, 10)}. {random_text(1, 5)}": None,
        f"{random_text(0, 40)} has a privacy policy.": None,
        "  ": None,
        "This site uses COOKIES.": "boilerplate",
        "Home | News | Contact us.": "navigation",
        "Home > Shop > Boats": "navigation",
        "buy$$$ now### today.": "symbols",
        "BUY IT RIGHT NOW!!": "shouting",
        "Read more": "punctuation",
    }
    result = with_quality_metrics(documents(spark, enumerate(expected))).collect()
    failed_rules = {
        row.text: next((rule for rule in LINE_RULES if row.removed_lines[rule]), None)
        for row in result
    }
    assert failed_rules == expected


@pytest.mark.parametrize(("excess", "is_kept"), [(0, True), (1, False)])
def test_drops_document_when_over_half_of_its_characters_are_removed(
    spark, excess, is_kept
):
    sentence = random_text(0, 30) + "."
    junk = "x" * (len(sentence.replace(" ", "")) + excess)
    clean_df = filter_and_clean_documents(
        with_conflicting_columns(
            documents(spark, [(1, f"{junk}\n{sentence}")]), "row", "kept"
        )
    )
    assert_same_rows(clean_df, [(1, sentence, "extra", "extra", "extra")] * is_kept)


def test_filter_computes_metrics_once_without_python_udfs_or_shuffles(
    spark, sample_folder
):
    plan = get_physical_plan(document_quality(spark, sample_folder).where("kept"))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("split(") == 1


def test_query_matches_labels_on_sample_data(spark, sample_folder):
    result = document_quality(spark, sample_folder).toArrow()
    rows = stored_rows(sample_folder, "documents", "doc_id", "text")
    assert_same_rows(result.select(METRIC_COLUMNS), [brute_force(*row) for row in rows])
    labels = dict(stored_rows(sample_folder, "labels", "doc_id", "quality"))
    eval_rows = [
        row
        for row in result.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) >= 0.98 * len(
        eval_rows
    )
