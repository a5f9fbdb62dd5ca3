"""Check prefix token counts against encoding every prefix with the tokenizer library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotwise.llm import token_counts
from slotwise.llm.frames import read_vocabulary_bytes
from slotwise.llm.queries import document_token_counts
from slotwise.llm.token_counts import (
    PrefixCounter,
    decode_prefix_counts,
    count_prefix_tokens,
    truncate_to_token_budget,
    with_token_counts,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
)

FRAGMENTS = [" ", "  ", " " * 17, "▁", "\n", "\r", "\t", "\0", "</s>", "<0x41>"]
FRAGMENTS += ["the", "ing", "a", "=", "====", "é", "😀", "語"]


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(read_vocabulary_bytes(token_counts.DEFAULT_MODEL))


def encoded_counts(counter, text):
    return [len(counter.tokenizer.encode(text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    )
)
def test_prefix_counts_match_tokenizer(counter, text):
    assert decode_prefix_counts(counter.steps(text)).tolist() == encoded_counts(
        counter, text
    )


def test_prefix_counts_match_tokenizer_with_concatenated_pieces_and_full_cache(
    counter, monkeypatch
):
    monkeypatch.setattr(token_counts, "_REMEMBERED_ENTRIES", 50)
    pieces = list(counter.ids)
    for start in range(0, 4000, 8):
        text = "".join(pieces[start::4000])
        assert decode_prefix_counts(counter.steps(text)).tolist() == encoded_counts(
            counter, text
        )


def test_truncation_keeps_longest_prefix_when_counts_are_not_monotonic(spark, counter):
    text = "Unbelievably, international understanding improved"
    counts = encoded_counts(counter, text)
    assert counts != sorted(counts)
    counts_df = with_token_counts(documents(spark, [(1, text), (2, None)])).cache()
    for budget in (0, 6, 100):
        length = max(end for end, count in enumerate(counts) if count <= budget)
        expected = [(text[:length], counts[length]), (None, 0)]
        assert_same_rows(
            truncate_to_token_budget(counts_df, budget).select("text", "n_tokens"),
            expected,
        )
    prefix_count_cols = (
        count_prefix_tokens("token_steps", F.lit(length).cast("int"))
        for length in (20, 1000, None)
    )
    assert_same_rows(
        counts_df.select(*prefix_count_cols),
        [(counts[20], counts[-1], None), (0, 0, None)],
    )
    counts_df.unpersist()


def test_edge_case_rows(spark, counter):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (3, " "),
        (None, "<s>"),
        (4, "a" * 50_000),
        (5, random_text(0, 20_000)),
    ]
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, rows), "n_tokens", "fields")
    )
    expected = [
        (doc_id, len(counter.tokenizer.encode(text or "")), "extra")
        for doc_id, text in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens", "fields"), expected)
    assert with_token_counts(documents(spark, [])).collect() == []


def test_query_matches_tokenizer_on_sample_data(spark, sample_folder, counter):
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := len(counter.tokenizer.encode(text)),
            count > 4096,
        )
        for doc_id, text in stored_rows(sample_folder, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        document_token_counts(spark, sample_folder).drop("cut_at_char"), expected
    )
