"""Check substring deduplication against a brute-force dictionary of all byte windows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotwise.llm.arrays import get_bytes_and_offsets
from slotwise.llm.queries import substring_removal
from slotwise.llm.substring_dedup import (
    PartitionConfig,
    SuffixIndex,
    deduplicate_substrings,
    remove_spans,
    find_repeated_spans,
)
from slotwise.llm.suffix_arrays import (
    TieredSuffixArrays,
    WindowConfig,
    concat_suffixes,
    packed,
    sample_suffixes,
    deserialize_suffixes,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.tables import make_df


def brute_force(rows, window=50):
    """Yield each row's ID, encoded text and removal mask (1 for each removed byte, 0 otherwise)."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(text) - window + 1):
            min_id_by_window.setdefault(text[start : start + window], doc_id)
    for doc_id, text in encoded:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[text[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        yield doc_id, text, removal_mask


def expected_cuts(rows):
    return [
        (
            doc_id,
            bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
            sum(removal_mask),
            [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\1+", removal_mask)
            ],
        )
        for doc_id, text, removal_mask in brute_force(rows)
    ]


def cuts(df, spans_df):
    return remove_spans(df, spans_df).select(
        "doc_id", "kept_bytes", "n_removed", "removed_spans"
    )


def sample_text_suffixes(doc_id, text, window_config):
    return sample_suffixes(
        *get_bytes_and_offsets(pa.array([text])), np.array([doc_id]), window_config
    )


def make_edge_case_rows():
    base = random_text(1, 80)
    boilerplate = random_text(2, 20)
    long_text = random_text(3, 30_000)
    texts = [
        base,
        base,
        base[:49],
        base[7:57],
        None,
        "",
        base[:30],
        base[30:60],
        long_text,
        "x" + long_text[60_000:70_000],
    ]
    texts += [
        "ab" * 200,
        "ba" * 70_000,
        "\0" * 50,
        "x" + "\0" * 49,
        "é" * 40,
        "ǩ" + "é" * 25 + "è",
        random_text(4, 30) * 3,
    ]
    texts += [
        f"{random_text(seed, 6)} {boilerplate} {random_text(-seed, 6)}"
        for seed in range(10, 160)
    ]
    rows = [
        *enumerate(texts, start=-3),
        (-2, base),
        (None, base),
        (2**63 - 1, boilerplate),
        (-(2**63), base[200:300]),
    ]
    return random.Random(0).sample(rows, len(rows))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(["a", "b", "\0", "aaaaa", "abab"]), max_size=30).map(
            "".join
        ),
        max_size=9,
    ),
    lengths=st.sampled_from(
        [WindowConfig(8, 8), WindowConfig(12, 8), WindowConfig(20, 9)]
    ),
    order=st.randoms(),
)
def test_tiered_suffix_arrays_match_brute_force_in_any_batch_order(
    texts, lengths, order
):
    suffix_arrays = TieredSuffixArrays(lengths)
    actual_masks = [bytearray(len(text)) for text in texts]
    for doc_id, text in order.sample(list(enumerate(texts)), len(texts)):
        for batch in sample_text_suffixes(doc_id, text, lengths):
            for span_doc_id, start, end in zip(*suffix_arrays.add(batch)):
                actual_masks[span_doc_id][start:end] = b"\1" * (end - start)
    assert actual_masks == [
        removal_mask
        for *_, removal_mask in brute_force(list(enumerate(texts)), lengths.window)
    ]


def test_levels_merge_like_a_binary_counter_without_storing_duplicates():
    suffix_arrays, [batch] = TieredSuffixArrays(WindowConfig()), sample_text_suffixes(
        0, random_text(0, 100), WindowConfig()
    )
    for count in range(1, 14):
        suffix_arrays.add(batch._replace(doc_id=batch.doc_id + count))
        assert sum(2**rank for rank in suffix_arrays.levels) == count
    assert sum(level.size for level in suffix_arrays.levels.values()) == batch.size


@pytest.mark.parametrize(
    "sizes",
    [
        PartitionConfig(),
        PartitionConfig(shard_suffixes=1500, batch_suffixes=200, fan_out=3),
    ],
)
def test_edge_case_rows_and_shared_boilerplate(spark, sizes):
    df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()),
        "ranges",
        "span_doc_id",
        "n_removed",
        "fields",
        "start",
    )
    assert_same_rows(
        cuts(df, find_repeated_spans(df, sizes=sizes)),
        expected_cuts(make_edge_case_rows()),
    )


def test_incremental_index_updates_match_full_run(spark, tmp_path):
    rows = make_edge_case_rows()
    index = SuffixIndex(spark, str(tmp_path))
    first, second, third = (
        index.add(documents(spark, rows[batch_id::3]), batch_id)
        for batch_id in range(3)
    )
    assert_same_rows(
        cuts(documents(spark, rows), first.union(second).union(third)),
        expected_cuts(rows),
    )
    assert_same_rows(index.levels().select("rank").distinct(), [(0,), (1,)])
    assert_same_rows(index.add(documents(spark, []), 1), second)


def test_deduplication_preserves_character_boundaries_and_columns(spark):
    rows = [(1, "é" * 40), (2, "ǩ" + "é" * 25 + "è"), (3, None)]
    df = with_conflicting_columns(documents(spark, rows), "kept_bytes", "row")
    deduped_df = deduplicate_substrings(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), [rows[0], (2, "ǩè"), rows[2]])
    assert get_physical_plan(deduped_df.where("text != ''")).count("remainders(") == 1


def test_null_ids_do_not_cause_partition_skew(spark, without_broadcasts, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = documents(
        spark,
        [(1, "some text"), *((None, random_text(seed, 5)) for seed in range(400))],
    )
    result = remove_spans(
        df, make_df(spark, "doc_id bigint, start int, end int", [(1, 0, 5)])
    )
    partition_stats = (
        result.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.sum("n_removed"))
        .collect()
    )
    assert max(stats.rows for stats in partition_stats) < 100
    assert sum(n_removed for *_, n_removed in partition_stats) == 5


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, n_removed, spans in expected_cuts(
            stored_rows(sample_folder, "documents", "doc_id", "text")
        )
    ]
    assert_same_rows(substring_removal(spark, sample_folder), expected)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1), st.text("ab\0é", min_size=60, max_size=90)
        ),
        min_size=1,
    ),
    lengths=st.sampled_from([WindowConfig(), WindowConfig(8, 8), WindowConfig(60, 8)]),
    removal_mask=st.integers(0, 2**53 - 1),
    chunk_size=st.integers(1, 9),
)
def test_suffix_serialization_round_trip(rows, lengths, removal_mask, chunk_size):
    suffixes = concat_suffixes(
        [batch for row in rows for batch in sample_text_suffixes(*row, lengths)]
    )
    suffixes.lose(slice(None, None, 2), suffixes.held[::2] & np.uint64(removal_mask))
    chunks = packed(suffixes, np.arange(0, suffixes.size, chunk_size), lengths)
    for expected, actual in zip(
        suffixes,
        concat_suffixes([deserialize_suffixes(chunk, lengths) for chunk in chunks]),
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)
