"""Check per-source targets against exact rational arithmetic, and test the block schedule's invariants."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from slotwise.llm.mixing import find_golden_stride, mix_sources, with_texts
from slotwise.llm.queries import source_mixture, build_standard_mixture
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import random_text, stored_rows, with_conflicting_columns
from tests.tables import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def exact_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(result, rows):
    expected_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in result) == Counter(
        expected_sizes
    )
    source_sizes, sampled_words = Counter(), Counter()
    for row in result:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = exact_targets(source_sizes)
    for row in result:
        epochs = targets[row.source] / max(1, row.source_size)
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= math.ceil(epochs) * row.size
            <= 2 * row.size
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5


def test_edge_case_rows(spark, without_broadcasts):
    sources = ["hot", "hot", "B", "é", None, "😀", "ｚ"]
    rows = [
        (doc_id, random_text(doc_id, doc_id % 40), sources[doc_id % 7])
        for doc_id in [*range(200), 9, 9]
    ]
    rows += [
        (200, None, "blank"),
        (201, "", ""),
        (None, "no id", "B"),
        (202, random_text(0, 30_000), "long"),
    ]
    df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "size",
        "target",
        "origin",
        "count",
        "key",
    )
    mixture = build_standard_mixture(df)
    result = mixture.documents.collect()
    assert_meets_targets(result, rows)
    pieces = with_texts(mixture.pieces, df).collect()
    assert sum(len(piece.text.split()) for piece in pieces) == sum(
        row.taken for row in result
    )


def test_blocks_are_equal_sized_shuffled_and_evenly_scheduled_regardless_of_partitioning(
    spark,
):
    rows = [
        (doc_id, random_text(doc_id, 5 + doc_id % 50), "abcd"[doc_id % 4])
        for doc_id in range(800)
    ]
    df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    shares = {"a": 0.6, "b": 0.3, "c": 0.1}
    weights = F.create_map(*(F.lit(part) for pair in shares.items() for part in pair))[
        F.col("source")
    ]
    input_dfs = df, df.repartition(5)
    mixture, repartitioned_mixture = (
        mix_sources(input_df, weights, total_share=0.7, block_words=16)
        for input_df in input_dfs
    )
    assert_same_rows(mixture.pieces, repartitioned_mixture.pieces)

    pieces = sorted(
        with_texts(mixture.pieces, df).collect(),
        key=lambda piece: (piece.slot, piece.offset),
    )
    words_per_slot, source_by_slot = Counter(), {}
    for piece in pieces:
        assert piece.offset == words_per_slot[piece.slot]
        assert (
            piece.text.split()
            == rows[piece.doc_id][1].split()[piece.first_word :][: piece.n_words]
        )
        assert source_by_slot.setdefault(piece.slot, piece.source) == piece.source
        words_per_slot[piece.slot] += piece.n_words
    assert list(words_per_slot) == list(range(len(words_per_slot)))
    assert sum(n_words != 16 for n_words in words_per_slot.values()) <= len(shares)
    doc_ids = [piece.doc_id for piece in pieces if piece.source == "b"]
    assert doc_ids != sorted(doc_ids)

    running_counts = Counter()
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - share * (slot + 1)) < 4
            for name, share in shares.items()
        )
    assert "d" not in running_counts


@pytest.mark.parametrize(
    "slots", [1, 2, 6, 30_030, 10**6, 2**40, 614_889_782_588_491_410]
)
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(find_golden_stride(slots), slots) == 1


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_produces_no_pieces(spark, rows):
    mixture = build_standard_mixture(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert_same_rows(
        mixture.documents.select("size", "target", "taken"), [(0, 0.0, 0)] * len(rows)
    )
    assert mixture.pieces.isEmpty()


def test_query_meets_targets_on_sample_data(spark, sample_folder):
    result = source_mixture(spark, sample_folder)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))
    assert_meets_targets(
        result.collect(),
        stored_rows(sample_folder, "documents", "doc_id", "text", "source"),
    )
