"""Check SimHash near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from slotwise.llm.queries import simhash_groups
from slotwise.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
    find_tile_edges,
    build_candidate_tile_pairs,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.tables import make_df


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)),
        2,
    )


def close_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def brute_force(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = connected_components(distinct, close_pairs(distinct))
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def clustered_fingerprints():
    """Generate a dense cluster, a long chain, pairs just outside the Hamming radius, and unrelated fingerprints."""
    rng = random.Random(0)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    while len(chain) < 150:
        chain.append(flip_bits(chain[-1], 3))
    outliers = [rng.getrandbits(64) for _ in range(100)] + [0, 7, 2**64 - 1, 2**63 - 1]
    cluster = [flip_bits(centre, rng.randint(1, 7)) for _ in range(500)]
    return sorted(
        {
            to_signed_int64(value)
            for value in [
                *cluster,
                *chain,
                *outliers,
                *(flip_bits(value, 4) for value in outliers),
            ]
        }
    )


@pytest.mark.parametrize("tile_size", [8, 2048])
def test_tiling_preserves_connected_components(spark, tile_size):
    values = clustered_fingerprints()
    edges = find_spanning_edges(
        make_df(spark, "fingerprint bigint", zip(values)), tile_size=tile_size
    ).collect()
    assert connected_components(values, edges) == connected_components(
        values, close_pairs(values)
    )


@pytest.mark.parametrize("step", [1, 2])
def test_dense_tiles_preserve_components_with_fewer_edges_than_nodes(step):
    values = sorted({*clustered_fingerprints(), *range(600)})
    random.Random(0).shuffle(values)
    left = values[::step]
    right = values[step - 1 :: step]
    pairs = [(a, b) for a in left for b in right if ((a ^ b) % 2**64).bit_count() <= 3]
    edges = list(find_tile_edges(np.array(left), np.array(right), radius=3))
    assert len(edges) < len(left) + len(right) < len(pairs) / 5
    assert connected_components(values, edges) == connected_components(values, pairs)


def test_skewed_bucket_is_split_into_small_tiles_with_similar_popcounts(spark):
    pairs_df = build_candidate_tile_pairs(
        make_df(spark, "fingerprint bigint", zip(clustered_fingerprints())),
        radius=3,
        tile_size=16,
    )
    popcount_diff = F.abs(F.bit_count(F.col("one")[0]) - F.bit_count(F.col("other")[0]))
    max_tile_size, max_popcount_diff = pairs_df.agg(
        F.max(F.size("one")), F.max(popcount_diff)
    ).first()
    assert max_tile_size <= 32
    assert max_popcount_diff == 3


@pytest.mark.parametrize(("count", "masks"), [(10**6, 4), (10**10, 10), (10**12, 20)])
def test_any_three_bit_flips_leave_at_least_one_mask_unaffected(count, masks):
    bucket_masks = build_bucket_masks(count, radius=3, tile_size=2048)
    assert len(bucket_masks) == masks
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in bucket_masks)
        for bits in combinations(range(64), 3)
    )


def test_edge_case_rows(spark, without_broadcasts):
    long_text = random_text(0, 70_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "a b c d",
        "É\xa0x y",
        "é\xa0x y",
        long_text,
        long_text + " more",
        "one",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one two"), (None, "alone")]
    df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "row", "_shard"
    )
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in brute_force(rows)
    ]
    assert_same_rows(find_near_duplicate_groups(df), expected)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        list(zip({component_id for *_, component_id in expected})),
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third, fourth = (random_text(seed, 5_000) for seed in range(4))
    variants = (f"{fourth} {random_text(seed, 30)}" for seed in range(10, 60))
    near_duplicate = next(
        text
        for text in variants
        if 0 < (simhash(text) ^ simhash(fourth)).bit_count() <= 3
    )
    rows = [
        (1, first),
        (1, first),
        (None, first),
        (2, first),
        (2, second),
        (2, third),
        (None, fourth),
        (None, near_duplicate),
    ]
    deduped_rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "key", "leads", "place")
    ).collect()
    assert len(deduped_rows) == 4
    assert {(row.doc_id, row.text[:50]) for row in deduped_rows} == {
        (doc_id, text[:50])
        for doc_id, text in [(1, first), (2, second), (2, third), (None, fourth)]
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    groups = brute_force(stored_rows(sample_folder, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in groups
    ]
    assert_same_rows(simhash_groups(spark, sample_folder), expected)
