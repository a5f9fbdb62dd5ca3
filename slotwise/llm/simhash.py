"""Near-duplicate detection with SimHash (Charikar, 2002), using exact comparison of fingerprint tiles.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. They are then bucketed by bit blocks. Any
two within the Hamming radius match on some combination of blocks (Manku, Jain and Das Sarma, 2007), so no edge is
missed. Each bucket is split by popcount into tiles of bounded size. Tile pairs whose popcounts differ by more than the
radius cannot contain an edge and are pruned; the rest are distributed across the cluster and compared with NumPy.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.fields import with_column_evaluated_once
from slotwise.llm.frames import null_to_empty, exclude_documents
from slotwise.relational.components import connected_components
from slotwise.relational.lookup import lookup_join
from slotwise.storage import checkpoint

_SEED = 42
# Number of possible popcounts (0 to 64).
_COUNTS = 65
_SHINGLES_PER_BATCH = 2**15
_COMPARISONS_PER_BATCH = 2**18
_MAX_UNION_FIND_NODES = 2**18
_MAX_MATCHED_BLOCKS = 3


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's shingles, including repeated ones, as a signed long.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with too few words is a single shingle. A bit
    is 1 if it is set in the XXH64 of more than half the shingles, so ties give 0, as do null and blank texts.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(x.as_py(), shingle_words)
                for x in texts.cast(pa.large_binary())
            ],
            pa.int64(),
        )

    return simhash(null_to_empty(text))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row. The component ID is the smallest ``doc_id``
    reachable through fingerprints within Hamming distance ``radius`` of each other.

    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows are preserved. A row with
    a null ID can connect other rows but never supplies their component ID. Other columns are ignored.
    """
    return _assign_duplicate_groups(documents, shingle_words, radius, tile_size).drop(
        "leads"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 2048
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the smallest ID, nulls last.

    Duplicate rows collapse to one. Rows that share an ID are grouped by their own texts. Ties are broken by hash.
    """
    groups = _assign_duplicate_groups(documents, shingle_words, radius, tile_size)
    by_id = groups.groupBy("doc_id").agg(
        (F.count("doc_id") == 1).alias("is_unique"), F.bool_or("leads").alias("leads")
    )
    excluded_ids = checkpoint(by_id.where("not (is_unique and leads)"))
    deduped_df = exclude_documents(
        documents.where(F.col("doc_id").isNotNull()), excluded_ids
    )

    join_key = F.struct("doc_id").alias("key")
    ambiguous_keys = excluded_ids.where("leads").select(join_key)
    if ambiguous_keys.isEmpty():
        return deduped_df
    # A null or duplicate ID does not identify a single row, so recompute fingerprints for those rows only.
    keyed_df = documents.select(join_key, F.struct("*").alias("row"))
    candidates = lookup_join(
        keyed_df,
        ambiguous_keys,
        ["key"],
        spread_by=["row.text"],
        how="left_semi",
        selective=True,
    )
    hashed_df = with_column_evaluated_once(
        candidates, "fingerprint", fingerprint("row.text", shingle_words)
    )
    dedup_window = Window.partitionBy("key", "fingerprint").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    distinct_df = hashed_df.withColumn(
        "place", F.row_number().over(dedup_window)
    ).where("place = 1")
    representatives = groups.where("leads").select(join_key, "fingerprint").distinct()
    return deduped_df.union(
        distinct_df.join(representatives, ["key", "fingerprint"]).select("row.*")
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Assign groups and flag representatives in ``leads``: smallest ID (nulls last), then smallest fingerprint."""
    hashed_df = checkpoint(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    nodes = hashed_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = checkpoint(nodes)
    components = connected_components(
        find_spanning_edges(nodes.select("fingerprint"), radius, tile_size)
    )

    members = checkpoint(
        components.withColumnRenamed("node", "fingerprint").join(nodes, "fingerprint")
    )
    sort_key = F.struct(
        F.col("first_id").isNull().alias("unnamed"),
        "first_id",
        F.col("fingerprint").alias("leader"),
    )
    labels = members.groupBy("component").agg(F.min(sort_key).alias("claim"))
    labeled_df = lookup_join(
        members, labels, ["component"], spread_by=["fingerprint"]
    ).select("fingerprint", "claim")
    # Most documents are singletons whose component ID is their own ID, so leave them out of the lookup table.
    dup_df = labeled_df.union(
        nodes.where(F.col("copies") > 1).select("fingerprint", sort_key)
    )
    groups = dup_df.groupBy("fingerprint").agg(
        *(F.min("claim")[name].alias(name) for name in ("first_id", "leader"))
    )
    joined_df = lookup_join(
        hashed_df, groups, ["fingerprint"], spread_by=["doc_id"], how="left"
    )
    component_id = F.coalesce("first_id", "doc_id")
    is_leader = F.col("doc_id").eqNullSafe(component_id) & (
        F.col("fingerprint") == F.coalesce("leader", "fingerprint")
    )
    return joined_df.select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        is_leader.alias("leads"),
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int = 3, tile_size: int = 2048
) -> DataFrame:
    """Return edges ``a``, ``b`` that give distinct fingerprints the same components as all pairs within the radius.

    Each task emits a spanning forest of its matches, so a dense group never expands to all its pairs. A retried task
    may emit a different forest, so the output is checkpointed in full before any of it is shuffled.
    """

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        union_find = _UnionFind()
        for batch in batches:
            for left, right in zip(
                _iter_numpy_arrays(batch["one"]), _iter_numpy_arrays(batch["other"])
            ):
                for a, b in find_tile_edges(left, right, radius):
                    union_find.join(a, b)
                if len(union_find.parents) > _MAX_UNION_FIND_NODES:
                    yield union_find.take_links()
        yield union_find.take_links()

    return checkpoint(
        build_candidate_tile_pairs(fingerprints, radius, tile_size).mapInArrow(
            compare_tiles, "a long, b long"
        )
    )


def build_bucket_masks(num_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius match under at least one.

    Larger inputs get more and wider masks, so that the average bucket still fits in one tile.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    n_matched = 1
    while n_matched < _MAX_MATCHED_BLOCKS and num_fingerprints > tile_size * 2 ** (
        64 * n_matched / (radius + n_matched)
    ):
        n_matched += 1
    blocks = [
        sum(1 << bit for bit in range(offset, 64, radius + n_matched))
        for offset in range(radius + n_matched)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, n_matched)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def build_candidate_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return candidate tile pairs as arrays ``one`` and ``other``, each of up to about ``tile_size`` fingerprints."""
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in build_bucket_masks(fingerprints.count(), radius, tile_size)
        )
    )
    bucketed_df = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).select(
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
        F.bit_count("fingerprint").alias("ones"),
        "fingerprint",
    )
    counts = bucketed_df.groupBy("bucket", "ones").count()
    buckets = counts.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        F.collect_list(
            F.struct("ones", F.ceil(F.col("count") / tile_size).alias("parts"))
        ).alias("cuts"),
    )
    splits = buckets.where(F.col("size") > tile_size).select("bucket", F.inline("cuts"))

    # A tile ID encodes the split index and the popcount. An unsplit bucket is a single tile with ID -1.
    tile_id = F.coalesce(
        F.pmod(F.xxhash64("fingerprint"), "parts") * _COUNTS + F.col("ones"), F.lit(-1)
    )
    joined_df = lookup_join(
        bucketed_df, splits, ["bucket", "ones"], spread_by=["fingerprint"], how="left"
    )
    tiles = joined_df.groupBy("bucket", tile_id.alias("tile")).agg(
        F.collect_list("fingerprint").alias("members")
    )
    tiles = checkpoint(tiles.where((F.size("members") > 1) | (F.col("tile") >= 0)))

    split_tiles = tiles.where(F.col("tile") >= 0)
    tile_ids_by_bucket = split_tiles.groupBy("bucket").agg(
        F.collect_list("tile").alias("tiles")
    )
    left = F.col("tile")
    candidates = F.filter(
        "tiles",
        lambda right: (right > left)
        & (F.abs(right % _COUNTS - left % _COUNTS) <= radius),
    )
    replicated_tiles = lookup_join(
        split_tiles, tile_ids_by_bucket, ["bucket"], spread_by=["tile"]
    ).select(
        "bucket", F.explode(candidates).alias("tile"), F.col("members").alias("one")
    )
    cross_pairs = replicated_tiles.join(split_tiles, ["bucket", "tile"]).select(
        "one", F.col("members").alias("other")
    )
    return tiles.select(
        F.col("members").alias("one"), F.col("members").alias("other")
    ).unionByName(cross_pairs)


def _iter_numpy_arrays(lists: pa.ListArray) -> Iterator[np.ndarray]:
    values = lists.values.to_numpy()
    offsets = lists.offsets.to_pylist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def find_tile_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the matching pairs between two tiles, with fewer edges than the tiles have members."""
    batch_size = max(1, _COMPARISONS_PER_BATCH // len(right))
    roots = np.arange(len(left) + len(right))
    for start in range(0, len(left), batch_size):
        distances = np.bitwise_count(
            (left[start : start + batch_size, None] ^ right).view(np.uint64)
        )
        rows, columns = np.nonzero((distances <= radius) & (distances > 0))
        if len(rows):
            prev_roots = roots
            roots = _merge_components(roots, start + rows, len(left) + columns)
            merged_roots = np.unique(prev_roots[prev_roots != roots])
            members = np.concatenate([left, right])
            yield from zip(
                members[merged_roots].tolist(), members[roots[merged_roots]].tolist()
            )


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's root after merging the pairs, linking roots to their smallest neighbor until convergence."""
    roots = roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


class _UnionFind:
    """Union-find over the fingerprints matched within a single task."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        path = []
        while node in self.parents:
            path.append(node)
            node = self.parents[node]
        self.parents.update(dict.fromkeys(path, node))
        return node

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.root(a), self.root(b)))
        if low != high:
            self.parents[high] = low

    def take_links(self) -> pa.RecordBatch:
        nodes = list(self.parents)
        edges = {
            "a": pa.array(nodes, pa.int64()),
            "b": pa.array([self.root(node) for node in nodes], pa.int64()),
        }
        self.parents.clear()
        return pa.record_batch(edges)
