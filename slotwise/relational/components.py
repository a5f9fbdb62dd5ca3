"""Connected components by randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020).

In each iteration, every node picks the neighbour with the smallest hash, itself included, as its leader, and the edges
are rewritten to connect the leaders. Each iteration is expected to eliminate a constant fraction of the nodes, so a
path of any length takes a logarithmic number of iterations, each on a smaller graph than the last.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.relational.lookup import lookup_join, measure_size_bytes
from slotwise.storage import checkpoint


class _Leaders(NamedTuple):
    table: DataFrame
    size_bytes: int


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` connected to another, given edges in columns ``a`` and ``b``.

    The label is one of the component's nodes.
    """
    leader_history: list[_Leaders] = []
    edges_df = checkpoint(_distinct_links(edges_df))
    while not edges_df.isEmpty():
        leaders_df = checkpoint(_choose_leaders(edges_df, seed=len(leader_history)))
        leaders = _Leaders(leaders_df, measure_size_bytes(leaders_df))
        leader_history.append(leaders)
        edges_df = checkpoint(
            _distinct_links(
                _replace_with_leaders(
                    _replace_with_leaders(edges_df, "a", "b", leaders),
                    "b",
                    "a",
                    leaders,
                )
            )
        )
    if not leader_history:
        return edges_df.select(F.col("a").alias("node"), F.col("b").alias("component"))

    final_leaders = leader_history.pop()
    for earlier_leaders in reversed(leader_history):
        final_leaders = _Leaders(
            _replace_with_leaders(
                earlier_leaders.table, "leader", "node", final_leaders
            ),
            earlier_leaders.size_bytes,
        )
    return final_leaders.table.select("node", F.col("leader").alias("component"))


def _distinct_links(edges_df: DataFrame) -> DataFrame:
    normalized_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized_df.where(F.col("a") != F.col("b")).distinct()


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )
        for node_col in ("a", "b")
    ]
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _replace_with_leaders(
    df: DataFrame, node_col: str, other_col: str, leaders: _Leaders
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving nodes without one unchanged."""
    lookup_df = leaders.table.select(
        F.col("node").alias(node_col), F.col("leader").alias("_leader")
    )
    joined_df = lookup_join(
        df,
        lookup_df,
        [node_col],
        spread_by=[other_col],
        how="left",
        at_most_bytes=leaders.size_bytes,
    )
    return joined_df.select(other_col, F.coalesce("_leader", node_col).alias(node_col))
