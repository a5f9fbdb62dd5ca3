"""Grid-based clustering of co-located stations into sites, without pairwise station comparisons.

Space is divided into cubic cells small enough that all stations in a cell are within the distance threshold of each
other. Each cell is then one graph node, regardless of its station count. Two nearby cells are linked if their
representative stations are within the threshold, and are pruned if their bounding boxes are not. Unresolved pairs are
subdivided into smaller boxes and retested until none remain. Sites are the connected components of the cell graph.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.geo import (
    arc_to_chord_metres,
    has_valid_coordinates,
    to_cartesian,
)
from slotwise.relational.components import connected_components
from slotwise.relational.lookup import lookup_join, measure_size_bytes
from slotwise.storage import checkpoint

SITE_METRES = 50.0

_AXES = ("x", "y", "z")
# Distances are in units of cell size. The distance threshold is slightly larger than a cell's diagonal.
_REACH = math.sqrt(3) * (1 + 1e-9)
# Neighbouring cells are joined within blocks of this size, which bounds the number of candidates per cell.
_CELLS_PER_BLOCK_SIDE = 8
_SPLITS_PER_AXIS = 4
# After this many subdivisions, a box is smaller than the rounding error of its coordinates.
_MAX_DEPTH = 18


def cluster_sites(stations: DataFrame, metres: float = SITE_METRES) -> DataFrame:
    """Cluster stations with valid coordinates by single linkage, returning each one's site id (min id) and size."""
    cell_size = arc_to_chord_metres(metres) / _REACH
    position = to_cartesian(F.col("lon"), F.col("lat"))
    points = stations.where(has_valid_coordinates()).select(
        "id", *((position[axis] / cell_size).alias(axis) for axis in _AXES)
    )

    cells = checkpoint(_aggregate_boxes(points, depth=0))
    size_bytes = measure_size_bytes(cells)
    labelled = checkpoint(
        cells.join(
            connected_components(_find_linked_cells(cells, points)), "node", "left"
        ).select(
            "box", "node", "members", F.coalesce("component", "node").alias("component")
        )
    )
    sites = labelled.groupBy("component").agg(
        F.min("node").alias("site_id"), F.sum("members").alias("site_size")
    )
    cell_sites = lookup_join(
        labelled, sites, ["component"], spread_by=["node"], at_most_bytes=size_bytes
    )
    station_cells = points.select("id", _box_key(0).alias("box"))
    return lookup_join(
        station_cells, cell_sites, ["box"], spread_by=["id"], at_most_bytes=size_bytes
    ).select("id", "site_id", "site_size")


def _box_key(depth: int) -> Column:
    return F.struct(
        *(F.floor(F.col(axis) * _SPLITS_PER_AXIS**depth).alias(axis) for axis in _AXES)
    )


def _aggregate_boxes(points: DataFrame, depth: int, *extra_keys: str) -> DataFrame:
    """Compute each box's minimum id (``node``), point count (``members``), bounds and representative point."""
    extent = (
        F.struct(
            F.min(axis).alias("low"),
            F.max(axis).alias("high"),
            F.min_by(axis, "id").alias("chosen"),
        ).alias(axis)
        for axis in _AXES
    )
    return points.groupBy(_box_key(depth).alias("box"), *extra_keys).agg(
        F.min("id").alias("node"),
        F.count("*").alias("members"),
        F.struct(*extent).alias("extent"),
    )


def _find_linked_cells(cells: DataFrame, points: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) between cells that have a pair of stations within the distance threshold."""
    pairs = checkpoint(_prune_pairs(_candidate_cell_pairs(cells)))
    edges = pairs.where("linked").select("a", "b")
    unresolved = pairs.where("not linked")
    for depth in range(1, _MAX_DEPTH + 1):
        if unresolved.isEmpty():
            return edges
        parent_boxes = unresolved.select(
            F.explode(F.array("box_a", "box_b")).alias("parent")
        ).distinct()
        points = checkpoint(
            lookup_join(
                points.withColumn("parent", _box_key(depth - 1)),
                parent_boxes,
                ["parent"],
                spread_by=["id"],
            )
        )
        pairs = checkpoint(
            _prune_pairs(
                _subdivide_pairs(unresolved, _aggregate_boxes(points, depth, "parent"))
            )
        )
        new_edges = pairs.where("linked").select("a", "b").distinct()
        edges = edges.union(new_edges)
        unresolved = lookup_join(
            pairs, new_edges, ["a", "b"], spread_by=["box_a", "box_b"], how="left_anti"
        )
    # Any remaining boxes are single points, which the last check found to be beyond the threshold.
    return edges


def _candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Generate candidate pairs by indexing each cell in one block and probing the (at most eight) blocks in range."""

    def block_index(axis: str, bound: str, margin: float = 0.0) -> Column:
        return F.floor((F.col("extent")[axis][bound] + margin) / _CELLS_PER_BLOCK_SIDE)

    def as_join_side(side: str, df: DataFrame) -> DataFrame:
        renames = {"node": side, "box": f"box_{side}", "extent": f"extent_{side}"}
        return df.select(*_AXES, *renames).withColumnsRenamed(renames)

    indexed = cells.withColumns({axis: block_index(axis, "low") for axis in _AXES})
    probes = cells
    for axis in _AXES:
        nearby_blocks = F.sequence(
            block_index(axis, "low", -_REACH), block_index(axis, "high", _REACH)
        )
        probes = probes.withColumn(axis, F.explode(nearby_blocks))
    return (
        as_join_side("a", probes)
        .join(as_join_side("b", indexed), list(_AXES))
        .where(F.col("a") < F.col("b"))
    )


def _subdivide_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Replace both boxes in each pair with their non-empty child boxes (at most 64 per box)."""
    for side in ("a", "b"):
        box_column = f"box_{side}"
        children = child_boxes.select(
            "parent",
            F.col("box").alias(box_column),
            F.col("extent").alias(f"extent_{side}"),
        )
        pairs = (
            pairs.withColumnRenamed(box_column, "parent")
            .join(children, "parent")
            .drop("parent")
        )
    return pairs


def _prune_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose bounding boxes are within the threshold; set ``linked`` if their representatives are too."""

    def is_within_threshold(offsets: list[Column]) -> Column:
        return sum(offset * offset for offset in offsets) <= _REACH**2

    extents = [(F.col("extent_a")[axis], F.col("extent_b")[axis]) for axis in _AXES]
    is_candidate = is_within_threshold(
        [
            F.greatest(a["low"] - b["high"], b["low"] - a["high"], F.lit(0.0))
            for a, b in extents
        ]
    )
    is_linked = is_within_threshold([a["chosen"] - b["chosen"] for a, b in extents])
    return pairs.where(is_candidate).select(
        "a", "b", "box_a", "box_b", is_linked.alias("linked")
    )
