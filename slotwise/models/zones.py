"""Cluster stations into compact geographic zones using k-means on longitude and latitude."""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.fields import expand_struct
from slotwise.functions.geo import has_valid_coordinates
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.storage import cached

ZONE_COUNT = 8

_SEED_CELL_DEGREES = 0.25
_CONVERGENCE_TOLERANCE_DEGREES = 0.05
_MAX_ITERATIONS = 200
_CENTROID_SCHEMA = "struct<zone_no: int, centre_lon: double, centre_lat: double>"

Point = tuple[float, float]


@dataclass(frozen=True)
class Zones:
    """Clustering model that assigns stations to the nearest centroid. Zone numbers are indices into ``centres``."""

    centres: tuple[Point, ...]

    @classmethod
    def fit(
        cls, stations: DataFrame, num_zones: int = ZONE_COUNT, seed: int = 0
    ) -> "Zones":
        """Fit ``num_zones`` non-empty zones, or fewer if there are not enough distinct points.

        Most k-means iterations run on a grid of weighted cells, about a million at most for the whole globe. The
        stations are only rescanned to refine the centroids until convergence, which usually takes one pass.
        """
        points = stations.where(has_valid_coordinates()).select("lon", "lat")
        zones = cls(_cluster_cells(points, num_zones, seed))
        for _ in range(_MAX_ITERATIONS):
            zone_stats = zones._members(points)
            if zones._is_settled(zone_stats, num_zones):
                return zones
            zones = cls(_update_centroids(zone_stats, num_zones))
        raise RuntimeError(f"the zones did not settle in {_MAX_ITERATIONS} passes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Zones":
        """Load the latest zones saved at ``path``."""
        rows = sorted(SnapshotTable(spark, path).read().collect())
        return cls(tuple((row.centre_lon, row.centre_lat) for row in rows))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the centroids as a table with one row per zone."""
        SnapshotTable(spark, path).publish(
            spark.range(1).select(F.inline(self._centres()))
        )

    def assign(self, stations: DataFrame) -> DataFrame:
        """Return stations with valid coordinates, adding ``zone_no``, ``centre_lon`` and ``centre_lat``."""
        distances = F.array(
            *(
                (F.col("lon") - lon) ** 2 + (F.col("lat") - lat) ** 2
                for lon, lat in self.centres
            )
        )
        distances = distances.cast("array<double>")
        nearest = F.array_position(distances, F.array_min(distances)).cast("int")
        return stations.where(has_valid_coordinates()).select(
            "*", expand_struct(F.try_element_at(self._centres(), nearest))
        )

    def _centres(self) -> Column:
        centroids = (
            F.struct(F.lit(zone_no), F.lit(lon), F.lit(lat))
            for zone_no, (lon, lat) in enumerate(self.centres)
        )
        return F.array(*centroids).cast(f"array<{_CENTROID_SCHEMA}>")

    def _members(self, points: DataFrame) -> list[Row]:
        """Collect the station count, mean position, and minimum and maximum point of each non-empty zone."""
        point = F.struct("lon", "lat")
        zone_stats = (
            self.assign(points)
            .groupBy("zone_no")
            .agg(
                F.count("*").alias("stations"),
                F.struct(F.avg("lon"), F.avg("lat")).alias("mean"),
                F.min(point).alias("first"),
                F.max(point).alias("last"),
            )
        )
        return sorted(zone_stats.collect())

    def _is_settled(self, zone_stats: list[Row], num_zones: int) -> bool:
        has_enough_zones = len(zone_stats) == num_zones or all(
            zone.first == zone.last for zone in zone_stats
        )
        converged = all(
            math.dist(self.centres[zone.zone_no], zone.mean)
            <= _CONVERGENCE_TOLERANCE_DEGREES
            for zone in zone_stats
        )
        return has_enough_zones and converged and len(zone_stats) == len(self.centres)


def _cluster_cells(points: DataFrame, num_zones: int, seed: int) -> tuple[Point, ...]:
    grid = points.groupBy(
        *(F.floor(F.col(axis) / _SEED_CELL_DEGREES) for axis in ("lon", "lat"))
    )
    mean = array_to_vector(F.array(F.avg("lon"), F.avg("lat")))
    weighted_cells = grid.agg(mean.alias("features"), F.count("*").alias("weight"))
    with cached(weighted_cells.select("features", "weight")) as cells:
        centroids = [cell.features for cell in cells.take(num_zones + 1)]
        if len(centroids) > num_zones:
            kmeans = KMeans(
                k=num_zones,
                seed=seed,
                weightCol="weight",
                tol=_CONVERGENCE_TOLERANCE_DEGREES / 5,
                maxIter=50,
            )
            centroids = kmeans.fit(cells).clusterCenters()
    return tuple(sorted((float(lon), float(lat)) for lon, lat in centroids))


def _update_centroids(zone_stats: list[Row], num_zones: int) -> tuple[Point, ...]:
    """Move each centroid to its zone's mean. If there are too few zones, split the largest with distinct points."""
    splittable = sorted(
        (zone for zone in zone_stats if zone.first != zone.last),
        key=lambda zone: -zone.stations,
    )
    to_split = splittable[: num_zones - len(zone_stats)]
    centroids = (
        point
        for zone in zone_stats
        for point in ((zone.first, zone.last) if zone in to_split else (zone.mean,))
    )
    return tuple(sorted(map(tuple, centroids)))


def build_zone_report(stations: DataFrame, zones: Zones) -> DataFrame:
    """Return the zone, zone centroid and zone mean elevation for each station with valid coordinates."""
    assigned = zones.assign(stations)
    zone_averages = assigned.groupBy("zone_no").agg(
        F.avg("elevation").alias("zone_average_elevation")
    )
    return assigned.join(F.broadcast(zone_averages), "zone_no").select(
        "id", "zone_no", "centre_lon", "centre_lat", "zone_average_elevation"
    )
