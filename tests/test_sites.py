"""Test site clustering against a brute-force pairwise comparison of stations."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.functions.geo import EARTH_RADIUS_METRES
from slotwise.operators.sites import cluster_sites
from tests.comparison import assert_same_rows
from tests.tables import make_df

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_METRES)
rng = random.Random(0)


def random_points(count, lon, lat, max_offset_metres):
    lon_scale = 1 / math.cos(math.radians(lat))
    offsets = (
        (
            rng.uniform(-max_offset_metres, max_offset_metres) * DEGREES_PER_METRE
            for _ in "xy"
        )
        for _ in range(count)
    )
    return [
        ((lon + east * lon_scale + 180) % 360 - 180, lat + north)
        for east, north in offsets
    ]


def line(count, lat):
    return [(10 + step * DEGREES_PER_METRE, lat) for step in range(count)]


LAYOUTS = {
    "nearly connected field": random_points(900, 12, 52, 700),
    "tight clumps": [
        point
        for centre in random_points(70, -70, -33, 300)
        for point in random_points(12, *centre, 7)
    ],
    "across longitude 180": random_points(150, 180, 10, 280)
    + [(180.0, 11.0), (-180.0, 11.0)],
    "around a pole": [
        (rng.uniform(-180, 180), 90 - rng.uniform(0, 400) * DEGREES_PER_METRE)
        for _ in range(150)
    ],
    "long chain": [
        (20, step * (49.99 if step < 150 else 50.01) * DEGREES_PER_METRE)
        for step in range(200)
    ],
    "lines just out of reach": line(150, 0)
    + line(150, 50.002 * DEGREES_PER_METRE)
    + line(150, -49.998 * DEGREES_PER_METRE),
}


def brute_force(points, max_distance_metres):
    lon, lat = np.radians(points).T[:, :, None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    adjacency = (
        2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine)) <= max_distance_metres
    )
    labels = np.arange(len(points))
    while (
        labels != (next_labels := np.where(adjacency, labels, len(points)).min(axis=1))
    ).any():
        labels = next_labels
    return [
        (station_id, int(label), int((labels == label).sum()))
        for station_id, label in enumerate(labels)
    ]


def make_stations_df(spark, points):
    return make_df(
        spark,
        "id bigint, lon double, lat double",
        [(station_id, *point) for station_id, point in enumerate(points)],
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_cluster_sites_matches_brute_force(spark, layout):
    points = random.Random(1).sample(LAYOUTS[layout], len(LAYOUTS[layout]))
    assert_same_rows(
        cluster_sites(make_stations_df(spark, points)), brute_force(points, 50)
    )


def test_distance_threshold_is_configurable(spark, without_broadcasts):
    points = LAYOUTS["across longitude 180"]
    assert_same_rows(
        cluster_sites(make_stations_df(spark, points), metres=30),
        brute_force(points, 30),
    )


def test_dense_cluster_avoids_pairwise_comparison(spark):
    lon, lat = (
        5
        + F.pmod(F.xxhash64("id", F.lit(axis)), 10**6) / 10**6 * 120 * DEGREES_PER_METRE
        for axis in "xy"
    )
    stations_df = spark.range(300_000).withColumns({"lon": lon, "lat": lat})
    assert_same_rows(
        cluster_sites(stations_df).groupBy("site_id", "site_size").count(),
        [(0, 300_000, 300_000)],
    )
