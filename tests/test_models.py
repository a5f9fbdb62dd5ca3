"""Model tests based on held-out accuracy and fault injection. All faulty files are synthetic."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.models.habits import extract_delivery_features, score_deliveries
from slotwise.models.terrain import Terrain
from slotwise.models.zones import Zones
from slotwise.plans.learning import impute_elevations, train_zone_model, score_drop
from slotwise.queries.learned import (
    csv_dialect_recovery,
    elevation_model_fill,
    faulty_delivery_scores,
    manual_list_recovery,
    station_zones,
)
from slotwise.queries.terms import VALID_PREDICATE, with_ctes
from slotwise.schema import FIELDS, HEADER
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.sources.drop import open_drop
from slotwise.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.tables import (
    Delivery,
    make_df,
    slot_filename,
    lines_with_elevations,
    write_drop,
)

LOCATIONS_SCHEMA = "id bigint, lon double, lat double, elevation int"


def check_zones(zones_df):
    """Assert clustering invariants and return the within-cluster and total sums of squares."""
    pdf = zones_df.toPandas()
    points = pdf[["lon", "lat"]].to_numpy()
    centroids = pdf[["centre_lon", "centre_lat"]].to_numpy()
    assert sorted(set(pdf.zone_no)) == list(
        range(min(8, len(np.unique(points, axis=0))))
    )
    squared_distances = ((points - centroids) ** 2).sum(axis=1)
    for _, zone in pdf.groupby("zone_no"):
        [centroid] = np.unique(centroids[zone.index], axis=0)
        assert np.linalg.norm(points[zone.index].mean(axis=0) - centroid) <= 0.25
        assert (squared_distances <= ((points - centroid) ** 2).sum(axis=1)).all()
        np.testing.assert_allclose(zone.zone_average_elevation, zone.elevation.mean())
    return squared_distances.sum(), pdf[["lon", "lat"]].var(ddof=0).sum() * len(pdf)


def test_zones_are_compact_and_cover_all_geolocated_stations(spark, any_folder):
    zones_df = station_zones(spark, any_folder)
    assert_matches_sql(
        zones_df.select("id"), with_ctes("SELECT id FROM placed"), any_folder
    )
    within_cluster_ss, total_ss = check_zones(
        zones_df.join(read_table(spark, any_folder, "stations"), "id")
    )
    assert within_cluster_ss <= total_ss / 5


@pytest.mark.parametrize("points", [1, 3, 8, 40])
def test_zones_are_non_empty_for_nearly_identical_points(spark, tmp_path, points):
    rows = [(i, 0.1 + i % points * 1e-7, 0.7, None) for i in range(120)]
    stations = make_df(spark, LOCATIONS_SCHEMA, rows)
    check_zones(train_zone_model(stations, str(tmp_path)).join(stations, "id"))


def test_reloaded_zone_model_reproduces_assignments(spark, tmp_path, sample_folder):
    stations = read_table(spark, sample_folder, "stations")
    expected = train_zone_model(stations, str(tmp_path)).select("id", "zone_no")
    assert_same_rows(
        Zones.load(spark, str(tmp_path)).assign(stations).select("id", "zone_no"),
        expected,
    )


def test_every_geolocated_station_has_role_and_prediction(spark, any_folder):
    imputed_df = elevation_model_fill(spark, any_folder)
    role_sql = "CASE WHEN coalesce(elevation, -9999) = -9999 THEN 'fill' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END"
    expected = with_ctes(f"SELECT id, {role_sql} AS role, elevation FROM placed")
    assert_matches_sql(
        imputed_df.dropna(subset="predicted_elevation").drop("predicted_elevation"),
        expected,
        any_folder,
    )


def test_terrain_model_beats_baseline_on_held_out_rows(spark, tmp_path, sample_folder):
    stations = read_table(spark, sample_folder, "stations")
    imputed_df = impute_elevations(stations, str(tmp_path / "model"))
    pdf = imputed_df.toPandas()
    held_out = pdf[pdf.role == "test"]
    model_error = (held_out.predicted_elevation - held_out.elevation).abs().median()
    baseline_error = (
        (pdf[pdf.role == "train"].elevation.median() - held_out.elevation)
        .abs()
        .median()
    )
    assert model_error <= baseline_error / 10
    reported_metrics = (
        SnapshotTable(spark, str(tmp_path / "model/errors")).read().first()
    )
    assert tuple(reported_metrics) == pytest.approx(
        (len(held_out), model_error, baseline_error), rel=0.05
    )

    predictions = imputed_df.select("id", "predicted_elevation")
    perturbed_df = stations.withColumn(
        "elevation", F.when(F.col("id") % 5 == 0, 1).otherwise(F.col("elevation"))
    )
    assert_same_rows(
        impute_elevations(perturbed_df, str(tmp_path / "other")).select(
            *predictions.columns
        ),
        predictions,
    )
    reloaded_model = Terrain.load(spark, str(tmp_path / "model/terrain"))
    assert_same_rows(
        reloaded_model.predict(stations).select(*predictions.columns), predictions
    )


def test_terrain_model_ignores_outlier_and_predicts_at_any_coordinate(spark):
    train_rows = [
        (1, 5.001, 5.001, 100),
        (2, 5.002, 5.001, 102),
        (3, 5.001, 5.002, 10_100),
    ]
    query_df = make_df(
        spark,
        LOCATIONS_SCHEMA,
        [(7, 5.001, 5.002, None), (8, -180.0, -90.0, None), (9, 180.0, 90.0, None)],
    )
    model = Terrain.fit(make_df(spark, LOCATIONS_SCHEMA, train_rows))
    assert_same_rows(
        model.predict(query_df).select("predicted_elevation"), [(102.0,)] * 3
    )
    assert_same_rows(
        Terrain.fit(query_df).predict(query_df).select("predicted_elevation"),
        [(None,)] * 3,
    )


def test_terrain_model_handles_extreme_values(spark):
    train_df = make_df(
        spark,
        LOCATIONS_SCHEMA,
        [(i, 5.0, 5.0, value) for i, value in enumerate((-(2**31), 63_500, 70_000))],
    )
    assert_same_rows(
        Terrain.fit(train_df).predict(train_df).select("predicted_elevation"),
        [(63_500.0,)] * 3,
    )


def generate_normal_day(feed_id, num_stations, base_elevation, delay_seconds):
    rng = random.Random(feed_id)
    for i in range(60):
        slot = datetime(2024, 2, 28) + timedelta(minutes=10 * i)
        elevations = (
            base_elevation + rng.randint(-4, 4)
            for _ in range(num_stations + rng.randint(-1, 1))
        )
        arrival = slot + timedelta(seconds=delay_seconds + rng.randint(0, 120))
        yield Delivery(
            slot_filename(slot.hour, slot.minute),
            lines_with_elevations(*elevations),
            arrival,
            feed_id,
        )


def test_injected_faults_are_detected_against_per_feed_baselines(spark, tmp_path):
    large_feed = list(generate_normal_day(1, 60, 600, 30))
    small_feed = list(generate_normal_day(2, 12, 2, 7_200))
    sparse_feed = [
        file._replace(lines=file.lines * (i % 6 == 0), feed=3)
        for i, file in enumerate(large_feed)
    ]
    cases = {
        "cut_short": [
            large_feed[0]._replace(lines=large_feed[0].lines[:13]),
            large_feed[1]._replace(lines=[*large_feed[1].lines[:54], "5,"]),
        ],
        "wrong_units": [
            large_feed[2]._replace(lines=lines_with_elevations(*[value] * 60))
            for value in (1_969, 60_000, 1)
        ],
        "empty": [
            large_feed[3]._replace(lines=[]),
            small_feed[3]._replace(lines=[HEADER]),
        ],
        "off_schedule": [
            large_feed[4]._replace(at=small_feed[4].at),
            small_feed[4]._replace(at=large_feed[4].at),
        ],
        "ok": large_feed + small_feed + sparse_feed,
    }
    labelled_deliveries = [
        (finding, delivery)
        for finding, deliveries in cases.items()
        for delivery in deliveries
    ]
    drop = write_drop(
        tmp_path / "drop", *(delivery for _, delivery in labelled_deliveries)
    )
    expected = [
        (file_id, finding)
        for file_id, (finding, _) in enumerate(labelled_deliveries, start=1)
    ]
    assert_same_rows(
        score_drop(spark, drop, str(tmp_path / "habits")).select("file_id", "finding"),
        expected,
    )

    later_drop = open_drop(
        spark,
        write_drop(
            tmp_path / "later", cases["cut_short"][0], large_feed[0]._replace(feed=9)
        ),
    )
    scored_df = score_deliveries(
        extract_delivery_features(later_drop),
        SnapshotTable(spark, str(tmp_path / "habits")).read(),
    )
    assert_same_rows(
        scored_df.select("feed_id", "finding"), [(1, "cut_short"), (9, "ok")]
    )


def test_every_csv_delivery_gets_a_score(spark, any_folder):
    scored_df = faulty_delivery_scores(spark, any_folder).where(
        "score >= 0 and not isnan(score)"
    )
    assert_matches_sql(
        scored_df.select("file_id"),
        with_ctes("SELECT file_id FROM csv_deliveries"),
        any_folder,
    )


STATIONS = [
    (28_001, "Weir, Upper", ' Quay "A"; gate 2', 103.75, 40.25, 1_635),
    (28_002, "Mast|B", "Hill Road", 104.5, -2.125, -7),
    (28_003, "Yard", "12 Lane", 105.0, 3.5, 0),
]

DIALECTS = {
    "semicolons": (";", FIELDS, FIELDS, "."),
    "decimal commas": (";", FIELDS, FIELDS, ","),
    "quoted decimal commas": (",", FIELDS, FIELDS, ","),
    "tabs, reversed": ("\t", FIELDS[::-1], FIELDS[::-1], "."),
    "other names": (
        "|",
        (*FIELDS[:3], "lat", "lon", "elevation"),
        "ID Name Address Latitude Lng Height",
        ".",
    ),
    "no header": (",", FIELDS, None, "."),
    "no header, shuffled": (
        ";",
        ("elevation", "lat", "name", "lon", "id", "address"),
        None,
        ",",
    ),
}


def format_csv_lines(separator, column_order, header, decimal_mark):
    def format_field(value):
        text = (
            str(value).replace(".", decimal_mark)
            if isinstance(value, float)
            else str(value)
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if separator in text or '"' in text
            else text
        )

    rows = [
        [station[FIELDS.index(name)] for name in column_order] for station in STATIONS
    ]
    header_names = header.split() if isinstance(header, str) else header
    return [
        separator.join(map(format_field, row))
        for row in ([header_names] if header_names else []) + rows
    ]


def test_dialect_recovery_round_trips_stations(spark, tmp_path):
    ignored_files = [
        Delivery("declared.csv", format_csv_lines(",", FIELDS, FIELDS, ".")),
        Delivery(
            "cosmetic.csv",
            format_csv_lines(
                ",", FIELDS, "ID Name Address Lon Lat Elevation State", "."
            ),
        ),
        Delivery("junk.csv", ["see the duty log"]),
    ]
    dialect_files = [
        Delivery(f"{name}.csv", format_csv_lines(*dialect))
        for name, dialect in DIALECTS.items()
    ]
    recovered_df = csv_dialect_recovery(
        spark, write_drop(tmp_path, *ignored_files, *dialect_files)
    ).drop("feed_id", "line_no")
    expected = [
        (
            f"{name}.csv",
            separator,
            header is not None,
            ",".join(column_order),
            decimal_mark,
            *station,
            True,
        )
        for name, (separator, column_order, header, decimal_mark) in DIALECTS.items()
        for station in STATIONS
    ]
    assert_same_rows(recovered_df, expected)


def test_dialect_recovery_skips_extra_leading_columns_in_headerless_file(
    spark, tmp_path
):
    lines = [
        f"{line_no};active;{line}"
        for line_no, line in enumerate(
            format_csv_lines(";", FIELDS, None, "."), start=1
        )
    ]
    recovered_df = csv_dialect_recovery(
        spark, write_drop(tmp_path, Delivery("a.csv", lines))
    )
    assert_same_rows(recovered_df.select(*FIELDS), STATIONS)


def test_most_manual_export_rows_match_master_list(spark, sample_folder):
    stations_by_id = {
        row.id: row for row in read_table(spark, sample_folder, "stations").collect()
    }
    rows = manual_list_recovery(spark, sample_folder).collect()
    assert (
        sum(row.recovered and row.id in stations_by_id for row in rows)
        >= 0.8 * len(rows)
        > 0
    )


def test_dialect_recovery_parses_only_common_number_formats(spark, tmp_path):
    elevations = {
        "1.635": 1_635,
        " 700 m": 700,
        "635,0": 635,
        "635,5": None,
        "n/a": None,
    }
    lines = [
        HEADER.replace(",", ";"),
        *(f"1;a;b;1,5°;2,5;{text}" for text in elevations),
    ]
    recovered_df = csv_dialect_recovery(
        spark, write_drop(tmp_path, Delivery("a.csv", lines))
    )
    expected = [(1.5, value, value is not None) for value in elevations.values()]
    assert_same_rows(recovered_df.select("lon", "elevation", "recovered"), expected)


def test_recovered_rows_match_stations_in_standard_files(spark, sample_folder):
    from_clause = f"FROM csv_rows WHERE {VALID_PREDICATE} AND file_id IN (SELECT file_id FROM drop_lines WHERE line = '{HEADER}')"
    with connect(sample_folder) as connection:
        known_stations = set(
            connection.execute(
                with_ctes(f"SELECT id, lon, lat {from_clause}")
            ).fetchall()
        )
    rows = csv_dialect_recovery(spark, sample_folder).collect()
    assert len({(row.separator, row.has_header, row.column_order) for row in rows}) >= 3
    assert sum(
        row.recovered and (row.id, row.lon, row.lat) in known_stations for row in rows
    ) >= 0.95 * len(rows)
