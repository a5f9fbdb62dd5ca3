"""Jobs that train a model, save it for reuse, and apply it to the same input dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.models.habits import (
    extract_delivery_features,
    fit_feed_baselines,
    score_deliveries,
)
from slotwise.models.terrain import Terrain, compute_holdout_errors, with_split_role
from slotwise.models.zones import ZONE_COUNT, Zones, build_zone_report
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.sources.drop import open_drop
from slotwise.storage import checkpoint, join_path

log = logging.getLogger(__name__)


def train_zone_model(
    stations: DataFrame, model_folder: str, num_zones: int = ZONE_COUNT
) -> DataFrame:
    """Cluster geolocated stations into zones and save the centroids for assigning new stations via ``Zones.load``."""
    model = Zones.fit(stations, num_zones)
    model.save(stations.sparkSession, model_folder)
    return build_zone_report(stations, model)


def impute_elevations(stations: DataFrame, model_folder: str) -> DataFrame:
    """Predict the elevation of every geolocated station using a model fitted only on the ``train`` split.

    The model is saved under ``terrain``. Model and baseline errors on the ``test`` split are saved under ``errors``.
    """
    dataset = with_split_role(stations.select("id", "lon", "lat", "elevation"))
    model = Terrain.fit(dataset.where(F.col("role") == "train")).save(
        join_path(model_folder, "terrain")
    )
    predictions = model.predict(dataset)
    errors_table = SnapshotTable(
        stations.sparkSession, join_path(model_folder, "errors")
    )
    errors = errors_table.publish(compute_holdout_errors(predictions, model)).first()
    log.info(
        "median error on %d held-out stations: %s m, against %s m for the baseline",
        *errors
    )
    return predictions.select("id", "role", "elevation", "predicted_elevation")


def score_drop(spark: SparkSession, input_folder: str, model_folder: str) -> DataFrame:
    """Fit and save per-feed baselines, and score all of the drop's CSV deliveries against them."""
    features = checkpoint(extract_delivery_features(open_drop(spark, input_folder)))
    return score_deliveries(
        features,
        SnapshotTable(spark, model_folder).publish(fit_feed_baselines(features)),
    )
