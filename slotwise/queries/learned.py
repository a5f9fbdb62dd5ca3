"""Queries based on trained models and inferred CSV dialects."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.models.dialects import detect_dialects, recover_rows
from slotwise.plans.learning import impute_elevations, train_zone_model, score_drop
from slotwise.sources.drop import open_drop, open_manual_drop
from slotwise.sources.tables import read_table
from slotwise.storage import checkpoint, new_work_folder


def station_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster geolocated stations into eight zones, and return each with its zone's centroid and mean elevation."""
    return train_zone_model(
        read_table(spark, folder, "stations"), new_work_folder(spark, "zones")
    )


def elevation_model_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return each geolocated station with its role in training the terrain model and its predicted elevation."""
    return impute_elevations(
        read_table(spark, folder, "stations"), new_work_folder(spark, "terrain")
    )


def faulty_delivery_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each CSV delivery against its feed's baseline for truncation, wrong units and off-schedule arrival."""
    return score_drop(spark, folder, new_work_folder(spark, "habits"))


def csv_dialect_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover rows from CSV files that do not match the declared format, using each file's detected dialect."""
    drop = open_drop(spark, folder)
    return recover_rows(drop, checkpoint(detect_dialects(drop)))


def manual_list_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover rows from manually exported lists, whose formats vary, using each file's detected dialect."""
    drop = open_manual_drop(spark, folder)
    return recover_rows(drop, checkpoint(detect_dialects(drop)))
