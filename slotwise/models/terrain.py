"""Predict elevation from position using a multi-resolution grid of median station elevations.

Each prediction comes from the finest enclosing cell that has enough stations. Resolution is therefore high in dense
areas and low in sparse ones, and the medians are robust to the few stations with wrong units or coordinates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.geo import has_valid_coordinates
from slotwise.relational.lookup import lookup_join
from slotwise.schema import UNKNOWN_ELEVATION
from slotwise.sinks.snapshots import SnapshotTable

# Level 0 cells are 1/64 degree wide. Each level is four times as wide as the last, up to a single global cell.
_CELLS_PER_DEGREE = 64
_BITS_PER_LEVEL = 2
_TOP_LEVEL = 8
# Minimum number of stations for the median to tolerate one outlier.
_MIN_STATIONS = 3

_POSITION_COLUMNS = ("east", "north")
_CELL_KEY_COLUMNS = ("level", "cell_east", "cell_north")


def _with_position(stations: DataFrame) -> DataFrame:
    east, north = (
        F.floor((F.col(axis) + offset) * _CELLS_PER_DEGREE)
        for axis, offset in (("lon", 180), ("lat", 90))
    )
    return stations.where(has_valid_coordinates()).withColumns(
        {"east": east, "north": north}
    )


def _explode_enclosing_cells() -> Column:
    def build_cell_key(level: int) -> Column:
        coordinates = (
            F.shiftright(axis, level * _BITS_PER_LEVEL).alias(f"cell_{axis}")
            for axis in _POSITION_COLUMNS
        )
        return F.struct(F.lit(level).alias("level"), *coordinates)

    return F.inline(F.array(*map(build_cell_key, range(_TOP_LEVEL + 1))))


@dataclass(frozen=True)
class Terrain:
    """Elevation model held as a DataFrame of cells, so it is fitted, saved and applied without a driver collect."""

    cells: DataFrame

    @classmethod
    def fit(cls, stations: DataFrame) -> "Terrain":
        """Fit the model on stations with valid coordinates and a known elevation."""
        # An exact median keeps a count per distinct value. Rounding to four significant digits bounds the cardinality
        # without changing any land elevation and, unlike a sketch, does not depend on task completion order.
        unit = F.pow(
            10,
            F.greatest(
                F.length(F.abs(F.col("elevation").cast("bigint")).cast("string")) - 4,
                F.lit(0),
            ),
        )
        rounded = F.round(F.col("elevation") / unit) * unit
        return cls(
            _with_position(stations.where(F.col("elevation") != UNKNOWN_ELEVATION))
            .select(rounded.alias("elevation"), _explode_enclosing_cells())
            .groupBy(*_CELL_KEY_COLUMNS)
            .agg(F.count("*").alias("stations"), F.median("elevation").alias("median"))
            .where(
                (F.col("stations") >= _MIN_STATIONS) | (F.col("level") == _TOP_LEVEL)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Terrain":
        """Load the latest model saved at ``path``."""
        return cls(SnapshotTable(spark, path).read())

    def save(self, path: str) -> "Terrain":
        """Save the model and return an instance backed by the saved table."""
        return Terrain(SnapshotTable(self.cells.sparkSession, path).publish(self.cells))

    def predict(self, stations: DataFrame) -> DataFrame:
        """Return stations with valid coordinates, adding ``predicted_elevation`` (null only if the model is empty)."""
        positioned = _with_position(stations)
        candidates = (
            positioned.select(*_POSITION_COLUMNS)
            .distinct()
            .select("*", _explode_enclosing_cells())
        )
        estimates = (
            lookup_join(
                candidates, self.cells, _CELL_KEY_COLUMNS, spread_by=_POSITION_COLUMNS
            )
            .groupBy(*_POSITION_COLUMNS)
            .agg(F.min_by("median", "level").alias("predicted_elevation"))
        )
        return lookup_join(
            positioned, estimates, _POSITION_COLUMNS, spread_by=["id"], how="left"
        ).drop(*_POSITION_COLUMNS)

    def overall_median(self) -> Column:
        """Return the median elevation of all training stations as a scalar subquery."""
        return self.cells.where(F.col("level") == _TOP_LEVEL).select("median").scalar()


def with_split_role(stations: DataFrame) -> DataFrame:
    """Add ``role``: ``fill`` if the elevation is unknown, else ``test`` for ids divisible by 5, else ``train``."""
    is_unknown = F.col("elevation").isNull() | (F.col("elevation") == UNKNOWN_ELEVATION)
    return stations.withColumn(
        "role",
        F.when(is_unknown, "fill")
        .when(F.col("id") % 5 == 0, "test")
        .otherwise("train"),
    )


def compute_holdout_errors(predictions: DataFrame, terrain: Terrain) -> DataFrame:
    """Return one row with the median absolute ``test`` error of the model and of an overall-median baseline."""
    holdout = predictions.where(F.col("role") == "test").withColumn(
        "baseline", terrain.overall_median()
    )
    errors = (
        F.percentile_approx(F.abs(F.col(estimate_col) - F.col("elevation")), 0.5).alias(
            name
        )
        for name, estimate_col in (
            ("median_error", "predicted_elevation"),
            ("baseline_median_error", "baseline"),
        )
    )
    return holdout.agg(F.count("*").alias("test_rows"), *errors)
