"""The two metric tables: one for a column's minimum and maximum, and one for its average."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, StructType

from slotwise.functions.fields import named
from slotwise.functions.measures import ELEVATION, Measure
from slotwise.schema import columns
from slotwise.sinks.warehouse import Warehouse
from slotwise.storage import cached

# Default table names.
MIN_MAX_TABLE = "min_max"
AVERAGE_TABLE = "average"

_KEY = ("run_id", "feed_id")
_KEY_COLUMNS = "run_id string, feed_id bigint"


@dataclass(frozen=True)
class MetricTables:
    """Metric tables keyed by run and feed. ``feed_id`` is null for metrics aggregated across all feeds."""

    warehouse: Warehouse
    min_max: str = MIN_MAX_TABLE
    average: str = AVERAGE_TABLE

    def append(
        self,
        metrics_df: DataFrame,
        measure: Measure = ELEVATION,
        run_id: str | None = None,
    ) -> None:
        """Idempotently append the min, max and average metrics, evaluating ``metrics_df`` only once.

        :param run_id: the run ID for all rows. If omitted, ``metrics_df`` must have a ``run_id`` column.
        """
        with cached(
            metrics_df
            if run_id is None
            else metrics_df.withColumn("run_id", F.lit(run_id))
        ) as cached_df:
            for table, table_df in self.split(cached_df, measure).items():
                self.warehouse.append_once(table, table_df, _KEY, run_id)

    def split(
        self, metrics_df: DataFrame, measure: Measure = ELEVATION
    ) -> dict[str, DataFrame]:
        """Split rows with a ``run_id`` and all three metrics into one DataFrame per table, keyed by table name."""
        if self.min_max == self.average:
            raise ValueError(
                f"the two result tables cannot both be called {self.average}"
            )
        min_col, max_col, avg_col = map(named, measure.metric_names)
        feed_col = (
            F.col("feed_id")
            if "feed_id" in metrics_df.columns
            else F.lit(None).cast("bigint")
        )
        key_cols = F.col("run_id").cast("string"), feed_col.alias("feed_id")
        return {
            self.min_max: metrics_df.select(*key_cols, min_col, max_col),
            self.average: metrics_df.select(*key_cols, avg_col),
        }

    def read_min_max(
        self, measure: Measure = ELEVATION, data_type: DataType = IntegerType()
    ) -> DataFrame:
        """Read the min/max table. ``data_type`` is the type of the measured column."""
        value_schema = (
            StructType()
            .add(measure.name("min"), data_type)
            .add(measure.name("max"), data_type)
        )
        return self.warehouse.read(self.min_max, columns(_KEY_COLUMNS, value_schema))

    def read_average(self, measure: Measure = ELEVATION) -> DataFrame:
        """Read the average table."""
        value_schema = StructType().add(measure.name("average"), DoubleType())
        return self.warehouse.read(self.average, columns(_KEY_COLUMNS, value_schema))

    def read(
        self, measure: Measure = ELEVATION, data_type: DataType = IntegerType()
    ) -> DataFrame:
        """Return the min, max and average for each run and feed present in both tables."""
        min_max_df = self.read_min_max(measure, data_type)
        average_df = self.read_average(measure).withColumnsRenamed(
            {key: f"_{key}" for key in _KEY}
        )
        join_condition = [
            F.col("run_id") == F.col("_run_id"),
            F.col("feed_id").eqNullSafe(F.col("_feed_id")),
        ]
        return min_max_df.join(average_df, join_condition).drop("_run_id", "_feed_id")
