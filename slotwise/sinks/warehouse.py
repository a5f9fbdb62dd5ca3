"""Storage backends for result tables: Parquet directories, the session catalog, or a JDBC database."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.sinks.formats import parquet_writer
from slotwise.storage import has_data, no_rows, join_path

_JDBC_SETTINGS_PREFIX = "spark.slotwise.jdbc."


class Warehouse(ABC):
    """A collection of named, append-only tables. Each table supports one writer at a time."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the columns in ``schema`` from a table."""

    @abstractmethod
    def append(self, table: str, df: DataFrame) -> None:
        """Append rows without checking for duplicates."""

    def append_once(
        self, table: str, df: DataFrame, keys: Sequence[str], run_id: str | None = None
    ) -> None:
        """Append only rows with new keys, so a retry completes a partial append without creating duplicates.

        :param run_id: the ``run_id`` key value shared by all rows. If set, only that run's existing keys are read.
        """
        existing_df = self.read(table, df.select(*keys).schema)
        if run_id is not None:
            existing_df = existing_df.where(F.col("run_id") == run_id)
        self.append(
            table,
            df.join(
                existing_df,
                [df[key].eqNullSafe(existing_df[key]) for key in keys],
                "left_anti",
            ),
        )


class FolderWarehouse(Warehouse):
    """A warehouse with one Parquet directory per table."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark)
        self.folder = base_path
        self._columns: dict[str, list[str]] = {}

    def read(self, table: str, schema: StructType) -> DataFrame:
        path = join_path(self.folder, table)
        if not has_data(self.spark, path):
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)

    def append(self, table: str, df: DataFrame) -> None:
        path = join_path(self.folder, table)
        # Catalogs and databases reject mismatched columns, but a Parquet directory would silently accept them.
        if table not in self._columns and has_data(self.spark, path):
            self._columns[table] = self.spark.read.parquet(path).columns
        if set(existing_cols := self._columns.get(table, df.columns)) != set(
            df.columns
        ):
            raise ValueError(
                f"table {table} has the columns {existing_cols}, not {df.columns}"
            )
        parquet_writer(df).mode("append").save(path)


class CatalogWarehouse(Warehouse):
    """A warehouse backed by a namespace in the session catalog. Tables are created on first append."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark)
        self.namespace = namespace

    def read(self, table: str, schema: StructType) -> DataFrame:
        qualified_name = f"{self.namespace}.{table}"
        if not self.spark.catalog.tableExists(qualified_name):
            return no_rows(self.spark, schema)
        # Streaming queries append through their own session, leaving this session's cached file listing stale.
        self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name).to(schema.toNullable())

    def append(self, table: str, df: DataFrame) -> None:
        parquet_writer(df).mode("append").saveAsTable(f"{self.namespace}.{table}")


class JdbcWarehouse(Warehouse):
    """A JDBC-backed warehouse. Tables are created on first append. The JDBC driver must be on Spark's classpath.

    :param options: additional Spark JDBC options, such as credentials.
    :param max_connections: the maximum number of concurrent write tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        super().__init__(spark)
        self._options = {"url": url, **(options or {})}
        self._connections = max_connections

    def read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.load(format="jdbc", dbtable=table, **self._options).to(
            schema.toNullable()
        )

    def append(self, table: str, df: DataFrame) -> None:
        df.write.save(
            format="jdbc",
            mode="append",
            dbtable=table,
            numPartitions=self._connections,
            **self._options,
        )

    def append_once(
        self, table: str, df: DataFrame, keys: Sequence[str], run_id: str | None = None
    ) -> None:
        # Create the table if needed, since a read error would not distinguish a missing table from a lost connection.
        no_rows(self.spark, df.schema).write.save(
            format="jdbc", mode="ignore", dbtable=table, **self._options
        )
        super().append_once(table, df, keys, run_id)


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the warehouse at ``location``: a ``jdbc:`` URL, ``catalog:<namespace>``, or a directory path.

    JDBC options are read from the ``spark.slotwise.jdbc.<option>`` session settings, so credentials can be kept in a
    properties file and off the command line.
    """
    if location.startswith("jdbc:"):
        settings = spark.conf.getAll.items()
        options = {
            key.removeprefix(_JDBC_SETTINGS_PREFIX): value
            for key, value in settings
            if key.startswith(_JDBC_SETTINGS_PREFIX)
        }
        return JdbcWarehouse(spark, location, options)
    if location.startswith("catalog:"):
        return CatalogWarehouse(spark, location.removeprefix("catalog:"))
    return FolderWarehouse(spark, location)
