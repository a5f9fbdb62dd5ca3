"""Spark session configuration for the library's jobs. These settings affect performance at scale, not results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from slotwise.storage import no_rows

SETTINGS = {
    # Writers shuffle on low-cardinality day or hour keys and rely on adaptive execution (AQE) to split them by size.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of stations, so keep it on disk and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of each column expression costs a dozen calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone, leaving other threads unaffected."""
    # PySpark only exposes newSession, which drops settings made at runtime, such as storage credentials.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_size_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``128MB``, in bytes."""
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(key))


def with_smaller_partitions(df: DataFrame, factor: int) -> DataFrame:
    """Rebind ``df`` to a cloned session whose advisory partition size is divided by ``factor``."""
    spark = df.sparkSession
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session = with_settings(
        spark,
        {size_key: str(max(get_size_setting_bytes(spark, size_key) // factor, 1))},
    )
    # A union runs in the session of its left operand.
    return no_rows(session, df.schema).union(df)
