"""Join rows to a lookup table that is too large to broadcast, and partition them for writing in the same shuffle.

A row's output directory depends on its matching lookup row, so a regular join shuffles it twice: by join key, then by
directory. Here each key is first assigned to a write task. These *routes* take six bytes per key regardless of table
width, and are broadcast instead of the table. Both sides are partitioned by route and then joined on the full key, so
sizes and hashes affect only where a row is written, never whether it is written.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.relational.chunks import mark_prepartitioned
from slotwise.session import get_size_setting_bytes
from slotwise.storage import checkpoint

# These route and bucket counts keep the broadcast below 64 MB. Task IDs must fit in two bytes.
_MOST_ROUTES = 9_000_000
_BUCKETS = 2**17
_MOST_TASKS = 2**15
_LEAST_TASK_BYTES = 2**20
# Keys larger than the target task size divided by this value are split into shards, which are routed independently.
_SHARES_PER_TASK = 8
_ROWS_PER_RUN = 256
_BYTES_PER_KEY = 128


class PartitionLayout(NamedTuple):
    """Each key's output directory (``folder``) and its small group of keys colocated in one task (``neighbours``)."""

    folder: Column
    neighbours: Column


class PartitionRouter:
    """An inner join that produces balanced partitions, each covering only a few output directories.

    :param position_col: the column holding each row's position within its key.
    :param sizes: a callable returning each key with the total ``bytes`` of its rows. It is called only when needed.
    """

    def __init__(
        self,
        key: str,
        position_col: str,
        layout: PartitionLayout,
        sizes: Callable[[], DataFrame],
    ):
        self._key = key
        self._position = position_col
        self._layout = layout
        self._sizes = sizes

    def join(self, rows: DataFrame, table: DataFrame) -> DataFrame | None:
        """Return the joined rows, or None if the routing table itself would be too large to broadcast."""
        if (key_count := table.count()) > _MOST_ROUTES:
            return None
        key_sizes_df = self._sized(table)
        total_bytes = key_sizes_df.agg(F.sum("bytes")).first()[0] or 0
        task_bytes = _target_task_bytes(rows.sparkSession, total_bytes)
        num_tasks = total_bytes // task_bytes + 1
        if (
            num_tasks > _MOST_TASKS
            or key_count + num_tasks * _SHARES_PER_TASK > _MOST_ROUTES
        ):
            return None

        key_sizes_df = key_sizes_df.withColumn(
            "_shards", F.ceil(F.col("bytes") * _SHARES_PER_TASK / task_bytes)
        )
        hot_keys_df = F.broadcast(
            key_sizes_df.where(F.col("_shards") > 1)
            .select(self._key, "_shards")
            .distinct()
        )
        num_shards = F.coalesce("_shards", F.lit(1))
        all_shards = F.explode(F.sequence(F.lit(0), num_shards - 1))
        row_shard = F.pmod(
            F.xxhash64(F.floor(F.col(self._position) / _ROWS_PER_RUN)), num_shards
        )
        key_hash = F.xxhash64(
            F.col(self._key).try_cast(table.schema[self._key].dataType), "_shard"
        )
        route_key_cols = {
            "_bucket": F.pmod(key_hash, F.lit(_BUCKETS)),
            "_tag": F.shiftright(key_hash, 32).cast("int"),
        }

        shards_df = (
            _assign_folder_tasks(key_sizes_df, task_bytes)
            .withColumn("_shard", all_shards)
            .withColumns(route_key_cols)
        )
        task_offset = F.pmod(F.col("_neighbours") + F.col("_shard"), "_task_count")
        routes_df = F.broadcast(
            _pack_routes(
                shards_df.withColumn("_task", F.col("_first_task") + task_offset)
            )
        )

        def repartition_by_route(df: DataFrame, shard: Column) -> DataFrame:
            keyed_df = (
                df.join(hot_keys_df, self._key, "left")
                .withColumn("_shard", shard)
                .withColumns(route_key_cols)
            )
            task_id = F.get(
                "_tasks", F.array_position("_tags", F.col("_tag")).cast("int") - 1
            ).cast("int")
            routed_df = (
                keyed_df.join(routes_df, "_bucket")
                .withColumn("_task", task_id)
                .where(F.col("_task").isNotNull())
            )
            return routed_df.drop(
                "_shards", "_tags", "_tasks", *route_key_cols
            ).repartitionById(num_tasks, "_task")

        lookup_df = repartition_by_route(table, all_shards).hint("shuffle_hash")
        return mark_prepartitioned(
            repartition_by_route(rows, row_shard)
            .join(lookup_df, ["_task", self._key, "_shard"])
            .drop("_task", "_shard")
        )

    def _sized(self, table: DataFrame) -> DataFrame:
        output_dir, colocation_key = self._layout
        layout_df = table.select(
            self._key,
            F.xxhash64(output_dir).alias("_folder"),
            F.hash(colocation_key).alias("_neighbours"),
        )
        key_sizes_df = layout_df.join(self._sizes(), self._key, "left")
        return checkpoint(
            key_sizes_df.withColumn(
                "bytes", F.greatest("bytes", F.lit(0)) + _BYTES_PER_KEY
            )
        )


def _target_task_bytes(spark: SparkSession, total: int) -> int:
    """Return the session's advisory partition size, or a smaller size if cores would otherwise be idle."""
    bytes_per_core = max(
        total // spark.sparkContext.defaultParallelism + 1, _LEAST_TASK_BYTES
    )
    return min(
        bytes_per_core,
        get_size_setting_bytes(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        ),
    )


def _assign_folder_tasks(key_sizes_df: DataFrame, task_bytes: int) -> DataFrame:
    """Assign output directories to tasks by cumulative size, so small ones share a task and large ones span several.

    The unpartitioned window processes only one row per directory.
    """
    size_bytes = F.col("bytes")
    byte_offset = F.sum(size_bytes).over(Window.orderBy("_folder")) - size_bytes
    task_range_cols = F.floor(byte_offset / task_bytes).alias("_first_task"), F.ceil(
        size_bytes / task_bytes
    ).alias("_task_count")
    task_ranges_df = (
        key_sizes_df.groupBy("_folder")
        .agg(F.sum(size_bytes).alias("bytes"))
        .select("_folder", *task_range_cols)
    )
    return key_sizes_df.join(F.broadcast(task_ranges_df), "_folder")


def _pack_routes(routes_df: DataFrame) -> DataFrame:
    """Pack each bucket's routes into one row with two parallel arrays. Keys with colliding tags use the first match."""
    entries = F.sort_array(
        F.collect_list(F.struct("_tag", F.col("_task").cast("smallint").alias("_task")))
    )
    buckets_df = routes_df.groupBy("_bucket").agg(entries.alias("_entries"))
    return checkpoint(
        buckets_df.selectExpr(
            "_bucket", "_entries._tag AS _tags", "_entries._task AS _tasks"
        )
    )
