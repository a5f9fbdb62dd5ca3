"""Helpers for paths and intermediate results on any Spark-supported file system. This module never deletes files."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def join_path(folder: str, *parts: str) -> str:
    """Join path components with forward slashes, regardless of platform."""
    return posixpath.join(folder, *parts)


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration used by Spark's readers and writers, including session-level overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path. PySpark has no public API for these."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, normalised path, including its scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_data_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the name of any entry in a folder, or None, ignoring the markers and staging folders that Spark skips."""
    file_system, hadoop_path = _locate(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (status.getPath().getName() for status in statuses)
    return next((name for name in names if not name.startswith(("_", "."))), None)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains any entry visible to Spark's readers."""
    return find_data_entry(spark, folder) is not None


def matching(spark: SparkSession, glob: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _locate(spark, glob)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def walk(
    spark: SparkSession, folder: str, max_depth: int | None = None
) -> Iterator[tuple[str, int, int]]:
    """Yield the relative path, size in bytes and modification time in milliseconds of each file under a folder.

    Paginated listings are fetched lazily: the next page is requested only after the previous one is consumed.

    :param max_depth: the number of subfolder levels to descend into. Unlimited by default.
    """
    file_system, root = _locate(spark, folder)

    def walk_folder(
        hadoop_path: JavaObject, prefix: str
    ) -> Iterator[tuple[str, int, int]]:
        statuses = file_system.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            path = status.getPath()
            if not status.isDirectory():
                yield prefix + path.getName(), status.getLen(), status.getModificationTime()
            elif max_depth is None or prefix.count("/") < max_depth:
                yield from walk_folder(path, f"{prefix}{path.getName()}/")

    if not file_system.isDirectory(root):
        raise NotADirectoryError(f"there is no folder {folder}")
    return walk_folder(root, "")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file as a byte stream, within or across file systems. Fails if the target already exists."""
    delete_source = overwrite = False
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *_locate(spark, source),
        *_locate(spark, target),
        delete_source,
        overwrite,
        _get_hadoop_conf(spark),
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether a path is the folder itself or one of its descendants."""
    qualified_path, qualified_folder = (
        qualify_path(spark, raw_path).rstrip("/") + "/" for raw_path in (path, folder)
    )
    return qualified_path.startswith(qualified_folder)


def validate_no_overlap(spark: SparkSession, output_path: str, input_path: str) -> None:
    """Refuse an output that equals or contains the input, since replacing it could destroy what is being read."""
    if is_within(spark, input_path, output_path):
        raise ValueError(
            f"the output {output_path} equals or contains the input {input_path}"
        )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to all executors.

    If none is configured, fall back to a temporary folder in local mode only.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="slotwise-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared folder."""
    return join_path(
        get_shared_folder(spark), "slotwise", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so it survives executor loss and later source changes."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block. Partitions are recomputed after executor loss."""
    if rows.storageLevel.useDisk or rows.storageLevel.useMemory:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
