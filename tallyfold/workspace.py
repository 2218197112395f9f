"""Utilities for working directories on storage shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfold-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


class ScratchDirectory:
    """A temporary directory for intermediate data, deleted on application exit or by calling `remove`."""

    def __init__(self, spark: SparkSession):
        self.path = make_unique_path(spark, "scratch")
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self, subdirectory: str = "") -> None:
        """Recursively delete the scratch directory, or only the given subdirectory."""
        if ".." in subdirectory.split("/"):
            raise ValueError(f"{subdirectory} does not lie inside the scratch folder")
        path = self._location.suffix(f"/{subdirectory}")
        self._file_system.delete(path, True)
        self._file_system.cancelDeleteOnExit(path)


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and read it back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics. Filters on
    the `partition_by` column benefit from partition pruning.
    """
    spark = rows.sparkSession
    folder = f"{ScratchDirectory(spark).path}/rows"
    rows.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a `with` block.

    Lineage is preserved, so lost partitions can be recomputed. The optimizer gets accurate size statistics.
    """
    # Without this, even a small DataFrame would be cached, and later written, with the full shuffle partition count.
    with session_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names from a single listing, or an empty list if the directory does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains Spark's `_SUCCESS` marker."""
    file_system, marker = _get_filesystem_and_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker)


def write_text_file(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a small text file to any Hadoop-compatible file system. The file must not already exist."""
    file_system, path = _get_filesystem_and_path(spark, file_path)
    with closing(file_system.create(path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text_file(spark: SparkSession, file_path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, file_path)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_filesystem_and_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
