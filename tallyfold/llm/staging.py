"""Staging tables in shared storage that are deleted as soon as a job no longer needs them."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyfold.workspace import ScratchDirectory, session_setting

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MANAGE_PARTITIONS_SETTING = "spark.sql.hive.manageFilesourcePartitions"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
# Rows can be megabytes in size, so check the page size from the first row and disable dictionary encoding.
_WRITE_OPTIONS = {
    "parquet.block.size": 2**25,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


class Staging:
    """Context manager for staging tables that survive executor loss. Tables are deleted on exit unless `keep` is set.

    A materialised table no longer depends on its upstream shuffles, so their files are deleted immediately. Peak
    disk usage is therefore that of the job's largest step, rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[tuple[DataFrame, ScratchDirectory]] = []

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*(staged_df for staged_df, _ in self._folders))

    def write(self, df: DataFrame, *partition_by: str, keep: bool = False) -> DataFrame:
        """Materialise `df` as Parquet and read it back. With `keep`, the files remain until the application ends."""
        scratch_dir = ScratchDirectory(self._spark)
        path = f"{scratch_dir.path}/rows"
        with session_setting(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            df.write.options(**_WRITE_OPTIONS).parquet(
                path, partitionBy=list(partition_by) or None
            )
        staged_df = self._spark.read.schema(df.schema).parquet(path)
        if not keep:
            self._folders.append((staged_df, scratch_dir))
        return staged_df

    def write_bucketed(
        self,
        df: DataFrame,
        key: str,
        n_buckets: int,
        partition_by: str,
        keep: bool = False,
    ) -> DataFrame:
        """Like `write`, but bucket the table into `n_buckets` so that grouping by `key` avoids a shuffle.

        Spark reads bucketing metadata only from the catalog, so the table is registered for the duration of the write.
        """
        spark = self._spark
        scratch_dir = ScratchDirectory(self._spark)
        table_name = f"staging_{uuid4().hex}"
        empty_writer = (
            df.limit(0)
            .write.options(**_WRITE_OPTIONS)
            .partitionBy(partition_by)
            .bucketBy(n_buckets, key)
        )
        with (
            session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"),
            session_setting(spark, _MANAGE_PARTITIONS_SETTING, "false"),
            session_setting(spark, _MAX_BUCKETS_SETTING, str(n_buckets)),
        ):
            # Create the table empty and insert afterwards, because `saveAsTable` would leave shuffle files on disk.
            empty_writer.saveAsTable(
                table_name, "parquet", path=f"{scratch_dir.path}/rows"
            )
            try:
                df.select(spark.table(table_name).columns).write.insertInto(table_name)
                staged_df = spark.table(table_name)
            finally:
                spark.sql(f"DROP TABLE {table_name}")
        if not keep:
            self._folders.append((staged_df, scratch_dir))
        return staged_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete tables staged by this instance. They must not be read afterwards."""
        released_ids = {id(df) for df in dfs}
        for df, scratch_dir in self._folders:
            if id(df) in released_ids:
                scratch_dir.remove()
        self._folders = [
            entry for entry in self._folders if id(entry[0]) not in released_ids
        ]

    def release_partitions(self, df: DataFrame, column: str, *values: str) -> None:
        """Delete the given partitions of a staged table. They must not be read afterwards."""
        (scratch_dir,) = (
            scratch_dir for staged_df, scratch_dir in self._folders if staged_df is df
        )
        for value in values:
            scratch_dir.remove(f"rows/{column}={value}")
