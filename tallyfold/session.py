"""SparkSession factory with defaults tuned for these jobs. The jobs also run on any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Step logs compress to about one byte per row, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_spark_session(
    local_cores: int | None = None, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on `local_cores` threads if given, otherwise on the master set by `spark-submit`."""
    builder = SparkSession.builder.appName("tallyfold").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=config_overrides or {}).getOrCreate()
