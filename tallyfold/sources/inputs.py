"""Input table readers. Each table is stored at `<data_dir>/<name>.parquet`, as a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyfold.operators.sizing import get_parallelism
from tallyfold.sources.schemas import INPUT_SCHEMAS
from tallyfold.workspace import list_directory

# Limit the micro-batch size on a backlog, so that a restart reprocesses little and each batch fits in the cache.
_BATCH_BYTES_PER_TASK = 2**28


def _resolve_stored_schema(
    spark: SparkSession, path: str, declared_schema: StructType
) -> StructType:
    """Return the declared schema with the stored column names, which often differ in case or surrounding whitespace.

    Columns are validated against one Parquet footer, because the reader would silently fill missing ones with nulls.
    """
    stored_names = {
        column.strip().lower(): column for column in spark.read.parquet(path).columns
    }
    missing_cols = [
        column for column in declared_schema.names if column not in stored_names
    ]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    return StructType(
        [
            StructField(stored_names[field.name], field.dataType)
            for field in declared_schema
        ]
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises ValueError if a column is missing."""
    path = f"{data_dir}/{name}.parquet"
    declared_schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    return (
        spark.read.schema(_resolve_stored_schema(spark, path, declared_schema))
        .parquet(path)
        .toDF(*declared_schema.names)
    )


def read_saved_models(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    """Read the saved models of the given type ('svm', 'dqn' or 'q_table'), along with their names."""
    return (
        read_input(spark, data_dir, "saved_models")
        .select("model_name", model_type)
        .filter(F.col(model_type).isNotNull())
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table with its declared schema. New files become new micro-batches; the directory may start empty."""
    path = f"{data_dir}/{name}.parquet"
    declared_schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    has_files = any(
        not entry.startswith(("_", ".")) for entry in list_directory(spark, path)
    )
    reader = spark.readStream.schema(
        _resolve_stored_schema(spark, path, declared_schema)
        if has_files
        else declared_schema
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", get_parallelism(spark) * _BATCH_BYTES_PER_TASK
        )
    # The streaming file source accepts a single file only via a glob, so use one that matches just this name.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet").toDF(*declared_schema.names)
