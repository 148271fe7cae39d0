"""Read and write Parquet tables: schema-validated inputs and job outputs."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.columns import quoted
from wakeline.sources.folders import find_completed_attempts, new_attempt_path
from wakeline.sources.workspace import new_scratch_path

_MEASURES_SCHEMA = "x double, y double, speed double, heading double"

SCHEMAS = {
    "train_reports": f"seq bigint, vessel_id bigint, {_MEASURES_SCHEMA}, report_time string, label string",
    "test_reports": f"seq bigint, vessel_id bigint, {_MEASURES_SCHEMA}, report_time string",
    "report_feed": (
        f"message_id bigint, vessel_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, {_MEASURES_SCHEMA}"
    ),
    "archive_labels": "vessel_id bigint, label string",
    "archive_scores": "vessel_id bigint, model string, fold int, scores array<double>",
    "archive_rounds": "vessel_id bigint, fold int, picks array<int>",
}

# By default, a streaming file source ignores files last modified more than a week before the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong data type."""


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet``, validate its schema and select the declared columns."""
    df = spark.read.parquet(f"{folder}/{table_name}.parquet")
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[table_name])
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
    return df.select(*expected_types)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back from storage. Fails if the table already exists, leaving it unchanged."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*map(quoted, df.columns))
    )


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), inputs: str = ""
) -> DataFrame:
    """Write the next version of a table. Earlier and incomplete versions are left unchanged, so reruns are safe.

    ``inputs`` is a fingerprint of the inputs that produced ``df``, used by :func:`read_if_current`.
    """
    version = (
        max(find_completed_attempts(df.sparkSession, path, "version"), default=0) + 1
    )
    return write_table(
        df,
        new_attempt_path(path, "version", version, inputs and f"-{inputs}"),
        partition_by,
    )


def read_if_current(
    spark: SparkSession, path: str, inputs: str, schema: str | None = None
) -> DataFrame | None:
    """Read the latest complete version of a table if its fingerprint matches ``inputs``; otherwise return ``None``."""
    *_, latest_path = "", *find_completed_attempts(spark, path, "version").values()
    if not latest_path.endswith(f"-{inputs}"):
        return None
    if schema is None:
        return spark.read.parquet(latest_path)
    return (
        spark.read.schema(schema)
        .parquet(latest_path)
        .select(StructType.fromDDL(schema).names)
    )


def is_published(spark: SparkSession, path: str) -> bool:
    return bool(find_completed_attempts(spark, path, "version"))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete version of a table written by :func:`publish_table`."""
    version_paths = find_completed_attempts(spark, path, "version")
    if not version_paths:
        raise FileNotFoundError(f"No complete version of a table in {path}")
    return spark.read.parquet(version_paths[max(version_paths)])


def stage_table(df: DataFrame, table_name: str) -> DataFrame:
    """Materialize a DataFrame for reuse by downstream steps. Unlike a checkpoint, this allows column pruning."""
    return write_table(df, new_scratch_path(df.sparkSession, table_name))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows whose count doesn't grow with the data, such as one per feature or trial."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
