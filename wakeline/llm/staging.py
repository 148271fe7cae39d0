"""Checkpoint the steps of a long job to shared storage, so that executor loss only reruns the current step."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wakeline.session import overriding
from wakeline.sources.tables import write_table
from wakeline.sources.workspace import new_scratch_path, scratch_folder

Stage = Callable[[DataFrame], DataFrame]

# A step's shuffle files are unused once it is written. Without cleanup they remain until the next garbage collection.
_STAGE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def staging(spark: SparkSession, name: str) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame and reads it back. All staged tables are deleted on context exit."""
    with scratch_folder(spark, name) as staging_dir:
        yield lambda df: _store(df, f"{staging_dir}/{uuid.uuid4().hex}")


def persist_result(df: DataFrame, name: str) -> DataFrame:
    """Materialise a DataFrame that an operator's result still depends on after the operator returns."""
    return _store(df, new_scratch_path(df.sparkSession, name))


def _store(df: DataFrame, path: str) -> DataFrame:
    with overriding(df.sparkSession, _STAGE_SPARK_CONF):
        return write_table(df, path)
