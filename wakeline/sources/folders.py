"""Path and directory utilities for any file system that Spark can read."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` that Spark uses for a path, and the corresponding Hadoop ``Path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = get_file_system(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(
    spark: SparkSession, pattern: str, files_only: bool = False
) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    fs, hadoop_path = get_file_system(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return sorted(
        status.getPath().toString()
        for status in statuses or ()
        if not files_only or status.isFile()
    )


def list_complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Return the directories that match a glob pattern and contain a ``_SUCCESS`` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def new_attempt_path(
    base_path: str, step_type: str, step_number: int, suffix: str = ""
) -> str:
    """Return a unique path for one attempt at a numbered step, such as a batch or a fold.

    Failed attempts are not cleaned up.
    """
    return f"{base_path}/{step_type}={step_number}/try=t{uuid.uuid4().hex}{suffix}"


def find_completed_attempts(
    spark: SparkSession, base_path: str, step_type: str, last_table: str = ""
) -> dict[int, str]:
    """Map each step number to the directory of its completed attempt.

    An attempt is complete when its directory, or its ``last_table`` subdirectory if given, has a ``_SUCCESS`` marker.
    """
    suffix = f"/{last_table}" if last_table else ""
    attempt_paths = [
        table_path.removesuffix(suffix)
        for table_path in list_complete_tables(
            spark, f"{base_path}/{step_type}=*/try=*{suffix}"
        )
    ]
    return dict(
        sorted(
            (int(path.split("/")[-2].removeprefix(f"{step_type}=")), path)
            for path in attempt_paths
        )
    )
