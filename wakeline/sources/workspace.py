"""Working storage in the folder that the cluster names in ``spark.checkpoint.dir``.

Whatever a job stores there outlives the executors that computed it.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.folders import get_file_system

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Thread-local property that holds the parent folder for scratch paths created inside ``releasing_new_folders``.
_TEMP_FOLDER_KEY = "wakeline.passingFolder"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Configuring it is optional only in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured_dir or _get_local_folder(context.master))
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def _get_local_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor of {master} can reach"
        )
    folder = tempfile.mkdtemp(prefix="wakeline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    parent = spark.sparkContext.getLocalProperty(_TEMP_FOLDER_KEY) or get_shared_folder(
        spark
    )
    return f"{parent}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a temporary folder for intermediate tables and delete it when the ``with`` block exits."""
    folder = new_scratch_path(spark, name)
    try:
        yield folder
    finally:
        fs, path = get_file_system(spark, folder)
        fs.delete(path, True)


@contextmanager
def releasing_new_folders(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch folders created in the ``with`` block on exit. Results must be written elsewhere."""
    previous_folder = spark.sparkContext.getLocalProperty(_TEMP_FOLDER_KEY)
    with scratch_folder(spark, "batch") as folder:
        spark.sparkContext.setLocalProperty(_TEMP_FOLDER_KEY, folder)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_TEMP_FOLDER_KEY, previous_folder)


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a reliable checkpoint so that it is computed only once."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
