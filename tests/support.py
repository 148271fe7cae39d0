"""Helpers for building small test DataFrames and comparing results."""

import io
import math
import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.tables import create_small_dataframe

NAN = math.nan
INF = math.inf
START_TIME = datetime(2000, 2, 28, 12)

POINT_SCHEMA = """
    vessel_id bigint, seq bigint, ts timestamp_ntz, x double, y double, speed double, heading double, label string
"""


def get_data_folder(scale_factor: str) -> str:
    """Return the sample data folder for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def create_isolated_session(
    spark: SparkSession, conf: Mapping[str, object]
) -> SparkSession:
    """Create a session on the same SparkContext with its own config, so other tests are unaffected."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started so far in the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_job_count() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield get_job_count
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def make_track(vessel_id: int = 1, **columns: Sequence) -> list[tuple]:
    """Build ``POINT_SCHEMA`` rows ten minutes apart, using defaults for any omitted columns."""
    length = len(next(iter(columns.values())))
    defaults = {
        "vessel_id": [vessel_id] * length,
        "seq": [vessel_id * 1_000_000 + 3 * i for i in range(length)],
        "ts": [START_TIME + timedelta(minutes=10 * i) for i in range(length)],
        "x": [1.0] * length,
        "y": [1.0] * length,
        "speed": [2.0] * length,
        "heading": [90.0] * length,
        "label": ["拖网"] * length,
    }
    return list(zip(*(defaults | columns).values(), strict=True))


def points(spark: SparkSession, *tracks: list[tuple]) -> DataFrame:
    """Build a points DataFrame from the tracks, reversed so that tests cannot rely on input row order."""
    return create_small_dataframe(
        spark, [row for track in tracks for row in track][::-1], POINT_SCHEMA
    )


def collect_column(df: DataFrame, column: str, order_by: str = "seq") -> list:
    """Collect one column's values, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    keys: Sequence[str] = (),
) -> None:
    """Assert that column names, types and values match. Doubles use a relative and absolute tolerance of 1e-9.

    Rows are aligned by sorting on ``keys``, which defaults to all non-double columns.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    keys = list(keys) or [
        name for name in actual.column_names if name not in double_cols
    ]
    actual, expected = (
        table.sort_by([(key, "ascending") for key in keys])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        left, right = (table[name].to_numpy() for table in (actual, expected))
        is_equal = (
            np.isclose(left, right, rtol=1e-9, atol=1e-9)
            if name in double_cols
            else left == right
        )
        mismatches = np.flatnonzero(
            np.where(expected[name].is_null(), actual[name].is_valid(), ~is_equal)
        )
        examples = [
            (actual.select(keys).slice(i, 1).to_pylist(), left[i], right[i])
            for i in mismatches[:3]
        ]
        assert (
            not examples
        ), f"{name} differs in {len(mismatches)} rows, such as {examples}"


def macro_f1(y_true: Sequence, y_pred: Sequence) -> float:
    """Compute a reference macro-F1 score directly from its definition."""
    y_true, y_pred = np.asarray(y_true), np.asarray(y_pred)
    class_masks = [(y_true == label, y_pred == label) for label in {*y_true, *y_pred}]
    return np.mean(
        [
            2 * np.sum(true & pred) / (np.sum(true) + np.sum(pred))
            for true, pred in class_masks
        ]
    )


def read_csv_lines(folder: Path) -> list[str]:
    """Return the sorted lines of all CSV files in a folder."""
    return sorted(
        line
        for path in folder.glob("*.csv")
        for line in path.read_text(encoding="utf-8").splitlines()
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map each file under a folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def fit_reference_softmax(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the stacking model with Newton's method and return its probabilities. Training excludes NaN labels."""
    labelled = ~np.isnan(labels)
    classes = np.unique(labels[labelled]).astype(int)
    design = np.column_stack([features, np.ones(len(features))])
    x_train = design[labelled]
    y_train = labels[labelled, None] == classes
    penalty = np.tile([1.0] * features.shape[1] + [0.0], len(classes))
    weights = np.zeros(len(penalty))
    for _ in range(30):
        exp_logits = np.exp(design @ weights.reshape(len(classes), -1).T)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = (
            0.5 * ((probs[labelled] - y_train).T @ x_train).ravel() + penalty * weights
        )
        hessians = (
            np.kron(np.diag(p) - np.outer(p, p), np.outer(x, x))
            for p, x in zip(probs[labelled], x_train)
        )
        weights -= np.linalg.lstsq(0.5 * sum(hessians) + np.diag(penalty), gradient)[0]
    return probs @ np.eye(3)[classes]
