"""Spark session utilities and the two settings that limit the size of Wakeline's tasks on a cluster."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.wakeline.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.wakeline.maxBroadcastRows"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The feature plan alone nearly fills the default codegen cache, and streaming reruns it for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A track store is written sorted with one file per bucket, so reads can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Streaming state holds every message ID, so it must not be limited by executor heap size.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with Wakeline's default settings. The library also works with any existing session."""
    return (
        SparkSession.builder.appName("wakeline")
        .config(map={**_SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session on the same cluster with the given overrides, without affecting concurrent jobs."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def job_pool(
    spark: SparkSession, size: int
) -> Iterator[Callable[[Callable, Iterable], list]]:
    """Yield a parallel ``map`` that uses up to ``size`` threads, which inherit the caller's Spark job group."""
    pool = ThreadPoolExecutor(max(size, 1))
    wrap_target = inheritable_thread_target(spark)
    try:
        yield lambda func, items: [
            future.result()
            for future in [pool.submit(wrap_target(func), item) for item in items]
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per track that a task may hold in memory. Longer tracks are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))
