"""SparkSession configuration and shared Spark utilities."""

import json
import threading
import weakref
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Settings required by any session that reads or writes the tables.
TABLE_SETTINGS = {
    # The default timestamp encoding has no statistics, which prevents file skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A page body can be 1 MB, so the default batch size of 4096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Keep the last value of a duplicate JSON key instead of rejecting the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
SETTINGS = {
    **TABLE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parsing 1 MB of compressed JSON takes seconds, so smaller partitions are still worthwhile.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Five concurrent streams generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SETTINGS_LOCK = threading.Lock()
_PREPARED_SESSIONS = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("marketflow").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_table_settings(spark: SparkSession) -> None:
    """Apply `TABLE_SETTINGS` to an existing session without overriding values already set."""
    if spark not in _PREPARED_SESSIONS:
        for name, value in TABLE_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
        _PREPARED_SESSIONS.add(spark)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for reuse across actions and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Keep the block short, as it holds a lock."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


def run_in_parallel(spark: SparkSession, func: Callable, items: Collection) -> list:
    """Apply `func` to a few items, one thread each, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small metadata DataFrame from literal rows without using a Python worker."""
    rows_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    row_type = ", ".join(f"{name}: {sql_type}" for name, sql_type in columns.items())
    parsed = from_json(
        lit(rows_json), f"array<struct<{row_type}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
