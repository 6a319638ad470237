"""Operational reports on table sizes, data freshness, topics and the ingestion log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from marketflow.functions.times import (
    SNAPSHOT_TIME,
    to_utc,
    timestamp_literal,
    micros_between,
    format_utc,
)
from marketflow.operators.ordered import Timeline
from marketflow.schemas import (
    INGESTION_LOG,
    MAIN_LAKE_TABLES,
    STORE_MARKETS,
    STORE_SERIES,
    STORE_TABLES,
    STORE_TRADES,
    TableSpec,
)
from marketflow.session import union_all
from marketflow.sources.topics import get_topic_folder
from marketflow.sources.warehouse import Warehouse, read_table

# The column in each table that records when the exchange last modified a row.
SOURCE_TIMESTAMP_COLUMNS = {
    STORE_TRADES: "created_time",
    STORE_MARKETS: "updated_time",
    STORE_SERIES: "last_updated_ts",
}


def count_table_rows(warehouse: Warehouse, specs: Sequence[TableSpec]) -> DataFrame:
    """Count the rows in each table."""
    return union_all(
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name", "count(*) AS row_count"
        )
        for spec in specs
    )


def get_table_shapes(warehouse: Warehouse, specs: Sequence[TableSpec]) -> DataFrame:
    """Return each table's row count and the number of columns in its stored schema."""
    return union_all(
        count_table_rows(warehouse, [spec]).withColumn(
            "column_count", lit(len(warehouse.table(spec).stored_columns()))
        )
        for spec in specs
    )


def store_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six store tables."""
    return count_table_rows(Warehouse(spark, data_dir), STORE_TABLES).orderBy(
        "table_name"
    )


def store_freshness(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report the latest record time and age of the last load for trades, markets and series."""
    age = f"bigint(round({micros_between('max(ingested_at)', timestamp_literal(now))} * 0.000001))"
    return union_all(
        read_table(spark, data_dir, spec).selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
            f"max({timestamp_col}) AS latest_record",
            f"concat({age}, 's ago') AS last_ingest",
        )
        for spec, timestamp_col in SOURCE_TIMESTAMP_COLUMNS.items()
    )


def lake_status(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[TableSpec] = MAIN_LAKE_TABLES,
) -> DataFrame:
    """Report the row count and latest ingestion time of each lake table."""
    return union_all(
        read_table(spark, data_dir, spec).selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce({format_utc('max(ingested_at)')}, 'no data') AS latest_ingest",
        )
        for spec in tables
    ).orderBy("table_name")


def get_partition_status(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range and latest produce time per topic partition."""
    return messages.groupBy("topic", "partition_no").agg(
        expr("count(*) AS messages"),
        expr("min(offset_no) AS first_offset"),
        expr("max(offset_no) AS last_offset"),
        expr("max(produced_at) AS last_produced_at"),
    )


def topic_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of every partition in the topic folder, including unrelated topics."""
    return get_partition_status(get_topic_folder(spark, data_dir).read())


def _get_latest_runs(log: DataFrame, count: int) -> DataFrame:
    return (
        log.orderBy(desc("started_at"), desc("log_id"))
        .limit(count)
        .selectExpr(
            "log_id",
            "endpoint",
            "records_fetched",
            "records_upserted",
            "status",
            "error_message",
            "concat(duration_ms, 'ms') AS duration",
            f"{format_utc('started_at')} AS started",
            f"{format_utc('completed_at')} AS completed",
        )
    )


def run_history(spark: SparkSession, data_dir: str, *, count: int = 30) -> DataFrame:
    """Return the latest ingestion runs regardless of age, including error messages."""
    return _get_latest_runs(read_table(spark, data_dir, INGESTION_LOG), count)


def recent_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 20,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return the latest ingestion runs from the last 24 hours."""
    cutoff = timestamp_literal(to_utc(now) - timedelta(hours=24))
    log = read_table(spark, data_dir, INGESTION_LOG).filter(f"started_at > {cutoff}")
    return _get_latest_runs(log, count).drop("error_message", "completed")


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, errors, record counts and duration per endpoint, plus a TOTAL row.

    Endpoints load concurrently, so the total is wall-clock time rather than the sum of durations.
    """
    count_cols = ("runs", "errors", "fetched", "upserted")
    stats = (
        read_table(spark, data_dir, INGESTION_LOG)
        .groupBy("endpoint")
        .agg(
            expr("count(*) AS runs"),
            expr("count_if(status = 'error') AS errors"),
            expr("coalesce(sum(records_fetched), 0) AS fetched"),
            expr("coalesce(sum(records_upserted), 0) AS upserted"),
            expr("coalesce(sum(duration_ms), 0) AS time_ms"),
            expr("min(started_at) AS first_start"),
            expr("max(completed_at) AS last_end"),
        )
    )
    total = stats.selectExpr(
        "'TOTAL' AS endpoint",
        "true AS is_total",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols),
        f"{micros_between('min(first_start)', 'max(last_end)')} div 1000 AS time_ms",
    )
    return stats.selectExpr(
        "endpoint", "false AS is_total", *count_cols, "time_ms"
    ).union(total)


def ingestion_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    longer_than: timedelta = timedelta(hours=1),
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Find long gaps between an endpoint's successful runs and count the failed runs in each.

    The gap since the last success is marked as open and ends at `now`.
    """
    run_starts = (
        read_table(spark, data_dir, INGESTION_LOG)
        .filter(
            f"status IN ('success', 'error') AND started_at <= {timestamp_literal(now)}"
        )
        .groupBy("endpoint", "started_at")
        .agg(
            expr("bool_or(status = 'success') AS succeeded"), expr("count(*) AS loads")
        )
    )
    success_time = "if(succeeded, started_at, NULL)"
    gap_micros = micros_between("gap_start", "gap_end")
    # A successful run and the failures after it share next_success, which identifies the gap.
    return (
        Timeline.of(run_starts, ["endpoint"], "started_at")
        .with_later(next_success=("min", success_time))
        .rows.groupBy("endpoint", "next_success")
        .agg(
            expr(f"max({success_time}) AS gap_start"),
            expr(f"coalesce(next_success, {timestamp_literal(now)}) AS gap_end"),
            expr(
                f"sum(if(succeeded OR started_at = {timestamp_literal(now)}, 0, loads)) AS failed_runs"
            ),
        )
        .filter(f"{gap_micros} > {longer_than // timedelta(microseconds=1)}")
        .selectExpr(
            "endpoint",
            "gap_start",
            "gap_end",
            f"{gap_micros} div 1000000 AS gap_seconds",
            "failed_runs",
            "next_success IS NULL AS is_open",
        )
    )
