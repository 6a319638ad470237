"""The keyed load: merges landed pages into the store, loading each pull atomically."""

import time
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from marketflow.endpoints import (
    MARKETS,
    SERIES,
    SPORTS,
    TAGS,
    TRADES,
    Endpoint,
    select_endpoints,
)
from marketflow.errors import LoadFailedError
from marketflow.functions.times import SNAPSHOT_TIME, timestamp_literal
from marketflow.loads.pause import raise_if_paused
from marketflow.loads.run_log import RunningLogEntries
from marketflow.operators.keyed import (
    deduplicate_new_records,
    get_max_id,
    last_per_key,
    with_surrogate_ids,
)
from marketflow.operators.pulls import (
    PULL_KEY,
    filter_pages_by_endpoint,
    extract_pull_records,
)
from marketflow.operators.records import typed_record_sql
from marketflow.plans.monitoring import count_table_rows
from marketflow.reporting import logger, log_summary, log_endpoint_summary
from marketflow.schemas import STORE_TABLES
from marketflow.session import run_in_parallel, union_all
from marketflow.sources.pages import landing_path, read_pages
from marketflow.sources.scratch import staged
from marketflow.sources.warehouse import Warehouse


def load_store(
    warehouse: Warehouse,
    pages: DataFrame,
    endpoints: Iterable[str] | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Load the pulls of the named endpoints, or raise if loading is paused; see `load_pulls`."""
    selected_endpoints = select_endpoints(endpoints)
    raise_if_paused(warehouse)
    return load_pulls(warehouse, pages, selected_endpoints, now or datetime.now(UTC))


def load_pulls(
    warehouse: Warehouse, pages: DataFrame, endpoints: Sequence[Endpoint], now: datetime
) -> DataFrame:
    """Load the endpoints in parallel and return the completed log rows of their pulls.

    Equivalent to loading the pulls sequentially by run_id, but all pulls of an endpoint are merged
    in a single write. A broken pull, or one with an invalid record, is logged as an error without
    blocking the others. Reloading the same pages is idempotent for the five data tables.
    """
    entries = RunningLogEntries.open(
        warehouse, filter_pages_by_endpoint(pages, endpoints), now
    )
    failed, durations_ms = [], {}

    def load_endpoint(endpoint: Endpoint) -> DataFrame:
        start_time = time.monotonic()
        try:
            validated = staging.enter_context(staged(validate_pulls(pages, endpoint)))
            outcomes = _merge_pulls(warehouse, endpoint, validated, now)
        except Exception as error:
            logger.exception("Could not load %s", endpoint.name)
            failed.append(endpoint.name)
            outcomes = _build_failure_outcomes(
                filter_pages_by_endpoint(entries.rows, [endpoint]), error
            )
        durations_ms[endpoint.name] = int((time.monotonic() - start_time) * 1000)
        return outcomes.selectExpr("*", f"{durations_ms[endpoint.name]} AS duration_ms")

    with ExitStack() as staging:
        log_rows = entries.close(
            union_all(run_in_parallel(warehouse.spark, load_endpoint, endpoints))
        )

    log_endpoint_summary(
        "Records loaded",
        log_rows,
        ["records_fetched", "records_upserted"],
        durations_ms,
    )
    log_summary(
        "Rows per table", count_table_rows(warehouse, warehouse.existing(STORE_TABLES))
    )
    if failed:
        raise LoadFailedError(
            f"Could not load {', '.join(sorted(failed))}; see the ingestion log"
        )
    return log_rows


def validate_pulls(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the endpoint's typed records, with `error_message` set on all rows of failed pulls."""
    error_sql = """CASE
        WHEN record_no IS NULL THEN fault
        WHEN missing != '' THEN concat('record ', record_no, ' lacks ', missing)
        WHEN unreadable != '' THEN concat('record ', record_no, ' has an unreadable ', unreadable)
    END"""
    first_error_sql = (
        "min_by(problem, if(problem IS NULL, NULL, coalesce(record_no, 0)))"
    )
    return (
        extract_pull_records(pages, endpoint, typed_record_sql(endpoint.fields))
        .selectExpr("*", f"{error_sql} AS problem")
        .selectExpr(
            *PULL_KEY,
            "record_no",
            *(field.name for field in endpoint.fields),
            f"{first_error_sql} OVER (PARTITION BY run_id, endpoint) AS error_message",
        )
    )


def merge_records(
    warehouse: Warehouse, endpoint: Endpoint, records: DataFrame
) -> DataFrame:
    """Merge staged records into the endpoint's store table as if applied in source order.

    Returns the applied records: all of them for a mutable endpoint (upsert), and only the inserted
    ones for an insert-only endpoint, which keeps the first record per key.
    """
    table = warehouse.table(endpoint.store)
    key = endpoint.store.key
    existing = table.read()
    order = ["run_id", "record_no"]
    if endpoint.mutable:
        table.upsert(last_per_key(records, key, order))
        return records
    inserts = deduplicate_new_records(records, existing, key, order)
    if endpoint.generated_id:
        max_id = get_max_id(existing, endpoint.generated_id)
        inserts = with_surrogate_ids(
            inserts.sortWithinPartitions(*key), endpoint.generated_id, max_id
        )
    return table.append(inserts)


def _merge_pulls(
    warehouse: Warehouse, endpoint: Endpoint, validated: DataFrame, now: datetime
) -> DataFrame:
    valid_records = validated.filter("error_message IS NULL AND record_no IS NOT NULL")
    timestamped = valid_records.selectExpr(
        "*", f"{timestamp_literal(now)} AS ingested_at"
    )
    merged = merge_records(warehouse, endpoint, timestamped)
    merged_keys = merged.select("run_id", *endpoint.store.key).distinct()
    metric_inputs = [
        validated.select("run_id", "record_no", "error_message"),
        merged_keys.selectExpr("run_id", "true AS is_merged_key"),
    ]
    return (
        union_all(metric_inputs)
        .groupBy("run_id")
        .agg(
            expr(f"'{endpoint.name}' AS endpoint"),
            expr("if(max(error_message) IS NULL, 'success', 'error') AS status"),
            expr(
                "count(record_no) FILTER (WHERE error_message IS NULL) AS records_fetched"
            ),
            expr("count(is_merged_key) AS records_upserted"),
            expr("max(error_message) AS error_message"),
        )
    )


def _build_failure_outcomes(log_rows: DataFrame, error: Exception) -> DataFrame:
    outcomes = log_rows.selectExpr(
        *PULL_KEY, "'error' AS status", "records_fetched", "records_upserted"
    )
    return outcomes.withColumn("error_message", lit(str(error)))


def ingest_keyed_store(
    spark: SparkSession,
    data_dir: str,
    *,
    endpoints: Iterable[str] | None = None,
    output_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load all landed pages into the store and return each pull's status and record counts."""
    warehouse = Warehouse.for_output(spark, output_dir, start_from=data_dir)
    log_rows = load_store(
        warehouse, read_pages(spark, landing_path(data_dir)), endpoints, now
    )
    return log_rows.selectExpr(
        *PULL_KEY,
        "status",
        "bigint(records_fetched) AS records_fetched",
        "bigint(records_upserted) AS records_upserted",
    )


def _load_and_read_table(
    spark: SparkSession,
    data_dir: str,
    endpoint: Endpoint,
    output_dir: str | None,
    now: datetime,
) -> DataFrame:
    warehouse = Warehouse.for_output(spark, output_dir, start_from=data_dir)
    load_store(
        warehouse, read_pages(spark, landing_path(data_dir)), [endpoint.name], now
    )
    return warehouse.read(endpoint.store)


def ingest_series_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Upsert the latest series record per ticker, applying defaults, and return the table."""
    return _load_and_read_table(spark, data_dir, SERIES, output_dir, now)


def ingest_markets_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Upsert the latest market record per ticker, including its nulls, and return the table."""
    return _load_and_read_table(spark, data_dir, MARKETS, output_dir, now)


def ingest_trades_insert_new(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Insert new trades, deduplicated by id, and return the table. Existing trades never change."""
    return _load_and_read_table(spark, data_dir, TRADES, output_dir, now)


def ingest_category_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Insert new (category, tag) pairs and return the table. Existing pairs never change."""
    return _load_and_read_table(spark, data_dir, TAGS, output_dir, now)


def ingest_sports_filters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Insert new sports filters, each with a unique surrogate id, and return the table."""
    return _load_and_read_table(spark, data_dir, SPORTS, output_dir, now)
