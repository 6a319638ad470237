"""Stream landed pages directly into the lake, bypassing the topics.

This is the most lenient load: invalid records are rejected individually, and minor data quality
issues are handled with defaults or nulls.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketflow.endpoints import MARKETS, SERIES, TRADES, Endpoint, select_endpoints
from marketflow.functions.json_values import (
    ANY_JSON,
    DOUBLE,
    STRING,
    STRING_ARRAY_AS_JSON,
)
from marketflow.functions.times import SNAPSHOT_TIME, timestamp_literal
from marketflow.maintenance.install import create_missing_tables
from marketflow.operators.pulls import (
    PULL_KEY,
    PULL_STATUS,
    filter_pages_by_endpoint,
    extract_pull_records,
)
from marketflow.operators.records import Field, typed_record_sql
from marketflow.quality.suites import validate_loaded_lake
from marketflow.reporting import log_endpoint_summary
from marketflow.schemas import LAKE_TABLES, PULL_POSITION, TableSpec
from marketflow.session import cached
from marketflow.sources.pages import landing_path, stream_pages
from marketflow.sources.warehouse import Warehouse
from marketflow.streaming.held_pages import PageBatch, get_final_pull_outcomes
from marketflow.streaming.runner import Schedule, Stream, StreamRun, run_streams

DIRECT_LOAD_LOG = TableSpec(
    "direct_load_log",
    "One row for each pull streamed directly into the lake",
    {
        "run_id": "bigint",
        "endpoint": "string",
        "status": "string",
        "streamed": "bigint",
        "appended": "bigint",
        "rejected": "bigint",
    },
)

_EMPTY_JSON = ("null", "[]", "{}", '""')
_IS_LOADABLE = "(missing = '' AND unreadable = '')"


def get_lenient_fields(endpoint: Endpoint) -> list[Field]:
    """Return the endpoint's lake fields with lenient parsing rules.

    Missing required strings default to ''. Invalid doubles and empty JSON values become null.
    """

    def make_lenient(field: Field) -> Field:
        if field.required and field.type is STRING:
            return replace(field, default="''")
        if field.type is DOUBLE:
            return replace(field, lenient=True)
        if field.type in (STRING_ARRAY_AS_JSON, ANY_JSON):
            return replace(field, null_if=_EMPTY_JSON)
        return field

    return [make_lenient(field) for field in endpoint.lake_fields]


def run_direct_load(
    warehouse: Warehouse,
    pages: DataFrame,
    endpoints: Iterable[str] | None = None,
    schedule: Schedule | None = None,
    now: datetime | None = None,
) -> StreamRun:
    """Append each record from a stream of pages to the lake exactly once.

    Each endpoint has its own stream and checkpoint, so it can fail and recover without blocking
    the others. A pull is loaded once its last page has arrived. The ingestion timestamp is `now`
    if given, otherwise each batch's processing time.
    """
    selected_endpoints = select_endpoints(endpoints)
    streams = [
        Stream(
            _stream_name(e),
            filter_pages_by_endpoint(pages, [e]),
            partial(append_pulls, warehouse, e, now),
        )
        for e in selected_endpoints
    ]
    run = run_streams(warehouse, streams, schedule)
    log_endpoint_summary(
        "Records streamed so far, and this run's time",
        get_final_pull_outcomes(warehouse, DIRECT_LOAD_LOG),
        ["streamed", "appended", "rejected"],
        {
            endpoint.name: run.busy_ms[_stream_name(endpoint)]
            for endpoint in selected_endpoints
        },
    )
    return run


def _stream_name(endpoint: Endpoint) -> str:
    return f"direct-{endpoint.name}"


def append_pulls(
    warehouse: Warehouse,
    endpoint: Endpoint,
    now: datetime | None,
    pages: DataFrame,
    token: str,
) -> None:
    """Append one batch of pulls to the endpoint's lake table and log each pull."""
    batch = PageBatch(warehouse, _stream_name(endpoint), pages)
    record_sql = typed_record_sql(
        get_lenient_fields(endpoint), "record AS record_metadata"
    )
    ingested_at_sql = timestamp_literal(now) if now else "current_timestamp()"
    with cached(extract_pull_records(batch.pages, endpoint, record_sql)) as records_df:
        valid_df = records_df.filter(_IS_LOADABLE).selectExpr(
            "*", "record_no AS offset_token", f"{ingested_at_sql} AS ingested_at"
        )
        warehouse.table(endpoint.lake).append(valid_df, token)
        pull_metrics_df = records_df.groupBy(*PULL_KEY).agg(
            expr(f"{PULL_STATUS} AS status"),
            expr("count(record_no) AS streamed"),
            expr(f"count_if({_IS_LOADABLE}) AS appended"),
            expr(f"count_if(NOT {_IS_LOADABLE}) AS rejected"),
        )
        batch.hold_broken(
            warehouse.table(DIRECT_LOAD_LOG).append(pull_metrics_df, token), token
        )


def _load_landed_pages(
    spark: SparkSession,
    data_dir: str,
    endpoints: Iterable[str] | None,
    output_dir: str | None,
    schedule: Schedule | None = None,
) -> Warehouse:
    warehouse = Warehouse.for_output(spark, output_dir)
    pages = stream_pages(spark, landing_path(data_dir))
    run_direct_load(warehouse, pages, endpoints, schedule).raise_failures()
    return warehouse


def _load_and_read_appended_rows(
    spark: SparkSession, data_dir: str, endpoint: Endpoint, output_dir: str | None
) -> DataFrame:
    warehouse = _load_landed_pages(spark, data_dir, [endpoint.name], output_dir)
    lake_df = warehouse.table(endpoint.lake).read(lineage=True, missing_ok=True)
    field_names = [field.name for field in endpoint.fields]
    return lake_df.filter("run_id IS NOT NULL").selectExpr(
        *PULL_POSITION, *field_names, "record_metadata"
    )


def direct_stream_to_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    endpoints: Iterable[str] | None = None,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Stream the landed pages into a new lake and return the status and counts for each pull."""
    warehouse = _load_landed_pages(spark, data_dir, endpoints, output_dir, schedule)
    return get_final_pull_outcomes(warehouse, DIRECT_LOAD_LOG)


def load_and_validate_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Create the five lake tables, stream the landed pages into them and return validation results.

    A restart creates only missing tables, because pages already processed are not streamed again.
    """
    warehouse = Warehouse.for_output(spark, output_dir)
    create_missing_tables(warehouse, LAKE_TABLES)
    pages = stream_pages(spark, landing_path(data_dir))
    run_direct_load(warehouse, pages, now=now).raise_failures()
    return validate_loaded_lake(spark, warehouse.root, now=now)


def direct_series_append(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load series directly and return the appended rows. Lists are JSON text, or null if empty."""
    return _load_and_read_appended_rows(spark, data_dir, SERIES, output_dir)


def direct_markets_append(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load markets directly and return the appended snapshots. Unparseable numbers are null."""
    return _load_and_read_appended_rows(spark, data_dir, MARKETS, output_dir)


def direct_trades_append(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load trades directly and return them, including duplicates. Unparseable numbers are null."""
    return _load_and_read_appended_rows(spark, data_dir, TRADES, output_dir)
