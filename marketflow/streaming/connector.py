"""Connector that streams and parses each of the five topics into its own lake table."""

import json
import math
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from marketflow.endpoints import (
    ENDPOINTS,
    MARKETS,
    SERIES,
    SPORTS,
    TAGS,
    TRADES,
    Endpoint,
    select_endpoints,
)
from marketflow.schemas import MESSAGE_POSITION, TableSpec
from marketflow.session import cached, create_literal_df, union_all
from marketflow.sources.topics import BULK_LIMITS, FlushLimits, Topics, get_topic_folder
from marketflow.sources.warehouse import Warehouse
from marketflow.streaming.messages import (
    DEAD_LETTERS,
    filter_valid_messages,
    parse_messages,
    to_dead_letters,
)
from marketflow.streaming.producer import publish_topic_records
from marketflow.streaming.runner import (
    CHECKPOINTS_DIR,
    Schedule,
    Stream,
    StreamRun,
    run_streams,
    get_stream_state,
)

CONNECTOR_BATCHES = TableSpec(
    "connector_batches",
    "What each batch of the connector took from each partition, and how long the batch took",
    {
        "topic": "string",
        "partition_no": "int",
        "first_offset": "bigint",
        "last_offset": "bigint",
        "consumed": "bigint",
        "rejected": "bigint",
        "value_bytes": "bigint",
        "time_ms": "bigint",
    },
)

_FLUSH_COLUMN = "flush_no"


def run_connector(
    warehouse: Warehouse,
    topics: Topics,
    endpoints: Iterable[str] | None = None,
    limits: FlushLimits = FlushLimits(),
    stop_event: threading.Event | None = None,
) -> StreamRun:
    """Write each message exactly once to either its lake table or the dead-letter table.

    Runs until caught up or, if `stop_event` is given, flushes every `limits.seconds` until it is
    set. Limits and progress are tracked per topic, so a later run may select different topics.
    """
    streams = [
        Stream(
            _stream_name(topics, endpoint),
            topics.stream([endpoint], limits),
            partial(_write_in_flushes, warehouse, topics, endpoint, limits.records),
        )
        for endpoint in select_endpoints(endpoints)
    ]
    return run_streams(
        warehouse, streams, Schedule(limits.seconds, stop_event) if stop_event else None
    )


def _stream_name(topics: Topics, endpoint: Endpoint) -> str:
    return f"connector-{endpoint.topic(topics.prefix)}"


def _write_in_flushes(
    warehouse: Warehouse,
    topics: Topics,
    endpoint: Endpoint,
    max_records: int | None,
    batch: DataFrame,
    token: str,
) -> None:
    """Write a micro-batch, flushing whenever the accumulated files reach `max_records`.

    Spark can limit a file source by bytes but not by record count. Flush boundaries are persisted
    first so that a replay reuses them even if the limit has changed.
    """
    if "file" not in batch.columns:
        return route_messages(warehouse, endpoint, batch, [token])
    manifest_path = f"{warehouse.root}/{CHECKPOINTS_DIR}/{_stream_name(topics, endpoint)}/flushes/{token}"
    with cached(batch):
        if not warehouse.files.exists(manifest_path):
            warehouse.files.publish_text(
                manifest_path, json.dumps(_group_files_into_flushes(batch, max_records))
            )
        if flushes := json.loads(warehouse.files.read_text(manifest_path)):
            tokens = [f"{token}.{flush_no}" for flush_no in range(len(flushes))]
            route_messages(
                warehouse, endpoint, _with_flush_numbers(batch, flushes), tokens
            )


def _group_files_into_flushes(
    batch: DataFrame, max_records: int | None
) -> list[list[str]]:
    flushes, remaining_capacity = [], 0
    for file, message_count in sorted(batch.groupBy("file").count().collect()):
        if remaining_capacity <= 0:
            flushes.append([])
            remaining_capacity = max_records or math.inf
        flushes[-1].append(file)
        remaining_capacity -= message_count
    return flushes


def _with_flush_numbers(
    batch: DataFrame, flushes: Sequence[Sequence[str]]
) -> DataFrame:
    if len(flushes) == 1:
        return batch
    rows = [
        (file, flush_no) for flush_no, files in enumerate(flushes) for file in files
    ]
    lookup_df = create_literal_df(
        batch.sparkSession, {"file": "string", _FLUSH_COLUMN: "int"}, rows
    )
    return batch.join(broadcast(lookup_df), "file")


def route_messages(
    warehouse: Warehouse, endpoint: Endpoint, batch: DataFrame, tokens: Sequence[str]
) -> None:
    """Parse a topic's messages once, then write and log one flush per token.

    With multiple tokens, the `flush_no` column holds each row's zero-based token index, and the
    logged duration is split evenly across the flushes.
    """
    start_time = time.monotonic()
    group_cols = [_FLUSH_COLUMN] if len(tokens) > 1 else []
    with (
        _flush_writer(warehouse, tokens) as append,
        cached(
            parse_messages(batch, endpoint.lake_fields, groups=group_cols)
        ) as parsed_df,
    ):
        append(endpoint.lake, to_lake_rows(filter_valid_messages(parsed_df)))
        append(
            DEAD_LETTERS,
            to_dead_letters(parsed_df, endpoint.lake, group_cols).hint(
                "rebalance", *group_cols
            ),
        )
        time_ms = math.ceil((time.monotonic() - start_time) * 1000 / len(tokens))
        partition_metrics_df = parsed_df.groupBy(
            *group_cols, "topic", "partition_no"
        ).agg(
            expr("min(offset_no) AS first_offset"),
            expr("max(offset_no) AS last_offset"),
            expr("count(*) AS consumed"),
            expr("count(reason) AS rejected"),
            expr("coalesce(sum(length(msg_value)), 0) AS value_bytes"),
            lit(time_ms).alias("time_ms"),
        )
        append(CONNECTOR_BATCHES, partition_metrics_df)


@contextmanager
def _flush_writer(
    warehouse: Warehouse, tokens: Sequence[str]
) -> Iterator[Callable[[TableSpec, DataFrame], None]]:
    """Yield an append function. Each flush is committed to all tables before the next one.

    A single flush is too small to justify its own Spark jobs, so multiple flushes are staged in
    one pass per table and committed in order when the context exits.
    """
    pending_writes = []
    with ExitStack() as stack:

        def append(spec: TableSpec, df: DataFrame) -> None:
            table = warehouse.table(spec)
            if len(tokens) == 1:
                table.append(df, tokens[0])
            else:
                staged_writes = stack.enter_context(
                    table.drafts(df, _FLUSH_COLUMN, len(tokens))
                )
                pending_writes.append((table, staged_writes))

        yield append
        for flush_no, token in enumerate(tokens):
            for table, staged_writes in pending_writes:
                table.append(staged_writes[flush_no], token)


def get_connector_progress(warehouse: Warehouse, topics: Topics) -> DataFrame:
    """Return the connector's state and totals per non-empty partition, during or after a run."""
    states_df = create_literal_df(
        warehouse.spark,
        {"topic": "string", "state": "string"},
        [
            (
                endpoint.topic(topics.prefix),
                get_stream_state(warehouse, _stream_name(topics, endpoint)),
            )
            for endpoint in ENDPOINTS
        ],
    )
    batches_df = warehouse.table(CONNECTOR_BATCHES).read(missing_ok=True)
    return (
        batches_df.join(states_df, "topic")
        .groupBy("topic", "partition_no", "state")
        .agg(
            expr("max(last_offset) AS committed_offset"),
            expr("sum(consumed) AS consumed"),
            expr("sum(consumed - rejected) AS appended"),
            expr("sum(rejected) AS rejected"),
            expr("sum(value_bytes) AS value_bytes"),
            expr("count(*) AS batches"),
            expr("sum(time_ms) AS time_ms"),
        )
    )


def to_lake_rows(parsed_df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp and raw payload text to parsed messages."""
    return parsed_df.selectExpr(
        "*",
        "current_timestamp() AS ingested_at",
        "string(msg_value) AS record_metadata",
    )


def read_connector_rows(warehouse: Warehouse, endpoint: Endpoint) -> DataFrame:
    """Read the lake rows ingested from the endpoint's topic, with their partition and offset."""
    lake_df = warehouse.table(endpoint.lake).read(lineage=True, missing_ok=True)
    columns = [
        *MESSAGE_POSITION,
        *(field.name for field in endpoint.fields),
        "record_metadata",
    ]
    return lake_df.filter("offset_no IS NOT NULL").selectExpr(*columns)


def compute_connector_totals(warehouse: Warehouse, topics: Topics) -> DataFrame:
    """Count consumed, appended and rejected messages per topic from the output tables."""

    def read_appended_messages(endpoint: Endpoint) -> DataFrame:
        lake_df = warehouse.table(endpoint.lake).read(lineage=True, missing_ok=True)
        return lake_df.filter("offset_no IS NOT NULL").selectExpr(
            f"'{endpoint.lake.name}' AS table_name", "offset_no", "replayed"
        )

    dead_letters_df = warehouse.table(DEAD_LETTERS).read(missing_ok=True)
    routes_df = create_literal_df(
        warehouse.spark,
        {"topic": "string", "table_name": "string"},
        [(endpoint.topic(topics.prefix), endpoint.lake.name) for endpoint in ENDPOINTS],
    )
    outcome_dfs = [
        dead_letters_df.selectExpr("target_table AS table_name", "reason"),
        *map(read_appended_messages, ENDPOINTS),
    ]
    counts_df = (
        union_all(outcome_dfs)
        .groupBy("table_name")
        .agg(
            expr("count(offset_no) AS appended"),
            expr("count(reason) - count(replayed) AS rejected"),
        )
    )
    totals_df = routes_df.join(counts_df, "table_name", "left").fillna(0)
    return totals_df.selectExpr(
        "topic", "table_name", "appended + rejected AS consumed", "appended", "rejected"
    )


def load_topic_backlog(
    spark: SparkSession,
    data_dir: str,
    endpoints: Iterable[str] | None = None,
    output_dir: str | None = None,
    limits: FlushLimits = BULK_LIMITS,
) -> Warehouse:
    """Load the backlog in `data_dir` into a separate lake, using large batches by default."""
    warehouse = Warehouse.for_output(spark, output_dir)
    run_connector(
        warehouse, get_topic_folder(spark, data_dir), endpoints, limits
    ).raise_failures()
    return warehouse


def route_topics_to_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    limits: FlushLimits = FlushLimits(),
) -> DataFrame:
    """Load all five topics into a new lake and return message counts per topic."""
    warehouse = load_topic_backlog(
        spark, data_dir, output_dir=output_dir, limits=limits
    )
    return compute_connector_totals(warehouse, get_topic_folder(spark, data_dir))


def connector_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    limits: FlushLimits = FlushLimits(),
) -> DataFrame:
    """Load all five topics into a new lake and return offsets, counts and timings per partition."""
    warehouse = load_topic_backlog(
        spark, data_dir, output_dir=output_dir, limits=limits
    )
    return get_connector_progress(warehouse, get_topic_folder(spark, data_dir))


def pages_through_topics_to_lake(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the landed pages, load the topics into a new lake and return counts per topic."""
    warehouse = Warehouse.for_output(spark, output_dir)
    publish_topic_records(spark, data_dir, output_dir=warehouse.root)
    return route_topics_to_lake(
        spark, warehouse.root, output_dir=warehouse.root, limits=BULK_LIMITS
    )


def topic_series_to_lake(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the series topic and return its lake rows. Missing fields get no defaults."""
    return read_connector_rows(
        load_topic_backlog(spark, data_dir, [SERIES.name], output_dir), SERIES
    )


def topic_markets_to_lake(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the markets topic and return its lake rows. Any unparseable value rejects a message."""
    return read_connector_rows(
        load_topic_backlog(spark, data_dir, [MARKETS.name], output_dir), MARKETS
    )


def topic_trades_to_lake(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the trades topic and return its lake rows, including duplicate and late trades."""
    return read_connector_rows(
        load_topic_backlog(spark, data_dir, [TRADES.name], output_dir), TRADES
    )


def topic_lookups_to_lake(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the tags and sports topics and return the union of their lake rows."""
    warehouse = load_topic_backlog(
        spark, data_dir, [TAGS.name, SPORTS.name], output_dir
    )
    lookups_df = union_all(
        read_connector_rows(warehouse, endpoint).withColumn(
            "topic", lit(endpoint.topic())
        )
        for endpoint in (TAGS, SPORTS)
    )
    field_names = [field.name for field in (*TAGS.fields, *SPORTS.fields)]
    return lookups_df.select(
        "topic", *MESSAGE_POSITION, *field_names, "record_metadata"
    )


def topic_dead_letters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load all topics and return the dead letters, each with its first rejection reason."""
    warehouse = load_topic_backlog(spark, data_dir, output_dir=output_dir)
    dead_letters_df = warehouse.table(DEAD_LETTERS).read(missing_ok=True)
    return dead_letters_df.selectExpr(
        "topic",
        *MESSAGE_POSITION,
        "produced_at",
        "reason",
        "length(msg_value) AS value_bytes",
    )
