"""Publish landed pages to topics as one keyed JSON message per record."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from marketflow.endpoints import TOPIC_PREFIX, Endpoint, select_endpoints
from marketflow.operators.pulls import (
    PULL_KEY,
    PULL_STATUS,
    filter_pages_by_endpoint,
    extract_pull_records,
    record_key,
)
from marketflow.reporting import log_endpoint_summary
from marketflow.schemas import TableSpec
from marketflow.sources.pages import landing_path, stream_pages
from marketflow.sources.scratch import staged
from marketflow.sources.topics import MESSAGE_ORIGIN, Topics, get_topic_folder
from marketflow.sources.warehouse import Warehouse
from marketflow.streaming.held_pages import PageBatch, get_final_pull_outcomes
from marketflow.streaming.runner import Schedule, Stream, StreamRun, run_streams

PRODUCER_LOG = TableSpec(
    "producer_log",
    "One row for each pull published to a topic",
    {
        "run_id": "bigint",
        "endpoint": "string",
        "status": "string",
        "messages": "bigint",
    },
)


def run_producer(
    warehouse: Warehouse,
    pages: DataFrame,
    topics: Topics,
    endpoints: Iterable[str] | None = None,
    schedule: Schedule | None = None,
) -> StreamRun:
    """Publish records from a page stream without validation, tracking progress in `warehouse`.

    Each endpoint has its own stream and checkpoint, so a failure does not block the others.
    """
    selected_endpoints = select_endpoints(endpoints)
    streams = [
        Stream(
            _stream_name(topics, endpoint),
            filter_pages_by_endpoint(pages, [endpoint]),
            partial(publish_pulls, warehouse, topics, endpoint),
        )
        for endpoint in selected_endpoints
    ]
    run = run_streams(warehouse, streams, schedule)
    log_endpoint_summary(
        "Messages published so far, and this run's time",
        get_final_pull_outcomes(warehouse, PRODUCER_LOG),
        ["messages"],
        {
            endpoint.name: run.busy_ms[_stream_name(topics, endpoint)]
            for endpoint in selected_endpoints
        },
    )
    return run


def _stream_name(topics: Topics, endpoint: Endpoint) -> str:
    return f"producer-{endpoint.topic(topics.prefix)}"


def publish_pulls(
    warehouse: Warehouse,
    topics: Topics,
    endpoint: Endpoint,
    pages: DataFrame,
    token: str,
) -> None:
    """Send one batch of pulls to the endpoint's topic and log each pull."""
    batch = PageBatch(warehouse, _stream_name(topics, endpoint), pages)
    with staged(extract_pull_records(batch.pages, endpoint)) as records:
        topics.send(endpoint, to_messages(records, endpoint, topics), token)
        pulls = records.groupBy(*PULL_KEY).agg(
            expr(f"{PULL_STATUS} AS status"), expr("count(record_no) AS messages")
        )
        batch.hold_broken(warehouse.table(PRODUCER_LOG).append(pulls, token), token)


def to_messages(records: DataFrame, endpoint: Endpoint, topics: Topics) -> DataFrame:
    """Encode records as UTF-8 messages, partitioned by key hash, or round-robin if keyless."""
    key_expr = "NULL"
    if endpoint.message_key:
        key_expr = f"coalesce({record_key(endpoint)}, '')"
    partition_expr = f"int(coalesce(crc32(msg_key), record_no) % {topics.partitions})"
    return (
        records.filter("record_no IS NOT NULL")
        .selectExpr(
            *MESSAGE_ORIGIN,
            f"binary({key_expr}) AS msg_key",
            "binary(record) AS msg_value",
        )
        .withColumns(
            {
                "topic": lit(endpoint.topic(topics.prefix)),
                "partition_no": expr(partition_expr),
            }
        )
    )


def publish_topic_records(
    spark: SparkSession,
    data_dir: str,
    *,
    endpoints: Iterable[str] | None = None,
    prefix: str = TOPIC_PREFIX,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Publish the landed pages to topic folders and return their messages decoded as strings."""
    warehouse = Warehouse.for_output(spark, output_dir)
    topics = get_topic_folder(spark, warehouse.root, prefix)
    warehouse.files.make_folder(topics.path)
    pages = stream_pages(spark, landing_path(data_dir))
    run_producer(warehouse, pages, topics, endpoints, schedule).raise_failures()
    return topics.read(origin=True).selectExpr(
        "run_id",
        "topic",
        "record_no",
        "partition_no",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
    )
