"""Incrementally update the store from topics or newly landed pages.

The target table is the only state. There is no watermark, so late messages are never dropped and
keys never expire. Each row stores its message's offset and partition, so the result is independent
of batch boundaries.
"""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketflow.endpoints import MARKETS, SERIES, TRADES, Endpoint, select_endpoints
from marketflow.loads.store import load_pulls
from marketflow.operators.keyed import first_per_key, last_per_key, with_existing_values
from marketflow.session import cached
from marketflow.sources.topics import BULK_LIMITS, FlushLimits, Topics, get_topic_folder
from marketflow.sources.warehouse import Table, Warehouse
from marketflow.streaming.held_pages import PageBatch
from marketflow.streaming.messages import (
    DEAD_LETTERS,
    MESSAGE_ORDER,
    POSITION_STRUCT,
    filter_valid_messages,
    parse_messages,
    to_dead_letters,
)
from marketflow.streaming.runner import Schedule, Stream, StreamRun, run_streams

KEYED_TOPICS = (SERIES, MARKETS, TRADES)


def stream_pages_to_store(
    warehouse: Warehouse,
    pages: DataFrame,
    endpoints: Iterable[str] | None = None,
    schedule: Schedule | None = None,
) -> StreamRun:
    """Run the keyed load on each micro-batch of pages, so that each file is read only once."""
    selected_endpoints = select_endpoints(endpoints)
    stream_name = "-".join(
        ["store-pages", *sorted(endpoint.name for endpoint in selected_endpoints)]
    )

    def process_batch(new_pages_df: DataFrame, token: str) -> None:
        batch = PageBatch(warehouse, stream_name, new_pages_df)
        with cached(batch.pages):
            batch.hold_broken(
                load_pulls(
                    warehouse, batch.pages, selected_endpoints, datetime.now(UTC)
                ),
                token,
            )

    return run_streams(warehouse, [Stream(stream_name, pages, process_batch)], schedule)


def stream_topics_to_store(
    warehouse: Warehouse,
    topics: Topics,
    endpoints: Iterable[str] | None = None,
    schedule: Schedule | None = None,
    limits: FlushLimits = BULK_LIMITS,
) -> StreamRun:
    """Merge the series, markets and trades topics into the store using the keyed load's rules."""
    streams = [
        Stream(
            f"store-{endpoint.topic(topics.prefix)}",
            topics.stream([endpoint], limits),
            partial(merge_messages, warehouse, endpoint),
        )
        for endpoint in select_endpoints(endpoints, among=KEYED_TOPICS)
    ]
    return run_streams(warehouse, streams, schedule)


def merge_messages(
    warehouse: Warehouse, endpoint: Endpoint, batch: DataFrame, token: str
) -> None:
    """Merge a micro-batch into the store and write invalid messages to the dead-letter table.

    `ingested_at` is taken from the message's `produced_at`, so it is stable across replays.
    """
    with cached(parse_messages(batch, endpoint.fields)) as parsed_df:
        valid_df = filter_valid_messages(parsed_df).withColumnRenamed(
            "produced_at", "ingested_at"
        )
        merge = (
            _upsert_latest_messages if endpoint.mutable else _upsert_earliest_messages
        )
        merge(warehouse.table(endpoint.store), valid_df, token)
        dead_letters_df = to_dead_letters(parsed_df, endpoint.store)
        warehouse.table(DEAD_LETTERS).append(dead_letters_df.hint("rebalance"), token)


def _upsert_latest_messages(table: Table, records: DataFrame, token: str) -> None:
    key_cols = table.spec.key
    latest_df = last_per_key(records, key_cols, MESSAGE_ORDER)
    joined_df = with_existing_values(
        latest_df, table.read(lineage=True), key_cols, stored=POSITION_STRUCT
    )
    table.upsert(
        joined_df.filter(f"stored IS NULL OR stored < {POSITION_STRUCT}"), token
    )


def _upsert_earliest_messages(table: Table, records: DataFrame, token: str) -> None:
    """Insert new keys, and replace an existing row only if it came from a later message."""
    key_cols = table.spec.key
    earliest_df = first_per_key(records, key_cols, MESSAGE_ORDER)
    with cached(
        with_existing_values(
            earliest_df, table.read(lineage=True), key_cols, stored=POSITION_STRUCT
        )
    ) as joined_df:
        table.append(joined_df.filter("stored IS NULL"), token)
        table.upsert(
            joined_df.filter(f"{POSITION_STRUCT} < stored"), f"{token}.earlier"
        )


def _stream_and_read_store(
    spark: SparkSession, data_dir: str, endpoint: Endpoint, output_dir: str | None
) -> DataFrame:
    warehouse = Warehouse.for_output(spark, output_dir, start_from=data_dir)
    stream_topics_to_store(
        warehouse, get_topic_folder(spark, data_dir), [endpoint.name]
    ).raise_failures()
    return warehouse.read(endpoint.store)


def stream_trades_insert_new(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert the first topic message for each new trade ID and return the stored trades."""
    return _stream_and_read_store(spark, data_dir, TRADES, output_dir)


def stream_markets_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest topic message for each ticker and return the stored markets."""
    return _stream_and_read_store(spark, data_dir, MARKETS, output_dir)


def stream_series_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the series topic, applying the store's defaults, and return the stored series."""
    return _stream_and_read_store(spark, data_dir, SERIES, output_dir)
