"""Tables derived from the lake: current state, compacted trades, backfills and store repairs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.json_values import DOUBLE
from marketflow.functions.times import utc_date
from marketflow.operators.keyed import deduplicate_with_count
from marketflow.operators.records import Field, parse_fields
from marketflow.schemas import LAKE_MARKETS, LAKE_TRADES, STORE_MARKETS
from marketflow.sources.lake import (
    COMPACTED_TRADES,
    MARKET_ORDER,
    MARKET_STATE,
    TRADE_ORDER,
    current_markets,
    cast_to_store_types,
    write_compacted_table,
)
from marketflow.sources.scratch import truncate_lineage
from marketflow.sources.warehouse import Warehouse

STRIKE_FIELDS = (Field("floor_strike", DOUBLE), Field("cap_strike", DOUBLE))

MARKETS_WITH_STRIKES = replace(
    LAKE_MARKETS,
    name="lake_markets_with_strikes",
    description="Every market snapshot received, with the strike bounds from its raw record",
    columns={
        **LAKE_MARKETS.columns,
        **{field.name: "double" for field in STRIKE_FIELDS},
    },
)


def latest_market_state(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the latest ingested snapshot and the snapshot count for each market."""
    warehouse = Warehouse.for_output(spark, output_dir, start_from=data_dir)
    snapshots = warehouse.read(LAKE_MARKETS)
    state = deduplicate_with_count(
        snapshots, ["ticker"], MARKET_ORDER, keep="last", count_as="snapshots"
    )
    return write_compacted_table(warehouse, MARKET_STATE, state, made_from=snapshots)


def compact_lake_trades(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the trades and write them clustered by trade date and market.

    Uses range partitioning rather than date partitioning, so many tasks write a hot date or market.
    """
    warehouse = Warehouse.for_output(spark, output_dir, start_from=data_dir)
    raw_trades = warehouse.read(LAKE_TRADES)
    cluster_cols = ["trade_date", "ticker", "created_time", "trade_id"]
    trades = (
        deduplicate_with_count(
            raw_trades, ["trade_id"], TRADE_ORDER, keep="first", count_as="copies"
        )
        .selectExpr("*", f"{utc_date('created_time')} AS trade_date")
        .repartitionByRange(*cluster_cols)
        .sortWithinPartitions(*cluster_cols)
    )
    compacted = write_compacted_table(
        warehouse, COMPACTED_TRADES, trades, made_from=raw_trades
    )
    return compacted.drop("record_metadata", "trade_date")


def backfill_market_strikes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill strike bounds into the market history from the raw records, without refetching."""
    warehouse = Warehouse.for_output(spark, output_dir, start_from=data_dir)
    snapshots = warehouse.table(LAKE_MARKETS).read(lineage=True)
    records = snapshots.selectExpr("*", "record_metadata AS record")
    backfilled = warehouse.table(MARKETS_WITH_STRIKES).replace(
        parse_fields(records, STRIKE_FIELDS)
    )
    return backfilled.select(
        "ticker", "ingested_at", "strike_type", "floor_strike", "cap_strike"
    )


def merge_lake_markets_into_store(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new or more recently ingested lake markets into the store to recover from an outage.

    Returns the merged table with an `outcome` per market: inserted, replaced or kept.
    """
    warehouse = Warehouse.for_output(spark, output_dir, start_from=data_dir)
    store = warehouse.table(STORE_MARKETS)
    latest_markets = current_markets(warehouse).filter("ingested_at IS NOT NULL")
    source = cast_to_store_types(latest_markets, STORE_MARKETS)
    changes = truncate_lineage(
        source.join(
            store.read().selectExpr("ticker", "ingested_at AS stored_at"),
            "ticker",
            "left",
        )
        .filter("stored_at IS NULL OR ingested_at > stored_at")
        .selectExpr("*", "if(stored_at IS NULL, 'inserted', 'replaced') AS outcome")
    )
    store.upsert(changes)
    merged = store.read().join(changes.select("ticker", "outcome"), "ticker", "left")
    return merged.fillna({"outcome": "kept"})
