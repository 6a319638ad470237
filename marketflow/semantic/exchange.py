"""The semantic model of the lake: trades belong to markets, and markets to series."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from marketflow.governance.masking import LAKE_GOVERNANCE
from marketflow.schemas import LAKE_MARKETS, LAKE_SERIES, LAKE_TRADES, TableSpec
from marketflow.semantic.model import (
    Dimension,
    Fact,
    Metric,
    Relationship,
    SemanticModel,
    TableReader,
)
from marketflow.sources.lake import current_markets, current_series, distinct_trades
from marketflow.sources.warehouse import Warehouse

# Maps each logical table to its lake table and a reader that deduplicates it by key.
SOURCES = {
    "markets": (LAKE_MARKETS, current_markets),
    "trades": (LAKE_TRADES, distinct_trades),
    "series": (LAKE_SERIES, current_series),
}

Sum = partial(Metric, function="sum")
Mean = partial(Metric, function="avg")
Count = partial(Metric, function="count")

# Business names and synonyms that analysts use in queries.
FACTS = (
    Fact(
        "markets",
        "last_price",
        "last_price_dollars",
        ["price", "current price", "last trade price"],
    ),
    Fact("markets", "yes_bid", "yes_bid_dollars", ["yes bid price"]),
    Fact("markets", "yes_ask", "yes_ask_dollars", ["yes ask price"]),
    Fact("markets", "no_bid", "no_bid_dollars", ["no bid price"]),
    Fact("markets", "no_ask", "no_ask_dollars", ["no ask price"]),
    Fact("markets", "volume", "volume_fp", ["total volume", "contracts traded"]),
    Fact(
        "markets",
        "volume_24h",
        "volume_24h_fp",
        ["24 hour volume", "daily volume", "today volume"],
    ),
    Fact(
        "markets",
        "open_interest",
        "open_interest_fp",
        ["OI", "outstanding contracts", "positions"],
    ),
    Fact(
        "markets",
        "liquidity",
        "liquidity_dollars",
        ["market depth", "available liquidity"],
    ),
    Fact("trades", "yes_price", "yes_price_dollars", ["yes trade price"]),
    Fact("trades", "no_price", "no_price_dollars", ["no trade price"]),
    Fact(
        "trades", "quantity", "count_fp", ["contracts", "trade size", "lot size", "qty"]
    ),
)
DIMENSIONS = (
    Dimension(
        "markets", "market_ticker", "ticker", ["ticker", "market id", "contract"]
    ),
    Dimension(
        "markets",
        "market_title",
        "title",
        ["name", "market name", "contract name", "question"],
    ),
    Dimension("markets", "market_status", "status", ["state", "market state"]),
    Dimension("markets", "market_type", synonyms=["type", "contract type"]),
    Dimension("markets", "result", synonyms=["outcome", "settlement"]),
    Dimension("markets", "strike_type"),
    Dimension(
        "markets", "close_time", synonyms=["closes at", "closing time", "expiry"]
    ),
    Dimension("markets", "open_time", synonyms=["opened at", "listing date"]),
    Dimension("markets", "created_time", synonyms=["market created", "listed at"]),
    Dimension("trades", "trade_id", synonyms=["transaction id", "tx id"]),
    Dimension("trades", "taker_side", synonyms=["side", "direction", "yes or no"]),
    Dimension(
        "trades",
        "trade_time",
        "created_time",
        ["trade date", "traded at", "trade timestamp", "when traded"],
    ),
    Dimension("trades", "ingested_at", synonyms=["loaded at", "streamed at"]),
    Dimension("series", "series_ticker", "ticker", ["series id", "event ticker"]),
    Dimension("series", "series_title", "title", ["series name", "event name"]),
    Dimension("series", "category", synonyms=["market category", "topic", "sector"]),
    Dimension("series", "frequency"),
)
METRICS = (
    Sum(
        "markets",
        "total_volume",
        "volume_fp",
        ["total contracts traded", "aggregate volume"],
    ),
    Sum(
        "markets",
        "total_volume_24h",
        "volume_24h_fp",
        ["total daily volume", "total 24h volume"],
    ),
    Mean("markets", "avg_price", "last_price_dollars", ["average price", "mean price"]),
    Sum(
        "markets",
        "total_open_interest",
        "open_interest_fp",
        ["total OI", "total outstanding"],
    ),
    Sum("markets", "total_liquidity", "liquidity_dollars", ["total market depth"]),
    Count("markets", "market_count", "1", ["number of markets", "how many markets"]),
    Count(
        "markets",
        "active_market_count",
        "if(status = 'active', 1, NULL)",
        ["active markets", "open markets"],
    ),
    Count(
        "trades",
        "trade_count",
        "1",
        ["number of trades", "total trades", "how many trades"],
    ),
    Sum(
        "trades",
        "total_contracts",
        "count_fp",
        ["total quantity", "contracts exchanged"],
    ),
    Mean(
        "trades",
        "avg_yes_price",
        "yes_price_dollars",
        ["average yes price", "mean yes"],
    ),
    Mean("trades", "avg_no_price", "no_price_dollars", ["average no price", "mean no"]),
)

EXCHANGE_MODEL = SemanticModel(
    keys={"markets": "ticker", "trades": "trade_id", "series": "ticker"},
    relationships=(
        Relationship("trades_to_markets", "trades", "ticker", "markets"),
        Relationship("markets_to_series", "markets", "event_ticker", "series"),
    ),
    elements=(*FACTS, *DIMENSIONS, *METRICS),
)


def mask_for_roles(
    roles: Collection[str] | None, df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Apply the lake's masking policies for `roles`; return `df` unchanged if `roles` is None."""
    return df if roles is None else LAKE_GOVERNANCE.mask(df, spec, roles)


def make_lake_reader(
    warehouse: Warehouse, roles: Collection[str] | None = None
) -> TableReader:
    """Return a reader for the model's deduplicated lake tables, masked if `roles` is given."""

    def read_table(table: str) -> DataFrame:
        spec, deduplicate = SOURCES[table]
        return mask_for_roles(roles, deduplicate(warehouse), spec)

    return read_table
