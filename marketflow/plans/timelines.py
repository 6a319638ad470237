"""Market time series: candles, rolling volume, as-of quotes and status history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketflow.functions.prices import HAS_PLAUSIBLE_PRICE
from marketflow.functions.times import DAY_MICROS, add_micros, utc_hour
from marketflow.operators.keyed import last_per_key
from marketflow.operators.ordered import Timeline, aggregate_as_of
from marketflow.schemas import LAKE_MARKETS, STORE_TRADES
from marketflow.sources.lake import MARKET_ORDER, distinct_trades
from marketflow.sources.warehouse import Warehouse, read_table


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLCV candles and VWAP from each market's yes price.

    Only trades with a positive size and a price between 0 and 1 are included.
    """
    return (
        distinct_trades(Warehouse(spark, data_dir))
        .filter(f"{HAS_PLAUSIBLE_PRICE} AND count_fp > 0")
        .groupBy("ticker", expr(f"{utc_hour('created_time')} AS hour_start"))
        .agg(
            expr(
                "min_by(yes_price_dollars, struct(created_time, trade_id)) AS open_price"
            ),
            expr("max(yes_price_dollars) AS high_price"),
            expr("min(yes_price_dollars) AS low_price"),
            expr(
                "max_by(yes_price_dollars, struct(created_time, trade_id)) AS close_price"
            ),
            expr("count(*) AS trade_count"),
            expr("sum(count_fp) AS contracts"),
            expr("sum(yes_price_dollars * count_fp) / sum(count_fp) AS vwap"),
        )
    )


def rolling_volume_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market's trailing 24-hour trade count and contract volume at each stored trade.

    Each trade emits a positive delta at trade time and a negative one a day later. A running sum of
    the deltas processes each trade twice, whereas a sliding window would sum a full day per trade.
    """
    trades = read_table(spark, data_dir, STORE_TRADES)
    deltas = trades.selectExpr(
        "trade_id",
        "ticker",
        "coalesce(count_fp, 0) AS size",
        f"stack(2, created_time, 1, {add_micros('created_time', DAY_MICROS)}, -1) AS (time, step)",
    )
    running_totals = Timeline.of(deltas, ["ticker"], "time").with_all_so_far(
        trades_24h=("sum", "step"), contracts=("sum", "if(step > 0, size, -size)")
    )
    return running_totals.rows.filter("step > 0").selectExpr(
        "trade_id",
        "ticker",
        "time AS created_time",
        "trades_24h",
        "cast(contracts AS decimal(30,2)) AS contracts_24h",
    )


def _deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    ingested = snapshots.filter("ingested_at IS NOT NULL")
    return last_per_key(ingested, ["ticker", "ingested_at"], MARKET_ORDER)


def with_quotes(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the latest two-sided yes quote ingested at or before each trade."""
    quoted = snapshots.filter(
        "yes_bid_dollars IS NOT NULL AND yes_ask_dollars IS NOT NULL"
    )
    quotes = _deduplicate_snapshots(quoted).selectExpr(
        "ticker", "ingested_at AS quoted_at", "yes_bid_dollars", "yes_ask_dollars"
    )
    latest = ("max", "struct(quoted_at, yes_bid_dollars, yes_ask_dollars)")
    matched = aggregate_as_of(
        trades, quotes, ["ticker"], "created_time", "quoted_at", quote=latest
    )
    return matched.select(*trades.columns, "quote.*")


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lake trade to the quote known as of its trade time, avoiding look-ahead bias."""
    warehouse = Warehouse(spark, data_dir)
    trades = distinct_trades(warehouse)
    prices = trades.select("trade_id", "ticker", "created_time", "yes_price_dollars")
    return with_quotes(prices, warehouse.read(LAKE_MARKETS))


def market_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's SCD Type 2 status history from its snapshot ingestion times."""
    snapshots = _deduplicate_snapshots(read_table(spark, data_dir, LAKE_MARKETS))
    statuses = snapshots.select("ticker", "ingested_at", "status")
    # Snapshots in the same period share valid_to, the time of the next status change.
    return (
        Timeline.of(statuses, ["ticker"], "ingested_at", DAY_MICROS)
        .with_earlier(previous=("max", "struct(ingested_at, status)"))
        .with_later(
            valid_to=("min", "if(status <=> previous.status, NULL, ingested_at)")
        )
        .rows.groupBy("ticker", "valid_to", "status")
        .agg(expr("min(ingested_at) AS valid_from"), expr("count(*) AS snapshots"))
        .select("ticker", "valid_from", "valid_to", "status", "snapshots")
    )
