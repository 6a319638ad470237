"""Common listings and summary counts over the store tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, expr

from marketflow.functions.times import format_utc_minute, format_utc
from marketflow.schemas import STORE_MARKETS, STORE_SERIES, STORE_TRADES
from marketflow.sources.warehouse import read_table


def top_active_markets(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the active markets with the highest 24-hour volume, formatted for display."""
    return (
        read_table(spark, data_dir, STORE_MARKETS)
        .filter("status = 'active'")
        .orderBy(desc_nulls_last("volume_24h_fp"), "ticker")
        .limit(count)
        .selectExpr(
            "ticker",
            "title",
            "status",
            "last_price_dollars AS price",
            "volume_24h_fp AS vol_24h",
            "open_interest_fp AS oi",
            f"{format_utc_minute('close_time')} AS closes",
        )
    )


def latest_trades_listing(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the latest trades, formatted for display."""
    return (
        read_table(spark, data_dir, STORE_TRADES)
        .orderBy(desc("created_time"), "trade_id")
        .limit(count)
        .selectExpr(
            "trade_id",
            "ticker",
            "taker_side",
            "yes_price_dollars AS yes_px",
            "no_price_dollars AS no_px",
            "count_fp AS qty",
            f"{format_utc('created_time')} AS traded_at",
        )
    )


def series_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all series sorted by category, with tags as a comma-separated string."""
    return (
        read_table(spark, data_dir, STORE_SERIES)
        .selectExpr(
            "category", "ticker", "title", "frequency", "array_join(tags, ', ') AS tags"
        )
        .orderBy(asc_nulls_last("category"), "ticker")
    )


def market_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count markets per status, sorted by descending count."""
    by_status = read_table(spark, data_dir, STORE_MARKETS).groupBy("status")
    return by_status.agg(expr("count(*) AS cnt")).orderBy(desc("cnt"))


def series_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series per category, sorted by descending count."""
    return (
        read_table(spark, data_dir, STORE_SERIES)
        .groupBy("category")
        .agg(expr("count(*) AS series_count"))
        .fillna({"category": "(uncategorized)"})
        .orderBy(desc("series_count"))
    )


def volume_by_taker_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade count, contract volume and mean yes price per taker side."""
    # `avg` would round to eight decimals first; integer division avoids double rounding.
    total = "sum(yes_price_dollars)"
    count = "nullif(count(yes_price_dollars), 0)"
    mean = (
        f"((20000 * {total} + int(sign({total})) * {count}) div (2 * {count})) * 0.0001"
    )
    return (
        read_table(spark, data_dir, STORE_TRADES)
        .groupBy("taker_side")
        .agg(
            expr("count(*) AS trade_count"),
            expr("sum(count_fp) AS total_contracts"),
            expr(f"try_cast({mean} AS decimal(6,4)) AS avg_yes_price"),
        )
        .orderBy(desc("trade_count"))
    )
