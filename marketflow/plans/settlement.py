"""Post-settlement trade analysis: taker profit and price calibration.

Trades are pre-aggregated per market, so a high-volume market sends only a few rows into the join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketflow.functions.prices import HAS_PLAUSIBLE_PRICE, IS_DECIDED
from marketflow.plans.categories import with_category
from marketflow.schemas import STORE_MARKETS, STORE_SERIES, STORE_TRADES
from marketflow.sources.warehouse import Warehouse


def taker_settlement_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker cost, payout and profit in resolved markets, per category and side.

    A winning contract pays one dollar. Amounts are exact, and fees are ignored.
    """
    warehouse = Warehouse(spark, data_dir)
    price = "CASE taker_side WHEN 'yes' THEN yes_price_dollars WHEN 'no' THEN no_price_dollars END"
    positions = (
        warehouse.read(STORE_TRADES)
        .withColumn("paid", expr(f"{price} * count_fp"))
        .filter("paid IS NOT NULL")
        .groupBy("ticker", "taker_side")
        .agg(
            expr("count(*) AS trades"),
            expr("sum(paid) AS paid"),
            expr("sum(count_fp) AS contracts"),
        )
    )
    settled = positions.join(warehouse.read(STORE_MARKETS).filter(IS_DECIDED), "ticker")
    return (
        with_category(settled, warehouse.read(STORE_SERIES))
        .groupBy("category", "taker_side")
        .agg(
            expr("sum(trades) AS trade_count"),
            expr("sum(paid) AS cost"),
            expr(
                "cast(sum(if(taker_side = result, contracts, 0)) AS decimal(38,6)) AS payout"
            ),
        )
        .withColumn("profit", expr("payout - cost"))
    )


def price_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price, observed yes rate and Brier score per ten-cent price band."""
    warehouse = Warehouse(spark, data_dir)
    per_market = (
        warehouse.read(STORE_TRADES)
        .filter(HAS_PLAUSIBLE_PRICE)
        .selectExpr("ticker", "cast(yes_price_dollars AS decimal(5,4)) AS price")
        .groupBy("ticker", expr("least(int(floor(price * 10)), 9) AS price_band"))
        .agg(
            expr("count(*) AS trades"),
            expr("sum(price) AS prices"),
            expr("sum((1 - price) * (1 - price)) AS error_if_yes"),
            expr("sum(price * price) AS error_if_no"),
        )
    )
    squared_error = "if(result = 'yes', error_if_yes, error_if_no)"
    return (
        per_market.join(warehouse.read(STORE_MARKETS).filter(IS_DECIDED), "ticker")
        .groupBy("price_band")
        .agg(
            expr("sum(trades) AS trade_count"),
            expr("count(*) AS market_count"),
            expr("double(sum(prices)) / sum(trades) AS avg_price"),
            expr("sum(if(result = 'yes', trades, 0)) / sum(trades) AS yes_share"),
            expr(f"double(sum({squared_error})) / sum(trades) AS brier"),
        )
    )
