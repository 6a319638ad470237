"""Daily estimates from mergeable sketches. Each query scans once and shuffles only sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketflow.functions.times import micros_between, utc_date
from marketflow.schemas import LAKE_TRADES, STORE_TRADES
from marketflow.sources.warehouse import read_table

# A theta sketch with 2^14 entries is exact up to that cardinality, with about 0.8% error above it.
THETA_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Tracking this many tickers bounds the error of each count to 0.04% of the day's trades.
MAX_TRACKED_TICKERS = 10_000
# This threshold includes every ticker with at least 0.5% of a day's trades and none below 0.4%.
HEAVY_HITTER_SHARE = 0.0045
MAX_HEAVY_HITTERS = 250


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trades and markets per trade date, plus a grand total with a null date.

    A theta sketch retains the smallest hashes, so duplicates and row order don't affect the result.
    """
    source_cols = {"approx_trades": "trade_id", "approx_markets": "ticker"}
    # Hash the values first, because the sketch ignores empty strings.
    sketches = [
        expr(f"theta_sketch_agg(xxhash64({column}), {THETA_BITS}) AS {name}")
        for name, column in source_cols.items()
    ]
    daily = (
        read_table(spark, data_dir, LAKE_TRADES)
        .groupBy(expr(f"{utc_date('created_time')} AS trade_date"))
        .agg(expr("count(*) AS row_count"), *sketches)
    )
    overall = daily.selectExpr(
        "date(NULL) AS trade_date",
        "coalesce(sum(row_count), 0) AS row_count",
        *(f"theta_union_agg({name}, {THETA_BITS}) AS {name}" for name in source_cols),
    )
    estimates = [f"theta_sketch_estimate({name}) AS {name}" for name in source_cols]
    return daily.unionByName(overall).selectExpr("trade_date", "row_count", *estimates)


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag quantiles, in seconds, for lake trades per load date."""
    return (
        read_table(spark, data_dir, LAKE_TRADES)
        .filter("ingested_at IS NOT NULL")
        .withColumn(
            "lag", expr(f"{micros_between('created_time', 'ingested_at')} / 1e6")
        )
        .groupBy(expr(f"{utc_date('ingested_at')} AS load_date"))
        .agg(
            expr("count(*) AS row_count"),
            expr(
                f"percentile_approx(lag, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY}) AS at"
            ),
            expr("max(lag) AS max_lag"),
        )
        .selectExpr(
            "load_date",
            "row_count",
            "at[0] AS p50",
            "at[1] AS p95",
            "at[2] AS p99",
            "max_lag",
        )
    )


def approx_busiest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade counts for markets with about 0.5% or more of a day's trades."""
    return (
        read_table(spark, data_dir, STORE_TRADES)
        .groupBy(expr(f"{utc_date('created_time')} AS trade_date"))
        .agg(
            expr("count(*) AS day_trades"),
            expr(
                f"approx_top_k(ticker, {MAX_HEAVY_HITTERS}, {MAX_TRACKED_TICKERS}) AS busiest"
            ),
        )
        .selectExpr(
            "trade_date", "day_trades", "inline(busiest) AS (ticker, approx_trades)"
        )
        .filter(f"approx_trades >= {HEAVY_HITTER_SHARE} * day_trades")
        .select("trade_date", "ticker", "day_trades", "approx_trades")
    )
