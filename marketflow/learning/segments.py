"""Cluster traded markets by trading volume and frequency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, log1p

from marketflow.functions.times import utc_hour
from marketflow.schemas import STORE_TRADES
from marketflow.sources.scratch import truncate_lineage
from marketflow.sources.warehouse import read_table

ACTIVITY_METRICS = ("trade_count", "contracts", "active_hours")


def aggregate_market_activity(trades: DataFrame) -> DataFrame:
    """Compute each market's trade count, sum of positive trade sizes and number of active hours."""
    return (
        trades.groupBy("ticker", expr(utc_hour("created_time")))
        .agg(
            expr("count(*) AS trades"), expr("sum(greatest(count_fp, 0)) AS contracts")
        )
        .groupBy("ticker")
        .agg(
            expr("sum(trades) AS trade_count"),
            expr("cast(sum(contracts) AS decimal(30,2)) AS contracts"),
            expr("count(*) AS active_hours"),
        )
    )


def cluster_markets_by_activity(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return the activity metrics and k-means segment of each traded market.

    The metrics span orders of magnitude, so they are log-transformed and standardized first.
    """
    activity = truncate_lineage(
        aggregate_market_activity(read_table(spark, data_dir, STORE_TRADES))
    )
    if activity.isEmpty():
        return activity.selectExpr("*", "0 AS segment")
    log_metrics = array(*(log1p(col(name).cast("double")) for name in ACTIVITY_METRICS))
    unscaled_df = activity.withColumn("logs", array_to_vector(log_metrics))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_df = scaler.fit(unscaled_df).transform(unscaled_df)
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return (
        kmeans.fit(scaled_df)
        .transform(scaled_df)
        .select("ticker", *ACTIVITY_METRICS, "segment")
    )
