"""Forecast a market's result from features as of one day before its close."""

from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketflow.functions.prices import HAS_PLAUSIBLE_PRICE, IS_DECIDED
from marketflow.functions.times import (
    DAY_MICROS,
    timestamp_literal,
    micros_between,
    add_micros,
)
from marketflow.operators.joins import lookup_join
from marketflow.reporting import log_summary
from marketflow.schemas import STORE_MARKETS, STORE_TRADES
from marketflow.sources.scratch import truncate_lineage
from marketflow.sources.warehouse import Warehouse

TRAIN_BEFORE = datetime(2025, 3, 20, tzinfo=UTC)

# L2 regularization strength, as a pseudo-count of markets whose outcomes agree with their price.
PRIOR_MARKETS = 100


def _log_odds(price: str) -> str:
    clipped = f"least(greatest({price}, 0.01), 0.99)"
    return f"ln({clipped} / (1 - {clipped}))"


_FEATURES = (
    _log_odds("baseline"),
    f"{_log_odds('coalesce(mean_price, baseline)')} - {_log_odds('baseline')}",
    "coalesce(yes_taker_share - 0.5, 0)",
    "ln(1 + coalesce(trades, 0))",
    f"ln(1 + greatest({micros_between('open_time', 'close_time')} / {DAY_MICROS}, 0))",
    "int(market_type <=> 'scalar')",
    "int(strike_type <=> 'between')",
    "int(strike_type <=> 'less')",
)


def build_market_features(markets: DataFrame, trades: DataFrame) -> DataFrame:
    """Build features and a baseline price as of a day before close, for markets with a close time."""
    eligible_markets = markets.filter("close_time IS NOT NULL")
    cutoffs = eligible_markets.selectExpr(
        "ticker", f"{add_micros('close_time', -DAY_MICROS)} AS cutoff"
    )
    trade_stats = (
        lookup_join(trades.filter(HAS_PLAUSIBLE_PRICE), cutoffs, ["ticker"], "inner")
        .filter("created_time <= cutoff")
        .groupBy("ticker")
        .agg(
            expr(
                "max_by(yes_price_dollars, struct(created_time, trade_id)) AS last_price"
            ),
            expr("avg(double(yes_price_dollars)) AS mean_price"),
            expr("avg(int(taker_side = 'yes')) AS yes_taker_share"),
            expr("count(*) AS trades"),
        )
    )
    return (
        eligible_markets.join(trade_stats, "ticker", "left")
        .withColumn("baseline", expr("coalesce(double(last_price), 0.5D)"))
        .selectExpr(
            "ticker",
            "result",
            "close_time",
            "baseline",
            f"{_log_odds('baseline')} AS baseline_log_odds",
            f"cast(array({', '.join(_FEATURES)}) AS array<double>) AS features",
        )
        .withColumn("features", array_to_vector("features"))
    )


def forecast_outcomes(features: DataFrame, train_before: datetime) -> DataFrame:
    """Fit on decided markets that closed before `train_before` and predict P(yes) for later ones.

    The price is already a good forecast, so the logistic model uses its log odds as an offset and
    learns only a correction. With little training data or a single class, the forecast falls back
    to the price.
    """
    in_train_period = f"close_time < {timestamp_literal(train_before)}"
    decided_markets = features.filter(f"{in_train_period} AND {IS_DECIDED}")
    train_df = decided_markets.withColumn("label", expr("double(result = 'yes')"))
    scoring_df = features.filter(f"NOT {in_train_period}")
    train_count, yes_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if yes_count in (0, train_count):
        return scoring_df.selectExpr(
            "ticker", "result", "baseline", "baseline AS p_yes"
        )
    regression = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="baseline_log_odds",
        fitIntercept=False,
        regParam=PRIOR_MARKETS / train_count,
        tol=1e-3,
        predictionCol="p_yes",
    )
    return (
        regression.fit(train_df)
        .transform(scoring_df)
        .select("ticker", "result", "baseline", "p_yes")
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the Brier score (MSE) of the model and the price baseline on decided markets."""
    return forecasts.filter(IS_DECIDED).selectExpr(
        "count(*) AS decided_markets",
        "avg(pow(p_yes - int(result = 'yes'), 2)) AS model_error",
        "avg(pow(baseline - int(result = 'yes'), 2)) AS baseline_error",
    )


def predict_market_result(
    spark: SparkSession, data_dir: str, *, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return P(yes) and the baseline price for each market closing at or after `train_before`."""
    warehouse = Warehouse(spark, data_dir)
    features = build_market_features(
        warehouse.read(STORE_MARKETS), warehouse.read(STORE_TRADES)
    )
    forecasts = forecast_outcomes(truncate_lineage(features), train_before)
    log_summary("Errors on the later markets", compute_forecast_errors(forecasts))
    return forecasts
