"""Detect trading anomalies relative to each market's baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, log1p

from marketflow.functions.times import utc_hour
from marketflow.operators.joins import lookup_join
from marketflow.plans.timelines import with_quotes
from marketflow.schemas import LAKE_MARKETS
from marketflow.session import union_all
from marketflow.sources.lake import distinct_trades
from marketflow.sources.scratch import truncate_lineage
from marketflow.sources.warehouse import Warehouse

MIN_SCORE = 3.5
# Weight of the pooled variance, in pseudo-observations, when blended with a market's own variance.
POOLED_WEIGHT = 4
# Floor on the log-scale standard deviation, so that low-variance markets are not flagged for
# small deviations.
MIN_STDDEV = 0.35


def build_observations(trades: DataFrame) -> DataFrame:
    """Build the monitored metrics in long format from trades joined with their quotes.

    'burst' is a market's trade count per active hour, 'outsized' is a trade's contract count, and
    'off_quote' is how far, in cents, its price fell outside the bid-ask range as of the trade time.
    """
    off_quote_cents = """rint(10000 * greatest(
        yes_bid_dollars - yes_price_dollars, yes_price_dollars - yes_ask_dollars, 0)) / 100"""
    is_comparable = "quoted_at IS NOT NULL AND yes_price_dollars IS NOT NULL"
    trade_metrics = trades.selectExpr(
        "ticker",
        "created_time AS event_time",
        "trade_id",
        f"""stack(2, 'outsized', count_fp, 'off_quote', if({is_comparable}, {off_quote_cents}, NULL))
            AS (kind, observed)""",
    ).filter("observed >= 0 AND observed < double('inf')")
    hourly_metrics = trades.groupBy(
        "ticker", expr(f"{utc_hour('created_time')} AS event_time")
    ).agg(expr("'burst' AS kind"), expr("double(count(*)) AS observed"))
    return union_all([trade_metrics, hourly_metrics])


def score_anomalies(observations: DataFrame) -> DataFrame:
    """Add a baseline (`typical`) and a z-score (`score`) to each observation.

    Both use leave-one-out statistics of the log-transformed observations of the same kind, so an
    outlier cannot mask itself by inflating the variance. Each market's mean is shrunk towards the
    global mean, more strongly when it has few observations or between-market variance is low. A
    market with a single observation falls back to the global statistics, so every row gets a score.
    """
    log_observations = observations.withColumn("level", log1p("observed"))
    market_stats = log_observations.groupBy("ticker", "kind").agg(
        expr("count(*) AS n"),
        expr("sum(level) AS total"),
        expr("sum(level * level) AS squares"),
    )
    global_stats = market_stats.groupBy("kind").agg(
        expr("sum(n) AS all_n"),
        expr("sum(total) AS all_total"),
        expr("sum(squares) AS all_squares"),
        expr("sum(n - 1) AS all_freedom"),
        expr("sum(squares - total * total / n) AS all_scatter"),
    )
    min_variance = MIN_STDDEV**2
    stat_exprs = [
        "(total - level) / greatest(n - 1, 1) AS own_mean",
        "pow(level - own_mean, 2) * (n - 1) / n AS added_scatter",
        "squares - total * total / n - added_scatter AS own_scatter",
        "if(all_n > 1, (all_total - level) / greatest(all_n - 1, 1), level) AS all_mean",
        "(all_squares - level * level) / greatest(all_n - 1, 1) - pow(all_mean, 2) AS all_variance",
        f"greatest((all_scatter - added_scatter) / greatest(all_freedom - 1, 1), {min_variance}) AS noise",
        f"noise / greatest(all_variance - noise, {min_variance}) AS pull",
        "(total - level + pull * all_mean) / (n - 1 + pull) AS usual",
        f"(own_scatter + {POOLED_WEIGHT} * noise) / (greatest(n - 2, 0) + {POOLED_WEIGHT}) AS own",
        f"sqrt(greatest(own, {min_variance}) + noise / (n - 1 + pull)) AS spread",
    ]
    scored = lookup_join(
        log_observations,
        market_stats.join(broadcast(global_stats), "kind"),
        ["ticker", "kind"],
        "inner",
    )
    for stat_expr in stat_exprs:
        scored = scored.selectExpr("*", stat_expr)
    return scored.selectExpr(
        *observations.columns,
        "expm1(usual) AS typical",
        "(level - usual) / spread AS score",
    )


def detect_unusual_trading(
    spark: SparkSession, data_dir: str, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return one row per anomaly in any market: a trade burst, outsized trade or off-quote price.

    For bursts, trade_id is null and event_time is the start of the hour.
    """
    warehouse = Warehouse(spark, data_dir)
    trades = distinct_trades(warehouse).select(
        "trade_id", "ticker", "created_time", "yes_price_dollars", "count_fp"
    )
    quoted_trades = truncate_lineage(with_quotes(trades, warehouse.read(LAKE_MARKETS)))
    return score_anomalies(build_observations(quoted_trades)).filter(
        col("score") >= min_score
    )
