"""Match markets to series, even when the event ticker has a date suffix or is missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketflow.operators.joins import lookup_join
from marketflow.sources.lake import current_markets, current_series
from marketflow.sources.warehouse import Warehouse


def _prefix_candidates_sql(col: str, rule: str) -> str:
    """Build SQL for the prefix before each hyphen in `col`, longest first, tagged with `rule`."""
    parts = f"split(coalesce({col}, ''), '-')"
    prefix = f"struct(substring_index({col}, '-', count) AS series_ticker, '{rule}' AS matched_by)"
    return f"reverse(transform({parts}, (part, count) -> {prefix}))"


def link_markets_to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current market with its series, category and matching rule.

    In priority order, a series matches if its ticker equals the event ticker ('exact'), or is a
    hyphen-delimited prefix of the event ticker ('event_stem') or market ticker ('ticker_stem').
    Longer prefixes take precedence. Unmatched markets are kept with matched_by set to 'none'.
    """
    warehouse = Warehouse(spark, data_dir)
    candidates_sql = f"""concat(
        array(struct(event_ticker AS series_ticker, 'exact' AS matched_by)),
        {_prefix_candidates_sql("event_ticker", "event_stem")},
        {_prefix_candidates_sql("ticker", "ticker_stem")},
        array(struct(string(NULL) AS series_ticker, 'none' AS matched_by)))"""
    candidates = (
        current_markets(warehouse)
        .selectExpr(
            "ticker", "event_ticker", f"posexplode({candidates_sql}) AS (rank, guess)"
        )
        .select("ticker", "event_ticker", "rank", "guess.*")
        .filter("series_ticker != '' OR matched_by = 'none'")
    )
    series = current_series(warehouse).selectExpr(
        "ticker AS series_ticker", "category", "true AS is_listed"
    )
    return (
        lookup_join(candidates, series, ["series_ticker"])
        .filter("is_listed OR matched_by = 'none'")
        .groupBy("ticker", "event_ticker")
        .agg(expr("min_by(struct(series_ticker, category, matched_by), rank) AS link"))
        .select("ticker", "event_ticker", "link.*")
    )
