"""Verified queries: predefined questions about the lake, each with an approved query.

Queries read the latest snapshot of each market and the first copy of each trade, so re-ingesting
the same records does not change the results. Passing `roles` runs them on masked values.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, expr

from marketflow.errors import SemanticError
from marketflow.functions.times import SNAPSHOT_TIME, to_utc, timestamp_literal
from marketflow.schemas import LAKE_TRADES, TRADE_FIELDS
from marketflow.semantic.exchange import mask_for_roles, make_lake_reader
from marketflow.sources.lake import read_trades_since
from marketflow.sources.warehouse import Warehouse

Roles = Collection[str] | None


def _active_markets(spark: SparkSession, data_dir: str, roles: Roles) -> DataFrame:
    return make_lake_reader(Warehouse(spark, data_dir), roles)("markets").filter(
        "status = 'active'"
    )


def top_markets_by_volume(
    spark: SparkSession, data_dir: str, *, count: int = 10, roles: Roles = None
) -> DataFrame:
    """Return the active markets with the highest 24-hour volume."""
    return (
        _active_markets(spark, data_dir, roles)
        .select(
            "ticker",
            "title",
            "status",
            "last_price_dollars",
            "volume_24h_fp",
            "open_interest_fp",
        )
        .orderBy(desc_nulls_last("volume_24h_fp"), "ticker")
        .limit(count)
    )


def recent_trades(
    spark: SparkSession, data_dir: str, *, count: int = 20, roles: Roles = None
) -> DataFrame:
    """Return the most recent trades, deduplicated."""
    return (
        make_lake_reader(Warehouse(spark, data_dir), roles)("trades")
        .select(*(field.name for field in TRADE_FIELDS))
        .orderBy(desc("created_time"), "trade_id")
        .limit(count)
    )


def trades_today(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    roles: Roles = None,
) -> DataFrame:
    """Return the trade count, total contracts and average yes price since midnight UTC."""
    midnight = to_utc(now).replace(hour=0, minute=0, second=0, microsecond=0)
    trades_df = read_trades_since(
        Warehouse(spark, data_dir), timestamp_literal(midnight)
    )
    return mask_for_roles(roles, trades_df, LAKE_TRADES).selectExpr(
        "count(*) AS trade_count",
        "sum(count_fp) AS total_contracts",
        "avg(yes_price_dollars) AS avg_yes_price",
    )


def volume_by_category(
    spark: SparkSession, data_dir: str, *, roles: Roles = None
) -> DataFrame:
    """Aggregate the volume and open interest of active markets by series category."""
    series_totals_df = (
        _active_markets(spark, data_dir, roles)
        .groupBy(col("event_ticker").alias("ticker"))
        .agg(
            expr("count(*) AS markets"),
            expr("sum(volume_fp) AS volume"),
            expr("sum(open_interest_fp) AS open_interest"),
        )
    )
    return (
        series_totals_df.join(
            make_lake_reader(Warehouse(spark, data_dir), roles)("series"), "ticker"
        )
        .groupBy("category")
        .agg(
            expr("sum(markets) AS market_count"),
            expr("sum(volume) AS total_volume"),
            expr("sum(open_interest) AS total_oi"),
        )
        .orderBy(desc_nulls_last("total_volume"))
    )


def spread_analysis(
    spark: SparkSession, data_dir: str, *, count: int = 20, roles: Roles = None
) -> DataFrame:
    """Return the active markets with the widest bid-ask spread on the yes side."""
    return (
        _active_markets(spark, data_dir, roles)
        .withColumn("spread", expr("yes_ask_dollars - yes_bid_dollars"))
        .filter("spread IS NOT NULL")
        .select(
            "ticker",
            "title",
            "spread",
            "yes_bid_dollars",
            "yes_ask_dollars",
            "volume_24h_fp",
        )
        .orderBy(desc("spread"), "ticker")
        .limit(count)
    )


@dataclass(frozen=True)
class VerifiedQuery:
    """A question and the query that answers it; `onboarding` marks suggestions for new users."""

    run: Callable[..., DataFrame]
    question: str
    onboarding: bool = False

    @property
    def name(self) -> str:
        """The name used to look up the query."""
        return self.run.__name__


# The canonical question text for each query.
VERIFIED_QUERIES = (
    VerifiedQuery(
        top_markets_by_volume, "What are the top 10 markets by 24-hour volume?", True
    ),
    VerifiedQuery(recent_trades, "Show me the most recent 20 trades", True),
    VerifiedQuery(trades_today, "How many trades happened today?"),
    VerifiedQuery(volume_by_category, "What is the total volume by category?", True),
    VerifiedQuery(
        spread_analysis, "Which active markets have the widest bid-ask spread?"
    ),
)


def find_verified_query(name_or_question: str) -> VerifiedQuery:
    """Find a query by name or question, ignoring case, extra whitespace and trailing "?" or "."."""

    def normalize(text: str) -> str:
        return " ".join(text.casefold().split()).rstrip("?. ")

    for query in VERIFIED_QUERIES:
        if normalize(name_or_question) in (query.name, normalize(query.question)):
            return query
    questions = "; ".join(query.question for query in VERIFIED_QUERIES)
    raise SemanticError(
        f"No verified query for {name_or_question!r}. Known: {questions}"
    )
