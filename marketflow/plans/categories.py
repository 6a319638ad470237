"""Trading activity by category, tag and group of series with shared settlement sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketflow.functions.json_values import parse_json_value, variant_string
from marketflow.operators.graphs import connected_components
from marketflow.operators.joins import lookup_join
from marketflow.operators.keyed import top_n_per_key
from marketflow.schemas import (
    STORE_CATEGORY_TAGS,
    STORE_MARKETS,
    STORE_SERIES,
    STORE_TRADES,
)
from marketflow.sources.warehouse import Warehouse


def with_category(
    markets: DataFrame, series: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the series category by joining event_ticker to the series ticker."""
    categories = series.selectExpr("ticker AS event_ticker", "category")
    return lookup_join(markets, categories, ["event_ticker"], how)


def top_markets_per_category(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return each category's top active markets by 24-hour volume, with their volume share."""
    warehouse = Warehouse(spark, data_dir)
    active_markets = warehouse.read(STORE_MARKETS).filter("status = 'active'")
    markets = with_category(active_markets, warehouse.read(STORE_SERIES), "inner")
    ranked = top_n_per_key(
        markets, ["category"], ["volume_24h_fp DESC", "ticker"], count, "place"
    )
    totals = markets.groupBy("category").agg(expr("sum(volume_24h_fp) AS total"))
    return lookup_join(ranked, totals, ["category"]).selectExpr(
        "category",
        "place",
        "ticker",
        "volume_24h_fp",
        "try_divide(double(volume_24h_fp), double(total)) AS volume_share",
    )


def volume_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate series, markets and trades per (category, tag), flagging exchange-listed pairs.

    A series counts in full under each of its tags. Totals are pre-aggregated per series, so only
    series rows are exploded by tag.
    """
    warehouse = Warehouse(spark, data_dir)
    per_market = (
        warehouse.read(STORE_TRADES)
        .groupBy("ticker")
        .agg(expr("count(*) AS trades"), expr("sum(count_fp) AS contracts"))
    )
    per_series = (
        warehouse.read(STORE_MARKETS)
        .join(per_market, "ticker", "left")
        .groupBy(expr("event_ticker AS ticker"))
        .agg(
            expr("count(*) AS markets"),
            expr("sum(trades) AS trades"),
            expr("sum(contracts) AS contracts"),
        )
    )
    per_tag = (
        warehouse.read(STORE_SERIES)
        .join(per_series, "ticker", "left")
        .withColumn("tag", expr("explode(array_distinct(array_compact(tags)))"))
        .groupBy("category", "tag")
        .agg(
            expr("count(*) AS series_count"),
            expr("coalesce(sum(markets), 0) AS market_count"),
            expr("coalesce(sum(trades), 0) AS trade_count"),
            expr("coalesce(sum(contracts), 0) AS contracts"),
        )
    )
    listed = warehouse.read(STORE_CATEGORY_TAGS).selectExpr(
        "category", "tag", "true AS listed"
    )
    return per_tag.join(listed, ["category", "tag"], "left").selectExpr(
        "category",
        "tag",
        "listed IS TRUE AS listed",
        "series_count",
        "market_count",
        "trade_count",
        "contracts",
    )


def group_series_by_shared_sources(series: DataFrame) -> DataFrame:
    """Label each series with the minimum ticker in its shared-source connected component."""
    entries = parse_json_value("settlement_sources", "array<variant>")
    sources = (
        series.selectExpr("ticker", f"explode({entries}) AS source")
        .selectExpr("ticker AS node", f"{variant_string('source', '$.url')} AS url")
        .filter("url != ''")
    )
    # Link each series to its source's minimum ticker to connect them without all pairwise edges.
    hubs = sources.groupBy("url").agg(expr("min(node) AS neighbour"))
    components = connected_components(lookup_join(sources, hubs, ["url"]))
    labelled = series.join(
        components.withColumnRenamed("node", "ticker"), "ticker", "left"
    )
    return labelled.selectExpr("ticker", "coalesce(component, ticker) AS group_ticker")


def series_source_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series that share settlement sources, directly or transitively.

    A group's open interest in active markets measures its exposure to a failure of those sources.
    """
    warehouse = Warehouse(spark, data_dir)
    members = group_series_by_shared_sources(warehouse.read(STORE_SERIES))
    open_interest = (
        warehouse.read(STORE_MARKETS)
        .filter("status = 'active'")
        .groupBy(expr("event_ticker AS ticker"))
        .agg(expr("sum(open_interest_fp) AS open_interest"))
    )
    group_totals = (
        members.join(open_interest, "ticker", "left")
        .groupBy("group_ticker")
        .agg(
            expr("count(*) AS group_size"),
            expr("coalesce(sum(open_interest), 0) AS group_open_interest"),
        )
    )
    return lookup_join(members, group_totals, ["group_ticker"])
