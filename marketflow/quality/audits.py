"""Data quality audits: rows and keys that fail checks, and store-to-lake reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketflow.endpoints import MARKETS, SERIES, TRADES, Endpoint
from marketflow.functions.json_values import parse_json_value
from marketflow.functions.prices import (
    IS_NEGATIVE_TRADE,
    HAS_PRICE_SUM_MISMATCH,
    PRICE_SUM_DEVIATION,
)
from marketflow.operators.joins import lookup_join
from marketflow.schemas import MAIN_LAKE_TABLES, STORE_MARKETS, STORE_TRADES, TableSpec
from marketflow.session import union_all
from marketflow.sources.lake import distinct_trades
from marketflow.sources.warehouse import Warehouse, read_table


def orphan_tickers(warehouse: Warehouse) -> DataFrame:
    """Return trade totals for each ticker with no matching market in the store."""
    trade_totals = (
        warehouse.read(STORE_TRADES)
        .groupBy("ticker")
        .agg(
            expr("count(*) AS trade_count"),
            expr("sum(count_fp) AS contracts"),
            expr("min(created_time) AS first_trade"),
            expr("max(created_time) AS last_trade"),
        )
    )
    return trade_totals.join(warehouse.read(STORE_MARKETS), "ticker", "left_anti")


def orphan_trade_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded tickers with no stored market, so that those markets can be backfilled."""
    return orphan_tickers(Warehouse(spark, data_dir))


def trade_price_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trades with a negative price or a yes + no sum more than a cent from $1."""
    return (
        read_table(spark, data_dir, STORE_TRADES)
        .filter(f"{IS_NEGATIVE_TRADE} OR {HAS_PRICE_SUM_MISMATCH}")
        .selectExpr(
            "trade_id",
            "ticker",
            "yes_price_dollars",
            "no_price_dollars",
            f"cast({PRICE_SUM_DEVIATION} AS decimal(12,4)) AS deviation",
            f"{IS_NEGATIVE_TRADE} IS TRUE AS is_negative",
            f"{HAS_PRICE_SUM_MISMATCH} IS TRUE AS is_off_pair",
        )
    )


def trade_capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markets whose reported and captured volumes differ as of their ingestion time."""
    warehouse = Warehouse(spark, data_dir)
    markets = warehouse.read(STORE_MARKETS).filter("volume_fp IS NOT NULL")
    ingestion_times = markets.selectExpr("ticker", "ingested_at AS reported_at")
    captured_totals = (
        lookup_join(warehouse.read(STORE_TRADES), ingestion_times, ["ticker"], "inner")
        .filter("created_time <= reported_at")
        .groupBy("ticker")
        .agg(expr("count(*) AS trades"), expr("sum(count_fp) AS contracts"))
    )
    return (
        markets.join(captured_totals, "ticker", "left")
        .selectExpr(
            "ticker",
            "coalesce(trades, 0) AS trade_count",
            "volume_fp AS reported",
            "cast(coalesce(contracts, 0) AS decimal(31,2)) AS captured",
            "cast(volume_fp - coalesce(contracts, 0) AS decimal(31,2)) AS missing",
        )
        .filter("missing != 0")
    )


def lake_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in each main lake table; the semantic model assumes unique keys."""

    def duplicate_key_stats(endpoint: Endpoint) -> DataFrame:
        key_counts = (
            read_table(spark, data_dir, endpoint.lake)
            .groupBy(*endpoint.store.key)
            .count()
        )
        return key_counts.selectExpr(
            f"'{endpoint.lake.name}' AS table_name",
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS distinct_keys",
            "count_if(count > 1) AS repeated_keys",
            "coalesce(max(count), 0) AS max_copies",
            "if(max(count) > 1, 'FAIL', 'PASS') AS status",
        )

    return union_all(map(duplicate_key_stats, (SERIES, MARKETS, TRADES)))


def unmapped_source_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: top-level source fields with no lake column, and when they were seen."""

    def explode_unmapped_fields(spec: TableSpec) -> DataFrame:
        fields_sql = parse_json_value("record_metadata", "map<string, string>")
        unmapped_names_sql = (
            f"array_except(map_keys(members), array{tuple(spec.columns)})"
        )
        return (
            read_table(spark, data_dir, spec)
            .selectExpr(
                f"'{spec.name}' AS table_name",
                "ingested_at",
                f"{fields_sql} AS members",
            )
            .selectExpr("*", f"explode({unmapped_names_sql}) AS field_name")
        )

    return (
        union_all(map(explode_unmapped_fields, MAIN_LAKE_TABLES))
        .groupBy("table_name", "field_name")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(members[field_name] IS NULL) AS null_count"),
            expr("min(ingested_at) AS first_seen"),
            expr("max(ingested_at) AS last_seen"),
        )
    )


def reconcile_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that differ between the store and the lake, with the mismatched columns.

    Uses the first lake record for each trade ID, with numbers rounded to the store's scale.
    """
    warehouse = Warehouse(spark, data_dir)
    compared_fields = [field for field in TRADES.fields if field.name != "trade_id"]
    columns_sql = ", ".join(field.name for field in compared_fields)
    store = warehouse.read(STORE_TRADES).selectExpr(
        "trade_id", f"struct({columns_sql}) AS store"
    )
    lake = distinct_trades(warehouse).selectExpr(
        "trade_id", f"struct({columns_sql}) AS lake"
    )
    mismatches_sql = ", ".join(
        f"if(store.{name} = try_cast(lake.{name} AS {sql_type})"
        f" OR store.{name} IS NULL AND lake.{name} IS NULL, NULL, '{name}')"
        for name, sql_type in (
            (field.name, field.type.sql_type) for field in compared_fields
        )
    )
    finding_sql = """CASE
        WHEN lake IS NULL THEN 'store_only'
        WHEN store IS NULL THEN 'lake_only'
        ELSE 'differs'
    END"""
    return (
        store.join(lake, "trade_id", "full")
        .selectExpr("*", f"{finding_sql} AS finding")
        .selectExpr(
            "trade_id",
            "coalesce(store.ticker, lake.ticker) AS ticker",
            "coalesce(store.created_time, lake.created_time) AS created_time",
            "finding",
            f"if(finding = 'differs', concat_ws(',', {mismatches_sql}), NULL) AS differing",
        )
        .filter("differing IS DISTINCT FROM ''")
    )
