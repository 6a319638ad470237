"""Masked views of the lake, for querying by role and verifying masking policies."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from marketflow.governance.masking import (
    LAKE_GOVERNANCE,
    RAW_RECORD_COLUMN,
    GOVERNANCE_WITH_TICKER_MASK,
    Governance,
)
from marketflow.schemas import LAKE_MARKETS, LAKE_TABLES, LAKE_TRADES, MAIN_LAKE_TABLES
from marketflow.semantic.exchange import EXCHANGE_MODEL
from marketflow.semantic.model import Dimension
from marketflow.session import create_literal_df, union_all
from marketflow.sources.lake import current_markets, current_series
from marketflow.sources.warehouse import Warehouse, read_table

READER_ROLES = {
    "admin": {"DATA_ADMIN", "ANALYST"},
    "analyst": {"ANALYST"},
    "public": {"PUBLIC"},
}
PREVIEW_ROWS = 5


def register_masked_views(
    warehouse: Warehouse,
    roles: Collection[str],
    governance: Governance = LAKE_GOVERNANCE,
) -> None:
    """Register each existing lake table as a temp view of the same name, masked for `roles`."""
    for spec in warehouse.existing(LAKE_TABLES):
        governance.mask(warehouse.read(spec), spec, roles).createOrReplaceTempView(
            spec.name
        )


def masked_markets_by_role(
    spark: SparkSession, data_dir: str, *, readers: dict[str, set[str]] = READER_ROLES
) -> DataFrame:
    """Return masked prices and volumes, with one row per market snapshot and reader."""
    snapshots_df = read_table(spark, data_dir, LAKE_MARKETS)
    price_cols = [name for name in snapshots_df.columns if name.endswith("_dollars")]
    volume_cols = [name for name in snapshots_df.columns if name.endswith("_fp")]
    selected_df = snapshots_df.selectExpr(
        "ticker", "status", "ingested_at", *price_cols, *volume_cols
    )
    return LAKE_GOVERNANCE.mask_for_each(selected_df, LAKE_MARKETS, readers, "reader")


def masked_trades_by_role(
    spark: SparkSession, data_dir: str, *, readers: dict[str, set[str]] = READER_ROLES
) -> DataFrame:
    """Return a masked copy of each trade row per reader. Trade IDs are hashed deterministically."""
    trades_df = read_table(spark, data_dir, LAKE_TRADES).drop(RAW_RECORD_COLUMN)
    return LAKE_GOVERNANCE.mask_for_each(trades_df, LAKE_TRADES, readers, "reader")


def masked_market_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five snapshots per role with ticker masking enabled, with and without a price filter.

    The filtered preview for PUBLIC is empty, which shows that filters cannot bypass masking.
    """
    columns = ["ticker", "last_price_dollars", "yes_bid_dollars", "volume_24h_fp"]
    snapshots_df = read_table(spark, data_dir, LAKE_MARKETS).select(*columns)
    sort_cols = [asc_nulls_last(name) for name in columns]

    def build_preview(role: str, priced_only: bool) -> DataFrame:
        masked_df = GOVERNANCE_WITH_TICKER_MASK.mask(snapshots_df, LAKE_MARKETS, {role})
        if priced_only:
            masked_df = masked_df.filter("last_price_dollars IS NOT NULL")
        preview_df = masked_df.orderBy(*sort_cols).limit(PREVIEW_ROWS)
        return preview_df.selectExpr(
            f"'{role}' AS role_name", f"{priced_only} AS priced_only", "*"
        )

    roles = ("ACCOUNTADMIN", "ANALYST", "PUBLIC")
    return union_all(
        build_preview(role, priced) for role in roles for priced in (True, False)
    )


def masking_policy_references(
    spark: SparkSession, data_dir: str, *, governance: Governance = LAKE_GOVERNANCE
) -> DataFrame:
    """List the masking policy and binding for each covered column in the stored lake schemas."""
    warehouse = Warehouse(spark, data_dir)
    rows = [
        (spec.name, column, binding.policy.name, binding.origin, binding.tag)
        for spec in MAIN_LAKE_TABLES
        for column, sql_type in warehouse.table(spec).stored_columns().items()
        if (binding := governance.coverage(spec.name, column, sql_type))
    ]
    output_cols = ("table_name", "column_name", "policy_name", "origin", "tag_name")
    return create_literal_df(spark, dict.fromkeys(output_cols, "string"), rows)


def masked_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market metrics by role and category, masking values before aggregation."""
    warehouse = Warehouse(spark, data_dir)
    readers = {role: {role} for role in ("DATA_ADMIN", "ANALYST", "PUBLIC")}
    markets_df = current_markets(warehouse).select(
        "event_ticker", "volume_fp", "liquidity_dollars", "last_price_dollars"
    )
    tables = {
        "markets": LAKE_GOVERNANCE.mask_for_each(
            markets_df, LAKE_MARKETS, readers, "role_name"
        ),
        "series": current_series(warehouse),
    }
    return EXCHANGE_MODEL.extended(Dimension("markets", "role_name")).aggregate(
        tables.get,
        metrics=["market_count", "total_volume", "total_liquidity", "avg_price"],
        by=["role_name", "category"],
    )
