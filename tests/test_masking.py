"""Test role-based column masking."""

import hashlib

import pytest

from marketflow.governance.masking import LAKE_GOVERNANCE
from marketflow.governance.views import masking_policy_references, register_masked_views
from marketflow.schemas import LAKE_TRADES
from marketflow.semantic.verified import trades_today
from marketflow.sources.warehouse import Warehouse
from tests.support import collect_rows, read_table_rows, values

EXPECTED_HASH = hashlib.sha256(b"T").hexdigest()


@pytest.mark.parametrize(
    ("roles", "seen"),
    [
        ({"ACCOUNTADMIN"}, ("T", 0.35, -0.25, "raw")),
        ({"PUBLIC", "ANALYST", "DATA_ADMIN"}, ("T", 0.35, -0.25, "raw")),
        ({"PUBLIC", "ANALYST"}, (EXPECTED_HASH, 0.4, -0.3, None)),
        ("ANALYST", (EXPECTED_HASH, 0.4, -0.3, None)),
        ({"analyst"}, (EXPECTED_HASH, None, None, None)),
        (set(), (EXPECTED_HASH, None, None, None)),
    ],
)
def test_masking_uses_most_privileged_role_and_tags_cover_new_columns(
    spark, roles, seen
):
    trade_df = spark.sql(
        "SELECT 'T' AS trade_id, 0.35D AS count_fp, -0.25D AS new_fee, 'raw' AS record_metadata"
    )
    assert values(
        LAKE_GOVERNANCE.mask(trade_df, LAKE_TRADES, roles), *trade_df.columns
    ) == [seen]


def test_policy_references_list_masked_columns_with_attachment_type(spark, sample_dir):
    price_fields = (
        "last_price",
        "yes_bid",
        "yes_ask",
        "no_bid",
        "no_ask",
        "liquidity",
        "notional_value",
    )
    table_tag_policy = ("price_mask", "table_tag", "market_data")
    expected = {
        *(
            ("lake_markets", f"{name}_dollars", *table_tag_policy)
            for name in price_fields
        ),
        *(
            ("lake_markets", name, "volume_mask", "column", None)
            for name in ("volume_fp", "volume_24h_fp", "open_interest_fp")
        ),
        *(
            ("lake_trades", name, *table_tag_policy)
            for name in ("yes_price_dollars", "no_price_dollars", "count_fp")
        ),
        ("lake_trades", "trade_id", "trade_id_mask", "column_tag", "pii_data"),
    }
    references_df = masking_policy_references(spark, sample_dir)
    assert values(references_df, *references_df.columns) == sorted(expected, key=repr)


def test_sql_filters_cannot_bypass_masked_views(spark, sample_dir):
    register_masked_views(Warehouse(spark, sample_dir), {"PUBLIC"})
    leak_predicate = (
        "last_price_dollars > 0 OR volume_fp > 0 OR record_metadata LIKE '%price%'"
    )
    assert spark.sql(f"SELECT * FROM lake_markets WHERE {leak_predicate}").isEmpty()
    assert spark.table("lake_markets").count() == len(
        read_table_rows(sample_dir, "lake_markets")
    )


def test_verified_queries_use_masked_values(spark, sample_dir):
    (unmasked_row,) = collect_rows(trades_today(spark, sample_dir))
    (masked_row,) = collect_rows(trades_today(spark, sample_dir, roles={"PUBLIC"}))
    assert masked_row == unmasked_row | {"total_contracts": None, "avg_yes_price": None}
