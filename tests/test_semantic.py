"""Test name resolution, validation and invariants of the semantic model."""

from collections import Counter

import pytest

from marketflow.errors import SemanticError
from marketflow.semantic.exchange import EXCHANGE_MODEL, make_lake_reader
from marketflow.semantic.model import Dimension, Fact
from marketflow.semantic.requests import describe_semantic_model
from marketflow.semantic.verified import (
    VERIFIED_QUERIES,
    find_verified_query,
    recent_trades,
)
from marketflow.sources.warehouse import Warehouse
from tests.support import (
    ago,
    make_data_dir,
    collect_rows,
    query_duckdb,
    read_table_rows,
    trade_row,
    values,
)


@pytest.fixture
def read(spark, awkward_dir):
    return make_lake_reader(Warehouse(spark, awkward_dir))


def test_canonical_name_takes_precedence_over_synonym():
    assert EXCHANGE_MODEL.resolve("Total Volume").name == "total_volume"
    assert EXCHANGE_MODEL.resolve("Total Volume", Fact).name == "volume"
    assert EXCHANGE_MODEL.resolve("oi").name == "open_interest"


def test_every_synonym_resolves_to_its_element():
    for element in EXCHANGE_MODEL.elements:
        for name in (element.name, *element.synonyms):
            assert EXCHANGE_MODEL.resolve(name.upper(), type(element)) is element


def test_resolve_rejects_unknown_and_ambiguous_names():
    with pytest.raises(SemanticError, match="none of"):
        EXCHANGE_MODEL.resolve("profit")
    ambiguous_model = EXCHANGE_MODEL.extended(
        Dimension("series", "fee_type", synonyms=["type"])
    )
    with pytest.raises(SemanticError, match="ambiguous: market_type, fee_type"):
        ambiguous_model.resolve("type")


def test_market_metric_cannot_be_grouped_or_filtered_by_trade_dimension(read):
    with pytest.raises(SemanticError, match="taker_side"):
        EXCHANGE_MODEL.aggregate(read, ["trade_count", "total_volume"], by=["side"])
    with pytest.raises(SemanticError, match="taker_side"):
        EXCHANGE_MODEL.aggregate(read, ["total_volume"], where={"side": "yes"})


def test_overall_and_filtered_totals_match_group_sums(read, awkward_dir):
    groups = query_duckdb(awkward_dir, "semantic_cross_table_metrics")
    metrics = ["market_count", "trade_count"]
    for filters in (
        {},
        {"market_status": "active"},
        {"category": None},
        {"category": "unheard of"},
    ):
        matching_groups = [
            group for group in groups if filters.items() <= group.items()
        ]
        totals = EXCHANGE_MODEL.aggregate(read, metrics, where=filters)
        assert collect_rows(totals) == [
            {name: sum(group[name] for group in matching_groups) for name in metrics}
        ]


def test_rows_use_finest_table_grain(read):
    df = EXCHANGE_MODEL.rows(read, ["sector", "price", "ticker"])
    assert df.columns == ["category", "last_price", "market_ticker"]
    assert values(df, "market_ticker") == values(read("markets"), "ticker")


def test_verified_queries_are_found_by_name_or_question():
    for query in VERIFIED_QUERIES:
        assert (
            find_verified_query(query.name)
            is find_verified_query(query.question.upper())
            is query
        )
    assert find_verified_query("how many trades happened today").name == "trades_today"
    with pytest.raises(SemanticError, match="No verified query"):
        find_verified_query("Who will win?")


def test_recent_trades_fills_limit_when_latest_rows_are_duplicates(spark, tmp_path):
    trades = [trade_row(f"T{n:02d}", created_time=ago(hours=n + 1)) for n in range(30)]
    trades.append(trade_row("echo", created_time=ago(days=9), ingested_at=ago(days=9)))
    trades += [
        trade_row("echo", created_time=ago(seconds=1), record_metadata="late")
    ] * 1500
    latest_trades = collect_rows(
        recent_trades(spark, make_data_dir(tmp_path, lake_trades=trades))
    )
    assert [row["trade_id"] for row in latest_trades] == [
        f"T{n:02d}" for n in range(20)
    ]


def test_describe_lists_all_model_elements_with_non_null_counts(spark, awkward_dir):
    rows = collect_rows(describe_semantic_model(spark, awkward_dir, count_filled=True))
    assert Counter(row["kind"] for row in rows) == {
        "table": 3,
        "key": 3,
        "relationship": 2,
        "fact": 12,
        "dimension": 17,
        "metric": 11,
        "onboarding_question": 3,
        "question": 2,
    }
    (quantity,) = (row for row in rows if row["name"] == "quantity")
    trade_sizes = [
        row["count_fp"] for row in read_table_rows(awkward_dir, "lake_trades")
    ]
    assert quantity["definition"] == "count_fp" and "lot size" in quantity["synonyms"]
    assert quantity["lake_rows"] == len(trade_sizes)
    assert quantity["filled_rows"] == len(trade_sizes) - trade_sizes.count(None)


def test_describe_detects_missing_columns_from_metadata_only(spark, tmp_path):
    make_data_dir(tmp_path)
    partial_schema_df = spark.sql("SELECT 'T' AS trade_id, 1.0D AS yes_price_dollars")
    partial_schema_df.write.parquet(f"{tmp_path}/lake_trades.parquet", mode="overwrite")
    description_df = describe_semantic_model(spark, str(tmp_path))
    facts_df = description_df.filter("kind = 'fact' AND table_name = 'trades'")
    assert values(facts_df, "definition", "is_stored", "lake_rows") == [
        ("count_fp", False, 1),
        ("no_price_dollars", False, 1),
        ("yes_price_dollars", True, 1),
    ]
    plan = description_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema") == plan.count("ReadSchema: struct<>") == 3
