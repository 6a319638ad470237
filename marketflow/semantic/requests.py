"""Predefined queries against the lake's semantic model, and a report of the model's metadata."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketflow.semantic.exchange import (
    EXCHANGE_MODEL,
    FACTS,
    METRICS,
    SOURCES,
    make_lake_reader,
)
from marketflow.semantic.verified import VERIFIED_QUERIES
from marketflow.session import run_in_parallel, create_literal_df, union_all
from marketflow.sources.warehouse import Warehouse


def semantic_market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all market metrics by series category and market status."""
    return EXCHANGE_MODEL.aggregate(
        make_lake_reader(Warehouse(spark, data_dir)),
        metrics=[metric.name for metric in METRICS if metric.table == "markets"],
        by=["category", "market_status"],
    )


def semantic_trade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all trade metrics by trade, market and series dimensions."""
    return EXCHANGE_MODEL.aggregate(
        make_lake_reader(Warehouse(spark, data_dir)),
        metrics=[metric.name for metric in METRICS if metric.table == "trades"],
        by=["category", "frequency", "market_type", "taker_side"],
    )


def semantic_cross_table_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market and trade metrics together, counting each market once (no join fan-out)."""
    return EXCHANGE_MODEL.aggregate(
        make_lake_reader(Warehouse(spark, data_dir)),
        metrics=["market_count", "total_volume", "trade_count", "total_contracts"],
        by=["category", "market_status"],
    )


def semantic_synonym_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the model using synonyms; the output columns use the canonical names."""
    return EXCHANGE_MODEL.aggregate(
        make_lake_reader(Warehouse(spark, data_dir)),
        metrics=["Total OI", "MEAN PRICE", "open markets"],
        by=["Sector", "outcome"],
    )


def semantic_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trade with trade and market facts and the market and series names."""
    element_names = [
        *("trade_id", "taker_side", "trade_time"),
        *(fact.name for fact in FACTS if fact.table == "trades"),
        *("market_ticker", "market_title", "market_status"),
        *(fact.name for fact in FACTS if fact.table == "markets"),
        *("series_ticker", "series_title", "category"),
    ]
    return EXCHANGE_MODEL.rows(
        make_lake_reader(Warehouse(spark, data_dir)), element_names
    )


def describe_semantic_model(
    spark: SparkSession, data_dir: str, *, count_filled: bool = False
) -> DataFrame:
    """Return one row per table, key, relationship, element and verified question in the model.

    `is_stored` indicates whether the underlying lake table has the columns an entry needs, and
    `lake_rows` is that table's row count, including duplicates. Both come from file metadata.
    `count_filled` also scans the tables to report each entry's non-null count as `filled_rows`.
    """
    model = EXCHANGE_MODEL
    entries = [
        *(
            ("table", table, table, spec.name, None)
            for table, (spec, _) in SOURCES.items()
        ),
        *(("key", table, key, key, None) for table, key in model.keys.items()),
        *(
            ("relationship", r.child, r.name, f"{r.foreign_key} -> {r.parent}", None)
            for r in model.relationships
        ),
        *(
            (e.kind, e.table, e.name, e.definition, ", ".join(e.synonyms))
            for e in model.elements
        ),
        *(
            (
                "onboarding_question" if q.onboarding else "question",
                None,
                q.name,
                q.question,
                None,
            )
            for q in VERIFIED_QUERIES
        ),
    ]
    columns = ("kind", "table_name", "name", "definition", "synonyms")
    entries_df = create_literal_df(spark, dict.fromkeys(columns, "string"), entries)
    profile_fn = partial(_profile_table, Warehouse(spark, data_dir), count_filled)
    profiles_df = union_all(run_in_parallel(spark, profile_fn, SOURCES))
    return entries_df.join(profiles_df, ["kind", "table_name", "name"], "left")


def _profile_table(warehouse: Warehouse, count_filled: bool, table: str) -> DataFrame:
    spec, _ = SOURCES[table]
    stored_columns = warehouse.table(spec).stored_columns()
    df = warehouse.read(spec).drop(*(spec.columns.keys() - stored_columns.keys()))

    def build_profile_expr(kind: str, name: str, expr: str) -> str:
        is_stored = _can_compute(df, expr)
        count_expr = f"count({expr})" if count_filled and is_stored else "bigint(NULL)"
        entry_fields = f"'{kind}' AS kind, '{name}' AS name"
        return f"struct({entry_fields}, {is_stored} AS is_stored, {count_expr} AS filled_rows)"

    key = EXCHANGE_MODEL.keys[table]
    entries = [("table", table, "1"), ("key", key, key)]
    entries += [
        (e.kind, e.name, e.value) for e in EXCHANGE_MODEL.elements if e.table == table
    ]
    profile_exprs = ", ".join(build_profile_expr(*entry) for entry in entries)
    counts_df = df.selectExpr(
        "count(*) AS lake_rows", f"array({profile_exprs}) AS entries"
    )
    return counts_df.selectExpr(
        f"'{table}' AS table_name", "lake_rows", "inline(entries)"
    )


def _can_compute(df: DataFrame, expr: str) -> bool:
    try:
        df.selectExpr(expr)
    except AnalysisException:
        return False
    return True
