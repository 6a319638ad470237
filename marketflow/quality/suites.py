"""Data quality suites for the store and the lake. Failed checks are reported, not raised."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.prices import (
    IS_NEGATIVE_MARKET,
    IS_NEGATIVE_TRADE,
    HAS_PRICE_SUM_MISMATCH,
)
from marketflow.functions.times import SNAPSHOT_TIME, to_utc, timestamp_literal
from marketflow.quality.audits import orphan_tickers
from marketflow.quality.checks import (
    FAIL_IF_ANY,
    WARN_IF_ANY,
    WARN_IF_NONE,
    Check,
    catalog_source,
    column_count_sql,
    fail_below,
    key_counts_source,
    run_checks,
    table_of,
    skip_if_empty,
    with_summary,
)
from marketflow.schemas import (
    INGESTION_LOG,
    LAKE_MARKETS,
    LAKE_SERIES,
    LAKE_TABLES,
    LAKE_TRADES,
    MAIN_LAKE_TABLES,
    STORE_MARKETS,
    STORE_SERIES,
    STORE_TABLES,
    STORE_TRADES,
)
from marketflow.sources.warehouse import Warehouse

# The market statuses that the exchange documents.
KNOWN_STATUSES = (
    "active",
    "closed",
    "settled",
    "finalized",
    "halted",
    "inactive",
    "canceled",
    "determined",
    "unopened",
    "initialized",
)

STORE = catalog_source(STORE_TABLES)
LAKE = catalog_source(MAIN_LAKE_TABLES)
SERIES, MARKETS, TRADES = map(table_of, (STORE_SERIES, STORE_MARKETS, STORE_TRADES))
INGESTION_LOG_SOURCE = table_of(INGESTION_LOG)
SERIES_RECORDS, SNAPSHOTS, TRADE_COPIES = map(table_of, MAIN_LAKE_TABLES)

ROW_COUNT = "count(*)"
NULL_TICKER_COUNT = "count_if(ticker IS NULL)"
NEGATIVE_MARKET_COUNT = f"count_if({IS_NEGATIVE_MARKET})"
NEGATIVE_TRADE_COUNT = f"count_if({IS_NEGATIVE_TRADE})"
PRICE_PAIR_MISMATCH_COUNT = f"count_if({HAS_PRICE_SUM_MISMATCH})"


def _hours_before_sql(now: datetime, hours: int) -> str:
    return timestamp_literal(to_utc(now) - timedelta(hours=hours))


def _fresh_row_count_sql(now: datetime, hours: int) -> str:
    return f"count_if(ingested_at > {_hours_before_sql(now, hours)})"


def _stale_run_count_sql(now: datetime) -> str:
    return f"count_if(status = 'running' AND started_at < {_hours_before_sql(now, 1)})"


def store_test_suite(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run routine store checks: schema, keys, nulls, prices, statuses, ingestion log, freshness."""
    unknown_statuses = (
        f"collect_set(status) FILTER (WHERE status NOT IN {KNOWN_STATUSES})"
    )
    unknown_status_csv = f"array_join(sort_array({unknown_statuses}), ', ')"
    checks = [
        Check("t1", STORE, ROW_COUNT, fail_below(len(STORE_TABLES))),
        Check("t2", STORE, column_count_sql(STORE_SERIES), fail_below(11)),
        Check("t3", STORE, column_count_sql(STORE_MARKETS), fail_below(28)),
        Check("t4", STORE, column_count_sql(STORE_TRADES), fail_below(8)),
        Check("t5a", SERIES, ROW_COUNT, fail_below(1)),
        Check("t5b", MARKETS, ROW_COUNT, fail_below(1)),
        Check("t5c", TRADES, ROW_COUNT, fail_below(1)),
        Check("t6a", SERIES, "count(*) - count(DISTINCT ticker)", FAIL_IF_ANY),
        Check("t6b", MARKETS, "count(*) - count(DISTINCT ticker)", FAIL_IF_ANY),
        Check("t6c", TRADES, "count(*) - count(DISTINCT trade_id)", FAIL_IF_ANY),
        Check("t7a", SERIES, NULL_TICKER_COUNT, FAIL_IF_ANY),
        Check("t7b", TRADES, NULL_TICKER_COUNT, FAIL_IF_ANY),
        Check("t7c", TRADES, "count_if(created_time IS NULL)", FAIL_IF_ANY),
        Check("t8a", MARKETS, NEGATIVE_MARKET_COUNT, FAIL_IF_ANY),
        Check("t8b", TRADES, NEGATIVE_TRADE_COUNT, FAIL_IF_ANY),
        Check("t9", TRADES, PRICE_PAIR_MISMATCH_COUNT, WARN_IF_ANY),
        Check(
            "t10",
            MARKETS,
            f"size({unknown_statuses})",
            WARN_IF_ANY,
            detail=unknown_status_csv,
        ),
        Check(
            "t11a", INGESTION_LOG_SOURCE, "count_if(status = 'success')", fail_below(1)
        ),
        Check("t11b", INGESTION_LOG_SOURCE, _stale_run_count_sql(now), WARN_IF_ANY),
        Check("t13a", TRADES, _fresh_row_count_sql(now, 24), WARN_IF_NONE),
        Check("t13b", MARKETS, _fresh_row_count_sql(now, 24), WARN_IF_NONE),
    ]
    return run_checks(Warehouse(spark, data_dir), checks).selectExpr(
        "check_id",
        "status",
        "observed",
        "if(check_id = 't10' AND observed > 0, detail, NULL) AS unknown_statuses",
    )


def store_deep_validation(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run in-depth store checks and append three summary rows with the overall status.

    Orphan trade tickers are counted but expected, since a poll covers a limited number of markets.
    """
    recent_errors = (
        f"count_if(status = 'error' AND started_at > {_hours_before_sql(now, 24)})"
    )
    checks = [
        *(
            Check(spec.name, STORE, column_count_sql(spec), fail_below(1))
            for spec in STORE_TABLES
        ),
        Check(
            "dup_series",
            key_counts_source(STORE_SERIES),
            "count_if(count > 1)",
            FAIL_IF_ANY,
        ),
        Check(
            "dup_markets",
            key_counts_source(STORE_MARKETS),
            "count_if(count > 1)",
            FAIL_IF_ANY,
        ),
        Check(
            "dup_trades",
            key_counts_source(STORE_TRADES),
            "count_if(count > 1)",
            FAIL_IF_ANY,
        ),
        Check(
            "null_series",
            SERIES,
            "count_if(isnull(ticker) OR isnull(title))",
            FAIL_IF_ANY,
        ),
        Check(
            "null_trades", TRADES, "count(*) - count(ticker, created_time)", FAIL_IF_ANY
        ),
        Check("negative_markets", MARKETS, NEGATIVE_MARKET_COUNT, FAIL_IF_ANY),
        Check("negative_trades", TRADES, NEGATIVE_TRADE_COUNT, FAIL_IF_ANY),
        Check("price_pair", TRADES, PRICE_PAIR_MISMATCH_COUNT, WARN_IF_ANY),
        Check(
            "stale_running",
            INGESTION_LOG_SOURCE,
            _stale_run_count_sql(now),
            WARN_IF_ANY,
        ),
        Check("recent_errors", INGESTION_LOG_SOURCE, recent_errors, WARN_IF_ANY),
        Check("orphans", orphan_tickers, ROW_COUNT),
    ]
    return with_summary(run_checks(Warehouse(spark, data_dir), checks)).drop("detail")


def lake_test_suite(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run daily lake checks: tables, column counts, 24-hour freshness and negative prices."""
    checks = [
        Check("t2", LAKE, ROW_COUNT, fail_below(len(MAIN_LAKE_TABLES))),
        Check("t3", LAKE, column_count_sql(LAKE_SERIES), fail_below(10)),
        Check("t4", LAKE, column_count_sql(LAKE_MARKETS), fail_below(28)),
        Check("t5", LAKE, column_count_sql(LAKE_TRADES), fail_below(7)),
        Check("t8a", SERIES_RECORDS, ROW_COUNT),
        Check("t8b", SNAPSHOTS, ROW_COUNT),
        Check("t8c", TRADE_COPIES, ROW_COUNT),
        Check(
            "t9a",
            TRADE_COPIES,
            _fresh_row_count_sql(now, 24),
            skip_if_empty(WARN_IF_NONE),
        ),
        Check(
            "t9b", SNAPSHOTS, _fresh_row_count_sql(now, 24), skip_if_empty(WARN_IF_NONE)
        ),
        Check("t10a", SNAPSHOTS, NEGATIVE_MARKET_COUNT, skip_if_empty(FAIL_IF_ANY)),
        Check("t10b", TRADE_COPIES, NEGATIVE_TRADE_COUNT, skip_if_empty(FAIL_IF_ANY)),
    ]
    return run_checks(Warehouse(spark, data_dir), checks).drop("detail")


def direct_stream_test_suite(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run checks after a direct load: one-hour freshness, null tickers and negative prices."""
    checks = [
        Check("t2", LAKE, ROW_COUNT, fail_below(len(MAIN_LAKE_TABLES))),
        Check("t3a", SERIES_RECORDS, ROW_COUNT),
        Check("t3b", SNAPSHOTS, ROW_COUNT),
        Check("t3c", TRADE_COPIES, ROW_COUNT),
        Check(
            "t4a",
            TRADE_COPIES,
            _fresh_row_count_sql(now, 1),
            skip_if_empty(WARN_IF_NONE),
        ),
        Check(
            "t4b", SNAPSHOTS, _fresh_row_count_sql(now, 1), skip_if_empty(WARN_IF_NONE)
        ),
        Check("t5a", SERIES_RECORDS, NULL_TICKER_COUNT, skip_if_empty(FAIL_IF_ANY)),
        Check("t5b", SNAPSHOTS, NULL_TICKER_COUNT, skip_if_empty(FAIL_IF_ANY)),
        Check("t5c", TRADE_COPIES, NULL_TICKER_COUNT, skip_if_empty(FAIL_IF_ANY)),
        Check("t6a", SNAPSHOTS, NEGATIVE_MARKET_COUNT, skip_if_empty(FAIL_IF_ANY)),
        Check("t6b", TRADE_COPIES, NEGATIVE_TRADE_COUNT, skip_if_empty(FAIL_IF_ANY)),
    ]
    return run_checks(Warehouse(spark, data_dir), checks).drop("detail")


def lake_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all five lake tables exist with their declared columns, and append a summary."""
    catalog = catalog_source(LAKE_TABLES)
    checks = [
        *(
            Check(spec.name, catalog, column_count_sql(spec), fail_below(1))
            for spec in LAKE_TABLES
        ),
        Check(
            "column_types", catalog, "coalesce(sum(mismatched_columns), 0)", FAIL_IF_ANY
        ),
    ]
    return with_summary(run_checks(Warehouse(spark, data_dir), checks)).drop("detail")


def validate_loaded_lake(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Validate all five lake tables after either ingestion path, with one row per table and check.

    A summary row with table name 'all' holds the failed check count and the overall status.
    """
    negative_counts = {
        LAKE_MARKETS: NEGATIVE_MARKET_COUNT,
        LAKE_TRADES: NEGATIVE_TRADE_COUNT,
    }
    catalog, checks = catalog_source(LAKE_TABLES), []
    for spec in LAKE_TABLES:
        source = table_of(spec)
        rules = {
            "present": (
                catalog,
                f"count_if(table_name = '{spec.name}')",
                fail_below(1),
            ),
            "rows": (source, ROW_COUNT),
        }
        if spec in MAIN_LAKE_TABLES:
            rules["null_tickers"] = (
                source,
                NULL_TICKER_COUNT,
                skip_if_empty(FAIL_IF_ANY),
            )
        if spec in negative_counts:
            rules["fresh"] = (
                source,
                _fresh_row_count_sql(now, 1),
                skip_if_empty(WARN_IF_NONE),
            )
            rules["negative_prices"] = (
                source,
                negative_counts[spec],
                skip_if_empty(FAIL_IF_ANY),
            )
        checks += [
            Check(f"{spec.name} {name}", *check_args)
            for name, check_args in rules.items()
        ]

    results = run_checks(Warehouse(spark, data_dir), checks).selectExpr(
        "split_part(check_id, ' ', 1) AS table_name",
        "split_part(check_id, ' ', 2) AS check_id",
        "status",
        "observed",
    )
    summary = results.selectExpr("count_if(status = 'FAIL') AS observed").selectExpr(
        "'all' AS table_name",
        "'failed' AS check_id",
        f"{FAIL_IF_ANY} AS status",
        "observed",
    )
    return results.unionByName(summary)
