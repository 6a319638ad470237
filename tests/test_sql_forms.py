"""Check that every job with a SQL equivalent matches DuckDB's result for that query."""

import pytest

from marketflow.jobs import JOBS
from marketflow.sql_forms import has_sql_form
from tests.support import assert_same_rows, query_duckdb

TOTALLY_ORDERED = {
    "store_row_counts",
    "lake_status",
    "recent_runs",
    "run_history",
    "top_active_markets",
    "latest_trades_listing",
    "series_listing",
    "top_markets_by_volume",
    "recent_trades",
    "spread_analysis",
}
DESCENDING_SORT_COLUMNS = {
    "market_status_distribution": "cnt",
    "volume_by_taker_side": "trade_count",
    "series_by_category": "series_count",
    "volume_by_category": "total_volume",
}


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_form(name)])
def test_job_matches_equivalent_sql(on_all_tables, name):
    for data_dir, rows in on_all_tables(JOBS[name]):
        assert_same_rows(
            rows, query_duckdb(data_dir, name), ordered=name in TOTALLY_ORDERED
        )
        if name in DESCENDING_SORT_COLUMNS:
            sort_values = [row[DESCENDING_SORT_COLUMNS[name]] for row in rows]
            assert sort_values == sorted(
                sort_values, key=lambda x: (x is None, -(x or 0))
            )
