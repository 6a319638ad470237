"""Test lake compaction, the change feed, the masked export and market-to-series linking."""

import json
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

import pytest

from marketflow.functions.times import timestamp_literal
from marketflow.governance.export import export_masked_lake
from marketflow.maintenance.lake import compact_lake_trades, latest_market_state
from marketflow.plans.changes import SERIES_CHANGES, lake_change_feed
from marketflow.plans.series_links import link_markets_to_series
from marketflow.schemas import LAKE_TRADES
from marketflow.semantic.verified import recent_trades, trades_today
from marketflow.sources.lake import current_markets, distinct_trades, read_trades_since
from marketflow.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    append_parquet_file,
    listing_row,
    make_data_dir,
    collect_rows,
    query_duckdb,
    read_table_rows,
    trade_row,
    values,
)

SOURCE_TIMESTAMP_COLUMNS = {
    "lake_series": "last_updated_ts",
    "lake_markets": "updated_time",
}


def make_compacted_warehouse(spark, base_dir, **tables):
    data_dir = make_data_dir(base_dir / "my lake", **tables)
    for job in (compact_lake_trades, latest_market_state):
        job(spark, data_dir, output_dir=data_dir)
    return Warehouse(spark, data_dir), data_dir


def test_compacted_tables_plus_new_files_match_full_scan(spark, awkward_dir, tmp_path):
    trades, markets = (
        read_table_rows(awkward_dir, name) for name in ("lake_trades", "lake_markets")
    )
    redated_trades = [trade_row("in", created_time=ago(days=9)), trade_row("out")]
    earlier_loads = [trade_row("in"), trade_row("out", created_time=ago(days=9))]
    old_trades = [trade_row("old", created_time=ago(days=9), ingested_at=ago(days=9))]
    lake, data_dir = make_compacted_warehouse(
        spark,
        tmp_path,
        lake_trades=trades[::2] + redated_trades + old_trades,
        lake_markets=markets[::2],
    )
    duplicates = [
        *(row | {"ingested_at": ago(days=1)} for row in earlier_loads),
        trade_row("old"),
    ]
    append_parquet_file(data_dir, "lake_trades", trades[1::2] + duplicates)
    append_parquet_file(data_dir, "lake_markets", markets[1::2])

    deduplicated = query_duckdb(data_dir, "distinct_trades")
    since = ago(hours=12)
    recent = [trade for trade in deduplicated if trade["created_time"] >= since]
    assert_same_rows(collect_rows(distinct_trades(lake)), deduplicated)
    assert_same_rows(
        collect_rows(read_trades_since(lake, timestamp_literal(since))), recent
    )
    assert_same_rows(
        collect_rows(current_markets(lake)), query_duckdb(data_dir, "current_markets")
    )

    lake.table(LAKE_TRADES).create()
    assert distinct_trades(lake).isEmpty()


def test_compacted_reads_prune_partitions_and_skip_raw_records(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    trades = [trade_row(days, created_time=ago(days=days)) for days in (0, 0, 1, 2)]
    _, data_dir = make_compacted_warehouse(spark, tmp_path, lake_trades=trades)
    today_df = trades_today(spark, data_dir)
    recent_df = recent_trades(spark, data_dir)
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (today_df, recent_df)
    ]
    assert re.search(r"PartitionFilters: .*trade_date#\d+ >= 2025-03-31", plans[0])
    assert not re.search("record_metadata|lake_trades|Window", "".join(plans))
    assert values(today_df, "trade_count") == [1] and values(
        recent_df, "trade_id"
    ) == list("012")


def reference_changes(data_dir, table):
    def normalize_value(name, value):
        if name in ("tags", "settlement_sources") and value is not None:
            try:
                return None if json.loads(value) in (None, []) else [json.loads(value)]
            except ValueError:
                return value
        return "NaN" if value != value else value

    def sort_key(row):
        updated_at = row[SOURCE_TIMESTAMP_COLUMNS[table]]
        return (
            updated_at is not None,
            updated_at or NOW,
            row["record_metadata"].encode(),
        )

    history = defaultdict(dict)
    for row in sorted(read_table_rows(data_dir, table), key=sort_key):
        del row["record_metadata"]
        if ingested_at := row.pop("ingested_at"):
            history[row["ticker"]][ingested_at] = {
                name: normalize_value(name, row[name]) for name in row
            }
    for ticker, states in history.items():
        yield table, ticker, min(states), "insert", None, None
        for prev_ingested_at, ingested_at in pairwise(sorted(states)):
            old, new = states[prev_ingested_at], states[ingested_at]
            if changed_cols := sorted(name for name in new if new[name] != old[name]):
                yield table, ticker, ingested_at, "update", prev_ingested_at, ",".join(
                    changed_cols
                )


def test_change_feed_matches_diff_of_consecutive_loads(on_all_tables):
    for data_dir, rows in on_all_tables(lake_change_feed):
        expected = [
            row
            for table in SOURCE_TIMESTAMP_COLUMNS
            for row in reference_changes(data_dir, table)
        ]
        assert len(rows) == len(expected) and {
            tuple(row.values()) for row in rows
        } == set(expected)


def test_change_feed_compares_json_columns_by_value(spark, tmp_path):
    payloads = [
        None,
        "null",
        " [ ] ",
        '[{"a": 1, "b": "é"}]',
        '[{"b":"\\u00e9","a":1.0}]',
    ]
    payloads += ["[1, 2]", "[2, 1]", "[2, 1] junk", "[2,1] junk", "[2,1] junk"]
    series = [
        listing_row("S", ingested_at=ago(days=40 - 4 * n), settlement_sources=text)
        for n, text in enumerate(payloads)
    ]
    data_dir = make_data_dir(tmp_path, lake_series=series)
    lake_change_feed(spark, data_dir, output_dir=data_dir)
    feed = collect_rows(
        Warehouse(spark, data_dir).read(SERIES_CHANGES).orderBy("ingested_at")
    )
    assert [row["settlement_sources"] for row in feed] == [
        payloads[n] for n in (0, 3, 5, 6, 7, 8)
    ]


def test_links_markets_by_first_matching_rule_and_longest_prefix(spark, tmp_path):
    links = [
        ("A-B-1", "A", "A", "exact"),
        ("A-B-2", "A-B-25MAR", "A-B", "event_stem"),
        ("A-B-3", "A-", "A", "event_stem"),
        ("A-B-4", None, "A-B", "ticker_stem"),
        ("A", "a-b", None, "none"),
        ("", "", None, "none"),
        ("-A", "-A", None, "none"),
    ]
    series = [listing_row(ticker) for ticker in ("A", "A-B", "")]
    markets = [listing_row(ticker, event_ticker=event) for ticker, event, *_ in links]
    data_dir = make_data_dir(tmp_path, lake_series=series * 2, lake_markets=markets * 2)
    linked_df = link_markets_to_series(spark, data_dir).drop("category")
    assert values(linked_df, *linked_df.columns) == sorted(links, key=repr)


def test_masked_export_writes_and_reports_only_public_data(
    spark, awkward_dir, tmp_path
):
    def mask_value(table, name, value):
        if name == "trade_id":
            return sha256(value.encode()).hexdigest()
        if name.endswith(("_fp", "_dollars")):
            return 0.0 if table == "lake_markets" and name.endswith("_fp") else None
        return value

    report = collect_rows(
        export_masked_lake(spark, awkward_dir, output_dir=str(tmp_path))
    )
    expected = []
    for table in (*SOURCE_TIMESTAMP_COLUMNS, "lake_trades"):
        source_rows = read_table_rows(awkward_dir, table)
        columns = [name for name in source_rows[0] if name != "record_metadata"]
        masked_rows = [
            {name: mask_value(table, name, row[name]) for name in columns}
            for row in source_rows
        ]
        assert_same_rows(
            collect_rows(spark.read.parquet(f"{tmp_path}/{table}/*")), masked_rows
        )
        for name in columns:
            null_count = sum(row[name] is None for row in masked_rows)
            changed_count = sum(
                old[name] != new[name] for old, new in zip(source_rows, masked_rows)
            )
            expected.append((table, name, len(source_rows), null_count, changed_count))
    assert sorted(tuple(row.values()) for row in report) == sorted(expected)
    with pytest.raises(ValueError, match="lake itself"):
        export_masked_lake(spark, awkward_dir, output_dir=awkward_dir)
