"""Check that topic jobs match a sequential reference consumer, regardless of batching."""

from collections import Counter, defaultdict
from datetime import UTC
from decimal import Decimal
from functools import partial
from statistics import fmean, median

import pytest

from marketflow.errors import StreamFailedError
from marketflow.jobs import JOBS
from marketflow.sources.warehouse import Table
from tests.one_by_one import ENDPOINTS_BY_NAME, consume_messages, get_row_key, merge_row
from tests.support import (
    assert_same_rows,
    append_parquet_file,
    make_data_dir,
    collect_rows,
    read_table_rows,
)

JSON_STRING_COLUMNS = ("tags", "settlement_sources", "record_metadata")


def read_topic_messages(data_dir, endpoint, route):
    return consume_messages(read_table_rows(data_dir, "topic_records"), endpoint, route)


def select_fields(row, *names):
    return {name: row[name] for name in names}


def truncate_to_utc_hour(timestamp):
    return timestamp.astimezone(UTC).replace(minute=0, second=0, microsecond=0)


def lake_rows(endpoint, data_dir):
    return [
        {**select_fields(message, "partition_no", "offset_no"), **row}
        | {"record_metadata": message["msg_value"].decode()}
        for message, row, reason in read_topic_messages(data_dir, endpoint, "topic")
        if not reason
    ]


def lookup_rows(data_dir):
    null_fields = dict.fromkeys(("category", "tag", "sport", "scope", "competition"))
    return [
        {"topic": f"exchange-{endpoint}", **null_fields, **row}
        for endpoint in ("tags", "sports")
        for row in lake_rows(endpoint, data_dir)
    ]


def dead_letters(data_dir):
    return [
        select_fields(message, "topic", "partition_no", "offset_no", "produced_at")
        | {"reason": reason}
        | {
            "value_bytes": (
                None if message["msg_value"] is None else len(message["msg_value"])
            )
        }
        for endpoint in ENDPOINTS_BY_NAME
        for message, _, reason in read_topic_messages(data_dir, endpoint, "topic")
        if reason
    ]


def routing_totals(data_dir):
    totals = []
    for name, endpoint in ENDPOINTS_BY_NAME.items():
        rejected = [
            bool(reason)
            for _, _, reason in read_topic_messages(data_dir, name, "topic")
        ]
        counts = {
            "consumed": len(rejected),
            "appended": rejected.count(False),
            "rejected": sum(rejected),
        }
        totals.append(
            {"topic": f"exchange-{name}", "table_name": endpoint.lake.name, **counts}
        )
    return totals


def store_rows(endpoint, data_dir):
    existing_rows = read_table_rows(data_dir, ENDPOINTS_BY_NAME[endpoint].store.name)
    rows_by_key = {get_row_key(row, endpoint): row for row in existing_rows}
    for message, row, reason in read_topic_messages(data_dir, endpoint, "store"):
        if not reason:
            merge_row(
                rows_by_key, endpoint, row | {"ingested_at": message["produced_at"]}
            )
    return list(rows_by_key.values())


def category_hours(data_dir):
    series = {
        row["ticker"]: row["category"]
        for row in read_table_rows(data_dir, "store_series")
    }
    markets = {
        row["ticker"]: row["event_ticker"]
        for row in read_table_rows(data_dir, "store_markets")
    }
    seen_trades, groups = {}, defaultdict(list)
    for _, row, reason in read_topic_messages(data_dir, "trades", "topic"):
        if not reason and merge_row(seen_trades, "trades", row):
            groups[
                truncate_to_utc_hour(row["created_time"]),
                series.get(markets.get(row["ticker"])),
            ].append(row)
    hourly_stats = []
    for (hour, category), rows in groups.items():
        quantities = [row["count_fp"] for row in rows if row["count_fp"] is not None]
        prices = [
            row["yes_price_dollars"]
            for row in rows
            if row["yes_price_dollars"] is not None
        ]
        hourly_stats.append(
            {
                "hour_start": hour,
                "category": category,
                "trade_count": len(rows),
                "total_contracts": sum(quantities) if quantities else None,
                "avg_yes_price": fmean(prices) if prices else None,
            }
        )
    return hourly_stats


def price_alerts(data_dir):
    last_prices, alerts = {}, []
    for message, row, _ in read_topic_messages(data_dir, "markets", "store"):
        if row is None or row["ticker"] is None or row["last_price_dollars"] is None:
            continue
        key = (message["partition_no"], row["ticker"])
        price = row["last_price_dollars"]
        previous, last_prices[key] = last_prices.get(key, price), price
        if abs(price - previous) >= Decimal("0.1"):
            price_move = {
                "previous_price": previous,
                "price": price,
                "price_change": price - previous,
            }
            metadata = select_fields(
                message, "partition_no", "offset_no", "produced_at"
            )
            alerts.append({"ticker": row["ticker"], **metadata, **price_move})
    return alerts


def quality_hours(data_dir):
    counts_by_hour = defaultdict(Counter)
    for message, row, reason in read_topic_messages(data_dir, "trades", "store"):
        price_pair = (
            [] if reason else [row["yes_price_dollars"], row["no_price_dollars"]]
        )
        prices = [price for price in price_pair if price is not None]
        counts_by_hour[truncate_to_utc_hour(message["produced_at"])].update(
            messages=1,
            rejected=int(reason is not None),
            negative_prices=int(any(price < 0 for price in prices)),
            off_pairs=int(len(prices) == 2 and abs(sum(prices) - 1) > Decimal("0.01")),
        )

    def get_status(counts):
        if counts["negative_prices"]:
            return "FAIL"
        return "WARN" if counts["off_pairs"] or counts["rejected"] else "PASS"

    return [
        {"hour_start": hour, **c, "status": get_status(c)}
        for hour, c in counts_by_hour.items()
    ]


EXPECTED_OUTPUT_BUILDERS = {
    "route_topics_to_lake": routing_totals,
    "topic_series_to_lake": partial(lake_rows, "series"),
    "topic_markets_to_lake": partial(lake_rows, "markets"),
    "topic_trades_to_lake": partial(lake_rows, "trades"),
    "topic_lookups_to_lake": lookup_rows,
    "topic_dead_letters": dead_letters,
    "stream_series_upsert": partial(store_rows, "series"),
    "stream_markets_upsert": partial(store_rows, "markets"),
    "stream_trades_insert_new": partial(store_rows, "trades"),
    "stream_category_windows": category_hours,
    "stream_price_jumps": price_alerts,
    "stream_quality_monitor": quality_hours,
}


@pytest.mark.parametrize("name", EXPECTED_OUTPUT_BUILDERS)
def test_final_state_after_one_batch(on_all_tables, name):
    for data_dir, rows in on_all_tables(JOBS[name]):
        assert_same_rows(
            rows,
            EXPECTED_OUTPUT_BUILDERS[name](data_dir),
            json_columns=JSON_STRING_COLUMNS,
        )


@pytest.mark.parametrize(
    ("name", "tables_written"),
    [
        ("route_topics_to_lake", ["lake_trades", "dead_letters"]),
        ("stream_markets_upsert", ["store_markets", "dead_letters"]),
        ("stream_trades_insert_new", ["store_trades", "dead_letters"]),
        ("stream_category_windows", ["counted_trades", "trading_by_category_hour"]),
        ("stream_price_jumps", ["price_alerts", "last_market_prices"]),
        ("stream_quality_monitor", ["trade_quality_by_hour"]),
    ],
)
def test_final_state_is_unaffected_by_batching_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, name, tables_written
):
    """Process three batches, injecting a failure after each table write in the second."""
    table_names = ("store_series", "store_markets", "store_trades")
    seed_tables = {table: read_table_rows(awkward_dir, table) for table in table_names}
    data_dir = make_data_dir(tmp_path / "data", **seed_tables)
    messages = sorted(
        read_table_rows(awkward_dir, "topic_records"),
        key=lambda m: (m["offset_no"], m["partition_no"]),
    )
    run_job = partial(JOBS[name], spark, data_dir, output_dir=str(tmp_path / "output"))
    original_write = Table._write

    def make_failing_write(failing_table_name):
        def write_then_fail(table, *args):
            path = original_write(table, *args)
            if table.spec.name == failing_table_name:
                raise OSError("the machine was lost")
            return path

        return write_then_fail

    append_parquet_file(data_dir, "topic_records", messages[:301])
    run_job()
    append_parquet_file(data_dir, "topic_records", messages[301:700])
    for table_name in tables_written:
        with monkeypatch.context() as patch, pytest.raises(StreamFailedError):
            patch.setattr(Table, "_write", make_failing_write(table_name))
            run_job()
    append_parquet_file(data_dir, "topic_records", messages[700:])
    assert_same_rows(
        collect_rows(run_job()),
        EXPECTED_OUTPUT_BUILDERS[name](awkward_dir),
        json_columns=JSON_STRING_COLUMNS,
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_series_upsert",
        "stream_markets_upsert",
        "stream_trades_insert_new",
        "stream_category_windows",
    ],
)
def test_handles_out_of_order_batches(spark, awkward_dir, tmp_path, name):
    """Deliver the later offsets first, then one partition's earlier offsets, then the rest."""
    table_names = ("store_series", "store_markets", "store_trades")
    data_dir = make_data_dir(
        tmp_path / "data", **{t: read_table_rows(awkward_dir, t) for t in table_names}
    )
    messages = read_table_rows(awkward_dir, "topic_records")
    median_offset = median(message["offset_no"] for message in messages)
    batches = defaultdict(list)
    for message in messages:
        batches[
            (
                0
                if message["offset_no"] > median_offset
                else 1 + (message["partition_no"] != 2)
            )
        ].append(message)
    for _, batch in sorted(batches.items()):
        append_parquet_file(data_dir, "topic_records", batch)
        result_df = JOBS[name](spark, data_dir, output_dir=str(tmp_path / "output"))
    assert_same_rows(
        collect_rows(result_df),
        EXPECTED_OUTPUT_BUILDERS[name](awkward_dir),
        json_columns=JSON_STRING_COLUMNS,
    )


def test_progress_accounts_for_every_message(on_all_tables):
    for data_dir, rows in on_all_tables(JOBS["connector_progress"]):
        outcomes_by_partition = defaultdict(list)
        for endpoint in ENDPOINTS_BY_NAME:
            for message, _, reason in read_topic_messages(data_dir, endpoint, "topic"):
                outcomes_by_partition[message["topic"], message["partition_no"]].append(
                    (message, reason)
                )
        expected = [
            {
                "topic": topic,
                "partition_no": partition_no,
                "state": "STOPPED",
                "committed_offset": max(
                    message["offset_no"] for message, _ in outcomes
                ),
                "consumed": len(outcomes),
                "appended": sum(reason is None for _, reason in outcomes),
                "rejected": sum(reason is not None for _, reason in outcomes),
                "value_bytes": sum(
                    len(message["msg_value"] or b"") for message, _ in outcomes
                ),
                "batches": 1,
            }
            for (topic, partition_no), outcomes in outcomes_by_partition.items()
        ]
        assert all(row.pop("time_ms") > 0 for row in rows)
        assert_same_rows(rows, expected)
