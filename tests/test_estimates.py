"""Test sketch error bounds on a dataset large enough to produce approximate results."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from marketflow.plans.estimates import (
    approx_busiest_markets,
    approx_daily_distincts,
    approx_ingest_lag_quantiles,
)
from tests.support import (
    ago,
    assert_same_rows,
    append_parquet_file,
    collect_rows,
    trade_row,
)


@pytest.fixture(scope="module")
def trades():
    rng = random.Random(2)

    def make_trade(index):
        skewed_ticker = f"B{int(rng.paretovariate(0.6))}"
        ticker = rng.choice(["HOT", skewed_ticker, f"M{rng.randrange(200_000)}"])
        created = ago(hours=rng.choice([1, 1, 1, 12, 13]) if index > 5 else 100)
        ingested = created + timedelta(seconds=rng.lognormvariate(3, 1.5) - 5)
        return trade_row(
            index or "", ticker, created, ingested_at=ingested if index % 50 else None
        )

    return [make_trade(index) for index in range(150_000)]


@pytest.fixture(scope="module")
def trades_dir(trades, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many_trades")
    for part in range(3):
        append_parquet_file(data_dir, "lake_trades", trades[part::3])
        append_parquet_file(data_dir, "store_trades", trades[part::3])
    return str(data_dir)


def group_by_date(trades, timestamp_col):
    trades_by_date = defaultdict(list)
    for trade in trades:
        if trade[timestamp_col]:
            trades_by_date[trade[timestamp_col].date()].append(trade)
    return trades_by_date


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, trades, trades_dir, tmp_path
):
    groups = group_by_date(trades, "created_time") | {None: trades}
    estimates = collect_rows(approx_daily_distincts(spark, trades_dir))
    assert Counter(row["trade_date"] for row in estimates) == Counter(groups.keys())
    for row in estimates:
        group = groups[row["trade_date"]]
        assert row["row_count"] == len(group)
        for estimate_col, column in (
            ("approx_trades", "trade_id"),
            ("approx_markets", "ticker"),
        ):
            assert row[estimate_col] == pytest.approx(
                len({t[column] for t in group}), rel=0.05
            )

    append_parquet_file(tmp_path, "lake_trades", trades[::-1] + trades)
    expected = [row | {"row_count": 2 * row["row_count"]} for row in estimates]
    assert_same_rows(
        collect_rows(approx_daily_distincts(spark, str(tmp_path))), expected
    )


def test_lag_quantile_rank_error_is_within_half_percent(spark, trades, trades_dir):
    trades_by_date = group_by_date(trades, "ingested_at")
    estimates = collect_rows(approx_ingest_lag_quantiles(spark, trades_dir))
    assert len(estimates) == len(trades_by_date)
    for row in estimates:
        day_trades = trades_by_date[row["load_date"]]
        lags = sorted(
            (t["ingested_at"] - t["created_time"]).total_seconds() for t in day_trades
        )
        assert (row["row_count"], row["max_lag"]) == (len(lags), lags[-1])
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(lags)) + 1, len(lags))
            assert lags[min_rank - 1] <= row[name] <= lags[max_rank - 1]


def test_busiest_markets_include_all_heavy_hitters_and_no_rare_tickers(
    spark, trades, trades_dir
):
    estimates = collect_rows(approx_busiest_markets(spark, trades_dir))
    for date, day_trades in group_by_date(trades, "created_time").items():
        counts = Counter(trade["ticker"] for trade in day_trades)
        reported = {
            row["ticker"]: row for row in estimates if row["trade_date"] == date
        }
        assert {
            ticker for ticker, n in counts.items() if n >= 0.005 * len(day_trades)
        } <= reported.keys()
        for ticker, row in reported.items():
            assert row["day_trades"] == len(day_trades) and counts[
                ticker
            ] >= 0.004 * len(day_trades)
            assert abs(row["approx_trades"] - counts[ticker]) <= 0.001 * len(day_trades)


def test_empty_input_returns_only_grand_total_row(spark, empty_dir):
    total_row = {
        "trade_date": None,
        "row_count": 0,
        "approx_trades": 0,
        "approx_markets": 0,
    }
    assert collect_rows(approx_daily_distincts(spark, empty_dir)) == [total_row]
    assert approx_ingest_lag_quantiles(spark, empty_dir).isEmpty()
    assert approx_busiest_markets(spark, empty_dir).isEmpty()
