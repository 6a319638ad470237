"""Test the ML models on held-out data, synthetic patterns and sparse data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from marketflow.learning import categories, outcomes
from marketflow.learning.anomalies import detect_unusual_trading
from marketflow.learning.categories import compute_accuracy, predict_series_category
from marketflow.learning.outcomes import compute_forecast_errors, predict_market_result
from marketflow.learning.segments import ACTIVITY_METRICS, cluster_markets_by_activity
from marketflow.sources.lake import distinct_trades
from marketflow.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    ago,
    listing_row,
    make_data_dir,
    collect_rows,
    read_table_rows,
    trade_row,
    values,
)

OUTCOME_TRAINING_TIME = outcomes.TRAIN_BEFORE - timedelta(days=1)
CATEGORY_TRAINING_TIME = categories.TRAIN_BEFORE - timedelta(days=1)


def priced_trade(trade_id, ticker, price, created_time):
    return trade_row(trade_id, ticker, created_time, yes_price_dollars=Decimal(price))


def test_forecast_is_no_worse_than_price_baseline_on_holdout(spark, large_sample_dir):
    forecasts = predict_market_result(spark, large_sample_dir)
    (errors,) = collect_rows(compute_forecast_errors(forecasts))
    assert errors["decided_markets"] >= 500
    assert errors["model_error"] <= errors["baseline_error"] + 0.005
    assert forecasts.filter("(p_yes BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()


def test_forecast_learns_price_bias_without_data_leakage(spark, tmp_path):
    """90% of training markets priced at 0.6 resolve yes. Later results and prices must not leak."""
    markets = [
        listing_row(
            f"E{n}", close_time=OUTCOME_TRAINING_TIME, result="yes" if n % 10 else "no"
        )
        for n in range(900)
    ]
    markets += [
        listing_row(result, close_time=NOW, result=result) for result in ("yes", "no")
    ]
    trades = [
        priced_trade(m["ticker"], m["ticker"], "0.6", ago(days=20)) for m in markets
    ]
    trades.append(priced_trade("too late", "no", "0.01", ago(hours=23)))
    data_dir = make_data_dir(tmp_path, store_markets=markets, store_trades=trades)
    first, second = values(predict_market_result(spark, data_dir), "baseline", "p_yes")
    assert first == second and first[0] == 0.6 and 0.75 < first[1] < 0.92


def test_single_class_forecast_falls_back_to_last_price_as_of_cutoff(spark, tmp_path):
    markets = [
        listing_row("old", close_time=OUTCOME_TRAINING_TIME, result="yes"),
        listing_row("traded", close_time=NOW),
        listing_row("quiet", close_time=outcomes.TRAIN_BEFORE),
        listing_row("open-ended"),
    ]
    trades = [
        priced_trade("a", "traded", "0.2", ago(hours=24)),
        priced_trade("b", "traded", "0.3", ago(hours=24)),
        priced_trade("c", "traded", "7", ago(hours=24)),
        priced_trade("d", "traded", "0.9", ago(hours=24, microseconds=-1)),
    ]
    data_dir = make_data_dir(tmp_path, store_markets=markets, store_trades=trades)
    forecasts = values(
        predict_market_result(spark, data_dir), "ticker", "baseline", "p_yes"
    )
    assert forecasts == [("quiet", 0.5, 0.5), ("traded", 0.3, 0.3)]


def test_forecast_fits_on_two_markets_without_trades(spark, tmp_path):
    markets = [
        listing_row(result, close_time=OUTCOME_TRAINING_TIME, result=result)
        for result in ("yes", "no")
    ]
    data_dir = make_data_dir(
        tmp_path, store_markets=[*markets, listing_row("new", close_time=NOW)]
    )
    assert values(predict_market_result(spark, data_dir), "p_yes") == [
        pytest.approx(0.5)
    ]


def test_category_prediction_beats_majority_class_baseline(spark, large_sample_dir):
    predictions = predict_series_category(spark, large_sample_dir)
    label_counts = Counter(values(predictions.filter("label IS NOT NULL"), "label"))
    (metrics,) = collect_rows(compute_accuracy(predictions))
    assert metrics["labelled_series"] == label_counts.total() >= 200
    assert (
        metrics["accuracy"] >= max(label_counts.values()) / label_counts.total() + 0.4
    )


def test_category_prediction_ignores_label_and_is_case_insensitive(spark, tmp_path):
    training_examples = [
        ("Rain", " Weather "),
        ("Rain days", "weather"),
        ("Cup final", "SPORTS"),
    ]
    series = [
        listing_row(
            title,
            title=title,
            category=category,
            last_updated_ts=CATEGORY_TRAINING_TIME,
        )
        for title, category in training_examples
    ]
    series += [
        listing_row("A", title="CUP FINAL", category="Weather", last_updated_ts=NOW),
        listing_row(
            "B", title="cup final", category=" ", last_updated_ts=CATEGORY_TRAINING_TIME
        ),
        listing_row("C", title="", tags=[None]),
    ]
    predictions = predict_series_category(
        spark, make_data_dir(tmp_path, store_series=series)
    )
    assert values(predictions, *predictions.columns) == [
        ("A", "weather", "sports"),
        ("B", None, "sports"),
        ("C", None, "weather"),
    ]


@pytest.mark.parametrize(
    ("updated", "predicted"), [(CATEGORY_TRAINING_TIME, {"sports"}), (NOW, {None})]
)
def test_category_prediction_with_one_or_no_training_labels(
    spark, tmp_path, updated, predicted
):
    series = [
        listing_row("A", category="Sports", last_updated_ts=updated),
        listing_row("B"),
    ]
    predictions = predict_series_category(
        spark, make_data_dir(tmp_path, store_series=series)
    )
    assert set(values(predictions, "predicted")) == predicted


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_clustering_converges_with_low_within_cluster_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    markets = collect_rows(cluster_markets_by_activity(spark, data_dir))
    trades_by_ticker = defaultdict(list)
    for trade in read_table_rows(data_dir, "store_trades"):
        trades_by_ticker[trade["ticker"]].append(trade)
    assert len(markets) == len(trades_by_ticker)
    for market in markets:
        trades = trades_by_ticker[market["ticker"]]
        assert market["trade_count"] == len(trades)
        assert market["contracts"] == sum(max(t["count_fp"] or 0, 0) for t in trades)
        hours = {t["created_time"].timestamp() // 3600 for t in trades}
        assert market["active_hours"] == len(hours)

    features = np.log1p(
        [[float(market[name]) for name in ACTIVITY_METRICS] for market in markets]
    )
    features = (features - features.mean(0)) / features.std(0)
    segments = np.array([market["segment"] for market in markets])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (sq_distances.argmin(1) == segments).mean() >= 0.97
    assert (
        sq_distances[np.arange(len(features)), segments].sum()
        <= 0.3 * (features**2).sum()
    )


def test_markets_with_identical_activity_share_a_segment(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path, store_trades=[trade_row(n, f"M{n}") for n in range(3)]
    )
    assert values(cluster_markets_by_activity(spark, data_dir), "segment") == [0, 0, 0]


def test_detects_injected_anomalies_against_per_market_baseline(spark, tmp_path):
    rng = random.Random(4)

    def make_trade(trade_id, ticker, hours_ago, size=None, price=0.5):
        size = size or rng.uniform(8, 12) * (500 if ticker == "WHALES" else 1)
        return trade_row(
            trade_id,
            ticker,
            ago(hours=hours_ago),
            count_fp=size,
            yes_price_dollars=price,
        )

    trades = [
        make_trade(f"{t}{n}", t, n) for t in ("CALM", "WHALES") for n in range(1, 100)
    ]
    trades += [
        make_trade("big", "CALM", 5, size=5000),
        make_trade("far", "CALM", 6, price=0.95),
    ]
    trades += [make_trade(f"rush{n}", "WHALES", 7) for n in range(30)]
    trades += [trades[0]] * 50 + [
        make_trade("small", "NEW", 2),
        make_trade("huge", "NEW", 1, size=1e6),
    ]
    quotes = [
        listing_row(
            ticker, ingested_at=ago(days=9), yes_bid_dollars=0.49, yes_ask_dollars=0.51
        )
        for ticker in ("CALM", "WHALES")
    ]
    data_dir = make_data_dir(tmp_path, lake_trades=trades, lake_markets=quotes)
    anomalies_df = detect_unusual_trading(spark, data_dir)
    assert values(anomalies_df, "kind", "ticker", "trade_id", "event_time") == [
        ("burst", "WHALES", None, ago(hours=7)),
        ("off_quote", "CALM", "far", ago(hours=6)),
        ("outsized", "CALM", "big", ago(hours=5)),
        ("outsized", "NEW", "huge", ago(hours=1)),
    ]


@pytest.mark.parametrize("among_others", [False, True])
def test_anomaly_detection_scores_thinly_traded_markets(
    spark, sample_dir, tmp_path, among_others
):
    def make_trade(trade_id, ticker, hours_ago, size=10, price=0.5):
        return trade_row(
            trade_id,
            ticker,
            ago(hours=hours_ago),
            count_fp=size,
            yes_price_dollars=price,
        )

    trades = [
        make_trade(f"{t}{n}", t, n) for t in ("QUIET", "THIN") for n in range(2, 10)
    ]
    trades += [make_trade(f"rush{n}", "QUIET", 1) for n in range(500)]
    trades.append(make_trade("whale", "THIN", 1, size=1e6, price=0.99))
    trades += read_table_rows(sample_dir, "lake_trades") if among_others else []
    quote = listing_row(
        "THIN", ingested_at=ago(days=1), yes_bid_dollars=0.49, yes_ask_dollars=0.51
    )
    data_dir = make_data_dir(tmp_path, lake_trades=trades, lake_markets=[quote])
    anomalies_df = detect_unusual_trading(spark, data_dir).filter(
        "ticker IN ('QUIET', 'THIN')"
    )
    assert values(anomalies_df, "kind", "ticker", "trade_id") == [
        ("burst", "QUIET", None),
        ("off_quote", "THIN", "whale"),
        ("outsized", "THIN", "whale"),
    ]
    scored_df = detect_unusual_trading(spark, data_dir, min_score=float("-inf"))
    trades_df = distinct_trades(Warehouse(spark, data_dir))
    assert set(values(scored_df, "ticker")) == set(values(trades_df, "ticker"))


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (predict_market_result, "p_yes BETWEEN 0 AND 1"),
        (predict_series_category, "ticker IS NOT NULL"),
        (cluster_markets_by_activity, "segment BETWEEN 0 AND 4"),
        (detect_unusual_trading, "observed > typical"),
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, request, folder, job, answer):
    result = job(spark, request.getfixturevalue(folder))
    assert result.filter(f"({answer}) IS NOT TRUE").isEmpty()
