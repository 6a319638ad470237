"""End-to-end CLI tests covering the warehouse lifecycle."""

import pytest

from marketflow.cli import CHECK_FAILED, ERROR, SUCCESS, main
from tests.support import NOW, append_parquet_file, make_page, trade_record

PAGES = [
    make_page(
        1,
        "series",
        {"series": [{"ticker": "RAIN", "title": "Rain", "category": "Weather"}]},
    ),
    make_page(
        1,
        "markets",
        {
            "markets": [
                {
                    "ticker": "M",
                    "event_ticker": "RAIN",
                    "status": "active",
                    "volume_fp": 77,
                }
            ]
        },
    ),
    make_page(1, "trades", {"trades": [trade_record("T1", yes_price_dollars="0.35")]}),
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a helper that runs a command, asserts its exit status and returns its output."""
    append_parquet_file(tmp_path, "api_pages", PAGES)

    def run_command(*args, status=SUCCESS):
        argv = ["--warehouse", str(tmp_path), "--now", NOW.isoformat(), *args]
        assert main(argv, spark) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_store_lifecycle_from_install_to_restore(run):
    assert "No table" in run("status", status=ERROR)
    run("install")
    assert "choose from" in run("ingest", "orders", status=ERROR)
    run("ingest")
    assert "store_trades" in run("status") and "success" in run("logs")
    assert "0s ago" in run("health")
    assert (
        "active" in run("markets")
        and "T1" in run("trades")
        and "Weather" in run("series")
    )
    assert "FAIL" not in run("test") + run("validate")

    run("pause")
    assert "paused" in run("ingest", status=ERROR)
    run("resume")
    run("clean", "7")
    run("compact", "store_trades")
    assert "ingestion_log" in run("obsolete")

    assert "20250331_120000" in run("backup")
    run("drop", status=ERROR)
    run("drop", "--yes")
    assert "FAIL" in run("validate", status=CHECK_FAILED)
    run("restore", "20250331_120000")
    assert "T1" in run("run", "latest_trades_listing")


def test_lake_lifecycle_with_topic_and_direct_ingestion(run):
    run("lake-validate", status=CHECK_FAILED)
    run("install")
    run("lake-install")
    run("lake-validate")
    assert "SKIP" in run("lake-test") and "no data" in run("stream-status")

    run("produce")
    assert "exchange-trades" in run("topic-status") and "lake_markets" in run("connect")
    run("stream", "markets")
    run("follow", "trades")
    run("monitor")
    assert "PASS" in run("rows", "trade_quality_by_hour")
    assert "direct-markets" in run("checkpoints")
    run("replay")
    assert "SKIP" not in run("stream-test") and "T1" in run("trades")

    assert "STOPPED" in run("progress")
    run("digest")
    for sensitive_value, *args in (
        ("77.0", "ask", "What is the total volume by category?"),
        ("77.0", "run", "volume_by_category"),
        (
            "77.0",
            "metrics",
            "aggregate volume",
            "--by",
            "sector",
            "--where",
            "state=active",
        ),
        ("0.35", "facts", "yes price"),
        ("T1", "rows", "lake_trades"),
        ("T1", "rows", "compacted_trades"),
    ):
        assert sensitive_value in run(
            *args, "--role", "DATA_ADMIN"
        ) and sensitive_value not in run(*args)
    assert "0.4" in run("facts", "yes price", "sector", "--role", "ANALYST")
    assert "|2 " in run("sql", "SELECT count(*) FROM lake_markets")
    assert "0.35" not in run("sql", "SELECT * FROM lake_trades")
