"""Tests for logging, error handling and recovery in the keyed store load."""

import json

import pytest

from marketflow.endpoints import ENDPOINTS
from marketflow.errors import LoadFailedError
from marketflow.loads.run_log import RunningLogEntries
from marketflow.loads.store import load_store
from marketflow.schemas import (
    INGESTION_LOG,
    LAKE_TRADES,
    STORE_CATEGORY_TAGS,
    STORE_SERIES,
)
from marketflow.sources.pages import landing_path, read_pages, stream_pages
from marketflow.sources.warehouse import Warehouse
from marketflow.streaming.direct import run_direct_load
from tests.support import (
    NOW,
    assert_same_rows,
    make_data_dir,
    make_page,
    collect_rows,
    trade_record,
    values,
)

RAW_PAGES = [
    make_page(1, "series", {"series": [{"ticker": "S"}]}),
    make_page(
        1,
        "markets",
        {"markets": [{"ticker": "M"}, {"ticker": "N", "volume_fp": "n/a"}]},
    ),
    make_page(2, "markets", {"markets": [{"ticker": "M"}]}),
    make_page(1, "trades", {"trades": [trade_record("T1")]}),
    make_page(2, "trades", None, http_status=429),
    make_page(1, "tags", {"tags_by_categories": {"Sports": ["Cup"]}}),
    make_page(
        1, "sports", {"filters_by_sports": {"Golf": {"scopes": ["Open", "Season"]}}}
    ),
]


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, make_data_dir(tmp_path, api_pages=RAW_PAGES))


@pytest.fixture
def pages(spark, store):
    return read_pages(spark, landing_path(store.root))


def test_unknown_endpoint_error_lists_valid_names(store, pages):
    with pytest.raises(
        ValueError, match="orders.*series, markets, trades, tags, sports"
    ):
        load_store(store, pages, ["trades", "orders"])
    assert store.read(INGESTION_LOG).isEmpty()


def test_crashed_load_keeps_running_status_and_can_be_rerun(
    store, pages, monkeypatch, caplog
):
    def simulate_crash(*_):
        raise OSError("the machine was lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RunningLogEntries, "close", simulate_crash)
        load_store(store, pages, now=NOW)
    assert (
        values(store.read(INGESTION_LOG), "status", "completed_at")
        == [("running", None)] * 7
    )
    snapshots = {
        endpoint: collect_rows(store.read(endpoint.store)) for endpoint in ENDPOINTS
    }

    log_df = load_store(store, pages, now=NOW)
    for endpoint, rows in snapshots.items():
        assert rows
        assert_same_rows(collect_rows(store.read(endpoint.store)), rows)
    assert values(log_df.filter("status = 'error'"), "endpoint", "error_message") == [
        ("markets", "record 1 has an unreadable volume_fp"),
        ("trades", "page 0 has HTTP status 429"),
    ]
    assert log_df.filter("duration_ms > 0 AND completed_at > started_at").count() == 7
    assert len(set(values(store.read(INGESTION_LOG), "log_id"))) == 14
    log_lines = [line.split() for line in caplog.text.splitlines()]
    max_duration_ms = max(values(log_df, "duration_ms"))
    assert ["TOTAL", "7", "2", "6", "2", str(max_duration_ms)] in log_lines
    assert ["store_sports_filters", "2"] in log_lines


def test_missing_table_fails_only_its_endpoint(store, pages):
    store.table(STORE_SERIES).drop()
    with pytest.raises(LoadFailedError, match="series"):
        load_store(store, pages, ["series", "tags"])
    log_df = store.read(INGESTION_LOG)
    assert values(log_df, "endpoint", "status") == [
        ("series", "error"),
        ("tags", "success"),
    ]
    assert log_df.filter("error_message LIKE '%store_series%'").count() == 1
    assert values(store.read(STORE_CATEGORY_TAGS), "tag") == ["Cup"]


def test_reads_pages_from_json_lines(spark, pages, tmp_path):
    pages.write.json(f"{tmp_path}/landed")
    assert_same_rows(
        collect_rows(read_pages(spark, f"{tmp_path}/landed", "json")),
        collect_rows(pages),
    )


def test_loads_pages_from_raw_response_files(spark, store, tmp_path):
    first_page = {
        "trades": [trade_record(f"T{n}") for n in range(1000)],
        "cursor": "more",
    }
    trades_dir = tmp_path / "responses" / "7" / "trades"
    trades_dir.mkdir(parents=True)
    for name, body in (
        ("0", first_page),
        ("1", {"trades": [trade_record("last")]}),
        ("notes", {}),
    ):
        (trades_dir / f"{name}.json").write_text(json.dumps(body, indent=2))

    landing_dir = str(tmp_path / "responses")
    log_df = load_store(store, read_pages(spark, landing_dir, "responses"), ["trades"])
    assert values(log_df, "run_id", "records_upserted") == [(7, 1001)]
    run_direct_load(
        store, stream_pages(spark, landing_dir, "responses"), ["trades"]
    ).raise_failures()
    assert store.read(LAKE_TRADES).count() == 1001


@pytest.mark.parametrize(
    ("page_size", "records"), [(None, 300), (100, 300), (500, 100)]
)
def test_raw_response_pagination_respects_page_size(
    spark, store, tmp_path, page_size, records
):
    trades_dir = tmp_path / "responses" / "7" / "trades"
    trades_dir.mkdir(parents=True)
    for page_no, cursor in enumerate(["a", "b", ""]):
        trades = [trade_record(f"T{page_no}-{n}") for n in range(100)]
        (trades_dir / f"{page_no}.json").write_text(
            json.dumps({"trades": trades, "cursor": cursor})
        )
    pages_df = read_pages(spark, str(tmp_path / "responses"), "responses", page_size)
    assert values(load_store(store, pages_df, ["trades"]), "records_upserted") == [
        records
    ]


def test_streams_from_landing_dir_partitioned_by_endpoint(
    spark, store, pages, tmp_path
):
    pages.write.parquet(f"{tmp_path}/landed", partitionBy="endpoint")
    run_direct_load(
        store, stream_pages(spark, f"{tmp_path}/landed"), ["trades"]
    ).raise_failures()
    assert values(store.read(LAKE_TRADES), "trade_id") == ["T1"]
