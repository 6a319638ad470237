"""Test the data quality suites on corrupt warehouses. SQL parity is tested elsewhere."""

import pyarrow.parquet as pq
import pytest

from marketflow.maintenance.install import install_lake
from marketflow.quality.suites import (
    direct_stream_test_suite,
    lake_test_suite,
    lake_validation,
    store_deep_validation,
    store_test_suite,
    validate_loaded_lake,
)
from marketflow.schemas import LAKE_SERIES, LAKE_TRADES, STORE_MARKETS
from marketflow.sources.warehouse import Warehouse
from marketflow.streaming.direct import load_and_validate_lake
from tests.support import (
    listing_row,
    make_data_dir,
    make_page,
    collect_rows,
    trade_record,
    trade_row,
)


@pytest.fixture
def warehouse(spark, awkward_dir, tmp_path):
    return Warehouse.for_output(spark, tmp_path, start_from=awkward_dir)


def collect_check_results(suite, warehouse):
    rows = collect_rows(suite(warehouse.spark, warehouse.root))
    return {row["check_id"]: (row["status"], row["observed"]) for row in rows}


@pytest.mark.parametrize(
    ("suite", "table", "affected"),
    [
        (store_test_suite, STORE_MARKETS, "t1 t3 t5b t6b t8a t10 t13b"),
        (
            store_deep_validation,
            STORE_MARKETS,
            "store_markets dup_markets negative_markets orphans",
        ),
        (lake_test_suite, LAKE_TRADES, "t2 t5 t8c t9a t10b"),
        (direct_stream_test_suite, LAKE_SERIES, "t2 t3a t5a"),
    ],
)
def test_missing_table_fails_only_dependent_checks(warehouse, suite, table, affected):
    before = collect_check_results(suite, warehouse)
    warehouse.table(table).drop()
    after = collect_check_results(suite, warehouse)
    assert after.keys() == before.keys()
    for check_id in after.keys() - {"passed", "warned", "failed"}:
        if check_id in affected.split():
            assert after[check_id][0] == "FAIL"
        else:
            assert after[check_id] == before[check_id]


def test_detects_duplicate_and_null_keys(spark, tmp_path):
    series = [listing_row(ticker) for ticker in ("A", "A", "A", None)]
    trades = [trade_row(1, ticker=None), trade_row(2, created_time=None)]
    warehouse = Warehouse(
        spark, make_data_dir(tmp_path, store_series=series, store_trades=trades)
    )
    routine = collect_check_results(store_test_suite, warehouse)
    deep = collect_check_results(store_deep_validation, warehouse)
    assert routine["t6a"] == ("FAIL", 3)
    assert routine["t7a"] == routine["t7b"] == routine["t7c"] == ("FAIL", 1)
    assert deep["dup_series"] == deep["null_series"] == ("FAIL", 1)
    assert deep["null_trades"] == ("FAIL", 2) and deep["failed"] == ("FAIL", 3)


def test_column_checks_use_file_schema_not_declared_schema(spark, tmp_path):
    two_column_df = spark.sql("SELECT 'T' AS trade_id, 5 AS ticker")
    two_column_df.write.parquet(f"{tmp_path}/lake_trades.parquet")
    warehouse = Warehouse(spark, tmp_path)
    assert collect_check_results(lake_test_suite, warehouse)["t5"] == ("FAIL", 2)
    assert collect_check_results(lake_validation, warehouse)["column_types"] == (
        "FAIL",
        8,
    )
    install_lake(warehouse)
    assert collect_check_results(lake_validation, warehouse)["passed"] == ("PASS", 6)


@pytest.mark.parametrize(
    ("suite", "table", "on_the_price", "on_the_table"),
    [
        (store_test_suite, "store_trades", "t8b t9", "t1 t4 t5c t6c t7b t7c t13a"),
        (
            store_deep_validation,
            "store_trades",
            "negative_trades price_pair",
            "store_trades dup_trades null_trades orphans",
        ),
        (lake_test_suite, "lake_trades", "t10b", "t2 t5 t8c t9a"),
        (direct_stream_test_suite, "lake_trades", "t6b", "t2 t3c t4a t5c"),
    ],
)
def test_type_mismatch_or_empty_directory_fails_only_dependent_checks(
    spark, tmp_path, suite, table, on_the_price, on_the_table
):
    def get_new_failures():
        results = collect_check_results(suite, warehouse)
        assert results.keys() == baseline.keys()
        changed = {
            check_id for check_id in results if results[check_id] != baseline[check_id]
        }
        assert all(results[check_id][0] == "FAIL" for check_id in changed)
        return changed - {"passed", "warned", "failed"}

    warehouse = Warehouse(spark, make_data_dir(tmp_path, **{table: [trade_row(1)]}))
    baseline = collect_check_results(suite, warehouse)
    (file,) = (tmp_path / f"{table}.parquet").iterdir()
    arrow_table = pq.read_table(file).drop_columns("yes_price_dollars")
    pq.write_table(arrow_table.append_column("yes_price_dollars", [["cheap"]]), file)
    assert get_new_failures() == set(on_the_price.split())
    file.unlink()
    assert get_new_failures() == {*on_the_price.split(), *on_the_table.split()}


def test_validates_loaded_lake_per_table(spark, tmp_path):
    def index_results(rows):
        return {
            (r["table_name"], r["check_id"]): (r["status"], r["observed"]) for r in rows
        }

    pages = [
        make_page(
            1,
            "trades",
            {"trades": [trade_record("A", no_price_dollars=-1), trade_record("A")]},
        ),
        make_page(1, "tags", {"tags_by_categories": {"Sports": ["Cup"]}}),
    ]
    data_dir = make_data_dir(tmp_path / "data", api_pages=pages)
    lake_dir = tmp_path / "lake"
    for _ in range(2):
        results = index_results(
            collect_rows(
                load_and_validate_lake(spark, data_dir, output_dir=str(lake_dir))
            )
        )
    assert len(results) == 18 and results["all", "failed"] == ("FAIL", 1)
    assert results["lake_trades", "negative_prices"] == ("FAIL", 1)
    assert (
        results["lake_trades", "rows"] == results["lake_trades", "fresh"] == ("PASS", 2)
    )
    assert results["lake_sports_filters", "present"] == ("PASS", 1)
    assert (
        results["lake_markets", "fresh"]
        == results["lake_series", "null_tickers"]
        == ("SKIP", 0)
    )

    for file in lake_dir.glob("lake_category_tags/*/*.parquet"):
        file.write_text("damage that is made up for the test")
    new_failures = {
        ("lake_category_tags", "rows"): ("FAIL", None),
        ("all", "failed"): ("FAIL", 2),
    }
    assert (
        index_results(collect_rows(validate_loaded_lake(spark, str(lake_dir))))
        == results | new_failures
    )
