"""Test table installation, backups, stopping loads, compaction and import/export."""

from datetime import timedelta

import pytest

from marketflow.errors import BackupError, ConstraintError, LoadsPausedError
from marketflow.loads.store import load_store
from marketflow.maintenance.backup import Backups, restore_drill
from marketflow.maintenance.imports import import_store_tables
from marketflow.maintenance.install import drop_store, install_tables
from marketflow.maintenance.lake import (
    MARKETS_WITH_STRIKES,
    backfill_market_strikes,
    compact_lake_trades,
    merge_lake_markets_into_store,
)
from marketflow.maintenance.log_upkeep import purge_old_log_entries, stop_loads
from marketflow.maintenance.storage import (
    compact_table,
    export_table,
    import_table,
    obsolete_folders,
)
from marketflow.schemas import INGESTION_LOG, LAKE_TRADES, STORE_TABLES, STORE_TRADES
from marketflow.sources.pages import landing_path, read_pages
from marketflow.sources.warehouse import Warehouse, read_table
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    listing_row,
    make_data_dir,
    collect_rows,
    query_duckdb,
    read_table_rows,
    trade_row,
    values,
)


@pytest.fixture
def warehouse(spark, awkward_dir, tmp_path):
    return Warehouse.for_output(spark, tmp_path / "warehouse", start_from=awkward_dir)


def test_reinstall_preserves_store_and_truncates_lake(spark, awkward_dir):
    log_count, series_count = (
        len(read_table_rows(awkward_dir, name))
        for name in ("ingestion_log", "lake_series")
    )
    summary_df = install_tables(spark, awkward_dir)
    assert values(summary_df, *summary_df.columns) == [
        ("ingestion_log", 9, log_count, log_count),
        ("lake_category_tags", 4, 0, 0),
        ("lake_markets", 30, 0, 0),
        ("lake_series", 12, series_count, 0),
        ("lake_sports_filters", 5, 0, 0),
        ("lake_trades", 9, 0, 0),
        ("store_category_tags", 3, 0, 0),
        ("store_markets", 29, 0, 0),
        ("store_series", 11, 0, 0),
        ("store_sports_filters", 5, 0, 0),
        ("store_trades", 8, 0, 0),
    ]


def test_drop_store_requires_confirmation_and_preserves_lake(warehouse):
    with pytest.raises(ValueError, match="confirmed"):
        drop_store(warehouse)
    assert warehouse.table(STORE_TRADES).exists()
    for _ in range(2):
        drop_store(warehouse, confirmed=True)
    assert not any(warehouse.table(spec).exists() for spec in STORE_TABLES)
    assert warehouse.table(LAKE_TRADES).exists()


def test_backup_restore_round_trip_preserves_rows(
    spark, warehouse, awkward_dir, tmp_path
):
    backups = Backups(spark, str(tmp_path / "backups"))
    backup_name = backups.create(warehouse, NOW)
    with pytest.raises(BackupError, match="already"):
        backups.create(warehouse, NOW)

    warehouse.table(STORE_TRADES).drop()
    with pytest.raises(BackupError, match="store_trades"):
        backups.create(warehouse, NOW + timedelta(seconds=1))
    with pytest.raises(BackupError, match="No finished backup"):
        backups.restore("20250331_120001", warehouse)
    assert values(backups.available().filter("bytes > 0"), "backup_name") == [
        "20250331_120000"
    ]

    drop_store(warehouse, confirmed=True)
    backups.restore(backup_name, warehouse)
    for spec in STORE_TABLES:
        assert_same_rows(
            collect_rows(warehouse.read(spec)), read_table_rows(awkward_dir, spec.name)
        )


def test_stop_loads_is_idempotent_and_blocks_new_loads(spark, warehouse, awkward_dir):
    stop_loads(warehouse, NOW)
    stop_loads(warehouse, NOW + timedelta(hours=1))
    log_rows = collect_rows(warehouse.read(INGESTION_LOG))
    assert_same_rows(log_rows, query_duckdb(awkward_dir, "stop_running_loads"))
    with pytest.raises(LoadsPausedError):
        load_store(warehouse, read_pages(spark, landing_path(awkward_dir)))


def test_log_retention_period_is_configurable(warehouse):
    purge_old_log_entries(warehouse, NOW, days=1)
    assert min(values(warehouse.read(INGESTION_LOG), "started_at")) == ago(days=1)
    with pytest.raises(ValueError, match="-1 days"):
        purge_old_log_entries(warehouse, NOW, days=-1)


def test_compacted_trades_are_partitioned_by_utc_date(spark, awkward_dir, tmp_path):
    compact_lake_trades(spark, awkward_dir, output_dir=str(tmp_path))
    (partition_dir,) = tmp_path.glob("compacted_trades/*/trade_date=2025-03-31")
    trades = query_duckdb(awkward_dir, "distinct_trades")
    expected = [row for row in trades if row["created_time"].date() == NOW.date()]
    assert_same_rows(
        collect_rows(spark.read.parquet(str(partition_dir)).drop("copies")), expected
    )


def test_strike_backfill_preserves_other_columns(spark, awkward_dir, tmp_path):
    backfill_market_strikes(spark, awkward_dir, output_dir=str(tmp_path))
    backfilled_df = read_table(spark, tmp_path, MARKETS_WITH_STRIKES).drop(
        "floor_strike", "cap_strike"
    )
    assert_same_rows(
        collect_rows(backfilled_df), read_table_rows(awkward_dir, "lake_markets")
    )


def test_lake_to_store_merge_is_idempotent(spark, warehouse):
    def merge():
        return merge_lake_markets_into_store(
            spark, warehouse.root, output_dir=warehouse.root
        )

    expected = [row | {"outcome": "kept"} for row in collect_rows(merge())]
    assert_same_rows(collect_rows(merge()), expected)


def test_export_import_round_trip_enforces_key_and_schema(
    warehouse, awkward_dir, tmp_path
):
    options = {"path": str(tmp_path / "exported")}
    export_table(warehouse, "store_trades", "orc", options)
    warehouse.table(STORE_TRADES).drop()
    import_table(warehouse, "store_trades", "orc", options)

    export_table(warehouse, "store_trades", "orc", options)
    with pytest.raises(ConstraintError, match="differ in trade_id"):
        import_table(warehouse, "store_trades", "orc", options)
    with pytest.raises(ConstraintError, match="must fit.*needs .*ingested_at"):
        import_table(
            warehouse,
            "store_trades",
            "parquet",
            {"path": f"{awkward_dir}/lake_trades.*"},
        )
    assert_same_rows(
        collect_rows(warehouse.read(STORE_TRADES)),
        read_table_rows(awkward_dir, "store_trades"),
    )


def test_compaction_preserves_rows_and_lineage_and_makes_old_folders_obsolete(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    trades_table = warehouse.table(LAKE_TRADES)
    for run_id in range(3):
        trades_table.append(spark.sql(f"SELECT 'T' AS trade_id, {run_id} AS run_id"))
    compact_table(warehouse, "lake_trades")
    assert values(trades_table.read(lineage=True), "run_id") == [0, 1, 2]
    assert values(obsolete_folders(warehouse), "table_name") == ["lake_trades"] * 3


def test_import_rejects_only_tables_with_constraint_violations(spark, tmp_path, caplog):
    def make_sports_filter(filter_id, scope, competition=""):
        fields = {"sport": "Golf", "scope": scope, "competition": competition}
        return {"filter_id": filter_id, **fields, "ingested_at": NOW}

    sports_filters = [
        make_sports_filter(1, "a"),
        make_sports_filter(1, "b"),
        make_sports_filter(2, "b"),
        make_sports_filter(3, "c"),
    ]
    sports_filters += [
        make_sports_filter(4, "d", None),
        make_sports_filter(5, "d", None),
    ]
    statuses = ["success", "Success", "", None]
    log_rows = [
        {"log_id": n, "endpoint": "tags", "started_at": NOW, "status": status}
        for n, status in enumerate(statuses)
    ]
    data_dir = make_data_dir(
        tmp_path,
        store_series=[listing_row(ticker) for ticker in ("A", "A", "a", None, None)],
        store_trades=[trade_row(1, yes_price_dollars=-1), trade_row("")],
        store_sports_filters=sports_filters,
        ingestion_log=log_rows,
    )
    summary_df = import_store_tables(spark, data_dir)
    assert values(summary_df, *summary_df.columns) == [
        ("ingestion_log", 4, 1, 0, 2, "refused", 0),
        ("store_category_tags", 0, 0, 0, 0, "imported", 0),
        ("store_markets", 0, 0, 0, 0, "imported", 0),
        ("store_series", 5, 2, 2, 0, "refused", 0),
        ("store_sports_filters", 6, 2, 3, 0, "refused", 0),
        ("store_trades", 2, 0, 0, 0, "imported", 2),
    ]
    assert "status must be one of running, success, error" in caplog.text


def test_all_log_writes_reject_invalid_status(warehouse, tmp_path):
    log_table = warehouse.table(INGESTION_LOG)
    original_rows = collect_rows(log_table.read())
    invalid_df = log_table.read().selectExpr("* EXCEPT (status)", "'bogus' AS status")
    invalid_df.write.parquet(f"{tmp_path}/bogus")
    for write in (log_table.append, log_table.upsert, log_table.replace):
        with pytest.raises(ConstraintError, match="status"):
            write(invalid_df)
    with pytest.raises(ConstraintError, match="status"):
        import_table(
            warehouse, "ingestion_log", "parquet", {"path": f"{tmp_path}/bogus"}
        )
    assert_same_rows(collect_rows(log_table.read()), original_rows)


def test_restore_drill_detects_corrupted_value(spark, awkward_dir, monkeypatch):
    original_restore = Backups.restore

    def restore_and_corrupt(backups, name, warehouse):
        original_restore(backups, name, warehouse)
        trades_table = warehouse.table(STORE_TRADES)
        trades_table.upsert(
            trades_table.read()
            .limit(1)
            .selectExpr("* EXCEPT (ticker)", "'other' AS ticker")
        )

    monkeypatch.setattr(Backups, "restore", restore_and_corrupt)
    mismatched_df = restore_drill(spark, awkward_dir).filter(
        "NOT identical AND row_count = restored_rows"
    )
    assert values(mismatched_df, "table_name") == ["store_trades"]
