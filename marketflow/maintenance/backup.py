"""Timestamped backups of the store as plain Parquet."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketflow.errors import BackupError
from marketflow.functions.times import SNAPSHOT_TIME, to_utc
from marketflow.plans.monitoring import get_table_shapes
from marketflow.reporting import logger, log_summary
from marketflow.schemas import STORE_TABLES, TableSpec
from marketflow.session import run_in_parallel, create_literal_df, union_all
from marketflow.sources.files import HadoopFileSystem
from marketflow.sources.scratch import new_scratch_path
from marketflow.sources.warehouse import Warehouse

NAME_FORMAT = "%Y%m%d_%H%M%S"
MANIFEST = "_backup.json"


class Backups:
    """Manages the backups under `root`. A backup is complete once its manifest is written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = HadoopFileSystem(spark, root)

    def create(self, warehouse: Warehouse, now: datetime) -> str:
        """Export the six store tables and return the backup's name. Nothing is overwritten."""
        name = to_utc(now).strftime(NAME_FORMAT)
        folder = f"{self.root}/{name}"
        if self._files.exists(folder):
            raise BackupError(f"There is already a backup at {folder}")

        def export_table(spec: TableSpec) -> None:
            warehouse.read(spec).write.parquet(f"{folder}/{spec.name}.parquet")

        try:
            run_in_parallel(self.spark, export_table, STORE_TABLES)
        except Exception as error:
            raise BackupError(
                f"Backup {name} failed and is not usable: {error}"
            ) from error
        schemas = {spec.name: dict(spec.columns) for spec in STORE_TABLES}
        self._files.publish_text(f"{folder}/{MANIFEST}", json.dumps(schemas, indent=2))
        return name

    def open(self, name: str) -> Warehouse:
        """Open a completed backup as a `Warehouse`."""
        if not self._is_finished(name):
            raise BackupError(f"No finished backup {name} in {self.root}")
        return Warehouse(self.spark, f"{self.root}/{name}")

    def restore(self, name: str, warehouse: Warehouse) -> None:
        """Overwrite the store tables of `warehouse` with those from a backup."""
        backup = self.open(name)
        tables = [warehouse.table(spec) for spec in STORE_TABLES]
        run_in_parallel(
            self.spark, lambda table: table.carry_over(backup.read(table.spec)), tables
        )

    def available(self) -> DataFrame:
        """List completed backups and their sizes, oldest first; incomplete ones are only logged."""
        completed = []
        for name in self._files.children(self.root):
            if self._is_finished(name):
                completed.append((name, self._files.size(f"{self.root}/{name}")))
            else:
                logger.warning("Backup %s is unfinished and cannot be restored", name)
        return create_literal_df(
            self.spark, {"backup_name": "string", "bytes": "bigint"}, completed
        )

    def _is_finished(self, name: str) -> bool:
        return self._files.exists(f"{self.root}/{name}/{MANIFEST}")


def backup_store(
    spark: SparkSession,
    data_dir: str,
    *,
    backup_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Back up the store and return each table's row and column counts, read from the backup."""
    backups = Backups(spark, backup_dir or new_scratch_path(spark))
    name = backups.create(Warehouse(spark, data_dir), now)
    log_summary("Available backups", backups.available())
    return get_table_shapes(backups.open(name), STORE_TABLES).selectExpr(
        "table_name", f"'{name}' AS backup_name", "row_count", "column_count"
    )


def compute_table_checksums(warehouse: Warehouse) -> DataFrame:
    """Return the row count and an order-independent checksum for each store table."""

    def compute_checksum(spec: TableSpec) -> DataFrame:
        # xxhash64 skips nulls, so hash their positions as well.
        null_markers = ", ".join(
            f"to_json({name})" if sql_type.startswith("array") else f"isnull({name})"
            for name, sql_type in spec.columns.items()
        )
        row_hash = f"cast(xxhash64(*, {null_markers}) AS decimal(20,0))"
        return warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
            f"sum({row_hash}) AS checksum",
        )

    return union_all(map(compute_checksum, STORE_TABLES))


def restore_drill(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Back up the store, restore it to a scratch path and compare each table with the original."""
    store = Warehouse(spark, data_dir)
    restored = Warehouse.for_output(spark, None)
    backups = Backups(spark, new_scratch_path(spark))
    backups.restore(backups.create(store, now), restored)
    restored_checksums = compute_table_checksums(restored).toDF(
        "table_name", "restored_rows", "restored_checksum"
    )
    is_identical = "row_count = restored_rows AND checksum <=> restored_checksum"
    return (
        compute_table_checksums(store)
        .join(restored_checksums, "table_name")
        .selectExpr(
            "table_name", "row_count", "restored_rows", f"{is_identical} AS identical"
        )
    )
