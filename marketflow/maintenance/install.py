"""Create and drop the tables of a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketflow.plans.monitoring import count_table_rows, get_table_shapes
from marketflow.schemas import (
    INGESTION_LOG,
    LAKE_SERIES,
    LAKE_TABLES,
    STORE_TABLES,
    TableSpec,
)
from marketflow.sources.warehouse import Warehouse, read_table


def install_store(warehouse: Warehouse) -> None:
    """Create the store tables that are missing; existing ones keep their rows."""
    create_missing_tables(warehouse, STORE_TABLES)


def create_missing_tables(warehouse: Warehouse, specs: Sequence[TableSpec]) -> None:
    """Create each table in `specs` if it does not exist."""
    for table in map(warehouse.table, specs):
        if not table.exists():
            table.create()


def install_lake(warehouse: Warehouse) -> None:
    """Create empty lake tables, overwriting any that already exist."""
    for table in map(warehouse.table, LAKE_TABLES):
        table.create()


def drop_store(warehouse: Warehouse, *, confirmed: bool = False) -> None:
    """Drop each of the six store tables if it exists."""
    if not confirmed:
        raise ValueError(f"Dropping the store in {warehouse.root} has to be confirmed")
    for table in map(warehouse.table, STORE_TABLES):
        table.drop()


def install_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a reinstall in a scratch warehouse to show which tables would keep their rows.

    Installs the eleven tables, seeds one store table and one lake table from `data_dir`, then
    reinstalls. Returns each table's column count and its row counts before and after.
    """
    warehouse = Warehouse.for_output(spark, None)
    tables = (*STORE_TABLES, *LAKE_TABLES)
    install_store(warehouse)
    install_lake(warehouse)
    for spec in (INGESTION_LOG, LAKE_SERIES):
        warehouse.table(spec).carry_over(read_table(spark, data_dir, spec))
    counts_before = count_table_rows(warehouse, tables).withColumnRenamed(
        "row_count", "rows_before"
    )

    install_store(warehouse)
    install_lake(warehouse)
    return counts_before.join(
        get_table_shapes(warehouse, tables), "table_name"
    ).selectExpr("table_name", "column_count", "rows_before", "row_count AS rows_after")
