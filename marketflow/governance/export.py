"""Export a copy of the lake with role-based masking applied."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marketflow.governance.masking import LAKE_GOVERNANCE, RAW_RECORD_COLUMN, Governance
from marketflow.schemas import MAIN_LAKE_TABLES, TableSpec
from marketflow.session import run_in_parallel, union_all
from marketflow.sources.warehouse import Warehouse


def export_masked_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    roles: Collection[str] = (),
    output_dir: str | None = None,
    governance: Governance = LAKE_GOVERNANCE,
) -> DataFrame:
    """Export all series, market and trade rows masked for `roles`, without the raw record column.

    Returns one row per exported column with its row and null counts, read back from the export,
    and the number of values changed by masking.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    if target.root == source.root:
        raise ValueError("A masked copy cannot replace the lake itself")

    def export_masked_table(spec: TableSpec) -> DataFrame:
        df = source.read(spec).drop(RAW_RECORD_COLUMN)
        masks = governance.masks(df, spec, roles)
        export_spec = replace(spec, columns=dict(df.dtypes), lineage={})
        exported_df = target.table(export_spec).replace(
            governance.mask(df, spec, roles)
        )
        diff_exprs = (
            f"count_if(NOT {masks.get(name, name)} <=> {name})" for name in df.columns
        )
        stats_sql = ", ".join(
            f"struct('{name}' AS column_name, count(*) AS row_count,"
            f" count_if({name} IS NULL) AS null_count, {changed_count}L AS changed_count)"
            for name, changed_count in zip(
                df.columns, df.selectExpr(*diff_exprs).first()
            )
        )
        stats_df = exported_df.selectExpr(f"array({stats_sql}) AS columns")
        return stats_df.selectExpr(f"'{spec.name}' AS table_name", "inline(columns)")

    return union_all(run_in_parallel(spark, export_masked_table, MAIN_LAKE_TABLES))
