"""Import external tables, each atomically and only if it satisfies its constraints."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from marketflow.maintenance.install import install_store
from marketflow.operators.joins import lookup_join
from marketflow.plans.monitoring import count_table_rows
from marketflow.reporting import logger
from marketflow.schemas import STORE_TABLES, TableSpec
from marketflow.session import run_in_parallel, create_literal_df
from marketflow.sources.warehouse import Warehouse, read_table


@dataclass(frozen=True)
class ConstraintReport:
    """A table's input row count and the number of rows violating each type of constraint."""

    spec: TableSpec
    offered: int
    null_rows: int
    repeated_rows: int
    stray_rows: int

    def broken_constraints(self) -> Iterator[str]:
        """Yield a description of each violated constraint."""
        if self.null_rows:
            yield f"every row needs {', '.join(self.spec.required)}"
        if self.repeated_rows:
            keys = (", ".join(key) for key in (self.spec.key, *self.spec.other_keys))
            yield f"rows must differ in {' and in '.join(keys)}"
        for name, values in self.spec.allowed.items() if self.stray_rows else ():
            yield f"{name} must be one of {', '.join(values)}"


def count_constraint_violations(rows: DataFrame, spec: TableSpec) -> ConstraintReport:
    """Eagerly count violations. Rows are duplicates if they share any fully non-null unique key."""
    keys = [key for key in (spec.key, *spec.other_keys) if key]
    is_missing_required = (
        " OR ".join(f"{name} IS NULL" for name in spec.required) or "false"
    )
    groups = rows.groupBy(*dict.fromkeys(name for key in keys for name in key)).agg(
        expr("count(*) AS _rows"),
        expr(f"count_if({is_missing_required}) AS _null_rows"),
        expr(f"count_if({spec.has_stray_value}) AS _stray_rows"),
    )
    flagged = groups.withColumn("_is_repeated", lit(False))
    for key in keys:
        key_counts = (
            groups.dropna(subset=key).groupBy(*key).agg(expr("sum(_rows) AS _sharers"))
        )
        flagged = lookup_join(flagged, key_counts.filter("_sharers > 1"), key)
        is_duplicate = expr("_is_repeated OR _sharers IS NOT NULL")
        flagged = flagged.withColumn("_is_repeated", is_duplicate).drop("_sharers")
    metrics = ["_rows", "_null_rows", "if(_is_repeated, _rows, 0)", "_stray_rows"]
    return ConstraintReport(
        spec, *flagged.selectExpr(*(f"coalesce(sum({m}), 0)" for m in metrics)).first()
    )


def import_store_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Import the six tables into a new store and return their violations, outcomes and row counts.

    A table that violates a constraint is rejected and stays empty, without blocking the others.
    """
    store = Warehouse.for_output(spark, output_dir)
    install_store(store)

    def import_table(spec: TableSpec) -> tuple:
        rows = read_table(spark, data_dir, spec)
        report = count_constraint_violations(rows, spec)
        if violations := list(report.broken_constraints()):
            logger.error("Refused %s: %s", spec.name, "; ".join(violations))
        else:
            store.table(spec).replace(rows)
        violation_counts = report.null_rows, report.repeated_rows, report.stray_rows
        return (
            spec.name,
            report.offered,
            *violation_counts,
            "refused" if violations else "imported",
        )

    count_cols = dict.fromkeys(
        ["offered", "null_rows", "repeated_rows", "bad_status_rows"], "bigint"
    )
    schema = {"table_name": "string", **count_cols, "outcome": "string"}
    outcomes = create_literal_df(
        spark, schema, run_in_parallel(spark, import_table, STORE_TABLES)
    )
    stored_counts = count_table_rows(store, STORE_TABLES).withColumnRenamed(
        "row_count", "stored"
    )
    return outcomes.join(stored_counts, "table_name")
