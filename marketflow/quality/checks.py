"""Declarative data quality checks. Checks that share a source are evaluated in a single pass."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from marketflow.errors import MissingTableError
from marketflow.schemas import TableSpec
from marketflow.session import run_in_parallel, create_literal_df, union_all
from marketflow.sources.warehouse import Warehouse

RESULT_COLUMNS = {
    "check_id": "string",
    "status": "string",
    "observed": "bigint",
    "detail": "string",
}

# A verdict is a SQL expression that maps the `observed` count to a check status.
ALWAYS_PASS = "'PASS'"
FAIL_IF_ANY = "if(observed > 0, 'FAIL', 'PASS')"
WARN_IF_ANY = "if(observed > 0, 'WARN', 'PASS')"
WARN_IF_NONE = "if(observed = 0, 'WARN', 'PASS')"

CheckSource = Callable[[Warehouse], DataFrame]

_TABLE_READ_ERRORS = (MissingTableError, PySparkException, Py4JJavaError)


def fail_below(minimum: int) -> str:
    """Return a status expression that fails when the observed count is below `minimum`."""
    return f"if(observed < {minimum}, 'FAIL', 'PASS')"


def skip_if_empty(status_sql: str) -> str:
    """Wrap `status_sql` so that it evaluates to SKIP when the source is empty."""
    return f"if(row_count = 0, 'SKIP', {status_sql})"


@dataclass(frozen=True)
class Check:
    """A check that aggregates `subject` with `measure` and derives a status with `verdict`."""

    id: str
    subject: CheckSource
    measure: str
    verdict: str = ALWAYS_PASS
    detail: str = "NULL"


def table_of(spec: TableSpec) -> CheckSource:
    """Return a check source that reads the given table."""
    return lambda warehouse: warehouse.read(spec)


def key_counts_source(spec: TableSpec) -> CheckSource:
    """Return a check source with the row `count` for each key of the given table."""
    return lambda warehouse: warehouse.read(spec).groupBy(*spec.key).count()


def catalog_source(specs: Sequence[TableSpec]) -> CheckSource:
    """Return a check source with a row per existing table; unreadable tables report 0 columns."""

    def read_catalog(warehouse: Warehouse) -> DataFrame:
        def describe_table(spec: TableSpec) -> tuple:
            try:
                stored_schema = warehouse.table(spec).stored_columns()
            except _TABLE_READ_ERRORS:
                stored_schema = {}
            return (
                spec.name,
                len(stored_schema),
                len(spec.columns.items() - stored_schema.items()),
            )

        rows = run_in_parallel(
            warehouse.spark, describe_table, warehouse.existing(specs)
        )
        columns = {
            "table_name": "string",
            "column_count": "int",
            "mismatched_columns": "int",
        }
        return create_literal_df(warehouse.spark, columns, rows)

    return read_catalog


def column_count_sql(spec: TableSpec) -> str:
    """Return a SQL aggregate over a catalog source for a table's column count (0 if missing)."""
    return f"coalesce(max(column_count) FILTER (WHERE table_name = '{spec.name}'), 0)"


def run_checks(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Run the checks eagerly and return one result row per check.

    A check that hits a missing table, a column type mismatch or an unreadable file fails with a
    null `observed` value. Other checks are unaffected.
    """
    checks_by_source = defaultdict(list)
    for check in checks:
        checks_by_source[check.subject].append(check)
    results = run_in_parallel(
        warehouse.spark,
        partial(_evaluate_with_fallback, warehouse),
        checks_by_source.values(),
    )
    return create_literal_df(
        warehouse.spark, RESULT_COLUMNS, chain.from_iterable(results)
    )


def _evaluate_with_fallback(
    warehouse: Warehouse, checks: Sequence[Check]
) -> list[tuple]:
    """Evaluate one source's checks as a batch, retrying them individually to isolate errors."""
    try:
        return _evaluate_checks(checks[0].subject(warehouse), checks).collect()
    except _TABLE_READ_ERRORS as error:
        if len(checks) == 1:
            return [(checks[0].id, "FAIL", None, str(error).partition("\n")[0])]
        return [
            row
            for check in checks
            for row in _evaluate_with_fallback(warehouse, [check])
        ]


def _evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    measures_sql = ", ".join(
        f"struct('{c.id}' AS check_id, bigint({c.measure}) AS observed,"
        f" string({c.detail}) AS detail)"
        for c in checks
    )
    when_clauses = " ".join(
        f"WHEN '{check.id}' THEN {check.verdict}" for check in checks
    )
    return (
        df.selectExpr("count(*) AS row_count", f"array({measures_sql}) AS measures")
        .selectExpr("row_count", "inline(measures)")
        .selectExpr(
            "check_id",
            f"CASE check_id {when_clauses} END AS status",
            "observed",
            "detail",
        )
    )


def with_summary(results: DataFrame) -> DataFrame:
    """Append passed, warned and failed summary rows, each with status FAIL if any check failed."""
    overall_status_sql = "if(count_if(status = 'FAIL') > 0, 'FAIL', 'PASS')"
    summary_sql = ", ".join(
        f"struct('{name}' AS check_id, {overall_status_sql} AS status,"
        f" count_if(status = '{status}') AS observed, string(NULL) AS detail)"
        for name, status in (("passed", "PASS"), ("warned", "WARN"), ("failed", "FAIL"))
    )
    agg_df = results.selectExpr(
        f"concat(collect_list(struct(*)), array({summary_sql})) AS results"
    )
    return agg_df.selectExpr("inline(results)")
