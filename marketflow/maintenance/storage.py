"""Table storage maintenance, and table import and export for external systems."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from marketflow.errors import ConstraintError
from marketflow.governance.masking import ADMIN_ROLES, LAKE_GOVERNANCE
from marketflow.loads.page_audits import STORE_REJECTS
from marketflow.loads.pause import PAUSE_MARKER
from marketflow.maintenance.imports import count_constraint_violations
from marketflow.maintenance.lake import MARKETS_WITH_STRIKES
from marketflow.plans.changes import MARKET_CHANGES, SERIES_CHANGES
from marketflow.schemas import (
    LAKE_MARKETS,
    LAKE_TABLES,
    LAKE_TRADES,
    STORE_TABLES,
    TableSpec,
)
from marketflow.session import create_literal_df
from marketflow.sources.lake import COMPACTED_TRADES, MARKET_STATE
from marketflow.sources.scratch import staged
from marketflow.sources.warehouse import Warehouse
from marketflow.streaming.connector import CONNECTOR_BATCHES
from marketflow.streaming.direct import DIRECT_LOAD_LOG
from marketflow.streaming.held_pages import HELD_PAGES
from marketflow.streaming.messages import DEAD_LETTERS
from marketflow.streaming.monitors import (
    CATEGORY_HOURS,
    COUNTED_TRADES,
    LAST_PRICES,
    PRICE_ALERTS,
    QUALITY_BY_HOUR,
)
from marketflow.streaming.producer import PRODUCER_LOG

ALL_TABLES = (
    *STORE_TABLES,
    *LAKE_TABLES,
    PAUSE_MARKER,
    STORE_REJECTS,
    DEAD_LETTERS,
    DIRECT_LOAD_LOG,
    PRODUCER_LOG,
    CONNECTOR_BATCHES,
    HELD_PAGES,
    SERIES_CHANGES,
    MARKET_CHANGES,
    MARKET_STATE,
    COMPACTED_TRADES,
    MARKETS_WITH_STRIKES,
    QUALITY_BY_HOUR,
    COUNTED_TRADES,
    CATEGORY_HOURS,
    LAST_PRICES,
    PRICE_ALERTS,
)

# Derived tables that copy a lake table's rows, and so inherit its masking policies.
_SOURCE_TABLE_BY_DERIVED = {
    **dict.fromkeys([MARKET_STATE, MARKETS_WITH_STRIKES, MARKET_CHANGES], LAKE_MARKETS),
    **dict.fromkeys([COMPACTED_TRADES, COUNTED_TRADES], LAKE_TRADES),
}
# Columns that hold raw source payloads, which cannot be masked.
_RAW_COLUMNS = {
    DEAD_LETTERS: ("msg_key", "msg_value"),
    HELD_PAGES: ("body",),
    STORE_REJECTS: ("record_json",),
}


def get_table_spec(name: str) -> TableSpec:
    """Look up the `TableSpec` of any table that the library writes."""
    for spec in ALL_TABLES:
        if spec.name == name:
            return spec
    raise ValueError(
        f"No table {name}; choose from {', '.join(spec.name for spec in ALL_TABLES)}"
    )


def read_masked_table(
    warehouse: Warehouse, name: str, roles: Collection[str]
) -> DataFrame:
    """Read a table with masking applied for `roles`; only admins get the raw payload columns."""
    spec = get_table_spec(name)
    masked = LAKE_GOVERNANCE.mask(
        warehouse.read(spec), _SOURCE_TABLE_BY_DERIVED.get(spec, spec), roles
    )
    return (
        masked if ADMIN_ROLES & set(roles) else masked.drop(*_RAW_COLUMNS.get(spec, ()))
    )


def compact_table(warehouse: Warehouse, name: str) -> None:
    """Compact a table into one folder. The scan coalesces small files, so no shuffle is needed."""
    table = warehouse.table(get_table_spec(name))
    table.carry_over(table.read(lineage=True))


def obsolete_folders(warehouse: Warehouse) -> DataFrame:
    """List the superseded folders of all tables, with their sizes."""
    rows = [
        (spec.name, folder, warehouse.files.size(folder))
        for spec in ALL_TABLES
        for folder in warehouse.table(spec).obsolete_folders()
    ]
    schema = {"table_name": "string", "folder": "string", "bytes": "bigint"}
    return create_literal_df(warehouse.spark, schema, rows)


def export_table(
    warehouse: Warehouse, name: str, source: str, options: Mapping[str, str]
) -> None:
    """Append a table's rows to the Spark data `source` configured by `options`."""
    warehouse.read(get_table_spec(name)).write.format(source).options(**options).save(
        mode="append"
    )


def import_table(
    warehouse: Warehouse, name: str, source: str, options: Mapping[str, str]
) -> None:
    """Overwrite a table with rows from an external source, if they satisfy its constraints."""
    spec = get_table_spec(name)
    source_rows = warehouse.spark.read.format(source).options(**options).load()
    casts = {
        column: f"try_cast({column} AS {dtype})"
        for column, dtype in spec.columns.items()
    }
    cast_failed = " OR ".join(
        f"isnull({cast}) != isnull({c})" for c, cast in casts.items()
    )
    columns = (f"{cast} AS {column}" for column, cast in casts.items())
    with staged(
        source_rows.selectExpr(*columns, f"{cast_failed} AS _loses_value")
    ) as rows:
        violations = list(count_constraint_violations(rows, spec).broken_constraints())
        if not rows.filter("_loses_value").isEmpty():
            violations.insert(0, "every value must fit its column's type")
        if violations:
            raise ConstraintError(f"Cannot import {name}: {'; '.join(violations)}")
        warehouse.table(spec).replace(rows)
