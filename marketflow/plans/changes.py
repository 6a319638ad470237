"""Change data capture over the series and market snapshots appended by each poll."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketflow.endpoints import MARKETS, SERIES, Endpoint
from marketflow.functions.json_values import (
    ANY_JSON,
    STRING_ARRAY_AS_JSON,
    parse_json_value,
)
from marketflow.functions.times import DAY_MICROS
from marketflow.operators.keyed import last_per_key
from marketflow.operators.ordered import Timeline
from marketflow.operators.records import Field
from marketflow.schemas import TableSpec
from marketflow.session import run_in_parallel, union_all
from marketflow.sources.lake import MARKET_ORDER, SERIES_ORDER
from marketflow.sources.warehouse import Warehouse

_CHANGE_COLUMNS = {
    "change_type": "string",
    "previous_at": "timestamp",
    "changed_columns": "string",
}


def _build_change_feed_spec(name: str, endpoint: Endpoint) -> TableSpec:
    columns = {
        n: dtype for n, dtype in endpoint.lake.columns.items() if n != "record_metadata"
    }
    description = (
        f"Each row of {endpoint.lake.name} that differs from its ticker's previous one"
    )
    return TableSpec(
        name, description, columns | _CHANGE_COLUMNS, key=("ticker", "ingested_at")
    )


SERIES_CHANGES = _build_change_feed_spec("series_changes", SERIES)
MARKET_CHANGES = _build_change_feed_spec("market_changes", MARKETS)


def detect_snapshot_changes(
    snapshots: DataFrame, fields: Sequence[Field], order: Sequence[str]
) -> DataFrame:
    """Return each ticker's first snapshot and every snapshot that differs from the previous one.

    Snapshots are deduplicated by ticker and ingestion time, keeping the last by `order`. Those with
    no ingestion time are ignored. Adds change_type, previous_at and changed_columns (sorted names).
    """
    ingested = snapshots.filter("ingested_at IS NOT NULL")
    field_exprs = ", ".join(
        f"{_normalized_field_sql(field)} AS {field.name}" for field in fields
    )
    states = last_per_key(ingested, ["ticker", "ingested_at"], order).selectExpr(
        "* EXCEPT (record_metadata)", f"struct(ingested_at, {field_exprs}) AS state"
    )
    field_names = sorted(field.name for field in fields)
    diff_exprs = ", ".join(
        f"if(state.{n} <=> previous.{n}, NULL, '{n}')" for n in field_names
    )
    return (
        Timeline.of(states, ["ticker"], "ingested_at", 7 * DAY_MICROS)
        .with_earlier(previous=("max", "state"))
        .rows.selectExpr(
            "* EXCEPT (state, previous)",
            "if(previous IS NULL, 'insert', 'update') AS change_type",
            "previous.ingested_at AS previous_at",
            f"if(previous IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def _normalized_field_sql(field: Field) -> str:
    """Build SQL that normalizes a JSON column, treating an empty array as null.

    Invalid JSON and non-JSON columns are left unchanged.
    """
    if field.type not in (STRING_ARRAY_AS_JSON, ANY_JSON):
        return field.name
    canonical_json = (
        f"to_json({parse_json_value(field.name, 'variant', exact_numbers=True)})"
    )
    return f"nullif(nullif(coalesce({canonical_json}, {field.name}), 'null'), '[]')"


def lake_change_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the series and market change feeds and return the time and columns of each change."""
    warehouse = Warehouse.for_output(spark, output_dir, start_from=data_dir)
    feeds = {
        SERIES: (SERIES_CHANGES, SERIES_ORDER),
        MARKETS: (MARKET_CHANGES, MARKET_ORDER),
    }

    def write_feed(endpoint: Endpoint) -> DataFrame:
        spec, order = feeds[endpoint]
        changes = detect_snapshot_changes(
            warehouse.read(endpoint.lake), endpoint.lake_fields, order
        )
        written = warehouse.table(spec).replace(changes)
        table_name = f"'{endpoint.lake.name}' AS table_name"
        return written.selectExpr(table_name, *spec.key, *_CHANGE_COLUMNS)

    return union_all(run_in_parallel(spark, write_feed, feeds))
