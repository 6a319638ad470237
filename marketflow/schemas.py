"""Schemas for the exchange's source records and the eleven warehouse tables.

The *store* holds one row per key and uses exact decimals. The *lake* retains every ingested
record, uses doubles, and keeps the raw source record alongside the typed columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from marketflow.functions.json_values import (
    ANY_JSON,
    BOOLEAN,
    DOUBLE,
    INTEGER,
    STRING_ARRAY,
    STRING_ARRAY_AS_JSON,
    TIMESTAMP,
    decimal,
)
from marketflow.operators.records import Field


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints; `columns` and `lineage` map names to SQL types.

    Lineage columns record where a row came from. They are stored with it but read only on request.
    `other_keys` are unique keys in addition to `key`; `allowed` maps columns to accepted values.
    """

    name: str
    description: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lineage: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    other_keys: tuple[tuple[str, ...], ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def has_stray_value(self) -> str:
        """SQL predicate matching rows with a value outside `allowed`; nulls are not violations."""
        violation_predicates = (
            f"{name} NOT IN ({', '.join(map(repr, values))})"
            for name, values in self.allowed.items()
        )
        return f"({' OR '.join(violation_predicates) or 'false'}) IS TRUE"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


PRICE_TYPE = decimal(10, 4)
QUANTITY_TYPE = decimal(20, 2)

# Fields of each source record type, with the store's types and defaults.
SERIES_FIELDS = (
    Field("ticker", required=True),
    Field("title", required=True, default="''"),
    Field("category"),
    Field("frequency"),
    Field("tags", STRING_ARRAY, default="array()"),
    Field("fee_type"),
    Field("fee_multiplier", INTEGER, default="1"),
    Field("contract_url"),
    Field("settlement_sources", ANY_JSON, default="'[]'"),
    Field("last_updated_ts", TIMESTAMP),
)
MARKET_FIELDS = (
    Field("ticker", required=True),
    Field("event_ticker"),
    Field("title"),
    Field("status"),
    Field("market_type"),
    Field("close_time", TIMESTAMP),
    Field("expiration_time", TIMESTAMP),
    Field("expected_expiration_time", TIMESTAMP),
    Field("open_time", TIMESTAMP),
    Field("last_price_dollars", PRICE_TYPE),
    Field("yes_bid_dollars", PRICE_TYPE),
    Field("yes_ask_dollars", PRICE_TYPE),
    Field("no_bid_dollars", PRICE_TYPE),
    Field("no_ask_dollars", PRICE_TYPE),
    Field("volume_fp", QUANTITY_TYPE),
    Field("volume_24h_fp", QUANTITY_TYPE),
    Field("open_interest_fp", QUANTITY_TYPE),
    Field("liquidity_dollars", decimal(20, 4)),
    Field("result"),
    Field("notional_value_dollars", PRICE_TYPE),
    Field("yes_sub_title"),
    Field("no_sub_title"),
    Field("can_close_early", BOOLEAN),
    Field("expiration_value"),
    Field("strike_type"),
    Field("rules_primary"),
    Field("created_time", TIMESTAMP),
    Field("updated_time", TIMESTAMP),
)
TRADE_FIELDS = (
    Field("trade_id", required=True),
    Field("ticker", required=True),
    Field("taker_side"),
    Field("yes_price_dollars", PRICE_TYPE),
    Field("no_price_dollars", PRICE_TYPE),
    Field("count_fp", QUANTITY_TYPE),
    Field("created_time", TIMESTAMP, required=True),
)
TAG_FIELDS = (Field("category", required=True), Field("tag", required=True))
SPORT_FIELDS = (
    Field("sport", required=True),
    Field("scope", required=True),
    Field("competition"),
)


def lake_field(stored: Field) -> Field:
    """Convert a store field for the lake: no default, decimals as doubles, arrays as JSON text."""
    base_field = replace(stored, default=None)
    if stored.type.sql_type.startswith("decimal"):
        return replace(base_field, type=DOUBLE)
    if stored.type is STRING_ARRAY:
        return replace(base_field, type=STRING_ARRAY_AS_JSON)
    if stored.type is ANY_JSON:
        return replace(base_field, null_if=("null",))
    return base_field


PULL_POSITION = {"run_id": "bigint", "offset_token": "bigint"}
MESSAGE_POSITION = {"partition_no": "int", "offset_no": "bigint"}
STORE_LINEAGE = {"run_id": "bigint"} | MESSAGE_POSITION
LAKE_LINEAGE = PULL_POSITION | MESSAGE_POSITION | {"replayed": "boolean"}


def _build_store_spec(
    name: str, description: str, fields: Sequence[Field], *key: str
) -> TableSpec:
    columns = {f.name: f.type.sql_type for f in fields} | {"ingested_at": "timestamp"}
    required = (*(f.name for f in fields if f.required or f.name in key), "ingested_at")
    return TableSpec(name, description, columns, key, required, STORE_LINEAGE)


def _with_id_column(spec: TableSpec, id_column: str) -> TableSpec:
    columns = {id_column: "bigint", **spec.columns}
    required = (id_column, *spec.required)
    return replace(spec, columns=columns, required=required, other_keys=((id_column,),))


def _build_lake_spec(name: str, description: str, fields: Sequence[Field]) -> TableSpec:
    columns = {f.name: lake_field(f).type.sql_type for f in fields}
    columns |= {"ingested_at": "timestamp", "record_metadata": "string"}
    required = tuple(f.name for f in fields if f.required)
    return TableSpec(
        name, description, columns, required=required, lineage=LAKE_LINEAGE
    )


STORE_SERIES = _build_store_spec(
    "store_series", "Each series as last loaded", SERIES_FIELDS, "ticker"
)
STORE_MARKETS = _build_store_spec(
    "store_markets", "Each market as last loaded", MARKET_FIELDS, "ticker"
)
STORE_TRADES = _build_store_spec(
    "store_trades", "Each trade as first loaded", TRADE_FIELDS, "trade_id"
)
STORE_CATEGORY_TAGS = _build_store_spec(
    "store_category_tags",
    "Each tag ever listed under a category",
    TAG_FIELDS,
    "category",
    "tag",
)
STORE_SPORTS_FILTERS = _with_id_column(
    _build_store_spec(
        "store_sports_filters",
        "Each scope ever listed for a sport or one of its competitions",
        SPORT_FIELDS,
        "sport",
        "scope",
        "competition",
    ),
    "filter_id",
)
INGESTION_LOG = TableSpec(
    "ingestion_log",
    "One row for each load of a pull into the store",
    {
        "log_id": "bigint",
        "endpoint": "string",
        "records_fetched": "int",
        "records_upserted": "int",
        "started_at": "timestamp",
        "completed_at": "timestamp",
        "status": "string",
        "error_message": "string",
        "duration_ms": "int",
    },
    key=("log_id",),
    required=("log_id", "endpoint", "started_at", "status"),
    lineage={"run_id": "bigint"},
    allowed={"status": ("running", "success", "error")},
)

LAKE_SERIES = _build_lake_spec(
    "lake_series", "Every series record received", SERIES_FIELDS
)
LAKE_MARKETS = _build_lake_spec(
    "lake_markets", "Every market snapshot received", MARKET_FIELDS
)
LAKE_TRADES = _build_lake_spec(
    "lake_trades", "Every copy of every trade received", TRADE_FIELDS
)
LAKE_CATEGORY_TAGS = _build_lake_spec(
    "lake_category_tags", "Every category tag received", TAG_FIELDS
)
LAKE_SPORTS_FILTERS = _build_lake_spec(
    "lake_sports_filters", "Every sports filter received", SPORT_FIELDS
)

STORE_TABLES = (
    STORE_SERIES,
    STORE_MARKETS,
    STORE_TRADES,
    STORE_CATEGORY_TAGS,
    STORE_SPORTS_FILTERS,
    INGESTION_LOG,
)
MAIN_LAKE_TABLES = (LAKE_SERIES, LAKE_MARKETS, LAKE_TRADES)
LAKE_TABLES = (*MAIN_LAKE_TABLES, LAKE_CATEGORY_TAGS, LAKE_SPORTS_FILTERS)
