"""Deduplicated reads of the lake tables.

Every poll appends the same markets and series again, and trades are often delivered twice, so
aggregations read the lake through these functions.

Markets and trades each have a compacted table with one row per key, written by a maintenance job.
Lake files that have already been compacted are not read again. Only new files and the compacted
rows that may share their keys are deduplicated, so the raw history is never shuffled.
"""

from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame

from marketflow.functions.times import utc_date
from marketflow.operators.joins import prefilter_by_keys
from marketflow.operators.keyed import first_per_key, last_per_key
from marketflow.schemas import LAKE_MARKETS, LAKE_SERIES, LAKE_TRADES, TableSpec
from marketflow.session import union_all
from marketflow.sources.warehouse import Warehouse

# Ingestion time takes precedence over source update time; the raw record is the final tiebreaker.
SERIES_ORDER = ("ingested_at", "last_updated_ts", "record_metadata")
MARKET_ORDER = ("ingested_at", "updated_time", "record_metadata")
TRADE_ORDER = ("isnull(ingested_at)", "ingested_at", "record_metadata")

MARKET_STATE = TableSpec(
    "market_state",
    "The last loaded snapshot of each market, and how many the lake holds",
    {
        name: dtype
        for name, dtype in LAKE_MARKETS.columns.items()
        if name != "record_metadata"
    }
    | {"snapshots": "bigint"},
    key=("ticker",),
    lineage={"record_metadata": "string"},
)
COMPACTED_TRADES = TableSpec(
    "compacted_trades",
    "The first copy of each trade, in a folder per trade date and sorted by market",
    {**LAKE_TRADES.columns, "copies": "bigint", "trade_date": "date"},
    key=("trade_id",),
    partition_by=("trade_date",),
)

_COMPACTION_MANIFEST = "_covered"
_keep_latest_snapshots = partial(last_per_key, key=MARKET_STATE.key, order=MARKET_ORDER)
_deduplicate_trades = partial(
    first_per_key, key=COMPACTED_TRADES.key, order=TRADE_ORDER
)


def current_series(warehouse: Warehouse) -> DataFrame:
    """Return the most recently ingested row for each series."""
    return last_per_key(warehouse.read(LAKE_SERIES), ["ticker"], SERIES_ORDER)


def current_markets(warehouse: Warehouse) -> DataFrame:
    """Return the most recently ingested snapshot of each market."""
    compacted_df, new_df = _read_compacted_and_incremental(
        warehouse, LAKE_MARKETS, MARKET_STATE
    )
    return _merge_incremental(
        compacted_df, new_df, MARKET_STATE, _keep_latest_snapshots
    ).select(*LAKE_MARKETS.columns)


def distinct_trades(warehouse: Warehouse) -> DataFrame:
    """Deduplicate trades, keeping the first ingested copy; null ingestion times sort last."""
    compacted_df, new_df = _read_compacted_and_incremental(
        warehouse, LAKE_TRADES, COMPACTED_TRADES
    )
    return _merge_incremental(
        compacted_df, new_df, COMPACTED_TRADES, _deduplicate_trades
    ).select(*LAKE_TRADES.columns)


def read_trades_since(warehouse: Warehouse, since: str) -> DataFrame:
    """Return `distinct_trades` at or after the SQL timestamp `since`, pruning compacted partitions.

    Duplicates of a trade can have different timestamps. If files were added after compaction, older
    copies of the affected trade IDs are therefore compared too, but no others are shuffled.
    """
    compacted_df, new_df = _read_compacted_and_incremental(
        warehouse, LAKE_TRADES, COMPACTED_TRADES
    )
    key = COMPACTED_TRADES.key
    is_recent = f"created_time >= {since}"
    recent_df = None
    if compacted_df is not None:
        recent_df = compacted_df.filter(
            f"trade_date >= {utc_date(since)} AND {is_recent}"
        )
    if new_df is not None:
        combined_df = new_df if recent_df is None else union_all([recent_df, new_df])
        candidate_dfs = [prefilter_by_keys(new_df, combined_df.filter(is_recent), key)]
        if compacted_df is not None:
            older_df = compacted_df.filter(f"({is_recent}) IS NOT TRUE")
            candidate_dfs.append(
                prefilter_by_keys(older_df, new_df.filter(is_recent), key)
            )
        new_df = union_all(candidate_dfs)
    trades_df = _merge_incremental(
        recent_df, new_df, COMPACTED_TRADES, _deduplicate_trades
    )
    return trades_df.filter(is_recent).select(*LAKE_TRADES.columns)


def write_compacted_table(
    warehouse: Warehouse, compacted_spec: TableSpec, df: DataFrame, made_from: DataFrame
) -> DataFrame:
    """Overwrite a compacted table, then write a manifest of its source lake files.

    If the job fails in between, the previous manifest remains and readers only compare more files.
    """
    written_df = warehouse.table(compacted_spec).replace(df)
    manifest_dir = f"{warehouse.root}/{_COMPACTION_MANIFEST}/{compacted_spec.name}"
    manifest_path = (
        f"{manifest_dir}/{len(warehouse.files.children(manifest_dir)):08d}.txt"
    )
    warehouse.files.publish_text(manifest_path, "\n".join(made_from.inputFiles()))
    return written_df


def _read_compacted_and_incremental(
    warehouse: Warehouse, lake_spec: TableSpec, compacted_spec: TableSpec
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the compacted and uncompacted rows. Rewriting the lake invalidates the compaction."""
    lake_df = warehouse.read(lake_spec)
    manifest_dir = f"{warehouse.root}/{_COMPACTION_MANIFEST}/{compacted_spec.name}"
    manifests = [
        name for name in warehouse.files.children(manifest_dir) if name.endswith(".txt")
    ]
    if not manifests or not warehouse.table(compacted_spec).exists():
        return None, lake_df
    compacted_files = set(
        warehouse.files.read_text(f"{manifest_dir}/{manifests[-1]}").splitlines()
    )
    current_files = set(lake_df.inputFiles())
    if not compacted_files or not compacted_files <= current_files:
        return None, lake_df
    new_files = sorted(map(unquote, current_files - compacted_files))
    new_df = (
        warehouse.spark.read.schema(lake_df.schema).parquet(*new_files)
        if new_files
        else None
    )
    return warehouse.table(compacted_spec).read(lineage=True), new_df


def _merge_incremental(
    compacted_df: DataFrame | None,
    new_df: DataFrame | None,
    compacted_spec: TableSpec,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if new_df is None:
        return compacted_df
    if compacted_df is None:
        return deduplicate(new_df)
    candidates_df = union_all(
        [prefilter_by_keys(compacted_df, new_df, compacted_spec.key), new_df]
    )
    return union_all(
        [
            deduplicate(candidates_df),
            prefilter_by_keys(compacted_df, new_df, compacted_spec.key, "left_anti"),
        ]
    )


def cast_to_store_types(df: DataFrame, store_spec: TableSpec) -> DataFrame:
    """Cast lake rows to the store table's schema; values that overflow a decimal become null."""
    columns = store_spec.columns.items()
    return df.selectExpr(
        *(f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in columns)
    )
