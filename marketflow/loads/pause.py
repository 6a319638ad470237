"""The pause marker: while it is set on a warehouse, no load starts and running streams stop."""

from datetime import datetime

from marketflow.errors import LoadsPausedError
from marketflow.functions.times import timestamp_literal
from marketflow.schemas import TableSpec
from marketflow.sources.warehouse import Warehouse

PAUSE_MARKER = TableSpec(
    "loads_paused", "Present while loading is paused", {"paused_at": "timestamp"}
)


def pause_loads(warehouse: Warehouse, now: datetime) -> None:
    """Set the pause marker. An existing marker keeps its original timestamp."""
    if not is_paused(warehouse):
        marker = warehouse.spark.sql(f"SELECT {timestamp_literal(now)} AS paused_at")
        warehouse.table(PAUSE_MARKER).replace(marker)


def resume_loads(warehouse: Warehouse) -> None:
    """Clear the pause marker if it exists."""
    warehouse.table(PAUSE_MARKER).drop()


def is_paused(warehouse: Warehouse) -> bool:
    """Return whether the pause marker is set."""
    return warehouse.table(PAUSE_MARKER).exists()


def raise_if_paused(warehouse: Warehouse) -> None:
    """Raise `LoadsPausedError` if the pause marker is set."""
    if is_paused(warehouse):
        raise LoadsPausedError(
            f"Loads into {warehouse.root} are paused; resume them first"
        )
