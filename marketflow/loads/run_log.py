"""The ingestion log: a row is inserted before a pull is loaded and updated with the outcome."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame

from marketflow.functions.times import timestamp_literal
from marketflow.operators.keyed import get_max_id, with_surrogate_ids
from marketflow.operators.pulls import PULL_KEY
from marketflow.schemas import INGESTION_LOG
from marketflow.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class RunningLogEntries:
    """The 'running' log rows of one load. If the load crashes, they remain as an audit trail."""

    log: Table
    rows: DataFrame

    @classmethod
    def open(cls, warehouse: Warehouse, pulls: DataFrame, now: datetime) -> Self:
        """Log each distinct (run_id, endpoint) of `pulls` as running."""
        log = warehouse.table(INGESTION_LOG)
        max_id = get_max_id(log.read(missing_ok=True), "log_id")
        pull_keys = pulls.select(*PULL_KEY).distinct().sortWithinPartitions(*PULL_KEY)
        running_entries = with_surrogate_ids(pull_keys, "log_id", max_id).selectExpr(
            "*",
            "0 AS records_fetched",
            "0 AS records_upserted",
            f"{timestamp_literal(now)} AS started_at",
            "'running' AS status",
        )
        return cls(log, log.append(running_entries))

    def close(self, outcomes: DataFrame) -> DataFrame:
        """Upsert each pull's status, counts, error and duration, and return the updated rows."""
        running_entries = self.rows.select(*PULL_KEY, "log_id", "started_at")
        completed_at = "timestamp_micros(unix_micros(started_at) + duration_ms * 1000L)"
        completed_entries = running_entries.join(outcomes, list(PULL_KEY))
        return self.log.upsert(
            completed_entries.selectExpr("*", f"{completed_at} AS completed_at")
        )
