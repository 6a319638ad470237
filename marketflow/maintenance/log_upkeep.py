"""Ingestion log maintenance: closing abandoned entries and purging expired ones."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from marketflow.functions.times import SNAPSHOT_TIME, to_utc, timestamp_literal
from marketflow.loads.pause import pause_loads
from marketflow.schemas import INGESTION_LOG
from marketflow.sources.warehouse import Warehouse

# Log consumers match this exact text to identify a stopped load.
STOP_MESSAGE = "Pipeline stopped by manage.sh"
RETENTION_DAYS = 30


def stop_loads(warehouse: Warehouse, now: datetime) -> None:
    """Pause loading and mark every running log row as an error; `resume_loads` ends the pause."""
    pause_loads(warehouse, now)
    log = warehouse.table(INGESTION_LOG)
    updates = {
        "status": lit("error"),
        "error_message": lit(STOP_MESSAGE),
        "completed_at": expr(timestamp_literal(now)),
    }
    log.upsert(log.read(lineage=True).filter("status = 'running'").withColumns(updates))


def purge_old_log_entries(
    warehouse: Warehouse, now: datetime, days: int = RETENTION_DAYS
) -> None:
    """Rewrite the log without the rows that started more than `days` days ago."""
    if days < 0:
        raise ValueError(f"Cannot keep {days} days of the log")
    log = warehouse.table(INGESTION_LOG)
    cutoff = timestamp_literal(to_utc(now) - timedelta(days=days))
    log.carry_over(log.read(lineage=True).filter(f"started_at >= {cutoff}"))


def stop_running_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Stop loading and return the updated ingestion log."""
    warehouse = Warehouse.for_output(spark, output_dir, start_from=data_dir)
    stop_loads(warehouse, now)
    return warehouse.read(INGESTION_LOG)


def clean_run_log(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = RETENTION_DAYS,
    output_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Purge rows older than the retention period and return the updated ingestion log."""
    warehouse = Warehouse.for_output(spark, output_dir, start_from=data_dir)
    purge_old_log_entries(warehouse, now, days)
    return warehouse.read(INGESTION_LOG)
