"""CLI command implementations. Each command returns the DataFrames to display, if any."""

import argparse
import inspect
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketflow.governance.views import register_masked_views
from marketflow.jobs import JOBS
from marketflow.loads.pause import resume_loads
from marketflow.loads.store import load_store
from marketflow.maintenance.backup import Backups
from marketflow.maintenance.install import drop_store, install_lake, install_store
from marketflow.maintenance.lake import compact_lake_trades, latest_market_state
from marketflow.maintenance.log_upkeep import purge_old_log_entries, stop_loads
from marketflow.maintenance.storage import (
    compact_table,
    export_table,
    import_table,
    read_masked_table,
    obsolete_folders,
)
from marketflow.plans.monitoring import lake_status, get_partition_status
from marketflow.schemas import LAKE_TABLES
from marketflow.semantic.exchange import EXCHANGE_MODEL, make_lake_reader
from marketflow.semantic.verified import find_verified_query
from marketflow.sources.pages import landing_path, read_pages, stream_pages
from marketflow.sources.topics import (
    FlushLimits,
    KafkaTopics,
    TopicFolder,
    Topics,
    get_topic_folder,
)
from marketflow.sources.warehouse import Warehouse
from marketflow.streaming.connector import (
    compute_connector_totals,
    get_connector_progress,
    run_connector,
)
from marketflow.streaming.direct import run_direct_load
from marketflow.streaming.keyed import stream_pages_to_store, stream_topics_to_store
from marketflow.streaming.monitors import (
    category_monitor,
    price_monitor,
    quality_monitor,
)
from marketflow.streaming.producer import run_producer
from marketflow.streaming.replay import replay
from marketflow.streaming.runner import Schedule, get_checkpoint_status, run_streams


@dataclass(frozen=True)
class Commands:
    """CLI commands for one warehouse. Each public method's docstring is used as its help text."""

    spark: SparkSession
    warehouse: Warehouse
    args: argparse.Namespace
    stop_requested: threading.Event

    def install(self) -> None:
        """Create any missing store tables."""
        install_store(self.warehouse)

    def lake_install(self) -> None:
        """Create the lake tables, truncating any that already exist."""
        install_lake(self.warehouse)

    def drop(self) -> None:
        """Drop the six store tables."""
        drop_store(self.warehouse, confirmed=self.args.yes)

    def ingest(self) -> None:
        """Load all landed pages into the store, or stream new pages in continuous mode."""
        if self.args.continuous is None:
            pages_df = self._pages(read_pages)
            load_store(self.warehouse, pages_df, self.args.endpoints, self.args.now)
        else:
            pages_df = self._page_stream()
            run = stream_pages_to_store(
                self.warehouse, pages_df, self.args.endpoints, self._schedule()
            )
            run.raise_failures()

    def stream(self) -> None:
        """Stream landed pages directly into the lake."""
        pages_df = self._page_stream()
        run = run_direct_load(
            self.warehouse, pages_df, self.args.endpoints, self._schedule()
        )
        run.raise_failures()

    def produce(self) -> None:
        """Publish landed pages to the topics."""
        pages_df = self._page_stream()
        topics = self._topics()
        run = run_producer(
            self.warehouse, pages_df, topics, self.args.endpoints, self._schedule()
        )
        run.raise_failures()

    def connect(self) -> list[DataFrame]:
        """Load the topics into the lake."""
        args = self.args
        topics = self._topics()
        schedule = self._schedule()
        limits = FlushLimits(args.flush_records, schedule.every or 0, args.flush_bytes)
        stop_event = None if schedule.every is None else schedule.stop
        run = run_connector(self.warehouse, topics, args.endpoints, limits, stop_event)
        run.raise_failures()
        return [compute_connector_totals(self.warehouse, topics)]

    def follow(self) -> None:
        """Stream the series, markets and trades topics into the store."""
        run = stream_topics_to_store(
            self.warehouse, self._topics(), self.args.endpoints, self._schedule()
        )
        run.raise_failures()

    def monitor(self) -> None:
        """Run the streaming monitors for hourly data quality, category totals and price alerts."""
        monitors = (quality_monitor, category_monitor, price_monitor)
        streams = [monitor(self.warehouse, self._topics()) for monitor in monitors]
        run_streams(self.warehouse, streams, self._schedule()).raise_failures()

    def replay(self) -> list[DataFrame]:
        """Replay the connector's dead-letter records whose only error is an unparseable number."""
        return [replay(self.warehouse).groupBy("topic", "reason", "recovered").count()]

    def stop(self) -> None:
        """Pause all loads and close in-progress ingestion log entries."""
        stop_loads(self.warehouse, self.args.now)

    def start(self) -> None:
        """Resume paused loads."""
        resume_loads(self.warehouse)

    def clean(self) -> None:
        """Purge ingestion log entries older than the retention period."""
        purge_old_log_entries(self.warehouse, self.args.now, self.args.days)

    def backup(self) -> list[DataFrame]:
        """Back up the store and list the usable backups."""
        self._backups().create(self.warehouse, self.args.now)
        return self.backups()

    def backups(self) -> list[DataFrame]:
        """List the usable backups."""
        return [self._backups().available()]

    def restore(self) -> None:
        """Overwrite the store tables from a backup."""
        self._backups().restore(self.args.name, self.warehouse)

    def compact(self) -> None:
        """Compact a table's small files."""
        compact_table(self.warehouse, self.args.table)

    def digest(self) -> None:
        """Materialize the latest markets and deduplicated trades to avoid full-history scans."""
        for job in (latest_market_state, compact_lake_trades):
            job(self.spark, self.warehouse.root, output_dir=self.warehouse.root)

    def obsolete(self) -> list[DataFrame]:
        """List directories no longer needed by any table, for the storage owner to delete."""
        return [obsolete_folders(self.warehouse)]

    def export_table(self) -> None:
        """Append a table to any Spark data source, such as JDBC or Iceberg."""
        export_table(
            self.warehouse, self.args.table, self.args.format, dict(self.args.option)
        )

    def import_table(self) -> None:
        """Overwrite a table with rows from any Spark data source."""
        import_table(
            self.warehouse, self.args.table, self.args.format, dict(self.args.option)
        )

    def status(self) -> list[DataFrame]:
        """Show the store's row counts and loads from the last 24 hours."""
        return self._jobs("store_row_counts", "recent_runs")

    def health(self) -> list[DataFrame]:
        """Show data freshness for the store."""
        return self._jobs("store_freshness")

    def logs(self) -> list[DataFrame]:
        """Show the latest ingestion log entries."""
        return self._jobs("run_history")

    def lake_status(self) -> list[DataFrame]:
        """Show the row count and latest load for each lake table."""
        existing_tables = self.warehouse.existing(LAKE_TABLES)
        return [
            lake_status(
                self.spark, self.warehouse.root, tables=existing_tables or LAKE_TABLES
            )
        ]

    def topic_status(self) -> list[DataFrame]:
        """Show the message count and offsets for each topic partition."""
        return [
            get_partition_status(self._topics().read()).orderBy("topic", "partition_no")
        ]

    def progress(self) -> list[DataFrame]:
        """Show the connector's state and offset for each topic partition."""
        return [
            get_connector_progress(self.warehouse, self._topics()).orderBy(
                "topic", "partition_no"
            )
        ]

    def checkpoints(self) -> list[DataFrame]:
        """Show checkpoint progress for each stream, whether or not it is running."""
        return [get_checkpoint_status(self.warehouse)]

    def markets(self) -> list[DataFrame]:
        """Show the most traded active markets."""
        return self._jobs("top_active_markets")

    def trades(self) -> list[DataFrame]:
        """Show the latest trades."""
        return self._jobs("latest_trades_listing")

    def series(self) -> list[DataFrame]:
        """Show the series by category."""
        return self._jobs("series_listing")

    def rows(self) -> list[DataFrame]:
        """Show any table, such as dead_letters or price_alerts, with role-based masking."""
        return [read_masked_table(self.warehouse, self.args.table, self.args.roles)]

    def test(self) -> list[DataFrame]:
        """Run the store's routine checks and show summary statistics."""
        summary_jobs = (
            "market_status_distribution",
            "volume_by_taker_side",
            "series_by_category",
        )
        return self._jobs("store_test_suite", "store_row_counts", *summary_jobs)

    def validate(self) -> list[DataFrame]:
        """Run the store's deep validation checks."""
        return self._jobs("store_deep_validation")

    def lake_test(self) -> list[DataFrame]:
        """Run the lake's daily checks."""
        return self._jobs("lake_test_suite")

    def lake_validate(self) -> list[DataFrame]:
        """Validate the schemas and data quality of the five lake tables."""
        return self._jobs("lake_validation", "validate_loaded_lake")

    def stream_test(self) -> list[DataFrame]:
        """Run the post-load checks for a direct load."""
        return self._jobs("direct_stream_test_suite")

    def ask(self) -> list[DataFrame]:
        """Run a verified query, looked up by name or question text."""
        return [self._call(find_verified_query(self.args.question).run)]

    def metrics(self) -> list[DataFrame]:
        """Compute semantic model metrics, grouped by dimensions."""
        reader = make_lake_reader(self.warehouse, self.args.roles)
        filters = dict(self.args.where)
        return [
            EXCHANGE_MODEL.aggregate(reader, self.args.names, self.args.by, filters)
        ]

    def facts(self) -> list[DataFrame]:
        """List row-level facts and dimensions from the semantic model."""
        return [
            EXCHANGE_MODEL.rows(
                make_lake_reader(self.warehouse, self.args.roles), self.args.names
            )
        ]

    def sql(self) -> list[DataFrame]:
        """Run Spark SQL on the lake tables with role-based masking."""
        register_masked_views(self.warehouse, self.args.roles)
        return [self.spark.sql(self.args.statement)]

    def run(self) -> list[DataFrame]:
        """Run a job by name. Jobs that write output leave the warehouse unchanged."""
        return self._jobs(self.args.job)

    def _jobs(self, *names: str) -> list[DataFrame]:
        return [self._call(JOBS[name]) for name in names]

    def _call(self, job: Callable[..., DataFrame]) -> DataFrame:
        """Run a job, passing the CLI options that its signature accepts."""
        job_params = inspect.signature(job).parameters
        options = {"now": self.args.now} if "now" in job_params else {}
        for name in vars(self.args).keys() & {"roles", "output_dir"}:
            if name in job_params:
                options[name] = getattr(self.args, name)
            elif getattr(self.args, name):
                raise ValueError(f"{job.__name__} takes no {name}")
        return job(self.spark, self.warehouse.root, **options)

    def _pages(self, reader: Callable[..., DataFrame], **options) -> DataFrame:
        path = self.args.pages or landing_path(self.warehouse.root)
        return reader(
            self.spark, path, self.args.layout, self.args.page_size, **options
        )

    def _page_stream(self) -> DataFrame:
        return self._pages(stream_pages, batch_bytes=self.args.batch_bytes)

    def _topics(self) -> Topics:
        args = self.args
        if args.kafka:
            return KafkaTopics(
                self.spark, args.kafka, args.topic_prefix, args.partitions
            )
        path = args.topics or get_topic_folder(self.spark, self.warehouse.root).path
        return TopicFolder(self.spark, path, args.topic_prefix, args.partitions)

    def _backups(self) -> Backups:
        return Backups(
            self.spark, self.args.backup_dir or f"{self.warehouse.root}/backups"
        )

    def _schedule(self) -> Schedule:
        return Schedule(self.args.continuous, self.stop_requested)
