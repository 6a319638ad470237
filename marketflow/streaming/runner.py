"""Start streaming queries, await their termination and stop them gracefully between batches."""

import threading
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketflow.errors import StreamFailedError
from marketflow.loads.pause import is_paused, raise_if_paused
from marketflow.reporting import logger, log_table
from marketflow.session import create_literal_df, with_settings
from marketflow.sources.warehouse import Warehouse

CHECKPOINTS_DIR = "_streams"
RUNNING = "RUNNING"
STOPPED = "STOPPED"
FAILED = "FAILED"

_RUN_STATES_DIR = "run_states"
_POLL_SECONDS = 0.05
_PAUSE_CHECK_SECONDS = 2
# Without this, even a tiny cached batch is written as one file per shuffle partition.
_BATCH_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

STATUS_COLUMNS = {
    "stream": "string",
    "state": "string",
    "last_batch": "bigint",
    "recent_input_rows": "bigint",
    "recent_busy_ms": "bigint",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: `availableNow` by default, or an interval of `every` seconds until `stop`."""

    every: float | None = None
    stop: threading.Event = field(default_factory=threading.Event)


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and its micro-batch handler.

    `write(batch, token)` gets the same idempotency token when a batch is replayed, and passes it
    to every table that it changes. `name` also names the checkpoint inside the warehouse, and
    `settings` are session settings that apply only to this stream.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class StreamRun:
    """The result of a run: each stream's `status` row, error if any, and batch processing time."""

    status: DataFrame
    failures: dict[str, Exception]
    busy_ms: dict[str, int]

    def raise_failures(self) -> None:
        """Raise `StreamFailedError` if any stream failed."""
        if self.failures:
            cause = next(iter(self.failures.values()))
            raise StreamFailedError(
                f"Failed streams: {', '.join(self.failures)}"
            ) from cause


def run_streams(
    warehouse: Warehouse, streams: Sequence[Stream], schedule: Schedule | None = None
) -> StreamRun:
    """Run streams concurrently until all terminate; a failed stream does not stop the others.

    Setting the schedule's stop event or pausing the warehouse stops each after its current batch.
    """
    schedule = schedule or Schedule()
    raise_if_paused(warehouse)
    queries: dict[str, StreamingQuery] = {}
    busy_ms = {stream.name: 0 for stream in streams}
    try:
        for stream in streams:
            _record_state(warehouse, stream.name, RUNNING)
            queries[stream.name] = _start_query(warehouse, stream, schedule, busy_ms)
        _await_queries(warehouse, list(queries.values()), schedule.stop)
    finally:
        for query in queries.values():
            _stop_between_batches(query)
        for name in busy_ms:
            succeeded = name in queries and not queries[name].exception()
            _record_state(warehouse, name, STOPPED if succeeded else FAILED)

    failures = {
        name: error for name, query in queries.items() if (error := query.exception())
    }
    for name, error in failures.items():
        logger.error("Stream %s failed: %s", name, error)
    rows = [_build_status_row(name, query) for name, query in queries.items()]
    log_table("Streams", STATUS_COLUMNS, rows)
    return StreamRun(
        create_literal_df(warehouse.spark, STATUS_COLUMNS, rows), failures, busy_ms
    )


def get_stream_state(warehouse: Warehouse, name: str) -> str | None:
    """Return the last persisted state, visible to any process. A killed stream stays RUNNING."""
    state_markers = warehouse.files.children(
        f"{warehouse.root}/{CHECKPOINTS_DIR}/{name}/{_RUN_STATES_DIR}"
    )
    return state_markers[-1].partition("-")[2] if state_markers else None


def get_checkpoint_status(warehouse: Warehouse) -> DataFrame:
    """Return each checkpointed stream's committed batch count and whether a batch is pending.

    A pending batch is either still running or was interrupted before it committed.
    """
    root = f"{warehouse.root}/{CHECKPOINTS_DIR}"

    def count_batches(folder: str) -> int:
        return max(
            (int(name) + 1 for name in warehouse.files.children(folder)), default=0
        )

    rows = []
    for name in warehouse.files.children(root):
        committed_count = count_batches(f"{root}/{name}/commits")
        rows.append(
            (
                name,
                committed_count,
                count_batches(f"{root}/{name}/offsets") > committed_count,
            )
        )
    columns = {
        "stream": "string",
        "finished_batches": "bigint",
        "batch_pending": "boolean",
    }
    return create_literal_df(warehouse.spark, columns, rows)


def _record_state(warehouse: Warehouse, name: str, state: str) -> None:
    folder = f"{warehouse.root}/{CHECKPOINTS_DIR}/{name}/{_RUN_STATES_DIR}"
    warehouse.files.make_folder(
        f"{folder}/{len(warehouse.files.children(folder)):08d}-{state}"
    )


def _start_query(
    warehouse: Warehouse, stream: Stream, schedule: Schedule, busy_ms: dict[str, int]
) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch ids but gets a new query id, which keeps tokens unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        start_time = time.monotonic()
        stream.write(batch, f"{query_id}-{batch_id}")
        busy_ms[stream.name] += int((time.monotonic() - start_time) * 1000)
        logger.info("Stream %s wrote batch %d", stream.name, batch_id)

    writer = stream.rows.writeStream.outputMode(stream.output_mode).foreachBatch(
        write_batch
    )
    if schedule.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(schedule.every * 1000)} milliseconds"
        )
    # A streaming query copies the session's settings at startup.
    with with_settings(
        stream.rows.sparkSession, _BATCH_SETTINGS | dict(stream.settings)
    ):
        return writer.start(
            checkpointLocation=f"{warehouse.root}/{CHECKPOINTS_DIR}/{stream.name}"
        )


def _await_queries(
    warehouse: Warehouse, queries: Sequence[StreamingQuery], stop_event: threading.Event
) -> None:
    next_pause_check = time.monotonic() + _PAUSE_CHECK_SECONDS
    while any(query.isActive for query in queries) and not stop_event.is_set():
        time.sleep(_POLL_SECONDS)
        if time.monotonic() >= next_pause_check:
            if is_paused(warehouse):
                return
            next_pause_check = time.monotonic() + _PAUSE_CHECK_SECONDS


def _stop_between_batches(query: StreamingQuery) -> None:
    """Stop `query` once the running batch has committed; `stop` alone would interrupt it."""

    def get_last_trigger_time() -> str | None:
        progress = query.lastProgress
        return None if progress is None else progress.timestamp

    if not query.isActive:
        return
    previous_trigger_time = get_last_trigger_time()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_trigger_time() == previous_trigger_time
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()


def _build_status_row(name: str, query: StreamingQuery) -> tuple:
    batches = [
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]
    return (
        name,
        "FAILED" if query.exception() else "FINISHED",
        max((progress.batchId for progress in batches), default=None),
        sum(progress.numInputRows for progress in batches),
        sum(progress.batchDuration for progress in batches),
    )
