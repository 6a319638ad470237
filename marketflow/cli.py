"""Command-line interface: argument parsing, output and exit codes."""

import argparse
import inspect
import logging
import signal
import sys
import threading
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketflow.commands import Commands
from marketflow.endpoints import TOPIC_PREFIX
from marketflow.errors import MarketflowError
from marketflow.jobs import JOBS
from marketflow.maintenance.log_upkeep import RETENTION_DAYS
from marketflow.reporting import logger
from marketflow.session import build_session, cached
from marketflow.sources.pages import LAYOUTS
from marketflow.sources.topics import PARTITIONS_PER_TOPIC, FlushLimits
from marketflow.sources.warehouse import Warehouse

SUCCESS, CHECK_FAILED, ERROR = 0, 1, 2
ALIASES = {"stop": ["pause"], "start": ["resume"], "lake-status": ["stream-status"]}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 if a check failed, 2 on an error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    try:
        warehouse = Warehouse(spark, args.warehouse)
        results = args.command(
            Commands(spark, warehouse, args, _install_stop_handlers(args))
        )
        return max(
            (_show_result(result, args.show) for result in results or ()),
            default=SUCCESS,
        )
    except (MarketflowError, AnalysisException, ValueError) as error:
        print(f"marketflow: {error}", file=sys.stderr)
        return ERROR


def _install_stop_handlers(args: argparse.Namespace) -> threading.Event:
    """Return an event that SIGINT or SIGTERM sets to shut down a continuous run gracefully."""
    stop_event = threading.Event()
    if getattr(args, "continuous", None) is not None:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _show_result(result_df: DataFrame, max_rows: int) -> int:
    if "check_id" not in result_df.columns:
        result_df.show(max_rows, truncate=False)
        return SUCCESS
    with cached(result_df):
        result_df.show(result_df.count(), truncate=False)
        return (
            SUCCESS if result_df.filter("status = 'FAIL'").isEmpty() else CHECK_FAILED
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each public method of `Commands`."""
    parser = argparse.ArgumentParser(prog="marketflow")
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show", type=int, default=100, help="rows to print (default 100)"
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="act as of this time",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for attr_name, method in vars(Commands).items():
        if inspect.isfunction(method) and not attr_name.startswith("_"):
            name = attr_name.replace("_", "-")
            help_kwargs = {"help": method.__doc__, "description": method.__doc__}
            subparser = subparsers.add_parser(
                name, aliases=ALIASES.get(name, []), **help_kwargs
            )
            subparser.set_defaults(command=method)

    def add_arg(commands: str, name: str, text: str, **kwargs) -> None:
        for command in commands.split():
            subparsers.choices[command].add_argument(name, help=text, **kwargs)

    load_cmds = "ingest stream produce connect follow"
    add_arg(load_cmds, "endpoints", "endpoint names; all by default", nargs="*")
    add_arg(
        "ingest stream produce", "--pages", "the landed pages, if not in the warehouse"
    )
    add_arg(
        "ingest stream produce",
        "--layout",
        "how they lie",
        choices=LAYOUTS,
        default=LAYOUTS[0],
    )
    add_arg(
        "ingest stream produce",
        "--page-size",
        "the page size of raw responses",
        type=int,
    )
    add_arg(
        "ingest stream produce",
        "--batch-bytes",
        "bytes of new files in a batch",
        type=int,
    )
    add_arg(
        f"{load_cmds} monitor",
        "--continuous",
        "keep running, with a batch every so many seconds",
        nargs="?",
        type=float,
        const=FlushLimits.seconds,
        metavar="SECONDS",
    )
    topic_cmds = "produce connect follow monitor topic-status progress"
    add_arg(topic_cmds, "--topics", "the topic folder, if not in the warehouse")
    add_arg(
        topic_cmds, "--kafka", "bootstrap servers, to use Kafka instead of a folder"
    )
    add_arg(
        topic_cmds,
        "--topic-prefix",
        "what topic names start with",
        default=TOPIC_PREFIX,
    )
    add_arg(
        topic_cmds,
        "--partitions",
        "partitions per topic",
        type=int,
        default=PARTITIONS_PER_TOPIC,
    )
    add_arg(
        "connect",
        "--flush-records",
        "messages a batch",
        type=int,
        default=FlushLimits.records,
    )
    add_arg(
        "connect", "--flush-bytes", "bytes a batch", type=int, default=FlushLimits.bytes
    )

    kv_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    add_arg("drop", "--yes", "confirm the drop", action="store_true")
    add_arg(
        "clean", "days", "days to keep", nargs="?", type=int, default=RETENTION_DAYS
    )
    add_arg(
        "backup backups restore",
        "--backup-dir",
        "the backups' folder, if not in the warehouse",
    )
    add_arg("restore", "name", "the backup's name")
    add_arg("rows compact export-table import-table", "table", "the table's name")
    add_arg("export-table import-table", "format", "the Spark data source")
    add_arg(
        "export-table import-table",
        "--option",
        "an option of the data source",
        **kv_kwargs,
    )

    add_arg("ask", "question", "a verified query's name or question")
    add_arg("metrics facts", "names", "names or synonyms from the model", nargs="+")
    add_arg("metrics", "--by", "dimensions to group by", nargs="+", default=[])
    add_arg("metrics", "--where", "a dimension and the value to keep", **kv_kwargs)
    add_arg("sql", "statement", "the query")
    role_kwargs = {"action": "append", "default": [], "dest": "roles"}
    add_arg(
        "ask metrics facts sql rows run",
        "--role",
        "a role of the reader; none is public",
        **role_kwargs,
    )
    add_arg("run", "job", ", ".join(JOBS), choices=JOBS, metavar="JOB")
    add_arg("run", "--output-dir", "where the job writes its tables")
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
