"""Summary reports logged when a job finishes.

Reports go to the `marketflow.reports` logger, or to stderr if logging is not configured.
"""

import logging
import sys
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

logger = logging.getLogger("marketflow")
_report_logger = logger.getChild("reports")
_report_logger.setLevel(logging.INFO)


def log_summary(title: str, summary: DataFrame) -> None:
    """Collect and log a small summary DataFrame, such as one row per endpoint or table."""
    log_table(title, summary.columns, summary.collect())


def log_table(title: str, columns: Iterable[str], rows: Iterable[Sequence]) -> None:
    """Log rows as an aligned table."""
    cells = [list(columns), *([str(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    text = "\n".join(
        [title, *("  ".join(map(str.ljust, row, widths)).rstrip() for row in cells)]
    )
    if _report_logger.hasHandlers():
        _report_logger.info("%s", text)
    else:
        print(text, file=sys.stderr)


def log_endpoint_summary(
    title: str,
    pulls: DataFrame,
    count_columns: Sequence[str],
    durations_ms: Mapping[str, int],
) -> None:
    """Log pull count, error count, `count_columns` sums and duration per endpoint and in total.

    Endpoints run concurrently, so the TOTAL row reports the maximum duration.
    """
    totals = pulls.groupBy("endpoint").agg(
        expr("count(*) AS pulls"),
        expr("count_if(lower(status) = 'error') AS errors"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    by_endpoint = {endpoint: counts for endpoint, *counts in totals.collect()}
    zeros = [0] * (len(totals.columns) - 1)
    rows = [
        (name, *by_endpoint.get(name, zeros), ms)
        for name, ms in sorted(durations_ms.items())
    ]
    _, *counts, durations = zip(*rows)
    total_row = ("TOTAL", *map(sum, counts), max(durations))
    log_table(title, [*totals.columns, "time_ms"], [*rows, total_row])
