"""Skew-resistant running aggregates over time-ordered rows.

A window partitioned by market puts the busiest market into a single task. Here each key's timeline
is split into fixed-length slices, spreading a hot key across many window partitions. Running values
are computed within each slice, then merged with pre-aggregated results from the other slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.times import HOUR_MICROS
from marketflow.session import union_all

# Supported aggregate functions, mapped to the SQL that merges two partial results.
_MERGE_EXPRESSIONS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_RANGE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

_Aggregates = Mapping[str, tuple[str, str]]


@dataclass(frozen=True)
class Timeline:
    """Running aggregates over rows partitioned by `key` and ordered by `time`.

    Specify each aggregate as `name=(function, expression)`, using "sum", "max" or "min". Aggregates
    ignore nulls and return null if there are no values. For a struct whose first field is the time,
    "max" over preceding rows acts as `lag`, and "min" over following rows acts as `lead`.
    """

    sliced: DataFrame
    key: Sequence[str]
    time: str

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], time: str, span: int = HOUR_MICROS
    ) -> Self:
        """Slice `df` by a timestamp or integer column, every `span` microseconds or units."""
        numeric_time = (
            f"unix_micros({time})" if dict(df.dtypes)[time] == "timestamp" else time
        )
        slice_key = f"struct({', '.join(key)}, {numeric_time} div {span} AS _number)"
        return cls(df.selectExpr("*", f"{slice_key} AS _slice"), key, time)

    @property
    def rows(self) -> DataFrame:
        """The input rows with all aggregate columns added so far."""
        return self.sliced.drop("_slice")

    def with_earlier(self, **aggregates: tuple[str, str]) -> Self:
        """Add aggregates over preceding rows. Times must be unique within each key."""
        return self._with_running(aggregates, "ASC", _PRECEDING_ROWS_FRAME)

    def with_later(self, **aggregates: tuple[str, str]) -> Self:
        """Add aggregates over following rows. Times must be unique within each key."""
        return self._with_running(aggregates, "DESC", _PRECEDING_ROWS_FRAME)

    def with_all_so_far(self, **aggregates: tuple[str, str]) -> Self:
        """Add cumulative aggregates per key, including the current row and any ties on time."""
        return self._with_running(aggregates, "ASC", _CUMULATIVE_RANGE_FRAME)

    def _with_running(
        self, aggregates: _Aggregates, direction: str, frame: str
    ) -> Self:
        window = f"PARTITION BY _slice ORDER BY {self.time} {direction} {frame}"
        partials = [
            f"{f}({v}) OVER ({window}) AS {name}" for name, (f, v) in aggregates.items()
        ]
        merge_exprs = [
            f"{_MERGE_EXPRESSIONS[function].format(name, f'_carried_{name}')} AS {name}"
            for name, (function, _) in aggregates.items()
        ]
        carryover = self._from_other_slices(aggregates, direction)
        joined = self.sliced.selectExpr("*", *partials).join(
            carryover, "_slice", "left"
        )
        return replace(
            self, sliced=joined.selectExpr(*self.sliced.columns, *merge_exprs)
        )

    def _from_other_slices(self, aggregates: _Aggregates, direction: str) -> DataFrame:
        """For each slice, aggregate the same key's preceding slices in `direction` order."""
        key = ", ".join(f"_slice.{name}" for name in self.key)
        window = f"PARTITION BY {key} ORDER BY _slice._number {direction} {_PRECEDING_ROWS_FRAME}"
        totals = [
            F.expr(f"{f}({expr}) AS {name}") for name, (f, expr) in aggregates.items()
        ]
        running = [
            f"{f}({n}) OVER ({window}) AS _carried_{n}"
            for n, (f, _) in aggregates.items()
        ]
        return self.sliced.groupBy("_slice").agg(*totals).selectExpr("_slice", *running)


def aggregate_as_of(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    row_time: str,
    event_time: str,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add aggregates over events with the same key at or before each row's time.

    Rows and events are unioned into one timeline, so the cost scales with their combined count
    rather than the number of row-event pairs. Events with a null time are ignored.
    """
    input_cols = {name: f"_event_{name}" for name in aggregates}
    event_rows = events.filter(f"{event_time} IS NOT NULL").selectExpr(
        *key,
        f"{event_time} AS _time",
        *(f"{expr} AS {input_cols[name]}" for name, (_, expr) in aggregates.items()),
    )
    query_rows = df.selectExpr("*", f"{row_time} AS _time", "true AS _is_row")
    timeline = Timeline.of(union_all([query_rows, event_rows]), key, "_time")
    running = {
        name: (function, input_cols[name]) for name, (function, _) in aggregates.items()
    }
    aggregated = timeline.with_all_so_far(**running).rows.filter("_is_row")
    return aggregated.selectExpr(*df.columns, *aggregates)
