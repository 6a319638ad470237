"""A semantic model: named facts, dimensions and metrics over tables with many-to-one relationships.

A metric is always aggregated over its own table, and dimensions come only from that table and its
ancestors. This prevents double counting from join fan-out. Orphan rows get null parent dimensions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from marketflow.errors import SemanticError
from marketflow.operators.joins import lookup_join
from marketflow.session import union_all

# Reads a logical table by name, returning one row per key.
TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship where `foreign_key` in `child` references the key of `parent`."""

    name: str
    child: str
    foreign_key: str
    parent: str


@dataclass(frozen=True)
class Element:
    """A business name for a `sql` expression over `table`, defaulting to the column `name`."""

    table: str
    name: str
    sql: str | None = None
    synonyms: Sequence[str] = ()

    @property
    def kind(self) -> str:
        """The element type: "fact", "dimension" or "metric"."""
        return type(self).__name__.lower()

    @property
    def value(self) -> str:
        """The row-level SQL expression."""
        return self.sql or self.name

    @property
    def definition(self) -> str:
        """The element's full SQL definition."""
        return self.value


class Fact(Element):
    """A row-level numeric value."""


class Dimension(Element):
    """An attribute to group or filter by."""


@dataclass(frozen=True)
class Metric(Element):
    """The "sum", "avg" or "count" of the non-null values of an expression."""

    function: str = "sum"

    @property
    def definition(self) -> str:
        return f"{self.function}({self.value})"

    @property
    def parts(self) -> dict[str, str]:
        """SQL for the metric's additive partial aggregates, keyed by column alias."""
        functions = ("sum", "count") if self.function == "avg" else (self.function,)
        return {
            f"_{function}_{self.name}": f"{function}({self.value})"
            for function in functions
        }

    @property
    def from_parts(self) -> str:
        """SQL that merges the partial aggregates in `parts` into the final metric."""
        sum_sql = f"sum(_sum_{self.name})"
        count_sql = f"sum(_count_{self.name})"
        avg_sql = f"try_divide({sum_sql}, {count_sql})"
        return {"sum": sum_sql, "count": f"coalesce({count_sql}, 0)", "avg": avg_sql}[
            self.function
        ]


@dataclass(frozen=True)
class SemanticModel:
    """Logical tables with their primary `keys` and elements. Each table has at most one parent."""

    keys: Mapping[str, str]
    relationships: Sequence[Relationship]
    elements: Sequence[Element]

    def extended(self, *elements: Element) -> Self:
        """Return a copy of this model with `elements` added."""
        return replace(self, elements=(*self.elements, *elements))

    def resolve(self, name: str, *kinds: type[Element]) -> Element:
        """Look up an element by name or synonym, ignoring case and treating underscores as spaces.

        Names take precedence over synonyms.
        """
        normalized_name = _normalize_name(name)
        candidates = [e for e in self.elements if isinstance(e, kinds or Element)]
        matches = [
            e for e in candidates if _normalize_name(e.name) == normalized_name
        ] or [
            e for e in candidates if normalized_name in map(_normalize_name, e.synonyms)
        ]
        if not matches:
            raise SemanticError(
                f"{name!r} is none of {', '.join(e.name for e in candidates)}"
            )
        if len(matches) > 1:
            raise SemanticError(
                f"{name!r} is ambiguous: {', '.join(e.name for e in matches)}"
            )
        return matches[0]

    def rows(self, reader: TableReader, names: Sequence[str]) -> DataFrame:
        """Select the named facts and dimensions at the finest grain among their tables."""
        elements = self._resolve_all(names, Fact, Dimension)
        table = max(
            (element.table for element in elements), key=lambda t: len(self._lineage(t))
        )
        self._require_reachable(table, elements)
        return self._attributes(reader, table, elements).selectExpr(
            *(e.name for e in elements)
        )

    def aggregate(
        self,
        reader: TableReader,
        metrics: Sequence[str],
        by: Sequence[str] = (),
        where: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Aggregate metrics by dimensions, applying `where` as null-safe equality filters."""
        measures = self._resolve_all(metrics, Metric)
        group_dims = self._resolve_all(by, Dimension)
        if not measures:
            raise SemanticError("A request needs at least one metric")
        all_dims = self._resolve_all([*by, *(where or ())], Dimension)
        partials = union_all(
            self._partial_sums(
                reader, table, [m for m in measures if m.table == table], all_dims
            )
            for table in dict.fromkeys(measure.table for measure in measures)
        )
        for name, value in (where or {}).items():
            partials = partials.filter(
                col(self.resolve(name, Dimension).name).eqNullSafe(value)
            )
        final_aggs = [
            expr(f"{measure.from_parts} AS {measure.name}") for measure in measures
        ]
        return partials.groupBy(*(dim.name for dim in group_dims)).agg(*final_aggs)

    def _partial_sums(
        self,
        reader: TableReader,
        table: str,
        metrics: Sequence[Metric],
        by: Sequence[Element],
    ) -> DataFrame:
        """Pre-aggregate `table` before joining its parents to avoid skew from hot join keys."""
        self._require_reachable(table, by)
        group_keys = [expr(column) for column in self._own_columns(table, by)]
        aggs = [
            expr(f"{sql} AS {name}") for m in metrics for name, sql in m.parts.items()
        ]
        return self._with_parents(
            reader, reader(table).groupBy(*group_keys).agg(*aggs), table, by
        )

    def _attributes(
        self,
        reader: TableReader,
        table: str,
        elements: Sequence[Element],
        *extra_exprs: str,
    ) -> DataFrame:
        projected_df = reader(table).selectExpr(
            *extra_exprs, *self._own_columns(table, elements)
        )
        return self._with_parents(reader, projected_df, table, elements)

    def _own_columns(self, table: str, elements: Sequence[Element]) -> list[str]:
        """Return SQL for the table's own elements, plus its foreign key if a join is needed."""
        columns = [f"{e.value} AS {e.name}" for e in elements if e.table == table]
        if len(columns) < len(elements):
            relationship = self._link(table)
            columns.append(f"{relationship.foreign_key} AS _{relationship.parent}_key")
        return columns

    def _with_parents(
        self,
        reader: TableReader,
        df: DataFrame,
        table: str,
        elements: Sequence[Element],
    ) -> DataFrame:
        inherited = [element for element in elements if element.table != table]
        if not inherited:
            return df
        parent = self._link(table).parent
        join_key = f"_{parent}_key"
        parent_df = self._attributes(
            reader, parent, inherited, f"{self.keys[parent]} AS {join_key}"
        )
        return lookup_join(df, parent_df, [join_key]).drop(join_key)

    def _resolve_all(self, names: Sequence[str], *kinds: type[Element]) -> list:
        resolved = (self.resolve(name, *kinds) for name in names)
        return list({element.name: element for element in resolved}.values())

    def _link(self, table: str) -> Relationship | None:
        return next((rel for rel in self.relationships if rel.child == table), None)

    def _lineage(self, table: str) -> list[str]:
        relationship = self._link(table)
        return [table, *self._lineage(relationship.parent)] if relationship else [table]

    def _require_reachable(self, table: str, elements: Sequence[Element]) -> None:
        for element in elements:
            if element.table not in self._lineage(table):
                raise SemanticError(
                    f"{element.name} belongs to {element.table}; splitting {table} by it "
                    "would count rows more than once"
                )


def _normalize_name(name: str) -> str:
    return " ".join(name.casefold().replace("_", " ").split())
