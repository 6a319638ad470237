"""Parse JSON records into typed columns and report missing or invalid fields."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketflow.functions.json_values import (
    STRING,
    JsonMember,
    ValueType,
    extract_json_member,
    parse_json_value,
)


@dataclass(frozen=True)
class Field:
    """A source record field and its parsing rules.

    `default` is a SQL expression used when the field is absent; an explicit null stays null. A
    `lenient` field silently converts unparseable values to null. `null_if` lists strings to store
    as null.
    """

    name: str
    type: ValueType = STRING
    required: bool = False
    default: str | None = None
    lenient: bool = False
    null_if: tuple[str, ...] = ()


def parse_fields(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the struct fields produced by `typed_record_sql` as columns.

    Uses a generator because filtering on a projection would parse the JSON again.
    """
    return records.selectExpr("*", f"inline(array({typed_record_sql(fields)}))")


def typed_record_sql(fields: Sequence[Field], *extra_exprs: str) -> str:
    """Build SQL for a struct of `extra_exprs` and the fields parsed from the JSON string `record`.

    The struct also contains `is_json`, `missing` (required fields with no value) and `unreadable`
    (fields that failed to parse). The last two are comma-separated names, or '' for a valid record.
    """
    fields_ddl = ", ".join(f"{field.name}: {field.type.raw_type}" for field in fields)
    raw_struct = parse_json_value("record", f"struct<{fields_ddl}>")
    typed_fields = ", ".join(
        f"{_typed_field_sql(field)} AS {field.name}" for field in fields
    )
    output_exprs = [
        *extra_exprs,
        *(f"{_null_if_blank_sql(field)} AS {field.name}" for field in fields),
        "typed.raw IS NOT NULL AS is_json",
        f"{_null_field_names_sql([f for f in fields if f.required], 'IS NULL')} AS missing",
        f"{_null_field_names_sql([f for f in fields if not f.lenient], 'IS NOT NULL')} AS unreadable",
    ]
    # Bind intermediate results with lambdas. As projections, the steps would be fused into one
    # generated method that is too large for the JVM to compile.
    typed_array = (
        f"transform(array({raw_struct}), raw -> struct(raw AS raw, {typed_fields}))"
    )
    return f"transform({typed_array}, typed -> struct({', '.join(output_exprs)}))[0]"


def _typed_field_sql(field: Field) -> str:
    member = JsonMember(f"raw.{field.name}", extract_json_member("record", field.name))
    value = field.type.read(member)
    if field.default is None:
        return value
    return f"coalesce({value}, if({member.as_variant} IS NULL, {field.default}, NULL))"


def _null_if_blank_sql(field: Field) -> str:
    value = f"typed.{field.name}"
    null_markers = ", ".join(f"'{marker}'" for marker in field.null_if)
    return f"if({value} IN ({null_markers}), NULL, {value})" if null_markers else value


def _null_field_names_sql(fields: Sequence[Field], raw_predicate: str) -> str:
    """Build SQL listing the fields that parsed to null and whose raw value meets `raw_predicate`."""
    name_exprs = [
        f"if(typed.{name} IS NULL AND string(typed.raw.{name}) {raw_predicate}, '{name}', NULL)"
        for name in (field.name for field in fields)
    ]
    return f"concat_ws(',', {', '.join(name_exprs)})" if name_exprs else "''"
