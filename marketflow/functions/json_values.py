"""SQL expressions for strict JSON parsing. Invalid values yield null instead of raising an error.

`from_json` extracts members as strings quickly, but cannot then distinguish a missing member from
a null one, or the number 7 from the string "7". Ingestion treats these differently, so ambiguous
members are reparsed as variants, which preserve the JSON type.
"""

import secrets
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)
_WRAPPER_KEY = secrets.token_hex(8)
_MAYBE_NON_STRING_PATTERN = r'^(?:[\[{"]|(?:true|false|-?\d[-+.\dE]*)\z)'
_DECIMAL_PATTERN = r"^ *[+-]?[\d.]+(?:[eE][+-]?\d+)? *\z"
_STANDARD_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
# Also accept ISO 8601 timestamps without separators, without seconds, or with a decimal comma.
_SECONDS_PATTERN = r"\d\d(?:[.,]\d+)?"
_ISO_TIMESTAMP_PATTERN = rf"^(?:\d{{4}}-\d\d-\d\dT\d\d:\d\d(?::{_SECONDS_PATTERN})?|\d{{8}}T\d{{4}}(?:{_SECONDS_PATTERN})?)"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_STRING_ARRAY_TYPES = ("ARRAY<STRING>", "ARRAY<VOID>")


def parse_json_value(json_expr: str, sql_type: str, exact_numbers: bool = False) -> str:
    """Parse `json_expr` as `sql_type`; null unless it is exactly one JSON value of that type.

    Spark's parsers ignore trailing content after the first value, so the input is embedded in a
    wrapper object that must parse with exactly its two keys. The keys are random, so input that
    escapes the wrapper cannot forge them. `from_json` converts numbers via double; set
    `exact_numbers` to preserve precision with the slower variant parser.
    """
    value_key = f"a{_WRAPPER_KEY}"
    sentinel_key = f"z{_WRAPPER_KEY}"
    wrapped = f"""concat('{{"frame":{{"{value_key}":[', {json_expr}, ',null],"{sentinel_key}":[]}}}}')"""
    wrapper_schema = f"'struct<frame: map<string, array<{sql_type}>>, corrupt: string>'"
    parsed = f"from_json({wrapped}, {wrapper_schema}, {_STRICT_JSON_OPTIONS})"
    if exact_numbers:
        parsed = f"try_variant_get(try_parse_json({wrapped}), '$', {wrapper_schema})"
    is_valid = (
        "parsed.corrupt IS NULL AND size(parsed.frame) = 2"
        f" AND size(parsed.frame.{value_key}) = 2 AND size(parsed.frame.{sentinel_key}) = 0"
    )
    return f"transform(array({parsed}), parsed -> if({is_valid}, parsed.frame.{value_key}[0], NULL))[0]"


def extract_json_member(json_expr: str, name: str) -> str:
    """Extract a top-level member of a JSON object as a variant; null only if it is missing."""
    return f"from_json({json_expr}, '{name} variant').{name}"


def variant_string(variant: str, path: str = "$") -> str:
    """Extract the JSON string at `path`. The cast to binary rejects all other JSON types."""
    return f"string(try_variant_get({variant}, '{path}', 'binary'))"


def variant_array(variant: str, path: str = "$") -> str:
    """Extract the array at `path`: empty if null or missing, null if it is not an array."""
    return _variant_collection(variant, path, "array<variant>", "array()")


def variant_entries(variant: str, path: str = "$") -> str:
    """Extract (key, value) pairs from the object at `path`, handling nulls like `variant_array`."""
    return f"map_entries({_variant_collection(variant, path, 'map<string, variant>', 'map()')})"


def _variant_collection(variant: str, path: str, sql_type: str, empty_expr: str) -> str:
    fallback = f"if(try_variant_get({variant}, '{path}', 'string') IS NULL, {empty_expr}, NULL)"
    return f"coalesce(try_variant_get({variant}, '{path}', '{sql_type}'), {fallback})"


class JsonMember(NamedTuple):
    """SQL expressions for a member's extracted value and for reparsing it as a variant."""

    raw: str
    as_variant: str


@dataclass(frozen=True)
class ValueType:
    """A JSON-to-SQL type mapping: `read` converts a member from `raw_type` to `sql_type`."""

    sql_type: str
    raw_type: str
    read: Callable[[JsonMember], str]


def _parse_string(member: JsonMember) -> str:
    is_ambiguous = f"{member.raw} RLIKE r'{_MAYBE_NON_STRING_PATTERN}'"
    return f"if({is_ambiguous}, {variant_string(member.as_variant)}, {member.raw})"


def _parse_number(expr: str, sql_type: str) -> str:
    return f"try_cast(regexp_extract({expr}, r'{_DECIMAL_PATTERN}', 0) AS {sql_type})"


def _parse_finite_double(member: JsonMember) -> str:
    is_infinite = f"abs(try_cast({member.raw} AS double)) = double('inf')"
    return f"if({is_infinite}, NULL, {_parse_number(member.raw, 'double')})"


def _parse_decimal(member: JsonMember, precision: int, scale: int) -> str:
    """Parse a decimal, reparsing at full precision if the value is long or needs rounding.

    Values far outside the column's range skip rounding, which would hang the task for 1e-999999999.
    """
    sql_type = f"decimal({precision},{scale})"
    can_cast_directly = rf"{member.raw} RLIKE r'^-?\d{{1,9}}(?:\.\d{{0,{scale}}})?\z'"
    magnitude = f"abs({_parse_number(member.raw, 'double')})"
    rounded = _parse_number(f"string({member.as_variant})", sql_type)
    exact = (
        f"CASE WHEN {magnitude} < 1e-{scale + 1} THEN cast(0 AS {sql_type})"
        f" WHEN {magnitude} <= 1e{precision} THEN {rounded} END"
    )
    return (
        f"CASE {can_cast_directly} WHEN true THEN try_cast({member.raw} AS {sql_type})"
        f" WHEN false THEN {exact} END"
    )


def _parse_rounded_int(member: JsonMember) -> str:
    return f"try_cast({_parse_decimal(member, 10, 0)} AS int)"


def _time(member: JsonMember) -> str:
    raw = member.raw
    prefix_pattern = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?"
    extended_iso = f"regexp_replace(replace({raw}, ',', '.'), r'{prefix_pattern}', '$1-$2-$3T$4:$5:')"
    normalized = (
        f"CASE WHEN {raw} RLIKE r'{_STANDARD_TIMESTAMP_PATTERN}{_TIMEZONE_PATTERN}' THEN {raw}"
        f" WHEN {raw} RLIKE r'{_ISO_TIMESTAMP_PATTERN}{_TIMEZONE_PATTERN}'"
        f" THEN regexp_replace({extended_iso}, ':(?=[Z+-])', ':00') END"
    )
    return f"try_cast({normalized} AS timestamp)"


def _parse_boolean(member: JsonMember) -> str:
    return (
        f"if(schema_of_variant({member.raw}) = 'BOOLEAN', boolean({member.raw}), NULL)"
    )


def _parse_string_array(member: JsonMember) -> str:
    is_string_array = f"schema_of_variant({member.raw}) IN {_STRING_ARRAY_TYPES}"
    return f"if({is_string_array}, cast({member.raw} AS array<string>), NULL)"


def decimal(precision: int, scale: int) -> ValueType:
    """Return a decimal `ValueType` that accepts JSON numbers and numeric strings.

    Values are rounded half away from zero. Out-of-range values become null.
    """
    sql_type = f"decimal({precision},{scale})"
    return ValueType(
        sql_type, "string", lambda member: _parse_decimal(member, precision, scale)
    )


STRING = ValueType("string", "string", _parse_string)
INTEGER = ValueType("int", "string", _parse_rounded_int)
DOUBLE = ValueType("double", "string", _parse_finite_double)
TIMESTAMP = ValueType("timestamp", "string", _time)
BOOLEAN = ValueType("boolean", "variant", _parse_boolean)
STRING_ARRAY = ValueType("array<string>", "variant", _parse_string_array)
STRING_ARRAY_AS_JSON = ValueType(
    "string", "variant", lambda member: f"to_json({_parse_string_array(member)})"
)
ANY_JSON = ValueType("string", "variant", lambda member: f"to_json({member.raw})")
