"""Test JSON parsing and validation for each value type. The malformed inputs are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from marketflow.functions.json_values import (
    ANY_JSON,
    BOOLEAN,
    DOUBLE,
    INTEGER,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    decimal,
)
from marketflow.loads.page_audits import read_api_pages
from marketflow.operators.records import Field, parse_fields
from marketflow.session import create_literal_df
from tests.support import make_data_dir, make_page, collect_rows, values

UNREADABLE = None

CASES = {
    "text": (
        STRING,
        {
            '""': "",
            '"7"': "7",
            '"true"': "true",
            '"{\\"a\\": 1}"': '{"a": 1}',
            '"\\ud83d\\ude00\\n"': "😀\n",
            **dict.fromkeys(
                ["7", "-1.5e300", "1e999", "true", "[]", '{"a": 1}'], UNREADABLE
            ),
        },
    ),
    "price": (
        decimal(10, 4),
        {
            "0.12345": Decimal("0.1235"),
            '" -0.00005 "': Decimal("-0.0001"),
            "0.12344999999999999999": Decimal("0.1234"),
            '"999999.99994"': Decimal("999999.9999"),
            "1e2": Decimal(100),
            **dict.fromkeys(
                ['"1e-1000"', "1e-999999999", '"0e99999"', '"4e-5"'], Decimal(0)
            ),
            **dict.fromkeys(['"1e999999999"', "1e1000"], UNREADABLE),
            **dict.fromkeys(
                ['"999999.99995"', '""', '"."', '"1.2.3"', '"１"', "true"], UNREADABLE
            ),
        },
    ),
    "quantity": (
        decimal(20, 2),
        {"123456789012345678.25": Decimal("123456789012345678.25")},
    ),
    "integer": (
        INTEGER,
        {"2.5": 3, "-2.5": -3, '"2147483647.4"': 2**31 - 1, "2147483647.5": UNREADABLE},
    ),
    "double": (
        DOUBLE,
        {
            '" 0.123456789 "': 0.123456789,
            "1E-7": 1e-7,
            '"1e-1000"': 0.0,
            **dict.fromkeys(['"1.0d"', '"NaN"', '"1_000"', '"\\t1"'], UNREADABLE),
            **dict.fromkeys(['"1e999"', "1e999"], UNREADABLE),
        },
    ),
    "time": (
        TIMESTAMP,
        {
            '"2024-02-29T23:30:00.000001-01:00"': datetime(
                2024, 3, 1, 0, 30, 0, 1, UTC
            ),
            '"2025-03-31T10:15+0100"': datetime(2025, 3, 31, 9, 15, tzinfo=UTC),
            '"20250331T090000Z"': datetime(2025, 3, 31, 9, tzinfo=UTC),
            '"20250331T0900-01"': datetime(2025, 3, 31, 10, tzinfo=UTC),
            '"2025-03-31T09:00:00,5Z"': datetime(2025, 3, 31, 9, 0, 0, 500_000, UTC),
            '"2025-0331T09:0000Z"': UNREADABLE,
            **dict.fromkeys(
                ['"2025-02-29T00:00:00Z"', '"2025-03-31T09:00:00"', '"2025"', "17"],
                UNREADABLE,
            ),
        },
    ),
    "boolean": (BOOLEAN, {"false": False, '"true"': UNREADABLE, "1": UNREADABLE}),
    "list": (
        STRING_ARRAY,
        {
            "[]": [],
            '["a", null, "a"]': ["a", None, "a"],
            **dict.fromkeys(['["a", 1]', '"[]"'], UNREADABLE),
        },
    ),
    "any": (ANY_JSON, {'"x"': '"x"', "null": "null", '{"a": [1]}': '{"a":[1]}'}),
}


def read(spark, records, field):
    raw_df = create_literal_df(
        spark, {"record": "string"}, [(record,) for record in records]
    )
    return collect_rows(parse_fields(raw_df, [field]))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CASES)
def test_values_are_parsed_or_flagged_unreadable(spark, configure, kind, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    value_type, expected = CASES[kind]
    rows = read(
        spark, [f'{{"x": {text}}}' for text in expected], Field("x", value_type)
    )
    assert dict(zip(expected, (row["x"] for row in rows))) == expected
    assert [row["unreadable"] == "x" for row in rows] == [
        v is None for v in expected.values()
    ]


def test_default_applies_to_missing_field_but_not_explicit_null(spark):
    records = ["{}", '{"X": "a", "inner": {"x": "b"}}', '{"x": null}', '{"x": ""}']
    rows = read(spark, records, Field("x", required=True, default="'-'"))
    assert [(r["x"], r["missing"]) for r in rows] == [
        ("-", ""),
        ("-", ""),
        (None, "x"),
        ("", ""),
    ]


def test_is_json_requires_single_well_formed_object(spark):
    valid = ["{}", ' \n{"x": "a"}\t', '{"x": "a", "x": "b"}', '{"corrupt": "a"}']
    invalid = [
        None,
        "",
        "null",
        '""',
        "[{}]",
        "{} x",
        "{},{}",
        "{}]}",
        "{},{}]}",
        '{"x": "a"',
    ]
    invalid += [
        "{'x': 1}",
        '{"y": NaN}',
        '{"y": 01}',
        '{"x": "a",}',
        '{"y": "\t"}',
        '{"y": [1}',
    ]
    injections = [
        ',null],"intact":true} x',
        ",null]}} x",
        ',null],"y":[1',
        ',null]},"y":{"z":[1',
    ]
    invalid += ['{"x": "a"}' + suffix for suffix in injections] + [
        '1]},"frame":{"y":[{"x": "a"}'
    ]
    rows = read(spark, valid + invalid, Field("x"))
    assert [row["record"] for row in rows if row["is_json"]] == valid
    assert rows[2]["x"] == "b"


def test_page_parsing_preserves_precision_and_rejects_string_encoded_records(
    spark, tmp_path
):
    pages = [
        make_page(1, "trades", '{"trades": [{"count_fp": 123456789012345678.25}]}'),
        make_page(2, "trades", {"trades": ['{"trade_id": "T"}']}),
        make_page(3, "trades", {"trades": [{"note": "{fine"}]}),
    ]
    records_df = read_api_pages(spark, make_data_dir(tmp_path, api_pages=pages))
    expected = [(1, '{"count_fp":123456789012345678.25}'), (3, '{"note":"{fine"}')]
    assert values(records_df, "run_id", "record_json") == expected
