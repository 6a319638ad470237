"""Helpers for building small test tables and comparing results."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from marketflow.schemas import MAIN_LAKE_TABLES, STORE_TABLES
from marketflow.sources.pages import PAGE_COLUMNS
from marketflow.sources.topics import MESSAGE_COLUMNS
from marketflow.sql_forms import get_sql_form

NOW = datetime(2025, 3, 31, 12, tzinfo=UTC)

INPUT_TABLES = {
    "api_pages": PAGE_COLUMNS,
    "topic_records": MESSAGE_COLUMNS,
    **{spec.name: spec.columns for spec in (*STORE_TABLES, *MAIN_LAKE_TABLES)},
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def ago(**duration):
    return NOW - timedelta(**duration)


def arrow_type(sql_type):
    return ARROW_TYPES.get(sql_type) or pa.decimal128(
        *map(int, re.findall(r"\d+", sql_type))
    )


def append_parquet_file(folder, table, rows):
    """Append rows to a plain Parquet table as a new part file. Omitted columns are null."""
    schema = pa.schema(
        {name: arrow_type(dtype) for name, dtype in INPUT_TABLES[table].items()}
    )
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def make_data_dir(folder, **tables):
    """Create a directory with all input tables. Tables are empty unless rows are provided."""
    for table in INPUT_TABLES:
        append_parquet_file(folder, table, tables.get(table, []))
    return str(folder)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect a column's values, or tuples for multiple columns, sorted by repr."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return sorted((row[0] if len(columns) == 1 else row for row in rows), key=repr)


def query_duckdb(data_dir, name):
    """Run the named SQL query in DuckDB and return its rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return conn.sql(get_sql_form(name)).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected, ordered=False, json_columns=()):
    """Assert that rows are equal, allowing for floating-point error and JSON formatting."""

    def normalize_value(name, value):
        if name in json_columns and isinstance(value, str):
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_key(row):
        cells = [value for _, value in sorted(row.items())]
        non_floats = [value for value in cells if not isinstance(value, float)]
        return repr(non_floats), [
            f"{v + 0:.7g}" if isinstance(v, float) else "" for v in cells
        ]

    def normalize_rows(rows):
        rows = [
            {name: normalize_value(name, value) for name, value in row.items()}
            for row in rows
        ]
        return rows if ordered else sorted(rows, key=sort_key)

    for actual_row, expected_row in zip(
        normalize_rows(actual), normalize_rows(expected)
    ):
        for name, value in actual_row.items():
            both_floats = isinstance(value, float) and isinstance(
                expected_row.get(name), float
            )
            if both_floats and math.isclose(
                value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12
            ):
                actual_row[name] = expected_row[name]
        assert actual_row == expected_row
    assert len(actual) == len(expected)


def make_page(run_id, endpoint, body, page_no=0, **overrides):
    """Build an api_pages row. By default, page_id is derived from run_id and page_no."""
    return {
        "page_id": run_id * 1000 + page_no,
        "run_id": run_id,
        "endpoint": endpoint,
        "page_no": page_no,
        "page_limit": None,
        "fetched_at": NOW,
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def make_message(endpoint, offset_no, value, partition_no=0, **overrides):
    return {
        "topic": f"exchange-{endpoint}",
        "partition_no": partition_no,
        "offset_no": offset_no,
        "produced_at": NOW,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
        **overrides,
    }


def trade_record(trade_id, ticker="M", **fields):
    return {
        "trade_id": trade_id,
        "ticker": ticker,
        "created_time": "2025-03-31T09:00:00Z",
    } | fields


def trade_row(trade_id, ticker="M", created_time=NOW, **columns):
    """Build a trades row for the store or the lake."""
    defaults = {
        "created_time": created_time,
        "ingested_at": NOW,
        "record_metadata": "{}",
    }
    return {"trade_id": str(trade_id), "ticker": ticker, **defaults, **columns}


def listing_row(ticker, **columns):
    """Build a series or markets row for the store or the lake."""
    return {
        "ticker": ticker,
        "title": "",
        "ingested_at": NOW,
        "record_metadata": "{}",
        **columns,
    }
