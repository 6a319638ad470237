"""Record-at-a-time Python reference implementations of the loads, used to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from marketflow.endpoints import ENDPOINTS
from tests.support import NOW

ENDPOINTS_BY_NAME = {endpoint.name: endpoint for endpoint in ENDPOINTS}
REQUIRED_FIELDS = {
    "series": ("ticker", "title"),
    "markets": ("ticker",),
    "trades": ("trade_id", "ticker", "created_time"),
    "tags": ("category", "tag"),
    "sports": ("sport", "scope"),
}
ISO_TIMESTAMP_PATTERN = (
    r"\d{4}(-\d\d){2}T\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[-+]\d\d(:?[0-5]\d)?)"
)
STORE_DEFAULTS = {
    "series": {"title": "", "tags": [], "fee_multiplier": 1, "settlement_sources": []}
}


def require_type(value, expected_type):
    if not isinstance(value, expected_type):
        raise ValueError(f"{value!r} is no {expected_type}")
    return value


def empty_if_none(value, expected_type):
    return expected_type() if value is None else require_type(value, expected_type)


def parse_object(text):
    try:
        return require_type(
            json.loads(text.decode() if isinstance(text, bytes) else text), dict
        )
    except (TypeError, ValueError):
        return None


def parse_value(value, name, sql_type):
    if name == "settlement_sources":
        return json.dumps(value)
    if name == "tags":
        entries = [
            require_type(entry, str | None) for entry in require_type(value, list)
        ]
        return json.dumps(entries) if sql_type == "string" else entries
    if sql_type in ("string", "boolean"):
        return require_type(value, str if sql_type == "string" else bool)
    if sql_type == "timestamp":
        if not re.fullmatch(ISO_TIMESTAMP_PATTERN, require_type(value, str)):
            raise ValueError("no ISO 8601 time with a zone")
        return datetime.fromisoformat(value)
    if not re.fullmatch(r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?0*\d{1,3})? *", str(value)):
        raise ValueError("no number")
    if sql_type == "double":
        return float(value)
    precision, scale = (
        (10, 0) if sql_type == "int" else map(int, re.findall(r"\d+", sql_type))
    )
    number = Decimal(str(value))
    if number.copy_abs() < 10**precision:
        number = number.quantize(Decimal(10) ** -scale, ROUND_HALF_UP) + 0
    if number.copy_abs() >= (2**31 if sql_type == "int" else 10 ** (precision - scale)):
        raise ValueError("out of range")
    return int(number) if sql_type == "int" else number


def parse_record(record, endpoint, route):
    """Return the typed row and per-field errors for the 'store', 'topic' or 'direct' route."""
    table = (
        ENDPOINTS_BY_NAME[endpoint].store
        if route == "store"
        else ENDPOINTS_BY_NAME[endpoint].lake
    )
    if route == "store":
        record = STORE_DEFAULTS.get(endpoint, {}) | record
    if route == "direct":
        record = {
            name: "" for name in REQUIRED_FIELDS[endpoint] if name != "created_time"
        } | record
    row, errors = {}, {}
    for name in (field.name for field in ENDPOINTS_BY_NAME[endpoint].fields):
        value, row[name] = record.get(name), None
        if value is None and (route, name) != ("store", "settlement_sources"):
            if name in REQUIRED_FIELDS[endpoint]:
                errors[name] = "missing"
            continue
        try:
            row[name] = parse_value(value, name, table.columns[name])
        except ValueError:
            if (route, table.columns[name]) != ("direct", "double"):
                errors[name] = "unreadable"
        if (
            route == "direct"
            and name in ("tags", "settlement_sources")
            and value in ([], {}, "")
        ):
            row[name] = None
    return row, errors


def extract_page_records(endpoint, body):
    if endpoint == "tags":
        categories = empty_if_none(body.get("tags_by_categories"), dict)
        return [
            {"category": category, "tag": tag}
            for category, tags in categories.items()
            for tag in empty_if_none(tags, list)
        ]
    if endpoint != "sports":
        return [
            require_type(record, dict)
            for record in empty_if_none(body.get(endpoint), list)
        ]
    records = []
    for sport, sport_filters in empty_if_none(
        body.get("filters_by_sports"), dict
    ).items():
        competitions = empty_if_none(
            empty_if_none(sport_filters, dict).get("competitions"), dict
        )
        for competition, filters in [("", sport_filters), *competitions.items()]:
            for scope in empty_if_none(
                empty_if_none(filters, dict).get("scopes"), list
            ):
                records.append(
                    {"sport": sport, "scope": scope, "competition": competition}
                )
    return records


def read_pull(endpoint, pages):
    """Return a pull's (page_no, record) pairs, or None if a required page is missing or invalid."""
    pull_records = []
    for page_no in range(50):
        page = pages.get(page_no)
        body = (
            parse_object(page["body"]) if page and page["http_status"] == 200 else None
        )
        try:
            records = extract_page_records(endpoint, require_type(body, dict))
            cursor = (
                empty_if_none(body.get("cursor"), str)
                if ENDPOINTS_BY_NAME[endpoint].paged
                else ""
            )
        except ValueError:
            return None
        pull_records += [(page_no, record) for record in records]
        if cursor == "" or len(records) < (page["page_limit"] or 1000):
            break
    return pull_records


def iter_pulls(pages, *endpoints):
    """Return (run_id, endpoint, records) for each pull, in load order."""
    pages_by_pull = defaultdict(dict)
    for page in sorted(pages, key=lambda page: page["page_id"]):
        if page["endpoint"] in (endpoints or ENDPOINTS_BY_NAME):
            pages_by_pull[page["run_id"], page["endpoint"]][page["page_no"]] = page
    return [
        (*pull, read_pull(pull[1], pages_by_pull[pull]))
        for pull in sorted(pages_by_pull)
    ]


def get_row_key(row, endpoint):
    return tuple(row[name] for name in ENDPOINTS_BY_NAME[endpoint].store.key)


def merge_row(table, endpoint, row):
    """Merge a row into a store table and return whether it was inserted or updated."""
    if get_row_key(row, endpoint) in table and endpoint not in ("series", "markets"):
        return False
    table[get_row_key(row, endpoint)] = row
    return True


def keyed_load(pages, endpoint, existing_rows):
    """Return the store table's rows after a load, and one log row per pull."""
    table = {get_row_key(row, endpoint): row for row in existing_rows}
    log = []
    for run_id, _, records in iter_pulls(pages, endpoint):
        parsed = [
            parse_record(record, endpoint, "store") for _, record in records or []
        ]
        failed = records is None or any(errors for _, errors in parsed)
        rows = [] if failed else [row | {"ingested_at": NOW} for row, _ in parsed]
        upserted_keys = {
            get_row_key(row, endpoint)
            for row in rows
            if merge_row(table, endpoint, row)
        }
        log.append(
            {
                "run_id": run_id,
                "endpoint": endpoint,
                "status": "error" if failed else "success",
                "records_fetched": len(rows),
                "records_upserted": len(upserted_keys),
            }
        )
    return list(table.values()), log


def direct_load(pages, endpoint):
    """Return the rows appended to the lake, and one log row per pull."""
    lake_rows, log = [], []
    for run_id, _, records in iter_pulls(pages, endpoint):
        counts = {"streamed": len(records or []), "appended": 0, "rejected": 0}
        for offset, (_, record) in enumerate(records or []):
            row, errors = parse_record(record, endpoint, "direct")
            counts["rejected" if errors else "appended"] += 1
            if not errors:
                position = {"run_id": run_id, "offset_token": offset}
                lake_rows.append(
                    position | row | {"record_metadata": json.dumps(record)}
                )
        status = "ERROR" if records is None else "OK"
        log.append({"run_id": run_id, "endpoint": endpoint, "status": status, **counts})
    return lake_rows, log


def consume_messages(messages, endpoint, route):
    """Yield (message, typed row, rejection reason) for each message in a topic, in offset order."""
    topic_messages = [
        message for message in messages if message["topic"] == f"exchange-{endpoint}"
    ]
    for message in sorted(
        topic_messages, key=lambda m: (m["offset_no"], m["partition_no"])
    ):
        record = parse_object(message["msg_value"])
        if record is None:
            yield message, None, "not_json"
            continue
        row, errors = parse_record(record, endpoint, route)
        reason = "missing_required" if "missing" in errors.values() else "unreadable"
        yield message, row, reason if errors else None
