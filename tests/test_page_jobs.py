"""Test jobs that read landed API pages against row-by-row reference implementations."""

import json
from collections import defaultdict
from functools import partial
from pathlib import Path

import pytest

from marketflow.jobs import JOBS
from marketflow.loads.page_audits import broken_pulls, read_api_pages
from marketflow.loads.store import ingest_keyed_store
from marketflow.sources.warehouse import Warehouse
from marketflow.streaming.connector import pages_through_topics_to_lake
from marketflow.streaming.producer import publish_topic_records
from tests import one_by_one
from tests.one_by_one import ENDPOINTS_BY_NAME
from tests.support import (
    assert_same_rows,
    make_data_dir,
    make_page,
    collect_rows,
    read_table_rows,
    values,
)

LIST_ENDPOINTS = ("series", "markets", "trades")
JSON_COLUMNS = (
    "tags",
    "settlement_sources",
    "record_metadata",
    "record_json",
    "msg_value",
)


def read_page_rows(data_dir):
    return read_table_rows(data_dir, "api_pages")


def as_text(value):
    return (
        value
        if isinstance(value, str | None)
        else json.dumps(value, separators=(",", ":"))
    )


def raw_records(pages):
    return [
        {
            "run_id": run_id,
            "endpoint": endpoint,
            "record_no": record_no,
            "page_no": page_no,
            "record_key": as_text(record.get(ENDPOINTS_BY_NAME[endpoint].message_key)),
            "record_json": json.dumps(record),
        }
        for run_id, endpoint, records in one_by_one.iter_pulls(pages, *LIST_ENDPOINTS)
        for record_no, (page_no, record) in enumerate(records or [])
    ]


def offending_fields(pages):
    return [
        {
            "run_id": run_id,
            "endpoint": endpoint,
            "record_no": record_no,
            "field_name": name,
            "reason": reason,
        }
        for run_id, endpoint, records in one_by_one.iter_pulls(pages, *LIST_ENDPOINTS)
        for record_no, (_, record) in enumerate(records or [])
        for name, reason in one_by_one.parse_record(record, endpoint, "store")[
            1
        ].items()
    ]


def direct_log(pages):
    return [
        row
        for endpoint in ENDPOINTS_BY_NAME
        for row in one_by_one.direct_load(pages, endpoint)[1]
    ]


def direct_rows(endpoint, pages):
    return one_by_one.direct_load(pages, endpoint)[0]


def fewest_hops(pages):
    pages_by_pull = defaultdict(list)
    for row in pages:
        body = (
            one_by_one.parse_object(row["body"]) if row["http_status"] == 200 else None
        )
        if body is not None and row["endpoint"] in ("markets", "trades"):
            pages_by_pull[row["run_id"], row["endpoint"]].append(
                row | {"cursor": body.get("cursor")}
            )
    expected = []
    for pull_pages in pages_by_pull.values():
        hops = {row["page_id"]: 0 for row in pull_pages if not row["request_cursor"]}
        for step in range(len(pull_pages)):
            next_cursors = [
                row["cursor"] for row in pull_pages if hops.get(row["page_id"]) == step
            ]
            for row in pull_pages:
                if row["request_cursor"] in next_cursors:
                    hops.setdefault(row["page_id"], step + 1)
        for row in pull_pages:
            hop_count = hops.get(row["page_id"])
            page_fields = {
                name: row[name] for name in ("page_id", "run_id", "endpoint", "page_no")
            }
            expected.append(
                page_fields
                | {"hops": hop_count, "in_order": hop_count == row["page_no"]}
            )
    return expected


REFERENCE_IMPLEMENTATIONS = {
    "read_api_pages": raw_records,
    "store_constraint_rejects": offending_fields,
    "direct_stream_to_lake": direct_log,
    **{
        f"direct_{endpoint}_append": partial(direct_rows, endpoint)
        for endpoint in LIST_ENDPOINTS
    },
    "follow_cursor_chains": fewest_hops,
}


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(on_all_tables, name):
    for data_dir, rows in on_all_tables(JOBS[name]):
        assert_same_rows(
            rows,
            REFERENCE_IMPLEMENTATIONS[name](read_page_rows(data_dir)),
            json_columns=JSON_COLUMNS,
        )


def assert_loaded(rows, data_dir, endpoint):
    existing_rows = read_table_rows(data_dir, ENDPOINTS_BY_NAME[endpoint].store.name)
    expected, _ = one_by_one.keyed_load(
        read_page_rows(data_dir), endpoint, existing_rows
    )
    if endpoint == "sports":
        existing_ids = {row["filter_id"] for row in existing_rows}
        new_ids = [
            row.pop("filter_id") for row in rows if row["filter_id"] not in existing_ids
        ]
        assert None not in new_ids and len(set(new_ids)) == len(new_ids)
    assert_same_rows(rows, expected, json_columns=["settlement_sources"])


def test_keyed_load_of_all_endpoints(spark, on_all_tables, tmp_path):
    def load(session, data_dir):
        return ingest_keyed_store(
            session, data_dir, output_dir=tmp_path / Path(data_dir).name
        )

    for data_dir, outcomes in on_all_tables(load):
        warehouse = Warehouse(spark, tmp_path / Path(data_dir).name)
        expected = []
        for name, endpoint in ENDPOINTS_BY_NAME.items():
            existing_rows = read_table_rows(data_dir, endpoint.store.name)
            expected += one_by_one.keyed_load(
                read_page_rows(data_dir), name, existing_rows
            )[1]
            assert_loaded(collect_rows(warehouse.read(endpoint.store)), data_dir, name)
        assert_same_rows(outcomes, expected)


@pytest.mark.parametrize(
    ("job", "endpoint"),
    [
        ("ingest_series_upsert", "series"),
        ("ingest_markets_upsert", "markets"),
        ("ingest_trades_insert_new", "trades"),
        ("ingest_category_tags", "tags"),
        ("ingest_sports_filters", "sports"),
    ],
)
def test_keyed_load_of_one_endpoint(spark, sample_dir, job, endpoint):
    assert_loaded(collect_rows(JOBS[job](spark, sample_dir)), sample_dir, endpoint)


def expected_messages(pages):
    expected = []
    for run_id, endpoint, records in one_by_one.iter_pulls(pages):
        key_field = ENDPOINTS_BY_NAME[endpoint].message_key
        expected += [
            {
                "run_id": run_id,
                "topic": f"exchange-{endpoint}",
                "record_no": record_no if key_field else None,
                "msg_key": key_field and (as_text(record.get(key_field)) or ""),
                "msg_value": json.dumps(record),
            }
            for record_no, (_, record) in enumerate(records or [])
        ]
    return expected


def test_producer_sends_one_message_per_record(on_all_tables):
    for data_dir, messages in on_all_tables(publish_topic_records):
        partitions_by_key, record_nos_by_pull = defaultdict(set), defaultdict(list)
        for message in messages:
            partitions_by_key[message["topic"], message["msg_key"]].add(
                message.pop("partition_no")
            )
            record_nos_by_pull[message["run_id"], message["topic"]].append(
                message["record_no"]
            )
            if message["msg_key"] is None:
                message["record_no"] = None
        for (_, key), partitions in partitions_by_key.items():
            assert partitions <= {0, 1, 2} and (key is None or len(partitions) == 1)
        assert all(
            sorted(record_nos) == list(range(len(record_nos)))
            for record_nos in record_nos_by_pull.values()
        )
        assert_same_rows(
            messages,
            expected_messages(read_page_rows(data_dir)),
            json_columns=JSON_COLUMNS,
        )


def test_pagination_stops_at_fifty_pages(spark, tmp_path):
    full_page_body = {"trades": [{}, {}], "cursor": "more"}
    pages = [
        make_page(1, "trades", full_page_body, page_no, page_limit=2)
        for page_no in range(60)
    ]
    pages += [
        make_page(2, "trades", full_page_body, page_no, page_limit=2)
        for page_no in range(49)
    ]
    records = read_api_pages(spark, make_data_dir(tmp_path, api_pages=pages))
    assert sorted(values(records, "run_id", "record_no")) == [
        (1, n) for n in range(100)
    ]


def test_broken_pulls_reports_first_error_per_pull(spark, awkward_dir, tmp_path):
    pulls = one_by_one.iter_pulls(read_table_rows(awkward_dir, "api_pages"))
    actual = values(broken_pulls(spark, awkward_dir), "run_id", "endpoint")
    assert sorted(actual) == [
        (run_id, name) for run_id, name, records in pulls if records is None
    ]

    full_page_body = {"trades": [{}, {}], "cursor": "more"}
    pages = [
        make_page(1, "trades", full_page_body, page_limit=2),
        make_page(1, "trades", None, 2, http_status=502),
        make_page(2, "series", None, http_status=None),
        make_page(3, "tags", "<html>"),
        make_page(4, "sports", {}, 1),
    ]
    assert values(
        broken_pulls(spark, make_data_dir(tmp_path, api_pages=pages)), "fault"
    ) == [
        "page 0 got no response",
        "page 0 has a malformed body",
        "page 0 is missing",
        "page 1 is missing",
    ]


def test_every_published_record_is_appended_or_rejected(spark, awkward_dir):
    expected = []
    for name in sorted(ENDPOINTS_BY_NAME):
        pulls = one_by_one.iter_pulls(read_table_rows(awkward_dir, "api_pages"), name)
        records = [
            record for _, _, pull_records in pulls for _, record in pull_records or []
        ]
        invalid_count = sum(
            bool(one_by_one.parse_record(r, name, "topic")[1]) for r in records
        )
        expected.append(
            (f"exchange-{name}", len(records) - invalid_count, invalid_count)
        )
    totals = pages_through_topics_to_lake(spark, awkward_dir)
    assert values(totals, "topic", "appended", "rejected") == expected
