"""Fuzz tests checking that record and page parsing matches Python's JSON parser.

All corrupted inputs are synthetic.
"""

import json
import os

import pytest

from marketflow.loads.page_audits import broken_pulls
from marketflow.sources.topics import get_topic_folder
from marketflow.streaming.messages import parse_messages
from tests import one_by_one
from tests.awkward import EdgeCaseGenerator
from tests.one_by_one import ENDPOINTS_BY_NAME
from tests.support import (
    assert_same_rows,
    append_parquet_file,
    make_message,
    make_page,
    collect_rows,
    values,
)

NUM_FUZZ_CASES = int(os.environ.get("MANGLED_CASES", "3000"))
JSON_FRAGMENTS = [
    *'{}[]",:\\ \n0123456789.-+eE',
    "null",
    "true",
    '"x"',
    "é",
    "},{",
    '":"',
    "]}",
]


def fuzz_json(rng, document):
    text = json.dumps(document, ensure_ascii=False)
    for _ in range(rng.choice([1, 1, 2])):
        start = rng.randrange(len(text) + 1)
        end = start + rng.choice([0, 0, 1, 1, 5, len(text)])
        text = text[:start] + rng.choice(["", *JSON_FRAGMENTS]) + text[end:]
    return text


@pytest.mark.parametrize("endpoint", ["series", "markets", "trades"])
def test_fuzzed_message_parsing_matches_reference(spark, tmp_path, endpoint):
    generator = EdgeCaseGenerator(endpoint)
    messages = [
        make_message(
            endpoint,
            offset,
            fuzz_json(generator, generator.record(endpoint, 0)).encode(),
        )
        for offset in range(NUM_FUZZ_CASES)
    ]
    append_parquet_file(tmp_path, "topic_records", messages)
    parsed_df = parse_messages(
        get_topic_folder(spark, tmp_path).read(), ENDPOINTS_BY_NAME[endpoint].fields
    )
    rows = collect_rows(parsed_df.orderBy("offset_no"))
    for row, (message, expected, reason) in zip(
        rows, one_by_one.consume_messages(messages, endpoint, "store")
    ):
        assert row["reason"] == reason, message["msg_value"]
        if reason is None:
            fields = {name: row[name] for name in expected}
            assert_same_rows([fields], [expected], json_columns=["settlement_sources"])
    assert len(rows) == NUM_FUZZ_CASES


def test_fuzzed_page_validation_matches_reference(spark, tmp_path):
    generator = EdgeCaseGenerator("pages")
    pages = [
        make_page(
            run_id, endpoint, fuzz_json(generator, generator.document(endpoint, 0))
        )
        for run_id in range(NUM_FUZZ_CASES)
        for endpoint in [generator.choice(list(ENDPOINTS_BY_NAME))]
    ]
    append_parquet_file(tmp_path, "api_pages", pages)
    broken_run_ids = {
        run_id for run_id, _, records in one_by_one.iter_pulls(pages) if records is None
    }
    mismatched_run_ids = broken_run_ids.symmetric_difference(
        values(broken_pulls(spark, tmp_path), "run_id")
    )
    assert [pages[run_id]["body"] for run_id in mismatched_run_ids] == []
