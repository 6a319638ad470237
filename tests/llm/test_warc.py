"""Tests for WARC round trips, spec compliance and filter pushdown.

The pages and corrupt archives are synthetic test data.
"""

import gzip
import io
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as api

from marketflow.llm.queries import warc_round_trip
from marketflow.llm.warc import read_archives, write_archives
from marketflow.llm.warc_format import DamagedArchiveError, encode_record, records
from marketflow.llm.warc_source import WarcReader, WarcWriter
from tests.llm.corpus import make_df, get_executed_plan, run_sql_form
from tests.support import NOW, assert_same_rows, collect_rows, values

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\n\r\n",
    random.Random(0).randbytes(3_000_000),
    b"a" * 9_000_000,
]
LAYOUTS = {
    "plain": lambda headers, block: encode_record(headers, block, None),
    "sized gzip": lambda headers, block: encode_record(headers, block, 1),
    "other gzip": lambda headers, block: gzip.compress(
        encode_record(headers, block, None), 1
    ),
}


def read_all(reader):
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("every", [1, 2, 3])
def test_blocks_can_be_read_or_skipped_in_any_layout(layout, every):
    blocks = BLOCKS + [bytes(size) for size in range(940, 1040)]
    blocks += [random.Random(size).randbytes(size) for size in range(900, 1040)]
    data = b"".join(
        LAYOUTS[layout]({"N": str(n)}, block) for n, block in enumerate(blocks)
    )
    parsed_records = records(io.BytesIO(data), len(data))
    assert [
        r.block() for r in parsed_records if int(r.headers["n"]) % every == 0
    ] == blocks[::every]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_archive_raises_unless_skip_damaged_is_set(tmp_path, layout):
    record = LAYOUTS[layout]({"WARC-Type": "resource"}, BLOCKS[2][:5000])
    (tmp_path / "cut.warc").write_bytes(record + record[:-900])
    with pytest.raises(DamagedArchiveError, match="cut.warc"):
        read_all(WarcReader(str(tmp_path)))
    assert len(read_all(WarcReader(str(tmp_path), skip_damaged=True))) == 1


def test_skipped_payload_is_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "request"}, BLOCKS[2][:50_000], 1)
    )
    corrupt_record[20_000:40_000] = bytes(20_000)
    valid_record = encode_record({"WARC-Type": "resource"}, b"wanted", 1)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    resources_df = read_archives(spark, str(tmp_path), "record_type = 'resource'")
    assert values(resources_df, "payload") == [b"wanted"]
    assert "= resource" not in get_executed_plan(
        resources_df
    ), "Spark has nothing left to filter"
    assert read_archives(spark, str(tmp_path), payloads=False).count() == 2
    with pytest.raises(PySparkException, match="DamagedArchiveError"):
        read_archives(spark, str(tmp_path)).collect()


def test_archives_can_be_read_from_any_thread(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        encode_record({"WARC-Type": "resource"}, b"one", 1)
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: values(read_archives(spark, str(tmp_path)), "payload")
        )
    assert future.result() == [b"one"]


def test_pushed_filters_match_sql_semantics(spark, tmp_path):
    uris = [None, "http://a/1", "http://b/2", "https://a/2"]
    encoded_records = (
        encode_record({"WARC-Target-URI": uri}, b"x" * n, 1)
        for n, uri in enumerate(uris)
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(encoded_records))
    expected = {
        "target_uri != 'http://a/1'": [2, 3],
        "target_uri NOT IN ('http://a/1', 'http://b/2')": [3],
        "NOT target_uri <=> 'http://a/1'": [0, 2, 3],
        "target_uri IS NULL": [0],
        "target_uri LIKE 'http:%' AND content_length > 1": [2],
        "target_uri LIKE '%/a/%' AND length(payload) < 3": [1],
        "target_uri LIKE '%1' OR content_length = 0": [0, 1],
        "true": [0, 1, 2, 3],
    }
    reused_df = read_archives(spark, str(tmp_path))
    for condition, lengths in expected.items():
        assert (
            values(read_archives(spark, str(tmp_path), condition), "content_length")
            == lengths
        )
        assert values(reused_df.filter(condition), "content_length") == lengths


def test_payload_filters_are_not_pushed_down():
    payload_filters = [
        api.EqualTo(("http_status",), 200),
        api.Not(api.IsNull(("payload",))),
    ]
    filters = [api.In(("record_type",), ("response",)), *payload_filters]
    assert (
        WarcReader("unused", take_filters=True).pushFilters(filters) == payload_filters
    )


def test_files_roll_over_pack_into_partitions_and_appear_only_on_commit(tmp_path):
    batch = pa.record_batch({"headers": [None] * 10, "block": [bytes(100)] * 10})
    writer = WarcWriter(str(tmp_path), level=None, file_bytes=200)
    lost_attempt, failed_attempt, retry_attempt = (
        writer.write(iter([batch])) for _ in range(3)
    )
    reader = WarcReader(str(tmp_path), partition_bytes=600)
    assert read_all(reader) == []
    writer.abort([failed_attempt, None])
    writer.commit([retry_attempt])
    assert [len(partition.files) for partition in reader.partitions()] == [2, 2, 1]
    assert len(read_all(reader)) == 10 and len(list(tmp_path.glob(".*"))) == len(
        lost_attempt.names
    )


def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, like_a_cluster, tmp_path
):
    large = "é" * 50
    small = "x" * 99
    huge = "<p>\r\n\r\n" * 900_000
    htmls = [large, large, small, small, None, "", huge, large]
    pages = [(9 - n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    pages += [
        (None, "http://example.org/\r\nWARC-Type: x", large),
        (20, None, large),
        pages[2],
    ]
    write_archives(make_df(spark, pages, PAGE_SCHEMA), str(tmp_path), NOW)

    rows = collect_rows(read_archives(spark, str(tmp_path)))
    rows_by_id = {row["record_id"]: row for row in rows}
    actual = []
    for row in rows:
        page_id = dict(row["headers"]).get("warc-page-id")
        payload = rows_by_id[row["refers_to"] or row["record_id"]]["payload"].decode()
        actual.append((page_id and int(page_id), row["record_type"], payload))
    record_types = dict.fromkeys([8, 9, 20], "revisit")
    expected = [
        (n, record_types.get(n, "response"), html or "") for n, _, html in pages
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {(row["date"], row["http_status"]) for row in rows} == {
        ("2025-03-31T12:00:00Z", 200)
    }
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == len(pages)
        and decompressed.count(large.encode()) == 2
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "new"))
    assert read_archives(spark, str(tmp_path / "new")).isEmpty()


def test_sample_matches_sql_reference(spark, sample_dir):
    expected = run_sql_form(sample_dir, "warc_round_trip")
    assert_same_rows(collect_rows(warc_round_trip(spark, sample_dir)), expected)
