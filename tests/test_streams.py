"""Tests for stream startup, shutdown, failure recovery and chaining."""

import threading
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from marketflow.endpoints import MARKETS, TRADES
from marketflow.errors import LoadsPausedError
from marketflow.loads.pause import PAUSE_MARKER, is_paused, pause_loads, resume_loads
from marketflow.maintenance.install import install_store
from marketflow.schemas import INGESTION_LOG, LAKE_MARKETS, LAKE_TRADES, STORE_TRADES
from marketflow.sources.pages import landing_path, stream_pages
from marketflow.sources.topics import (
    MESSAGE_COLUMNS,
    FlushLimits,
    KafkaTopics,
    TopicFolder,
    from_kafka_rows,
    to_kafka_rows,
    get_topic_folder,
)
from marketflow.sources.warehouse import Table, Warehouse
from marketflow.streaming.connector import (
    CONNECTOR_BATCHES,
    read_connector_rows,
    compute_connector_totals,
    get_connector_progress,
    run_connector,
)
from marketflow.streaming.direct import DIRECT_LOAD_LOG, run_direct_load
from marketflow.streaming.held_pages import get_final_pull_outcomes
from marketflow.streaming.keyed import stream_pages_to_store
from marketflow.streaming.messages import DEAD_LETTERS
from marketflow.streaming.producer import run_producer, to_messages
from marketflow.streaming.replay import replay, replay_dead_letters
from marketflow.streaming.runner import (
    Schedule,
    Stream,
    get_checkpoint_status,
    run_streams,
)
from tests.support import (
    NOW,
    append_parquet_file,
    make_message,
    make_page,
    collect_rows,
    trade_record,
    values,
)


def make_trades_page(run_id, *trade_ids):
    return make_page(
        run_id, "trades", {"trades": [trade_record(trade_id) for trade_id in trade_ids]}
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Warehouse(spark, tmp_path / "lake")


@pytest.fixture
def landed(spark, tmp_path):
    """Return a helper that appends pages to the landing directory and streams all its pages."""

    def append_pages(*pages):
        append_parquet_file(tmp_path, "api_pages", list(pages))
        return stream_pages(spark, landing_path(tmp_path))

    return append_pages


@pytest.mark.parametrize("how", ["event", "pause"])
def test_long_running_stream_reads_new_files_and_stops_gracefully(lake, landed, how):
    schedule = Schedule(every=0.1)
    processed_run_ids = []

    def write_batch(batch_df, token):
        if not processed_run_ids:
            landed(make_trades_page(2, "B"))
        elif how == "event":
            schedule.stop.set()
            threading.Event().wait(1)
        else:
            pause_loads(lake, NOW)
            threading.Event().wait(3)
        processed_run_ids.extend(values(batch_df, "run_id"))

    run = run_streams(
        lake, [Stream("watch", landed(make_trades_page(1, "A")), write_batch)], schedule
    )
    assert processed_run_ids == [1, 2]
    assert values(run.status, "state", "last_batch", "recent_input_rows") == [
        ("FINISHED", 1, 2)
    ]
    assert not lake.spark.streams.active


def test_failed_endpoint_does_not_block_others_and_recovers(lake, landed, monkeypatch):
    pages_df = landed(
        make_trades_page(1, "A", "A"),
        make_page(1, "markets", {"markets": [{"ticker": "M"}]}),
    )
    original_append = Table.append

    def fail_after_trades_append(table, df, token):
        written_df = original_append(table, df, token)
        if table.spec is LAKE_TRADES:
            raise OSError("the machine was lost")
        return written_df

    with monkeypatch.context() as patch:
        patch.setattr(Table, "append", fail_after_trades_append)
        run = run_direct_load(lake, pages_df, ["markets", "trades"])
    assert list(run.failures) == ["direct-trades"]
    assert values(lake.read(LAKE_MARKETS), "ticker") == ["M"]
    progress = values(
        get_checkpoint_status(lake), "stream", "finished_batches", "batch_pending"
    )
    assert progress == [("direct-markets", 1, False), ("direct-trades", 0, True)]

    run_direct_load(
        lake, landed(make_trades_page(2, "B")), ["markets", "trades"]
    ).raise_failures()
    assert values(
        lake.read(LAKE_TRADES).filter("isnotnull(ingested_at)"), "trade_id"
    ) == list("AAB")
    assert values(lake.read(DIRECT_LOAD_LOG), "run_id", "endpoint", "appended") == [
        (1, "markets", 1),
        (1, "trades", 2),
        (2, "trades", 1),
    ]


def test_streaming_to_store_loads_each_pull_once(lake, landed):
    install_store(lake)
    for page in (make_trades_page(1, "A"), make_trades_page(2, "A", "B")):
        stream_pages_to_store(lake, landed(page), ["trades"]).raise_failures()
    assert values(lake.read(STORE_TRADES), "trade_id") == ["A", "B"]
    log_df = lake.read(INGESTION_LOG)
    assert values(log_df, "records_fetched", "records_upserted") == [(1, 1), (2, 1)]


def test_stream_settings_do_not_leak_into_parent_session(spark, lake, landed):
    conf_key = "spark.sql.shuffle.partitions"
    conf_values = []

    def capture_conf(batch_df, token):
        conf_values.append(batch_df.sparkSession.conf.get(conf_key))

    run_streams(
        lake,
        [
            Stream(
                "own",
                landed(make_trades_page(1, "A")),
                capture_conf,
                settings={conf_key: "3"},
            )
        ],
    )
    assert conf_values == ["3"] and spark.conf.get(conf_key) == "8"


def test_published_records_reach_lake_in_order_exactly_once(
    spark, lake, landed, tmp_path
):
    topics = TopicFolder(
        spark, str(tmp_path / "topics"), prefix="staging", partitions=1
    )
    for pages in (
        [make_trades_page(2, "C"), make_trades_page(1, "A", "B")],
        [],
        [make_trades_page(3, "D")],
    ):
        run_producer(lake, landed(*pages), topics, ["trades"]).raise_failures()
        run_connector(lake, topics, ["trades"]).raise_failures()
    loaded_df = read_connector_rows(lake, TRADES).orderBy("offset_no")
    assert [row["trade_id"] for row in collect_rows(loaded_df)] == list("ABCD")
    assert values(topics.read().select("topic").distinct(), "topic") == [
        "staging-trades"
    ]

    resend_df = (
        topics.read(origin=True).filter("run_id = 3").drop("offset_no", "produced_at")
    )
    for _ in range(2):
        topics.send(TRADES, resend_df, "batch-7")
    assert topics.read().count() == 5


def test_byte_limit_splits_backlog_into_batches(spark, lake, tmp_path):
    for offset in range(3):
        append_parquet_file(
            tmp_path,
            "topic_records",
            [make_message("trades", offset, trade_record(f"T{offset}"))],
        )
    run = run_connector(
        lake, get_topic_folder(spark, tmp_path), ["trades"], FlushLimits(bytes=1)
    )
    assert values(run.status, "last_batch") == [2]
    assert values(lake.read(LAKE_TRADES), "trade_id") == ["T0", "T1", "T2"]
    assert FlushLimits() == FlushLimits(records=10_000, seconds=120, bytes=104_857_600)


def test_record_limit_splits_batches_and_retry_preserves_boundaries(
    spark, lake, tmp_path, monkeypatch
):
    topics, states = get_topic_folder(spark, tmp_path), []
    for offset in range(5):
        payload = trade_record(f"T{offset}") if offset else None
        append_parquet_file(
            tmp_path, "topic_records", [make_message("trades", 2 * offset, payload)]
        )
    original_append = Table.append

    def fail_on_second_flush(table, rows, token):
        if token.endswith(".1") and table.spec is DEAD_LETTERS:
            states.extend(
                values(get_connector_progress(lake, topics), "state", "consumed")
            )
            raise OSError("the machine was lost")
        return original_append(table, rows, token)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "append", fail_on_second_flush)
        run_connector(lake, topics, ["trades"], FlushLimits(records=2))
    states += values(get_connector_progress(lake, topics), "state", "consumed")
    assert states == [("RUNNING", 2), ("FAILED", 2)]

    run_connector(lake, topics, ["trades"], FlushLimits(records=1)).raise_failures()
    metric_cols = ["committed_offset", "consumed", "appended", "rejected", "batches"]
    assert values(get_connector_progress(lake, topics), "state", *metric_cols) == [
        ("STOPPED", 8, 5, 4, 1, 3)
    ]
    assert values(lake.read(LAKE_TRADES), "trade_id") == ["T1", "T2", "T3", "T4"]


def test_spark_write_count_is_independent_of_flush_count(
    spark, lake, tmp_path, monkeypatch
):
    topics = get_topic_folder(spark, tmp_path)
    original_parquet = DataFrameWriter.parquet
    write_counts = []

    def count_and_write(writer, *args, **kwargs):
        write_counts[-1] += 1
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    for offsets in (range(2), range(2, 8)):
        for offset in offsets:
            payload = None if offset in (3, 6) else trade_record(f"T{offset}")
            append_parquet_file(
                tmp_path, "topic_records", [make_message("trades", offset, payload)]
            )
        write_counts.append(0)
        run_connector(lake, topics, ["trades"], FlushLimits(records=1)).raise_failures()
    assert write_counts == [3, 3]

    flushes = values(
        lake.read(CONNECTOR_BATCHES), "first_offset", "consumed", "rejected"
    )
    assert flushes == [(offset, 1, int(offset in (3, 6))) for offset in range(8)]
    assert values(lake.read(LAKE_TRADES), "trade_id") == [
        "T0",
        "T1",
        "T2",
        "T4",
        "T5",
        "T7",
    ]
    assert values(lake.read(DEAD_LETTERS), "offset_no") == [3, 6]
    assert not list(tmp_path.glob("lake/_drafts/*/*"))


def test_changing_topic_subscription_does_not_reprocess_messages(spark, lake, tmp_path):
    messages = [
        make_message("trades", 1, trade_record("A")),
        make_message("markets", 1, {"ticker": "M"}),
    ]
    append_parquet_file(tmp_path, "topic_records", messages)
    topics = get_topic_folder(spark, tmp_path)
    for endpoints in (["trades"], ["trades", "markets"]):
        run_connector(lake, topics, endpoints).raise_failures()
    assert values(lake.read(LAKE_TRADES), "trade_id") == ["A"]
    assert values(get_connector_progress(lake, topics), "consumed") == [1, 1]


def test_pull_spanning_two_triggers_is_loaded_once(
    spark, lake, landed, tmp_path, caplog
):
    install_store(lake)
    topics = TopicFolder(spark, str(tmp_path / "topics"))
    full_page_body = {
        "trades": [trade_record("A"), trade_record("B")],
        "cursor": "more",
    }
    last_page = make_page(1, "trades", {"trades": [trade_record("C")]}, page_no=1)
    for page in (
        make_page(1, "trades", full_page_body, page_limit=2),
        last_page,
        last_page | {"page_id": 1999},
    ):
        pages_df = landed(page)
        run_direct_load(lake, pages_df, ["trades"]).raise_failures()
        run_producer(lake, pages_df, topics, ["trades"]).raise_failures()
        stream_pages_to_store(lake, pages_df, ["trades"]).raise_failures()
    for table in (LAKE_TRADES, STORE_TRADES):
        assert values(lake.read(table), "trade_id") == list("ABC")
    assert values(topics.read(), "msg_key") == [b"A", b"B", b"C"]
    assert values(
        get_final_pull_outcomes(lake, DIRECT_LOAD_LOG), "status", "appended"
    ) == [("OK", 3)]
    log_lines = [line.split()[:-1] for line in caplog.text.splitlines()]
    assert ["TOTAL", "1", "0", "3", "3", "0"] in log_lines and [
        "TOTAL",
        "1",
        "0",
        "3",
    ] in log_lines


def test_dead_letters_preserve_raw_bytes_and_replay_is_idempotent(
    spark, lake, tmp_path
):
    # These malformed messages are synthetic test data.
    messages = [
        make_message("trades", 1, b"\xff\x00", msg_key=b"\xfe"),
        make_message(
            "trades", 2, trade_record("A", count_fp="1,200.00", yes_price_dollars="0.4")
        ),
        make_message("trades", 3, trade_record("B", created_time="soon")),
    ]
    append_parquet_file(tmp_path, "topic_records", messages)
    first_replay_df = replay_dead_letters(spark, str(tmp_path), output_dir=lake.root)
    expected = [(1, None, False), (2, "count_fp", True), (3, "created_time", False)]
    for replay_df in (first_replay_df, replay(lake)):
        assert values(replay_df, "offset_no", "field_names", "recovered") == expected
    trades_df = lake.read(LAKE_TRADES)
    assert values(trades_df, "trade_id", "count_fp", "yes_price_dollars") == [
        ("A", None, 0.4)
    ]
    totals_df = compute_connector_totals(
        lake, get_topic_folder(spark, tmp_path)
    ).filter("consumed > 0")
    assert values(totals_df, "consumed", "appended", "rejected") == [(3, 1, 2)]
    invalid_json_df = lake.read(DEAD_LETTERS).filter("reason = 'not_json'")
    assert values(invalid_json_df, "msg_key", "msg_value") == [(b"\xfe", b"\xff\x00")]


def test_streams_cannot_start_while_loads_are_paused(lake, landed):
    pause_loads(lake, NOW)
    pause_loads(lake, NOW + timedelta(hours=1))
    assert values(lake.read(PAUSE_MARKER), "paused_at") == [NOW]
    with pytest.raises(LoadsPausedError):
        run_direct_load(lake, landed(make_trades_page(1, "A")))
    resume_loads(lake)
    assert not is_paused(lake)


def test_messages_round_trip_through_kafka_rows(spark):
    kafka = KafkaTopics(spark, "broker.example:9092")
    options = kafka.consumer_options([MARKETS, TRADES], FlushLimits())
    assert options["subscribe"] == "exchange-markets,exchange-trades"
    assert options["maxOffsetsPerTrigger"] == "10000"

    record_expr = """'{"trade_id":"é"}' AS record"""
    records_df = spark.range(1).selectExpr(
        "1L AS run_id", "id AS record_no", record_expr
    )
    sent_df = to_kafka_rows(to_messages(records_df, TRADES, kafka), "batch-1")
    delivered_df = sent_df.selectExpr(
        "*", "'t' AS topic", "0L AS offset", "now() AS timestamp"
    )
    received_df = from_kafka_rows(delivered_df)
    assert dict(received_df.dtypes) == MESSAGE_COLUMNS
    assert values(received_df, "msg_key", "msg_value") == [
        ("é".encode(), '{"trade_id":"é"}'.encode())
    ]


def test_kafka_sink_sets_producer_options_and_distributes_keyless_messages(
    spark, like_a_cluster, monkeypatch
):
    kafka = KafkaTopics(spark, "broker.example:9092")
    writer_options = {}
    record_expr = "to_json(struct(id)) AS record"
    records_df = spark.range(99).selectExpr(
        "1L AS run_id", "id AS record_no", record_expr
    )
    messages_df = to_messages(records_df, TRADES, kafka)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: writer_options.update(options)
    )
    kafka.send(TRADES, messages_df, "batch-1")
    option_names = ("acks", "compression.type", "linger.ms", "batch.size", "retries")
    assert [writer_options[f"kafka.{name}"] for name in option_names] == [
        "all",
        "lz4",
        "50",
        "512000",
        "3",
    ]
    partition_ids_df = to_kafka_rows(messages_df, "batch-1").selectExpr(
        "spark_partition_id() AS task"
    )
    assert len(set(values(partition_ids_df, "task"))) == 8
