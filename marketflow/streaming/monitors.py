"""Streaming monitors on the topics. Each updates a result table after every micro-batch.

None uses a watermark, so a late message still updates the hour that it belongs to.
"""

from collections.abc import Callable
from dataclasses import replace
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from marketflow.endpoints import MARKETS, TRADES
from marketflow.functions.prices import IS_NEGATIVE_TRADE, HAS_PRICE_SUM_MISMATCH
from marketflow.functions.times import utc_hour
from marketflow.operators.joins import lookup_join, prefilter_by_keys
from marketflow.operators.keyed import first_per_key, last_per_key
from marketflow.operators.ordered import Timeline
from marketflow.operators.records import Field
from marketflow.plans.categories import with_category
from marketflow.schemas import (
    MESSAGE_POSITION,
    PRICE_TYPE,
    STORE_MARKETS,
    STORE_SERIES,
    TableSpec,
)
from marketflow.session import cached, union_all
from marketflow.sources.topics import BULK_LIMITS, Topics, get_topic_folder
from marketflow.sources.warehouse import Warehouse
from marketflow.streaming.messages import (
    MESSAGE_ORDER,
    POSITION_STRUCT,
    filter_valid_messages,
    parse_messages,
)
from marketflow.streaming.runner import Stream, run_streams

QUALITY_BY_HOUR = TableSpec(
    "trade_quality_by_hour",
    "The trade checks on each hour's messages",
    {
        "hour_start": "timestamp",
        "messages": "bigint",
        "rejected": "bigint",
        "negative_prices": "bigint",
        "off_pairs": "bigint",
        "status": "string",
    },
    key=("hour_start",),
)
_TRADE_CONTRIBUTION_COLUMNS = {
    **MESSAGE_POSITION,
    "hour_start": "timestamp",
    "category": "string",
    "count_fp": "double",
    "yes_price_dollars": "double",
}
COUNTED_TRADES = TableSpec(
    "counted_trades",
    "The trades in the hourly category totals; a row with the weight -1 takes one out again",
    {"trade_id": "string", **_TRADE_CONTRIBUTION_COLUMNS, "weight": "int"},
)
CATEGORY_HOURS = TableSpec(
    "trading_by_category_hour",
    "Totals of the distinct trades of each hour and series category",
    {
        "hour_start": "timestamp",
        "category": "string",
        "trade_count": "bigint",
        "total_contracts": "double",
        "priced_trades": "bigint",
        "yes_price_sum": "double",
    },
    key=("hour_start", "category"),
)
LAST_PRICES = TableSpec(
    "last_market_prices",
    "The latest price of each market in each partition of its topic",
    MESSAGE_POSITION | {"ticker": "string", "price": "decimal(10,4)"},
    key=("partition_no", "ticker"),
)
PRICE_ALERTS = TableSpec(
    "price_alerts",
    "Each message that moved a market's last price sharply",
    MESSAGE_POSITION
    | {
        "ticker": "string",
        "produced_at": "timestamp",
        "previous_price": "decimal(10,4)",
        "price": "decimal(10,4)",
        "price_change": "decimal(11,4)",
    },
)

PRICE_ALERT_THRESHOLD = Decimal("0.10")
# Only one row per hour and task reaches the state store, regardless of message volume.
_STATE_PARTITIONS = "4"
_OFFSETS_PER_SLICE = 1_000_000
_PRICE_FIELDS = (
    Field("ticker", required=True),
    Field("last_price_dollars", PRICE_TYPE, required=True),
)


def quality_monitor(warehouse: Warehouse, topics: Topics) -> Stream:
    """Count invalid trade messages per `produced_at` hour, keeping one state row per hour."""
    status_expr = """CASE
        WHEN negative_prices > 0 THEN 'FAIL'
        WHEN off_pairs > 0 OR rejected > 0 THEN 'WARN'
        ELSE 'PASS'
    END"""
    parallelism = warehouse.spark.sparkContext.defaultParallelism
    hourly_quality = (
        parse_messages(topics.stream([TRADES]), TRADES.fields, tasks=parallelism)
        .groupBy(expr(utc_hour("produced_at")).alias("hour_start"))
        .agg(
            expr("count(*) AS messages"),
            expr("count(reason) AS rejected"),
            expr(
                f"count_if(reason IS NULL AND {IS_NEGATIVE_TRADE}) AS negative_prices"
            ),
            expr(f"count_if(reason IS NULL AND {HAS_PRICE_SUM_MISMATCH}) AS off_pairs"),
        )
        .selectExpr("*", f"{status_expr} AS status")
    )

    def write_batch(changed_hours: DataFrame, token: str) -> None:
        with cached(changed_hours):
            # Force evaluation: a replayed batch must update the state even if its write is skipped.
            changed_hours.count()
            warehouse.table(QUALITY_BY_HOUR).upsert(changed_hours, token)

    name = f"quality-{TRADES.topic(topics.prefix)}"
    return Stream(
        name,
        hourly_quality,
        write_batch,
        "update",
        {"spark.sql.shuffle.partitions": _STATE_PARTITIONS},
    )


def category_monitor(
    warehouse: Warehouse, topics: Topics, store: Warehouse | None = None
) -> Stream:
    """Aggregate trades by hour and series category, deduplicating on trade id.

    Markets and series are looked up in `store`, which defaults to `warehouse`.
    """
    write_batch = partial(add_to_category_hours, warehouse, store or warehouse)
    return Stream(
        f"categories-{TRADES.topic(topics.prefix)}",
        topics.stream([TRADES]),
        write_batch,
    )


def add_to_category_hours(
    warehouse: Warehouse, store: Warehouse, batch: DataFrame, token: str
) -> None:
    """Append the batch's deltas to the counted trades, then upsert the affected totals.

    If the batch has retractions, the affected totals are recomputed from history, since
    subtracting doubles would not be exact.
    """
    counted_table = warehouse.table(COUNTED_TRADES)
    totals_table = warehouse.table(CATEGORY_HOURS)
    columns = ["trade_id", "ticker", "created_time", "count_fp", "yes_price_dollars"]
    trades = filter_valid_messages(parse_messages(batch, TRADES.lake_fields)).select(
        *MESSAGE_ORDER, *columns
    )
    with cached(first_per_key(trades, ["trade_id"], MESSAGE_ORDER)) as deduped_trades:
        counted_trades = counted_table.read(missing_ok=True)
        deltas = counted_table.append(
            _compute_trade_deltas(deduped_trades, counted_trades, store), token
        )

    key_columns = list(CATEGORY_HOURS.key)
    affected_keys = deltas.select(key_columns).distinct()
    if deltas.filter("weight < 0").isEmpty():
        partial_totals = [
            lookup_join(
                totals_table.read(missing_ok=True),
                affected_keys,
                key_columns,
                "left_semi",
            ),
            _compute_trade_contributions(deltas),
        ]
    else:
        history = lookup_join(
            counted_table.read(), affected_keys, key_columns, "left_semi"
        )
        net_trades = history.groupBy("trade_id", *_TRADE_CONTRIBUTION_COLUMNS).agg(
            F.sum("weight").alias("weight")
        )
        partial_totals = [
            _compute_trade_contributions(net_trades.filter("weight > 0")),
            affected_keys.withColumn("trade_count", lit(0)),
        ]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in CATEGORY_HOURS.columns
        if name not in key_columns
    ]
    totals_table.upsert(
        union_all(partial_totals).groupBy(key_columns).agg(*sum_exprs), token
    )


def _compute_trade_deltas(
    deduped_trades: DataFrame, counted_trades: DataFrame, store: Warehouse
) -> DataFrame:
    """Return a +1 row for each new trade or earlier duplicate, and a -1 row for each one superseded."""
    traded_markets = prefilter_by_keys(
        store.read(STORE_MARKETS), deduped_trades, ["ticker"]
    )
    market_categories = with_category(traded_markets, store.read(STORE_SERIES)).select(
        "ticker", "category"
    )
    existing_trades = first_per_key(
        prefilter_by_keys(counted_trades, deduped_trades, ["trade_id"]),
        ["trade_id"],
        MESSAGE_ORDER,
    )
    contribution_sql = ", ".join(_TRADE_CONTRIBUTION_COLUMNS)
    retractions = existing_trades.selectExpr(
        "trade_id",
        f"{POSITION_STRUCT} AS old_position",
        f"struct({contribution_sql}, -1 AS weight) AS taken_out",
    )
    return (
        lookup_join(
            deduped_trades.join(retractions, "trade_id", "left"),
            market_categories,
            ["ticker"],
        )
        .filter(f"old_position IS NULL OR {POSITION_STRUCT} < old_position")
        .withColumn("hour_start", expr(utc_hour("created_time")))
        .selectExpr(
            "trade_id",
            f"inline(array(struct({contribution_sql}, 1 AS weight), taken_out))",
        )
        .filter("weight IS NOT NULL")
    )


def _compute_trade_contributions(trades: DataFrame) -> DataFrame:
    """Return each trade's contribution to the hourly category totals."""
    return trades.selectExpr(
        *CATEGORY_HOURS.key,
        "1 AS trade_count",
        "count_fp AS total_contracts",
        "int(yes_price_dollars IS NOT NULL) AS priced_trades",
        "yes_price_dollars AS yes_price_sum",
    )


def price_monitor(
    warehouse: Warehouse, topics: Topics, min_jump: Decimal = PRICE_ALERT_THRESHOLD
) -> Stream:
    """Alert when a market's last price moves by at least `min_jump` between consecutive messages."""
    name = f"prices-{MARKETS.topic(topics.prefix)}"
    # Alerts depend on offset order, which batching files by size does not guarantee.
    messages = topics.stream([MARKETS], replace(BULK_LIMITS, bytes=None))
    return Stream(name, messages, partial(alert_on_jumps, warehouse, min_jump))


def alert_on_jumps(
    warehouse: Warehouse, min_jump: Decimal, batch: DataFrame, token: str
) -> None:
    """Append an alert for each jump from the previous price, which may be from an earlier batch.

    Alerts are written before the last prices, so a replayed batch compares against the same prices.
    """
    last_prices_table = warehouse.table(LAST_PRICES)
    key_columns = LAST_PRICES.key
    parsed_prices = filter_valid_messages(
        parse_messages(batch, _PRICE_FIELDS)
    ).selectExpr(
        *key_columns, "offset_no", "produced_at", "last_price_dollars AS price"
    )
    with cached(parsed_prices) as prices:
        previous_prices = prefilter_by_keys(
            last_prices_table.read(missing_ok=True), prices, key_columns
        )
        timeline = Timeline.of(
            union_all([previous_prices, prices]),
            key_columns,
            "offset_no",
            _OFFSETS_PER_SLICE,
        )
        alerts = (
            timeline.with_earlier(previous=("max", "struct(offset_no, price)"))
            .rows.selectExpr(
                "*",
                "previous.price AS previous_price",
                "price - previous.price AS price_change",
            )
            .filter(f"abs(price_change) >= {min_jump}")
        )
        warehouse.table(PRICE_ALERTS).append(alerts, token)
        last_prices_table.upsert(
            last_per_key(prices, key_columns, ["offset_no"]), token
        )


def _run_monitor_and_read(
    spark: SparkSession,
    data_dir: str,
    monitor_factory: Callable[[Warehouse, Topics], Stream],
    result_spec: TableSpec,
    output_dir: str | None,
) -> DataFrame:
    warehouse = Warehouse.for_output(spark, output_dir)
    run_streams(
        warehouse, [monitor_factory(warehouse, get_topic_folder(spark, data_dir))]
    ).raise_failures()
    return warehouse.table(result_spec).read(missing_ok=True)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the trades topic's hourly status: FAIL for negative prices, WARN for other issues."""
    return _run_monitor_and_read(
        spark, data_dir, quality_monitor, QUALITY_BY_HOUR, output_dir
    )


def stream_category_windows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the trades topic's trade count, contracts and mean yes price per hour and category."""
    monitor_factory = partial(category_monitor, store=Warehouse(spark, data_dir))
    totals = _run_monitor_and_read(
        spark, data_dir, monitor_factory, CATEGORY_HOURS, output_dir
    )
    return totals.filter("trade_count > 0").selectExpr(
        *CATEGORY_HOURS.key,
        "trade_count",
        "total_contracts",
        "try_divide(yes_price_sum, priced_trades) AS avg_yes_price",
    )


def stream_price_jumps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the markets topic's messages that moved a last price by ten cents or more."""
    return _run_monitor_and_read(
        spark, data_dir, price_monitor, PRICE_ALERTS, output_dir
    )
