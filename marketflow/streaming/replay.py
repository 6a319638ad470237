"""Replay dead letters with lenient numeric parsing.

The connector rejects a whole trade or snapshot for one unparseable number, whereas the direct load
stores a null. A replay loads such messages into the lake with nulls, as the direct load does.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marketflow.endpoints import MARKETS, TRADES, Endpoint
from marketflow.functions.json_values import DOUBLE
from marketflow.operators.keyed import deduplicate_new_records
from marketflow.schemas import LAKE_TABLES, MESSAGE_POSITION
from marketflow.session import run_in_parallel, union_all
from marketflow.sources.scratch import truncate_lineage
from marketflow.sources.topics import MESSAGE_COLUMNS
from marketflow.sources.warehouse import Warehouse
from marketflow.streaming.connector import (
    to_lake_rows,
    load_topic_backlog,
    read_connector_rows,
)
from marketflow.streaming.messages import (
    DEAD_LETTERS,
    filter_valid_messages,
    parse_messages,
)


def replay(warehouse: Warehouse) -> DataFrame:
    """Append the recoverable dead letters that are not in the lake yet.

    Returns all of the connector's dead letters, flagging those now in the lake as `recovered`.
    """
    position_columns = list(MESSAGE_POSITION)
    dead_letters = warehouse.table(DEAD_LETTERS).read(missing_ok=True)

    def replay_endpoint(endpoint: Endpoint) -> DataFrame:
        fields = [
            replace(field, lenient=field.type is DOUBLE)
            for field in endpoint.lake_fields
        ]
        candidates = dead_letters.filter(
            f"target_table = '{endpoint.lake.name}' AND reason = 'unreadable'"
        )
        valid_messages = truncate_lineage(
            filter_valid_messages(
                parse_messages(candidates.select(*MESSAGE_COLUMNS), fields)
            )
        )
        new_messages = deduplicate_new_records(
            valid_messages,
            read_connector_rows(warehouse, endpoint),
            position_columns,
            position_columns,
        )
        replayed = to_lake_rows(new_messages).selectExpr("*", "true AS replayed")
        warehouse.table(endpoint.lake).append(replayed)
        return valid_messages.selectExpr(
            "topic", *position_columns, "true AS recovered"
        )

    recovered = union_all(
        run_in_parallel(warehouse.spark, replay_endpoint, (MARKETS, TRADES))
    )
    return (
        dead_letters.filter(
            dead_letters["target_table"].isin([spec.name for spec in LAKE_TABLES])
        )
        .join(recovered, ["topic", *position_columns], "left")
        .selectExpr(
            "topic",
            *position_columns,
            "reason",
            "field_names",
            "recovered IS TRUE AS recovered",
        )
    )


def replay_dead_letters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the connector and then a replay; return each dead letter with its recovery status."""
    return replay(load_topic_backlog(spark, data_dir, output_dir=output_dir))
