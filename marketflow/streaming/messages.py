"""Parse topic messages and convert invalid ones to dead letters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketflow.operators.records import Field, parse_fields
from marketflow.schemas import TableSpec
from marketflow.sources.topics import MESSAGE_COLUMNS

# Sort key for messages within a topic.
MESSAGE_ORDER = ("offset_no", "partition_no")
# The sort key as a struct. Rows that did not come from a message sort first.
POSITION_STRUCT = f"struct({', '.join(MESSAGE_ORDER)})"

DEAD_LETTERS = TableSpec(
    "dead_letters",
    "Each message that a stream skipped, with its original bytes and the reason",
    MESSAGE_COLUMNS
    | {"target_table": "string", "reason": "string", "field_names": "string"},
)


def parse_messages(
    messages_df: DataFrame,
    fields: Sequence[Field],
    tasks: int | None = None,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Parse messages into typed columns, setting `reason` and `field_names` for invalid ones.

    Topics have few partitions and hot keys skew them. Parsing costs far more than a shuffle, so
    messages are first repartitioned evenly, into `tasks` partitions or a count based on data size.
    The `groups` columns are preserved, and range partitioning keeps each group in only as many
    partitions as its size requires.
    """
    reason_sql = """CASE
        WHEN NOT is_json THEN 'not_json'
        WHEN missing != '' THEN 'missing_required'
        WHEN unreadable != '' THEN 'unreadable'
    END"""
    repartition = messages_df.repartitionByRange if groups else messages_df.repartition
    repartitioned_df = repartition(*([tasks] if tasks else []), *groups, *MESSAGE_ORDER)
    records_df = repartitioned_df.selectExpr(
        "*", "try_validate_utf8(string(msg_value)) AS record"
    )
    return parse_fields(records_df, fields).selectExpr(
        *groups,
        *MESSAGE_COLUMNS,
        *(field.name for field in fields),
        f"{reason_sql} AS reason",
        "if(is_json, coalesce(nullif(missing, ''), nullif(unreadable, '')), NULL) AS field_names",
    )


def filter_valid_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the valid messages from the output of `parse_messages`."""
    return parsed_df.filter("reason IS NULL")


def to_dead_letters(
    parsed_df: DataFrame, target: TableSpec, groups: Sequence[str] = ()
) -> DataFrame:
    """Convert invalid messages to dead letters for `target`, preserving the `groups` columns."""
    return parsed_df.filter("reason IS NOT NULL").selectExpr(
        *groups,
        *MESSAGE_COLUMNS,
        f"'{target.name}' AS target_table",
        "reason",
        "field_names",
    )
