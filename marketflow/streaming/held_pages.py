"""Buffer pages so that a stream can complete pulls that span multiple micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from marketflow.operators.keyed import last_per_key
from marketflow.operators.pulls import PULL_KEY
from marketflow.schemas import TableSpec
from marketflow.session import union_all
from marketflow.sources.pages import PAGE_COLUMNS
from marketflow.sources.warehouse import Warehouse

HELD_PAGES = TableSpec(
    "held_pages",
    "The pages of each stream's broken pulls; a row without a page_id releases a pull that loaded",
    {"stream": "string"} | PAGE_COLUMNS,
)


class PageBatch:
    """A micro-batch whose `pages` combines new pages with buffered pages from the same pulls."""

    def __init__(self, warehouse: Warehouse, stream: str, new_pages_df: DataFrame):
        self._table = warehouse.table(HELD_PAGES)
        self._stream = stream
        self._arrived = new_pages_df
        join_keys = list(PULL_KEY)
        buffered_df = self._table.read(missing_ok=True).filter(col("stream") == stream)
        pending_df = buffered_df.join(
            buffered_df.filter("page_id IS NULL"), join_keys, "left_anti"
        )
        self._resumed = pending_df.join(new_pages_df, join_keys, "left_semi").select(
            *PAGE_COLUMNS
        )
        self.pages = new_pages_df.unionByName(self._resumed)

    def hold_broken(self, outcomes_df: DataFrame, token: str) -> None:
        """Buffer the pages of pulls with an error `status` and release the others.

        Call this after the batch's other writes so that a replay sees the same buffered pages.
        """
        join_keys = list(PULL_KEY)
        is_error = lower("status") == "error"
        buffered_df = self._arrived.join(
            outcomes_df.filter(is_error), join_keys, "left_semi"
        )
        tombstones_df = (
            outcomes_df.filter(~is_error)
            .select(join_keys)
            .join(self._resumed, join_keys, "left_semi")
        )
        changes_df = union_all([buffered_df, tombstones_df]).withColumn(
            "stream", lit(self._stream)
        )
        self._table.append(changes_df, token)


def get_final_pull_outcomes(warehouse: Warehouse, log_spec: TableSpec) -> DataFrame:
    """Return one log row per pull, preferring OK. A pull logs ERROR until all its pages arrive."""
    return last_per_key(
        warehouse.table(log_spec).read(missing_ok=True), PULL_KEY, ["status = 'OK'"]
    )
