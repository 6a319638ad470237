"""Per-key operations: deduplication, merging and surrogate id generation.

An `order` is a list of SQL sort expressions in order of precedence, with nulls sorting lowest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators.joins import prefilter_by_keys


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, according to `order`."""
    return top_n_per_key(rows, key, order, 1, "_place").drop("_place")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, according to `order`."""
    return first_per_key(rows, key, [f"{expr} DESC" for expr in order])


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows for each key, with their 1-based rank in `rank_col`.

    Spark applies the rank limit both before and after the shuffle, so even a hot key shuffles at
    most `n` rows from each task.
    """
    window = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)}"
    ranked = rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {n}")


def deduplicate_with_count(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], keep: str, count_as: str
) -> DataFrame:
    """Keep the "first" or "last" row of each key and count the key's rows in the same pass."""
    agg_func = {"first": "min_by", "last": "max_by"}[keep]
    value_cols = ", ".join(name for name in rows.columns if name not in key)
    return (
        rows.groupBy(*key)
        .agg(
            F.expr(
                f"{agg_func}(struct({value_cols}), struct({', '.join(order)})) AS _kept"
            ),
            F.expr(f"count(*) AS {count_as}"),
        )
        .select(*key, "_kept.*", count_as)
    )


def deduplicate_new_records(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first `incoming` row for each key that is not in `existing`.

    Stage `incoming` first, as it is read twice. Spark would push an anti join below the
    deduplication, sending all duplicates of a key to one task. An outer join runs after the
    deduplication and reuses its shuffle.
    """
    existing_keys = prefilter_by_keys(existing, incoming, key).selectExpr(
        *key, "true AS _is_stored"
    )
    joined = first_per_key(incoming, key, order).join(existing_keys, list(key), "left")
    return joined.filter("_is_stored IS NULL").drop("_is_stored")


def with_existing_values(
    rows: DataFrame, table: DataFrame, key: Sequence[str], **exprs: str
) -> DataFrame:
    """Left join the SQL `exprs`, evaluated on `table`, onto `rows`, which must have unique keys."""
    aliased = (f"{expr} AS {name}" for name, expr in exprs.items())
    return rows.join(
        prefilter_by_keys(table, rows, key).selectExpr(*key, *aliased),
        list(key),
        "left",
    )


def with_surrogate_ids(rows: DataFrame, id_col: str, after: int) -> DataFrame:
    """Add unique ids greater than `after`. Sort `rows` first to keep task retries deterministic.

    Ids are generated per partition, so they have gaps and no single task processes all the rows.
    """
    return rows.selectExpr(
        "*", f"monotonically_increasing_id() + {after + 1} AS {id_col}"
    )


def get_max_id(rows: DataFrame, id_col: str) -> int:
    """Return the maximum value of `id_col`, or 0 if there are no rows."""
    return rows.selectExpr(f"coalesce(max({id_col}), 0)").first()[0]
