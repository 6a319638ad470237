"""Joins for inputs of very different sizes, or with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

FILTER_WORDS = 1 << 21


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` with unique join keys, using null-safe equality.

    Spark broadcasts `table` if it is small enough, and otherwise splits skewed partitions across
    tasks. Skew join handling requires both sides to be shuffled for the join itself, but a table
    just deduplicated or grouped by the key would reuse its partitioning. Null-safe equality is
    hashed differently from the plain key, so it always forces a shuffle on both sides.
    """
    key_aliases = {name: f"_looked_up_{name}" for name in on}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), expr(join_condition), how)
    return joined.drop(*key_aliases.values())


def prefilter_by_keys(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return a superset of the `rows` whose key is in `filter_keys`; "left_anti" returns the rest.

    The keys are broadcast as a Bloom filter, so `rows` is filtered map-side to reduce a later
    shuffle. The filter has at most FILTER_WORDS rows regardless of the number of keys. Its false
    positive rate is 0.1% for 2 million keys and 6% for 20 million.
    """

    def key_hash_sql(seed: int) -> str:
        return f"xxhash64({seed}, {', '.join(key)})"

    word_index = f"int(pmod({key_hash_sql(0)}, {FILTER_WORDS}))"
    mask = " | ".join(
        f"shiftleft(1L, int({key_hash_sql(1)} >> {shift} & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = filter_keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0"),
        how,
    )
