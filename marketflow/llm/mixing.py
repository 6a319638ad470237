"""Mix sources to target weights by allocating a token budget over a domain-language-source tree.

Each node splits its budget among its children by weight. Budget beyond a child's capacity is
redistributed to its siblings, and moves up to its ancestors' siblings only when the whole subtree
is exhausted. A leaf fills its budget with full epochs followed by a prefix of one more epoch, in a
seeded order.

The prefix is found without sorting the leaf: the sort key range is split into slices, per-slice
token totals identify the slice where the budget runs out, that slice is split again, and only the
final slice is ranked. This yields one cutoff per leaf, so texts are filtered without a shuffle.
Only the DataFrame API is used.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from marketflow.llm.tasks import materialize, text_or_empty
from marketflow.operators.joins import lookup_join

WILDCARD = "*"
LEVELS = ["domain", "lang", "source"]

# Number of leading sort key bits that identify a slice in each of the two passes.
_SLICE_BITS = (8, 16)


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration of the target data mixture.

    `domains` maps each source to its domain; unmapped sources go to `other_domain`. `weights` maps
    a node's path to its weight relative to its siblings: ("web",), ("web", "en") or ("web", "en",
    "news"). A path with WILDCARD for all ancestors, such as (WILDCARD, "en"), is the fallback when
    no exact path matches. The default weight is 1, and a weight of 0 excludes a subtree. The budget
    is `total_tokens` if set, otherwise `corpus_share` times the corpus token count. No document is
    sampled more than `max_epochs` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    other_domain: str = "other"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        amounts = [*self.weights.values(), self.corpus_share, self.total_tokens or 0]
        if min(amounts) < 0 or self.max_epochs < 1:
            raise ValueError(
                "Weights and budgets cannot be negative, and one epoch is the least"
            )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Sample documents until every leaf's budget is filled. `docs` also needs `lang` and `source`.

    `token_count` gives a row's token count and defaults to its word count. Returns one row per
    sample: document (the input row as a struct, to avoid column name collisions), domain, epoch
    (zero-based), n_tokens and tokens_used. A leaf's last sample may exceed the budget, in which
    case only some of its tokens are used.

    A null lang or source forms its own node. A null text or token count is treated as zero tokens;
    such rows use no budget and are sampled if they fall within the cutoff. A row's sort key is
    derived from its doc_id (which may be null) and its text. Duplicate rows tie and are sampled
    together, so each row tied at a cutoff uses the remaining tokens.
    """
    token_count = (
        regexp_count(text_or_empty(), lit(r"\S+"))
        if token_count is None
        else token_count
    )
    source = col("source").cast("string")
    annotated_docs = docs.select(
        struct("*").alias("document"),
        coalesce(_map_lookup(config.domains, source), lit(config.other_domain)).alias(
            "domain"
        ),
        col("lang").cast("string").alias("lang"),
        source.alias("source"),
        xxhash64("doc_id", text_or_empty()).alias("identity"),
        greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
    )
    doc_sizes = materialize(annotated_docs.drop("document"))
    leaves = doc_sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("available"))
    epoch_budgets = materialize(
        allocate_leaf_budgets(materialize(leaves), config)
        .filter("budget > 0")
        .selectExpr(
            *LEVELS, "(budget - 1) div available AS last_epoch", "available", "budget"
        )
        .selectExpr(
            *LEVELS,
            "last_epoch",
            "available",
            "budget - last_epoch * available AS rest",
        )
    )
    docs_with_cutoffs = lookup_join(
        annotated_docs,
        materialize(_compute_last_epoch_cutoffs(doc_sizes, epoch_budgets, config)),
        LEVELS,
        "inner",
    )
    epoch_expr = "explode(sequence(0L, last_epoch)) AS epoch"
    tokens_used_expr = "if(epoch = last_epoch AND place = cutoff, least(left_at_cutoff, n_tokens), n_tokens)"
    return (
        docs_with_cutoffs.withColumn("place", _last_epoch_sort_key(config))
        .selectExpr("*", epoch_expr)
        .filter("epoch < last_epoch OR place <= cutoff OR is_whole")
        .selectExpr(
            "document",
            "domain",
            "epoch",
            "n_tokens",
            f"{tokens_used_expr} AS tokens_used",
        )
    )


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a `budget` column to the leaves (domain, lang, source, available) that have capacity."""
    is_included = (
        least(*(_node_weight(config, LEVELS[:depth]) for depth in (1, 2, 3))) > 0
    )
    capacity = when(is_included, col("available") * config.max_epochs).otherwise(0)
    leaves = leaves.withColumn("capacity", capacity)

    def aggregate_nodes(path: list[str]) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("capacity", "available"))
        return (
            leaves.groupBy(*path)
            .agg(*totals)
            .withColumn("weight", _node_weight(config, path))
        )

    # A single-partition window is safe here because the config bounds the number of domains.
    global_window = Window.partitionBy()
    default_budget = F.round(
        F.sum("available").over(global_window) * float(config.corpus_share)
    )
    requested_budget = coalesce(lit(config.total_tokens), default_budget).cast("long")
    total_budget = least(requested_budget, F.sum("capacity").over(global_window))
    nodes = _allocate_child_budgets(
        aggregate_nodes(["domain"]).withColumn("to_divide", total_budget), [], "domain"
    )
    for depth in (1, 2):
        parent_cols = LEVELS[:depth]
        child_col = LEVELS[depth]
        budgets = nodes.select(*parent_cols, col("budget").alias("to_divide"))
        nodes = _allocate_child_budgets(
            lookup_join(
                aggregate_nodes([*parent_cols, child_col]),
                budgets,
                parent_cols,
                "inner",
            ),
            parent_cols,
            child_col,
        )
    return nodes.select(*LEVELS, "available", "budget")


def _allocate_child_budgets(
    children: DataFrame, parent_cols: list[str], child_col: str
) -> DataFrame:
    """Allocate by water-filling: each child gets its weight times a common rate, up to its capacity.

    With children sorted by capacity / weight, the rate is the maximum over all suffixes of the
    budget left by the preceding children divided by the suffix's total weight. Rounding is applied
    to the running totals so that the allocations sum to the parent's budget.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), child_col)
    prefix_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), col(child_col).desc()
    )
    remaining_budget = (
        col("to_divide") - F.sum("capacity").over(prefix_window) + col("capacity")
    )
    unrounded_budget = least(
        col("capacity"), F.max("rate").over(sibling_window) * col("weight")
    )
    rounded_budget = col("reached") - lag("reached", 1, 0).over(ordered_window)
    return (
        children.filter("capacity > 0")
        .withColumn("rate", remaining_budget / F.sum("weight").over(suffix_window))
        .withColumn("ideal", unrounded_budget)
        .withColumn("reached", F.round(F.sum("ideal").over(prefix_window)).cast("long"))
        .withColumn("budget", least(rounded_budget, col("capacity")))
    )


def _compute_last_epoch_cutoffs(
    doc_sizes: DataFrame, epoch_budgets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Find the sort key at which each leaf's budget runs out in its last epoch."""
    candidates = lookup_join(doc_sizes, epoch_budgets, LEVELS, "inner").withColumn(
        "place", _last_epoch_sort_key(config)
    )
    for bits in _SLICE_BITS:
        candidates = candidates.withColumn("slice", shiftright("place", 64 - bits))
        cutoff_slices = materialize(_find_budget_cutoff(candidates, "slice"))
        candidates = lookup_join(
            candidates.drop("rest"), cutoff_slices, [*LEVELS, "slice"], "inner"
        )
    cutoffs = _find_budget_cutoff(candidates, "place").selectExpr(
        *LEVELS, "place AS cutoff", "rest AS left_at_cutoff"
    )
    last_epochs = epoch_budgets.selectExpr(
        *LEVELS, "last_epoch", "rest = available AS is_whole"
    )
    return lookup_join(last_epochs, cutoffs, LEVELS, "inner")


def _find_budget_cutoff(df: DataFrame, order: str) -> DataFrame:
    """Find the `order` value at which each leaf's running token total reaches its `rest` budget.

    In the result, `rest` is the budget remaining just before that value.
    """
    totals = df.groupBy(*LEVELS, "rest", order).agg(F.sum("n_tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*LEVELS).orderBy(order)
    ) - col("tokens")
    return (
        totals.withColumn("rest", col("rest") - preceding_tokens)
        .filter("rest > 0 AND rest <= tokens")
        .select(*LEVELS, order, "rest")
    )


def _last_epoch_sort_key(config: MixtureConfig) -> Column:
    return xxhash64(lit(config.seed).cast("long"), "last_epoch", "identity")


def _node_weight(config: MixtureConfig, path: list[str]) -> Column:
    weights = {key: float(weight) for key, weight in config.weights.items()}
    wildcard_path = array(*[lit(WILDCARD)] * (len(path) - 1), path[-1])
    return coalesce(
        _map_lookup(weights, array(*path)),
        _map_lookup(weights, wildcard_path),
        lit(1.0),
    )


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    if not mapping:
        return lit(None)
    entries = chain.from_iterable(mapping.items())
    literals = (
        lit(list(entry) if isinstance(entry, tuple) else entry) for entry in entries
    )
    return try_element_at(create_map(*literals), key)
