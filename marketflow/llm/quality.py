"""Evaluate texts with a cascade of quality rules that short-circuits on the first rejection.

Each rule's cost and rejections are profiled on a sample. The rules are then ordered by rejections
per unit cost, counting only the texts that pass the earlier rules, and compiled into a single CASE
expression. The order affects the cost and which rule is reported, but never which texts are kept.
Only the DataFrame API is used, and evaluation requires no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    reflect,
    struct,
    when,
)

from marketflow.llm.expressions import let
from marketflow.llm.tasks import text_or_empty
from marketflow.llm.text_measures import TextMetrics


@dataclass(frozen=True)
class QualityRule:
    """A named predicate for rejecting a text."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its mean cost and its rejection rate on the texts that reach it."""

    rule: QualityRule
    nanoseconds: float
    rejected_share: float


BASIC_RULES = (
    QualityRule("too_few_words", lambda metrics: metrics["n_words"] < 10),
    QualityRule(
        "repeated_phrases",
        lambda metrics: 100 * metrics["n_repeat_words"] > 20 * metrics["n_words"],
    ),
)
RULES = (
    *BASIC_RULES,
    QualityRule(
        "many_symbols", lambda metrics: 10 * metrics["n_symbols"] > metrics["n_words"]
    ),
    QualityRule(
        "repeated_lines",
        lambda metrics: 2 * metrics["n_dup_lines"] > metrics["n_lines"],
    ),
    QualityRule(
        "stuttering",
        lambda metrics: 3 * metrics["n_doubled_words"] > metrics["n_words"],
    ),
    QualityRule(
        "short_words", lambda metrics: metrics["word_chars"] < 2 * metrics["n_words"]
    ),
    QualityRule(
        "long_words", lambda metrics: metrics["word_chars"] > 15 * metrics["n_words"]
    ),
    QualityRule(
        "few_letters",
        lambda metrics: 2 * metrics["n_non_letters"] > metrics["word_chars"],
    ),
    QualityRule(
        "shouting", lambda metrics: 2 * metrics["n_capitals"] > metrics["word_chars"]
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Profile the rules on about `sample_rows` documents and order them by rejections per unit cost.

    Each rule is timed on the executors, so scheduling and scan time are excluded.
    """

    def profile_rules(text: Column) -> Column:
        nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
        reject_flags = [
            coalesce(rule.rejects(TextMetrics(text)), lit(False)) for rule in rules
        ]
        start = nano_time.alias("began")
        end = nano_time.alias("ended")
        return array(
            *(struct(start, flag.alias("rejects"), end) for flag in reject_flags)
        )

    if not rules:
        return []
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed)
    profiles = sample.select(let(text_or_empty(), profile_rules).alias("trials"))
    durations = [
        expr(f"sum(trials[{i}].ended - trials[{i}].began)") for i in range(len(rules))
    ]
    outcomes = (
        profiles.groupBy(col("trials.rejects").alias("verdicts"))
        .agg(count("*").alias("texts"), array(*durations).alias("nanoseconds"))
        .collect()
    )
    n_sampled = max(sum(row.texts for row in outcomes), 1)
    costs = [
        sum(row.nanoseconds[i] for row in outcomes) / n_sampled
        for i in range(len(rules))
    ]
    return order_rules(
        rules, costs, {tuple(row.verdicts): row.texts for row in outcomes}
    )


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Order the rules greedily by how many of the remaining texts they reject per unit cost.

    `outcome_counts` maps each combination of reject flags to its number of texts. Ties go to the
    cheaper rule.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        reject_counts = {
            i: sum(n for flags, n in outcome_counts.items() if flags[i])
            for i in remaining
        }
        best = max(
            remaining, key=lambda i: (reject_counts[i] / max(costs[i], 1), -costs[i])
        )
        rejection_rate = reject_counts[best] / max(sum(outcome_counts.values()), 1)
        steps.append(CascadeStep(rules[best], costs[best], rejection_rate))
        outcome_counts = {
            flags: n for flags, n in outcome_counts.items() if not flags[best]
        }
        remaining.remove(best)
    return steps


def evaluate_quality(
    docs: DataFrame,
    cascade: Sequence[CascadeStep] | None = None,
    report: Sequence[str] = (),
) -> DataFrame:
    """Return doc_id, the `report` metrics, rejected_by (a rule name or null) and kept for each row.

    Reported metrics are computed once per row and reused by the rules. Other metrics are computed
    only for rows that reach a rule that needs them. If no `cascade` is given, one is planned on
    `docs` from the default rules.

    A null text is treated as empty, so it has too few words. Each row is evaluated on its text
    alone, so null or duplicate doc_ids pass through unchanged. Other columns are ignored.
    """
    cascade = plan_cascade(docs) if cascade is None else cascade
    df = docs.select("doc_id", text_or_empty().alias("text"))
    precomputed = {}
    for names in (["words"], report) if report else ():
        df = df.withColumns(
            {name: TextMetrics(col("text"), precomputed)[name] for name in names}
        )
        precomputed |= {name: col(name) for name in names}

    metrics = TextMetrics(col("text"), precomputed)
    first_rejection = when(lit(False), lit(None).cast("string"))
    for step in cascade:
        first_rejection = first_rejection.when(
            step.rule.rejects(metrics), step.rule.name
        )
    evaluated = df.select("doc_id", *report, first_rejection.alias("rejected_by"))
    return evaluated.withColumn("kept", col("rejected_by").isNull())
