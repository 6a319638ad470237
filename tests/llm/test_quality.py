"""Tests for quality metrics against a Python reference, and for rule ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import assert_true

from marketflow.llm.quality import (
    RULES,
    QualityRule,
    CascadeStep,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from marketflow.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_df,
    get_executed_plan,
    random_words,
    words_of,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows, values

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": "only three words",
    "repeated_phrases": " ".join(random_words(1, 30) + random_words(2, 10) * 2),
    "many_symbols": "# ".join(random_words(3, 40)),
    "repeated_lines": "\nmenu\nhome\n".join(
        " ".join(random_words(n, 9)) for n in range(9)
    ),
    "stuttering": " ".join(f"{word} {word}" for word in random_words(4, 20)),
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(word * 5 for word in random_words(5, 20)),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "shouting": " ".join(random_words(6, 40)).upper(),
    None: " ".join(random_words(7, 40)),
}


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def in_order(rules):
    return [CascadeStep(rule, 0, 0) for rule in rules]


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "b ", "ab ", "\n", "\r\n", " \v", "#😀\t", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(600)]
    texts += [
        "a " * 5,
        "a " * 6,
        *EDGE_CASE_TEXTS,
        " ".join(random_words(0, 40_000) * 2 + random_words(1, 9000)),
    ]
    docs = [*enumerate(texts), (None, texts[0]), (1, texts[1])]
    result_df = evaluate_quality(
        make_df(spark, docs), report=list(reference_metrics(""))
    )
    expected = [{"doc_id": doc_id, **reference_metrics(text)} for doc_id, text in docs]
    assert_same_rows(collect_rows(result_df.drop("kept", "rejected_by")), expected)


def test_each_rule_rejects_its_example_regardless_of_order(spark):
    docs_df = make_df(spark, list(enumerate(LOW_QUALITY_TEXTS.values())))
    expected = sorted(
        ((doc_id, name, name is None) for doc_id, name in enumerate(LOW_QUALITY_TEXTS)),
        key=repr,
    )
    for rules in (RULES, RULES[::-1]):
        result_df = evaluate_quality(docs_df, in_order(rules))
        assert values(result_df, "doc_id", "rejected_by", "kept") == expected


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap", lambda metrics: assert_true(metrics["n_words"] >= 10).isNotNull()
    )
    result_df = evaluate_quality(
        make_df(spark, [(1, "short"), (2, LOW_QUALITY_TEXTS[None])]),
        in_order([RULES[0], raising_rule]),
    )
    assert values(result_df, "doc_id", "kept") == [(1, False), (2, True)]


def test_rule_ordering_uses_conditional_rejection_rates():
    rules = [QualityRule(name, None) for name in ("dear", "cheap", "twin", "rare")]
    outcome_counts = {
        (True, True, True, False): 40,
        (True, False, False, False): 20,
        (False, False, False, True): 6,
        (False, False, False, False): 34,
    }
    steps = order_rules(rules, [100, 2, 3, 10], outcome_counts)
    assert [step.rule.name for step in steps] == ["cheap", "rare", "dear", "twin"]
    assert [step.rejected_share for step in steps] == [0.4, 0.1, 20 / 54, 0]


def test_plan_cascade_measures_costs_and_rejection_rates(spark):
    docs_df = make_df(
        spark,
        [(n, "!" * (n % 2) + " ".join(random_words(n, 6000))) for n in range(120)],
    )
    expensive = QualityRule(
        "dear",
        lambda metrics: (metrics["n_repeat_words"] >= 0) & metrics.text.startswith("!"),
    )
    cheap = QualityRule("cheap", lambda metrics: metrics.text.startswith("!"))
    first, second = plan_cascade(docs_df, [expensive, cheap])
    assert (first.rule, first.rejected_share, second.rejected_share) == (cheap, 0.5, 0)
    assert second.nanoseconds > 3 * first.nanoseconds


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_df(spark, [])).isEmpty()


def test_sample_matches_reference_metrics_and_labels(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    result_df = quality_verdicts(spark, sample_dir)
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_executed_plan(result_df)
    label_matches = []
    for row in collect_rows(result_df):
        metrics = reference_metrics(texts.pop(row["doc_id"]))
        base_failed = (
            metrics["n_words"] < 10
            or 5 * metrics["n_repeat_words"] > metrics["n_words"]
        )
        assert metrics.items() <= row.items()
        assert row["base_failed"] == base_failed and not (base_failed and row["kept"])
        if row["doc_id"] in labels and not base_failed:
            label_matches.append(row["kept"] == labels[row["doc_id"]])
    assert not texts and sum(label_matches) >= 0.98 * len(label_matches)
