"""Tests for token budgets against worked examples and sampling against a full sort of each leaf."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, coalesce, lit, xxhash64

from marketflow.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    allocate_leaf_budgets,
    mix_sources,
)
from marketflow.llm.queries import source_mixture
from marketflow.session import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_no_python_udfs, make_df, words_of
from tests.support import collect_rows, read_table_rows, values

LEAF_COLUMNS = {
    "domain": "string",
    "lang": "string",
    "source": "string",
    "available": "bigint",
}
LEAVES = [
    ("web", "en", "tiny", 10),
    ("web", "en", "large", 10_000),
    ("web", "fr", "small", 50),
    ("books", "en", "shelf", 600),
]
WEIGHTS = {("web",): 1, ("books",): 1, (WILDCARD, "en"): 3}


def compute_budgets(spark, leaves, config):
    rows = collect_rows(
        allocate_leaf_budgets(create_literal_df(spark, LEAF_COLUMNS, leaves), config)
    )
    return {(row["domain"], row["lang"], row["source"]): row["budget"] for row in rows}


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        pytest.param({"total_tokens": 32}, [6, 6, 4, 16], id="plenty"),
        pytest.param(
            {"total_tokens": 320}, [10, 110, 40, 160], id="a source falls short"
        ),
        pytest.param(
            {"total_tokens": 1000}, [10, 440, 50, 500], id="a language falls short"
        ),
        pytest.param(
            {"total_tokens": 2000}, [10, 1340, 50, 600], id="a domain falls short"
        ),
        pytest.param(
            {"total_tokens": 2000, "max_epochs": 2}, [20, 880, 100, 1000], id="epochs"
        ),
        pytest.param(
            {"corpus_share": 9}, [10, 10_000, 50, 600], id="everything falls short"
        ),
        pytest.param(
            {"total_tokens": 100, "weights": WEIGHTS | {("web", "en"): 0}},
            [0, 0, 50, 50],
            id="a full path wins",
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, changes, expected
):
    budgets = compute_budgets(
        spark, LEAVES, replace(MixtureConfig(weights=WEIGHTS, max_epochs=1), **changes)
    )
    assert [budgets.get(leaf[:3], 0) for leaf in LEAVES] == expected


@pytest.mark.parametrize("seed", [0, 1])
def test_samples_full_epochs_then_prefix_of_seeded_order(spark, like_a_cluster, seed):
    rng = random.Random(7)
    texts = [*(f"{n} " * rng.randrange(30) for n in range(9000)), *EDGE_CASE_TEXTS]
    sources = ["hot"] * 12 + ["a", "b", None]
    docs = [
        (n or None, text, rng.choice(["en", "en", "fr", None]), rng.choice(sources))
        for n, text in enumerate(texts)
    ]
    config = MixtureConfig(
        {"hot": "web", "a": "web"}, WEIGHTS, total_tokens=90_001, seed=seed
    )
    doc_hash = xxhash64("doc_id", coalesce("text", lit("")))
    sort_keys = [
        xxhash64(*(lit(n).cast("long") for n in (seed, e)), doc_hash) for e in range(4)
    ]
    docs_by_leaf = defaultdict(list)
    for row in collect_rows(
        make_df(spark, docs, clashing=False).withColumn("places", array(*sort_keys))
    ):
        leaf = config.domains.get(row["source"], "other"), row["lang"], row["source"]
        docs_by_leaf[leaf].append(
            (row["places"], row["doc_id"], len(words_of(row["text"])))
        )

    expected = []
    leaf_sizes = [
        (*leaf, sum(tokens for *_, tokens in rows))
        for leaf, rows in docs_by_leaf.items()
    ]
    for leaf, remaining in compute_budgets(spark, leaf_sizes, config).items():
        for epoch in range(config.max_epochs):
            for _, doc_id, tokens in sorted(
                docs_by_leaf[leaf], key=lambda row: row[0][epoch]
            ):
                if remaining > 0 and tokens:
                    expected.append((doc_id, epoch, min(tokens, remaining)))
                remaining -= tokens
    sampled_df = mix_sources(make_df(spark, docs), config)
    actual = values(
        sampled_df.filter("n_tokens > 0"), "document.doc_id", "epoch", "tokens_used"
    )
    assert actual == sorted(expected, key=repr)
    assert (
        sum(tokens_used for *_, tokens_used in actual) == 90_001
        and max(row[1] for row in actual) > 0
    )
    assert_no_python_udfs(sampled_df)


def test_duplicate_rows_are_sampled_together_with_columns_preserved(spark):
    docs_df = make_df(spark, [(1, "a b c", "en", "s")] * 2)
    sampled_df = mix_sources(docs_df, MixtureConfig(total_tokens=2))
    assert values(sampled_df, "tokens_used") == [2, 2]
    assert collect_rows(sampled_df.select("document.*")) == collect_rows(docs_df)


@pytest.mark.parametrize("docs", [[], [(1, None, None, None)]])
def test_input_without_tokens_returns_no_rows(spark, docs):
    assert mix_sources(make_df(spark, docs), MixtureConfig()).isEmpty()


def test_sample_mixture_matches_domain_weights(spark, sample_dir):
    tokens_by_domain = Counter()
    for row in collect_rows(source_mixture(spark, sample_dir)):
        tokens_by_domain[row["domain"]] += row["tokens_used"]
    total = sum(
        len(words_of(row["text"])) for row in read_table_rows(sample_dir, "documents")
    )
    assert tokens_by_domain.total() == total
    targets = {
        "web": total * 45 / 95,
        "news": total * 25 / 95,
        "books": total * 25 / 95,
    }
    assert dict(tokens_by_domain) == pytest.approx(targets, abs=1)
