"""Tests for CRF inference against brute-force enumeration, and for held-out model accuracy.

The toxic words in the small test corpus are synthetic.
"""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from marketflow.llm.crf import fit_crf, forward_backward
from marketflow.llm.queries import (
    is_held_out,
    table,
    train_toxicity_model,
    toxicity_scores,
)
from marketflow.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from marketflow.session import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_words
from tests.support import collect_rows, read_table_rows, values

INSULTS = ["blorfhead", "zzyxnoodle", "qualbag"]
LABEL_COLUMNS = {"doc_id": "bigint", "toxic": "int"}


@pytest.fixture(scope="module")
def model(spark):
    rng, docs = random.Random(9), []
    for i in range(400):
        words = random_words(i, 80, vocabulary=600)
        for _ in range(3 if i % 5 == 0 else 0):
            words.insert(rng.randrange(80), rng.choice(INSULTS))
        docs.append((i, " ".join(words)))
    near_duplicates = [(5 * i, f"{docs[0][1]} bystander {i}") for i in range(100, 160)]
    edge_cases = [(901 + 5 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [*near_duplicates, *edge_cases, docs[1]]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in docs] + [
        (None, 1),
        (2, None),
        (-1, 1),
    ]
    docs_df = make_df(spark, [*docs, (None, "no id")])
    return fit_toxicity(docs_df, create_literal_df(spark, LABEL_COLUMNS, labels))


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.0, 9.0])
def test_marginals_match_brute_force_enumeration(coupling):
    sequences = [
        np.random.default_rng(n).normal(-coupling / 2, 2, n) for n in (1, 9, 2, 6)
    ]
    marginals = []
    pair_marginals = []
    log_partition = 0
    for scores in sequences:
        tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
        pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
        weights = np.exp(tag_sequences @ scores + coupling * pairs.sum(axis=1))
        marginals += list(weights @ tag_sequences / weights.sum())
        pair_marginals += [0, *(weights @ pairs / weights.sum())]
        log_partition += np.log(weights.sum())
    is_first = np.concatenate([np.arange(len(scores)) == 0 for scores in sequences])
    actual = forward_backward(np.concatenate(sequences), coupling, is_first)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        pair_marginals
    )
    assert actual[2].sum() == pytest.approx(log_partition)


def test_crf_tags_ambiguous_token_using_adjacent_token():
    neutral, insult, ambiguous = 0, 1, 2
    tokens = np.tile(
        [neutral, insult, ambiguous, neutral, neutral, ambiguous, neutral, insult], 100
    )
    tags = np.tile([0, 1, 1, 0, 0, 0, 0, 1], 100).astype(bool)
    is_first = np.arange(800) % 8 == 0
    crf = fit_crf(tokens[None], tags, is_first, np.ones(800))
    marginals = forward_backward(
        crf.weight_table()[tokens] + crf.bias, crf.coupling, is_first
    )[0]
    assert marginals == pytest.approx(tags.astype(float), abs=0.05)


def test_spans_locate_toxic_words_at_any_offset(spark, model):
    long_text = " ".join(random_words(1, 200_000, vocabulary=600))
    texts = [
        "😀 Été, you BLORFHEAD! wgi wku (qualbag)",
        f"{long_text} zzyxnoodle",
        long_text,
        "a bystander",
    ]
    rows = collect_rows(
        score_toxicity(make_df(spark, list(enumerate(texts))), model).orderBy("doc_id")
    )
    flagged_words = [
        [t[s["start"] : s["end"]] for s in row["spans"]] for t, row in zip(texts, rows)
    ]
    assert flagged_words == [["BLORFHEAD", "qualbag"], ["zzyxnoodle"], [], []]
    assert [row["score"] >= THRESHOLD for row in rows] == [True, True, False, False]


def test_only_toxic_rows_are_dropped(spark, model):
    clean_docs = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (7, "fine"), (7, "fine")]
    docs_df = make_df(spark, [*clean_docs, (7, "a qualbag"), (None, "blorfhead")])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert values(filtered_df, "doc_id", "text") == sorted(clean_docs, key=repr)
    assert values(score_toxicity(make_df(spark, clean_docs[:3]), model), "score") == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("docs", [[], [(1, "some text"), (2, None)]])
def test_model_trained_without_toxic_examples_drops_no_rows(spark, docs):
    trivial_model = fit_toxicity(
        make_df(spark, docs), create_literal_df(spark, LABEL_COLUMNS, [(1, 0)])
    )
    docs_df = make_df(spark, [*docs, (3, "word " * 50_000)])
    assert drop_toxic(docs_df, trivial_model).count() == len(docs) + 1


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = table(spark, sample_dir, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = table(spark, sample_dir, "documents")
    base_model, flipped_model = (
        train_toxicity_model(docs_df, str(data_dir))
        for data_dir in (sample_dir, tmp_path)
    )
    assert base_model.calibration.tolist() == flipped_model.calibration.tolist()
    assert base_model.crf.weights.tolist() == flipped_model.crf.weights.tolist()


def test_held_out_precision_and_recall_meet_thresholds(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(large_sample_dir, "labels")
    }
    rows = collect_rows(toxicity_scores(spark, large_sample_dir))
    assert all(0 <= row["score"] <= 1 for row in rows)
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    true_positives = sum(
        row["predicted"] * labels[row["doc_id"]] for row in held_out_rows
    )
    assert true_positives >= 0.9 * sum(row["predicted"] for row in held_out_rows)
    assert true_positives >= 0.8 * sum(labels[row["doc_id"]] for row in held_out_rows)
