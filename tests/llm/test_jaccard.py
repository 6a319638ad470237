"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketflow.llm.jaccard import (
    JoinSettings,
    _prune_candidate_pairs,
    drop_near_duplicates,
    jaccard_join,
)
from marketflow.llm.minhash import Shingles, posterior_tail_probability
from marketflow.llm.queries import near_duplicate_classes
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_words, words_of
from tests.support import read_table_rows, values


def shingle_set(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_clusters(docs):
    shingles = {
        doc_id: shingle_set(text) for doc_id, text in docs if doc_id is not None
    }
    link_counts = dict.fromkeys(shingles, 0)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in shingles
    )


def apply_random_edits(words, num_edits, seed):
    edited = list(words)
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        edited[position] = f"edit{seed}x{position}"
    return " ".join(edited)


@pytest.fixture(scope="module")
def docs():
    cluster_words = random_words(1, 150)
    chain_words = random_words(2, 600)
    base_words = random_words(3, 104)
    texts = [apply_random_edits(cluster_words, i % 5, i) for i in range(120)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 15)]
    texts += [
        " ".join(base_words),
        " ".join(base_words[:84]),
        " ".join(base_words[21:]),
    ]
    texts += [
        " ".join(random_words(seed, 40) + cluster_words[:60]) for seed in range(10, 50)
    ]
    texts += [
        "a b",
        "a  b",
        "b a",
        "la " * 9,
        "la " * 90,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        apply_random_edits(random_words(4, 60_000), num_edits, num_edits)
        for num_edits in (0, 900, 3000)
    ]
    rows = list(zip(random.Random(5).sample(range(-99, 999), len(texts)), texts))
    return [*rows, rows[0], rows[-1], (None, rows[1][1]), (None, None)]


@pytest.mark.parametrize("settings", [JoinSettings(), JoinSettings(block_texts=16)])
def test_join_finds_each_pair_once_for_any_block_size(
    spark, like_a_cluster, docs, settings
):
    actual = values(
        jaccard_join(make_df(spark, docs), settings), "doc_id", "class_id", "n_links"
    )
    assert sorted(actual) == brute_force_clusters(docs)


def test_dedup_keeps_one_row_per_cluster_and_preserves_schema(spark, docs):
    docs_df = make_df(spark, [*docs, (2000, "two texts"), (2000, "under one id")])
    deduped_df = drop_near_duplicates(docs_df)
    representative_ids = {class_id for _, class_id, _ in brute_force_clusters(docs)}
    assert deduped_df.dtypes == docs_df.dtypes
    assert values(deduped_df, "doc_id") == sorted(
        [*representative_ids, 2000, None, None], key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).isEmpty()


def test_posterior_tail_matches_numerical_integration():
    similarity = np.linspace(0, 1, 200_001)
    for matches in (10, 22, 26, 32):
        likelihood = similarity**matches * (1 - similarity) ** (32 - matches)
        tail = likelihood[similarity >= 0.8].sum() / likelihood.sum()
        assert posterior_tail_probability(0.8, matches, 32) == pytest.approx(
            tail, rel=1e-3
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    originals = [random_words(seed, 104) for seed in range(300)]
    texts = [
        " ".join(words[:length]) for length in (104, 84, 34) for words in originals
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    left_idx = np.tile(np.arange(300), 2)
    right_idx = np.arange(300, 900)
    assert set(shingles.jaccard(left_idx, right_idx)) == {0.8, 0.3}
    assert _prune_candidate_pairs(shingles, left_idx, right_idx, JoinSettings())[
        1
    ].tolist() == list(range(300, 600))


def test_sample_matches_brute_force(spark, sample_dir):
    sample = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    actual = values(
        near_duplicate_classes(spark, sample_dir), "doc_id", "class_id", "n_links"
    )
    assert sorted(actual) == brute_force_clusters(sample)
