"""Tests for substring deduplication against a brute-force comparison of all windows."""

import random

import numpy as np
import pytest

from marketflow.llm.queries import substring_dedup
from marketflow.llm.recompression import window_anchors
from marketflow.llm.substrings import (
    _deduplicate_keys_in_batch,
    remove_repeated_passages,
)
from marketflow.llm.words import mix64, run_start_mask
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_words,
    run_sql_form,
    words_of,
)
from tests.support import assert_same_rows, collect_rows, values


def brute_force_dedup(docs, window):
    def get_windows(text):
        words = words_of(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in docs:
        for passage in get_windows(text) if doc_id is not None else ():
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    results = []
    for doc_id, text in docs:
        passages = enumerate(get_windows(text) if doc_id is not None else ())
        removed_positions = {
            i + n
            for i, passage in passages
            if min_doc_ids[passage] < doc_id
            for n in range(window)
        }
        retained_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(retained_words) + len(removed_positions),
                len(removed_positions),
                retained_words,
            )
        )
    return sorted(results, key=repr)


def collect_dedup_results(spark, docs, window):
    rows = collect_rows(remove_repeated_passages(make_df(spark, docs), window))
    results = [
        (r["doc_id"], r["n_words"], r["n_removed"], words_of(r["text"])) for r in rows
    ]
    return sorted(results, key=repr)


@pytest.mark.parametrize("width", [1, 2, 5, 13, 50])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
def test_equal_windows_have_equal_anchors_regardless_of_context(width, alphabet):
    rng = random.Random(width * alphabet)
    words = rng.choices(range(alphabet), k=200)
    while len(words) < 30_000:
        start = rng.randrange(len(words))
        length = rng.randint(1, 2 * width + 3)
        words += words[start : start + length] * rng.choice([1, 1, 1, 2, 9])
        words += rng.choices(range(alphabet), k=rng.randrange(3))
    anchors = window_anchors(
        mix64(np.array(words, np.uint64) + np.uint64(width)), width
    )
    assert len(anchors) == len(words) - width + 1
    anchor_by_window = {}
    for i, anchor in enumerate(anchors):
        assert (
            anchor_by_window.setdefault(tuple(words[i : i + width]), anchor) == anchor
        )


def test_anchors_are_sparse_and_do_not_collide():
    words = mix64(np.random.default_rng(0).integers(1, 2000, 100_000).astype(np.uint64))
    anchors = window_anchors(words, 13)
    assert run_start_mask(anchors).sum() < 0.33 * len(words)
    assert not set(anchors[:49_980]) & set(anchors[50_000:])


def test_only_lowest_doc_id_in_batch_keeps_shared_shuffle_key():
    keys, min_ids, max_ids = _deduplicate_keys_in_batch(
        np.full(1000, 7, np.uint64), np.arange(1000, 0, -1)
    )
    assert len(set(keys)) == 1000 and keys[-1] == 7
    assert set(min_ids) == {1} and set(max_ids) == {1000}


@pytest.mark.parametrize("window", [4, 13])
def test_matches_brute_force_on_shared_passages_runs_and_edge_cases(
    spark, like_a_cluster, window
):
    rng = random.Random(window)
    pool = (
        random_words(0, 400)
        + ["la"] * 40
        + ["tick", "tock"] * 20
        + random_words(1, 200, vocabulary=3)
    )
    texts = []
    for i in range(80):
        words = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(len(pool))
            length = rng.choice([window - 1, window, 60])
            words += pool[start : start + length] + random_words(
                f"{i}-{start}", rng.randrange(9)
            )
        texts.append(
            "".join(word + rng.choice(["  ", " ", "\n", "\t"]) for word in words)
        )
    long_doc = random_words(2, 250_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        " ".join(long_doc[-30:]),
        " ".join(long_doc[:20]),
    ]
    docs = list(zip(rng.sample(range(-50, 900), len(texts)), texts))
    docs += [
        docs[3],
        docs[3],
        (docs[4][0], " ".join(pool)),
        (None, " ".join(pool)),
        (None, None),
    ]
    assert collect_dedup_results(spark, docs, window) == brute_force_dedup(docs, window)


def test_preserves_whitespace_and_reports_removed_spans_in_code_points(spark):
    docs = [(1, "b c d"), (2, "😀\n\nb  c\td\ne  f b c d")]
    deduped_df = remove_repeated_passages(make_df(spark, docs), window=3).filter(
        "doc_id = 2"
    )
    removed_spans = [{"start": 3, "end": 9}, {"start": 15, "end": 20}]
    assert values(deduped_df, "text", "removed") == [("😀\n\ne  f ", removed_spans)]


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(spark, [], 13) == []


def test_sample_matches_sql_reference(spark, sample_dir):
    expected = run_sql_form(sample_dir, "substring_dedup")
    assert_same_rows(collect_rows(substring_dedup(spark, sample_dir)), expected)
