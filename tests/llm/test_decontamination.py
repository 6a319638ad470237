"""Test greedy tiling against a brute-force search, and the seed join against all-pairs tiling."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketflow.llm.decontamination import (
    TilingSettings,
    drop_contaminated,
    find_benchmark_overlaps,
)
from marketflow.llm.queries import benchmark_contamination
from marketflow.llm.tiling import greedy_tiles
from marketflow.llm.words import mix64
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_words
from tests.support import collect_rows, read_table_rows, values

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
TOKENS = st.lists(st.integers(1, 3), max_size=30)


def reference_greedy_tiling(pattern, text, min_length):
    pattern, text, tiles = [*pattern, None], [*text, None], []
    while True:
        longest_match = (0, 0, 0)
        for pattern_start, token in enumerate(pattern):
            for text_start in (
                index for index, text_token in enumerate(text) if text_token == token
            ):
                length = 0
                while (
                    None
                    is not pattern[pattern_start + length]
                    == text[text_start + length]
                ):
                    length += 1
                longest_match = max(
                    longest_match,
                    (pattern_start, text_start, length),
                    key=lambda tile: tile[2],
                )
        pattern_start, text_start, length = longest_match
        if length < min_length:
            return tiles
        tiles.append(longest_match)
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


def extract_terms(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@settings(deadline=None, database=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_matches_reference(pattern, text, min_length):
    token_hashes = [mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text)]
    assert greedy_tiles(*token_hashes, min_length) == reference_greedy_tiling(
        pattern, text, min_length
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_seed_join_matches_all_pairs_tiling(spark, block_bytes):
    rng = random.Random(4)
    items = [
        random_words(n, rng.randrange(3, 30), vocabulary=rng.choice([3, 99]))
        for n in range(16)
    ]
    docs = [(None, " ".join(items[1])), *enumerate(EDGE_CASE_TEXTS, 100)]
    for doc_index in range(60):
        words = []
        for item in rng.choices(items, k=2):
            split_points = sorted(rng.choices(range(len(item)), k=3))
            segments = [
                item[a:b] for a, b in zip([0, *split_points], [*split_points, None])
            ]
            for segment in rng.choices(segments, k=4):
                words += segment + random_words(doc_index, rng.randrange(3))
        docs.append((doc_index, " ".join(words)))
    docs.append(docs[0])
    benchmark = [
        *enumerate(map(" ".join, items)),
        (None, " ".join(items[1])),
        (50, None),
        (51, ""),
    ]

    expected = []
    for doc_id, text in docs:
        for item_id, item in benchmark:
            covered_tokens = sum(
                tile[2]
                for tile in reference_greedy_tiling(
                    extract_terms(item), extract_terms(text), 4
                )
            )
            if covered_tokens and covered_tokens / len(extract_terms(item)) >= 0.5:
                expected.append(
                    (doc_id, item_id, covered_tokens / len(extract_terms(item)))
                )
    overlaps = find_benchmark_overlaps(
        make_df(spark, docs),
        make_df(spark, benchmark + benchmark[:3], BENCHMARK_SCHEMA),
        TilingSettings(block_bytes=block_bytes),
    )
    assert values(overlaps, "doc_id", "item_id", "coverage") == sorted(
        expected, key=repr
    )


def test_detects_reordered_item_at_end_of_long_document(spark):
    item = "Which river runs past the old mill? Name it, and its source."
    text = (
        " ".join(random_words(0, 300_000))
        + " 😀 NAME IT AND ITS SOURCE: which river runs past the old"
    )
    benchmark = make_df(spark, [(7, item)], BENCHMARK_SCHEMA)
    (overlap,) = collect_rows(
        find_benchmark_overlaps(make_df(spark, [(1, text)]), benchmark)
    )
    tiles = [
        (text[tile["start"] : tile["end"]], tile["item_token"])
        for tile in overlap["tiles"]
    ]
    assert tiles == [
        ("which river runs past the old", 0),
        ("NAME IT AND ITS SOURCE", 7),
    ]

    docs = make_df(spark, [(1, text), (1, "clean"), (None, item), (None, None)])
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert values(clean_docs, "doc_id", "text") == [(1, "clean"), (None, None)]


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, "one two three four")]
    assert (
        drop_contaminated(
            make_df(spark, rows), make_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert drop_contaminated(
        make_df(spark, []), make_df(spark, rows, BENCHMARK_SCHEMA)
    ).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(extract_terms(row["text"]))
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    texts = {
        r["doc_id"]: " ".join(extract_terms(r["text"]))
        for r in read_table_rows(sample_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = collect_rows(benchmark_contamination(spark, sample_dir))
    flagged_ids = {row["doc_id"] for row in rows if row["contaminated"]}
    assert len(rows) == len(texts)
    assert exact_match_ids <= flagged_ids and 0 < len(flagged_ids) <= 1.3 * len(
        exact_match_ids
    )
