"""Tests that token IDs round-trip losslessly through compressed shards."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from marketflow.llm import tokenizing
from marketflow.llm.grammar import compress
from marketflow.llm.queries import TOKENIZER_FILE, token_shards
from marketflow.llm.token_shards import (
    ShardSettings,
    read_documents,
    read_token_range,
    write_token_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_words
from tests.support import collect_rows, read_table_rows, values

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER_EDGE_CASES = [
    "He said \"it's 42...\" IT'S The, the. THE., ΟΔΟΣ ΟΔΟΣ. e ́x",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>. x y\x85z\x1cw",
    " ".join(f"{chr(code)}a{chr(code)}?! a{chr(code)}" for code in range(33, 400)),
    *EDGE_CASE_TEXTS[:-1],
]


def reference_token_ids(texts, tokenizer_path=WORD_BPE):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 40)),
        max_size=12,
    ),
    st.sampled_from([4, 70_000]),
    st.sampled_from([0, 2, 500]),
    st.data(),
)
def test_compression_round_trips_any_range(repeats, num_terminals, max_rules, data):
    ids = np.array(
        [num_terminals - 1 - n for pattern, count in repeats for n in pattern * count],
        int,
    )
    grammar = compress(ids, num_terminals, max_rules)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert len(grammar.rules) <= max_rules
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_nested_rules_compress_repeats_to_few_symbols():
    passage = np.random.default_rng(0).integers(1000, size=200)
    grammar = compress(
        np.concatenate([np.tile(passage, 300), np.zeros(50_000, int)]), 1000, 16_000
    )
    assert len(grammar.sequence) + len(grammar.rules) < 300
    assert grammar.rule_lengths.max() > 1000


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE])
def test_word_caching_and_eviction_do_not_change_token_ids(monkeypatch, file):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    encoder = tokenizing.TextEncoder(file)
    edge_cases = [text or "" for text in TOKENIZER_EDGE_CASES]
    for texts in (edge_cases, [" ".join(random_words(1, 300))], [""], edge_cases):
        ids, end_offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        assert [
            chunk.tolist() for chunk in np.split(ids, end_offsets[:-1])
        ] == reference_token_ids(texts, file)


def test_documents_and_ranges_round_trip_in_order_across_shards(
    spark, like_a_cluster, tmp_path
):
    texts = [
        *TOKENIZER_EDGE_CASES,
        *(" ".join(random_words(n % 40, 5 * n)) for n in range(90)),
    ]
    texts.append(" ".join(random_words(0, 100_000)))
    docs = [(None, "no id"), *((3 * n - 20, text) for n, text in enumerate(texts))]
    docs.insert(30, docs[30])
    shard_settings = ShardSettings(WORD_BPE, shard_tokens=2000)
    write_token_shards(make_df(spark, docs[::-1]), str(tmp_path), shard_settings)

    expected = [[*ids, 1] for ids in reference_token_ids(text for _, text in docs)]
    rows = collect_rows(read_documents(spark, str(tmp_path)).orderBy("start"))
    assert [row["doc_id"] for row in rows] == [doc_id for doc_id, _ in docs]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == expected
    assert [row["start"] for row in rows] == [0, *accumulate(map(len, expected))][:-1]

    stream = np.concatenate(expected).astype("<u4")
    for start, stop in (
        (0, 1),
        (777, 20_000),
        (len(stream) - 3, len(stream) + 9),
        (5, 5),
    ):
        chunks = collect_rows(
            read_token_range(spark, str(tmp_path), start, stop).orderBy("start")
        )
        assert (
            b"".join(chunk["ids"] for chunk in chunks) == stream[start:stop].tobytes()
        )


def test_empty_dataset_can_be_read_but_not_overwritten(spark, tmp_path):
    write_token_shards(make_df(spark, []), str(tmp_path), ShardSettings(WORD_BPE))
    assert read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(
            make_df(spark, [(1, "a")]), str(tmp_path), ShardSettings(WORD_BPE)
        )


def test_sample_matches_reference_tokenizer(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )
    expected, start = [], 0
    for (doc_id, _), ids in zip(docs, reference_token_ids(text for _, text in docs)):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        start += len(ids) + 1
    result_df = token_shards(spark, sample_dir)
    assert (
        sorted(values(result_df, "doc_id", "start", "n_tokens", "ids_crc32"))
        == expected
    )
