"""Tests for vectorized word splitting and hashing against reference regexes."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketflow.llm.tasks import iter_text_slices
from marketflow.llm.words import HASH_BASE, split_terms, split_words, window_hashes
from tests.llm.corpus import words_of

TEXTS = st.lists(st.none() | st.text("ab \t\n\x00\x1fé😀 ", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_offsets_and_hashes_match_source_text(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in words_of(text)]
    starts, ends = words.offsets(np.arange(len(words)), np.arange(len(words)))
    assert [
        texts[i][start:end] for i, start, end in zip(words.owners, starts, ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (69 - position) for position in range(70)]
    assert len(set(split_words(pa.array(variants)).hashes)) == 70


def test_terms_ignore_case_and_punctuation():
    text = "«ÉTÉ», it’s No.5—¿qué?"
    normalized = " ".join(re.findall(r"\w+", text.lower()))
    assert list(split_terms(pa.array([text])).hashes) == list(
        split_words(pa.array([normalized])).hashes
    )


def test_window_hashes_match_reference_polynomial_hash():
    values = np.random.default_rng(1).integers(1 << 63, size=30).astype(np.uint64)
    for width in range(1, 33):
        windows = [
            values[i : i + width].tolist() for i in range(len(values) - width + 1)
        ]
        sums = [
            sum(v * int(HASH_BASE) ** n for n, v in enumerate(reversed(w)))
            for w in windows
        ]
        assert window_hashes(values, width).tolist() == [
            total % (1 << 64) for total in sums
        ]


def test_slicing_preserves_every_row_exactly_once():
    batch = pa.record_batch({"text": ["abc", None, "x" * 50, "", "de", "fgh", "ijklm"]})
    slices = list(iter_text_slices([batch, batch.slice(0, 0)], slice_bytes=6))
    assert len(slices) > 2 and pa.concat_batches(slices) == batch
