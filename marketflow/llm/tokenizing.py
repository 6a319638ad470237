"""Encode batches of texts as token ids using a Hugging Face `tokenizers` file."""

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_REMEMBERED_WORDS = 600_000

_SPACING_PROBE = " One two\tthree,\n\nfour's  5 . été\r\n"
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD_PATTERN = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)$"
_PLAIN_PROBES = [
    "The",
    _LETTERS + _PUNCTUATION,
    *_LETTERS,
    *(f"a{mark}" for mark in _PUNCTUATION),
]

# Byte-level models map each byte to its Latin-1 character, except for spaces and non-printable
# bytes, which get placeholder code points.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = {byte: 256 + index for index, byte in enumerate(_INVISIBLE_BYTES)}


class TextEncoder:
    """Tokenizer wrapper that caches token ids per word when words are encoded independently.

    Caching applies to tokenizers that discard whitespace; all others encode the full texts. If the
    tokenizer only lowercases Latin-letter words and splits off trailing punctuation, those words
    are cached in normalized form and passed directly to its model, which is four times faster.
    """

    def __init__(self, tokenizer_file: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._id_type = "H" if self.vocabulary_size <= 1 << 16 else "I"
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        text_ids, *word_ids = self._encode_each(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        self._works_by_word = text_ids == b"".join(word_ids)
        fast_path_ids = self._encode_mostly_plain(pa.array(_PLAIN_PROBES)).to_pylist()
        self._takes_plain_words = fast_path_ids == self._encode_each(_PLAIN_PROBES)
        self._known.clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's end offset."""
        if self._works_by_word:
            words = pc.ascii_split_whitespace(texts)
            encode_fn = (
                self._encode_mostly_plain
                if self._takes_plain_words
                else self._encode_words
            )
            encoded = encode_fn(words.flatten())
            end_indices = words.offsets.to_numpy()[1:]
        else:
            encoded = pa.array(self._encode_each(texts.to_pylist()), pa.binary())
            end_indices = np.arange(1, len(texts) + 1)
        _, offsets, data = encoded.buffers()
        id_type = np.dtype(self._id_type)
        ends = (
            np.frombuffer(offsets, np.int32, len(encoded) + 1)[end_indices]
            // id_type.itemsize
        )
        return np.frombuffer(data or b"", id_type, ends[-1]), ends

    def _encode_mostly_plain(self, words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        letters, punctuation = pc.extract_regex(
            dict_array.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        stem_ids = self._remembered(
            pc.utf8_lower(letters).fill_null(""), self._encode_letters
        )
        remainder_ids = self._encode_words(
            pc.coalesce(punctuation, dict_array.dictionary)
        )
        return pc.binary_join_element_wise(stem_ids, remainder_ids, b"").take(
            dict_array.indices
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return self._remembered(words, self._encode_each)

    def _remembered(
        self, words: pa.Array, encode_fn: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return the packed token ids for each word, passing only cache misses to `encode_fn`."""
        dict_array = words.dictionary_encode()
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, unique_words))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        new_words = [unique_words[index] for index in miss_indices]
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        while self._known and len(self._known) + len(new_words) > MAX_REMEMBERED_WORDS:
            self._known.popitem()
        for index, word, ids in zip(miss_indices, new_words, encode_fn(new_words)):
            encoded[index] = self._known[word] = ids
        return pa.array(encoded, pa.binary()).take(dict_array.indices)

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        tokenized = map(self._model.tokenize, map(_to_byte_symbols, words))
        return [
            array(self._id_type, [token.id for token in tokens]).tobytes()
            for tokens in tokenized
        ]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self._id_type, encoding.ids).tobytes() for encoding in encodings]


def _to_byte_symbols(word: str) -> str:
    return (
        word
        if word.isascii()
        else word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
    )


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """Return an encoder that is cached per process and reused across tasks."""
    return TextEncoder(tokenizer_file)
