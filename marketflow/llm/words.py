"""Split a batch of texts into words and hash them using vectorized operations on UTF-8 bytes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPANS_TYPE = "array<struct<start: int, end: int>>"
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of `width` values by repeated doubling."""
    if len(hashes) < width:
        return hashes[:0]
    result, size = hashes, 1
    for bit in f"{width:b}"[1:]:
        result = (
            result[:-size] * np.uint64(pow(int(HASH_BASE), size, 1 << 64))
            + result[size:]
        )
        size *= 2
        if bit == "1":
            result = result[:-1] * HASH_BASE + hashes[size:]
            size += 1
    return result


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened into one zero-indexed sequence."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word index boundaries: text i contains the words in [bounds[i], bounds[i + 1])."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._bytes_at(self.starts, lengths)
            ^ (lengths.astype(np.uint64) * HASH_BASE)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            chunks = self._bytes_at(
                self.starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word, packed into a uint64."""
        return self._bytes_at(self.starts, np.minimum(self.ends - self.starts, size))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def offsets(
        self, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each word range, relative to its text."""
        positions = [
            self.text_offsets[self.owners[first_idx]],
            self.starts[first_idx],
            self.ends[last_idx],
        ]
        text_starts, starts, ends = (
            pos - np.searchsorted(self._trailing_bytes, pos) for pos in positions
        )
        return (starts - text_starts).astype(np.int32), (ends - text_starts).astype(
            np.int32
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's code point ranges for runs of consecutive words selected by `mask`."""
        indices = np.flatnonzero(mask)
        is_start = run_start_mask(indices - np.arange(len(indices))) | run_start_mask(
            self.owners[indices]
        )
        first_idx = indices[is_start]
        last_idx = indices[np.roll(is_start, -1)]
        spans = pa.StructArray.from_arrays(
            self.offsets(first_idx, last_idx), ["start", "end"]
        )
        list_offsets = np.searchsorted(first_idx, self.bounds).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, spans)

    @cached_property
    def _trailing_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)

    def _bytes_at(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _BYTE_MASKS[np.minimum(lengths, 8)]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    data, offsets = _concat_text_bytes(texts)
    return _words_from_mask(data, offsets, (data != 0x20) & (data - np.uint8(0x09) > 4))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms so that matching ignores case and punctuation.

    All non-ASCII characters count as letters, except for Latin-1 symbols and general and CJK
    punctuation.
    """
    data, offsets = _concat_text_bytes(pc.utf8_lower(texts))
    word_mask = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    lead_idx = np.flatnonzero(data >= 0xC2)
    symbol_idx = lead_idx[data[lead_idx] == 0xC2]
    punct_idx = lead_idx[
        np.isin(data[lead_idx], (0xE2, 0xE3)) & (data[lead_idx + 1] == 0x80)
    ]
    word_mask[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return _words_from_mask(data, offsets, word_mask)


def _concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into one byte buffer and return it with the text offsets.

    Each text is followed by a space, and the buffer is padded with eight more.
    """
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()), "", " ", null_handling="replace"
    )
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(padded).to_numpy(), dtype=np.int64)]
    )
    data = np.full(offsets[-1] + 8, 0x20, np.uint8)
    data[:-8] = np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1])
    return data, offsets


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    return Words(data, offsets, boundaries[0::2].copy(), boundaries[1::2].copy())
