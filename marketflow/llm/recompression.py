"""Recompression (Jeż, 2016): parse words so that identical passages share their interior symbols.

Each pass first replaces every run of one symbol with a new symbol, then partitions the symbols into
left and right sets and replaces every left-right pair. A symbol's name is a hash of its children
and its side is one bit of that hash, so all tasks agree on both without sharing a dictionary.

Near its boundaries, a passage may be parsed differently in each occurrence. Each symbol therefore
tracks its *context*, the range of words that were inspected to form it. A symbol whose context
lies inside a passage is formed in every occurrence of that passage.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from marketflow.llm.words import HASH_BASE, mix64, run_start_mask, window_hashes


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes, word spans [starts, ends) and contexts [lows, highs)."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(values[indices] for values in self))


def window_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """Return an anchor for each sliding window of `width` word hashes.

    The anchor identifies the longest symbol whose context fits inside the window. Identical windows
    have identical anchors regardless of the surrounding text, and adjacent windows usually share
    one. The hash includes the word on either side of the symbol, which is part of its context. A
    window with no such symbol, e.g. inside a long run, falls back to its own hash.
    """
    if len(words) < width:
        return words[:0]
    # Each pass grows symbols by a third; past a quarter of the window their contexts rarely fit.
    n_passes = max(1, round(math.log(width / 4, 4 / 3)))
    symbols = Symbols(*map(np.concatenate, zip(*_iter_new_symbols(words, n_passes))))
    fits = (
        (symbols.highs - symbols.lows <= width)
        & (symbols.lows >= 0)
        & (symbols.highs <= len(words))
    )
    symbols = symbols.take(np.flatnonzero(fits))

    hashes = mix64(
        (words[symbols.starts - 1] * HASH_BASE + symbols.names) * HASH_BASE
        + words[symbols.ends]
    )
    ranks = (
        np.minimum(symbols.ends - symbols.starts, 255).astype(np.uint64) << 56
        | hashes >> 8
    )
    context_sizes = symbols.highs - symbols.lows
    max_ranks = np.zeros_like(words)
    for size in range(2, width + 1):
        max_ranks = np.maximum(max_ranks[:-1], max_ranks[1:])
        indices = np.flatnonzero(context_sizes == size)
        np.maximum.at(max_ranks, symbols.lows[indices], ranks[indices])
    return np.maximum(max_ranks, mix64(window_hashes(words, width)) >> 8)


def _iter_new_symbols(words: np.ndarray, n_passes: int) -> Iterator[Symbols]:
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    for side_bit in range(n_passes):
        symbols, runs = _compress_runs(symbols, words)
        yield runs
        symbols, pairs = _compress_pairs(symbols, side_bit)
        yield pairs


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, Symbols]:
    """Merge runs of equal symbols. One extra word of context usually shows a neighbour differs."""
    first_words = words[symbols.starts]
    last_words = words[symbols.ends - 1]
    lows = np.minimum(symbols.lows, symbols.starts - 1)
    highs = np.maximum(symbols.highs, symbols.ends + 1)
    matches_next = np.flatnonzero(first_words[:-1] == first_words[1:])
    matches_prev = np.flatnonzero(last_words[:-1] == last_words[1:]) + 1
    for ambiguous, neighbours in (
        (matches_next, matches_next + 1),
        (matches_prev, matches_prev - 1),
    ):
        lows[ambiguous] = np.minimum(lows[ambiguous], symbols.lows[neighbours])
        highs[ambiguous] = np.maximum(highs[ambiguous], symbols.highs[neighbours])
    return _merge_symbols(
        symbols._replace(lows=lows, highs=highs), run_start_mask(symbols.names)
    )


def _compress_pairs(symbols: Symbols, side_bit: int) -> tuple[Symbols, Symbols]:
    """Merge left-right pairs. A left symbol depends on the next, a right symbol on the previous."""
    is_left = (symbols.names >> side_bit & 1).astype(bool)
    neighbours = np.arange(len(is_left)) + 2 * is_left - 1
    lows = np.minimum(symbols.lows, symbols.lows.take(neighbours, mode="clip"))
    highs = np.maximum(symbols.highs, symbols.highs.take(neighbours, mode="clip"))
    is_group_start = np.concatenate([[True], is_left[1:] | ~is_left[:-1]])
    return _merge_symbols(symbols._replace(lows=lows, highs=highs), is_group_start)


def _merge_symbols(
    symbols: Symbols, is_group_start: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Merge each group into one symbol and return (all symbols, newly created symbols)."""
    first_idx = np.flatnonzero(is_group_start)
    rest_idx = np.flatnonzero(~is_group_start)
    last_idx = np.append(first_idx[1:], len(is_group_start)) - 1
    merged = symbols.take(first_idx)._replace(ends=symbols.ends[last_idx])
    group_ids = rest_idx - np.arange(1, len(rest_idx) + 1)
    np.minimum.at(merged.lows, group_ids, symbols.lows[rest_idx])
    np.maximum.at(merged.highs, group_ids, symbols.highs[rest_idx])

    new_idx = group_ids[run_start_mask(group_ids)]
    sizes = (last_idx[new_idx] - first_idx[new_idx] + 1).astype(np.uint64)
    merged.names[new_idx] = mix64(
        (merged.names[new_idx] * HASH_BASE + symbols.names[last_idx[new_idx]])
        * HASH_BASE
        + sizes
    )
    return merged, merged.take(new_idx)
