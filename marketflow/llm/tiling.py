"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for two token sequences."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from marketflow.llm.words import window_hashes


class Tile(NamedTuple):
    """A match of `length` tokens at `pattern_start` in the pattern and `text_start` in the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest match of unmarked tokens, down to `min_length`.

    Tiles never overlap and may appear in any order. Ties are broken by earliest position in the
    pattern, then in the text. The match length is found by binary search.
    """
    pattern_marked = np.zeros(len(pattern), bool)
    text_marked = np.zeros(len(text), bool)

    def find_matches(length: int) -> list[tuple[int, list[int]]]:
        """Return (pattern start, text positions) for unmarked windows with matching hashes."""
        starts, hashes = _hash_unmarked_windows(pattern, pattern_marked, length)
        text_starts, text_hashes = _hash_unmarked_windows(text, text_marked, length)
        hash_index = defaultdict(list)
        for position, key in zip(text_starts.tolist(), text_hashes.tolist()):
            hash_index[key].append(position)
        windows = zip(starts.tolist(), hashes.tolist())
        return [(start, hash_index[key]) for start, key in windows if key in hash_index]

    tiles = []
    max_length = min(len(pattern), len(text))
    while max_length >= min_length and find_matches(min_length):
        length, probe = min_length, max_length
        while length < max_length:
            length, max_length = (
                (probe, max_length) if find_matches(probe) else (length, probe - 1)
            )
            probe = (length + max_length + 1) // 2
        for start, positions in find_matches(length):
            pattern_span = slice(start, start + length)
            for position in () if pattern_marked[pattern_span].any() else positions:
                text_span = slice(position, position + length)
                if not text_marked[text_span].any() and np.array_equal(
                    pattern[pattern_span], text[text_span]
                ):
                    pattern_marked[pattern_span] = text_marked[text_span] = True
                    tiles.append(Tile(start, position, length))
                    break
        max_length = length - 1
    return tiles


def _hash_unmarked_windows(
    tokens: np.ndarray, is_marked: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    marked_prefix_sum = np.concatenate([[0], np.cumsum(is_marked)])
    starts = np.flatnonzero(marked_prefix_sum[length:] == marked_prefix_sum[:-length])
    return starts, window_hashes(tokens, length)[starts]
