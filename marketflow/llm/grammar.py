"""Re-Pair grammar compression of a sequence of ids (Larsson and Moffat, 2000).

Frequent symbol pairs are iteratively replaced with new symbols. The original algorithm replaces one
pair at a time; this version replaces many per pass so that each pass can be vectorized. When two
occurrences overlap, the more frequent pair takes precedence, as in the sequential algorithm.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from marketflow.llm.words import HASH_BASE, run_start_mask

# Storing a rule costs as much as four symbols: two for the pair and two for its length field.
_MIN_PAIR_COUNT = 5
_MIN_COMPRESSION_GAIN = 0.01
_SLOT_BITS = 18


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence. Symbols below `terminals` are ids; symbol terminals + i is rule i."""

    terminals: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in [start, stop), expanding only the symbols that cover that range."""
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = np.searchsorted(self._starts, [start, stop - 1], "right") - 1
        offset = self._starts[first]
        ids = np.empty(self._starts[last + 1] - offset, "<u4")
        symbols = self.sequence[first : last + 1]
        positions = self._starts[first : last + 1] - offset
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.terminals)
            left_symbols, right_symbols = self.rules.take(
                symbols[nonterminals] - self.terminals, axis=0
            ).T
            positions = positions[nonterminals]
            symbols = np.concatenate([left_symbols, right_symbols])
            positions = np.concatenate(
                [positions, positions + self._lengths.take(left_symbols)]
            )
        return ids[start - offset : stop - offset]

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.rule_lengths])

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self._lengths.take(self.sequence))])


def compress(ids: np.ndarray, num_terminals: int, max_rules: int) -> Grammar:
    """Compress `ids` until `max_rules` is reached or a pass shrinks the sequence by less than 1%.

    Symbols are stored as uint16 if all terminals and rules fit, and as uint32 otherwise.
    """
    symbol_dtype = np.dtype("<u2" if num_terminals + max_rules < 1 << 16 else "<u4")
    sequence = ids.astype(symbol_dtype)
    rules = np.empty((0, 2), symbol_dtype)
    lengths = np.ones(num_terminals, "<u4")
    while len(rules) < max_rules and len(sequence) > _MIN_PAIR_COUNT:
        pairs = _adjacent_pairs(sequence)
        # Reserve part of the rule budget for pairs of the symbols created in this pass.
        top_pairs = _most_frequent_pairs(pairs, -((len(rules) - max_rules) // 3))
        positions, ranks = _find_pair_occurrences(pairs, top_pairs)
        is_used = np.bincount(ranks, minlength=len(top_pairs)) > 0

        sequence[positions] = (len(lengths) + np.cumsum(is_used) - 1)[ranks]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        new_rules = top_pairs[is_used].view(symbol_dtype).reshape(-1, 2)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
        )
        if len(positions) < _MIN_COMPRESSION_GAIN * len(keep_mask):
            break
    return Grammar(num_terminals, rules, lengths[num_terminals:], sequence)


def _adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one double-width integer."""
    itemsize = sequence.itemsize
    return np.ndarray(
        (len(sequence) - 1,), f"<u{2 * itemsize}", sequence, strides=(itemsize,)
    ).copy()


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    sorted_pairs = np.sort(pairs)
    run_starts = np.flatnonzero(run_start_mask(sorted_pairs))
    counts = np.diff(run_starts, append=len(sorted_pairs))
    candidates = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    return sorted_pairs[
        run_starts[candidates[np.argsort(-counts[candidates], kind="stable")[:limit]]]
    ]


def _find_pair_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping frequent pairs and their indices in `top_pairs`.

    The hash table stores one pair per slot. On a collision, the less frequent pair is deferred to a
    later pass.
    """

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return values * values.dtype.type(HASH_BASE >> (64 - bits)) >> (
            bits - _SLOT_BITS
        )

    sentinel_rank = len(top_pairs)
    rank_table = np.full(
        1 << _SLOT_BITS, sentinel_rank, np.min_scalar_type(sentinel_rank)
    )
    np.minimum.at(
        rank_table,
        hash_to_slots(top_pairs),
        np.arange(sentinel_rank, dtype=rank_table.dtype),
    )
    ranks = rank_table.take(hash_to_slots(pairs))
    is_mismatch = np.append(top_pairs, top_pairs.dtype.type(0)).take(ranks) != pairs
    ranks = np.maximum(ranks, is_mismatch * ranks.dtype.type(sentinel_rank))

    is_selected = ranks < sentinel_rank
    is_selected[1:] &= ranks[1:] <= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] <= ranks[1:]
    # Selected pairs can only overlap within a run of identical symbols; keep every second one.
    overlaps = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    is_run_start = run_start_mask(overlaps - np.arange(len(overlaps)))
    is_selected[
        overlaps[(overlaps - np.maximum.accumulate(overlaps * is_run_start)) % 2 == 0]
    ] = False
    positions = np.flatnonzero(is_selected)
    return positions, ranks[positions]
