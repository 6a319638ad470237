"""Text count metrics as column expressions. Words are split on ASCII whitespace."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketflow.llm.expressions import let

PHRASE_WORDS = 5


@dataclass(frozen=True)
class TextMetrics:
    """Metrics for a text column, looked up by name. Precomputed metrics in `known` are reused."""

    text: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        if name in self.known:
            return self.known[name]
        return (
            _TEXT_SPLITTERS[name](self.text)
            if name in _TEXT_SPLITTERS
            else COUNT_METRICS[name](self).cast("long")
        )

    def count(self, pattern: str) -> Column:
        """Count the matches of `pattern` in the text."""
        return regexp_count(self.text, lit(pattern))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_adjacent_duplicates(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def _count_words_in_repeated_phrases(words: Column) -> Column:
    """Count words in repeated phrases. Hashes select candidates (usually none) to compare exactly."""
    starts = sequence(lit(1), size(words) - PHRASE_WORDS + 1)

    def get_phrase(start: Column) -> Column:
        return F.slice(words, start, PHRASE_WORDS)

    def count_verified_words(candidates: Column) -> Column:
        phrases = transform(
            candidates, lambda start: array_join(get_phrase(start), " ")
        )
        return let(
            sort_array(_starts_with_duplicate_keys(phrases, candidates)),
            _count_covered_words,
        )

    def count_from_hashes(hashes: Column) -> Column:
        exact_count = let(
            _starts_with_duplicate_keys(hashes, starts), count_verified_words
        )
        return when(_count_duplicates(hashes) > 0, exact_count).otherwise(0)

    hashes = transform(starts, lambda start: xxhash64(get_phrase(start)))
    return when(size(words) > PHRASE_WORDS, let(hashes, count_from_hashes)).otherwise(0)


def _starts_with_duplicate_keys(keys: Column, starts: Column) -> Column:
    def select_duplicates(sorted_keys: Column, starts_by_key: Column) -> Column:
        def is_duplicate(_: Column, i: Column) -> Column:
            key = sorted_keys[i]
            return (key == get(sorted_keys, i - 1)) | (key == get(sorted_keys, i + 1))

        return F.filter(starts_by_key, is_duplicate)

    pairs = zip_with(
        keys, starts, lambda key, start: struct(key.alias("key"), start.alias("start"))
    )
    return let(
        sort_array(pairs),
        lambda sorted_pairs: let(
            sorted_pairs["key"], lambda k: select_duplicates(k, sorted_pairs["start"])
        ),
    )


def _count_covered_words(sorted_starts: Column) -> Column:
    increments = transform(
        sorted_starts,
        lambda start, i: least(start - get(sorted_starts, i - 1), lit(PHRASE_WORDS)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


_TEXT_SPLITTERS: dict[str, Callable[[Column], Column]] = {
    "words": lambda text: regexp_extract_all(text, lit(r"\S+"), 0),
    "lines": lambda text: F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
}

COUNT_METRICS: dict[str, Callable[[TextMetrics], Column]] = {
    "n_words": lambda metrics: size(metrics["words"]),
    # Total code points across all words.
    "word_chars": lambda metrics: length(array_join(metrics["words"], "")),
    "n_symbols": lambda metrics: metrics.count("[#*$%&|<>]"),
    "n_capitals": lambda metrics: metrics.count(r"\p{Lu}"),
    "n_non_letters": lambda metrics: metrics.count(r"[^\p{L}\p{M}\s]"),
    # Non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": lambda metrics: size(metrics["lines"]),
    "n_dup_lines": lambda metrics: let(metrics["lines"], _count_duplicates),
    # Words that duplicate the previous word.
    "n_doubled_words": lambda metrics: let(
        metrics["words"], _count_adjacent_duplicates
    ),
    # Words covered by 5-grams that occur at least twice, including the first occurrence.
    "n_repeat_words": lambda metrics: let(
        metrics["words"], _count_words_in_repeated_phrases
    ),
}
