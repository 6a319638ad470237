"""Column expressions that extract regex matches and their offsets entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if `body` or its lambdas reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array.

    Uses a Hillis-Steele scan because appending one element at a time would take quadratic time.
    """

    def add_shifted(totals: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - offset), lit(0))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(exponents, values, add_shifted)

    return let(numbers.cast("array<int>"), scan)


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match empty text.

    Each match is a struct of start and end (code point offsets, end exclusive), value, before and
    after. The last two hold up to CONTEXT_CHARS of context, truncated at adjacent matches.
    `prefilter` is a cheap predicate that must be true for every text with a match; texts that fail
    it are skipped.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_sums(strides),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        match_structs = let(
            split(text, pattern), lambda gaps: build_match_structs(values, gaps)
        )
        return when(size(values) > 0, match_structs)

    matches = let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
    return coalesce(matches if prefilter is None else when(prefilter, matches), array())
