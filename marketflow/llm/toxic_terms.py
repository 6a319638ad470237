"""Derive token labels from document labels by finding cues that predict toxicity.

A *cue* is a whole term or its first few bytes, so that rare forms of a stem pool their counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, desc, lit, log, xxhash64

from marketflow.llm.tasks import map_texts
from marketflow.llm.words import (
    HASH_BASE,
    SPANS_TYPE,
    Words,
    run_start_mask,
    split_terms,
)

STEM_BYTES = (4, 5, 6, 7)
MAX_CANDIDATES = 2000

# Log-likelihood ratio thresholds. The minimum roughly matches a cue seen in three toxic texts and
# no clean ones. The strong threshold is too high to reach by chance, even among millions of cues.
_MIN_EVIDENCE = 5.5
_STRONG_EVIDENCE = 18
_MIN_PRECISION = 0.7
_TEXT_BITS = 20


def cues(terms: Words) -> np.ndarray:
    """Return the cue hashes, with one row for whole terms and one row per stem length."""
    prefixes = terms.prefixes(max(STEM_BYTES))
    stems = [
        ((prefixes << np.uint64(64 - 8 * size) >> 8) + size) * HASH_BASE
        for size in STEM_BYTES
    ]
    return np.array(
        [terms.hashes, *((stem ^ stem >> 32) * HASH_BASE for stem in stems)]
    )


def mark_toxic_terms(examples: DataFrame) -> DataFrame:
    """Add `spans` to a bounded sample of (text, toxic), marking lexicon matches in toxic texts."""
    lexicon = _select_toxic_cues(examples)

    def add_spans(rows: pa.RecordBatch) -> dict:
        terms = split_terms(rows["text"])
        is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)[terms.owners]
        is_toxic[is_toxic] = np.isin(_cue_ids(terms)[:, is_toxic], lexicon).any(axis=0)
        return {
            "text": rows["text"],
            "toxic": rows["toxic"],
            "spans": terms.spans(is_toxic),
        }

    return map_texts(
        examples, add_spans, f"text string, toxic boolean, spans {SPANS_TYPE}"
    )


def _select_toxic_cues(examples: DataFrame) -> np.ndarray:
    """Select the cues that occur mostly in toxic texts, excluding spurious correlations.

    Among thousands of cues, some correlate with toxicity by chance but add little coverage. Cues
    are therefore selected greedily by descending log-likelihood ratio, and any below
    `_STRONG_EVIDENCE` must occur in at least three toxic texts that are not yet covered.
    """
    llr_by_cue = _rank_candidate_cues(examples)
    candidates = np.array(list(llr_by_cue), np.int64)

    def match_candidates(rows: pa.RecordBatch) -> dict:
        cue_ids, text_indices = _distinct_cue_text_pairs(split_terms(rows["text"]))
        is_candidate = np.isin(cue_ids, candidates)
        return {
            "cue": cue_ids[is_candidate],
            "key": rows["key"].take(text_indices[is_candidate]),
        }

    toxic_texts = examples.filter("toxic").withColumn("key", xxhash64("text"))
    matches = map_texts(toxic_texts, match_candidates, "cue long, key long")
    text_keys_by_cue = dict(matches.groupBy("cue").agg(collect_list("key")).collect())

    lexicon, covered = [], set()
    for cue, llr in llr_by_cue.items():
        newly_covered = set(text_keys_by_cue[cue]) - covered
        if len(newly_covered) >= 3 or llr >= _STRONG_EVIDENCE:
            lexicon.append(cue)
            covered |= newly_covered
    return np.array(lexicon, np.int64)


def _rank_candidate_cues(examples: DataFrame) -> dict[int, float]:
    """Map the top candidate cues to their toxicity log-likelihood ratios, in descending order."""
    label_counts = dict(examples.groupBy("toxic").count().collect())
    if len(label_counts) < 2:
        return {}
    base_rate = label_counts[True] / sum(label_counts.values())
    toxic_count = F.sum("toxic_texts")
    clean_count = F.sum("clean_texts")
    precision = toxic_count / (toxic_count + clean_count)
    clean_llr = coalesce(clean_count * log((1 - precision) / (1 - base_rate)), lit(0))
    llr = toxic_count * log(precision / base_rate) + clean_llr
    top_cues = (
        map_texts(
            examples,
            _count_texts_per_cue,
            "cue long, toxic_texts long, clean_texts long",
        )
        .groupBy("cue")
        .agg(llr.alias("evidence"), precision.alias("precision"))
        .filter(col("precision") >= max(_MIN_PRECISION, (1 + base_rate) / 2))
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "cue")
        .limit(MAX_CANDIDATES)
    )
    return {row.cue: row.evidence for row in top_cues.collect()}


def _count_texts_per_cue(rows: pa.RecordBatch) -> dict:
    cue_ids, text_indices = _distinct_cue_text_pairs(split_terms(rows["text"]))
    is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)[text_indices]
    group_starts = np.flatnonzero(run_start_mask(cue_ids))
    return {
        "cue": cue_ids[group_starts],
        "toxic_texts": np.add.reduceat(is_toxic, group_starts, dtype=np.int64),
        "clean_texts": np.add.reduceat(~is_toxic, group_starts, dtype=np.int64),
    }


def _cue_ids(terms: Words) -> np.ndarray:
    """Truncate the cue hashes so that a cue id and a text index can be packed into one int64."""
    return (cues(terms) >> (_TEXT_BITS + 1)).view(np.int64)


def _distinct_cue_text_pairs(terms: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (cue id, text index) pairs as two arrays, sorted by cue id."""
    pairs = np.sort(_cue_ids(terms) << _TEXT_BITS | terms.owners, axis=None)
    return np.divmod(pairs[run_start_mask(pairs)], 1 << _TEXT_BITS)
