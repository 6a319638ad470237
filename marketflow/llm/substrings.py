"""Substring deduplication: use recompression to remove passages found in an earlier document.

1. Recompression assigns each window of words an anchor, the longest symbol guaranteed to be inside
   it. Consecutive windows share an anchor, so only about one row per four words is shuffled.
2. Windows whose anchor occurs in multiple documents become candidates. There are no false
   negatives, since identical windows have identical anchors.
3. Candidates are verified using 96-bit fingerprints of all their words.
4. The words in verified windows are removed from the later documents.

Even a passage in a third of all documents does not create a hot key: duplicates within a batch are
resolved locally, and only the batch's lowest doc_id is shuffled under the passage's key.
"""

from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct, xxhash64

from marketflow.llm.recompression import window_anchors
from marketflow.llm.tasks import select_id_and_text, map_texts, materialize
from marketflow.llm.words import (
    HASH_BASE,
    SPANS_TYPE,
    mix64,
    concat_ranges,
    run_start_mask,
    split_words,
    window_hashes,
)
from marketflow.operators.joins import lookup_join

_DOCUMENT_KEY = ["doc_id", "text_key"]


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a lower doc_id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within a single document are kept.

    Returns one row per input row: doc_id, text (without the removed spans and the whitespace after
    them), n_words, n_removed and removed (the removed code point ranges). Null text is treated as
    empty, and text shorter than the window is unchanged. Rows with the same doc_id are not
    deduplicated against each other. Rows with a null doc_id pass through and are excluded from
    matching. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts_df = select_id_and_text(docs).withColumn("text_key", xxhash64("text"))
    candidates_df = materialize(_find_candidate_windows(texts_df, window))
    duplicates_df = _verify_candidate_windows(
        lookup_join(texts_df, candidates_df, _DOCUMENT_KEY), window
    )
    return map_texts(
        lookup_join(texts_df, duplicates_df, _DOCUMENT_KEY),
        partial(_remove_duplicate_windows, window=window),
        f"doc_id long, text string, n_words long, n_removed long, removed {SPANS_TYPE}",
    )


def _find_candidate_windows(texts_df: DataFrame, window: int) -> DataFrame:
    """Return each document's runs of windows whose anchor also occurs in another document."""
    anchor_runs_df = map_texts(
        texts_df.filter("doc_id IS NOT NULL"),
        partial(_compute_anchor_runs, window=window),
        "doc_id long, text_key long, settled boolean, length int, anchor long, start int",
    )
    by_anchor = Window.partitionBy("anchor")
    is_shared = F.min("doc_id").over(by_anchor) < F.max("doc_id").over(by_anchor)
    return (
        anchor_runs_df.withColumn("is_shared", is_shared)
        .filter("settled OR is_shared")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list(struct("start", "length")).alias("suspects"))
    )


def _verify_candidate_windows(
    texts_with_candidates_df: DataFrame, window: int
) -> DataFrame:
    """Return each document's windows that occur verbatim in a document with a lower doc_id."""
    fingerprints_df = map_texts(
        texts_with_candidates_df,
        partial(_fingerprint_windows, window=window),
        "doc_id long, text_key long, settled boolean, start int, fingerprint long, checksum int",
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("fingerprint", "checksum"))
    return (
        fingerprints_df.withColumn("first_holder", min_doc_id)
        .filter("settled OR first_holder < doc_id")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list("start").alias("repeats"))
    )


def _compute_anchor_runs(rows: pa.RecordBatch, window: int) -> dict:
    words = split_words(rows["text"])
    starts = words.window_starts(window)
    anchors = window_anchors(words.hashes, window)[starts]
    run_starts = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(words.owners[starts])
    )
    row_indices = words.owners[starts[run_starts]]
    doc_ids = rows["doc_id"].to_numpy()[row_indices]
    keys, min_ids, max_ids = _deduplicate_keys_in_batch(anchors[run_starts], doc_ids)
    return {
        "doc_id": doc_ids,
        "text_key": rows["text_key"].take(row_indices),
        "settled": min_ids < max_ids,
        "length": np.diff(run_starts, append=len(starts)),
        "anchor": keys,
        "start": starts[run_starts] - words.bounds[row_indices],
    }


def _fingerprint_windows(rows: pa.RecordBatch, window: int) -> dict:
    rows = rows.filter(rows["suspects"].is_valid())
    words = split_words(rows["text"])
    run_starts, run_lengths = (
        field.to_numpy() for field in rows["suspects"].flatten().flatten()
    )
    row_indices = np.repeat(_list_parent_indices(rows["suspects"]), run_lengths)
    starts = concat_ranges(run_starts, run_lengths)
    offsets = words.bounds[row_indices] + starts
    doc_ids = rows["doc_id"].to_numpy()[row_indices]
    keys, min_ids, _ = _deduplicate_keys_in_batch(
        window_hashes(words.hashes, window)[offsets], doc_ids
    )
    return {
        "doc_id": doc_ids,
        "text_key": rows["text_key"].take(row_indices),
        "settled": min_ids < doc_ids,
        "start": starts,
        "fingerprint": keys,
        "checksum": (window_hashes(mix64(words.hashes), window)[offsets] >> 32).astype(
            np.int32
        ),
    }


def _deduplicate_keys_in_batch(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's shuffle key and the min and max doc_id that share its key in this batch.

    Only the lowest doc_id keeps the original key. The other rows are already resolved locally, so
    their keys are salted with their doc_id to avoid skew.
    """
    order = np.argsort(keys)
    is_group_start = run_start_mask(keys[order])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    min_ids = doc_ids[order[is_group_start]]
    max_ids = min_ids.copy()
    np.minimum.at(min_ids, group_ids, doc_ids)
    np.maximum.at(max_ids, group_ids, doc_ids)
    salted_keys = mix64(keys + doc_ids.view(np.uint64) * HASH_BASE)
    keys = np.where(doc_ids == min_ids[group_ids], keys, salted_keys)
    return keys.view(np.int64), min_ids[group_ids], max_ids[group_ids]


def _remove_duplicate_windows(rows: pa.RecordBatch, window: int) -> dict:
    words = split_words(rows["text"])
    starts = (
        words.bounds[_list_parent_indices(rows["repeats"])]
        + rows["repeats"].flatten().to_numpy()
    )
    is_removed = np.zeros(len(words), bool)
    for offset in range(window):
        is_removed[starts + offset] = True
    removed_spans = words.spans(is_removed)
    return {
        "doc_id": rows["doc_id"],
        "text": list(
            map(_remove_spans, rows["text"].to_pylist(), removed_spans.to_pylist())
        ),
        "n_words": words.counts,
        "n_removed": np.bincount(words.owners[is_removed], minlength=len(rows)),
        "removed": removed_spans,
    }


def _remove_spans(text: str, spans: list[dict]) -> str:
    boundaries = [
        0,
        *(span[key] for span in spans for key in ("start", "end")),
        len(text),
    ]
    first, *rest = (text[start:end] for start, end in batched(boundaries, 2))
    return first + "".join(segment.lstrip(" \t\n\v\f\r") for segment in rest)


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
