"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

The CRF is trained on token labels. When only document labels are available, `mark_toxic_terms`
derives token labels by marking the few terms that predict toxicity wherever they occur in toxic
documents. Forward-backward then computes each token's probability of being toxic given the full
text. Runs of high-probability tokens form the toxic spans, and a logistic regression combines the
probabilities into a document score.

Scores depend only on the text. Training is bounded by `TrainingLimits`; scoring needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, xxhash64

from marketflow.llm.crf import FEATURE_BITS, Crf, fit_crf, forward_backward
from marketflow.llm.fitting import fit_logistic, sigmoid
from marketflow.llm.minhash import Shingles
from marketflow.llm.tasks import (
    select_id_and_text,
    map_batches,
    map_texts,
    materialize,
    iter_text_slices,
)
from marketflow.llm.toxic_terms import STEM_BYTES, cues, mark_toxic_terms
from marketflow.llm.words import (
    HASH_BASE,
    SPANS_TYPE,
    Words,
    concat_ranges,
    run_start_mask,
    split_terms,
)

THRESHOLD = 0.3

_PASSAGE_TOKENS = 16
_FEATURES_PER_TOKEN = len(STEM_BYTES) + 2


@dataclass(frozen=True)
class TrainingLimits:
    """Maximum numbers of labelled documents and 16-token passages used for training.

    Training samples up to `passages` passages with a toxic token, and up to `2 * passages` without.
    """

    documents: int = 20_000
    passages: int = 4_000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained CRF tagger and the logistic weights that map its marginals to a document score."""

    crf: Crf
    calibration: np.ndarray

    def marginals(self, terms: Words) -> np.ndarray:
        """Return each token's marginal probability of being toxic, given the full text."""
        scores = (
            self._weights.take(_build_token_features(terms)).sum(axis=0, dtype=float)
            + self.crf.bias
        )
        return forward_backward(
            scores, self.crf.coupling, run_start_mask(terms.owners)
        )[0]

    def scores(self, terms: Words, marginals: np.ndarray) -> np.ndarray:
        """Return each text's probability of being toxic, or 0 if it has no tokens."""
        return sigmoid(_summarize_marginals(terms, marginals) @ self.calibration) * (
            terms.counts > 0
        )

    @cached_property
    def _weights(self) -> np.ndarray:
        return self.crf.weight_table()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Train a model on a deterministic sample of documents and their `labels` (doc_id, toxic).

    Labels with a null in either column are ignored, and a document is toxic if any of its labels
    is. Blank texts and near-duplicates are dropped. A model trained without toxic examples flags
    nothing.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limits.documents)
    )
    examples = materialize(
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .filter(col("text").rlike(r"\S"))
    )
    deduped = examples.join(
        broadcast(materialize(_find_near_duplicates(examples))), "doc_id", "left_anti"
    )
    return fit_from_spans(materialize(mark_toxic_terms(deduped)), limits)


def fit_from_spans(
    examples: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Train a model on span-annotated examples: text, toxic (boolean) and spans (start, end)."""
    passages = materialize(
        map_texts(
            examples,
            _build_tagged_passages,
            "features array<int>, tags array<boolean>, is_toxic boolean",
        )
    )
    class_counts = dict(passages.groupBy("is_toxic").count().collect())
    features, tags, sample_weights = [], [], []
    for is_toxic, limit in ((True, limits.passages), (False, 2 * limits.passages)):
        class_passages = passages.filter(col("is_toxic") == is_toxic)
        rows = (
            class_passages.orderBy(xxhash64("features", "tags")).limit(limit).collect()
        )
        features += [np.array(row.features, np.int32) for row in rows]
        tags += [row.tags for row in rows]
        sample_weights += [class_counts[is_toxic] / len(rows) for _ in rows]

    passage_indices = np.repeat(
        np.arange(len(tags)), np.array([len(seq) for seq in tags], int)
    )
    crf = fit_crf(
        np.concatenate([np.empty(0, np.int32), *features])
        .reshape(-1, _FEATURES_PER_TOKEN)
        .T,
        np.array([tag for seq in tags for tag in seq], bool),
        run_start_mask(passage_indices),
        np.array(sample_weights)[passage_indices],
    )
    return ToxicityModel(crf, _calibrate(examples, crf, limits))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score (0 to 1) and spans (code point ranges of likely toxic tokens) per row.

    A text that is null or has no letters or digits scores 0. Rows are scored on their text alone,
    so null or duplicate doc_ids pass through unchanged. Other columns are ignored.
    """

    def score_batch(rows: pa.RecordBatch) -> dict:
        terms = split_terms(rows["text"])
        marginals = model.marginals(terms)
        scores = model.scores(terms, marginals)
        spans = terms.spans(marginals >= 0.5)
        return {"doc_id": rows["doc_id"], "score": scores, "spans": spans}

    return map_texts(
        select_id_and_text(docs),
        score_batch,
        f"doc_id long, score double, spans {SPANS_TYPE}",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, preserving all columns."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_text_slices(batches):
            terms = split_terms(rows["text"])
            yield rows.filter(model.scores(terms, model.marginals(terms)) < threshold)

    # Use temporary names because mapInArrow parses a dot in a column name as struct field access.
    safe_names = (
        name if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)
    )
    renamed = docs.toDF(*safe_names)
    return map_batches(renamed, filter_batches, renamed.schema).toDF(*docs.columns)


def _find_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return the doc_ids that share a MinHash band and a label with a lower doc_id.

    Without deduplication, many near-duplicates of one toxic text would make all of its rare words
    look toxic.
    """

    def compute_band_keys(rows: pa.RecordBatch) -> dict:
        bands = list(Shingles.of(rows["text"], 3).band_keys(bands=12, band_size=2))
        return {"doc_id": rows["doc_id"], "toxic": rows["toxic"], "bands": bands}

    return (
        map_texts(
            examples, compute_band_keys, "doc_id long, toxic boolean, bands array<long>"
        )
        .select("doc_id", "toxic", explode("bands").alias("band"))
        .withColumn("least", F.min("doc_id").over(Window.partitionBy("band", "toxic")))
        .filter("least < doc_id")
        .select("doc_id")
        .distinct()
    )


def _build_token_features(terms: Words) -> np.ndarray:
    """Return each token's hashed features: unigram, stems, and bigram with the previous token."""
    prev_hashes = np.roll(terms.hashes, 1) * ~run_start_mask(terms.owners)
    hashes = [*cues(terms), (prev_hashes * HASH_BASE + terms.hashes) * HASH_BASE]
    return np.array([values >> (64 - FEATURE_BITS) for values in hashes], np.int32)


def _build_tagged_passages(rows: pa.RecordBatch) -> dict:
    """Split texts into short tagged sequences. A token is tagged toxic if it overlaps a span."""
    terms = split_terms(rows["text"])
    starts, ends = terms.offsets(np.arange(len(terms)), np.arange(len(terms)))
    tags = np.zeros(len(terms), bool)
    for first, stop, spans in zip(
        terms.bounds, terms.bounds[1:], rows["spans"].to_pylist()
    ):
        for span in spans or ():
            tag_start = first + np.searchsorted(
                ends[first:stop], span["start"], "right"
            )
            tags[
                tag_start : first + np.searchsorted(starts[first:stop], span["end"])
            ] = True

    positions = concat_ranges(np.zeros_like(terms.counts), terms.counts)
    offsets = np.append(
        np.flatnonzero(positions % _PASSAGE_TOKENS == 0), len(terms)
    ).astype(np.int32)
    features = _build_token_features(terms)
    return {
        "features": pa.ListArray.from_arrays(
            offsets * len(features), features.T.ravel()
        ),
        "tags": pa.ListArray.from_arrays(offsets, tags),
        "is_toxic": np.logical_or.reduceat(tags, offsets[:-1]),
    }


def _summarize_marginals(terms: Words, marginals: np.ndarray) -> np.ndarray:
    """Return calibration features per text: intercept, peak marginal, mass, and mass per token.

    Mass is the sum of squared marginals, so the many low-probability tokens of a long text
    contribute almost nothing.
    """
    peak = np.zeros(len(terms.counts))
    np.maximum.at(peak, terms.owners, marginals)
    mass = np.bincount(terms.owners, marginals**2, len(peak))
    density = 1000 * mass / np.maximum(terms.counts, 1)
    return np.column_stack(
        [np.ones(len(peak)), np.sqrt(peak), np.log1p(mass), np.log1p(density)]
    )


def _calibrate(examples: DataFrame, crf: Crf, limits: TrainingLimits) -> np.ndarray:
    tagger = ToxicityModel(crf, calibration=np.zeros(4))

    def summarize_batch(rows: pa.RecordBatch) -> dict:
        terms = split_terms(rows["text"])
        summaries = _summarize_marginals(terms, tagger.marginals(terms))
        return {"key": rows["key"], "toxic": rows["toxic"], "summary": list(summaries)}

    keyed = examples.select("text", "toxic", xxhash64("text").alias("key")).dropna(
        subset="toxic"
    )
    summaries = map_texts(
        keyed, summarize_batch, "key long, toxic boolean, summary array<double>"
    )
    rows = summaries.orderBy("key").limit(limits.documents).collect()
    # Two pseudo-examples act as a prior: a text with no toxic tokens is clean, and a text with a
    # single high-confidence toxic token is toxic.
    features = np.array(
        [[1, 0, 0, 0], [1, 1, np.log(2), 0], *(row.summary for row in rows)], float
    )
    targets = np.array([False, True, *(row.toxic for row in rows)], float)
    return fit_logistic(features, targets, np.ones(len(targets)), penalty=0.05)
