"""Detect PII with weak supervision, without labelled examples.

Regex patterns generate candidate spans. Regex, gazetteer and context labelers vote for or against
each span, or abstain. Expectation-maximisation estimates each labeler's accuracy from their
agreement (Dawid and Skene, 1979), and the resulting soft labels train a logistic classifier that
makes the final prediction.

Candidates, votes and scores are DataFrame expressions over whole texts. Training needs only the
corpus count of each combination of kind, votes and span features. That table has at most
10 * 3^3 * 2^4 * 2^4 rows regardless of corpus size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    exp,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from marketflow.llm.expressions import find_matches, let
from marketflow.llm.fitting import fit_logistic, sigmoid
from marketflow.llm.pii_kinds import FAMILY_NAMES, IMPERSONAL_CUES, PII_KINDS, PiiKind
from marketflow.llm.tasks import text_or_empty

# Priors: each labeler is 85% accurate over 20 pseudo-votes, and each kind has a 50% positive rate.
_PRIOR_VOTES = 20
_PRIOR_ACCURACY = 0.85


def _vote(in_favour: Column | None = None, against: Column | None = None) -> Column:
    vote = lit(0) if against is None else when(against, -1).otherwise(0)
    return vote if in_favour is None else when(in_favour, 1).otherwise(vote)


def _matches_pattern(value: Column, pattern: str | None) -> Column | None:
    return value.rlike(pattern) if pattern else None


def _follows_cue(match: Column, cues: str) -> Column:
    """Check whether a cue word precedes the match with at most two words in between."""
    return match["before"].rlike(rf"(?i)\b(?:{cues})(?:\W+\w+){{0,2}}\W+\z")


def _label_well_formed(kind: PiiKind, match: Column) -> Column:
    return _vote(kind.is_valid(match["value"]), lit(True)) if kind.is_valid else _vote()


def _label_in_gazetteer(kind: PiiKind, match: Column) -> Column:
    return _vote(
        _matches_pattern(match["value"], kind.listed), lit(kind.must_be_listed)
    )


def _label_family_name(kind: PiiKind, match: Column) -> Column:
    is_known = substring_index(match["value"], " ", -1).isin(*FAMILY_NAMES)
    return _vote(is_known if kind.name == "name" else None)


def _label_context_cue(kind: PiiKind, match: Column) -> Column:
    return _vote(_follows_cue(match, kind.cues), lit(kind.needs_cue))


def _label_embedded(_: PiiKind, match: Column) -> Column:
    token_char = r"[\p{L}\p{N}_/=]"
    return _vote(
        against=match["before"].rlike(rf"{token_char}\z")
        | match["after"].rlike(f"^{token_char}")
    )


LABELERS: dict[str, Callable[[PiiKind, Column], Column]] = {
    "regex_well_formed": _label_well_formed,
    "gazetteer_listed": _label_in_gazetteer,
    "gazetteer_family_name": _label_family_name,
    "gazetteer_impersonal": lambda kind, match: _vote(
        against=_matches_pattern(match["value"], kind.impersonal)
    ),
    "context_introduced": _label_context_cue,
    "context_impersonal": lambda _, match: _vote(
        against=_follows_cue(match, IMPERSONAL_CUES)
    ),
    "context_embedded": _label_embedded,
}

# Span features used by the final classifier in addition to the PII kind and labeler votes.
SPAN_FEATURES: dict[str, Callable[[Column], Column]] = {
    "opens_sentence": lambda match: match["before"].rlike(r"(?:^|[.!?\n])\s*\z"),
    "after_colon": lambda match: match["before"].rlike(r":\s*\z"),
    "closes_clause": lambda match: match["after"].rlike(r"^(?:[.,;!?\n]|\z)"),
    "is_long": lambda match: length(match["value"]) > 24,
}


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and the logistic weights trained on the resulting soft labels."""

    accuracies: dict[str, float]
    kind_weights: dict[str, float]
    evidence_weights: list[float]


def fit_span_classifier(docs: DataFrame, iterations: int = 100) -> SpanClassifier:
    """Fit a classifier on all candidate spans. With none, it detects only `is_certain` spans."""
    candidates = _find_candidate_spans(
        lambda kind, match: _build_span_features(kind, match)
    )
    feature_counts = sorted(
        docs.select(inline(candidates)).groupBy("rank", "verdict").count().collect()
    )
    kind_one_hot = np.eye(len(PII_KINDS))[[row["rank"] for row in feature_counts]]
    features = np.array([row["verdict"] for row in feature_counts], float)
    features = features.reshape(-1, len(LABELERS) + len(SPAN_FEATURES))
    counts = np.array([row["count"] for row in feature_counts], float)

    accuracies, soft_labels = fit_label_model(
        features[:, : len(LABELERS)], kind_one_hot, counts, iterations
    )
    weights = fit_logistic(
        np.hstack([kind_one_hot, features]), soft_labels, counts, penalty=0.1
    ).tolist()
    return SpanClassifier(
        accuracies=dict(zip(LABELERS, accuracies.tolist())),
        kind_weights={kind.name: weight for kind, weight in zip(PII_KINDS, weights)},
        evidence_weights=weights[len(PII_KINDS) :],
    )


def fit_label_model(
    votes: np.ndarray, kind_one_hot: np.ndarray, counts: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's probability of being PII with EM.

    `votes` holds 1 (for), -1 (against) or 0 (abstain), and `kind_one_hot` encodes each row's kind.
    Assumes that labeler errors are independent and that no labeler is worse than random.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    positive_rates = np.full(kind_one_hot.shape[1], 0.5)
    for _ in range(max(iterations, 1)):
        posteriors = sigmoid(
            kind_one_hot @ _log_odds(positive_rates) + votes @ _log_odds(accuracies)
        )
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        accuracies = (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            total_votes + _PRIOR_VOTES
        )
        accuracies = np.maximum(accuracies, 0.5)
        positive_counts = (counts * posteriors) @ kind_one_hot
        positive_rates = (positive_counts + _PRIOR_VOTES / 2) / (
            counts @ kind_one_hot + _PRIOR_VOTES
        )
    return accuracies, posteriors


def find_pii_spans(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id and spans for each row: the PII in its text, sorted by start and then by kind.

    A span has kind, start and end (code points, end exclusive), probability and is_certain.
    Well-formed email and IP addresses, card numbers and international phone numbers are certain
    and always reported. Spans of other kinds are reported if they score above `threshold`.
    Malformed spans are never reported. If no `classifier` is given, one is fitted on `docs`.

    A null text has no spans. Each row is scored on its text alone, so null or duplicate doc_ids
    pass through unchanged. Other columns are ignored.
    """
    classifier = classifier or fit_span_classifier(docs)

    def score_match(kind: PiiKind, match: Column) -> Column:
        def predict(features: Column) -> Column:
            terms = zip_with(
                features, lit(classifier.evidence_weights), lambda x, w: x * w
            )
            bias = lit(classifier.kind_weights[kind.name])
            logit = aggregate(terms, bias, lambda total, term: total + term)
            return struct(
                (1 / (1 + exp(-logit))).alias("probability"),
                lit(kind.is_certain).alias("is_certain"),
                (features[list(LABELERS).index("regex_well_formed")] < 0).alias(
                    "is_ill_formed"
                ),
            )

        return let(_build_span_features(kind, match), predict)

    def should_report(span: Column) -> Column:
        prediction = span["verdict"]
        is_likely = prediction["is_certain"] | (prediction["probability"] > threshold)
        return is_likely & ~prediction["is_ill_formed"]

    def format_span(span: Column) -> Column:
        return struct(
            lit([kind.name for kind in PII_KINDS])[span["rank"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end")),
            *(
                span["verdict"][name].alias(name)
                for name in ("probability", "is_certain")
            ),
        )

    spans = transform(
        sort_array(F.filter(_find_candidate_spans(score_match), should_report)),
        format_span,
    )
    return docs.select("doc_id", spans.alias("spans"))


def _find_candidate_spans(
    evaluate_match: Callable[[PiiKind, Column], Column],
) -> Column:
    """Return all candidate spans in a text as (start, kind index, end, `evaluate_match` result)."""

    def find_spans_for_kind(rank: int, kind: PiiKind, has_digit: Column) -> Column:
        has_marker = text_or_empty().contains(kind.marker) if kind.marker else None
        return transform(
            find_matches(
                text_or_empty(),
                kind.pattern,
                has_digit if kind.has_digit else has_marker,
            ),
            lambda match: struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                evaluate_match(kind, match).alias("verdict"),
            ),
        )

    searches = [
        partial(find_spans_for_kind, rank, kind) for rank, kind in enumerate(PII_KINDS)
    ]
    return let(
        text_or_empty().rlike("[0-9]"),
        lambda has_digit: concat(*(search(has_digit) for search in searches)),
    )


def _build_span_features(kind: PiiKind, match: Column) -> Column:
    votes = (labeler(kind, match) for labeler in LABELERS.values())
    return array(
        *votes, *(feature(match).cast("int") for feature in SPAN_FEATURES.values())
    )


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
