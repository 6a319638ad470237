"""Tests for PII detection against reference regexes. All names and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from marketflow.llm.pii import fit_label_model, find_pii_spans, fit_span_classifier
from marketflow.llm.queries import personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_no_python_udfs, make_df
from tests.support import collect_rows, read_table_rows


def passes_luhn(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and total % 10 == 0


HIGH_CONFIDENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: 10 <= len(re.findall("[0-9]", v)) <= 15,
    ),
}
PII_EXAMPLES = [
    ("Dear {}, welcome.", "name", "Maria Garcia"),
    ("It was signed by Dr {} today.", "name", "Peter Weber"),
    ("Please call {} soon.", "local_phone", "(212) 555-0187"),
    ("Write to {} please.", "spelled_email", "ann [at] example [dot] org"),
    ("Their SSN is {}.", "social_security_number", "123-45-6789"),
    ("Use account {} for it.", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("They were born on {} at home.", "birth_date", "1984-03-09"),
    ("Mail {} now.", "email", "kim@example.com"),
    ("Pay by card {} now.", "card", "4111 1111 1111 1111"),
    ("Phone {} now.", "phone", "+1 (212) 555-0187"),
]
NON_PII_EXAMPLES = [
    "See the General Public License for details.",
    "The Royal Opera lies on Market Street.",
    "Release 2021-03-09 is out, and it rained on 3/4/2020.",
    "Order 000-12-3456 and invoice 4111 1111 1111 1112 were sent.",
    "Version 1.2.3.400 has serial 100-100-1000.",
]


def certain_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(
            HIGH_CONFIDENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans_by_id(spans_df, only_certain=False):
    return {
        row["doc_id"]: [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["is_certain"] or not only_certain
        ]
        for row in collect_rows(spans_df)
    }


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        template.format(value) for template, _, value in PII_EXAMPLES
    ] + NON_PII_EXAMPLES
    return fit_span_classifier(make_df(spark, list(enumerate(texts * 20))))


def test_high_confidence_spans_match_reference_regexes(spark, classifier):
    rng = random.Random(2)
    fragments = [
        *"ab_%+-.@@..  ()019\n😀é",
        "255",
        "256",
        "x@y.z",
        "1.2.3.4",
        "+49 30 ",
        "0000000",
    ]
    fragments += ["4111111111111111", "4111-1111 ", "99999999999", "+1 (212) 555-0187"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "1.1.1.1@b.c", *EDGE_CASE_TEXTS[:-1]]
    spans_df = find_pii_spans(make_df(spark, list(enumerate(texts))), classifier)
    assert spans_by_id(spans_df, only_certain=True) == dict(
        enumerate(map(certain_spans, texts))
    )
    assert_no_python_udfs(spans_df)


def test_classifier_detects_pii_without_false_positives(spark, classifier):
    texts = [
        template.format(value) for template, _, value in PII_EXAMPLES
    ] + NON_PII_EXAMPLES
    spans = spans_by_id(
        find_pii_spans(make_df(spark, list(enumerate(texts))), classifier)
    )
    actual = [
        [(kind, text[start:end]) for kind, start, end in spans[doc_id]]
        for doc_id, text in enumerate(texts)
    ]
    assert actual == [[(kind, value)] for _, kind, value in PII_EXAMPLES] + [[]] * len(
        NON_PII_EXAMPLES
    )


def test_long_adversarial_texts_are_fully_scanned(spark, classifier):
    texts = ["x" * 500_000, "1" * 500_000, "1 " * 200_000, "Aa " * 50_000]
    docs = [(doc_id, f"{text}; a@b.cd") for doc_id, text in enumerate(texts)]
    docs += [(10, "a@b" + ".c" * 100_000), (11, "a@b.cd " * 20_000)]
    spans = spans_by_id(find_pii_spans(make_df(spark, docs), classifier))
    assert all(
        spans[doc_id][-1][::2] == ("email", len(text.rstrip())) for doc_id, text in docs
    )
    assert len(spans[11]) == 20_000


@pytest.mark.parametrize(
    "docs", [[], [(None, None), (None, ""), (1, "plain"), (1, "plain")]]
)
def test_rows_without_candidates_are_returned_with_empty_spans(spark, docs):
    rows = collect_rows(find_pii_spans(make_df(spark, docs)))
    assert [row["spans"] for row in rows] == [[]] * len(docs)


def test_em_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.97, 0.9, 0.75, 0.6, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = true_labels * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    patterns, pattern_idx, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    estimated_accuracies, posteriors = fit_label_model(
        patterns, np.ones((len(counts), 1)), counts, 200
    )
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.015)
    is_positive = true_labels[:, 0] > 0
    assert ((posteriors[pattern_idx] > 0.5) == is_positive).mean() > (
        (votes.sum(1) > 0) == is_positive
    ).mean() + 0.03


def test_sample_matches_reference_regexes(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = collect_rows(personal_data(spark, sample_dir))
    assert len(rows) == len(texts)
    for row in rows:
        spans = certain_spans(texts[row["doc_id"]])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert row["spans"] == serialized
        assert all(
            row[f"n_{kind}"] == serialized.count(f"{kind}:")
            for kind in HIGH_CONFIDENCE_PATTERNS
        )
