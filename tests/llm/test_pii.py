"""Test that rule-based PII spans match brute force and weak supervision learns rule reliabilities.

All names, addresses and numbers in this file are synthetic test data.
"""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from myolake.llm import reports
from myolake.llm.label_model import estimate_reliabilities, fit_classifier
from myolake.llm.pii import find_personal_data, redact_personal_data, train_span_model
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    generate_prose,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    weighted = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(extract_digits(value)[::-1])
    )
    return sum(weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(extract_digits(v)) <= 15),
}


def reference_spans(text: str) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_brute_force(spark, corpus_dir):
    expected, spans_by_digest = Counter(), {}
    for doc_id, text in read_document_texts(corpus_dir):
        spans = reference_spans(text)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        )
        expected[doc_id, *counts, digest] += 1
        spans_by_digest[digest] = spans
    rows = collect_sorted_rows(reports.personal_data_scan(spark, corpus_dir))
    assert Counter(row[:-1] for row in rows) == expected
    assert all(
        set(spans_by_digest[digest]) <= set(spans.split(","))
        for *_, digest, spans in rows
    )


def test_classifier_detects_additional_spans_without_false_positives(spark):
    positives = {
        "Please call (202) 555-0143 today.": ("local_phone", "(202) 555-0143"),
        "Her SSN is 219-09-9999, she said.": ("national_id", "219-09-9999"),
        "Pay to IBAN DE89 3704 0044 0532 0130 00.": (
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        "He lives at 12 Example Street now.": ("street_address", "12 Example Street"),
        "We met Dr. Laura Mustermann there.": ("name", "Laura Mustermann"),
        "My amex card 3782 822463 10005 expired.": ("card", "3782 822463 10005"),
        "Room 12 4111111111111111 has paid.": ("adjoined_card", "4111111111111111"),
    }
    negatives = [
        "Upgrade to version 300.1.2.3 first.",
        "Your order 123-456-7890 has left, with serial 1234567890123456.",
        "The General Public License, in 2019, had 12 parts.",
        "It shows the Northern Lights and the Milky Way.",
        "See invoice 000-12-3456 and code XX12ABCD1234EFGH.",
    ]
    texts = [
        f"{generate_prose(n, 5)} {text}"
        for n in range(5)
        for text in (*positives, *negatives)
    ]
    docs = create_documents_df(spark, make_documents(texts))
    for doc_id, spans in find_personal_data(docs, train_span_model(docs)).collect():
        actual = [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        assert actual == [
            span for text, span in positives.items() if text in texts[doc_id]
        ]


def test_reliabilities_are_learned_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(20_000) < 0.3
    accuracy = np.array([0.97, 0.9, 0.6, 0.55, 0.55])
    is_correct = rng.random((20_000, 5)) < accuracy
    votes = np.where(is_correct == y_true[:, None], 1, -1) * (
        rng.random((20_000, 5)) < 0.9
    )
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )

    reliabilities, soft_labels = estimate_reliabilities(patterns, counts)
    specificity = reliabilities[:, 0, 0] / (1 - reliabilities[:, 0, 1])
    assert specificity == pytest.approx(accuracy, abs=0.04)

    weights = fit_classifier(patterns, soft_labels, counts)
    y_pred = weights[range(5), patterns + 1].sum(axis=1) > 0
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == y_true)
    assert np.mean(y_pred[inverse] == y_true) > max(0.93, majority_vote_accuracy + 0.05)


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        "😀\ufeff ann@example.com\ufeffé 192.0.2.44": "😀\ufeff [EMAIL]\ufeffé [IP]",
        "root@192.0.2.44 or +1 (202) 555-0100.": "[EMAIL] or [PHONE].",
        "a@example.org, " * 20_000: "[EMAIL], " * 20_000,
        "Nothing here.": "Nothing here.",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(create_documents_df(spark, make_documents(cases)))
    redacted_df = redact_personal_data(docs, train_span_model(docs))
    assert redacted_df.dtypes == docs.dtypes
    expected = [(*row.values(), "spans") for row in make_documents(cases.values())]
    assert collect_sorted_rows(redacted_df, *docs.columns[:5], "spans") == expected
