"""Test that the index matches a brute-force licence name search and detects reworded notices."""

import re
from collections import Counter

import pytest

from myolake.llm import reports
from myolake.llm.licence_templates import NOTICES, Template
from myolake.llm.licences import find_licences
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    generate_prose,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LICENCE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_search(text: str) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    matches = [
        (start, label)
        for name, label in LICENCE_LABELS.items()
        for start in range(len(words))
        if words[start : start + name.count(" ") + 1] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def score_documents(spark, texts: list[str]) -> list[dict[str, float]]:
    background = [
        f"{generate_prose(n, 20)} this is a the of and or in to for with"
        for n in range(40)
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, make_documents(texts + background))
    )
    rows = sorted(find_licences(docs).collect())
    assert not any(row.matches for row in rows[len(texts) :])
    return [
        {match.label: match.score for match in row.matches}
        for row in rows[: len(texts)]
    ]


def render_template(template: Template) -> str:
    return re.sub("[{}]", "", template.text)


def test_family_names_match_brute_force(spark, corpus_dir):
    rows = collect_sorted_rows(reports.licence_scan(spark, corpus_dir))
    expected = Counter(
        (doc_id, *reference_search(text))
        for doc_id, text in read_document_texts(corpus_dir)
    )
    assert Counter(row[:6] for row in rows) == expected
    for *_, base_labels, labels, score in rows:
        assert set(filter(None, base_labels.split(","))) <= set(labels.split(","))
        assert 0.6 <= score <= 1 if labels else score == 0


def test_detects_every_notice_in_source_comments(spark):
    comments = (
        render_template(template).replace(", ", ",\n# ") for template in NOTICES
    )
    files = [
        f"{generate_prose(0, 9)}\n# {comment}\n{generate_prose(1, 9)}"
        for comment in comments
    ]
    for template, scores in zip(NOTICES, score_documents(spark, files)):
        assert scores[template.label] == pytest.approx(1)


def test_tolerates_edits_except_in_key_phrases(spark):
    notice = render_template(
        next(template for template in NOTICES if template.label == "mit")
    )
    edited = notice.replace("any person", "each and every human").replace(
        "merge, publish, ", ""
    )
    reversed_meaning = notice.replace("free of charge", "for a fee")
    fragmented = " and so on and so on and ".join(notice.split(","))
    reordered = " ".join(sorted(notice.split()))
    scores = score_documents(spark, [edited, reversed_meaning, fragmented, reordered])
    assert 0.6 < scores[0]["mit"] < 1
    assert scores[1:] == [{}, {}, {}]


def test_distinguishes_versions_and_variants(spark):
    texts = [
        "GNU General Public License, version 3.",
        "GNU Lesser General Public License v2",
    ]
    scores = score_documents(spark, [*texts, "CC BY-NC 4.0. All rights reserved."])
    expected = [
        {"gpl", "gpl-3.0"},
        {"lgpl"},
        {"cc-by", "cc-by-nc", "all-rights-reserved"},
    ]
    assert list(map(set, scores)) == expected


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        find_licences(
            create_documents_df(spark, []), [Template("vague", "do what you like")]
        )
