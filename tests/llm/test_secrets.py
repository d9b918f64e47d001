"""Test that detected secrets match a brute-force search and the ledger prevents rescans.

All credentials in this file are synthetic test data.
"""

import hashlib
import re
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq

from myolake.llm import reports
from myolake.llm.secret_ledger import SCANS, SecretLedger
from myolake.llm.secret_rules import GENERIC_RULES
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_generic_findings_match_brute_force(spark, corpus_dir):
    expected = Counter()
    for doc_id, text in read_document_texts(corpus_dir):
        spans = ",".join(reference_spans(text))
        digest = hashlib.sha256(spans.encode()).hexdigest()
        expected[doc_id, *map(spans.count, REFERENCE_RULES), digest, spans] += 1
    assert (
        Counter(collect_sorted_rows(reports.secret_scan(spark, corpus_dir))) == expected
    )


def test_detects_known_secret_formats(spark):
    secrets = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nTm90QUtleQ==\n-----END EC PRIVATE KEY-----",
        "jwt": "eyJxxxxxxxxxx.eyJyyyyyyyyyy.zzzzzzzzzz",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-XXXX-XXXXXXXX",
        "url_password": "ann:not-real",
        "bearer": "Bearer " + "X" * 24,
    }
    texts = [f"é https://{secret}@example.com" for secret in secrets.values()]
    docs = with_conflicting_columns(create_documents_df(spark, make_documents(texts)))
    actual = [
        (span.kind, texts[doc_id][span.start : span.end])
        for doc_id, spans in sorted(SecretLedger(spark).scan(docs).collect())
        for span in spans
    ]
    assert actual == list(secrets.items())


def test_scans_only_new_blob_rule_pairs(spark, tmp_path, without_broadcasts):
    def scan(history: list[tuple], rules) -> tuple[list, int]:
        ledger = SecretLedger(spark, str(tmp_path))
        versions = spark.createDataFrame(
            history, "path STRING, commit INT, text STRING"
        )
        findings = ledger.scan(versions, ["path", "commit"], rules).filter(
            "size(spans) > 0"
        )
        pair_count = ledger.scans.read().selectExpr("sum(size(rules))").first()[0]
        return collect_sorted_rows(findings, "path", "commit"), pair_count

    leak = "password=not-a-real-one"
    short_token = "token=abcdefgh"
    history = [("a", 1, leak), ("a", 2, "clean"), ("b", 2, leak), ("c", 2, short_token)]
    assert scan(history, GENERIC_RULES) == ([("a", 1), ("b", 2)], 9)
    assert scan(history, GENERIC_RULES) == ([("a", 1), ("b", 2)], 9)

    history += [("moved", 3, leak), ("d", 3, "new")]
    assert scan(history, GENERIC_RULES) == ([("a", 1), ("b", 2), ("moved", 3)], 12)

    broader_rules = (replace(GENERIC_RULES[0], shortest=8), *GENERIC_RULES[1:])
    assert scan(history, broader_rules) == (
        [("a", 1), ("b", 2), ("c", 2), ("moved", 3)],
        16,
    )
    assert scan(history, GENERIC_RULES[1:]) == ([], 16)


def test_single_version_scan_reads_only_one_ledger_bucket(spark, tmp_path):
    history = make_documents(f"password=not-a-real-one-{n:03}" for n in range(200))
    ledger = SecretLedger(spark, str(tmp_path))
    expected = (
        ledger.scan(create_documents_df(spark, history)).filter("doc_id = 0").collect()
    )

    # Corrupt all other buckets so that the scan fails if it reads any of them.
    digest = hashlib.sha256(history[0]["text"].encode()).digest()
    files = list(tmp_path.rglob("*.parquet"))
    other_files = [
        f for f in files if digest not in pq.ParquetFile(f).read()["blob"].to_pylist()
    ]
    assert len(other_files) == SCANS.buckets - 1
    for file in other_files:
        file.write_bytes(b"unreadable")
    assert ledger.scan(create_documents_df(spark, history[:1])).collect() == expected
