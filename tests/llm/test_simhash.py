"""Test SimHash fingerprints and clusters against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from myolake.llm import reports, simhash
from myolake.llm.pivots import link_close_fingerprints
from myolake.llm.tasks import cut_between_words
from myolake.operators.components import connected_components
from tests.llm.corpora import (
    make_document,
    create_documents_df,
    generate_prose,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(
    fingerprints: list[int], max_distance: int
) -> dict[int, frozenset[int]]:
    values = np.array(sorted(set(fingerprints)), np.uint64)
    clusters = {value: frozenset([value]) for value in values.tolist()}
    close_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    for left, right in values[close_pairs].tolist():
        if right not in clusters[left]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def test_clusters_match_brute_force(spark, corpus_dir):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in read_document_texts(corpus_dir)
    ]
    clusters = brute_force_clusters([value for _, value in rows], 2)

    def get_min_doc_id(value: int) -> int | None:
        ids = (
            doc_id
            for doc_id, other in rows
            if other in clusters[value] and doc_id is not None
        )
        return min(ids, default=None)

    expected = Counter(
        (doc_id, f"{value:016x}", get_min_doc_id(value)) for doc_id, value in rows
    )
    assert (
        Counter(collect_sorted_rows(reports.simhash_near_duplicates(spark, corpus_dir)))
        == expected
    )


@pytest.mark.parametrize(("distance", "cell_rows"), [(2, 512), (2, 3), (1, 2), (3, 12)])
def test_finds_all_clusters_in_sparse_or_dense_cells(
    spark, without_broadcasts, distance, cell_rows
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1]
    for _ in range(1200):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed = np.unique(np.array(fingerprints, np.uint64)).view(np.int64)
    df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = link_close_fingerprints(df, distance, cell_rows=cell_rows)

    clusters = {}
    for node, root in collect_sorted_rows(connected_components(edges)):
        clusters.setdefault(root, {root % 2**64}).add(node % 2**64)
    expected = {
        c for c in brute_force_clusters(fingerprints, distance).values() if len(c) > 1
    }
    assert set(map(frozenset, clusters.values())) == expected


@pytest.mark.parametrize("text", ["a", "a   b", "a b c", generate_prose(0, 200)])
def test_chunking_preserves_fingerprint(monkeypatch, text):
    monkeypatch.setattr(
        simhash, "cut_between_words", partial(cut_between_words, size=1)
    )
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    long = generate_prose(0, 5000)
    short = generate_prose(1, 50)
    null_id_text = generate_prose(2, 50)
    rows = [(7, long), (3, f"{long} more"), (9, long.upper()), (4, short), (4, short)]
    rows += [
        (None, short),
        (None, null_id_text),
        (None, null_id_text),
        (6, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [make_document(*row) for row in rows])
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, null_id_text),
        rows[1],
        (4, short),
        (5, ""),
    ]
