"""Test that suffix-index deduplication removes the same bytes as a brute-force window count."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from myolake.llm import reports, suffix_index
from myolake.llm.repeats import cut_repeats, index_in_batches, remove_repeats
from myolake.llm.suffix_index import SuffixIndex
from myolake.llm.suffixes import WindowConfig
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    generate_prose,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted_rows


def brute_force_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    def hash_windows(text: bytes):
        return (hash(text[n : n + length]) for n in range(len(text) - length + 1))

    counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    spans = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans.append([run.span() for run in re.finditer(b"\1+", duplicate_mask)])
    return spans


def collect_spans(df) -> list[list[tuple[int, int]]]:
    return [list(map(tuple, row.spans)) for row in sorted(df.collect())]


def generate_overlapping_texts(count: int) -> list[str]:
    """Generate small-alphabet texts with overlapping repeats within and across texts."""
    rng, texts = random.Random(0), ["abc"]
    for _ in range(count):
        text = ""
        for _ in range(rng.randint(0, 8)):
            source = rng.choice([*texts, text, "\0" * 40, "ab" * 20])
            start = rng.randint(0, len(source))
            text += source[start : start + rng.randint(15, 40)]
            text += "".join(rng.choices("abc", k=rng.randint(0, 50)))
        texts.append(text)
    return texts


def test_digests_match_brute_force(spark, corpus_dir):
    rows = [(doc_id, text.encode()) for doc_id, text in read_document_texts(corpus_dir)]
    expected = Counter()
    for (doc_id, text), spans in zip(
        rows, brute_force_spans([text for _, text in rows], 200)
    ):
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        deduped = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        digest = hashlib.sha256(deduped).hexdigest()
        expected[doc_id, len(text), len(text) - len(deduped), len(spans), digest] += 1
    assert (
        Counter(collect_sorted_rows(reports.suffix_array_dedup(spark, corpus_dir)))
        == expected
    )


@pytest.mark.parametrize(("depth", "parts"), [(3, 3), (13, 3), (3, 1)])
def test_spans_are_exact_regardless_of_partitioning(
    spark, without_broadcasts, depth, parts
):
    texts = generate_overlapping_texts(300)
    docs = create_documents_df(spark, make_documents(texts)).coalesce(parts)
    index = index_in_batches(
        docs, batches=parts, windows=WindowConfig(length=24, depth=depth)
    )
    expected = brute_force_spans([text.encode() for text in texts], 24)
    for group_rows in (2, 10_000):
        assert collect_spans(cut_repeats(docs, index, group_rows)) == expected


def test_levels_merge_like_binary_counter_and_persist_across_reopens(spark, tmp_path):
    passage = generate_prose(-1, 60)
    path = str(tmp_path / "the index")
    texts = [
        f"{generate_prose(n, 2000)} {passage if n in (0, 4, 6) else ''}"
        for n in range(7)
    ]
    rows, level_counts = make_documents(texts), []
    for row in [*rows, rows[2]]:
        SuffixIndex(spark, path, buckets=3).add(
            create_documents_df(spark, [row]), f"day {row['doc_id']}"
        )
        level_counts.append(len(SuffixIndex(spark, path).levels))
    assert level_counts == [1, 1, 2, 1, 2, 2, 3, 3]
    deduped_df = cut_repeats(create_documents_df(spark, rows), SuffixIndex(spark, path))
    assert collect_spans(deduped_df) == brute_force_spans(
        [text.encode() for text in texts], 200
    )


def test_level_merge_avoids_shuffle_and_sort_and_cleans_up(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_join = suffix_index._side_by_side

    def join_and_record_plan(*args):
        plans.append(physical_plan(joined_df := original_join(*args)))
        return joined_df

    monkeypatch.setattr(suffix_index, "_side_by_side", join_and_record_plan)
    index = SuffixIndex(spark, str(tmp_path))
    for name in ("one", "two"):
        index.add(
            create_documents_df(spark, make_documents([generate_prose(name, 500)])),
            name,
        )
    assert len(plans) == 2
    for plan in plans:
        assert "SortMergeJoin" in plan and not re.search(r"\) (Exchange|Sort)\b", plan)
    assert len(list(Path(tmp_path).glob("level-*"))) == 1
    assert not spark.catalog.listTables(pattern="suffix_level_*")


def test_removal_preserves_schema_and_utf8_boundaries_and_drops_emptied_documents(
    spark,
):
    passage = generate_prose(0, 60)
    duplicate = generate_prose(1, 60)
    texts = [
        f"one é{passage}é",
        f"two ©{passage}è!",
        duplicate,
        f"{duplicate} ",
        None,
        "",
        "untouched",
    ]
    docs = with_conflicting_columns(create_documents_df(spark, make_documents(texts)))
    deduped_df = remove_repeats(docs, index_in_batches(docs, batches=2))
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_chars", "kept") == [
        (0, "one ", 4, "kept"),
        (1, "two !", 5, "kept"),
        (4, None, None, "kept"),
        (5, "", 0, "kept"),
        (6, "untouched", 9, "kept"),
    ]
