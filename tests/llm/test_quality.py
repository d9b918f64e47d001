"""Test that text statistics match brute force and robust covariance flags low-quality text."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from myolake.llm import reports
from myolake.llm.mcd import RobustCovariance, chi_square_quantile
from myolake.llm.quality import score_quality
from tests.llm.corpora import (
    make_document,
    create_documents_df,
    generate_prose,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_rows, sample_dir


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_counts_match_brute_force(spark, corpus_dir):
    rows = collect_sorted_rows(reports.quality_outliers(spark, corpus_dir))
    expected = Counter(
        (doc_id, *reference_counts(text))
        for doc_id, text in read_document_texts(corpus_dir)
    )
    assert Counter(row[:7] for row in rows) == expected
    for *_, base_failed, kept, distance in rows:
        assert (distance is None and not kept) if base_failed else distance >= 0


def test_predictions_match_held_out_labels(spark):
    labels = spark.read.parquet(f"{sample_dir('sf0.01')}/labels.parquet")
    scored_df = reports.quality_outliers(spark, sample_dir("sf0.01")).filter(
        "NOT base_failed"
    )
    outcomes = Counter(
        collect_sorted_rows(scored_df.join(labels, "doc_id"), "quality", "kept")
    )
    assert set(outcomes) == {(0, False), (1, True)}


def test_detects_outliers_per_source(spark, without_broadcasts):
    rows = [make_document(n, generate_prose(n, 100), source="blog") for n in range(60)]
    rows += [
        make_document(n, generate_prose(n, 100).upper(), source=None)
        for n in range(60, 120)
    ]
    rows += [make_document(-1, generate_prose(-1, 100).upper(), source="blog")] * 30
    rows += [make_document(-2, generate_prose(-2, 100), source=None)]
    rows += [
        make_document(
            -3, generate_prose(-3, 100).replace(" ", " ### "), lang="xx", source="rare"
        )
    ]
    scored_df = score_quality(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert set(collect_sorted_rows(scored_df.filter("NOT kept"), "doc_id")) == {
        (-1,),
        (-2,),
        (-3,),
    }


def test_robust_fit_recovers_mean_and_covariance_with_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    inliers = rng.multivariate_normal([5, -3], covariance, 4000)
    x0, x1 = np.vstack([inliers, rng.normal([2, 2], 0.7, (2000, 2))]).T
    points = spark.createDataFrame(
        pa.table({"stratum": [1] * 6000, "x0": x0, "x1": x1})
    )
    fitted = collect_by_key(RobustCovariance([0.01, 0.01]).fit(points), "stratum")[1]
    cholesky = np.array([[fitted["l0_0"], 0], [fitted["l0_1"], fitted["l1_1"]]])
    assert (fitted["m0"], fitted["m1"]) == pytest.approx((5, -3), abs=0.1)
    assert cholesky @ cholesky.T == pytest.approx(covariance, rel=0.15)


def test_chi_square_quantiles_approximate_tabulated_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, rel=0.01)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, rel=0.02)
