"""Tests that the language ID CRF matches brute-force enumeration and is accurate on unseen text."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from myolake.llm import crf, reports
from myolake.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_identifier,
)
from myolake.llm.word_features import WordReader
from tests.llm.corpora import (
    SYLLABLES,
    make_document,
    create_documents_df,
    make_documents,
    generate_prose,
    read_documents,
    with_conflicting_columns,
    write_documents,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return crf.train(
        [(lang, generate_prose(n, 100, lang)) for lang in SYLLABLES for n in range(20)]
    )


def held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def brute_force_path_weights(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    num_words, num_labels = emissions.shape
    return {
        path: np.exp(
            emissions[range(num_words), path].sum()
            + transitions[path[:-1], path[1:]].sum()
        )
        for path in itertools.product(range(num_labels), repeat=num_words)
    }


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    docs = read_documents(corpus_dir)
    predictions = collect_sorted_rows(reports.language_id(spark, corpus_dir))
    expected = (
        (
            row["doc_id"],
            held_out(row["doc_id"]),
            not any(map(str.isalpha, row["text"] or "")),
        )
        for row in docs
    )
    assert Counter((*row[:2], row[2] == "und") for row in predictions) == Counter(
        expected
    )
    assert all(0 <= row[3] <= 1 for row in predictions)

    labels = {row["doc_id"]: row["lang"] for row in docs if (row["doc_id"] or 0) >= 100}
    is_correct = [
        lang == labels[doc_id]
        for doc_id, is_held_out, lang, *_ in predictions
        if is_held_out and doc_id in labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    languages = ["ru" if held_out(n) else "en" for n in range(40)]
    rows = [
        make_document(n, generate_prose(n, 30, lang), lang)
        for n, lang in enumerate(languages)
    ]
    predictions_df = reports.language_id(spark, write_documents(tmp_path, rows))
    assert set(collect_sorted_rows(predictions_df, "lang_pred")) == {("en",)}


@pytest.mark.parametrize("lane_words", [2, 128])
def test_marginals_match_sum_over_all_paths(model, monkeypatch, lane_words):
    monkeypatch.setattr(crf, "_LANE_WORDS", lane_words)
    emissions = np.random.default_rng(0).normal(size=(13, 3))
    expected = []
    for chain in np.split(emissions, [7, 8]):
        label_weights = np.zeros(chain.shape)
        for path, weight in brute_force_path_weights(chain, model.transitions).items():
            label_weights[range(len(chain)), path] += weight
        expected.append(label_weights / label_weights.sum(axis=1, keepdims=True))
    is_chain_start = np.isin(np.arange(13), [0, 7, 8])
    assert model.marginals(emissions, is_chain_start) == pytest.approx(
        np.vstack(expected), abs=1e-5
    )


def test_gradients_match_finite_differences():
    crf_model = crf.train(
        [
            (lang, generate_prose(n, 30, lang))
            for lang in ("en", "fi")
            for n in range(4)
        ],
        1,
    )
    words = WordReader().read("the kälja and on st")
    labels = np.array([1, 0, 0, 1, 0])

    def log_likelihood() -> float:
        path_weights = brute_force_path_weights(
            crf_model.emissions(words).astype(float), crf_model.transitions
        )
        return np.log(path_weights[tuple(labels)] / sum(path_weights.values()))

    weight_matrices = (
        crf_model.weights,
        crf_model.listed_weights,
        crf_model.transitions,
    )
    for weights, (rows, gradient) in zip(
        weight_matrices, crf_model.gradients(words, labels)
    ):
        row, column = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline = log_likelihood()
        weights[rows[row], column] += 1e-3
        assert (log_likelihood() - baseline) / 1e-3 == pytest.approx(
            gradient[row, column], rel=0.03
        )


def test_detects_language_switches_at_exact_word_boundaries(spark, model):
    parts = [
        generate_prose(50, 12, "en"),
        generate_prose(51, 30_000, "ru"),
        generate_prose(52, 9, "fi"),
    ]
    text = "😀 12 " + " ".join(parts)
    docs_df = create_documents_df(spark, make_documents([parts[2], text]))
    row = identify_languages(docs_df, model).filter("doc_id = 1").first()
    assert row.lang_pred == "ru" and row.score > 0.99
    assert [lang for lang, *_ in row.segments] == ["en", "ru", "fi"]
    assert [text[start:end] for _, start, end in row.segments] == [
        p.rstrip(".,") for p in parts
    ]


def test_filter_drops_non_alphabetic_and_evenly_mixed_texts(spark, model):
    mixed_text = " ".join(generate_prose(60, 20, lang) for lang in SYLLABLES)
    texts = [generate_prose(61, 40, "fi"), mixed_text, None, "", "12 + 34 \u0301"]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_documents(texts))
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "lang", "score") == [
        (0, texts[0], "en", "score")
    ]


def test_untrained_model_predicts_undetermined_and_keeps_prose(spark):
    docs_df = create_documents_df(
        spark,
        [make_document(1, generate_prose(0, 30), lang=None), make_document(2, "42")],
    )
    untrained_model = train_identifier(docs_df)
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, untrained_model), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(
        filter_by_language_score(docs_df, untrained_model), "doc_id"
    ) == [(1,)]
