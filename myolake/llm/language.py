"""Word-level language identification with support for code-switched text."""

from collections.abc import Iterator
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    crc32,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from myolake.llm import crf
from myolake.llm.corpus import pack_row_struct, text_bytes, unpack_row_struct
from myolake.llm.crf import LanguageCrf
from myolake.llm.tasks import (
    cut_between_words,
    split_batches_by_size,
    map_texts,
    once_per_worker,
)
from myolake.llm.word_features import WordReader
from myolake.schemas import DOUBLE, LONG, TEXT, schema

UNDETERMINED = "und"

_SEGMENTS_TYPE = ArrayType(schema(lang=TEXT, start=LONG, end=LONG))
_PREDICTION_SCHEMA = schema(lang_pred=TEXT, score=DOUBLE, segments=_SEGMENTS_TYPE)

# The model uses 1 MB per language.
_MAX_LANGUAGES = 256


def train_identifier(
    labelled_docs: DataFrame, sample_docs: int = 4000, excerpt_chars: int = 1000
) -> LanguageCrf:
    """Train a language identifier on rows with a non-null `lang` and a letter in `text`.

    Uses a stratified sample of at most `sample_docs` documents, split equally across languages,
    taking `excerpt_chars` characters from a pseudorandom offset in each. Sampling is deterministic
    and independent of row order.
    """
    valid_docs = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts = valid_docs.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values. Are they language codes?"
        )
    if not counts:
        return crf.train([])
    docs_per_lang = max(1, sample_docs // len(counts))

    # Pre-sample about twice the target size during the scan to reduce the rows shuffled and ranked.
    fractions = create_map(
        *(lit(x) for lang, n in counts for x in (lang, (2 * docs_per_lang + 20) / n))
    )
    sample_hash = pmod(xxhash64("doc_id", "text"), lit(2**40))
    start = sample_hash % greatest(length("text") - excerpt_chars + 1, lit(1))
    excerpt = substring("text", start.cast("int") + 1, excerpt_chars)
    candidates = valid_docs.where(
        sample_hash < fractions[col("lang")] * 2**40
    ).select("lang", sample_hash.alias("lot"), excerpt.alias("excerpt"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot", "excerpt"))
    sample = candidates.withColumn("rank", rank).where(col("rank") <= docs_per_lang)
    return crf.train(sorted(map(tuple, sample.select("lang", "excerpt").collect())))


def identify_languages(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `segments`, predicted from each row's full text.

    `lang_pred` is the language with the largest expected fraction of words, with ties broken
    alphabetically, and `score` is that fraction. `segments` are spans of consecutive words with
    the same predicted language, as end-exclusive code point offsets. The result is `und` with a
    score of 0 if the text is null or has no letters, or if the model has no languages. Rows are
    processed independently, so duplicate rows and null ids are preserved. Other columns are
    ignored.
    """
    predictions = _predict_languages(
        docs.select("doc_id", text_bytes()), model, ["doc_id"]
    )
    return predictions.select("doc_id", *_PREDICTION_SCHEMA.names)


def filter_by_language_score(
    docs: DataFrame, model: LanguageCrf, min_score: float = 0.4
) -> DataFrame:
    """Keep rows where one known language accounts for at least `min_score` of the words.

    Rows whose text is null or has no letters are dropped. If the model has no languages, all
    other rows are kept. All columns pass through unchanged, regardless of their names.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = _predict_languages(
        docs.select(pack_row_struct(docs), text_bytes()), model, ["row", "text"]
    )
    filtered = predictions.where((col("score") > 0) & (col("score") >= min_score))
    return filtered.select(unpack_row_struct(docs, col("text").cast("string")))


def is_held_out(n_folds: int = 4, fold: int = 2) -> Column:
    """Return whether `doc_id` hashes to the fold held out for model evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _predict_languages(
    df: DataFrame, model: LanguageCrf, passthrough_cols: list[str]
) -> DataFrame:
    get_predictor = once_per_worker(df.sparkSession, _BatchPredictor, *astuple(model))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            predictions = get_predictor().verdicts(batch["text"].to_pylist())
            columns = [*batch.select(passthrough_cols).columns, *predictions]
            yield pa.record_batch(columns, passthrough_cols + _PREDICTION_SCHEMA.names)

    return map_texts(
        df,
        predict_batches,
        schema(df.select(passthrough_cols).schema, _PREDICTION_SCHEMA),
    )


class _BatchPredictor:
    """Runs batch inference, treating each text as an independent sequence."""

    def __init__(self, *model_fields):
        self._model = LanguageCrf(*model_fields)
        self._reader = WordReader()
        self._names = pa.array([*self._model.languages, UNDETERMINED])

    def verdicts(self, texts: list[bytes]) -> list[pa.Array]:
        decoded = (text.decode(errors="replace") for text in texts)
        has_languages = bool(self._model.languages)
        inputs = [
            text if has_languages and any(map(str.isalpha, text)) else ""
            for text in decoded
        ]
        doc_offsets = np.cumsum([0, *(len(text) + 1 for text in inputs)])
        doc_labels = np.full(len(texts), len(self._names) - 1)
        scores = np.zeros(len(texts))
        if not any(inputs):
            segments = pa.array([[]] * len(texts), to_arrow_type(_SEGMENTS_TYPE))
            return [self._names.take(doc_labels), pa.array(scores), segments]

        starts, ends, emissions = self._scored_words(" ".join(inputs))
        doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
        is_sequence_start = np.diff(doc_indices, prepend=-1) > 0
        marginals = self._model.marginals(emissions, is_sequence_start)
        expected_counts = np.add.reduceat(
            marginals, np.flatnonzero(is_sequence_start), dtype=np.float64
        )
        doc_labels[doc_indices[is_sequence_start]] = expected_counts.argmax(axis=1)
        scores[doc_indices[is_sequence_start]] = (
            expected_counts.max(axis=1) / expected_counts.sum(axis=1)
        ).round(4)

        labels = marginals.argmax(axis=1)
        first_words = np.flatnonzero(
            is_sequence_start | (np.diff(labels, prepend=-1) != 0)
        )
        last_words = np.r_[first_words[1:], len(labels)] - 1
        offsets = doc_offsets[doc_indices[first_words]]
        fields = [
            self._names.take(labels[first_words]),
            starts[first_words] - offsets,
            ends[last_words] - offsets,
        ]
        segment_structs = pa.StructArray.from_arrays(
            fields, _SEGMENTS_TYPE.elementType.names
        )
        bounds = np.searchsorted(doc_indices[first_words], np.arange(len(texts) + 1))
        return [
            self._names.take(doc_labels),
            pa.array(scores),
            pa.ListArray.from_arrays(bounds, segment_structs),
        ]

    def _scored_words(self, text: str) -> list[np.ndarray]:
        """Return word starts, ends and emissions, extracting features in chunks to limit memory."""
        results, offset = [], 0
        for chunk in map(bytes.decode, cut_between_words(text.encode(), 2**16)):
            words = self._reader.read(chunk)
            results.append(
                (
                    words.starts + offset,
                    words.ends + offset,
                    self._model.emissions(words),
                )
            )
            offset += len(chunk)
        return [np.concatenate(column) for column in zip(*results)]
