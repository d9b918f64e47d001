"""Licence detection using a positional inverted index of the rarest words in licence notices.

Words are weighted by their inverse document frequency (IDF) in the scanned corpus. Each file's
rare licence words are looked up in the index, postings that imply the same template start position
are grouped into a candidate, and the template's key phrases are verified by exact match. All corpus
processing uses Spark SQL; no Python runs on the executors.
"""

import json
import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_remove,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    from_json,
    inline,
    lag,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from myolake.functions.evaluation import evaluate_once
from myolake.functions.text import ascii_lower
from myolake.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, text_or_empty
from myolake.llm.expressions import array_sum
from myolake.llm.licence_templates import TEMPLATES, Template
from myolake.operators.skew import lookup_join
from myolake.session import materialize

_NON_WORD = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Index a template's words, rarest first, until they cover this fraction of its total weight.
_INDEXED_FRACTION = 0.8

# Maximum number of words inserted or deleted between two indexed words of the same notice.
_SLACK_WORDS = 4

_POSTINGS_TYPE = """ARRAY<STRUCT<word: STRING, template: INT, label: STRING, place: INT, weight: DOUBLE,
    phrases: INT, phrase: INT, phrase_start: INT, phrase_words: ARRAY<STRING>>>"""


def find_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.6
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and `matches`, with one match per detected template.

    A match contains the `template` index, its `label` and its best `score`: the fraction of the
    indexed weight found at the expected positions, at least `min_score`. `places` counts the
    occurrences of the first key phrase; `first_word` and `last_word` are the zero-based word
    positions where the first and last occurrences start. A word is a run of ASCII letters, digits
    and non-ASCII characters, with A-Z lower-cased.

    Null text is treated as empty and has no matches. Duplicate rows each get the same result, null
    ids are preserved, and other columns are ignored.
    """
    parsed = [_parse_template(template) for template in templates]
    vocabulary = sorted({word for words, _ in parsed for word in words})
    word_summary = evaluate_once(
        _split_words(), lambda words: _summarize_words(words, vocabulary)
    )
    doc_stats = materialize(
        docs.select("doc_id", *document_key(), inline(array(word_summary)))
    )

    weights = _compute_idf(doc_stats, vocabulary)
    postings = [
        posting | {"template": template_id, "label": template.label}
        for template_id, (template, (words, phrases)) in enumerate(
            zip(templates, parsed)
        )
        for posting in _build_postings(words, phrases, weights)
    ]
    matches = _matches(_match_postings(docs, postings), min_score)
    empty_matches = array().cast(matches.schema["matches"].dataType)
    return lookup_join(doc_stats, matches, DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id", "n_words", coalesce("matches", empty_matches).alias("matches")
    )


def _split_words() -> Column:
    return array_remove(split(ascii_lower(text_or_empty()), f"[{_NON_WORD}]+"), "")


def _summarize_words(words: Column, vocabulary: list[str]) -> Column:
    licence_words = array_intersect(words, split(lit(" ".join(vocabulary)), " "))
    return struct(
        size(words).cast("long").alias("n_words"), licence_words.alias("licence_words")
    )


def _parse_template(template: Template) -> tuple[list[str], list[range]]:
    """Return a template's words and the range of word positions for each key phrase."""
    words, phrases = [], []
    for i, part in enumerate(re.split("[{}]", template.text.translate(_LOWER_CASE))):
        part_words = re.findall(f"[^{_NON_WORD}]+", part)
        if i % 2 and part_words:
            phrases.append(range(len(words), len(words) + len(part_words)))
        words += part_words
    if not phrases:
        raise ValueError(
            f"The template for {template.label} has no key phrase in braces."
        )
    return words, phrases


def _compute_idf(doc_stats: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute the IDF of each template word, collecting only one count per word to the driver."""
    doc_freqs = dict(
        doc_stats.select(explode("licence_words")).groupBy("col").count().collect()
    )
    num_docs = doc_stats.count()
    return {
        word: math.log((num_docs + 1) / (doc_freqs.get(word, 0) + 0.5))
        for word in vocabulary
    }


def _build_postings(
    words: list[str], phrases: list[range], weights: dict[str, float]
) -> list[dict]:
    """Index a template's rarest words, storing each key phrase on its rarest word's posting."""

    def rarity_key(position: int) -> tuple[float, int]:
        return weights[words[position]], len(words[position])

    selected = {
        max(positions, key=rarity_key): {
            "phrase": phrase_id,
            "phrase_start": positions.start,
            "phrase_words": words[positions.start : positions.stop],
        }
        for phrase_id, positions in enumerate(phrases)
    }
    remaining_weight = _INDEXED_FRACTION * sum(weights[word] for word in words)
    for position in sorted(range(len(words)), key=rarity_key, reverse=True):
        if remaining_weight > 0:
            selected.setdefault(position, {})
            remaining_weight -= weights[words[position]]
    indexed_weight = sum(weights[words[position]] for position in selected)
    return [
        phrase_fields
        | {"word": words[position], "place": position, "phrases": len(phrases)}
        | {"weight": weights[words[position]] / indexed_weight}
        for position, phrase_fields in selected.items()
    ]


def _match_postings(docs: DataFrame, postings: list[dict]) -> DataFrame:
    """Join each indexed word occurrence to its postings; `origin` is the implied template start.

    If the posting has a key phrase that matches the text, `stands` is the phrase's start position.
    """
    margin = max(len(posting.get("phrase_words", ())) for posting in postings)
    indexed_words = sorted({posting["word"] for posting in postings})

    def extract_indexed_words(padded: Column) -> Column:
        def build_occurrence(word: Column, i: Column) -> Column:
            context = F.slice(padded, i - margin + 1, 2 * margin).alias("nearby")
            occurrence = struct(
                word.alias("word"), (i - margin).alias("position"), context
            )
            return when(word.isin(indexed_words), occurrence)

        return array_compact(transform(padded, build_occurrence))

    words = concat(array_repeat(lit(""), margin), _split_words())
    occurrences = docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY_COLUMNS, inline(evaluate_once(words, extract_indexed_words))
    )
    # Safe to broadcast: the index size is bounded by the templates, regardless of corpus size.
    posting_rows = inline(from_json(lit(json.dumps(postings)), _POSTINGS_TYPE))
    index = broadcast(docs.sparkSession.range(1, numPartitions=1).select(posting_rows))

    origin = col("position") - col("place")
    start = margin + 1 + col("phrase_start") - col("place")
    is_phrase_match = F.slice("nearby", start, array_size("phrase_words")) == col(
        "phrase_words"
    )
    return occurrences.join(index, "word").select(
        *DOCUMENT_KEY_COLUMNS,
        *("template", "label", "phrases", "place", "weight"),
        origin.alias("origin"),
        when(is_phrase_match, col("phrase")).alias("phrase"),
        when(is_phrase_match, origin + col("phrase_start"))
        .cast("long")
        .alias("stands"),
    )


def _matches(hits: DataFrame, min_score: float) -> DataFrame:
    """Group hits with nearby origins into candidates and aggregate the matches per document.

    A candidate must contain all of its template's key phrases and score at least `min_score`.
    """
    origin_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "template").orderBy(
        "origin"
    )
    is_new_candidate = col("origin") - lag("origin").over(origin_window) > _SLACK_WORDS
    candidate_hits = (
        hits.distinct()
        .repartition(*DOCUMENT_KEY_COLUMNS)
        .withColumn("leaps", is_new_candidate)
        .withColumn("candidate", count_if("leaps").over(origin_window))
    )
    first_phrase_start = when(col("phrase") == 0, col("stands"))
    weights = collect_set(struct("place", "weight"))["weight"]
    candidates = candidate_hits.groupBy(
        *DOCUMENT_KEY_COLUMNS, "template", "label", "phrases", "candidate"
    ).agg(
        F.round(array_sum(weights, "double"), 6).alias("score"),
        size(collect_set("phrase")).alias("verified"),
        count(first_phrase_start).alias("places"),
        F.min(first_phrase_start).alias("first_word"),
        F.max(first_phrase_start).alias("last_word"),
    )
    accepted = candidates.filter("verified = phrases").filter(col("score") >= min_score)
    by_template = accepted.groupBy(*DOCUMENT_KEY_COLUMNS, "template", "label").agg(
        F.max("score").alias("score"),
        F.sum("places").alias("places"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )
    match = struct(by_template.drop(*DOCUMENT_KEY_COLUMNS).columns)
    return by_template.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list(match)).alias("matches")
    )
