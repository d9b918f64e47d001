"""PII detection and redaction using weak supervision.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on them.
Expectation-maximisation estimates each labeler's reliability from vote agreement across the corpus.
The inferred labels train a span classifier, which also uses shape and context features. All corpus
processing uses Spark SQL; no Python runs on the executors.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exp,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from myolake.functions.evaluation import evaluate_once, pushdown_barrier
from myolake.llm.corpus import replace_text, unused_column_name, text_or_empty
from myolake.llm.expressions import find_all, mask_spans, array_sum
from myolake.llm.label_model import estimate_reliabilities, fit_classifier
from myolake.llm.pii_kinds import PII_KINDS, LABELERS, PiiKind

_CONTEXT_CHARS = 40

# Classifier features in addition to the labeler votes, as (match field, regex) pairs.
_FEATURE_PATTERNS = (
    ("value", r"[ ()-]"),
    ("value", r"^.{20}"),
    ("before", r"[:=]\s*\z"),
    ("before", r"(?:^|[.!?\n])\s*\z"),
    ("after", r"^(?:\z|[.,;\n])"),
)


@dataclass(frozen=True)
class SpanModel:
    """Learned parameters for each PII kind that had candidates during training.

    Attributes:
        reliabilities: Vote probabilities, indexed by labeler, class and vote.
        weights: Classifier weights, indexed by feature and feature value.
    """

    reliabilities: dict[str, np.ndarray]
    weights: dict[str, np.ndarray]


def train_span_model(docs: DataFrame) -> SpanModel:
    """Train a span model on all candidates in the `text` column. No labels are required."""

    def extract_features(kind: PiiKind, matches: Column) -> Column:
        kind_name = lit(kind.name).alias("kind")
        return transform(
            matches,
            lambda m: struct(kind_name, _match_features(kind, m).alias("signs")),
        )

    # Safe to collect: each kind has at most 3^5 x 2^5 distinct feature vectors.
    feature_counts = (
        docs.select(inline(_flat_map_kinds(extract_features)))
        .groupBy("kind", "signs")
        .count()
        .collect()
    )
    rows_by_kind = defaultdict(list)
    model = SpanModel({}, {})
    for kind, *features_and_count in sorted(feature_counts):
        rows_by_kind[kind].append(features_and_count)
    for kind, rows in rows_by_kind.items():
        features, counts = map(np.array, zip(*rows))
        model.reliabilities[kind], inferred_labels = estimate_reliabilities(
            features[:, : len(LABELERS)], counts
        )
        model.weights[kind] = fit_classifier(features, inferred_labels, counts)
    return model


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, sorted in `PII_KINDS` order and then by start.

    Each span has a `kind`, a `start` and exclusive `end` in code points, and the classifier's
    `probability`. Valid emails, IP addresses, card numbers and international phone numbers are
    marked `certain` and always included; other candidates are included only if the classifier
    accepts them. Spans of different kinds may overlap.

    Null text is treated as empty. Rows are processed independently, so duplicate rows and null ids
    are preserved. Other columns are ignored.
    """
    return docs.select("doc_id", pushdown_barrier(_detect_spans(model)).alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]` and update `n_chars`.

    No rows are dropped. Text without spans, including null text, is unchanged. All columns are
    preserved, regardless of their names.
    """
    redacted = evaluate_once(
        _detect_spans(model), lambda spans: mask_spans(col("text"), spans)
    )
    return replace_text(
        docs.withColumn(unused_column_name(docs), pushdown_barrier(redacted)),
        unused_column_name(docs),
    )


def _detect_spans(model: SpanModel) -> Column:
    def select_spans(kind: PiiKind, matches: Column) -> Column:
        def score_match(match: Column) -> Column:
            return struct(
                lit(kind.name).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                _match_probability(kind, match, model).alias("probability"),
                (kind.check(match["value"]) if kind.certain else lit(False)).alias(
                    "certain"
                ),
            )

        spans = transform(matches, score_match)
        return F.filter(
            spans, lambda span: span["certain"] | (span["probability"] > 0.5)
        )

    return _flat_map_kinds(select_spans)


def _match_probability(kind: PiiKind, match: Column, model: SpanModel) -> Column:
    if kind.name not in model.weights:
        return lit(0.5)
    row_exprs = (
        "array({}D, {}D, {}D)".format(*row) for row in model.weights[kind.name].tolist()
    )
    weight_matrix = expr(f"array({', '.join(row_exprs)})")
    logit_terms = zip_with(
        weight_matrix,
        _match_features(kind, match),
        lambda weights, feature: weights[feature + 1],
    )
    return 1 / (1 + exp(-array_sum(logit_terms, "double")))


def _match_features(kind: PiiKind, match: Column) -> Column:
    pattern_features = (
        match[field].rlike(pattern).cast("int") for field, pattern in _FEATURE_PATTERNS
    )
    return array(*kind.votes(match), *pattern_features)


def _flat_map_kinds(func: Callable[[PiiKind, Column], Column]) -> Column:
    """Apply `func` to each PII kind's candidates and concatenate the resulting arrays."""
    text = text_or_empty()
    prefilters = sorted({kind.needs for kind in PII_KINDS})

    def concat_results(prefilter_matches: Column) -> Column:
        def find_candidates(kind: PiiKind) -> Column:
            search_text = when(
                prefilter_matches[prefilters.index(kind.needs)], text
            ).otherwise("")
            return find_all(search_text, kind.pattern, _CONTEXT_CHARS)

        return concat(*(func(kind, find_candidates(kind)) for kind in PII_KINDS))

    return evaluate_once(array(*map(text.rlike, prefilters)), concat_results)
