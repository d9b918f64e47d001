"""Quality filtering with fixed rules and outlier detection per language and source.

Everything here is Spark SQL; no Python runs on the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from myolake.llm.corpus import text_or_empty
from myolake.llm.mcd import RobustCovariance, chi_square_quantile
from myolake.llm.text_statistics import text_statistics
from myolake.operators.skew import lookup_join
from myolake.session import materialize

_BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Text statistics, transformed to be roughly normal for prose. Each maps to a minimum standard
# deviation that applies no matter how uniform a source is.
_FEATURE_STDDEV_FLOORS = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.12,
    "n_dup_lines / n_lines": 0.1,
    "ln(n_distinct_words) / ln(n_words)": 0.025,
}


def score_quality(
    docs: DataFrame, confidence: float = 0.9999, min_docs: int = 50
) -> DataFrame:
    """Return each row's `doc_id`, text statistics, `base_failed`, `distance` and `kept` flag.

    A text fails the base rules if it has under 20 words, or over 30% of them in repeated runs. The
    remaining texts are used to fit a robust covariance model for each `lang` and `source`. A text
    is kept if its squared Mahalanobis `distance` is within the chi-square quantile for
    `confidence`. A source with under `min_docs` passing texts falls back to the model for its
    language, and a language with under `min_docs` falls back to the model for the whole corpus.

    A null text has no words, so it fails and has a null distance. A null language or source is
    treated as a regular value. Duplicate rows are each counted and get the same result. Other
    columns are ignored.
    """
    strata = {"own": ["lang", "source"], "language": ["lang"]}
    stratum_keys = (
        xxhash64(lit(name), to_json(struct(cols))).alias(name)
        for name, cols in strata.items()
    )
    stats_df = docs.select(
        "doc_id", *stratum_keys, inline(array(text_statistics(text_or_empty())))
    )
    stats_df = materialize(stats_df).withColumn(
        "base_failed", F.expr(_BASE_FAILURE_CONDITION)
    )
    features = {
        f"x{i}": F.expr(f"if(base_failed, NULL, {expr})")
        for i, expr in enumerate(_FEATURE_STDDEV_FLOORS)
    }
    stratified_df = materialize(_with_stratum(stats_df.withColumns(features), min_docs))

    memberships = stratified_df.filter("NOT base_failed").select(
        explode(array("own", "language", "corpus")).alias("stratum"), *features
    )
    used_strata = stratified_df.filter("NOT base_failed").select("stratum").distinct()
    model = RobustCovariance(list(_FEATURE_STDDEV_FLOORS.values()))
    estimates = model.fit(
        materialize(lookup_join(memberships, used_strata, ["stratum"], "semi"))
    )

    is_inlier = col("distance") <= chi_square_quantile(confidence, len(features))
    return model.with_distance(stratified_df, estimates).select(
        *stats_df.drop(*strata).columns,
        F.round("distance", 6).alias("distance"),
        coalesce(is_inlier, lit(False)).alias("kept"),
    )


def _with_stratum(stats_df: DataFrame, min_docs: int) -> DataFrame:
    """Add each document's most specific `stratum` that has enough documents to fit a model."""
    passed_count = count_if(~col("base_failed")).alias("in_own")
    source_counts = materialize(stats_df.groupBy("own", "language").agg(passed_count))
    language_counts = source_counts.groupBy("language").agg(
        F.sum("in_own").alias("in_language")
    )
    stratum_lookup = lookup_join(
        source_counts, language_counts, ["language"], "inner"
    ).select(
        "own",
        lit(0).cast("long").alias("corpus"),
        when(col("in_own") >= min_docs, col("own"))
        .when(col("in_language") >= min_docs, col("language"))
        .otherwise(col("corpus"))
        .alias("stratum"),
    )
    return lookup_join(stats_df, stratum_lookup, ["own"], "inner")
