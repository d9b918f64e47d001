"""Document-level statistics used to assess text quality."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from myolake.functions.evaluation import evaluate_once
from myolake.llm.expressions import array_sum

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 8


def text_statistics(text: Column) -> Column:
    """Return a struct of counts. Words are split on ASCII whitespace, and lines on line feeds.

    - `n_words`, `n_distinct_words`: total and distinct words
    - `word_chars`: code points in words
    - `n_symbols`, `n_capitals`, `n_non_letters`: counts among those code points
    - `n_lines`: non-blank lines
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a word 8-gram that occurs more than once in the text
    """

    def build_stats(words: Column, lines: Column) -> Column:
        columns = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(
                text, lit(rf"[^\p{{L}}{_WHITESPACE_CHARS}\p{{M}}]")
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in columns.items())
        )

    all_words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(all_lines, lambda lines: build_stats(words, lines)),
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    A hash check rules out most texts. For the rest, n-grams are sorted to make duplicates adjacent.
    """
    num_ngrams = size(words) - _WINDOW_WORDS + 1
    starts = sequence(lit(1), num_ngrams)

    def ngram_at(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + step)["window"] for step in (-1, 1)
            )
            return entry["window"].isin(prev_ngram, next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(duplicate_starts, i - 1), lit(_WINDOW_WORDS))

        return array_sum(transform(duplicate_starts, count_new_words))

    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, _WINDOW_WORDS))
    )
    ngrams = transform(
        starts, lambda i: struct(ngram_at(i).alias("window"), i.alias("start"))
    )
    return (
        when(num_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
