"""Text cleaning and label aggregation."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    collect_list,
    flatten,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    translate,
)

# Maps accented lowercase letters in the Latin, Greek and Cyrillic blocks to their base letters.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def matches(text: Column, pattern: str) -> Column:
    """Return whether `text` fully matches `pattern`. Unlike `$`, allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Strip surrounding ASCII whitespace. Spark's `trim` would leave tabs and newlines."""
    return btrim(text, lit(string.whitespace))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase `text` and remove both precomposed accents and combining marks."""
    folded = translate(
        lower(text), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return regexp_replace(folded, r"\p{InCombiningDiacriticalMarks}", "")


def digits_only(text: Column) -> Column:
    """Remove all characters except ASCII digits from `text`."""
    return regexp_replace(text, "[^0-9]", "")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def union_of_labels(labels: Column | str) -> Column:
    """Aggregate arrays of labels into one array of the distinct labels, in code point order."""
    return sort_array(array_distinct(flatten(collect_list(labels))))
