"""Column expressions over full texts that scale near-linearly with text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from myolake.functions.evaluation import evaluate_once

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes. `combine` must have identity 0."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(items: Column) -> Column:
        exponents = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(exponents, items, scan_step)

    return evaluate_once(values, scan)


def find_all(text: Column, pattern: str, context: int = 0) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match an empty string.

    Each match has a `start` and exclusive `end` in code points, a `value`, and up to `context`
    characters `before` and `after` it, stopping at adjacent matches.
    """

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, lambda a, b: a + b),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(context)).alias("before"),
                left(gaps[i + 1], lit(context)).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps_expr = when(size(matches) > 0, split(text, pattern))
        return evaluate_once(gaps_expr, lambda gaps: build_match_structs(matches, gaps))

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a `[KIND]` tag, or return null if there are no spans.

    Overlapping spans are merged and use the first span's tag.
    """

    def build_masked_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            fragment = concat(slice_text(prev_end, span["start"]), tag)
            return when(span["start"] >= prev_end, fragment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, render_span), ""), suffix)

    def apply_masks(sorted_spans: Column) -> Column:
        # UTF-32 allows direct indexing by code point. UTF-8 would rescan from 0 for every slice.
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        utf32 = encode(text, "UTF-32")
        return evaluate_once(
            utf32,
            lambda data: evaluate_once(
                max_ends, lambda ends: build_masked_text(data, sorted_spans, ends)
            ),
        )

    fields = ("start", "end", "kind")
    sortable_spans = transform(
        spans, lambda span: struct(*(span[name].alias(name) for name in fields))
    )
    return when(size(spans) > 0, evaluate_once(sort_array(sortable_spans), apply_masks))


def listed(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")
