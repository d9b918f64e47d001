"""Typed access to JSON documents.

`from_json` coerces a number to a string where a string is expected, which hides type mismatches.
This module reads the declared keys as variants instead, and each `as_*` function returns null
unless its value has the requested JSON type.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_size,
    call_function,
    coalesce,
    concat,
    conv,
    format_string,
    from_json,
    greatest,
    is_variant_null,
    least,
    left,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    to_json,
    transform,
    translate,
    unbase64,
    when,
)
from pyspark.sql.types import DecimalType

from myolake.functions.evaluation import evaluate_once, pushdown_barrier
from myolake.functions.numbers import parse_rounded_decimal
from myolake.functions.text import matches
from myolake.schemas import DECIMAL

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_BASE64_PATTERN = "(?=.)(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"

# Random sentinel prefix that marks a string as an escaped number.
_NUMBER_MARKER = "n7c1e4b09d52f46a8b3e6f1a0c9d87254"

# Number of decimal digits per group (limb) of an arbitrary-precision integer.
_GROUP_DIGITS = 15


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse `text` into a struct of `keys`, or return null unless it is exactly one JSON object.

    A missing key is SQL null, as distinct from an explicit JSON `null`. The result is wrapped in
    `pushdown_barrier`.
    """
    # Spark ignores anything after the first value. Inside this envelope, trailing text causes a
    # syntax error, adds an item or cuts off the length marker, so it can be detected.
    byte_length = octet_length(text)
    suffix = concat(lit('],"mark":'), byte_length.cast("string"), lit("}"))
    wrapped = concat(lit('{"items":['), text, suffix)
    schema = f"items array<{_variant_struct_ddl(keys)}>, mark int, broken string"

    def unwrap(envelope: Column) -> Column:
        is_valid = envelope["broken"].isNull() & (envelope["mark"] == byte_length)
        return when(
            is_valid & (array_size(envelope["items"]) == 1), envelope["items"][0]
        )

    return pushdown_barrier(
        evaluate_once(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)
    )


def as_object(value: Column, keys: Iterable[str]) -> Column:
    """Cast a JSON object to a struct with a variant field for each of `keys`."""
    return value.try_cast(_variant_struct_ddl(keys))


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def as_text(value: Column) -> Column:
    """Cast a JSON string to a Spark string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Cast a JSON `true` or `false` to a boolean."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column) -> Column:
    """Cast a JSON number to a long if it fits in 64 bits and has no decimal point or exponent."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def as_number(value: Column) -> Column:
    """Cast any JSON number to a double."""
    return when(_is_number(value), value.try_cast("double"))


def as_decimal(value: Column, kind: DecimalType = DECIMAL) -> Column:
    """Decode a decimal that fits `kind` (by default ±999.99) after rounding half up.

    CDC encodes a decimal as a number, as a plain decimal string, or as an object whose
    `value` is a base64 big-endian two's-complement integer to be divided by 10^`scale`.
    """

    def decode(encoded: Column) -> Column:
        hex_digits = evaluate_once(as_text(encoded["value"]), _base64_to_hex)
        return evaluate_once(
            hex_digits,
            lambda x: _decode_unscaled_decimal(x, as_integer(encoded["scale"]), kind),
        )

    return coalesce(
        when(_is_number(value), value.try_cast(kind)),
        evaluate_once(as_text(value), lambda text: parse_rounded_decimal(text, kind)),
        evaluate_once(as_object(value, ["scale", "value"]), decode),
    )


def has_value(value: Column) -> Column:
    """Return whether a key is present and its value is not JSON `null`."""
    return value.isNotNull() & ~is_variant_null(value)


def quote(text: Column) -> Column:
    """Encode `text` as a JSON string, escaping only quotes, backslashes and control characters."""
    json_array = to_json(array(text))
    quoted = json_array.substr(lit(2), length(json_array) - 2)
    # Spark writes Unicode escapes with uppercase hex digits; the mart uses lowercase.
    tokens = regexp_extract_all(quoted, lit(r"(\\u.{4}|\\.|[^\\]+)"))
    normalized = transform(
        tokens, lambda t: when(t.startswith("\\u"), lower(t)).otherwise(t)
    )
    plain = concat(lit('"'), text, lit('"'))
    return when(text.rlike(r'["\\\x00-\x1f]'), array_join(normalized, "")).otherwise(
        plain
    )


def escape_numbers(text: Column) -> Column:
    """Encode the numbers in JSON `text` as marker-prefixed strings so Spark does not round them."""
    number_pattern = (
        r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
    )
    return regexp_replace(text, number_pattern, f'$1"{_NUMBER_MARKER}$2"')


def unescape_numbers(text: Column) -> Column:
    """Restore the numbers in JSON `text` that were encoded by `escape_numbers`."""
    return regexp_replace(text, f'"{_NUMBER_MARKER}([^"]*)"', "$1")


def _variant_struct_ddl(keys: Iterable[str]) -> str:
    return f"struct<{', '.join(f'`{key}` variant' for key in keys)}>"


def _is_number(value: Column) -> Column:
    return schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")


def _base64_to_hex(text: Column) -> Column:
    return when(matches(text, _BASE64_PATTERN), F.hex(unbase64(text)))


def _decode_unscaled_decimal(
    hex_digits: Column, scale: Column, kind: DecimalType
) -> Column:
    """Decode a hex two's-complement integer and divide it by 10^`scale`.

    Exact for integers of any length, because rounding half up needs only the leading digits.
    """
    negative = hex_digits >= "8"
    inverted = translate(hex_digits, "0123456789ABCDEF", "FEDCBA9876543210")
    octets = regexp_extract_all(
        when(negative, inverted).otherwise(hex_digits), lit("(..)")
    )

    def accumulate_octet(groups: Column, octet: Column) -> Column:
        return _multiply_add(groups, 256, conv(octet, 16, 10))

    def format_magnitude(groups: Column) -> Column:
        magnitude = reverse(_multiply_add(groups, 1, negative)).cast("array<string>")
        padded = transform(magnitude, lambda group: lpad(group, _GROUP_DIGITS, "0"))
        return regexp_replace(array_join(padded, ""), "^0+", "")

    def apply_scale(digits: Column) -> Column:
        # Clamp the exponent: beyond these bounds every value rounds to zero or overflows anyway.
        min_exp = lit(-kind.scale - 1)
        max_exp = lit(kind.precision - kind.scale + 1)
        exponent = least(
            greatest(length(digits) - scale.cast("double"), min_exp), max_exp
        )
        sign = when(negative, "-").otherwise("")
        text = format_string(
            "%s0.%sE%d", sign, left(digits, lit(38)), exponent.cast("int")
        )
        return when(digits == "", "0").when(digits != "", text).try_cast(kind)

    unscaled = aggregate(
        octets, array().cast("array<long>"), accumulate_octet, format_magnitude
    )
    return when(scale.isNotNull(), evaluate_once(unscaled, apply_scale))


def _multiply_add(groups: Column, factor: int, addend: Column) -> Column:
    """Compute `groups * factor + addend` on an integer stored as little-endian digit groups."""

    def multiply_group(acc: Column, group: Column) -> Column:
        total = group * factor + acc["carry"]
        carry = call_function("div", total, lit(10**_GROUP_DIGITS)).alias("carry")
        return struct(array_append(acc["groups"], total % 10**_GROUP_DIGITS), carry)

    def append_carry(acc: Column) -> Column:
        return concat(acc["groups"], array_remove(array(acc["carry"]), 0))

    initial = struct(array().cast("array<long>"), addend)
    return aggregate(
        groups,
        initial.cast("struct<groups:array<long>,carry:long>"),
        multiply_group,
        append_carry,
    )
