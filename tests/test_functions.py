"""Tests for column functions, using fixed cases and property-based checks against Python's parsers.

All malformed inputs are synthetic.
"""

import json
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, isnotnull, length, transform

from myolake.functions import display, json_values, numbers, text, times
from myolake.functions.csv_fields import split_record, unquote
from tests.awkward_tables import encode_cdc_decimal
from tests.support import parse_utc

# Each example is a whole column of values, so a few examples cover many cases.
HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate(spark, values, *steps):
    """Apply the column functions in sequence to `values` and return results in input order."""
    df = spark.createDataFrame(
        pa.table({"position": range(len(values)), "value": list(values)})
    )
    for step in steps:
        df = df.withColumn("value", step(col("value")))
    return df.toArrow().sort_by("position")["value"].to_pylist()


def assert_cases(spark, cases, *steps):
    assert dict(zip(cases, evaluate(spark, cases, *steps))) == cases


def make_json_field_steps(reader):
    """Return steps that wrap raw JSON text in an object field and extract it with `reader`."""
    return (
        lambda value: json_values.parse_object(
            format_string('{"key": %s}', value), ["key"]
        ),
        lambda parsed: reader(parsed["key"]),
    )


def test_strip_removes_only_ascii_whitespace(spark):
    cases = {
        " \t\r\n\x0b\x0ca b\n": "a b",
        "\u00a0a\u00a0": "\u00a0a\u00a0",
        " ": "",
        None: None,
    }
    assert_cases(spark, cases, text.strip)


def test_parse_unsigned_accepts_only_ascii_digits_in_uint32_range(spark):
    cases = {"007": 7, "4294967295": 2**32 - 1, "0" * 30: 0}
    cases |= dict.fromkeys(
        ["4294967296", "-1", "+1", " 1", "1\n", "1.0", "", "٣", "9" * 30]
    )
    assert_cases(spark, cases, numbers.parse_unsigned)


def test_parse_truncated_preserves_precision_of_large_numbers(spark):
    cases = {"12.7": 12, "-12.7": -12, "9223372036854775807.9": 2**63 - 1}
    cases |= dict.fromkeys(["9223372036854775808", "NaN", "1e3", ".5", "5."])
    assert_cases(spark, cases, numbers.parse_truncated)


def test_parse_loose_time_accepts_unpadded_fields_and_fractional_seconds(spark):
    cases = {"2024-1-5 1:2:3": parse_utc("2024-01-05 01:02:03")}
    cases |= {"2024-01-15 10:00:00.5": parse_utc("2024-01-15 10:00:00.5")}
    cases |= dict.fromkeys(
        ["NaT", "2024-01-15", "2024-01-15T10:00:00", "2024-02-30 10:00:00"]
    )
    assert_cases(spark, cases | {"0000-01-01 00:00:00": None}, times.parse_loose_time)


def test_parse_iso_time_normalizes_to_utc(spark):
    cases = {
        "2024-01-15T10:00:00.123456789Z": parse_utc("2024-01-15 10:00:00.123456"),
        "2024-01-15 01:00:00+03:00": parse_utc("2024-01-14 22:00"),
        "2024-01-15": parse_utc("2024-01-15"),
        "20240115": parse_utc("2024-01-15"),
    }
    cases |= dict.fromkeys(
        ["", "junk", "10:00:00", "2024", "2023-02-29", "2024-01-15T10:00"]
    )
    assert_cases(spark, cases, times.parse_iso_time)


def test_iso_text_omits_zero_fractional_seconds(spark):
    # The last timestamp falls in the DST gap of the test session's time zone.
    iso_strings = [
        "2024-01-15T10:00:00.000500",
        "1969-12-31T23:59:59.999999",
        "2024-03-10T02:30:00",
    ]
    assert (
        evaluate(spark, [parse_utc(iso) for iso in iso_strings], times.iso_text)
        == iso_strings
    )


def test_duration_text_omits_leading_zero_units(spark):
    cases = {0.0: "0s", 10.0: "10s", 59.0: "59s", 59.995: "1m 0s", 2850.5: "47m 30.5s"}
    cases |= {3321.67: "55m 21.67s", 3600.0: "1h 0m 0s", 90005.05: "25h 0m 5.05s"}
    assert_cases(
        spark,
        cases | dict.fromkeys([-1e-12, float("inf"), None]),
        display.duration_text,
    )


def test_percent_text_rounds_half_up(spark):
    cases = {0.87: "87.0%", 0.8725: "87.3%", 0.0015: "0.2%", 0.0: "0.0%", 1.0: "100.0%"}
    assert_cases(spark, cases, display.percent_text)


def test_time_text_uses_12_hour_format(spark):
    cases = {
        parse_utc("2024-01-05 00:00"): "Jan 5, 2024, 12:00 AM",
        parse_utc("2024-01-05 12:00"): "Jan 5, 2024, 12:00 PM",
        parse_utc("2023-12-31 15:07:59"): "Dec 31, 2023, 03:07 PM",
    }
    assert_cases(spark, cases, display.time_text)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.none() | st.text('a", \\\né'), min_size=3, max_size=3), min_size=40
    )
)
def test_quoted_csv_fields_round_trip(spark, rows):
    def encode_field(value):
        if value is None or value.isalpha():
            return value or ""
        return '"' + value.replace('"', '""') + '"'

    lines = [",".join(map(encode_field, row)) for row in rows]
    steps = (
        lambda line: split_record(line, 3),
        lambda fields: transform(fields, unquote),
    )
    assert evaluate(spark, lines, *steps) == rows


def test_split_record_rejects_invalid_quoting_or_field_count(spark):
    cases = dict.fromkeys(["a", "a,b,c", 'a"b,c', '"a"b,c', ' "a",b', '"a,b', '"a"",b'])
    assert_cases(spark, cases, lambda line: split_record(line, 2))


def test_split_record_does_not_truncate_long_fields(spark):
    line = '"' + 'ab""' * 200_000 + '",x'
    steps = (
        lambda record: split_record(record, 2),
        lambda fields: length(unquote(fields[0])),
    )
    assert evaluate(spark, [line], *steps) == [600_000]


def test_parse_object_accepts_only_one_strict_json_object(spark):
    valid = ["{}", ' {"a": 1}\r', '{\n"other": [1, {"a": 2}]\n}', '{"a": 1, "a": 2}']
    invalid = [
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        '"a"',
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"other": tru}',
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_cases(
        spark, cases, lambda body: json_values.parse_object(body, ["a"]), isnotnull
    )


@pytest.mark.parametrize(
    ("reader", "accepted"),
    [
        (json_values.as_text, {'"7"': "7", '"true"': "true"}),
        (json_values.as_boolean, {"true": True}),
        (json_values.as_integer, {"7": 7}),
        (
            json_values.as_number,
            {"7": 7.0, "7.0": 7.0, "7e0": 7.0, str(2**63): 2.0**63},
        ),
    ],
)
def test_json_readers_do_not_coerce_types(spark, reader, accepted):
    values = [
        "7",
        "7.0",
        "7e0",
        str(2**63),
        '"7"',
        "true",
        '"true"',
        "null",
        "[7]",
        '{"a": 7}',
    ]
    assert_cases(
        spark, dict.fromkeys(values) | accepted, *make_json_field_steps(reader)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-1100_000, 1100_000), st.integers(0, 30)), min_size=40
    )
)
def test_encoded_decimals_are_rounded_exactly(spark, thousandths_and_padding):
    def compute_expected(unscaled, scale):
        with localcontext(prec=99):
            value = (
                Decimal(unscaled)
                .scaleb(-scale)
                .quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
        return value if abs(value) < 1000 else None

    # Offset each unscaled value by -1, 0 and +1 to cover rounding ties and their neighbors.
    pairs = [
        (thousandths * 10**padding + delta, padding + 3)
        for thousandths, padding in thousandths_and_padding
        for delta in (-1, 0, 1)
    ]
    encoded = [json.dumps(encode_cdc_decimal(*pair)) for pair in pairs]
    decoded = evaluate(spark, encoded, *make_json_field_steps(json_values.as_decimal))
    assert decoded == [compute_expected(*pair) for pair in pairs]


def test_decodes_decimals_with_extreme_magnitude_or_scale(spark):
    cases = {(41125 * 10**57, 60): Decimal("41.13"), (5, 2**62): 0, (0, -(2**63)): 0}
    cases |= {(5, -99): None}
    encoded = {
        json.dumps(encode_cdc_decimal(*pair)): age for pair, age in cases.items()
    }
    assert_cases(spark, encoded, *make_json_field_steps(json_values.as_decimal))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text() | st.text('\\uF"\x00\x1f\t\x7f/🦾'), min_size=40))
def test_quoting_escapes_only_what_json_requires(spark, strings):
    expected = [json.dumps(value, ensure_ascii=False) for value in strings]
    assert evaluate(spark, strings, json_values.quote) == expected


def test_high_precision_decimals_round_exactly_near_ties(spark):
    tie = 41_905 * 10**57
    ages = {tie - 1: "41.90", tie: "41.91", 1 - tie: "-41.90", -tie: "-41.91"}
    cases = {
        json.dumps(encode_cdc_decimal(unscaled, 60)): Decimal(age)
        for unscaled, age in ages.items()
    }
    assert_cases(spark, cases, *make_json_field_steps(json_values.as_decimal))
