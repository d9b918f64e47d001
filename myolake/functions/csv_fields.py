"""Strict splitting of CSV records.

Spark's CSV parser repairs malformed quoting and reads a quoted empty field as null. The loaders
must reject malformed quoting and distinguish empty strings from nulls, so they split records with
these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from myolake.functions.evaluation import pushdown_barrier

# A field either contains no double quotes, or is fully quoted with inner quotes doubled.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_record(record: Column, num_fields: int) -> Column:
    """Split `record` into fields, or return null unless it has `num_fields` well-formed fields.

    Quotes are preserved. The result is wrapped in `pushdown_barrier`.
    """
    well_formed = record.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    quoted = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    fields = when(record.contains('"'), quoted).otherwise(split(record, ","))
    return pushdown_barrier(when(well_formed, fields))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from `split_record`. An unquoted empty field becomes null."""
    inner = field.substr(lit(2), length(field) - 2)
    unescaped = replace(inner, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)
