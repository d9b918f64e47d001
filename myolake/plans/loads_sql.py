"""DuckDB reference queries for the jobs in `loads`."""

from myolake.plans.shared_sql import (
    ATTRIBUTES,
    PLAIN_DECIMAL,
    cast_if,
    label_list,
    strip_whitespace,
)

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_STRICT_TIME_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_LENIENT_TIME_PATTERN = (
    r"\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,6})?"
)


def _split_fields(record: str, field_count: int) -> str:
    return f"""CASE WHEN regexp_full_match({record}, '{",".join([_FIELD] * field_count)}') THEN
        list_transform(regexp_extract_all({record} || ',', '{_FIELD},', 1), lambda raw:
            CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END)
        END"""


def _truncate_to_bigint(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({strip_whitespace(text)}, '{PLAIN_DECIMAL}')
        THEN TRY_CAST(split_part({strip_whitespace(text)}, '.', 1) AS BIGINT) END"""


_SPLIT_LINES = f"(SELECT *, {_split_fields('raw_line', 7)} AS f FROM signal_csv_lines)"

_VALIDATED_LINES = f"""(
    SELECT file_name,
        {cast_if("f[1]", "[0-9]+", "UINTEGER")}::BIGINT AS user_id,
        nullif(f[2], '') AS prosthesis_type,
        nullif(f[3], '') AS muscle_group,
        {cast_if("f[4]", "[0-9]+", "UINTEGER")}::BIGINT AS signal_frequency,
        {cast_if("f[5]", "[0-9]+", "UINTEGER")}::BIGINT AS signal_duration,
        {cast_if("f[6]", "-?[0-9]+([.][0-9][0-9]?)?", "DECIMAL(5,2)")} AS signal_amplitude,
        {cast_if("f[7]", _STRICT_TIME_PATTERN, "TIMESTAMPTZ")} AS signal_time,
        CASE WHEN f IS NULL THEN 'bad_shape'
            WHEN f[1] <> '' AND user_id IS NULL OR f[4] <> '' AND signal_frequency IS NULL
                OR f[5] <> '' AND signal_duration IS NULL
                OR f[6] <> '' AND signal_amplitude IS NULL THEN 'bad_number'
            WHEN f[7] <> '' AND signal_time IS NULL THEN 'bad_time'
            ELSE 'loaded' END AS outcome
    FROM {_SPLIT_LINES})"""

_RECORDS = f"""(
    SELECT file_name, record_no, f, {cast_if("f[1]", "[0-9]{1,18}", "BIGINT")} AS id,
        f[2] AS name, f[3] AS email, {cast_if("f[4]", PLAIN_DECIMAL, "DECIMAL(5,2)")} AS age,
        f[5] AS gender, f[6] AS country, f[7] AS address, f[8] AS phone
    FROM (SELECT *, {_split_fields("raw_record", 8)} AS f FROM customer_csv_records)
    WHERE record_no <> 1)"""

CUSTOMER_RULE_VIOLATIONS = f"""
FROM (
    SELECT file_name, record_no, unnest([
        CASE WHEN f IS NULL THEN 'shape' WHEN f[1] IS NULL THEN 'id_null'
            WHEN id IS NULL THEN 'id_format' WHEN holders > 1 THEN 'id_repeated' END,
        CASE WHEN f[4] IS NOT NULL AND age IS NULL THEN 'age_format' END,
        CASE WHEN length(name) > 100 THEN 'name_length' END,
        CASE WHEN length(email) > 100 THEN 'email_length' END,
        CASE WHEN length(country) > 100 THEN 'country_length' END,
        CASE WHEN length(gender) > 10 THEN 'gender_length' END,
        CASE WHEN length(address) > 255 THEN 'address_length' END,
        CASE WHEN length(phone) > 25 THEN 'phone_length' END]) AS rule_name
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS holders FROM {_RECORDS}))
WHERE rule_name IS NOT NULL
"""

LOADED_CUSTOMERS = f"""
SELECT id, {ATTRIBUTES} FROM {_RECORDS} ANTI JOIN ({CUSTOMER_RULE_VIOLATIONS}) USING (file_name)
"""

LOADED_SIGNALS = f"""
SELECT * EXCLUDE (file_name, outcome) FROM {_VALIDATED_LINES}
QUALIFY bool_and(outcome = 'loaded') OVER (PARTITION BY file_name)
"""

REJECTED_FILES = f"""
WITH invalid AS (
    SELECT 'customers' AS feed, file_name, min(rule_name) AS reason
    FROM ({CUSTOMER_RULE_VIOLATIONS}) GROUP BY file_name, record_no
    UNION ALL
    SELECT 'signals', file_name, outcome FROM {_VALIDATED_LINES} WHERE outcome <> 'loaded')
SELECT feed, file_name, count(*) AS invalid_rows, {label_list("list(reason)")} AS reasons
FROM invalid GROUP BY feed, file_name
"""

INGEST_RECEIPTS = f"""
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (outcome = 'loaded') AS loaded,
    count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
    count(*) FILTER (outcome = 'bad_number') AS bad_number,
    count(*) FILTER (outcome = 'bad_time') AS bad_time,
    max(signal_time) FILTER (outcome = 'loaded') AS last_signal_time
FROM {_VALIDATED_LINES} GROUP BY file_name
"""

COERCED_LINES = f"""
SELECT file_name, line_no, coalesce({_truncate_to_bigint("f[1]")}, 0) AS user_id,
    nullif(f[2], '') AS prosthesis_type, nullif(f[3], '') AS muscle_group,
    {_truncate_to_bigint("f[4]")} AS signal_frequency, {_truncate_to_bigint("f[5]")} AS signal_duration,
    {cast_if(strip_whitespace("f[6]"), PLAIN_DECIMAL, "DECIMAL(5,2)")} AS signal_amplitude,
    {cast_if(strip_whitespace("f[7]"), _LENIENT_TIME_PATTERN, "TIMESTAMPTZ")} AS signal_time
FROM {_SPLIT_LINES}
"""

ALL_SIGNALS = "FROM emg_signals"

DISTINCT_SIGNALS = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM emg_signals"

HANDOFF_CUSTOMERS = """
SELECT id AS user_id, nullif(name, '') AS name, nullif(email, '') AS email, age,
    nullif(gender, '') AS gender, nullif(country, '') AS country,
    nullif(address, '') AS address, nullif(phone, '') AS phone,
    (SELECT date_trunc('second', max(signal_time)) FROM emg_signals s WHERE s.user_id = c.id)
        AS last_signal_time
FROM crm_customers c
"""
