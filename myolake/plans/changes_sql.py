"""DuckDB reference queries for the jobs in `changes`."""

from myolake.plans.shared_sql import (
    ATTRIBUTES,
    LIVE_CUSTOMERS,
    PLAIN_DECIMAL,
    cast_if,
    json_integer,
    json_object,
    json_text,
)


def _decimal(key: str, sql_type: str) -> str:
    """Build SQL to parse `key` in `doc` as a decimal: number, string, or scaled base64 bytes."""
    hex_digits = (
        f"TRY(hex(from_base64(nullif({json_text('doc', f'{key}.value')}, ''))))"
    )
    unscaled = f"""list_reduce(
        list_transform(regexp_extract_all({hex_digits}, '..'), lambda b: ('0x' || b)::INT),
        lambda total, b: total * 256 + b,
        CASE WHEN {hex_digits} >= '8' THEN -1 ELSE 0 END::HUGEINT)"""
    scale = json_integer("doc", f"{key}.scale")
    # Truncate toward zero at three decimal places, which is enough to round half up to two.
    thousandths = f"""{unscaled} * ('1' || repeat('0', 3 - {scale}))::HUGEINT
        // ('1' || repeat('0', {scale} - 3))::HUGEINT"""
    return f"""CASE json_type(doc, '$.{key}')
        WHEN 'VARCHAR' THEN {cast_if(f"(doc->>'$.{key}')", PLAIN_DECIMAL, sql_type)}
        WHEN 'OBJECT' THEN TRY_CAST(TRY_CAST({thousandths} AS BIGINT) * 0.001 AS {sql_type})
        ELSE TRY_CAST(doc->>'$.{key}' AS {sql_type}) END"""


def _valid_versions(changes: str) -> str:
    return f"""
    SELECT message_id, line_no, {json_integer("doc", "id")} AS id,
        {json_text("doc", "name")} AS name, {json_text("doc", "email")} AS email,
        {_decimal("age", "DECIMAL(5,2)")} AS age,
        {json_text("doc", "gender")} AS gender, {json_text("doc", "country")} AS country,
        {json_text("doc", "address")} AS address, {json_text("doc", "phone")} AS phone,
        coalesce(deleted, false)::INT AS is_deleted,
        date_trunc('second', arrived_at) AS updated_at, seq
    FROM {changes}
    WHERE id IS NOT NULL AND seq IS NOT NULL AND (age IS NOT NULL OR (doc->>'$.age') IS NULL)"""


def _merged(valid_versions: str) -> str:
    return f"""
    SELECT id, {ATTRIBUTES}, is_deleted, updated_at, seq
    FROM (FROM customer_versions UNION ALL BY NAME {valid_versions})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY seq DESC, updated_at DESC, message_id DESC NULLS LAST, line_no DESC)"""


_MESSAGE_LINES = f"""(
    SELECT message_id, line_no::INT AS line_no, arrived_at, {json_object("line")} AS doc,
        {json_integer("doc", "seq")} AS seq,
        {json_text("doc", "op")} = 'd' OR {json_text("doc", "__deleted")} = 'true' AS deleted
    FROM (
        SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split(payload, chr(10)) AS lines FROM customer_messages)))"""

# `doc` is the changed row. Routed messages also contain it, but whitespace and key order may vary.
CAPTURED_ROWS = f"""
SELECT envelope_id, 'dbz.public.' || (body->>'$.source.table') AS topic, body->>'$.op' AS op,
    {json_integer("body", "source.lsn")} AS seq, op = 'd' AS deleted,
    CASE WHEN deleted THEN body->'$.before' ELSE body->'$.after' END AS doc,
    {json_integer("doc", "id")} AS row_id, captured_at
FROM (SELECT *, {json_object("envelope")} AS body FROM change_envelopes)
WHERE (body->>'$.source.schema') = 'public' AND (body->>'$.source.table') IN ('customers', 'orders')
    AND op IN ('c', 'r', 'u', 'd') AND json_type(doc) = 'OBJECT'
"""

_CAPTURED_CUSTOMERS = f"""(
    SELECT envelope_id AS message_id, 1 AS line_no, captured_at AS arrived_at, doc, seq, deleted
    FROM ({CAPTURED_ROWS}) WHERE topic = 'dbz.public.customers')"""

CONSUMED_VERSIONS = _valid_versions(_MESSAGE_LINES)

DIMENSION_AFTER_MESSAGES = _merged(CONSUMED_VERSIONS)

LIVE_CUSTOMERS_AFTER_ENVELOPES = f"""
SELECT * EXCLUDE (is_deleted) FROM ({_merged(_valid_versions(_CAPTURED_CUSTOMERS))}) WHERE is_deleted <> 1
"""

ENRICHED_SIGNALS = f"""
SELECT s.* EXCLUDE (loaded_at), name, age, gender, email, country
FROM emg_signals s JOIN {LIVE_CUSTOMERS} ON user_id = id
"""

ORDER_TOTALS = f"""
SELECT customer_id, status, count(*) AS order_count,
    count(*) FILTER (amount IS NULL) AS unpriced_orders,
    sum(amount)::DECIMAL(28,2) AS total_amount, max(captured_at) AS last_captured_at
FROM (
    SELECT {json_integer("doc", "customer_id")} AS customer_id,
        {json_text("doc", "status")} AS status, {_decimal("amount", "DECIMAL(18,2)")} AS amount,
        captured_at, deleted
    FROM ({CAPTURED_ROWS})
    WHERE topic = 'dbz.public.orders' AND row_id IS NOT NULL AND seq IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY row_id ORDER BY seq DESC, envelope_id DESC))
WHERE NOT deleted
GROUP BY ALL
"""
