"""Small input tables that cover the edge cases of every rule.

All people, accounts and malformed records in this file are synthetic test data.
"""

import base64
import json
import math
from datetime import timedelta

from tests.support import parse_utc, make_customer, day, signal, version

_EDGE_CASE_STRINGS = [
    "",
    " padded\t",
    'say "hi", \\ ok',
    "two\nlines",
    "NA",
    "null",
    "Пётр 🦾",
    "\uffee",
]


def _signals() -> list[dict]:
    session_boundaries = [
        "10:00",
        "10:30",
        "11:00:01",
        "11:30:01.000001",
        "23:50",
        "23:59:59.999999",
    ]
    rows = [
        signal(1, f"2024-01-15 {time_of_day}") for time_of_day in session_boundaries
    ]
    rows += [
        signal(1, "2024-01-16 00:00"),
        signal(1, "2024-01-15 10:45", loaded="2024-01-25"),
    ]
    rows += [
        signal(2, muscle_group=label)
        for label in [*_EDGE_CASE_STRINGS, None, "🦾", "a", "B", "\v"]
    ]
    rows += [signal(2, prosthesis_type=label) for label in (None, "", "hand ")]
    rows += [
        signal(0),
        signal(None),
        signal(-5),
        signal(2**40),
        signal(99),
        signal(4),
        signal(5),
    ]
    rows += [
        signal(
            3,
            None,
            None,
            signal_duration=None,
            signal_frequency=None,
            muscle_group=None,
        )
    ]
    rows += [
        {"loaded_at": parse_utc(loaded_at)}
        for loaded_at in ("2023-12-31 23:59:59", "2024-01-01")
    ]

    sparse_times = ["1969-12-31 23:59:59.5", "1970-01-01", "2023-12-29", "2024-01-01"]
    sparse_times += [
        "2024-01-04 00:00:01",
        "2024-01-17 23:59:59",
        "2024-02-01",
        "2024-02-09",
    ]
    rows += [
        signal(6, signal_time, loaded="2024-01-02") for signal_time in sparse_times
    ]
    rows += [
        signal(6, "2024-01-10", loaded="2024-01-31"),
        signal(6, None, loaded="2024-02-03"),
    ]
    rows.append(signal(6, "2600-01-01 00:00:00.999999"))

    start = parse_utc("2024-01-20 12:00")
    delays = [-1, 0, 3600, 3601, 86400, 86401, 7 * 86400, 7 * 86400 + 1]
    rows += [
        signal(8, start, loaded=start + timedelta(seconds=delay)) for delay in delays
    ]
    rows += [
        signal(8, f"2024-{month_day}")
        for month_day in ("01-18", "01-19", "01-30", "01-31", "02-01")
    ]

    amplitudes = ["1.00", "1.10", "0.90"] * 9 + [
        "1.60",
        "1.61",
        "-999.99",
        "999.99",
        "999.99",
    ]
    for step, amplitude in enumerate(amplitudes):
        signal_time = parse_utc("2023-12-28") + timedelta(hours=11 * step)
        measures = {"signal_duration": step - 1, "signal_frequency": step - 1}
        rows.append(signal(7, signal_time, amplitude, signal_time, **measures))
        rows.append(
            signal(
                9,
                signal_time,
                "2.57",
                signal_time,
                muscle_group="Soleus",
                signal_duration=0,
            )
        )
    return (
        rows
        + rows[::7]
        + [row | {"loaded_at": parse_utc("2024-01-30")} for row in rows[::9]]
    )


def _make_customers() -> list[dict]:
    rows = [make_customer(customer_id) for customer_id in (0, -5, 2**40, 4, 6, 8)]
    rows += [
        make_customer(1, "41.90"),
        make_customer(2, None, name=None, email=None, country=None),
    ]
    rows += [
        make_customer(3, "-0.50", country="NA"),
        make_customer(7, "999.99"),
        make_customer(9, country=""),
    ]
    for customer_id, text in enumerate(
        [*_EDGE_CASE_STRINGS, "\r", "a\r\nb", "#x", '"', "007", "\\"], 20
    ):
        gender = "x" * (customer_id - 19)
        rows.append(
            make_customer(
                customer_id, name=text, address=text, phone=text, gender=gender
            )
        )
    rows += [
        make_customer(40, email=" CHAIN@example.com\t"),
        make_customer(43, email="chain@example.com", phone="+1 (555) 0100"),
        make_customer(41, email="É@example.com", phone="1-555-0100"),
        make_customer(44, email="É@EXAMPLE.COM"),
        make_customer(42, email="é@example.com"),
    ]
    return rows


def _versions() -> list[dict]:
    null_fields = {"name": None, "email": None, "age": None, "country": None}
    return [
        version(0, 1),
        version(1, 1, age="41.90"),
        version(1, 1, age="41.90"),
        version(1, 1, "2024-01-02", age="41.90"),
        version(1, 5, "2024-01-15 10:30", country="FR"),
        version(1, 4, "2024-01-15 10:30", country="IT"),
        version(1, 3, "2024-01-15 10:45", country="late"),
        version(1, 5, "2024-01-16", country="ES"),
        version(2, 1, **null_fields),
        version(3, 2, deleted=2, name=_EDGE_CASE_STRINGS[2], country=""),
        version(4, 1),
        version(4, 9, "2024-01-10", deleted=1, **null_fields),
        version(4, 8, "2024-01-11"),
        version(5, 7, deleted=1),
        version(6, 1, "2023-12-01"),
        version(6, 2, "2024-01-03", deleted=1),
        version(6, 3, "2024-01-03 01:00", deleted=1),
        version(6, 4, "2024-01-09"),
        version(7, 1, name=_EDGE_CASE_STRINGS[6]),
        version(9, 1, "2024-01-29"),
        version(50, 1),
        version(-5, 1, deleted=1),
    ]


def _make_daily_reports() -> list[dict]:
    rows = [day(1), day(1), day(1, "2024-01-14", "2024-01-30"), day(1, "2023-12-31")]
    rows += [
        day(2),
        day(2, avg_accuracy=None),
        day(2, total_signals=11, session_count=99),
    ]
    rows += [
        day(3, total_signals=0, session_count=0, muscle_groups="", avg_duration=-0.0)
    ]
    rows += [
        day(4, avg_accuracy=None, muscle_groups=" a ,\tb,,a,"),
        day(0),
        day(-5),
        day(5),
    ]
    rows += [day(7, created="2024-01-16 00:07")]
    rows += [day(7, created="2024-01-20 12:00", total_signals=1)]
    durations = [59, 59.995, 60, 3599.999, 3600, 0.1, 0.05, 10, 1e7, -1, 1.005, 100.5]
    for user_id, seconds in enumerate(durations, 10):
        rows.append(
            day(user_id, avg_duration=seconds, session_count=3, avg_accuracy=0.8725)
        )
    rows += [
        day(30, avg_duration=math.inf),
        day(31, "2024-01-25", avg_duration=math.nan),
    ]
    return rows


def _make_signal_lines() -> list[tuple]:
    valid_line = "1,hand,Biceps,100,10,1.25,2024-01-15 10:00:00"
    clean_lines = [
        valid_line,
        valid_line,
        ",,,,,,",
        '"","","","","","",""',
        "0004294967295,NA,null,0,0,-999.99,",
    ]
    clean_lines += ['"60"," a,""b"" \\",Пётр,1,2,3,"2024-02-29 23:59:59"']
    malformed_lines = ["", valid_line + ",", valid_line[:12]]
    malformed_lines += ['1,ha"nd,a,1,1,1,', '1,"hand"x,a,1,1,1,', '1,"hand,a,1,1,1,']
    integers = ["12.7", "-12.7", "-0.5", " 5\t", "+5", "1e2", "NaN", "٣", "5."]
    integers += ["4294967296", "9" * 20]
    decimals = [
        "1.005",
        "-1.005",
        "999.994",
        "999.995",
        "1000",
        ".5",
        "1,5",
        " 1",
        "0001.50",
    ]
    timestamps = [
        "2024-1-5 1:2:3",
        "2024-01-15 10:00:00.5",
        "2024-01-15 10:00:00.1234567",
        "NaT",
    ]
    timestamps += [
        "2024-01-15",
        "2024-01-15T10:00:00",
        "2023-02-29 10:00:00",
        "2024-01-15 24:00:00",
    ]
    timestamps += [
        "2024-01-15 10:00:60",
        "2024-01-15 10:00:00\n",
        "2024-01-15  10:00:00",
    ]
    dirty_lines = malformed_lines + [f"{text},hand,a,1,1,1," for text in integers]
    dirty_lines += [f"1,hand,a,{text},{text},1,junk" for text in integers]
    dirty_lines += [f'1,hand,a,1,1,"{text}",' for text in decimals]
    dirty_lines += [f"1,hand,a,1,1,1,{text}" for text in timestamps]
    rows = [("clean.csv", line_no, line) for line_no, line in enumerate(clean_lines, 1)]
    for file_no, line in enumerate(dirty_lines):
        rows += [
            (f"mixed_{file_no}.csv", 1, valid_line),
            (f"mixed_{file_no}.csv", 2, line),
        ]
    return rows


def _make_customer_records() -> list[tuple]:
    files = [
        [
            '60,"",,41.005, f ,NA,"1 ""A"" St,\nX\\",007',
            f"1,{'🦾' * 100},,-999.994,,,,",
        ],
        [],
        ["61,,,,,,,", "62,,,,,,,"],
        ["0061,,,,,,,"],
        ["63,,,,,,,"],
        ["63,,,,,,", '63,a"b,,,,,,', ""],
        [
            ",,,,,,,",
            '"",,,"",,,,',
            " 64,,,999.995,,,,",
            "1" * 19 + ",,,1e1,,,,",
            "65\n,,,,,,,",
        ],
        [f"66,{'n' * 101},{'e' * 101},,{'g' * 11},{'c' * 101},{'a' * 256},{'9' * 26}"],
    ]
    return [
        (f"export_{file_no}.csv", record_no, record)
        for file_no, records in enumerate(files)
        for record_no, record in enumerate(["any header", *records], 1)
    ]


def encode_cdc_decimal(unscaled: int, scale: int) -> dict:
    """Encode a decimal in CDC format: a scale and a base64-encoded unscaled value."""
    unscaled_bytes = unscaled.to_bytes(unscaled.bit_length() // 8 + 1, signed=True)
    return {"scale": scale, "value": base64.b64encode(unscaled_bytes).decode()}


def _make_cdc_rows() -> list[dict]:
    ages = [
        41.5,
        41.125,
        -0.005,
        1e2,
        1000,
        "41.125",
        "1e1",
        " 4",
        "",
        None,
        True,
        [4],
        {},
    ]
    decimal_parts = [(415, 1), (-415, 1), (128, 0), (999995, 3), (4, -1)]
    ages += [encode_cdc_decimal(*pair) for pair in decimal_parts]
    ages += [
        encode_cdc_decimal(41125 * 10**21, 24),
        {"scale": 1, "value": "*?*"},
        {"value": "AQ=="},
    ]
    ages += [{"scale": "1", "value": "AQ=="}, {"scale": 1, "value": ""}]
    rows = [
        {"id": customer_id, "age": age} for customer_id, age in enumerate(ages, 100)
    ]
    rows += [{"id": invalid_id} for invalid_id in ("7", 7.0, 7.5, None, 2**63)] + [
        {"ID": 7},
        {},
    ]
    rows += [
        {
            "id": 200,
            "name": 5,
            "email": _EDGE_CASE_STRINGS[2],
            "phone": ["1"],
            "more": {"id": 1},
        }
    ]
    return rows


def _messages() -> list[tuple]:
    def make_line(customer_id, seq, **fields) -> str:
        return json.dumps({"id": customer_id, "seq": seq, **fields})

    payloads = [
        None,
        "",
        " \n\t",
        "[]\nnull\n17",
        make_line(1, 9)[:-1],
        make_line(1, 9) + " x",
        make_line(1, "9"),
    ]
    payloads += [json.dumps(row | {"seq": 1}) for row in _make_cdc_rows()]
    payloads += [
        f"\n{make_line(9, 1, name='first')}\r\n\r\n{make_line(9, 1, name='a later line')}\r\n"
    ]
    payloads += [
        make_line(1, 4, op="d"),
        make_line(4, 8, op="u"),
        make_line(5, 8, op="c"),
        make_line(0, 2, op="D"),
    ]
    payloads += [
        make_line(2, 2, op="u", __deleted="true"),
        make_line(3, 3, __deleted=True),
    ]
    payloads += [
        make_line(7, 2, name="z"),
        make_line(7, 2, name="a later message"),
        make_line(6, 5, op="d"),
    ]
    return [
        (message_id, parse_utc("2024-01-29 00:00:00.9"), text)
        for message_id, text in enumerate(payloads)
    ]


def _make_cdc_envelopes() -> list[tuple]:
    def make_envelope(after, op="u", before=None, **source_overrides) -> str:
        source = {
            "schema": "public",
            "table": "customers",
            "lsn": 20,
        } | source_overrides
        return json.dumps(
            {"before": before, "after": after, "source": source, "op": op}, indent=1
        )

    payloads = [
        None,
        "",
        "[]",
        make_envelope({"id": 1})[:-3],
        make_envelope(None),
        make_envelope([1]),
    ]
    payloads += [make_envelope(row) for row in _make_cdc_rows()]
    payloads += [make_envelope({"id": 1}, op) for op in ("t", "U", None, "d")]
    payloads += [
        make_envelope({"id": 1}, schema="audit"),
        make_envelope({"id": 1}, table="Customers"),
    ]
    payloads += [make_envelope({"id": 1, "amount": "1.50"}, "c", table="orders")]
    amounts = [
        "1307.995",
        5,
        encode_cdc_decimal(-123456789, 2),
        encode_cdc_decimal(7, -9),
        "1e3",
        None,
    ]
    for order_id, amount in enumerate(amounts, 2):
        order = {
            "id": order_id,
            "customer_id": order_id % 2,
            "status": "placed",
            "amount": amount,
        }
        payloads.append(make_envelope(order, table="orders"))
    payloads += [
        make_envelope({"id": 2}, table="orders", lsn=lsn) for lsn in (19, None)
    ]
    payloads += [make_envelope({"id": 1}, lsn="9")]
    payloads += [
        make_envelope(None, "d", {"id": 2}),
        make_envelope({"id": 4}, "r"),
        make_envelope({"id": 5}, lsn=6),
    ]
    payloads += [
        make_envelope({"id": 9, "name": name}, lsn=1)
        for name in ("z", "a later envelope")
    ]
    payloads += [
        make_envelope({"id": 3, "op": "d", "seq": 0, "__deleted": "true", "name": None})
    ]
    return [
        (envelope_id, parse_utc("2024-01-29 00:00:00.9"), text)
        for envelope_id, text in enumerate(payloads)
    ]


def _make_stored_reports() -> list[tuple]:
    valid_body = {
        "user_id": 1,
        "username": "Customer 1",
        "email": "user1@example.com",
        "has_data": True,
    }
    valid_body |= {
        "total_usage_time": 5,
        "average_accuracy": 0.61,
        "last_activity": "2024-01-15",
    }
    mistyped_body = {
        "user_id": "2",
        "total_sessions": 2.0,
        "has_data": "true",
        "message": 5,
        "email": 1,
    }
    mistyped_body |= {"average_accuracy": "0.5"}
    bodies = {1: valid_body, 2: mistyped_body, 0: {}, -5: valid_body, 3: [], 50: None}
    timestamps = [
        "20240115",
        "20241301",
        "2024-01-15 10:00:00",
        "2024-01-15T23:00:00.5-08:00",
        "junk",
    ]
    timestamps += [
        "2024-01-15T10:00:00.123456789Z",
        "2024-01-15T10:00",
        "10:00:00",
        "2023-11-31",
        "",
    ]
    timestamps += ["2024-03-10T02:30:00", "2024-01-15Z", " 2024-01-15", 20240115]
    for user_id, timestamp in enumerate(timestamps, 18):
        has_data = user_id < 22
        bodies[user_id] = {
            "last_activity": timestamp,
            "report_generated_at": timestamp,
            "has_data": has_data,
        }
    rows = [
        (f"report_{user}.json", parse_utc("2024-01-25"), json.dumps(body))
        for user, body in bodies.items()
    ]
    rows += [
        (f"report_{user}.json", parse_utc("2024-01-24 23:59:59"), '{"user')
        for user in (4, 7, 8)
    ]
    invalid_keys = ["report_05.json", "report_+5.json", "report_-0.json"]
    invalid_keys += ["Report_5.json", "report_5.json\n"]
    invalid_keys += [
        "old/report_5.json",
        "../report_5.json",
        f"report_{2**63}.json",
        "",
        "..",
        "x" * 300,
    ]
    return rows + [(key, parse_utc("2024-01-01"), "{}") for key in invalid_keys]


def _make_report_requests() -> list[tuple]:
    users = [None, -5, 99, *range(30)]
    requests = [
        ("2024-01-26", kind, user) for kind in ("view", "generate") for user in users
    ]
    requests += [
        (timestamp, "view", 1)
        for timestamp in ("2023-12-30", "2023-12-31 23:50", "2024-01-25")
    ]
    requests += [("2023-12-31 23:50", "generate", 1), ("2024-01-26", "View", 40)]
    requests += [
        ("2024-01-25", "purge", 1),
        ("2024-01-24", "purge", 2),
        ("2024-01-27", "purge", 50),
    ]
    requests += [("2024-01-27", "purge", user) for user in (7, 7, 0, 99, None)]
    rows = [
        (request_id, parse_utc(timestamp), kind, user)
        for request_id, (timestamp, kind, user) in enumerate(requests)
    ]
    return rows + rows[::3]


def _make_claims() -> list[tuple]:
    user_ids = [
        "7",
        "007",
        " +7\n",
        "-5",
        "0",
        "-0",
        "7.0",
        "",
        "9" * 19,
        "٧",
        7,
        None,
        ["7"],
        "99",
    ]
    claims = [
        {"sub": "a", "user_id": user_id, "crm_user_id": user_id} for user_id in user_ids
    ]
    claims += [
        {
            "id": "b",
            "default_email": "b@example.com",
            "crm_user_id": "7",
            "roles": "admin",
        },
        {
            "sub": None,
            "id": "c",
            "email": None,
            "default_email": "c@x.example",
            "crm_user_id": "7",
        },
        {
            "sub": 5,
            "preferred_username": {"value": "d"},
            "roles": ["x", 1, None, ["y"], "", "x"],
        },
        {"sub": "", "crm_user_id": "4"},
        {"sub": "alone", "crm_user_id": "1", "roles": []},
        {"SUB": "e"},
        [],
    ]
    payloads = [*map(json.dumps, claims), None, "", '{"sub": "a']
    return [
        (login_id, parse_utc(f"2024-01-{login_id:02}"), text)
        for login_id, text in enumerate(payloads, 1)
    ]


def make_edge_case_tables() -> dict[str, list]:
    """Return the edge-case rows for every input table, keyed by table name."""
    return {
        "emg_signals": _signals(),
        "crm_customers": _make_customers(),
        "customer_versions": _versions(),
        "daily_reports": _make_daily_reports(),
        "signal_csv_lines": _make_signal_lines(),
        "customer_csv_records": _make_customer_records(),
        "customer_messages": _messages(),
        "change_envelopes": _make_cdc_envelopes(),
        "stored_reports": _make_stored_reports(),
        "report_requests": _make_report_requests(),
        "identity_claims": _make_claims(),
        "readout_signals": _signals(),
        "clinic_registrations": [
            row | {"id": 700 + n} for n, row in enumerate(_make_customers())
        ],
    }
