"""Specifications of the tables that the jobs write."""

from dataclasses import replace

from myolake.operators.sessions import REVISABLE_DAY, SESSION
from myolake.operators.signal_totals import TOTALS
from myolake.operators.summary import USAGE
from myolake.schemas import (
    BOOLEAN,
    CUSTOMER,
    CUSTOMER_VERSION,
    DAILY_REPORT,
    DATE,
    DECIMAL,
    DOUBLE,
    FLOAT,
    INPUT_TABLES,
    INT,
    LONG,
    SIGNAL,
    TEXT,
    TIME,
    schema,
)
from myolake.sources.table import TableSpec

_USER_SCHEMA = schema(user_id=LONG)
_HOURLY_KEY_SCHEMA = schema(hour_start=TIME, prosthesis_type=TEXT)
_PROFILE_SCHEMA = schema(name=TEXT, age=DECIMAL, gender=TEXT, email=TEXT, country=TEXT)
_STATISTICS_SCHEMA = schema(
    total_signals=LONG,
    avg_signal_duration_sec=DOUBLE,
    avg_signal_amplitude=DOUBLE,
    max_frequency=LONG,
    last_signal_time=TIME,
)
_BY_ID = ("id",)
_BY_USER = ("user_id",)
_BY_DAY = ("report_date", "user_id")
_BY_DEVICE_AND_TIME = ("user_id", "prosthesis_type", "signal_time")
_BY_SIGNAL_DATE_AND_USER = {"date_column": "signal_date", "found_by": _BY_USER}

# Signals. Loaded rows record their source file name so that reruns can skip files already loaded.
LOADED_SIGNALS = TableSpec(
    "loaded_signals", schema(SIGNAL, file_name=TEXT), _BY_DEVICE_AND_TIME
)
INGESTED_SIGNALS = replace(LOADED_SIGNALS, name="ingested_signals")
CLUSTERED_SIGNALS = TableSpec(
    "clustered_signals", INPUT_TABLES["emg_signals"], _BY_DEVICE_AND_TIME
)
DISTINCT_SIGNALS = TableSpec(
    "distinct_signals", schema(SIGNAL, signal_date=DATE), **_BY_SIGNAL_DATE_AND_USER
)
ENRICHED_SIGNALS = TableSpec("enriched_signals", schema(SIGNAL, _PROFILE_SCHEMA))
QUARANTINED_LINES = TableSpec(
    "quarantined_lines", schema(file_name=TEXT, raw_line=TEXT, reason=TEXT)
)
REJECTED_SIGNAL_FILES = TableSpec(
    "refused_signal_files", schema(file_name=TEXT, invalid_rows=LONG, reasons=TEXT)
)

# Customers. Streamed versions keep their message ID and line number as tiebreakers.
LOADED_CUSTOMERS = TableSpec(
    "loaded_customers", schema(CUSTOMER, file_name=TEXT), _BY_ID
)
REJECTED_CUSTOMER_FILES = replace(REJECTED_SIGNAL_FILES, name="refused_customer_files")
CONSUMED_VERSIONS = TableSpec(
    "consumed_versions", schema(schema(message_id=LONG, line_no=INT), CUSTOMER_VERSION)
)
QUARANTINED_CHANGES = TableSpec(
    "quarantined_changes",
    schema(message_id=LONG, line_no=INT, updated_at=TIME, raw_text=TEXT, reason=TEXT),
)
UNCONSUMED_LINES = replace(QUARANTINED_CHANGES, name="unconsumed_lines")
CUSTOMER_DIMENSION = TableSpec(
    "customer_dimension", CONSUMED_VERSIONS.schema, _BY_ID, key=_BY_ID
)
COMPACTED_CUSTOMERS = TableSpec(
    "compacted_customers", schema(CUSTOMER_VERSION, versions_dropped=LONG), _BY_ID
)
CUSTOMER_HISTORY = TableSpec(
    "customer_history",
    schema(schema(id=LONG, valid_from=TIME, valid_to=TIME), CUSTOMER[1:]),
    ("id", "valid_from"),
)

# Activity mart and user summary.
ACTIVITY_MART = TableSpec(
    "activity_mart",
    schema(
        _USER_SCHEMA,
        name=TEXT,
        age=INT,
        gender=TEXT,
        email=TEXT,
        country=TEXT,
        total_signals=INT,
        avg_signal_duration_sec=FLOAT,
        avg_signal_amplitude=FLOAT,
        max_frequency=INT,
        last_signal_time=TIME,
        muscle_usage_count=TEXT,
    ),
    _BY_USER,
)
LANDED_MART = TableSpec(
    "landed_mart",
    schema(
        schema(_USER_SCHEMA, name=TEXT, country=TEXT, is_new=BOOLEAN),
        _STATISTICS_SCHEMA,
    ),
    _BY_USER,
)
MART_TOTALS = TableSpec(
    "mart_totals", schema(_USER_SCHEMA, TOTALS), _BY_USER, key=_BY_USER
)
USER_SUMMARY = TableSpec(
    "user_summary",
    schema(
        _USER_SCHEMA,
        _PROFILE_SCHEMA,
        _STATISTICS_SCHEMA,
        unique_muscles_used=TEXT,
        muscle_usage_count=LONG,
    ),
    _BY_USER,
)
USER_USAGE = TableSpec("user_usage", USAGE, _BY_USER, key=_BY_USER)

# Tables maintained by the long-running job, in addition to its `FEED_CUSTOMER_VERSIONS`.
UPLOADED_SIGNALS = replace(LOADED_SIGNALS, name="emg_signals")
LIVE_USAGE = replace(USER_USAGE, name="live_usage")
LIVE_DIMENSION = replace(CUSTOMER_DIMENSION, name="live_dimension")

# Daily reports, sessions and streaming monitors.
DELIVERED_DAILY_REPORTS = TableSpec(
    "delivered_days", DAILY_REPORT, ("user_id", "report_date")
)
DAILY_ROLLUP = TableSpec(
    "daily_rollup", DAILY_REPORT, _BY_USER, date_column="report_date"
)
MERGED_DAILY_REPORTS = TableSpec(
    "merged_days",
    REVISABLE_DAY,
    _BY_DAY,
    key=_BY_DAY,
    date_column="report_date",
)
LIVE_DAILY_REPORTS = replace(MERGED_DAILY_REPORTS, name="live_days")
LIVE_SESSIONS = replace(
    MERGED_DAILY_REPORTS,
    name="live_sessions",
    schema=schema(_USER_SCHEMA, SESSION, report_date=DATE),
)
HOURLY_TOTALS = TableSpec(
    "hourly_totals",
    schema(_HOURLY_KEY_SCHEMA, TOTALS, user_count=LONG),
    ("hour_start",),
    key=tuple(_HOURLY_KEY_SCHEMA.names),
)
HOURLY_USERS = TableSpec(
    "hourly_users",
    schema(_HOURLY_KEY_SCHEMA, _USER_SCHEMA, signal_date=DATE),
    **_BY_SIGNAL_DATE_AND_USER
)
INACTIVITY_PERIODS = TableSpec(
    "silences",
    schema(_USER_SCHEMA, active_from=TIME, silent_from=TIME, resumed_at=TIME),
    _BY_USER,
    key=_BY_USER,
)
CUSTOMER_USAGE = TableSpec(
    "customer_usage",
    schema(
        _USER_SCHEMA,
        version=schema(seq=LONG, updated_at=TIME, is_deleted=INT, country=TEXT),
        signal_count=LONG,
        total_duration=LONG,
    ),
    _BY_USER,
    key=_BY_USER,
)
COUNTRY_USAGE = TableSpec(
    "country_usage",
    schema(
        country=TEXT,
        customer_count=LONG,
        active_customers=LONG,
        signal_count=LONG,
        total_duration=LONG,
    ),
)

# Reports.
BUCKET_MANIFEST = TableSpec(
    "bucket_manifest",
    schema(INPUT_TABLES["stored_reports"], last_action=TEXT, file_time=LONG),
    key=("object_key",),
    buckets=0,
)
PUBLISHED_REPORTS = TableSpec(
    "published_reports", schema(_USER_SCHEMA, object_key=TEXT, stored_at=TIME)
)
UNPUBLISHED_USERS = TableSpec(
    "unpublished_users",
    schema(_USER_SCHEMA, requests=LONG, waiting_since=TIME, has_data=BOOLEAN),
)
UNREADABLE_REPORTS = TableSpec(
    "unreadable_reports", schema(object_key=TEXT, stored_at=TIME)
)
EXPORT_MANIFEST = TableSpec(
    "export_manifest", schema(_USER_SCHEMA, path=TEXT, report_generated_at=TIME)
)
CURRENT_REPORTS = TableSpec(
    "current_reports",
    schema(
        _USER_SCHEMA,
        total_sessions=LONG,
        total_signals=LONG,
        total_usage_time=DOUBLE,
        average_session_time=DOUBLE,
        muscle_groups=TEXT,
        average_accuracy=DOUBLE,
        last_activity=TEXT,
        source_created_at=TIME,
    ),
    _BY_USER,
    key=_BY_USER,
)

# Report requests and the sign-ins that cover them.
SIGN_INS = TableSpec(
    "sign_ins",
    schema(_USER_SCHEMA, login_id=LONG, seen_at=TIME, day=DATE),
    date_column="day",
    found_by=_BY_USER,
)
REQUEST_AUDIT = TableSpec(
    "request_audit",
    schema(
        request_id=LONG,
        user_id=LONG,
        requested_at=TIME,
        status=TEXT,
        covering_logins=LONG,
        login_id=LONG,
        day=DATE,
    ),
    key=("day", "user_id", "request_id"),
    date_column="day",
    found_by=_BY_USER,
)

# Copies of the input tables with deleted customers' data removed.
RETAINED_SIGNALS = TableSpec("retained_signals", INPUT_TABLES["emg_signals"])
RETAINED_DAILY_REPORTS = TableSpec("retained_days", DAILY_REPORT)
RETAINED_OBJECTS = TableSpec("retained_objects", INPUT_TABLES["stored_reports"])

# Input tables as maintained by the feeds, some with additional lineage columns.
FEED_CUSTOMERS = replace(LOADED_CUSTOMERS, name="crm_customers")
FEED_SIGNALS = TableSpec(
    "emg_signals",
    schema(INPUT_TABLES["emg_signals"], file_name=TEXT),
    _BY_DEVICE_AND_TIME,
)
FEED_CUSTOMER_VERSIONS = replace(
    CONSUMED_VERSIONS, name="customer_versions", order_by=_BY_ID
)
FEED_DAILY_REPORTS = replace(DELIVERED_DAILY_REPORTS, name="daily_reports")
FEED_STORED_REPORTS = TableSpec("stored_reports", INPUT_TABLES["stored_reports"])
