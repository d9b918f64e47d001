"""Schemas and column limits for the library's input data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DECIMAL = DecimalType(5, 2)
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns`."""
    fields = [field for base in bases for field in base]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SIGNAL = schema(
    user_id=LONG,
    prosthesis_type=TEXT,
    muscle_group=TEXT,
    signal_frequency=LONG,
    signal_duration=LONG,
    signal_amplitude=DECIMAL,
    signal_time=TIME,
)

CUSTOMER = schema(
    id=LONG,
    name=TEXT,
    email=TEXT,
    age=DECIMAL,
    gender=TEXT,
    country=TEXT,
    address=TEXT,
    phone=TEXT,
)
CUSTOMER_ATTRIBUTES = tuple(CUSTOMER.names[1:])
CUSTOMER_VERSION = schema(CUSTOMER, is_deleted=INT, updated_at=TIME, seq=LONG)

DAILY_DELIVERY = schema(
    user_id=LONG,
    report_date=DATE,
    total_signals=LONG,
    avg_duration=DOUBLE,
    muscle_groups=TEXT,
    session_count=LONG,
    avg_accuracy=DOUBLE,
)
DAILY_REPORT = schema(DAILY_DELIVERY, created_at=TIME)

USER_REPORT = schema(
    user_id=LONG,
    username=TEXT,
    email=TEXT,
    total_sessions=LONG,
    total_signals=LONG,
    total_usage_time=DOUBLE,
    average_session_time=DOUBLE,
    muscle_groups=TEXT,
    average_accuracy=DOUBLE,
    last_activity=TEXT,
    report_generated_at=TEXT,
    has_data=BOOLEAN,
    message=TEXT,
)

INPUT_TABLES = {
    "emg_signals": schema(SIGNAL, loaded_at=TIME),
    "crm_customers": CUSTOMER,
    "customer_versions": CUSTOMER_VERSION,
    "daily_reports": DAILY_REPORT,
    "signal_csv_lines": schema(file_name=TEXT, line_no=LONG, raw_line=TEXT),
    "customer_csv_records": schema(file_name=TEXT, record_no=LONG, raw_record=TEXT),
    "customer_messages": schema(message_id=LONG, arrived_at=TIME, payload=TEXT),
    "change_envelopes": schema(envelope_id=LONG, captured_at=TIME, envelope=TEXT),
    "stored_reports": schema(object_key=TEXT, stored_at=TIME, body=TEXT),
    "report_requests": schema(
        request_id=LONG, requested_at=TIME, request_kind=TEXT, user_id=LONG
    ),
    "identity_claims": schema(login_id=LONG, seen_at=TIME, claims=TEXT),
    "readout_signals": schema(SIGNAL, loaded_at=TIME),
    "clinic_registrations": CUSTOMER,
}

# Maximum length of each CRM string column, in code points.
CUSTOMER_TEXT_LIMITS = {
    "name": 100,
    "email": 100,
    "gender": 10,
    "country": 100,
    "address": 255,
    "phone": 25,
}

# IDs, frequencies, durations and counts are unsigned 32-bit integers.
UNSIGNED_MAX = 4_294_967_295
