"""Schemas and fixed vocabulary of the workforce data model."""

from pyspark.sql import types as T

# The four event types the history understands, in merge order after the
# roster row: a tie on event time is broken by this rank.
ROSTER_RANK = 0
EVENT_TYPE_RANK = {
    "TERMINATION": 1,
    "PROMOTION": 2,
    "DEPARTMENT_TRANSFER": 3,
    "HIRE": 4,
}
EVENT_TYPES = tuple(EVENT_TYPE_RANK)
CHANGE_TYPES = ("PROMOTION", "DEPARTMENT_TRANSFER")

# Column length limits of the staging table.
EVENT_TYPE_MAX_LEN = 50
TEXT_MAX_LEN = 100

# Reject reasons, in the order they are tested.
MALFORMED_FILE = "malformed_file"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
DUPLICATE_EVENT = "duplicate_event"
UNKNOWN_TYPE = "unknown_type"
ALREADY_ACTIVE = "already_active"
NOT_ACTIVE = "not_active"

ACTIVE = "Active"
TERMINATED = "Terminated"

SALARY = T.DecimalType(10, 2)

ROSTER = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("salary", SALARY),
    T.StructField("hire_date", T.DateType()),
    T.StructField("status", T.StringType()),
])
ROSTER_COLUMNS = [f.name for f in ROSTER.fields]

STAGED_EVENT = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("emp_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("new_salary", SALARY),
    T.StructField("new_role", T.StringType()),
    T.StructField("new_department", T.StringType()),
    T.StructField("new_hire_details", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
STAGED_COLUMNS = [f.name for f in STAGED_EVENT.fields]
EVENT_LOG_COLUMNS = STAGED_COLUMNS[:9]

DIMENSION = T.StructType([
    T.StructField("emp_sk", T.LongType()),
    T.StructField("emp_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("salary", SALARY),
    T.StructField("status", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])
DIMENSION_COLUMNS = [f.name for f in DIMENSION.fields]
VERSION_COLUMNS = DIMENSION_COLUMNS[1:]
ATTRIBUTES = ["first_name", "last_name", "department", "role", "salary"]

DELIVERY = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])
