"""Declared schemas of the stored tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


REQUEST_FIELDS_SCHEMA = _s(
    ("remote_addr", StringType()),
    ("method", StringType()),
    ("uri", StringType()),
    ("status", IntegerType()),
    ("referrer", StringType()),
    ("user_agent", StringType()),
    ("time_taken", LongType()),
    ("ts", TimestampType()),
    ("bytes", LongType()),
)

# The request table: partitioned by site and file day; rows keep their origin:
# delivery and line, or the file's name when they were read from log files.
REQUESTS_SCHEMA = _s(
    ("source_host", StringType()),
    ("delivery_id", LongType()),
    ("line_no", IntegerType()),
    ("file_name", StringType()),
    *[(f.name, f.dataType) for f in REQUEST_FIELDS_SCHEMA.fields],
    ("site", StringType()),
    ("log_date", DateType()),
)

QUARANTINE_SCHEMA = _s(
    ("delivery_id", LongType()),
    ("line_no", IntegerType()),
    ("source_host", StringType()),
    ("line", StringType()),
    ("log_date", DateType()),
)

# Clients whose requests were deleted for good, as IPv4 address or else as address text.
ERASED_CLIENTS_SCHEMA = _s(("client", StringType()))

# All reports in one long table, partitioned by timeframe and period.
REPORTS_SCHEMA = _s(
    ("position", IntegerType()),
    ("label", StringType()),
    ("num_requests", LongType()),
    ("num_bytes", LongType()),
    ("avg_time", LongType()),
    ("report", StringType()),
    ("site", StringType()),
    ("timeframe", StringType()),
    ("period", StringType()),
)

# Mergeable sketches of each site day's clients, and when the day's requests were written; partitioned by day.
CLIENT_SKETCHES_SCHEMA = _s(
    ("site", StringType()),
    ("clients", BinaryType()),
    ("written_at", TimestampType()),
    ("log_date", DateType()),
)

# Sites that a day's import left out, partitioned by that day.
SKIPPED_SITES_SCHEMA = _s(
    ("site", StringType()),
    ("reason", StringType()),
    ("pattern", StringType()),
    ("host_glob", StringType()),
    ("detail", StringType()),
    ("log_date", DateType()),
)

LONG_REPORT_COLUMNS = (
    "site",
    "period",
    "report",
    "position",
    "label",
    "num_requests",
    "num_bytes",
    "avg_time",
)

SITE_DAY_SCHEMA = _s(("site", StringType()), ("log_date", DateType()), ("ok", BooleanType()))
