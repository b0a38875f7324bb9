"""Typed fields of a request, derived from parsed text with built-in functions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits; anything else is not a number here.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Apache %t without its brackets, with the server's UTC offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Times in the nine-field TSV request form, always UTC.
TSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# First dotted quad in a client address; octets are not range-checked.
IPV4_SEARCH = r"\d+(?:\.\d+){3}"


def integer_or_null(text: Column, spark_type: str) -> Column:
    """Decimal integer text as ``spark_type``; null for other text or out of range."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(spark_type))


def bytes_from_text(text: Column) -> Column:
    """Every '-' becomes '0' before reading, so '-' gives 0 and '-5' gives 5."""
    return integer_or_null(F.translate(text, "-", "0"), "bigint")


def log_time_to_utc(text: Column) -> Column:
    """Parse ``dd/MMM/yyyy:HH:mm:ss +hhmm``; null when invalid (e.g. 30 February)."""
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))


def tsv_time_to_utc(text: Column) -> Column:
    """Parse the TSV form ``yyyy-MM-ddTHH:mm:ss.SSSZ`` as UTC; null otherwise."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(TSV_TIME_FORMAT + "Z"))


def client_ip(remote_addr: Column) -> Column:
    """The first dotted quad in the address, or null (IPv6, names, '-')."""
    return F.regexp_substr(remote_addr, F.lit(IPV4_SEARCH))


def client_key(remote_addr: Column) -> Column:
    """A client is its IPv4 address, however it is written, or else its address text."""
    return F.coalesce(client_ip(remote_addr), remote_addr)


def same_values(a: DataFrame, b: DataFrame, columns: Iterable[str]) -> Column:
    """Join condition: these columns are equal on both sides, null to null."""
    return reduce(lambda both, name: both & a[name].eqNullSafe(b[name]), columns, F.lit(True))


def utc_hour(ts: Column) -> Column:
    """Two-digit UTC hour of day; the session zone is UTC in every job."""
    return F.date_format(ts, "HH")


def nonempty(text: Column) -> Column:
    """Empty text becomes null."""
    return F.nullif(text, F.lit(""))
