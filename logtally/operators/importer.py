"""Typed requests from raw lines: the import step of every pipeline.

A line is imported for a site when it parses by its server's format, its
virtual host wholly matches the site's pattern, and its server matches the
site's glob. One narrow stage: filter, parse, claim, project. A line claimed
by two sites is imported once for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.fields import bytes_from_text, integer_or_null, log_time_to_utc, nonempty
from logtally.operators.deliveries import current_lines
from logtally.operators.parse import parsed_lines
from logtally.operators.sites import Site, read_server_formats, site_of_host
from logtally.sources.tables import LogTables

REQUEST_FIELDS = (
    "remote_addr",
    "method",
    "uri",
    "status",
    "referrer",
    "user_agent",
    "time_taken",
    "ts",
    "bytes",
)

IMPORT_COLUMNS = ("site", "log_date", "source_host", "delivery_id", "line_no") + REQUEST_FIELDS


def typed_requests(parsed: DataFrame) -> DataFrame:
    """Parsed text fields to the typed request columns (other columns kept)."""
    return (
        parsed.withColumn("status", integer_or_null(F.col("status_text"), "int"))
        .withColumn("time_taken", integer_or_null(F.col("taken_text"), "bigint"))
        .withColumn("ts", log_time_to_utc(F.col("time_text")))
        .withColumn("bytes", bytes_from_text(F.col("bytes_text")))
        .withColumn("referrer", nonempty(F.col("referrer")))
    )


def import_requests(
    tables: LogTables, sites: list[Site], start=None, end=None, formats: dict[str, str] | None = None
) -> DataFrame:
    """Requests of ``sites`` for file days in ``[start, end)``, one row per kept line per site."""
    if formats is None:
        formats = read_server_formats(tables.log_servers)
    servers = sorted({h for s in sites for h in s.servers(formats)})
    lines = current_lines(tables.log_lines, tables.log_files, start, end, servers)
    return claimed_requests(parsed_lines(lines, formats), sites, formats).select(*IMPORT_COLUMNS)


def claimed_requests(parsed: DataFrame, sites: list[Site], formats: dict[str, str]) -> DataFrame:
    """Typed requests of parsed lines, one row for each site that claims the line."""
    claimed = parsed.select(
        "*",
        F.explode(site_of_host(sites, F.col("server_name"), F.col("source_host"), formats)).alias("site"),
    )
    return typed_requests(claimed)
