"""Split raw log lines into their 13 text fields by each server's log format.

One narrow pass: every line is tried against the grammar of its own server's
format only (servers are inlined as literal lists from ``log_servers``), and
one ``regexp_replace`` carries all groups out at once. A ``Generate`` step
keeps Catalyst from copying the regex work into the well-formed filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.grammar import GRAMMARS, PARSED_FIELDS, groups_from_joined, joined_groups
from logtally.operators.sites import read_server_formats
from logtally.sources.tables import LogTables

ORIGIN = ("delivery_id", "line_no", "source_host", "log_date")


def _by_format(formats: dict[str, str], source_host: Column, build, kind: str) -> Column:
    expr = None
    for fmt, pattern in GRAMMARS.items():
        hosts = sorted(h for h, f in formats.items() if f == fmt)
        if not hosts:
            continue
        cond = source_host.isin(hosts)
        expr = F.when(cond, build(pattern)) if expr is None else expr.when(cond, build(pattern))
    return expr if expr is not None else F.lit(None).cast(kind)


def with_fields(lines: DataFrame, formats: dict[str, str], keep=ORIGIN + ("line",)) -> DataFrame:
    """``keep`` columns plus ``well_formed`` and the 13 fields (null when malformed).

    Lines of servers whose format has no grammar, or of unknown servers, are
    malformed.
    """
    line = F.col("line")
    host = F.col("source_host")
    carry = tuple(keep) + tuple(c for c in ("line", "source_host") if c not in keep)
    stage1 = lines.select(
        *carry,
        F.explode(F.array(_by_format(formats, host, lambda p: joined_groups(line, p), "string"))).alias("_joined"),
    )
    joined = F.col("_joined")
    stage2 = stage1.select(
        *carry,
        F.explode(F.array(_by_format(formats, host, lambda p: groups_from_joined(line, joined, p), "array<string>"))).alias(
            "_groups"
        ),
    )
    g = F.col("_groups")
    return stage2.select(
        *keep,
        g.isNotNull().alias("well_formed"),
        *[g[i].alias(name) for i, name in enumerate(PARSED_FIELDS)],
    )


def parsed_lines(lines: DataFrame, formats: dict[str, str], keep=ORIGIN) -> DataFrame:
    """Well-formed lines only, with ``keep`` columns and the 13 text fields."""
    return (
        with_fields(lines, formats, keep=tuple(keep))
        .where(F.col("well_formed"))
        .drop("well_formed")
    )


def _lines_of_format(tables: LogTables, fmt: str) -> tuple[DataFrame, dict[str, str]]:
    formats = read_server_formats(tables.log_servers)
    hosts = sorted(h for h, f in formats.items() if f == fmt)
    return tables.log_lines.where(F.col("source_host").isin(hosts)), {h: fmt for h in hosts}


def parse_access_log(tables: LogTables) -> DataFrame:
    """Every well-formed line of virtual-host combined servers, all days and deliveries."""
    lines, formats = _lines_of_format(tables, "vhost_combined")
    return parsed_lines(lines, formats, keep=("delivery_id", "line_no"))


def parse_forwarded_log(tables: LogTables) -> DataFrame:
    """Every well-formed line of proxied servers; the client comes from X-Forwarded-For."""
    lines, formats = _lines_of_format(tables, "vhost_forwarded")
    return parsed_lines(lines, formats, keep=("delivery_id", "line_no"))


def malformed_lines(lines: DataFrame, formats: dict[str, str]) -> DataFrame:
    """Lines that do not fit their server's format, with their origin, unchanged."""
    return (
        with_fields(lines, formats, keep=ORIGIN + ("line",))
        .where(~F.col("well_formed"))
        .select(*ORIGIN, "line")
    )


def quarantine_malformed_lines(tables: LogTables) -> DataFrame:
    """Every malformed line of ``log_lines`` (all servers, days and deliveries)."""
    formats = read_server_formats(tables.log_servers)
    return malformed_lines(tables.log_lines, formats)
