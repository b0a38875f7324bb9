"""Report jobs over one period: from raw logs, or from the stored request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators import reports as R
from logtally.operators.importer import IMPORT_COLUMNS, import_requests
from logtally.operators.periods import Period, resolve_period
from logtally.operators.sites import Site
from logtally.plans.context import JobContext

PERIOD_COLUMNS = ("site", "period") + IMPORT_COLUMNS[1:]


def period_rows(ctx: JobContext, sites: list[Site], period: Period) -> DataFrame:
    """Imported requests of ``sites`` for every file day of ``period``, labelled."""
    rows = import_requests(ctx.tables, sites, period.start, period.end)
    return rows.withColumn("period", F.lit(period.label)).select(*PERIOD_COLUMNS)


def report_sites(ctx: JobContext, site: str | None) -> list[Site]:
    """The named site (which must be valid), or every valid site."""
    return ctx.valid_sites(site)


def resolve(ctx: JobContext, timeframe: str, as_of) -> Period:
    return resolve_period(timeframe, ctx.as_of(as_of))


def single_report(requests: DataFrame, report: str, sites: list[Site]) -> DataFrame:
    """One report with its own columns, ordered by site, period and report order."""
    builders = {
        "total_requests_bytes_per_hour": lambda: R.total_requests_bytes_per_hour(requests),
        "traffic_by_ip": lambda: R.traffic_by_ip(requests),
        "requests_by_referrer": lambda: R.requests_by_referrer(requests),
        "requests_by_page": lambda: R.requests_by_page(requests),
        "bytes_by_page": lambda: R.bytes_by_page(requests),
        "avg_time_by_page": lambda: R.avg_time_by_page(requests),
        "top_50_ips_by_requests": lambda: R.top_50_ips_by_requests(requests),
        "top_50_ips_by_bytes": lambda: R.top_50_ips_by_bytes(requests),
        "top_50_external_referrers": lambda: R.top_50_external_referrers(requests, sites),
        "top_50_pages_by_requests": lambda: R.top_50_pages_by_requests(requests),
        "top_50_pages_by_bytes": lambda: R.top_50_pages_by_bytes(requests),
        "top_50_pages_by_timetaken": lambda: R.top_50_pages_by_timetaken(requests),
    }
    return builders[report]()


REPORT_LAYOUT = {
    # report: (label column, measures, ranking measure or None for hour order)
    "total_requests_bytes_per_hour": ("hour", ("num_requests", "num_bytes"), None),
    "top_50_ips_by_requests": ("ip", ("num_requests", "num_bytes"), "num_requests"),
    "top_50_ips_by_bytes": ("ip", ("num_requests", "num_bytes"), "num_bytes"),
    "top_50_external_referrers": ("referrer", ("num_requests",), "num_requests"),
    "top_50_pages_by_requests": ("uri", ("num_requests",), "num_requests"),
    "top_50_pages_by_bytes": ("uri", ("num_bytes",), "num_bytes"),
    "top_50_pages_by_timetaken": ("uri", ("avg_time",), "avg_time"),
}


def report_to_long(rows: DataFrame, report: str) -> DataFrame:
    """One report's rows in the long report table's layout; the opposite of ``report_from_long``."""
    label, measures, ranking = REPORT_LAYOUT[report]
    order = ([F.desc_nulls_last(ranking)] if ranking else []) + [F.asc_nulls_last(label)]
    values = [F.col(m) if m in measures else F.lit(None).cast("bigint").alias(m) for m in ("num_requests", "num_bytes", "avg_time")]
    position = F.row_number().over(Window.partitionBy("site", "period").orderBy(*order)).cast("int")
    return rows.select("site", "period", F.lit(report).alias("report"), position.alias("position"), F.col(label).alias("label"), *values)


def report_from_long(long: DataFrame, report: str) -> DataFrame:
    """One report's own columns from the long report table, in report order."""
    label, measures, _ = REPORT_LAYOUT[report]
    return (
        long.where(F.col("report") == report)
        .select("site", "period", "position", F.col("label").alias(label), *measures)
    )
