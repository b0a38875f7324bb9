"""Scheduled runs: import, report, store, expire and publish, for one site or all."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.periods import TIMEFRAMES, Period, resolve_period
from logtally.operators.reports import all_reports
from logtally.operators.sites import Site
from logtally.plans import store
from logtally.plans.context import JobContext
from logtally.plans.maintenance import expire, mark_done, newest_arrivals
from logtally.plans.publish import publish
from logtally.schema import LONG_REPORT_COLUMNS

log = logging.getLogger(__name__)


class RunFailed(RuntimeError):
    """A site's run could not complete; the message says why."""


def check_timeframe(timeframe: str) -> None:
    if timeframe not in TIMEFRAMES:
        raise ValueError(f"unknown timeframe {timeframe!r}; expected one of {TIMEFRAMES}")


def report_period(
    ctx: JobContext, sites: list[Site], period: Period, root: str, reports: str, published: str
) -> DataFrame:
    """Build, store and publish the seven reports of ``sites`` for ``period``.

    Reads only the period's partitions of the request table. Earlier reports
    of the same sites, timeframe and period are replaced. Returns the stored
    rows in the long report layout.
    """
    rows = store.read_requests(ctx, root, [s.name for s in sites], period.start, period.end).withColumn(
        "period", F.lit(period.label)
    )
    long = all_reports(rows, sites)
    store.write_reports(long, reports, period.timeframe, [(s.name, period.label) for s in sites])
    stored = (
        store.read_reports(ctx, reports)
        .where(
            (F.col("timeframe") == period.timeframe)
            & (F.col("period") == period.label)
            & F.col("site").isin([s.name for s in sites])
        )
        .select(*LONG_REPORT_COLUMNS)
    )
    publish(stored, f"{published}/{period.timeframe}/{period.label}", [s.name for s in sites])
    return stored


def site_report_run(ctx: JobContext, site: str, timeframe: str, as_of: dt.date, root: str) -> DataFrame:
    """One site's run. Unknown timeframes and invalid sites fail before any work."""
    check_timeframe(timeframe)
    try:
        s = ctx.valid_sites(site)[0]
    except ValueError as e:
        raise RunFailed(str(e)) from e
    period = resolve_period(timeframe, as_of)
    requests = store.requests_root(ctx, root)
    if timeframe == "daily":
        arrivals = newest_arrivals(ctx, [s], [period.start])
        store.import_days(ctx, [s], [period.start], requests)
        mark_done(ctx, store.progress_root(ctx, root), arrivals)
    return report_period(
        ctx, [s], period, requests, store.reports_root(ctx, root), store.published_root(ctx, root)
    )


def all_sites_run(
    ctx: JobContext,
    timeframe: str,
    as_of: dt.date,
    root: str,
    retention: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Every valid site's run for one timeframe; returns the report rows and skipped sites.

    Invalid sites are reported (logged and returned) and skipped. Daily runs
    import yesterday for all sites in one pass first and, after the reports
    are stored, expire old partitions of the sites that succeeded. Other runs
    read the request table as it stands.
    """
    check_timeframe(timeframe)
    skipped = [s.name for s in ctx.sites if not s.valid]
    for name in skipped:
        log.warning("site %s skipped: invalid pattern", name)
    sites = ctx.valid_sites()
    period = resolve_period(timeframe, as_of)
    requests = store.requests_root(ctx, root)
    if timeframe == "daily":
        arrivals = newest_arrivals(ctx, sites, [period.start])
        store.import_days(ctx, sites, [period.start], requests)
        mark_done(ctx, store.progress_root(ctx, root), arrivals)
    stored = report_period(
        ctx, sites, period, requests, store.reports_root(ctx, root), store.published_root(ctx, root)
    )
    if retention and timeframe == "daily":
        expire(ctx, requests, as_of)
    return stored, skipped
