"""Rebuilding stored reports from stored requests, and erasing clients from both."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.fields import client_key
from logtally.operators.periods import TIMEFRAMES, with_spans
from logtally.operators.reports import key_totals, ranked_reports
from logtally.plans import store
from logtally.plans.context import JobContext
from logtally.plans.publish import publish
from logtally.plans.storage import partition_path, path_exists
from logtally.schema import LONG_REPORT_COLUMNS

log = logging.getLogger(__name__)

SPAN = ("site", "timeframe", "period")


def rebuild_reports(ctx: JobContext, requests: str, reports: str, days: list[tuple[str, dt.date]] | None = None) -> DataFrame:
    """Store the seven reports of every day, week and month of the request table at ``requests``.

    With ``days``, only periods that hold one of these (site, day) pairs are
    rebuilt; such a period without requests ends up with empty reports. Requests
    are read once and summed per day, and the days' sums give the longer periods.
    Sites without a valid pattern are reported and skipped. Returns the stored rows.
    """
    for s in ctx.sites:
        if not s.valid:
            log.warning("site %s skipped: invalid pattern", s.name)
    sites = ctx.valid_sites()
    names = [s.name for s in sites]
    rows = store.read_requests(ctx, requests, names)
    if days is None:
        spans = with_spans(rows.select("site", "log_date").distinct()).select(*SPAN).distinct()
    else:
        listed = ctx.spark.createDataFrame([(s, d) for s, d in days if s in names], "site string, log_date date")
        spans = with_spans(listed).select(*SPAN).distinct()
        if days:
            # A week or month reaches at most 30 days to either side of a day in it.
            reach = dt.timedelta(days=31)
            rows = rows.where(F.col("log_date").between(min(d for _, d in days) - reach, max(d for _, d in days) + reach))
    targets = [tuple(r) for r in spans.collect()]
    daily = with_spans(key_totals(rows, ("site", "log_date")))
    if days is not None:
        daily = daily.join(spans, list(SPAN), "left_semi")
    sums = [F.sum(c).alias(c) for c in ("num_requests", "num_bytes", "_time")]
    totals = daily.groupBy(*SPAN, "dim", "label").agg(*sums)
    long = ranked_reports(totals, sites, SPAN).checkpoint()
    for timeframe in TIMEFRAMES:
        periods = [(site, period) for site, t, period in targets if t == timeframe]
        store.write_reports(long.where(F.col("timeframe") == timeframe), reports, timeframe, periods)
    stored = store.read_reports(ctx, reports).join(spans, list(SPAN), "left_semi")
    return stored.select("site", "timeframe", *LONG_REPORT_COLUMNS[1:])


def erase_clients(ctx: JobContext, clients: list[str], requests: str, reports: str, published: str | None = None) -> DataFrame:
    """Delete every stored request of ``clients`` for good and rebuild the reports that counted them.

    A client is an IPv4 address, however it is written in the request, or else
    the exact address text. The clients are remembered first, so no later import
    of the same logs brings them back. Only partitions that hold such requests
    are rewritten. Of the report files under ``published``, those of changed
    periods are published again. One row per site day that lost requests, with
    those erased and kept. The delivered logs themselves stay as they are.
    """
    store.remember_erased(ctx.spark, clients, requests)
    erased = F.coalesce(client_key(F.col("remote_addr")).isin(clients), F.lit(False))
    rows = store.read_requests(ctx, requests)
    lost = (
        rows.groupBy("site", "log_date")
        .agg(F.count_if(erased).alias("num_erased"), F.count_if(~erased).alias("num_kept"))
        .where("num_erased > 0")
        .collect()
    )
    result = ctx.spark.createDataFrame(lost, "site string, log_date date, num_erased bigint, num_kept bigint")
    if lost:
        pairs = [(r["site"], r["log_date"]) for r in lost]
        touched = F.broadcast(result.select("site", "log_date"))
        store.write_requests(rows.join(touched, ["site", "log_date"], "left_semi"), requests, pairs)
        rebuild_reports(ctx, requests, reports, pairs)
        if published:
            publish_again(ctx, reports, published, pairs)
    return result


def publish_again(ctx: JobContext, reports: str, published: str, days: list[tuple[str, dt.date]]) -> None:
    """Publish the stored reports of every period that holds one of these (site, day) pairs and was published before."""
    spans = with_spans(ctx.spark.createDataFrame(days, "site string, log_date date")).groupBy("timeframe", "period").agg(F.collect_set("site").alias("sites"))
    for timeframe, period, names in spans.collect():
        path = f"{published}/{timeframe}/{period}"
        sites = [name for name in names if path_exists(ctx.spark, partition_path(path, {"site": name}))]
        if sites:
            chosen = (F.col("timeframe") == timeframe) & (F.col("period") == period) & F.col("site").isin(sites)
            publish(store.read_reports(ctx, reports).where(chosen).select(*LONG_REPORT_COLUMNS), path, sites)
