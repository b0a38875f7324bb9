"""Jobs over one dataset folder, each callable as ``job(spark, data_dir)``.

Parameters have defaults so every job also runs unattended:

- ``as_of`` defaults to the day after the newest delivered file day, the date
  a nightly run would carry.
- ``site`` defaults to every valid site for jobs whose rows carry the site,
  and to the first valid site by name for jobs about a single site.
- ``timeframe`` defaults to ``weekly`` for report jobs.
- ``warehouse`` defaults to a folder for this dataset under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import parse as P
from logtally.operators import reports as R
from logtally.operators import series as SER
from logtally.operators.deliveries import latest_file_deliveries as _latest
from logtally.operators.importer import IMPORT_COLUMNS, REQUEST_FIELDS, claimed_requests, import_requests
from logtally.operators.sites import Site
from logtally.operators.sites import validate_site_profiles as _validate
from logtally.plans import reporting as REP
from logtally.plans import store
from logtally.plans.context import job_context
from logtally.plans.storage import read_table, replace_partitions
from logtally.schema import LONG_REPORT_COLUMNS, SKIPPED_SITES_SCHEMA
from logtally.session import small_scan_tasks
from logtally.sources.raw_files import scan_log_files

DEFAULT_TIMEFRAME = "weekly"

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- parsing


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 text fields of every well-formed virtual-host combined line."""
    return P.parse_access_log(job_context(spark, data_dir).tables)


def parse_forwarded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 text fields of every well-formed proxied line, client from X-Forwarded-For."""
    return P.parse_forwarded_log(job_context(spark, data_dir).tables)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write every malformed line to the quarantine table (by log_date) and read it back."""
    ctx = job_context(spark, data_dir)
    rows = P.malformed_lines(ctx.tables.log_lines, ctx.formats)
    root = store.quarantine_root(ctx, warehouse)
    store.write_quarantine(ctx, rows, root)
    return store.read_quarantine(ctx, root).select(*P.ORIGIN, "line")


def latest_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy of each (server, file name) that imports use, and how many copies came."""
    return _latest(job_context(spark, data_dir).tables.log_files)


def validate_site_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sites can be processed: pattern validity, glob and retention."""
    ctx = job_context(spark, data_dir)
    return _validate(spark, ctx.tables.site_profiles)


# ---------------------------------------------------------------- imports


def import_site_day(
    spark: SparkSession, data_dir: str, site: str | None = None, day=None, warehouse: str | None = None
) -> DataFrame:
    """Import one site's file day into the request table, replacing that partition.

    Fails on an unknown site or one with an invalid pattern. Returns the
    partition as stored.
    """
    ctx = job_context(spark, data_dir)
    s = ctx.one_site(site)
    day = ctx.as_of(day) if day is not None else ctx.latest_day()
    root = store.requests_root(ctx, warehouse)
    store.import_days(ctx, [s], [day], root)
    return store.read_requests(ctx, root, [s.name], day, day + dt.timedelta(days=1)).select(*IMPORT_COLUMNS)


def import_all_sites_day(spark: SparkSession, data_dir: str, day=None, warehouse: str | None = None) -> DataFrame:
    """Import one file day for every valid site in one pass; invalid sites are skipped.

    The skipped sites are listed by ``validate_site_profiles``.
    """
    ctx = job_context(spark, data_dir)
    _log_skipped(ctx.sites)
    sites = ctx.valid_sites()
    day = ctx.as_of(day) if day is not None else ctx.latest_day()
    root = store.requests_root(ctx, warehouse)
    store.import_days(ctx, sites, [day], root)
    return store.read_requests(ctx, root, [s.name for s in sites], day, day + dt.timedelta(days=1)).select(
        *IMPORT_COLUMNS
    )


def _skip_reason(s: Site) -> str | None:
    """Why a site can't be imported: its pattern, or else its host glob; null if it can."""
    return "pattern" if not s.valid else None if s.glob_valid else "host_glob"


def _log_skipped(sites: list[Site]) -> None:
    for s in sites:
        if reason := _skip_reason(s):
            log.warning("site %s skipped: invalid %s", s.name, reason)


def import_all_sites_day_report(spark: SparkSession, data_dir: str, day=None, warehouse: str | None = None) -> DataFrame:
    """Import one file day for every site and list the sites that were left out, with the reason.

    If the import of all sites in one pass fails, each is imported by itself, so
    that one site's failure changes nothing for the others. The list is kept as
    a table; a rerun replaces its rows of that day.
    """
    ctx = job_context(spark, data_dir)
    day = ctx.as_of(day) if day is not None else ctx.latest_day()
    root, skipped_root = store.requests_root(ctx, warehouse), store.skipped_root(ctx, warehouse)
    skipped = [(s, reason, None) for s in ctx.sites if (reason := _skip_reason(s))]
    sites = [s for s in ctx.valid_sites() if s.glob_valid]
    try:
        store.import_days(ctx, sites, [day], root)
    except Exception:
        log.exception("importing all sites at once failed; importing them one by one")
        for s in sites:
            try:
                store.import_days(ctx, [s], [day], root)
            except Exception as e:
                skipped.append((s, "failed", str(e)))
    rows = [(s.name, reason, s.pattern, s.host_glob, detail, day) for s, reason, detail in skipped]
    replace_partitions(spark.createDataFrame(rows, SKIPPED_SITES_SCHEMA), skipped_root, ("log_date",), [{"log_date": day}], SKIPPED_SITES_SCHEMA)
    stored = read_table(spark, skipped_root, SKIPPED_SITES_SCHEMA).where(F.col("log_date") == F.lit(day))
    return stored.select("site", "log_date", "reason", "pattern", "host_glob", "detail")


def import_log_files(
    spark: SparkSession, data_dir: str, logs: str, first=None, last=None, warehouse: str | None = None
) -> DataFrame:
    """Import the gzip log files under ``logs`` (``<server>/<file>``) for the days ``[first, last]``.

    Sites and servers come from the dataset's configuration; the requests come
    from the files alone. Days default to the span of the delivered files. A
    rerun replaces these days and no others. Returns the stored rows.
    """
    ctx = job_context(spark, data_dir)
    first = ctx.as_of(first) if first is not None else ctx.first_day()
    last = ctx.as_of(last) if last is not None else ctx.latest_day()
    _log_skipped(ctx.sites)
    sites = ctx.valid_sites()
    lines = P.parsed_lines(scan_log_files(spark, logs, first, last), ctx.formats, keep=("source_host", "log_date", "file_name"))
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    root = store.requests_root(ctx, warehouse)
    with small_scan_tasks(spark, many_files=True):
        store.write_requests(claimed_requests(lines, sites, ctx.formats), root, [(s.name, d) for s in sites for d in days])
    stored = store.read_requests(ctx, root, [s.name for s in sites], first, last + dt.timedelta(days=1))
    return stored.select("site", "log_date", "source_host", "file_name", *REQUEST_FIELDS)


def site_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: the servers that sent no log file, files sent too late, and requests found."""
    from logtally.operators.coverage import site_day_coverage as coverage

    ctx = job_context(spark, data_dir)
    return coverage(
        ctx.tables.log_files, _all_days_requests(ctx), ctx.valid_sites(), ctx.formats, ctx.first_day(), ctx.latest_day()
    )


# ---------------------------------------------------------------- reports


def period_requests(
    spark: SparkSession, data_dir: str, site: str | None = None, timeframe: str = DEFAULT_TIMEFRAME, as_of=None
) -> DataFrame:
    """One site's imported requests for a reporting period, labelled with the period."""
    ctx = job_context(spark, data_dir)
    s = ctx.one_site(site)
    return REP.period_rows(ctx, [s], REP.resolve(ctx, timeframe, as_of))


def _report_job(report: str):
    def job(
        spark: SparkSession, data_dir: str, site: str | None = None, timeframe: str = DEFAULT_TIMEFRAME, as_of=None, warehouse: str | None = None
    ) -> DataFrame:
        ctx = job_context(spark, data_dir)
        sites = REP.report_sites(ctx, site)
        period = REP.resolve(ctx, timeframe, as_of)
        rows = REP.single_report(REP.period_rows(ctx, sites, period), report, sites)
        if report not in REP.REPORT_LAYOUT:
            return rows
        # The reports that are kept: store this one, and return it as stored.
        root, names = store.reports_root(ctx, warehouse), [s.name for s in sites]
        store.write_reports(REP.report_to_long(rows, report), root, timeframe, [(name, period.label) for name in names], (report,))
        kept = (F.col("timeframe") == timeframe) & (F.col("period") == period.label) & F.col("site").isin(names)
        return REP.report_from_long(store.read_reports(ctx, root).where(kept), report).drop("position")

    job.__name__ = report
    job.__qualname__ = report
    return job


total_requests_bytes_per_hour = _report_job("total_requests_bytes_per_hour")
total_requests_bytes_per_hour.__doc__ = "Requests and bytes by UTC hour of day, per site and period."
traffic_by_ip = _report_job("traffic_by_ip")
traffic_by_ip.__doc__ = "Requests and bytes by client IPv4 address (null for other addresses)."
requests_by_referrer = _report_job("requests_by_referrer")
requests_by_referrer.__doc__ = "Requests by exact referrer text."
requests_by_page = _report_job("requests_by_page")
requests_by_page.__doc__ = "Requests by exact URI, query string included."
bytes_by_page = _report_job("bytes_by_page")
bytes_by_page.__doc__ = "Bytes served by exact URI."
avg_time_by_page = _report_job("avg_time_by_page")
avg_time_by_page.__doc__ = "Truncated mean service time by URI over all counted requests."
top_50_ips_by_requests = _report_job("top_50_ips_by_requests")
top_50_ips_by_requests.__doc__ = "The 50 clients with the most requests."
top_50_ips_by_bytes = _report_job("top_50_ips_by_bytes")
top_50_ips_by_bytes.__doc__ = "The 50 clients served the most bytes."
top_50_external_referrers = _report_job("top_50_external_referrers")
top_50_external_referrers.__doc__ = "The 50 referrers outside the site that sent the most requests."
top_50_pages_by_requests = _report_job("top_50_pages_by_requests")
top_50_pages_by_requests.__doc__ = "The 50 most requested pages."
top_50_pages_by_bytes = _report_job("top_50_pages_by_bytes")
top_50_pages_by_bytes.__doc__ = "The 50 pages that served the most bytes."
top_50_pages_by_timetaken = _report_job("top_50_pages_by_timetaken")
top_50_pages_by_timetaken.__doc__ = "The 50 slowest pages by truncated mean service time."


def hourly_traffic_dense(
    spark: SparkSession, data_dir: str, site: str | None = None, timeframe: str = DEFAULT_TIMEFRAME, as_of=None
) -> DataFrame:
    """The hourly report filled out to all 24 hours with zeros, for one site."""
    ctx = job_context(spark, data_dir)
    s = ctx.one_site(site)
    period = REP.resolve(ctx, timeframe, as_of)
    hourly = R.total_requests_bytes_per_hour(REP.period_rows(ctx, [s], period))
    return SER.dense_hours(spark, hourly, s.name, period.label)


def top_25_series(
    spark: SparkSession, data_dir: str, site: str | None = None, timeframe: str = DEFAULT_TIMEFRAME, as_of=None
) -> DataFrame:
    """The first 25 label and value pairs of each ranked report, for charting."""
    ctx = job_context(spark, data_dir)
    sites = REP.report_sites(ctx, site)
    rows = REP.period_rows(ctx, sites, REP.resolve(ctx, timeframe, as_of))
    return SER.top_series(R.all_reports(rows, sites), 25)


def multi_site_reports(spark: SparkSession, data_dir: str, timeframe: str = DEFAULT_TIMEFRAME, as_of=None) -> DataFrame:
    """All seven reports for every valid site over one period, in one long table."""
    ctx = job_context(spark, data_dir)
    sites = ctx.valid_sites()
    rows = REP.period_rows(ctx, sites, REP.resolve(ctx, timeframe, as_of))
    return R.all_reports(rows, sites).select(*LONG_REPORT_COLUMNS)


# ---------------------------------------------------------------- per-day series over all days


def _all_days_requests(ctx) -> DataFrame:
    """Every valid site's imported requests over every file day of the logs."""
    return import_requests(ctx.tables, ctx.valid_sites())


def daily_hourly_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per (site, file day, UTC hour) over all days, in one job."""
    from logtally.operators.daily import hourly_series

    return hourly_series(_all_days_requests(job_context(spark, data_dir)))


def requests_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each site's daily traffic splits across the servers that logged it."""
    from logtally.operators.daily import by_server

    return by_server(_all_days_requests(job_context(spark, data_dir)))


def daily_top_pages_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 50 pages by requests for every site and file day, in one job."""
    from logtally.operators.daily import top_pages_series

    return top_pages_series(_all_days_requests(job_context(spark, data_dir)))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct IPv4 clients per site and file day (HyperLogLog++, 1% RSD)."""
    from logtally.operators.daily import distinct_clients

    return distinct_clients(_all_days_requests(job_context(spark, data_dir)))


# ---------------------------------------------------------------- import quality


def import_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, malformed lines, lines some site claims, lines no site claims."""
    from logtally.operators.quality import import_quality_by_file as quality

    ctx = job_context(spark, data_dir)
    return quality(ctx.tables.log_lines, ctx.tables.log_files, ctx.formats, ctx.valid_sites())


def unmatched_virtual_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Virtual hosts of well-formed lines that no valid site pattern claims."""
    from logtally.operators.quality import unmatched_virtual_hosts as unmatched

    ctx = job_context(spark, data_dir)
    return unmatched(ctx.tables.log_lines, ctx.formats, ctx.valid_sites())


# ---------------------------------------------------------------- maintenance


def backfill_import(
    spark: SparkSession, data_dir: str, first=None, last=None, warehouse: str | None = None, days_per_batch: int | None = None
) -> DataFrame:
    """Import every day of ``[first, last]`` for every valid site; resumable.

    Days default to the whole span of delivered files. Completed (site, day)
    pairs carry a marker, so a rerun after a stop imports only what is missing.
    Returns the stored rows of those days.
    """
    from logtally.plans.maintenance import backfill

    ctx = job_context(spark, data_dir)
    first = ctx.as_of(first) if first is not None else ctx.first_day()
    last = ctx.as_of(last) if last is not None else ctx.latest_day()
    sites = ctx.valid_sites()
    root = store.requests_root(ctx, warehouse)
    backfill(ctx, sites, first, last, root, store.progress_root(ctx, warehouse), days_per_batch)
    return store.read_requests(ctx, root, [s.name for s in sites], first, last + dt.timedelta(days=1)).select(
        *IMPORT_COLUMNS
    )


def _since(ctx, since) -> dt.datetime:
    """``since``, or midnight (UTC) of the default run date."""
    if since is None:
        d = ctx.as_of()
        return dt.datetime(d.year, d.month, d.day)
    if isinstance(since, dt.datetime):
        return since
    return dt.datetime.fromisoformat(str(since))


def days_to_reimport(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Site days with a delivery that arrived after the last import at ``since``."""
    from logtally.operators.maintenance import days_to_reimport as stale

    ctx = job_context(spark, data_dir)
    return stale(ctx.tables.log_files, ctx.valid_sites(), _since(ctx, since))


def reimport_late_days(spark: SparkSession, data_dir: str, since=None, warehouse: str | None = None) -> DataFrame:
    """Re-import the site days changed by late or re-sent files, and rebuild their daily reports."""
    from logtally.operators.maintenance import days_to_reimport as stale
    from logtally.plans.maintenance import of_site_days, rebuild_daily_reports, reimport

    ctx = job_context(spark, data_dir)
    listed = stale(ctx.tables.log_files, ctx.valid_sites(), _since(ctx, since)).select("site", "log_date")
    pairs = [(r["site"], r["log_date"]) for r in listed.collect()]
    root = store.requests_root(ctx, warehouse)
    reimport(ctx, pairs, root)
    rebuild_daily_reports(ctx, pairs, root, store.reports_root(ctx, warehouse))
    return of_site_days(ctx, store.read_requests(ctx, root), pairs).select(*IMPORT_COLUMNS)


# ---------------------------------------------------------------- legacy archive and history


def scan_requests_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy TSV archive as typed requests with the declared nine-field schema."""
    from logtally.sources.tsv import scan_request_archive

    return scan_request_archive(job_context(spark, data_dir).tables.request_archive)


def _history(ctx, start=None, end=None) -> DataFrame:
    """Archive and imported requests of file days in ``[start, end)`` (all days by default)."""
    from logtally.operators.deliveries import day_filter
    from logtally.operators.history import union_history
    from logtally.sources.tsv import scan_request_archive

    archive = scan_request_archive(ctx.tables.request_archive.where(day_filter(start, end)))
    return union_history(archive, import_requests(ctx.tables, ctx.valid_sites(), start, end))


def union_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and freshly imported requests together, duplicates kept."""
    return _history(job_context(spark, data_dir))


def site_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's daily rows, requests and bytes across archive and fresh logs."""
    from logtally.operators.history import daily_totals

    return daily_totals(_history(job_context(spark, data_dir)))


def legacy_archive_migration(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Move the TSV archive into the request table and account for every archived line.

    Each archived (site, day) replaces its partition; lines of the wrong width
    are kept for review in their own table. Returns per-day accounting.
    """
    from logtally.operators.history import archive_accounting, wrong_width_lines
    from logtally.sources.tsv import scan_request_archive

    ctx = job_context(spark, data_dir)
    archive = ctx.tables.request_archive
    rows = scan_request_archive(archive).select(
        F.lit(None).cast("string").alias("source_host"),
        F.lit(None).cast("bigint").alias("delivery_id"),
        "line_no",
        *[c for c in IMPORT_COLUMNS[5:]],
        "site",
        "log_date",
    )
    targets = [(r["site"], r["log_date"]) for r in archive.select("site", "log_date").distinct().collect()]
    store.write_requests(rows, store.requests_root(ctx, warehouse), targets)
    wrong_width_lines(archive).write.mode("overwrite").parquet(ctx.root(warehouse) + "/archive_review")
    return archive_accounting(archive)


def history_multi_site_reports(
    spark: SparkSession, data_dir: str, timeframe: str = DEFAULT_TIMEFRAME, as_of=None
) -> DataFrame:
    """The seven reports over archive and fresh requests together, for any period."""
    ctx = job_context(spark, data_dir)
    period = REP.resolve(ctx, timeframe, as_of)
    sites = ctx.valid_sites()
    rows = (
        _history(ctx, period.start, period.end)
        .where(F.col("site").isin([s.name for s in sites]))
        .withColumn("period", F.lit(period.label))
    )
    return R.all_reports(rows, sites).select(*LONG_REPORT_COLUMNS)


def apply_retention(
    spark: SparkSession, data_dir: str, as_of=None, dry_run: bool = False, warehouse: str | None = None
) -> DataFrame:
    """Delete the partitions of the request table older than each site's retention; reports are kept.

    Returns the expired site days. With ``dry_run`` they are only listed.
    """
    from logtally.plans.maintenance import expire

    ctx = job_context(spark, data_dir)
    expired = expire(ctx, store.requests_root(ctx, warehouse), ctx.as_of(as_of), dry_run=dry_run)
    return spark.createDataFrame(expired, "site string, log_date date, num_rows bigint")


def compact_request_table(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the small files that imports leave in the request table, without changing a row."""
    from logtally.plans.compaction import compact_requests

    ctx = job_context(spark, data_dir)
    return compact_requests(ctx, store.requests_root(ctx, warehouse))


def page_changes_report(
    spark: SparkSession, data_dir: str, timeframe: str = DEFAULT_TIMEFRAME, as_of=None
) -> DataFrame:
    """Every page's requests, bytes and service time beside those of the period before, for every site."""
    from logtally.operators.pages import page_changes

    ctx = job_context(spark, data_dir)
    period = REP.resolve(ctx, timeframe, as_of)
    before = REP.resolve(ctx, timeframe, period.start)
    rows = _history(ctx, before.start, period.end).where(F.col("site").isin([s.name for s in ctx.valid_sites()]))
    return page_changes(rows, period.start, period.label)


# ---------------------------------------------------------------- runs


def site_report_run(
    spark: SparkSession,
    data_dir: str,
    site: str | None = None,
    timeframe: str = "daily",
    as_of=None,
    warehouse: str | None = None,
) -> DataFrame:
    """One site's run: import yesterday when daily, then store and publish its seven reports."""
    from logtally.plans.runs import check_timeframe
    from logtally.plans.runs import site_report_run as run

    check_timeframe(timeframe)
    ctx = job_context(spark, data_dir)
    s = ctx.one_site(site)
    return run(ctx, s.name, timeframe, ctx.as_of(as_of), ctx.root(warehouse))


def daily_report_run(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Nightly run: import yesterday for all sites, store the daily reports, expire, publish."""
    from logtally.plans.runs import all_sites_run

    ctx = job_context(spark, data_dir)
    stored, _ = all_sites_run(ctx, "daily", ctx.as_of(as_of), ctx.root(warehouse), retention=True)
    return stored


def weekly_report_run(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Weekly run: the seven reports for the week holding yesterday, from requests that earlier runs imported."""
    from logtally.plans.runs import all_sites_run

    ctx = job_context(spark, data_dir)
    stored, _ = all_sites_run(ctx, "weekly", ctx.as_of(as_of), ctx.root(warehouse))
    return stored


def monthly_report_run(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Monthly run: the seven reports for the calendar month before ``as_of``'s month, from requests that earlier runs imported."""
    from logtally.plans.runs import all_sites_run

    ctx = job_context(spark, data_dir)
    stored, _ = all_sites_run(ctx, "monthly", ctx.as_of(as_of), ctx.root(warehouse))
    return stored


def publish_report_tsv(
    spark: SparkSession,
    data_dir: str,
    site: str | None = None,
    timeframe: str = DEFAULT_TIMEFRAME,
    as_of=None,
    report: str = "top_50_pages_by_requests",
    warehouse: str | None = None,
) -> DataFrame:
    """Store one site's reports for a period, publish them as TSV, and read one file back."""
    from logtally.plans.publish import read_published
    from logtally.plans.runs import report_period

    ctx = job_context(spark, data_dir)
    s = ctx.one_site(site)
    period = REP.resolve(ctx, timeframe, as_of)
    requests_root = store.requests_root(ctx, warehouse)
    progress = store.progress_root(ctx, warehouse)
    from logtally.plans.maintenance import backfill

    backfill(ctx, [s], period.start, period.end - dt.timedelta(days=1), requests_root, progress)
    published = store.published_root(ctx, warehouse)
    report_period(ctx, [s], period, requests_root, store.reports_root(ctx, warehouse), published)
    return read_published(spark, f"{published}/{period.timeframe}/{period.label}", s.name, report)


def requests_tsv_roundtrip(
    spark: SparkSession, data_dir: str, site: str | None = None, day=None, warehouse: str | None = None
) -> DataFrame:
    """One site day's requests written as gzip TSV, the legacy form, and read back typed."""
    from logtally.sources.tsv import read_requests_tsv, write_requests_tsv

    ctx = job_context(spark, data_dir)
    s = ctx.one_site(site)
    day = ctx.as_of(day) if day is not None else ctx.latest_day()
    rows = import_requests(ctx.tables, [s], day, day + dt.timedelta(days=1))
    path = f"{ctx.root(warehouse)}/tsv/{s.name}/{day.isoformat()}"
    write_requests_tsv(rows, path)
    return read_requests_tsv(spark, path)


# ---------------------------------------------------------------- approximate reports


def _period_job_rows(spark, data_dir, site, timeframe, as_of):
    ctx = job_context(spark, data_dir)
    sites = REP.report_sites(ctx, site)
    return ctx, sites, REP.period_rows(ctx, sites, REP.resolve(ctx, timeframe, as_of))


def approx_top_ips_by_requests(
    spark: SparkSession, data_dir: str, site: str | None = None, timeframe: str = DEFAULT_TIMEFRAME, as_of=None
) -> DataFrame:
    """Estimated 50 busiest clients per site and period."""
    from logtally.functions.fields import client_ip
    from logtally.operators.approx import heavy_hitters

    _, _, rows = _period_job_rows(spark, data_dir, site, timeframe, as_of)
    counted = rows.where(F.col("remote_addr").isNotNull()).select(
        "site", "period", client_ip(F.col("remote_addr")).alias("ip")
    )
    return heavy_hitters(counted, ["site", "period"], "ip").withColumnRenamed("est", "est_requests")


def approx_top_pages_by_requests(
    spark: SparkSession, data_dir: str, site: str | None = None, timeframe: str = DEFAULT_TIMEFRAME, as_of=None
) -> DataFrame:
    """Estimated 50 most requested pages per site and period."""
    from logtally.operators.approx import heavy_hitters

    _, _, rows = _period_job_rows(spark, data_dir, site, timeframe, as_of)
    counted = rows.where(F.col("remote_addr").isNotNull()).select("site", "period", "uri")
    return heavy_hitters(counted, ["site", "period"], "uri").withColumnRenamed("est", "est_requests")


def approx_top_external_referrers(
    spark: SparkSession, data_dir: str, site: str | None = None, timeframe: str = DEFAULT_TIMEFRAME, as_of=None
) -> DataFrame:
    """Estimated 50 leading outside referrers per site and period."""
    from logtally.operators.approx import heavy_hitters

    _, sites, rows = _period_job_rows(spark, data_dir, site, timeframe, as_of)
    external = R.external_only(rows.where(F.col("remote_addr").isNotNull()), sites).select(
        "site", "period", "referrer"
    )
    return heavy_hitters(external, ["site", "period"], "referrer").withColumnRenamed("est", "est_requests")


def approx_time_percentiles_by_page(
    spark: SparkSession, data_dir: str, site: str | None = None, timeframe: str = DEFAULT_TIMEFRAME, as_of=None
) -> DataFrame:
    """Estimated median and 95th-percentile service time per page."""
    from logtally.operators.approx import time_percentiles

    _, _, rows = _period_job_rows(spark, data_dir, site, timeframe, as_of)
    return time_percentiles(rows)


def sampled_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    site: str | None = None,
    timeframe: str = "monthly",
    as_of=None,
    fraction: float = 0.01,
    seed: int = 17,
) -> DataFrame:
    """Hourly traffic over a long period estimated from a seeded sample of requests."""
    from logtally.operators.approx import sampled_hourly

    ctx, sites, rows = _period_job_rows(spark, data_dir, site, timeframe, as_of)
    label = REP.resolve(ctx, timeframe, as_of).label
    groups = spark.createDataFrame([(s.name, label) for s in sites], "site string, period string")
    return sampled_hourly(rows, fraction, seed, groups=groups)


# ---------------------------------------------------------------- behaviour


def site_visits(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each visitor's requests grouped into visits, for every site, over the stored requests of all file days."""
    from logtally.operators.visits import site_visits as visits

    return visits(backfill_import(spark, data_dir, warehouse=warehouse))


def page_template_traffic(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Traffic by kind of page, ids and dates in the path folded together, over the stored requests of all file days."""
    from logtally.operators.page_templates import template_traffic

    return template_traffic(backfill_import(spark, data_dir, warehouse=warehouse))


def visit_sources(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Which outside sites bring visitors to each site, and how much these visitors then do there."""
    from logtally.operators.visits import visit_sources as sources

    return sources(backfill_import(spark, data_dir, warehouse=warehouse), job_context(spark, data_dir).valid_sites())


def frequent_page_paths(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The sequences of pages, of any length, that many visitors of a site walk through."""
    from logtally.operators.page_paths import frequent_paths

    return frequent_paths(backfill_import(spark, data_dir, warehouse=warehouse))


def requests_seen_twice(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Requests that two servers both logged within seconds, each with its nearest counterpart."""
    from logtally.operators.seen_twice import requests_seen_twice as seen_twice

    return seen_twice(backfill_import(spark, data_dir, warehouse=warehouse))


def traffic_rollup(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Requests, bytes and clients by site, data centre, method and status class, with every subtotal."""
    from logtally.operators.rollup import traffic_rollup as rollup

    return rollup(backfill_import(spark, data_dir, warehouse=warehouse), job_context(spark, data_dir).tables.log_servers)


def traffic_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The levels of each site's daily traffic over archive and logs, and how much each differs from the one before."""
    from logtally.operators.levels import level_shifts

    valid = [s.name for s in job_context(spark, data_dir).valid_sites()]
    return level_shifts(site_daily_totals(spark, data_dir).where(F.col("site").isin(valid)))


def malformed_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed lines of all deliveries as a few recurring templates with counts."""
    from logtally.operators.line_templates import malformed_line_templates as templates

    ctx = job_context(spark, data_dir)
    return templates(P.malformed_lines(ctx.tables.log_lines, ctx.formats), ctx.tables.log_servers)


def busy_networks(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The client networks that load each site most, from single addresses to whole ranges."""
    from logtally.operators.clients import busy_networks as networks

    return networks(backfill_import(spark, data_dir, warehouse=warehouse))


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site's new clients of a week, how many came back in each later week, over archive and logs."""
    from logtally.operators.clients import returning_visitors as returning

    return returning(_history(job_context(spark, data_dir)))


def clients_any_period(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct clients of every site, day, week and month of the request table, from small stored daily summaries."""
    from logtally.plans.client_summaries import clients_any_period as clients

    ctx = job_context(spark, data_dir)
    return clients(ctx, store.requests_root(ctx, warehouse), store.client_sketches_root(ctx, warehouse))


def broken_links_report(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each site's missing pages with the pages that link to them, over the stored requests of all file days."""
    from logtally.operators.pages import broken_links

    return broken_links(backfill_import(spark, data_dir, warehouse=warehouse), job_context(spark, data_dir).valid_sites())


def internal_link_rank(
    spark: SparkSession, data_dir: str, site: str | None = None, timeframe: str = DEFAULT_TIMEFRAME, as_of=None
) -> DataFrame:
    """PageRank of each site's pages over internal-referrer transitions in a period."""
    from logtally.operators.linkrank import link_edges, page_rank

    _, sites, rows = _period_job_rows(spark, data_dir, site, timeframe, as_of)
    return page_rank(link_edges(rows, sites))


def crawler_client_detection(
    spark: SparkSession, data_dir: str, site: str | None = None, timeframe: str = DEFAULT_TIMEFRAME, as_of=None
) -> DataFrame:
    """Per client of each site and period: behaviour signals and whether it looks automated."""
    from logtally.operators.behaviour import client_behaviour

    _, _, rows = _period_job_rows(spark, data_dir, site, timeframe, as_of)
    return client_behaviour(rows)


def traffic_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site hour of the logs, flagged when far from that weekday and hour's usual traffic."""
    from logtally.operators.behaviour import hourly_anomalies

    return hourly_anomalies(_all_days_requests(job_context(spark, data_dir)))


def daily_traffic_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Each site's daily requests and bytes forecast for the next days, from the whole history."""
    from logtally.operators.behaviour import daily_forecast
    from logtally.operators.history import daily_totals

    ctx = job_context(spark, data_dir)
    valid = [s.name for s in ctx.valid_sites()]
    totals = daily_totals(_history(ctx).where(F.col("site").isin(valid)))
    return daily_forecast(totals, horizon)
