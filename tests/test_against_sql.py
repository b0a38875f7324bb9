"""Every job with expected SQL returns exactly the rows the SQL gives."""

from __future__ import annotations

import pytest

from logtally.plans import expected_sql as SQL
from logtally.plans import jobs, store
from logtally.plans.context import job_context
from logtally.plans.maintenance import write_history_table
from tests.conftest import assert_same_rows, duck, sf_dir



def after_import(job):
    """The job on a request table that holds every file day, as earlier daily runs leave it."""

    def run(spark, data_dir):
        jobs.backfill_import(spark, data_dir)
        return job(spark, data_dir)

    return run


def retention_of_history(spark, data_dir):
    """The archive and the logs as a request table of its own, then its expired days."""
    ctx = job_context(spark, data_dir)
    root = ctx.root() + "/retention"
    write_history_table(ctx, jobs.union_request_history(spark, data_dir), store.requests_root(ctx, root))
    listed = jobs.apply_retention(spark, data_dir, dry_run=True, warehouse=root).count()
    expired = jobs.apply_retention(spark, data_dir, warehouse=root)
    assert listed == expired.count() and jobs.apply_retention(spark, data_dir, warehouse=root).count() == 0
    return expired


CASES = {
    "parse_access_log": (jobs.parse_access_log, SQL.PARSE_ACCESS_LOG),
    "parse_forwarded_log": (jobs.parse_forwarded_log, SQL.PARSE_FORWARDED_LOG),
    "quarantine_malformed_lines": (jobs.quarantine_malformed_lines, SQL.QUARANTINE_MALFORMED_LINES),
    "latest_file_deliveries": (jobs.latest_file_deliveries, SQL.LATEST_FILE_DELIVERIES),
    "validate_site_profiles": (jobs.validate_site_profiles, SQL.VALIDATE_SITE_PROFILES),
    "import_site_day": (jobs.import_site_day, SQL.IMPORT_SITE_DAY),
    "import_all_sites_day": (jobs.import_all_sites_day, SQL.IMPORT_ALL_SITES_DAY),
    "period_requests": (jobs.period_requests, SQL.PERIOD_REQUESTS),
    "total_requests_bytes_per_hour": (jobs.total_requests_bytes_per_hour, SQL.TOTAL_REQUESTS_BYTES_PER_HOUR),
    "hourly_traffic_dense": (jobs.hourly_traffic_dense, SQL.HOURLY_TRAFFIC_DENSE),
    "traffic_by_ip": (jobs.traffic_by_ip, SQL.TRAFFIC_BY_IP),
    "requests_by_referrer": (jobs.requests_by_referrer, SQL.REQUESTS_BY_REFERRER),
    "requests_by_page": (jobs.requests_by_page, SQL.REQUESTS_BY_PAGE),
    "bytes_by_page": (jobs.bytes_by_page, SQL.BYTES_BY_PAGE),
    "avg_time_by_page": (jobs.avg_time_by_page, SQL.AVG_TIME_BY_PAGE),
    "top_50_ips_by_requests": (jobs.top_50_ips_by_requests, SQL.TOP_50_IPS_BY_REQUESTS),
    "top_50_ips_by_bytes": (jobs.top_50_ips_by_bytes, SQL.TOP_50_IPS_BY_BYTES),
    "top_50_external_referrers": (jobs.top_50_external_referrers, SQL.TOP_50_EXTERNAL_REFERRERS),
    "top_50_pages_by_requests": (jobs.top_50_pages_by_requests, SQL.TOP_50_PAGES_BY_REQUESTS),
    "top_50_pages_by_bytes": (jobs.top_50_pages_by_bytes, SQL.TOP_50_PAGES_BY_BYTES),
    "top_50_pages_by_timetaken": (jobs.top_50_pages_by_timetaken, SQL.TOP_50_PAGES_BY_TIMETAKEN),
    "top_25_series": (jobs.top_25_series, SQL.TOP_25_SERIES),
    "multi_site_reports": (jobs.multi_site_reports, SQL.MULTI_SITE_REPORTS),
    "daily_hourly_traffic_series": (jobs.daily_hourly_traffic_series, SQL.DAILY_HOURLY_TRAFFIC_SERIES),
    "requests_by_server": (jobs.requests_by_server, SQL.REQUESTS_BY_SERVER),
    "daily_top_pages_series": (jobs.daily_top_pages_series, SQL.DAILY_TOP_PAGES_SERIES),
    "backfill_import": (jobs.backfill_import, SQL.BACKFILL_IMPORT),
    "import_quality_by_file": (jobs.import_quality_by_file, SQL.IMPORT_QUALITY_BY_FILE),
    "unmatched_virtual_hosts": (jobs.unmatched_virtual_hosts, SQL.UNMATCHED_VIRTUAL_HOSTS),
    "days_to_reimport": (jobs.days_to_reimport, SQL.DAYS_TO_REIMPORT),
    "reimport_late_days": (jobs.reimport_late_days, SQL.REIMPORT_LATE_DAYS),
    "scan_requests_tsv": (jobs.scan_requests_tsv, SQL.SCAN_REQUESTS_TSV),
    "legacy_archive_migration": (jobs.legacy_archive_migration, SQL.LEGACY_ARCHIVE_MIGRATION),
    "union_request_history": (jobs.union_request_history, SQL.UNION_REQUEST_HISTORY),
    "site_daily_totals": (jobs.site_daily_totals, SQL.SITE_DAILY_TOTALS),
    "apply_retention": (retention_of_history, SQL.APPLY_RETENTION),
    "daily_report_run": (jobs.daily_report_run, SQL.DAILY_REPORT_RUN),
    "weekly_report_run": (after_import(jobs.weekly_report_run), SQL.WEEKLY_REPORT_RUN),
    "monthly_report_run": (after_import(jobs.monthly_report_run), SQL.MONTHLY_REPORT_RUN),
    "site_report_run": (after_import(jobs.site_report_run), SQL.SITE_REPORT_RUN),
    "history_multi_site_reports": (jobs.history_multi_site_reports, SQL.HISTORY_MULTI_SITE_REPORTS),
    "requests_tsv_roundtrip": (jobs.requests_tsv_roundtrip, SQL.REQUESTS_TSV_ROUNDTRIP),
}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, sf):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir(sf)), duck(sf), sql)
