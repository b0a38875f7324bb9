"""Runs before and after files arrive, published files of several sites, and settings that a zone or a bad profile could upset."""

from __future__ import annotations

import datetime as dt
import os
import time

from logtally.operators.behaviour import daily_forecast, hourly_anomalies
from logtally.operators.maintenance import days_to_reimport
from logtally.plans import jobs
from logtally.plans.context import job_context
from logtally.plans.publish import read_published
from tests.fixtures import delivery, lines_of, write_dataset

SITE = "www.example.com"
LINE = SITE + ' 192.0.2.{d} - - [{d:02d}/Jan/2024:10:00:00 +0000] "GET /{d} HTTP/1.1" 200 5 "-" "ua/1" 1'
WEEK = [dt.date(2024, 1, 7) + dt.timedelta(days=k) for k in range(7)]


def dataset(spark, days, sites=None):
    files = [delivery(d.day, "web1", d, 1, dt.datetime.combine(d, dt.time(23))) for d in days]
    lines = [line for d in days for line in lines_of(d.day, "web1", d, [LINE.format(d=d.day)])]
    return write_dataset(spark, files=files, lines=lines, **({"sites": sites} if sites else {}))


def test_days_that_arrive_after_a_run_are_imported_by_the_next(spark, fresh_warehouse):
    early, whole = dataset(spark, WEEK[:3]), dataset(spark, WEEK)

    def run(data):
        jobs.backfill_import(spark, data, first=WEEK[0], last=WEEK[-1], warehouse=fresh_warehouse)
        return jobs.weekly_report_run(spark, data, as_of="2024-01-13", warehouse=fresh_warehouse)

    pages = lambda report: {r["label"] for r in report.where("report = 'top_50_pages_by_requests'").collect()}
    assert pages(run(early)) == {"/7", "/8", "/9"}
    assert pages(run(whole)) == {f"/{d.day}" for d in WEEK}


def test_publishing_one_site_keeps_the_files_of_another(spark, fresh_warehouse):
    sites = [(SITE, "www[.]example[.]com", "web*", 35), ("quiet", "quiet[.]test", "web*", 35), ("broken", "x", "web{1", 35)]
    data = dataset(spark, WEEK[:1], sites)
    for site in (SITE, "quiet"):
        jobs.site_report_run(spark, data, site=site, as_of="2024-01-08", warehouse=fresh_warehouse)
    path = f"{fresh_warehouse}/published/daily/2024_01_07"
    assert [r["line"] for r in read_published(spark, path, SITE, "top_50_pages_by_requests").collect()] == ["/7\t1"]
    assert read_published(spark, path, "quiet", "top_50_pages_by_requests").collect() == []


def test_since_is_utc_whatever_the_zone_of_the_machine(spark):
    files = spark.sql("SELECT 'web1' source_host, DATE'2024-01-05' log_date, TIMESTAMP'2024-01-08 02:00:00' arrived_at")
    site = job_context(spark, dataset(spark, WEEK[:1])).valid_sites()
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        found = [days_to_reimport(files, site, dt.datetime(2024, 1, 8, hour)).count() for hour in (1, 3)]
    finally:
        os.environ["TZ"] = "UTC"
        time.tzset()
    assert found == [1, 0]


def test_spike_and_silence_on_a_steady_baseline_are_anomalies(spark):
    # Made-up traffic: 30 requests each Monday at ten, 300 on the fifth one, none on the sixth.
    counts = [30, 30, 30, 30, 300, 0, 30, 30]
    rows = [("a", dt.date(2024, 1, 1) + dt.timedelta(weeks=k), n) for k, n in enumerate(counts)]
    requests = spark.createDataFrame(
        [(s, d, dt.datetime.combine(d, dt.time(10)), "192.0.2.1", 1) for s, d, n in rows for _ in range(n)],
        "site string, log_date date, ts timestamp, remote_addr string, bytes long",
    )
    flagged = {r["log_date"] for r in hourly_anomalies(requests).where("is_anomaly").collect()}
    assert dt.date(2024, 1, 29) in flagged
    assert len(flagged) <= 2


def test_forecast_follows_the_newest_level_and_starts_alike_for_all_sites(spark):
    # Made-up totals: 60 days at a tenth of the level of the 60 days after; Sundays have half. One site falls silent early.
    def total(k):
        return (100 if k < 60 else 1000) // (2 if (dt.date(2024, 1, 1) + dt.timedelta(days=k)).weekday() == 6 else 1)

    rows = [(site, dt.date(2024, 1, 1) + dt.timedelta(days=k), total(k), 0) for site, n in (("a", 120), ("b", 118)) for k in range(n)]
    found = daily_forecast(spark.createDataFrame(rows, "site string, log_date date, num_requests long, num_bytes long")).collect()
    assert {(r["site"], r["forecast_date"]) for r in found} == {(s, dt.date(2024, 4, 30) + dt.timedelta(days=k)) for s in "ab" for k in range(7)}
    for r in found:
        assert r["est_bytes"] == 0
        assert r["site"] == "b" or abs(r["est_requests"] / (500 if r["forecast_date"].weekday() == 6 else 1000) - 1) < 0.15


def test_storing_one_report_keeps_the_others(spark, fresh_warehouse):
    data = dataset(spark, WEEK[:1])
    jobs.site_report_run(spark, data, site=SITE, as_of="2024-01-08", warehouse=fresh_warehouse)
    table = spark.read.parquet(f"{fresh_warehouse}/reports")
    before = {r["report"]: r["count"] for r in table.groupBy("report").count().collect()}
    one = jobs.top_50_pages_by_requests(spark, data, site=SITE, timeframe="daily", as_of="2024-01-08", warehouse=fresh_warehouse)
    assert [(r["uri"], r["num_requests"]) for r in one.collect()] == [("/7", 1)]
    after = spark.read.parquet(f"{fresh_warehouse}/reports").groupBy("report").count().collect()
    assert len(before) == 7 and {r["report"]: r["count"] for r in after} == before
