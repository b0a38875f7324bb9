"""Visits, broken links, page changes, file coverage, rebuilt reports and erasure, against plain versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logtally.operators.coverage import site_day_coverage
from logtally.operators.pages import broken_links, page_changes
from logtally.operators.sites import Site
from logtally.plans import jobs, store
from logtally.plans.context import job_context
from logtally.plans.maintenance import write_history_table
from logtally.plans.publish import read_published_reports
from logtally.plans.rebuild import erase_clients, rebuild_reports
from tests.conftest import normalize
from tests.fixtures import delivery, lines_of, write_dataset

SITE = Site("www.example.com", "www.example.com", "web?", 35, True)
SCHEMA = "site string, log_date date, remote_addr string, user_agent string, uri string, referrer string, status int, time_taken bigint, ts timestamp, bytes bigint"


@pytest.fixture(scope="module")
def rows():
    rng, start = random.Random(5), dt.datetime(2024, 1, 30)
    found = []
    for _ in range(600):
        ts = start + dt.timedelta(minutes=15 * rng.randrange(400)) if rng.random() < 0.95 else None
        found.append((
            SITE.name, (ts or start).date(), rng.choice(["192.0.2.1", "::ffff:192.0.2.1", "2001:db8::1", None]), rng.choice(["ua/1", None]),
            rng.choice("/a /b /c".split()), rng.choice([None, "-", "http://www.example.com/x", "http://other.test/"]),
            rng.choice([200, 301, 404, 410, 500, None]), rng.choice([None, 5, 8]), ts, rng.choice([None, 10]),
        ))
    return found


def test_broken_links_match_a_plain_count(spark, rows):
    failed, worked = defaultdict(list), defaultdict(list)
    for site, _, _, _, uri, referrer, status, _, ts, _ in rows:
        if status in (404, 410) and referrer not in (None, "-"):
            failed[site, uri, referrer].append(ts)
        if status in (200, 301) and ts:
            worked[uri].append(ts)
    want = [(*key, "www.example.com" in key[2], len(at), max(filter(None, at)), max(worked[key[1]])) for key, at in failed.items()]
    assert normalize(broken_links(spark.createDataFrame(rows, SCHEMA), [SITE]).collect()) == normalize(want)


def test_page_changes_list_new_and_vanished_pages(spark):
    day, before = dt.date(2024, 2, 2), dt.date(2024, 2, 1)

    def row(date, uri, addr="192.0.2.1", taken=None, size=None):
        return (SITE.name, date, addr, None, uri, None, 200, taken, None, size)

    made = [row(day, "/new", taken=5, size=1), row(day, "/new", taken=6), row(before, "/gone", size=7), row(before, None), row(day, None, addr=None, taken=3)]
    got = page_changes(spark.createDataFrame(made, SCHEMA), day, "2024_02_02")
    assert normalize(got.collect()) == normalize([
        (SITE.name, "2024_02_02", "/new", 2, 0, 1, None, 5, None),
        (SITE.name, "2024_02_02", "/gone", 0, 1, None, 7, None, None),
        (SITE.name, "2024_02_02", None, 0, 1, None, None, None, None),
    ])


def test_coverage_names_silent_servers_and_counts_late_files(spark):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    late = dt.datetime(2024, 1, 3, 0, 0)
    files = [delivery(1, "web1", first), delivery(2, "web2", first, arrived=late), delivery(3, "web2", first, arrived=late), delivery(4, "edge1", last)]
    table = spark.createDataFrame(files, "delivery_id long, source_host string, log_date date, file_name string, arrived_at timestamp")
    requests = spark.createDataFrame([(SITE.name, first)] * 3, "site string, log_date date")
    got = site_day_coverage(table, requests, [SITE], {"web1": "x", "web2": "x", "edge1": "x"}, first, last).orderBy("log_date").collect()
    assert [tuple(r)[2:] for r in got] == [(2, [], 2, 1, 3), (2, ["web1", "web2"], 0, 0, 0), (2, ["web1", "web2"], 0, 0, 0)]


def _line(day: dt.date, addr: str, uri: str) -> str:
    return f'www.example.com {addr} - - [{day.strftime("%d/%b/%Y")}:10:00:00 +0000] "GET {uri} HTTP/1.1" 200 100 "http://other.test/" "ua/1" 100'


@pytest.fixture(scope="module")
def dataset(spark):
    """Three days in two weeks and two months."""
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 5)]
    lines = [lines_of(k, "web1", day, [_line(day, f"192.0.2.{k + j % 2}", f"/p{j}") for j in range(5)]) for k, day in enumerate(days, 1)]
    return write_dataset(spark, [delivery(k, "web1", day) for k, day in enumerate(days, 1)], sum(lines, []))


def test_rebuilt_reports_equal_those_of_each_period_and_follow_an_erasure(spark, dataset, fresh_warehouse):
    ctx = job_context(spark, dataset)
    requests, reports = store.requests_root(ctx, fresh_warehouse), store.reports_root(ctx, fresh_warehouse)
    write_history_table(ctx, jobs.union_request_history(spark, dataset), requests)
    built = rebuild_reports(ctx, requests, reports)
    assert {tuple(r) for r in built.select("timeframe", "period").distinct().collect()} == {
        ("daily", "2024_01_31"), ("daily", "2024_02_01"), ("daily", "2024_02_05"),
        ("weekly", "week-2024_01_28"), ("weekly", "week-2024_02_04"), ("monthly", "month-2024_01"), ("monthly", "month-2024_02"),
    }
    for timeframe, as_of in (("daily", "2024-02-02"), ("weekly", "2024-02-02"), ("monthly", "2024-03-01")):
        want = jobs.history_multi_site_reports(spark, dataset, timeframe, as_of)
        period = want.first()["period"]
        assert normalize(built.where(F.col("period") == period).drop("timeframe").collect()) == normalize(want.collect())

    def erase():
        return normalize(erase_clients(ctx, ["192.0.2.1", "192.0.2.3", "192.0.2.4"], requests, reports).collect())

    # The last day loses all of its requests.
    assert erase() == normalize([(SITE.name, dt.date(2024, 1, 31), 3, 2), (SITE.name, dt.date(2024, 2, 1), 2, 3), (SITE.name, dt.date(2024, 2, 5), 5, 0)])
    left = store.read_reports(ctx, reports).where("report = 'top_50_ips_by_requests'")
    assert {tuple(r) for r in left.select("period", "label", "num_requests").collect()} == {
        ("2024_01_31", "192.0.2.2", 2), ("2024_02_01", "192.0.2.2", 3),
        ("week-2024_01_28", "192.0.2.2", 5), ("month-2024_01", "192.0.2.2", 2), ("month-2024_02", "192.0.2.2", 3),
    }
    assert erase() == []


def test_log_files_give_the_requests_of_their_lines(spark, dataset, fresh_warehouse, tmp_path):
    (tmp_path / "web1").mkdir()
    for name, day in (("access_log_2024_01_31.1.gz", dt.date(2024, 1, 31)), ("access_log_2024_02_09.1.gz", dt.date(2024, 2, 9)), ("notes.gz", dt.date(2024, 1, 31))):
        with gzip.open(tmp_path / "web1" / name, "wt", newline="") as file:
            # A carriage return is text: the second line is one malformed line, not two.
            file.write(_line(day, "192.0.2.9", "/a") + "\nx\r" + _line(day, "192.0.2.9", "/b") + "\n")
    got = jobs.import_log_files(spark, dataset, str(tmp_path), warehouse=fresh_warehouse).collect()
    assert [(r.site, r.log_date, r.source_host, r.file_name, r.uri, r.bytes) for r in got] == [
        (SITE.name, dt.date(2024, 1, 31), "web1", "access_log_2024_01_31.1.gz", "/a", 100)
    ]
    assert jobs.import_log_files(spark, dataset, str(tmp_path / "none"), warehouse=fresh_warehouse).count() == 0


def test_published_files_read_back_as_the_reports(spark, dataset, fresh_warehouse):
    jobs.backfill_import(spark, dataset, warehouse=fresh_warehouse)
    jobs.weekly_report_run(spark, dataset, as_of="2024-02-02", warehouse=fresh_warehouse)
    path = store.published_root(job_context(spark, dataset), fresh_warehouse) + "/weekly/week-2024_01_28"
    want = jobs.multi_site_reports(spark, dataset, "weekly", "2024-02-02")
    assert normalize(read_published_reports(spark, path, "week-2024_01_28").collect()) == normalize(want.collect())


def test_skipped_sites_are_listed_with_their_reason(spark, fresh_warehouse):
    day = dt.date(2024, 1, 31)
    sites = [(SITE.name, SITE.pattern, "web?", None), ("a", "a(", "{web", None), ("b", "b", "{web", None)]
    data = write_dataset(spark, [delivery(1, "web1", day)], lines_of(1, "web1", day, [_line(day, "192.0.2.1", "/")]), sites=sites)
    for _ in range(2):
        got = jobs.import_all_sites_day_report(spark, data, warehouse=fresh_warehouse)
        assert normalize(got.collect()) == [("a", day, "pattern", "a(", "{web", None), ("b", day, "host_glob", "b", "{web", None)]
    assert store.read_requests(job_context(spark, data), store.requests_root(job_context(spark, data), fresh_warehouse)).count() == 1
