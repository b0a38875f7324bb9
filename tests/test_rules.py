"""Calendar rules, globs, reruns, retention, ties and TSV round trips."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from logtally.functions.globs import glob_to_regex
from logtally.operators.periods import resolve_period
from logtally.operators.sites import validate_site_profiles
from logtally.plans import jobs
from logtally.plans.context import job_context
from logtally.plans.maintenance import expire
from logtally.plans.storage import mark_table
from logtally.schema import REQUESTS_SCHEMA
from logtally.sources.tsv import read_requests_tsv, write_requests_tsv
from tests.fixtures import delivery, lines_of, write_dataset


@pytest.mark.parametrize(
    "timeframe, as_of, first, last, label",
    [
        ("daily", "2024-03-01", "2024-02-29", "2024-02-29", "2024_02_29"),
        ("weekly", "2024-01-14", "2024-01-07", "2024-01-13", "week-2024_01_07"),
        ("weekly", "2024-01-15", "2024-01-14", "2024-01-20", "week-2024_01_14"),
        ("weekly", "2024-01-03", "2023-12-31", "2024-01-06", "week-2023_12_31"),
        ("monthly", "2024-01-31", "2023-12-01", "2023-12-31", "month-2023_12"),
        ("monthly", "2024-03-31", "2024-02-01", "2024-02-29", "month-2024_02"),
    ],
)
def test_periods(timeframe, as_of, first, last, label):
    p = resolve_period(timeframe, as_of)
    assert (p.start.isoformat(), (p.end - dt.timedelta(days=1)).isoformat(), p.label) == (first, last, label)


def test_unknown_timeframe():
    with pytest.raises(ValueError):
        resolve_period("yearly", "2024-01-01")


@pytest.mark.parametrize(
    "glob, yes, no",
    [
        ("web?.dc-east.test", ["web1.dc-east.test"], ["web10.dc-east.test", "webX.dc-eastXtest"]),
        ("{web?.dc-east,edge?.cdn-a}.test", ["web2.dc-east.test", "edge3.cdn-a.test"], ["edge1.cdn-b.test"]),
        ("web?.dc-*.test", ["web1.dc-west.test", "web1.dc-.test"], ["web1.dc-west.test.x"]),
        ("host[12]", ["host1", "host2"], ["host3"]),
        ("host[!12]", ["host3"], ["host1"]),
    ],
)
def test_globs(glob, yes, no):
    rx = re.compile(glob_to_regex(glob))
    assert all(rx.fullmatch(h) for h in yes)
    assert not any(rx.fullmatch(h) for h in no)


LINE = 'www.example.com 192.0.2.{n} - - [06/Jan/2024:10:00:00 +0000] "GET /{p} HTTP/1.1" 200 1 "-" "ua/1" 1'
DAY = dt.date(2024, 1, 6)
OTHER = dt.date(2024, 1, 5)


def test_rerun_replaces_only_that_day(spark, fresh_warehouse):
    both = write_dataset(
        spark,
        [delivery(1, "web1", DAY), delivery(2, "web2", DAY), delivery(3, "web1", OTHER)],
        lines_of(1, "web1", DAY, [LINE.format(n=1, p="a")])
        + lines_of(2, "web2", DAY, [LINE.format(n=2, p="b")])
        + lines_of(3, "web1", OTHER, [LINE.format(n=3, p="c")]),
    )
    one = write_dataset(
        spark,
        [delivery(1, "web1", DAY)],
        lines_of(1, "web1", DAY, [LINE.format(n=1, p="a")]),
    )
    none = write_dataset(spark, [delivery(1, "web1", DAY)], lines_of(1, "web1", DAY, ["junk"]))
    site = "www.example.com"
    jobs.import_site_day(spark, both, site=site, day=OTHER, warehouse=fresh_warehouse)
    assert jobs.import_site_day(spark, both, site=site, day=DAY, warehouse=fresh_warehouse).count() == 2
    got = jobs.import_site_day(spark, one, site=site, day=DAY, warehouse=fresh_warehouse)
    assert [r["source_host"] for r in got.collect()] == ["web1"]
    assert jobs.import_site_day(spark, none, site=site, day=DAY, warehouse=fresh_warehouse).count() == 0
    table = spark.read.schema(REQUESTS_SCHEMA).parquet(fresh_warehouse + "/requests")
    assert table.where(F.col("log_date") == OTHER).count() == 1


def test_same_line_on_two_servers_counts_twice(spark):
    text = LINE.format(n=1, p="a")
    data = write_dataset(
        spark,
        [delivery(1, "web1", DAY), delivery(2, "web2", DAY)],
        lines_of(1, "web1", DAY, [text]) + lines_of(2, "web2", DAY, [text]),
    )
    got = jobs.top_50_pages_by_requests(spark, data, site="www.example.com", timeframe="daily", as_of=DAY + dt.timedelta(days=1))
    assert [(r["uri"], r["num_requests"]) for r in got.collect()] == [("/a", 2)]


def test_later_copy_of_a_file_wins(spark):
    cut = LINE.format(n=1, p="a")[:40]
    data = write_dataset(
        spark,
        [
            delivery(7, "web1", DAY, arrived=dt.datetime(2024, 1, 7, 1)),
            delivery(5, "web1", DAY, arrived=dt.datetime(2024, 1, 9, 1)),
        ],
        lines_of(7, "web1", DAY, [LINE.format(n=1, p="a"), cut])
        + lines_of(5, "web1", DAY, [LINE.format(n=1, p="a"), LINE.format(n=2, p="b")]),
    )
    latest = jobs.latest_file_deliveries(spark, data).collect()
    assert [(r["delivery_id"], r["copies"]) for r in latest] == [(5, 2)]
    got = jobs.import_site_day(spark, data, site="www.example.com", day=DAY)
    assert sorted(r["uri"] for r in got.collect()) == ["/a", "/b"]


def test_ties_cut_at_fifty(spark):
    texts = [LINE.format(n=1, p=f"p{i:02d}") for i in range(60)]
    data = write_dataset(spark, [delivery(1, "web1", DAY)], lines_of(1, "web1", DAY, texts))
    as_of = DAY + dt.timedelta(days=1)
    top = jobs.top_50_pages_by_requests(spark, data, site="www.example.com", timeframe="daily", as_of=as_of)
    assert [r["uri"] for r in top.collect()] == [f"/p{i:02d}" for i in range(50)]
    series = jobs.top_25_series(spark, data, site="www.example.com", timeframe="daily", as_of=as_of)
    pages = series.where("report = 'top_50_pages_by_requests'").orderBy("position").collect()
    assert [r["label"] for r in pages][-1] == "/p24" and len(pages) == 25


def test_retention_expires_before_cutoff(spark, fresh_warehouse):
    data = write_dataset(spark, [], [])
    ctx = job_context(spark, data)
    root = fresh_warehouse + "/requests"
    rows = [("www.example.com", d, "1.2.3.4") for d in (dt.date(2024, 1, 10), dt.date(2024, 1, 11))]
    rows.append(("broken", dt.date(2023, 1, 1), "1.2.3.4"))
    df = spark.createDataFrame(rows, "site string, log_date date, remote_addr string")
    for f in REQUESTS_SCHEMA.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    df.select(*[f.name for f in REQUESTS_SCHEMA.fields]).write.partitionBy("site", "log_date").parquet(root)
    os.makedirs(os.path.join(root, "site=www.example.com", "log_date=notes"))
    mark_table(spark, root)
    as_of = dt.date(2024, 2, 15)
    assert expire(ctx, root, as_of, dry_run=True) == [("www.example.com", dt.date(2024, 1, 10), 1)]
    assert os.path.isdir(os.path.join(root, "site=www.example.com", "log_date=2024-01-10"))
    assert expire(ctx, root, as_of) == [("www.example.com", dt.date(2024, 1, 10), 1)]
    left = sorted(os.listdir(os.path.join(root, "site=www.example.com")))
    assert left == ["log_date=2024-01-11", "log_date=notes"]
    assert os.path.isdir(os.path.join(root, "site=broken", "log_date=2023-01-01"))


def test_tsv_round_trip_keeps_text(spark, fresh_warehouse):
    # Made-up requests with awkward text.
    rows = [
        (' "q" ', "GET", "/a\\b c", 200, "", "ua\tx", 5, dt.datetime(2024, 1, 6, 10, 0, 0, 123000), 7),
        (None, "POST", "/é", None, "-", "ua", None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "remote_addr string, method string, uri string, status int, referrer string, user_agent string, "
        "time_taken bigint, ts timestamp, bytes bigint",
    )
    path = fresh_warehouse + "/tsv"
    write_requests_tsv(df, path)
    back = sorted(read_requests_tsv(spark, path).collect(), key=lambda r: r["method"])
    assert tuple(back[0]) == (' "q" ', "GET", "/a\\b c", 200, None, "ua x", 5, dt.datetime(2024, 1, 6, 10, 0, 0, 123000), 7)
    assert tuple(back[1]) == (None, "POST", "/é", None, "-", "ua", None, None, None)


def test_archive_null_client_adds_bytes_not_requests(spark):
    archive = [
        ("www.example.com", DAY, "part-m-00000", 1, "\tGET\t/x\t200\t-\tua\t100\t2024-01-06T10:00:00.000Z\t40"),
        ("www.example.com", DAY, "part-m-00000", 2, "1.2.3.4\tGET\t/y\tabc\t\tua\t12e3\tnot-a-time\t9"),
    ]
    data = write_dataset(spark, [], [], archive=archive)
    scanned = {r["line_no"]: r for r in jobs.scan_requests_tsv(spark, data).collect()}
    assert scanned[2]["status"] is None and scanned[2]["time_taken"] is None and scanned[2]["ts"] is None
    assert scanned[2]["referrer"] is None
    long = jobs.history_multi_site_reports(spark, data, timeframe="daily", as_of="2024-01-07")
    pages = {(r["report"], r["label"]): r for r in long.collect()}
    assert pages[("top_50_pages_by_bytes", "/x")]["num_bytes"] == 40
    assert pages[("top_50_pages_by_requests", "/x")]["num_requests"] == 0
    assert pages[("top_50_pages_by_timetaken", "/x")]["avg_time"] is None


def test_every_site_profile_is_checked_even_with_nulls(spark):
    rows = [("a", r"a\.test", "web*", None), ("b", "(", "*", 7), ("c", None, None, 3), (None, "x", "*", 1)]
    profiles = spark.createDataFrame(rows, "site string, pattern string, host_glob string, retention_days int")
    found = {tuple(r) for r in validate_site_profiles(spark, profiles).collect()}
    assert found == {("a", True, "web*", 35), ("b", False, "*", 7), ("c", False, None, 3), (None, True, "*", 1)}
