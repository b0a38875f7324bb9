"""Hand-computed reports over made-up log lines, and the parsing rules they rest on."""

from __future__ import annotations

import datetime as dt

import pytest

from logtally.plans import jobs
from tests.fixtures import golden_dataset

DAY = dt.date(2024, 1, 6)
AS_OF = dt.date(2024, 1, 7)
SITE = "www.example.com"


@pytest.fixture(scope="module")
def golden(spark):
    return golden_dataset(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def report(spark, golden, name):
    return getattr(jobs, name)(spark, golden, site=SITE, timeframe="daily", as_of=AS_OF)


def test_web1_lines_parse_by_grammar(spark, golden):
    parsed = jobs.parse_access_log(spark, golden).orderBy("line_no")
    assert [r["line_no"] for r in parsed.collect()] == list(range(1, 10))
    first = parsed.first()
    assert (first["server_name"], first["time_text"], first["protocol"], first["taken_text"]) == (
        "www.example.com",
        "06/Jan/2024:10:00:00 +0000",
        "HTTP/1.1",
        "100",
    )
    big = parsed.where("line_no = 6").first()
    assert big["uri"] == "/big file"


def test_forwarded_needs_exactly_two_addresses(spark, golden):
    parsed = jobs.parse_forwarded_log(spark, golden).collect()
    assert [(r["line_no"], r["remote_addr"]) for r in parsed] == [(1, "198.51.100.7")]


def test_malformed_plus_parsed_is_everything(spark, golden):
    bad = jobs.quarantine_malformed_lines(spark, golden, warehouse=None)
    assert sorted(rows(bad.where("delivery_id = 1"), "line_no")) == [(10,), (11,), (12,), (13,)]
    assert bad.where("delivery_id = 2").count() == 3


def test_typed_import(spark, golden):
    got = jobs.import_site_day(spark, golden, site=SITE, day=DAY).where("source_host = 'web1'").orderBy("line_no")
    r = {x["line_no"]: x for x in got.collect()}
    assert sorted(r) == [1, 2, 3, 4, 5, 6, 7]
    assert r[2]["bytes"] == 0 and r[2]["status"] == 304
    assert r[3]["ts"] == dt.datetime(2024, 1, 7, 6, 30)
    assert r[4]["referrer"] is None and r[4]["time_taken"] is None
    assert r[6]["bytes"] == 3000000000
    assert r[7]["ts"] is None and r[7]["status"] is None and r[7]["time_taken"] is None


def test_hourly(spark, golden):
    # The proxied line from edge1 is www.example.com's too: one more request at 10:00.
    got = sorted(rows(report(spark, golden, "total_requests_bytes_per_hour"), "hour", "num_requests", "num_bytes"),
                 key=lambda t: (t[0] is not None, t[0] or ""))
    assert got == [(None, 1, 5), ("06", 1, 50), ("10", 3, 101), ("11", 3, 3000000030)]


def test_top_ips(spark, golden):
    by_req = rows(report(spark, golden, "top_50_ips_by_requests"), "ip", "num_requests", "num_bytes")
    assert by_req == [
        ("192.0.2.1", 3, 150), ("192.0.2.2", 2, 3000000010), (None, 2, 25), ("198.51.100.7", 1, 1)
    ]
    by_bytes = rows(report(spark, golden, "top_50_ips_by_bytes"), "ip", "num_requests", "num_bytes")
    assert by_bytes == [
        ("192.0.2.2", 2, 3000000010), ("192.0.2.1", 3, 150), (None, 2, 25), ("198.51.100.7", 1, 1)
    ]


def test_external_referrers(spark, golden):
    got = rows(report(spark, golden, "top_50_external_referrers"), "referrer", "num_requests")
    assert got == [("-", 3), ("http://example.com/", 1), ("http://search.test/?q=1", 1)]


def test_pages(spark, golden):
    assert rows(report(spark, golden, "top_50_pages_by_requests"), "uri", "num_requests") == [
        ("/a", 5), ("/a?x=1", 1), ("/big file", 1), ("/c", 1)
    ]
    assert rows(report(spark, golden, "top_50_pages_by_bytes"), "uri", "num_bytes") == [
        ("/big file", 3000000000), ("/a", 161), ("/a?x=1", 20), ("/c", 5)
    ]
    assert rows(report(spark, golden, "top_50_pages_by_timetaken"), "uri", "avg_time") == [
        ("/big file", 9000), ("/a", 120), ("/a?x=1", 7), ("/c", None)
    ]


def test_dense_hours(spark, golden):
    got = jobs.hourly_traffic_dense(spark, golden, site=SITE, timeframe="daily", as_of=AS_OF).collect()
    assert [r["hour"] for r in got] == [f"{h:02d}" for h in range(24)]
    assert sum(1 for r in got if r["num_requests"] == 0) == 21


def test_invalid_site_fails_import(spark, golden):
    with pytest.raises(ValueError):
        jobs.import_site_day(spark, golden, site="broken", day=DAY)


def test_unknown_timeframe_rejected_first(spark, golden):
    with pytest.raises(ValueError):
        jobs.site_report_run(spark, golden, site=SITE, timeframe="hourly", as_of=AS_OF)


def test_published_file_reads_back_as_the_report(spark, golden, fresh_warehouse):
    lines = jobs.publish_report_tsv(
        spark, golden, site=SITE, timeframe="daily", as_of=AS_OF, report="top_50_pages_by_timetaken",
        warehouse=fresh_warehouse,
    ).collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [
        (1, "/big file\t9000"), (2, "/a\t120"), (3, "/a?x=1\t7"), (4, "/c\t")
    ]
    hourly = jobs.publish_report_tsv(
        spark, golden, site=SITE, timeframe="daily", as_of=AS_OF, report="total_requests_bytes_per_hour",
        warehouse=fresh_warehouse,
    ).collect()
    assert [r["line"] for r in hourly] == ["06\t1\t50", "10\t3\t101", "11\t3\t3000000030", "\t1\t5"]
