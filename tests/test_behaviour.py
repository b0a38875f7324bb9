"""Automated clients, links between pages and daily client estimates, against plain counts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from logtally.operators.behaviour import client_behaviour
from logtally.operators.linkrank import link_edges
from logtally.operators.sites import Site

START = dt.datetime(2024, 1, 7, 12)
SCHEMA = "site string, period string, remote_addr string, uri string, user_agent string, referrer string, ts timestamp"


def test_automated_clients_are_told_from_people(spark):
    rows = []

    def add(addr, uris, agent="Some/1.0", referrer="http://a.test/", step=60):
        rows.extend(("a", "p", addr, uri, agent, referrer, START + dt.timedelta(seconds=step * k) if step else None) for k, uri in enumerate(uris))

    add("192.0.2.1", ["/", "/s.css", "/x", "/i.png?1"] * 5)
    add("::ffff:192.0.2.2", [f"/{k}" for k in range(40)], step=1)
    add("192.0.2.3", [f"/{k}" for k in range(120)], referrer=None)
    add("h.test", ["/"], agent="Examplebot/1")
    add("192.0.2.4", ["/robots.txt", "/"], step=None)
    add(None, ["/"])
    got = {r.client: r for r in client_behaviour(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {c: (r.num_requests, r.peak_per_minute, r.robots_hits, r.score, r.is_automated) for c, r in got.items()} == {
        "192.0.2.1": (20, 1, 0, 0, False), "192.0.2.2": (40, 40, 0, 1, True), "192.0.2.3": (120, 1, 0, 1, True), "h.test": (1, 1, 0, 1, True), "192.0.2.4": (2, 0, 1, 1, True),
    }
    assert got["192.0.2.1"].asset_share == 0.5 and got["192.0.2.1"].distinct_pages == 4 and got["192.0.2.3"].no_referrer_share == 1


def test_links_count_only_referrers_of_the_own_site(spark):
    site = Site("a", "(www[.])?a[.]test", "*", 35, True)
    referrers = ["http://a.test/x?q=1", "https://www.a.test/x?q=1", "http://a.test", "http://A.test/x", "http://a.test.b.test/x", "ftp://a.test/x", "-", None, "http://a.test/y"]
    table = spark.createDataFrame([("a", "p", "/y", r) for r in referrers] + [("a", "p", None, "http://a.test/x"), ("b", "p", "/y", "http://a.test/x")], "site string, period string, uri string, referrer string")
    assert {tuple(r) for r in link_edges(table, [site]).collect()} == {("a", "p", "/x?q=1", "/y", 2), ("a", "p", "/y", "/y", 1)}
