"""Distinct, returning and busy clients, and kinds of pages, against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logtally.operators.clients import busy_networks, returning_visitors
from logtally.operators.page_templates import template_traffic
from logtally.plans import jobs, store
from logtally.plans.client_summaries import update_client_sketches
from logtally.plans.context import job_context
from tests.conftest import normalize
from tests.fixtures import write_dataset

SITE = "www.example.com"


def sunday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


@pytest.fixture
def stored(spark, fresh_warehouse):
    """A dataset without deliveries, whose request table the tests fill themselves."""
    ctx = job_context(spark, write_dataset(spark, [], []))
    return ctx, store.requests_root(ctx, fresh_warehouse), fresh_warehouse


def write_days(spark, root, clients: dict[tuple[str, dt.date], list]) -> None:
    rows = [(site, day, addr) for (site, day), found in clients.items() for addr in found]
    store.write_requests(spark.createDataFrame(rows, "site string, log_date date, remote_addr string"), root, list(clients))


def test_clients_of_any_period_come_from_daily_summaries(spark, stored):
    ctx, root, warehouse = stored
    days = [dt.date(2024, 1, 27) + dt.timedelta(days=k) for k in range(9)]
    made = {(SITE, day): [f"10.0.{(k * 900 + n) // 250}.{(k * 900 + n) % 250}" for n in range(2500)] * 2 for k, day in enumerate(days)}
    made["few", days[0]], made["few", days[1]] = ["::ffff:192.0.2.1", "192.0.2.1", "192.0.2.2", "-"], [None, "host.test"]
    write_days(spark, root, made)

    def check():
        seen = defaultdict(set)
        for (site, day), found in made.items():
            ips = {m[0] for a in found if a and (m := re.search(r"\d+(\.\d+){3}", a))}
            for span in (("daily", f"{day:%Y_%m_%d}"), ("weekly", f"week-{sunday(day):%Y_%m_%d}"), ("monthly", f"month-{day:%Y_%m}")):
                if found:
                    seen[(site, *span)] |= ips
        got = {(r.site, r.timeframe, r.period): r.est_clients for r in jobs.clients_any_period(spark, ctx.data_dir, warehouse).collect()}
        assert got.keys() == seen.keys()
        assert all(abs(got[k] - len(ips)) <= max(0.03 * len(ips), 2 if len(ips) < 50 else 0) for k, ips in seen.items())

    check()
    sketches = store.client_sketches_root(ctx, warehouse)
    assert update_client_sketches(ctx, root, sketches) == []
    # A day that is imported again replaces its own summaries and no others; one that lost its rows has none.
    made[SITE, days[3]], made["few", days[1]] = ["198.51.100.7"], []
    write_days(spark, root, {key: made[key] for key in ((SITE, days[3]), ("few", days[1]))})
    before = {(r.site, r.log_date): r.written_at for r in spark.read.parquet(sketches).collect()}
    check()
    after = {(r.site, r.log_date): r.written_at for r in spark.read.parquet(sketches).collect()}
    assert {key for key in before if before[key] != after.get(key)} == {(SITE, days[3]), ("few", days[1])}


def test_returning_visitors_match_plain_sets(spark):
    draw, start = random.Random(2), dt.date(2023, 12, 28)
    rows = [(draw.choice("ab"), start + dt.timedelta(days=draw.randrange(40)), draw.choice([None, "-", *(f"192.0.2.{k}" for k in range(60))])) for _ in range(400)]
    rows += [("lone", start, "192.0.2.1"), ("lone", start + dt.timedelta(days=30), None), ("lone", start + dt.timedelta(days=21), "192.0.2.2")] + [("a", start, "::ffff:192.0.2.1")] * 50
    days = defaultdict(set)
    for site, day, addr in rows:
        if addr:
            days[site, addr.removeprefix("::ffff:")].add(day)
    want = []
    for site in {site for site, _ in days}:
        own = {who: found for (s, who), found in days.items() if s == site}
        last = sunday(max(max(found) for found in own.values()))
        for cohort in {sunday(min(found)) for found in own.values()}:
            members = [found for found in own.values() if sunday(min(found)) == cohort]
            for k in range((last - cohort).days // 7 + 1):
                week = cohort + dt.timedelta(days=7 * k)
                active = [n for found in members if (n := sum(sunday(d) == week for d in found))]
                want.append((site, cohort, week, len(members), len(active), sum(active)))
    got = returning_visitors(spark.createDataFrame(rows, "site string, log_date date, remote_addr string"))
    assert normalize(got.collect()) == normalize(want)


def test_busy_networks_match_a_plain_count(spark):
    # A busy address, a busy /24 of quiet ones, a busy /16 and /8 of scattered ones, and addresses that don't count.
    addresses = ["10.1.1.1"] * 30 + [f"10.2.2.{k}" for k in range(200)] + [f"10.3.{k}.1" for k in range(120)] + [f"11.{k}.0.9" for k in range(90)]
    addresses += ["::ffff:010.001.001.001"] * 5 + ["10.1.1.256", "-", None, "999999999999.1.1.1", "2001:db8::1"] + [f"{k}.1.1.1" for k in range(20, 200)] * 8
    left = Counter()
    for addr in addresses:
        octets = [int(o) for o in m[0].split(".")] if addr and (m := re.search(r"\d+(\.\d+){3}", addr)) else [999]
        if max(octets) < 256:
            left[tuple(octets)] += 1
    every, want = Counter(left), []
    total = sum(left.values())
    for size in (4, 3, 2, 1):
        own = Counter()
        for address, n in left.items():
            own[address[:size]] += n
        for net, n in own.items():
            if 100 * n >= total:
                inside = [a for a in every if a[:size] == net]
                want.append(("s", ".".join(map(str, (*net, 0, 0, 0)[:4])) + f"/{8 * size}", n, sum(every[a] for a in inside), len(inside)))
                left = Counter({a: k for a, k in left.items() if a[:size] != net})
    got = busy_networks(spark.createDataFrame([("s", a) for a in addresses], "site string, remote_addr string"))
    assert normalize(got.collect()) == normalize(want) and {w[1].split("/")[1] for w in want} == {"32", "24", "16", "8"}


def plain_templates(uris: set, most: int) -> dict:
    """Every page of a site and its kind, one place after the other over all pages."""
    places = {uri: uri.split("?")[0].split("/") for uri in uris}
    for at in range(2, max(map(len, places.values()))):
        groups = defaultdict(set)
        for parts in places.values():
            if len(parts) > at and parts[at]:
                groups[tuple(parts[:at])].add(parts[at])
        crowded = {beginning for beginning, found in groups.items() if len(found) > most}
        places = {uri: [*parts[:at], "*", *parts[at + 1 :]] if len(parts) > at and parts[at] and tuple(parts[:at]) in crowded else parts for uri, parts in places.items()}
    return {uri: "/".join(parts) for uri, parts in places.items()}


def test_kinds_of_pages_match_a_plain_walk(spark):
    draw = random.Random(8)
    uris = [f"/item/{k}" for k in range(60)] + [f"/item/{k}/reviews/{k % 3}" for k in range(70)] + [f"/few/{k}" for k in range(50)]
    uris += [f"/log/{k % 7}/{k}/{'x' * (k % 2)}" for k in range(400)] + [f"/item/{k}?q=/{k}" for k in range(9)] + ["", "/", "//", "?a/b", "plain", "*", "/item", "/item/", "/item//7", "/item/*", "/" + "a/" * 40]
    uris += [f"/deep/{'a/' * 12}{k}" for k in range(55)]
    rows = [(site, uri, draw.choice([None, "192.0.2.1"]), draw.choice([None, 5])) for site in "ab" for uri in uris for _ in range(draw.randrange(1, 3)) if site == "a" or len(uri) % 2]
    got = template_traffic(spark.createDataFrame(rows, "site string, uri string, remote_addr string, bytes long"))
    want = []
    for site in "ab":
        own = [r for r in rows if r[0] == site]
        kinds = plain_templates({r[1] for r in own}, 50)
        for kind in set(kinds.values()):
            found = [r for r in own if kinds[r[1]] == kind]
            sizes = [r[3] for r in found if r[3] is not None]
            want.append((site, kind, len({r[1] for r in found}), sum(r[2] is not None for r in found), sum(sizes) if sizes else None))
    assert normalize(got.collect()) == normalize(want)
    assert ("a", "/item/*") in {w[:2] for w in want}
    assert template_traffic(got.select("site", F.lit("/").alias("uri"), F.lit("x").alias("remote_addr"), F.lit(1).alias("bytes")).limit(0)).count() == 0
