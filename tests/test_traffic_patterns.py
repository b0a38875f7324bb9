"""Twice-logged requests, subtotals, level shifts, line templates, visit sources and page paths, against plain versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.operators import page_paths
from logtally.operators.levels import divide, level_shifts
from logtally.operators.line_templates import malformed_line_templates
from logtally.operators.ordering import numbered
from logtally.operators.page_paths import frequent_paths
from logtally.operators.rollup import traffic_rollup
from logtally.operators.seen_twice import requests_seen_twice
from logtally.operators.sites import Site
from tests.conftest import normalize

SITES = [Site("a", "a[.]test", "*", 35, True), Site("b", "b[.]test", "*", 35, True)]
SCHEMA = "site string, log_date date, source_host string, delivery_id bigint, line_no int, remote_addr string, method string, uri string, status int, referrer string, user_agent string, ts timestamp, bytes bigint"


@pytest.fixture(scope="module")
def rows():
    draw, start = random.Random(7), dt.datetime(2024, 1, 7, 23, 58)
    found = []
    for k in range(900):
        ts = start + dt.timedelta(seconds=draw.randrange(240)) if draw.random() < 0.97 else None
        found.append((
            draw.choice("ab"), (ts or start).date(), f"web{draw.randrange(3)}", k % 40, k, draw.choice(["192.0.2.1", "::ffff:192.0.2.1", "host.test", None]),
            draw.choice(["GET", "POST"]), draw.choice(["/", "/x"]), draw.choice([99, 200, 301, 404, 599, 600, None]), None, draw.choice(["ua", None]), ts, draw.choice([None, 4]),
        ))
    return found


def client(addr):
    return addr and addr.removeprefix("::ffff:")


def test_twice_logged_requests_match_all_pairs(spark, rows):
    want = []
    for r in rows:
        near = [
            (int(abs((o[11] - r[11]).total_seconds())), o[3], o[4], o[2]) for o in rows
            if r[11] and o[11] and o[2] != r[2] and (o[0], client(o[5]), o[6], o[7], o[10]) == (r[0], client(r[5]), r[6], r[7], r[10]) and abs((o[11] - r[11]).total_seconds()) <= 2
        ]
        if near:
            gap, delivery, line, host = min(near)
            want.append((r[0], r[1], r[2], r[3], r[4], r[11], host, delivery, line, gap))
    assert len({w[1] for w in want}) == 2
    assert normalize(requests_seen_twice(spark.createDataFrame(rows, SCHEMA)).collect()) == normalize(want)


def test_every_subtotal_equals_its_own_count(spark, rows):
    servers = spark.createDataFrame([("web0", "x", "east"), ("web1", "x", "west")], "source_host string, log_format string, datacenter string")
    centre, names = {"web0": "east", "web1": "west"}, ("site", "datacenter", "method", "status_class")
    groups = defaultdict(list)
    for r in rows:
        values = (r[0], centre.get(r[2]), r[6], f"{r[8] // 100}xx" if r[8] and 100 <= r[8] <= 599 else None)
        for n in range(5):
            for subset in combinations(range(4), n):
                groups[",".join(names[k] for k in subset), *(values[k] if k in subset else None for k in range(4))].append(r)
    want = []
    for key, found in groups.items():
        sizes = [r[12] for r in found if r[12] is not None]
        want.append((*key, sum(r[5] is not None for r in found), sum(sizes) if sizes else None, len({client(r[5]) for r in found} - {None})))
    assert normalize(traffic_rollup(spark.createDataFrame(rows, SCHEMA), servers).collect()) == normalize(want)


def cost(values, starts):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + len(parts) * 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))


def test_no_division_is_cheaper():
    draw = np.random.default_rng(3)
    for n in (7, 13, 14, 20, 30):
        values = np.log1p(draw.integers(1, 40, n) * draw.choice([1, 9], n))
        best = min(cost(values, [0, *s]) for k in range(n // 7) for s in combinations(range(7, n - 6), k) if all(b - a >= 7 for a, b in zip((0, *s), s)))
        assert cost(values, divide(values)) == pytest.approx(best, rel=1e-9)


def test_planted_shifts_are_found_to_the_day(spark):
    first = dt.date(2023, 11, 1)
    draw = random.Random(5)
    levels = [100] * 30 + [400] * 20 + [0] * 10 + [90] * 25
    rows = [("moved", first + dt.timedelta(days=k), n + draw.randrange(n // 10 + 1)) for k, n in enumerate(levels) if n]
    rows += [("steady", first + dt.timedelta(days=k), 100 + draw.randrange(10)) for k in range(80)] + [("flat", first + dt.timedelta(days=k), 5) for k in range(40)] + [("new", first, 3)]
    got = defaultdict(list)
    for r in level_shifts(spark.createDataFrame(rows, "site string, log_date date, num_requests bigint")).orderBy("site", "first_day").collect():
        got[r.site].append(((r.first_day - first).days, (r.last_day - first).days, r.change and round(r.change)))
    assert got == {"moved": [(0, 29, None), (30, 49, 4), (50, 59, 0.0), (60, 84, None)], "steady": [(0, 79, None)], "flat": [(0, 39, None)], "new": [(0, 0, None)]}


def test_planted_defects_give_one_template_each(spark):
    draw = random.Random(9)

    def line(request='"GET /{n} HTTP/1.1"', agent='"Some/{n}.0 (X; y)"', addr="192.0.2.{n}"):
        n = draw.randrange(200)
        return f'www.{n}.test {addr} - - [06/Jan/2024:10:00:{n % 60:02d} +0000] {request} 200 {n} "http://x.test/{n}" {agent} {n}'.replace("{n}", str(n))

    planted = {"no protocol": lambda: line(request='"GET /{n}"'), "no agent": lambda: line(agent='""'), "quotes": lambda: line(agent='"a \\"{n}\\" b"'), "one address": lambda: line(addr='10.0.0.{n} "198.51.100.{n}"')}
    rows = [(f"web{k % 3}", dt.date(2024, 1, 6), make()) for make in planted.values() for k in range(50)]
    servers = spark.createDataFrame([(f"web{k}", "vhost") for k in range(3)], "source_host string, log_format string")
    schema = "source_host string, log_date date, line string"
    got = malformed_line_templates(spark.createDataFrame(rows, schema), servers).collect()
    assert sorted((r.log_format, r.num_lines, r.num_servers) for r in got) == [("vhost", 50, 3)] * 4
    # Lines cut off anywhere, junk and lines of unknown servers all stay counted, under few templates.
    whole = line()
    odd = rows + [("web0", dt.date(2024, 1, 6), whole[: draw.randrange(len(whole))]) for _ in range(60)] + [("new", dt.date(2024, 1, 7), text) for text in ("", "\x00\x01", "a b c")]
    mixed = malformed_line_templates(spark.createDataFrame(odd, schema), servers).collect()
    assert sum(r.num_lines for r in mixed) == len(odd) and len(mixed) < 25


def visits_of(rows):
    """Each visitor's requests with a time, split where 30 minutes pass."""
    seen = defaultdict(list)
    for site, addr, agent, ts, uri, referrer, size in rows:
        if ts:
            seen[site, client(addr), agent].append((ts, uri, referrer, size))
    for who, found in seen.items():
        visits = []
        for r in sorted(found, key=lambda r: r[:2]):
            if not visits or r[0] - visits[-1][-1][0] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(r)
        for v in visits:
            yield who, v


@pytest.fixture(scope="module")
def walks():
    draw, start = random.Random(4), dt.datetime(2024, 1, 7, 12)
    referrers = [None, "-", "http://a.test/x", "https://Search.TEST?q", "ftp://b.test#", "odd text", "http://Search.test/é"]
    found = []
    for k in range(1500):
        ts = start + dt.timedelta(minutes=7 * draw.randrange(80)) if k % 50 else None
        found.append((draw.choice("ab"), draw.choice(["192.0.2.1", "::ffff:192.0.2.1", *(f"h{n}" for n in range(30))]), draw.choice(["ua", None]), ts, draw.choice(["/", "/x", "/y?1", "/s.css"]), draw.choice(referrers), draw.choice([None, 3])))
    # Nine visitors who walk the same long way, one of them twice.
    for k in range(10):
        found += [("a", f"192.0.2.{10 + k % 9}", "ua", start + dt.timedelta(days=2 + k, minutes=m), f"/{page}", None, 1) for m, page in enumerate("abcabcd")]
    return found


WALKS = "site string, remote_addr string, user_agent string, ts timestamp, uri string, referrer string, bytes bigint"


def test_frequent_paths_match_a_count_of_all_paths(spark, walks):
    visitors, visits, walkers = defaultdict(set), defaultdict(set), defaultdict(set)
    for number, (who, visit) in enumerate(visits_of(walks)):
        pages = [r[1] for r in visit if not r[1].endswith(".css")]
        if len(pages) > 1:
            walkers[who[0]].add(who)
        for size in range(2, len(pages) + 1):
            for at in range(len(pages) - size + 1):
                visitors[who[0], tuple(pages[at : at + size])].add(who)
                visits[who[0], tuple(pages[at : at + size])].add(number)
    want = {(site, path, len(found), len(visits[site, path])) for (site, path), found in visitors.items() if len(found) >= 5 and 100 * len(found) >= len(walkers[site])}
    got = frequent_paths(spark.createDataFrame(walks, WALKS)).collect()
    assert {(r.site, tuple(r.pages), r.num_visitors, r.num_visits) for r in got} == want and len(got) == len(want)
    assert max(len(path) for _, path, *_ in want) == 7
    assert frequent_paths(spark.createDataFrame([], WALKS)).count() == 0


def test_pages_of_visits_are_put_in_order_once(spark, walks, monkeypatch):
    ordered = spark.sparkContext.accumulator(0)

    def count(uri):
        ordered.add(1)
        return uri

    counted = F.udf(count, "string").asNondeterministic()
    monkeypatch.setattr(page_paths, "numbered", lambda *given: numbered(*given).withColumn("uri", counted("uri")))
    assert frequent_paths(spark.createDataFrame(walks, WALKS)).count() > 0
    assert 0 < ordered.value <= len(walks)


def test_rows_are_numbered_across_tasks(spark):
    rows = [(k % 7 // 5, k * 37 % 1000) for k in range(1000)]
    got = numbered(spark.createDataFrame(rows, "g int, v int").repartition(5), ("g",), ("v",)).collect()
    for g in (0, 1):
        own = sorted((r.place, r.v) for r in got if r.g == g)
        assert [p for p, _ in own] == list(range(len(own))) and [v for _, v in own] == sorted(v for _, v in own)


def test_requests_of_a_single_server_are_set_aside_first(spark, rows):
    """Only requests that reached two servers are offered to the seconds around them."""
    plan = requests_seen_twice(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Generate explode") :]
