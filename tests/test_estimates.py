"""Approximate jobs against exact answers computed by brute force on built rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from logtally.operators.approx import heavy_hitters, sampled_hourly, time_percentiles
from logtally.operators.linkrank import page_rank


def skewed_keys(n: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    keys = []
    for _ in range(n):
        u = rng.random()
        if u < 0.3:
            keys.append("hot")  # one key holds about a third of all rows
        elif u < 0.32:
            keys.append(None)
        else:
            keys.append(f"k{int(rng.paretovariate(1.2)) % 5000}")
    return keys


def test_heavy_hitters_error_and_recall(spark):
    keys = skewed_keys(40_000)
    df = spark.createDataFrame([("s", "p", k) for k in keys], "site string, period string, uri string").repartition(8)
    tracked = 700
    got = heavy_hitters(df, ["site", "period"], "uri", k=50, tracked=tracked).collect()
    true = {}
    for k in keys:
        true[k] = true.get(k, 0) + 1
    n = len(keys)
    assert len(got) == 50
    for r in got:
        assert abs(true[r["uri"]] - r["est"]) <= 3.5 * n / tracked
    ranked = sorted(true.values(), reverse=True)
    fiftieth = ranked[49]
    listed = {r["uri"] for r in got}
    must = {k for k, c in true.items() if c > fiftieth + 7 * n / tracked}
    assert must <= listed


def test_percentiles_are_values_near_the_exact_rank(spark):
    rng = random.Random(5)
    rows = [("s", "p", f"/u{i % 3}", rng.randint(0, 10_000)) for i in range(9_000)]
    df = spark.createDataFrame(rows, "site string, period string, uri string, time_taken bigint")
    got = {r["uri"]: r for r in time_percentiles(df).collect()}
    for uri in ("/u0", "/u1", "/u2"):
        values = sorted(t for _, _, u, t in rows if u == uri)
        n = len(values)
        assert got[uri]["num_timed"] == n
        for q, col in ((0.5, "p50_time"), (0.95, "p95_time")):
            exact_rank = math.ceil(q * n)
            est = got[uri][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate must be an actual value"
            assert min(abs(r - exact_rank) for r in ranks) <= math.ceil(0.01 * n)


def test_sampled_hourly_is_repeatable_and_close(spark):
    rows = [("s", "p", i, 1, f"{h:02d}", 10) for i in range(200_000) for h in [i % 24]]
    df = spark.createDataFrame(rows, "site string, period string, delivery_id bigint, line_no int, hour string, bytes bigint")
    df = df.withColumn("ts", F.to_timestamp(F.concat(F.lit("2024-01-06 "), F.col("hour"), F.lit(":00:00")))).withColumn(
        "remote_addr", F.lit("1.2.3.4")
    )
    a = {r["hour"]: r["est_requests"] for r in sampled_hourly(df, 0.05).collect()}
    b = {r["hour"]: r["est_requests"] for r in sampled_hourly(df, 0.05).collect()}
    assert a == b and len(a) == 24
    n = 200_000 / 24
    assert all(abs(v - n) <= 5 * math.sqrt(n / 0.05) for v in a.values())


def test_page_rank_matches_direct_solve(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("d", "a", 3), ("c", "c", 1), ("b", "e", 1)]
    df = spark.createDataFrame([("s", "p", u, v, w) for u, v, w in edges], "site string, period string, src string, dst string, w bigint")
    got = {r["page"]: (r["rank"], r["num_in"]) for r in page_rank(df, tol=1e-12).collect()}
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for u, v, w in edges:
        out[idx[u]] += w
        m[idx[v], idx[u]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
        else:
            m[:, j] = 1.0 / n  # dangling mass spread over all nodes
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    for v in nodes:
        assert abs(got[v][0] - r[idx[v]]) < 1e-9
    assert abs(sum(x for x, _ in got.values()) - 1.0) < 1e-9
    assert got["a"][1] == 4 and got["d"][1] == 0
