"""PageRank of a site's pages over internal-referrer transitions, iterated in Spark.

An edge p -> q is a request for q whose referrer is ``http(s)://<host>p`` with
the host wholly matching the site's pattern. Ranks solve
rank(v) = 0.15/n + 0.85 (sum of rank(u) w(u,v)/W(u) over in-edges
+ dangling mass / n) per (site, period) graph. The dangling mass only scales all
ranks alike, so it is left out of the rounds and made up for at the end, where
ranks are scaled to a sum of 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.sites import Site

DAMPING = 0.85


def referrer_page(sites: list[Site], site: Column, referrer: Column) -> Column:
    """The referring page (from the first '/' after the host) when the host is the site's own."""
    parts = F.regexp_extract(referrer, r"(?s)^https?://([^/]*)(/.*)\z", 2)
    host = F.regexp_extract(referrer, r"(?s)^https?://([^/]*)(/.*)\z", 1)
    ok = None
    for s in sites:
        cond = site == F.lit(s.name)
        hit = referrer.rlike(r"(?s)^https?://[^/]*/") & host.rlike(s.host_regex)
        ok = F.when(cond, hit) if ok is None else ok.when(cond, hit)
    return F.when(ok if ok is not None else F.lit(False), parts)


def link_edges(requests: DataFrame, sites: list[Site], by=("site", "period")) -> DataFrame:
    src = referrer_page(sites, F.col("site"), F.col("referrer"))
    return (
        requests.select(*by, src.alias("src"), F.col("uri").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy(*by, "src", "dst")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def page_rank(
    edges: DataFrame, by=("site", "period"), tol: float = 1e-10, max_iter: int = 300, check_every: int = 8
) -> DataFrame:
    """(by..., page, rank, num_in) for every node of each graph.

    A round is one join and one sum with a single shuffle. It reads the ranks
    before it once, so they are stored, and compared, only every ``check_every`` rounds.
    """
    by = list(by)
    edges = edges.checkpoint()
    ends = edges.select(*by, F.explode(F.array("src", "dst")).alias("page"), F.lit(0).cast("long").alias("w"))
    nodes = ends.unionByName(edges.select(*by, F.col("dst").alias("page"), "w")).groupBy(*by, "page").agg(F.sum("w").cast("bigint").alias("num_in"))
    sizes = nodes.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    nodes = nodes.join(sizes, by).select(*by, "page", "num_in", ((1 - DAMPING) / F.col("n")).alias("rank")).checkpoint()
    out_weights = edges.groupBy(*by, "src").agg(F.sum("w").alias("out_weight"))
    shares = edges.join(out_weights, [*by, "src"]).select(*by, F.col("src").alias("page"), "dst", (DAMPING * F.col("w") / F.col("out_weight")).alias("share")).checkpoint()
    start = nodes.select(*by, "page", "rank")
    ranks = settled = start
    for i in range(1, max_iter + 1):
        given = ranks.join(shares, [*by, "page"]).select(*by, F.col("dst").alias("page"), (F.col("rank") * F.col("share")).alias("rank"))
        ranks = start.union(given).groupBy(*by, "page").agg(F.sum("rank").alias("rank"))
        if i % check_every and i < max_iter:
            continue
        ranks = ranks.checkpoint()
        # The sum of a graph's ranks grows from 1 - DAMPING, so scaling enlarges a change by its inverse at most.
        change = ranks.join(settled.withColumnRenamed("rank", "old"), [*by, "page"]).agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        settled = ranks
        if change is None or change < tol * (1 - DAMPING):
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iter} rounds")
    totals = ranks.groupBy(*by).agg(F.sum("rank").alias("total"))
    return ranks.join(totals, by).join(nodes.select(*by, "page", "num_in"), [*by, "page"]).select(*by, "page", (F.col("rank") / F.col("total")).alias("rank"), "num_in")
