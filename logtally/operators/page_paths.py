"""Sequences of pages that many visitors walk through."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.behaviour import ASSET_URI
from logtally.operators.ordering import numbered
from logtally.operators.visits import visit_rows

#: A path is frequent when so many visitors walked it, and one in so many of those who saw two pages or more.
LEAST_VISITORS, ONE_IN = 5, 100

#: A visitor's number is their own on one site, so it stands for the site too.
VISIT = ("visitor", "started_at")


def _walked(steps: DataFrame, *path: str) -> DataFrame:
    """How many visitors walked each path of these steps, and in how many visits."""
    visits = steps.groupBy(*VISIT, *path).agg(F.lit(1).alias("one"))
    visitors = visits.groupBy("visitor", *path).agg(F.count(F.lit(1)).alias("visits"))
    return visitors.groupBy(*path).agg(F.count(F.lit(1)).alias("num_visitors"), F.sum("visits").alias("num_visits"))


def frequent_paths(requests: DataFrame, least: int = LEAST_VISITORS, one_in: int = ONE_IN) -> DataFrame:
    """All frequent paths of two or more pages that directly follow each other in a visit; assets don't count as pages.

    Level by level: two frequent paths of one length that overlap in a visit in all but their ends make a candidate one
    page longer, since every part of a frequent path is frequent. Each level joins rows by their place in the visit,
    so a visit of any length is spread over tasks, and stops where no longer path is frequent. Paths go by number; a
    site has at most ``one_in`` times as many frequent ones as a visitor walks on average, so their list is broadcast.
    """
    pages = visit_rows(requests).where(~F.coalesce(F.col("uri").rlike(ASSET_URI), F.lit(False)))
    placed = numbered(pages, VISIT, ("ts", "uri")).select("site", *VISIT, "place", "uri").checkpoint()
    # Every visit of two or more pages has one second page.
    walkers = placed.where("place = 1").groupBy("site").agg(F.count_distinct("visitor").alias("walkers"))
    needed = walkers.select("site", F.greatest(F.lit(least), F.ceil(F.col("walkers") / one_in)).alias("needed"))
    number = F.monotonically_increasing_id().alias("path")

    # Single pages first: a page that few visitors saw is in no frequent path.
    seen = _walked(placed, "site", "uri").join(F.broadcast(needed), "site").where("num_visitors >= needed")
    known = seen.select("site", "needed", "uri", F.array("uri").alias("pages"), number).checkpoint()
    steps = placed.join(F.broadcast(known.select("site", "uri", "path")), ["site", "uri"]).select(*VISIT, "place", "path").checkpoint()
    levels = []
    while True:
        following = steps.select(*VISIT, (F.col("place") - 1).alias("place"), F.col("path").alias("right"))
        pairs = steps.withColumnRenamed("path", "left").join(following, [*VISIT, "place"]).checkpoint()
        beginnings = known.select(F.col("path").alias("left"), "site", "needed", "pages")
        ends = known.select(F.col("path").alias("right"), F.slice("pages", -1, 1).alias("end"))
        common = _walked(pairs, "left", "right").join(F.broadcast(beginnings), "left").where("num_visitors >= needed").join(F.broadcast(ends), "right")
        known = common.select("left", "right", "site", "needed", F.concat("pages", "end").alias("pages"), "num_visitors", "num_visits", number).checkpoint()
        if not known.head(1):
            break
        levels.append(known.select("site", "pages", "num_visitors", "num_visits"))
        steps = pairs.join(F.broadcast(known.select("left", "right", "path")), ["left", "right"]).select(*VISIT, "place", "path").checkpoint()
    none = requests.sparkSession.createDataFrame([], "site string, pages array<string>, num_visitors bigint, num_visits bigint")
    return reduce(DataFrame.union, levels, none)
