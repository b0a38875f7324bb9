"""Kinds of pages: paths with ids, dates and names folded together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A place in a path with more different pieces than this is folded to FOLDED.
MOST_PIECES = 50
FOLDED = "*"


def page_templates(paths: DataFrame, most: int = MOST_PIECES) -> DataFrame:
    """`paths` (site, path and any measures, one row per path) with the `template` of each path.

    Walks down the tree of paths, one place at a time. Under a common beginning, the pieces at the next place all turn
    into FOLDED if there are more than `most` different ones. The first two places and empty pieces always stay.
    Beginnings with no more than `most` paths need no further look, so the rounds end where no crowded path goes deeper.
    """
    place = F.split("path", "/", -1)
    rest = F.when(F.size(place) > 2, F.slice(place, 3, F.size(place))).otherwise(F.array().cast("array<string>"))
    open_ = paths.select("*", F.array_join(F.slice(place, 1, 2), "/").alias("template"), rest.alias("rest"))
    done = [open_.where("path IS NULL").drop("rest")]
    open_ = open_.where("path IS NOT NULL").checkpoint()
    ended = F.size("rest") == 0
    while True:
        done.append(open_.where(ended).drop("rest"))
        # The pieces of each beginning are counted over all tasks, however many there are.
        pieces = open_.where(~ended).groupBy("site", "template", F.col("rest")[0].alias("piece")).agg(F.count(F.lit(1)).alias("n"))
        crowds = pieces.groupBy("site", "template").agg(F.sum("n").alias("n"), F.count_if(F.col("piece") != "").alias("different"))
        sized = open_.where(~ended).join(crowds.where(F.col("n") > most), ["site", "template"], "left").checkpoint()
        settled = sized.where("n IS NULL")
        done.append(settled.withColumn("template", F.concat_ws("/", "template", F.array_join("rest", "/"))).drop("rest", "n", "different"))
        piece = F.when((F.col("different") > most) & (F.col("rest")[0] != ""), F.lit(FOLDED)).otherwise(F.col("rest")[0])
        deeper = sized.where("n IS NOT NULL").withColumn("template", F.concat("template", F.lit("/"), piece))
        open_ = deeper.withColumn("rest", F.slice("rest", 2, F.greatest(F.size("rest") - 1, F.lit(0)))).drop("n", "different")
        if not open_.head(1):
            return reduce(DataFrame.unionByName, done)


def template_traffic(requests: DataFrame, most: int = MOST_PIECES) -> DataFrame:
    """Pages, requests and bytes of each kind of page, for every site; what follows a '?' doesn't count for the kind."""
    pages = requests.groupBy("site", "uri").agg(F.count("remote_addr").alias("num_requests"), F.sum("bytes").alias("num_bytes"))
    sums = [F.sum("num_requests").alias("num_requests"), F.sum("num_bytes").alias("num_bytes")]
    paths = pages.groupBy("site", F.substring_index("uri", "?", 1).alias("path")).agg(F.count("uri").alias("num_pages"), *sums)
    return page_templates(paths, most).groupBy("site", "template").agg(F.sum("num_pages").alias("num_pages"), *sums)
