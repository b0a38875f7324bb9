"""Requests that two servers both logged, such as a proxy and the server behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.fields import client_key

#: Seconds between the two log times, at most.
NEAR_SECONDS = 2

SAME = ("site", "client", "method", "uri", "user_agent")


def requests_seen_twice(requests: DataFrame, near_seconds: int = NEAR_SECONDS) -> DataFrame:
    """Every request that another server logged too, with its nearest counterpart in time.

    Log times have whole seconds. For each second and server, only the first of equal requests can be a counterpart, so
    these few are offered to the seconds around them, and each request looks at the offers for its own second. However
    often a client repeats a request, no pairs of its rows are made. Requests without a time are left out.
    """
    rows = requests.where(F.col("ts").isNotNull()).withColumn("client", client_key(F.col("remote_addr"))).withColumn("second", F.unix_seconds("ts"))
    # Few requests reach two servers at all. A hash tells nearly all others apart before any second is looked at.
    rows = rows.withColumn("same", F.xxhash64(*SAME))
    servers = rows.groupBy("same").agg(F.min(F.xxhash64("source_host")).alias("one"), F.max(F.xxhash64("source_host")).alias("other"))
    rows = rows.join(servers.where("one < other").select("same"), "same", "left_semi").drop("same")
    firsts = rows.groupBy(*SAME, "second", "source_host").agg(F.min(F.struct("delivery_id", "line_no")).alias("first"))
    steps = F.array(*[F.lit(step) for step in range(-near_seconds, near_seconds + 1)])
    offer = F.struct(F.abs("step").cast("long").alias("gap"), F.col("first.delivery_id").alias("delivery_id"), F.col("first.line_no").alias("line_no"), F.col("source_host").alias("host"))
    offers = firsts.withColumn("step", F.explode(steps)).groupBy(*SAME, (F.col("second") + F.col("step")).alias("second")).agg(F.collect_list(offer).alias("offers"))
    # Seconds that a single server can answer for have no counterparts.
    keys = (*SAME, "second")
    several = F.size(F.array_distinct(F.transform("offers", lambda o: o["host"]))) > 1
    shared = offers.where(several).select(*[F.col(c).alias(f"_{c}") for c in keys], "offers")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    nearest = F.array_min(F.filter("offers", lambda o: o["host"] != F.col("source_host")))
    found = rows.join(shared, same).select("site", "log_date", "source_host", "delivery_id", "line_no", "ts", nearest.alias("other")).where("other IS NOT NULL")
    return found.select(
        "site", "log_date", "source_host", "delivery_id", "line_no", "ts",
        F.col("other.host").alias("other_host"), F.col("other.delivery_id").alias("other_delivery_id"),
        F.col("other.line_no").alias("other_line_no"), F.col("other.gap").alias("gap_seconds"),
    )
