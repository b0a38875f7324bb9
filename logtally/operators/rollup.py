"""Traffic by site, data centre, method and status class, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.fields import client_key

DIMENSIONS = ("site", "datacenter", "method", "status_class")


def traffic_rollup(requests: DataFrame, log_servers: DataFrame) -> DataFrame:
    """Requests, bytes and distinct clients for all subsets of DIMENSIONS, the grand total included.

    ``grouped_by`` names the subset, so a missing status is told from a subtotal. Requests are summed per client before
    they fan out to the subsets, and clients are counted by grouping on them, exactly and over all tasks.
    """
    status_class = F.when(F.col("status").between(100, 599), F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx")))
    rows = requests.join(log_servers.select("source_host", "datacenter"), "source_host", "left")
    clients = rows.groupBy("site", "datacenter", "method", status_class.alias("status_class"), client_key(F.col("remote_addr")).alias("client")).agg(
        F.count("remote_addr").alias("num_requests"), F.sum("bytes").alias("num_bytes")
    )
    subsets = [[*subset, "client"] for n in range(len(DIMENSIONS) + 1) for subset in combinations(DIMENSIONS, n)]
    sums = [F.sum("num_requests").alias("num_requests"), F.sum("num_bytes").alias("num_bytes")]
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]).alias("grouped_by")
    sets = [[F.col(c) for c in subset] for subset in subsets]
    each = clients.groupingSets(sets, *DIMENSIONS, "client").agg(grouped_by, *sums)
    return each.groupBy("grouped_by", *DIMENSIONS).agg(*sums, F.count("client").alias("num_clients"))
