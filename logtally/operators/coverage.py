"""Which servers sent their log files for a site day, and which sent them late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.sites import Site

# A file that first arrives this many UTC dates after its day misses the nightly import.
LATE_DAYS = 2


def site_day_coverage(
    log_files: DataFrame, requests: DataFrame, sites: list[Site], servers, first: dt.date, last: dt.date
) -> DataFrame:
    """One row per site and day of ``[first, last]``, days without files included."""
    spark = log_files.sparkSession
    expected = spark.createDataFrame([(s.name, s.servers(servers)) for s in sites], "site string, servers array<string>")
    calendar = expected.select(
        "site", "servers", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("log_date")
    )
    files = log_files.groupBy("source_host", "log_date", "file_name").agg(F.min("arrived_at").alias("first_arrival"))
    late = F.datediff(F.to_date("first_arrival"), "log_date") >= LATE_DAYS
    sent = (
        files.join(expected.select("site", F.explode("servers").alias("source_host")), "source_host")
        .groupBy("site", "log_date")
        .agg(
            F.collect_set("source_host").alias("sent"),
            F.count(F.lit(1)).alias("num_files"),
            F.count_if(late).alias("num_late"),
        )
    )
    counted = requests.groupBy("site", "log_date").agg(F.count(F.lit(1)).alias("num_requests"))
    none = F.array().cast("array<string>")
    return (
        calendar.join(sent, ["site", "log_date"], "left")
        .join(counted, ["site", "log_date"], "left")
        .select(
            "site",
            "log_date",
            F.size("servers").cast("bigint").alias("num_servers"),
            F.array_sort(F.array_except("servers", F.coalesce("sent", none))).alias("missing_servers"),
            *[F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in ("num_files", "num_late", "num_requests")],
        )
    )
