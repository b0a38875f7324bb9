"""What site owners ask about single pages: broken links to them, and how their traffic changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.reports import internal_referrer, truncated_mean
from logtally.operators.sites import Site

MISSING = (404, 410)


def broken_links(requests: DataFrame, sites: list[Site]) -> DataFrame:
    """One row per missing page and page that links to it, with the last failure and the last success.

    A ``last_ok_at`` after ``last_failed_at`` shows a page that works again.
    """
    referrer = F.col("referrer")
    failed = (
        requests.where(F.col("status").isin(*MISSING) & referrer.isNotNull() & (referrer != "-"))
        .groupBy("site", "uri", "referrer")
        .agg(F.count(F.lit(1)).alias("num_failures"), F.max("ts").alias("last_failed_at"))
    )
    worked = (
        requests.where(F.col("status").between(200, 399))
        .groupBy(F.col("site").alias("_site"), F.col("uri").alias("_uri"))
        .agg(F.max("ts").alias("last_ok_at"))
    )
    same = (F.col("site") == F.col("_site")) & F.col("uri").eqNullSafe(F.col("_uri"))
    return failed.join(worked, same, "left").select(
        "site",
        "uri",
        "referrer",
        F.coalesce(internal_referrer(sites, F.col("site"), referrer), F.lit(False)).alias("is_internal"),
        "num_failures",
        "last_failed_at",
        "last_ok_at",
    )


def page_changes(requests: DataFrame, start: dt.date, label: str) -> DataFrame:
    """Every page's requests, bytes and service time since ``start``, beside those before it.

    ``requests`` holds the period labelled ``label``, which begins at ``start``, and the one before.
    Both periods come from one aggregation, so new and vanished pages are both listed.
    """
    now = F.col("log_date") >= F.lit(start)
    measures = ("remote_addr", "bytes", "time_taken")
    split = requests.select(
        "site",
        "uri",
        *[F.when(now, F.col(m)).alias(m) for m in measures],
        *[F.when(~now, F.col(m)).alias(f"prev_{m}") for m in measures],
    )
    return split.groupBy("site", F.lit(label).alias("period"), "uri").agg(
        F.count("remote_addr").alias("requests"),
        F.count("prev_remote_addr").alias("prev_requests"),
        F.sum("bytes").alias("bytes"),
        F.sum("prev_bytes").alias("prev_bytes"),
        truncated_mean("sum(time_taken)", "count(remote_addr)").alias("avg_time"),
        truncated_mean("sum(prev_time_taken)", "count(prev_remote_addr)").alias("prev_avg_time"),
    )
