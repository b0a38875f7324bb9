"""Daily client sketches beside the request table, so that any period's clients are counted without its requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.clients import client_sketches, clients_per_period
from logtally.plans.context import JobContext
from logtally.plans.maintenance import stored_partitions
from logtally.plans.storage import read_table, replace_partitions
from logtally.schema import CLIENT_SKETCHES_SCHEMA, REQUESTS_SCHEMA


def update_client_sketches(ctx: JobContext, requests: str, sketches: str) -> list:
    """Sketch the days of the request table at `requests` whose files changed since; returns these days.

    A sketch remembers when its site day was written, so a day that was imported again is found without reading any
    of its columns. Only changed days are read and replaced. Days that have expired keep their sketches.
    """
    spark = ctx.spark
    present = spark.createDataFrame(stored_partitions(ctx, requests), "site string, log_date date")
    table = read_table(spark, requests, REQUESTS_SCHEMA)
    if not present.head(1):
        return []
    written = F.max("_metadata.file_modification_time").alias("written_at")
    now = table.groupBy("site", "log_date").agg(written)
    known = read_table(spark, sketches, CLIENT_SKETCHES_SCHEMA)
    before = known.join(present, ["site", "log_date"], "left_semi").select("site", "log_date", F.col("written_at").alias("known_at"))
    changed = now.join(before, ["site", "log_date"], "full").where("NOT written_at <=> known_at")
    days = sorted(r.log_date for r in changed.select("log_date").distinct().collect())
    if days:
        some = F.col("log_date").isin(days)
        fresh = client_sketches(table.where(some)).join(now, ["site", "log_date"])
        expired = known.where(some).join(present, ["site", "log_date"], "left_anti")
        rows = fresh.unionByName(expired).select(*CLIENT_SKETCHES_SCHEMA.names).checkpoint()
        replace_partitions(rows, sketches, ("log_date",), [{"log_date": day} for day in days], CLIENT_SKETCHES_SCHEMA)
    return days


def clients_any_period(ctx: JobContext, requests: str, sketches: str) -> DataFrame:
    """Estimated distinct clients of every site for every day, week and month, from sketches brought up to date first."""
    update_client_sketches(ctx, requests, sketches)
    return clients_per_period(read_table(ctx.spark, sketches, CLIENT_SKETCHES_SCHEMA))
