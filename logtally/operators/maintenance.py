"""Which stored days are stale, and which have expired."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.sites import Site


def site_of_server(sites: list[Site], source_host: Column) -> Column:
    """``array<string>`` of the sites whose glob matches the whole server name."""
    claims = [F.when(source_host.rlike(s.server_regex), F.lit(s.name)) for s in sites]
    if not claims:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*claims))


def days_to_reimport(log_files: DataFrame, sites: list[Site], since: dt.datetime) -> DataFrame:
    """(site, log_date) pairs with a delivery that arrived after ``since`` for an earlier day.

    ``since`` without a time zone is UTC. Only days before ``since``'s UTC date count: later days were never imported.
    """
    since_ts = F.lit(since if since.tzinfo else since.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    late = log_files.where((F.col("arrived_at") > since_ts) & (F.col("log_date") < F.to_date(since_ts)))
    return (
        late.select("log_date", "arrived_at", F.explode(site_of_server(sites, F.col("source_host"))).alias("site"))
        .groupBy("site", "log_date")
        .agg(F.count(F.lit(1)).alias("num_deliveries"), F.max("arrived_at").alias("last_arrived_at"))
    )


def retention_cutoffs(sites: list[Site], as_of: dt.date) -> dict[str, dt.date]:
    """Per valid site, the first day kept: ``as_of`` minus its retention days."""
    return {s.name: as_of - dt.timedelta(days=s.retention_days) for s in sites if s.valid}
