"""The stored tables of a dataset: requests, quarantine and reports.

Imports run in one job per batch of (site, day) targets, which writes the typed
rows once and swaps them into their partitions when it ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.fields import client_key
from logtally.operators.deliveries import day_filter
from logtally.operators.importer import import_requests
from logtally.operators.reports import REPORTS
from logtally.operators.sites import Site
from logtally.plans.context import JobContext
from logtally.plans.storage import path_exists, read_table, replace_partitions
from logtally.schema import ERASED_CLIENTS_SCHEMA, QUARANTINE_SCHEMA, REPORTS_SCHEMA, REQUESTS_SCHEMA
from logtally.session import small_scan_tasks


def requests_root(ctx: JobContext, warehouse: str | None = None) -> str:
    return ctx.root(warehouse) + "/requests"


def quarantine_root(ctx: JobContext, warehouse: str | None = None) -> str:
    return ctx.root(warehouse) + "/quarantine"


def reports_root(ctx: JobContext, warehouse: str | None = None) -> str:
    return ctx.root(warehouse) + "/reports"


def published_root(ctx: JobContext, warehouse: str | None = None) -> str:
    return ctx.root(warehouse) + "/published"


def client_sketches_root(ctx: JobContext, warehouse: str | None = None) -> str:
    return ctx.root(warehouse) + "/client_sketches"


def skipped_root(ctx: JobContext, warehouse: str | None = None) -> str:
    return ctx.root(warehouse) + "/skipped_sites"


def progress_root(ctx: JobContext, warehouse: str | None = None) -> str:
    """Where completed days are marked: in their partitions, so that a day that expires is no longer complete."""
    return requests_root(ctx, warehouse)


def _table_columns(schema) -> list[str]:
    return [f.name for f in schema.fields]


def remember_erased(spark: SparkSession, clients: list[str], root: str) -> None:
    """Keep the clients' requests out of every later write to the request table at ``root``."""
    path = f"{root}_erased_clients"
    known = read_table(spark, path, ERASED_CLIENTS_SCHEMA)
    new = spark.createDataFrame([(c,) for c in clients], ERASED_CLIENTS_SCHEMA).join(known, "client", "left_anti")
    new.distinct().write.mode("append").parquet(path)


def without_erased(rows: DataFrame, root: str) -> DataFrame:
    """The rows but for those of clients that were erased from the request table at ``root``."""
    path = f"{root}_erased_clients"
    if not path_exists(rows.sparkSession, path):
        return rows
    erased = read_table(rows.sparkSession, path, ERASED_CLIENTS_SCHEMA)
    return rows.join(erased, client_key(F.col("remote_addr")) == erased["client"], "left_anti")


def write_requests(rows: DataFrame, root: str, targets: list[tuple[str, dt.date]]) -> None:
    """Replace the (site, log_date) partitions in ``targets`` with ``rows``, without those of erased clients."""
    columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in REQUESTS_SCHEMA.fields]
    replace_partitions(
        without_erased(rows.select(*columns), root),
        root,
        ("site", "log_date"),
        [{"site": s, "log_date": d} for s, d in targets],
        REQUESTS_SCHEMA,
    )


def import_days(ctx: JobContext, sites: list[Site], days: list[dt.date], root: str) -> None:
    """Import every (site, day) pair of ``sites`` x ``days`` into the request table."""
    if not sites or not days:
        return
    days = sorted(set(days))
    rows = import_requests(ctx.tables, sites, days[0], days[-1] + dt.timedelta(days=1), ctx.formats)
    if len(days) < (days[-1] - days[0]).days + 1:
        rows = rows.where(F.col("log_date").isin(days))
    with small_scan_tasks(ctx.spark):
        write_requests(rows, root, [(s.name, d) for s in sites for d in days])


def read_requests(ctx: JobContext, root: str, sites: list[str] | None = None, start=None, end=None) -> DataFrame:
    """Stored requests, pruned to ``sites`` and file days in ``[start, end)``."""
    df = read_table(ctx.spark, root, REQUESTS_SCHEMA).where(day_filter(start, end))
    if sites is not None:
        df = df.where(F.col("site").isin(sites))
    return df


def write_quarantine(ctx: JobContext, rows: DataFrame, root: str) -> None:
    """Replace the quarantine table's day partitions with ``rows``."""
    days = [r[0] for r in ctx.tables.log_lines.select("log_date").distinct().collect()]
    replace_partitions(rows.select(*_table_columns(QUARANTINE_SCHEMA)), root, ("log_date",), [{"log_date": d} for d in days], QUARANTINE_SCHEMA)


def read_quarantine(ctx: JobContext, root: str) -> DataFrame:
    return read_table(ctx.spark, root, QUARANTINE_SCHEMA)


def write_reports(
    long: DataFrame, root: str, timeframe: str, targets: list[tuple[str, str]], reports: tuple[str, ...] = REPORTS
) -> None:
    """Store ``reports`` (by default all seven) of each (site, period) target, replacing earlier runs.

    A period's reports of all sites lie together, at most a few thousand rows, so files grow with the periods alone.
    Those of other sites and other reports are written back unchanged.
    """
    if not targets:
        return
    spark, periods = long.sparkSession, sorted({period for _, period in targets})
    replaced = spark.createDataFrame(targets, "site string, period string").withColumn("report", F.explode(F.lit(list(reports))))
    stored = read_table(spark, root, REPORTS_SCHEMA).where((F.col("timeframe") == timeframe) & F.col("period").isin(periods))
    others = stored.join(replaced, ["site", "period", "report"], "left_anti")
    staged = long.withColumn("timeframe", F.lit(timeframe)).select(*_table_columns(REPORTS_SCHEMA))
    # Read before the partitions that hold them are replaced.
    rows = staged.unionByName(others).checkpoint()
    replace_partitions(rows, root, ("timeframe", "period"), [{"timeframe": timeframe, "period": p} for p in periods], REPORTS_SCHEMA)


def read_reports(ctx: JobContext, root: str) -> DataFrame:
    return read_table(ctx.spark, root, REPORTS_SCHEMA)
