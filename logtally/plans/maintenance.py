"""Table maintenance: resumable backfill, late-file re-import and retention."""

from __future__ import annotations

import datetime as dt
import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators import maintenance as M
from logtally.operators.importer import import_requests
from logtally.operators.reports import all_reports
from logtally.operators.sites import Site
from logtally.plans import store
from logtally.plans.context import JobContext
from logtally.plans.storage import (
    create_file,
    delete_partition_dir,
    list_dirs,
    mark_table,
    partition_path,
    path_exists,
    read_table,
)
from logtally.schema import REQUESTS_SCHEMA
from logtally.session import small_scan_tasks

log = logging.getLogger(__name__)

DONE_MARKER = "_DONE"

#: Log lines that a backfill imports in one pass, at most, unless one day alone has more.
LINES_PER_BATCH = 30_000_000


def _marker(progress: str, site: str, day: dt.date, arrival: int) -> str:
    """The marker of a site day names the newest delivery that its import covers."""
    return partition_path(progress, {"site": site, "log_date": day}) + f"/{DONE_MARKER}-{arrival}"


def newest_arrivals(ctx: JobContext, sites: list[Site], days: list[dt.date]) -> dict[tuple[str, dt.date], int]:
    """Arrival of the newest delivery per (site, day), in microseconds; days without deliveries are missing.

    Take it before an import and pass it to ``mark_done`` after: a file that lands between is then not counted as imported.
    """
    if not sites or not days:
        return {}
    files = ctx.tables.log_files.where(F.col("log_date").between(min(days), max(days)))
    newest = (
        files.select("log_date", "arrived_at", F.explode(M.site_of_server(sites, F.col("source_host"))).alias("site"))
        .groupBy("site", "log_date")
        .agg(F.max(F.unix_micros("arrived_at")).alias("arrival"))
    )
    wanted = set(days)
    return {(r["site"], r["log_date"]): r["arrival"] for r in newest.collect() if r["log_date"] in wanted}


def mark_done(ctx: JobContext, progress: str, arrivals: dict[tuple[str, dt.date], int]) -> None:
    """Mark imported site days as complete up to their newest delivery."""
    for (site, day), arrival in arrivals.items():
        create_file(ctx.spark, _marker(progress, site, day, arrival))


def completed_days(ctx: JobContext, progress: str, arrivals: dict[tuple[str, dt.date], int]) -> set:
    """The site days whose newest delivery has been imported."""
    return {(s, d) for (s, d), at in arrivals.items() if path_exists(ctx.spark, _marker(progress, s, d, at))}


def _batches(ctx: JobContext, days: list[dt.date]) -> list[list[dt.date]]:
    """The days in order, as many in each batch as LINES_PER_BATCH allows."""
    counts = ctx.tables.log_lines.where(F.col("log_date").isin(days)).groupBy("log_date").count() if days else None
    lines = {r["log_date"]: r["count"] for r in counts.collect()} if counts else {}
    batches: list[list[dt.date]] = []
    held = 0
    for day in days:
        held += lines.get(day, 0)
        if not batches or held > LINES_PER_BATCH:
            batches.append([])
            held = lines.get(day, 0)
        batches[-1].append(day)
    return batches


def backfill(
    ctx: JobContext,
    sites: list[Site],
    first: dt.date,
    last: dt.date,
    root: str,
    progress: str,
    days_per_batch: int | None = None,
) -> list[tuple[str, dt.date]]:
    """Import every (site, day) of ``[first, last]`` whose newest delivery is not marked as imported.

    A day without deliveries is never marked, so its files are imported once they arrive.

    Days go in batches; a batch's markers are written only after its
    partitions are in place, so a stop anywhere loses no day and a restart
    redoes only unfinished batches. By default a batch is cut by its number of
    lines, as the lines of a few days may lie in one file, which one task reads.
    Returns the pairs imported by this call.
    """
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    arrivals = newest_arrivals(ctx, sites, days)
    done = completed_days(ctx, progress, arrivals)
    todo = sorted({d for _, d in arrivals.keys() - done})
    imported = []
    cut = [todo[i : i + days_per_batch] for i in range(0, len(todo), days_per_batch)] if days_per_batch else _batches(ctx, todo)
    for batch in cut:
        store.import_days(ctx, sites, batch, root)
        mark_done(ctx, progress, {pair: at for pair, at in arrivals.items() if pair[1] in batch})
        imported.extend((s.name, d) for s in sites for d in batch)
    return imported


def of_site_days(ctx: JobContext, rows: DataFrame, pairs: list[tuple[str, dt.date]]) -> DataFrame:
    """The rows of the listed (site, day) pairs."""
    listed = ctx.spark.createDataFrame(pairs, "site string, log_date date")
    return rows.where(F.col("log_date").isin(sorted({d for _, d in pairs}))).join(listed, ["site", "log_date"], "left_semi")


def reimport(ctx: JobContext, pairs: list[tuple[str, dt.date]], root: str) -> None:
    """Re-import exactly the listed (site, day) partitions from every delivery known now, in one pass."""
    if not pairs:
        return
    sites = [ctx.valid_sites(s)[0] for s in sorted({s for s, _ in pairs})]
    days = [d for _, d in pairs]
    rows = import_requests(ctx.tables, sites, min(days), max(days) + dt.timedelta(days=1), ctx.formats)
    with small_scan_tasks(ctx.spark):
        store.write_requests(of_site_days(ctx, rows, pairs), root, pairs)


def rebuild_daily_reports(ctx: JobContext, pairs: list[tuple[str, dt.date]], root: str, reports_root: str) -> None:
    """Recompute the daily reports of the listed site days from the stored requests."""
    if not pairs:
        return
    sites = sorted({s for s, _ in pairs})
    rows = of_site_days(ctx, store.read_requests(ctx, root, sites), pairs).withColumn("period", F.date_format("log_date", "yyyy_MM_dd"))
    long = all_reports(rows, [ctx.valid_sites(s)[0] for s in sites])
    store.write_reports(long, reports_root, "daily", [(s, d.strftime("%Y_%m_%d")) for s, d in pairs])


def stored_partitions(ctx: JobContext, root: str) -> list[tuple[str, dt.date]]:
    """(site, log_date) partitions present under a request table; other folders are ignored."""
    out = []
    for site_dir in list_dirs(ctx.spark, root):
        if not site_dir.startswith("site="):
            continue
        site = unquote(site_dir[len("site=") :])
        for day_dir in list_dirs(ctx.spark, f"{root}/{site_dir}"):
            if not day_dir.startswith("log_date="):
                continue
            try:
                day = dt.date.fromisoformat(day_dir[len("log_date=") :])
            except ValueError:
                continue
            out.append((site, day))
    return out


def expire(ctx: JobContext, root: str, as_of: dt.date, dry_run: bool = False) -> list[tuple[str, dt.date, int]]:
    """Delete the partitions older than each valid site's retention; reports are untouched.

    Returns (site, log_date, rows held) for every expired partition. With
    ``dry_run`` nothing is deleted. Sites that are invalid or unconfigured keep
    everything, and folders that are not dated partitions are left alone.
    """
    cutoffs = M.retention_cutoffs(ctx.sites, as_of)
    expired = sorted(
        (site, day)
        for site, day in stored_partitions(ctx, root)
        if site in cutoffs and day < cutoffs[site]
    )
    if not expired:
        return []
    counts = {
        (r["site"], r["log_date"]): r["num_rows"]
        for r in read_table(ctx.spark, root, REQUESTS_SCHEMA)
        .where(F.col("log_date") < F.lit(max(cutoffs.values())))
        .groupBy("site", "log_date")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .collect()
    }
    result = [(s, d, int(counts.get((s, d), 0))) for s, d in expired]
    if not dry_run:
        for s, d in expired:
            delete_partition_dir(ctx.spark, root, partition_path(root, {"site": s, "log_date": d}))
    return result


def write_history_table(ctx: JobContext, history: DataFrame, root: str) -> None:
    """Store a request history as a fresh request table (replacing the whole table).

    Rows are rebalanced first: each partition gets few files, and no task sorts more than its share of the rows.
    """
    cols = [f.name for f in REQUESTS_SCHEMA.fields]
    staged = history
    for c in cols:
        if c not in staged.columns:
            staged = staged.withColumn(c, F.lit(None).cast(REQUESTS_SCHEMA[c].dataType))
    rows = store.without_erased(staged.select(*cols), root).hint("rebalance", "site", "log_date")
    rows.write.mode("overwrite").partitionBy("site", "log_date").parquet(root)
    mark_table(ctx.spark, root)
