"""Resolve repeated deliveries of a log file to the copy that imports use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_file_deliveries(log_files: DataFrame) -> DataFrame:
    """One row per (source_host, file_name): the latest copy by arrival.

    Ties on ``arrived_at`` go to the larger ``delivery_id``. ``copies`` counts
    all deliveries of the file. A grouped max over a struct, so each file's
    copies meet in one task after a partial aggregation.
    """
    latest = log_files.groupBy("source_host", "file_name").agg(
        F.max(F.struct("arrived_at", "delivery_id", "log_date")).alias("_latest"),
        F.count(F.lit(1)).alias("copies"),
    )
    return latest.select(
        "source_host",
        "file_name",
        F.col("_latest.delivery_id").alias("delivery_id"),
        F.col("_latest.log_date").alias("log_date"),
        F.col("_latest.arrived_at").alias("arrived_at"),
        "copies",
    )


def day_filter(start=None, end=None) -> Column:
    """``start <= log_date < end``; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("log_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("log_date") < F.lit(end))
    return cond


def current_lines(
    log_lines: DataFrame,
    log_files: DataFrame,
    start=None,
    end=None,
    servers: list[str] | None = None,
) -> DataFrame:
    """Lines of the latest copy of each file, for file days in ``[start, end)``.

    Day and server filters reach both Parquet scans; the chosen delivery ids are
    a semi-join side that Spark broadcasts while it is small enough.
    """
    files = log_files.where(day_filter(start, end))
    lines = log_lines.where(day_filter(start, end))
    if servers is not None:
        files = files.where(F.col("source_host").isin(servers))
        lines = lines.where(F.col("source_host").isin(servers))
    chosen = latest_file_deliveries(files).select("delivery_id")
    return lines.join(chosen, "delivery_id", "left_semi")
