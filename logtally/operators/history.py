"""Request history: the migrated TSV archive and fresh imports side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.importer import REQUEST_FIELDS
from logtally.sources.tsv import fields_from_tsv, tab_count

HISTORY_COLUMNS = ("origin", "site", "log_date") + REQUEST_FIELDS


def union_history(archive_rows: DataFrame, log_rows: DataFrame) -> DataFrame:
    """Archive rows (origin 'archive') and imported rows (origin 'logs'); nothing removed."""
    a = archive_rows.select(F.lit("archive").alias("origin"), "site", "log_date", *REQUEST_FIELDS)
    b = log_rows.select(F.lit("logs").alias("origin"), "site", "log_date", *REQUEST_FIELDS)
    return a.unionByName(b)


def daily_totals(rows: DataFrame) -> DataFrame:
    """Per (site, log_date): rows, counted requests and bytes."""
    return rows.groupBy("site", "log_date").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count("remote_addr").alias("num_requests"),
        F.sum("bytes").alias("num_bytes"),
    )


def archive_accounting(request_archive: DataFrame) -> DataFrame:
    """Per archived (site, log_date): lines, wrong-width lines and what they hold."""
    scanned = request_archive.select(
        "site", "log_date", (tab_count(F.col("tsv_line")) != 8).alias("bad_width"), *fields_from_tsv(F.col("tsv_line"))
    )
    return scanned.groupBy("site", "log_date").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if("bad_width").alias("num_bad_width"),
        F.count_if(F.col("remote_addr").isNull()).alias("num_null_client"),
        F.count_if(F.col("ts").isNull()).alias("num_null_ts"),
        F.count("remote_addr").alias("num_requests"),
        F.sum("bytes").alias("num_bytes"),
    )


def wrong_width_lines(request_archive: DataFrame) -> DataFrame:
    """Archived lines whose tab count is not 8, for review."""
    return request_archive.where(tab_count(F.col("tsv_line")) != 8).select(
        "site", "log_date", "part_file", "line_no", "tsv_line"
    )
