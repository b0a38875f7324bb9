"""Merging the many small files that imports leave in the request table."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.plans.context import JobContext
from logtally.plans.storage import copy_markers, create_file, list_dirs, partition_path, path_exists, read_table
from logtally.schema import REQUESTS_SCHEMA

log = logging.getLogger(__name__)

#: Bytes of a merged file. Partitions below this end up with one file.
FILE_BYTES = 128 << 20

PARTITION = ("site", "log_date")
FILES = "site string, log_date date, num_rows bigint, num_files_before bigint, num_files_after bigint"


def _files(table: DataFrame) -> DataFrame:
    """Rows, files with rows and their bytes for each partition; no column of the requests is read."""
    each = table.groupBy(*PARTITION, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"), F.first("_metadata.file_size").alias("size"))
    return each.groupBy(*PARTITION).agg(F.sum("n").alias("num_rows"), F.count(F.lit(1)).alias("num_files"), F.sum("size").alias("bytes"))


def _contents(table: DataFrame) -> DataFrame:
    """A count and a sum of hashes, which equal rows have in any order."""
    hashes: Column = F.xxhash64(*[F.col(name) for name in REQUESTS_SCHEMA.names])
    return table.groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("n"), F.sum(hashes.cast("decimal(38,0)")).alias("sum"))


def _write(rows: DataFrame, parts: DataFrame, path: str) -> None:
    """One file, or one for each FILE_BYTES, per partition."""
    slices = F.greatest(F.ceil(F.col("bytes") / FILE_BYTES), F.lit(1))
    sized = rows.join(F.broadcast(parts.select(*PARTITION, slices.alias("slices"))), list(PARTITION))
    dealt = sized.repartition(*PARTITION, F.pmod(F.xxhash64("delivery_id", "line_no", "file_name"), F.col("slices")))
    (
        dealt.select(*REQUESTS_SCHEMA.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        # A task that holds several partitions writes a file for each; none is cut by its number of rows.
        .option("maxRecordsPerFile", 0).partitionBy(*PARTITION).parquet(path)
    )


def _restore(ctx: JobContext, requests: str, merged: str) -> None:
    """Bring back partitions whose old files a stopped run had removed when it had not yet moved the merged ones in."""
    for run in list_dirs(ctx.spark, merged):
        path = f"{merged}/{run}"
        if path_exists(ctx.spark, f"{path}/_checked") and not path_exists(ctx.spark, f"{path}/_moved"):
            copy = read_table(ctx.spark, path, REQUESTS_SCHEMA)
            present = read_table(ctx.spark, requests, REQUESTS_SCHEMA).select(*PARTITION).distinct()
            lost = copy.join(present, list(PARTITION), "left_anti")
            gone = [r for r in lost.select(*PARTITION).distinct().collect() if not path_exists(ctx.spark, partition_path(requests, r.asDict()))]
            if gone:
                log.warning("restoring %d partitions of a stopped run", len(gone))
                parts = ctx.spark.createDataFrame([(*r, 0) for r in gone], "site string, log_date date, bytes bigint")
                _write(copy, parts, requests)
            create_file(ctx.spark, f"{path}/_moved")


def compact_requests(ctx: JobContext, requests: str) -> DataFrame:
    """Merge the small files of each partition of the request table at ``requests``; one row per partition.

    Only partitions with more files than they need are rewritten. Their merged rows are stored beside the table and
    compared with the old ones first; then they take their place. A run that stops in between loses nothing: the next
    one finds the stored copy. Marks of completed imports stay.
    """
    spark, merged = ctx.spark, f"{requests}_merged"
    _restore(ctx, requests, merged)
    table = read_table(spark, requests, REQUESTS_SCHEMA)
    before = _files(table).checkpoint()
    crowded = before.where(F.col("num_files") > F.greatest(F.ceil(F.col("bytes") / FILE_BYTES), F.lit(1))).checkpoint()
    partitions = [r.asDict() for r in crowded.select(*PARTITION).collect()]
    if partitions:
        path = f"{merged}/{uuid.uuid4().hex}"
        old = table.join(F.broadcast(crowded.select(*PARTITION)), list(PARTITION), "left_semi")
        _write(old, crowded, path)
        copy = read_table(spark, path, REQUESTS_SCHEMA)
        if _contents(old).exceptAll(_contents(copy)).head(1):
            raise RuntimeError(f"the merged rows at {path} differ from those of {requests}; the table was left as it is")
        create_file(spark, f"{path}/_checked")
        with copy_markers(spark, requests, partitions):
            _write(copy, crowded, requests)
        create_file(spark, f"{path}/_moved")
    after = _files(read_table(spark, requests, REQUESTS_SCHEMA)).select(*PARTITION, F.col("num_files").alias("num_files_after"))
    return before.join(after, list(PARTITION)).select(*PARTITION, "num_rows", F.col("num_files").alias("num_files_before"), "num_files_after")
