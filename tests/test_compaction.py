"""Merging small files of the request table. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtally.plans import compaction, jobs, store
from logtally.plans.context import job_context
from tests.conftest import normalize
from tests.fixtures import delivery, lines_of, write_dataset

DAYS = [dt.date(2024, 1, 8), dt.date(2024, 1, 9)]
LINE = 'www.example.com 192.0.2.{n} - - [{day:%d/%b/%Y}:10:00:00 +0000] "GET /{n} HTTP/1.1" 200 5 "-" "ua/1" 1'


@pytest.fixture
def table(spark, fresh_warehouse):
    """An imported table, of which one day then gets its rows twice more, in files of their own."""
    lines = [line for k, day in enumerate(DAYS, 1) for line in lines_of(k, "web1", day, [LINE.format(n=n, day=day) for n in range(9)])]
    data = write_dataset(spark, [delivery(k, "web1", day) for k, day in enumerate(DAYS, 1)], lines)
    jobs.backfill_import(spark, data, warehouse=fresh_warehouse)
    root = store.requests_root(job_context(spark, data), fresh_warehouse)
    rows = store.read_requests(job_context(spark, data), root).where(F.col("log_date") == DAYS[0]).checkpoint()
    for _ in range(2):
        rows.coalesce(1).write.mode("append").partitionBy("site", "log_date").parquet(root)
    return data, root, fresh_warehouse


def rows_of(spark, root):
    return normalize(spark.read.parquet(root).collect())


def test_merging_keeps_every_row_and_rewrites_only_crowded_days(spark, table):
    data, root, warehouse = table
    before = rows_of(spark, root)
    site = "www.example.com"
    assert normalize(jobs.compact_request_table(spark, data, warehouse).collect()) == [(site, DAYS[0], 27, 3, 1), (site, DAYS[1], 9, 1, 1)]
    assert rows_of(spark, root) == before
    files = set(spark.read.parquet(root).inputFiles())
    assert normalize(jobs.compact_request_table(spark, data, warehouse).collect()) == [(site, DAYS[0], 27, 1, 1), (site, DAYS[1], 9, 1, 1)]
    assert set(spark.read.parquet(root).inputFiles()) == files
    # Imports stay marked as complete, so nothing is imported again.
    assert jobs.backfill_import(spark, data, warehouse=warehouse).count() == 36


def test_a_stopped_run_loses_nothing(spark, table, monkeypatch):
    data, root, warehouse = table
    before = rows_of(spark, root)
    write = compaction._write

    def stopped(rows, parts, path):
        if path != root:
            return write(rows, parts, path)
        # As if the old files were gone and the merged ones not yet moved in.
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{root}/site=www.example.com/log_date={DAYS[0]}")
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_write", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.compact_request_table(spark, data, warehouse)
    assert len(rows_of(spark, root)) == 9
    assert {r.num_files_after for r in jobs.compact_request_table(spark, data, warehouse).collect()} == {1}
    assert rows_of(spark, root) == before
