"""How imports share the reading of log lines among tasks. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from logtally.plans import jobs, maintenance, store
from tests.fixtures import delivery, lines_of, write_dataset

DAY = dt.date(2024, 1, 8)
LINE = 'www.example.com 192.0.2.1 - - [08/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "ua/1" 1'
SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")


@pytest.fixture
def tasks(monkeypatch):
    """The number of tasks that read the rows of each write."""
    seen = []
    replace = store.replace_partitions

    def counted(rows, *args):
        seen.append(rows.rdd.getNumPartitions())
        replace(rows, *args)

    monkeypatch.setattr(store, "replace_partitions", counted)
    return seen


def test_an_import_shares_a_day_among_many_tasks(spark, fresh_warehouse, tasks):
    data = write_dataset(spark, [delivery(1, "web1", DAY)], [])
    lines = spark.createDataFrame(lines_of(1, "web1", DAY, [LINE] * 64), "delivery_id bigint, line_no int, source_host string, log_date date, line string")
    lines.repartition(64).write.mode("append").parquet(f"{data}/log_lines.parquet")
    before = [spark.conf.get(name) for name in SIZES]
    assert jobs.import_all_sites_day(spark, data, DAY, fresh_warehouse).count() == 64
    assert tasks[0] > 2 * spark.sparkContext.defaultParallelism
    assert [spark.conf.get(name) for name in SIZES] == before


def test_a_task_reads_many_small_log_files(spark, fresh_warehouse, tasks, tmp_path):
    data = write_dataset(spark, [delivery(1, "web1", DAY)], [])
    (tmp_path / "web1").mkdir()
    for n in range(160):
        with gzip.open(tmp_path / "web1" / f"access_log_2024_01_08.{n:07d}.gz", "wt") as file:
            file.write(LINE + "\n")
    assert jobs.import_log_files(spark, data, str(tmp_path), warehouse=fresh_warehouse).count() == 160
    assert tasks[0] <= spark.sparkContext.defaultParallelism


def test_a_backfill_cuts_its_batches_by_lines(spark, fresh_warehouse, tasks, monkeypatch):
    days = [DAY + dt.timedelta(days=n) for n in range(12)]
    lines = [row for n, day in enumerate(days) for row in lines_of(n, "web1", day, [LINE] * 2)]
    data = write_dataset(spark, [delivery(n, "web1", day) for n, day in enumerate(days)], lines)
    assert jobs.backfill_import(spark, data, warehouse=f"{fresh_warehouse}/whole").count() == 24
    assert len(tasks) == 1
    monkeypatch.setattr(maintenance, "LINES_PER_BATCH", 5)
    assert jobs.backfill_import(spark, data, warehouse=f"{fresh_warehouse}/cut").count() == 24
    assert len(tasks) == 1 + 6
