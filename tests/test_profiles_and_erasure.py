"""Sites with a broken host glob, carriage returns in TSV, odd site names, and erasures that last. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtally.plans import jobs, store
from logtally.plans.context import job_context
from logtally.plans.maintenance import write_history_table
from logtally.plans.rebuild import erase_clients
from tests.fixtures import delivery, lines_of, write_dataset

GOOD, GLOB = "www.example.com", "shop:one"
DAYS = [dt.date(2024, 1, 8), dt.date(2024, 1, 9)]
LINE = '{host} 192.0.2.{n} - - [{day:%d/%b/%Y}:10:00:00 +0000] "GET /{n} HTTP/1.1" 200 5 "-" "ua/1" 1'


@pytest.fixture(scope="module")
def dataset(spark):
    """A good site, and one whose pattern is right but whose host glob is never closed; both have an archive."""
    sites = [(GOOD, GOOD, "web?", 35), (GLOB, "shop[.]test", "{web?", 35), ("bad", "bad(", "web?", 35)]
    files = [delivery(k, "web1", day) for k, day in enumerate(DAYS, 1)]
    lines = [line for k, day in enumerate(DAYS, 1) for line in lines_of(k, "web1", day, [LINE.format(host=host, n=n, day=day) for host in (GOOD, "shop.test") for n in (1, 2)])]
    old = "192.0.2.9\tGET\t/old\t200\t-\tua/1\t12\r\t2023-11-05T10:00:00.000Z\t7"
    archive = [(site, dt.date(2023, 11, 5), "part-m-00000", 1, old) for site in (GOOD, GLOB)]
    return write_dataset(spark, files, lines, sites=sites, archive=archive)


def test_a_broken_glob_leaves_the_site_its_name_and_its_history(spark, dataset, fresh_warehouse):
    quality = jobs.import_quality_by_file(spark, dataset).collect()
    assert {(r.num_lines, r.num_matched, r.num_unmatched) for r in quality} == {(4, 4, 0)}
    assert jobs.unmatched_virtual_hosts(spark, dataset).count() == 0
    coverage = jobs.site_day_coverage(spark, dataset).where(F.col("site") == GLOB).collect()
    assert [(r.num_servers, r.missing_servers, r.num_files, r.num_requests) for r in coverage] == [(0, [], 0, 0)] * 2
    assert {r.site for r in jobs.backfill_import(spark, dataset, warehouse=fresh_warehouse).collect()} == {GOOD}
    reports = jobs.history_multi_site_reports(spark, dataset, "monthly", "2023-12-10").where("report = 'top_50_pages_by_requests'")
    assert {(r.site, r.label, r.num_requests) for r in reports.collect()} == {(GOOD, "/old", 1), (GLOB, "/old", 1)}
    changes = jobs.page_changes_report(spark, dataset, "monthly", "2023-12-10")
    assert {r.site for r in changes.collect()} == {GOOD, GLOB}


def test_old_days_expire_whatever_the_glob_and_the_name(spark, dataset, fresh_warehouse):
    ctx = job_context(spark, dataset)
    write_history_table(ctx, jobs.union_request_history(spark, dataset), store.requests_root(ctx, fresh_warehouse))
    expired = jobs.apply_retention(spark, dataset, warehouse=fresh_warehouse).collect()
    assert {tuple(r) for r in expired} == {(GOOD, dt.date(2023, 11, 5), 1), (GLOB, dt.date(2023, 11, 5), 1)}
    assert jobs.apply_retention(spark, dataset, warehouse=fresh_warehouse).count() == 0


def test_a_stored_history_has_one_file_per_small_day(spark, dataset, fresh_warehouse):
    ctx = job_context(spark, dataset)
    root = store.requests_root(ctx, fresh_warehouse)
    history = jobs.union_request_history(spark, dataset).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("copy")
    write_history_table(ctx, history.repartition(4), root)
    files = store.read_requests(ctx, root).groupBy("site", "log_date").agg(F.count_distinct("_metadata.file_path").alias("files"), F.count(F.lit(1)).alias("n"))
    assert {tuple(r) for r in files.collect()} == {(GOOD, day, 1, 40) for day in DAYS} | {(site, dt.date(2023, 11, 5), 1, 20) for site in (GOOD, GLOB)}


def test_carriage_returns_are_text(spark, dataset, fresh_warehouse):
    assert {r.time_taken for r in jobs.scan_requests_tsv(spark, dataset).collect()} == {None}
    line = LINE.format(host=GOOD, n=1, day=DAYS[0]).replace("ua/1", "u\ra \\ é\t2 ")
    data = write_dataset(spark, [delivery(1, "web1", DAYS[0])], lines_of(1, "web1", DAYS[0], [line]))
    back = jobs.requests_tsv_roundtrip(spark, data, warehouse=fresh_warehouse).collect()
    assert [(r.user_agent, r.time_taken, r.bytes) for r in back] == [("u\ra \\ é 2 ", 1, 5)]


def test_erased_clients_stay_away(spark, dataset, fresh_warehouse):
    ctx = job_context(spark, dataset)
    requests, reports, published = (root(ctx, fresh_warehouse) for root in (store.requests_root, store.reports_root, store.published_root))
    jobs.backfill_import(spark, dataset, warehouse=fresh_warehouse)
    jobs.daily_report_run(spark, dataset, warehouse=fresh_warehouse)
    jobs.weekly_report_run(spark, dataset, warehouse=fresh_warehouse)

    def texts():
        return "\n".join(r[0] for r in spark.read.option("recursiveFileLookup", "true").text(published).collect())

    assert "192.0.2.1\t" in texts()
    assert {tuple(r) for r in erase_clients(ctx, ["192.0.2.1"], requests, reports, published).collect()} == {(GOOD, day, 1, 1) for day in DAYS}
    assert "192.0.2.1\t" not in texts() and "192.0.2.2\t" in texts()
    # Every kind of import reads the same logs again.
    jobs.backfill_import(spark, dataset, warehouse=fresh_warehouse)
    jobs.reimport_late_days(spark, dataset, since="2024-01-09", warehouse=fresh_warehouse)
    jobs.import_site_day(spark, dataset, site=GOOD, day=DAYS[0], warehouse=fresh_warehouse)
    jobs.daily_report_run(spark, dataset, warehouse=fresh_warehouse)
    assert {(r.remote_addr, r.log_date) for r in store.read_requests(ctx, requests).collect()} == {("192.0.2.2", day) for day in DAYS}
    assert "192.0.2.1\t" not in texts()
    assert erase_clients(ctx, ["192.0.2.1"], requests, reports, published).count() == 0
