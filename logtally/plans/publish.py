"""Publish stored reports as single ordered, headerless TSV files for charting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.plans.reporting import REPORT_LAYOUT


def _text(c: Column) -> Column:
    return F.coalesce(F.regexp_replace(c.cast("string"), "[\t\r\n]", " "), F.lit(""))


def report_lines(long: DataFrame) -> DataFrame:
    """(site, period, report, line_no, line): each report row as its own TSV line.

    The line holds the report's own columns (label, then its measures); site
    and period are not written. Null is an empty field.
    """
    parts = []
    for report, (_, measures, _) in REPORT_LAYOUT.items():
        fields = [_text(F.col("label"))] + [_text(F.col(m)) for m in measures]
        parts.append(F.when(F.col("report") == report, F.concat_ws("\t", *fields)))
    return long.select(
        "site", "period", "report", F.col("position").alias("line_no"), F.coalesce(*parts).alias("line")
    )


def publish(long: DataFrame, path: str, sites: list[str]) -> None:
    """One TSV file per (site, report) of ``sites`` under ``path``, lines in report order.

    Files of other sites stay as they are; a report without rows becomes an empty file.

    All files come from one job: rows are hash-partitioned by (site, report),
    so each report's rows meet in exactly one task, and sorted by position
    there. Reports hold at most 50 rows, so no task receives much.
    """
    from logtally.plans.storage import partition_path

    lines = report_lines(long)
    filled = {(r["site"], r["report"]) for r in lines.select("site", "report").distinct().collect()}
    (
        lines.repartition(max(1, len(filled)), "site", "report")
        .sortWithinPartitions("site", "report", "line_no")
        .select("site", "report", "line")
        .write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("site", "report")
        .text(path)
    )
    empty = long.sparkSession.createDataFrame([], "line string")
    for site in sites:
        for report in REPORT_LAYOUT:
            if (site, report) not in filled:
                empty.write.mode("overwrite").text(partition_path(path, {"site": site, "report": report}))


def read_published(spark: SparkSession, path: str, site: str, report: str) -> DataFrame:
    """A published report file as (line_no, line), in file order."""
    from logtally.plans.storage import escape_path_name

    df = spark.read.text(f"{path}/site={escape_path_name(site)}/report={escape_path_name(report)}")
    ordered = df.select(F.monotonically_increasing_id().alias("_i"), F.col("value").alias("line"))
    w = Window.orderBy("_i")
    return ordered.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def read_published_reports(spark: SparkSession, path: str, period: str) -> DataFrame:
    """All report files under ``path`` as one typed table in the long report layout.

    ``path`` is the folder that ``publish`` wrote for ``period``. Each report's
    fields follow its own order; measures that it lacks are null, and so are
    empty fields. Empty files give no rows.
    """
    lines = spark.read.schema("value string, site string, report string").option("lineSep", "\n").text(path)
    numbered = lines.withColumn("_i", F.monotonically_increasing_id())
    order = Window.partitionBy("site", "report").orderBy("_i")
    fields = F.split("value", "\t", -1)

    def measure(name: str) -> Column:
        found = [
            F.when(F.col("report") == report, F.get(fields, measures.index(name) + 1))
            for report, (_, measures, _) in REPORT_LAYOUT.items()
            if name in measures
        ]
        return F.nullif(F.coalesce(*found), F.lit("")).cast("bigint").alias(name)

    return numbered.select(
        "site",
        F.lit(period).alias("period"),
        "report",
        F.row_number().over(order).cast("int").alias("position"),
        F.nullif(F.get(fields, 0), F.lit("")).alias("label"),
        *[measure(name) for name in ("num_requests", "num_bytes", "avg_time")],
    )
