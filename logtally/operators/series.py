"""Chart-ready series: the dense 24-hour report and the top-25 label/value pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VALUE_OF = {
    "top_50_ips_by_requests": "num_requests",
    "top_50_ips_by_bytes": "num_bytes",
    "top_50_external_referrers": "num_requests",
    "top_50_pages_by_requests": "num_requests",
    "top_50_pages_by_bytes": "num_bytes",
    "top_50_pages_by_timetaken": "avg_time",
}


def dense_hours(spark: SparkSession, hourly: DataFrame, site: str, period: str) -> DataFrame:
    """Exactly 24 rows, '00' to '23', zeros where the hour is absent or null.

    The hourly report has at most 25 rows, so the 24-row hour table is a
    broadcast side of fixed size.
    """
    hours = spark.range(24).select(F.format_string("%02d", F.col("id").cast("int")).alias("hour"))
    known = hourly.where(F.col("hour").isNotNull()).select("hour", "num_requests", "num_bytes")
    return (
        hours.join(F.broadcast(known), "hour", "left")
        .select(
            F.lit(site).alias("site"),
            F.lit(period).alias("period"),
            "hour",
            F.coalesce("num_requests", F.lit(0)).cast("bigint").alias("num_requests"),
            F.coalesce("num_bytes", F.lit(0)).cast("bigint").alias("num_bytes"),
        )
        .orderBy("hour")
    )


def top_series(long_reports: DataFrame, n: int = 25) -> DataFrame:
    """Each ranked report's first ``n`` rows as (report, position, label, value)."""
    value = F.coalesce(
        *[F.when(F.col("report") == r, F.col(m)) for r, m in VALUE_OF.items()]
    )
    return (
        long_reports.where(F.col("report").isin(list(VALUE_OF)) & (F.col("position") <= n))
        .select("site", "period", "report", "position", "label", value.alias("value"))
    )
