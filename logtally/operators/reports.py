"""The seven traffic reports and their per-key aggregates.

Every function takes typed requests and groups by ``by`` (default: site and
period) plus its own key, so one call covers one site or all sites at once.
Counting follows the request table's rules: a request counts when its client
address is known, byte and time sums skip nulls, and the average service time
is an integer quotient over all counted requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.fields import client_ip, utc_hour
from logtally.operators.sites import Site

BY = ("site", "period")
TOP_K = 50

RANKED_REPORTS = (
    "top_50_ips_by_requests",
    "top_50_ips_by_bytes",
    "top_50_external_referrers",
    "top_50_pages_by_requests",
    "top_50_pages_by_bytes",
    "top_50_pages_by_timetaken",
)
REPORTS = ("total_requests_bytes_per_hour",) + RANKED_REPORTS


def n_requests() -> Column:
    return F.count("remote_addr").alias("num_requests")


def n_bytes() -> Column:
    return F.sum("bytes").alias("num_bytes")


def truncated_mean(total_sql: str, count_sql: str) -> Column:
    """Integer quotient truncated toward zero; null for a null total or zero count."""
    return F.expr(f"({total_sql}) div nullif({count_sql}, 0)")


def top(df: DataFrame, measure: str, key: str, by=BY, k: int = TOP_K) -> DataFrame:
    """First ``k`` rows per ``by`` group: ``measure`` descending, then ``key``; nulls last.

    Planned as a window group limit, so each task keeps only its own top ``k``
    per group before the shuffle, and a group as large as a whole period never
    lands in one task.
    """
    w = Window.partitionBy(*by).orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(key))
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k).drop("_pos")


def total_requests_bytes_per_hour(requests: DataFrame, by=BY) -> DataFrame:
    return requests.groupBy(*by, utc_hour(F.col("ts")).alias("hour")).agg(n_requests(), n_bytes())


def traffic_by_ip(requests: DataFrame, by=BY) -> DataFrame:
    return requests.groupBy(*by, client_ip(F.col("remote_addr")).alias("ip")).agg(n_requests(), n_bytes())


def requests_by_referrer(requests: DataFrame, by=BY) -> DataFrame:
    return requests.groupBy(*by, "referrer").agg(n_requests())


def requests_by_page(requests: DataFrame, by=BY) -> DataFrame:
    return requests.groupBy(*by, "uri").agg(n_requests())


def bytes_by_page(requests: DataFrame, by=BY) -> DataFrame:
    return requests.groupBy(*by, "uri").agg(n_bytes())


def avg_time_by_page(requests: DataFrame, by=BY) -> DataFrame:
    return requests.groupBy(*by, "uri").agg(
        truncated_mean("sum(time_taken)", "count(remote_addr)").alias("avg_time")
    )


def internal_referrer(sites: list[Site], site: Column, referrer: Column) -> Column:
    """Whether a referrer points back into the row's own site (per-site literal regex)."""
    expr = None
    for s in sites:
        cond = site == F.lit(s.name)
        hit = referrer.rlike(s.internal_referrer_regex)
        expr = F.when(cond, hit) if expr is None else expr.when(cond, hit)
    return expr if expr is not None else F.lit(False)


def external_only(df: DataFrame, sites: list[Site]) -> DataFrame:
    """Drop null and internal referrers; '-' and other hosts stay."""
    r = F.col("referrer")
    return df.where(r.isNotNull() & ~internal_referrer(sites, F.col("site"), r))


def top_50_ips_by_requests(requests: DataFrame, by=BY, k: int = TOP_K) -> DataFrame:
    return top(traffic_by_ip(requests, by), "num_requests", "ip", by, k)


def top_50_ips_by_bytes(requests: DataFrame, by=BY, k: int = TOP_K) -> DataFrame:
    return top(traffic_by_ip(requests, by), "num_bytes", "ip", by, k)


def top_50_external_referrers(requests: DataFrame, sites: list[Site], by=BY, k: int = TOP_K) -> DataFrame:
    return top(external_only(requests_by_referrer(requests, by), sites), "num_requests", "referrer", by, k)


def top_50_pages_by_requests(requests: DataFrame, by=BY, k: int = TOP_K) -> DataFrame:
    return top(requests_by_page(requests, by), "num_requests", "uri", by, k)


def top_50_pages_by_bytes(requests: DataFrame, by=BY, k: int = TOP_K) -> DataFrame:
    return top(bytes_by_page(requests, by), "num_bytes", "uri", by, k)


def top_50_pages_by_timetaken(requests: DataFrame, by=BY, k: int = TOP_K) -> DataFrame:
    return top(avg_time_by_page(requests, by), "avg_time", "uri", by, k)


def all_reports(requests: DataFrame, sites: list[Site], by=BY, k: int = TOP_K) -> DataFrame:
    """The seven reports in one long table: ``by``, report, position, label and measures.

    One scan and one shuffle aggregate all four keys at once; one more small
    shuffle ranks every report with a single window.
    """
    return ranked_reports(key_totals(requests, by), sites, by, k)


def key_totals(requests: DataFrame, by=BY) -> DataFrame:
    """Requests, bytes and service time of every hour, client, referrer and page.

    Each request fans out to its four rows before the partial aggregation.
    Totals of short periods add up to those of longer ones.
    """
    keyed = requests.select(
        *by,
        "remote_addr",
        "bytes",
        "time_taken",
        F.explode(
            F.array(
                F.struct(F.lit("hour").alias("dim"), utc_hour(F.col("ts")).alias("label")),
                F.struct(F.lit("ip").alias("dim"), client_ip(F.col("remote_addr")).alias("label")),
                F.struct(F.lit("referrer").alias("dim"), F.col("referrer").alias("label")),
                F.struct(F.lit("uri").alias("dim"), F.col("uri").alias("label")),
            )
        ).alias("_k"),
    ).select(*by, "remote_addr", "bytes", "time_taken", "_k.dim", "_k.label")
    return keyed.groupBy(*by, "dim", "label").agg(
        F.count("remote_addr").alias("num_requests"),
        F.sum("bytes").alias("num_bytes"),
        F.sum("time_taken").alias("_time"),
    )


def ranked_reports(totals: DataFrame, sites: list[Site], by=BY, k: int = TOP_K) -> DataFrame:
    """The seven reports from ``key_totals``.

    ``position`` follows report order; the hourly report is ordered by hour
    with the null hour last. ``k`` must be at least 25 so that the hourly
    report (24 hours and the null hour) is never cut.
    """
    if k < 25:
        raise ValueError("k must be at least 25 to keep the whole hourly report")
    dim = F.col("dim")
    site_col = F.col("site") if "site" in by else F.lit(None)
    external = F.col("label").isNotNull() & ~internal_referrer(sites, site_col, F.col("label"))
    avg_time = truncated_mean("_time", "num_requests")
    # (report, dimension, ranking measure, measures kept)
    specs = [
        ("total_requests_bytes_per_hour", dim == "hour", F.lit(None).cast("bigint"), ("num_requests", "num_bytes")),
        ("top_50_ips_by_requests", dim == "ip", F.col("num_requests"), ("num_requests", "num_bytes")),
        ("top_50_ips_by_bytes", dim == "ip", F.col("num_bytes"), ("num_requests", "num_bytes")),
        ("top_50_external_referrers", (dim == "referrer") & external, F.col("num_requests"), ("num_requests",)),
        ("top_50_pages_by_requests", dim == "uri", F.col("num_requests"), ("num_requests",)),
        ("top_50_pages_by_bytes", dim == "uri", F.col("num_bytes"), ("num_bytes",)),
        ("top_50_pages_by_timetaken", dim == "uri", avg_time, ("avg_time",)),
    ]
    measures = {"num_requests": F.col("num_requests"), "num_bytes": F.col("num_bytes"), "avg_time": avg_time}
    entries = F.array(
        *[
            F.when(
                cond,
                F.struct(
                    F.lit(name).alias("report"),
                    rank_by.alias("rank_by"),
                    *[
                        (measures[m] if m in kept else F.lit(None).cast("bigint")).alias(m)
                        for m in ("num_requests", "num_bytes", "avg_time")
                    ],
                ),
            )
            for name, cond, rank_by, kept in specs
        ]
    )
    fanned = totals.select(*by, "label", F.explode(F.array_compact(entries)).alias("_r")).select(
        *by, "_r.report", "label", "_r.rank_by", "_r.num_requests", "_r.num_bytes", "_r.avg_time"
    )
    w = Window.partitionBy(*by, "report").orderBy(F.desc_nulls_last("rank_by"), F.asc_nulls_last("label"))
    ranked = fanned.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select(
        *by,
        "report",
        F.col("position").cast("int").alias("position"),
        "label",
        "num_requests",
        "num_bytes",
        "avg_time",
    )
