"""Approximate reports with stated error bounds.

Heavy hitters come from Spark's frequent-items sketches: each task keeps a
bounded number of counters per group, so only these are shuffled however many
distinct keys there are. Every estimate is within 3.5 / ``tracked`` of the
group's counted rows; with the default of 10,000 that is 0.00035 of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.fields import utc_hour

#: Values that a sketch keeps counters for.
TRACKED = 10_000


def heavy_hitters(df: DataFrame, by: list[str], key: str, k: int = 50, tracked: int = TRACKED) -> DataFrame:
    """Top ``k`` values of ``key`` per ``by`` group by estimated row count, null among them.

    Each row of ``df`` counts once.
    """
    top = df.groupBy(*by).agg(F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(*by, F.inline("top")).toDF(*by, key, "est")


def time_percentiles(requests: DataFrame, by=("site", "period"), accuracy: int = 10000) -> DataFrame:
    """Median and 95th-percentile service time per page, beside the exact count of timed requests.

    ``percentile_approx`` returns values that occur in the data, with rank error
    at most ``num_timed / accuracy``.
    """
    return (
        requests.where(F.col("time_taken").isNotNull())
        .groupBy(*by, "uri")
        .agg(
            F.count("time_taken").alias("num_timed"),
            F.percentile_approx("time_taken", [0.5, 0.95], accuracy).alias("_q"),
        )
        .select(*by, "uri", "num_timed", F.col("_q")[0].alias("p50_time"), F.col("_q")[1].alias("p95_time"))
    )


def sample_uniform(keys: list[str], seed: int):
    """A uniform [0, 1) draw per row from a hash of ``keys`` and ``seed``: reruns agree."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sampled_hourly(
    requests: DataFrame, fraction: float = 0.01, seed: int = 17, by=("site", "period"), keys=("site", "delivery_id", "line_no"), groups: DataFrame | None = None
) -> DataFrame:
    """Hourly requests and bytes estimated from a seeded Bernoulli sample, scaled by 1/fraction.

    Every hour '00' to '23' appears for each row of ``groups`` (by default the groups of ``requests``), also without traffic; rows without a time are dropped.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    kept = requests.where(F.col("ts").isNotNull() & (sample_uniform(list(keys), seed) < fraction))
    est = kept.groupBy(*by, utc_hour(F.col("ts")).alias("hour")).agg(
        (F.count("remote_addr") / fraction).alias("est_requests"),
        (F.coalesce(F.sum("bytes"), F.lit(0)) / fraction).alias("est_bytes"),
    )
    groups = requests.select(*by).distinct() if groups is None else groups.select(*by)
    hours = groups.select(*by, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")).select(
        *by, F.format_string("%02d", "_h").alias("hour")
    )
    return hours.join(est, [*by, "hour"], "left").select(
        *by,
        "hour",
        F.coalesce("est_requests", F.lit(0.0)).alias("est_requests"),
        F.coalesce("est_bytes", F.lit(0.0)).alias("est_bytes"),
    )
