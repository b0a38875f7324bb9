"""Behavioural analyses: automated clients, unusual hours and short-term forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.fields import client_key, utc_hour

# Agents that announce automation.
BOT_AGENT = r"(?i)(bot|crawl|spider|slurp|scrape|fetch|monitor|uptime|watcher|curl|wget|python|java/|go-http|httpclient|headless|phantom)"
# Static assets, by URI path extension.
ASSET_URI = r"(?i)\.(css|js|png|jpe?g|gif|svg|ico|webp|woff2?|ttf|map)(\?|$)"


def client_behaviour(requests: DataFrame, by=("site", "period")) -> DataFrame:
    """Per client of each site and period: rate, breadth, asset share and agent signals.

    A client is its IPv4 address, however it is written, or else its address text. ``is_automated`` holds when the agent says
    so, when the client fetched robots.txt, or when it is fast and skips
    assets: at least 30 requests in some minute, or 100 requests with under
    5% assets and no referrer on most of them. ``score`` adds the signals.
    """
    minute = F.date_trunc("minute", "ts")
    # One pass over the requests sums them per client and minute; minutes then add up to clients.
    minutes = (
        requests.where(F.col("remote_addr").isNotNull())
        .groupBy(*by, client_key(F.col("remote_addr")).alias("client"), minute.alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.hll_sketch_agg("uri").alias("uris"),
            F.count_if(F.col("uri").rlike(ASSET_URI)).alias("assets"),
            F.count_if(F.col("user_agent").rlike(BOT_AGENT)).alias("bot_agents"),
            F.count_if(F.col("uri").startswith("/robots.txt")).alias("robots_hits"),
            F.count_if(F.col("referrer").isNull() | (F.col("referrer") == "-")).alias("no_referrers"),
        )
    )
    joined = minutes.groupBy(*by, "client").agg(
        F.sum("n").alias("num_requests"),
        F.hll_sketch_estimate(F.hll_union_agg("uris")).alias("distinct_pages"),
        (F.sum("assets") / F.sum("n")).alias("asset_share"),
        (F.sum("bot_agents") / F.sum("n")).alias("bot_agent_share"),
        F.sum("robots_hits").alias("robots_hits"),
        (F.sum("no_referrers") / F.sum("n")).alias("no_referrer_share"),
        F.coalesce(F.max(F.when(F.col("minute").isNotNull(), F.col("n"))), F.lit(0)).alias("peak_per_minute"),
    )
    fast = F.col("peak_per_minute") >= 30
    bulk = (F.col("num_requests") >= 100) & (F.col("asset_share") < 0.05) & (F.col("no_referrer_share") > 0.5)
    agent = F.col("bot_agent_share") > 0.5
    robots = F.col("robots_hits") > 0
    score = sum(c.cast("int") for c in (fast, bulk, agent, robots))
    return joined.select(
        *by,
        "client",
        "num_requests",
        "distinct_pages",
        F.round("asset_share", 4).alias("asset_share"),
        F.round("bot_agent_share", 4).alias("bot_agent_share"),
        "robots_hits",
        F.round("no_referrer_share", 4).alias("no_referrer_share"),
        F.col("peak_per_minute").cast("bigint").alias("peak_per_minute"),
        score.alias("score"),
        (agent | robots | fast | bulk).alias("is_automated"),
    )


def hourly_anomalies(requests: DataFrame, z: float = 4.0, min_history: int = 3) -> DataFrame:
    """Flag (site, day, hour) cells far from the site's usual traffic for that weekday and hour.

    Hours and whole days without traffic count as zero, from the first to the last day of all sites. The baseline of a cell leaves the
    cell itself out (mean and deviation of the other weeks), so a spike does
    not hide itself. The deviation is at least a tenth of the mean and its square
    root, so that a few steady weeks don't make every change a large one. Flagged when either measure's z-score reaches ``z``.
    """
    # A few thousand rows a year, so what follows reads no requests again.
    totals = requests.groupBy("site", "log_date", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count("remote_addr").alias("num_requests"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("num_bytes")
    ).checkpoint()
    hourly = totals.where(F.col("hour").isNotNull())
    everyone = Window.partitionBy()
    spans = totals.groupBy("site").agg(F.min("log_date").alias("first"), F.max("log_date").alias("last"))
    spans = spans.select("site", F.min("first").over(everyone).alias("first"), F.max("last").over(everyone).alias("last"))
    days = spans.select("site", F.explode(F.sequence("first", "last")).alias("log_date"))
    grid = days.select("site", "log_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")).select(
        "site", "log_date", F.format_string("%02d", "_h").alias("hour")
    )
    cells = grid.join(hourly, ["site", "log_date", "hour"], "left").fillna({"num_requests": 0, "num_bytes": 0})
    cells = cells.withColumn("weekday", F.dayofweek("log_date"))
    w = Window.partitionBy("site", "weekday", "hour")
    out = cells
    for m in ("num_requests", "num_bytes"):
        x = F.col(m).cast("double")
        n = F.count(F.lit(1)).over(w) - 1
        s1 = F.sum(x).over(w) - x
        s2 = F.sum(x * x).over(w) - x * x
        mean = s1 / n
        var = (s2 - n * mean * mean) / (n - 1)
        sd = F.greatest(F.sqrt(F.greatest(var, F.lit(0.0))), mean / 10, F.sqrt(F.greatest(mean, F.lit(1.0))))
        short = m.replace("num_", "")
        out = out.withColumn(f"expected_{short}", F.when(n >= min_history, mean)).withColumn(
            f"z_{short}",
            F.when(n >= min_history, (x - mean) / sd),
        )
    flag = (F.abs(F.col("z_requests")) >= z) | (F.abs(F.col("z_bytes")) >= z)
    return out.select(
        "site",
        "log_date",
        "hour",
        "weekday",
        "num_requests",
        "num_bytes",
        F.round("expected_requests", 3).alias("expected_requests"),
        F.round("expected_bytes", 3).alias("expected_bytes"),
        F.round("z_requests", 3).alias("z_requests"),
        F.round("z_bytes", 3).alias("z_bytes"),
        F.coalesce(flag, F.lit(False)).alias("is_anomaly"),
    )


def daily_forecast(totals: DataFrame, horizon: int = 7, half_life: float = 10.0) -> DataFrame:
    """Forecast daily requests and bytes for the ``horizon`` days after the last day of all sites.

    Model per site: a least-squares line over its whole history times a weekday
    factor (the weekday's mean over the overall mean). A day counts half as much
    as one ``half_life`` days after it, so that a change of level wears off.
    Days without traffic count as zero, also at the end of a site's history.
    """
    span = totals.groupBy("site").agg(F.min("log_date").alias("first"), F.max("log_date").alias("last"))
    span = span.withColumn("last", F.max("last").over(Window.partitionBy()))
    days = span.select("site", "last", F.explode(F.sequence("first", "last")).alias("log_date"))
    daily = days.join(totals, ["site", "log_date"], "left").select(
        "site",
        "last",
        F.datediff("log_date", "last").cast("double").alias("t"),
        F.dayofweek("log_date").alias("weekday"),
        *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("num_requests", "num_bytes")],
    )
    daily = daily.withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life))

    def mean(value: Column) -> Column:
        return F.sum(F.col("w") * value) / F.sum("w")

    t = F.col("t")
    measures = {"num_requests": "est_requests", "num_bytes": "est_bytes"}
    fit = daily.groupBy("site", "last").agg(
        mean(t).alias("t"),
        mean(t * t).alias("tt"),
        *[mean(F.col(m)).alias(m) for m in measures],
        *[mean(t * F.col(m)).alias(f"t_{m}") for m in measures],
    )
    usual = daily.groupBy("site", "weekday").agg(*[mean(F.col(m)).alias(f"usual_{m}") for m in measures])
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    ahead = ahead.withColumn("forecast_date", F.date_add("last", F.col("horizon"))).withColumn("weekday", F.dayofweek("forecast_date"))

    def predict(m: str) -> Column:
        level = F.col(m)
        slope = F.coalesce(F.try_divide(F.col(f"t_{m}") - t * level, F.col("tt") - t * t), F.lit(0.0))
        factor = F.coalesce(F.try_divide(F.col(f"usual_{m}"), level), F.lit(1.0))
        return F.round(F.greatest((level + slope * (F.col("horizon") - t)) * factor, F.lit(0.0)), 1)

    return ahead.join(usual, ["site", "weekday"], "left").select(
        "site", "forecast_date", F.col("horizon").cast("int").alias("horizon"), *[predict(m).alias(name) for m, name in measures.items()]
    )
