"""Who comes to a site: distinct clients of any period, returning visitors and busy networks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.fields import client_ip, client_key
from logtally.operators.periods import with_spans

#: A sketch keeps 2 to this power registers of a byte: 32 KB at most, with a standard error of 0.6 %.
PRECISION = 15

#: A network is busy when it makes one in so many of its site's requests.
BUSY = 100


def client_sketches(requests: DataFrame) -> DataFrame:
    """(site, log_date, clients): one sketch of the day's IPv4 clients, of bounded size; sketches can be merged."""
    sketch = F.hll_sketch_agg(client_ip(F.col("remote_addr")), F.lit(PRECISION))
    return requests.groupBy("site", "log_date").agg(sketch.alias("clients"))


def clients_per_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct clients of every day, week and month, from daily sketches alone."""
    merged = with_spans(sketches).groupBy("site", "timeframe", "period").agg(F.hll_union_agg("clients").alias("clients"))
    return merged.select("site", "timeframe", "period", F.hll_sketch_estimate("clients").alias("est_clients"))


def returning_visitors(requests: DataFrame) -> DataFrame:
    """Per site and week of first visit: how many of these clients came back in each later week, and on how many days.

    One shuffle brings each client's days together, a short list however many requests it made. Weeks begin on Sunday
    and run up to the site's last one, also when nobody came back.
    """

    def sunday(day: Column) -> Column:
        return F.date_sub(day, F.dayofweek(day) - 1)

    seen = requests.select("site", client_key(F.col("remote_addr")).alias("client"), "log_date").where("client IS NOT NULL")
    clients = seen.groupBy("site", "client").agg(F.collect_set("log_date").alias("days"))
    weeks = F.transform("days", sunday)
    active = F.transform(F.array_distinct(weeks), lambda week: F.struct(week.alias("week"), F.size(F.filter(weeks, lambda w: w == week)).alias("days")))
    each = clients.select("site", sunday(F.array_min("days")).alias("cohort_week"), F.inline(active))
    counts = each.groupBy("site", "cohort_week", "week").agg(F.count(F.lit(1)).alias("num_active"), F.sum("days").alias("num_active_days")).checkpoint()
    last = counts.groupBy("site").agg(F.max("week").alias("last"))
    cohorts = counts.where("week = cohort_week").select("site", "cohort_week", F.col("num_active").alias("num_clients")).join(last, "site")
    grid = cohorts.select("site", "cohort_week", "num_clients", F.explode(F.expr("sequence(cohort_week, last, interval 7 days)")).alias("week"))
    found = grid.join(counts, ["site", "cohort_week", "week"], "left").fillna(0, ["num_active", "num_active_days"])
    return found.select("site", "cohort_week", "week", "num_clients", "num_active", "num_active_days")


def busy_networks(requests: DataFrame, one_in: int = BUSY) -> DataFrame:
    """Networks of 32, 24, 16 and 8 bits that make at least one in `one_in` of a site's requests without their busy parts.

    Requests are summed per address first. Each wider network then adds up what its parts have left over, so every
    level is far smaller than the one before.
    """
    octets = F.transform(F.split(client_ip(F.col("remote_addr")), r"\."), lambda octet: octet.try_cast("int"))
    known = requests.select("site", octets.alias("octets")).where(F.forall("octets", lambda o: F.coalesce(o <= 255, F.lit(False))))
    address = F.aggregate("octets", F.lit(0).cast("long"), lambda n, octet: n * 256 + octet)
    level = known.groupBy("site", address.alias("network")).agg(F.count(F.lit(1)).alias("num_requests")).checkpoint()
    totals = level.groupBy("site").agg(F.sum("num_requests").alias("total"))
    level = level.join(totals, "site").select("*", F.col("num_requests").alias("own_requests"), F.lit(1).cast("long").alias("num_clients"))
    listed = []
    for bits in (32, 24, 16, 8):
        busy = F.col("own_requests") * one_in >= F.col("total")
        first = F.col("network") * (1 << (32 - bits))
        name = F.format_string(f"%d.%d.%d.%d/{bits}", *[F.shiftright(first, at) % 256 for at in (24, 16, 8, 0)])
        listed.append(level.where(busy).select("site", name.alias("network"), "own_requests", "num_requests", "num_clients"))
        level = level.groupBy("site", F.shiftright("network", 8).alias("network"), "total").agg(
            F.sum("num_requests").alias("num_requests"), F.sum(F.when(busy, 0).otherwise(F.col("own_requests"))).alias("own_requests"), F.sum("num_clients").alias("num_clients")
        )
    return reduce(DataFrame.union, listed)
