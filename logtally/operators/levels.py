"""Lasting changes in a site's daily traffic."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days of a level, at least, and how much each level must save, in units of the usual change from day to day.
LEAST_DAYS, PENALTY = 7, 3.0

LEVELS = "site string, first_day date, last_day date, mean_requests double, change double"


def divide(values: np.ndarray, least: int = LEAST_DAYS, penalty: float = PENALTY) -> list[int]:
    """First positions of the levels in the cheapest division of a series.

    A division costs the squared distance of all values from their level's mean, and a fixed price for each level that
    grows with how much the series moves from one day to the next.
    """
    n = len(values)
    if n < 2 * least or (values == values[0]).all():
        return [0]
    price = penalty * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    centred = values - values.mean()
    sums, squares = np.concatenate([[0], centred.cumsum()]), np.concatenate([[0], (centred**2).cumsum()])
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for stop in range(least, n + 1):
        first = np.arange(stop - least + 1)
        spread = squares[stop] - squares[first] - (sums[stop] - sums[first]) ** 2 / (stop - first)
        whole = cost[first] + spread + price
        start[stop] = whole.argmin()
        cost[stop] = whole[start[stop]]
    starts, stop = [], n
    while stop:
        stop = int(start[stop])
        starts.append(stop)
    return starts[::-1]


def level_shifts(totals: DataFrame) -> DataFrame:
    """The levels of each site's daily requests, from `totals` (site, log_date, num_requests), one row per level.

    Requests are compared by their logarithm. Days without requests between the first and the last one count as zero.
    A task sees one number per day of a site.
    """

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        known = days.set_index(pd.to_datetime(days["log_date"]))["num_requests"].sort_index()
        daily = known.reindex(pd.date_range(known.index[0], known.index[-1]), fill_value=0).astype(float)
        starts = divide(np.log1p(daily.to_numpy()))
        stops = [*starts[1:], len(daily)]
        means = [daily.iloc[a:b].mean() for a, b in zip(starts, stops)]
        change = [None, *[b / a if a else None for a, b in zip(means, means[1:])]]
        return pd.DataFrame({
            "site": days["site"].iloc[0], "first_day": daily.index[starts].date, "last_day": daily.index[[b - 1 for b in stops]].date,
            "mean_requests": means, "change": pd.Series(change, dtype=object),
        })

    return totals.select("site", "log_date", F.col("num_requests")).groupBy("site").applyInPandas(levels, LEVELS)
