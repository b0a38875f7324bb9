"""Reporting periods: a day, a Sunday-to-Saturday week or the previous month."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMEFRAMES = ("daily", "weekly", "monthly")


@dataclass(frozen=True)
class Period:
    timeframe: str
    start: dt.date
    end: dt.date  # exclusive
    label: str

    def days(self) -> list[dt.date]:
        n = (self.end - self.start).days
        return [self.start + dt.timedelta(days=i) for i in range(n)]


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def resolve_period(timeframe: str, as_of) -> Period:
    """The period a run on ``as_of`` reports on.

    - daily: yesterday, labelled ``YYYY_MM_DD``.
    - weekly: the Sunday-to-Saturday week containing yesterday, labelled
      ``week-<Sunday as YYYY_MM_DD>``; the whole week, however much has passed.
    - monthly: the calendar month before ``as_of``'s month, labelled
      ``month-YYYY_MM``; January rolls back to December of the year before.
    """
    if timeframe not in TIMEFRAMES:
        raise ValueError(f"unknown timeframe {timeframe!r}; expected one of {TIMEFRAMES}")
    as_of = as_date(as_of)
    y = as_of - dt.timedelta(days=1)
    if timeframe == "daily":
        return Period(timeframe, y, as_of, y.strftime("%Y_%m_%d"))
    if timeframe == "weekly":
        sunday = y - dt.timedelta(days=(y.weekday() + 1) % 7)
        return Period(timeframe, sunday, sunday + dt.timedelta(days=7), "week-" + sunday.strftime("%Y_%m_%d"))
    end = as_of.replace(day=1)
    start = (end - dt.timedelta(days=1)).replace(day=1)
    return Period(timeframe, start, end, "month-" + start.strftime("%Y_%m"))


def with_spans(days: DataFrame) -> DataFrame:
    """Each row once for its day, its Sunday-to-Saturday week and its calendar month, labelled as report periods."""
    day = F.col("log_date")
    sunday = F.date_sub(day, F.dayofweek(day) - 1)
    labels = (
        F.date_format(day, "yyyy_MM_dd"),
        F.concat(F.lit("week-"), F.date_format(sunday, "yyyy_MM_dd")),
        F.concat(F.lit("month-"), F.date_format(day, "yyyy_MM")),
    )
    spans = F.array(*[F.struct(F.lit(t).alias("timeframe"), label.alias("period")) for t, label in zip(TIMEFRAMES, labels)])
    return days.select("*", F.inline(spans))
