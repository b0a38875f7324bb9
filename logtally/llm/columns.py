"""Column expressions shared by the text operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The ASCII white space that separates words: space, and tab to carriage return.
BLANK = " \t\n\x0b\x0c\r"
BLANKS = "[ \\t-\\r]+"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)` with `value` computed once per row, however often `then` uses it.

    A lambda variable holds the value; a plain column would be pasted into every use,
    and inside another lambda it would be computed again for every element.
    """
    return F.transform(F.array(value), then)[0]


def words(text: Column) -> Column:
    """The words of a text in order: maximal runs without ASCII white space; none for null or blank text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANK))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, BLANKS))


def boxed(docs: DataFrame) -> DataFrame:
    """One struct column `row` that holds all columns of `docs`, so that columns added beside it never clash."""
    return docs.select(F.struct("*").alias("row"))


def literal(value: list | dict, kind: str) -> Column:
    """A nested Python value as one literal of the plan; the optimizer parses its JSON once, before the job runs."""
    return F.from_json(F.lit(json.dumps(value)), kind)
