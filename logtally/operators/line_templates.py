"""Recurring shapes of malformed log lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A shape with a smaller share of its format's malformed lines is shortened until it recurs.
LEAST_SHARE = 0.01
#: What stands for the rest of a shortened shape.
REST = "..."

# Replacements that turn a line into its shape, in this order. \u0001 stands for a quote inside a quoted field.
SHAPES = (
    (r"[\x00-\x08\x0E-\x1F\x7F\x{FFFD}]+", "<binary>"),
    (r'\\"', "\u0001"),
    (r"\[\d+/\w+/\d+:[\d:]+ [+-]\d+\]", "[time]"),
    (r'"[^" ]+ [^"]*HTTP[^"]*"', "<request>"),
    (r'"[A-Z]+ [^"]*"', "<request-without-protocol>"),
    (r'"[0-9a-f.:]*[0-9]+[.:][0-9a-f.:]*"', "<one-address>"),
    (r'"[0-9a-f.:]*[.:][0-9a-f.:]*, [0-9a-f.:]+"', "<two-addresses>"),
    (r'"[0-9a-f.:]*[.:][0-9a-f.:]*(, [0-9a-f.:]+){2,}"', "<more-addresses>"),
    (r'""', "<empty>"),
    (r'"[^"]*\x01[^"]*"', "<text-with-quotes>"),
    (r'"[^"]*"', "<text>"),
    (r'"[^"]*$', "<open-text>"),
    (r"\[[^\]]*$", "<open-time>"),
    (r"(?<![^ ])[^ <\[][^ ]*", "*"),
)


def line_shape(line: Column) -> Column:
    """A line's fields by kind: `*` for a bare word or number, and a name for quoted and bracketed ones."""
    return reduce(lambda text, step: F.regexp_replace(text, *map(F.lit, step)), SHAPES, line)


def malformed_line_templates(malformed: DataFrame, formats: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Templates of the malformed lines of each log format, with counts that add up to all of them.

    Lines are counted by shape. Rare shapes, such as those of lines cut off anywhere, are counted by their longest
    beginning that enough of them share. One row per template, with days, servers and the smallest line as an example.
    """
    lines = malformed.join(formats.select("source_host", "log_format"), "source_host", "left")
    shapes = lines.groupBy("log_format", line_shape(F.col("line")).alias("shape")).agg(
        F.count(F.lit(1)).alias("num_lines"), F.min("log_date").alias("first_log_date"), F.max("log_date").alias("last_log_date"),
        F.collect_set("source_host").alias("hosts"), F.min("line").alias("example"),
    ).checkpoint()
    totals = shapes.groupBy(F.col("log_format").alias("of")).agg(F.sum("num_lines").alias("total"))
    sized = shapes.join(F.broadcast(totals), F.col("log_format").eqNullSafe(F.col("of"))).drop("of")
    enough = F.lit(least_share) * F.col("total")
    tokens = F.split("shape", " ")
    beginnings = F.transform(F.sequence(F.lit(0), F.size(tokens) - 1), lambda n: F.concat_ws(" ", F.slice(tokens, 1, n), F.array(F.lit(REST))))
    rare = sized.where(F.col("num_lines") < enough).withColumn("beginnings", beginnings)
    shared = rare.select("log_format", "total", "num_lines", F.explode("beginnings").alias("template")).groupBy("log_format", "total", "template").agg(F.sum("num_lines").alias("n"))
    kept = shared.where(F.col("n") >= enough).groupBy(F.col("log_format").alias("of")).agg(F.collect_set("template").alias("kept"))
    placed = rare.join(kept, F.col("log_format").eqNullSafe(F.col("of")), "left")
    # The longest beginning is the last one; if none recurs, only the rest remains.
    longest = F.coalesce(F.element_at(F.array_intersect("beginnings", "kept"), -1), F.lit(REST))
    columns = ("log_format", "template", "num_lines", "first_log_date", "last_log_date", "hosts", "example")
    both = sized.where(F.col("num_lines") >= enough).withColumn("template", F.col("shape")).select(*columns).union(placed.withColumn("template", longest).select(*columns))
    return both.groupBy("log_format", "template").agg(
        F.sum("num_lines").alias("num_lines"), F.min("first_log_date").alias("first_log_date"), F.max("last_log_date").alias("last_log_date"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hosts")))).alias("num_servers"), F.min("example").alias("example"),
    )
