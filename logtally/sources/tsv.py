"""Nine-field tab-separated requests: the legacy storage form.

Fields, in order: client address, method, URI, status, referrer, user agent,
service time in microseconds, request time as ``yyyy-MM-ddTHH:mm:ss.SSSZ``
(UTC) and bytes. Files are headerless; an empty field is null. The CSV reader
is not used: with quoting off it still mangles fields, so lines are read as
text and split on tabs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.fields import TSV_TIME_FORMAT, integer_or_null, nonempty, tsv_time_to_utc
from logtally.operators.importer import REQUEST_FIELDS

TEXT_FIELDS = ("remote_addr", "method", "uri", "referrer", "user_agent")


def fields_from_tsv(line: Column) -> list[Column]:
    """The nine typed request columns of a TSV line; missing pieces are null, extras ignored."""
    parts = F.split(line, "\t", -1)

    def piece(i: int) -> Column:
        return nonempty(F.get(parts, i))

    return [
        piece(0).alias("remote_addr"),
        piece(1).alias("method"),
        piece(2).alias("uri"),
        integer_or_null(piece(3), "int").alias("status"),
        piece(4).alias("referrer"),
        piece(5).alias("user_agent"),
        integer_or_null(piece(6), "bigint").alias("time_taken"),
        tsv_time_to_utc(piece(7)).alias("ts"),
        integer_or_null(piece(8), "bigint").alias("bytes"),
    ]


def tab_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, "\t", ""))


def to_tsv_line(df: DataFrame) -> DataFrame:
    """One ``value`` text column per request: nulls empty, tabs and line feeds as spaces."""

    def text(c: str) -> Column:
        return F.coalesce(F.regexp_replace(F.col(c), "[\t\n]", " "), F.lit(""))

    def number(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    cols = []
    for c in REQUEST_FIELDS:
        if c in TEXT_FIELDS:
            cols.append(text(c))
        elif c == "ts":
            cols.append(F.coalesce(F.date_format("ts", TSV_TIME_FORMAT), F.lit("")))
        else:
            cols.append(number(c))
    return df.select(F.concat_ws("\t", *cols).alias("value"))


def write_requests_tsv(df: DataFrame, path: str) -> None:
    """Write requests as gzip-compressed headerless TSV files under ``path`` (replacing it)."""
    to_tsv_line(df).write.mode("overwrite").options(compression="gzip", lineSep="\n").text(path)


def read_requests_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read TSV request files (plain or gzip, any depth) with the nine-field schema."""
    lines = spark.read.options(recursiveFileLookup="true", lineSep="\n").text(path)
    return lines.select(*fields_from_tsv(F.col("value")))


def scan_request_archive(request_archive: DataFrame) -> DataFrame:
    """The archive's TSV lines as typed requests, with their stored file position."""
    return request_archive.select(
        "site", "log_date", "part_file", "line_no", *fields_from_tsv(F.col("tsv_line"))
    )
