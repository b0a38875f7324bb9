"""Import quality: what each delivered file held, and virtual hosts no site claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.parse import with_fields
from logtally.operators.sites import Site, any_site_claims


def import_quality_by_file(
    log_lines: DataFrame, log_files: DataFrame, formats: dict[str, str], sites: list[Site]
) -> DataFrame:
    """Per delivery: lines, malformed lines, lines some valid site claims, and the rest.

    Lines are counted per delivery before meeting ``log_files``, so the join
    sees one row per delivery on each side.
    """
    fields = with_fields(log_lines, formats, keep=("delivery_id",))
    claimed = any_site_claims(sites, F.col("server_name"))
    counts = fields.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.count_if(~F.col("well_formed")).alias("num_malformed"),
        F.count_if(F.col("well_formed") & claimed).alias("num_matched"),
        F.count_if(F.col("well_formed") & ~claimed).alias("num_unmatched"),
    )
    joined = log_files.select("delivery_id", "source_host", "log_date", "file_name").join(counts, "delivery_id", "left")
    return joined.select(
        "delivery_id",
        "source_host",
        "log_date",
        "file_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("num_lines", "num_malformed", "num_matched", "num_unmatched")],
    )


def unmatched_virtual_hosts(log_lines: DataFrame, formats: dict[str, str], sites: list[Site]) -> DataFrame:
    """Virtual hosts of well-formed lines that no valid site pattern wholly matches."""
    fields = with_fields(log_lines, formats, keep=("log_date",))
    return (
        fields.where(F.col("well_formed") & ~any_site_claims(sites, F.col("server_name")))
        .groupBy("server_name")
        .agg(
            F.count(F.lit(1)).alias("num_lines"),
            F.min("log_date").alias("first_log_date"),
            F.max("log_date").alias("last_log_date"),
        )
    )
