"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, by: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """``rows`` with their ``place`` in each group of ``by``, from 0, in this order.

    A window would sort each group in one task. Here all rows are sorted by range over all tasks, and only the number of
    rows of each group and range is added up. The columns of ``by`` must not be null.
    """
    ranged = rows.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(*by, "_range", F.coalesce(before, F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(*by, "_range").orderBy(*order)) - 1
    return ranged.withColumn("_own", own).join(starts, [*by, "_range"]).withColumn("place", F.col("_start") + F.col("_own")).drop("_range", "_own", "_start")
