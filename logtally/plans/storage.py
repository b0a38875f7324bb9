"""Partitioned Parquet tables under a dataset's working folder.

A rerun replaces exactly the partitions it targets: Spark's dynamic partition
overwrite swaps in every partition that received rows, and a target that
received none is overwritten with an empty file set, so a day that lost all
its lines ends up empty instead of keeping stale rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Characters Spark escapes in partition directory names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')

TABLE_MARKER = "_logtally_table"


def escape_path_name(value: str) -> str:
    out = []
    for ch in value:
        if ch in _ESCAPED or ord(ch) < 0x20:
            out.append("%%%02X" % ord(ch))
        else:
            out.append(ch)
    return "".join(out)


def partition_path(root: str, values: dict) -> str:
    parts = []
    for col, v in values.items():
        text = v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else str(v)
        parts.append(f"{col}={escape_path_name(text)}")
    return root.rstrip("/") + "/" + "/".join(parts)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def create_file(spark: SparkSession, path: str) -> None:
    """Leave an empty file, as a mark."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


@contextmanager
def copy_markers(spark: SparkSession, root: str, partitions: list[dict]) -> Iterator[None]:
    """Put the marks that lie in these partitions back after the block has rewritten them with the same rows."""
    marks = []
    for values in partitions:
        p, fs = _fs(spark, partition_path(root, values))
        marks += [f"{partition_path(root, values)}/{name}" for s in fs.listStatus(p) if (name := s.getPath().getName()).startswith("_")]
    yield
    for path in marks:
        create_file(spark, path)


def mark_table(spark: SparkSession, root: str) -> None:
    """Leave a marker showing that this library created the table at ``root``."""
    if not is_marked_table(spark, root):
        create_file(spark, f"{root.rstrip('/')}/{TABLE_MARKER}")


def is_marked_table(spark: SparkSession, root: str) -> bool:
    return path_exists(spark, f"{root.rstrip('/')}/{TABLE_MARKER}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def delete_partition_dir(spark: SparkSession, root: str, path: str) -> bool:
    """Delete one partition directory, refusing anything outside a marked table root."""
    root = root.rstrip("/")
    if not path.startswith(root + "/") or "=" not in path[len(root) + 1 :]:
        raise ValueError(f"{path} is not a partition of {root}")
    if not is_marked_table(spark, root):
        raise ValueError(f"{root} was not created by this library; refusing to delete")
    p, fs = _fs(spark, path)
    return bool(fs.delete(p, True))


def read_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with a declared schema (partition columns included).

    A table that does not exist yet reads as empty.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def _data_files(spark: SparkSession, path: str) -> set[str]:
    """Names of the data files in a partition folder; markers don't count."""
    p, fs = _fs(spark, path)
    names = {s.getPath().getName() for s in fs.listStatus(p)} if fs.exists(p) else set()
    return {name for name in names if not name.startswith(("_", "."))}


def replace_partitions(
    df: DataFrame,
    root: str,
    partition_cols: tuple[str, ...],
    targets: list[dict],
    schema: StructType,
) -> None:
    """Make each target partition hold exactly ``df``'s rows for it, which must all lie in the targets.

    ``df`` is computed and written once, rebalanced so that each partition gets few files. A target whose
    files are the same afterwards received no rows and is emptied.
    """
    spark = df.sparkSession
    mark_table(spark, root)
    before = {path: files for t in targets if (files := _data_files(spark, path := partition_path(root, t)))}
    (
        df.hint("rebalance", *[F.col(c) for c in partition_cols])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(root)
    )
    empty = spark.createDataFrame([], StructType([f for f in schema.fields if f.name not in partition_cols]))
    for path, files in before.items():
        if _data_files(spark, path) == files:
            empty.write.mode("overwrite").parquet(path)
