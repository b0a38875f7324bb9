"""Session settings and the shared working folder that jobs write into."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Bytes of stored log lines that one task parses, at most, and what opening a file counts for.
TASK_BYTES, OPEN_BYTES = 16 << 20, 32 << 10


def use_utc(spark: SparkSession) -> None:
    """Report hours and TSV times are UTC wall-clock text, so pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def small_scan_tasks(spark: SparkSession, many_files: bool = False) -> Iterator[None]:
    """Within the block, actions read files in small pieces, so that all cores share the parsing of a few days' lines.

    Log lines compress well and take long to parse. In pieces of the usual size, a few days of a large table lie in one
    or two tasks. With ``many_files``, a task takes hundreds of small files instead of some thirty.
    """
    wanted = {"spark.sql.files.maxPartitionBytes": TASK_BYTES} | ({"spark.sql.files.openCostInBytes": OPEN_BYTES} if many_files else {})
    before = {name: spark.conf.get(name) for name in wanted}
    jvm = spark.sparkContext._jvm
    for name, size in wanted.items():
        spark.conf.set(name, min(size, jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before[name])))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their request tables, reports, progress markers and lineage
    checkpoints under it, so every executor sees the same files. The setting
    must be made when the session is created; there is no local fallback.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Working folder for one input dataset, under the shared folder.

    Different input folders get different roots, so jobs over two datasets in
    one session never overwrite each other's tables.
    """
    norm = os.path.normpath(str(data_dir))
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]
    name = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(norm))
    return f"{shared_dir(spark)}/logtally/{name}-{tag}"
