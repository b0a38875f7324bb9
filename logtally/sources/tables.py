"""The five input tables of an access-log dataset, opened lazily from Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("log_lines", "log_files", "log_servers", "site_profiles", "request_archive")


class LogTables:
    """Handles on the input tables; each is opened on first use only.

    - ``log_lines``: one row per line of a delivered log file.
    - ``log_files``: one row per delivery (file copy) from a server.
    - ``log_servers``: server name, log format and datacenter.
    - ``site_profiles``: site name, virtual-host pattern, server glob, retention.
    - ``request_archive``: legacy requests stored as nine-field TSV text.

    Frames passed by keyword are used as given (e.g. a stream's micro-batch).
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self.spark = spark
        self._dir = str(data_dir).rstrip("/") if data_dir else None
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self._dir is None:
                raise AttributeError(f"table {name} was not given")
            frames[name] = self.spark.read.parquet(f"{self._dir}/{name}.parquet")
        return frames[name]


def load_tables(spark: SparkSession, data_dir: str) -> LogTables:
    """Open ``<data_dir>/<table>.parquet`` for each input table, on first use."""
    return LogTables(spark, data_dir)
