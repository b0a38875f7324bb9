"""What every job needs: the session in UTC, the input tables and the site config."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logtally.operators.periods import as_date
from logtally.operators.sites import Site, cached_config, read_server_formats, read_sites, valid_sites
from logtally.session import dataset_root, use_utc
from logtally.sources.tables import LogTables, load_tables


@dataclass
class JobContext:
    spark: SparkSession
    data_dir: str
    tables: LogTables
    _sites: list[Site] | None = field(default=None, repr=False)
    _formats: dict[str, str] | None = field(default=None, repr=False)

    @property
    def sites(self) -> list[Site]:
        """Every configured site, valid or not, ordered by name."""
        if self._sites is None:
            self._sites = read_sites(self.spark, self.tables.site_profiles)
        return self._sites

    @property
    def formats(self) -> dict[str, str]:
        if self._formats is None:
            self._formats = read_server_formats(self.tables.log_servers)
        return self._formats

    def valid_sites(self, only: str | None = None) -> list[Site]:
        return valid_sites(self.sites, only)

    def one_site(self, site: str | None) -> Site:
        """The named site, or the first valid site by name; it must be valid."""
        if site is None:
            ok = self.valid_sites()
            if not ok:
                raise ValueError("no site has a valid pattern")
            return ok[0]
        return self.valid_sites(site)[0]

    def _day_span(self) -> tuple:
        """(first, newest) file day delivered, computed once per version of ``log_files``."""
        files = self.tables.log_files

        def build():
            return tuple(files.agg(F.min("log_date"), F.max("log_date")).first())

        first, last = cached_config(files, "log_files day span", build)
        if last is None:
            raise ValueError("log_files is empty")
        return as_date(first), as_date(last)

    def latest_day(self) -> dt.date:
        """The newest file day delivered."""
        return self._day_span()[1]

    def first_day(self) -> dt.date:
        """The oldest file day delivered."""
        return self._day_span()[0]

    def as_of(self, value=None) -> dt.date:
        """``value``, or the day after the newest delivered file day (a nightly run's date)."""
        if value is not None:
            return as_date(value)
        return self.latest_day() + dt.timedelta(days=1)

    def root(self, warehouse: str | None = None) -> str:
        """Folder holding this dataset's request table, reports and progress."""
        return warehouse.rstrip("/") if warehouse else dataset_root(self.spark, self.data_dir)


def job_context(spark: SparkSession, data_dir: str) -> JobContext:
    use_utc(spark)
    return JobContext(spark=spark, data_dir=data_dir, tables=load_tables(spark, data_dir))
