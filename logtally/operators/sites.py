"""Site and server configuration, read once on the driver.

``site_profiles`` and ``log_servers`` hold one row per web site and per log
server, and do not grow with traffic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.globs import glob_to_regex

DEFAULT_RETENTION_DAYS = 35


@dataclass(frozen=True)
class Site:
    """A configured web site; ``valid`` says whether its pattern compiles.

    A site whose host glob is broken has no servers: nothing is imported for it,
    but its stored requests are reported and expire like any other's.
    """

    name: str
    pattern: str
    host_glob: str
    retention_days: int
    valid: bool

    @property
    def host_regex(self) -> str:
        """Java regex that the whole virtual host must match (case-sensitive)."""
        return f"^(?:{self.pattern})\\z"

    @property
    def internal_referrer_regex(self) -> str:
        """A referrer is internal when it wholly matches ``https?://(?:P).*``."""
        return f"^(?:https?://(?:{self.pattern}).*)\\z"

    @property
    def glob_valid(self) -> bool:
        try:
            glob_to_regex(self.host_glob)
            return True
        except ValueError:
            return False

    @property
    def server_regex(self) -> str:
        """Java regex of the site's servers; it matches none if the glob is broken."""
        return glob_to_regex(self.host_glob) if self.glob_valid else "(?!)"

    def servers(self, known_servers) -> list[str]:
        """Configured servers whose whole name matches this site's glob."""
        rx = re.compile(self.server_regex)
        return sorted(h for h in known_servers if rx.fullmatch(h))


_CONFIG_CACHE: dict = {}


def _config_key(df: DataFrame, what: str):
    """Identity of a configuration table's current files: names and modification times."""
    spark = df.sparkSession
    try:
        files = sorted(df.inputFiles())
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        stamps = []
        for f in files:
            p = jvm.org.apache.hadoop.fs.Path(f)
            stamps.append((f, p.getFileSystem(conf).getFileStatus(p).getModificationTime()))
        return (what, tuple(stamps)) if stamps else None
    except Exception:
        return None


def cached_config(df: DataFrame, what: str, build):
    """``build()`` once per version of a configuration table's files."""
    key = _config_key(df, what)
    if key is None:
        return build()
    if key not in _CONFIG_CACHE:
        _CONFIG_CACHE[key] = build()
    return _CONFIG_CACHE[key]


def java_regex_valid(spark: SparkSession, pattern: str) -> bool:
    """Whether ``pattern`` compiles as a Java regular expression."""
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is not None:
        try:
            jvm.java.util.regex.Pattern.compile(pattern)
            return True
        except Exception:
            return False
    try:
        spark.range(1).select(F.lit("").rlike(pattern)).collect()
        return True
    except Exception:
        return False


def read_sites(spark: SparkSession, site_profiles: DataFrame) -> list[Site]:
    """All configured sites, ordered by name, each marked valid or not."""
    return list(cached_config(site_profiles, "site_profiles", lambda: _read_sites(spark, site_profiles)))


def _read_sites(spark: SparkSession, site_profiles: DataFrame) -> list[Site]:
    rows = site_profiles.select("site", "pattern", "host_glob", "retention_days").collect()
    sites = []
    for r in sorted(rows, key=lambda r: r["site"]):
        retention = r["retention_days"] if r["retention_days"] is not None else DEFAULT_RETENTION_DAYS
        sites.append(
            Site(
                name=r["site"],
                pattern=r["pattern"],
                host_glob=r["host_glob"],
                retention_days=int(retention),
                valid=java_regex_valid(spark, r["pattern"]),
            )
        )
    return sites


def valid_sites(sites: list[Site], only: str | None = None) -> list[Site]:
    """Sites that can be processed; with ``only``, that one site, which must be valid."""
    if only is None:
        return [s for s in sites if s.valid]
    chosen = [s for s in sites if s.name == only]
    if not chosen:
        raise ValueError(f"site {only!r} is not configured")
    if not chosen[0].valid:
        raise ValueError(f"site {only!r} has an invalid pattern {chosen[0].pattern!r}")
    return chosen


def read_server_formats(log_servers: DataFrame) -> dict[str, str]:
    """Map server name to its log format."""

    def build():
        rows = log_servers.select("source_host", "log_format").collect()
        return {r["source_host"]: r["log_format"] for r in rows}

    return dict(cached_config(log_servers, "log_servers", build))


def validate_site_profiles(spark: SparkSession, site_profiles: DataFrame) -> DataFrame:
    """One row per site: whether its pattern compiles, its glob and its retention."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("pattern"))
    retention = F.coalesce("retention_days", F.lit(DEFAULT_RETENTION_DAYS)).cast("int")
    return site_profiles.select("site", compiled.isNotNull().alias("pattern_valid"), "host_glob", retention.alias("retention_days"))


def site_of_host(
    sites: list[Site],
    server_name: Column,
    source_host: Column | None = None,
    known_servers=(),
) -> Column:
    """``array<string>`` of the sites claiming a line; empty when none does.

    With ``source_host`` a site also needs the line's server to be one of the
    configured servers matching its glob. Patterns are literals, so each is
    compiled once per task rather than once per row.
    """
    claims = []
    for s in sites:
        cond = server_name.rlike(s.host_regex)
        if source_host is not None:
            cond = source_host.isin(s.servers(known_servers)) & cond
        claims.append(F.when(cond, F.lit(s.name)))
    if not claims:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*claims))


def any_site_claims(sites: list[Site], server_name: Column) -> Column:
    cond = F.lit(False)
    for s in sites:
        cond = cond | server_name.rlike(s.host_regex)
    return cond
