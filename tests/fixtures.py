"""Small hand-made datasets written as the five input tables.

All rows are made up for the tests; expected results are computed by hand.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

LINES_SCHEMA = "delivery_id bigint, line_no int, source_host string, log_date date, line string"
FILES_SCHEMA = "delivery_id bigint, source_host string, log_date date, file_name string, arrived_at timestamp"
SERVERS_SCHEMA = "source_host string, log_format string, datacenter string"
SITES_SCHEMA = "site string, pattern string, host_glob string, retention_days int"
ARCHIVE_SCHEMA = "site string, log_date date, part_file string, line_no int, tsv_line string"

# Made-up log lines for the site www.example.com on 2024-01-06: lines 1-7 are
# kept, 8-9 belong to other hosts, 10-13 are malformed.
GOLDEN_LINES = [
    'www.example.com 192.0.2.1 - - [06/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 100 "-" "ua/1" 100',
    'www.example.com 192.0.2.1 - kim [06/Jan/2024:03:15:00 -0700] "GET /a HTTP/1.1" 304 - "https://www.example.com/x" "ua/1" 201',
    'www.example.com ::ffff:192.0.2.1 - - [06/Jan/2024:23:30:00 -0700] "POST /a HTTP/1.0" 500 50 "http://search.test/?q=1" "ua/2 (x; y)" 300',
    'www.example.com 192.0.2.2 - - [06/Jan/2024:11:00:00 +0000] "GET /a HTTP/1.1" 200 10 "" "ua/1" -',
    'www.example.com 2001:db8::1 - - [06/Jan/2024:11:05:00 +0000] "GET /a?x=1 HTTP/1.1" 200 20 "http://www.example.com.evil.test/" "ua/1" 7',
    'www.example.com 192.0.2.2 - - [06/Jan/2024:16:40:00 +0530] "GET /big file HTTP/1.1" 200 3000000000 "-" "ua/1" 9000',
    'www.example.com host.test - - [31/Feb/2024:00:00:00 +0000] "GET /c HTTP/1.1" abc 5 "http://example.com/" "ua/1" 12 extra',
    'shop.example.com 192.0.2.3 - - [06/Jan/2024:12:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "ua/1" 1',
    'www.example.com.evil.test 192.0.2.3 - - [06/Jan/2024:12:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "ua/1" 1',
    'www.example.com 192.0.2.4 - - [06/Jan/2024:12:00:00 +0000] "GET /health" 200 1 "-" "ua/1" 1',
    'www.example.com 192.0.2.4 - - [06/Jan/2024:12:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "" 1',
    'www.example.com 192.0.2.4 - - [06/Jan/2024:12:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "ua \\"x\\"" 1',
    '192.0.2.4 - - [06/Jan/2024:12:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "ua/1"',
]

# Made-up proxied lines: only the first has exactly two forwarded addresses.
FORWARDED_LINES = [
    'www.example.com 10.0.0.1 "198.51.100.7, 10.0.0.2" - - [06/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "ua/1" 1',
    'www.example.com 10.0.0.1 "198.51.100.7" - - [06/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "ua/1" 1',
    'www.example.com 10.0.0.1 "-" - - [06/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "ua/1" 1',
    'www.example.com 10.0.0.1 "198.51.100.7, 10.0.0.2, 10.0.0.3" - - [06/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "ua/1" 1',
]

SERVERS = [("web1", "vhost_combined", "dc"), ("web2", "vhost_combined", "dc"), ("edge1", "vhost_forwarded", "dc")]
SITES = [("www.example.com", "www.example.com", "{web?,edge?}", None), ("broken", "broken(", "web?", 35)]


def write_dataset(
    spark: SparkSession,
    files: list[tuple],
    lines: list[tuple],
    servers=SERVERS,
    sites=SITES,
    archive=(),
) -> str:
    """Write the five tables to a new folder and return it."""
    root = tempfile.mkdtemp(prefix="logtally-fixture-")
    for name, rows, schema in (
        ("log_files", files, FILES_SCHEMA),
        ("log_lines", lines, LINES_SCHEMA),
        ("log_servers", servers, SERVERS_SCHEMA),
        ("site_profiles", sites, SITES_SCHEMA),
        ("request_archive", list(archive), ARCHIVE_SCHEMA),
    ):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def delivery(delivery_id: int, host: str, day: dt.date, seq: int = 1, arrived: dt.datetime | None = None) -> tuple:
    name = f"access_log_{day.strftime('%Y_%m_%d')}.{seq:07d}.gz"
    arrived = arrived or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(1, 0))
    return (delivery_id, host, day, name, arrived)


def lines_of(delivery_id: int, host: str, day: dt.date, texts: list[str]) -> list[tuple]:
    return [(delivery_id, i + 1, host, day, t) for i, t in enumerate(texts)]


def golden_dataset(spark: SparkSession) -> str:
    day = dt.date(2024, 1, 6)
    return write_dataset(
        spark,
        [delivery(1, "web1", day), delivery(2, "edge1", day)],
        lines_of(1, "web1", day, GOLDEN_LINES) + lines_of(2, "edge1", day, FORWARDED_LINES),
    )
