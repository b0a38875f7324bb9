"""Expected results as SQL (DuckDB dialect) for the jobs, used by the tests.

Each constant states what a job returns with the job's own default
parameters, over views named after the input tables. It is written apart
from the Spark code: RE2 patterns with Java's whitespace and line-break
classes spelled out, a ``replace`` chain for server globs, and window-based
choice of the latest file copy. Results are compared row for row.
"""

# Java's \s, \S and '.' written out for RE2, so both engines split lines alike.
_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"

_COMBINED_RE2 = (
    rf'^({_NWS}+){_WS}+({_NWS}+){_WS}+({_NWS}+){_WS}+({_NWS}+){_WS}+{_DOT}({_NWS}+{_WS}+{_NWS}+){_DOT}{_WS}+'
    rf'"({_NWS}+){_WS}+({_DOT}+?){_WS}+(HTTP[^"]+)"{_WS}+({_NWS}+){_WS}+({_NWS}+){_WS}+"([^"]*)"{_WS}+"([^"]+)"{_WS}+({_DOT}*)$'
)
_FORWARDED_RE2 = (
    rf'^({_NWS}+){_WS}+{_NWS}+{_WS}+"({_NWS}+),{_WS}+{_NWS}+"{_WS}+({_NWS}+){_WS}+({_NWS}+){_WS}+{_DOT}({_NWS}+{_WS}+{_NWS}+){_DOT}{_WS}+'
    rf'"({_NWS}+){_WS}+({_DOT}+?){_WS}+(HTTP[^"]+)"{_WS}+({_NWS}+){_WS}+({_NWS}+){_WS}+"([^"]*)"{_WS}+"([^"]+)"{_WS}+({_DOT}*)$'
)
_NAMES = (
    "['server_name','remote_addr','remote_logname','remote_user','time_text','method','uri','protocol',"
    "'status_text','bytes_text','referrer','user_agent','taken_text']"
)

_PARSED = f"""
parsed AS (
  SELECT l.delivery_id, l.line_no, l.source_host, l.log_date, l.line,
    CASE s.log_format
      WHEN 'vhost_combined' THEN regexp_full_match(l.line, '{_COMBINED_RE2}')
      WHEN 'vhost_forwarded' THEN regexp_full_match(l.line, '{_FORWARDED_RE2}')
      ELSE false END AS ok,
    CASE s.log_format
      WHEN 'vhost_combined' THEN regexp_extract(l.line, '{_COMBINED_RE2}', {_NAMES})
      WHEN 'vhost_forwarded' THEN regexp_extract(l.line, '{_FORWARDED_RE2}', {_NAMES})
      END AS f
  FROM log_lines l LEFT JOIN log_servers s USING (source_host)
)"""

_SITES = r"""
sites AS (
  SELECT site, pattern, host_glob,
    '^(' || replace(replace(replace(replace(replace(replace(host_glob, '.', '\.'), '?', '.'), '*', '[^/]*'),
                    '{', '('), '}', ')'), ',', '|') || ')$' AS glob_re
  FROM site_profiles WHERE try(regexp_full_match('', pattern)) IS NOT NULL
)"""

_LATEST = """
latest AS (
  SELECT delivery_id FROM (
    SELECT delivery_id, row_number() OVER (
      PARTITION BY source_host, file_name ORDER BY arrived_at DESC, delivery_id DESC) AS rn
    FROM log_files) WHERE rn = 1
)"""

_INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {t}) END"

_IMPORTED = f"""
imported AS (
  SELECT st.site, p.log_date, p.source_host, p.delivery_id, p.line_no,
    p.f.remote_addr AS remote_addr, p.f.method AS method, p.f.uri AS uri,
    {_INT.format(x="p.f.status_text", t="INTEGER")} AS status,
    nullif(p.f.referrer, '') AS referrer, p.f.user_agent AS user_agent,
    {_INT.format(x="p.f.taken_text", t="BIGINT")} AS time_taken,
    timezone('UTC', try_strptime(p.f.time_text, '%d/%b/%Y:%H:%M:%S %z')) AS ts,
    {_INT.format(x="replace(p.f.bytes_text, '-', '0')", t="BIGINT")} AS bytes
  FROM parsed p
  JOIN sites st ON regexp_full_match(p.f.server_name, st.pattern) AND regexp_full_match(p.source_host, st.glob_re)
  WHERE p.ok AND p.delivery_id IN (SELECT delivery_id FROM latest)
)"""

# The default reporting period: the week (Sunday to Saturday) holding the newest file day.
_WEEK = """
period AS (
  SELECT d - CAST(dayofweek(d) AS INTEGER) AS start_day,
         d - CAST(dayofweek(d) AS INTEGER) + 7 AS end_day,
         'week-' || strftime(d - CAST(dayofweek(d) AS INTEGER), '%Y_%m_%d') AS label
  FROM (SELECT max(log_date) AS d FROM log_files)
),
r AS (
  SELECT i.site, p.label AS period, i.* EXCLUDE (site)
  FROM imported i, period p WHERE i.log_date >= p.start_day AND i.log_date < p.end_day
)"""

_BASE = "WITH " + ",".join([_PARSED, _SITES, _LATEST, _IMPORTED, _WEEK])

_FIRST_SITE = "(SELECT min(site) FROM sites)"


def _ranked(select_sql: str, measure: str, key: str) -> str:
    return f"""{_BASE},
agg AS ({select_sql})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site, period ORDER BY {measure} DESC NULLS LAST, {key} ASC NULLS LAST) AS rn
  FROM agg) WHERE rn <= 50"""


_BY_HOUR = """SELECT site, period, strftime(ts, '%H') AS hour, count(remote_addr) AS num_requests,
  CAST(sum(bytes) AS BIGINT) AS num_bytes FROM r GROUP BY ALL"""
_BY_IP = """SELECT site, period, nullif(regexp_extract(remote_addr, '[0-9]+(?:\\.[0-9]+){3}'), '') AS ip,
  count(remote_addr) AS num_requests, CAST(sum(bytes) AS BIGINT) AS num_bytes FROM r GROUP BY ALL"""
_BY_REFERRER = "SELECT site, period, referrer, count(remote_addr) AS num_requests FROM r GROUP BY ALL"
_BY_PAGE = "SELECT site, period, uri, count(remote_addr) AS num_requests FROM r GROUP BY ALL"
_BYTES_BY_PAGE = "SELECT site, period, uri, CAST(sum(bytes) AS BIGINT) AS num_bytes FROM r GROUP BY ALL"
_TIME_BY_PAGE = """SELECT site, period, uri,
  CAST(sum(time_taken) AS BIGINT) // nullif(count(remote_addr), 0) AS avg_time FROM r GROUP BY ALL"""
_EXTERNAL = """SELECT r.site, r.period, r.referrer, count(r.remote_addr) AS num_requests
  FROM r JOIN sites s ON s.site = r.site
  WHERE r.referrer IS NOT NULL AND NOT regexp_full_match(r.referrer, 'https?://(?:' || s.pattern || ').*')
  GROUP BY ALL"""

TOTAL_REQUESTS_BYTES_PER_HOUR = f"{_BASE}\n{_BY_HOUR}"
TRAFFIC_BY_IP = f"{_BASE}\n{_BY_IP}"
REQUESTS_BY_REFERRER = f"{_BASE}\n{_BY_REFERRER}"
REQUESTS_BY_PAGE = f"{_BASE}\n{_BY_PAGE}"
BYTES_BY_PAGE = f"{_BASE}\n{_BYTES_BY_PAGE}"
AVG_TIME_BY_PAGE = f"{_BASE}\n{_TIME_BY_PAGE}"
TOP_50_IPS_BY_REQUESTS = _ranked(_BY_IP, "num_requests", "ip")
TOP_50_IPS_BY_BYTES = _ranked(_BY_IP, "num_bytes", "ip")
TOP_50_EXTERNAL_REFERRERS = _ranked(_EXTERNAL, "num_requests", "referrer")
TOP_50_PAGES_BY_REQUESTS = _ranked(_BY_PAGE, "num_requests", "uri")
TOP_50_PAGES_BY_BYTES = _ranked(_BYTES_BY_PAGE, "num_bytes", "uri")
TOP_50_PAGES_BY_TIMETAKEN = _ranked(_TIME_BY_PAGE, "avg_time", "uri")

PERIOD_REQUESTS = f"""{_BASE}
SELECT * FROM r WHERE site = {_FIRST_SITE}"""

HOURLY_TRAFFIC_DENSE = f"""{_BASE},
h AS ({_BY_HOUR})
SELECT {_FIRST_SITE} AS site, (SELECT label FROM period) AS period, hh.hour,
  coalesce(h.num_requests, 0) AS num_requests, coalesce(h.num_bytes, 0) AS num_bytes
FROM (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour FROM range(24) t(i)) hh
LEFT JOIN h ON h.hour = hh.hour AND h.site = {_FIRST_SITE}
ORDER BY hh.hour"""

PARSE_ACCESS_LOG = f"""WITH {_PARSED}
SELECT delivery_id, line_no, f.* FROM parsed p JOIN log_servers s USING (source_host)
WHERE s.log_format = 'vhost_combined' AND ok"""

PARSE_FORWARDED_LOG = f"""WITH {_PARSED}
SELECT delivery_id, line_no, f.* FROM parsed p JOIN log_servers s USING (source_host)
WHERE s.log_format = 'vhost_forwarded' AND ok"""

QUARANTINE_MALFORMED_LINES = f"""WITH {_PARSED}
SELECT delivery_id, line_no, source_host, log_date, line FROM parsed WHERE NOT ok"""

LATEST_FILE_DELIVERIES = """
SELECT source_host, file_name, delivery_id, log_date, arrived_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY source_host, file_name ORDER BY arrived_at DESC, delivery_id DESC) AS rn,
         count(*) OVER (PARTITION BY source_host, file_name) AS copies
  FROM log_files) WHERE rn = 1"""

VALIDATE_SITE_PROFILES = """
SELECT site, try(regexp_full_match('', pattern)) IS NOT NULL AS pattern_valid, host_glob,
       coalesce(retention_days, 35) AS retention_days
FROM site_profiles"""

# One site's newest file day, and every valid site's newest file day.
IMPORT_SITE_DAY = f"""{_BASE}
SELECT * FROM imported WHERE site = {_FIRST_SITE} AND log_date = (SELECT max(log_date) FROM log_files)"""

IMPORT_ALL_SITES_DAY = f"""{_BASE}
SELECT * FROM imported WHERE log_date = (SELECT max(log_date) FROM log_files)"""

_LONG = f"""{_BASE},
hourly AS ({_BY_HOUR}), ips AS ({_BY_IP}), refs AS ({_EXTERNAL}),
pages AS (SELECT site, period, uri, count(remote_addr) AS num_requests, CAST(sum(bytes) AS BIGINT) AS num_bytes,
          CAST(sum(time_taken) AS BIGINT) // nullif(count(remote_addr), 0) AS avg_time FROM r GROUP BY ALL),
long AS (
  SELECT site, period, 'total_requests_bytes_per_hour' AS report,
    row_number() OVER (PARTITION BY site, period ORDER BY hour ASC NULLS LAST) AS position,
    hour AS label, num_requests, num_bytes, CAST(NULL AS BIGINT) AS avg_time FROM hourly
  UNION ALL
  SELECT site, period, 'top_50_ips_by_requests', row_number() OVER (PARTITION BY site, period
    ORDER BY num_requests DESC NULLS LAST, ip ASC NULLS LAST), ip, num_requests, num_bytes, NULL FROM ips
  UNION ALL
  SELECT site, period, 'top_50_ips_by_bytes', row_number() OVER (PARTITION BY site, period
    ORDER BY num_bytes DESC NULLS LAST, ip ASC NULLS LAST), ip, num_requests, num_bytes, NULL FROM ips
  UNION ALL
  SELECT site, period, 'top_50_external_referrers', row_number() OVER (PARTITION BY site, period
    ORDER BY num_requests DESC NULLS LAST, referrer ASC NULLS LAST), referrer, num_requests, NULL, NULL FROM refs
  UNION ALL
  SELECT site, period, 'top_50_pages_by_requests', row_number() OVER (PARTITION BY site, period
    ORDER BY num_requests DESC NULLS LAST, uri ASC NULLS LAST), uri, num_requests, NULL, NULL FROM pages
  UNION ALL
  SELECT site, period, 'top_50_pages_by_bytes', row_number() OVER (PARTITION BY site, period
    ORDER BY num_bytes DESC NULLS LAST, uri ASC NULLS LAST), uri, NULL, num_bytes, NULL FROM pages
  UNION ALL
  SELECT site, period, 'top_50_pages_by_timetaken', row_number() OVER (PARTITION BY site, period
    ORDER BY avg_time DESC NULLS LAST, uri ASC NULLS LAST), uri, NULL, NULL, avg_time FROM pages
)"""

MULTI_SITE_REPORTS = f"""{_LONG}
SELECT site, period, report, CAST(position AS INTEGER) AS position, label, num_requests, num_bytes, avg_time
FROM long WHERE position <= 50"""

TOP_25_SERIES = f"""{_LONG}
SELECT site, period, report, CAST(position AS INTEGER) AS position, label,
  CASE WHEN report IN ('top_50_ips_by_bytes', 'top_50_pages_by_bytes') THEN num_bytes
       WHEN report = 'top_50_pages_by_timetaken' THEN avg_time ELSE num_requests END AS value
FROM long WHERE position <= 25 AND report <> 'total_requests_bytes_per_hour'"""

# ---------------------------------------------------------------- all days, all sites

_ALL = "WITH " + ",".join([_PARSED, _SITES, _LATEST, _IMPORTED])

DAILY_HOURLY_TRAFFIC_SERIES = f"""{_ALL}
SELECT site, log_date, strftime(ts, '%H') AS hour, count(remote_addr) AS num_requests,
  CAST(sum(bytes) AS BIGINT) AS num_bytes FROM imported GROUP BY ALL"""

REQUESTS_BY_SERVER = f"""{_ALL}
SELECT site, log_date, source_host, count(remote_addr) AS num_requests,
  CAST(sum(bytes) AS BIGINT) AS num_bytes FROM imported GROUP BY ALL"""

DAILY_TOP_PAGES_SERIES = f"""{_ALL},
pages AS (SELECT site, log_date, uri, count(remote_addr) AS num_requests FROM imported GROUP BY ALL)
SELECT site, log_date, CAST(position AS INTEGER) AS position, uri, num_requests FROM (
  SELECT *, row_number() OVER (PARTITION BY site, log_date ORDER BY num_requests DESC, uri ASC NULLS LAST) AS position
  FROM pages) WHERE position <= 50"""

BACKFILL_IMPORT = f"""{_ALL}
SELECT * FROM imported"""

IMPORT_QUALITY_BY_FILE = f"""WITH {_PARSED},{_SITES},
per_line AS (
  SELECT p.delivery_id, p.ok,
    p.ok AND EXISTS (SELECT 1 FROM sites s WHERE regexp_full_match(p.f.server_name, s.pattern)) AS matched
  FROM parsed p),
counts AS (
  SELECT delivery_id, count(*) AS num_lines, count(*) FILTER (WHERE NOT ok) AS num_malformed,
    count(*) FILTER (WHERE matched) AS num_matched, count(*) FILTER (WHERE ok AND NOT matched) AS num_unmatched
  FROM per_line GROUP BY delivery_id)
SELECT f.delivery_id, f.source_host, f.log_date, f.file_name,
  coalesce(c.num_lines, 0) AS num_lines, coalesce(c.num_malformed, 0) AS num_malformed,
  coalesce(c.num_matched, 0) AS num_matched, coalesce(c.num_unmatched, 0) AS num_unmatched
FROM log_files f LEFT JOIN counts c USING (delivery_id)"""

UNMATCHED_VIRTUAL_HOSTS = f"""WITH {_PARSED},{_SITES}
SELECT p.f.server_name AS server_name, count(*) AS num_lines, min(log_date) AS first_log_date,
  max(log_date) AS last_log_date
FROM parsed p
WHERE p.ok AND NOT EXISTS (SELECT 1 FROM sites s WHERE regexp_full_match(p.f.server_name, s.pattern))
GROUP BY ALL"""

# The last import ran at midnight (UTC) of the day after the newest file day.
_SINCE = "(SELECT CAST(max(log_date) + 1 AS TIMESTAMP) FROM log_files)"

DAYS_TO_REIMPORT = f"""WITH {_SITES}
SELECT s.site, f.log_date, count(*) AS num_deliveries, max(f.arrived_at) AS last_arrived_at
FROM log_files f JOIN sites s ON regexp_full_match(f.source_host, s.glob_re)
WHERE f.arrived_at > {_SINCE} AND f.log_date < CAST({_SINCE} AS DATE)
GROUP BY ALL"""

REIMPORT_LATE_DAYS = f"""{_ALL},
stale AS (
  SELECT DISTINCT s.site, f.log_date
  FROM log_files f JOIN sites s ON regexp_full_match(f.source_host, s.glob_re)
  WHERE f.arrived_at > {_SINCE} AND f.log_date < CAST({_SINCE} AS DATE))
SELECT i.* FROM imported i JOIN stale USING (site, log_date)"""

# ---------------------------------------------------------------- legacy archive

_TSV_INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {t}) END"

_ARCHIVE = f"""
pieces AS (SELECT *, string_split(tsv_line, chr(9)) AS p FROM request_archive),
archive AS (
  SELECT site, log_date, part_file, line_no,
    nullif(p[1], '') AS remote_addr, nullif(p[2], '') AS method, nullif(p[3], '') AS uri,
    {_TSV_INT.format(x="nullif(p[4], '')", t="INTEGER")} AS status,
    nullif(p[5], '') AS referrer, nullif(p[6], '') AS user_agent,
    {_TSV_INT.format(x="nullif(p[7], '')", t="BIGINT")} AS time_taken,
    timezone('UTC', try_strptime(nullif(p[8], '') || '+0000', '%Y-%m-%dT%H:%M:%S.%gZ%z')) AS ts,
    {_TSV_INT.format(x="nullif(p[9], '')", t="BIGINT")} AS bytes,
    len(p) - 1 AS tabs
  FROM pieces)"""

SCAN_REQUESTS_TSV = f"""WITH {_ARCHIVE}
SELECT * EXCLUDE (tabs) FROM archive"""

LEGACY_ARCHIVE_MIGRATION = f"""WITH {_ARCHIVE}
SELECT site, log_date, count(*) AS num_rows, count(*) FILTER (WHERE tabs <> 8) AS num_bad_width,
  count(*) FILTER (WHERE remote_addr IS NULL) AS num_null_client, count(*) FILTER (WHERE ts IS NULL) AS num_null_ts,
  count(remote_addr) AS num_requests, CAST(sum(bytes) AS BIGINT) AS num_bytes
FROM archive GROUP BY ALL"""

_HISTORY = f"""{_ALL},{_ARCHIVE},
history AS (
  SELECT 'archive' AS origin, site, log_date, remote_addr, method, uri, status, referrer, user_agent, time_taken, ts, bytes
  FROM archive
  UNION ALL
  SELECT 'logs', site, log_date, remote_addr, method, uri, status, referrer, user_agent, time_taken, ts, bytes
  FROM imported)"""

UNION_REQUEST_HISTORY = f"""{_HISTORY}
SELECT * FROM history"""

SITE_DAILY_TOTALS = f"""{_HISTORY}
SELECT site, log_date, count(*) AS num_rows, count(remote_addr) AS num_requests,
  CAST(sum(bytes) AS BIGINT) AS num_bytes FROM history GROUP BY ALL"""

APPLY_RETENTION = f"""{_HISTORY},
cut AS (
  SELECT site, CAST((SELECT max(log_date) + 1 FROM log_files) - coalesce(retention_days, 35) AS DATE) AS first_kept
  FROM site_profiles WHERE try(regexp_full_match('', pattern)) IS NOT NULL)
SELECT h.site, h.log_date, count(*) AS num_rows
FROM history h JOIN cut c ON c.site = h.site AND h.log_date < c.first_kept
GROUP BY ALL"""


def _long_reports(period_cte: str, source: str, sites_filter: str = "") -> str:
    """The seven reports in the long layout over ``source`` rows within the period."""
    r = f"""
r AS (
  SELECT i.site, p.label AS period, i.* EXCLUDE (site)
  FROM {source} i, period p WHERE i.log_date >= p.start_day AND i.log_date < p.end_day
    AND i.site IN (SELECT site FROM sites) {sites_filter}
)"""
    body = _LONG.split(_WEEK, 1)[1]
    return f"{period_cte},{r}{body}\nSELECT site, period, report, CAST(position AS INTEGER) AS position, label, num_requests, num_bytes, avg_time\nFROM long WHERE position <= 50"


_DAY_PERIOD = """
period AS (
  SELECT d AS start_day, d + 1 AS end_day, strftime(d, '%Y_%m_%d') AS label
  FROM (SELECT max(log_date) AS d FROM log_files))"""

_WEEK_PERIOD = """
period AS (
  SELECT d - CAST(dayofweek(d) AS INTEGER) AS start_day, d - CAST(dayofweek(d) AS INTEGER) + 7 AS end_day,
         'week-' || strftime(d - CAST(dayofweek(d) AS INTEGER), '%Y_%m_%d') AS label
  FROM (SELECT max(log_date) AS d FROM log_files))"""

_MONTH_PERIOD = """
period AS (
  SELECT CAST(date_trunc('month', a) - INTERVAL 1 MONTH AS DATE) AS start_day,
         CAST(date_trunc('month', a) AS DATE) AS end_day,
         'month-' || strftime(date_trunc('month', a) - INTERVAL 1 MONTH, '%Y_%m') AS label
  FROM (SELECT max(log_date) + 1 AS a FROM log_files))"""

DAILY_REPORT_RUN = f"{_ALL}," + _long_reports(_DAY_PERIOD, "imported")
WEEKLY_REPORT_RUN = f"{_ALL}," + _long_reports(_WEEK_PERIOD, "imported")
MONTHLY_REPORT_RUN = f"{_ALL}," + _long_reports(_MONTH_PERIOD, "imported")
SITE_REPORT_RUN = f"{_ALL}," + _long_reports(_DAY_PERIOD, "imported", f"AND i.site = {_FIRST_SITE}")
HISTORY_MULTI_SITE_REPORTS = f"{_HISTORY}," + _long_reports(_WEEK_PERIOD, "history")

_FLAT = "nullif(regexp_replace({x}, '[\t\n]', ' ', 'g'), '')"

REQUESTS_TSV_ROUNDTRIP = f"""{_ALL}
SELECT {_FLAT.format(x="remote_addr")} AS remote_addr, {_FLAT.format(x="method")} AS method,
  {_FLAT.format(x="uri")} AS uri, status, {_FLAT.format(x="referrer")} AS referrer,
  {_FLAT.format(x="user_agent")} AS user_agent, time_taken, ts, bytes
FROM imported WHERE site = {_FIRST_SITE} AND log_date = (SELECT max(log_date) FROM log_files)"""

# ---------------------------------------------------------------- streaming and raw files

STREAMING_IMPORT = BACKFILL_IMPORT
STREAMING_HOURLY_TRAFFIC = DAILY_HOURLY_TRAFFIC_SERIES
STREAMING_TOP_PAGES = DAILY_TOP_PAGES_SERIES

STREAMING_SITE_DAY_TOTALS = f"""{_ALL}
SELECT site, log_date, count(*) AS num_rows, count(remote_addr) AS num_requests,
  CAST(sum(bytes) AS BIGINT) AS num_bytes FROM imported GROUP BY ALL"""

STREAMING_QUARANTINE = f"""WITH {_PARSED},{_LATEST}
SELECT delivery_id, line_no, source_host, log_date, line FROM parsed
WHERE NOT ok AND delivery_id IN (SELECT delivery_id FROM latest)"""

SCAN_RAW_LOGS = f"""WITH {_LATEST}
SELECT f.source_host, f.file_name, l.line
FROM log_lines l JOIN log_files f USING (delivery_id)
WHERE l.delivery_id IN (SELECT delivery_id FROM latest)"""

# Servers of the glob {{web?.dc-east,edge?.cdn-a}}.test, newest file day.
SCAN_HOST_LOGS = f"""WITH {_LATEST}
SELECT l.line, f.source_host, f.log_date
FROM log_lines l JOIN log_files f USING (delivery_id)
WHERE l.delivery_id IN (SELECT delivery_id FROM latest)
  AND regexp_full_match(f.source_host, '(web[^/]\\.dc-east|edge[^/]\\.cdn-a)\\.test')
  AND f.log_date = (SELECT max(log_date) FROM log_files)"""
