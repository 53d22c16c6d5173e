"""Log and search analytics over the collected ``log_lines``.

Parsing jobs keep every input row (repeats included) and flag unparsed lines; counting jobs
first drop identical rows (resent lines), as their definitions ask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.addresses import locate, stored_segments
from kiln.operators.logs import (
    ACCESS_PATTERN, APP_PATTERN, CLUSTER_APP_ID, SYSLOG_PATTERN, level_of, parse_access, parse_app, parse_syslog_lines)
from kiln.sources.tables import read_table

KEEP = ("host", "file", "line_no")


def _lines(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "log_lines")
    return df if source is None else df.where(F.col("source") == source)


def _distinct_lines(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return _lines(spark, data_dir, source).distinct()


# --------------------------------------------------------------------------------------
# Parsers
# --------------------------------------------------------------------------------------

def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines parsed into client, UTC time, request parts, status, size, referrer, agent."""
    return parse_access(_lines(spark, data_dir, "access"), keep=KEEP)


def _sql_pattern(p: str) -> str:
    return p.replace("'", "''")


PARSE_ACCESS_LOGS_SQL = f"""
WITH a AS (SELECT host, file, line_no, line, regexp_matches(line, '{_sql_pattern(ACCESS_PATTERN)}') AS m,
                  regexp_extract(line, '{_sql_pattern(ACCESS_PATTERN)}',
                                 ['client', 'ident', 'usr', 'stamp', 'method', 'url', 'protocol', 'status',
                                  'size', 'tail', 'referrer', 'agent']) AS g
           FROM log_lines WHERE source = 'access'),
c AS (SELECT *, try_strptime(g.stamp, '%d/%b/%Y:%H:%M:%S %z') AS t FROM a),
d AS (SELECT *, COALESCE(m AND t IS NOT NULL, false) AS ok, g.tail <> '' AS has_tail FROM c)
SELECT host, file, line_no,
       CASE WHEN ok THEN g.client END AS client,
       CASE WHEN ok THEN t END AS ts,
       CASE WHEN ok THEN g.method END AS method,
       CASE WHEN ok THEN g.url END AS url,
       CASE WHEN ok THEN g.protocol END AS protocol,
       CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS status,
       CASE WHEN ok THEN TRY_CAST(NULLIF(g.size, '-') AS BIGINT) END AS size,
       CASE WHEN ok AND has_tail THEN NULLIF(g.referrer, '-') END AS referrer,
       CASE WHEN ok AND has_tail THEN g.agent END AS agent,
       ok AS parsed
FROM d
"""


def parse_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application lines parsed into UTC time, level, context, cluster application id and message."""
    return parse_app(_lines(spark, data_dir, "app"), keep=KEEP)


PARSE_APP_LOGS_SQL = f"""
WITH a AS (SELECT host, file, line_no, line, regexp_matches(line, '{_sql_pattern(APP_PATTERN)}') AS m,
                  try_strptime(regexp_extract(line, '{_sql_pattern(APP_PATTERN)}', 1), '%Y-%m-%d %H:%M:%S') AS t
           FROM log_lines WHERE source = 'app'),
c AS (SELECT *, COALESCE(m AND t IS NOT NULL, false) AS ok, regexp_extract(line, '{_sql_pattern(APP_PATTERN)}', 3) AS ctx FROM a)
SELECT host, file, line_no, CASE WHEN ok THEN CAST(t AS TIMESTAMPTZ) END AS ts,
       CASE WHEN ok THEN upper(regexp_extract(line, '{_sql_pattern(APP_PATTERN)}', 2)) END AS level,
       CASE WHEN ok THEN ctx END AS context,
       CASE WHEN ok AND regexp_full_match(ctx, '{CLUSTER_APP_ID}') THEN ctx END AS app_id,
       CASE WHEN ok THEN regexp_extract(line, '{_sql_pattern(APP_PATTERN)}', 4) END AS message,
       ok AS parsed
FROM c
"""


def parse_syslog(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """System lines (no year in the stamp) parsed into UTC time in ``year``, host, program, pid, message."""
    return parse_syslog_lines(_lines(spark, data_dir, "syslog"), year, keep=KEEP)


PARSE_SYSLOG_SQL = f"""
WITH a AS (SELECT host, file, line_no, line, regexp_matches(line, '{_sql_pattern(SYSLOG_PATTERN)}') AS m,
                  try_strptime('2024 ' || regexp_extract(line, '{_sql_pattern(SYSLOG_PATTERN)}', 1) || ' '
                               || regexp_extract(line, '{_sql_pattern(SYSLOG_PATTERN)}', 2) || ' '
                               || regexp_extract(line, '{_sql_pattern(SYSLOG_PATTERN)}', 3), '%Y %b %-d %H:%M:%S') AS t
           FROM log_lines WHERE source = 'syslog'),
c AS (SELECT *, COALESCE(m AND t IS NOT NULL, false) AS ok FROM a)
SELECT host, file, line_no, CASE WHEN ok THEN CAST(t AS TIMESTAMPTZ) END AS ts,
       CASE WHEN ok THEN regexp_extract(line, '{_sql_pattern(SYSLOG_PATTERN)}', 4) END AS log_host,
       CASE WHEN ok THEN regexp_extract(line, '{_sql_pattern(SYSLOG_PATTERN)}', 5) END AS program,
       CASE WHEN ok THEN TRY_CAST(NULLIF(regexp_extract(line, '{_sql_pattern(SYSLOG_PATTERN)}', 6), '') AS INTEGER) END AS pid,
       CASE WHEN ok THEN regexp_extract(line, '{_sql_pattern(SYSLOG_PATTERN)}', 7) END AS message,
       ok AS parsed
FROM c
"""


def parse_mixed_logs(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Every collected line parsed by its source's parser, with one common event time.

    Each parser runs on its own source's rows and the three results are unioned, so no row
    pays for the other parsers' patterns.
    """
    lines = _lines(spark, data_dir)
    keep = ("source", "host", "file", "line_no")
    access = parse_access(lines.where(F.col("source") == "access"), keep=keep).select(
        *keep, F.col("ts").alias("event_time"), F.col("url").alias("message"), "parsed")
    app = parse_app(lines.where(F.col("source") == "app"), keep=keep).select(
        *keep, F.col("ts").alias("event_time"), "message", "parsed")
    sys_ = parse_syslog_lines(lines.where(F.col("source") == "syslog"), year, keep=keep).select(
        *keep, F.col("ts").alias("event_time"), "message", "parsed")
    other = lines.where(~F.col("source").isin("access", "app", "syslog")).select(
        *keep, F.lit(None).cast("timestamp").alias("event_time"), F.lit(None).cast("string").alias("message"),
        F.lit(False).alias("parsed"))
    return access.unionByName(app).unionByName(sys_).unionByName(other)


# --------------------------------------------------------------------------------------
# Counting jobs
# --------------------------------------------------------------------------------------

def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application lines per level: the first of ERROR, WARN, INFO found anywhere (any case)."""
    app = _distinct_lines(spark, data_dir, "app")
    return app.groupBy(level_of(F.col("line")).alias("level")).agg(F.count("*").alias("lines"))


LOG_LEVEL_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM log_lines WHERE source = 'app')
SELECT CASE WHEN line IS NULL THEN NULL WHEN upper(line) LIKE '%ERROR%' THEN 'ERROR'
            WHEN upper(line) LIKE '%WARN%' THEN 'WARN' WHEN upper(line) LIKE '%INFO%' THEN 'INFO'
            ELSE 'UNKNOWN' END AS level, COUNT(*) AS lines
FROM d GROUP BY 1
"""


def hits_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines per client address (the first token), parsed or not.

    The crawler address is hot, but a grouped count combines per task before the shuffle.
    """
    access = _distinct_lines(spark, data_dir, "access").where(F.col("line").rlike(r"^\S"))
    return access.groupBy(F.regexp_extract("line", r"^(\S+)", 1).alias("client")).agg(F.count("*").alias("hits"))


HITS_PER_CLIENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM log_lines WHERE source = 'access')
SELECT regexp_extract(line, '^(\\S+)', 1) AS client, COUNT(*) AS hits FROM d
WHERE regexp_matches(line, '^\\S') GROUP BY 1
"""


def _parsed_access_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access(_distinct_lines(spark, data_dir, "access"), keep=KEEP).where("parsed")


def top_urls(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs (as written) among successful access lines."""
    ok = _parsed_access_distinct(spark, data_dir).where(F.col("status") == 200)
    return (ok.groupBy("url").agg(F.count("*").alias("hits"))
            .orderBy(F.desc("hits"), "url").limit(k))


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests (status 400 or more) per status, most frequent first."""
    bad = _parsed_access_distinct(spark, data_dir).where(F.col("status") >= 400)
    return bad.groupBy("status").agg(F.count("*").alias("hits")).orderBy(F.desc("hits"), "status")


def _parsed_access_sql(body: str) -> str:
    return ("WITH p AS (" + PARSE_ACCESS_LOGS_SQL.replace("FROM log_lines WHERE source = 'access'",
            "FROM (SELECT DISTINCT * FROM log_lines WHERE source = 'access')") + ")\n" + body)


TOP_URLS_SQL = _parsed_access_sql(
    "SELECT url, COUNT(*) AS hits FROM p WHERE parsed AND status = 200 GROUP BY url ORDER BY hits DESC, url LIMIT 10")
ERROR_SUMMARY_SQL = _parsed_access_sql(
    "SELECT status, COUNT(*) AS hits FROM p WHERE parsed AND status >= 400 GROUP BY status")


def recent_errors(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` latest application error messages."""
    app = _distinct_lines(spark, data_dir, "app")
    parsed = parse_app(app, keep=("host", "file", "line_no", "line")).where("parsed AND level = 'ERROR'")
    return (parsed.orderBy(F.desc("ts"), "host", "file", "line_no", "line").limit(n)
            .select("ts", "host", "file", "line_no", "app_id", "message"))


RECENT_ERRORS_SQL = ("WITH p AS (" + PARSE_APP_LOGS_SQL.replace(
    "SELECT host, file, line_no, CASE", "SELECT host, file, line_no, line, CASE").replace(
    "FROM log_lines WHERE source = 'app'", "FROM (SELECT DISTINCT * FROM log_lines WHERE source = 'app')") + ")\n"
    "SELECT ts, host, file, line_no, app_id, message FROM p WHERE parsed AND level = 'ERROR'\n"
    "ORDER BY ts DESC, host, file, line_no, line LIMIT 20")


def cluster_log_summary(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Error and warning totals of application lines and the ``k`` most mentioned cluster
    applications (first id on each line)."""
    app = _distinct_lines(spark, data_dir, "app")
    tagged = app.select(
        F.col("line").contains("ERROR").alias("is_error"),
        (~F.col("line").contains("ERROR") & F.col("line").contains("WARN")).alias("is_warning"),
        F.nullif(F.regexp_extract("line", CLUSTER_APP_ID, 0), F.lit("")).alias("app_id"))
    per_app = tagged.groupBy("app_id").agg(
        F.count("*").alias("mentions"), F.count_if("is_error").alias("e"), F.count_if("is_warning").alias("w"))
    totals = per_app.agg(F.sum("e").alias("e"), F.sum("w").alias("w")).first()
    top = (per_app.where(F.col("app_id").isNotNull())
           .orderBy(F.desc("mentions"), "app_id").limit(k))
    return top.select("app_id", "mentions",
                      F.lit(totals["e"] or 0).cast("bigint").alias("total_errors"),
                      F.lit(totals["w"] or 0).cast("bigint").alias("total_warnings"))


CLUSTER_LOG_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM log_lines WHERE source = 'app'),
t AS (SELECT COUNT(*) FILTER (WHERE line LIKE '%ERROR%') AS e,
             COUNT(*) FILTER (WHERE line NOT LIKE '%ERROR%' AND line LIKE '%WARN%') AS w FROM d),
a AS (SELECT NULLIF(regexp_extract(line, '{CLUSTER_APP_ID}', 0), '') AS app_id FROM d)
SELECT app_id, COUNT(*) AS mentions, (SELECT e FROM t) AS total_errors, (SELECT w FROM t) AS total_warnings
FROM a WHERE app_id IS NOT NULL GROUP BY app_id ORDER BY mentions DESC, app_id LIMIT 5
"""


# --------------------------------------------------------------------------------------
# Address enrichment and error bursts
# --------------------------------------------------------------------------------------

def enrich_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access line with country, city and coordinates of its client's address."""
    segments = stored_segments(read_table(spark, data_dir, "ip_ranges"))
    return locate(parse_access_logs(spark, data_dir).select(*KEEP, "client"), segments)


def _ip_sql(column: str) -> str:
    """An address's number; null unless it is four numbers up to 255."""
    parts = " + ".join(f"CAST(split_part({column}, '.', {i + 1}) AS BIGINT) * {256 ** (3 - i)}" for i in range(4))
    valid = " AND ".join(f"TRY_CAST(split_part({column}, '.', {i + 1}) AS BIGINT) <= 255" for i in range(4))
    return f"CASE WHEN regexp_full_match({column}, '\\d{{1,3}}(\\.\\d{{1,3}}){{3}}') AND {valid} THEN {parts} END"


#: Addresses with the location of the narrowest range around them.
LOCATIONS_SQL = f"""
SELECT client, arg_min({{'country': r.country, 'city': r.city, 'latitude': r.latitude, 'longitude': r.longitude}},
                       (hi - lo) * 1000000000 + range_id) AS place
FROM (SELECT DISTINCT client, {_ip_sql('client')} AS ip FROM (%s)) a
JOIN (SELECT *, {_ip_sql('first_ip')} AS lo, {_ip_sql('last_ip')} AS hi FROM ip_ranges) r ON ip BETWEEN lo AND hi
GROUP BY client
"""
ENRICH_IP_SQL = f"""
SELECT host, file, line_no, a.client, place.country, place.city, place.latitude, place.longitude
FROM ({PARSE_ACCESS_LOGS_SQL}) a LEFT JOIN ({LOCATIONS_SQL % PARSE_ACCESS_LOGS_SQL}) p ON p.client = a.client
"""


def web_traffic_report(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Hits by hour of day, status code and client country, and those of the ``top`` clients and user agents.

    Every parsed request is counted once under each of its values, all kinds in one pass and one shuffle of counts.
    Ranking then sees one row per value.
    """
    segments = stored_segments(read_table(spark, data_dir, "ip_ranges"))
    hits = locate(_parsed_access_distinct(spark, data_dir), segments)
    values = {"hour": F.date_format("ts", "HH"), "status": F.col("status").cast("string"), "country": F.col("country"),
              "client": F.col("client"), "agent": F.col("agent")}
    each = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()))
    counts = (hits.select(F.inline(each)).where("kind <> 'agent' OR value IS NOT NULL")
              .groupBy("kind", "value").agg(F.count("*").alias("hits")))
    ranked = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("hits"), "value"))
    longest = counts.where(F.col("kind").isin("client", "agent")).withColumn("rank", ranked).where(F.col("rank") <= top)
    return counts.where(~F.col("kind").isin("client", "agent")).unionByName(longest.drop("rank"))


WEB_TRAFFIC_REPORT_SQL = _parsed_access_sql(f"""
, h AS (SELECT p.*, place.country FROM p LEFT JOIN ({LOCATIONS_SQL % 'SELECT client FROM p'}) l ON l.client = p.client WHERE parsed),
v AS (SELECT 'hour' AS kind, strftime(ts, '%H') AS value FROM h UNION ALL SELECT 'status', CAST(status AS VARCHAR) FROM h
      UNION ALL SELECT 'country', country FROM h UNION ALL SELECT 'client', client FROM h
      UNION ALL SELECT 'agent', agent FROM h WHERE agent IS NOT NULL),
c AS (SELECT kind, value, COUNT(*) AS hits FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY hits DESC, value) AS rank FROM c)
SELECT kind, value, hits FROM r WHERE kind NOT IN ('client', 'agent') OR rank <= 10
""")


def error_bursts(app_lines: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
                 limit: int = 3, watermark: str | None = None) -> DataFrame:
    """Hosts with more than ``limit`` application errors inside a sliding window.

    An error line starts with a 'yyyy-MM-dd HH:mm:ss' stamp (UTC) followed by the level
    token ERROR in any case; the stamp is the event time.  On a stream, pass ``watermark`` (how
    late a line may arrive): each window is then emitted once, after the watermark passes it,
    and its state is dropped.
    """
    stamp = F.regexp_extract("line", r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (\S+)", 1)
    level = F.regexp_extract("line", r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (\S+)", 2)
    errors = (app_lines.withColumn("event_time", F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")))
              .where(F.col("event_time").isNotNull() & (F.upper(level) == "ERROR")))
    if watermark:
        errors = errors.withWatermark("event_time", watermark)
    counted = errors.groupBy("host", F.window("event_time", size, slide).alias("w")).agg(F.count("*").alias("errors"))
    return counted.where(F.col("errors") > limit).select(
        "host", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors")


def error_burst_alert(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Host and sliding-hour windows (every 5 minutes) holding more than ``limit`` errors."""
    return error_bursts(_distinct_lines(spark, data_dir, "app"), limit=limit)


ERROR_BURST_ALERT_SQL = """
WITH d AS (SELECT DISTINCT * FROM log_lines WHERE source = 'app'),
e AS (SELECT host, try_strptime(regexp_extract(line, '^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}) (\\S+)', 1), '%Y-%m-%d %H:%M:%S') AS t
      FROM d WHERE upper(regexp_extract(line, '^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}) (\\S+)', 2)) = 'ERROR'),
w AS (SELECT host, time_bucket(INTERVAL 5 MINUTE, t) - INTERVAL 5 MINUTE * k AS ws
      FROM e, range(0, 12) r(k) WHERE t IS NOT NULL)
SELECT host, CAST(ws AS TIMESTAMPTZ) AS window_start, CAST(ws + INTERVAL 1 HOUR AS TIMESTAMPTZ) AS window_end, COUNT(*) AS errors
FROM w GROUP BY host, ws HAVING COUNT(*) > 3
"""


# --------------------------------------------------------------------------------------
# Break-in attempts
# --------------------------------------------------------------------------------------

#: A login that failed or succeeded, with the address after the last "from".
LOGIN_PATTERN = r"(?s)^(Failed|Accepted)( .*)? from (\S+) port [0-9]+"


def login_attempts(syslog: DataFrame) -> DataFrame:
    """``failed``, ``address``, ``log_host`` and ``ts`` of the logins among parsed system log lines."""
    message = F.col("message")
    logins = syslog.where((F.col("program") == "sshd") & message.rlike(LOGIN_PATTERN))
    return logins.select((F.regexp_extract(message, LOGIN_PATTERN, 1) == "Failed").alias("failed"),
                         F.regexp_extract(message, LOGIN_PATTERN, 3).alias("address"), "log_host", "ts")


def intrusion_report(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Per address with failed logins: how many, on how many hosts, when, the most within an hour, whether it got in at or after its
    first failure, and its web requests.

    Failures are counted per second before the hour slides over them, so an address that never stops trying has at most one
    row a second to sort.
    """
    logins = login_attempts(parse_syslog_lines(_distinct_lines(spark, data_dir, "syslog"), year, keep=KEEP).where("parsed"))
    failures = logins.where("failed")
    hour = Window.partitionBy("address").orderBy(F.unix_seconds("ts")).rangeBetween(-3599, 0)
    tried = (failures.groupBy("address", "ts").agg(F.count("*").alias("n")).withColumn("hour", F.sum("n").over(hour))
             .groupBy("address").agg(F.sum("n").alias("failed"), F.min("ts").alias("first_failed"), F.max("ts").alias("last_failed"),
                                     F.max("hour").alias("busiest_hour")))
    hosts = failures.groupBy("address").agg(F.count_distinct("log_host").alias("hosts"))
    accepted = logins.where("NOT failed").groupBy("address").agg(F.max("ts").alias("accepted"))
    web = (_parsed_access_distinct(spark, data_dir).groupBy(F.col("client").alias("address"))
           .agg(F.count("*").alias("requests"), F.count_if(F.col("status") >= 400).alias("errors")))
    joined = tried.join(hosts, "address").join(accepted, "address", "left").join(web, "address", "left")
    return joined.select("address", "failed", "hosts", "first_failed", "last_failed", "busiest_hour",
                         F.coalesce(F.col("accepted") >= F.col("first_failed"), F.lit(False)).alias("entered"),
                         F.coalesce("requests", F.lit(0)).alias("web_requests"), F.coalesce("errors", F.lit(0)).alias("web_errors"))


INTRUSION_REPORT_SQL = f"""
WITH y AS ({PARSE_SYSLOG_SQL.replace("FROM log_lines WHERE source = 'syslog'", "FROM (SELECT DISTINCT * FROM log_lines WHERE source = 'syslog')")}),
w AS ({PARSE_ACCESS_LOGS_SQL.replace("FROM log_lines WHERE source = 'access'", "FROM (SELECT DISTINCT * FROM log_lines WHERE source = 'access')")}),
l AS (SELECT regexp_extract(message, '{LOGIN_PATTERN}', 1) AS kind, regexp_extract(message, '{LOGIN_PATTERN}', 3) AS address, log_host, ts
      FROM y WHERE parsed AND program = 'sshd' AND regexp_matches(message, '{LOGIN_PATTERN}')),
f AS (SELECT *, COUNT(*) OVER (PARTITION BY address ORDER BY epoch(ts) RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW) AS hour
      FROM l WHERE kind = 'Failed'),
g AS (SELECT address, COUNT(*) AS failed, COUNT(DISTINCT log_host) AS hosts, MIN(ts) AS first_failed, MAX(ts) AS last_failed,
             MAX(hour) AS busiest_hour FROM f GROUP BY address)
SELECT g.*, EXISTS (SELECT 1 FROM l WHERE kind = 'Accepted' AND l.address = g.address AND ts >= first_failed) AS entered,
       (SELECT COUNT(*) FROM w WHERE parsed AND client = g.address) AS web_requests,
       (SELECT COUNT(*) FROM w WHERE parsed AND client = g.address AND status >= 400) AS web_errors
FROM g
"""
