"""Log line parsers built from native regular expressions.

Each parser keeps every input row and adds ``parsed``; a line that does not have the full
expected shape gets ``parsed = false`` and null parsed columns.  A line is matched once: the
whole-line pattern rewrites a matching line into its groups joined by a separator character,
which is then split.  If a field itself contains the separator, the split yields the wrong
number of pieces and that row falls back to one extraction per group, so results stay exact.

Patterns are written in the subset shared by Java and RE2 regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Combined access log: client ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD URL PROTOCOL"
# status size, optionally followed by "referrer" "agent".
ACCESS_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[(\d{2}/(?:' + MONTHS + r')/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)( "([^"]*)" "([^"]*)")?\z')

# Application log: yyyy-MM-dd HH:mm:ss LEVEL [context] message
APP_PATTERN = r'(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Za-z]+) \[([^\]]*)\] (.*)\z'

# System log without a year: Mon d HH:mm:ss host program[pid]: message
SYSLOG_PATTERN = (
    r'(?s)^(' + MONTHS + r') {1,2}(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) ([^\s\[:]+)(?:\[(\d+)\])?: (.*)\z')

CLUSTER_APP_ID = r"application_\d+_\d+"

_SEP = "\u0001"


def _once(d: DataFrame, keep: tuple[str, ...], *fields: Column) -> DataFrame:
    """Project the parsed fields through a one-element ``inline``.

    Filters on generated columns cannot move below the generator, so a later filter on a
    parsed field (status, level, ...) does not make the optimizer repeat the line's regular
    expressions inside the filter: each line is matched once.
    """
    row = F.struct(*[F.col(k) for k in keep], *fields)
    return d.select(F.inline(F.array(row)))


def match_groups(line: Column, pattern: str, groups: int) -> Column:
    """Array of the pattern's ``groups`` capture groups for a matching line, else null.

    A group that did not take part in the match gives an empty string.
    """
    joined = F.regexp_replace(line, pattern, _SEP.join(f"${i}" for i in range(1, groups + 1)))
    parts = F.split(joined, _SEP, -1)
    fallback = F.array(*[F.regexp_extract(line, pattern, i) for i in range(1, groups + 1)])
    return F.when(line.rlike(pattern),
                  F.when(F.size(parts) == groups, parts).otherwise(fallback))


def _g(arr: str, i: int) -> Column:
    return F.col(arr).getItem(i - 1)


def parse_access(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("host", "file", "line_no")) -> DataFrame:
    """Client, UTC time, method, URL, protocol, status, size, referrer and agent of access lines."""
    g = "_g"
    d = df.withColumn(g, match_groups(F.col(line), ACCESS_PATTERN, 12))
    d = d.withColumn("_ts", F.try_to_timestamp(_g(g, 4), F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
    d = d.withColumn("_ok", F.col(g).isNotNull() & F.col("_ts").isNotNull())
    ts, ok = F.col("_ts"), F.col("_ok")
    tail_present = _g(g, 10) != ""
    size = _g(g, 9)
    referrer = _g(g, 11)

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)
    return _once(d, keep,
        when_ok(_g(g, 1)).alias("client"),
        when_ok(ts).alias("ts"),
        when_ok(_g(g, 5)).alias("method"),
        when_ok(_g(g, 6)).alias("url"),
        when_ok(_g(g, 7)).alias("protocol"),
        when_ok(_g(g, 8).try_cast("int")).alias("status"),
        when_ok(F.when(size != "-", size.try_cast("bigint"))).alias("size"),
        when_ok(F.when(tail_present & (referrer != "-"), referrer)).alias("referrer"),
        when_ok(F.when(tail_present, _g(g, 12))).alias("agent"),
        F.coalesce(ok, F.lit(False)).alias("parsed"))


def parse_app(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("host", "file", "line_no")) -> DataFrame:
    """UTC time, upper-cased level, context, cluster application id and message of app lines."""
    g = "_g"
    d = df.withColumn(g, match_groups(F.col(line), APP_PATTERN, 4))
    d = d.withColumn("_ts", F.try_to_timestamp(_g(g, 1), F.lit("yyyy-MM-dd HH:mm:ss")))
    d = d.withColumn("_ok", F.col(g).isNotNull() & F.col("_ts").isNotNull())
    ts, ok = F.col("_ts"), F.col("_ok")
    context = _g(g, 3)

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)
    return _once(d, keep,
        when_ok(ts).alias("ts"),
        when_ok(F.upper(_g(g, 2))).alias("level"),
        when_ok(context).alias("context"),
        when_ok(F.when(context.rlike("^" + CLUSTER_APP_ID + r"\z"), context)).alias("app_id"),
        when_ok(_g(g, 4)).alias("message"),
        F.coalesce(ok, F.lit(False)).alias("parsed"))


def parse_syslog_lines(df: DataFrame, year: int, line: str = "line",
                       keep: tuple[str, ...] = ("host", "file", "line_no")) -> DataFrame:
    """UTC time in ``year``, host, program, optional pid and message of system log lines."""
    g = "_g"
    d = df.withColumn(g, match_groups(F.col(line), SYSLOG_PATTERN, 7))
    stamp = F.concat_ws(" ", F.lit(str(year)), _g(g, 1), _g(g, 2), _g(g, 3))
    d = d.withColumn("_ts", F.try_to_timestamp(stamp, F.lit("yyyy MMM d HH:mm:ss")))
    d = d.withColumn("_ok", F.col(g).isNotNull() & F.col("_ts").isNotNull())
    ts, ok = F.col("_ts"), F.col("_ok")
    pid = _g(g, 6)

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)
    return _once(d, keep,
        when_ok(ts).alias("ts"),
        when_ok(_g(g, 4)).alias("log_host"),
        when_ok(_g(g, 5)).alias("program"),
        when_ok(F.when(pid != "", pid.try_cast("int"))).alias("pid"),
        when_ok(_g(g, 7)).alias("message"),
        F.coalesce(ok, F.lit(False)).alias("parsed"))


def level_of(line: Column, priority: tuple[str, ...] = ("ERROR", "WARN", "INFO"),
             ignore_case: bool = True, unknown: str = "UNKNOWN") -> Column:
    """The first level of ``priority`` contained anywhere in the line; null line gives null."""
    text = F.upper(line) if ignore_case else line
    out: Column | None = None
    for level in priority:
        hit = text.contains(level.upper() if ignore_case else level)
        out = F.when(hit, F.lit(level)) if out is None else out.when(hit, F.lit(level))
    return F.when(line.isNull(), F.lit(None)).otherwise(out.otherwise(F.lit(unknown)))


def ipv4_to_long(col: Column) -> Column:
    """Dotted IPv4 text to its 32-bit value as a long; anything else gives null."""
    parts = F.split(col, r"\.")
    valid = col.rlike(r"^(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}$")
    value = (parts.getItem(0).cast("long") * 16777216 + parts.getItem(1).cast("long") * 65536
             + parts.getItem(2).cast("long") * 256 + parts.getItem(3).cast("long"))
    return F.when(valid, value)
