"""Log parsers and log reports against SQL, plus parser edge cases on lines built here."""

import pytest

from kiln.operators import logs as L
from kiln.operators.addresses import address_segments, locate
from kiln.plans import logs as P
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("parse_access_logs", P.parse_access_logs, P.PARSE_ACCESS_LOGS_SQL),
    ("parse_app_logs", P.parse_app_logs, P.PARSE_APP_LOGS_SQL),
    ("parse_syslog", P.parse_syslog, P.PARSE_SYSLOG_SQL),
    ("log_level_counts", P.log_level_counts, P.LOG_LEVEL_COUNTS_SQL),
    ("hits_per_client", P.hits_per_client, P.HITS_PER_CLIENT_SQL),
    ("top_urls", P.top_urls, P.TOP_URLS_SQL),
    ("error_summary", P.error_summary, P.ERROR_SUMMARY_SQL),
    ("recent_errors", P.recent_errors, P.RECENT_ERRORS_SQL),
    ("cluster_log_summary", P.cluster_log_summary, P.CLUSTER_LOG_SUMMARY_SQL),
    ("enrich_ip", P.enrich_ip, P.ENRICH_IP_SQL),
    ("web_traffic_report", P.web_traffic_report, P.WEB_TRAFFIC_REPORT_SQL),
    ("intrusion_report", P.intrusion_report, P.INTRUSION_REPORT_SQL),
    ("error_burst_alert", P.error_burst_alert, P.ERROR_BURST_ALERT_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, dataset, name, fn, sql):
    d = data_dir(dataset)
    assert_same(fn(spark, d), sql, d)


def _one(spark, line):
    return spark.createDataFrame([("h", "f", 1, line)], "host string, file string, line_no long, line string")


def test_access_line_shapes(spark):
    # Lines made up for the test.
    full = '1.2.3.4 - - [05/Feb/2024:10:00:00 +0100] "GET /a?b=1 HTTP/1.1" 404 - "-" "agent x"'
    short = '1.2.3.4 - bob [05/Feb/2024:10:00:00 -0000] "POST /x HTTP/2" 200 15'
    bad_month = '1.2.3.4 - - [05/feb/2024:10:00:00 +0100] "GET / HTTP/1.1" 200 1'
    rows = {}
    for text in (full, short, bad_month, "", "\x16\x03garbage"):
        r = L.parse_access(_one(spark, text)).first()
        rows[text] = r
    r = rows[full]
    assert r.parsed and r.status == 404 and r.size is None and r.referrer is None and r.agent == "agent x"
    assert str(r.ts) == "2024-02-05 09:00:00"
    r = rows[short]
    assert r.parsed and r.referrer is None and r.agent is None and r.size == 15
    assert not rows[bad_month].parsed and rows[bad_month].client is None
    assert not rows[""].parsed


def test_app_and_syslog_shapes(spark):
    # Lines made up for the test.
    r = L.parse_app(_one(spark, "2024-03-01 12:00:00 warn [application_1_2] disk slow")).first()
    assert r.parsed and r.level == "WARN" and r.app_id == "application_1_2" and r.message == "disk slow"
    r = L.parse_app(_one(spark, "    at com.example.Foo(Foo.java:1)")).first()
    assert not r.parsed and r.level is None
    r = L.parse_syslog_lines(_one(spark, "Mar  3 01:02:03 web-1 cron: job ran"), 2024).first()
    assert r.parsed and r.pid is None and r.program == "cron" and str(r.ts) == "2024-03-03 01:02:03"
    r = L.parse_syslog_lines(_one(spark, "Feb 30 01:02:03 web-1 sshd[12]: x"), 2024).first()
    assert not r.parsed


def test_level_priority_is_list_order(spark):
    df = spark.createDataFrame([("INFO retry after error",), ("nothing",), (None,)], "line string")
    got = [r.level for r in df.select(L.level_of(df.line).alias("level")).collect()]
    assert got == ["ERROR", "UNKNOWN", None]


def test_narrowest_range_gives_the_location(spark):
    # Address ranges and lines made up for the test.
    rows = [(1, "10.0.0.0", "10.2.255.255", "north", None), (2, "10.1.0.0", "10.1.0.255", "north", "inner"),
            (3, "10.1.0.200", "10.1.1.99", "north", "equal"), (4, "10.1.0.100", "10.1.0.100", None, "point"),
            (5, "10.9.0.1", "10.8.0.0", "swapped", None), (6, "10.1.0.0", "10.1.0.255", "north", "later id"), (7, "bad", None, "none", None)]
    ranges = spark.createDataFrame(rows, "range_id int, first_ip string, last_ip string, country string, city string")
    expected = {"10.0.5.1": ("north", None), "10.1.0.1": ("north", "inner"), "10.1.0.100": (None, "point"), "10.1.0.101": ("north", "inner"),
                "10.1.0.250": ("north", "equal"), "10.1.1.99": ("north", "equal"), "10.1.1.100": ("north", None), "10.2.255.255": ("north", None),
                "10.3.0.0": (None, None), "10.8.5.5": (None, None), "bad": (None, None), None: (None, None)}
    lines = spark.createDataFrame([(c,) for c in expected] * 2, "client string")
    found = locate(lines, address_segments(ranges, ("country", "city")), location=("country", "city")).collect()
    assert len(found) == 2 * len(expected) and {r.client: (r.country, r.city) for r in found} == expected


def test_traffic_sums_agree(spark):
    hits = {}
    for r in P.web_traffic_report(spark, data_dir("odd")).collect():
        hits.setdefault(r.kind, []).append(r.hits)
    parsed = P._parsed_access_distinct(spark, data_dir("odd")).count()
    assert sum(hits["hour"]) == sum(hits["status"]) == sum(hits["country"]) == parsed and len(hits["client"]) == 10


def test_logins_are_read_from_the_last_address(spark):
    # Login messages made up for the test.
    messages = {"Failed password for root from 1.2.3.4 port 22 ssh2": (True, "1.2.3.4"), "Accepted publickey for ann from ::1 port 5": (False, "::1"),
                "Failed password for invalid user x from 9.9.9.9 port 1 from 5.6.7.8 port 22": (True, "5.6.7.8"),
                "Failed from 1.1.1.1 port 9": (True, "1.1.1.1"), "failed password from 1.2.3.4 port 22": None, "Failed from 1.2.3.4 port x": None,
                "Failedlogin from 1.2.3.4 port 2": None, "Connection closed from 1.2.3.4 port 22": None}
    rows = [("sshd", m, "h", None) for m in messages] + [("cron", next(iter(messages)), "h", None)]
    found = P.login_attempts(spark.createDataFrame(rows, "program string, message string, log_host string, ts timestamp")).collect()
    assert sorted((r.failed, r.address) for r in found) == sorted(v for v in messages.values() if v)
