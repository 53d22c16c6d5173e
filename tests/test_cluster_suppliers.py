"""Cluster and supplier reports against SQL, a strict XML parser and hand-worked answers.  Rows made here are invented."""

import datetime as dt
import xml.etree.ElementTree as ET

import pytest
from kiln.plans import cluster as C
from tests.compare import assert_same
from tests.conftest import data_dir

REPORTS = [(C.host_failure_precursors, C.HOST_FAILURE_PRECURSORS_SQL), (C.cluster_alerts, C.CLUSTER_ALERTS_SQL),
           (C.storage_forecast, C.STORAGE_FORECAST_SQL)]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("report, sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_matches_sql(spark, dataset, report, sql):
    assert_same(report(spark, data_dir(dataset)), sql, data_dir(dataset))


def test_a_sample_counts_for_every_failure_within_its_next_hour(spark):
    def at(minute):
        return dt.datetime(2024, 1, 1, 10) + dt.timedelta(minutes=minute)
    rows = [("a", at(m), int(m in (55, 100)), float(m), None, 1.0) for m in (-5, 0, 40, 55, 100, 300)] + [("b", at(0), 1, None, 2.0, 3.0)]
    found = C.failure_precursors(spark.createDataFrame(rows, "host string, ts timestamp, failed int, cpu double, memory double, network double"))
    assert {(r.host, r.failed_at): (r.samples, r.avg_cpu, r.normal_cpu, r.avg_memory, r.normal_memory) for r in found.collect()} == {
        ("a", at(55)): (3, 95 / 3, 147.5, None, None), ("a", at(100)): (2, 77.5, 147.5, None, None), ("b", at(0)): (1, None, None, 2.0, None)}


def test_growth_is_the_slope_through_daily_sizes(spark):
    rows = [("/d/a", 10, dt.datetime(2023, 1, 1)), ("/d/b/c", 6, dt.datetime(2024, 1, 2, 5)), ("/dx/a", 99, dt.datetime(2024, 1, 2)),
            ("/d/z", 99, dt.datetime(2024, 1, 4))]
    files = spark.createDataFrame(rows, "path string, bytes bigint, modified_at timestamp")
    quotas = spark.createDataFrame([("/d", 31), ("/e", 5), ("/none", None), ("/d/b", 6)], "directory string, space_quota bigint")
    found = {r.directory: tuple(r)[2:] for r in C.storage_growth(files, quotas, "2024-01-01", "2024-01-04").collect()}
    assert found == {"/d": (16, 3.0, 5.0), "/e": (0, 0.0, None), "/d/b": (6, 3.0, 0.0)}  # sizes of /d: 10, 16, 16


NOTE = '<?xml version="1.0"?>\n<delivery number="1"><items>{}</items></delivery>'
DOCUMENTS = {
    NOTE.format('<item sku="s" qty="2"><price>1.50</price><!-- price? --></item>'): True,
    NOTE.format('<item sku="s" qty="4"><remark><![CDATA[<price>9</price> & more]]></remark><price>3</price></item>') + "<!-- end -->": True,
    NOTE.format('<item sku="s" qty="1.5"><price>7</price></item><item sku="s" qty="1"><price>7</price><price>7</price></item>'): True,
    NOTE.format('<item sku="s" qty="n/a"><price>7</price></item><item sku="s" qty="5"/><item sku="s" qty="0"><price>7</price></item>'): True,
    NOTE.format("a & b"): False, NOTE.format("")[:-4]: False, NOTE.format("") + "rest": False, "": False, "<other/>": False, '<delivery number="2"/>': True,
}
