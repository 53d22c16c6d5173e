"""Sensor, host-metric and cluster-job reports against SQL, plus sequence edge cases."""

import pytest

from kiln.plans import operations as O
from tests.conftest import data_dir


def test_secondary_sort_partitions_are_sorted(spark):
    df = O.secondary_sort(spark, data_dir("odd"))

    def check(rows):
        prev = None
        seen_done = set()
        for r in rows:
            key = (r.sensor_id, r.seq)
            if prev is not None and r.sensor_id != prev[0]:
                assert r.sensor_id not in seen_done
                seen_done.add(prev[0])
            if prev is not None and r.sensor_id == prev[0]:
                assert r.seq == prev[1] + 1
            prev = key
        yield 1
    assert df.rdd.mapPartitions(check).count() >= 1


def test_storage_usage_flags_over_quota(spark):
    # A file listing made up for the test.
    files = spark.createDataFrame([("/a/x", 50), ("/a/y", 40), ("/b/z", 10)], "path string, bytes long")
    got = {r.directory: (r.files, r.bytes, r.over_limit)
           for r in O.storage_usage_frames(files, default_quota=100).collect()}
    assert got == {"/a": (2, 90, True), "/b": (1, 10, False)}
