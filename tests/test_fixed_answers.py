"""Reports against hand-worked answers, and streams with rows that come very late.

All rows are made up for these tests.
"""

import datetime as dt
import os
import signal
import subprocess
import sys
import time
from decimal import Decimal

from kiln.functions.text import email_is_valid, wildcard_regex
from kiln.plans import sales
from kiln.sources.tables import PURCHASES_SCHEMA
from pyspark.sql import functions as F

NOON = dt.datetime(2024, 3, 1, 12, 0)


def sale(n, sold, loaded=None, product=1, quantity=1, amount="33.84", channel="web"):
    return (n, sold, loaded or sold, 1, product, quantity, Decimal(amount), Decimal(amount), channel, "N", 1, None)


def stored(spark, folder, rows):
    spark.createDataFrame(rows, PURCHASES_SCHEMA).write.parquet(f"{folder}/purchases.parquet")
    return str(folder)


def test_equal_revenue_is_never_above_its_mean(spark, tmp_path):
    steady = [sale(d, NOON + dt.timedelta(days=d)) for d in range(1, 9)]
    rising = [sale(20 + d, NOON + dt.timedelta(days=d), product=2, amount=a) for d, a in enumerate(("1.00", "2.00", "1.50"))]
    found = sales.above_trend_days(spark, stored(spark, tmp_path, steady + rising)).collect()
    assert [(r.product_id, r.revenue, r.trailing_avg) for r in found] == [(2, Decimal("2.00"), 1.5)]


def test_late_arrivals_and_returns(spark, tmp_path):
    hours = lambda h: NOON + dt.timedelta(hours=h)
    rows = [sale(1, NOON, hours(1)), sale(2, NOON, hours(3), channel=" WEB"), sale(3, NOON, quantity=-2), sale(4, NOON, quantity=4),
            sale(5, NOON, quantity=-1, product=7), sale(5, NOON, quantity=-1, product=7)]
    folder = stored(spark, tmp_path, rows)
    assert [tuple(r) for r in sales.late_arrival_report(spark, folder).collect()] == [(NOON.date(), "web", 5, 2, 0.4, 1.0, 3.0, 3.0)]
    assert sorted(map(tuple, sales.returns_by_product(spark, folder).collect())) == [
        (1, "2024-03", 1, 2, 6, 2 / 6), (7, "2024-03", 1, 1, 0, None)]


def test_whole_values_must_match(spark):
    df = spark.createDataFrame([("a@b.com",), ("a@b.com\n",), (None,)], "v string")
    assert [r[0] for r in df.select(email_is_valid("v")).collect()] == [True, False, False]
    assert [r[0] for r in df.select(F.col("v").rlike(wildcard_regex("a*com"))).collect()] == [True, False, None]
