"""The weekly sales forecast sees no later week and beats a constant forecast.  Rows made here are invented."""

import datetime as dt

from pyspark.sql import functions as F

from kiln.plans import forecasts as P
from kiln.plans.common import sales
from tests.conftest import data_dir


def test_weekly_units_and_features_by_hand(spark):
    rows = [(1, dt.datetime(2024, 1, 1), 3), (1, dt.datetime(2024, 1, 7, 23, 59), 2), (1, dt.datetime(2024, 1, 15), -1), (2, dt.datetime(2024, 6, 1), 9)]
    weekly = P.weekly_units(spark.createDataFrame(rows, "product_id int, sold_at timestamp, quantity int"), "2024-01-01", "2024-01-22")
    assert {r.product_id: r.units for r in weekly.collect()} == {1: [5, 0, -1], 2: [0, 0, 0]}
    found = {r.week: r for r in P.weekly_features(weekly).where("product_id = 1").collect()}
    assert [(r.units, r["last"], r.before_last, r["mean"], r.highest, r.weeks_known) for _, r in sorted(found.items())] == [
        (5, 0.0, 0.0, 0.0, 0.0, 0), (0, 5.0, 0.0, 5.0, 5.0, 1), (-1, 0.0, 5.0, 2.5, 5.0, 2)]


def test_features_of_a_week_do_not_depend_on_it_or_later_ones(spark):
    def features(units):
        weekly = spark.createDataFrame([(1, units)], "product_id int, units array<bigint>")
        return P.weekly_features(weekly).where("week <= 3").select("week", *P.FEATURES).orderBy("week").collect()
    assert features([4, 0, 7, 1, 5]) == features([4, 0, 7, 99, -99])


def test_forecast_beats_the_mean_of_the_training_weeks(spark):
    sold = sales(spark, data_dir("sf0.01"), "sold_at", "product_id", "quantity")
    forecast, report = P.forecast_report(sold)
    known = P.weekly_units(sold, P.FIRST_WEEK, P.TEST_WEEK).select(F.explode("units").alias("u")).agg(F.avg("u")).first()[0]
    error, constant, rows, products = forecast.agg(
        F.avg(F.abs(F.col("forecast") - F.col("units"))), F.avg(F.abs(F.col("units") - known)), F.count("*"),
        F.count_distinct("product_id")).first()
    assert error <= 0.85 * constant and rows == 3 * products and report["rmse"] > 0 and report["r2"] > 0
