"""Forecasts of unit sales per product and week with boosted regression trees.

Each product's weekly units lie in one array, so the features of any week are taken from the weeks before it and a
forecast never sees its own week or a later one.  The model's settings are chosen the same way: trained on earlier weeks,
judged on the next.
"""

from __future__ import annotations

import datetime as dt
import itertools
import logging

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.ml import SEED
from kiln.plans.common import sales
from kiln.session import shared_dir

log = logging.getLogger("kiln")

FIRST_WEEK, TEST_WEEK, END = "2024-01-01", "2024-03-11", "2024-04-01"
FEATURES = ["last", "before_last", "mean_of_four", "mean", "highest", "weeks_known"]
#: Settings to choose from: depth of the trees and their number.
DEPTHS, ROUNDS = (2, 4), (20,)
VALIDATION_WEEKS = 2


def _monday(day: str) -> dt.date:
    found = dt.date.fromisoformat(day)
    if found.weekday():
        raise ValueError(f"{day} is no Monday")
    return found


def weekly_units(sold: DataFrame, first: str, end: str) -> DataFrame:
    """``product_id`` and ``units``, an array with the units sold in each week from ``first`` up to ``end``, 0 without sales.

    Weeks begin on Monday, UTC.  Sales outside the period make a product known but add no units."""
    weeks = (_monday(end) - _monday(first)).days // 7
    week = F.floor(F.datediff(F.to_date("sold_at"), F.lit(first).cast("date")) / 7).cast("int")
    per_week = sold.groupBy("product_id", week.alias("week")).agg(F.sum("quantity").alias("units"))
    found = per_week.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("by_week"))
    units = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.element_at("by_week", w), F.lit(0)).cast("bigint"))
    return found.select("product_id", units.alias("units"))


def weekly_features(weekly: DataFrame) -> DataFrame:
    """One row per product and week: its number, its ``units`` and what the weeks before it tell."""
    def mean(values):
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x, lambda a: F.coalesce(F.try_divide(a, F.size(values)), F.lit(0.0)))

    def ago(n):
        return F.coalesce(F.try_element_at("known", F.lit(-n)), F.lit(0)).cast("double")
    rows = weekly.select("product_id", F.posexplode("units").alias("week", "now"), "units")
    return (rows.withColumn("known", F.slice("units", F.lit(1), F.col("week")))
            .select("product_id", "week", F.col("now").alias("units"), ago(1).alias("last"), ago(2).alias("before_last"),
                    mean(F.slice("known", F.greatest(F.col("week") - 3, F.lit(1)), F.lit(4))).alias("mean_of_four"),
                    mean(F.col("known")).alias("mean"), F.coalesce(F.array_max("known"), F.lit(0)).cast("double").alias("highest"),
                    F.least("week", F.lit(4)).alias("weeks_known")))


def _fit(rows: DataFrame, depth: int, rounds: int):
    return GBTRegressor(featuresCol="features", labelCol="units", predictionCol="forecast", maxDepth=depth, maxIter=rounds,
                        minInstancesPerNode=10, stepSize=0.2, seed=SEED).fit(rows)


def metric(forecast: DataFrame, name: str) -> float:
    return RegressionEvaluator(labelCol="units", predictionCol="forecast", metricName=name).evaluate(forecast)


def forecast_report(sold: DataFrame, first: str = FIRST_WEEK, test: str = TEST_WEEK, end: str = END) -> tuple[DataFrame, dict]:
    """Forecasts of the weeks from ``test`` up to ``end``, and the chosen settings with the errors made on those weeks."""
    shared_dir(sold.sparkSession)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        weekly_features(weekly_units(sold, first, end))).select("product_id", "week", "units", "features").checkpoint()
    test_from = (_monday(test) - _monday(first)).days // 7
    tried = {}
    for depth, rounds in itertools.product(DEPTHS, ROUNDS):
        errors = [metric(_fit(rows.where(F.col("week") < w), depth, rounds).transform(rows.where(F.col("week") == w)), "mae")
                  for w in range(test_from - VALIDATION_WEEKS, test_from)]
        tried[depth, rounds] = sum(errors) / len(errors)
    depth, rounds = min(tried, key=tried.get)
    forecast = _fit(rows.where(F.col("week") < test_from), depth, rounds).transform(rows.where(F.col("week") >= test_from))
    report = {"depth": depth, "rounds": rounds, **{name: metric(forecast, name) for name in ("rmse", "r2", "mae")}}
    week_start = F.date_add(F.lit(first).cast("date"), F.col("week") * 7)
    return forecast.select("product_id", week_start.alias("week_start"), F.col("units").cast("bigint").alias("units"), "forecast"), report


def product_sales_forecast(spark: SparkSession, data_dir: str, first: str = FIRST_WEEK, test: str = TEST_WEEK,
                           end: str = END) -> DataFrame:
    """Unit sales of every product in each test week beside their forecast; the errors are logged."""
    forecast, report = forecast_report(sales(spark, data_dir, "sold_at", "product_id", "quantity"), first, test, end)
    log.info("sales forecast: depth %(depth)d, %(rounds)d trees, root mean squared error %(rmse).3f, R2 %(r2).3f", report)
    return forecast
