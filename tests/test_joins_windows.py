"""Scale helpers: hot-key split joins and time-sliced windows give the same
rows as the plain operators they replace."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.operators import joins as J
from kiln.operators import windows as W


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _skewed_sales(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, 1 if i % 3 == 0 else i % 50 + 2, base + dt.timedelta(minutes=7 * (i % 400)), float(i % 13) if i % 11 else None)
            for i in range(3000)]
    return spark.createDataFrame(rows, "sale_id long, customer_id long, sold_at timestamp, amount double")


def test_hot_keys_found_and_split_join_equals_plain_join(spark):
    sales = _skewed_sales(spark)
    assert J.hot_keys(sales, "customer_id", share=0.2, fraction=0.5) == [1]
    people = spark.createDataFrame([(k, f"seg{k % 3}") for k in range(1, 40)], "customer_id long, segment string")
    for how in ("inner", "left"):
        split = J.join_hot_split(sales, people, "customer_id", how=how, share=0.2)
        assert _rows(split.select(*sorted(split.columns))) == _rows(
            sales.join(people, "customer_id", how).select(*sorted(split.columns)))


def test_sliced_windows_equal_plain_windows(spark):
    sales = _skewed_sales(spark)
    by_time = Window.partitionBy("customer_id").orderBy("sold_at")
    plain = sales.withColumn("run", F.sum("amount").over(by_time.rangeBetween(Window.unboundedPreceding, 0)))
    sliced = W.sliced_running_sum(sales, "customer_id", "sold_at", "amount", "run")
    assert _rows(sliced.select(*plain.columns)) == _rows(plain)
    ordered = Window.partitionBy("customer_id").orderBy("sold_at", "sale_id")
    plain_prev = sales.withColumn("prev_amount", F.lag("amount").over(ordered)).withColumn("n", F.row_number().over(ordered))
    lagged = W.sliced_lag(sales, "customer_id", "sold_at", ["sale_id"], ["amount"])
    numbered = W.sliced_row_number(lagged, "customer_id", "sold_at", [F.col("sale_id")], "n")
    assert _rows(numbered.select(*plain_prev.columns)) == _rows(plain_prev)
