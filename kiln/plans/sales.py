"""Sales reports over the ``purchases`` table (and the catalogue and customer tables).

A sale may be delivered more than once; copies share ``sale_id`` and are identical, so every
report except the raw-volume and duplicate checks first keeps one row per ``sale_id``.
Calendar fields are UTC.  Sums of money are exact decimals.

Each ``*_SQL`` constant states the same report in plain SQL over tables named like the raw
tables; it documents the semantics and serves as an independent check of the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.text import utrim
from kiln.operators.joins import join_hot_split
from kiln.operators.reshape import band
from kiln.operators.windows import sliced_running_sum, trailing_mean
from kiln.plans.common import as_date, month_label, sales, year_bounds
from kiln.session import use_utc, work_path
from kiln.sources.tables import read_table

MONEY = "decimal(38,2)"

# --------------------------------------------------------------------------------------
# Revenue per product category (the flagship star join)
# --------------------------------------------------------------------------------------

REVENUE_BY_CATEGORY_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sold_at, product_id, quantity FROM purchases)
SELECT p.category, CAST(COALESCE(SUM(s.quantity * p.price), 0) AS DECIMAL(38,2)) AS revenue
FROM s JOIN products p ON p.product_id = s.product_id
WHERE s.sold_at >= TIMESTAMP '{year}-01-01 00:00:00+00' AND s.sold_at < TIMESTAMP '{next_year}-01-01 00:00:00+00'
GROUP BY p.category
"""


def revenue_by_category_sql(year: int = 2024) -> str:
    """The revenue report as SQL for ``year``."""
    return REVENUE_BY_CATEGORY_SQL.format(year=year, next_year=year + 1)


def revenue_by_category_frames(purchases: DataFrame, products: DataFrame, year: int = 2024) -> DataFrame:
    """Revenue (quantity times catalogue price) per category for sales sold in ``year``."""
    lo, hi = year_bounds(year)
    sold = (purchases.where((F.col("sold_at") >= lo) & (F.col("sold_at") < hi))
            .select("sale_id", "product_id", "quantity").dropDuplicates(["sale_id"]))
    catalogue = products.select("product_id", "category", "price")
    joined = sold.join(catalogue, "product_id")
    return joined.groupBy("category").agg(
        F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).cast(MONEY).alias("revenue"))


def revenue_by_category(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Revenue per product category for ``year``: the flagship star join of sales to the catalogue."""
    return revenue_by_category_frames(read_table(spark, data_dir, "purchases"),
                                      read_table(spark, data_dir, "products"), year)


def revenue_by_category_script(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """The same report run as the SQL script ``revenue_by_category.sql`` over named views."""
    from importlib.resources import files
    use_utc(spark)
    read_table(spark, data_dir, "purchases").createOrReplaceTempView("purchases")
    read_table(spark, data_dir, "products").createOrReplaceTempView("products")
    spark.sql(f"DECLARE OR REPLACE VARIABLE report_year INT DEFAULT {int(year)}")
    script = files("kiln.plans").joinpath("revenue_by_category.sql").read_text()
    body = "\n".join(line for line in script.splitlines() if not line.startswith("--"))
    return spark.sql(body)


# --------------------------------------------------------------------------------------
# Keyed reductions and medians
# --------------------------------------------------------------------------------------

KEYED_SQUARE_SUMS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, quantity FROM purchases)
SELECT product_id,
       CAST(SUM(CAST(quantity AS HUGEINT) * quantity) AS DECIMAL(38,0)) AS sum_of_squares,
       CAST(SUM(CAST(quantity AS HUGEINT)) * SUM(CAST(quantity AS HUGEINT)) AS DECIMAL(38,0)) AS square_of_sum
FROM s GROUP BY product_id
"""


def keyed_square_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: sum of squared quantities and square of the summed quantity, as exact integers."""
    q = F.col("quantity").cast("decimal(38,0)")
    total = F.sum(q)
    return (sales(spark, data_dir, "product_id", "quantity")
            .groupBy("product_id")
            .agg(F.sum(q * q).cast("decimal(38,0)").alias("sum_of_squares"),
                 (total * total).cast("decimal(38,0)").alias("square_of_sum")))


INTEGER_MEDIAN_SQL = """
WITH s AS (SELECT DISTINCT sale_id, store_id, quantity FROM purchases)
SELECT store_id, CAST(trunc(median(quantity)) AS INTEGER) AS median_quantity FROM s GROUP BY store_id
"""


def integer_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median quantity per store; an even count averages the middle pair, truncated toward zero."""
    return (sales(spark, data_dir, "store_id", "quantity")
            .groupBy("store_id")
            .agg(F.median("quantity").cast("int").alias("median_quantity")))


# --------------------------------------------------------------------------------------
# Ordered per-customer sequences (skew-safe: the walk-in account is huge)
# --------------------------------------------------------------------------------------

RUNNING_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, sold_at, amount FROM purchases WHERE customer_id IS NOT NULL)
SELECT customer_id, sale_id, sold_at, amount,
       CAST(SUM(amount) OVER (PARTITION BY customer_id ORDER BY sold_at
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_amount
FROM s
"""


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the customer's running spend; sales at the same instant share one total."""
    s = sales(spark, data_dir, "customer_id", "sold_at", "amount").where(F.col("customer_id").isNotNull())
    out = sliced_running_sum(s, "customer_id", "sold_at", "amount", "running_amount")
    return out.select("customer_id", "sale_id", "sold_at", "amount",
                      F.col("running_amount").cast(MONEY).alias("running_amount"))


CUSTOMER_VISIT_GAPS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, sold_at, amount FROM purchases WHERE customer_id IS NOT NULL)
SELECT customer_id, sale_id, sold_at,
       lag(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at, sale_id) AS previous_sold_at,
       AVG(amount) OVER (PARTITION BY customer_id) AS customer_avg
FROM s
"""


def customer_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the customer's previous sale time and the customer's mean amount.

    Sales are cut into (customer, hour) slices.  One summary row per slice carries the slice's
    last sale time and amount totals; a small window over each customer's slice rows turns
    these into the previous slice's last time and the customer's mean.  The row-level window
    then runs per slice, so the walk-in account's sales spread over many tasks.
    """
    s = (sales(spark, data_dir, "customer_id", "sold_at", "amount").where(F.col("customer_id").isNotNull())
         .withColumn("_slice", F.date_trunc("hour", "sold_at")))
    per_slice = s.groupBy("customer_id", "_slice").agg(
        F.max("sold_at").alias("_last"), F.sum("amount").alias("_sum"), F.count("amount").alias("_n"))
    by_customer = Window.partitionBy("customer_id")
    summary = per_slice.select(
        "customer_id", "_slice",
        F.lag("_last").over(by_customer.orderBy("_slice")).alias("_prior"),
        (F.sum("_sum").over(by_customer).cast("double") / F.sum("_n").over(by_customer)).alias("customer_avg"))
    within = Window.partitionBy("customer_id", "_slice").orderBy("sold_at", "sale_id")
    return (s.join(summary, on=["customer_id", "_slice"])
            .select("customer_id", "sale_id", "sold_at",
                    F.coalesce(F.lag("sold_at").over(within), F.col("_prior")).alias("previous_sold_at"),
                    "customer_avg"))


TOP_SPENDERS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, amount FROM purchases WHERE customer_id IS NOT NULL),
t AS (SELECT customer_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS spend FROM s GROUP BY customer_id),
r AS (SELECT customer_id, spend, CAST(rank() OVER (ORDER BY spend DESC NULLS LAST) AS INTEGER) AS rank FROM t)
SELECT customer_id, spend, rank FROM r WHERE rank <= 5
"""


def top_spenders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Customers ranked by total spend over the whole table, cut at ``n`` with ties kept."""
    spend = (sales(spark, data_dir, "customer_id", "amount").where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("spend")))
    ranked = spend.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("spend"))).cast("int"))
    return ranked.where(F.col("rank") <= n)


# --------------------------------------------------------------------------------------
# Set comparisons and outer joins with customers
# --------------------------------------------------------------------------------------

CUSTOMER_SET_OPS_SQL = """
WITH s AS (SELECT DISTINCT customer_id, CAST(sold_at AS DATE) AS d FROM purchases WHERE customer_id IS NOT NULL),
j AS (SELECT DISTINCT customer_id FROM s WHERE d >= DATE '2024-01-01' AND d < DATE '2024-02-01'),
f AS (SELECT DISTINCT customer_id FROM s WHERE d >= DATE '2024-02-01' AND d < DATE '2024-03-01')
SELECT customer_id, 'both' AS membership FROM (SELECT customer_id FROM j INTERSECT SELECT customer_id FROM f)
UNION ALL SELECT customer_id, 'january_only' FROM (SELECT customer_id FROM j EXCEPT SELECT customer_id FROM f)
UNION ALL SELECT customer_id, 'february_only' FROM (SELECT customer_id FROM f EXCEPT SELECT customer_id FROM j)
"""


def customer_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """January and February buyers as one labelled set: both, january_only or february_only.

    One aggregation per customer replaces the three set operations (each a shuffle).
    """
    use_utc(spark)
    p = read_table(spark, data_dir, "purchases")
    jan = (F.col("sold_at") >= F.lit("2024-01-01").cast("timestamp")) & (F.col("sold_at") < F.lit("2024-02-01").cast("timestamp"))
    feb = (F.col("sold_at") >= F.lit("2024-02-01").cast("timestamp")) & (F.col("sold_at") < F.lit("2024-03-01").cast("timestamp"))
    flags = (p.where(F.col("customer_id").isNotNull() & (jan | feb))
             .groupBy("customer_id")
             .agg(F.max(jan.cast("int")).alias("in_jan"), F.max(feb.cast("int")).alias("in_feb")))
    return flags.select(
        "customer_id",
        F.when((F.col("in_jan") == 1) & (F.col("in_feb") == 1), "both")
        .when(F.col("in_jan") == 1, "january_only").otherwise("february_only").alias("membership"))


ORPHAN_SALES_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, sold_at, amount FROM purchases)
SELECT sale_id, customer_id, sold_at, amount FROM s
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = s.customer_id)
"""


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose customer id matches no customer record (null ids are not orphans)."""
    s = sales(spark, data_dir, "customer_id", "sold_at", "amount").where(F.col("customer_id").isNotNull())
    known = read_table(spark, data_dir, "shoppers").select("customer_id")
    return s.join(known, on="customer_id", how="left_anti").select("sale_id", "customer_id", "sold_at", "amount")


INACTIVE_SHOPPERS_SQL = """
SELECT c.customer_id, COUNT(DISTINCT p.sale_id) AS sales, MAX(p.sold_at) AS last_sold_at
FROM shoppers c LEFT JOIN purchases p ON p.customer_id = c.customer_id
GROUP BY c.customer_id
"""


def inactive_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with their number of sales (0 when none) and latest sale time.

    Sales are aggregated per customer before the join, so the hot walk-in key is one row.
    """
    per_customer = (read_table(spark, data_dir, "purchases")
                    .where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count_distinct("sale_id").alias("sales"), F.max("sold_at").alias("last_sold_at")))
    people = read_table(spark, data_dir, "shoppers").select("customer_id")
    return (people.join(per_customer, on="customer_id", how="left")
            .select("customer_id", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"), "last_sold_at"))


REGION_CHANNEL_GRID_SQL = """
WITH s AS (SELECT DISTINCT sale_id, region, channel FROM purchases),
r AS (SELECT DISTINCT region FROM s WHERE region IS NOT NULL),
c AS (SELECT DISTINCT channel FROM s WHERE channel IS NOT NULL),
n AS (SELECT region, channel, COUNT(*) AS sales FROM s GROUP BY region, channel)
SELECT r.region, c.channel, COALESCE(n.sales, 0) AS sales
FROM r CROSS JOIN c LEFT JOIN n ON n.region = r.region AND n.channel = c.channel
"""


def region_channel_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per (region, channel) for every combination of the two value sets, 0 where none.

    The grid is generated from the two sets of distinct values (small categorical sets,
    gathered by one partial aggregation) by exploding them, then the counts are joined on.
    """
    s = sales(spark, data_dir, "region", "channel")
    counts = (s.where(F.col("region").isNotNull() & F.col("channel").isNotNull())
              .groupBy("region", "channel").agg(F.count("*").alias("sales")))
    values = s.agg(F.collect_set("region").alias("regions"), F.collect_set("channel").alias("channels"))
    grid = (values.select(F.explode("regions").alias("region"), "channels")
            .select("region", F.explode("channels").alias("channel")))
    return (grid.join(counts, on=["region", "channel"], how="left")
            .select("region", "channel", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales")))


CO_PURCHASED_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT customer_id, CAST(sold_at AS DATE) AS d, product_id FROM purchases
           WHERE customer_id IS NOT NULL AND customer_id <> 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.d = y.d AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""


def co_purchased_products(spark: SparkSession, data_dir: str, min_baskets: int = 3,
                          shared_accounts: tuple[int, ...] = (1,)) -> DataFrame:
    """Product pairs bought together in at least ``min_baskets`` customer-day baskets.

    A basket is a customer's distinct products on one UTC day; shared till accounts are not
    people and form no baskets.  Copies of a sale fall into the same basket entry, so the
    basket de-duplication also removes redelivered copies.
    """
    use_utc(spark)
    p = read_table(spark, data_dir, "purchases")
    baskets = (p.where(F.col("customer_id").isNotNull() & ~F.col("customer_id").isin(list(shared_accounts)))
               .select("customer_id", F.to_date("sold_at").alias("d"), "product_id").distinct())
    # A pair can reach ``min_baskets`` only if both products do: products in fewer baskets are
    # dropped before the self-join, which shrinks the pairs emitted without changing the result.
    frequent = (baskets.groupBy("product_id").agg(F.count("*").alias("n"))
                .where(F.col("n") >= min_baskets).select("product_id"))
    baskets = baskets.join(frequent, "product_id", "left_semi")
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, on=["customer_id", "d"]).where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
            .where(F.col("baskets") >= min_baskets))


COGROUP_SALES_UPDATES_SQL = """
WITH s AS (SELECT customer_id, list_sort(list(DISTINCT sale_id)) AS sale_ids FROM purchases
           WHERE customer_id IS NOT NULL GROUP BY customer_id),
u AS (SELECT customer_id, list_sort(list(modified_at)) AS update_times FROM profile_updates
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT COALESCE(s.customer_id, u.customer_id) AS customer_id,
       COALESCE(s.sale_ids, []::BIGINT[]) AS sale_ids, COALESCE(u.update_times, []::TIMESTAMPTZ[]) AS update_times
FROM s FULL OUTER JOIN u ON s.customer_id = u.customer_id
"""


def cogroup_sales_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, its distinct sale ids and its profile change times, side by side."""
    from kiln.operators.joins import cogroup
    s = sales(spark, data_dir, "customer_id")
    u = read_table(spark, data_dir, "profile_updates").select("customer_id", "modified_at")
    return cogroup(s, u, "customer_id", F.col("sale_id"), F.col("modified_at"), "sale_ids", "update_times")


# --------------------------------------------------------------------------------------
# Daily series with trailing means
# --------------------------------------------------------------------------------------

DAILY_ACTIVITY_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, amount, CAST(sold_at AS DATE) AS day FROM purchases),
d AS (SELECT day, dayofweek(day) IN (0, 6) AS is_weekend, COUNT(DISTINCT customer_id) AS active_customers,
             CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS takings FROM s GROUP BY day)
SELECT day, is_weekend, active_customers, takings,
       AVG(takings) OVER (PARTITION BY is_weekend ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trailing_avg
FROM d
"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct buyers and takings, with a 7-row trailing mean kept apart for weekends."""
    s = sales(spark, data_dir, "customer_id", "amount", "sold_at").withColumn("day", F.to_date("sold_at"))
    daily = s.groupBy("day").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("takings"))
    daily = daily.withColumn("is_weekend", F.dayofweek("day").isin(1, 7))
    return daily.select("day", "is_weekend", "active_customers", "takings",
                        trailing_mean("takings", ["is_weekend"], ["day"]).cast("double").alias("trailing_avg"))


def _daily_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sales(spark, data_dir, "product_id", "amount", "sold_at").withColumn("day", F.to_date("sold_at"))
    return (s.groupBy("product_id", "day").agg(F.sum("amount").cast(MONEY).alias("revenue"))
            .where(F.col("revenue").isNotNull()))


ABOVE_TREND_DAYS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, amount, CAST(sold_at AS DATE) AS day FROM purchases),
d AS (SELECT product_id, day, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue FROM s GROUP BY 1, 2 HAVING SUM(amount) IS NOT NULL),
t AS (SELECT *, AVG(revenue) OVER w AS trailing_avg, SUM(revenue) OVER w AS total, COUNT(*) OVER w AS n FROM d
      WINDOW w AS (PARTITION BY product_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT product_id, day, revenue, trailing_avg FROM t WHERE CAST(revenue AS DECIMAL(30,2)) * n > total
"""


def above_trend_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-days whose revenue is strictly above the product's trailing 7-row mean."""
    d = _daily_product_revenue(spark, data_dir)
    t = d.withColumn("trailing_avg", trailing_mean("revenue", ["product_id"], ["day"]))
    # Compared as exact decimals: a rounded mean could lie just below an equal revenue.
    week = Window.partitionBy("product_id").orderBy("day").rowsBetween(-6, 0)
    above = F.col("revenue").cast("decimal(30,2)") * F.count("revenue").over(week).cast("int") > F.sum("revenue").over(week)
    return (t.withColumn("above", above).where("above")
            .select("product_id", "day", "revenue", F.col("trailing_avg").cast("double").alias("trailing_avg")))


# One SQL text, run by Spark over named views and usable by any SQL engine as a check.
PRODUCT_BEST_DAYS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, amount, CAST(sold_at AS DATE) AS day FROM purchases),
daily AS (SELECT product_id, day, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
          FROM s GROUP BY product_id, day HAVING SUM(amount) IS NOT NULL),
ranked AS (SELECT product_id, day, revenue,
                  CAST(RANK() OVER (PARTITION BY product_id ORDER BY revenue DESC) AS INT) AS rank
           FROM daily),
totals AS (SELECT product_id, CAST(SUM(revenue) AS DECIMAL(38,2)) AS product_total FROM daily GROUP BY product_id)
SELECT r.product_id, r.day, r.revenue, r.rank, t.product_total,
       CAST(r.revenue AS DOUBLE) / NULLIF(CAST(t.product_total AS DOUBLE), 0) AS share
FROM ranked r JOIN totals t ON t.product_id = r.product_id
WHERE r.rank <= 3
"""


def product_best_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's three best revenue days (ties kept) with its total and the day's share."""
    read_table(spark, data_dir, "purchases").createOrReplaceTempView("purchases")
    return spark.sql(PRODUCT_BEST_DAYS_SQL)


# --------------------------------------------------------------------------------------
# Top lists and histograms
# --------------------------------------------------------------------------------------

TOP_PRODUCTS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, amount FROM purchases)
SELECT product_id, COUNT(*) AS sales, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue, AVG(amount) AS avg_amount
FROM s GROUP BY product_id ORDER BY sales DESC, product_id LIMIT 10
"""


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with most sales, with revenue and mean amount."""
    per = (sales(spark, data_dir, "product_id", "amount").groupBy("product_id")
           .agg(F.count("*").alias("sales"), F.sum("amount").cast(MONEY).alias("revenue"),
                (F.sum("amount").cast("double") / F.count("amount")).alias("avg_amount")))
    return per.orderBy(F.desc("sales"), "product_id").limit(k)


TOP_PRODUCTS_PER_MONTH_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, strftime(sold_at, '%Y-%m') AS month FROM purchases),
c AS (SELECT month, product_id, COUNT(*) AS sales FROM s GROUP BY 1, 2),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY sales DESC, product_id) AS INTEGER) AS rank,
             product_id, sales FROM c)
SELECT * FROM r WHERE rank <= 3
"""


def top_products_per_month(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequently sold products of each UTC month, ranked without ties."""
    s = sales(spark, data_dir, "product_id", "sold_at").withColumn("month", month_label("sold_at"))
    counts = s.groupBy("month", "product_id").agg(F.count("*").alias("sales"))
    w = Window.partitionBy("month").orderBy(F.desc("sales"), "product_id")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("month", "rank", "product_id", "sales"))


SALES_HISTOGRAM_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sold_at, amount FROM purchases)
SELECT date_trunc('day', sold_at) AS bucket_start, COUNT(*) AS sales, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
FROM s GROUP BY 1
"""


def sales_histogram(spark: SparkSession, data_dir: str, interval: str = "day") -> DataFrame:
    """Count and exact revenue of sales per calendar bucket (UTC); empty buckets are omitted."""
    s = sales(spark, data_dir, "sold_at", "amount")
    return (s.groupBy(F.date_trunc(interval, "sold_at").alias("bucket_start"))
            .agg(F.count("*").alias("sales"), F.sum("amount").cast(MONEY).alias("revenue")))


SALES_KPIS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, product_id, quantity, amount, region, sold_at FROM purchases)
SELECT 'revenue' AS kind, strftime(sold_at, '%Y-%m') AS month, region, CAST(NULL AS BIGINT) AS product_id,
       CAST(SUM(amount) AS DOUBLE) AS value
FROM s GROUP BY 2, 3
UNION ALL
SELECT * FROM (SELECT 'units', NULL, NULL, product_id, CAST(SUM(quantity) AS DOUBLE) FROM s
               GROUP BY product_id ORDER BY SUM(quantity) DESC, product_id LIMIT 5)
UNION ALL
SELECT 'per_customer', NULL, NULL, NULL, CAST(SUM(amount) AS DOUBLE) / COUNT(DISTINCT customer_id)
FROM s WHERE customer_id IS NOT NULL
"""


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures as one long table: revenue per month and region, top 5 products by
    units, and mean takings per customer."""
    s = sales(spark, data_dir, "customer_id", "product_id", "quantity", "amount", "region", "sold_at")
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    revenue = (s.groupBy(month_label("sold_at").alias("month"), "region")
               .agg(F.sum("amount").cast("double").alias("value"))
               .select(F.lit("revenue").alias("kind"), "month", "region", null_l.alias("product_id"), "value"))
    units = (s.groupBy("product_id").agg(F.sum("quantity").alias("u"))
             .orderBy(F.desc("u"), "product_id").limit(5)
             .select(F.lit("units").alias("kind"), null_s.alias("month"), null_s.alias("region"),
                     "product_id", F.col("u").cast("double").alias("value")))
    per_customer = (s.where(F.col("customer_id").isNotNull())
                    .agg((F.sum("amount").cast("double") / F.count_distinct("customer_id")).alias("value"))
                    .select(F.lit("per_customer").alias("kind"), null_s.alias("month"), null_s.alias("region"),
                            null_l.alias("product_id"), "value"))
    return revenue.unionByName(units).unionByName(per_customer)


VOLUME_TREND_SQL = """
SELECT CAST(year(sold_at) AS INTEGER) AS year, CAST(month(sold_at) AS INTEGER) AS month, COUNT(*) AS rows
FROM purchases GROUP BY 1, 2
"""


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows landed per year and month (repeats included): a volume check of the sales feed."""
    p = read_table(spark, data_dir, "purchases")
    return (p.groupBy(F.year("sold_at").alias("year"), F.month("sold_at").alias("month"))
            .agg(F.count("*").alias("rows")))


DUPLICATE_ROWS_SQL = """
SELECT sale_id, sold_at, loaded_at, customer_id, product_id, quantity, unit_price, amount, channel, region,
       store_id, coupon, COUNT(*) AS occurrences
FROM purchases GROUP BY ALL HAVING COUNT(*) >= 2
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole rows of the sales table occurring more than once (nulls equal), with their count."""
    p = read_table(spark, data_dir, "purchases")
    return (p.groupBy(*p.columns).agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") >= 2))


# --------------------------------------------------------------------------------------
# Segment report and the skewed customer join
# --------------------------------------------------------------------------------------

SEGMENT_PURCHASES_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, product_id, amount, sold_at FROM purchases),
j AS (SELECT c.segment, p.category, s.amount, c.score,
             CASE WHEN s.amount < 20 THEN 'low' WHEN s.amount < 100 THEN 'mid' ELSE 'high' END AS band,
             date_diff('day', CAST(s.sold_at AS DATE), DATE '{as_of}') AS age_days
      FROM s JOIN shoppers c ON c.customer_id = s.customer_id JOIN products p ON p.product_id = s.product_id
      WHERE s.amount IS NOT NULL)
SELECT segment, category, band, COUNT(*) AS purchases, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue,
       ROUND(AVG(amount), 2) AS avg_amount, ROUND(AVG(age_days), 2) AS avg_age_days, ROUND(AVG(score), 2) AS avg_score
FROM j GROUP BY 1, 2, 3
"""


def segment_purchases_sql(as_of: str = "2024-04-01") -> str:
    """The segment report as SQL for ``as_of``."""
    return SEGMENT_PURCHASES_SQL.format(as_of=as_of)


def _amount_band() -> F.Column:
    """low below 20, mid from 20 up to (not including) 100, high from 100."""
    return band("amount", [20, 100], ["low", "mid", "high"], closed="left")


def segment_purchases(spark: SparkSession, data_dir: str, as_of: str | dt.date = "2024-04-01") -> DataFrame:
    """Purchases, revenue, mean amount, mean age in days and mean customer score per
    (customer segment, product category, amount band).

    Sales are first reduced to partial sums per (customer, product, band), so the join to
    customers sees one row per pair instead of every sale of the walk-in account.
    """
    day = as_date(as_of)
    s = (sales(spark, data_dir, "customer_id", "product_id", "amount", "sold_at")
         .where(F.col("amount").isNotNull())
         .withColumn("band", _amount_band())
         .withColumn("age_days", F.datediff(F.lit(day), F.to_date("sold_at"))))
    partial = s.groupBy("customer_id", "product_id", "band").agg(
        F.count("*").alias("n"), F.sum("amount").alias("amt"), F.sum("age_days").alias("age"))
    people = read_table(spark, data_dir, "shoppers").select("customer_id", "segment", "score")
    catalogue = read_table(spark, data_dir, "products").select("product_id", "category")
    joined = partial.join(people, "customer_id").join(catalogue, "product_id")
    scored_n = F.when(F.col("score").isNotNull(), F.col("n"))
    groups = joined.groupBy("segment", "category", "band").agg(
        F.sum("n").alias("purchases"),
        F.sum("amt").cast(MONEY).alias("revenue"),
        F.sum("age").alias("_age"),
        F.sum(F.col("score") * F.col("n")).alias("_score"),
        F.sum(scored_n).alias("_scored"))
    return groups.select(
        "segment", "category", "band", "purchases", "revenue",
        F.round(F.col("revenue") / F.col("purchases"), 2).cast("double").alias("avg_amount"),
        F.round(F.col("_age").cast("decimal(38,6)") / F.col("purchases"), 2).cast("double").alias("avg_age_days"),
        F.round(F.col("_score") / F.col("_scored"), 2).alias("avg_score"))


def segment_purchase_totals(report: DataFrame) -> DataFrame:
    """Overall purchases and revenue, the true mean amount, and the mean of the rounded group
    means (a different figure, named apart)."""
    return report.agg(
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        (F.sum("revenue").cast("double") / F.sum("purchases")).alias("true_mean_amount"),
        F.avg("avg_amount").alias("mean_of_group_means"))


def segment_purchase_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall figures of the segment report: purchases, revenue, the true mean amount and the
    mean of the rounded group means, named apart because they differ."""
    return segment_purchase_totals(segment_purchases(spark, data_dir))


SEGMENT_PURCHASE_OVERVIEW_SQL = "WITH g AS (" + SEGMENT_PURCHASES_SQL.format(as_of="2024-04-01") + """)
SELECT SUM(purchases) AS purchases, SUM(revenue) AS revenue, CAST(SUM(revenue) AS DOUBLE) / SUM(purchases) AS true_mean_amount,
       AVG(avg_amount) AS mean_of_group_means FROM g
"""


def segment_top_groups(report: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` segment groups with the highest revenue."""
    return report.orderBy(F.desc("revenue"), "segment", "category", "band").limit(k)


def segment_best_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five groups of the segment report with the highest revenue."""
    return segment_top_groups(segment_purchases(spark, data_dir))


SEGMENT_BEST_GROUPS_SQL = SEGMENT_PURCHASES_SQL.format(as_of="2024-04-01") + """
ORDER BY revenue DESC, segment NULLS FIRST, category NULLS FIRST, band LIMIT 5
"""


def late_arrival_report(spark: SparkSession, data_dir: str, late_after: str = "1 hour") -> DataFrame:
    """Per day and channel: share of sales that reached the platform at least ``late_after`` after they were
    sold, and the median, 95th percentile and longest of their delays in hours."""
    delay = (F.unix_micros("loaded_at") - F.unix_micros("sold_at")) / F.lit(3_600_000_000)
    s = sales(spark, data_dir, "channel", "sold_at", "loaded_at").select(
        F.to_date("sold_at").alias("day"), F.lower(utrim("channel")).alias("channel"),
        F.when(F.col("loaded_at") >= F.col("sold_at") + F.expr(f"INTERVAL {late_after}"), delay).alias("delay"))
    # percentile_disc ignores nulls and returns a delay that occurs.
    return s.groupBy("day", "channel").agg(
        F.count("*").alias("sales"), F.count("delay").alias("late_sales"),
        (F.count("delay") / F.count("*")).alias("late_share"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_delay"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay)").alias("p95_delay"),
        F.max("delay").alias("max_delay"))


LATE_ARRIVAL_REPORT_SQL = """
WITH s AS (SELECT DISTINCT sale_id, CAST(sold_at AS DATE) AS day, lower(trim(channel)) AS channel,
                  CASE WHEN loaded_at >= sold_at + INTERVAL 1 HOUR THEN (epoch_us(loaded_at) - epoch_us(sold_at)) / 3600000000.0 END AS delay
           FROM purchases)
SELECT day, channel, COUNT(*) AS sales, COUNT(delay) AS late_sales, COUNT(delay) / COUNT(*) AS late_share,
       CAST(quantile_disc(delay, 0.5) AS DOUBLE) AS median_delay, CAST(quantile_disc(delay, 0.95) AS DOUBLE) AS p95_delay,
       CAST(MAX(delay) AS DOUBLE) AS max_delay
FROM s GROUP BY 1, 2
"""


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned goods per product and month with a return, and their share of the units sold in that month."""
    s = sales(spark, data_dir, "product_id", "quantity", "sold_at")
    back, q = F.col("quantity") < 0, F.col("quantity").cast("long")
    sold = F.sum(F.when(~back, q).otherwise(0))
    units = F.sum(F.when(back, -q).otherwise(0))
    return (s.groupBy("product_id", F.date_format("sold_at", "yyyy-MM").alias("month"))
            .agg(F.count_if(back).alias("returns"), units.alias("units_returned"), sold.alias("units_sold"),
                 F.when(sold > 0, units / sold).alias("return_share")).where("returns > 0"))


RETURNS_BY_PRODUCT_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, quantity, strftime(sold_at, '%Y-%m') AS month FROM purchases),
g AS (SELECT product_id, month, COUNT(*) FILTER (WHERE quantity < 0) AS returns,
             CAST(COALESCE(-SUM(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS units_returned,
             CAST(COALESCE(SUM(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units_sold FROM s GROUP BY 1, 2)
SELECT *, CASE WHEN units_sold > 0 THEN units_returned / units_sold END AS return_share FROM g WHERE returns > 0
"""


SKEWED_JOIN_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, amount FROM purchases)
SELECT s.sale_id, s.customer_id, c.segment, c.city, s.amount FROM s JOIN shoppers c ON c.customer_id = s.customer_id
"""


def skewed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales joined to their customer's segment and city when one customer holds a large share.

    Hot customer keys are detected from a sample and joined through a broadcast of their few
    customer rows; all other sales take the shuffled join.
    """
    raw = read_table(spark, data_dir, "purchases")
    s = sales(spark, data_dir, "customer_id", "amount").where(F.col("customer_id").isNotNull())
    people = read_table(spark, data_dir, "shoppers").select("customer_id", "segment", "city")
    return (join_hot_split(s, people, "customer_id", sample_from=raw)
            .select("sale_id", "customer_id", "segment", "city", "amount"))


# --------------------------------------------------------------------------------------
# Wide cumulative table per store (one column per day) and its reports
# --------------------------------------------------------------------------------------

def day_label(day: dt.date) -> str:
    """Column name of a day in the wide table: month/day/two-digit year without padding."""
    return f"{day.month}/{day.day}/{day.year % 100:02d}"


def cumulative_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store, one column per calendar day from the first to the last sale date,
    holding the store's distinct sales up to the end of that day."""
    s = sales(spark, data_dir, "store_id", "sold_at").withColumn("day", F.to_date("sold_at"))
    bounds = s.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    days = [bounds["lo"] + dt.timedelta(days=i) for i in range((bounds["hi"] - bounds["lo"]).days + 1)]
    daily = s.groupBy("store_id", "day").agg(F.count("*").alias("n"))
    grid = (daily.select("store_id").distinct()
            .select("store_id", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("day")))
    w = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = (grid.join(daily, on=["store_id", "day"], how="left")
           .withColumn("cumulative", F.sum(F.coalesce("n", F.lit(0))).over(w))
           .withColumn("label", F.concat_ws("/", F.month("day"), F.dayofmonth("day"),
                                            F.date_format("day", "yy"))))
    return (cum.groupBy("store_id").pivot("label", [day_label(d) for d in days])
            .agg(F.first("cumulative")))


def _wide_to_daily(wide: DataFrame) -> DataFrame:
    day_cols = [c for c in wide.columns if c != "store_id"]
    long = wide.unpivot(["store_id"], day_cols, "label", "cumulative")
    return long.select("store_id", F.to_date("label", "M/d/yy").alias("day"),
                       F.col("cumulative").cast("bigint").alias("cumulative"))


def counter_series_frames(wide: DataFrame, k: int = 10) -> DataFrame:
    """Daily steps of the cumulative counts, for the ``k`` stores with the highest peak step,
    smoothed over 7 rows."""
    long = _wide_to_daily(wide)
    w = Window.partitionBy("store_id").orderBy("day")
    step = F.col("cumulative") - F.lag("cumulative").over(w)
    steps = long.withColumn("daily_new", F.when(step < 0, F.lit(0)).otherwise(step).cast("bigint"))
    peaks = (steps.groupBy("store_id").agg(F.max("daily_new").alias("peak"))
             .orderBy(F.desc_nulls_last("peak"), "store_id").limit(k).select("store_id"))
    kept = steps.join(F.broadcast(peaks), on="store_id", how="left_semi")
    return kept.select("store_id", "day", "cumulative", "daily_new",
                       trailing_mean("daily_new", ["store_id"], ["day"]).alias("smoothed"))


COUNTER_SERIES_REPORT_SQL = """
WITH s AS (SELECT DISTINCT sale_id, store_id, CAST(sold_at AS DATE) AS day FROM purchases),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
stores AS (SELECT DISTINCT store_id FROM s),
daily AS (SELECT store_id, day, COUNT(*) AS n FROM s GROUP BY 1, 2),
cum AS (SELECT st.store_id, d.day,
               SUM(COALESCE(daily.n, 0)) OVER (PARTITION BY st.store_id ORDER BY d.day) AS cumulative
        FROM stores st CROSS JOIN days d LEFT JOIN daily ON daily.store_id = st.store_id AND daily.day = d.day),
diffs AS (SELECT store_id, day, cumulative,
                 cumulative - lag(cumulative) OVER (PARTITION BY store_id ORDER BY day) AS step FROM cum),
steps AS (SELECT store_id, day, cumulative, CASE WHEN step < 0 THEN 0 ELSE step END AS daily_new FROM diffs),
peaks AS (SELECT store_id FROM steps GROUP BY store_id ORDER BY MAX(daily_new) DESC NULLS LAST, store_id LIMIT 10)
SELECT store_id, day, CAST(cumulative AS BIGINT) AS cumulative, CAST(daily_new AS BIGINT) AS daily_new,
       AVG(daily_new) OVER (PARTITION BY store_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS smoothed
FROM steps WHERE store_id IN (SELECT store_id FROM peaks)
"""


def counter_series_report(spark: SparkSession, data_dir: str, output: str | None = None,
                          k: int = 10) -> DataFrame:
    """Wide cumulative sales per store turned into smoothed daily steps of the top ``k`` stores.

    The report is written partitioned by ``store_id`` (to ``output`` or a fresh folder under the
    shared folder) and returned as read back from there.
    """
    report = counter_series_frames(cumulative_wide_table(spark, data_dir), k)
    path = output or work_path(spark, "counter-series")
    report.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("store_id").parquet(path)
    back = spark.read.parquet(path)
    return back.select(F.col("store_id").cast("int").alias("store_id"), "day", "cumulative", "daily_new", "smoothed")


LATEST_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, store_id, CAST(sold_at AS DATE) AS day FROM purchases),
last AS (SELECT MAX(day) AS day FROM s),
t AS (SELECT store_id, COUNT(*) AS total FROM s GROUP BY store_id)
SELECT * FROM (SELECT store_id, total FROM t ORDER BY total DESC, store_id LIMIT 10)
UNION ALL SELECT CAST(NULL AS INTEGER), CAST(SUM(total) AS BIGINT) FROM t
"""


def latest_totals_frames(wide: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` stores by the last date column of the wide table, plus a grand-total row."""
    day_cols = [c for c in wide.columns if c != "store_id"]
    last = max(day_cols, key=lambda c: dt.datetime.strptime(c, "%m/%d/%y"))
    col = F.col(f"`{last}`").cast("bigint")
    top = wide.select("store_id", col.alias("total")).orderBy(F.desc("total"), "store_id").limit(k)
    grand = wide.agg(F.sum(col).cast("bigint").alias("total")).select(
        F.lit(None).cast("int").alias("store_id"), "total")
    return top.unionByName(grand)


def latest_totals(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` stores by cumulative sales on the last day of the wide table, plus the grand total."""
    return latest_totals_frames(cumulative_wide_table(spark, data_dir), k)


# --------------------------------------------------------------------------------------
# Derived date, time and number fields
# --------------------------------------------------------------------------------------

def sale_time_fields(spark: SparkSession, data_dir: str, as_of: str | dt.date = "2024-04-01") -> DataFrame:
    """Calendar parts, weekday name and number (Sunday = 1), weekend flag, whole days to
    ``as_of``, load delay and epoch seconds, amount rounded half away from zero and as text."""
    s = sales(spark, data_dir, "sold_at", "loaded_at", "amount")
    dow = F.dayofweek("sold_at")
    return s.select(
        "sale_id", F.year("sold_at").alias("year"), F.month("sold_at").alias("month"),
        F.dayofmonth("sold_at").alias("day"), F.hour("sold_at").alias("hour"),
        F.date_format("sold_at", "EEEE").alias("weekday"), dow.alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
        F.datediff(F.lit(as_date(as_of)), F.to_date("sold_at")).alias("days_to_as_of"),
        ((F.unix_micros("loaded_at") - F.unix_micros("sold_at")) / 1_000_000).cast("bigint").alias("load_delay_s"),
        F.unix_seconds("sold_at").alias("epoch_s"),
        F.round("amount", 0).cast("decimal(11,0)").alias("amount_rounded"),
        F.col("amount").cast("string").alias("amount_text"))


SALE_TIME_FIELDS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sold_at, loaded_at, amount FROM purchases)
SELECT sale_id, CAST(year(sold_at) AS INTEGER) AS year, CAST(month(sold_at) AS INTEGER) AS month,
       CAST(day(sold_at) AS INTEGER) AS day, CAST(hour(sold_at) AS INTEGER) AS hour, dayname(sold_at) AS weekday,
       CAST(dayofweek(sold_at) + 1 AS INTEGER) AS day_of_week, dayofweek(sold_at) IN (0, 6) AS is_weekend,
       CAST(date_diff('day', CAST(sold_at AS DATE), DATE '2024-04-01') AS INTEGER) AS days_to_as_of,
       CAST(trunc((epoch_us(loaded_at) - epoch_us(sold_at)) / 1000000.0) AS BIGINT) AS load_delay_s,
       CAST(floor(epoch_us(sold_at) / 1000000.0) AS BIGINT) AS epoch_s,
       CAST(ROUND(amount, 0) AS DECIMAL(11,0)) AS amount_rounded, CAST(amount AS VARCHAR) AS amount_text
FROM s
"""


CATEGORY_SALES_TREND_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, amount, CAST(sold_at AS DATE) AS day FROM purchases WHERE amount IS NOT NULL),
d AS (SELECT p.category, s.day, CAST(SUM(s.amount) AS DECIMAL(38,2)) AS revenue FROM s JOIN products p USING (product_id) GROUP BY 1, 2)
SELECT category, day, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY category ORDER BY day) AS DECIMAL(38,2)) AS running_revenue,
       AVG(revenue) OVER (PARTITION BY category ORDER BY day ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS moving_avg
FROM d
"""


def category_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue of each product category with its running total and the mean of the day and its neighbours."""
    s = sales(spark, data_dir, "product_id", "amount", "sold_at").where(F.col("amount").isNotNull())
    per_product = s.groupBy("product_id", F.to_date("sold_at").alias("day")).agg(F.sum("amount").alias("amount"))
    catalogue = read_table(spark, data_dir, "products").select("product_id", "category")
    daily = (per_product.join(catalogue, "product_id").groupBy("category", "day")
             .agg(F.sum("amount").cast(MONEY).alias("revenue")))
    days = Window.partitionBy("category").orderBy("day")  # one row a day
    return daily.select(
        "category", "day", "revenue", F.sum("revenue").over(days).cast(MONEY).alias("running_revenue"),
        F.avg(F.col("revenue").cast("double")).over(days.rowsBetween(-1, 1)).alias("moving_avg"))
