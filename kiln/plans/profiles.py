"""Customer profiles through time: every version of a profile with the period in which it was valid, and the
sales facts that point to the version of their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.tables import ensure_database
from kiln.plans.common import sales
from kiln.plans.warehouse import PROFILE_FIELDS, change_order
from kiln.session import use_utc
from kiln.sources.tables import read_table


def profile_versions(master: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of each customer's profile, numbered from 1 and valid from ``valid_from`` until ``valid_to``.

    A master row is a customer's first version, valid since ever.  A change opens a version unless it repeats the
    current one; a deletion ends the current version and opens none.  Of a customer's changes at one moment only the
    preferred one counts (see ``change_order``).  Versions of a customer never overlap.

    All steps need a customer's changes in time order, so they share one shuffle and one sort.
    """
    best = F.max(F.struct(*(o.alias(f"_{i}") for i, o in enumerate(change_order())), "op", *PROFILE_FIELDS))
    moments = (changes.groupBy("customer_id", "modified_at").agg(best.alias("c"))
               .select("customer_id", "modified_at", "c.op", *(f"c.{f}" for f in PROFILE_FIELDS)))
    first = master.select("customer_id", F.lit(None).cast("timestamp").alias("modified_at"), F.lit("I").alias("op"), *PROFILE_FIELDS)
    profile = F.struct(*PROFILE_FIELDS)
    by_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("modified_at"))
    deletes = F.col("op") == "D"
    was_open = F.coalesce(F.col("before.op") != "D", F.lit(False))
    steps = (first.unionByName(moments)
             .withColumn("before", F.lag(F.struct("op", profile.alias("profile"))).over(by_time))
             .where(F.when(deletes, was_open).otherwise(~was_open | ~profile.eqNullSafe(F.col("before.profile")))))
    return (steps.withColumn("valid_to", F.lead("modified_at").over(by_time))
            .withColumn("version", F.count_if(~deletes).over(by_time).cast("int"))
            .where(~deletes)
            .select("customer_id", "version", *PROFILE_FIELDS, F.col("modified_at").alias("valid_from"), "valid_to"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer's profile, from the customer table and its change feed."""
    return profile_versions(read_table(spark, data_dir, "shoppers"), read_table(spark, data_dir, "profile_updates"))


CUSTOMER_HISTORY_SQL = """
WITH u AS (SELECT *, row_number() OVER (PARTITION BY customer_id, modified_at ORDER BY
              CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
              name DESC NULLS LAST, email DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST,
              segment DESC NULLS LAST) AS rn FROM profile_updates),
e AS (SELECT customer_id, NULL::TIMESTAMPTZ AS since, 'I' AS op, name, email, age, city, segment FROM shoppers
      UNION ALL SELECT customer_id, modified_at, op, name, email, age, city, segment FROM u WHERE rn = 1),
p AS (SELECT *, lag(op) OVER w AS pop, lag({'n': name, 'e': email, 'a': age, 'c': city, 's': segment}) OVER w AS pr
      FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY since NULLS FIRST)),
k AS (SELECT * FROM p WHERE CASE WHEN op = 'D' THEN COALESCE(pop <> 'D', false)
        ELSE pop IS NULL OR pop = 'D' OR name IS DISTINCT FROM pr.n OR email IS DISTINCT FROM pr.e OR age IS DISTINCT FROM pr.a
             OR city IS DISTINCT FROM pr.c OR segment IS DISTINCT FROM pr.s END),
v AS (SELECT *, lead(since) OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST) AS valid_to FROM k)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST) AS INTEGER) AS version,
       name, email, age, city, segment, since AS valid_from, valid_to
FROM v WHERE op <> 'D'
"""


def sales_star_schema(spark: SparkSession, data_dir: str, database: str = "kiln_star", buckets: int = 32) -> DataFrame:
    """Load the star schema ``customers`` (all versions), ``products`` and ``sales``, and return the sales facts as stored.

    A fact holds the version of the customer's profile that was valid at the moment of sale, or null when there was none, so
    later changes of a profile never alter it.  Facts are ORC files in a folder per month, bucketed by product.  A rerun
    replaces the three tables.
    """
    use_utc(spark)
    ensure_database(spark, database)
    history = customer_history(spark, data_dir)
    history.write.mode("overwrite").format("parquet").saveAsTable(f"{database}.customers")
    (read_table(spark, data_dir, "products").select("product_id", "name", "category", "price")
     .write.mode("overwrite").format("parquet").saveAsTable(f"{database}.products"))

    versions = spark.table(f"{database}.customers").select(
        F.col("customer_id").alias("who"), F.col("version").alias("customer_version"), "valid_from", "valid_to")
    sold = sales(spark, data_dir, "sold_at", "product_id", "customer_id", "quantity", "amount")
    # At most one version fits a moment, so each sale stays one row; adaptive execution splits a customer with very many sales.
    fits = ((F.col("customer_id") == F.col("who")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("sold_at")))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("sold_at"))))
    facts = sold.join(versions, fits, "left").select(
        "sale_id", F.date_format("sold_at", "yyyyMMdd").cast("int").alias("date_id"), "product_id", "customer_id",
        "customer_version", "quantity", "amount", F.year("sold_at").alias("year"), F.month("sold_at").alias("month"))
    bucket = F.pmod(F.hash("product_id"), F.lit(buckets))
    (facts.repartition("year", "month", bucket).write.mode("overwrite").format("orc").partitionBy("year", "month")
     .bucketBy(buckets, "product_id").sortBy("product_id").saveAsTable(f"{database}.sales"))
    return spark.table(f"{database}.sales").select(*facts.columns)


SALES_STAR_SCHEMA_SQL = "WITH h AS (" + CUSTOMER_HISTORY_SQL + """),
s AS (SELECT DISTINCT sale_id, sold_at, product_id, customer_id, quantity, amount FROM purchases)
SELECT sale_id, CAST(strftime(sold_at, '%Y%m%d') AS INTEGER) AS date_id, product_id, s.customer_id,
       version AS customer_version, quantity, amount, CAST(year(sold_at) AS INTEGER) AS year, CAST(month(sold_at) AS INTEGER) AS month
FROM s LEFT JOIN h ON h.customer_id = s.customer_id AND (valid_from IS NULL OR valid_from <= sold_at)
                  AND (valid_to IS NULL OR valid_to > sold_at)
"""
