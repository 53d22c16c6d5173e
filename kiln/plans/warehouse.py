"""Warehouse table jobs: change-feed merges, incremental pulls, corrected snapshots,
partition backfills, named summary tables, table lifecycle, bucketed storage and joins,
nested JSON export, file format round trips, file compaction and load reconciliation.

Jobs that change a table write a new snapshot folder and never overwrite the folder they
read.  Outputs go under a caller-given path, or a fresh folder in the shared checkpoint
folder when none is given.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.text import utrim
from kiln.operators.quality import multiset_fingerprint, newest_per_key, reject_duplicate_keys
from kiln.operators.tables import ensure_database
from kiln.plans.common import sales
from kiln.session import shared_dir, use_utc, work_path
from kiln.sources.files import load, save
from kiln.sources.tables import PURCHASES_SCHEMA, TRIPS_SCHEMA, read_table, table_path

PROFILE_FIELDS = ["name", "email", "age", "city", "segment"]
# Among a key's rows at the same newest time: delete beats update beats insert.
OP_RANK = {"D": 3, "U": 2, "I": 1}


def _op_rank() -> F.Column:
    rank = F.lit(0)
    for op, r in OP_RANK.items():
        rank = F.when(F.col("op") == op, F.lit(r)).otherwise(rank)
    return rank


def change_order() -> list[F.Column]:
    """Which of a customer's changes at one moment is preferred, the largest: op D > U > I, then the largest
    name, email, age, city and segment in turn (nulls lowest)."""
    return [_op_rank(), *[F.col(f) for f in PROFILE_FIELDS]]


def newest_changes(updates: DataFrame) -> DataFrame:
    """The newest change per customer: latest modified_at, then the preferred one."""
    return newest_per_key(updates, "customer_id", [F.col("modified_at"), *change_order()], ["modified_at", "op", *PROFILE_FIELDS])


def incremental_import_frames(target: DataFrame, source: DataFrame, last_value: str) -> tuple[DataFrame, DataFrame]:
    """Merge the rows changed since ``last_value`` (inclusive) into ``target`` (one row per key).

    Returns the merged table and a one-row frame holding the next high-water mark (the
    largest ``modified_at`` pulled)."""
    pulled = source.where(F.col("modified_at") >= F.lit(last_value).cast("timestamp"))
    merged = newest_changes(target.unionByName(pulled))
    mark = pulled.agg(F.max("modified_at").alias("next_mark"))
    return merged, mark


def incremental_import(spark: SparkSession, data_dir: str, last_value: str = "2024-03-01T00:00:00Z",
                       marks: str | None = None) -> DataFrame:
    """Newest change row per customer after pulling rows since ``last_value`` into a target
    that held the newest rows before it.  The filter on ``modified_at`` reaches the Parquet scan.

    The next high-water mark (the largest ``modified_at`` pulled) is appended to the ``marks``
    table (a fresh folder under the shared folder when not given), so the next run can start
    from it.
    """
    use_utc(spark)
    feed = read_table(spark, data_dir, "profile_updates")
    target = newest_changes(feed.where(F.col("modified_at") < F.lit(last_value).cast("timestamp")))
    merged, mark = incremental_import_frames(target, feed, last_value)
    (mark.select(F.lit(last_value).cast("timestamp").alias("pulled_from"), "next_mark",
                 F.current_timestamp().alias("recorded_at"))
     .write.mode("append").parquet(marks or work_path(spark, "import-marks")))
    return merged.select("customer_id", "modified_at", "op", *PROFILE_FIELDS)


def latest_mark(spark: SparkSession, marks: str):
    """The high-water mark recorded by the latest incremental run."""
    return spark.read.parquet(marks).orderBy(F.desc("recorded_at")).first()["next_mark"]


INCREMENTAL_IMPORT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_at DESC,
              CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
              name DESC NULLS LAST, email DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST,
              segment DESC NULLS LAST) AS rn FROM profile_updates)
SELECT customer_id, modified_at, op, name, email, age, city, segment FROM r WHERE rn = 1
"""


def merge_changes(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one change row per key: deletes remove the customer, other ops set the five
    profile fields (nulls included), unknown keys are inserted."""
    reject_duplicate_keys(changes, ["customer_id"])
    base = shoppers.select("customer_id", *PROFILE_FIELDS, "salary", "country", "joined_on")
    src = changes.select("customer_id", "op", *[F.col(f).alias(f"s_{f}") for f in PROFILE_FIELDS])
    j = base.join(src, on="customer_id", how="full")
    has_src = F.col("op").isNotNull()
    out = j.where(~has_src | (F.col("op") != "D")).select(
        "customer_id",
        *[F.when(has_src, F.col(f"s_{f}")).otherwise(F.col(f)).alias(f) for f in ("name", "email", "age")],
        "salary",
        *[F.when(has_src, F.col(f"s_{f}")).otherwise(F.col(f)).alias(f) for f in ("city",)],
        "country",
        F.when(has_src, F.col("s_segment")).otherwise(F.col("segment")).alias("segment"),
        "joined_on")
    return out


def merge_profile_updates_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table with the newest change of each key applied (not yet written)."""
    shoppers = read_table(spark, data_dir, "shoppers")
    return merge_changes(shoppers, newest_changes(read_table(spark, data_dir, "profile_updates")))


def merge_profile_updates(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A new snapshot of the customer table with the change feed applied, written to a new
    folder and returned as read back."""
    path = output or work_path(spark, "customers-snapshot")
    merge_profile_updates_frames(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


MERGE_PROFILE_UPDATES_SQL = "WITH n AS (" + INCREMENTAL_IMPORT_SQL + """)
SELECT COALESCE(s.customer_id, n.customer_id) AS customer_id,
       CASE WHEN n.customer_id IS NOT NULL THEN n.name ELSE s.name END AS name,
       CASE WHEN n.customer_id IS NOT NULL THEN n.email ELSE s.email END AS email,
       CASE WHEN n.customer_id IS NOT NULL THEN n.age ELSE s.age END AS age,
       s.salary,
       CASE WHEN n.customer_id IS NOT NULL THEN n.city ELSE s.city END AS city,
       s.country,
       CASE WHEN n.customer_id IS NOT NULL THEN n.segment ELSE s.segment END AS segment,
       s.joined_on
FROM shoppers s FULL OUTER JOIN n ON n.customer_id = s.customer_id
WHERE n.op IS NULL OR n.op <> 'D'
"""


def apply_corrections_frames(purchases: DataFrame) -> DataFrame:
    """Channel trimmed and lower-cased; zero-quantity lines deleted (a null condition keeps the row)."""
    fixed = purchases.withColumn("channel", F.lower(utrim("channel")))
    return fixed.where(~F.coalesce(F.col("quantity") == 0, F.lit(False)))


def apply_corrections(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Corrected sales written as a new snapshot; the original stays readable."""
    path = output or work_path(spark, "sales-corrected")
    apply_corrections_frames(read_table(spark, data_dir, "purchases")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


APPLY_CORRECTIONS_SQL = """
SELECT sale_id, sold_at, loaded_at, customer_id, product_id, quantity, unit_price, amount,
       lower(trim(channel)) AS channel, region, store_id, coupon
FROM purchases WHERE NOT COALESCE(quantity = 0, false)
"""


# --------------------------------------------------------------------------------------
# Day-partitioned summary and its backfill
# --------------------------------------------------------------------------------------

def daily_region_summary(purchases: DataFrame) -> DataFrame:
    """Sales and exact revenue per UTC day of sale and region (copies of a sale count once)."""
    s = purchases.select("sale_id", "sold_at", "region", "amount").dropDuplicates(["sale_id"])
    return (s.groupBy(F.to_date("sold_at").alias("day"), "region")
            .agg(F.count("*").alias("sales"), F.sum("amount").cast("decimal(38,2)").alias("revenue")))


DAILY_REGION_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sold_at, region, amount FROM purchases)
SELECT CAST(sold_at AS DATE) AS day, region, COUNT(*) AS sales, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
FROM s GROUP BY 1, 2
"""


def write_day_partitions(summary: DataFrame, path: str) -> None:
    """Replace exactly the day partitions present in ``summary``; other days stay untouched."""
    (summary.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def backfill(purchases: DataFrame, path: str, start: str, end: str) -> None:
    """Recompute the days ``start`` to ``end`` (inclusive) from all rows; repeating it changes nothing."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end) + dt.timedelta(days=1)
    in_range = purchases.where((F.col("sold_at") >= F.lit(lo.isoformat()).cast("timestamp"))
                               & (F.col("sold_at") < F.lit(hi.isoformat()).cast("timestamp")))
    write_day_partitions(daily_region_summary(in_range), path)


def backfill_daily_sales(spark: SparkSession, data_dir: str, start: str = "2024-02-01", end: str = "2024-02-07",
                         cut: str = "2024-02-03T00:00:00Z", output: str | None = None) -> DataFrame:
    """Build the day-partitioned summary from rows loaded before ``cut``, then backfill
    ``start``..``end`` from all rows and return the table."""
    use_utc(spark)
    path = output or work_path(spark, "daily-sales")
    p = read_table(spark, data_dir, "purchases")
    first = daily_region_summary(p.where(F.col("loaded_at") < F.lit(cut).cast("timestamp")))
    first.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)
    backfill(p, path, start, end)
    back = spark.read.parquet(path)
    return back.select(F.col("day").cast("date").alias("day"), "region", "sales", "revenue")


BACKFILL_DAILY_SALES_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sold_at, loaded_at, region, amount FROM purchases),
f AS (SELECT * FROM s WHERE loaded_at < TIMESTAMPTZ '2024-02-03 00:00:00+00'),
x AS (SELECT * FROM f WHERE CAST(sold_at AS DATE) NOT BETWEEN DATE '2024-02-01' AND DATE '2024-02-07'
      UNION ALL SELECT * FROM s WHERE CAST(sold_at AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-07')
SELECT CAST(sold_at AS DATE) AS day, region, COUNT(*) AS sales, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
FROM x GROUP BY 1, 2
"""


# --------------------------------------------------------------------------------------
# Named tables
# --------------------------------------------------------------------------------------

def monthly_category_summary(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and exact revenue per month and product category (copies of a sale count once)."""
    s = purchases.select("sale_id", "sold_at", "product_id", "amount").dropDuplicates(["sale_id"])
    j = s.join(products.select("product_id", "category"), "product_id")
    return (j.groupBy(F.date_format("sold_at", "yyyy-MM").alias("month"), "category")
            .agg(F.count("*").alias("sales"), F.sum("amount").cast("decimal(38,2)").alias("revenue")))


def refresh_summary(spark: SparkSession, data_dir: str, table: str = "kiln_reports.monthly_category_revenue") -> DataFrame:
    """(Re)build the named monthly revenue-per-category table; a rebuild replaces its contents."""
    use_utc(spark)
    db, _ = table.split(".")
    ensure_database(spark, db)
    summary = monthly_category_summary(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))
    summary.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


REFRESH_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sold_at, product_id, amount FROM purchases)
SELECT strftime(sold_at, '%Y-%m') AS month, p.category, COUNT(*) AS sales, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
FROM s JOIN products p USING (product_id) GROUP BY 1, 2
"""


def sales_table_lifecycle(spark: SparkSession, data_dir: str, drop: bool = False) -> DataFrame:
    """Create a database and a month-partitioned sales table, insert one row per sale, add a
    column, truncate the 2024-01 partition, and return the table (dropped when ``drop``)."""
    use_utc(spark)
    db = ensure_database(spark, "kiln_lifecycle")
    table = f"{db}.sales_{uuid.uuid4().hex[:8]}"
    spark.sql(f"""CREATE TABLE {table} (sale_id BIGINT, sold_at TIMESTAMP, customer_id BIGINT, product_id BIGINT,
                  quantity INT, amount DECIMAL(10,2), month STRING) USING parquet PARTITIONED BY (month)""")
    rows = sales(spark, data_dir, "sold_at", "customer_id", "product_id", "quantity", "amount").withColumn(
        "month", F.date_format("sold_at", "yyyy-MM"))
    rows.select("sale_id", "sold_at", "customer_id", "product_id", "quantity", "amount", "month") \
        .write.insertInto(table)
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (discount_pct DOUBLE)")
    spark.sql(f"TRUNCATE TABLE {table} PARTITION (month = '2024-01')")
    result = spark.table(table).select("sale_id", "sold_at", "customer_id", "product_id", "quantity", "amount",
                                       "discount_pct", "month")
    if drop:
        shared_dir(spark)
        result = result.checkpoint(eager=True)
        spark.sql(f"DROP TABLE {table}")
    return result


SALES_TABLE_LIFECYCLE_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sold_at, customer_id, product_id, quantity, amount FROM purchases)
SELECT sale_id, sold_at, customer_id, product_id, quantity, amount, CAST(NULL AS DOUBLE) AS discount_pct,
       strftime(sold_at, '%Y-%m') AS month
FROM s WHERE strftime(sold_at, '%Y-%m') <> '2024-01'
"""


# --------------------------------------------------------------------------------------
# Delimited text to a partitioned, bucketed ORC table
# --------------------------------------------------------------------------------------

TEXT_OPTIONS = {"header": "true", "nullValue": "\\N", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def monthly_sales_etl(spark: SparkSession, data_dir: str, table: str = "kiln_sales.sales_orc",
                      buckets: int = 16, export: str | None = None) -> DataFrame:
    """Export sales as delimited text, load it with the declared schema, store it as an ORC table
    partitioned by year and month and bucketed by customer, and report monthly revenue, sales
    and distinct customers from the stored table.  A rerun replaces the table."""
    use_utc(spark)
    text_path = export or work_path(spark, "sales-text")
    read_table(spark, data_dir, "purchases").write.mode("overwrite").options(**TEXT_OPTIONS).csv(text_path)
    loaded = spark.read.schema(PURCHASES_SCHEMA).options(**TEXT_OPTIONS).csv(text_path)
    db, _ = table.split(".")
    ensure_database(spark, db)
    staged = loaded.withColumn("year", F.year("sold_at")).withColumn("month", F.month("sold_at"))
    # Rows of one month and bucket meet in one task first, so each writes a single file.
    bucket = F.pmod(F.hash("customer_id"), F.lit(buckets))
    (staged.repartition("year", "month", bucket).write.mode("overwrite").format("orc").partitionBy("year", "month")
     .bucketBy(buckets, "customer_id").sortBy("customer_id").saveAsTable(table))
    stored = spark.table(table).select("sale_id", "customer_id", "amount", "year", "month").dropDuplicates(["sale_id"])
    return (stored.groupBy("year", "month")
            .agg(F.count("*").alias("sales"), F.sum("amount").cast("decimal(38,2)").alias("revenue"),
                 F.count_distinct("customer_id").alias("customers")))


MONTHLY_SALES_ETL_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sold_at, customer_id, amount FROM purchases)
SELECT CAST(year(sold_at) AS INTEGER) AS year, CAST(month(sold_at) AS INTEGER) AS month, COUNT(*) AS sales,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue, COUNT(DISTINCT customer_id) AS customers
FROM s GROUP BY 1, 2
"""


# --------------------------------------------------------------------------------------
# Bucketed join
# --------------------------------------------------------------------------------------

def bucketed_join(spark: SparkSession, data_dir: str, buckets: int = 16, keep: bool = False) -> DataFrame:
    """Store sales and customers bucketed and sorted on customer_id with the same bucket count,
    then join the two stored tables without reshuffling either: revenue per segment.  The tables are
    dropped once the report is computed, unless ``keep`` is set."""
    use_utc(spark)
    db = ensure_database(spark, "kiln_bucketed")
    suffix = uuid.uuid4().hex[:8]
    s_table, c_table = f"{db}.sales_{suffix}", f"{db}.customers_{suffix}"
    (sales(spark, data_dir, "customer_id", "amount").repartition(buckets, "customer_id").write.format("parquet")
     .bucketBy(buckets, "customer_id").sortBy("customer_id").saveAsTable(s_table))
    (read_table(spark, data_dir, "shoppers").select("customer_id", "segment").repartition(buckets, "customer_id")
     .write.format("parquet")
     .bucketBy(buckets, "customer_id").sortBy("customer_id").saveAsTable(c_table))
    # A sort-merge join of the co-bucketed tables reads matching buckets side by side; the
    # hint keeps that plan even when one side is small enough to broadcast.
    joined = spark.table(s_table).hint("merge").join(spark.table(c_table), on="customer_id")
    report = (joined.groupBy("segment")
              .agg(F.count("*").alias("sales"), F.count_distinct("customer_id").alias("customers"),
                   F.sum("amount").cast("decimal(38,2)").alias("revenue")))
    if keep:
        return report
    shared_dir(spark)
    report = report.checkpoint(eager=True)
    for table in (s_table, c_table):
        spark.sql(f"DROP TABLE {table}")
    return report


BUCKETED_JOIN_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, amount FROM purchases)
SELECT c.segment, COUNT(*) AS sales, COUNT(DISTINCT s.customer_id) AS customers, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
FROM s JOIN shoppers c USING (customer_id) GROUP BY c.segment
"""


# --------------------------------------------------------------------------------------
# Nested JSON export
# --------------------------------------------------------------------------------------

PURCHASE_ITEM = T.StructType([
    T.StructField("sale_id", T.LongType()), T.StructField("sold_at", T.TimestampType()),
    T.StructField("product_id", T.LongType()), T.StructField("amount", T.DecimalType(10, 2))])
CUSTOMER_ORDERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("orders", T.LongType()),
    T.StructField("purchases", T.ArrayType(PURCHASE_ITEM))])


def customer_orders(purchases: DataFrame) -> DataFrame:
    """One row per customer with sales: the sale count and the list of sales ordered by time."""
    s = (purchases.where(F.col("customer_id").isNotNull())
         .select("sale_id", "customer_id", "sold_at", "product_id", "amount").dropDuplicates(["sale_id"]))
    item = F.struct("sold_at", "sale_id", "product_id", "amount")
    grouped = s.groupBy("customer_id").agg(F.count("*").alias("orders"), F.sort_array(F.collect_list(item)).alias("l"))
    return grouped.select("customer_id", "orders", F.transform("l", lambda x: F.struct(
        x["sale_id"].alias("sale_id"), x["sold_at"].alias("sold_at"), x["product_id"].alias("product_id"),
        x["amount"].alias("amount"))).alias("purchases"))


def nested_json_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Customers with their nested purchase lists written as JSON lines and read back with a
    declared schema.  The run fails unless the lists, flattened again, hold every sale."""
    use_utc(spark)
    path = output or work_path(spark, "customer-orders-json")
    customer_orders(read_table(spark, data_dir, "purchases")).write.mode("overwrite").options(
        timestampFormat=TEXT_OPTIONS["timestampFormat"]).json(path)
    back = spark.read.schema(CUSTOMER_ORDERS_SCHEMA).options(
        timestampFormat=TEXT_OPTIONS["timestampFormat"]).json(path)
    exported, orders = flatten_orders(back).count(), back.agg(F.sum("orders")).first()[0] or 0
    if exported != orders:
        raise RuntimeError(f"export check failed: {exported} of {orders} sales in {path}")
    return back


def flatten_orders(nested: DataFrame) -> DataFrame:
    """One row per sale from the nested customer lists."""
    return nested.select("customer_id", F.inline("purchases"))


NESTED_JSON_EXPORT_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, sold_at, product_id, amount FROM purchases WHERE customer_id IS NOT NULL)
SELECT customer_id, COUNT(*) AS orders,
       list({'sale_id': sale_id, 'sold_at': sold_at, 'product_id': product_id, 'amount': amount} ORDER BY sold_at, sale_id) AS purchases
FROM s GROUP BY customer_id
"""


# --------------------------------------------------------------------------------------
# File formats
# --------------------------------------------------------------------------------------

# (format, codec) pairs the round trip covers.
FORMATS = (("csv", "gzip"), ("tsv", "none"), ("json", "gzip"), ("orc", "snappy"), ("parquet", "snappy"))


def _format_options(fmt: str) -> dict:
    if fmt in ("csv", "tsv"):
        return {**TEXT_OPTIONS, "sep": "," if fmt == "csv" else "\t"}
    return {"timestampFormat": TEXT_OPTIONS["timestampFormat"]} if fmt == "json" else {}


def write_format(df: DataFrame, path: str, fmt: str, codec: str, mode: str = "errorifexists") -> None:
    """Write in one of the supported formats; ``mode`` is errorifexists, overwrite or append."""
    save(df, path, "csv" if fmt == "tsv" else fmt, mode, options={"compression": codec, **_format_options(fmt)})


def read_format(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_format`` with a declared schema."""
    return load(spark, path, "csv" if fmt == "tsv" else fmt, schema, _format_options(fmt))


def format_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write trips in every supported format and codec, read each back with the declared schema
    and compare it with the source as a multiset (by order-independent fingerprints)."""
    use_utc(spark)
    base = output or work_path(spark, "format-roundtrip")
    trips = spark.read.schema(TRIPS_SCHEMA).parquet(table_path(data_dir, "trips"))
    want = multiset_fingerprint(trips)
    rows = []
    for fmt, codec in FORMATS:
        path = f"{base}/{fmt}"
        write_format(trips, path, fmt, codec)
        got = multiset_fingerprint(read_format(spark, path, fmt, TRIPS_SCHEMA))
        rows.append((fmt, codec, got[0], got == want))
    return spark.createDataFrame(rows, "format string, codec string, rows bigint, identical boolean")


# --------------------------------------------------------------------------------------
# Compaction and load reconciliation
# --------------------------------------------------------------------------------------

def compact_files(spark: SparkSession, src: str, dst: str, fmt: str = "parquet", target_files: int = 8,
                  schema: T.StructType | None = None) -> DataFrame:
    """Rewrite the many small files under ``src`` as at most ``target_files`` files in the new
    folder ``dst`` (row order is not kept; the source is left untouched)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.format(fmt).load(src)
    df.repartition(target_files).write.mode("errorifexists").format(fmt).save(dst)
    return spark.read.format(fmt).load(dst)


def reconcile_counts(source_rows: int, target_rows: int, min_rows: int) -> str:
    """'OK' when the counts agree and reach ``min_rows``, else 'FAILED'."""
    return "OK" if source_rows == target_rows and target_rows >= min_rows else "FAILED"


def reconcile_load(spark: SparkSession, data_dir: str, min_rows: int = 1, output: str | None = None) -> DataFrame:
    """Load one row per sale into a target table, then compare its row count with the source's;
    the run fails when they differ or fall below ``min_rows``."""
    path = output or work_path(spark, "sales-load")
    source = sales(spark, data_dir, "sold_at", "customer_id", "product_id", "quantity", "amount")
    source.write.mode("errorifexists").parquet(path)
    source_rows = read_table(spark, data_dir, "purchases").select("sale_id").distinct().count()
    target_rows = spark.read.parquet(path).count()
    status = reconcile_counts(source_rows, target_rows, min_rows)
    if status != "OK":
        raise RuntimeError(f"load check failed: source {source_rows} rows, target {target_rows} rows")
    return spark.createDataFrame([(source_rows, target_rows, status)],
                                 "source_rows bigint, target_rows bigint, status string")


RECONCILE_LOAD_SQL = """
SELECT COUNT(DISTINCT sale_id) AS source_rows, COUNT(DISTINCT sale_id) AS target_rows, 'OK' AS status FROM purchases
"""


FORMAT_ROUNDTRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fmt}' AS format, '{codec}' AS codec, (SELECT COUNT(*) FROM trips) AS rows, true AS identical"
    for fmt, codec in FORMATS)
