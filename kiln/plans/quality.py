"""Data-quality jobs over the customer and sales tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.text import EMAIL_PATTERN, email_is_valid, has_visible_text, normalized_email
from kiln.operators.quality import (
    SchemaMismatch, field_changes, fingerprint_aggs, fingerprint_column, schema_differences)
from kiln.plans.warehouse import MERGE_PROFILE_UPDATES_SQL, PROFILE_FIELDS, merge_profile_updates_frames
from kiln.session import use_utc, work_path
from kiln.sources.tables import SHOPPERS_SCHEMA, read_table

# Columns the profile, completeness and history jobs look at: every top-level customer
# column except the nested address and interest list.
PROFILED_COLUMNS = ("customer_id", "name", "email", "age", "salary", "city", "country", "segment",
                    "joined_on", "score", "visits", "churned")

DIFF_SCHEMA = "column_name string, issue string, expected string, actual string"


def schema_gate(spark: SparkSession, data_dir: str, expected: T.StructType = SHOPPERS_SCHEMA,
                fail: bool = True) -> DataFrame:
    """Differences between the customer table's schema and the expected one (names and types).

    The run fails when any difference is found and ``fail`` is set.
    """
    actual = read_table(spark, data_dir, "shoppers").schema
    diffs = schema_differences(actual, expected)
    if diffs and fail:
        raise SchemaMismatch(f"customer table schema differs: {diffs}")
    return spark.createDataFrame(diffs, DIFF_SCHEMA)


def validation_flags(shoppers: DataFrame) -> DataFrame:
    """One boolean per rule (a rule on a null value fails) and their conjunction."""
    flagged = shoppers.withColumns({
        "age_ok": F.coalesce(F.col("age").between(0, 120), F.lit(False)),
        "salary_ok": F.coalesce(F.col("salary") > 0, F.lit(False)),
        "email_ok": email_is_valid("email"),
        "name_ok": has_visible_text("name"),
    })
    return flagged.withColumn("is_valid", F.col("age_ok") & F.col("salary_ok") & F.col("email_ok") & F.col("name_ok"))


_OUTCOMES = ("customer_id", "age_ok", "salary_ok", "email_ok", "name_ok")


def rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule outcomes per customer record."""
    return validation_flags(read_table(spark, data_dir, "shoppers")).select(*_OUTCOMES, "is_valid")


def validate_shoppers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write valid and invalid customer records apart, and return the rule outcomes of both as stored."""
    stored = spark.read.parquet(validate_and_split(spark, data_dir, output))
    return stored.select(*_OUTCOMES, F.col("is_valid").cast("boolean").alias("is_valid"))


def quarantine(flagged: DataFrame, path: str) -> None:
    """Write valid and invalid rows apart (folders is_valid=true / is_valid=false); together
    they hold every input row once."""
    flagged.write.mode("errorifexists").partitionBy("is_valid").parquet(path)


def validate_and_split(spark: SparkSession, data_dir: str, output: str | None = None) -> str:
    """Write valid and invalid customer rows apart and return the folder."""
    path = output or work_path(spark, "customers-validated")
    quarantine(validation_flags(read_table(spark, data_dir, "shoppers")), path)
    return path


VALIDATE_SHOPPERS_SQL = f"""
WITH f AS (SELECT customer_id, COALESCE(age BETWEEN 0 AND 120, false) AS age_ok, COALESCE(salary > 0, false) AS salary_ok,
                  COALESCE(regexp_matches(email, '{EMAIL_PATTERN}'), false) AS email_ok,
                  COALESCE(regexp_matches(name, '\\S'), false) AS name_ok FROM shoppers)
SELECT *, age_ok AND salary_ok AND email_ok AND name_ok AS is_valid FROM f
"""


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers per combination of rule outcomes and its share of all shoppers (percent)."""
    flags = rule_outcomes(spark, data_dir)
    combos = flags.groupBy("age_ok", "salary_ok", "email_ok", "name_ok").agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return combos.withColumn("share_pct", F.round(F.col("rows") * 100.0 / total, 2))


def validation_totals(report: DataFrame) -> DataFrame:
    """Total rows, valid rows and the valid percentage, from the combination report."""
    valid = F.col("age_ok") & F.col("salary_ok") & F.col("email_ok") & F.col("name_ok")
    return report.agg(F.sum("rows").alias("total"), F.sum(F.when(valid, F.col("rows")).otherwise(0)).alias("valid")) \
        .withColumn("valid_pct", F.round(F.col("valid") * 100.0 / F.col("total"), 2))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total customer records, valid records and the valid percentage."""
    return validation_totals(validation_report(spark, data_dir))


VALIDATION_REPORT_SQL = "WITH v AS (" + VALIDATE_SHOPPERS_SQL + """)
SELECT age_ok, salary_ok, email_ok, name_ok, COUNT(*) AS rows, ROUND(COUNT(*) * 100.0 / (SELECT COUNT(*) FROM v), 2) AS share_pct
FROM v GROUP BY 1, 2, 3, 4
"""


def _numeric(dt_: T.DataType) -> bool:
    return isinstance(dt_, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                            T.DecimalType))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per customer column: rows, nulls, distinct values, numeric range and
    moments, string lengths and, for e-mail, how many values pass the e-mail rule.

    All figures come from one aggregation pass over the table.
    """
    s = read_table(spark, data_dir, "shoppers")
    aggs, cells = [], []
    null_d, null_i, null_l = F.lit(None).cast("double"), F.lit(None).cast("int"), F.lit(None).cast("bigint")
    for i, c in enumerate(PROFILED_COLUMNS):
        t = s.schema[c].dataType
        x = F.col(c)
        aggs += [F.count(F.lit(1)).alias(f"r{i}"), F.count(x).alias(f"nn{i}"), F.count_distinct(x).alias(f"d{i}")]
        if _numeric(t):
            xd = x.cast("double")
            aggs += [F.min(xd).alias(f"mn{i}"), F.max(xd).alias(f"mx{i}"), F.avg(xd).alias(f"av{i}"),
                     F.stddev_samp(xd).alias(f"sd{i}")]
            num = [F.col(f"mn{i}"), F.col(f"mx{i}"), F.col(f"av{i}"), F.col(f"sd{i}")]
        else:
            num = [null_d] * 4
        if isinstance(t, T.StringType):
            ln = F.length(x)
            aggs += [F.min(ln).alias(f"ln{i}"), F.max(ln).alias(f"lx{i}"), F.avg(ln).alias(f"la{i}")]
            lens = [F.col(f"ln{i}"), F.col(f"lx{i}"), F.col(f"la{i}")]
        else:
            lens = [null_i, null_i, null_d]
        if c == "email":
            aggs.append(F.count_if(email_is_valid(x)).alias(f"em{i}"))
            em = F.col(f"em{i}")
        else:
            em = null_l
        cells.append(F.struct(
            F.lit(c).alias("column_name"), F.col(f"r{i}").alias("rows"),
            (F.col(f"r{i}") - F.col(f"nn{i}")).alias("nulls"), F.col(f"d{i}").alias("distinct_values"),
            num[0].alias("num_min"), num[1].alias("num_max"), num[2].alias("num_mean"), num[3].alias("num_stddev"),
            lens[0].cast("int").alias("min_length"), lens[1].cast("int").alias("max_length"),
            lens[2].cast("double").alias("avg_length"), em.cast("bigint").alias("email_matches")))
    return s.agg(*aggs).select(F.inline(F.array(*cells)))


def _profile_sql() -> str:
    numeric = {"customer_id", "age", "salary", "score", "visits", "churned"}
    strings = {"name", "email", "city", "country", "segment"}
    parts = []
    for c in PROFILED_COLUMNS:
        num = (f"MIN({c})::DOUBLE, MAX({c})::DOUBLE, AVG({c})::DOUBLE, STDDEV_SAMP({c})::DOUBLE" if c in numeric
               else "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE")
        ln = (f"MIN(length({c}))::INTEGER, MAX(length({c}))::INTEGER, AVG(length({c}))::DOUBLE" if c in strings
              else "NULL::INTEGER, NULL::INTEGER, NULL::DOUBLE")
        em = (f"COUNT(*) FILTER (WHERE regexp_matches(email, '{EMAIL_PATTERN}'))" if c == "email" else "NULL::BIGINT")
        parts.append(f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls, "
                     f"COUNT(DISTINCT {c}) AS distinct_values, {num}, {ln}, {em} FROM shoppers")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()

FREQUENT_COLUMNS = ("city", "country", "segment")


def frequent_values(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = FREQUENT_COLUMNS,
                    n: int = 10) -> DataFrame:
    """The ``n`` most common stored values of each column (ties: lexically smaller first)."""
    s = read_table(spark, data_dir, "shoppers")
    long = s.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                       for c in columns])))
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), "value")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("column_name", "rank", "value", "count"))


FREQUENT_VALUES_SQL = """
WITH v AS (SELECT 'city' AS column_name, city AS value FROM shoppers UNION ALL SELECT 'country', country FROM shoppers
           UNION ALL SELECT 'segment', segment FROM shoppers),
c AS (SELECT column_name, value, COUNT(*) AS count FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank, value, count FROM c)
SELECT * FROM r WHERE rank <= 10
"""

QUALITY_WEIGHTS = (0.4, 0.4, 0.2)


def quality_scores(shoppers: DataFrame, as_of: dt.date, weights: tuple[float, float, float] = QUALITY_WEIGHTS) -> DataFrame:
    """Completeness, validity and consistency shares of the customer table and a 0-100 score."""
    flagged = validation_flags(shoppers).withColumn("key", normalized_email("email"))
    filled = sum((F.col(c).isNotNull().cast("int") for c in PROFILED_COLUMNS), F.lit(0))
    # Counts per e-mail give all three shares; customers without one are summed before the shuffle.
    by_key = flagged.groupBy("key").agg(F.count("*").alias("n"), F.sum(filled).alias("filled"),
                                        F.count_if("is_valid").alias("valid"))
    alone = F.when(F.col("key").isNull() | (F.col("n") == 1), F.col("n")).otherwise(0)
    agg = by_key.agg(
        (F.sum("filled") / (F.sum("n") * len(PROFILED_COLUMNS))).alias("completeness"),
        (F.sum("valid") / F.sum("n")).alias("validity"), (F.sum(alone) / F.sum("n")).alias("consistency"))
    w1, w2, w3 = weights
    total = w1 + w2 + w3
    return agg.select(
        F.lit(as_of).alias("as_of"), "completeness", "validity", "consistency",
        F.round(100 * (w1 * F.col("completeness") + w2 * F.col("validity") + w3 * F.col("consistency")) / total, 2)
        .alias("score"))


def quality_history(spark: SparkSession, data_dir: str, as_of: str = "2024-04-01", history: str | None = None) -> DataFrame:
    """Append today's quality score to a history table partitioned by date; rerunning a date
    replaces its row.  Returns the row stored for ``as_of``."""
    day = dt.date.fromisoformat(as_of)
    path = history or work_path(spark, "quality-history")
    scores = quality_scores(read_table(spark, data_dir, "shoppers"), day)
    scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path)
    back = spark.read.parquet(path).where(F.col("as_of") == F.lit(day))
    return back.select(F.col("as_of").cast("date").alias("as_of"), "completeness", "validity", "consistency", "score")


QUALITY_HISTORY_SQL = "WITH v AS (" + VALIDATE_SHOPPERS_SQL + """),
k AS (SELECT lower(trim(email)) AS key FROM shoppers),
d AS (SELECT key, COUNT(*) AS n FROM k WHERE key IS NOT NULL GROUP BY key),
c AS (SELECT AVG(CASE WHEN k.key IS NULL OR d.n = 1 THEN 1.0 ELSE 0.0 END) AS consistency FROM k LEFT JOIN d USING (key)),
m AS (SELECT (""" + " + ".join(f"COUNT({c})" for c in PROFILED_COLUMNS) + f""") / (COUNT(*) * {len(PROFILED_COLUMNS)}.0) AS completeness FROM shoppers),
a AS (SELECT AVG(CASE WHEN is_valid THEN 1.0 ELSE 0.0 END) AS validity FROM v)
SELECT DATE '2024-04-01' AS as_of, completeness, validity, consistency,
       ROUND(100 * (0.4 * completeness + 0.4 * validity + 0.2 * consistency), 2) AS score
FROM m, a, c
"""


# --------------------------------------------------------------------------------------
# Fingerprints and integrity
# --------------------------------------------------------------------------------------

def daily_fingerprints(purchases: DataFrame) -> DataFrame:
    """(day, rows, checksum) per UTC day of sale: an order-independent fingerprint of the
    multiset of that day's rows (repeats included)."""
    d = purchases.withColumn("day", F.to_date("sold_at"))
    aggs = fingerprint_aggs(purchases)
    return d.groupBy("day").agg(*aggs).select("day", "rows", fingerprint_column().alias("checksum"))


def partition_checksums(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store a fingerprint of each daily partition of the sales table as a table; return it."""
    use_utc(spark)
    path = output or work_path(spark, "sales-fingerprints")
    daily_fingerprints(read_table(spark, data_dir, "purchases")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def verify_integrity(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Mark each day new (only current), deleted (only stored), modified or intact."""
    now = daily_fingerprints(current).select("day", F.col("checksum").alias("now"))
    then = stored.select("day", F.col("checksum").alias("then"))
    j = now.join(then, on="day", how="full")
    status = (F.when(F.col("then").isNull(), "new").when(F.col("now").isNull(), "deleted")
              .when(F.col("now") != F.col("then"), "modified").otherwise("intact"))
    return j.select("day", status.alias("status"))


def integrity_counts(verdicts: DataFrame) -> DataFrame:
    """Days per integrity status."""
    return verdicts.groupBy("status").agg(F.count("*").alias("days"))


# --------------------------------------------------------------------------------------
# Audit log of field changes
# --------------------------------------------------------------------------------------

def field_change_log(spark: SparkSession, data_dir: str, changed_by: str = "etl_svc",
                     changed_at: str = "2024-04-01T00:00:00Z", audit: str | None = None) -> DataFrame:
    """Field-level inserts, updates and deletes between the customer table and its merged
    successor, appended to an audit table under an id of the run; returns this run's audit rows."""
    use_utc(spark)
    old = read_table(spark, data_dir, "shoppers")
    new = merge_profile_updates_frames(spark, data_dir)
    run = uuid.uuid4().hex
    rows = field_changes(old, new, "customer_id", PROFILE_FIELDS).select(
        "customer_id", "field", "change", "old_value", "new_value",
        F.lit(changed_by).alias("changed_by"), F.lit(changed_at).cast("timestamp").alias("changed_at"), F.lit(run).alias("run_id"))
    path = audit or work_path(spark, "audit")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("run_id") == run).drop("run_id")


def _field_change_sql() -> str:
    fields = PROFILE_FIELDS
    cols = ", ".join(f"CAST(o.{f} AS VARCHAR) AS o_{f}, CAST(n.{f} AS VARCHAR) AS n_{f}" for f in fields)
    parts = [
        f"SELECT id, '{f}' AS field, CASE WHEN NOT in_old THEN 'insert' WHEN NOT in_new THEN 'delete' ELSE 'update' END AS change, "
        f"o_{f} AS old_value, n_{f} AS new_value FROM j WHERE NOT (in_old AND in_new) OR o_{f} IS DISTINCT FROM n_{f}"
        for f in fields]
    return ("WITH n AS (" + MERGE_PROFILE_UPDATES_SQL + "),\n"
            f"j AS (SELECT COALESCE(o.customer_id, n.customer_id) AS id, o.customer_id IS NOT NULL AS in_old, "
            f"n.customer_id IS NOT NULL AS in_new, {cols} FROM shoppers o FULL OUTER JOIN n ON n.customer_id = o.customer_id),\n"
            "x AS (" + "\nUNION ALL\n".join(parts) + ")\n"
            "SELECT id AS customer_id, field, change, old_value, new_value, 'etl_svc' AS changed_by, "
            "TIMESTAMPTZ '2024-04-01 00:00:00+00' AS changed_at FROM x")


FIELD_CHANGE_LOG_SQL = _field_change_sql()

VALIDATION_SUMMARY_SQL = "WITH v AS (" + VALIDATE_SHOPPERS_SQL + """)
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE is_valid) AS valid,
       ROUND(COUNT(*) FILTER (WHERE is_valid) * 100.0 / COUNT(*), 2) AS valid_pct FROM v
"""
