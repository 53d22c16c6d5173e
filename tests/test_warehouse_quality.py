"""Warehouse table jobs and data-quality jobs against SQL, with rerun and edge-case checks."""

import pytest
from pyspark.sql import functions as F
from kiln.plans import quality as DQ
from kiln.plans import warehouse as W
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("incremental_import", W.incremental_import, W.INCREMENTAL_IMPORT_SQL, 0.0),
    ("merge_profile_updates", W.merge_profile_updates, W.MERGE_PROFILE_UPDATES_SQL, 0.0),
    ("apply_corrections", W.apply_corrections, W.APPLY_CORRECTIONS_SQL, 0.0),
    ("backfill_daily_sales", W.backfill_daily_sales, W.BACKFILL_DAILY_SALES_SQL, 0.0),
    ("refresh_summary", W.refresh_summary, W.REFRESH_SUMMARY_SQL, 0.0),
    ("sales_table_lifecycle", W.sales_table_lifecycle, W.SALES_TABLE_LIFECYCLE_SQL, 0.0),
    ("monthly_sales_etl", W.monthly_sales_etl, W.MONTHLY_SALES_ETL_SQL, 0.0),
    ("bucketed_join", W.bucketed_join, W.BUCKETED_JOIN_SQL, 0.0),
    ("nested_json_export", W.nested_json_export, W.NESTED_JSON_EXPORT_SQL, 0.0),
    ("reconcile_load", W.reconcile_load, W.RECONCILE_LOAD_SQL, 0.0),
    ("validate_shoppers", DQ.validate_shoppers, DQ.VALIDATE_SHOPPERS_SQL, 0.0),
    ("validation_report", DQ.validation_report, DQ.VALIDATION_REPORT_SQL, 0.0),
    ("column_profile", DQ.column_profile, DQ.COLUMN_PROFILE_SQL, 0.0),
    ("frequent_values", DQ.frequent_values, DQ.FREQUENT_VALUES_SQL, 0.0),
    ("quality_history", DQ.quality_history, DQ.QUALITY_HISTORY_SQL, 0.0100001),
    ("field_change_log", DQ.field_change_log, DQ.FIELD_CHANGE_LOG_SQL, 0.0),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,fn,sql,atol", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, dataset, name, fn, sql, atol):
    d = data_dir(dataset)
    assert_same(fn(spark, d), sql, d, atol)


def test_quarantine_outputs_cover_input_once(spark):
    d = data_dir("odd")
    path = DQ.validate_and_split(spark, d)
    back = spark.read.parquet(path)
    src = spark.read.parquet(f"{d}/shoppers.parquet")
    assert back.count() == src.count()
    assert back.select("customer_id").distinct().count() == src.count()


def test_merge_rejects_duplicate_source_keys(spark):
    shoppers = spark.read.parquet(f"{data_dir('odd')}/shoppers.parquet")
    dup = spark.createDataFrame([(1, "U", "a", None, None, None, None), (1, "U", "b", None, None, None, None)],
                                "customer_id long, op string, name string, email string, age int, city string, segment string")
    with pytest.raises(ValueError):
        W.merge_changes(shoppers, dup)


def test_bucketed_join_plans_no_exchange_below_join(spark):
    df = W.bucketed_join(spark, data_dir("odd"), keep=True)
    plan = df._jdf.queryExecution().executedPlan().toString()
    join_part = plan[plan.find("SortMergeJoin"):] if "SortMergeJoin" in plan else plan
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning(customer_id" not in join_part


def test_format_roundtrip_is_identical(spark):
    rows = {r.format: (r.codec, r.identical) for r in W.format_roundtrip(spark, data_dir("odd")).collect()}
    assert rows == {f: (c, True) for f, c in W.FORMATS}


def test_compaction_keeps_rows(spark, tmp_path):
    d = data_dir("odd")
    src = str(tmp_path / "small")
    lines = spark.read.parquet(f"{d}/log_lines.parquet")
    lines.repartition(40).write.parquet(src)
    out = W.compact_files(spark, src, str(tmp_path / "big"), target_files=8)
    files = [p for p in (tmp_path / "big").iterdir() if p.name.startswith("part-")]
    assert len(files) <= 8
    assert out.exceptAll(lines).count() == 0 and lines.exceptAll(out).count() == 0


def test_bucketed_join_leaves_no_table(spark):
    before = spark.catalog.listTables("kiln_bucketed") if spark.catalog.databaseExists("kiln_bucketed") else []
    W.bucketed_join(spark, data_dir("odd"))
    assert len(spark.catalog.listTables("kiln_bucketed")) == len(before)


def test_backfill_is_repeatable(spark, tmp_path):
    d = data_dir("odd")
    path = str(tmp_path / "daily")
    first = W.backfill_daily_sales(spark, d, output=path)
    snapshot = sorted(map(tuple, first.collect()))
    W.backfill(spark.read.parquet(f"{d}/purchases.parquet"), path, "2024-02-01", "2024-02-07")
    again = sorted(map(tuple, spark.read.parquet(path).select("day", "region", "sales", "revenue").collect()))
    assert [(str(a), *b) for a, *b in snapshot] == [(str(a), *b) for a, *b in again]


def test_incremental_import_records_next_mark(spark, tmp_path):
    d = data_dir("odd")
    marks = str(tmp_path / "marks")
    W.incremental_import(spark, d, marks=marks)
    feed = spark.read.parquet(f"{d}/profile_updates.parquet")
    assert W.latest_mark(spark, marks) == feed.agg(F.max("modified_at")).first()[0]
