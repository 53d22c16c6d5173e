"""Trip and route reports against their SQL statements."""

import pytest

from kiln.plans import trips as T
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("describe_columns", T.describe_columns, T.DESCRIBE_COLUMNS_SQL),
    ("correlate_with", T.correlate_with, T.CORRELATE_WITH_SQL),
    ("correlation_matrix", T.correlation_matrix, T.CORRELATION_MATRIX_SQL),
    ("trip_weekday_summary", T.trip_weekday_summary, T.TRIP_WEEKDAY_SUMMARY_SQL),
    ("top_pickups", T.top_pickups, T.TOP_PICKUPS_SQL),
    ("trip_kpis", T.trip_kpis, T.TRIP_KPIS_SQL),
    ("trip_monthly_etl", T.trip_monthly_etl, T.TRIP_MONTHLY_ETL_SQL),
    ("trip_feature_scaling", T.trip_feature_scaling, T.TRIP_FEATURE_SCALING_SQL),
    ("split_to_rows", T.split_to_rows, T.SPLIT_TO_ROWS_SQL),
    ("route_mix", T.route_mix, T.ROUTE_MIX_SQL),
    ("origin_connectivity", T.origin_connectivity, T.ORIGIN_CONNECTIVITY_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, dataset, name, fn, sql):
    d = data_dir(dataset)
    assert_same(fn(spark, d), sql, d)


def test_split_drops_only_trailing_empty_pieces(spark):
    df = spark.createDataFrame([("x", "a,,b,,"), ("y", None), ("z", ",,"), ("w", "")], "k string, s string")
    out = T.split_to_rows_frames(df, "s", ["k"], ",", "piece").orderBy("k", "pos").collect()
    assert [(r.k, r.pos, r.piece) for r in out] == [("x", 0, "a"), ("x", 1, ""), ("x", 2, "b")]


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    rows = {(r.col_a, r.col_b): r.corr for r in T.correlation_matrix_frames(df, ("a", "b")).collect()}
    assert rows[("a", "b")] is None and rows[("a", "a")] is None and rows[("b", "b")] == 1.0
