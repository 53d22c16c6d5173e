"""Sales reports against their SQL statements, on the small odd table set and on sf0.01."""

import pytest

from kiln.plans import sales as S
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("revenue_by_category", S.revenue_by_category, S.revenue_by_category_sql(), 0.0),
    ("revenue_by_category_script", S.revenue_by_category_script, S.revenue_by_category_sql(), 0.0),
    ("keyed_square_sums", S.keyed_square_sums, S.KEYED_SQUARE_SUMS_SQL, 0.0),
    ("integer_median", S.integer_median, S.INTEGER_MEDIAN_SQL, 0.0),
    ("running_totals", S.running_totals, S.RUNNING_TOTALS_SQL, 0.0),
    ("customer_visit_gaps", S.customer_visit_gaps, S.CUSTOMER_VISIT_GAPS_SQL, 0.0),
    ("top_spenders", S.top_spenders, S.TOP_SPENDERS_SQL, 0.0),
    ("customer_set_ops", S.customer_set_ops, S.CUSTOMER_SET_OPS_SQL, 0.0),
    ("orphan_sales", S.orphan_sales, S.ORPHAN_SALES_SQL, 0.0),
    ("inactive_shoppers", S.inactive_shoppers, S.INACTIVE_SHOPPERS_SQL, 0.0),
    ("region_channel_grid", S.region_channel_grid, S.REGION_CHANNEL_GRID_SQL, 0.0),
    ("co_purchased_products", S.co_purchased_products, S.CO_PURCHASED_PRODUCTS_SQL, 0.0),
    ("cogroup_sales_updates", S.cogroup_sales_updates, S.COGROUP_SALES_UPDATES_SQL, 0.0),
    ("daily_activity", S.daily_activity, S.DAILY_ACTIVITY_SQL, 0.0),
    ("above_trend_days", S.above_trend_days, S.ABOVE_TREND_DAYS_SQL, 0.0),
    ("product_best_days", S.product_best_days, S.PRODUCT_BEST_DAYS_SQL, 0.0),
    ("top_products", S.top_products, S.TOP_PRODUCTS_SQL, 0.0),
    ("top_products_per_month", S.top_products_per_month, S.TOP_PRODUCTS_PER_MONTH_SQL, 0.0),
    ("sales_histogram", S.sales_histogram, S.SALES_HISTOGRAM_SQL, 0.0),
    ("sales_kpis", S.sales_kpis, S.SALES_KPIS_SQL, 0.0),
    ("segment_best_groups", S.segment_best_groups, S.SEGMENT_BEST_GROUPS_SQL, 0.0),
    ("late_arrival_report", S.late_arrival_report, S.LATE_ARRIVAL_REPORT_SQL, 1e-9),
    ("returns_by_product", S.returns_by_product, S.RETURNS_BY_PRODUCT_SQL, 1e-9),
    ("category_sales_trend", S.category_sales_trend, S.CATEGORY_SALES_TREND_SQL, 1e-9),
    ("volume_trend", S.volume_trend, S.VOLUME_TREND_SQL, 0.0),
    ("duplicate_rows", S.duplicate_rows, S.DUPLICATE_ROWS_SQL, 0.0),
    ("segment_purchases", S.segment_purchases, S.segment_purchases_sql(), 0.0100001),
    ("skewed_join", S.skewed_join, S.SKEWED_JOIN_SQL, 0.0),
    ("counter_series_report", S.counter_series_report, S.COUNTER_SERIES_REPORT_SQL, 0.0),
    ("latest_totals", S.latest_totals, S.LATEST_TOTALS_SQL, 0.0),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,fn,sql,atol", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, dataset, name, fn, sql, atol):
    d = data_dir(dataset)
    assert_same(fn(spark, d), sql, d, atol)


def test_day_label_is_unpadded():
    import datetime as dt
    assert S.day_label(dt.date(2024, 3, 5)) == "3/5/24"


def test_sale_time_fields(spark):
    d = data_dir("odd")
    assert_same(S.sale_time_fields(spark, d), S.SALE_TIME_FIELDS_SQL, d)
