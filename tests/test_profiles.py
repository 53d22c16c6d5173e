"""Profile versions and the star schema against SQL and hand-worked histories.  All profiles are made up for these tests."""

import datetime as dt

import pytest

from kiln.plans import profiles as P
from kiln.plans import warehouse as W
from tests.compare import assert_same
from tests.conftest import data_dir

FIELDS = "name string, email string, age int, city string, segment string"


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("report, sql", [(P.customer_history, P.CUSTOMER_HISTORY_SQL), (P.sales_star_schema, P.SALES_STAR_SCHEMA_SQL)],
                         ids=["customer_history", "sales_star_schema"])
def test_matches_sql(spark, dataset, report, sql):
    assert_same(report(spark, data_dir(dataset)), sql, data_dir(dataset))


def test_current_versions_are_the_merged_customer_table(spark):
    folder = data_dir("odd")
    current = P.customer_history(spark, folder).where("valid_to IS NULL").drop("version", "valid_from", "valid_to")
    merged = W.merge_profile_updates(spark, folder).select(*current.columns)
    assert current.exceptAll(merged).count() == merged.exceptAll(current).count() == 0


def day(n):
    return dt.datetime(2024, 1, n)


def test_versions_of_one_customer(spark):
    old, new = ("Ana", None, 30, "Lugo", "a"), ("Ana", None, 31, "Lugo", "a")
    nothing = (None,) * 5
    master = spark.createDataFrame([(1, *old), (2, *nothing)], f"customer_id bigint, {FIELDS}")
    changes = [(1, day(1), "U", *old), (1, day(2), "U", *new), (1, day(2), "U", *new), (1, day(3), "U", *old), (1, day(3), "D", *nothing),
               (1, day(4), "D", *nothing), (1, day(5), "I", *new), (1, day(6), "U", *new), (2, day(7), "U", *nothing),
               (3, day(1), "D", *nothing), (3, day(2), "I", *old)]
    found = P.profile_versions(master, spark.createDataFrame(changes, f"customer_id bigint, modified_at timestamp, op string, {FIELDS}"))
    assert sorted((r.customer_id, r.version, r.age, r.valid_from, r.valid_to) for r in found.collect()) == [
        (1, 1, 30, None, day(2)), (1, 2, 31, day(2), day(3)), (1, 3, 31, day(5), None), (2, 1, None, None, None), (3, 1, 30, day(2), None)]
