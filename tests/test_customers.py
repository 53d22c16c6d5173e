"""Customer and catalogue jobs against their SQL statements, plus edge cases on built rows."""

import pytest

from kiln.plans import customers as C
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("shopper_text_fields", C.shopper_text_fields, C.SHOPPER_TEXT_FIELDS_SQL),
    ("clean_shoppers", C.clean_shoppers, C.CLEAN_SHOPPERS_SQL),
    ("customer_nested_fields", C.customer_nested_fields, C.CUSTOMER_NESTED_FIELDS_SQL),
    ("mask_shoppers", C.mask_shoppers, C.MASK_SHOPPERS_SQL),
    ("deduplicate_shoppers", C.deduplicate_shoppers, C.DEDUPLICATE_SHOPPERS_SQL),
    ("cell_roundtrip", C.cell_roundtrip, C.CELL_ROUNDTRIP_SQL),
    ("product_nested_fields", C.product_nested_fields, C.PRODUCT_NESTED_FIELDS_SQL),
    ("product_search", C.product_search, C.PRODUCT_SEARCH_SQL),
    ("price_band_udf", C.price_band_udf, C.PRICE_BAND_UDF_SQL),
    ("tag_positions_udtf", C.tag_positions_udtf, C.TAG_POSITIONS_UDTF_SQL),
    ("region_geomean_udaf", C.region_geomean_udaf, C.REGION_GEOMEAN_UDAF_SQL),
    ("clean_records_etl", C.clean_records_etl, C.CLEAN_RECORDS_ETL_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, dataset, name, fn, sql):
    d = data_dir(dataset)
    assert_same(fn(spark, d), sql, d)


def test_cells_round_trip_restores_columns(spark):
    d = data_dir("odd")
    shoppers = spark.read.parquet(f"{d}/shoppers.parquet")
    cells = C.cell_roundtrip(spark, d)
    schema = {q: shoppers.schema[q].dataType.simpleString()
              for cols in C.CELL_FAMILIES.values() for q in cols}
    back = C.from_cells(cells, schema, "customer_id", "bigint")
    original = shoppers.select("customer_id", *schema)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_price_band_same_from_sql(spark):
    df = C.price_band_udf(spark, data_dir("odd"))
    df.createOrReplaceTempView("banded")
    diff = spark.sql("SELECT product_id FROM banded WHERE NOT (band <=> price_band(price))")
    assert diff.count() == 0


def test_wildcards_are_literal_except_star_and_question(spark):
    df = spark.createDataFrame([("a%b",), ("axb",), ("a_b",), ("ab",), (None,)], "name string")
    got = sorted(r.name for r in C.search_fields(df, {}, {"name": "a%b"}, {}).collect())
    assert got == ["a%b"]
    got = sorted(r.name for r in C.search_fields(df, {}, {"name": "a?b"}, {}).collect())
    assert got == ["a%b", "a_b", "axb"]
