"""Customer and catalogue jobs: derived text fields, cleaning, masking, de-duplication,
wide-column cells, nested fields, catalogue search and user-written functions.

All per-row work is native column expressions; only the user-function examples start Python
workers, and they do so in Arrow batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import (
    initials, normalized_email, squeeze, utrim, wildcard_regex)
from kiln.functions.udfs import (
    TagPositions, geometric_mean, positive_count, price_band, register_price_band)
from kiln.plans.common import sales
from kiln.session import work_path
from kiln.sources.files import write_partitioned
from kiln.sources.tables import read_table


def _shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


# --------------------------------------------------------------------------------------
# Derived and cleaned text
# --------------------------------------------------------------------------------------

def shopper_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased trimmed name, name length, initials, e-mail domain, digit test,
    'city, country' and the SHA-256 of the e-mail."""
    s = _shoppers(spark, data_dir)
    email = F.col("email")
    return s.select(
        "customer_id",
        F.upper(utrim("name")).alias("name_upper"),
        F.length("name").alias("name_length"),
        initials("name").alias("initials"),
        F.when(F.instr(email, "@") > 0, F.lower(F.substring_index(email, "@", -1))).alias("email_domain"),
        email.rlike("[0-9]").alias("has_digit"),
        F.concat(utrim("city"), F.lit(", "), F.col("country")).alias("city_country"),
        F.sha2(email, 256).alias("email_sha256"))


SHOPPER_TEXT_FIELDS_SQL = """
SELECT customer_id, upper(trim(name)) AS name_upper, CAST(length(name) AS INTEGER) AS name_length,
       array_to_string(list_transform(list_filter(string_split(trim(name), ' '), lambda w: w <> ''), lambda w: substr(w, 1, 1)), '') AS initials,
       CASE WHEN strpos(email, '@') > 0 THEN lower(string_split(email, '@')[-1]) END AS email_domain,
       regexp_matches(email, '[0-9]') AS has_digit,
       trim(city) || ', ' || country AS city_country,
       sha256(email) AS email_sha256
FROM shoppers
"""


def clean_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaning rule per column: squeezed name, normalised e-mail, title-cased city,
    implausible ages and negative salaries nulled."""
    s = _shoppers(spark, data_dir)
    return s.select(
        "customer_id",
        squeeze("name").alias("name"),
        normalized_email("email").alias("email"),
        F.initcap(squeeze("city")).alias("city"),
        F.when(F.col("age").between(0, 120), F.col("age")).alias("age"),
        F.when(F.col("salary") >= 0, F.col("salary")).alias("salary"))


CLEAN_SHOPPERS_SQL = """
SELECT customer_id, regexp_replace(trim(name), '\\s+', ' ', 'g') AS name, lower(trim(email)) AS email,
       array_to_string(list_transform(string_split(regexp_replace(trim(city), '\\s+', ' ', 'g'), ' '),
                       lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS city,
       CASE WHEN age BETWEEN 0 AND 120 THEN age END AS age,
       CASE WHEN salary >= 0 THEN salary END AS salary
FROM shoppers
"""


def customer_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per interest (position from 0) with the address fields; an empty list keeps
    the customer with a null position and interest."""
    s = _shoppers(spark, data_dir)
    return s.select(
        "customer_id", F.posexplode_outer("interests").alias("pos", "interest"),
        F.col("address.street").alias("street"), F.col("address.city").alias("city"),
        F.col("address.postcode").alias("postcode")
    ).withColumn("pos", F.col("pos").cast("int")).select(
        "customer_id", "pos", "interest", "street", "city", "postcode")


CUSTOMER_NESTED_FIELDS_SQL = """
SELECT customer_id, CAST(g.i - 1 AS INTEGER) AS pos, interests[g.i] AS interest,
       address.street AS street, address.city AS city, address.postcode AS postcode
FROM shoppers, LATERAL (SELECT unnest(generate_series(1, len(interests))) AS i) g
UNION ALL
SELECT customer_id, NULL, NULL, address.street, address.city, address.postcode
FROM shoppers WHERE interests IS NULL OR len(interests) = 0
"""


def mask_shoppers(spark: SparkSession, data_dir: str, salt: str = "k3y") -> DataFrame:
    """Pseudonymise the name (salted SHA-256), mask the e-mail's local part and the postcode."""
    s = _shoppers(spark, data_dir)
    email = F.col("email")
    at = F.instr(email, "@")
    masked = (F.when(email.isNull(), F.lit(None))
              .when(at > 0, F.concat(F.substring(F.substring_index(email, "@", 1), 1, 1), F.lit("***@"),
                                     F.expr("substring(email, instr(email, '@') + 1)")))
              .otherwise(F.lit("***")))
    return s.select(
        "customer_id",
        F.sha2(F.concat(F.lit(salt + ":"), utrim("name")), 256).alias("name_token"),
        masked.alias("email_masked"),
        F.concat(F.substring("address.postcode", 1, 2), F.lit("***")).alias("postcode_masked"),
        "city", "country", "segment")


MASK_SHOPPERS_SQL = """
SELECT customer_id, sha256('k3y:' || trim(name)) AS name_token,
       CASE WHEN email IS NULL THEN NULL
            WHEN strpos(email, '@') > 0 THEN substr(split_part(email, '@', 1), 1, 1) || '***@' || substr(email, strpos(email, '@') + 1)
            ELSE '***' END AS email_masked,
       substr(address.postcode, 1, 2) || '***' AS postcode_masked, city, country, segment
FROM shoppers
"""


def deduplicate_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per normalised e-mail: the earliest joined (ties: lower id), with the number
    of records merged into it.  Records without an e-mail are all kept.

    A grouped ``min`` over a struct replaces a window, so a very common address is reduced
    with partial aggregation instead of being sorted in one task.
    """
    s = _shoppers(spark, data_dir).withColumn("key", normalized_email("email"))
    keyed = (s.where(F.col("key").isNotNull()).groupBy("key")
             .agg(F.min(F.struct("joined_on", "customer_id", "name", "email")).alias("w"),
                  F.count("*").alias("merged"))
             .select("w.customer_id", "w.name", "w.email", "w.joined_on", "merged"))
    alone = s.where(F.col("key").isNull()).select(
        "customer_id", "name", "email", "joined_on", F.lit(1).cast("bigint").alias("merged"))
    return keyed.unionByName(alone)


DEDUPLICATE_SHOPPERS_SQL = """
WITH k AS (SELECT *, lower(trim(email)) AS key FROM shoppers),
r AS (SELECT customer_id, name, email, joined_on, key,
             row_number() OVER (PARTITION BY key ORDER BY joined_on, customer_id) AS rn,
             COUNT(*) OVER (PARTITION BY key) AS merged FROM k WHERE key IS NOT NULL)
SELECT customer_id, name, email, joined_on, merged FROM r WHERE rn = 1
UNION ALL SELECT customer_id, name, email, joined_on, 1 FROM k WHERE key IS NULL
"""


# --------------------------------------------------------------------------------------
# Wide-column cells
# --------------------------------------------------------------------------------------

CELL_FAMILIES = {
    "info": ("name", "email", "city", "country", "segment"),
    "stats": ("age", "salary", "score", "visits", "churned"),
}


def to_cells(df: DataFrame, row_key: str, families: dict[str, tuple[str, ...]]) -> DataFrame:
    """Columns to (row_key, family, qualifier, value) cells; null values give no cell."""
    cells = [F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"),
                      F.col(q).cast("string").alias("value"))
             for fam, cols in families.items() for q in cols]
    exploded = df.select(F.col(row_key).cast("string").alias("row_key"), F.inline(F.array(*cells)))
    return exploded.where(F.col("value").isNotNull())


def from_cells(cells: DataFrame, schema: dict[str, str], row_key: str, key_type: str) -> DataFrame:
    """Cells back to one row per key; missing cells become nulls, values are cast to ``schema``."""
    qualifiers = list(schema)
    wide = cells.groupBy("row_key").pivot("qualifier", qualifiers).agg(F.first("value"))
    return wide.select(F.col("row_key").cast(key_type).alias(row_key),
                       *[F.col(q).cast(t).alias(q) for q, t in schema.items()])


def cell_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows as wide-column cells in two families ('info' and 'stats')."""
    return to_cells(_shoppers(spark, data_dir), "customer_id", CELL_FAMILIES)


CELL_ROUNDTRIP_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT CAST(customer_id AS VARCHAR) AS row_key, '{fam}' AS family, '{q}' AS qualifier, CAST({q} AS VARCHAR) AS value FROM shoppers"
    for fam, cols in CELL_FAMILIES.items() for q in cols) + "\n) WHERE value IS NOT NULL"


# --------------------------------------------------------------------------------------
# Catalogue
# --------------------------------------------------------------------------------------

def product_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, map and JSON reads of the catalogue: tag count, membership, sorted tags, first tag,
    colour lookup, sorted attribute keys and the attributes as JSON with sorted keys."""
    p = _products(spark, data_dir)
    tags = F.col("tags")
    attrs = F.col("attributes")
    return p.select(
        "product_id",
        F.when(tags.isNotNull(), F.size(tags)).alias("n_tags"),
        F.exists(tags, lambda t: F.coalesce(t == "sale", F.lit(False))).alias("has_sale"),
        F.sort_array(tags).alias("tags_sorted"),
        F.get(tags, 0).alias("first_tag"),
        F.try_element_at(attrs, F.lit("color")).alias("color"),
        F.sort_array(F.map_keys(attrs)).alias("attr_keys"),
        F.to_json(F.map_from_entries(F.array_sort(F.map_entries(attrs)))).alias("attributes_json"))


PRODUCT_NESTED_FIELDS_SQL = """
SELECT product_id, CAST(len(tags) AS INTEGER) AS n_tags,
       CASE WHEN tags IS NULL THEN NULL ELSE list_contains(tags, 'sale') END AS has_sale,
       list_sort(tags) AS tags_sorted, tags[1] AS first_tag, attributes['color'] AS color,
       list_sort(map_keys(attributes)) AS attr_keys,
       '{' || array_to_string(list_transform(list_sort(map_keys(attributes)),
             lambda k: to_json(k) || ':' || COALESCE(to_json(attributes[k]), 'null')), ',') || '}' AS attributes_json
FROM products
"""

SEARCH_EQUALS = {"category": "Kitchen"}
SEARCH_WILDCARDS = {"name": "*kettle*"}
SEARCH_RANGES = {"price": (10, 50)}


def search_fields(df: DataFrame, equals: dict, wildcards: dict, ranges: dict) -> DataFrame:
    """Rows meeting every exact, wildcard and inclusive range condition; nulls fail all."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, pattern in wildcards.items():
        cond = cond & F.col(c).rlike(wildcard_regex(pattern))
    for c, (lo, hi) in ranges.items():
        cond = cond & F.col(c).between(lo, hi)
    return df.where(F.coalesce(cond, F.lit(False)))


def product_search(spark: SparkSession, data_dir: str, equals: dict | None = None,
                   wildcards: dict | None = None, ranges: dict | None = None) -> DataFrame:
    """Catalogue filter by exact, wildcard ('*', '?') and range conditions given as arguments."""
    p = _products(spark, data_dir)
    found = search_fields(p, SEARCH_EQUALS if equals is None else equals,
                          SEARCH_WILDCARDS if wildcards is None else wildcards,
                          SEARCH_RANGES if ranges is None else ranges)
    return found.select("product_id", "name", "category", "price")


PRODUCT_SEARCH_SQL = """
SELECT product_id, name, category, price FROM products
WHERE category = 'Kitchen' AND regexp_full_match(name, '.*kettle.*') AND price BETWEEN 10 AND 50
"""


def price_band_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue prices banded by the user-written ``price_band`` function (also registered for SQL)."""
    register_price_band(spark)
    p = _products(spark, data_dir)
    return p.select("product_id", "price", price_band("price").alias("band"))


PRICE_BAND_UDF_SQL = """
SELECT product_id, price, CASE WHEN price IS NULL THEN NULL WHEN price < 20 THEN 'budget'
                                WHEN price < 100 THEN 'standard' ELSE 'luxury' END AS band
FROM products
"""


def tag_positions_udtf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's tags as rows of position, tag and normalised tag, by a user table function."""
    products = _products(spark, data_dir).select("product_id", "tags")
    view = "kiln_products_tags"
    products.createOrReplaceTempView(view)
    spark.udtf.register("tag_positions", TagPositions)
    return spark.sql(f"SELECT t.product_id, t.pos, t.tag, t.tag_norm FROM {view}, "
                     f"LATERAL tag_positions({view}.product_id, {view}.tags) t")


TAG_POSITIONS_UDTF_SQL = """
SELECT product_id, CAST(g.i - 1 AS INTEGER) AS pos, tags[g.i] AS tag, lower(trim(tags[g.i])) AS tag_norm
FROM products, LATERAL (SELECT unnest(generate_series(1, len(tags))) AS i) g
WHERE tags IS NOT NULL
"""


def region_geomean_udaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric mean of positive sale amounts per region, by a user-defined aggregate."""
    s = sales(spark, data_dir, "region", "amount")
    return s.groupBy("region").agg(positive_count("amount").alias("n"), geometric_mean("amount").alias("geomean"))


REGION_GEOMEAN_UDAF_SQL = """
WITH s AS (SELECT DISTINCT sale_id, region, amount FROM purchases)
SELECT region, COUNT(*) FILTER (WHERE amount > 0) AS n, exp(AVG(ln(CASE WHEN amount > 0 THEN CAST(amount AS DOUBLE) END))) AS geomean
FROM s GROUP BY region
"""


# --------------------------------------------------------------------------------------
# Customer ETL
# --------------------------------------------------------------------------------------

def clean_records_frames(shoppers: DataFrame) -> DataFrame:
    """Upper-cased trimmed names, zero-filled salaries and join year and month."""
    return shoppers.select(
        "customer_id", F.upper(utrim("name")).alias("name"), "joined_on",
        F.coalesce("salary", F.lit(0)).alias("salary"),
        F.year("joined_on").alias("year"), F.month("joined_on").alias("month"))


def clean_records_etl(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Upper-case names and zero-fill salaries, write Parquet partitioned by join year and
    month (replacing earlier output), and return the written folder as read back."""
    path = output or work_path(spark, "clean-records")
    write_partitioned(clean_records_frames(_shoppers(spark, data_dir)), path, ["year", "month"], mode="overwrite")
    back = spark.read.parquet(path)
    return back.select("customer_id", "name", "joined_on", "salary",
                       F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))


CLEAN_RECORDS_ETL_SQL = """
SELECT customer_id, upper(trim(name)) AS name, joined_on, COALESCE(salary, 0) AS salary,
       CAST(year(joined_on) AS INTEGER) AS year, CAST(month(joined_on) AS INTEGER) AS month
FROM shoppers
"""
