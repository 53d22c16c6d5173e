"""User-written functions: a scalar function, an aggregate and a table function.

These show how a team plugs its own logic into Spark.  The scalar function bands a whole Arrow
batch at once, without a Python step per row, and is also registered for SQL.  The
aggregate is written as a composition of built-in aggregates, so Spark keeps its map-side
partial phase and no group has to fit in one task.  The table function is a Python UDTF that
turns one input row into several output rows.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, udtf

# Price band limits: below 20 is budget, 20 up to (not including) 100 standard, else luxury.
BUDGET_BELOW, LUXURY_FROM = 20, 100


@arrow_udf(T.StringType())
def price_band(price: pa.Array) -> pa.Array:
    """Band prices: 'budget' < 20 <= 'standard' < 100 <= 'luxury'; null stays null."""
    return pc.if_else(pc.less(price, BUDGET_BELOW), "budget", pc.if_else(pc.less(price, LUXURY_FROM), "standard", "luxury"))


def register_price_band(spark: SparkSession, name: str = "price_band") -> None:
    """Make the scalar function callable from SQL as ``name(price)``."""
    spark.udf.register(name, price_band)


def geometric_mean(col: str | Column) -> Column:
    """Geometric mean of the positive values of ``col`` (null when there are none).

    exp(mean(ln x)) over x > 0, built from native aggregates so partial sums are combined
    per task before any shuffle.
    """
    x = F.col(col) if isinstance(col, str) else col
    positive = F.when(x > 0, x.cast("double"))
    return F.exp(F.avg(F.ln(positive)))


def positive_count(col: str | Column) -> Column:
    """Number of positive values of ``col`` (the count behind ``geometric_mean``)."""
    x = F.col(col) if isinstance(col, str) else col
    return F.count(F.when(x > 0, F.lit(1)))


TAG_ROW = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("tag", T.StringType()), T.StructField("tag_norm", T.StringType())])


@udtf(returnType=TAG_ROW)
class TagPositions:
    """One row per tag of a product: its position from 0, the tag, and the tag trimmed and lower-cased."""

    def eval(self, product_id: int, tags: list | None):
        if not tags:
            return
        for pos, tag in enumerate(tags):
            yield product_id, pos, tag, None if tag is None else tag.strip().lower()


def register_tag_positions(spark: SparkSession, name: str = "tag_positions") -> None:
    """Make the table function callable from SQL as ``name(product_id, tags)``."""
    spark.udtf.register(name, TagPositions)
