"""Ordered computations per key that stay balanced when one key is very large.

A window ``PARTITION BY key`` sends every row of a key to one task.  When one key holds a
large share of the table (a shared till account, a crawler address) that task becomes the
whole job.  The helpers here cut each key's sequence into time slices: a small per-slice
summary is ordered per key (one row per slice), and the row-level window runs per
``(key, slice)``, so a hot key is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"


def _slice_col(order_ts: str, unit: str) -> Column:
    return F.date_trunc(unit, F.col(order_ts))


def sliced_running_sum(df: DataFrame, key: str, order_ts: str, value: str, out: str,
                       unit: str = "hour") -> DataFrame:
    """Running sum of non-null ``value`` per ``key`` in ``order_ts`` order; equal times share a total.

    Equals ``sum(value) OVER (PARTITION BY key ORDER BY order_ts)`` with the default range frame,
    including a null result while no non-null value has been seen.
    """
    d = df.withColumn(_SLICE, _slice_col(order_ts, unit))
    per_slice = d.groupBy(key, _SLICE).agg(F.sum(value).alias("_ssum"), F.count(value).alias("_scnt"))
    before = Window.partitionBy(key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        key, _SLICE,
        F.sum("_ssum").over(before).alias("_psum"),
        F.coalesce(F.sum("_scnt").over(before), F.lit(0)).alias("_pcnt"))
    within = (Window.partitionBy(key, _SLICE).orderBy(order_ts)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    joined = d.join(offsets, on=[key, _SLICE], how="inner")
    result_type = df.schema[value].dataType
    total = F.coalesce(F.sum(value).over(within), F.lit(0).cast(result_type)) + \
        F.coalesce(F.col("_psum"), F.lit(0).cast(result_type))
    seen = F.col("_pcnt") + F.count(value).over(within)
    return joined.withColumn(out, F.when(seen > 0, total)).drop(_SLICE, "_psum", "_pcnt")


def sliced_lag(df: DataFrame, key: str, order_ts: str, tiebreak: Sequence[str],
               values: Sequence[str], prefix: str = "prev_", unit: str = "hour") -> DataFrame:
    """Adds ``prefix + v`` holding ``v`` of the previous row per ``key``, ordered by
    ``order_ts`` then ``tiebreak``; the first row of a key gets nulls.

    The previous row of a slice's first row is the last row of the key's latest earlier slice,
    found from a one-row-per-slice summary.
    """
    order = [order_ts, *tiebreak]
    d = df.withColumn(_SLICE, _slice_col(order_ts, unit))
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(c) for c in order]))
    per_slice = d.groupBy(key, _SLICE).agg(last.alias("_last"))
    prior = per_slice.select(
        key, _SLICE, F.lag("_last").over(Window.partitionBy(key).orderBy(_SLICE)).alias("_prior"))
    joined = d.join(prior, on=[key, _SLICE], how="inner")
    within = Window.partitionBy(key, _SLICE).orderBy(*order)
    first_in_slice = F.row_number().over(within) == 1
    for v in values:
        joined = joined.withColumn(
            prefix + v, F.when(first_in_slice, F.col(f"_prior.{v}")).otherwise(F.lag(v).over(within)))
    return joined.drop(_SLICE, "_prior")


def sliced_row_number(df: DataFrame, key: str, order_ts: str, tiebreak: Sequence, out: str,
                      unit: str = "hour") -> DataFrame:
    """``row_number()`` per ``key`` ordered by ``order_ts`` then ``tiebreak`` (columns), computed
    per time slice plus the row count of the key's earlier slices."""
    d = df.withColumn(_SLICE, _slice_col(order_ts, unit))
    per_slice = d.groupBy(key, _SLICE).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(key, _SLICE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = d.join(offsets, on=[key, _SLICE], how="inner")
    within = Window.partitionBy(key, _SLICE).orderBy(F.col(order_ts), *tiebreak)
    return joined.withColumn(out, (F.row_number().over(within) + F.col("_off")).cast("bigint")) \
        .drop(_SLICE, "_off")


def trailing_mean(value: str, partition: Sequence[str], order: Sequence[str], rows: int = 7) -> Column:
    """Mean of this row and the ``rows - 1`` rows before it (a row frame, not a time range).

    Averaged in double precision, as a float mean of the values.
    """
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(-(rows - 1), 0)
    return F.avg(F.col(value).cast("double")).over(w)
