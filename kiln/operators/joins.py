"""Join building blocks.

* ``join_hot_split`` handles a fact table where a few keys hold a large share of the rows:
  the hot keys are found from a sample, their few dimension rows are broadcast, and only the
  remaining rows take the shuffled join.  No row is dropped; the sample only picks the plan.
* ``cogroup`` puts, per key, the values of two tables side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def hot_keys(df: DataFrame, key: str, share: float = 0.01, fraction: float = 0.02,
             seed: int = 7, limit: int = 100) -> list:
    """Keys holding more than ``share`` of the rows, estimated from a sample.

    At most ``1 / share`` keys can qualify, and ``limit`` caps the list, so the returned list is
    bounded whatever the data size.  Null keys are never returned.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    # Per-key counts of the sample are computed once and reused for the total and the pick.
    counted = sample.groupBy(key).count().cache()
    try:
        total = counted.agg(F.sum("count")).first()[0] or 0
        if total == 0:
            return []
        rows = (counted.where(F.col("count") > share * total)
                .orderBy(F.desc("count")).limit(limit).collect())
        return [r[key] for r in rows]
    finally:
        counted.unpersist()


def join_hot_split(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   keys: list | None = None, share: float = 0.01,
                   sample_from: DataFrame | None = None) -> DataFrame:
    """Equi-join on one key that tolerates a few very frequent keys in ``fact``.

    Rows of hot keys join a broadcast copy of the dimension rows for just those keys (a
    bounded set); the other rows take an ordinary shuffled join.  ``dim`` must hold at most
    one row per key for the hot part to stay small.  ``how`` is ``inner`` or ``left``.

    Hot keys are estimated from ``sample_from`` when given: pass the raw table ``fact`` was
    derived from, so the sample does not first run ``fact``'s own shuffles.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_hot_split supports inner and left joins")
    if keys is None:
        source = sample_from if sample_from is not None else fact
        hot = hot_keys(source, key, share=share)
    else:
        hot = list(keys)
    if not hot:
        return fact.join(dim, on=key, how=how)
    is_hot: Column = F.col(key).isin(hot)
    hot_dim = F.broadcast(dim.where(is_hot))
    hot_part = fact.where(is_hot).join(hot_dim, on=key, how=how)
    cold_part = fact.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), on=key, how=how)
    return hot_part.unionByName(cold_part)


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: Column, right_value: Column,
            left_name: str, right_name: str) -> DataFrame:
    """Per key present in either side, sorted arrays of each side's values; a missing side is []."""
    lagg = left.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(left_value)).alias(left_name))
    ragg = right.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(right_value)).alias(right_name))
    joined = lagg.join(ragg, on=key, how="full")
    return joined.select(
        key,
        F.coalesce(left_name, F.array().cast(lagg.schema[left_name].dataType)).alias(left_name),
        F.coalesce(right_name, F.array().cast(ragg.schema[right_name].dataType)).alias(right_name),
    )
