"""Inputs shared by the reports: de-duplicated sales and time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table


def distinct_sales(purchases: DataFrame, *columns: str) -> DataFrame:
    """One row per ``sale_id``: redelivered copies of a sale are identical, so any copy is kept.

    Project first so the shuffle on ``sale_id`` carries only the columns the report needs.
    """
    cols = ["sale_id", *[c for c in columns if c != "sale_id"]] if columns else purchases.columns
    return purchases.select(*cols).dropDuplicates(["sale_id"])


def sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per sale of the purchases table in ``data_dir``, with the listed columns."""
    return distinct_sales(read_table(spark, data_dir, "purchases"), *columns)


def utc_ts(text: str) -> Column:
    """A timestamp literal in UTC (the session is pinned to UTC)."""
    return F.to_timestamp(F.lit(text))


def year_bounds(year: int) -> tuple[Column, Column]:
    """Start of ``year`` and of the next year, as UTC timestamps."""
    return utc_ts(f"{year}-01-01 00:00:00"), utc_ts(f"{year + 1}-01-01 00:00:00")


def month_label(ts: str) -> Column:
    """'yyyy-MM' of a timestamp column (UTC)."""
    return F.date_format(F.col(ts), "yyyy-MM")


def as_date(value: str | dt.date) -> dt.date:
    """A date from a date or an ISO text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
