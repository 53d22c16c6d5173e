"""Intermediate results and output files in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kiln.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed now and kept in the shared checkpoint folder, so that later steps neither
    repeat the work nor depend on the executors that did it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
