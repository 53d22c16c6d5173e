"""Training rows for the text classifiers.

A fifth of all documents is held out by a checksum of the id, so that accuracy can be measured on
documents no model has seen.  Models are fitted on at most about ``rows`` labelled documents: enough for their
few parameters, and small enough that the labels can be broadcast and no text is shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_ONE_IN = 5


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from training; a null id is held out too."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % HELD_OUT_ONE_IN == 0, F.lit(True))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of about ``rows`` labelled documents at most, chosen by a
    hash of the id.  Null labels are left out; an id labelled both ways counts as 1."""
    known = (labels.where(F.col(label).isNotNull() & ~held_out("doc_id"))
             .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))
    total = known.count()
    if total > rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * rows / total))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method."""
    b = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        w = p * (1 - p) + 1e-9
        step = np.linalg.solve((x * w[:, None]).T @ x + ridge * np.eye(len(b)), x.T @ (y - p) - ridge * b)
        b += step
        if np.abs(step).max() < 1e-8:
            break
    return b
