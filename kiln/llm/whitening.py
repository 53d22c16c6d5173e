"""Whitening of embeddings: projection on their leading principal components, each scaled to variance 1.

Entries are first turned into whole numbers, so counts, sums and squared deviations are exact whatever the order of the rows.
One pass adds up the entries, a second the products of the centred entries; only these sums, bounded by the
vectors' length, reach Spark's driver.  There the leading eigenvectors are found (see ``eigen``) and sent back to project
every vector.  A third pass measures how far the result is from white.

Vectors that are null or hold null or non-finite entries are left out; repeated rows count each time; other columns are ignored.
An empty table gives no rows.  A component without variance has null coordinates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, StructField, StructType

from kiln.llm.batches import record_batch
from kiln.llm.eigen import leading_eigenvectors
from kiln.llm.vectors import dimension, scaled_matrix, usable_vectors
from kiln.sources.tables import read_table

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
#: Whole numbers are held to this size, at which sums over a batch still fit into 64 bits.
BOUND = 1 << 48


@dataclass(frozen=True)
class Centre:
    """Number of vectors and exact sums of their whole entries."""
    count: int
    sums: tuple[int, ...]

    def apart(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """x minus the mean, as a whole number and a rest of ``count`` parts: (x - whole mean, rest of the sum)."""
        whole = np.array([s // self.count for s in self.sums], dtype=np.int64)
        return x - whole, np.array([s % self.count for s in self.sums], dtype=np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        a, rest = self.apart(x)
        return a - rest / self.count

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sums over the entries of (count * x - sum) ** 2, one for each vector."""
        a, rest = self.apart(x)
        squares, mixed, fixed = _dot(a, a), _dot(a, rest), sum(int(r) ** 2 for r in rest)
        return [self.count ** 2 * int(s) - 2 * self.count * int(m) + fixed for s, m in zip(squares, mixed)]


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of rows, in Python's unbounded integers where 64 bits could overflow."""
    if a.size and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] >= 1 << 63:
        a, b = a.astype(object), b.astype(object)
    return (a * b).sum(axis=1)


def _whole(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return scaled_matrix(batch.column("embedding"), width, SCALE, BOUND) + OFFSET


def fit_centre(vectors: DataFrame, width: int) -> Centre:
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = _whole(batch, width).sum(axis=0)
                yield pa.RecordBatch.from_pydict({"entry": [-1, *range(width)], "total": [batch.num_rows, *sums.tolist()]})

    total = F.sum(F.col("total").cast("decimal(20,0)")).alias("total")
    found = {r.entry: int(r.total) for r in vectors.select("embedding").mapInArrow(add, "entry bigint, total bigint")
             .groupBy("entry").agg(total).collect()}
    return Centre(found.get(-1, 0), tuple(found.get(i, 0) for i in range(width)))


def covariance(vectors: DataFrame, count: int, size: int, coordinates: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Mean products of the centred ``coordinates`` of all vectors, a ``size`` by ``size`` matrix."""
    rows, columns = np.triu_indices(size)

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = coordinates(batch)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(total[rows, columns])], names=["cell", "total"])

    cells = (vectors.select("embedding").mapInArrow(multiply, "cell bigint, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
    found = np.zeros((size, size))
    at = cells["cell"].to_numpy()
    found[rows[at], columns[at]] = found[columns[at], rows[at]] = cells["total"] / count
    return found


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector of ``rows`` (``vec_id``, ``embedding``) and component, the strongest first.

    ``whitened`` is the vector's coordinate; ``explained`` the component's share of all variance; ``deviation`` the
    exact sum over the entries of (n * entry - sum) ** 2, with ``n`` the number of vectors; ``identity_error`` the largest
    difference between the coordinates' covariance and the identity, over components with variance.
    """
    vectors = usable_vectors(rows, "vec_id")
    width = dimension(vectors)
    centre = fit_centre(vectors, width)
    count = min(components, width)
    schema = StructType([rows.schema["vec_id"], StructField("component", IntegerType()), StructField("deviation", DecimalType(38, 0)),
                         StructField("whitened", DoubleType())])
    arrow = to_arrow_schema(schema)
    spread = covariance(vectors, max(centre.count, 1), width, lambda batch: centre.centred(_whole(batch, width)))
    values, axes = leading_eigenvectors(spread, count)
    variance = float(np.trace(spread))
    varied = values > variance * width * np.finfo(float).eps
    projection = axes / np.sqrt(np.where(varied, values, np.nan))

    def project(batch: pa.RecordBatch) -> np.ndarray:
        return centre.centred(_whole(batch, width)) @ projection

    white = covariance(vectors, max(centre.count, 1), count, project)[np.ix_(varied, varied)]
    error = float(np.abs(white - np.eye(len(white))).max()) if len(white) else None

    def output(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and count:
                each = np.repeat(np.arange(batch.num_rows), count)
                deviations = pa.array(centre.deviations(_whole(batch, width)), type=pa.decimal128(38, 0))
                yield record_batch(arrow, batch.column("vec_id").take(pa.array(each)),
                                   np.tile(np.arange(1, count + 1), batch.num_rows), deviations.take(pa.array(each)),
                                   pa.array(project(batch).ravel(), from_pandas=True))

    shares = F.array(*(F.lit(float(v / variance) if variance else None).cast("double") for v in values))
    return vectors.mapInArrow(output, schema).select(
        "vec_id", "component", F.lit(centre.count).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitening_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of every stored embedding; a deviation too large for a long is null."""
    return whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
