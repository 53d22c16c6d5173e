"""Short codes for embeddings: each part of a vector is named by the nearest of a few learned entries.

The entries are learned by rounds of assigning all parts to their nearest entry and moving each entry to the mean of
its parts, in whole numbers throughout, so any order of the rows gives the same codes.

To assign parts without measuring every distance, a chunk of vectors is sorted along a Hilbert curve, part by part, and cut into
flat blocks of neighbours.  A block knows the box around its points and their sum.  An entry from which every place in the box is
farther than from another entry can be nearest to none of the points, so only a short list is left.
A block with one entry on its list joins that entry as a whole by its sum; the points of the others are
measured against their lists.

The sorted chunks are stored once in the shared folder.  A round reads them where they lie and sends only the entries' sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, BinaryType, LongType, StringType, StructField,
                               StructType)

from kiln.llm.batches import record_batch
from kiln.llm.storage import saved
from kiln.llm.vectors import dimension, scaled_matrix, usable_vectors
from kiln.operators.joins import join_hot_split
from kiln.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
#: Whole entries are held to this size, at which squared distances fit into 64 bits.
BOUND = 1 << 26
BLOCK = 8
CHUNK_BYTES = 4 << 20
#: A label with over this share of the rows is joined apart from the others.
HOT_SHARE = 0.01


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Each point's place on a Hilbert curve through the points' box, at the precision that 64 bits allow."""
    points = points[:, :16]
    bits = min(64 // points.shape[1], 16)
    low = points.min(axis=0)
    x = ((points - low) * ((1 << bits) - 1) // np.maximum(points.max(axis=0) - low, 1)).astype(np.uint64).T.copy()
    one = np.uint64(1)
    # From coarse to fine: the half a point lies in turns or swaps the axes of all finer steps.
    for bit in range(bits - 1, 0, -1):
        finer = np.uint64((1 << bit) - 1)
        for axis in x:
            upper = (axis >> np.uint64(bit)) & one == one
            swap = np.where(upper, np.uint64(0), (x[0] ^ axis) & finer)
            x[0] ^= np.where(upper, finer, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint64(bit)) & one == one, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turned
    keys = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << one) | ((axis >> np.uint64(bit)) & one)
    return keys


def short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries may be nearest to a point in it.

    An entry is off the list when every place in the box is nearer to the entry closest to the box's middle.  The
    difference of the two squared distances is least at a corner, found coordinate by coordinate.
    """
    away = (low + high)[:, None, :] - 2 * entries
    closest = entries[np.einsum("bei,bei->be", away, away).argmin(axis=1)]
    aside = closest[:, None, :] - entries
    least = 2 * np.where(aside > 0, low[:, None, :], high[:, None, :]) * aside
    return least.sum(axis=2) + (entries ** 2).sum(axis=1) - (closest ** 2).sum(axis=1)[:, None] <= 0


def nearest(points: np.ndarray, lists: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point among those on its block's list, and the squared distance; ties go to the first."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    code = np.zeros(len(points), dtype=np.int64)
    for j, entry in enumerate(entries):
        at = np.flatnonzero(np.repeat(lists[:, j], BLOCK)[:len(points)])
        away = points[at] - entry
        distance = np.einsum("ij,ij->i", away, away)
        closer = distance < best[at]
        best[at[closer]], code[at[closer]] = distance[closer], j
    return code, best


class Chunk:
    """Some vectors, each part sorted for itself: ``order`` holds the vectors' places, ``points`` their parts."""

    def __init__(self, order: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.order, self.points, self.low, self.high, self.sums = order, points, low, high, sums

    @classmethod
    def of(cls, vectors: np.ndarray) -> Chunk:
        parts = vectors.reshape(len(vectors), PARTS, -1).transpose(1, 0, 2)
        order = np.array([np.argsort(hilbert_keys(p), kind="stable") for p in parts])
        points = np.take_along_axis(parts, order[:, :, None], axis=1)
        starts = np.arange(0, len(vectors), BLOCK)
        return cls(order, points, *(f.reduceat(points, starts, axis=1) for f in (np.minimum, np.maximum, np.add)))

    def columns(self) -> list[bytes]:
        return [a.astype(t).tobytes() for a, t in zip(self._arrays(), ("<i4", "<i4", "<i4", "<i4", "<i8"))]

    def _arrays(self):
        return self.order, self.points, self.low, self.high, self.sums

    @classmethod
    def read(cls, columns: Iterable[bytes], size: int, width: int) -> Chunk:
        blocks = -(-size // BLOCK)
        shapes = (PARTS, size), (PARTS, size, width), *[(PARTS, blocks, width)] * 3
        return cls(*(np.frombuffer(c, dtype=t).reshape(s).astype(np.int64)
                     for c, t, s in zip(columns, ("<i4", "<i4", "<i4", "<i4", "<i8"), shapes)))

    def totals(self, codebooks: np.ndarray) -> np.ndarray:
        """For each part and entry the sum and, at the end, the number of the points nearest to it."""
        size = self.points.shape[1]
        counts = np.minimum(BLOCK, size - np.arange(0, size, BLOCK))
        found = np.zeros((PARTS, codebooks.shape[1], codebooks.shape[2] + 1), dtype=np.int64)
        for part, entries in enumerate(codebooks):
            lists = short_lists(self.low[part], self.high[part], entries)
            whole = lists.sum(axis=1) == 1
            np.add.at(found[part], lists[whole].argmax(axis=1), np.column_stack([self.sums[part], counts])[whole])
            lists[whole] = False
            rest = np.repeat(~whole, BLOCK)[:size]
            code, _ = nearest(self.points[part], lists, entries)
            for j in range(len(entries)):
                mine = self.points[part][rest & (code == j)]
                found[part, j, :-1] += mine.sum(axis=0)
                found[part, j, -1] += len(mine)
        return found

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of the vectors in their own order, one part a column, and their summed squared distances."""
        codes = np.zeros((self.points.shape[1], PARTS), dtype=np.uint8)
        errors = np.zeros(len(codes), dtype=np.int64)
        for part, entries in enumerate(codebooks):
            code, distance = nearest(self.points[part], short_lists(self.low[part], self.high[part], entries), entries)
            codes[self.order[part], part] = code
            errors[self.order[part]] += distance
        return codes, errors


_CHUNK_COLUMNS = ["order", "points", "low", "high", "sums"]


def _chunks(vectors: DataFrame, width: int) -> DataFrame:
    """The vectors as stored chunks, with the ids and labels of each."""
    schema = StructType([StructField("ids", ArrayType(vectors.schema["vec_id"].dataType)),
                         StructField("labels", ArrayType(vectors.schema["label"].dataType)),
                         *(StructField(c, BinaryType()) for c in _CHUNK_COLUMNS)])
    arrow = to_arrow_schema(schema)
    rows = max(CHUNK_BYTES // (4 * width), 1)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                piece = batch.slice(start, rows)
                chunk = Chunk.of(scaled_matrix(piece.column("embedding"), width, SCALE, BOUND))
                yield record_batch(arrow, [piece.column("vec_id").to_pylist()], [piece.column("label").to_pylist()],
                                   *([c] for c in chunk.columns()))

    return saved(vectors.mapInArrow(build, schema))


def _read_chunks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, pa.Array, Chunk]]:
    for i in range(batch.num_rows):
        ids, labels = batch.column("ids")[i].values, batch.column("labels")[i].values
        yield ids, labels, Chunk.read((batch.column(c)[i].as_py() for c in _CHUNK_COLUMNS), len(ids), width // PARTS)


def learn_codebooks(chunks: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Entries by part, entry and position after ``rounds`` rounds from the vectors ``first``."""
    books = first.reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    width = first.shape[1]
    for _ in range(rounds):
        def add(batches: Iterable[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((PARTS, books.shape[1], books.shape[2] + 1), dtype=np.int64)
            for batch in batches:
                for _, _, chunk in _read_chunks(batch, width):
                    total += chunk.totals(books)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

        cells = chunks.mapInArrow(add, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
        total = cells.sort_values("cell")["total"].to_numpy().reshape(PARTS, books.shape[1], -1)
        counts = total[:, :, -1:]
        books = np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), books)
    return books


def encode_vectors(rows: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``error`` of every usable vector of ``rows``, and the entries behind the codes.

    ``code`` names the entry of each part in two hex digits, ``error`` is the squared distance from the vector to its entries.
    Learning starts from the vectors with the smallest ids.  Vectors that are null or hold null or non-finite entries are left out;
    repeated rows count and are coded each; a length that cannot be cut into equal parts is filled up with zeros; other columns are
    ignored.  An empty table gives no rows.
    """
    vectors = usable_vectors(rows, "vec_id", "label")
    width = -(-max(dimension(vectors), 1) // PARTS) * PARTS
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).select("embedding").toArrow()["embedding"]
    start = scaled_matrix(first.combine_chunks(), width, SCALE, BOUND)
    schema = StructType([rows.schema["vec_id"], rows.schema["label"], StructField("code", StringType()), StructField("error", LongType())])
    arrow = to_arrow_schema(schema)
    if not len(start):
        return rows.sparkSession.createDataFrame([], schema), start.reshape(PARTS, 0, width // PARTS)
    chunks = _chunks(vectors, width)
    books = learn_codebooks(chunks, start)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, chunk in _read_chunks(batch, width):
                codes, errors = chunk.codes(books)
                yield record_batch(arrow, ids, labels, [c.tobytes().hex() for c in codes], errors)

    return chunks.mapInArrow(encode, schema), books


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows that agree in ``group``, nulls together.

    The few groups with a large share of the rows are joined apart, so none of them gathers in one task.
    """
    rows = saved(rows.withColumn("_key", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))))
    totals = saved(rows.groupBy("_key").agg(F.sum(value).alias(total), F.count("*").alias("_rows")))
    least = HOT_SHARE * (totals.agg(F.sum("_rows")).first()[0] or 0)
    hot = [r[0] for r in totals.where(F.col("_rows") > least).select("_key").collect()]
    return join_hot_split(rows, totals.drop("_rows"), "_key", keys=hot).drop("_key")


def vector_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every stored embedding, the error of its label and a digest of the learned entries."""
    coded, books = encode_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
