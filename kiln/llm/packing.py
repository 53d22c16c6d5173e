"""Pack documents into training sequences with little padding.

A document's ids are cut at multiples of the window length, which leaves one tail shorter than a window.  Which tails
share a window is planned on the histogram of tail lengths, never on the tails themselves:

1. enumerate the shallow combinations, two or three lengths that fill a window exactly;
2. solve how often to repeat each, as a non-negative least-squares fit of the histogram;
3. round the repeats, the most used combinations first, as far as tails are left;
4. pack what remains greedily, the longest first.  A tail over half a window that nothing can complete is cut at the half,
   and the halves fill windows of their own.

The plan has at most a few thousand entries however many documents there are.  Each tail then finds its place by its rank
among the tails of its length.  Ranks are counted in salted groups, so a length that a third of all documents share is
spread over all tasks.

Null and empty texts are documents of one end id.  Rows that share a ``doc_id`` are packed as separate documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from kiln.llm.batches import record_batch, slices
from kiln.llm.storage import saved
from kiln.llm.tokens import shared_encoder, tokenizer_path
from kiln.sources.tables import read_table

WINDOW = 1024
END_ID = 0
#: Combinations of three lengths have one that is a multiple of this, which keeps them few.
STEP = 32
#: Ids of padding in a window that the greedy step accepts before it cuts a long tail instead.
SPARE = 8

_PIECE = ("start", "length", "ids_crc32", "doc_tokens")


def combinations(window: int = WINDOW, step: int = STEP) -> np.ndarray:
    """Rows of three lengths (0: none) that add up to ``window``."""
    a = np.arange(1, window // 2 + 1)
    pairs = np.stack([a, window - a, np.zeros_like(a)], axis=1)
    first = np.arange(step, window, step)
    x, y = np.meshgrid(first, np.arange(1, window), indexing="ij")
    triples = np.stack([x, y, window - x - y], axis=-1).reshape(-1, 3)
    triples = triples[triples[:, 2] >= triples[:, 1]]
    return np.unique(np.sort(np.concatenate([pairs, triples]), axis=1), axis=0)


def repeats(histogram: np.ndarray, combos: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeats of the combinations whose lengths come closest to the histogram, by multiplicative
    updates, which keep every repeat at or above zero."""
    wanted = histogram.astype(float)
    wanted[0] = 0.0
    target = wanted[combos].sum(axis=1)
    found = target / max(len(combos), 1)
    for _ in range(rounds):
        made = np.bincount(combos.ravel(), weights=np.repeat(found, 3), minlength=len(wanted))
        made[0] = 0.0
        found = found * target / np.maximum(made[combos].sum(axis=1), 1e-9)
    return found


@dataclass
class Plan:
    """``slots``: (length, first rank, tails, first sequence, offset).  ``cuts``: (length, first rank, first half, first
    rank of the rests among the tails of that length)."""

    window: int = WINDOW
    slots: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    cuts: list[tuple[int, int, int, int]] = field(default_factory=list)
    sequences: int = 0


def plan_windows(histogram: np.ndarray, window: int = WINDOW) -> Plan:
    """Places for all pieces, counted by length in ``histogram`` (index 0 to ``window``)."""
    plan = Plan(window)
    left = histogram.astype(np.int64).tolist()
    rank = [0] * (window + 1)
    total = list(left)

    def take(lengths: list[int], times: int) -> None:
        offset = 0
        for n in lengths:
            plan.slots.append((n, rank[n], times, plan.sequences, offset))
            rank[n] += times
            left[n] -= times
            offset += n
        plan.sequences += times

    if left[window]:
        take([window], left[window])
    combos = combinations(window)
    found = repeats(np.array(left), combos)
    for i in np.argsort(-found, kind="stable").tolist():
        if found[i] < 0.5:
            break
        lengths = [n for n in combos[i].tolist() if n]
        times = min(int(found[i] + 0.5), *(left[n] // lengths.count(n) for n in lengths))
        if times > 0:
            take(lengths, times)
    halves = 0
    for longest in range(window - 1, 0, -1):
        while left[longest]:
            lengths, room = [longest], window - longest
            n = min(room, longest)
            while room and n:
                if left[n] > lengths.count(n):
                    lengths.append(n)
                    room -= n
                    n = min(room, n)
                else:
                    n -= 1
            if room > SPARE and 2 * longest > window:
                rest, times = longest - window // 2, left[longest]
                plan.cuts.append((longest, rank[longest], halves, total[rest]))
                halves += times
                left[rest] += times
                total[rest] += times
                left[longest] = 0
            else:
                take(lengths, min(left[n] // lengths.count(n) for n in lengths))
    if halves:  # two to a window; a last one alone is as long as a power of two and needs no padding
        plan.slots.append((-1, 0, halves, plan.sequences, 0))
        plan.sequences += (halves + 1) // 2
    return plan


class _Places:
    """Looks up many pieces' places at once."""

    def __init__(self, plan: Plan):
        self._half = plan.window // 2
        self._halves = next((s[3] for s in plan.slots if s[0] < 0), 0)
        self._slots = np.array(sorted(s for s in plan.slots if s[0] > 0), dtype=np.int64).reshape(-1, 5)
        self._keys = (self._slots[:, 0] << 48) + self._slots[:, 1]
        self._cuts = np.zeros((plan.window + 1, 3), dtype=np.int64)
        self._cuts[:, 0] = np.iinfo(np.int64).max
        for length, *where in plan.cuts:
            self._cuts[length] = where

    def whole(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = self._slots[np.searchsorted(self._keys, (length << 48) + rank, side="right") - 1]
        return slot[:, 3] + rank - slot[:, 1], slot[:, 4]

    def is_cut(self, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return rank >= self._cuts[length, 0]

    def first_half(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = rank - self._cuts[length, 0] + self._cuts[length, 1]
        return self._halves + at // 2, at % 2 * self._half

    def rest(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.whole(length - self._half, rank - self._cuts[length, 0] + self._cuts[length, 2])


def cut_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``window`` ids: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, and for pieces over half
    a window the checksums ``first_crc32`` and ``rest_crc32`` of its first half window and of the rest."""
    with open(tokenizer or tokenizer_path(), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = StructType([docs.schema["doc_id"], *(StructField(c, LongType()) for c in (*_PIECE, "first_crc32", "rest_crc32"))])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, half = shared_encoder(definition.value), np.array([end_id], dtype="<u4").tobytes(), 2 * window
        for batch in slices(batches, limit=8 << 20):
            rows, owner = [], []
            for i, ids in enumerate(encoder.encode(batch.column("text"))):
                ids += end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at:at + 4 * window]
                    first = zlib.crc32(piece[:half])
                    rows.append((at // 4, len(piece) // 4, zlib.crc32(piece[half:], first), len(ids) // 4,
                                 first, zlib.crc32(piece[half:])))
                    owner.append(i)
            yield record_batch(arrow, batch.column("doc_id").take(pa.array(owner)), *map(list, zip(*rows)))

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with their ``rank`` among those of their length, from 0."""
    salts = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(salts)))
    before = (salted.groupBy("length", "salt").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count"))
              .drop("count"))
    own = Window.partitionBy("length", "salt").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    return (salted.withColumn("own", F.row_number().over(own) - 1).join(before, ["length", "salt"])
            .withColumn("rank", F.col("before") + F.col("own")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence."""
    pieces = saved(cut_documents(docs, tokenizer, window, end_id))
    histogram = np.zeros(window + 1, dtype=np.int64)
    for r in pieces.groupBy("length").count().collect():  # a row for each length
        histogram[r["length"]] = r["count"]
    places = _Places(plan_windows(histogram, window))
    schema = StructType([docs.schema["doc_id"], *(StructField(c, LongType()) for c in (*_PIECE, "sequence_id", "offset"))])
    arrow = to_arrow_schema(schema)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = window // 2
        for batch in batches:
            start, length, crc, tokens, first, rest, rank = (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
            cut = places.is_cut(length, rank)
            for chosen, where, columns in (
                    (~cut, places.whole, (start, length, crc)),
                    (cut, places.first_half, (start, np.full_like(length, half), first)),
                    (cut, places.rest, (start + half, length - half, rest))):
                if chosen.any():
                    yield record_batch(arrow, batch.column(0).filter(pa.array(chosen)), *(c[chosen] for c in columns),
                                       tokens[chosen], *where(length[chosen], rank[chosen]))

    return (_ranked(pieces).select("doc_id", *_PIECE, "first_crc32", "rest_crc32", F.col("rank").cast("long"))
            .mapInArrow(place, schema))


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every stored document in sequences of 1024 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"))
