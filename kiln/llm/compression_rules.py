"""Quality rules: word statistics and compression bands.

Text that repeats itself compresses far better than prose, and encoded data or noise far worse.
Short texts compress badly whatever they say, so the accepted band of compressed to original size
depends on the length.  The ratio is taken over the whole text and over chunks of a fixed size;
the chunks catch a long text that is mostly filler although its whole ratio looks ordinary.

A document is rejected when

* it has fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT`` percent of its words lie in
  five-word windows that the text holds twice or more, or
* its whole ratio lies outside the band for its length, or
* more than half of its full chunks lie outside the band for chunks.

How well good text compresses depends on language and subject as well, so the lower limits can be learned from labelled documents
(``learn_limits``): in each range of lengths they leave out the best compressed half percent of the good texts.  Where good texts
are too few, the wide limits below stay.

Each text is judged by itself, so judging is one pass without a shuffle.  A null or empty text has
no words and is rejected; repeated rows are judged alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from kiln.llm.batches import raw_texts, record_batch, slices
from kiln.llm.labelled import held_out
from kiln.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
CHUNK_BYTES = 2048
ZSTD_LEVEL = 3

#: Accepted compressed / original size, by the text's length in bytes: (length below, lowest, highest).
#: Prose lies near 0.7 at 200 bytes, 0.5 at 2 KB and 0.4 at 20 KB; base64 text stays above 0.75.
WHOLE_BANDS = (
    (128, 0.0, 9.0),
    (512, 0.30, 1.0),
    (2048, 0.28, 0.85),
    (16384, 0.22, 0.72),
    (float("inf"), 0.18, 0.68),
)
CHUNK_BAND = (0.25, 0.74)

#: Learning: share of good texts below a learned limit, good texts a range of lengths needs, precision of ratios.
GOOD_BELOW = 0.005
LEAST_TEXTS = 100
RATIO_STEP = 1e-5

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Limits:
    """Accepted ratios of whole texts by length, as in ``WHOLE_BANDS``, and of chunks."""
    whole: tuple[tuple[float, float, float], ...] = WHOLE_BANDS
    chunk: tuple[float, float] = CHUNK_BAND

    def of(self, n_bytes: float) -> tuple[float, float]:
        return next((low, high) for below, low, high in self.whole if n_bytes < below)


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found at least twice in the list."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for k in range(window):
        key = (key ^ (key >> np.uint64(29))) * _MULTIPLIER + ids[k:k + n]
    order = np.argsort(key)
    equal = key[order[1:]] == key[order[:-1]]
    if not equal.any():
        return 0
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def compression_ratios(text: bytes, compressor: zstandard.ZstdCompressor, chunk_bytes: int = CHUNK_BYTES,
                       band: tuple[float, float] = CHUNK_BAND) -> tuple[float, float]:
    """Compressed share of the whole text, and the share of full chunks outside ``band``."""
    if not text:
        return 0.0, 0.0
    whole = len(compressor.compress(text)) / len(text)
    full = range(0, len(text) - chunk_bytes + 1, chunk_bytes)
    low, high = band
    odd = sum(not low <= len(compressor.compress(text[i:i + chunk_bytes])) / chunk_bytes <= high for i in full)
    return whole, odd / max(len(full), 1)


def in_bands(n_bytes: int, whole: float, odd_chunks: float, limits: Limits = Limits()) -> bool:
    low, high = limits.of(n_bytes)
    return low <= whole <= high and odd_chunks <= 0.5


def learn_limits(docs: DataFrame, labels: DataFrame) -> Limits:
    """Limits from all texts labelled good in ``labels`` (``doc_id``, ``quality``) outside the held-out fifth.

    Texts are measured where they lie, and only their ratios are joined with the labels.  Ranges of lengths are half powers of two.
    Ratios count in steps of ``RATIO_STEP``, rounded down, so a range has a bounded number of them; one figure of each range reaches the driver."""
    schema = StructType([docs.schema["doc_id"], StructField("range", LongType()), StructField("step", LongType())])
    arrow = to_arrow_schema(schema)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=ZSTD_LEVEL).compress
        for batch in slices(batches):
            batch = batch.filter(pc.greater(pc.binary_length(batch.column("text")), 0))
            texts = raw_texts(batch)
            yield record_batch(arrow, batch.column("doc_id"), [int(2 * math.log2(len(t))) for t in texts],
                               [int(len(compress(t)) / len(t) / RATIO_STEP) for t in texts])

    good = labels.where((F.col("quality") == 1) & ~held_out("doc_id")).select("doc_id")
    counts = (docs.where(~held_out("doc_id")).select("doc_id", "text").mapInArrow(measure, schema)
              .join(good, "doc_id", "left_semi").groupBy("range", "step").count())
    lowest = {r["range"]: r.low * RATIO_STEP for r in counts.groupBy("range")
              .agg(F.percentile("step", F.lit(GOOD_BELOW), F.col("count")).alias("low"), F.sum("count").alias("n")).where(F.col("n") >= LEAST_TEXTS).collect()}
    usual, learned = Limits(), []
    for k in range(2 * 40):
        low, high = usual.of(2 ** (k / 2))
        learned.append((2 ** ((k + 1) / 2), max(lowest.get(k, low), low), high))
    learned.append(WHOLE_BANDS[-1])
    low, high = CHUNK_BAND
    return Limits(tuple(learned), (max(lowest.get(int(2 * math.log2(CHUNK_BYTES)), low), low), high))


def _measure(batch: pa.RecordBatch, compressor: zstandard.ZstdCompressor, limits: Limits = Limits()) -> list[tuple]:
    rows = []
    points = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
    for text, length in zip(raw_texts(batch), points):
        words = text.split()  # bytes split at exactly the six ASCII white-space characters
        n = len(words)
        repeat = repeated_words(words)
        failed = n < MIN_WORDS or 100 * repeat > MAX_REPEAT_PERCENT * n
        whole, odd = compression_ratios(text, compressor, band=limits.chunk)
        spaces = len(text) - len(text.translate(None, SPACE))
        rows.append((n, length - spaces, len(text) - len(text.translate(None, SYMBOLS)), duplicate_lines(text),
                     repeat, failed, not failed and in_bands(len(text), whole, odd, limits), whole, odd))
    return rows


def judge_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per document: ``doc_id``, the word statistics, ``base_failed`` (by the word rules
    alone), ``kept`` (the whole verdict), ``ratio`` and ``odd_chunks`` (the compression figures)."""
    schema = StructType([docs.schema["doc_id"], *(StructField(c, LongType()) for c in _COUNTS),
                         StructField("base_failed", BooleanType()), StructField("kept", BooleanType()),
                         StructField("ratio", DoubleType()), StructField("odd_chunks", DoubleType())])
    arrow = to_arrow_schema(schema)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
        for batch in slices(batches):
            yield record_batch(arrow, batch.column("doc_id"), *map(list, zip(*_measure(batch, compressor, limits))))

    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs``, all their columns unchanged, that pass the rules."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
        for batch in slices(batches):
            yield batch.filter(pa.array([row[6] for row in _measure(batch, compressor, limits)]))

    return docs.mapInArrow(keep, docs.schema)


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and verdict of the quality rules for every stored document, with limits learned from the stored labels."""
    docs = read_table(spark, data_dir, "documents")
    return judge_documents(docs, learn_limits(docs, read_table(spark, data_dir, "labels")))
