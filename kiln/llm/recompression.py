"""Removal of long passages that an earlier document has too, by recompression.

To find repeats without comparing documents, every text is parsed so that equal passages are parsed alike.  The parse
starts from words.  It first names runs of one word, then in several rounds names pairs: symbols fall into two classes by their
name, and a symbol of the first class joins a following one of the second.  Names are digests of what they stand for, so
all tasks give the same run or pair the same name without asking each other.

How a stretch is parsed depends only on the words near it, and each symbol keeps track of how far that reaches (its
context).  A window of ``window`` words contains whole contexts, and with them the same symbols wherever it stands.
The one with the smallest digest represents the window.  So:

1. representatives are exchanged, each with its document.  Those met in a single document rule out most windows;
2. only windows with a shared representative exchange the digest of all their words, which verifies the repeat.  A window
   is repeated if a document with a smaller id has it;
3. each document drops the words of its repeated windows.

Windows without a whole context (long runs of few words) represent themselves, so no repeat is lost.

Size and skew: what a batch of documents already knows is settled there.  A passage that a third of all documents
share sends at most two rows for each batch, not one for each document.

A null text has no words.  A null id counts as larger than all others.  Rows with equal ids do not remove each other's text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from kiln.llm.batches import raw_texts, record_batch, slices
from kiln.llm.digests import Runs, mix, word_digests
from kiln.sources.tables import read_table

WINDOW = 50
ROUNDS = 5
#: Text whose repeats are settled together before anything is exchanged.
BATCH_BYTES = 4 << 20

_ROWS = "key bigint, tag int, owner bigint, known boolean"
_LAST = np.iinfo(np.int64).max


def parse(words: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Contexts [low, high) of the symbols that the words of all texts are parsed into, in order.

    A context that would reach beyond its text ends one word outside, so no window contains it."""
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    outside_low, outside_high = first - 1, first + counts + 1
    low = np.arange(len(words))
    high = low + 1

    def neighbours(text, low, high):
        """For each symbol, how far the context of the symbol before and after it reaches."""
        edge = text[1:] != text[:-1]
        before, after = np.r_[-1, low[:-1]], np.r_[high[1:], -1]
        starts, ends = np.r_[True, edge], np.r_[edge, True]
        before[starts] = outside_low[text[starts]]
        after[ends] = outside_high[text[ends]]
        return before, after

    if not len(words):
        return low, high
    change = np.r_[True, (words[1:] != words[:-1]) | (text[1:] != text[:-1])]
    start = np.flatnonzero(change)
    length = np.diff(np.r_[start, len(words)])
    before, after = neighbours(text, low, high)
    low, high = before[start], after[start + length - 1]
    name = np.where(length > 1, mix(words[start] + length.astype(np.uint64), 1), words[start])
    text = text[start]
    for number in range(rounds):
        second = (mix(name, 2 + number) & np.uint64(1)).astype(bool)
        joins = np.r_[~second[:-1] & second[1:] & (text[1:] == text[:-1]), False]
        joined = np.r_[False, joins[:-1]]
        before, after = neighbours(text, low, high)
        # A lone symbol is lone because of the neighbour it might have joined.
        new_low = np.where(second, before, low)
        new_high = np.where(second, high, after)
        at = np.flatnonzero(joins)
        new_low[at], new_high[at] = low[at], high[at + 1]
        name = name.copy()
        name[at] = mix(name[at] * np.uint64(3) + name[at + 1], 1)
        keep = ~joined
        name, text, low, high = name[keep], text[keep], new_low[keep], new_high[keep]
    return low, high


def windows(words: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the number of its text."""
    number = np.maximum(counts - window + 1, 0)
    text = np.repeat(np.arange(len(counts)), number)
    skipped = (np.cumsum(counts) - counts) - (np.cumsum(number) - number)
    return np.arange(len(text)) + skipped[text], text


def representatives(words: np.ndarray, counts: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    """For every window the smallest digest of a symbol's context within it, or else its own digest."""
    runs = Runs(words)
    low, high = parse(words, counts)
    inside = (high - low <= window) & (low >= 0) & (high <= len(words))
    low, high = low[inside], high[inside]
    begin = np.searchsorted(low, start)
    end = np.searchsorted(high, start + window, side="right")
    found = runs.digest(start, start + window)
    has = np.flatnonzero(end > begin)
    begin, end = begin[has], end[has]
    if len(has):
        size = end - begin
        least, best, step = runs.digest(low, high), np.empty(len(has), dtype=np.uint64), 1
        while step <= size.max():  # least[i]: the smallest of ``step`` digests from i
            now = np.flatnonzero((size >= step) & (size < 2 * step))
            best[now] = np.minimum(least[begin[now]], least[end[now] - step])
            least = np.r_[np.minimum(least[:-step], least[step:]), least[-step:]] if len(least) > step else least
            step *= 2
        found[has] = best
    return found


def _owners(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("owner").to_numpy(zero_copy_only=False)


def _settled(key: np.ndarray, tag: np.ndarray, owner: np.ndarray, only_later: bool) -> pa.RecordBatch:
    """Distinct rows, with ``known`` where this batch alone shows the key to be shared.

    Known rows get a key of their own, which spreads them evenly."""
    order = np.lexsort((owner, key))
    key, tag, owner = key[order], tag[order], owner[order]
    new = np.r_[True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])][:len(key)]
    key, tag, owner = key[new], tag[new], owner[new]
    edge = np.r_[True, key[1:] != key[:-1], True]
    known = ~edge[:-1] if only_later else ~edge[:-1] & ~edge[1:]
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(tag), pa.array(owner), pa.array(known)],
        names=["key", "tag", "owner", "known"])


def _tags(digests: np.ndarray) -> np.ndarray:
    """32 more bits, for digests that decide by themselves."""
    return (mix(digests, 9) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _shared(rows: DataFrame, condition: str) -> DataFrame:
    """``owner`` and its ``keys`` that meet ``condition`` on ``owner``, ``low`` and ``high``, the key's first and last owner."""
    group = Window.partitionBy(F.when(F.col("known"), F.xxhash64("key", "owner")).otherwise(F.col("key")), "known", "tag")
    met = (rows.withColumns({"low": F.min("owner").over(group), "high": F.max("owner").over(group)})
           .where(f"known or {condition}"))
    return met.groupBy("owner").agg(F.collect_list("key").alias("keys"))


def _in_set(values: np.ndarray, text: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Whether each value is among the ``keys`` of its text's row."""
    lists = batch.column("keys")
    members = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    sizes = np.array([0 if s is None else s for s in lists.value_lengths().to_pylist()], dtype=np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)
    return np.isin(values ^ mix(text.astype(np.uint64), 7), members ^ mix(row, 7))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space, as UTF-8."""
    owned = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("owner"))

    def represent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BATCH_BYTES):
            words, counts = word_digests(raw_texts(batch))
            start, text = windows(words, counts, window)
            key = representatives(words, counts, start, window)
            new = np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])][:len(key)]
            yield _settled(key[new], np.zeros(new.sum(), dtype=np.int32), _owners(batch)[text[new]], only_later=False)

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BATCH_BYTES):
            words, counts = word_digests(raw_texts(batch))
            start, text = windows(words, counts, window)
            shared = _in_set(representatives(words, counts, start, window), text, batch)
            key = Runs(words).digest(start[shared], start[shared] + window)
            yield _settled(key, _tags(Runs(mix(words, 5)).digest(start[shared], start[shared] + window)),
                           _owners(batch)[text[shared]], only_later=True)

    schema = StructType([docs.schema["doc_id"], StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept", BinaryType())])
    arrow = to_arrow_schema(schema)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            documents = raw_texts(batch)
            words, counts = word_digests(documents)
            start, text = windows(words, counts, window)
            start = start[_in_set(Runs(words).digest(start, start + window), text, batch)]
            depth = np.zeros(len(words) + 1, dtype=np.int64)
            depth[start] += 1
            depth[start + window] -= 1
            gone = np.cumsum(depth[:-1]) > 0
            first = np.cumsum(counts) - counts
            removed, kept = [], []
            for document, a, n in zip(documents, first.tolist(), counts.tolist()):
                own = gone[a:a + n]
                removed.append(int(own.sum()))
                parts = document.split()
                kept.append(b" ".join(parts if not removed[-1] else [parts[i] for i in np.flatnonzero(~own)]))
            yield record_batch(arrow, batch.column("doc_id"), counts, removed, kept)

    candidates = _shared(owned.mapInArrow(represent, _ROWS), "low < high")
    repeated = _shared(owned.join(candidates, "owner").select("doc_id", "text", "owner", "keys").mapInArrow(verify, _ROWS),
                       "low < owner")
    return owned.join(repeated, "owner", "left").select("doc_id", "text", "keys").mapInArrow(remove, schema)


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every stored document, how many of them repeat an earlier document, and a digest of the rest."""
    found = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
