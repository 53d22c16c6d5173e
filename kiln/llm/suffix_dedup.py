"""Removal of long byte strings that occur more than once, by sorting suffixes.

A suffix array of a whole corpus is many times its size.  But every string of ``length`` bytes holds a landmark: the
position whose next ``GRAM`` bytes have the smallest digest in it.  Equal strings have their landmark at the same place.  So
only suffixes that begin at landmarks are sorted, about one for 170 bytes, and of those only the ones whose gram occurs
again:

1. count the grams at all landmarks;
2. send each landmark with a repeated gram, and the bytes around it, to the task for that gram;
3. order the suffixes there, deep-shallow: multikey quicksort down to a shallow depth, then a blind trie for every group whose
   common prefix reaches deeper.  The suffixes' common prefixes and those of the text before them (read backwards) show how far each
   landmark's surroundings repeat;
4. remove the bytes found.

Size and skew: surroundings that a batch holds several times are sent once.  A gram with over ``LARGEST_GROUP`` surroundings is
never gathered: there every string of ``length`` bytes sends its digest instead, and digests are only counted.

Texts are UTF-8 bytes and null is an empty text.  Strings never cross texts.  Each row is a text of its own, also where ids or whole
rows repeat.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from kiln.llm.batches import raw_texts, record_batch, slices
from kiln.llm.digests import BYTES, Runs, mix
from kiln.llm.storage import saved
from kiln.sources.tables import read_table

LENGTH = 400
GRAM = 64
SHALLOW = 128
LARGEST_GROUP = 5_000
BATCH_BYTES = 1 << 19

_MOST = np.uint64(0xFFFFFFFFFFFFFFFF)
_SENT = "key bigint, text_key binary, at bigint, until bigint, known boolean, before binary, after binary"


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low = 0
    while n - low > 1:
        middle = (low + n) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            n = middle
    return low


def blind_trie(strings: list[bytes], members: list[int]) -> list[tuple[int, int]]:
    """Members in lexicographic order, each with the length of its common prefix with the one before (the first: 0).

    Inner nodes hold only the depth at which their branches part.  A new string follows the branches without looking at the skipped
    bytes; one comparison with the leaf it arrives at then shows where it belongs."""
    root: list = [None, [members[0]]]  # [depth, branches by byte] or [None, equal members]
    for m in members[1:]:
        text, node = strings[m], root
        while node[0] is not None:
            byte = text[node[0]] if node[0] < len(text) else -1
            node = node[1].get(byte) or next(iter(node[1].values()))
        other = strings[node[1][0]]
        depth = common_prefix(text, other)
        if depth == len(text) == len(other):
            node[1].append(m)
            continue
        node = root
        while node[0] is not None and node[0] < depth:
            node = node[1][text[node[0]]]
        byte = text[depth] if depth < len(text) else -1
        if node[0] == depth:
            node[1][byte] = [None, [m]]
        else:
            node[:] = [depth, {other[depth] if depth < len(other) else -1: node[:], byte: [None, [m]]}]
    found, waiting = [], [(root, 0)]
    while waiting:
        node, shared = waiting.pop()
        if node[0] is None:
            found += [(m, shared if i == 0 else len(strings[m])) for i, m in enumerate(node[1])]
        else:
            branches = [node[1][b] for b in sorted(node[1])]
            waiting += [(b, node[0]) for b in reversed(branches[1:])] + [(branches[0], shared)]
    return found


def deep_shallow_sort(strings: list[bytes], shallow: int = SHALLOW) -> list[tuple[int, int]]:
    """Indexes of the strings in lexicographic order, each with its common prefix with the one before."""
    found: list[tuple[int, int]] = []
    waiting = [(list(range(len(strings))), 0)]
    while waiting:
        members, depth = waiting.pop()
        if len(members) == 1 or depth >= shallow:
            group = blind_trie(strings, members)
            first = group[0][0]
            found.append((first, common_prefix(strings[found[-1][0]], strings[first]) if found else 0))
            found += group[1:]
            continue
        pivot = strings[members[len(members) // 2]][depth:depth + 8]  # eight bytes a step
        less, equal, more = [], [], []
        for m in members:
            part = strings[m][depth:depth + 8]
            (equal if part == pivot else less if part < pivot else more).append(m)
        waiting += [(g, d) for g, d in ((more, depth), (equal, depth + 8 if len(pivot) == 8 else shallow), (less, depth)) if g]
    return found


def repeated_surroundings(before: list[bytes], after: list[bytes], length: int = LENGTH) -> list[tuple[int, int]]:
    """For each landmark, how many bytes before and after it lie in strings of ``length`` bytes that another of the
    landmarks has around it too.  ``before`` is read backwards.

    Neighbours in suffix order are joined from the longest common prefix down.  Within a joined set, the best match before the landmark
    is a neighbour in the order of ``before``; only the smaller set's members and their new neighbours can gain."""
    best = [(0, 0)] * len(after)

    def match(i: int, j: int, right: int) -> None:
        left = common_prefix(before[i], before[j])
        if left + right >= length:
            for k in (i, j):
                best[k] = max(best[k][0], left), max(best[k][1], right)

    if len(after) == 2:
        match(0, 1, common_prefix(*after))
        return best
    order = deep_shallow_sort(after)
    sets = [[(before[m], m)] for m, _ in order]
    parent = list(range(len(order)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in sorted(range(1, len(order)), key=lambda i: -order[i][1]):
        right = order[i][1]
        a, b = find(i - 1), find(i)
        if len(sets[a]) < len(sets[b]):
            a, b = b, a
        for item in sets[b]:
            at = bisect_left(sets[a], item)
            for near in sets[a][max(at - 1, 0):at + 1]:
                match(item[1], near[1], right)
        for item in sets[b]:
            insort(sets[a], item)
        sets[b], parent[b] = [], a
    return best


class _Landmarks:
    """Landmarks of all texts of a batch.  ``window_key`` is the gram digest of the landmark of the string that begins at each
    byte (0: no whole string); ``at``, ``key`` and ``text`` are the landmarks' places, digests and texts."""

    def __init__(self, texts: list[bytes], length: int):
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.data = b"".join(texts)
        self.end = np.cumsum(sizes)
        self.first = self.end - sizes
        self.runs = Runs(BYTES[np.frombuffer(self.data, dtype=np.uint8)])
        n = len(self.data)
        gram = np.full(n, _MOST)
        if n >= GRAM:
            gram[:n - GRAM + 1] = self.runs.every(GRAM) | np.uint64(1)
        span = length - GRAM + 1
        self.window_key = _extreme(gram, span, np.minimum, _MOST)
        for a, b in zip(np.maximum(self.end - length + 1, self.first).tolist(), self.end.tolist()):
            self.window_key[a:b] = 0
        reach = _extreme(self.window_key[::-1], span, np.maximum, np.uint64(0))[::-1]
        self.at = np.flatnonzero((reach == gram) & (reach != 0))
        self.key = gram[self.at]
        self.text = np.searchsorted(self.end, self.at, side="right")
        self.begin = np.maximum(self.at - (length - GRAM), self.first[self.text])
        self.until = np.minimum(self.at + length, self.end[self.text])
        self.around = self.runs.digest(self.begin, self.until) ^ mix((self.at - self.begin).astype(np.uint64), 3)


def _extreme(values: np.ndarray, span: int, choose: np.ufunc, fill: np.uint64) -> np.ndarray:
    """The smallest or largest of the ``span`` values from each position on, by running extremes of blocks."""
    n = len(values)
    blocks = -(-(n + span) // span)
    padded = np.full(blocks * span, fill, dtype=np.uint64)
    padded[:n] = values
    rows = padded.reshape(blocks, span)
    ahead = choose.accumulate(rows, axis=1).ravel()
    back = choose.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return choose(back[:n], ahead[span - 1:span - 1 + n])


def _members(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted values of a column of lists, each mixed with its row's number; with the mixing numbers."""
    lists = batch.column(column)
    sizes = np.array([s or 0 for s in lists.value_lengths().to_pylist()], dtype=np.int64)
    salt = mix(np.arange(len(sizes), dtype=np.uint64), 7)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return values ^ np.repeat(salt, sizes), salt


def _unions(begin: np.ndarray, end: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(begin, end, text) of overlapping stretches, given in order, joined within each text."""
    if len(begin):
        starts = np.flatnonzero(np.r_[True, (begin[1:] > np.maximum.accumulate(end)[:-1]) | (text[1:] != text[:-1])])
        yield from zip(begin[starts].tolist(), np.maximum.reduceat(end, starts).tolist(), text[starts].tolist())


def _send(batch: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """Rows for step 3: surroundings of landmarks, and digests of strings whose landmark has a crowded gram.

    Of what the batch holds several times one is sent, and all are known to repeat; known rows get a key of their own."""
    marks = _Landmarks(raw_texts(batch), length)
    owners, first = batch.column("text_key").to_pylist(), marks.first.tolist()

    def known(begin: np.ndarray, end: np.ndarray, text: np.ndarray) -> Iterator[tuple]:
        found = list(_unions(begin, end, text))
        keys = mix(np.array([f[0] for f in found], dtype=np.uint64), 11).view(np.int64).tolist()
        for key, (a, b, t) in zip(keys, found):
            yield key, owners[t], a - first[t], b - first[t], True, None, None

    shared, salt = _members(batch, "grams")
    chosen = np.isin(marks.key ^ salt[marks.text], shared)
    at, key, text, begin, end = (c[chosen] for c in (marks.at, marks.key.view(np.int64), marks.text, marks.begin, marks.until))
    _, one, which, times = np.unique(marks.around[chosen], return_index=True, return_inverse=True, return_counts=True)
    again = (times[which] > 1) & (end - begin >= length)
    yield from known(begin[again], end[again], text[again])
    for k, t, p, a, b in zip(*(c[one].tolist() for c in (key, text, at, begin, end))):
        yield k, owners[t], p - first[t], 0, False, marks.data[a:p][::-1], marks.data[p:b]
    crowded, salt = _members(batch, "crowded")
    if len(crowded):
        start = np.flatnonzero(marks.window_key)
        text = np.searchsorted(marks.end, start, side="right")
        chosen = np.isin(marks.window_key[start] ^ salt[text], crowded)
        start, text = start[chosen], text[chosen]
        digest, one, which, times = np.unique(marks.runs.digest(start, start + length), return_index=True,
                                              return_inverse=True, return_counts=True)
        again = times[which] > 1
        yield from known(start[again], start[again] + length, text[again])
        for k, t, p in zip(digest.view(np.int64).tolist(), text[one].tolist(), start[one].tolist()):
            yield k, owners[t], p - first[t], p - first[t] + length, False, None, None


def _compare(rows: Iterable[tuple], length: int) -> Iterator[tuple]:
    """(text_key, begin, end) of repeated bytes, from the rows of step 2 in order of their keys."""
    last, group, lone = None, [], None

    def around() -> Iterator[tuple]:
        if len(group) > 1:
            found = repeated_surroundings([g[5] for g in group], [g[6] for g in group], length)
            for (_, owner, at, *_), (left, right) in zip(group, found):
                if right:
                    yield owner, at - left, at + right

    for row in rows:
        if row[0] != last:
            yield from around()
            last, group, lone = row[0], [], None
        if row[5] is not None:
            group.append(row)
        elif row[4]:
            yield row[1:4]
            if lone:
                yield lone
            lone = ()
        elif lone is None:
            lone = row[1:4]  # a digest met once so far
        else:
            yield row[1:4]
            if lone:
                yield lone
            lone = ()
    yield from around()


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield record_batch(schema, *map(list, zip(*waiting)))
            waiting = []
    if waiting:
        yield record_batch(schema, *map(list, zip(*waiting)))


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, the bytes left."""
    # Rows alike in id and text share a key: what repeats in one repeats in the other.
    digest = F.unhex(F.md5(F.concat_ws("|", F.col("doc_id").cast("string"), F.lit(":"), "text")))
    # Never null: so both joins below shuffle the same rows, and Spark shuffles the texts once.
    keyed = docs.select("doc_id", "text", F.coalesce(digest, F.lit(b"")).alias("text_key"))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BATCH_BYTES):
            marks = _Landmarks(raw_texts(batch), length)
            salt = mix(marks.text.astype(np.uint64), 7)
            _, one, which, times = np.unique(marks.key ^ salt, return_index=True, return_inverse=True, return_counts=True)
            _, different = np.unique(marks.around ^ salt, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks.key[one].view(np.int64)), batch.column("text_key").take(pa.array(marks.text[one])),
                 pa.array(times), pa.array(np.bincount(which[different], minlength=len(one)))],
                names=["key", "text_key", "times", "different"])

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BATCH_BYTES):
            yield from _in_batches(_send(batch, length), sent_schema)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        yield from _in_batches(_compare(rows, length), found_schema)

    schema = StructType([docs.schema["doc_id"], *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                         StructField("kept", BinaryType())])
    arrow = to_arrow_schema(schema)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(raw_texts(batch), batch.column("spans").to_pylist()):
                kept, done, removed, count = [], 0, 0, 0
                for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                    if begin > done or not count:
                        kept.append(text[done:begin])
                        count += 1
                        done = begin
                    removed += max(end - done, 0)
                    done = max(done, end)
                rows.append((len(text), removed, count, b"".join([*kept, text[done:]])))
            yield record_batch(arrow, batch.column("doc_id"), *map(list, zip(*rows)))

    sent_schema = to_arrow_schema(StructType.fromDDL(_SENT))
    found_schema = to_arrow_schema(StructType.fromDDL("text_key binary, begin bigint, end bigint"))
    marks = saved(keyed.mapInArrow(mark, "key bigint, text_key binary, times bigint, different bigint"))
    repeated = marks.groupBy("key").agg(F.sum("times").alias("total"), F.sum("different").alias("surroundings")).where("total > 1")
    crowded = F.col("surroundings") > largest_group
    wanted = marks.join(repeated, "key").groupBy("text_key").agg(
        F.collect_set(F.when(~crowded, F.col("key"))).alias("grams"), F.collect_set(F.when(crowded, F.col("key"))).alias("crowded"))
    sent = keyed.join(wanted, "text_key").select("doc_id", "text", "text_key", "grams", "crowded").mapInArrow(send, _SENT)
    found = (sent.repartition("key").sortWithinPartitions("key")
             .mapInArrow(compare, "text_key binary, begin bigint, end bigint")
             .groupBy("text_key").agg(F.collect_set(F.struct("begin", "end")).alias("spans")))
    return keyed.join(found, "text_key", "left").select("doc_id", "text", "spans").mapInArrow(remove, schema)


def repeated_bytes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every stored document, how many lie in strings of 400 bytes that occur elsewhere, and a digest of the rest."""
    found = drop_repeated_bytes(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
