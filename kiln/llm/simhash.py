"""Near-duplicate groups by SimHash.

A text's fingerprint has 64 bits; each is 1 if it is set in over half of the hashes of the text's word
shingles, so similar texts differ in few bits.  Pairs that differ in at most ``max_bits`` bits are found by the
pigeonhole principle: of ``b`` blocks of a fingerprint, at most ``max_bits`` can hold a difference, so the pair
agrees in some ``b - max_bits`` blocks.  Every fingerprint is dealt out under each such choice of blocks, and only
fingerprints that meet under a common key are compared.  More blocks make longer, rarer keys; their
number follows from the number of fingerprints.

Size and skew: equal fingerprints are merged before anything is compared, so a large group of copies is a
single fingerprint.  Of a group of near copies only a spanning forest is emitted, never all its pairs,
and each fingerprint takes eight bytes in the task that compares it.  No link is lost.

Null and empty texts have fingerprint zero and are linked like any other.  Rows that share a ``doc_id`` are compared
as separate texts.  Null ids take part in groups but never name one, unless a group has no other id.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from kiln.llm.batches import raw_texts, record_batch, slices
from kiln.llm.storage import saved
from kiln.operators.graph import connected_components_star
from kiln.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints expected to meet by chance under one key, at most.
MEETINGS = 16


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of each run of ``words`` words, repeats included; of all words if they are fewer."""
    parts = text.lower().split()  # of bytes: A-Z and the six ASCII white-space characters only
    if not parts:
        return []
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b], SEED) for a, b in zip(starts, ends[words - 1:] or ends[-1:])]


def fingerprints(documents: list[bytes], words: int = SHINGLE_WORDS) -> np.ndarray:
    """One unsigned 64-bit fingerprint for each text."""
    hashes: list[int] = []
    counts = []
    for text in documents:
        own = shingle_hashes(text, words)
        hashes += own or [0]
        counts.append(max(len(own), 1))
    count = np.array(counts)
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduceat(bits, np.cumsum(count) - count, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > count[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    schema = StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())])
    arrow = to_arrow_schema(schema)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield record_batch(arrow, batch.column("doc_id"), fingerprints(raw_texts(batch), words).view(np.int64))

    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def block_keys(values: np.ndarray, blocks: int, agree: int) -> Iterator[np.ndarray]:
    """For every choice of ``agree`` of the blocks: a key that equal values in those blocks share."""
    cuts = np.linspace(0, 64, blocks + 1).astype(int).tolist()
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    for n, chosen in enumerate(combinations(masks, agree)):
        key = (values & np.uint64(sum(chosen))) ^ np.uint64(n * 0x9E3779B97F4A7C15 % (1 << 64))
        key = (key ^ (key >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        yield key ^ (key >> np.uint64(32))


def blocks_for(count: int, max_bits: int) -> int:
    """Fewest blocks whose keys are long enough for ``count`` fingerprints."""
    blocks = max_bits + 2
    while blocks < 16 and count / 2.0 ** (64 * (blocks - max_bits) // blocks) > MEETINGS:
        blocks += 1
    return blocks


def forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the values exactly as all links of at most ``max_bits`` bits would.

    A value takes all values near it out of the rest, so a dense group is searched in few passes."""
    links = []
    rest = values
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            value = waiting.pop()
            near = np.bitwise_count(rest ^ value) <= max_bits
            if near.any():
                links += [(value, other) for other in rest[near]]
                waiting += list(rest[near])
                rest = rest[~near]
    return links


def _group_links(key: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the groups of equal ``key`` (sorted)."""
    edge = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True])
    size = np.diff(edge)
    a, b = [], []
    for step in range(1, 4):  # groups of up to four: all pairs at once
        small = np.repeat((size <= 4) & (size > step), size)
        i = np.flatnonzero(small[:len(key) - step] & (key[step:] == key[:-step])) if len(key) > step else []
        i = np.asarray(i, dtype=np.int64)
        i = i[np.bitwise_count(value[i] ^ value[i + step]) <= max_bits]
        a.append(value[i])
        b.append(value[i + step])
    for g in np.flatnonzero(size > 4):
        links = np.array(forest(np.unique(value[edge[g]:edge[g + 1]]), max_bits), dtype=np.uint64).reshape(-1, 2)
        a.append(links[:, 0])
        b.append(links[:, 1])
    return np.concatenate(a), np.concatenate(b)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src``, ``dst``: links that connect the distinct ``fingerprint`` values of ``prints`` as all pairs of at
    most ``max_bits`` different bits would."""
    blocks = blocks_for(prints.count(), max_bits)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for key in block_keys(values, blocks, blocks - max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], names=["key", "value"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the last key so far

        def links(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            a, b = _group_links(*(np.concatenate(c) for c in zip(*rows)), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            key, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            value = value.view(np.uint64)
            last = int(np.searchsorted(key, key[-1]))
            if last or held and held[-1][0][-1] != key[0]:
                yield links([*held, (key[:last], value[:last])])
                held = []
            held.append((key[last:], value[last:]))
        if held:
            yield links(held)

    dealt = prints.select("fingerprint").mapInArrow(deal, "key bigint, value bigint")
    return (dealt.repartition("key").sortWithinPartitions("key", "value")
            .mapInArrow(compare, "src bigint, dst bigint").distinct())


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links lead to, for every document."""
    signed = saved(with_fingerprints(docs, words))
    prints = saved(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = saved(near_links(prints, max_bits))
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    groups = connected_components_star(ends, links).withColumnRenamed("id", "fingerprint").join(prints, "fingerprint")
    named = groups.groupBy("label").agg(F.min("first_id").alias("group_id"))
    linked = groups.join(named, "label").select("fingerprint", "group_id")
    names = prints.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return signed.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without near duplicates: of each group the document with
    the smallest id stays.  Of rows with the same id and text one stays; rows that share an id but not their text
    are told apart.  A document without an id stays only where no document of its group has one."""
    own, text = (f"{name}_{uuid.uuid4().hex}" for name in ("id", "text"))  # no column of docs is called so
    stand_in = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 60))  # for null: above all ids
    keyed = docs.withColumns({own: F.coalesce(F.col("doc_id").cast("long"), stand_in), text: F.xxhash64("text")})
    groups = near_duplicate_groups(keyed.select(F.col(own).alias("doc_id"), "text"), words, max_bits)
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias(own)).distinct()
    return keyed.join(firsts, own, "left_semi").dropDuplicates([own, text]).drop(own, text)


def simhash_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
