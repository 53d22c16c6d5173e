"""Benchmark decontamination: find and remove test passages in training text.

Both sides are normalised to lower-case words of letters and digits.  A benchmark item gives one window for each
run of 13 words (a shorter item is one window as a whole).  The hashes of all windows are broadcast; every
position of every training text looks its own window up, and a hit counts only if the words themselves are equal.

All work is done by DataFrame functions, so texts never leave the JVM.  The benchmark's windows are broadcast
while there are at most ``BROADCAST_WINDOWS`` of them (about 100 bytes each); a larger set is joined by a shuffle.
Window hits are gathered for each document, which bounds them by the length of its text.

A null text has no words.  Rows that share a ``doc_id`` are judged separately; items without an id are looked for
but not listed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table

WINDOW_WORDS = 13
BROADCAST_WINDOWS = 2_000_000
#: A document is contaminated if at least one in so many of its words was hit.
CONTAMINATED_ONE_IN = 20

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: str) -> Column:
    """Words of letters and digits; only A-Z change case.  Null has none."""
    column = F.coalesce(F.col(text), F.lit(""))
    lower = F.when(F.length(column) == F.octet_length(column), F.lower(column)).otherwise(
        F.translate(column, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _words_at(start: str, length: str | int) -> Column:
    return F.slice("words", F.col(start) + 1, F.col(length) if isinstance(length, str) else length)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``size``, ``gram`` (the words) and ``items`` (ids as text) of every distinct window."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item"), normalised_words("text").alias("words"))
             .where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(window))))
    starts = items.select("item", "size", "words", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("at"))
    return (starts.select("item", "size", _words_at("at", "size").alias("gram"))
            .groupBy("size", "gram").agg(F.collect_set("item").alias("items")))


def window_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``at``, ``size`` and ``items`` of every benchmark window found in a text."""
    windows = benchmark_windows(benchmark, window).withColumn("key", F.xxhash64("gram"))
    sizes = [r[0] for r in windows.groupBy("size").count().where("count > 0").select("size").collect()]
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normalised_words("text").alias("words"))
    at = texts.select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("at", "word")).drop("word")
    found = None
    for size in sorted(sizes):  # one size, unless the benchmark has very short items
        # A position keeps its own window alone: a join by shuffle would send the whole text with each.
        keyed = (at.where(F.col("at") + size <= F.size("words")).withColumn("own", _words_at("at", size)).drop("words")
                 .withColumn("key", F.xxhash64("own")))
        # The comparison of the words names both sides in one function, which keeps it out of the join's key.
        hits = (keyed.join(windows.where(F.col("size") == size), "key")
                .where(F.array_contains(F.array("gram"), F.col("own")))
                .select("doc_id", "text_hash", "at", "size", "items"))
        found = hits if found is None else found.unionAll(hits)
    return found if found is not None else at.select(
        "doc_id", "text_hash", "at", F.lit(window).alias("size"), F.array(F.lit("")).alias("items")).limit(0)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside a found window),
    ``spans`` (start and size of the found windows, in words), ``items`` (sorted ids as text) and ``contaminated``."""
    by_text = (window_hits(docs, benchmark, window).groupBy("doc_id", "text_hash")
               .agg(F.array_sort(F.collect_set(F.struct("at", "size"))).alias("spans"),
                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["at"] + s["size"] - F.greatest(a["upto"], s["at"]))).alias("n"),
                              F.greatest(a["upto"], s["at"] + s["size"]).alias("upto")),
        lambda a: a["n"].cast("long"))
    hits = by_text.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "spans", "items",
                          covered.alias("n_hit"))
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          F.size(normalised_words("text")).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
            .select("doc_id", "text_hash", "n_words", n_hit.alias("n_hit"), "spans",
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without the contaminated documents."""
    bad = (contamination(docs, benchmark, window).where("contaminated")
           .select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_hash"]),
                     "left_anti")


def decontamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every stored document stems from the stored benchmark items, and from which."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
