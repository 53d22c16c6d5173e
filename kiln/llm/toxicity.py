"""Toxicity scores from a weighted lexicon.

Writers hide insults behind look-alike letters and digits, so texts are folded first: lower case,
Greek, Cyrillic and full-width look-alikes to Latin letters, digits to the letters they stand for, invisible characters
removed.  The lexicon holds word beginnings with weights.  An Aho-Corasick automaton finds all of
them in one reading of the text; the longest match at a word's start counts.  Exception phrases are
in the same automaton with weight 0: being longer, they win over the insult they contain.  An exception must end where a word does, so "trash cannot" is none.  The matched weight, in total and in
relation to the text's length, gives the score.

The lexicon is learned from labelled documents: word beginnings that toxic texts hold far more often than
others, weighted by the cautious (lower) end of their log odds.  Only those beginnings reach the driver; their number is bounded by the
sample of labelled documents.  Scoring is one pass without a shuffle.  Null and empty texts match nothing and get the score of
harmless text; repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from kiln.llm.batches import record_batch, slices, texts
from kiln.llm.labelled import fit_logistic, held_out, training_rows
from kiln.llm.storage import saved
from kiln.sources.tables import read_table

TRAINING_ROWS = 20_000
SHORTEST, LONGEST = 4, 12
MIN_LOG_ODDS = 1.5
THRESHOLD = 0.5

#: Harmless phrases that begin with a word which may be in the lexicon; callers can give their own.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "idiot proof", "idiot-proof")

#: Characters that stand for Latin letters: digits and signs, Cyrillic, Greek.
_LOOK_ALIKES = dict(zip("013457@" "абеорсхуіѕјкмтвн" "αειοκνρτυχ",
                        "oieasta" "abeopcxyisjkmtbh" "aeiokvptux", strict=True))
_INVISIBLE = "­​‌‍⁠﻿"
_FOLD = str.maketrans(_LOOK_ALIKES | {chr(0xFF41 + i): chr(97 + i) for i in range(26)} | dict.fromkeys(_INVISIBLE, ""))
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    coefficients: tuple[float, ...]
    exceptions: tuple[str, ...] = EXCEPTIONS


def _automaton(weights: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS) -> ahocorasick.Automaton:
    """Finds patterns with their length, weight, and weight where a word goes on after them."""
    found = ahocorasick.Automaton()
    for pattern, weight in weights.items():
        found.add_word(pattern, (len(pattern), weight, weight))
    for phrase in map(fold, exceptions):
        hidden = max((p for p in weights if phrase.startswith(p)), key=len, default=None)
        found.add_word(phrase, (len(phrase), 0.0, weights.get(hidden, 0.0)))
    found.make_automaton()
    return found


def _word_ends(text: str, at: int) -> bool:
    """Whether a word, or its plural, ends before place ``at``."""
    at += text[at:at + 1] == "s"
    return not text[at:at + 1].isalpha()


def features(text: str, automaton: ahocorasick.Automaton) -> tuple[float, ...]:
    """Matched weight, matched weight per hundred words, a constant and the length."""
    text = fold(text)
    total = 0.0
    for end, (length, weight, within) in automaton.iter_long(text):
        start = end - length + 1
        if within and (start == 0 or not text[start - 1].isalpha()):
            total += weight if _word_ends(text, end + 1) else within
    words = text.count(" ") + text.count("\n") + 1
    return math.log1p(total), math.log1p(100 * total / words), 1.0, math.log1p(words)


def _word_counts(rows: DataFrame) -> DataFrame:
    """``word``, ``toxic``, ``other``: how many documents of each label hold the word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=8 << 20):
            seen = Counter(), Counter()
            for text, label in zip(texts(batch), batch.column("label").to_pylist()):
                seen[label].update(set(_WORD.findall(fold(text))))
            words = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_pydict({"word": words, "toxic": [seen[1][w] for w in words],
                                              "other": [seen[0][w] for w in words]})

    return (rows.select("text", "label").mapInArrow(count, "word string, toxic bigint, other bigint")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Word beginnings and their weights from ``rows`` with ``text`` and ``label``."""
    words = _word_counts(rows).where(F.length("word") >= SHORTEST)
    beginnings = (words.select(F.explode(F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST))))
                               .alias("n"), "word", "toxic", "other")
                  .groupBy(F.expr("substring(word, 1, n)").alias("term"))
                  .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    toxic, other = words.agg(F.sum("toxic"), F.sum("other")).first()
    odds = F.log((F.col("toxic") + 0.5) / ((toxic or 0) + 1)) - F.log((F.col("other") + 0.5) / ((other or 0) + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    strong = (beginnings.where("toxic >= 3").withColumn("weight", odds - 1.64 * error)
              .where(F.col("weight") > MIN_LOG_ODDS)
              .orderBy(F.desc("weight"), F.desc(F.length("term")), "term").collect())
    longest: dict[tuple, str] = {}  # of beginnings of the same words
    for r in strong:
        key = (r.term[:SHORTEST], r.toxic, r.other)
        longest[key] = max(longest.get(key, ""), r.term, key=len)
    kept = set(longest.values())
    return {r.term: r.weight for r in strong if r.term in kept}


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                   exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Fit lexicon and score on ``labels`` (``doc_id``, ``toxic``) outside the held-out fifth, on at most about
    ``rows`` documents.  Without any label every text scores below the threshold."""
    sample = saved(training_rows(docs, labels, "toxic", rows))
    weights = learn_lexicon(sample)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(weights, exceptions)
        for batch in slices(batches):
            x = list(zip(*(features(t, automaton) for t in texts(batch))))
            yield pa.RecordBatch.from_arrays([*map(pa.array, x), batch.column("label").cast(pa.float64())],
                                             names=["a", "b", "c", "d", "y"])

    found = sample.select("text", "label").mapInArrow(
        measure, "a double, b double, c double, d double, y double").toPandas().to_numpy(dtype=float)
    if not len(found):
        return ToxicityModel({}, (0.0, 0.0, -3.0, 0.0), exceptions)
    found = found[np.lexsort(found.T)]  # the same sums in any order of the rows
    return ToxicityModel(weights, tuple(fit_logistic(found[:, :4], found[:, 4]).tolist()), exceptions)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every document, higher for likelier toxic texts."""
    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])
    arrow = to_arrow_schema(schema)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(model.weights, model.exceptions)
        for batch in slices(batches):
            x = np.array([features(t, automaton) for t in texts(batch)]) @ np.array(model.coefficients)
            yield record_batch(arrow, batch.column("doc_id"), 1 / (1 + np.exp(-np.clip(x, -30, 30))))

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every stored document, by a model learned from the stored labels."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
