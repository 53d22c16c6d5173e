"""Document quality from a linear-chain conditional random field over lines.

Each line is labelled good or bad.  A line's own look (capitals, signs, repeated words) and that of
its neighbours give the evidence for the line; the chain's transition weights carry evidence along
the document, so that a doubtful line follows its surroundings.  Forward-backward gives every line its
probability of being good.  Their mean, weighted by line length, is calibrated to the share of good documents
among those with such a mean; that is the document's score.

The field is fitted on a bounded sample of labelled documents, whose lines all take their document's label.
Of those documents only line features (numbers, no text) reach the driver, of at most about ``TRAINING_LINES`` lines.  Scoring is one
pass without a shuffle.  A null or empty text counts as one empty line; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from kiln.llm.batches import raw_texts, record_batch, slices
from kiln.llm.labelled import fit_logistic, held_out, training_rows
from kiln.llm.storage import saved
from kiln.sources.tables import read_table

TRAINING_ROWS = 4_000
TRAINING_LINES = 200_000
THRESHOLD = 0.3
ROUNDS = 150
RIDGE = 1e-3

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&<>{}[]\\^~=_", b"|", b"!?", b"0123456789", b".,;:")
_TABLE = np.zeros((len(_CLASSES), 256), dtype=np.uint8)
for _row, _members in zip(_TABLE, _CLASSES):
    _row[list(_members)] = 1
_OWN = len(_CLASSES) + 5
N_FEATURES = 3 * _OWN + 1


@dataclass(frozen=True)
class LineField:
    """Weights of the features for "good", of the transitions (from, to) with 0 bad and 1 good, and slope and
    offset of the calibration."""

    weights: np.ndarray
    transitions: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)


def line_features(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines that hold a word, their lengths, and the number of lines of each document."""
    lines: list[bytes] = []
    counts = np.empty(len(documents), dtype=np.int64)
    words: list[tuple[int, int, bool]] = []
    for i, text in enumerate(documents):
        own = [line for line in text.split(b"\n") if line.strip()] or [b""]
        counts[i] = len(own)
        lines += own
        seen: set[bytes] = set()
        for line in own:
            parts = line.split()
            words.append((len(parts), len(set(parts)), line in seen))
            seen.add(line)
    size = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines)) + 1
    starts = np.cumsum(size) - size
    data = np.frombuffer(b"\n".join(lines) + b"\n", dtype=np.uint8)
    n, distinct, again = np.array(words, dtype=float).T
    own = np.empty((len(lines), _OWN))
    for k, members in enumerate(_TABLE):
        own[:, k] = np.add.reduceat(members[data], starts, dtype=np.int64) / size
    own[:, -5] = 1 - distinct / np.maximum(n, 1)
    own[:, -4] = again
    own[:, -3] = np.log1p(n) / 5
    own[:, -2] = size / np.maximum(n, 1) / 10
    own[:, -1] = size < 2
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + counts - 1] = 0
    return np.hstack([own, before, after, np.ones((len(lines), 1))]), size.astype(float), counts


def marginals(evidence: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of "good" for each line; their sum is that of its marginal.

    All documents advance together, one line a step, so a step is a few array operations."""
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    first, length = first[order], counts[order]
    (bb, bg), (gb, gg) = transitions

    def carried(x: np.ndarray, to_good: float, to_bad: float) -> np.ndarray:
        return np.logaddexp(gg + x, to_good) - np.logaddexp(to_bad + x, bb)

    forward, backward = evidence.copy(), np.zeros_like(evidence)
    steps = int(length[0]) if len(length) else 0
    alive = np.searchsorted(-length, -np.arange(steps), side="left")  # documents with more than t lines
    for t in range(1, steps):
        at = first[:alive[t]] + t
        forward[at] += carried(forward[at - 1], bg, gb)
    for t in range(steps - 1, 0, -1):
        at = first[:alive[t]] + t
        backward[at - 1] = carried(backward[at] + evidence[at], gb, bg)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _log_odds(p: np.ndarray) -> np.ndarray:
    return np.log(np.clip(p, 1e-6, 1 - 1e-6)) - np.log(np.clip(1 - p, 1e-6, 1 - 1e-6))


def _means(x: np.ndarray, size: np.ndarray, counts: np.ndarray, field: LineField) -> np.ndarray:
    """Length-weighted mean over each document's lines of the probability of being good."""
    forward, backward = marginals(x @ field.weights, counts, field.transitions)
    first = np.cumsum(counts) - counts
    return np.add.reduceat(_sigmoid(forward + backward) * size, first) / np.add.reduceat(size, first)


def fit_field(x: np.ndarray, size: np.ndarray, counts: np.ndarray, labels: np.ndarray,
              rounds: int = ROUNDS) -> LineField:
    """Maximise the likelihood of the lines' labels (each line has its document's) by Adam steps."""
    y = np.repeat(labels.astype(float), counts)
    inner = np.ones(len(y), dtype=bool)
    inner[np.cumsum(counts) - counts] = False  # lines with a line before them
    inner = np.flatnonzero(inner)
    pairs = np.array([[np.sum(1 - y[inner]), 0.0], [0.0, np.sum(y[inner])]])
    weights, transitions = np.zeros(x.shape[1]), np.zeros((2, 2))
    state = [np.zeros(len(weights) + 4) for _ in range(2)]
    for step in range(1, rounds + 1):
        evidence = x @ weights
        forward, backward = marginals(evidence, counts, transitions)
        before, after = forward[inner - 1], (backward + evidence)[inner]
        joint = np.array([[np.zeros(len(inner)) + transitions[0, 0], transitions[0, 1] + after],
                          [transitions[1, 0] + before, transitions[1, 1] + before + after]])
        joint = np.exp(joint - joint.max(axis=(0, 1))) if len(inner) else joint
        expected = (joint / joint.sum(axis=(0, 1))).sum(axis=2) if len(inner) else np.zeros((2, 2))
        gradient = np.concatenate([x.T @ (y - _sigmoid(forward + backward)), (pairs - expected).ravel()]) / len(y)
        gradient -= RIDGE * np.concatenate([weights, transitions.ravel()])
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient ** 2
        move = 0.2 * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        weights = weights + move[:-4]
        transitions = transitions + move[-4:].reshape(2, 2)
    field = LineField(weights, transitions)
    means = _log_odds(_means(x, size, counts, field))
    slope, offset = fit_logistic(np.column_stack([means, np.ones(len(means))]), labels.astype(float))
    return LineField(weights, transitions, (max(float(slope), 0.0), float(offset)))


def document_scores(documents: list[bytes], field: LineField) -> np.ndarray:
    """Calibrated probability that each document is good."""
    slope, offset = field.calibration
    return _sigmoid(slope * _log_odds(_means(*line_features(documents), field)) + offset)


def learn_line_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, lines: int = TRAINING_LINES) -> LineField:
    """Fit the field on ``labels`` (``doc_id``, ``quality``) outside the held-out fifth, on at most about ``rows``
    documents with ``lines`` lines in all.  Without any label every document scores one half."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, size, counts = line_features(raw_texts(batch))
            x = np.column_stack([x, size])
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.string()), batch.column("label").cast(pa.int64()), pa.array(counts),
                 pa.array([x[b - n:b].astype("<f4").tobytes() for b, n in zip(ends, counts)])],
                names=["doc_id", "label", "n", "x"])

    measured = saved(training_rows(docs, labels, "quality", rows).mapInArrow(measure, "doc_id string, label bigint, n bigint, x binary"))
    so_far = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chosen = measured.select("doc_id", (F.sum("n").over(so_far) - F.col("n")).alias("lines")).where(F.col("lines") < lines)
    found = (measured.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").toPandas()
             .sort_values(["doc_id", "x"], kind="stable"))  # the same sums in any order of the rows
    if found.empty:
        return LineField(np.zeros(N_FEATURES), np.zeros((2, 2)))
    x = np.frombuffer(b"".join(found["x"]), dtype="<f4").reshape(-1, N_FEATURES + 1).astype(float)
    return fit_field(x[:, :-1], x[:, -1], found["n"].to_numpy(), found["label"].to_numpy())


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every document, higher for likelier good texts."""
    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])
    arrow = to_arrow_schema(schema)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield record_batch(arrow, batch.column("doc_id"), document_scores(raw_texts(batch), field))

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def line_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every stored document, by a field learned from the stored labels."""
    docs = read_table(spark, data_dir, "documents")
    field = learn_line_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, field).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
