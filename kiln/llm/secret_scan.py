"""Scan for secrets: key patterns plus sliding-window entropy.

Three patterns find secrets by their form: a value assigned to a telling name (``assign``), an access
key id (``access``) and a long lower-case hexadecimal run (``hex``).  Randomly generated strings without a
telling form are found by their entropy (``entropy``): over every long unbroken string a window slides
one character at a time.  The window's character counts, and from them its Shannon entropy, are kept up to
date by one addition and one removal.  How random a window may look depends on the characters it is
made of, so each character class has its own window and limit.  One window that looks random is enough to report the whole
key around it.  Strings that are random by design but harmless (``ALLOWED``) are not reported for their entropy.

A span is ``kind:start:end`` in code points, end exclusive.  Texts are scanned whole, each by itself, in one
pass without a shuffle.  A null or empty text has no secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kiln.llm.batches import record_batch, slices, texts
from kiln.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")
REPLACEMENT = "[secret removed]"

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Strings whose entropy is examined.
SHORTEST = 20
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

#: A name before ``=`` and plain words beside a key are no part of it.
_WORD = r"(?:[A-Z]?[a-z]{3,}|[A-Z]{3,})[0-9]{0,4}"
_BEFORE = re.compile(rf"(?:[A-Za-z0-9_-]{{0,19}}=(?=[^=])|[/_+-]*{_WORD}[/_=+-])*")
_AFTER = re.compile(r"(?:[/_+-]*[0-9]{0,4}(?:[a-z]{3,}[A-Z]?|[A-Z]{3,})[/_+-])*")  # read backwards, in linear time
_RUN = re.compile(r"[A-Za-z0-9]{20,}")

#: Character classes, narrowest first: (members, window length, least entropy in bits per character, how much less
#: for each character that a string is shorter than the window).  All but one in 200 random strings reach the limits of
#: their class.  Joined words have higher ones, because they come close to random strings.
CLASSES = (
    (re.compile(r"[0-9]+"), 0, 0.0, 0.0),  # numbers alone are no secrets
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 32, 3.22, 0.035),
    (re.compile(r"[a-z_=-]+|[A-Z_=-]+|[A-Z]?[a-z]+(?:[-_/][A-Z]?[a-z]+)*"), 0, 0.0, 0.0),  # words
    (re.compile(r"[0-9]{0,4}(?:[a-z]+|[A-Z]+)[0-9]{0,4}"), 24, 3.95, 0.0),  # words with a number
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 24, 3.55, 0.05),
    (re.compile(rf"_*(?:[A-Z]*+[a-z]{{2,}}+[0-9]{{0,4}}+)++[A-Z]*|(?:.*[/_=+-])?{_WORD}(?:[/_=+-].*)?"), 24, 4.05, 0.0),  # joined words
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 24, 3.82, 0.065),
)

#: Harmless strings of random look: UUIDs, digests named as such, sample keys and paths of plain words.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"sha(?:1|256|384|512)[-=].*"),
    re.compile(r".*EXAMPLE(?:KEY)?"),
    re.compile(r"/?(?:[A-Za-z]+[0-9]{0,4}[/_=-]+)+[A-Za-z]*[0-9]{0,4}"),
)


def random_windows(value: str, window: int, least: float) -> Iterator[tuple[int, int]]:
    """Merged stretches of ``value`` covered by windows with at least ``least`` bits of entropy."""
    share = [0.0, *(c * math.log2(c) for c in range(1, window + 1))]
    counts = dict.fromkeys(value, 0)
    total = 0.0  # sum of c * log2(c) over the window's characters
    begin = end = -1
    for i, char in enumerate(value):
        if i >= window:
            gone = value[i - window]
            counts[gone] -= 1
            total += share[counts[gone]] - share[counts[gone] + 1]
        counts[char] += 1
        total += share[counts[char]] - share[counts[char] - 1]
        if i >= window - 1 and math.log2(window) - total / window >= least:
            start = i - window + 1
            if begin >= 0 and start > end:
                yield begin, end
                begin = start
            elif begin < 0:
                begin = start
            end = i + 1
    if begin >= 0:
        yield begin, end


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets known by their form."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def random_stretches(value: str) -> list[tuple[int, int]]:
    """Stretches of ``value`` that look random for the characters it is made of."""
    window, least, step = next(c[1:] for c in CLASSES if c[0].fullmatch(value))
    if not window or any(p.fullmatch(value) for p in ALLOWED):
        return []
    missing = max(window - len(value), 0)
    return list(random_windows(value, window - missing, least - step * missing))


def key_spans(value: str) -> list[tuple[int, int]]:
    """Whole keys in an unbroken string: what is left of it without names and words at its ends, or else
    single runs of letters and digits, or else the random stretches of the string as it stands."""
    if any(p.fullmatch(value) for p in ALLOWED):
        return []
    start = _BEFORE.match(value).end()
    end = len(value) - _AFTER.match(value[start:][::-1]).end()
    if end - start >= SHORTEST and random_stretches(value[start:end]):
        return [(start, end)]
    runs = [m.span() for m in _RUN.finditer(value) if random_stretches(m[0])]
    return runs or random_stretches(value)


def entropy_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of keys that look random and are not allowed."""
    return [(m.start() + a, 3, m.start() + b) for m in _CANDIDATE.finditer(text) for a, b in key_spans(m[0])]


def secret_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The spans found by form, and all spans; entropy adds only what no form covers already."""
    known = pattern_spans(text)
    added = [s for s in entropy_spans(text) if not any(a <= s[0] and s[2] <= b for a, _, b in known)]
    return known, sorted(known + added)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``pattern_spans`` (those
    three kinds) and ``spans`` (all kinds), both comma-joined in order of their starts."""
    schema = StructType([docs.schema["doc_id"], *(StructField(f"n_{k}", LongType()) for k in KINDS[:3]),
                         StructField("pattern_spans", StringType()), StructField("spans", StringType())])
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in texts(batch):
                known, spans = secret_spans(text)
                kinds = [kind for _, kind, _ in known]
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), _written(known), _written(spans)))
            yield record_batch(arrow, batch.column("doc_id"), *map(list, zip(*rows)))

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def redact(text: str) -> str:
    """The text with every secret, overlapping ones together, replaced by ``REPLACEMENT``."""
    parts, done = [], 0
    _, spans = secret_spans(text)
    i = 0
    while i < len(spans):
        start, _, end = spans[i]
        i += 1
        while i < len(spans) and spans[i][0] <= end:
            end = max(end, spans[i][2])
            i += 1
        parts += [text[done:start], REPLACEMENT]
        done = end
    return "".join([*parts, text[done:]]) if parts else text


def redact_documents(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with the secrets in ``text`` replaced; null stays null."""

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = batch.schema.get_field_index("text")
            found = pa.array([None if t is None else redact(t) for t in batch.column(at).to_pylist()],
                             type=batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), found)

    return docs.mapInArrow(clean, docs.schema)


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every stored document: counts by form, a digest of those spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(F.col("pattern_spans").cast("binary"), 256).alias("base_sha256"), "spans")
