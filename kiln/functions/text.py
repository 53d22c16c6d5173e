"""Text column expressions built only from Spark's native functions (no Python per row).

Patterns use Java regular expressions; ``(?U)`` makes ``\\s`` and ``\\w`` Unicode-aware.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# An e-mail address: local part of letters, digits, '_', '.', '+', '-', then '@', then at
# least two dot-joined labels of letters, digits, '_' or '-'.  Letters and digits are Unicode.
# \z is the very end of the value; $ would also match before a final line break.
EMAIL_PATTERN = r"^[\p{L}\p{Nd}_.+\-]+@[\p{L}\p{Nd}_\-]+(\.[\p{L}\p{Nd}_\-]+)+\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utrim(col: str | Column) -> Column:
    """Strip Unicode white space from both ends; null stays null."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def squeeze(col: str | Column) -> Column:
    """Trim, then collapse inner runs of Unicode white space to one space."""
    return F.regexp_replace(utrim(col), r"(?U)\s+", " ")


def normalized_email(col: str | Column) -> Column:
    """Trimmed, lower-cased e-mail used as a matching key."""
    return F.lower(utrim(col))


def email_is_valid(col: str | Column) -> Column:
    """True when the whole value has the e-mail shape above; null input gives false."""
    return F.coalesce(_c(col).rlike(EMAIL_PATTERN), F.lit(False))


def has_visible_text(col: str | Column) -> Column:
    """True when the value holds a character other than white space; null gives false."""
    return F.coalesce(_c(col).rlike(r"(?U)\S"), F.lit(False))


def initials(col: str | Column) -> Column:
    """First character of each space-separated non-empty word of the trimmed value, joined."""
    words = F.filter(F.split(utrim(col), " "), lambda w: w != "")
    return F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), "")


def wildcard_regex(pattern: str) -> str:
    """A whole-value Java regex for a wildcard: '*' any run, '?' one character, rest literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return r"(?s)\A" + "".join(out) + r"\z"


def word_tokens(col: str | Column) -> Column:
    """Lower-case by Unicode rules, split on every character that is not a letter or digit,
    and drop empty tokens.  Emoji and punctuation separate tokens."""
    parts = F.split(F.lower(_c(col)), r"[^\p{L}\p{Nd}]+")
    return F.filter(parts, lambda t: t != "")


def whitespace_tokens(col: str | Column) -> Column:
    """Split on runs of white space, keeping case and punctuation; empty tokens dropped."""
    return F.filter(F.split(_c(col), r"\s+"), lambda t: t != "")
