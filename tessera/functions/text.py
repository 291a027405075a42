"""Text expressions: tokens, words and keyword flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_token_count(text: str | Column) -> Column:
    """Pieces of ``text`` split on every single space; empty pieces from
    doubled, leading or trailing spaces count. Null text gives null."""
    t = _col(text)
    return F.when(t.isNotNull(), F.size(F.split(t, " ", -1)))


def words(text: str | Column) -> Column:
    """Array of lower-cased words of ``text``."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def split_ids(text: str | Column, sep: str = " ") -> Column:
    """Array of non-empty tokens of a separated list."""
    return F.filter(F.split(_col(text), sep, -1), lambda tok: tok != F.lit(""))
