"""Set operations with explicit duplicate semantics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenation by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def subtract_keep_duplicates(a: DataFrame, b: DataFrame,
                             columns: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``a`` whose value (on ``columns``, default all) never
    occurs in ``b``; surviving duplicates stay. Nulls compare equal.

    This is neither ``exceptAll`` (which removes one copy per match) nor
    ``subtract`` (which also deduplicates): a row goes however often it
    occurs in ``b``.
    """
    cols = list(columns or a.columns)
    b_keys = b.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).distinct()
    cond = [a[c].eqNullSafe(b_keys[f"_r_{c}"]) for c in cols]
    return a.join(b_keys, cond, "left_anti")


def subtract_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b``."""
    return a.subtract(b)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*columns) if columns else df).distinct()
