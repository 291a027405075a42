"""Maxima, best rows per group and top-k.

Three tie policies occur: all rows tied at the top (``rows_at_max``,
``rows_at_group_max``), one winner by an explicit ordering
(``best_per_group``, ``top_k``), and ordering with the tie left open
(plain ``orderBy``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """All rows whose ``value`` equals the column's maximum, ties included.

    The maximum is a scalar subquery: one aggregation job, then a filter on
    the table itself, so no join and no single-partition window.
    """
    top = df.select(F.max(value)).scalar()
    return df.where(F.col(value) == top)


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group ``keys``, ties
    included: ``rank() = 1``. Spark plans it with a per-partition group
    limit before the shuffle that keeps every row tied at the top, so a hot
    group sends only its local leaders, and the input is read once."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (df.where(F.col(value).isNotNull())
            .withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank"))


def best_per_group(df: DataFrame, keys: Sequence[str],
                   order: Sequence[str | Column]) -> DataFrame:
    """The first row of each group under ``order``, one row per group.

    ``row_number() = 1`` is planned with a per-partition group limit before
    the shuffle, so only one candidate per group and input partition moves.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_k(df: DataFrame, order: Sequence[str | Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a distributed take-ordered)."""
    return df.orderBy(*_cols(order)).limit(k)


def top_k_numbered(df: DataFrame, order: Sequence[str | Column], k: int,
                   pos: str = "pos") -> DataFrame:
    """``top_k`` plus its position 1..k. Only the k kept rows are numbered."""
    kept = top_k(df, order, k)
    w = Window.orderBy(*_cols(order))
    return kept.withColumn(pos, F.row_number().over(w).cast("int"))
