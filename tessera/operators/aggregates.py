"""Conditional counts, ratios, period comparisons and group quantifiers.

All are single grouped aggregations with built-in functions, so Spark
combines them map-side before the shuffle and a hot key costs no more than
one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_ratio(df: DataFrame, keys: Sequence[str | Column], condition: Column,
                      name: str, scale: float = 1.0) -> DataFrame:
    """Per group: ``scale`` x (rows where ``condition`` holds) / (all rows).
    A null condition counts in the denominator only."""
    return df.groupBy(*keys).agg(
        (F.count_if(F.coalesce(condition, F.lit(False))) * F.lit(scale) / F.count(F.lit(1)))
        .cast("double").alias(name))


def period_counts(df: DataFrame, keys: Sequence[str], period: Column,
                  periods: Sequence[object], names: Sequence[str],
                  distinct: str | None = None) -> DataFrame:
    """Per group, one count per period in a single pass; absent periods count 0.

    With ``distinct`` the count is of distinct values of that column (such
    as distinct days); rows are first reduced to distinct (keys, period,
    value) so no distinct-aggregate expansion is needed.
    """
    src = df.where(period.isin(list(periods))).withColumn("_period", period)
    if distinct is not None:
        src = src.select(*keys, "_period", distinct).distinct()
    aggs = [F.count_if(F.col("_period") == F.lit(p)).alias(n) for p, n in zip(periods, names)]
    return src.groupBy(*keys).agg(*aggs)


def group_all(condition: Column) -> Column:
    """True when ``condition`` holds for every row of the group (null is false)."""
    return F.bool_and(F.coalesce(condition, F.lit(False)))


def group_any(condition: Column) -> Column:
    return F.bool_or(F.coalesce(condition, F.lit(False)))


def single_value(col: str | Column) -> Column:
    """True when the group holds exactly one distinct value and no null:
    min = max and every row non-null (cheaper than a distinct count)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))
