"""Join patterns beyond a plain equi-join.

No join here names an algorithm: adaptive execution picks broadcast, hash or
sort-merge from the measured sizes and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import split_ids


def join_left_default(left: DataFrame, right: DataFrame, keys: Sequence[str],
                      defaults: Mapping[str, object]) -> DataFrame:
    """Left join with the right-side columns in ``defaults`` filled when no
    row matches (such as a count of 0)."""
    joined = left.join(right, list(keys), "left")
    for name, value in defaults.items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return joined


def join_semi(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return left.join(right.select(*keys), list(keys), "left_semi")


def join_anti(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return left.join(right.select(*keys), list(keys), "left_anti")


def explode_delimited(df: DataFrame, key: str, column: str, element: str,
                      sep: str = " ", cast: str | None = None) -> DataFrame:
    """One row per non-empty element of a ``sep``-separated list column."""
    out = df.select(key, F.explode(split_ids(column, sep)).alias(element))
    if cast:
        out = out.withColumn(element, F.col(element).try_cast(cast))
    return out
