"""Caller-supplied Python functions applied across a table or called from SQL.

These are the only places where Python runs per value: the function is the
caller's own. They run Arrow-batched (``useArrow=True`` or a pandas UDF), and
the return type is always declared so results keep their type.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import Tables


def with_udf_column(df: DataFrame, fn: Callable, columns: Sequence[str], return_type: T.DataType | str,
                    name: str, vectorized: bool = False) -> DataFrame:
    """Add column ``name`` = ``fn`` applied to ``columns`` of every row.

    With ``vectorized`` the function receives pandas Series (one batch of
    rows at a time); otherwise it receives plain Python values and is run as
    an Arrow-optimized scalar UDF.
    """
    if vectorized:
        udf = F.pandas_udf(fn, returnType=return_type)
    else:
        udf = F.udf(fn, returnType=return_type, useArrow=True)
    return df.withColumn(name, udf(*[F.col(c) for c in columns]))


def register_sql_function(spark: SparkSession, name: str, fn: Callable,
                          return_type: T.DataType | str) -> None:
    """Register ``fn`` (one or more arguments) under ``name`` for SQL text."""
    spark.udf.register(name, F.udf(fn, returnType=return_type, useArrow=True))


# -------------------------------------------------- functions of the jobs

def display_name(profile_name: str | None) -> str | None:
    """A reviewer's profile name without surrounding quotes or blanks, in
    title case; None when nothing is left."""
    if profile_name is None:
        return None
    cleaned = profile_name.strip().strip('"').strip("'").strip()
    return cleaned.title() if cleaned else None


def slot_label(hour: int | None) -> str | None:
    """Four-hour slot label of an hour of the day ('8-11')."""
    if hour is None:
        return None
    start = (hour // 4) * 4
    return f"{start}-{start + 3}"


def occupancy_share(used: pd.Series, free: pd.Series) -> pd.Series:
    """Share of a station's slots in use; null (not NaN) when the station
    reports no slots or a count is missing."""
    used_f = used.astype("Float64")
    total = used_f + free.astype("Float64")
    return used_f / total.where(total > 0)


def udf_column_job(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with a display name computed by a Python function."""
    reviews = Tables(spark, root).reviews.select("review_id", "profile_name")
    return with_udf_column(reviews, display_name, ["profile_name"], T.StringType(), "display_name")


def udf_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a slot label (one-argument function) and the occupancy
    share (two-argument function), both called from SQL."""
    Tables(spark, root).register.createOrReplaceTempView("register")
    register_sql_function(spark, "slot_label", slot_label, T.StringType())
    spark.udf.register("occupancy_share", F.pandas_udf(occupancy_share, T.DoubleType()))
    return spark.sql("""
        SELECT station_id, ts, slot_label(hour(ts)) AS slot,
               occupancy_share(used_slots, free_slots) AS occupancy
        FROM register
    """)


# ---------------------------------- the same results as DuckDB statements

UDF_SQL_SQL = """
SELECT station_id, ts,
       CAST(hour(ts) // 4 * 4 AS VARCHAR) || '-' || CAST(hour(ts) // 4 * 4 + 3 AS VARCHAR) AS slot,
       used_slots / nullif(used_slots + free_slots, 0) AS occupancy
FROM register
"""
