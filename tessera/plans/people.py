"""People and profile tables: ages, shared first names, age bands, full names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def people_next_age(people: DataFrame, gender: str = "male") -> DataFrame:
    """People of ``gender`` with their age plus one, oldest first, then by name."""
    return (people.where(F.col("gender") == F.lit(gender))
            .select("name", (F.col("age") + 1).alias("new_age"))
            .orderBy(F.col("new_age").desc(), "name"))


def mean_age_of_shared_names(people: DataFrame) -> DataFrame:
    """Mean age per first name that occurs more than once."""
    return (people.groupBy("name").agg(F.count("name").alias("k"), F.avg("age").alias("avg_age"))
            .where(F.col("k") > 1).select("name", "avg_age"))


def derive_age_band(profiles: DataFrame, width: int = 10) -> DataFrame:
    """Each profile's age band, such as '[20-29]' for width 10."""
    low = F.floor(F.col("age") / F.lit(width)) * F.lit(width)
    band = F.format_string("[%d-%d]", low.cast("long"), (low + F.lit(width - 1)).cast("long"))
    return profiles.select("name", "surname", F.when(F.col("age").isNotNull(), band).alias("rangeage"))


def derive_full_name(profiles: DataFrame) -> DataFrame:
    return profiles.select(F.concat(F.col("name"), F.lit(" "), F.col("surname")).alias("name_surname"))
