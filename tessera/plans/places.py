"""Cities: points of interest and daily temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregates import group_any


def _in_country(pois: DataFrame, country: str) -> DataFrame:
    return pois.where(F.col("country") == F.lit(country))


def tourist_cities(pois: DataFrame, country: str = "Italy", category: str = "tourism",
                   kind: str = "museum", n: int = 2, m: int = 1) -> DataFrame:
    """Cities of ``country`` with at least ``n`` points of ``category`` and at
    least ``m`` of them of subcategory ``kind``; matching ignores case."""
    sites = pois.where((F.lower("country") == F.lit(country.lower()))
                       & (F.lower("category") == F.lit(category.lower())))
    return (sites.groupBy("city")
            .agg(F.count(F.lit(1)).alias("n_sites"),
                 F.count_if(F.lower("subcategory") == F.lit(kind.lower())).alias("n_kind"))
            .where((F.col("n_sites") >= n) & (F.col("n_kind") >= m)).select("city"))


def taxi_without_bus_cities(pois: DataFrame, country: str = "Italy", has: str = "taxi",
                            lacks: str = "busstop") -> DataFrame:
    return (_in_country(pois, country).groupBy("city")
            .agg(group_any(F.col("subcategory") == F.lit(has)).alias("has"),
                 group_any(F.col("subcategory") == F.lit(lacks)).alias("lacks"))
            .where(F.col("has") & ~F.col("lacks")).select("city"))


def cities_above_mean_museums(pois: DataFrame, country: str = "Italy", kind: str = "museum") -> DataFrame:
    """Cities of ``country`` with more points of ``kind`` than the mean per
    city of that country (cities with none count in the mean)."""
    counts = (_in_country(pois, country).groupBy("city")
              .agg(F.count_if(F.col("subcategory") == F.lit(kind)).alias("n")))
    mean = counts.select(F.avg("n")).scalar()
    return counts.where(F.col("n") > mean).select("city", "n")


def _season(temps: DataFrame, first: str, last: str) -> DataFrame:
    return temps.where(F.col("date").between(first, last))


def city_seasonal_mean(temps: DataFrame, first: str = "2015/06/01", last: str = "2015/08/31") -> DataFrame:
    """Mean daily maximum per (city, country) between two ``yyyy/MM/dd`` dates."""
    return (_season(temps, first, last).groupBy("city", "country")
            .agg(F.avg("max").alias("mean_max")))


def cities_hotter_than_country(temps: DataFrame, first: str = "2015/06/01", last: str = "2015/08/31",
                               delta: float = 5.0) -> DataFrame:
    """Cities whose seasonal mean maximum exceeds their country's by more
    than ``delta``; the country mean is over readings, not over cities."""
    cities = (_season(temps, first, last).where(F.col("max").isNotNull()).groupBy("city", "country")
              .agg(F.sum("max").alias("s"), F.count(F.lit(1)).alias("k")))
    countries = cities.groupBy("country").agg((F.sum("s") / F.sum("k")).alias("country_mean"))
    return (cities.join(countries, "country")
            .where(F.col("s") / F.col("k") > F.col("country_mean") + F.lit(delta)).select("city"))


def cities_with_both_extremes(temps: DataFrame, hi: float = 35.0, lo: float = -20.0) -> DataFrame:
    """Cities (by name only) with some maximum above ``hi`` and some minimum
    below ``lo``, on the same or different days."""
    return (temps.groupBy("city")
            .agg(group_any(F.col("max") > F.lit(hi)).alias("hot"),
                 group_any(F.col("min") < F.lit(lo)).alias("cold"))
            .where(F.col("hot") & F.col("cold")).select("city"))
