"""Sales and advertising: conversion rates, pricing, slow starters, premium
models, single-model brands and top earners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import rows_at_max

_TS = "yyyy/MM/dd-HH:mm:ss"


def _date_of_stamp(col: str) -> F.Column:
    return F.regexp_replace(F.substring_index(F.col(col), "-", 1), "/", "-").try_cast("date")


def item_conversion_rate(ads: DataFrame, year: int = 2020, pct: int = 20,
                         truncate: bool = True) -> DataFrame:
    """Items whose purchase rate among ``year``'s advertisements exceeds
    ``pct`` percent; with ``truncate`` the rate is cut to a whole percent
    first, so 20.8% does not pass 20."""
    rate = F.count_if(F.col("purchased")) * 100 / F.count(F.lit(1))
    rate = F.floor(rate) if truncate else rate
    return (ads.where(F.col("timestamp").startswith(f"{year}/")).groupBy("item_id")
            .agg(rate.alias("rate")).where(F.col("rate") > pct))


def items_sold_above_list(items: DataFrame, ads: DataFrame, share: float = 0.9) -> DataFrame:
    """Items where more than ``share`` of purchases paid above the
    recommended price."""
    sold = ads.where(F.col("purchased")).join(items.select("item_id", "recommended_price", "category"),
                                              "item_id")
    return (sold.groupBy("item_id", "category")
            .agg(F.avg((F.col("price") > F.col("recommended_price")).cast("double")).alias("s"))
            .where(F.col("s") > share).select("item_id", "category"))


def weak_categories(items: DataFrame, ads: DataFrame, limit: float = 100.0, n: int = 2) -> DataFrame:
    """Categories with at least ``n`` never-advertised items and at least
    ``n`` items whose summed advertisement price is in (0, ``limit``)."""
    totals = ads.groupBy("item_id").agg(F.sum("price").alias("total"))
    per_item = items.select("item_id", "category").join(totals, "item_id", "left")
    return (per_item.groupBy("category")
            .agg(F.count_if(F.col("total").isNull()).alias("n_unadvertised"),
                 F.count_if((F.col("total") > 0) & (F.col("total") < limit)).alias("n_low_profit"))
            .where((F.col("n_unadvertised") >= n) & (F.col("n_low_profit") >= n)))


def slow_starting_categories(catalog: DataFrame, purchases: DataFrame, before_year: int = 1995,
                             days: int = 2990, more_than: int = 1) -> DataFrame:
    """Categories with more than ``more_than`` items listed before
    ``before_year`` whose first purchase came ``days`` or more after listing."""
    first = purchases.groupBy("item_id").agg(F.min(_date_of_stamp("timestamp")).alias("first_buy"))
    listed = catalog.select("item_id", "category", _date_of_stamp("first_time_in_catalog").alias("listed"))
    slow = (listed.where(F.year("listed") < before_year).join(first, "item_id")
            .where(F.datediff("first_buy", "listed") >= days))
    return (slow.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > more_than))


def popular_premium_models(models: DataFrame, sales: DataFrame, maker: str = "FIAT",
                           country: str = "Italy", n: int = 10, price: float = 5000.0) -> DataFrame:
    """Models of ``maker`` with more than ``n`` sales in ``country`` at a mean
    price above ``price``."""
    own = models.where(F.col("manufacturer") == F.lit(maker)).select("model_id")
    return (sales.where(F.col("country") == F.lit(country)).join(own, "model_id", "left_semi")
            .groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"))
            .where((F.col("n") > n) & (F.col("mean_price") > price)).select("model_id"))


def single_model_brands(models: DataFrame) -> DataFrame:
    """Brands with exactly one model row, with that model."""
    return (models.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("k"), F.min("model_name").alias("model_name"))
            .where(F.col("k") == 1).select("brand", "model_name"))


def top_income_models(purchases: DataFrame, year: int = 2019) -> DataFrame:
    """Models with the highest income in ``year``, ties included; money is
    summed as decimals so equal incomes compare equal."""
    income = (purchases.where(F.col("date").startswith(f"{year}/"))
              .groupBy("model_id").agg(F.sum(F.col("price").cast("decimal(20,2)")).alias("income")))
    return rows_at_max(income, "income").select("model_id")
