"""App store actions: paid versus free installs, free publishers, top installers.

Action timestamps are ``yyyy/MM/dd-HH:mm:ss`` texts, which sort in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregates import group_all
from tessera.operators.ranking import best_per_group, rows_at_max


def users_preferring_paid_apps(actions: DataFrame, apps: DataFrame, year: int = 2022) -> DataFrame:
    """Users who installed more distinct paid apps (price > 0) than free
    ones in ``year``."""
    installs = (actions.where((F.col("action") == "Install")
                              & F.col("timestamp").startswith(f"{year}/"))
                .select("user_id", "app_id").distinct()
                .join(apps.select("app_id", "price"), "app_id"))
    return (installs.groupBy("user_id")
            .agg(F.count_if(F.col("price") > 0).alias("n_paid"),
                 F.count_if(F.col("price") == 0).alias("n_free"))
            .where(F.col("n_paid") > F.col("n_free")))


def all_free_companies(apps: DataFrame, category: str = "education") -> DataFrame:
    """Companies whose apps of ``category`` (any case) all cost 0, with how
    many such apps they have."""
    return (apps.where(F.lower("category") == F.lit(category.lower())).groupBy("company")
            .agg(group_all(F.col("price") == 0).alias("free"), F.count(F.lit(1)).alias("n"))
            .where("free").select("company", "n"))


def users_with_most_installed_apps(actions: DataFrame, users: DataFrame,
                                   nationality: str = "Italy") -> DataFrame:
    """Users of ``nationality`` with the most apps whose latest action is an
    install (ties included); equal timestamps are ordered by action text."""
    latest = best_per_group(actions.select("user_id", "app_id", "timestamp", "action"),
                            ["user_id", "app_id"], [F.col("timestamp").desc(), "action"])
    counts = (latest.where(F.col("action") == "Install")
              .join(users.where(F.col("nationality") == F.lit(nationality)).select("user_id"),
                    "user_id", "left_semi")
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    return rows_at_max(counts, "n").select("user_id")
