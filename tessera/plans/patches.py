"""Server patching: fully patched servers, latest and most patches, anomalies around an installation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import date_of_text
from tessera.operators.ranking import best_per_group, rows_at_max
from tessera.sources.tables import Tables


def fully_patched_servers(servers: DataFrame, patches: DataFrame, applied: DataFrame) -> DataFrame:
    """Servers that applied every patch released for their operating system,
    and servers whose system has none; one row per server."""
    wanted = servers.select("server_id", "os").distinct().join(patches.select("os", "patch_id").distinct(), "os")
    missing = wanted.join(applied.select("server_id", "patch_id"), ["server_id", "patch_id"], "left_anti")
    return servers.select("server_id").distinct().join(missing.select("server_id"), "server_id", "left_anti")


def latest_patch_per_server(applied: DataFrame, year: int = 2022) -> DataFrame:
    """Each server's last patch applied in ``year``; ties to the smallest id."""
    return best_per_group(applied.where(F.col("date").startswith(f"{year}/"))
                          .select("server_id", "patch_id", "date"),
                          ["server_id"], [F.col("date").desc(), "patch_id"]).select("server_id", "patch_id")


def most_patched_servers(applied: DataFrame, servers: DataFrame, year: int = 2022) -> DataFrame:
    counts = (applied.where(F.col("date").startswith(f"{year}/")).groupBy("server_id")
              .agg(F.count(F.lit(1)).alias("n")))
    return rows_at_max(counts.join(servers.select("server_id", "os"), "server_id"), "n").select("server_id", "os")


def applied_patches(patches: DataFrame) -> DataFrame:
    """(patch_id, server_id, date) for every entry of the patches' lists of servers.

    The lists are far longer than the table's size tells Spark, so joins with them
    are merge joins: no executor or driver holds all entries."""
    return (patches.select("patch_id", F.explode("applied").alias("at")).select("patch_id", "at.server_id", "at.date")
            .hint("merge"))


def patch_anomaly_effect(patches: DataFrame, anomalies: DataFrame, days: int = 30, thr: float = 100.0) -> DataFrame:
    """Per installed patch: its servers' anomalies above ``thr`` in the ``days``
    days before and after each installation, the day itself left out.

    A server's first listed day is its installation. Anomalies are counted per
    server and day first, and met through blocks of ``days`` days, so a server
    with many patches and anomalies is spread over many join keys."""
    day = date_of_text("date")
    installed = (applied_patches(patches).select("patch_id", "server_id", day.alias("day"))
                 .where("server_id IS NOT NULL AND day IS NOT NULL")
                 .groupBy("patch_id", "server_id").agg(F.min("day").alias("day")))
    high = (anomalies.where((F.col("value") > thr) & ~F.isnan("value"))
            .groupBy("server_id", date_of_text(F.substring_index("timestamp", "_", 1)).alias("seen")).agg(F.count(F.lit(1)).alias("n"))
            .where("seen IS NOT NULL"))

    def block(date):
        return F.floor(F.unix_date(date) / days)

    reach = F.sequence(block(F.date_sub("day", days)), block(F.date_add("day", days)))
    after = F.date_diff("seen", "day")
    counts = (installed.withColumn("block", F.explode(reach))
              .join(high.withColumn("block", block(F.col("seen"))), ["server_id", "block"])
              .where(after.between(-days, days))
              .groupBy("patch_id").agg(F.sum(F.when(after < 0, F.col("n"))).alias("before"), F.sum(F.when(after > 0, F.col("n"))).alias("after")))
    servers = installed.groupBy("patch_id").agg(F.count(F.lit(1)).alias("servers"))
    return (patches.select("patch_id", "os").join(servers, "patch_id").join(counts, "patch_id", "left")
            .select("patch_id", "os", "servers", F.coalesce("before", F.lit(0)).alias("anomalies_before"),
                    F.coalesce("after", F.lit(0)).alias("anomalies_after")))


# ------------------------------------------------------------------ jobs

def fully_patched_servers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fully_patched_servers(t.servers, t.patches, applied_patches(t.patches))


def latest_patch_per_server_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_patch_per_server(applied_patches(Tables(spark, root).patches))


def most_patched_servers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return most_patched_servers(applied_patches(t.patches), t.servers)


def patch_anomaly_effect_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return patch_anomaly_effect(t.patches, t.anomalies)


# ---------------------------------- the same results as DuckDB statements

_APPLIED = "applied AS (SELECT patch_id, a.server_id AS server_id, a.date AS date FROM (SELECT patch_id, unnest(applied) AS a FROM patches))"

FULLY_PATCHED_SERVERS_SQL = f"""
WITH {_APPLIED} SELECT DISTINCT s.server_id FROM servers s WHERE s.server_id NOT IN (
  SELECT v.server_id FROM servers v JOIN patches p ON p.os = v.os WHERE NOT EXISTS (
    SELECT 1 FROM applied a WHERE a.server_id = v.server_id AND a.patch_id = p.patch_id))
"""
LATEST_PATCH_PER_SERVER_SQL = f"""
WITH {_APPLIED} SELECT server_id, patch_id FROM applied WHERE starts_with(date, '2022/')
QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY date DESC, patch_id) = 1
"""
MOST_PATCHED_SERVERS_SQL = f"""
WITH {_APPLIED}, c AS (SELECT a.server_id, s.os, a.n FROM (SELECT server_id, count(*) AS n FROM applied
  WHERE starts_with(date, '2022/') GROUP BY server_id) a JOIN servers s ON s.server_id = a.server_id)
SELECT server_id, os FROM c WHERE n = (SELECT max(n) FROM c)
"""
PATCH_ANOMALY_EFFECT_SQL = f"""
WITH {_APPLIED},
i AS (SELECT patch_id, server_id, min(try_strptime(date, '%Y/%m/%d')) AS d FROM applied
      WHERE server_id IS NOT NULL AND try_strptime(date, '%Y/%m/%d') IS NOT NULL GROUP BY ALL),
h AS (SELECT server_id, try_strptime(split_part(timestamp, '_', 1), '%Y/%m/%d') AS t FROM anomalies WHERE value > 100 AND NOT isnan(value)),
c AS (SELECT i.patch_id, count_if(t < d) AS before, count_if(t > d) AS after FROM i JOIN h ON h.server_id = i.server_id
      AND t BETWEEN d - INTERVAL 30 DAY AND d + INTERVAL 30 DAY GROUP BY i.patch_id)
SELECT p.patch_id, p.os, s.servers, coalesce(before, 0) AS anomalies_before, coalesce(after, 0) AS anomalies_after
FROM patches p JOIN (SELECT patch_id, count(*) AS servers FROM i GROUP BY patch_id) s USING (patch_id) LEFT JOIN c USING (patch_id)
"""
