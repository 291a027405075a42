"""Server load analyses over ``perf`` samples, ``anomalies`` and ``servers``.

``perf`` carries the sample time as ``yyyy/MM/dd`` and ``HH:mm`` texts. Month
filters are written as prefix predicates on the date text, which Parquet
scans evaluate against row-group statistics; hours are read from the text
before ':' without building timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import hour_of_text, timestamp_of_texts, weekday_abbrev, year_of_text
from tessera.operators.aggregates import group_all, single_value
from tessera.operators.joins import join_left_default
from tessera.operators.ranking import rows_at_max, top_k, top_k_numbered
from tessera.operators.sets import union_all
from tessera.plans.common import report_count, report_rows
from tessera.sources.tables import Tables

EXCEEDANCE = 50.0
MAY_2018 = "2018/05"


def _month(prefix: str) -> Column:
    return F.col("date").startswith(prefix)


# ------------------------------------------------------ global aggregates

def agg_global_max(perf: DataFrame) -> DataFrame:
    return perf.agg(F.max("cpu").alias("max_cpu"))


def agg_global_mean(perf: DataFrame) -> DataFrame:
    """Sum, count of non-null values and their mean (null when there are none)."""
    return (perf.agg(F.sum("cpu").alias("total"), F.count("cpu").alias("n"))
            .withColumn("mean", F.try_divide("total", "n")))


def agg_max_by_key(perf: DataFrame) -> DataFrame:
    return perf.groupBy("server_id").agg(F.max("cpu").alias("max_cpu"))


def top_k_values(perf: DataFrame, k: int = 3) -> DataFrame:
    """The k highest readings with positions 1..k, duplicates kept."""
    ranked = top_k_numbered(perf.where(F.col("cpu").isNotNull()).select("cpu"),
                            [F.col("cpu").desc()], k)
    return ranked.select("pos", "cpu")


def perf_rows_at_max(perf: DataFrame) -> DataFrame:
    return rows_at_max(perf, "cpu")


def dates_at_max(perf: DataFrame) -> DataFrame:
    return perf_rows_at_max(perf).select("date")


# ------------------------------------------------------------ exceedances

def repeated_exceedances(perf: DataFrame, thr: float = EXCEEDANCE, more_than: int = 1) -> DataFrame:
    return (perf.where(F.col("cpu") > F.lit(thr)).groupBy("server_id")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > more_than))


def _dates_with_repeats(per_day: DataFrame) -> DataFrame:
    """(server_id, date, k) -> (server_id, dates): each date repeated k times,
    in date order. Only one (date, k) pair per distinct day reaches the
    server's task; the repeats are expanded inside the result row."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col("date"), F.col("k"))))
    expand = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["date"], p["k"].cast("int"))))
    return per_day.groupBy("server_id").agg(expand.alias("dates"))


def exceedance_dates(perf: DataFrame, thr: float = EXCEEDANCE) -> DataFrame:
    """Per server with exceedances: their dates, one entry per sample, sorted."""
    per_day = (perf.where(F.col("cpu") > F.lit(thr)).groupBy("server_id", "date")
               .agg(F.count(F.lit(1)).alias("k")))
    return _dates_with_repeats(per_day)


def exceedance_dates_all_sensors(perf: DataFrame, thr: float = EXCEEDANCE) -> DataFrame:
    """As ``exceedance_dates`` for every server, with [] for clean ones."""
    hits = F.count_if(F.coalesce(F.col("cpu") > F.lit(thr), F.lit(False)))
    # days without an exceedance keep the server in the result with k = 0,
    # which expands to no entry
    per_day = perf.groupBy("server_id", "date").agg(hits.alias("k"))
    return _dates_with_repeats(per_day)


def sensors_by_exceedances(perf: DataFrame, thr: float = EXCEEDANCE) -> DataFrame:
    return (perf.where(F.col("cpu") > F.lit(thr)).groupBy("server_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("n", "server_id").orderBy(F.col("n").desc()))


def top_k_sensors(perf: DataFrame, thr: float = EXCEEDANCE, k: int = 2) -> DataFrame:
    """The k servers with most exceedances (zero counts eligible); ties go to
    the greater server id."""
    counts = (perf.groupBy("server_id")
              .agg(F.count_if(F.coalesce(F.col("cpu") > F.lit(thr), F.lit(False))).alias("n")))
    return top_k(counts.select("n", "server_id"),
                 [F.col("n").desc(), F.col("server_id").desc()], k)


# ------------------------------------------------------------- May 2018

def overloaded_server_hours(perf: DataFrame, cpu_thr: float = 60.0,
                            ram_thr: float = 60.0, month: str = MAY_2018) -> DataFrame:
    return (perf.where(_month(month))
            .groupBy("server_id", hour_of_text("time").alias("hour"))
            .agg(F.avg("cpu").alias("mean_cpu"), F.avg("ram").alias("mean_ram"))
            .where((F.col("mean_cpu") > F.lit(cpu_thr)) & (F.col("mean_ram") > F.lit(ram_thr))))


def busy_working_hour_servers(perf: DataFrame, month: str = MAY_2018, first_hour: int = 9,
                              last_hour: int = 17, cpu: float = 90.0, n: int = 2) -> DataFrame:
    hour = hour_of_text("time")
    return (perf.where(_month(month) & hour.between(first_hour, last_hour)
                       & (F.col("cpu") >= F.lit(cpu)))
            .groupBy("server_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= n))


def unbalanced_server_days(perf: DataFrame, month: str = MAY_2018, hi: float = 90.0,
                           lo: float = 10.0, n: int = 8) -> DataFrame:
    """Server days with at least ``n`` hours peaking above ``hi`` and at least
    ``n`` hours peaking below ``lo``."""
    hourly = (perf.where(_month(month))
              .groupBy("server_id", "date", hour_of_text("time").alias("hour"))
              .agg(F.max("cpu").alias("peak")))
    return (hourly.groupBy("server_id", "date")
            .agg(F.count_if(F.col("peak") > F.lit(hi)).alias("busy"),
                 F.count_if(F.col("peak") < F.lit(lo)).alias("idle"))
            .where((F.col("busy") >= n) & (F.col("idle") >= n))
            .select("server_id", "date"))


# ------------------------------------------------------ servers, anomalies

def uniform_cpu_datacenters(servers: DataFrame, country: str = "spain") -> DataFrame:
    """Data centres in ``country`` (compared lower-cased, blanks kept) whose
    servers all have the same non-null CPU version."""
    return (servers.where(F.lower("country") == F.lit(country.lower()))
            .groupBy("datacenter_id")
            .agg(single_value("cpu_version").alias("uniform"), F.min("cpu_version").alias("cpu_version"))
            .where("uniform").select("datacenter_id", "cpu_version"))


def _anomaly_years(anomalies: DataFrame, first: int, last: int) -> DataFrame:
    return (anomalies.withColumn("year", year_of_text("timestamp"))
            .where(F.col("year").between(first, last)))


def servers_with_anomalous_year(anomalies: DataFrame, first: int = 2010, last: int = 2018,
                                thr: float = 100.0, n: int = 2) -> DataFrame:
    return (_anomaly_years(anomalies, first, last).where(F.col("value") > F.lit(thr))
            .groupBy("server_id", "year").agg(F.count(F.lit(1)).alias("k"))
            .where(F.col("k") >= n).select("server_id").distinct())


def healthy_datacenters(servers: DataFrame, anomalies: DataFrame, first: int = 2010,
                        last: int = 2018, limit: int = 2) -> DataFrame:
    """Data centres where every server (including those without anomalies)
    had at most ``limit`` anomalies in the years ``first``..``last``."""
    counts = (_anomaly_years(anomalies, first, last)
              .groupBy("server_id").agg(F.count(F.lit(1)).alias("k")))
    per_server = join_left_default(servers.select("server_id", "datacenter_id"), counts,
                                   ["server_id"], {"k": 0})
    return (per_server.groupBy("datacenter_id").agg(group_all(F.col("k") <= limit).alias("ok"))
            .where("ok").select("datacenter_id"))


def perf_calendar_fields(perf: DataFrame) -> DataFrame:
    ts = timestamp_of_texts("date", "time")
    return (perf.withColumn("ts", ts)
            .select("server_id", "ts",
                    F.year("ts").alias("year"), F.month("ts").alias("month"),
                    F.dayofmonth("ts").alias("day"), weekday_abbrev("ts").alias("weekday"),
                    F.hour("ts").alias("hour"), "cpu", "ram"))


def server_measurements(perf: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Load samples and anomaly readings as one table, duplicates kept."""
    a = perf.select("server_id", F.concat_ws("_", "date", "time").alias("stamp"),
                    F.col("cpu").alias("value"), F.lit("perf").alias("source"))
    b = anomalies.select("server_id", F.col("timestamp").alias("stamp"), "value",
                         F.lit("anomalies").alias("source"))
    return union_all(a, b)


# ------------------------------------------------------------------ jobs

def agg_global_max_job(spark: SparkSession, root: str) -> DataFrame:
    return agg_global_max(Tables(spark, root).perf)


def agg_global_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return agg_global_mean(Tables(spark, root).perf)


def agg_max_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    return agg_max_by_key(Tables(spark, root).perf)


def top_k_values_job(spark: SparkSession, root: str) -> DataFrame:
    return top_k_values(Tables(spark, root).perf)


def rows_at_max_job(spark: SparkSession, root: str) -> DataFrame:
    return perf_rows_at_max(Tables(spark, root).perf)


def dates_at_max_job(spark: SparkSession, root: str) -> DataFrame:
    return dates_at_max(Tables(spark, root).perf)


def repeated_exceedances_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_exceedances(Tables(spark, root).perf)


def exceedance_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return exceedance_dates(Tables(spark, root).perf)


def exceedance_dates_all_sensors_job(spark: SparkSession, root: str) -> DataFrame:
    return exceedance_dates_all_sensors(Tables(spark, root).perf)


def sensors_by_exceedances_job(spark: SparkSession, root: str) -> DataFrame:
    return sensors_by_exceedances(Tables(spark, root).perf)


def top_k_sensors_job(spark: SparkSession, root: str) -> DataFrame:
    return top_k_sensors(Tables(spark, root).perf)


def overloaded_server_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return overloaded_server_hours(Tables(spark, root).perf)


def busy_working_hour_servers_job(spark: SparkSession, root: str) -> DataFrame:
    return busy_working_hour_servers(Tables(spark, root).perf)


def unbalanced_server_days_job(spark: SparkSession, root: str) -> DataFrame:
    return unbalanced_server_days(Tables(spark, root).perf)


def uniform_cpu_datacenters_job(spark: SparkSession, root: str) -> DataFrame:
    return uniform_cpu_datacenters(Tables(spark, root).servers)


def servers_with_anomalous_year_job(spark: SparkSession, root: str) -> DataFrame:
    return servers_with_anomalous_year(Tables(spark, root).anomalies)


def healthy_datacenters_job(spark: SparkSession, root: str) -> DataFrame:
    """The healthy data centres; their number is reported when computed."""
    t = Tables(spark, root)
    return report_rows(healthy_datacenters(t.servers, t.anomalies), "healthy_datacenters")


def healthy_datacenters_report(spark: SparkSession, root: str) -> int:
    """The number of healthy data centres."""
    return report_count(healthy_datacenters_job(spark, root), "healthy_datacenters")


def perf_calendar_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return perf_calendar_fields(Tables(spark, root).perf)


def set_union_all_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return server_measurements(t.perf, t.anomalies)


# ---------------------------------- the same results as DuckDB statements

AGG_GLOBAL_MAX_SQL = "SELECT max(cpu) AS max_cpu FROM perf"

AGG_GLOBAL_MEAN_SQL = """
SELECT sum(cpu) AS total, count(cpu) AS n, sum(cpu) / nullif(count(cpu), 0) AS mean FROM perf
"""

AGG_MAX_BY_KEY_SQL = "SELECT server_id, max(cpu) AS max_cpu FROM perf GROUP BY server_id"

TOP_K_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cpu DESC) AS INTEGER) AS pos, cpu
FROM perf WHERE cpu IS NOT NULL ORDER BY cpu DESC LIMIT 3
"""

ROWS_AT_MAX_SQL = "SELECT * FROM perf WHERE cpu = (SELECT max(cpu) FROM perf)"

DATES_AT_MAX_SQL = "SELECT date FROM perf WHERE cpu = (SELECT max(cpu) FROM perf)"

REPEATED_EXCEEDANCES_SQL = """
SELECT server_id, count(*) AS n FROM perf WHERE cpu > 50 GROUP BY server_id HAVING count(*) > 1
"""

EXCEEDANCE_DATES_SQL = """
SELECT server_id, list_sort(list(date)) AS dates FROM perf WHERE cpu > 50 GROUP BY server_id
"""

EXCEEDANCE_DATES_ALL_SENSORS_SQL = """
SELECT server_id, list_sort(coalesce(list(date) FILTER (WHERE cpu > 50), [])) AS dates
FROM perf GROUP BY server_id
"""

SENSORS_BY_EXCEEDANCES_SQL = """
SELECT count(*) AS n, server_id FROM perf WHERE cpu > 50 GROUP BY server_id ORDER BY n DESC
"""

TOP_K_SENSORS_SQL = """
SELECT CAST(count_if(coalesce(cpu > 50, false)) AS BIGINT) AS n, server_id FROM perf GROUP BY server_id
ORDER BY n DESC, server_id DESC LIMIT 2
"""

OVERLOADED_SERVER_HOURS_SQL = """
SELECT server_id, CAST(split_part(time, ':', 1) AS INTEGER) AS hour,
       avg(cpu) AS mean_cpu, avg(ram) AS mean_ram
FROM perf WHERE starts_with(date, '2018/05')
GROUP BY server_id, split_part(time, ':', 1)
HAVING avg(cpu) > 60 AND avg(ram) > 60
"""

BUSY_WORKING_HOUR_SERVERS_SQL = """
SELECT server_id, count(*) AS n FROM perf
WHERE starts_with(date, '2018/05') AND CAST(split_part(time, ':', 1) AS INTEGER) BETWEEN 9 AND 17
  AND cpu >= 90
GROUP BY server_id HAVING count(*) >= 2
"""

UNBALANCED_SERVER_DAYS_SQL = """
WITH h AS (
  SELECT server_id, date, split_part(time, ':', 1) AS hour, max(cpu) AS peak
  FROM perf WHERE starts_with(date, '2018/05') GROUP BY ALL)
SELECT server_id, date FROM h GROUP BY server_id, date
HAVING count_if(peak > 90) >= 8 AND count_if(peak < 10) >= 8
"""

UNIFORM_CPU_DATACENTERS_SQL = """
SELECT datacenter_id, min(cpu_version) AS cpu_version FROM servers
WHERE lower(country) = 'spain' GROUP BY datacenter_id
HAVING count(cpu_version) = count(*) AND min(cpu_version) = max(cpu_version)
"""

SERVERS_WITH_ANOMALOUS_YEAR_SQL = """
SELECT DISTINCT server_id FROM (
  SELECT server_id, TRY_CAST(split_part(timestamp, '/', 1) AS INTEGER) AS y, count(*) AS k
  FROM anomalies WHERE value > 100 GROUP BY ALL) t
WHERE y BETWEEN 2010 AND 2018 AND k >= 2
"""

HEALTHY_DATACENTERS_SQL = """
WITH k AS (
  SELECT server_id, count(*) AS k FROM anomalies
  WHERE TRY_CAST(split_part(timestamp, '/', 1) AS INTEGER) BETWEEN 2010 AND 2018
  GROUP BY server_id)
SELECT s.datacenter_id FROM servers s LEFT JOIN k ON k.server_id = s.server_id
GROUP BY s.datacenter_id HAVING bool_and(coalesce(k.k, 0) <= 2)
"""

PERF_CALENDAR_FIELDS_SQL = """
WITH p AS (
  SELECT *, TRY_CAST(replace(date, '/', '-') || ' ' || time AS TIMESTAMP) AS ts FROM perf)
SELECT server_id, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, strftime(ts, '%a') AS weekday,
       CAST(hour(ts) AS INTEGER) AS hour, cpu, ram
FROM p
"""

SET_UNION_ALL_SQL = """
SELECT server_id, date || '_' || time AS stamp, cpu AS value, 'perf' AS source FROM perf
UNION ALL
SELECT server_id, timestamp AS stamp, value, 'anomalies' AS source FROM anomalies
"""
