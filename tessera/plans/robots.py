"""Robot failure analyses over ``plants``, ``robots`` and ``failures``.

``failures`` dates are ``yyyy/MM/dd`` texts and one robot can hold a tenth
of the rows, so per-robot work is done with aggregations combined map-side
(or keyed by robot and date) rather than windows over whole robots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import date_of_text, year_of_text
from tessera.operators.aggregates import period_counts
from tessera.operators.joins import join_left_default
from tessera.operators.ranking import best_per_group, rows_at_group_max, rows_at_max, top_k
from tessera.operators.sets import distinct_rows, subtract_keep_duplicates
from tessera.sources.tables import Tables

ITALY = "Italy"


def _year_prefix(year: int) -> Column:
    return F.col("date").startswith(f"{year}/")


def failures_distinct(failures: DataFrame) -> DataFrame:
    return distinct_rows(failures, ["robot_id", "failure_type", "date", "time"])


def failure_days_without_jam(failures: DataFrame, year: int = 2021, jam: str = "Jam") -> DataFrame:
    """(robot, date) of every failure in ``year`` minus the robot-days that had
    a ``jam``; surviving duplicates stay."""
    a = failures.where(_year_prefix(year)).select("robot_id", "date")
    b = failures.where(_year_prefix(year) & (F.col("failure_type") == F.lit(jam))).select("robot_id", "date")
    return subtract_keep_duplicates(a, b)


def _robot_failure_counts(failures: DataFrame) -> DataFrame:
    return failures.groupBy("robot_id").agg(F.count(F.lit(1)).alias("k"))


def plant_max_robot_failures(plants: DataFrame, robots: DataFrame, failures: DataFrame) -> DataFrame:
    """Per plant: failures of its most failure-prone robot, 0 when none."""
    per_plant = (_robot_failure_counts(failures).join(robots.select("robot_id", "plant_id"), "robot_id")
                 .groupBy("plant_id").agg(F.max("k").alias("max_failures")))
    return join_left_default(plants.select("plant_id"), per_plant, ["plant_id"], {"max_failures": 0})


def distinct_failure_types(failures: DataFrame, year: int = 2018) -> DataFrame:
    return (failures.where(F.col("date").contains(str(year)))
            .agg(F.count_distinct("failure_type").alias("n")))


def _italian_plants(plants: DataFrame, country: str) -> DataFrame:
    return plants.where(F.col("country") == F.lit(country)).select("plant_id", "city")


def cities_with_most_robots(plants: DataFrame, robots: DataFrame, country: str = ITALY) -> DataFrame:
    counts = (_italian_plants(plants, country).join(robots.select("plant_id"), "plant_id")
              .groupBy("city").agg(F.count(F.lit(1)).alias("n")))
    return rows_at_max(counts, "n")


def cities_above_mean_robots(plants: DataFrame, robots: DataFrame, country: str = ITALY) -> DataFrame:
    """Cities of ``country`` with more robots than the mean per city; cities
    without robots count in the mean with 0."""
    italian = _italian_plants(plants, country)
    counts = (italian.join(robots.select("plant_id"), "plant_id")
              .groupBy("city").agg(F.count(F.lit(1)).alias("n")))
    cities = join_left_default(italian.select("city").distinct(), counts, ["city"], {"n": 0})
    mean = cities.select(F.avg("n")).scalar()
    return cities.where(F.col("n") > mean)


def robots_with_rising_outages(plants: DataFrame, robots: DataFrame, failures: DataFrame,
                               y0: int = 2020, y1: int = 2021) -> DataFrame:
    """Robots out of order on more distinct days in ``y1`` than in ``y0``,
    with the city of their plant."""
    counts = period_counts(failures, ["robot_id"], year_of_text("date"), [y0, y1],
                           ["d0", "d1"], distinct="date")
    rising = counts.where(F.col("d1") > F.col("d0")).select("robot_id")
    return (rising.join(robots.select("robot_id", "plant_id"), "robot_id")
            .join(plants.select("plant_id", "city"), "plant_id")
            .select("robot_id", "city"))


def peak_outage_windows(robots: DataFrame, failures: DataFrame, days: int = 3) -> DataFrame:
    """Per plant, the ``days``-long windows [d, d + days - 1] with the most
    distinct robots out of order; every start within reach of a record is a
    candidate, ties included."""
    downs = (failures.select("robot_id", date_of_text("date").alias("day")).where(F.col("day").isNotNull())
             .distinct().join(robots.select("robot_id", "plant_id"), "robot_id"))
    starts = downs.select(
        "plant_id", "robot_id",
        F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day"))).alias("start_date"))
    counts = (starts.distinct().groupBy("plant_id", "start_date")
              .agg(F.count(F.lit(1)).alias("n")))
    return rows_at_group_max(counts, ["plant_id"], "n").select("plant_id", "start_date", "n")


def worst_failure_date(failures: DataFrame, cause: str = "brokenmotherboard") -> DataFrame:
    counts = (failures.where(F.lower("failure_type") == F.lit(cause.lower()))
              .groupBy("date").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, [F.col("n").desc(), date_of_text("date"), "date"], 1)


def robots_with_rising_failures(robots: DataFrame, failures: DataFrame, failure_type: str = "Engine",
                                y0: int = 2017, y1: int = 2018) -> DataFrame:
    counts = period_counts(failures.where(F.col("failure_type") == F.lit(failure_type)),
                           ["robot_id"], year_of_text("date"), [y0, y1], ["c0", "c1"])
    return (counts.where(F.col("c1") > F.col("c0")).select("robot_id")
            .join(robots.select("robot_id", "plant_id"), "robot_id"))


def robots_with_varied_failures(failures: DataFrame, year: int = 2018, n: int = 5,
                                types: int = 2) -> DataFrame:
    """Robots with at least ``n`` failures in ``year`` of at least two types."""
    if types != 2:
        raise ValueError("only 'at least two types' is supported")
    return (failures.where(F.col("date").contains(str(year)))
            .groupBy("robot_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 (F.min("failure_type") != F.max("failure_type")).alias("varied"))
            .where((F.col("n") >= n) & F.col("varied")).select("robot_id", "n"))


def consecutive_day_failures(failures: DataFrame) -> DataFrame:
    """(robot, d) where the robot failed on d and on the next calendar day;
    an equi-join on (robot, day) rather than a window over each robot."""
    days = (failures.select("robot_id", date_of_text("date").alias("first_date"))
            .where(F.col("first_date").isNotNull()).distinct())
    following = days.select("robot_id", F.date_sub("first_date", 1).alias("first_date"))
    return days.join(following, ["robot_id", "first_date"], "left_semi")


def latest_failure_per_robot(failures: DataFrame, year: int = 2022) -> DataFrame:
    """Each robot's last failure of ``year``: latest date, then time, then the
    smallest failure type."""
    return best_per_group(
        failures.where(_year_prefix(year)).select("robot_id", "failure_type", "date", "time"),
        ["robot_id"], [F.col("date").desc(), F.col("time").desc(), "failure_type"])


def most_failed_robots(robots: DataFrame, failures: DataFrame, year: int = 2022) -> DataFrame:
    counts = (failures.where(_year_prefix(year)).groupBy("robot_id")
              .agg(F.count(F.lit(1)).alias("n"))
              .join(robots.select("robot_id", "plant_id"), "robot_id")
              .select("robot_id", "plant_id", "n"))
    return rows_at_max(counts, "n")


def single_robot_plants(robots: DataFrame) -> DataFrame:
    return (robots.groupBy("plant_id")
            .agg(F.count(F.lit(1)).alias("k"), F.min("robot_id").alias("robot_id"))
            .where(F.col("k") == 1).select("plant_id", "robot_id"))


# ------------------------------------------------------------------ jobs

def failures_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    return failures_distinct(Tables(spark, root).failures)


def set_subtract_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_days_without_jam(Tables(spark, root).failures)


def plant_max_robot_failures_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plant_max_robot_failures(t.plants, t.robots, t.failures)


def distinct_failure_types_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_failure_types(Tables(spark, root).failures)


def cities_with_most_robots_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cities_with_most_robots(t.plants, t.robots)


def cities_above_mean_robots_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cities_above_mean_robots(t.plants, t.robots)


def robots_with_rising_outages_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return robots_with_rising_outages(t.plants, t.robots, t.failures)


def peak_outage_windows_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return peak_outage_windows(t.robots, t.failures)


def worst_failure_date_job(spark: SparkSession, root: str) -> DataFrame:
    return worst_failure_date(Tables(spark, root).failures)


def robots_with_rising_failures_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return robots_with_rising_failures(t.robots, t.failures)


def robots_with_varied_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return robots_with_varied_failures(Tables(spark, root).failures)


def consecutive_day_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return consecutive_day_failures(Tables(spark, root).failures)


def latest_failure_per_robot_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_failure_per_robot(Tables(spark, root).failures)


def most_failed_robots_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return most_failed_robots(t.robots, t.failures)


def single_robot_plants_job(spark: SparkSession, root: str) -> DataFrame:
    return single_robot_plants(Tables(spark, root).robots)


# ---------------------------------- the same results as DuckDB statements

FAILURES_DISTINCT_SQL = "SELECT DISTINCT robot_id, failure_type, date, time FROM failures"

SET_SUBTRACT_SQL = """
SELECT robot_id, date FROM failures a WHERE starts_with(date, '2021/')
AND NOT EXISTS (SELECT 1 FROM failures b WHERE b.failure_type = 'Jam'
                AND b.robot_id IS NOT DISTINCT FROM a.robot_id AND b.date IS NOT DISTINCT FROM a.date)
"""

PLANT_MAX_ROBOT_FAILURES_SQL = """
WITH k AS (SELECT robot_id, count(*) AS k FROM failures GROUP BY robot_id),
m AS (SELECT r.plant_id, max(k.k) AS m FROM k JOIN robots r ON r.robot_id = k.robot_id GROUP BY r.plant_id)
SELECT p.plant_id, coalesce(m.m, 0) AS max_failures FROM plants p LEFT JOIN m ON m.plant_id = p.plant_id
"""

DISTINCT_FAILURE_TYPES_SQL = """
SELECT count(DISTINCT failure_type) AS n FROM failures WHERE contains(date, '2018')
"""

CITIES_WITH_MOST_ROBOTS_SQL = """
WITH c AS (SELECT p.city, count(*) AS n FROM plants p JOIN robots r ON r.plant_id = p.plant_id
           WHERE p.country = 'Italy' GROUP BY p.city)
SELECT city, n FROM c WHERE n = (SELECT max(n) FROM c)
"""

CITIES_ABOVE_MEAN_ROBOTS_SQL = """
WITH cities AS (SELECT DISTINCT city FROM plants WHERE country = 'Italy'),
c AS (SELECT p.city, count(*) AS n FROM plants p JOIN robots r ON r.plant_id = p.plant_id
      WHERE p.country = 'Italy' GROUP BY p.city),
a AS (SELECT cities.city, coalesce(c.n, 0) AS n FROM cities LEFT JOIN c ON c.city = cities.city)
SELECT city, n FROM a WHERE n > (SELECT avg(n) FROM a)
"""

ROBOTS_WITH_RISING_OUTAGES_SQL = """
WITH d AS (
  SELECT robot_id,
         count(DISTINCT date) FILTER (WHERE split_part(date, '/', 1) = '2021') AS d1,
         count(DISTINCT date) FILTER (WHERE split_part(date, '/', 1) = '2020') AS d0
  FROM failures GROUP BY robot_id)
SELECT d.robot_id, p.city FROM d JOIN robots r ON r.robot_id = d.robot_id
JOIN plants p ON p.plant_id = r.plant_id WHERE d.d1 > d.d0
"""

PEAK_OUTAGE_WINDOWS_SQL = """
WITH downs AS (
  SELECT DISTINCT r.plant_id, f.robot_id, TRY_CAST(replace(f.date, '/', '-') AS DATE) AS day
  FROM failures f JOIN robots r ON r.robot_id = f.robot_id),
starts AS (
  SELECT DISTINCT plant_id, robot_id, CAST(day - INTERVAL (k) DAY AS DATE) AS start_date
  FROM downs, range(0, 3) t(k) WHERE day IS NOT NULL),
c AS (SELECT plant_id, start_date, count(*) AS n FROM starts GROUP BY ALL)
SELECT plant_id, start_date, n FROM c
QUALIFY n = max(n) OVER (PARTITION BY plant_id)
"""

WORST_FAILURE_DATE_SQL = """
SELECT date, count(*) AS n FROM failures WHERE lower(failure_type) = 'brokenmotherboard'
GROUP BY date ORDER BY n DESC, date LIMIT 1
"""

ROBOTS_WITH_RISING_FAILURES_SQL = """
WITH c AS (
  SELECT robot_id, count_if(split_part(date, '/', 1) = '2018') AS c1,
         count_if(split_part(date, '/', 1) = '2017') AS c0
  FROM failures WHERE failure_type = 'Engine' GROUP BY robot_id)
SELECT c.robot_id, r.plant_id FROM c JOIN robots r ON r.robot_id = c.robot_id WHERE c1 > c0
"""

ROBOTS_WITH_VARIED_FAILURES_SQL = """
SELECT robot_id, count(*) AS n FROM failures WHERE contains(date, '2018')
GROUP BY robot_id HAVING count(*) >= 5 AND count(DISTINCT failure_type) >= 2
"""

CONSECUTIVE_DAY_FAILURES_SQL = """
WITH d AS (SELECT DISTINCT robot_id, TRY_CAST(replace(date, '/', '-') AS DATE) AS day FROM failures)
SELECT a.robot_id, a.day AS first_date FROM d a
WHERE EXISTS (SELECT 1 FROM d b WHERE b.robot_id = a.robot_id AND b.day = a.day + 1)
"""

LATEST_FAILURE_PER_ROBOT_SQL = """
SELECT robot_id, failure_type, date, time FROM failures WHERE starts_with(date, '2022/')
QUALIFY row_number() OVER (PARTITION BY robot_id ORDER BY date DESC, time DESC, failure_type) = 1
"""

MOST_FAILED_ROBOTS_SQL = """
WITH c AS (SELECT f.robot_id, r.plant_id, count(*) AS n FROM failures f
           JOIN robots r ON r.robot_id = f.robot_id WHERE starts_with(f.date, '2022/') GROUP BY ALL)
SELECT robot_id, plant_id, n FROM c WHERE n = (SELECT max(n) FROM c)
"""

SINGLE_ROBOT_PLANTS_SQL = """
SELECT plant_id, min(robot_id) AS robot_id FROM robots GROUP BY plant_id HAVING count(*) = 1
"""
