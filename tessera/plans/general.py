"""General relational jobs over the robot, server and review tables: joins
of each kind, duplicate removal, day arithmetic, text and CSV outputs and
feature vectors. Each shows one operator on real tables at full size."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import date_of_text
from tessera.operators.joins import join_anti, join_left_default, join_semi
from tessera.operators.sets import distinct_rows
from tessera.plans.common import result_path
from tessera.plans.ml import assemble_features
from tessera.sources.files import scan_csv_header, scan_text
from tessera.sources.sinks import write_csv, write_text
from tessera.sources.tables import Tables


def failures_with_sites(failures: DataFrame, robots: DataFrame, plants: DataFrame) -> DataFrame:
    """Inner equi-join chain failures -> robots -> plants; repeated keys multiply."""
    return (failures.join(robots.select("robot_id", "plant_id"), "robot_id")
            .join(plants, "plant_id")
            .select("robot_id", "failure_type", "date", "time", "plant_id", "city", "country"))


def failures_in_country(failures: DataFrame, robots: DataFrame, plants: DataFrame,
                        country: str = "Italy") -> DataFrame:
    """Failures of robots whose plant is in ``country`` (semi-join, rows unchanged)."""
    local = join_semi(robots, plants.where(F.col("country") == F.lit(country)), ["plant_id"])
    return join_semi(failures, local, ["robot_id"])


def robots_without_failure_type(robots: DataFrame, failures: DataFrame,
                                failure_type: str = "Jam") -> DataFrame:
    """Robots with no failure of ``failure_type`` (anti-join on a filtered right side)."""
    return join_anti(robots, failures.where(F.col("failure_type") == F.lit(failure_type)), ["robot_id"])


def anomaly_counts(servers: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Every server with its number of anomaly rows, 0 when it has none."""
    counts = anomalies.groupBy("server_id").agg(F.count(F.lit(1)).alias("n_anomalies"))
    return join_left_default(servers.select("server_id"), counts, ["server_id"], {"n_anomalies": 0})


def same_day_failure_sequences(failures: DataFrame) -> DataFrame:
    """Pairs of failures of one robot on one day, of different types, the
    first earlier than the second: an equi-join on (robot, date) with
    non-equality conditions."""
    a = failures.select("robot_id", "date", F.col("time").alias("t1"), F.col("failure_type").alias("first_type"))
    b = failures.select("robot_id", "date", F.col("time").alias("t2"), F.col("failure_type").alias("second_type"))
    return (a.join(b, ["robot_id", "date"])
            .where((F.col("t1") < F.col("t2")) & (F.col("first_type") != F.col("second_type")))
            .select("robot_id", "date", "first_type", "second_type"))


def robot_days(failures: DataFrame) -> DataFrame:
    return distinct_rows(failures, ["robot_id", "date"])


def day_offsets(failures: DataFrame, n: int = 2) -> DataFrame:
    """Per distinct (robot, day): the day ``n`` days earlier and the whole
    calendar days since the robot's first failure."""
    days = robot_days(failures).select("robot_id", date_of_text("date").alias("day")).where(F.col("day").isNotNull())
    first = days.groupBy("robot_id").agg(F.min("day").alias("first_day"))
    return (days.join(first, "robot_id")
            .select("robot_id", "day", F.date_sub("day", n).alias("shifted"),
                    F.datediff("day", "first_day").alias("days_between")))


def review_features(reviews: DataFrame) -> DataFrame:
    """Vote counts, score and has-text flag packed into one feature vector,
    returned as an array for inspection."""
    flagged = reviews.withColumn("has_text", F.col("text").isNotNull())
    packed = assemble_features(flagged, ["helpfulness_numerator", "helpfulness_denominator", "score", "has_text"])
    return packed.select("review_id", vector_to_array("features").alias("features"))


def filter_period(df: DataFrame, column: str, first, last) -> DataFrame:
    """Rows whose ``column`` lies in [first, last] (inclusive both ends).

    For timestamps, ``last`` is a date and the whole day counts; the bound
    is written as ``< last + 1 day`` so the predicate reaches the scan."""
    c = F.col(column)
    if isinstance(first, str):
        return df.where(c.between(F.lit(first), F.lit(last)))
    from datetime import date, datetime, timedelta
    if isinstance(first, date) and not isinstance(first, datetime):
        lo = F.lit(datetime(first.year, first.month, first.day).isoformat(sep=" ")).cast("timestamp_ntz")
        nxt = last + timedelta(days=1)
        hi = F.lit(datetime(nxt.year, nxt.month, nxt.day).isoformat(sep=" ")).cast("timestamp_ntz")
        return df.where((c >= lo) & (c < hi))
    return df.where(c.between(F.lit(first), F.lit(last)))


def valid_rows(df: DataFrame, required: list[str], any_positive: list[str] | None = None) -> DataFrame:
    """Rows with every ``required`` column non-null and, when given, at least
    one ``any_positive`` column above 0 (a null counts as not above 0)."""
    out = df.dropna(subset=required) if required else df
    if any_positive:
        cond = F.lit(False)
        for name in any_positive:
            cond = cond | F.coalesce(F.col(name) > 0, F.lit(False))
        out = out.where(cond)
    return out


# ------------------------------------------------------------------ jobs


def filter_period_job(spark: SparkSession, root: str) -> DataFrame:
    """Ticks from 1 to 31 March 2017 inclusive."""
    from datetime import date
    return filter_period(Tables(spark, root).ticks, "ts", date(2017, 3, 1), date(2017, 3, 31))


def filter_valid_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Register readings showing at least one used or free slot."""
    return valid_rows(Tables(spark, root).register, ["station_id", "ts"], ["used_slots", "free_slots"])

def join_inner_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return failures_with_sites(t.failures, t.robots, t.plants)


def join_semi_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return failures_in_country(t.failures, t.robots, t.plants)


def join_anti_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return robots_without_failure_type(t.robots, t.failures)


def join_left_default_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return anomaly_counts(t.servers, t.anomalies)


def join_self_theta_job(spark: SparkSession, root: str) -> DataFrame:
    return same_day_failure_sequences(Tables(spark, root).failures)


def set_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    return robot_days(Tables(spark, root).failures)


def derive_day_offsets_job(spark: SparkSession, root: str) -> DataFrame:
    return day_offsets(Tables(spark, root).failures)


def ml_assemble_features_job(spark: SparkSession, root: str) -> DataFrame:
    return review_features(Tables(spark, root).reviews)


def sink_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Failures written as tab-separated text lines, read back as lines."""
    path = result_path(spark, "failure_lines", root)
    write_text(Tables(spark, root).failures, path, sep="\t")
    return scan_text(spark, path)


def sink_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly counts per server written as CSV with a header, read back
    under the declared types."""
    from pyspark.sql import types as T
    path = result_path(spark, "anomaly_counts_csv", root)
    write_csv(join_left_default_job(spark, root), path, header=True)
    schema = T.StructType([T.StructField("server_id", T.StringType()),
                           T.StructField("n_anomalies", T.LongType())])
    return scan_csv_header(spark, path, schema=schema)


# ---------------------------------- the same results as DuckDB statements

JOIN_INNER_SQL = """
SELECT f.robot_id, f.failure_type, f.date, f.time, r.plant_id, p.city, p.country
FROM failures f JOIN robots r ON r.robot_id = f.robot_id JOIN plants p ON p.plant_id = r.plant_id
"""
JOIN_SEMI_SQL = """
SELECT * FROM failures WHERE robot_id IN (
  SELECT robot_id FROM robots WHERE plant_id IN (SELECT plant_id FROM plants WHERE country = 'Italy'))
"""
JOIN_ANTI_SQL = """
SELECT * FROM robots r WHERE NOT EXISTS (
  SELECT 1 FROM failures f WHERE f.failure_type = 'Jam' AND f.robot_id = r.robot_id)
"""
JOIN_LEFT_DEFAULT_SQL = """
SELECT s.server_id, coalesce(a.n, 0) AS n_anomalies FROM servers s
LEFT JOIN (SELECT server_id, count(*) AS n FROM anomalies GROUP BY server_id) a ON a.server_id = s.server_id
"""
JOIN_SELF_THETA_SQL = """
SELECT a.robot_id, a.date, a.failure_type AS first_type, b.failure_type AS second_type
FROM failures a JOIN failures b ON a.robot_id = b.robot_id AND a.date = b.date
WHERE a.time < b.time AND a.failure_type <> b.failure_type
"""
SET_DISTINCT_SQL = "SELECT DISTINCT robot_id, date FROM failures"
DERIVE_DAY_OFFSETS_SQL = """
WITH d AS (SELECT DISTINCT robot_id, TRY_CAST(replace(date, '/', '-') AS DATE) AS day FROM failures),
d2 AS (SELECT * FROM d WHERE day IS NOT NULL)
SELECT robot_id, day, CAST(day - INTERVAL 2 DAY AS DATE) AS shifted,
       CAST(day - min(day) OVER (PARTITION BY robot_id) AS INTEGER) AS days_between FROM d2
"""
ML_ASSEMBLE_FEATURES_SQL = """
SELECT review_id, [CAST(helpfulness_numerator AS DOUBLE), CAST(helpfulness_denominator AS DOUBLE),
                   CAST(score AS DOUBLE), CASE WHEN text IS NULL THEN 0.0 ELSE 1.0 END] AS features
FROM reviews
"""
SINK_TEXT_SQL = """
SELECT concat_ws(chr(9), coalesce(robot_id, ''), coalesce(failure_type, ''), coalesce(date, ''), coalesce(time, '')) AS line FROM failures
"""
SINK_CSV_SQL = JOIN_LEFT_DEFAULT_SQL
FILTER_PERIOD_SQL = """
SELECT * FROM ticks WHERE ts >= TIMESTAMP '2017-03-01' AND ts < TIMESTAMP '2017-04-01'
"""
FILTER_VALID_ROWS_SQL = """
SELECT * FROM register WHERE station_id IS NOT NULL AND ts IS NOT NULL
AND (coalesce(used_slots > 0, false) OR coalesce(free_slots > 0, false))
"""
