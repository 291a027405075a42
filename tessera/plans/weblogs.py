"""Web access logs: clients that mention a term, and the visits of every client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import ntz_of_epoch
from tessera.plans.common import result_path, save_table
from tessera.sources.sinks import split_valid
from tessera.sources.tables import Tables


def filter_lines(logs: DataFrame, term: str) -> DataFrame:
    """Log lines (column ``line``) containing ``term``, case-sensitive."""
    return logs.where(F.col("line").contains(term))


def distinct_client_ips(logs: DataFrame, term: str = "google") -> DataFrame:
    """Distinct text before ' - - ' (the client address) of lines with ``term``.
    Lines with ``-`` there have no address and are left out."""
    return (filter_lines(logs, term)
            .select(F.substring_index("line", " - - ", 1).alias("ip")).where("ip <> '-'").distinct())


# CLIENT - - [dd/MMM/yyyy:HH:mm:ss +hhmm] "REQUEST" STATUS BYTES "REFERRER" "AGENT"
REQUEST_LINE = (r'^(\S+) - - \[(\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
                r'"[^"]*" \d{3} (\d+|-) "[^"]*" "[^"]*"\z')
VISIT_GAP = 30 * 60  # seconds


def parse_requests(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests, quarantine): client, instant in Unix seconds and bytes of each
    well-formed line, and the other lines unchanged with reason 'malformed'."""
    line = F.col("line")
    second = F.unix_seconds(F.try_to_timestamp(F.regexp_extract(line, REQUEST_LINE, 2), F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
    parsed = logs.select("line", second.alias("second"))
    valid, quarantine = split_valid(parsed, F.col("second").isNotNull(), "malformed")
    sent = F.coalesce(F.regexp_extract(line, REQUEST_LINE, 3).try_cast("bigint"), F.lit(0))
    return (valid.select(F.regexp_extract(line, REQUEST_LINE, 1).alias("client"), "second", sent.alias("bytes")),
            quarantine.drop("second"))


def visits(requests: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Each client's visits: requests that follow one another by at most ``gap`` seconds.

    Requests of one client in the same ``gap`` seconds of the clock always belong
    together. They are added up first, before the shuffle, so a crawler's
    visits are ordered from a few rows a day."""
    parts = (requests.groupBy("client", F.floor(F.col("second") / gap).alias("cell"))
             .agg(F.min("second").alias("first"), F.max("second").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")))
    order = Window.partitionBy("client").orderBy("cell")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    return (parts.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(order))
            .groupBy("client", "visit").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                            F.sum("n").alias("requests"), F.sum("bytes").alias("bytes"))
            .select("client", ntz_of_epoch("first").alias("visit_start"), ntz_of_epoch("last").alias("visit_end"), "requests", "bytes"))


# ------------------------------------------------------------------ jobs

def distinct_client_ips_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_client_ips(Tables(spark, root).weblog)


def weblog_visits_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the malformed lines to a quarantine output and the visits to a table."""
    requests, malformed = parse_requests(Tables(spark, root).weblog)
    save_table(malformed, result_path(spark, "weblog_quarantine", root))
    return save_table(visits(requests), result_path(spark, "weblog_visits", root))


# ---------------------------------- the same results as DuckDB statements

DISTINCT_CLIENT_IPS_SQL = """
SELECT DISTINCT split_part(line, ' - - ', 1) AS ip FROM weblog WHERE contains(line, 'google') AND split_part(line, ' - - ', 1) <> '-'
"""

WEBLOG_VISITS_SQL = r"""
WITH parts AS (
  SELECT regexp_extract(line, '^(\S+) - - \[([^\]]*)\] "[^"]*" \d{3} (\d+|-) "[^"]*" "[^"]*"$', ['client', 'time', 'bytes']) AS p
  FROM weblog
  WHERE regexp_full_match(line, '\S+ - - \[\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "[^"]*" \d{3} (\d+|-) "[^"]*" "[^"]*"')),
r AS (SELECT p.client AS client, coalesce(TRY_CAST(p.bytes AS BIGINT), 0) AS bytes,
             try_strptime(p.time, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS t FROM parts),
b AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM r WHERE t IS NOT NULL WINDOW w AS (PARTITION BY client ORDER BY t)),
v AS (SELECT *, sum(begins) OVER (PARTITION BY client ORDER BY t) AS visit FROM b)
SELECT client, min(t) AS visit_start, max(t) AS visit_end, count(*) AS requests, sum(bytes) AS bytes FROM v GROUP BY client, visit
"""
