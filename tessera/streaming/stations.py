"""Station monitoring over the stream of occupancy readings.

Windows follow event time (the reading's ``ts``), not arrival, so a replay
gives the same windows as the batch grouping. Readings may arrive up to
three hours late; that is the watermark delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ranking import best_per_group
from tessera.plans.common import publish_run, read_published
from tessera.plans.stations import is_valid_reading
from tessera.sources.tables import SCHEMAS, Tables
from tessera.streaming.io import (
    EVENT_TIME, latest_versions, run_append, run_changelog, stream_locations, table_stream,
    window_bounds, with_event_time,
)

LATENESS = "3 hours"
WINDOW = "2 seconds"

_NTZ, _L, _I = T.TimestampNTZType(), T.LongType(), T.IntegerType()
FULL_COUNT_SCHEMA = T.StructType([T.StructField("window_start", _NTZ), T.StructField("window_end", _NTZ),
                                  T.StructField("n", _L)])
DISTINCT_FULL_SCHEMA = T.StructType([T.StructField("window_start", _NTZ),
                                     T.StructField("window_end", _NTZ),
                                     T.StructField("station_id", _L)])
MAX_FREE_SCHEMA = T.StructType([T.StructField("window_start", _NTZ), T.StructField("window_end", _NTZ),
                                T.StructField("max_free", _I)])


def _full() -> F.Column:
    return F.coalesce(F.col("free_slots") == 0, F.lit(False))


# -------------------------------------------------- stream transformations

def full_readings(readings: DataFrame) -> DataFrame:
    """Time and station of every reading that shows the station full."""
    return readings.where(F.col("free_slots") == 0).select("ts", "station_id")


def full_count(readings: DataFrame, size: str = WINDOW, delay: str = LATENESS) -> DataFrame:
    return (with_event_time(readings, delay=delay)
            .groupBy(F.window(EVENT_TIME, size))
            .agg(F.count_if(_full()).alias("n"))
            .select(*window_bounds(), "n"))


def distinct_full_stations(readings: DataFrame, size: str = WINDOW, delay: str = LATENESS) -> DataFrame:
    return (with_event_time(readings.where(_full()), delay=delay)
            .groupBy(F.window(EVENT_TIME, size), "station_id").agg(F.count(F.lit(1)).alias("k"))
            .select(*window_bounds(), "station_id"))


def max_free_slots(readings: DataFrame, size: str = WINDOW, delay: str = LATENESS) -> DataFrame:
    return (with_event_time(readings, delay=delay)
            .groupBy(F.window(EVENT_TIME, size)).agg(F.max("free_slots").alias("max_free"))
            .select(*window_bounds(), "max_free"))


def enrich_full_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Full readings tagged with the station name (stream-static join;
    readings of unknown stations drop out)."""
    return (readings.where(F.col("free_slots") == 0)
            .join(stations.select("station_id", "name"), "station_id").select("ts", "name"))


def newest_readings(readings: DataFrame) -> DataFrame:
    """Per station, the valid reading with the latest ts; of several with that
    ts, the one with the fewest free and then used slots, nulls last."""
    order = [F.desc("ts"), F.asc_nulls_last("free_slots"), F.asc_nulls_last("used_slots")]
    return best_per_group(readings.where(is_valid_reading()).select(*SCHEMAS["register"].names), ["station_id"], order)


def run_status(readings: DataFrame, place: str, checkpoint: str, available_now: bool = True):
    """Keep the newest reading of every station published under ``place``.

    Each batch is merged with the last published status and published as a new
    run, so readers always see a complete table. Merging a batch again changes
    nothing, and a late reading counts by its ts however late it comes."""
    def merge(batch: DataFrame, _: int) -> None:
        known = read_published(batch.sparkSession, place, SCHEMAS["register"])
        publish_run(newest_readings(known.unionByName(newest_readings(batch))), place)

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime="2 seconds").start()


# ---------------------------------------------------------------- jobs

def live_station_status_job(spark: SparkSession, root: str) -> DataFrame:
    place, ckpt = stream_locations(spark, "live_station_status", root, "register")
    run_status(table_stream(spark, root, "register"), place, ckpt)
    return read_published(spark, place, SCHEMAS["register"])


def _run_append(spark: SparkSession, name: str, root: str, df: DataFrame, static: DataFrame | None = None) -> DataFrame:
    path, ckpt = stream_locations(spark, name, root, "register", static)
    return run_append(df, path, ckpt)


def _run_changelog(spark: SparkSession, name: str, root: str, df: DataFrame,
                   keys: list[str], schema: T.StructType) -> DataFrame:
    path, ckpt = stream_locations(spark, name, root, "register")
    run_changelog(df, path, ckpt)
    return latest_versions(spark, path, keys, schema)


def stream_full_stations_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_append(spark, "stream_full_stations", root,
                       full_readings(table_stream(spark, root, "register")))


def stream_full_count_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_changelog(spark, "stream_full_count", root,
                          full_count(table_stream(spark, root, "register")),
                          ["window_start"], FULL_COUNT_SCHEMA)


def stream_distinct_full_stations_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_changelog(spark, "stream_distinct_full_stations", root,
                          distinct_full_stations(table_stream(spark, root, "register")),
                          ["window_start", "station_id"], DISTINCT_FULL_SCHEMA)


def stream_max_free_slots_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_changelog(spark, "stream_max_free_slots", root,
                          max_free_slots(table_stream(spark, root, "register")),
                          ["window_start"], MAX_FREE_SCHEMA)


def stream_enrich_stations_job(spark: SparkSession, root: str) -> DataFrame:
    stations = Tables(spark, root).stations
    return _run_append(spark, "stream_enrich_stations", root,
                       enrich_full_readings(table_stream(spark, root, "register"), stations),
                       stations.select("station_id", "name"))


def archive_stream(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                   available_now: bool = True):
    """Archive readings arriving as Parquet files in ``folder`` into the
    table at ``table_path``; progress in ``checkpoint`` makes every file
    land exactly once across restarts."""
    from tessera.streaming.io import file_stream
    return run_append(file_stream(spark, folder, SCHEMAS["register"]), table_path, checkpoint,
                      available_now=available_now)


def register_stream_archive_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_append(spark, "register_stream_archive", root, table_stream(spark, root, "register"))


# ---------------------------------- the same results as DuckDB statements

def _bucket(seconds: int, shift: int = 0) -> str:
    return (f"make_timestamp(CAST((floor(epoch(ts) / {seconds}) * {seconds} - {shift}) "
            f"* 1000000 AS BIGINT))")


STREAM_FULL_STATIONS_SQL = "SELECT ts, station_id FROM register WHERE free_slots = 0"

STREAM_FULL_COUNT_SQL = f"""
SELECT {_bucket(2)} AS window_start, {_bucket(2)} + INTERVAL 2 SECOND AS window_end,
       count_if(coalesce(free_slots = 0, false)) AS n
FROM register GROUP BY 1
"""

STREAM_DISTINCT_FULL_STATIONS_SQL = f"""
SELECT DISTINCT {_bucket(2)} AS window_start, {_bucket(2)} + INTERVAL 2 SECOND AS window_end, station_id
FROM register WHERE free_slots = 0
"""

STREAM_MAX_FREE_SLOTS_SQL = f"""
SELECT {_bucket(2)} AS window_start, {_bucket(2)} + INTERVAL 2 SECOND AS window_end,
       max(free_slots) AS max_free
FROM register GROUP BY 1
"""

STREAM_ENRICH_STATIONS_SQL = """
SELECT r.ts, s.name FROM register r JOIN stations s ON s.station_id = r.station_id WHERE r.free_slots = 0
"""

REGISTER_STREAM_ARCHIVE_SQL = "SELECT station_id, ts, used_slots, free_slots FROM register"

LIVE_STATION_STATUS_SQL = """
SELECT station_id, ts, used_slots, free_slots FROM register WHERE used_slots > 0 OR free_slots > 0
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, free_slots NULLS LAST, used_slots NULLS LAST) = 1
"""
