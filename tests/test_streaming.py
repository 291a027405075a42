"""Streams equal their batch results, across several micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.session import input_tag, output_dir
from tessera.sources.tables import SCHEMAS, Tables
from tessera.streaming import stations as ss, ticks as tk
from tessera.streaming.io import file_stream, latest_versions, run_changelog
from tests.compare import assert_matches_sql, assert_same_rows

CASES = [
    (ss.stream_full_stations_job, ss.STREAM_FULL_STATIONS_SQL),
    (ss.stream_full_count_job, ss.STREAM_FULL_COUNT_SQL),
    (ss.stream_distinct_full_stations_job, ss.STREAM_DISTINCT_FULL_STATIONS_SQL),
    (ss.stream_max_free_slots_job, ss.STREAM_MAX_FREE_SLOTS_SQL),
    (ss.stream_enrich_stations_job, ss.STREAM_ENRICH_STATIONS_SQL),
    (ss.register_stream_archive_job, ss.REGISTER_STREAM_ARCHIVE_SQL),
    (tk.stream_price_variation_job, tk.STREAM_PRICE_VARIATION_SQL),
    (tk.stream_price_variation_sliding_job, tk.STREAM_PRICE_VARIATION_SLIDING_SQL),
    (tk.stream_historical_breakout_job, tk.STREAM_HISTORICAL_BREAKOUT_SQL),
    (tk.stream_historical_breakout_sliding_job, tk.STREAM_HISTORICAL_BREAKOUT_SLIDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_duckdb(spark, sf_dir, job, sql):
    n = assert_matches_sql(job(spark, sf_dir), sf_dir, sql)
    assert n > 0
    # a second run resumes from saved progress and changes nothing
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_on_odd_tables(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in its arrival (row) order, so
    each file continues in time and late rows stay as late as in the table."""
    os.makedirs(folder, exist_ok=True)
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    bounds = ordered.approxQuantile("_pos", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    out = []
    for p in range(parts):
        chunk = ordered.where((F.col("_pos") > edges[p]) & (F.col("_pos") <= edges[p + 1]))
        chunk.drop("_pos").coalesce(1).write.parquet(f"{folder}/part{p}")
        out.append(f"{folder}/part{p}")
    return out


def test_windows_over_many_batches_and_a_restart(spark, sf_dir, scratch_dir):
    register = Tables(spark, sf_dir).register
    staged = _split_into_files(spark, register, f"{scratch_dir}/staged", 4)
    inbox = f"{scratch_dir}/inbox"
    os.makedirs(inbox)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(f"{part}/{name}", f"{inbox}/f{i}-{name}")
        stream = file_stream(spark, inbox, SCHEMAS["register"])
        run_changelog(ss.full_count(stream), out, ckpt)   # one run per arriving file: a restart each time
    got = latest_versions(spark, out, ["window_start"], ss.FULL_COUNT_SCHEMA)
    assert_matches_sql(got, sf_dir, ss.STREAM_FULL_COUNT_SQL)


def test_archive_is_exactly_once_across_restarts(spark, sf_dir, scratch_dir):
    register = Tables(spark, sf_dir).register
    staged = _split_into_files(spark, register, f"{scratch_dir}/staged", 3)
    inbox = f"{scratch_dir}/inbox"
    os.makedirs(inbox)
    table, ckpt = f"{scratch_dir}/archive", f"{scratch_dir}/ckpt"
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(f"{part}/{name}", f"{inbox}/f{i}-{name}")
        ss.archive_stream(spark, inbox, table, ckpt)
        ss.archive_stream(spark, inbox, table, ckpt)          # rerun with nothing new
    assert_same_rows(spark.read.parquet(table), [tuple(r) for r in register.collect()])


def test_variation_exactly_half_percent_is_excluded(spark):
    t0 = dt.datetime(2017, 3, 1, 10, 0, 0)
    rows = [("A", t0, 199.0), ("A", t0 + dt.timedelta(seconds=5), 200.0),
            ("B", t0, 100.0), ("B", t0 + dt.timedelta(seconds=5), 101.0)]
    batch = spark.createDataFrame(rows, SCHEMAS["ticks"])
    from tessera.functions.calendar import utc_event_time
    ranges = (batch.withColumn("event_time", utc_event_time("ts"))
              .groupBy(F.window("event_time", "30 seconds"), "stock_id")
              .agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "stock_id", "lo", "hi"))
    assert [r.stock_id for r in tk.price_variation(ranges).collect()] == ["B"]


def test_readings_exactly_three_hours_late_still_count(spark, scratch_dir):
    t = dt.datetime(2015, 6, 1, 12, 0, 0)
    late = t - dt.timedelta(hours=3)
    batches = [[(1, t, 1, 0)], [(2, t + dt.timedelta(seconds=1), 1, 0)],
               [(3, late + dt.timedelta(seconds=1), 1, 0), (4, late, 1, 0),
                (5, late - dt.timedelta(seconds=1), 1, 0)]]   # the last is more than 3 h behind 12:00:01
    inbox, out, ckpt = f"{scratch_dir}/inbox", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    os.makedirs(inbox)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["register"]).coalesce(1).write.parquet(f"{scratch_dir}/stage{i}")
        for name in os.listdir(f"{scratch_dir}/stage{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{scratch_dir}/stage{i}/{name}", f"{inbox}/b{i}-{name}")
        run_changelog(ss.full_count(file_stream(spark, inbox, SCHEMAS["register"])), out, ckpt)
    got = {r.window_start: r.n for r in latest_versions(spark, out, ["window_start"], ss.FULL_COUNT_SCHEMA).collect()}
    assert got[late] == 2 and got[t] == 2
    assert late - dt.timedelta(seconds=2) not in got


@pytest.mark.parametrize("slide,first", [("30 seconds", {"B": (50, 0), "C": (50, 0)}), (None, {"C": (50, 30)})], ids=["sliding", "tumbling"])
def test_ticks_count_until_their_window_is_ten_minutes_past(spark, scratch_dir, slide, first):
    """Made-up ticks; when the last ones arrive, windows that ended by 11:50:45 are closed."""
    def at(*time):
        return dt.datetime(2017, 3, 1, *time)

    batches = [[("A", at(12, 0, 10), 100.0)], [("A", at(12, 0, 45), 100.0), ("D", None, 7.0)],
               [("B", at(11, 50, 5), 100.0), ("B", at(11, 50, 20), 102.0), ("C", at(11, 50, 35), 100.0), ("C", at(11, 50, 50), 102.0),
                ("C", at(11, 50, 55), None), ("E", at(11, 49, 0), 100.0), ("E", at(11, 49, 5), 102.0)]]
    os.makedirs(f"{scratch_dir}/inbox")
    ranges = tk.window_ranges(file_stream(spark, f"{scratch_dir}/inbox/*", SCHEMAS["ticks"]), "60 seconds" if slide else "30 seconds", slide)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["ticks"]).coalesce(1).write.parquet(f"{scratch_dir}/inbox/{i}")
        run_changelog(tk.price_variation(ranges), f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    got = latest_versions(spark, f"{scratch_dir}/out", ["window_start", "stock_id"], tk.price_variation(ranges).schema).collect()
    assert {stock: min(r.window_start for r in got if r.stock_id == stock) for stock in {r.stock_id for r in got}} == {k: at(11, *v) for k, v in first.items()}
    assert {r.window_end - r.window_start for r in got} == {dt.timedelta(seconds=60 if slide else 30)}


def _versions(scratch_dir, spark, name):
    """Output folders of a stream job, one for each version of its input."""
    folder = f"{output_dir(spark)}/{name}/{input_tag(scratch_dir)}"
    return sorted(os.listdir(folder.removeprefix("file:")))


REWRITTEN = [(ss.stream_full_count_job, ss.STREAM_FULL_COUNT_SQL), (ss.stream_enrich_stations_job, ss.STREAM_ENRICH_STATIONS_SQL),
             (ss.register_stream_archive_job, ss.REGISTER_STREAM_ARCHIVE_SQL)]


@pytest.mark.parametrize("job,sql", REWRITTEN, ids=[c[0].__name__ for c in REWRITTEN])
def test_rewritten_table_gives_its_own_result(spark, sf_dir, scratch_dir, job, sql):
    tables = Tables(spark, sf_dir)
    sql = sql.replace("register", f"read_parquet('{scratch_dir}/register.parquet/*.parquet')")
    sql = sql.replace("stations s", f"read_parquet('{scratch_dir}/stations.parquet/*.parquet') s")
    tables.stations.write.parquet(f"{scratch_dir}/stations.parquet")
    tables.register.where("station_id % 2 = 0").write.parquet(f"{scratch_dir}/register.parquet")
    assert assert_matches_sql(job(spark, scratch_dir), scratch_dir, sql) > 0
    # more files continue the saved progress
    tables.register.where("station_id % 3 = 1 AND ts > TIMESTAMP_NTZ '2015-08-31 23:00:00'").write.mode("append").parquet(f"{scratch_dir}/register.parquet")
    assert_matches_sql(job(spark, scratch_dir), scratch_dir, sql)
    name = job.__name__.removesuffix("_job")
    assert len(_versions(scratch_dir, spark, name)) == 1
    tables.register.where("station_id % 2 = 1").write.mode("overwrite").parquet(f"{scratch_dir}/register.parquet")
    assert_matches_sql(job(spark, scratch_dir), scratch_dir, sql)
    assert len(_versions(scratch_dir, spark, name)) == 2


def test_changed_static_table_gives_its_own_result(spark, scratch_dir):
    t = dt.datetime(2015, 6, 1, 12, 0, 0)
    spark.createDataFrame([(1, t, 3, 0)], SCHEMAS["register"]).write.parquet(f"{scratch_dir}/register.parquet")
    for name in ("old name", "new name"):
        spark.createDataFrame([(1, name, 0.0, 0.0, None)], SCHEMAS["stations"]).write.mode("overwrite").parquet(
            f"{scratch_dir}/stations.parquet")
        assert [r.name for r in ss.stream_enrich_stations_job(spark, scratch_dir).collect()] == [name]


def test_breakouts_of_prices_beyond_last_years_range(spark, scratch_dir):
    """Made-up ticks: at a bound is no breakout, a cent beyond is; other years' stocks have no history."""
    day = dt.datetime(2017, 3, 1, 10, 0, 0)
    old = dt.datetime(2016, 12, 31, 23, 59, 59)
    rows = [("A", old, 10.0), ("A", dt.datetime(2016, 1, 4, 9), 20.0), ("A", old, None), ("NEW", day, 1.0),
            ("A", day, 10.0), ("A", day + dt.timedelta(seconds=9), 20.0),                       # within
            ("A", day + dt.timedelta(seconds=10), 20.01), ("A", day + dt.timedelta(seconds=40), 9.99)]
    spark.createDataFrame(rows, SCHEMAS["ticks"]).coalesce(1).write.parquet(f"{scratch_dir}/ticks.parquet")
    got = {(r.window_start - day).total_seconds() for r in tk.stream_historical_breakout_job(spark, scratch_dir).collect()}
    assert got == {10.0, 40.0}
    sliding = {(r.window_start - day).total_seconds() for r in tk.stream_historical_breakout_sliding_job(spark, scratch_dir).collect()}
    assert sliding == {-30.0, 0.0, 30.0}
