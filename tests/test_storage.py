"""Values survive the writers, tables may be folders, and reruns replace results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.calendar import date_of_text, timestamp_of_texts
from tessera.plans import stations
from tessera.session import input_tag
from tessera.sources.tables import SCHEMAS, Tables
from tessera.streaming import io
from tessera.streaming import stations as station_streams
from tessera.streaming import ticks as tick_streams


def test_strict_dates_and_times(spark):
    rows = [("2018/05/07", "10:30"), ("2018/05/07", ""), ("2018/05/07", "10"), ("2018/05/07", "10:30:45"),
            ("2018-05-07", "10:30"), ("2018/02/30", "10:30"), (None, "10:30")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = df.select(date_of_text("d").isNotNull(), timestamp_of_texts("d", "t").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (True, False), (True, False), (True, False),
                                       (False, False), (False, False), (False, False)]


def test_threshold_must_be_a_number(spark, sf_dir):
    t = Tables(spark, sf_dir)
    with pytest.raises(ValueError):
        stations.sql_criticality_report(spark, t.register, t.stations, float("nan"))


def test_streams_read_tables_of_part_files(spark, sf_dir, scratch_dir):
    tables = Tables(spark, sf_dir)
    for name in ("register", "ticks", "stations"):
        getattr(tables, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (station_streams.stream_full_count_job, station_streams.stream_full_stations_job,
                tick_streams.stream_price_variation_job, tick_streams.stream_historical_breakout_job):
        one, many = job(spark, sf_dir), job(spark, scratch_dir)
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).isEmpty()


def test_headerless_csv_stream_keeps_every_line(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    for k in range(2):
        with open(f"{scratch_dir}/in/{k}.csv", "w", encoding="utf-8") as file:
            file.write("1,2018-05-07 10:00:00,1,0\n" * 3)
    lines = io.file_stream(spark, f"{scratch_dir}/in", SCHEMAS["register"], fmt="csv")
    assert io.run_append(lines, f"{scratch_dir}/out", f"{scratch_dir}/progress").count() == 6


def test_append_without_rows_is_an_empty_table(spark, sf_dir, scratch_dir):
    none = io.table_stream(spark, sf_dir, "register").where(F.col("station_id") < -5)
    assert io.run_append(none, f"{scratch_dir}/out", f"{scratch_dir}/progress").count() == 0


def test_published_register_holds_the_last_run_only(spark, sf_dir, scratch_dir):
    n = stations.register_ingest_job(spark, sf_dir).count()
    stations.register_ingest_job(spark, sf_dir)
    assert spark.table(f"register_valid_{input_tag(sf_dir)}").count() == n
    Tables(spark, sf_dir).register.limit(0).write.parquet(f"{scratch_dir}/register.parquet")
    assert stations.register_ingest_job(spark, scratch_dir).count() == 0
