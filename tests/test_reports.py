"""Published tables, episodes, price bars and forecasts against DuckDB statements and plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.plans import ml, stations
from tessera.plans.common import publish_run, read_published
from tessera.sources.tables import SCHEMAS, Tables
from tessera.streaming import stations as streams
from tessera.streaming.io import file_stream
from tests.compare import assert_matches_sql, assert_same_rows


def test_readers_get_the_newest_complete_run(spark, scratch_dir):
    one, two = spark.range(5), spark.range(3)
    assert read_published(spark, scratch_dir, one.schema).count() == 0
    publish_run(one, scratch_dir)
    before = read_published(spark, scratch_dir, one.schema)
    publish_run(two, scratch_dir)
    assert read_published(spark, scratch_dir, one.schema).count() == 3
    assert before.count() == 5  # a reader of the earlier run keeps it
    with pytest.raises(PySparkException):
        publish_run(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("broken off"))).otherwise(F.col("id")).alias("id")),
                    scratch_dir)
    assert read_published(spark, scratch_dir, one.schema).count() == 3


def test_episodes_over_midnights(spark):
    """Made-up readings: long episodes over many days, days of one state, and states that alternate."""
    rng = random.Random(2)
    t0 = dt.datetime(2015, 5, 4)
    rows, want = [], []
    for station in range(6):
        t, full, state = t0, None, rng.random() < 0.5
        seen = []
        for _ in range(120):
            t += dt.timedelta(hours=rng.choice([1, 5, 30]))
            state = state if rng.random() < 0.7 else not state
            seen.append((t, state))
            rows += [(station, t, 3, 0 if state else 2)] * rng.choice([1, 1, 2])
        begun = None
        for t, state in [*seen, (None, False)]:
            if state and begun is None:
                begun, n = t, 0
            if state:
                n += 1
            elif begun is not None:
                want.append((station, begun, t, n))
                begun = None
    got = stations.station_full_episodes(spark.createDataFrame(rows, SCHEMAS["register"]))
    assert_same_rows(got.select("station_id", "start_ts", "end_ts", "instants"), want)


def test_episodes_with_several_readings_at_an_instant(spark):
    """Made-up readings: an instant is full only if all its valid readings are; one without a time comes first."""
    at = [dt.datetime(2015, 5, 4, 23, k) for k in range(6)]
    rows = [(1, at[0], 5, 0), (1, at[0], 5, 0), (1, at[1], 5, 0), (1, at[1], 5, 1), (1, at[2], 5, 0), (1, at[2], None, 0), (1, at[2], 0, 0),
            (1, at[3], 5, None), (1, at[3], 5, 0), (1, at[4], 5, 0), (1, at[5], 7, 0), (1, at[5], 7, 0),
            (2, None, 5, 0), (2, None, 5, 0), (2, at[0], 5, 0), (2, at[1], 5, 2), (3, at[0], None, None)]
    got = stations.station_full_episodes(spark.createDataFrame(rows, SCHEMAS["register"]))
    assert_same_rows(got, [(1, at[0], at[1], 1), (1, at[2], at[3], 1), (1, at[4], None, 2), (2, at[0], at[1], 2)])


def test_status_follows_readings_over_restarts(spark, sf_dir, scratch_dir):
    register = Tables(spark, sf_dir).register
    os.makedirs(f"{scratch_dir}/inbox")
    for k in (2, 0, 1):  # files arrive out of order, each read by a new run of the stream
        register.where(f"pmod(hash(ts), 3) = {k}").coalesce(1).write.parquet(f"{scratch_dir}/inbox/{k}")
        streams.run_status(file_stream(spark, f"{scratch_dir}/inbox/*", SCHEMAS["register"]), f"{scratch_dir}/status", f"{scratch_dir}/ckpt")
    assert_matches_sql(read_published(spark, f"{scratch_dir}/status", SCHEMAS["register"]), sf_dir, streams.LIVE_STATION_STATUS_SQL)


def fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and coefficients of the maximum-likelihood fit, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return w


def test_holdout_figures(spark, sf_dir):
    rows = np.array(duckdb.sql(f"""
        SELECT length(text) / 1000, helpfulness_numerator / helpfulness_denominator > 0.9, time < 1514764800
        FROM '{sf_dir}/reviews.parquet' WHERE helpfulness_denominator > 0 AND text IS NOT NULL""").fetchall(), float)
    x, y, early = rows[:, 0], rows[:, 1], rows[:, 2] == 1
    w = fitted(x[early], y[early])
    score = w[0] + w[1] * x[~early]
    yes, no = score[y[~early] == 1][:, None], score[y[~early] == 0][None]
    got = ml.ml_helpfulness_holdout_job(spark, sf_dir).first()
    assert (got.n_train, got.n_test) == (early.sum(), (~early).sum())
    assert got.accuracy == pytest.approx(((score > 0) == (y[~early] == 1)).mean(), rel=1e-6)
    assert got.auc == pytest.approx((yes > no).mean() + (yes == no).mean() / 2, rel=1e-6)
    assert ml.helpfulness_holdout(Tables(spark, sf_dir).reviews.where("time < 1514764800")).first().auc is None


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_failure_forecast(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    days = defaultdict(set)
    for robot, text in duckdb.sql(f"SELECT robot_id, date FROM '{root}/failures.parquet' WHERE try_strptime(date, '%Y/%m/%d') IS NOT NULL").fetchall():
        days[robot].add(dt.date(*map(int, text.split("/"))).toordinal())
    robots = [r[0] for r in duckdb.sql(f"SELECT robot_id FROM '{root}/robots.parquet'").fetchall()]

    def row(robot, day):
        d = day.toordinal()
        return [sum(d - k <= f < d for f in days[robot]) for k in (30, 365)] + [any(d <= f < d + 7 for f in days[robot])]

    train = np.array([row(r, dt.date(y, m, 1)) for r in robots for y in range(2017, 2023) for m in range(1, 13)], float)
    w = fitted(train[:, :2], train[:, 2])
    want = []
    for robot in robots:
        a, b, _ = row(robot, dt.date(2023, 1, 1))
        want.append((robot, a, b, 1 / (1 + np.exp(-(w @ [1, a, b])))))
    got = ml.ml_failure_forecast_job(spark, root)
    assert_same_rows(got, want, digits=5)


def test_nearest_free_station_far_away(spark):
    """Made-up stations from 80 m to half the earth apart, also across the date line."""
    places = [(1, 0.0, 0.0), (2, 0.0007, 0.0), (3, 0.05, 0.0), (4, 3.0, 0.0), (5, 180.0, 0.0), (6, -179.99, 0.0), (7, 0.05, 0.0), (8, None, 0.0)]
    station = spark.createDataFrame([(i, "x", lon, lat, None) for i, lon, lat in places], SCHEMAS["stations"])
    free_at = [[2, 3], [3, 7], [4, 5], [5], [], [8], [6]]
    rows = []
    for k, free in enumerate(free_at):
        t = dt.datetime(2015, 6, 1, 10, k)
        rows += [(1, t, 5, 0), *[(i, t, 1, 3) for i in free]]
    t = dt.datetime(2015, 6, 1, 11)
    rows += [(5, t, 5, 0), (6, t, 1, 3), (4, t, 1, 3), (4, t, 9, 0)]  # 4 is neither full nor free
    got = stations.nearest_free_station(spark.createDataFrame(rows, SCHEMAS["register"]), station).orderBy("ts").collect()
    assert [r.nearest_id for r in got] == [2, 3, 4, 5, None, None, 6, 6]
    assert [round(r.distance_m or 0) for r in got] == [78, 5560, 333585, 20015087, 0, 0, 20013975, 1112]


def test_nearest_free_station_among_many(spark):
    """Made-up readings of a dense network: some places are shared, some rows come twice, and
    at some instants hardly any station is free or reports at all."""
    rng = random.Random(5)
    places = {i: (4.8 + rng.random() / 50, 52.3 + rng.random() / 100) for i in range(60)}
    places |= {i: places[i - 60] for i in range(60, 70)}
    rows, want = [], []
    for k, (reporting, full) in enumerate([(1, 0.2), (1, 0.6), (1, 0.9), (1, 0.99), (0.1, 0.5), (1, 1)] * 3):
        t = dt.datetime(2015, 6, 1) + dt.timedelta(minutes=k)
        free = {i: rng.random() >= full for i in places if rng.random() < reporting}
        rows += [(i, t, 4, 3 if is_free else 0) for i, is_free in free.items() for _ in range(1 + i % 2)]
        for i in (i for i, is_free in free.items() if not is_free):
            lon, lat = np.radians(places[i])
            there = [(np.radians(places[j]), j) for j, is_free in free.items() if is_free]
            best = min(((2 * 6_371_000 * np.arcsin(np.sqrt(np.sin((y - lat) / 2) ** 2 + np.cos(lat) * np.cos(y) * np.sin((x - lon) / 2) ** 2)), j)
                        for (x, y), j in there), default=(None, None))
            want.append((i, t, best[1], best[0]))
    listed = [(i, "x", lon, lat, None) for i, (lon, lat) in places.items()]
    register = spark.createDataFrame(rows, SCHEMAS["register"])
    assert_same_rows(stations.nearest_free_station(register, spark.createDataFrame(listed, SCHEMAS["stations"])), want, digits=6)
    # a station listed twice at one place gives each of its rows twice
    twice = stations.nearest_free_station(register, spark.createDataFrame([*listed, listed[7]], SCHEMAS["stations"]))
    assert_same_rows(twice, [*want, *(row for row in want if row[0] == 7)], digits=6)


def test_nearest_free_station_of_one_listed_at_two_places(spark):
    """Made-up stations: what is found near one of the places counts, once for each listing."""
    listed = [(1, "x", 4.8, 52.3, None), (1, "x", 7.0, 52.3, None), *[(i, "x", 4.8 + i / 10_000, 52.3, None) for i in range(2, 30)], (40, "x", 7.05, 52.3, None)]
    t = dt.datetime(2015, 6, 1)
    rows = [(1, t, 5, 0), *[(i, t, 1, 3) for i in (*range(2, 30), 40)]]
    got = stations.nearest_free_station(spark.createDataFrame(rows, SCHEMAS["register"]), spark.createDataFrame(listed, SCHEMAS["stations"]))
    assert [(r.station_id, r.nearest_id) for r in got.collect()] == [(1, 2), (1, 2)]
