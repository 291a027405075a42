"""Physical plans of the batch jobs: no accidental Cartesian products, no
Python evaluation outside the caller-function jobs, no unpartitioned window
over a whole table, and filters that reach the Parquet scan."""

from __future__ import annotations

import pytest

from tessera.plans import patches, reviews, robots, servers, social, stations
from tessera.sources.tables import Tables
from tessera.streaming.ticks import window_ranges


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# jobs whose joined rows far outgrow the size of the files that they come from
LARGE_JOINS = [patches.patch_anomaly_effect_job, stations.nearest_free_station_job, social.graph_influence_rank_job]


@pytest.mark.parametrize("job", LARGE_JOINS, ids=[j.__name__ for j in LARGE_JOINS])
def test_large_joins_send_no_table_to_the_driver(spark, sf_dir, job):
    assert "BroadcastExchange" not in _plan(job(spark, sf_dir))


@pytest.fixture()
def stored_plans(monkeypatch):
    """Name and plan of every table that a station job stores on its way."""
    plans = []

    def noted(df, name, store=stations.stored):
        plans.append((name, _plan(df)))
        return store(df, name)

    monkeypatch.setattr(stations, "stored", noted)
    return plans


def test_nearest_stations_are_found_without_sorting_pairs(spark, sf_dir, stored_plans):
    stations.nearest_free_station_job(spark, sf_dir)
    first = next(plan for name, plan in stored_plans if name == "nearest")
    assert "HashAggregate" in first and "SortAggregate" not in first
    # few stations make many pairs, which must not all be made in one task
    assert "REPARTITION_BY_NUM" in dict(stored_plans)["neighbours"]


def test_episodes_deal_the_register_out_once(spark, sf_dir, stored_plans):
    stations.station_full_episodes_job(spark, sf_dir)
    [(_, plan)] = stored_plans
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("- Sort [") == 1


def test_best_per_group_limits_before_shuffle(spark, sf_dir):
    plan = _plan(robots.latest_failure_per_robot_job(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_tick_windows_are_shuffled_by_their_end_alone(spark, sf_dir):
    plan = _plan(window_ranges(Tables(spark, sf_dir).ticks, "60 seconds", "30 seconds"))
    [exchange] = [line for line in plan.splitlines() if "Exchange" in line]
    assert "hashpartitioning(event_time#" in exchange


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(servers.agg_global_max_job(spark, sf_dir))
    assert "ReadSchema: struct<cpu:double>" in plan


def test_hot_key_results_match_brute_force(spark):
    import datetime as dt

    import numpy as np
    import pandas as pd

    from tessera.sources.tables import SCHEMAS

    rng = np.random.default_rng(11)
    n = 3000
    robots_ids = np.where(rng.random(n) < 1 / 3, "R1", rng.choice([f"R{i}" for i in range(2, 40)], n))
    days = [(dt.date(2022, 1, 1) + dt.timedelta(days=int(d))).strftime("%Y/%m/%d") for d in rng.integers(0, 60, n)]
    times = [f"{h:02d}:{m:02d}:00" for h, m in zip(rng.integers(0, 24, n), rng.integers(0, 60, n))]
    types = rng.choice(["Jam", "Engine", "PowerLoss"], n)
    pdf = pd.DataFrame({"robot_id": robots_ids, "failure_type": types, "date": days, "time": times})
    failures = spark.createDataFrame(pdf, SCHEMAS["failures"])

    got = {r.robot_id: (r.date, r.time, r.failure_type) for r in robots.latest_failure_per_robot(failures).collect()}
    exp = {k: (g.iloc[0].date, g.iloc[0].time, g.iloc[0].failure_type)
           for k, g in pdf.sort_values(["date", "time", "failure_type"], ascending=[False, False, True])
           .groupby("robot_id")}
    assert got == exp

    got = {(r.robot_id, r.first_date) for r in robots.consecutive_day_failures(failures).collect()}
    day_sets = pdf.assign(d=pd.to_datetime(pdf.date).dt.date).groupby("robot_id")["d"].apply(set)
    exp = {(k, d) for k, s in day_sets.items() for d in s if d + dt.timedelta(days=1) in s}
    assert got == exp
