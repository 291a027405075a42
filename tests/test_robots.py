"""Robot failure analyses against DuckDB statements of the same results and fixtures."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import robots as rb
from tessera.sources.tables import SCHEMAS
from tests.compare import assert_matches_sql

CASES = [
    (rb.failures_distinct_job, rb.FAILURES_DISTINCT_SQL),
    (rb.set_subtract_job, rb.SET_SUBTRACT_SQL),
    (rb.plant_max_robot_failures_job, rb.PLANT_MAX_ROBOT_FAILURES_SQL),
    (rb.distinct_failure_types_job, rb.DISTINCT_FAILURE_TYPES_SQL),
    (rb.cities_with_most_robots_job, rb.CITIES_WITH_MOST_ROBOTS_SQL),
    (rb.cities_above_mean_robots_job, rb.CITIES_ABOVE_MEAN_ROBOTS_SQL),
    (rb.robots_with_rising_outages_job, rb.ROBOTS_WITH_RISING_OUTAGES_SQL),
    (rb.peak_outage_windows_job, rb.PEAK_OUTAGE_WINDOWS_SQL),
    (rb.worst_failure_date_job, rb.WORST_FAILURE_DATE_SQL),
    (rb.robots_with_rising_failures_job, rb.ROBOTS_WITH_RISING_FAILURES_SQL),
    (rb.robots_with_varied_failures_job, rb.ROBOTS_WITH_VARIED_FAILURES_SQL),
    (rb.consecutive_day_failures_job, rb.CONSECUTIVE_DAY_FAILURES_SQL),
    (rb.latest_failure_per_robot_job, rb.LATEST_FAILURE_PER_ROBOT_SQL),
    (rb.most_failed_robots_job, rb.MOST_FAILED_ROBOTS_SQL),
    (rb.single_robot_plants_job, rb.SINGLE_ROBOT_PLANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_duckdb(spark, sf_dir, odd_dir, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, root), root, sql)


def _failures(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["failures"])


def test_subtract_keeps_surviving_duplicates(spark):
    f = _failures(spark, [("a", "Engine", "2021/01/01", "10:00:00"), ("a", "Engine", "2021/01/01", "11:00:00"),
                          ("b", "Engine", "2021/01/01", "10:00:00"), ("b", "Engine", "2021/01/01", "12:00:00"),
                          ("b", "Jam", "2021/01/01", "13:00:00")])
    got = sorted(tuple(r) for r in rb.failure_days_without_jam(f).collect())
    assert got == [("a", "2021/01/01"), ("a", "2021/01/01")]


def test_single_outage_gives_three_starts(spark):
    robots = spark.createDataFrame([("r1", "P1", None)], SCHEMAS["robots"])
    f = _failures(spark, [("r1", "Jam", "2021/03/10", "10:00:00")])
    got = sorted((r.start_date, r.n) for r in rb.peak_outage_windows(robots, f).collect())
    assert got == [(dt.date(2021, 3, d), 1) for d in (8, 9, 10)]


def test_consecutive_days_cross_year(spark):
    f = _failures(spark, [("r", "Jam", "2021/12/31", "10:00:00"), ("r", "Engine", "2021/12/31", "11:00:00"),
                          ("r", "Jam", "2022/01/01", "10:00:00")])
    got = [(r.robot_id, r.first_date) for r in rb.consecutive_day_failures(f).collect()]
    assert got == [("r", dt.date(2021, 12, 31))]


def test_latest_failure_tie_rule(spark):
    f = _failures(spark, [("r", "Jam", "2022/05/01", "10:00:00"), ("r", "Engine", "2022/05/01", "10:00:00"),
                          ("r", "Jam", "2022/04/30", "23:00:00")])
    got = rb.latest_failure_per_robot(f).collect()
    assert [(r.failure_type, r.date) for r in got] == [("Engine", "2022/05/01")]


from tessera.plans import general as gn

GENERAL = [
    (gn.join_inner_job, gn.JOIN_INNER_SQL), (gn.join_semi_job, gn.JOIN_SEMI_SQL),
    (gn.join_anti_job, gn.JOIN_ANTI_SQL), (gn.join_left_default_job, gn.JOIN_LEFT_DEFAULT_SQL),
    (gn.join_self_theta_job, gn.JOIN_SELF_THETA_SQL), (gn.set_distinct_job, gn.SET_DISTINCT_SQL),
    (gn.derive_day_offsets_job, gn.DERIVE_DAY_OFFSETS_SQL),
    (gn.ml_assemble_features_job, gn.ML_ASSEMBLE_FEATURES_SQL),
    (gn.sink_text_job, gn.SINK_TEXT_SQL), (gn.sink_csv_job, gn.SINK_CSV_SQL),
    (gn.filter_period_job, gn.FILTER_PERIOD_SQL), (gn.filter_valid_rows_job, gn.FILTER_VALID_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", GENERAL, ids=[c[0].__name__ for c in GENERAL])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_general_job_matches_duckdb(spark, sf_dir, odd_dir, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, root), root, sql)
