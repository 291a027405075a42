"""Server load analyses against DuckDB statements of the same results and fixtures."""

from __future__ import annotations

import pytest

from tessera.plans import servers as sv
from tessera.sources.tables import SCHEMAS
from tests.compare import assert_matches_sql

CASES = [
    (sv.agg_global_max_job, sv.AGG_GLOBAL_MAX_SQL),
    (sv.agg_global_mean_job, sv.AGG_GLOBAL_MEAN_SQL),
    (sv.agg_max_by_key_job, sv.AGG_MAX_BY_KEY_SQL),
    (sv.top_k_values_job, sv.TOP_K_VALUES_SQL),
    (sv.rows_at_max_job, sv.ROWS_AT_MAX_SQL),
    (sv.dates_at_max_job, sv.DATES_AT_MAX_SQL),
    (sv.repeated_exceedances_job, sv.REPEATED_EXCEEDANCES_SQL),
    (sv.exceedance_dates_job, sv.EXCEEDANCE_DATES_SQL),
    (sv.exceedance_dates_all_sensors_job, sv.EXCEEDANCE_DATES_ALL_SENSORS_SQL),
    (sv.sensors_by_exceedances_job, sv.SENSORS_BY_EXCEEDANCES_SQL),
    (sv.top_k_sensors_job, sv.TOP_K_SENSORS_SQL),
    (sv.overloaded_server_hours_job, sv.OVERLOADED_SERVER_HOURS_SQL),
    (sv.busy_working_hour_servers_job, sv.BUSY_WORKING_HOUR_SERVERS_SQL),
    (sv.unbalanced_server_days_job, sv.UNBALANCED_SERVER_DAYS_SQL),
    (sv.uniform_cpu_datacenters_job, sv.UNIFORM_CPU_DATACENTERS_SQL),
    (sv.servers_with_anomalous_year_job, sv.SERVERS_WITH_ANOMALOUS_YEAR_SQL),
    (sv.healthy_datacenters_job, sv.HEALTHY_DATACENTERS_SQL),
    (sv.perf_calendar_fields_job, sv.PERF_CALENDAR_FIELDS_SQL),
    (sv.set_union_all_job, sv.SET_UNION_ALL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_duckdb(spark, sf_dir, odd_dir, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, root), root, sql)


def _perf(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["perf"])


def test_max_is_numeric(spark):
    # text comparison would rank 9.5 above 60.2
    p = _perf(spark, [("2018/05/01", "10:00", "a", 9.5, 1.0), ("2018/05/01", "10:00", "b", 60.2, 1.0),
                      ("2018/05/02", "10:00", "b", 60.2, 1.0)])
    assert sorted(r.date for r in sv.dates_at_max(p).collect()) == ["2018/05/01", "2018/05/02"]
    assert sv.agg_global_max(p).first().max_cpu == 60.2


def test_clean_sensor_gets_empty_list(spark):
    p = _perf(spark, [("2018/05/01", "10:00", "a", 50.0, 1.0), ("2018/05/03", "10:00", "b", 70.0, 1.0),
                      ("2018/05/01", "10:00", "b", 70.0, 1.0)])
    got = {r.server_id: r.dates for r in sv.exceedance_dates_all_sensors(p).collect()}
    assert got == {"a": [], "b": ["2018/05/01", "2018/05/03"]}


def test_top_k_sensors_tie_goes_to_greater_id(spark):
    p = _perf(spark, [("2018/05/01", "10:00", "s1", 70.0, 1.0), ("2018/05/01", "10:00", "s2", 70.0, 1.0)])
    assert [r.server_id for r in sv.top_k_sensors(p, k=1).collect()] == ["s2"]


def test_working_hours_bounds(spark):
    rows = [("2018/05/01", t, "a", 95.0, 1.0) for t in ("08:59", "09:00", "17:59", "18:00")]
    assert sv.busy_working_hour_servers(_perf(spark, rows)).first().n == 2


def test_calendar_fields_bad_text_gives_null(spark):
    p = _perf(spark, [("2018/13/01", "10:00", "a", 1.0, 1.0), ("2018/05/07", "10:30", "a", 1.0, 1.0)])
    got = sorted(sv.perf_calendar_fields(p).collect(), key=lambda r: r.ts is None)
    assert got[0].weekday == "Mon" and got[0].hour == 10
    assert got[1].ts is None and got[1].weekday is None
