"""Station analyses against DuckDB statements of the same results and small fixtures."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import stations as st
from tessera.sources.tables import SCHEMAS, Tables
from tests.compare import assert_matches_sql

CASES = [
    (st.weekday_hour_criticality_job, st.WEEKDAY_HOUR_CRITICALITY_SQL),
    (st.most_critical_slot_job, st.MOST_CRITICAL_SLOT_SQL),
    (st.station_critical_pct_job, st.STATION_CRITICAL_PCT_SQL),
    (st.critical_stations_ranked_job, st.CRITICAL_STATIONS_RANKED_SQL),
    (st.timeslot_critical_pct_job, st.TIMESLOT_CRITICAL_PCT_SQL),
    (st.critical_timeslots_ranked_job, st.CRITICAL_TIMESLOTS_RANKED_SQL),
    (st.station_neighbour_pairs_job, st.STATION_NEIGHBOUR_PAIRS_SQL),
    (st.full_neighbourhood_readings_job, st.FULL_NEIGHBOURHOOD_READINGS_SQL),
    (st.critical_slot_placemarks_job, st.CRITICAL_SLOT_PLACEMARKS_SQL),
    (st.criticality_report_job, st.CRITICALITY_REPORT_SQL),
    (st.sql_criticality_report_job, st.SQL_CRITICALITY_REPORT_SQL),
    (st.register_ingest_job, st.REGISTER_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_duckdb(spark, sf_dir, odd_dir, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    n = assert_matches_sql(job(spark, root), root, sql)
    if which == "sf":
        assert n > 0


def _register(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["register"])


def t(day, hour, minute=0):
    return dt.datetime(2015, 5, day, hour, minute)


def test_most_critical_slot_tie_rule(spark):
    # Mon 4 May, Fri 8 May: equal criticality at Mon 8, Fri 8 and Fri 9 -> Fri 8
    rows = [(1, t(4, 8), 5, 0), (1, t(8, 8), 5, 0), (1, t(8, 9), 5, 0)]
    out = st.most_critical_slot(_register(spark, rows)).collect()
    assert [(r.station_id, r.weekday, r.hour, r.criticality) for r in out] == [(1, "Fri", 8, 1.0)]


def test_invalid_and_null_readings(spark):
    rows = [(1, t(4, 8), 0, 0), (1, t(4, 8, 1), None, 0), (1, t(4, 8, 2), 3, None),
            (1, t(4, 8, 3), 3, 0)]
    out = st.weekday_hour_criticality(_register(spark, rows), 0.4).collect()
    # valid: (3, None) not full, (3, 0) full -> 1/2
    assert [(r.weekday, r.hour, r.criticality) for r in out] == [("Mon", 8, 0.5)]
    valid, bad = st.ingest_register(_register(spark, rows))
    assert valid.count() == 2 and bad.count() == 2
    assert {r.reason for r in bad.collect()} == {"no_slots"}


def test_timeslot_labels(spark):
    rows = [(1, t(4, h), 1, 1) for h in range(24)]
    out = st.timeslot_critical_pct(_register(spark, rows), 3).collect()
    assert sorted(r.slot for r in out) == sorted(["0-3", "4-7", "8-11", "12-15", "16-19", "20-23"])
    assert all(r.pct == 100.0 for r in out)


def test_full_neighbourhood_silent_neighbour(spark):
    stations = spark.createDataFrame(
        [(1, "a", 1.0, 1.0, "2  3 "), (2, "b", 1.0, 1.0, None), (3, "c", 1.0, 1.0, "1")],
        SCHEMAS["stations"])
    rows = [(1, t(4, 8), 5, 0), (1, t(4, 8), 5, 0), (2, t(4, 8), 5, 0),   # 3 silent at 8:00
            (1, t(4, 9), 5, 0), (2, t(4, 9), 5, 1),                       # neighbour not full
            (1, t(4, 10), 5, 0),                                          # nobody else reports
            (3, t(4, 8), 5, 0)]                                           # 3 -> 1, both full
    out = st.full_neighbourhood_readings(_register(spark, rows), stations)
    got = sorted((r.station_id, r.ts.hour) for r in out.collect())
    assert got == [(1, 8), (1, 8), (3, 8)]


def test_sql_report_rejects_text_threshold(spark, sf_dir):
    tb = Tables(spark, sf_dir)
    with pytest.raises(TypeError):
        st.sql_criticality_report(spark, tb.register, tb.stations, thr="0.4; DROP")


def test_ingest_rerun_replaces(spark, sf_dir):
    a = st.register_ingest_job(spark, sf_dir).count()
    b = st.register_ingest_job(spark, sf_dir).count()
    assert a == b == Tables(spark, sf_dir).register.where(st.is_valid_reading()).count()


def test_placemark_numbers_read_back(spark, sf_dir):
    tb = Tables(spark, sf_dir)
    marks = st.critical_slot_placemarks(tb.register, tb.stations).collect()
    assert marks
    for m in marks:
        assert "\n" not in m.placemark and "E" not in m.placemark.split("<coordinates>")[1]


def test_cogroup_questions_answers(spark, sf_dir, odd_dir):
    from tessera.plans import conversations as cv
    for root in (sf_dir, odd_dir):
        assert_matches_sql(cv.cogroup_questions_answers_job(spark, root), root,
                           cv.COGROUP_QUESTIONS_ANSWERS_SQL)


def test_registered_job_reports_its_row_count(spark, sf_dir, caplog):
    import logging
    caplog.set_level(logging.INFO, logger="tessera")
    n = st.full_neighbourhood_readings_job(spark, sf_dir).count()
    assert any(r.getMessage() == f"full_neighbourhood_readings: {n} rows" for r in caplog.records)
