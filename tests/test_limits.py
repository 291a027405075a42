"""Results worked out by hand, over made-up rows that lie on each limit and just beside it."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import flights, reviews, robots, servers
from tessera.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def table(spark):
    """``table(name, columns, *rows)``: a table of which only ``columns`` are filled."""
    def build(name: str, columns: str, *rows: tuple):
        filled = [dict(zip(columns.split(), row)) for row in rows]
        return spark.createDataFrame([tuple(row.get(f.name) for f in SCHEMAS[name]) for row in filled], SCHEMAS[name])
    return build


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_healthy_datacenters(table):
    site = table("servers", "server_id datacenter_id", ("s1", "two"), ("s2", "two"), ("s3", "three"), ("s4", "none"),
                 ("s5", "outside"), ("s6", "one bad"), ("s7", "one bad"))
    anomalies = table("anomalies", "server_id timestamp value",
                      ("s1", "2010/01/01_00:00", 5.0), ("s1", "2018/12/31_23:59", None),
                      *[("s3", "2014/06/01_10:00", 1.0)] * 3,  # repeated rows count
                      *[("s5", f"{year}/06/01_10:00", 500.0) for year in (2009, 2009, 2009, 2019, 2019)],
                      *[("s7", "2012/01/01_00:00", 1.0)] * 3, *[("elsewhere", "2012/01/01_00:00", 1.0)] * 9)
    assert rows(servers.healthy_datacenters(site, anomalies)) == [("none",), ("outside",), ("two",)]


def test_servers_with_anomalous_year(table):
    anomalies = table("anomalies", "server_id timestamp value",
                      ("same year", "2010/01/01_00:00", 100.5), ("same year", "2010/12/31_23:59", 101.0),
                      ("repeated", "2018/05/01_10:00", 200.0), ("repeated", "2018/05/01_10:00", 200.0),
                      ("two years", "2011/12/31_23:59", 200.0), ("two years", "2012/01/01_00:00", 200.0),
                      ("at limit", "2011/01/01_00:00", 200.0), ("at limit", "2011/01/01_00:00", 100.0),
                      ("too early", "2009/01/01_00:00", 200.0), ("too early", "2009/01/02_00:00", 200.0),
                      ("too late", "2019/01/01_00:00", 200.0), ("too late", "2019/01/02_00:00", 200.0),
                      ("null", "2011/01/01_00:00", 200.0), ("null", "2011/01/01_00:00", None))
    assert rows(servers.servers_with_anomalous_year(anomalies)) == [("repeated",), ("same year",)]


def test_unbalanced_server_days(table):
    def day(server: str, date: str, busy: int, idle: int, top: float = 90.1, low: float = 9.9):
        """Hours 0.. with a sample at ``top``, and hours 23, 22, .. whose highest is ``low``."""
        return ([(server, date, f"{h:02}:10", top) for h in range(busy)] + [(server, date, f"{h:02}:20", 1.0) for h in range(busy)]
                + [(server, date, f"{23 - h}:10", low) for h in range(idle)])

    perf = table("perf", "server_id date time cpu", *day("yes", "2018/05/01", 8, 8), *day("yes", "2018/05/31", 12, 12),
                 *day("seven busy", "2018/05/01", 7, 9), *day("seven idle", "2018/05/01", 9, 7),
                 *day("at 90", "2018/05/01", 8, 8, top=90.0), *day("at 10", "2018/05/01", 8, 8, low=10.0),
                 *day("yes", "2018/04/30", 8, 8), *day("yes", "2018/06/01", 8, 8),
                 *day("two days", "2018/05/02", 8, 0), *day("two days", "2018/05/03", 0, 8))
    assert rows(servers.unbalanced_server_days(perf)) == [("yes", "2018/05/01"), ("yes", "2018/05/31")]


def test_uniform_cpu_datacenters(table):
    site = table("servers", "server_id datacenter_id country cpu_version",
                 ("1", "same", "Spain", "v1"), ("2", "same", "SPAIN", "v1"), ("3", "same", "France", "v2"),
                 ("4", "mixed", "Spain", "v1"), ("5", "mixed", "Spain", "v2"),
                 ("6", "a null", "Spain", "v1"), ("7", "a null", "spain", None), ("8", "blank", "Spain ", "v1"),
                 ("9", "blank matters", "Spain", "v3"), ("10", "blank matters", "Spain ", "v4"))
    assert rows(servers.uniform_cpu_datacenters(site)) == [("blank matters", "v3"), ("same", "v1")]


def test_overloaded_server_hours(table):
    perf = table("perf", "server_id date time cpu ram",
                 ("over", "2018/05/01", "09:00", 50.0, 61.0), ("over", "2018/05/31", "09:59", 71.0, None),  # means 60.5 and 61
                 ("cpu at 60", "2018/05/01", "09:00", 60.0, 90.0), ("ram at 60", "2018/05/01", "09:00", 90.0, 60.0),
                 ("no ram", "2018/05/01", "09:00", 90.0, None),
                 ("repeats", "2018/05/01", "00:10", 100.0, 90.0), ("repeats", "2018/05/01", "00:10", 100.0, 90.0),
                 ("repeats", "2018/05/01", "00:20", 1.0, 90.0),  # 67, and 50.5 if the repeat did not count
                 ("june", "2018/06/01", "09:00", 99.0, 99.0))
    assert rows(servers.overloaded_server_hours(perf)) == [("over", 9, 60.5, 61.0), ("repeats", 0, 67.0, 90.0)]


def test_robots_with_rising_outages(table):
    plants = table("plants", "plant_id city", ("P1", "Torino"), ("P2", "Lyon"))
    fleet = table("robots", "robot_id plant_id", ("up", "P1"), ("new", "P2"), ("same", "P1"), ("repeats", "P1"), ("lost", "P9"))
    failures = table("failures", "robot_id date", ("up", "2020/12/31"), ("up", "2021/01/01"), ("up", "2021/12/31"),
                     ("new", "2021/05/05"), ("same", "2020/01/01"), ("same", "2021/01/01"),
                     ("repeats", "2020/01/01"), ("repeats", "2021/01/01"), ("repeats", "2021/01/01"),  # one day
                     ("lost", "2021/01/01"), ("unknown", "2021/01/01"), ("same", "2022/01/01"))
    assert rows(robots.robots_with_rising_outages(plants, fleet, failures)) == [("new", "Lyon"), ("up", "Torino")]


def test_plant_max_robot_failures(table):
    plants = table("plants", "plant_id", ("busy",), ("quiet",), ("empty",))
    fleet = table("robots", "robot_id plant_id", ("a", "busy"), ("b", "busy"), ("c", "quiet"))
    failures = table("failures", "robot_id date", *[("a", "2021/01/01")] * 3, ("b", "2021/01/01"), ("b", "2021/01/02"),
                     *[("unknown", "2021/01/01")] * 9)
    assert rows(robots.plant_max_robot_failures(plants, fleet, failures)) == [("busy", 3), ("empty", 0), ("quiet", 0)]


def _at(year: int, month: int = 1, day: int = 1) -> int:
    return int(dt.datetime(year, month, day, tzinfo=dt.timezone.utc).timestamp())


def test_repeat_best_sellers(table):
    log = table("reviews", "product_id user_id time",
                ("first and last", "u", _at(2010)), ("first and last", "u", _at(2010)), ("tied once", "u", _at(2010)),
                ("first and last", "u", _at(2019, 12, 31)), ("tied once", "v", _at(2019, 12, 31)),
                ("tied twice", "u", _at(2015)), ("other", "u", _at(2015)), ("tied twice", "u", _at(2016)),
                *[("outside", "u", _at(year)) for year in (2009, 2009, 2020, 2020)])
    assert rows(reviews.repeat_best_sellers(log)) == [("first and last", 2), ("tied twice", 2)]


def test_product_peak_year(table):
    log = table("reviews", "product_id user_id time",
                ("users count", "u", _at(2012)), ("users count", "v", _at(2012)), *[("users count", "u", _at(2013))] * 5,
                ("tie", "u", _at(2014, 12, 31)), ("tie", "u", _at(2015)))
    assert rows(reviews.product_peak_year(log)) == [("tie", 2014, 1), ("users count", 2012, 2)]


def test_top_single_year_reviewer(table):
    log = [("most", _at(2010)), ("most", _at(2010)), ("most", _at(2010)), ("most", _at(2011)),  # not only in 2010
           ("Bea", _at(2010)), ("Bea", _at(2010)), ("ann", _at(2010)), ("ann", _at(2010, 12, 31)), ("Ann", _at(2010)), ("Ann", _at(2010)),
           ("Zoe", _at(2010))]
    assert rows(reviews.top_single_year_reviewer(table("reviews", "user_id time", *log))) == [("Ann", 2)]
    assert rows(reviews.top_single_year_reviewer(table("reviews", "user_id time", ("x", _at(2009)), ("x", _at(2010))))) == []


def test_airline_subgraph(table, spark):
    airports = table("airports", "airport_id name", (1, "a"), (2, "b"), (3, "c"), (4, "d"))
    routes = table("routes", "airline_id src dst", (7, 1, 2), (7, 1, 2), (7, 2, 99), (7, 3, None), (7, None, 4), (8, 3, 4), (None, 3, 4))
    assert rows(flights.busiest_airline(routes)) == [(7,)]
    assert rows(flights.busiest_airline(table("routes", "airline_id src dst", (9, 1, 2), (7, 1, 2)))) == [(7,)]
    vertices, edges = flights.airline_subgraph(airports, routes, spark.createDataFrame([(7,)], "airline_id long"))
    assert [(r.airport_id, r.name) for r in vertices.orderBy("airport_id").collect()] == [(1, "a"), (2, "b")]
    assert rows(edges) == [(7, 1, 2), (7, 1, 2), (7, 2, 99)]
