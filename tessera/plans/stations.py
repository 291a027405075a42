"""Bike-sharing station analyses over the occupancy ``register`` and ``stations``.

A reading is *valid* when it shows at least one used or one free slot (a
null side counts as not above 0); a station is *full* when ``free_slots = 0``
(null is not full). The register is the largest table and one station holds
about a tenth of it, so every grouping here is a built-in aggregation
(combined map-side) and joins against it are keyed by (station, instant).
"""

from __future__ import annotations

from functools import reduce
from numbers import Real

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import WEEKDAY_ABBREVIATIONS, weekday_of_number
from tessera.functions.formatting import shortest_decimal, xml_escape
from tessera.operators.aggregates import conditional_ratio, group_all
from tessera.operators.joins import explode_delimited
from tessera.operators.ranking import best_per_group
from tessera.plans.common import publish, publish_run, read_published, report_rows, result_path, save_table, write_and_count
from tessera.sources.sinks import split_valid, write_csv, write_text
from tessera.session import input_tag, materialize, output_dir, stored
from tessera.sources.tables import Tables

CRITICALITY_THRESHOLD = 0.4
FREE_SLOTS_THRESHOLD = 3
CRITICAL_PCT = 80.0


def is_valid_reading() -> Column:
    return (F.coalesce(F.col("used_slots") > 0, F.lit(False))
            | F.coalesce(F.col("free_slots") > 0, F.lit(False)))


def is_full() -> Column:
    return F.coalesce(F.col("free_slots") == 0, F.lit(False))


# ---------------------------------------------------------------- ingestion

def ingest_register(register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid readings with their calendar date and full flag, and the invalid
    readings unchanged with reason 'no_slots'."""
    valid, invalid = split_valid(register, is_valid_reading(), "no_slots")
    valid = valid.select("station_id", "ts", "used_slots", "free_slots",
                         F.to_date("ts").alias("date"), is_full().alias("is_full"))
    return valid, invalid


def register_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the register under its declared schema, write valid readings
    (partitioned by date, so date filters on the table prune files) and
    quarantine the rest. Each run writes a new version of both outputs; once
    both are complete, the tables ``register_valid_<input tag>`` and
    ``register_quarantine_<input tag>`` point to it. Rows of a date are
    brought together first, so the number of files follows the dates."""
    valid, invalid = ingest_register(Tables(spark, root).register)
    rejected, accepted = (result_path(spark, f"register_{kind}", root) for kind in ("quarantine", "valid"))
    save_table(invalid, rejected)
    stored = save_table(valid.hint("rebalance", "date"), accepted, partition_by=["date"])
    publish(spark, f"register_quarantine_{input_tag(root)}", rejected, invalid.schema)
    publish(spark, f"register_valid_{input_tag(root)}", accepted, valid.schema, ["date"])
    return stored.select(*valid.columns)


# ---------------------------------------------------------- criticality

def weekday_hour_criticality(register: DataFrame, thr: float = CRITICALITY_THRESHOLD) -> DataFrame:
    """Per (station, weekday, hour): share of valid readings that show the
    station full, kept when strictly above ``thr``.

    Grouping is on the weekday number; the abbreviation is attached after
    the aggregation, so no text is formatted per reading.
    """
    valid = (register.where(is_valid_reading())
             .select("station_id", F.dayofweek("ts").alias("dow"),
                     F.hour("ts").alias("hour"), "free_slots"))
    ratios = conditional_ratio(valid, ["station_id", "dow", "hour"], is_full(), "criticality")
    return (ratios.where(F.col("criticality") > F.lit(thr))
            .select("station_id", weekday_of_number("dow").alias("weekday"),
                    F.col("hour").cast("int").alias("hour"), "criticality"))


def most_critical_slot(register: DataFrame, thr: float = CRITICALITY_THRESHOLD) -> DataFrame:
    """Each station's most critical slot above ``thr``: highest criticality,
    then earliest hour, then the weekday abbreviation first in text order."""
    return best_per_group(weekday_hour_criticality(register, thr), ["station_id"],
                          [F.col("criticality").desc(), "hour", "weekday"])


# One KML placemark per line; fields in order: station id, weekday, hour,
# criticality, longitude, latitude.
PLACEMARK_TEMPLATE = (
    '<Placemark><name>%s</name><ExtendedData>'
    '<Data name="DayWeek"><value>%s</value></Data>'
    '<Data name="Hour"><value>%s</value></Data>'
    '<Data name="Criticality"><value>%s</value></Data>'
    '</ExtendedData><Point><coordinates>%s,%s</coordinates></Point></Placemark>'
)


def placemarks(slots: DataFrame, stations: DataFrame) -> DataFrame:
    """One KML ``Placemark`` line per station slot with known coordinates."""
    located = (slots.join(stations.select("station_id", "longitude", "latitude"), "station_id")
               .where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()))
    line = F.format_string(PLACEMARK_TEMPLATE, F.col("station_id").cast("string"), xml_escape("weekday"),
                           F.col("hour").cast("string"), shortest_decimal("criticality"),
                           shortest_decimal("longitude"), shortest_decimal("latitude"))
    return located.select("station_id", line.alias("placemark"))


def critical_slot_placemarks(register: DataFrame, stations: DataFrame,
                             thr: float = CRITICALITY_THRESHOLD) -> DataFrame:
    return placemarks(most_critical_slot(register, thr), stations)


def critical_slot_placemarks_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish each station's most critical slot as placemark text lines."""
    t = Tables(spark, root)
    marks = materialize(critical_slot_placemarks(t.register, t.stations))
    write_text(marks, result_path(spark, "critical_slot_placemarks", root), columns=["placemark"])
    return marks


def criticality_report(register: DataFrame, stations: DataFrame,
                       thr: float = CRITICALITY_THRESHOLD) -> DataFrame:
    """All slots above ``thr`` with the station's coordinates, ordered by
    criticality descending, then station, weekday text and hour."""
    return (weekday_hour_criticality(register, thr)
            .join(stations.select("station_id", "longitude", "latitude"), "station_id")
            .orderBy(F.col("criticality").desc(), "station_id", "weekday", "hour"))


def _publish_report(spark: SparkSession, report: DataFrame, name: str, root: str) -> DataFrame:
    """Store the report rows once, write them as an ordered CSV file with a
    header, and return them in the same order."""
    order = [F.col(report.columns[3]).desc(), "station_id", "weekday", "hour"]
    stored = materialize(report)
    ordered = stored.orderBy(*order)
    write_csv(ordered, result_path(spark, name, root), header=True)
    return ordered


def criticality_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _publish_report(spark, criticality_report(t.register, t.stations), "criticality_report", root)


# The criticality report as one SQL statement over the views ``register`` and
# ``stations``; the threshold is the bound parameter ``:thr``.
CRITICALITY_REPORT_STATEMENT = """
WITH valid AS (
  SELECT station_id, dayofweek(ts) AS dow, hour(ts) AS hour, free_slots
  FROM {register}
  WHERE coalesce(used_slots > 0, false) OR coalesce(free_slots > 0, false)
), slots AS (
  SELECT station_id, dow, hour,
         CAST(count_if(coalesce(free_slots = 0, false)) AS DOUBLE) / count(*) AS criticality
  FROM valid
  GROUP BY station_id, dow, hour
)
SELECT s.station_id,
       element_at(array({weekdays}), s.dow) AS weekday,
       CAST(s.hour AS INT) AS hour,
       s.criticality AS criticality_value,
       st.longitude,
       st.latitude
FROM slots s
JOIN {stations} st ON st.station_id = s.station_id
WHERE s.criticality > :thr
ORDER BY criticality_value DESC, station_id, weekday, hour
"""


def sql_criticality_report(spark: SparkSession, register: DataFrame, stations: DataFrame,
                           thr: float = CRITICALITY_THRESHOLD,
                           views: tuple[str, str] = ("register", "stations")) -> DataFrame:
    """``criticality_report`` from a single SQL statement over named views.

    ``thr`` is bound as a typed parameter, never pasted into the text; a
    value that is not a number is rejected before anything runs.
    """
    if isinstance(thr, bool) or not isinstance(thr, Real):
        raise TypeError(f"threshold must be a number, got {type(thr).__name__}")
    if thr != thr:
        raise ValueError("threshold must be a number, got NaN")
    register.createOrReplaceTempView(views[0])
    stations.createOrReplaceTempView(views[1])
    weekdays = ", ".join(f"'{d}'" for d in WEEKDAY_ABBREVIATIONS)
    statement = CRITICALITY_REPORT_STATEMENT.format(register=views[0], stations=views[1],
                                                    weekdays=weekdays)
    return spark.sql(statement, args={"thr": float(thr)})


def sql_criticality_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _publish_report(spark, sql_criticality_report(spark, t.register, t.stations),
                           "sql_criticality_report", root)


# ------------------------------------------------------- free-slot shares

def station_critical_pct(register: DataFrame, thr: int = FREE_SLOTS_THRESHOLD) -> DataFrame:
    """Per station: percentage of all its readings with fewer than ``thr`` free slots."""
    return conditional_ratio(register, ["station_id"], F.col("free_slots") < F.lit(thr),
                             "pct", scale=100.0)


def critical_stations_ranked(register: DataFrame, thr: int = FREE_SLOTS_THRESHOLD,
                             pct: float = CRITICAL_PCT) -> DataFrame:
    return (station_critical_pct(register, thr).where(F.col("pct") > F.lit(pct))
            .orderBy(F.col("pct").desc()))


def timeslot_critical_pct(register: DataFrame, thr: int = FREE_SLOTS_THRESHOLD) -> DataFrame:
    """Per station and four-hour slot ('0-3' ... '20-23'): percentage of
    readings with fewer than ``thr`` free slots."""
    slotted = register.select("station_id", F.floor(F.hour("ts") / 4).cast("int").alias("slot_no"),
                              "free_slots")
    ratios = conditional_ratio(slotted, ["station_id", "slot_no"],
                               F.col("free_slots") < F.lit(thr), "pct", scale=100.0)
    label = F.concat((F.col("slot_no") * 4).cast("string"), F.lit("-"),
                     (F.col("slot_no") * 4 + 3).cast("string"))
    return ratios.select("station_id", label.alias("slot"), "pct")


def critical_timeslots_ranked(register: DataFrame, thr: int = FREE_SLOTS_THRESHOLD,
                              pct: float = CRITICAL_PCT) -> DataFrame:
    return (timeslot_critical_pct(register, thr).where(F.col("pct") > F.lit(pct))
            .orderBy(F.col("pct").desc()))


# ------------------------------------------------------------ neighbours

def station_neighbour_pairs(stations: DataFrame) -> DataFrame:
    """One row per station and listed neighbour id (not made symmetric)."""
    return explode_delimited(stations, "station_id", "neighbours", "neighbour_id",
                             sep=" ", cast="bigint")


def full_neighbourhood_readings(register: DataFrame, stations: DataFrame) -> DataFrame:
    """Register rows of station S at instant t where S and every neighbour
    reporting at t were full, and at least one neighbour reported.

    Per (station, instant) the readings collapse to one 'all full' flag,
    which is stored, as both sides of the join need it; full instants probe their neighbours' flags with an equi-join on
    (neighbour, instant), so a busy station's readings spread over many
    join keys instead of one.
    """
    status = stored(register.groupBy("station_id", "ts")
                    .agg(group_all(F.col("free_slots") == 0).alias("all_full")), "instants")
    full = status.where("all_full").select("station_id", "ts")
    probes = (full.join(station_neighbour_pairs(stations), "station_id")
              .select("station_id", "ts", F.col("neighbour_id").alias("nid")))
    neighbour_status = status.select(F.col("station_id").alias("nid"), "ts",
                                     F.col("all_full").alias("n_full"))
    qualifying = (probes.join(neighbour_status, ["nid", "ts"])
                  .groupBy("station_id", "ts").agg(F.bool_and("n_full").alias("ok"))
                  .where("ok").select("station_id", "ts"))
    # every reading of a qualifying instant is full, so only full rows are
    # shuffled for the final semi-join
    return register.where(F.col("free_slots") == 0).join(qualifying, ["station_id", "ts"], "left_semi")


def full_neighbourhood_report(spark: SparkSession, root: str) -> int:
    """Write the qualifying readings and return how many there are."""
    t = Tables(spark, root)
    rows = full_neighbourhood_readings(t.register, t.stations)
    return write_and_count(rows, result_path(spark, "full_neighbourhood_readings", root),
                           "full_neighbourhood_readings")


# ------------------------------------------------------- days and episodes

def station_days(register: DataFrame) -> DataFrame:
    """Per station and date: its valid readings, and those that show it full."""
    return (register.where(is_valid_reading()).groupBy("station_id", F.to_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(is_full()).alias("full_readings")))


def station_full_episodes(register: DataFrame) -> DataFrame:
    """Every episode in which a station stayed full: its first instant, the next
    instant after it (null if there is none) and its number of instants.

    Instants are cut into runs of equal state day by day. Only each day's first
    and last run can go on in another day; they alone are joined up over a
    station's whole time, so a busy station is not ordered in one task. A day's
    readings become instants and then runs in the order of their time, so the
    register is dealt out and sorted once."""
    by_day = Window.partitionBy("station_id", "day")
    in_order = by_day.orderBy("ts")
    of_instant = in_order.rangeBetween(Window.currentRow, Window.currentRow)
    instants = (register.where(is_valid_reading()).select("station_id", "ts", F.to_date("ts").alias("day"), is_full().alias("full"))
                .withColumns({"full": F.bool_and("full").over(of_instant), "row": F.row_number().over(in_order), "rank": F.rank().over(in_order)})
                .where("row = rank").drop("row", "rank"))
    turned = F.coalesce(F.lag("full").over(in_order) != F.col("full"), F.lit(True))
    runs = (instants.withColumns({"turned": turned, "nth": F.row_number().over(in_order), "in_day": F.count(F.lit(1)).over(by_day)}).where("turned")
            .select("station_id", "day", F.row_number().over(in_order).alias("run"), F.col("ts").alias("start_ts"), "full",
                    (F.coalesce(F.lead("nth").over(in_order), F.col("in_day") + 1) - F.col("nth")).alias("instants"), F.lead("ts").over(in_order).alias("end_ts")))
    runs = stored(runs, "runs")
    inner = runs.where("full AND run > 1 AND end_ts IS NOT NULL").select("station_id", "start_ts", "end_ts", "instants")

    over_days = Window.partitionBy("station_id").orderBy("start_ts")
    goes_on = (F.col("run") == 1) & (F.lag("full").over(over_days) == F.col("full"))
    ends = runs.where("run = 1 OR end_ts IS NULL").withColumns({
        "begins": (~F.coalesce(goes_on, F.lit(False))).cast("int"),
        "next_ts": F.coalesce("end_ts", F.lead("start_ts").over(over_days))})
    joined = (ends.withColumn("episode", F.sum("begins").over(over_days)).where("full")
              .groupBy("station_id", "episode").agg(F.min("start_ts").alias("start_ts"), F.max_by("next_ts", "start_ts").alias("end_ts"),
                                                    F.sum("instants").alias("instants")).drop("episode"))
    return inner.unionByName(joined)


EARTH_M = 6_371_000.0
REACHES_M = [1_000.0 * 8 ** k for k in range(5)]  # cell sizes of the search, up to half the earth
NEIGHBOURS = 16  # how many of the nearest stations are tried before that search


def _distance_m(a: str, b: str) -> Column:
    """Great-circle distance between (``<a>_lon``, ``<a>_lat``) and (``<b>_lon``, ``<b>_lat``)."""
    lat_a, lat_b, lon_a, lon_b = (F.radians(F.col(c)) for c in (f"{a}_lat", f"{b}_lat", f"{a}_lon", f"{b}_lon"))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_M * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _cell(side: str, reach: float, step: tuple[str, str, str] = ("0", "0", "0")) -> list[Column]:
    """The cube of edge ``reach`` in which a point of the globe lies, moved by ``step`` cubes."""
    lat, lon = F.radians(F.col(f"{side}_lat")), F.radians(F.col(f"{side}_lon"))
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [(F.floor(axis * EARTH_M / reach) + F.expr(s)).alias(name) for axis, s, name in zip(axes, step, "xyz")]


def _cells_around(points: DataFrame, reach: float) -> DataFrame:
    """Each point with the 27 cubes in which everything within ``reach`` of it lies."""
    step = "explode(array(-1L, 0L, 1L))"
    return (points.select("*", F.expr(step).alias("dx")).select("*", F.expr(step).alias("dy")).select("*", F.expr(step).alias("dz"))
            .select(*points.columns, *_cell("a", reach, ("dx", "dy", "dz"))))


def _neighbours(places: DataFrame, reach: float) -> DataFrame:
    """The ``NEIGHBOURS`` stations nearest to each station, numbered by distance and then
    id; none beyond ``reach``. A station listed at several places gets none.

    The stations are few but meet thousands of others each, so they stay spread
    over all partitions instead of being put together into one task."""
    parts = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spots = places.distinct()
    one_place = (spots.groupBy("station_id").agg(F.min("longitude").alias("a_lon"), F.min("latitude").alias("a_lat"), F.count(F.lit(1)).alias("spots"))
                 .where("spots = 1").drop("spots"))
    others = spots.select(F.col("station_id").alias("nearest_id"), F.col("longitude").alias("b_lon"), F.col("latitude").alias("b_lat")).repartition(parts, "nearest_id")
    pairs = (_cells_around(one_place, reach).join(others.select("*", *_cell("b", reach)), ["x", "y", "z"]).where("station_id <> nearest_id")
             .select("station_id", "nearest_id", _distance_m("a", "b").alias("distance_m")).where(F.col("distance_m") <= reach))
    by_distance = Window.partitionBy("station_id").orderBy("distance_m", "nearest_id")
    return pairs.withColumn("nth", F.row_number().over(by_distance)).where(F.col("nth") <= NEIGHBOURS)


def nearest_free_station(register: DataFrame, stations: DataFrame) -> DataFrame:
    """For each station and instant at which it is full, the nearest station with
    a free slot at that instant, and its distance in metres; null if none has one.

    Which stations are near one another is the same at every instant, so that is
    found once, from the stations alone. A full station first tries its nearest
    neighbours: the first that is free is the answer.

    If none of them is, or few stations are free at all at that instant, a search
    follows. The globe is cut into cubes. A full station looks into its own and the
    neighbouring cubes, where every station within an edge's length lies, so a
    find within that distance is the nearest. What finds none goes on with
    larger cubes, and the last step compares with all. So pairs of
    far stations are formed only where nothing near is free. Cubes without any
    station are left out once for all instants. Readings meet in merge joins, so
    they are never held whole by the driver or an executor."""
    places = stations.where("longitude IS NOT NULL AND latitude IS NOT NULL").select("station_id", "longitude", "latitude")
    status = stored(register.where(is_valid_reading()).groupBy("station_id", "ts")
                    .agg(F.bool_and(is_full()).alias("full"), F.bool_and(F.coalesce(F.col("free_slots") > 0, F.lit(False))).alias("free"))
                    .where("full OR free").join(places, "station_id"), "status").hint("merge")
    free = status.where("free").select("ts", F.col("station_id").alias("nearest_id"), F.col("longitude").alias("b_lon"), F.col("latitude").alias("b_lat"))
    full = status.where("full").select("station_id", "ts", F.col("longitude").alias("a_lon"), F.col("latitude").alias("a_lat"))
    chosen = F.min(F.struct(_distance_m("a", "b").alias("distance_m"), "nearest_id")).alias("best")
    keys = ["station_id", "ts", "a_lon", "a_lat"]
    result = ["station_id", "ts", "best.nearest_id", "best.distance_m"]

    free_at = free.groupBy("ts").agg(F.count(F.lit(1)).alias("free_stations"))
    left = stored(full.join(free_at, "ts").select(*keys, "free_stations"), "searching")
    neighbours = stored(_neighbours(places, REACHES_M[0]), "neighbours")
    tries = left.where(F.col("free_stations") > NEIGHBOURS).select("station_id", "ts").join(neighbours, "station_id")
    first = stored(tries.join(free.select("nearest_id", "ts"), ["nearest_id", "ts"]).groupBy("station_id", "ts").agg(F.min("nth").alias("nth")), "nearest")
    found = [first.join(neighbours.hint("merge"), ["station_id", "nth"]).drop("nth")]
    left = stored(left.join(first.hint("merge"), ["station_id", "ts"], "left_anti").select(*keys), "searching")

    spots = places.select(F.col("longitude").alias("a_lon"), F.col("latitude").alias("a_lat")).distinct()
    for reach in REACHES_M:
        if left.isEmpty():
            break
        cubes = _cells_around(spots, reach).join(spots.select(*_cell("a", reach)).distinct(), ["x", "y", "z"])
        probes = left.join(cubes, ["a_lon", "a_lat"])
        near = stored(probes.join(free.select("*", *_cell("b", reach)), ["ts", "x", "y", "z"]).where(_distance_m("a", "b") <= reach)
                      .groupBy(*keys).agg(chosen).select(*result), "nearest")
        found.append(near)
        left = stored(left.join(near.hint("merge"), ["station_id", "ts"], "left_anti").select(*keys), "searching")
    else:
        found.append(left.join(free, "ts").groupBy(*keys).agg(chosen).select(*result))
    nearest = reduce(DataFrame.unionByName, found)
    return full.select("station_id", "ts").join(nearest, ["station_id", "ts"], "left")


# ------------------------------------------------------------------ jobs

def nearest_free_station_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return nearest_free_station(t.register, t.stations)


def publish_station_days(register: DataFrame, place: str) -> DataFrame:
    """Publish the daily occupancy table under ``place`` and return what its readers now get."""
    days = station_days(register)
    publish_run(days, place)
    return read_published(register.sparkSession, place, days.schema)


def publish_station_days_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_station_days(Tables(spark, root).register, f"{output_dir(spark)}/station_days/{input_tag(root)}")


def station_full_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    return station_full_episodes(Tables(spark, root).register)


def weekday_hour_criticality_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_hour_criticality(Tables(spark, root).register)


def most_critical_slot_job(spark: SparkSession, root: str) -> DataFrame:
    return most_critical_slot(Tables(spark, root).register)


def station_critical_pct_job(spark: SparkSession, root: str) -> DataFrame:
    return station_critical_pct(Tables(spark, root).register)


def critical_stations_ranked_job(spark: SparkSession, root: str) -> DataFrame:
    return critical_stations_ranked(Tables(spark, root).register)


def timeslot_critical_pct_job(spark: SparkSession, root: str) -> DataFrame:
    return timeslot_critical_pct(Tables(spark, root).register)


def critical_timeslots_ranked_job(spark: SparkSession, root: str) -> DataFrame:
    return critical_timeslots_ranked(Tables(spark, root).register)


def station_neighbour_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return station_neighbour_pairs(Tables(spark, root).stations)


def full_neighbourhood_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """The qualifying readings; their number is reported when computed."""
    t = Tables(spark, root)
    return report_rows(full_neighbourhood_readings(t.register, t.stations), "full_neighbourhood_readings")


# ---------------------------------- the same results as DuckDB statements
# Independent statements of what the jobs above return, over views named
# like the tables; the tests compare each job with its statement.

_VALID = "(coalesce(used_slots > 0, false) OR coalesce(free_slots > 0, false))"

WEEKDAY_HOUR_CRITICALITY_SQL = f"""
SELECT station_id, strftime(ts, '%a') AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(count_if(coalesce(free_slots = 0, false)) AS DOUBLE) / count(*) AS criticality
FROM register WHERE {_VALID}
GROUP BY station_id, strftime(ts, '%a'), hour(ts)
HAVING CAST(count_if(coalesce(free_slots = 0, false)) AS DOUBLE) / count(*) > 0.4
"""

MOST_CRITICAL_SLOT_SQL = f"""
SELECT station_id, weekday, hour, criticality FROM ({WEEKDAY_HOUR_CRITICALITY_SQL}) c
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY criticality DESC, hour, weekday) = 1
"""

CRITICAL_SLOT_PLACEMARKS_SQL = f"""
SELECT m.station_id,
       '<Placemark><name>' || m.station_id || '</name><ExtendedData><Data name="DayWeek"><value>'
       || m.weekday || '</value></Data><Data name="Hour"><value>' || m.hour
       || '</value></Data><Data name="Criticality"><value>' || CAST(m.criticality AS VARCHAR)
       || '</value></Data></ExtendedData><Point><coordinates>' || CAST(s.longitude AS VARCHAR)
       || ',' || CAST(s.latitude AS VARCHAR) || '</coordinates></Point></Placemark>' AS placemark
FROM ({MOST_CRITICAL_SLOT_SQL}) m JOIN stations s ON s.station_id = m.station_id
WHERE s.longitude IS NOT NULL AND s.latitude IS NOT NULL
"""

CRITICALITY_REPORT_SQL = f"""
SELECT c.station_id, c.weekday, c.hour, c.criticality, s.longitude, s.latitude
FROM ({WEEKDAY_HOUR_CRITICALITY_SQL}) c JOIN stations s ON s.station_id = c.station_id
ORDER BY c.criticality DESC, c.station_id, c.weekday, c.hour
"""

SQL_CRITICALITY_REPORT_SQL = f"""
SELECT station_id, weekday, hour, criticality AS criticality_value, longitude, latitude
FROM ({CRITICALITY_REPORT_SQL}) r
ORDER BY criticality_value DESC, station_id, weekday, hour
"""

STATION_CRITICAL_PCT_SQL = """
SELECT station_id, 100.0 * count_if(coalesce(free_slots < 3, false)) / count(*) AS pct
FROM register GROUP BY station_id
"""

CRITICAL_STATIONS_RANKED_SQL = f"""
SELECT * FROM ({STATION_CRITICAL_PCT_SQL}) p WHERE pct > 80 ORDER BY pct DESC
"""

TIMESLOT_CRITICAL_PCT_SQL = """
SELECT station_id,
       CAST(4 * (hour(ts) // 4) AS VARCHAR) || '-' || CAST(4 * (hour(ts) // 4) + 3 AS VARCHAR) AS slot,
       100.0 * count_if(coalesce(free_slots < 3, false)) / count(*) AS pct
FROM register GROUP BY station_id, hour(ts) // 4
"""

CRITICAL_TIMESLOTS_RANKED_SQL = f"""
SELECT * FROM ({TIMESLOT_CRITICAL_PCT_SQL}) p WHERE pct > 80 ORDER BY pct DESC
"""

STATION_NEIGHBOUR_PAIRS_SQL = """
SELECT station_id, TRY_CAST(tok AS BIGINT) AS neighbour_id
FROM (SELECT station_id, unnest(string_split(neighbours, ' ')) AS tok FROM stations)
WHERE tok <> ''
"""

FULL_NEIGHBOURHOOD_READINGS_SQL = f"""
WITH nb AS ({STATION_NEIGHBOUR_PAIRS_SQL}),
st AS (
  SELECT station_id, ts, bool_and(coalesce(free_slots = 0, false)) AS all_full
  FROM register GROUP BY station_id, ts),
q AS (
  SELECT s.station_id, s.ts
  FROM st s JOIN nb ON nb.station_id = s.station_id
  JOIN st n ON n.station_id = nb.neighbour_id AND n.ts = s.ts
  WHERE s.all_full
  GROUP BY s.station_id, s.ts
  HAVING bool_and(n.all_full))
SELECT r.station_id, r.ts, r.used_slots, r.free_slots FROM register r
WHERE EXISTS (SELECT 1 FROM q WHERE q.station_id = r.station_id AND q.ts = r.ts)
"""

REGISTER_INGEST_SQL = f"""
SELECT station_id, ts, used_slots, free_slots, CAST(ts AS DATE) AS date,
       coalesce(free_slots = 0, false) AS is_full
FROM register WHERE {_VALID}
"""

PUBLISH_STATION_DAYS_SQL = """
SELECT station_id, CAST(ts AS DATE) AS date, count(*) AS readings, count_if(coalesce(free_slots = 0, false)) AS full_readings
FROM register WHERE used_slots > 0 OR free_slots > 0 GROUP BY ALL
"""

STATION_FULL_EPISODES_SQL = """
WITH i AS (SELECT station_id, ts, bool_and(coalesce(free_slots = 0, false)) AS f FROM register
           WHERE used_slots > 0 OR free_slots > 0 GROUP BY ALL),
n AS (SELECT *, lead(ts) OVER w AS next_ts, row_number() OVER w - sum(CAST(f AS INT)) OVER w AS before FROM i
      WINDOW w AS (PARTITION BY station_id ORDER BY ts))
SELECT station_id, min(ts) AS start_ts, arg_max_null(next_ts, ts) AS end_ts, count(*) AS instants FROM n WHERE f GROUP BY station_id, before
"""

NEAREST_FREE_STATION_SQL = """
WITH s AS (SELECT r.station_id, r.ts, bool_and(coalesce(free_slots = 0, false)) AS f, bool_and(coalesce(free_slots > 0, false)) AS g,
                  any_value(radians(longitude)) AS lon, any_value(radians(latitude)) AS lat
           FROM register r JOIN stations p ON p.station_id = r.station_id AND longitude IS NOT NULL AND latitude IS NOT NULL
           WHERE used_slots > 0 OR free_slots > 0 GROUP BY ALL),
d AS (SELECT a.station_id, a.ts, b.station_id AS nearest_id, CASE WHEN b.station_id > 0 THEN 2 * 6371000 * asin(least(1, sqrt(
        power(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * power(sin((b.lon - a.lon) / 2), 2)))) END AS distance_m
      FROM s a LEFT JOIN s b ON b.ts = a.ts AND b.g WHERE a.f)
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY distance_m, nearest_id) = 1
"""
