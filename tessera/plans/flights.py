"""Flight-route graph analyses over ``airports`` (vertices) and ``routes`` (edges).

Routes with a missing endpoint are set aside; parallel routes and loops are
kept. Queries that need endpoint attributes restrict edges to routes whose
endpoints both have an airport row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import bfs_hops, connected_components, edge_weights, walk_counts, walks_back_to_first_stop
from tessera.operators.ranking import top_k
from tessera.plans.common import report_count, result_path, save_table
from tessera.sources.sinks import split_valid
from tessera.session import materialize, stored
from tessera.sources.tables import Tables

HUB = 1526


def build_route_graph(airports: DataFrame, routes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(vertices, edges, quarantine): edges are routes with both endpoints
    present, quarantine the other routes with reason 'null_endpoint'."""
    edges, quarantine = split_valid(routes.select("airline_id", "src", "dst"),
                                    F.col("src").isNotNull() & F.col("dst").isNotNull(),
                                    "null_endpoint")
    return airports, edges, quarantine


def airport_edges(airports: DataFrame, routes: DataFrame) -> DataFrame:
    """Edges whose endpoints are both airports (parallel edges kept)."""
    ids = airports.select(F.col("airport_id"))
    return (routes.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .join(ids.withColumnRenamed("airport_id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("airport_id", "dst"), "dst", "left_semi")
            .select("src", "dst"))


def top_in_degree(routes: DataFrame, k: int = 10) -> DataFrame:
    degree = (routes.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
              .groupBy(F.col("dst").alias("airport_id")).agg(F.count(F.lit(1)).alias("in_degree")))
    return top_k(degree, [F.col("in_degree").desc(), "airport_id"], k)


def route_counts(airports: DataFrame, routes: DataFrame, origin: int = HUB) -> DataFrame:
    """Itineraries of exactly 1, 2 and 3 legs from ``origin``: no self-loop
    leg, not ending at the origin, and a 3-leg one not ending at its first
    stop. Parallel routes multiply itineraries."""
    legs = airport_edges(airports, routes).where(F.col("src") != F.col("dst"))
    weights = stored(edge_weights(legs), "leg_weights")
    levels = walk_counts(weights, origin, 3)
    totals = [level.where(F.col("cur") != F.lit(origin))
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("decimal(38,0)").alias("n_routes"))
              for level in levels]
    # 3-leg walks ending at their first stop a (never the origin, as no leg
    # is a loop) are the walks origin -> a -> b -> a
    back = walks_back_to_first_stop(weights, origin).select("n").scalar()
    totals[2] = totals[2].select((F.col("n_routes") - back).cast("decimal(38,0)").alias("n_routes"))
    rows = [t.select(F.lit(h).cast("int").alias("hops"), "n_routes") for h, t in enumerate(totals, start=1)]
    return reduce(lambda a, b: a.unionByName(b), rows)


def hops_to_landmark(airports: DataFrame, routes: DataFrame, landmark: int = HUB,
                     include_landmark: bool = False) -> DataFrame:
    """Fewest directed flights from each airport to ``landmark``; airports
    that cannot reach it are omitted."""
    target = airports.where(F.col("airport_id") == F.lit(landmark)).select(F.col("airport_id").alias("id"))
    dist = bfs_hops(airport_edges(airports, routes), target, reverse=True)
    if not include_landmark:
        dist = dist.where(F.col("hops") > 0)
    return dist.withColumnRenamed("id", "airport_id")


def farthest_vertex(airports: DataFrame, routes: DataFrame, landmark: int = HUB) -> DataFrame:
    dist = hops_to_landmark(airports, routes, landmark, include_landmark=True)
    joined = dist.join(airports, "airport_id").select("name", "city", "country", "hops", "airport_id")
    return top_k(joined, [F.col("hops").desc(), "airport_id"], 1).drop("airport_id")


def airport_components(airports: DataFrame, routes: DataFrame) -> DataFrame:
    comp = connected_components(airports.select(F.col("airport_id").alias("id")),
                                airport_edges(airports, routes))
    return comp.select(F.col("id").alias("airport_id"), "component")


def large_components(components: DataFrame, min_size: int = 3) -> DataFrame:
    return (components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
            .where(F.col("size") >= min_size))


def busiest_airline(routes: DataFrame) -> DataFrame:
    """One row: the airline with most routes, ties to the smallest id."""
    counts = (routes.where(F.col("airline_id").isNotNull()).groupBy("airline_id")
              .agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, [F.col("n").desc(), "airline_id"], 1).select("airline_id")


def airline_subgraph(airports: DataFrame, routes: DataFrame,
                     airline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges) of the routes of the airline(s) in ``airline``: the
    kept edges and each airport they touch, once."""
    edges = (routes.join(airline.select("airline_id"), "airline_id")
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
             .select("airline_id", "src", "dst"))
    ends = edges.select(F.col("src").alias("airport_id")).unionByName(
        edges.select(F.col("dst").alias("airport_id")))
    return airports.join(ends, "airport_id", "left_semi"), edges


# ------------------------------------------------------------------ jobs

def route_graph_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the vertex, edge and quarantine tables; return the edges."""
    t = Tables(spark, root)
    vertices, edges, quarantine = build_route_graph(t.airports, t.routes)
    save_table(vertices, result_path(spark, "route_graph_vertices", root))
    save_table(quarantine, result_path(spark, "route_graph_quarantine", root))
    return save_table(edges, result_path(spark, "route_graph_edges", root))


def graph_top_in_degree_job(spark: SparkSession, root: str) -> DataFrame:
    return top_in_degree(Tables(spark, root).routes)


def graph_route_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return route_counts(t.airports, t.routes)


def graph_hops_to_landmark_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    dist = hops_to_landmark(t.airports, t.routes)
    return dist.join(t.airports.select("airport_id", "name"), "airport_id").select("airport_id", "name", "hops")


def graph_farthest_vertex_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return farthest_vertex(t.airports, t.routes)


def graph_connected_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Component labels of every airport; the number of components with at
    least three airports is counted from the stored labels and reported."""
    t = Tables(spark, root)
    labels = materialize(airport_components(t.airports, t.routes))
    report_count(large_components(labels), "components with at least 3 airports")
    return labels


def graph_connected_components_report(spark: SparkSession, root: str) -> int:
    """The number of components with at least three airports."""
    t = Tables(spark, root)
    return report_count(large_components(airport_components(t.airports, t.routes)),
                        "components with at least 3 airports")


def graph_subgraph_job(spark: SparkSession, root: str) -> DataFrame:
    """The busiest airline's subgraph; the kept edges are written beside it."""
    t = Tables(spark, root)
    vertices, edges = airline_subgraph(t.airports, t.routes, busiest_airline(t.routes))
    save_table(edges, result_path(spark, "graph_subgraph_edges", root))
    return vertices


# ---------------------------------- the same results as DuckDB statements

_LEGS = """
SELECT src, dst FROM routes WHERE src IN (SELECT airport_id FROM airports)
AND dst IN (SELECT airport_id FROM airports)
"""

ROUTE_GRAPH_BUILD_SQL = "SELECT airline_id, src, dst FROM routes WHERE src IS NOT NULL AND dst IS NOT NULL"

GRAPH_TOP_IN_DEGREE_SQL = """
SELECT dst AS airport_id, count(*) AS in_degree FROM routes WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY dst ORDER BY in_degree DESC, airport_id LIMIT 10
"""

GRAPH_ROUTE_COUNTS_SQL = f"""
WITH l AS (SELECT * FROM ({_LEGS}) WHERE src <> dst)
SELECT 1 AS hops, CAST(count(*) AS DECIMAL(38,0)) AS n_routes FROM l WHERE src = 1526 AND dst <> 1526
UNION ALL
SELECT 2, CAST(count(*) AS DECIMAL(38,0)) FROM l a JOIN l b ON b.src = a.dst
WHERE a.src = 1526 AND b.dst <> 1526
UNION ALL
SELECT 3, CAST(count(*) AS DECIMAL(38,0)) FROM l a JOIN l b ON b.src = a.dst JOIN l c ON c.src = b.dst
WHERE a.src = 1526 AND c.dst <> 1526 AND c.dst <> a.dst
"""

_DIST = f"""
WITH RECURSIVE legs AS (SELECT DISTINCT src, dst FROM ({_LEGS})),
bfs(id, hops) AS (
  SELECT airport_id, 0 FROM airports WHERE airport_id = 1526
  UNION
  SELECT l.src, b.hops + 1 FROM bfs b JOIN legs l ON l.dst = b.id WHERE b.hops < 60),
dist AS (SELECT id, min(hops) AS hops FROM bfs GROUP BY id)
"""

GRAPH_HOPS_TO_LANDMARK_SQL = _DIST + """
SELECT a.airport_id, a.name, CAST(d.hops AS INTEGER) AS hops FROM dist d
JOIN airports a ON a.airport_id = d.id WHERE d.hops > 0
"""

GRAPH_FARTHEST_VERTEX_SQL = _DIST + """
SELECT a.name, a.city, a.country, CAST(d.hops AS INTEGER) AS hops FROM dist d
JOIN airports a ON a.airport_id = d.id ORDER BY d.hops DESC, a.airport_id LIMIT 1
"""

GRAPH_CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM ({_LEGS}) UNION SELECT dst, src FROM ({_LEGS})),
reach(id, r) AS (
  SELECT airport_id, airport_id FROM airports
  UNION
  SELECT e.b, reach.r FROM reach JOIN e ON e.a = reach.id)
SELECT id AS airport_id, min(r) AS component FROM reach GROUP BY id
"""

GRAPH_SUBGRAPH_SQL = """
WITH a AS (SELECT airline_id FROM routes WHERE airline_id IS NOT NULL GROUP BY airline_id
           ORDER BY count(*) DESC, airline_id LIMIT 1),
e AS (SELECT src, dst FROM routes WHERE airline_id = (SELECT airline_id FROM a)
      AND src IS NOT NULL AND dst IS NOT NULL)
SELECT * FROM airports WHERE airport_id IN (SELECT src FROM e UNION SELECT dst FROM e)
"""
