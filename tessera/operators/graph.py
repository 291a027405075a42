"""Graph algorithms over vertex and edge DataFrames.

Iterative algorithms loop on the driver over Spark jobs; the data stays on
the executors. Every round's output is checkpointed to the session's shared
checkpoint folder so lineage stays short and a lost executor only costs the
current round. Each loop ends when nothing changes any more.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir, materialize


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df)


def bfs_hops(edges: DataFrame, sources: DataFrame, reverse: bool = False) -> DataFrame:
    """Fewest hops from any of ``sources`` (column ``id``) to every reachable
    vertex along ``edges`` (``src`` -> ``dst``); with ``reverse`` the hops
    are counted *to* the sources. Sources have hops 0.

    Level-synchronous search: the frontier joins the adjacency, drops
    vertices already reached (anti-join), and becomes the next level. Each
    level is a partition of one stored table, so a vertex is written once
    however many hops follow.
    """
    spark = edges.sparkSession
    table = f"{checkpoint_dir(spark)}/reached-{uuid.uuid4().hex}"
    kind = sources.schema["id"].dataType.simpleString()

    def reached(level: str = "") -> DataFrame:
        return spark.read.schema(f"id {kind}, hops int").option("basePath", table).parquet(table + level)

    a, b = ("dst", "src") if reverse else ("src", "dst")
    adjacency = _cut(edges.select(F.col(a).alias("_from"), F.col(b).alias("id")).distinct())
    level = sources.select("id").distinct()
    for hop in count():
        level.write.parquet(f"{table}/hops={hop}")
        frontier = reached(f"/hops={hop}").select(F.col("id").alias("_from"))
        if frontier.isEmpty():
            return reached()
        level = frontier.join(adjacency, "_from").select("id").distinct().join(reached(), "id", "left_anti")


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    mins = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(mins, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    oriented = e.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    mins = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = oriented.join(mins, "hi")
    out = (joined.select(F.col("lo").alias("a"), F.col("m").alias("b"))
           .unionByName(joined.select(F.col("hi").alias("a"), F.col("m").alias("b"))))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components: (id, component), the component being the
    smallest vertex id in it. Alternating large-star / small-star rounds
    (Kiveris et al., 2014) need O(log n) rounds, not the graph's diameter."""
    e = _cut(edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
             .distinct())
    while True:
        nxt = _cut(_small_star(_large_star(e)))
        # converged when the edge set is unchanged: no edge on one side only
        changed = (nxt.withColumn("_new", F.lit(True))
                   .join(e.withColumn("_old", F.lit(True)), ["a", "b"], "full_outer")
                   .where(F.col("_new").isNull() | F.col("_old").isNull()))
        if changed.isEmpty():
            labels = nxt.groupBy("a").agg(F.min("b").alias("component"))
            return (vertices.select("id").distinct()
                    .join(labels.withColumnRenamed("a", "id"), "id", "left")
                    .select("id", F.least(F.coalesce("component", "id"), F.col("id")).alias("component")))
        e = nxt


def edge_weights(edges: DataFrame) -> DataFrame:
    """Parallel edges collapsed into (src, dst, w) with w their number."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("w"))


def walk_counts(weights: DataFrame, origin: int, hops: int) -> list[DataFrame]:
    """Numbers of walks of 1..``hops`` edges from ``origin`` by end vertex:
    one DataFrame (cur, n) per length. ``weights`` comes from ``edge_weights``;
    as every step reads it, store it first.

    Each step joins the per-vertex counts with the weighted edge list and
    sums per target, so a step is the size of the vertex set whatever the
    number of walks.
    """
    level = (weights.where(F.col("src") == F.lit(origin))
             .select(F.col("dst").alias("cur"), F.col("w").alias("n")))
    out = [level]
    for _ in range(1, hops):
        level = (level.join(weights.withColumnRenamed("src", "cur"), "cur")
                 .groupBy(F.col("dst").alias("cur"))
                 .agg(F.sum(F.col("n") * F.col("w")).cast("decimal(38,0)").alias("n")))
        out.append(level)
    return out


def walks_back_to_first_stop(weights: DataFrame, origin: int) -> DataFrame:
    """One row: the number of walks origin -> a -> b -> a, that is, sum over
    a of w(origin, a) times the number of two-edge cycles through a.
    ``weights`` comes from ``edge_weights``."""
    back = weights.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("w").alias("w_back"))
    cycles = (weights.join(back, ["src", "dst"])
              .groupBy(F.col("src").alias("a"))
              .agg(F.sum(F.col("w") * F.col("w_back")).cast("decimal(38,0)").alias("c")))
    first = weights.where(F.col("src") == F.lit(origin)).select(F.col("dst").alias("a"), "w")
    return first.join(cycles, "a").agg(
        F.coalesce(F.sum(F.col("w") * F.col("c")), F.lit(0)).cast("decimal(38,0)").alias("n"))
