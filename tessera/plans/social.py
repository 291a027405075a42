"""Social graph of users and topics: followers, friendships, topic motifs.

Vertices carry ``id``, ``name``, ``age`` and an entity type column; edges
carry ``src``, ``dst`` and ``linktype``. Motifs are joins of the edge table
with itself and with the vertices; every path is a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import rows_at_max
from tessera.session import stored
from tessera.sources.tables import Tables


def follower_counts(vertices: DataFrame, edges: DataFrame, linktype: str = "follow",
                    type_col: str = "entityType", user: str = "user") -> DataFrame:
    """Followers of each user over ``linktype`` edges; users with none are omitted."""
    users = vertices.where(F.col(type_col) == F.lit(user)).select(F.col("id").alias("dst"))
    return (edges.where(F.col("linktype") == F.lit(linktype)).join(users, "dst", "left_semi").groupBy(F.col("dst").alias("id"))
            .agg(F.count(F.lit(1)).alias("numFollowers")))


def most_followed(vertices: DataFrame, edges: DataFrame, linktype: str = "follow",
                  type_col: str = "entityType") -> DataFrame:
    return rows_at_max(follower_counts(vertices, edges, linktype, type_col), "numFollowers")


def unreciprocated_friends(edges: DataFrame, linktype: str = "friend") -> DataFrame:
    """Friend edges a -> b where b has no friend edge back to a."""
    friends = edges.where(F.col("linktype") == F.lit(linktype))
    back = friends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return friends.join(back, ["src", "dst"], "left_anti").select(F.col("src").alias("IdFriend"),
                                                                  F.col("dst").alias("IdNotFriend"))


def followed_topics(vertices: DataFrame, edges: DataFrame, type_col: str = "entityType",
                    topic: str = "topic") -> DataFrame:
    """(username, topic) for every follow edge ending at a topic vertex."""
    src = vertices.select(F.col("id").alias("src"), F.col("name").alias("username"))
    dst = (vertices.where(F.col(type_col) == F.lit(topic))
           .select(F.col("id").alias("dst"), F.col("name").alias("topic")))
    return (edges.where(F.col("linktype") == "follow").select("src", "dst")
            .join(src, "src").join(dst, "dst").select("username", "topic"))


def correlated_topic_followers(vertices: DataFrame, edges: DataFrame, topic: str = "Big Data",
                               type_col: str = "entityType") -> DataFrame:
    """Users following a topic that has a 'correlated' edge to a topic named
    ``topic``; one row per path."""
    users = vertices.where(F.col(type_col) == "user").select(F.col("id").alias("u"), F.col("name"))
    topics = vertices.where(F.col(type_col) == "topic").select(F.col("id").alias("t"))
    target = (vertices.where((F.col(type_col) == "topic") & (F.col("name") == F.lit(topic)))
              .select(F.col("id").alias("bd")))
    follow = edges.where(F.col("linktype") == "follow").select(F.col("src").alias("u"),
                                                               F.col("dst").alias("t"))
    correlated = edges.where(F.col("linktype") == "correlated").select(F.col("src").alias("t"),
                                                                       F.col("dst").alias("bd"))
    return (follow.join(users, "u").join(topics, "t").join(correlated, "t").join(target, "bd")
            .select(F.col("name").alias("username")))


def neighbour_aggregate(vertices: DataFrame, edges: DataFrame, age: int = 35) -> DataFrame:
    """Per vertex, the number of out-edges whose target is younger than
    ``age``; zeros omitted; ordered by id."""
    young = vertices.select(F.col("id").alias("dst"),
                            F.coalesce(F.col("age") < F.lit(age), F.lit(False)).alias("young"))
    srcs = vertices.select(F.col("id").alias("src"))
    return (edges.select("src", "dst").join(young, "dst").join(srcs, "src", "left_semi")
            .groupBy(F.col("src").alias("id"))
            .agg(F.count_if("young").cast("int").alias("numNeighborsLess35"))
            .where(F.col("numNeighborsLess35") > 0).orderBy("id"))


def influence(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """PageRank of the users over their distinct follow links; it sums to one.

    Links to oneself and from or to other vertices are ignored. A user who
    follows nobody shares the influence evenly among all. Rounds end when no
    user's influence changes by more than ``tolerance`` of itself. Users and
    links meet in merge joins, so no round sends a table through the driver."""
    users = vertices.where(F.col("entity_type") == "user").select("id", "name")
    ids = users.select("id").distinct().hint("merge")
    links = (edges.where((F.col("linktype") == "follow") & (F.col("src") != F.col("dst"))).select("src", "dst").distinct()
             .join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    links = stored(links, "links").hint("merge")
    degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    n = ids.count()
    rank = stored(ids.join(degree.withColumnRenamed("src", "id"), "id", "left")
                  .select("id", "out", F.lit(1.0 / max(n, 1)).alias("influence")), "influence")
    idle_influence = F.coalesce(F.sum(F.when(F.col("out").isNull(), F.col("influence"))), F.lit(0.0))
    idle = rank.agg(idle_influence).first()[0]
    while n:
        given = (links.join(rank.select(F.col("id").alias("src"), (F.col("influence") / F.col("out")).alias("part")), "src")
                 .select(F.col("dst").alias("id"), "part", F.lit(None).cast("long").alias("out"), F.lit(0.0).alias("old")))
        kept = rank.select("id", F.lit(0.0).alias("part"), "out", F.col("influence").alias("old"))
        rank = stored(given.unionByName(kept).groupBy("id").agg(
            F.max("out").alias("out"), ((1 - damping) / n + damping * (F.sum("part") + idle / n)).alias("influence"),
            F.sum("old").alias("old")), "influence")
        change, idle = rank.agg(F.max(F.abs(F.col("influence") - F.col("old")) / F.col("influence")), idle_influence).first()
        if change <= tolerance:
            break
    return users.join(rank.select("id", "influence").hint("merge"), "id")


# ------------------------------------------------------------------ jobs

def _graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    return t.social_vertices, t.social_edges


def graph_follower_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return follower_counts(*_graph(spark, root), type_col="entity_type")


def graph_most_followed_job(spark: SparkSession, root: str) -> DataFrame:
    return most_followed(*_graph(spark, root), type_col="entity_type")


def graph_unreciprocated_friends_job(spark: SparkSession, root: str) -> DataFrame:
    return unreciprocated_friends(_graph(spark, root)[1])


def graph_followed_topics_job(spark: SparkSession, root: str) -> DataFrame:
    return followed_topics(*_graph(spark, root), type_col="entity_type")


def graph_correlated_topic_followers_job(spark: SparkSession, root: str) -> DataFrame:
    return correlated_topic_followers(*_graph(spark, root), type_col="entity_type")


def graph_neighbour_aggregate_job(spark: SparkSession, root: str) -> DataFrame:
    return neighbour_aggregate(*_graph(spark, root))


def graph_influence_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return influence(*_graph(spark, root))


# ---------------------------------- the same results as DuckDB statements

GRAPH_FOLLOWER_COUNTS_SQL = """
SELECT dst AS id, count(*) AS numFollowers FROM social_edges WHERE linktype = 'follow'
AND dst IN (SELECT id FROM social_vertices WHERE entity_type = 'user') GROUP BY dst
"""
GRAPH_MOST_FOLLOWED_SQL = f"""
WITH c AS ({GRAPH_FOLLOWER_COUNTS_SQL}) SELECT id, numFollowers FROM c WHERE numFollowers = (SELECT max(numFollowers) FROM c)
"""
GRAPH_UNRECIPROCATED_FRIENDS_SQL = """
SELECT f.src AS IdFriend, f.dst AS IdNotFriend FROM social_edges f WHERE f.linktype = 'friend'
AND NOT EXISTS (SELECT 1 FROM social_edges b WHERE b.src = f.dst AND b.dst = f.src AND b.linktype = 'friend')
"""
GRAPH_FOLLOWED_TOPICS_SQL = """
SELECT u.name AS username, t.name AS topic FROM social_edges e JOIN social_vertices u ON u.id = e.src
JOIN social_vertices t ON t.id = e.dst WHERE e.linktype = 'follow' AND t.entity_type = 'topic'
"""
GRAPH_CORRELATED_TOPIC_FOLLOWERS_SQL = """
SELECT u.name AS username FROM social_edges f JOIN social_vertices u ON u.id = f.src AND u.entity_type = 'user'
JOIN social_vertices t ON t.id = f.dst AND t.entity_type = 'topic'
JOIN social_edges c ON c.src = t.id AND c.linktype = 'correlated'
JOIN social_vertices bd ON bd.id = c.dst AND bd.entity_type = 'topic' AND bd.name = 'Big Data'
WHERE f.linktype = 'follow'
"""
GRAPH_NEIGHBOUR_AGGREGATE_SQL = """
SELECT e.src AS id, CAST(count_if(coalesce(d.age < 35, false)) AS INTEGER) AS numNeighborsLess35
FROM social_edges e JOIN social_vertices d ON d.id = e.dst WHERE e.src IN (SELECT id FROM social_vertices)
GROUP BY e.src HAVING count_if(coalesce(d.age < 35, false)) > 0 ORDER BY id
"""
