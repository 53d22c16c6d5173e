"""Follower graph jobs.

The follower graph: vertices are the user ids found in ``posts.user_id``, ``follows.src`` and
``follows.dst``; a vertex's handle is the one on its latest post (ties: smaller post_id), null
for users without posts.  Edges are the distinct rows of ``follows``, directed from follower to
followed; self-follows are edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import graph as G
from kiln.operators.joins import join_hot_split
from kiln.plans.social import latest_handles
from kiln.sources.tables import read_table


def follower_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vertices(id, handle), edges(src, dst, weight, created_at)) of the follower graph."""
    posts = read_table(spark, data_dir, "posts")
    edges = read_table(spark, data_dir, "follows").distinct()
    ids = (posts.select(F.col("user_id").alias("id"))
           .unionByName(edges.select(F.col("src").alias("id")))
           .unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    handles = latest_handles(posts).withColumnRenamed("user_id", "id")
    vertices = ids.join(handles, on="id", how="left")
    return vertices, edges


GRAPH_VERTICES_SQL = """
v AS (SELECT user_id AS id FROM posts UNION SELECT src FROM follows UNION SELECT dst FROM follows),
h AS (SELECT user_id AS id, handle FROM (SELECT user_id, handle, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, post_id) AS rn FROM posts) WHERE rn = 1),
e AS (SELECT DISTINCT * FROM follows)
"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts of the follower graph and the vertices without posts (one pass)."""
    vertices, edges = follower_graph(spark, data_dir)
    parts = vertices.select(F.lit(1).alias("v"), F.col("handle").isNull().cast("int").alias("np"),
                            F.lit(0).alias("e")).unionByName(
        edges.select(F.lit(0).alias("v"), F.lit(0).alias("np"), F.lit(1).alias("e")))
    return parts.agg(F.sum("v").cast("bigint").alias("vertices"), F.sum("e").cast("bigint").alias("edges"),
                     F.sum("np").cast("bigint").alias("vertices_without_posts"))


GRAPH_SUMMARY_SQL = "WITH " + GRAPH_VERTICES_SQL + """,
p AS (SELECT DISTINCT user_id FROM posts)
SELECT (SELECT COUNT(*) FROM v) AS vertices, (SELECT COUNT(*) FROM e) AS edges,
       (SELECT COUNT(*) FROM v WHERE id NOT IN (SELECT user_id FROM p)) AS vertices_without_posts
"""


def follow_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each follow edge with both endpoints' handles.

    Followed accounts with very many followers are hot join keys; they are split off and
    joined through a broadcast of their few handle rows.
    """
    raw = read_table(spark, data_dir, "follows")
    edges = raw.distinct()
    handles = latest_handles(read_table(spark, data_dir, "posts")).withColumnRenamed("user_id", "id")
    with_src = join_hot_split(edges, handles.withColumnRenamed("id", "src").withColumnRenamed("handle", "src_handle"),
                              "src", how="left", sample_from=raw)
    both = join_hot_split(with_src, handles.withColumnRenamed("id", "dst").withColumnRenamed("handle", "dst_handle"),
                          "dst", how="left", sample_from=raw)
    return both.select("src", "src_handle", "dst", "dst_handle", "weight", "created_at")


FOLLOW_TRIPLETS_SQL = "WITH " + GRAPH_VERTICES_SQL + """
SELECT e.src, hs.handle AS src_handle, e.dst, hd.handle AS dst_handle, e.weight, e.created_at
FROM e LEFT JOIN h hs ON hs.id = e.src LEFT JOIN h hd ON hd.id = e.dst
"""


def neighbors(spark: SparkSession, data_dir: str, user: int = 1) -> DataFrame:
    """Distinct users that ``user`` follows or is followed by (itself excluded), with handles."""
    vertices, edges = follower_graph(spark, data_dir)
    touching = edges.where((F.col("src") == user) | (F.col("dst") == user))
    other = F.when(F.col("src") == user, F.col("dst")).otherwise(F.col("src"))
    ids = touching.select(other.alias("neighbor")).where(F.col("neighbor") != user).distinct()
    return ids.join(vertices.select(F.col("id").alias("neighbor"), "handle"), on="neighbor", how="left")


NEIGHBORS_SQL = "WITH " + GRAPH_VERTICES_SQL + """,
n AS (SELECT dst AS neighbor FROM e WHERE src = 1 UNION SELECT src FROM e WHERE dst = 1)
SELECT n.neighbor, h.handle FROM n LEFT JOIN h ON h.id = n.neighbor WHERE n.neighbor <> 1
"""


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and total degree of every user with at least one edge."""
    _, edges = follower_graph(spark, data_dir)
    return G.degrees(edges)


DEGREES_SQL = "WITH " + GRAPH_VERTICES_SQL + """,
x AS (SELECT src AS id, 0 AS i FROM e UNION ALL SELECT dst, 1 FROM e)
SELECT id AS user_id, SUM(i) AS in_degree, SUM(1 - i) AS out_degree, COUNT(*) AS degree FROM x GROUP BY id
"""


def degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum and mean degree and the best-connected user (ties: lower id)."""
    d = degrees(spark, data_dir)
    return d.agg(F.max("degree").alias("max_degree"), F.avg("degree").alias("avg_degree"),
                 F.max_by("user_id", F.struct(F.col("degree"), (-F.col("user_id")).alias("n"))).alias("top_user"))


DEGREE_SUMMARY_SQL = "WITH d AS (" + DEGREES_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT MAX(degree) AS max_degree, AVG(degree) AS avg_degree,
       (SELECT user_id FROM d ORDER BY degree DESC, user_id LIMIT 1) AS top_user FROM d
"""


def hubs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-connected users with their handles."""
    vertices, edges = follower_graph(spark, data_dir)
    top = G.degrees(edges).orderBy(F.desc("degree"), "user_id").limit(k)
    return top.join(vertices.select(F.col("id").alias("user_id"), "handle"), on="user_id", how="left") \
        .select("user_id", "handle", "degree")


HUBS_SQL = "WITH " + GRAPH_VERTICES_SQL + """,
x AS (SELECT src AS id FROM e UNION ALL SELECT dst FROM e),
d AS (SELECT id, COUNT(*) AS degree FROM x GROUP BY id ORDER BY degree DESC, id LIMIT 10)
SELECT d.id AS user_id, h.handle, d.degree FROM d LEFT JOIN h USING (id)
"""


def graph_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed and undirected density, ignoring self-follows and repeated pairs."""
    vertices, edges = follower_graph(spark, data_dir)
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    directed = pairs.distinct().select(F.lit(0).alias("v"), F.lit(1).alias("d"), F.lit(0).alias("u"))
    undirected = (pairs.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
                  .select(F.lit(0).alias("v"), F.lit(0).alias("d"), F.lit(1).alias("u")))
    counted = (vertices.select(F.lit(1).alias("v"), F.lit(0).alias("d"), F.lit(0).alias("u"))
               .unionByName(directed).unionByName(undirected)
               .agg(F.sum("v").cast("bigint").alias("n"), F.sum("d").alias("d"), F.sum("u").alias("u")))
    n = F.col("n").cast("double")
    return counted.select(
        F.col("n").alias("vertices"),
        F.when(F.col("n") >= 2, F.col("d") / (n * (n - 1))).alias("directed_density"),
        F.when(F.col("n") >= 2, F.col("u") / (n * (n - 1) / 2)).alias("undirected_density"))


GRAPH_DENSITY_SQL = "WITH " + GRAPH_VERTICES_SQL + """,
p AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
u AS (SELECT DISTINCT least(src, dst) a, greatest(src, dst) b FROM p),
n AS (SELECT COUNT(*) AS n FROM v)
SELECT n AS vertices, CASE WHEN n >= 2 THEN (SELECT COUNT(*) FROM p) / (n * (n - 1.0)) END AS directed_density,
       CASE WHEN n >= 2 THEN (SELECT COUNT(*) FROM u) / (n * (n - 1.0) / 2) END AS undirected_density FROM n
"""


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link centrality of every user, scaled so ranks sum to the number of users."""
    vertices, edges = follower_graph(spark, data_dir)
    return G.pagerank(vertices, edges).select(F.col("id").alias("user_id"), "rank")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user labelled with the smallest user id connected to it, direction ignored.

    Uses star contraction, whose number of rounds stays logarithmic even for long chains.
    """
    vertices, edges = follower_graph(spark, data_dir)
    return G.connected_components_star(vertices, edges).select(F.col("id").alias("user_id"), F.col("label").alias("component"))


CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + GRAPH_VERTICES_SQL + """,
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
r(id, c) AS (SELECT id, id FROM v UNION SELECT u.dst, r.c FROM r JOIN u ON u.src = r.id)
SELECT id AS user_id, MIN(c) AS component FROM r GROUP BY id
"""


def community_summary(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest connected groups (size, ties to the lower id) and the total number of groups."""
    comps = connected_components(spark, data_dir)
    sizes = comps.groupBy("component").agg(F.count("*").alias("size"))
    total = sizes.count()
    return (sizes.orderBy(F.desc("size"), "component").limit(k)
            .select("component", "size", F.lit(total).cast("bigint").alias("components")))


def community_members(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Members (user_id, component) of the ``k`` largest connected groups."""
    comps = connected_components(spark, data_dir)
    top = (comps.groupBy("component").agg(F.count("*").alias("size"))
           .orderBy(F.desc("size"), "component").limit(k).select("component"))
    return comps.join(F.broadcast(top), on="component", how="left_semi").select("user_id", "component")


COMMUNITY_SUMMARY_SQL = "WITH c AS (" + CONNECTED_COMPONENTS_SQL + """),
s AS (SELECT component, COUNT(*) AS size FROM c GROUP BY component)
SELECT component, size, (SELECT COUNT(*) FROM s) AS components FROM s ORDER BY size DESC, component LIMIT 5
"""


def label_propagation(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Communities after ``rounds`` synchronous rounds of label propagation."""
    vertices, edges = follower_graph(spark, data_dir)
    return G.label_propagation(vertices, edges, rounds).select(F.col("id").alias("user_id"), "label")


LANDMARKS = (1, 2)


def hop_distances(spark: SparkSession, data_dir: str, landmarks: tuple[int, ...] = LANDMARKS) -> DataFrame:
    """Fewest follow hops from every user to each landmark (null when unreachable)."""
    vertices, edges = follower_graph(spark, data_dir)
    return G.hop_distances(vertices, edges, list(landmarks)).select(
        F.col("id").alias("user_id"), "landmark", "hops")


HOP_DISTANCES_SQL = "WITH RECURSIVE " + GRAPH_VERTICES_SQL + """,
l AS (SELECT * FROM (VALUES (1), (2)) t(landmark)),
b(id, landmark, d) AS (SELECT l.landmark, l.landmark, 0 FROM l WHERE l.landmark IN (SELECT id FROM v)
                       UNION SELECT e.src, b.landmark, b.d + 1 FROM b JOIN e ON e.dst = b.id WHERE b.d < 60),
m AS (SELECT id, landmark, MIN(d) AS hops FROM b GROUP BY id, landmark)
SELECT v.id AS user_id, l.landmark, CAST(m.hops AS INTEGER) AS hops
FROM v CROSS JOIN l LEFT JOIN m ON m.id = v.id AND m.landmark = l.landmark
"""


def distance_summary(spark: SparkSession, data_dir: str, landmark: int = 1) -> DataFrame:
    """Users that can reach ``landmark``: how many, the farthest (ties: lower id), and mean hops."""
    hops = hop_distances(spark, data_dir, (landmark,)).where(F.col("hops").isNotNull())
    return hops.agg(
        F.lit(landmark).cast("bigint").alias("landmark"), F.count("*").alias("reachable"),
        F.max("hops").alias("max_hops"),
        F.max_by("user_id", F.struct(F.col("hops"), (-F.col("user_id")).alias("n"))).alias("farthest"),
        F.avg("hops").alias("mean_hops"))


DISTANCE_SUMMARY_SQL = "WITH h AS (" + HOP_DISTANCES_SQL + """)
SELECT CAST(1 AS BIGINT) AS landmark, COUNT(*) AS reachable, MAX(hops) AS max_hops,
       (SELECT user_id FROM h WHERE landmark = 1 AND hops IS NOT NULL ORDER BY hops DESC, user_id LIMIT 1) AS farthest,
       AVG(hops) AS mean_hops
FROM h WHERE landmark = 1 AND hops IS NOT NULL
"""


def weighted_distances(spark: SparkSession, data_dir: str, source: int = 1) -> DataFrame:
    """Cheapest weighted path cost from ``source`` to every reachable user, with its hop count."""
    _, edges = follower_graph(spark, data_dir)
    return G.weighted_distances(edges, source).select(F.col("id").alias("user_id"), "cost", "hops")

COMMUNITY_MEMBERS_SQL = "WITH c AS (" + CONNECTED_COMPONENTS_SQL + """),
s AS (SELECT component, COUNT(*) AS size FROM c GROUP BY component ORDER BY size DESC, component LIMIT 5)
SELECT user_id, component FROM c WHERE component IN (SELECT component FROM s)
"""
