"""Graph algorithms on vertex and edge DataFrames.

A graph is ``vertices(id, ...)`` and ``edges(src, dst, ...)``.  Iterative algorithms are
driver loops of joins and aggregations; each round's state is checkpointed to the shared
checkpoint folder so the plan (lineage) stays the same size however many rounds run, and a
lost executor only costs the current round.  Messages to very popular vertices are summed or
reduced with partial aggregation before the shuffle.  Only small convergence figures (one
number per round) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import shared_dir

EDGES_PER_SLICE = 1_000_000
MOST_HUBS = 10_000
#: Results of so many rounds are read side by side before they are stored as one table.
ROUNDS_KEPT_APART = 16


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class _Neighbours:
    """Edges stored once, spread by the vertex they are looked up from, for joining with changing values of the vertices.

    The stored edges keep their partitioning, so a round shuffles only the (smaller) values.  A vertex with very many edges, a hub, has them
    cut into slices that lie in different partitions, and its value is copied to each slice.  A slice holds ``EDGES_PER_SLICE`` edges, or
    a ``MOST_HUBS``-th of all edges if that is more, so there are fewer hubs than ``MOST_HUBS`` and their list fits into every task."""

    def __init__(self, edges: DataFrame, key: str, other: str):
        self.key = key
        spark = edges.sparkSession
        counts = edges.groupBy(key).agg(F.count("*").alias("n"))
        total = edges.count()
        size = max(EDGES_PER_SLICE, total // MOST_HUBS)
        hubs = counts.where(F.col("n") > size).select(key, F.ceil(F.col("n") / size).cast("int").alias("_slices")).collect()
        self.hubs = F.broadcast(spark.createDataFrame(hubs, f"{key} bigint, _slices int")) if hubs else None
        slice_of = F.pmod(F.xxhash64(other), F.coalesce("_slices", F.lit(1))).cast("int") if hubs else F.lit(0)
        sliced = self._with_slices(edges).withColumn("_slice", slice_of).drop("_slices")
        self.edges = _checkpoint(sliced.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), key, "_slice"))

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        return rows if self.hubs is None else rows.join(self.hubs, self.key, "left")

    def join(self, values: DataFrame) -> DataFrame:
        """Every edge whose ``key`` vertex is in ``values`` (``id`` and further columns), with those columns."""
        v = values.withColumnRenamed("id", self.key)
        if self.hubs is None:
            v = v.withColumn("_slice", F.lit(0))
        else:
            v = self._with_slices(v).withColumn("_slice", F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))).drop("_slices")
        return self.edges.join(v, [self.key, "_slice"]).drop("_slice")


def undirected(edges: DataFrame, drop_loops: bool = True) -> DataFrame:
    """Each edge in both directions as (src, dst); loops optionally dropped, multiplicity kept."""
    e = edges.select("src", "dst")
    if drop_loops:
        e = e.where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def degrees(edges: DataFrame) -> DataFrame:
    """In, out and total degree of every vertex with an edge; a loop counts once each way."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("incoming")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("incoming")))).alias("e"))
    return ends.groupBy(F.col("e.id").alias("user_id")).agg(
        F.sum("e.incoming").cast("bigint").alias("in_degree"),
        F.sum(1 - F.col("e.incoming")).cast("bigint").alias("out_degree")).withColumn(
        "degree", F.col("in_degree") + F.col("out_degree"))


def pagerank(vertices: DataFrame, edges: DataFrame, tol: float = 1e-4, reset: float = 0.15,
             max_rounds: int = 500, rounds_per_check: int = 5) -> DataFrame:
    """Ranks with r(v) = reset + (1 - reset) * sum over edges u->v of r(u) / outdeg(u), iterated
    from 1.0 until no rank moves more than ``tol`` in one round, then scaled to sum to the vertex
    count.

    Rounds are chained lazily in blocks of ``rounds_per_check``; at the end of a block the last
    two rounds are checkpointed and compared, so a block costs three jobs instead of one or two
    per round, and lineage never spans more than one block.
    """
    out_deg = edges.groupBy("src").agg(F.count("*").alias("outdeg"))
    weighted = _Neighbours(edges.select("src", "dst").join(out_deg, on="src")
                           .select("src", "dst", (1.0 / F.col("outdeg")).alias("w")), "src", "dst")
    ids = _checkpoint(vertices.select("id"))

    def step(ranks: DataFrame) -> DataFrame:
        contrib = (weighted.join(ranks)
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("s")))
        return (ids.join(contrib.withColumnRenamed("dst", "id"), on="id", how="left")
                .select("id", (F.lit(reset) + F.lit(1 - reset) * F.coalesce("s", F.lit(0.0))).alias("rank")))

    ranks = _checkpoint(ids.select("id", F.lit(1.0).alias("rank")))
    done = 0
    while done < max_rounds:
        prev = ranks
        for _ in range(rounds_per_check - 1):
            prev = step(prev)
        prev = _checkpoint(prev)
        ranks = _checkpoint(step(prev))
        done += rounds_per_check
        moved = (ranks.join(prev.withColumnRenamed("rank", "old"), on="id")
                 .agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0])
        if moved is None or moved <= tol:
            break
    else:
        raise RuntimeError(f"pagerank did not converge in {max_rounds} rounds")
    total = ranks.agg(F.sum("rank"), F.count("*")).first()
    scale = (total[1] / total[0]) if total[0] else 1.0
    return ranks.select(F.col("id"), (F.col("rank") * F.lit(scale)).alias("rank"))


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Label each vertex with the smallest vertex id connected to it, ignoring direction.

    Minimum-label propagation where only vertices whose label changed in the last round send
    messages, so late rounds touch only the still-active frontier.  It needs as many rounds as
    the graph's diameter; ``connected_components_star`` bounds rounds for long chains.
    """
    nbr = _Neighbours(undirected(edges, drop_loops=True).distinct(), "src", "dst")
    labels = _checkpoint(vertices.select("id", F.col("id").alias("label")))
    active = labels
    for _ in range(max_rounds):
        msgs = (nbr.join(active)
                .groupBy("dst").agg(F.min("label").alias("cand")).withColumnRenamed("dst", "id"))
        improved = _checkpoint(msgs.join(labels, on="id").where(F.col("cand") < F.col("label"))
                               .select("id", F.col("cand").alias("label")))
        if improved.isEmpty():
            return labels
        labels = _checkpoint(labels.join(improved.withColumnRenamed("label", "new"), on="id", how="left")
                             .select("id", F.coalesce("new", "label").alias("label")))
        active = improved
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def _canonical(pairs: DataFrame) -> DataFrame:
    """Distinct undirected pairs as (a, b) with a > b; loops dropped."""
    return (pairs.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every neighbour larger than u to the smallest of u and its neighbours."""
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    out = both.where(F.col("v") > F.col("u")).join(m, on="u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and each of its smaller neighbours to the smallest of them."""
    m = e.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    out = (e.join(m, e["a"] == m["u"]).select(F.col("b").alias("src"), F.col("m").alias("dst"))
           .unionByName(m.select(F.col("u").alias("src"), F.col("m").alias("dst"))))
    return _canonical(out)


def connected_components_star(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Smallest vertex id per connected component by alternating large-star and small-star
    rounds (Kiveris et al., 2014): O(log n) rounds even on long chains, each a few joins and
    aggregations, with no neighbour lists gathered into one row."""
    e = _checkpoint(_canonical(edges.select("src", "dst")))
    for _ in range(max_rounds):
        nxt = _checkpoint(_small_star(_large_star(e)))
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"star contraction did not converge in {max_rounds} rounds")
    roots = e.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
    return (vertices.select("id").join(roots, on="id", how="left")
            .select("id", F.coalesce("root", "id").alias("label")))


def label_propagation(vertices: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """Synchronous label propagation: each vertex with neighbours takes the label most frequent
    among them in the previous round (multiplicity counts; ties to the lowest label)."""
    nbr = _Neighbours(undirected(edges, drop_loops=True), "src", "dst")
    labels = _checkpoint(vertices.select("id", F.col("id").alias("label")))
    for _ in range(rounds):
        counts = (nbr.join(labels)
                  .groupBy("dst", "label").agg(F.count("*").alias("n")))
        best = counts.groupBy("dst").agg(F.max(F.struct(F.col("n"), (-F.col("label")).alias("neg"))).alias("b"))
        chosen = best.select(F.col("dst").alias("id"), (-F.col("b.neg")).alias("new"))
        labels = _checkpoint(labels.join(chosen, on="id", how="left")
                             .select("id", F.coalesce("new", "label").alias("label")))
    return labels


def hop_distances(vertices: DataFrame, edges: DataFrame, landmarks: list[int],
                  max_rounds: int = 10_000) -> DataFrame:
    """Fewest edges on a directed path from each vertex to each landmark (null if none).

    Breadth-first search backwards from all landmarks at once over reversed edges, expanding
    only the newly reached frontier each round.
    """
    spark = vertices.sparkSession
    followers = _Neighbours(edges.select(F.col("dst").alias("at"), F.col("src").alias("from")).distinct(), "at", "from")
    seeds = spark.createDataFrame([(int(l),) for l in landmarks], "landmark long")
    known = _checkpoint(vertices.join(seeds, vertices["id"] == seeds["landmark"])
                        .select("id", "landmark", F.lit(0).alias("hops")))
    frontier = known
    for done in range(1, max_rounds + 1):
        step = followers.join(frontier).select(F.col("from").alias("id"), "landmark", (F.col("hops") + 1).alias("hops")).distinct()
        frontier = _checkpoint(step.join(known, on=["id", "landmark"], how="left_anti"))
        if frontier.isEmpty():
            break
        known = _with_round(known, frontier, done)
    else:
        raise RuntimeError(f"hop distances did not converge in {max_rounds} rounds")
    pairs = vertices.select("id", F.explode(F.array(*[F.lit(int(l)).cast("bigint") for l in landmarks])).alias("landmark"))
    return pairs.join(known, on=["id", "landmark"], how="left").select(
        "id", "landmark", F.col("hops").cast("int").alias("hops"))


def _with_round(known: DataFrame, found: DataFrame, done: int) -> DataFrame:
    """``known`` with the stored rows of one more round; earlier rows are written again only now and then."""
    both = known.unionByName(found)
    return both if done % ROUNDS_KEPT_APART else _checkpoint(both)


def weighted_distances(edges: DataFrame, source: int, max_rounds: int = 100_000) -> DataFrame:
    """Cheapest directed path cost from ``source`` (edge cost = weight) and the fewest edges
    among the cheapest paths; unreachable vertices are omitted.

    Each round relaxes the edges of the vertices improved in the round before and stores only the new improvements.  A vertex's
    distance is the best of its rows.
    """
    spark = edges.sparkSession
    followed = _Neighbours(edges.groupBy("src", "dst").agg(F.min("weight").cast("bigint").alias("w")), "src", "dst")
    known = changed = _checkpoint(spark.createDataFrame([(int(source), 0, 0)], "id long, cost long, hops long"))
    for done in range(1, max_rounds + 1):
        step = F.min(F.struct((F.col("cost") + F.col("w")).alias("cost"), (F.col("hops") + 1).alias("hops"))).alias("c")
        reached = followed.join(changed).groupBy("dst").agg(step).select(F.col("dst").alias("id"), "c.cost", "c.hops")
        old = known.select(F.col("id").alias("old_id"), F.struct("cost", "hops").alias("old"))
        as_good = (F.col("id") == F.col("old_id")) & (F.col("old") <= F.struct("cost", "hops"))
        changed = _checkpoint(reached.join(old, as_good, "left_anti"))
        if changed.isEmpty():
            best = known.groupBy("id").agg(F.min(F.struct("cost", "hops")).alias("c"))
            return best.select("id", "c.cost", F.col("c.hops").cast("int").alias("hops"))
        known = _with_round(known, changed, done)
    raise RuntimeError(f"weighted distances did not converge in {max_rounds} rounds")
