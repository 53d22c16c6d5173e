"""Social feed and follower graph jobs against SQL, and graph loops against brute force."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kiln.operators import graph as G
from kiln.plans import graphs as GR
from kiln.plans import social as S
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("term_postings", S.term_postings, S.TERM_POSTINGS_SQL),
    ("search_match", S.search_match, S.SEARCH_MATCH_SQL),
    ("popular_tags", S.popular_tags, S.POPULAR_TAGS_SQL),
    ("influential_users", S.influential_users, S.INFLUENTIAL_USERS_SQL),
    ("engagement_ranking", S.engagement_ranking, S.ENGAGEMENT_RANKING_SQL),
    ("word_count", S.word_count, S.WORD_COUNT_SQL),
    ("sentiment_trend", S.sentiment_trend, S.SENTIMENT_TREND_SQL),
    ("text_features", S.text_features, S.TEXT_FEATURES_SQL),
    ("graph_summary", GR.graph_summary, GR.GRAPH_SUMMARY_SQL),
    ("follow_triplets", GR.follow_triplets, GR.FOLLOW_TRIPLETS_SQL),
    ("neighbors", GR.neighbors, GR.NEIGHBORS_SQL),
    ("degrees", GR.degrees, GR.DEGREES_SQL),
    ("degree_summary", GR.degree_summary, GR.DEGREE_SUMMARY_SQL),
    ("hubs", GR.hubs, GR.HUBS_SQL),
    ("graph_density", GR.graph_density, GR.GRAPH_DENSITY_SQL),
    ("connected_components", GR.connected_components, GR.CONNECTED_COMPONENTS_SQL),
    ("community_summary", GR.community_summary, GR.COMMUNITY_SUMMARY_SQL),
    ("hop_distances", GR.hop_distances, GR.HOP_DISTANCES_SQL),
    ("distance_summary", GR.distance_summary, GR.DISTANCE_SUMMARY_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, dataset, name, fn, sql):
    d = data_dir(dataset)
    assert_same(fn(spark, d), sql, d)


def _graph(spark, edges, n=None):
    ids = sorted({x for e in edges for x in e[:2]} | set(range(1, (n or 0) + 1)))
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame([(a, b, w) for a, b, w in edges], "src long, dst long, weight int")
    return v, e


def test_pagerank_three_cycle_is_one(spark):
    v, e = _graph(spark, [(1, 2, 1), (2, 3, 1), (3, 1, 1)])
    ranks = {r.id: r.rank for r in G.pagerank(v, e).collect()}
    assert all(abs(x - 1.0) < 1e-6 for x in ranks.values())


def test_pagerank_matches_power_iteration(spark):
    d = data_dir("odd")
    vertices, edges = GR.follower_graph(spark, d)
    vs = [r.id for r in vertices.collect()]
    es = [(r.src, r.dst) for r in edges.collect()]
    out = Counter(a for a, _ in es)
    r = {x: 1.0 for x in vs}
    while True:
        s = defaultdict(float)
        for a, b in es:
            s[b] += r[a] / out[a]
        new = {x: 0.15 + 0.85 * s[x] for x in vs}
        done = max(abs(new[x] - r[x]) for x in vs) <= 1e-10
        r = new
        if done:
            break
    scale = len(vs) / sum(r.values())
    got = {row.user_id: row.rank for row in GR.pagerank(spark, d).collect()}
    assert set(got) == set(vs)
    assert all(abs(got[x] - r[x] * scale) <= 1e-3 * r[x] * scale for x in vs)


def test_label_propagation_matches_brute_force(spark):
    d = data_dir("odd")
    vertices, edges = GR.follower_graph(spark, d)
    vs = [r.id for r in vertices.collect()]
    nbrs = defaultdict(list)
    for r in edges.collect():
        if r.src != r.dst:
            nbrs[r.src].append(r.dst)
            nbrs[r.dst].append(r.src)
    lab = {x: x for x in vs}
    for _ in range(5):
        new = {}
        for x in vs:
            if nbrs[x]:
                c = Counter(lab[y] for y in nbrs[x])
                top = max(c.values())
                new[x] = min(l for l, n in c.items() if n == top)
            else:
                new[x] = lab[x]
        lab = new
    got = {r.user_id: r.label for r in GR.label_propagation(spark, d).collect()}
    assert got == lab


def test_weighted_distances_small_graph(spark):
    _, e = _graph(spark, [(1, 2, 9), (1, 3, 1), (3, 2, 1), (2, 4, 1), (5, 1, 1), (3, 4, 3)])
    got = {r.id: (r.cost, r.hops) for r in G.weighted_distances(e, 1).collect()}
    assert got == {1: (0, 0), 3: (1, 1), 2: (2, 2), 4: (3, 3)}


def test_weighted_distances_match_dijkstra(spark):
    import heapq
    d = data_dir("odd")
    _, edges = GR.follower_graph(spark, d)
    adj = defaultdict(list)
    for r in edges.collect():
        adj[r.src].append((r.dst, r.weight))
    best = {1: (0, 0)}
    heap = [(0, 0, 1)]
    while heap:
        c, h, x = heapq.heappop(heap)
        if (c, h) > best.get(x, (c, h)):
            continue
        for y, w in adj[x]:
            cand = (c + w, h + 1)
            if y not in best or cand < best[y]:
                best[y] = cand
                heapq.heappush(heap, (cand[0], cand[1], y))
    got = {r.user_id: (r.cost, r.hops) for r in GR.weighted_distances(spark, d).collect()}
    assert got == best


def test_star_components_match_propagation(spark):
    vertices, edges = GR.follower_graph(spark, data_dir("odd"))
    a = {r.id: r.label for r in G.connected_components(vertices, edges).collect()}
    b = {r.id: r.label for r in G.connected_components_star(vertices, edges).collect()}
    assert a == b


def test_star_components_on_a_long_chain(spark):
    n = 3000
    order = list(range(1, n + 1))
    import random
    random.Random(3).shuffle(order)
    chain = [(order[i], order[i + 1], 1) for i in range(n - 1)] + [(n + 5, n + 6, 1)]
    v, e = _graph(spark, chain, n + 7)
    got = {r.id: r.label for r in G.connected_components_star(v, e).collect()}
    assert all(got[i] == 1 for i in range(1, n + 1))
    assert got[n + 5] == n + 5 and got[n + 6] == n + 5 and got[n + 7] == n + 7


def test_hub_edges_are_spread_and_results_stay_equal(spark, monkeypatch):
    vertices, edges = GR.follower_graph(spark, data_dir("odd"))

    def results():
        return [sorted(map(tuple, df.collect()), key=repr) for df in (
            G.label_propagation(vertices, edges, 2), G.hop_distances(vertices, edges, [1, 2]), G.weighted_distances(edges, 1))]
    whole = results()
    monkeypatch.setattr(G, "EDGES_PER_SLICE", 10)
    monkeypatch.setattr(G, "MOST_HUBS", 1_000_000)
    assert results() == whole
    spread = G._Neighbours(edges.select("src", "dst"), "dst", "src").edges
    hub = spread.groupBy("dst").count().agg(F.max("count")).first()[0]
    largest = spread.groupBy("dst", "_slice").count().agg(F.max("count")).first()[0]
    assert hub > 50 and largest <= 25
