"""Graph operators and PageRank by propagated changes."""

import random
from collections import defaultdict

import pytest

from ratelab.operators import graph as G, pagerank as PR
from tests.conftest import rows

# Accept edges of a small hand-worked example: rater -> rated.
EXAMPLE_EDGES = [
    (10001, 90001), (10001, 90003), (10002, 90001), (10002, 90002), (10002, 90004), (10002, 90005),
    (10002, 90006), (10006, 90006), (90001, 10002), (90001, 10003), (90001, 10004),
    (90004, 10004), (90004, 10005),
]
# PageRank of that example, worked out by hand (tolerance 0.01, reset 0.15).
EXAMPLE_RANKS = {
    90006: 0.314523875, 10004: 0.292375, 90001: 0.250773875, 10005: 0.2245875, 10002: 0.2177875,
    10003: 0.2177875, 90003: 0.21375, 90002: 0.187023875, 90004: 0.187023875, 90005: 0.187023875,
    10001: 0.15, 10006: 0.15,
}


def brute_pagerank(edges, tol=0.01, reset=0.15):
    out = defaultdict(int)
    for s, _ in edges:
        out[s] += 1
    verts = {v for e in edges for v in e}
    delta = {v: reset for v in verts}
    total = dict(delta)
    while True:
        nxt = defaultdict(float)
        for s, d in edges:
            if delta.get(s, 0.0) > tol:
                nxt[d] += delta[s] / out[s]
        nxt = {v: (1 - reset) * x for v, x in nxt.items()}
        if not any(delta.get(s, 0.0) > tol for s, _ in edges):
            break
        for v, x in nxt.items():
            total[v] += x
        delta = nxt
    return total


def edges_df(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


def test_worked_example(spark):
    ranks = dict(tuple(r) for r in PR.pagerank(edges_df(spark, EXAMPLE_EDGES)).collect())
    assert set(ranks) == set(EXAMPLE_RANKS)
    for v, x in EXAMPLE_RANKS.items():
        assert abs(ranks[v] - x) < 1e-9, v


def test_brute_force_with_odd_shapes(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(300)]
    edges += [(7, 7), (7, 7), (1, 2), (1, 2), (50, 51), (51, 52), (52, 50)]  # self-loops, parallel, cycle
    want = brute_pagerank(edges)
    for slice_edges in (1 << 16, 3):   # 3 forces hot sources to be split into slices
        got = dict(tuple(r) for r in PR.pagerank(edges_df(spark, edges), slice_edges=slice_edges).collect())
        assert set(got) == set(want)
        assert max(abs(got[v] - want[v]) for v in want) < 1e-9


def test_normalized_sums_to_vertex_count(spark):
    got = PR.pagerank(edges_df(spark, EXAMPLE_EDGES), normalize=True).collect()
    assert abs(sum(r.pagerank for r in got) - len(EXAMPLE_RANKS)) < 1e-9


def test_empty_graph_and_bad_parameters(spark):
    assert PR.pagerank(edges_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        PR.pagerank(edges_df(spark, EXAMPLE_EDGES), tol=0)
    with pytest.raises(ValueError):
        PR.pagerank(edges_df(spark, EXAMPLE_EDGES), reset=0)


def test_top_ranked_and_names(spark):
    ranks = PR.pagerank(edges_df(spark, EXAMPLE_EDGES))
    top = [tuple(r)[0] for r in PR.top_ranked(ranks, 3).collect()]
    assert top == [90006, 10004, 90001]
    tie = [tuple(r)[0] for r in PR.top_ranked(ranks, 6).collect()][4:]
    assert tie == [10002, 10003]
    profiles = spark.createDataFrame([(90006, "A"), (90006, "a"), (10004, None)], "user_id long, name string")
    named = rows(PR.ranks_with_names(ranks, profiles).select("user_id", "name"))
    assert named == [(10004, None), (90006, "A"), (90006, "a")]


def test_vertices_degrees_mutual_and_one_way(spark):
    df = edges_df(spark, [(1, 2), (2, 1), (1, 3), (3, 3), (4, 1)])
    assert rows(G.graph_vertices(df)) == [(1,), (2,), (3,), (4,)]
    assert rows(G.degrees(df)) == [(1, 2, 2), (2, 1, 1), (3, 1, 2), (4, 1, 0)]
    assert rows(G.mutual_pairs(df)) == [(1, 2)]
    links = edges_df(spark, [(1, 2), (2, 1), (1, 3), (1, 3), (5, 5), (4, 1)])
    assert rows(G.one_way_links(links)) == [(1, 3), (4, 1)]


def test_normalized_ranks_match_bundled_graphx(spark, workdir):
    """GraphX (shipped with Spark) rescales ranks to the vertex count."""
    from ratelab.sources.edge_list import write_edge_list
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(500)]
    df = edges_df(spark, edges)
    write_edge_list(df, f"{workdir}/e")
    jvm = spark.sparkContext._jvm
    level = jvm.org.apache.spark.storage.StorageLevel.MEMORY_ONLY()
    graph = jvm.org.apache.spark.graphx.GraphLoader.edgeListFile(
        spark.sparkContext._jsc.sc(), f"{workdir}/e", False, 4, level, level)
    pairs = graph.ops().pageRank(0.01, 0.15).vertices().toJavaRDD().collect()
    reference = {int(t._1()): float(t._2()) for t in pairs}
    mine = dict(tuple(r) for r in PR.pagerank(df, normalize=True).collect())
    assert set(mine) == set(reference)
    assert max(abs(mine[v] - reference[v]) for v in reference) < 1e-9
