"""Suggested connections against brute force, with hubs and without."""

import random
from collections import Counter

import pytest

from ratelab.operators.suggestions import suggest_connections


def plain(edges, k):
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = []
    for user, friends in near.items():
        shared = Counter(c for f in friends for c in near[f] if c != user and c not in friends)
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:k]
        out += [(user, at + 1, c, n) for at, (c, n) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("hubs,hub_links", [(10, 1000), (10, 12), (3, 12), (1, 40)])
def test_suggestions_equal_brute_force(spark, hubs, hub_links):
    """Made-up links: user 0 knows a third of all, a few others know many, and two hubs know each other."""
    rng = random.Random(hubs + hub_links)
    edges = [(0, k) for k in range(1, 300, 3)] + [(0, 1000), (7, 7), (800, 801)]
    edges += [(1000 + rng.randrange(5), rng.randrange(300)) for _ in range(250)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [(b, a) for a, b in edges[:80]] + edges[:20]
    frame = spark.createDataFrame(edges, "src long, dst long").selectExpr("*", "1 as mask")
    got = sorted(map(tuple, suggest_connections(frame, 5, hubs, hub_links).collect()))
    assert got == plain(edges, 5)


def test_no_links(spark):
    assert suggest_connections(spark.createDataFrame([(1, 1)], "src long, dst long")).count() == 0
