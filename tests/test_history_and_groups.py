"""Rating history, unanswered accepts and connected groups on made-up rows."""

import datetime as dt
import random
import statistics

from ratelab.operators import graph as G, ratings as R

LOG = "rating_id long, from_user_id long, to_user_id long, rating int, rated_at timestamp"


def made_up_log(seed, count, users=6):
    """Made-up events: few users, equal times, withdrawn and redelivered ratings, and one very busy pair."""
    rng = random.Random(seed)
    at = lambda: dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(60))
    rows = [(k, rng.randrange(users), rng.randrange(users), rng.choice([None, 1, 5, 6, 9]), at()) for k in range(count)]
    rows += [(count + k, 100, 101, rng.choice([3, 8]), at()) for k in range(count)]
    return rows + rng.sample(rows, count // 5)


def by_pair(rows):
    pairs = {}
    for row in sorted(set(rows), key=lambda r: (r[4], r[0])):
        pairs.setdefault(row[1:3], []).append(row)
    return {p: events for p, events in pairs.items() if p[0] != p[1]}


def test_history_equals_brute_force(spark):
    rows = made_up_log(1, 300)
    # Small ranges, so that the busy pair crosses from one to the next.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = {r.from_user_id: r for r in R.rater_consistency(spark.createDataFrame(rows, LOG)).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    current, changes = {}, {}
    for (rater, _), events in by_pair(rows).items():
        if events[-1][3] is not None:
            current.setdefault(rater, []).append(events[-1][3])
        scores = [e[3] for e in events if e[3] is not None]
        changes.setdefault(rater, []).extend(a != b for a, b in zip(scores, scores[1:]))
    assert got.keys() == current.keys()
    for rater, scores in current.items():
        r, changed = got[rater], changes[rater]
        assert (r.n_rated, r.n_reratings) == (len(scores), len(changed))
        assert abs(r.rating_stddev - statistics.pstdev(scores)) < 1e-9
        assert r.changed_share == (sum(changed) / len(changed) if changed else None)


def test_unanswered_equals_brute_force(spark):
    rows = made_up_log(2, 40, users=12)
    pairs = by_pair(rows)
    want = {(b, a, e[-1][3], e[-1][4]) for (a, b), e in pairs.items() if (e[-1][3] or 0) >= 6 and (b, a) not in pairs}
    found = R.unanswered_accepts(spark.createDataFrame(rows, LOG))
    got = [tuple(r) for r in found.collect()]
    assert want and len(got) == len(want) and {r[:3] for r in got} == {r[:3] for r in want}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def groups(edges):
    parent = {v: v for e in edges for v in e}
    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = {v: root(v) for v in parent}
    sizes = list(found.values())
    return sorted((v, r, sizes.count(r)) for v, r in found.items())


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(90)] + [(900, 900), (901, 900), (-5, 901)]
    frame = spark.createDataFrame(edges + edges[:9], "src long, dst long").selectExpr("*", "1 as user_id")
    assert sorted(map(tuple, G.connected_groups(frame).collect())) == groups(edges)
    assert G.connected_groups(frame.limit(0)).count() == 0


def test_long_chain_and_huge_group_need_few_rounds(spark, monkeypatch):
    ids = list(range(3000))
    random.Random(6).shuffle(ids)
    chain = list(zip(ids, ids[1:]))
    hub = [(5000, 5001 + k) for k in range(3000)]
    steps = []
    real = G._to_smallest
    monkeypatch.setattr(G, "_to_smallest", lambda links: steps.append(1) or real(links))
    got = G.connected_groups(spark.createDataFrame(chain + hub, "src long, dst long")).groupBy("group_id", "group_size").count().collect()
    assert sorted(map(tuple, got)) == [(0, 3000, 3000), (5000, 3001, 3001)]
    assert len(steps) <= 12


def test_size_estimates_stay_small_over_rounds(spark):
    """A made-up chain takes many rounds; the planner's size of the result must not grow with each."""
    chain = spark.createDataFrame([(k, k + 1) for k in range(700)], "src long, dst long")
    size = G.connected_groups(chain)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert size < 10 ** 100
