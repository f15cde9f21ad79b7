"""Results stay exact when one rater holds a third of all rows.

Adaptive execution is told that any partition over a few kilobytes is
skewed, so the split-join paths run even on this small input.
"""

from datetime import datetime, timedelta

import pytest

from ratelab.operators import pagerank as PR
from tests.conftest import rows
from tests.test_graph import brute_pagerank

SCHEMA = "rating_id long, from_user_id long, to_user_id long, rating int, rated_at timestamp"
SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def make_log():
    t0 = datetime(2026, 1, 1)
    data, rid = [], 0
    for i in range(2000):                         # ordinary raters
        rid += 1
        data.append((rid, 100 + i % 97, 1000 + (i * 31) % 211, i % 10 + 1, t0 + timedelta(minutes=i)))
    for i in range(700):                          # the scripted account, mostly 10s
        rid += 1
        data.append((rid, 3, 1000 + i % 150, 10 if i % 5 else 4, t0 + timedelta(minutes=3 * i)))
    for i in range(300):                          # one pair rated again and again
        rid += 1
        data.append((rid, 3, 2, i % 10 + 1, t0 + timedelta(minutes=i)))
    return data


def brute_current(data):
    best = {}
    for rid, a, b, r, t in data:
        if a == b:
            continue
        if (a, b) not in best or (t, rid) > best[(a, b)][:2]:
            best[(a, b)] = (t, rid, r)
    return {k: v for k, v in best.items() if v[2] is not None}


def test_pagerank_with_a_hot_source_under_skew(skewed):
    data = make_log()
    want_cur = brute_current(data)
    edges = [(a, b) for (a, b), v in want_cur.items() if v[2] >= 6]
    ref = brute_pagerank(edges)
    df = skewed.createDataFrame(edges, "src long, dst long")
    got = dict(tuple(r) for r in PR.pagerank(df, slice_edges=8).collect())
    assert set(got) == set(ref)
    assert max(abs(got[v] - ref[v]) for v in ref) < 1e-9
