"""Graph search against brute force, with equal and unusable vectors."""

import numpy as np

from ratelab.llm.graph_search import nearest_vectors


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    points = (centres[rng.integers(0, 30, 2500)] + 0.4 * rng.normal(size=(2500, 16))).astype(np.float32)
    points[200:600] = points[200]                       # a large group of equal vectors
    rows = [(k, [float(x) for x in v], 0) for k, v in enumerate(points)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], []]
    rows += [(5000 + 100 * k, v, 1) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows + rows[:20], "vec_id long, embedding array<float>, rank int")
    found = nearest_vectors(table, shard_vectors=900).collect()
    exact = points.astype(float)
    hits = 0
    for query in range(0, 2500, 100):
        far = np.sqrt(((exact - exact[query])**2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(2500), far)) if i != query][:10]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert all(abs(s - far[i]) < 1e-12 for _, i, s in got)
        hits += len({i for _, i, _ in got} & set(want))
        if 200 <= query < 600:
            assert [i for _, i, _ in got] == want       # ties go to the smaller id
    assert hits >= 0.97 * 250
    assert {r.query_id for r in found} == set(range(0, 2500, 100))
    assert nearest_vectors(table.limit(0)).count() == 0
