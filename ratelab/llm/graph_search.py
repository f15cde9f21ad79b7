"""Approximate nearest neighbours by a pruned directed graph per shard.

Vectors are dealt to shards by hash.  In a shard, greedy searches from the
middle propose neighbours for each vector.  Relaxed pruning keeps a neighbour
only if no kept one is much closer to it, which leaves short and long edges.
Queries, in blocks, walk the graph of every shard with a beam of the best
vectors found so far, and the nearest of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelab.session import cut_lineage
from ratelab.sources.tables import read_table

NEIGHBOURS = 10
QUERY_STEP = 100
SHARD_VECTORS = 8192
QUERY_BLOCK = 512
DEGREE = 32
BEAM = 64
QUERY_BEAM = 128
RELAXATION = 1.2
_EXPANDED = 4


def _squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its own row of others."""
    cross = np.einsum("qd,qkd->qk", points, others)
    return np.maximum((points**2).sum(1)[:, None] + (others**2).sum(2) - 2 * cross, 0)


def beam_search(vectors: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors found for each query, and squared distances.

    All queries walk in step; each step follows the nearest open vectors.  The
    distance to a vector is computed once per query at most.
    """
    count = len(queries)
    norms, query_norms = (vectors**2).sum(axis=1), (queries**2).sum(axis=1)
    ids = np.zeros((count, beam), dtype=np.int64)
    far = np.full((count, beam), np.inf, dtype=vectors.dtype)
    closed = np.ones((count, beam), dtype=bool)
    ids[:, 0], closed[:, 0] = start, False
    far[:, 0] = _squares(queries, np.broadcast_to(vectors[start], (count, 1, vectors.shape[1])))[:, 0]
    seen = np.zeros((count, len(vectors)), dtype=bool)
    seen[:, start] = True
    while True:
        rows = np.flatnonzero((~closed).any(axis=1))
        if not len(rows):
            return ids, far
        waiting = np.where(closed[rows], np.inf, far[rows])
        step = np.argsort(waiting, axis=1)[:, :_EXPANDED]
        useful = np.isfinite(np.take_along_axis(waiting, step, 1))
        closed[rows[:, None], step] = True
        near = np.where(useful[:, :, None], links[ids[rows[:, None], step]], start).reshape(len(rows), -1)
        near.sort(axis=1)
        fresh = ~seen[rows[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[rows[:, None], near] = True
        found = np.full(near.shape, np.inf, dtype=vectors.dtype)
        query, new = rows[np.nonzero(fresh)[0]], near[fresh]
        found[fresh] = np.maximum(query_norms[query] + norms[new] - 2 * np.einsum("nd,nd->n", queries[query], vectors[new]), 0)
        every = np.concatenate([far[rows], found], axis=1)
        best = np.argsort(every, axis=1, kind="stable")[:, :beam]
        far[rows] = np.take_along_axis(every, best, 1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], near], axis=1), best, 1)
        closed[rows] = np.take_along_axis(
            np.concatenate([closed[rows], ~fresh], axis=1), best, 1) | ~np.isfinite(far[rows])


def robust_prune(vectors: np.ndarray, points: np.ndarray, near: np.ndarray, relaxation: float,
                 degree: int) -> np.ndarray:
    """At most ``degree`` diverse neighbours of each point out of ``near``.

    The nearest candidate is kept and every other one that is closer to it,
    by the relaxation, than to the point is dropped; then again.  Free places
    hold the point itself.
    """
    near = np.sort(near, axis=1)
    far = _squares(vectors[points], vectors[near])
    far[near == points[:, None]] = np.inf
    far[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
    pool = vectors[near]
    norms = (pool**2).sum(2)
    between = np.maximum(norms[:, :, None] + norms[:, None, :] - 2 * pool @ pool.transpose(0, 2, 1), 0)
    out = np.repeat(points[:, None], degree, axis=1)
    every, left = np.arange(len(points)), far.copy()
    for k in range(degree):
        best = left.argmin(axis=1)
        alive = np.isfinite(left[every, best])
        if not alive.any():
            break
        out[alive, k] = near[every, best][alive]
        left[relaxation**2 * between[every, best] <= far] = np.inf
        left[every, best] = np.inf
    return out


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, int]:
    """Neighbour lists and the start vector of a shard of distinct vectors."""
    count = len(vectors)
    random = np.random.default_rng(count)
    start = int(((vectors - vectors.mean(axis=0))**2).sum(axis=1).argmin())
    links = random.integers(0, count, (count, degree))
    for relaxation in (1.0, RELAXATION):
        order = random.permutation(count)
        for low in range(0, count, QUERY_BLOCK):
            points = order[low:low + QUERY_BLOCK]
            found, _ = beam_search(vectors, links, start, vectors[points], beam)
            links[points] = robust_prune(
                vectors, points, np.concatenate([found, links[points]], axis=1), relaxation, degree)
            # New neighbours learn of the point too, nearest points first.
            origin, target = np.repeat(points, degree), links[points].ravel()
            keep = origin != target
            origin, target = origin[keep], target[keep]
            order_in = np.lexsort((((vectors[origin] - vectors[target])**2).sum(1), target))
            origin, target = origin[order_in], target[order_in]
            touched, first = np.unique(target, return_index=True)
            place = np.arange(len(target)) - np.repeat(first, np.diff(np.r_[first, len(target)]))
            incoming = np.repeat(touched[:, None], degree, axis=1)
            fits = place < degree
            incoming[np.searchsorted(touched, target[fits]), place[fits]] = origin[fits]
            for part in range(0, len(touched), QUERY_BLOCK):
                some = touched[part:part + QUERY_BLOCK]
                links[some] = robust_prune(vectors, some, np.concatenate(
                    [links[some], incoming[part:part + QUERY_BLOCK]], axis=1), relaxation, degree)
    return links, start


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table["vector"].combine_chunks() if isinstance(table, pa.Table) else table["vector"]
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _index(table: pa.Table) -> pa.Table:
    """One row with the graph of a shard.  Equal vectors make one node."""
    table = table.sort_by("vec_id")
    vectors, ids = _matrix(table), table["vec_id"].to_numpy()
    nodes, node = np.unique(vectors, axis=0, return_inverse=True)
    scale = np.abs(nodes).max()
    links, start = build_graph((nodes / scale).astype(np.float32))
    order = np.argsort(node.ravel(), kind="stable")
    return pa.table({
        "size": table["size"][:1], "shard": table["shard"][:1], "start": pa.array([start], pa.int64()),
        "nodes": pa.array([nodes.tobytes()], pa.binary()), "links": pa.array([links.tobytes()], pa.binary()),
        "members": pa.array([ids[order].tobytes()], pa.binary()),
        "bounds": pa.array([np.r_[0, np.cumsum(np.bincount(node.ravel()))].tobytes()], pa.binary()),
    })


def _pack(table: pa.Table) -> pa.Table:
    return pa.table({"size": table["size"][:1], "query_ids": pa.array([table["vec_id"].to_numpy().tobytes()], pa.binary()),
                     "queries": pa.array([_matrix(table).tobytes()], pa.binary())})


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            nodes = np.frombuffer(row["nodes"]).reshape(-1, row["size"])
            links = np.frombuffer(row["links"], np.int64).reshape(len(nodes), -1)
            members, bounds = np.frombuffer(row["members"], np.int64), np.frombuffer(row["bounds"], np.int64)
            asked, queries = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["queries"]).reshape(-1, row["size"])
            scale = np.abs(nodes).max()
            found, far = beam_search((nodes / scale).astype(np.float32), links, row["start"],
                                     (queries / scale).astype(np.float32), QUERY_BEAM)
            out = []
            for query, vector, near in zip(asked.tolist(), queries, np.where(np.isfinite(far), found, -1)):
                near = near[near >= 0]
                exact = np.sqrt(((nodes[near] - vector)**2).sum(axis=1))
                ids = np.concatenate([members[bounds[k]:bounds[k + 1]] for k in near])
                score = np.repeat(exact, bounds[near + 1] - bounds[near])
                best = np.lexsort((ids, score))
                best = best[ids[best] != query][:NEIGHBOURS]
                out += [(query, i, s) for i, s in zip(ids[best].tolist(), score[best].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                ["query_id", "vec_id", "score"])


def nearest_vectors(embeddings: DataFrame, query_step: int = QUERY_STEP,
                    shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The nearest ``NEIGHBOURS`` vectors of every ``query_step``-th ``vec_id``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance in double precision; ties go to the smaller ``vec_id``.  Vectors
    that are null, zero, or hold null or non-finite components take no part;
    vectors are compared with those of their own length only.  Of equal vectors
    the first few ids can rank, so only those enter the index.  Rows that
    repeat a ``vec_id`` and its vector count once.  Other columns are ignored.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
               .filter(F.col("vec_id").isNotNull() & usable & F.exists("vector", lambda x: x != 0))
               .withColumn("size", F.size("vector")))
    shards = max(1, -(-vectors.count() // shard_vectors))
    same = Window.partitionBy("vector").orderBy("vec_id")
    indexed = vectors.dropDuplicates(["vec_id", "vector"]).withColumn("copy", F.row_number().over(same))
    indexed = indexed.filter(F.col("copy") <= NEIGHBOURS + 1).drop("copy")
    index = indexed.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).groupBy("size", "shard").applyInArrow(
        _index, "size int, shard long, start long, nodes binary, links binary, members binary, bounds binary")
    asked = vectors.filter(F.col("vec_id") % query_step == 0).dropDuplicates(["vec_id"])
    blocks = max(1, -(-shards * shard_vectors // (query_step * QUERY_BLOCK)))
    queries = (asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("size", "part")
               .applyInArrow(_pack, "size int, query_ids binary, queries binary")
               .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))
    found = cut_lineage(index).join(queries, ["size", "shard"]).mapInArrow(
        _search, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= NEIGHBOURS)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest stored vectors of every hundredth one."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"))
