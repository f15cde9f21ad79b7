"""PageRank by propagating changes, with a tolerance.

Definition, for reset probability ``r`` and tolerance ``tol``::

    delta_0(v)   = r                                     for every vertex
    delta_t+1(v) = (1 - r) * SUM delta_t(u) / outdeg(u)  over edges u->v
                   with delta_t(u) > tol
    pagerank(v)  = SUM over t of delta_t(v)              until no delta > tol

A delta at or below ``tol`` is added to its own vertex but never passed on.
``outdeg`` counts parallel edges; vertices without out-edges pass nothing.
The total delta shrinks by at least ``1 - r`` per round, so the loop ends for
any ``tol > 0`` and ``0 < r <= 1``.

Execution plan
--------------
* Parallel edges collapse to one weighted edge ``w = multiplicity/outdeg``.
* A source with very many out-edges would put all of them in one task.
  Its edges are split into ``nsalt`` slices by a hash of the destination;
  its delta is sent once per slice.  The table of such sources has at most
  ``edges / slice_edges`` rows and is broadcast only after a size check.
  The edge table is partitioned by ``(src, salt)`` and checkpointed once,
  so each round shuffles only the active deltas, never the edges.
* Each round joins the active deltas to the edges, sums messages per
  destination (map-side partial sums absorb a popular destination) and
  checkpoints the new deltas, so lineage stays one round deep.
* The driver only steers the loop: one emptiness test per round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.operators.graph import graph_vertices
from ratelab.session import broadcast_if_small, cut_lineage, cut_lineage_by_key

# Out-edges per slice of a hot source vertex.
DEFAULT_SLICE_EDGES = 1 << 16


def _weighted_edges(edges: DataFrame, slice_edges: int):
    """Weighted, sliced edges plus the table of sliced (hot) sources.

    ``heavy`` has one row per source with more than ``slice_edges`` distinct
    out-neighbours, so it holds at most ``edges / slice_edges`` rows.
    """
    mult = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    out = mult.groupBy("src").agg(
        F.sum("m").alias("outdeg"),
        F.ceil(F.count(F.lit(1)) / F.lit(slice_edges)).cast("int").alias("nsalt"))
    w = mult.join(out, "src").select(
        "src", "dst", (F.col("m") / F.col("outdeg")).alias("w"),
        F.pmod(F.xxhash64("dst"), F.col("nsalt")).cast("int").alias("salt"))
    heavy = out.where(F.col("nsalt") > 1).select(F.col("src").alias("id"), "nsalt")
    return w, heavy


# Edges per partition of the weighted edge table.
EDGES_PER_PARTITION = 1_000_000


def _edge_partitions(edges: DataFrame) -> int:
    """At least one partition per core, one per million edges beyond that."""
    spark = edges.sparkSession
    cores = spark.sparkContext.defaultParallelism
    by_size = -(-edges.count() // EDGES_PER_PARTITION)
    return max(cores, by_size)


def pagerank(edges: DataFrame, tol: float = 0.01, reset: float = 0.15,
             normalize: bool = False, slice_edges: int = DEFAULT_SLICE_EDGES) -> DataFrame:
    """PageRank of every vertex of ``edges(src, dst)``: ``(user_id, pagerank)``.

    With ``normalize`` the ranks are rescaled to sum to the vertex count.
    """
    if not tol > 0:
        raise ValueError("tol must be positive")
    if not 0 < reset <= 1:
        raise ValueError("reset must be in (0, 1]")
    e = cut_lineage(edges.select(F.col("src").cast("long"), F.col("dst").cast("long")))
    w_edges, heavy = _weighted_edges(e, slice_edges)
    w_edges = cut_lineage_by_key(w_edges, "src", "salt", partitions=_edge_partitions(e))
    heavy = broadcast_if_small(cut_lineage(heavy))
    deltas = cut_lineage(graph_vertices(e).select(
        F.col("user_id").alias("id"), F.lit(float(reset)).alias("delta")))
    parts = [deltas]
    while True:
        active = deltas.where(F.col("delta") > F.lit(tol))
        if active.isEmpty():
            break
        sliced = active.join(heavy, "id", "left").select(
            F.col("id").alias("src"), "delta",
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col("nsalt"), F.lit(1)) - 1)).alias("salt"))
        msgs = sliced.join(w_edges, ["src", "salt"])
        deltas = msgs.groupBy(F.col("dst").alias("id")).agg(
            (F.sum(F.col("delta") * F.col("w")) * F.lit(1.0 - reset)).alias("delta"))
        deltas = cut_lineage(deltas)
        parts.append(deltas)
    stacked = reduce(DataFrame.unionAll, parts)
    ranks = stacked.groupBy(F.col("id").alias("user_id")).agg(F.sum("delta").alias("pagerank"))
    if normalize:
        ranks = cut_lineage(ranks)
        total, count = ranks.agg(F.sum("pagerank"), F.count(F.lit(1))).first()
        if count:
            ranks = ranks.select(
                "user_id", (F.col("pagerank") * F.lit(float(count)) / F.lit(total)).alias("pagerank"))
    return ranks


def top_ranked(ranks: DataFrame, k: int = 10, extra_order=()) -> DataFrame:
    """The k highest ranks; ranks equal to 9 decimals go to the smaller id."""
    return ranks.orderBy(F.desc(F.round("pagerank", 9)), F.asc("user_id"), *extra_order).limit(k)


def ranks_with_names(ranks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join of ranks with profile names; repeated profiles repeat rows."""
    return ranks.join(profiles.select("user_id", "name"), "user_id", "inner").select(
        "user_id", "pagerank", "name")


def top_ranked_users(ranks: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The k highest ranks after the name join, so unnamed vertices take no slot.

    Ties (ranks equal to 9 decimals) go to the smaller id, then the name,
    nulls first.
    """
    named = ranks_with_names(ranks, users)
    return named.orderBy(F.desc(F.round("pagerank", 9)), F.asc("user_id"),
                         F.asc_nulls_first("name")).limit(k)
