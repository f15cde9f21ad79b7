"""Graph operators over directed edge tables ``(src, dst)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.operators.stats import two_sided_counts
from ratelab.session import cut_lineage, stored


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every id at either end of an edge, once: column ``user_id``."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("user_id"))
    return ends.distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Per vertex: edges leaving it and edges reaching it."""
    return two_sided_counts(edges, "src", "dst", "out_degree", "in_degree")


def _unordered(edges: DataFrame) -> DataFrame:
    """Each edge keyed by its unordered pair, with flags for its direction."""
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    return edges.where(F.col("src") != F.col("dst")).select(
        lo.alias("user_a"), hi.alias("user_b"),
        (F.col("src") == lo).alias("forward"))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs with an edge in both directions: ``(user_a < user_b)``.

    One aggregation keyed by the unordered pair instead of a self-join.
    """
    flags = _unordered(edges).groupBy("user_a", "user_b").agg(
        F.max(F.col("forward").cast("int")).alias("fwd"),
        F.max((~F.col("forward")).cast("int")).alias("bwd"))
    return flags.where((F.col("fwd") == 1) & (F.col("bwd") == 1)).select("user_a", "user_b")


def one_way_links(links: DataFrame) -> DataFrame:
    """Distinct non-self links ``(src, dst)`` whose reverse is missing."""
    flags = _unordered(links).groupBy("user_a", "user_b").agg(
        F.max(F.col("forward").cast("int")).alias("fwd"),
        F.max((~F.col("forward")).cast("int")).alias("bwd"))
    one_way = flags.where(F.col("fwd") + F.col("bwd") == 1)
    return one_way.select(
        F.when(F.col("fwd") == 1, F.col("user_a")).otherwise(F.col("user_b")).alias("src"),
        F.when(F.col("fwd") == 1, F.col("user_b")).otherwise(F.col("user_a")).alias("dst"))


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Links every vertex's larger neighbours to its smallest one."""
    both = edges.select("src", "dst").union(edges.select("dst", "src"))
    smallest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("smallest"))
    return (both.where(F.col("dst") > F.col("src")).join(smallest, "src")
            .select(F.col("dst").alias("src"), F.col("smallest").alias("dst")).distinct())


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Links every vertex and its smaller neighbours to the smallest one (``dst < src``)."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("smallest"))
    moved = (edges.join(smallest, "src").where(F.col("dst") != F.col("smallest"))
             .select(F.col("dst").alias("src"), F.col("smallest").alias("dst")))
    return moved.union(smallest).distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """``user_id``, ``group_id`` (smallest id in the group) and ``group_size``.

    Users are in one group if links of any direction lead from one to the other;
    a self-link alone makes a group of one.  Two steps take turns until nothing
    changes: they hang neighbours on ever smaller ids, until each group is a star
    around its smallest one.  The rounds grow with the logarithm of the longest
    chain.  Both steps are aggregations whose result is joined back one row per
    vertex, so adaptive execution can split a vertex with very many links.
    """
    linked = edges.where(F.col("src") != F.col("dst"))
    stars = stored(linked.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = lambda links: links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    before, now = None, state(stars)
    while before != now:
        stars = stored(_smaller_to_smallest(_to_smallest(stars)))
        before, now = now, state(stars)
    groups = cut_lineage(graph_vertices(edges).join(stars.withColumnRenamed("src", "user_id"), "user_id", "left")
                         .select("user_id", F.coalesce("dst", "user_id").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("user_id", "group_id", "group_size")
