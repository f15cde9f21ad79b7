"""Whom to connect with: people who share the most connections with a user.

Counting shared connections lists the pairs of neighbours of everyone in the
middle.  That is the square of their number of links, so the few users with the
most links, the hubs, are never in the middle.  Each user gets a bit mask of the
hubs they are connected to instead.  Two users share as many hubs as their masks
have common bits, and only the best candidates of each mask are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratelab.session import broadcast_if_small, cut_lineage

# Up to so many users with more than HUB_LINKS links are hubs.
HUBS, HUB_LINKS = 10, 1000


def _first(rows: DataFrame, group: str, order: list, count: int) -> DataFrame:
    """The first ``count`` rows of each group, with their 1-based ``position``."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("position", place).where(F.col("position") <= count)


def suggest_connections(links: DataFrame, k: int = 10, hubs: int = HUBS, hub_links: int = HUB_LINKS) -> DataFrame:
    """The ``k`` people each user is not connected to but shares most connections with.

    Links count once and in both directions; self-links do not count.  Returns
    ``user_id, position, suggested_user_id, n_shared``, most shared first, ties to
    the smaller id.  Exact whatever ``hubs`` and ``hub_links`` are; they only move
    work from listing pairs to comparing masks.  Users beyond the ``hubs`` largest
    still cost the square of their links, which adaptive execution spreads over
    tasks.
    """
    both = links.where(F.col("src") != F.col("dst")).select(F.explode(F.array(
        F.struct(F.col("src").alias("user"), F.col("dst").alias("other")),
        F.struct(F.col("dst").alias("user"), F.col("src").alias("other")))).alias("l")).select("l.*")
    pairs = cut_lineage(both.distinct())
    degrees = pairs.groupBy("user").agg(F.count("*").alias("links"))
    chosen = [r.user for r in degrees.where(F.col("links") > hub_links).orderBy(F.desc("links"), "user").limit(hubs).collect()]
    bit = F.lit(0)
    for place, hub in enumerate(chosen):
        bit = F.when(F.col("other") == hub, F.lit(1 << place)).otherwise(bit)
    users = cut_lineage(pairs.groupBy("user").agg(F.bit_or(bit).alias("mask"), F.count("*").alias("links")))

    # Shared connections other than hubs, one direction of each pair, plus shared hubs.
    middle = pairs.where(~F.col("user").isin(chosen)) if chosen else pairs
    met = (middle.select("user", F.col("other").alias("a")).join(middle.select("user", F.col("other").alias("b")), "user")
           .where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared")))
    if chosen:
        mask = lambda name: users.select(F.col("user").alias(name), F.col("mask").alias(f"mask_{name}"))
        met = met.join(mask("a"), "a").join(mask("b"), "b").withColumn(
            "shared", F.col("shared") + F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b"))))
    found = met.select(F.explode(F.array(F.struct(F.col("a").alias("user"), F.col("b").alias("other"), "shared"),
                                         F.struct(F.col("b").alias("user"), F.col("a").alias("other"), "shared"))).alias("m")).select("m.*")
    if chosen:
        found = found.unionByName(_by_hubs(users, chosen, k))
    best = found.groupBy("user", "other").agg(F.max("shared").alias("shared")).join(pairs, ["user", "other"], "left_anti")
    return _first(best, "user", [F.desc("shared"), "other"], k).select(
        F.col("user").alias("user_id"), "position", F.col("other").alias("suggested_user_id"), F.col("shared").cast("long").alias("n_shared"))


def _by_hubs(users: DataFrame, chosen: list[int], k: int) -> DataFrame:
    """Candidates that share hubs with a user: ``user, other, shared``.

    Of a user with n links, the first ``k + n + 1`` candidates hold ``k`` that are
    neither connected to the user nor the user.  These lists are the same for all
    users with one mask, and there are at most ``2 ** HUBS`` masks.
    """
    linked = users.where("mask > 0")
    common = lambda a, b: F.bit_count(a.bitwiseAND(b))
    others = users.where(~F.col("user").isin(chosen))
    length = k + (others.agg(F.max("links")).first()[0] or 0) + 1
    masks = F.lit([r.mask for r in linked.select("mask").distinct().collect()])
    heads = _first(linked.select("user", "mask"), "mask", ["user"], length).drop("position")
    heads = heads.select("user", "mask", F.explode(F.filter(masks, lambda m: common(m, F.col("mask")) > 0)).alias("of"))
    heads = _first(heads.withColumn("shared", common(F.col("of"), F.col("mask"))), "of", [F.desc("shared"), "user"], length)
    lists = heads.groupBy(F.col("of").alias("mask")).agg(F.sort_array(F.collect_list(
        F.struct("position", F.col("user").alias("other"), "shared"))).alias("head"))
    near = (others.where("mask > 0").join(broadcast_if_small(cut_lineage(lists)), "mask")
            .select("user", F.inline(F.slice("head", 1, (F.col("links") + k + 1).cast("int")))).select("user", "other", "shared"))
    # Hubs have too many links for a list; there are few of them, so they look at everyone.
    hub_masks = [(r.user, r.mask) for r in users.where(F.col("user").isin(chosen) & (F.col("mask") > 0)).collect()]
    for hub, mask in hub_masks:
        near = near.unionByName(linked.select(F.lit(hub).cast("long").alias("user"), F.col("user").alias("other"),
                                              common(F.lit(mask), F.col("mask")).alias("shared")).where("shared > 0"))
    return near.where("user != other")
