"""From the raw rating log to the table of current ratings.

The rating log is an event log: redelivered copies repeat a ``rating_id``,
a pair can be re-rated under a new ``rating_id`` and a rating can be
withdrawn (null score).  The *current* rating of a pair is its latest event
by ``(rated_at, rating_id)``; withdrawn pairs and self-ratings are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratelab.session import cut_lineage, tasks_for

# Score at or above which a rating counts as an accept (scale 1-10).
ACCEPT_THRESHOLD = 6

CURRENT_COLUMNS = ("from_user_id", "to_user_id", "rating", "rated_at", "rating_id")
# What is known of a pair's latest event.
EVENT_COLUMNS = CURRENT_COLUMNS[2:]


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per ``rating_id``; copies of an id are identical.

    The log is dealt by id first, among more tasks the longer it is, so no
    task holds more than its share of ids in memory.
    """
    return log.repartition(tasks_for(log), "rating_id").dropDuplicates(["rating_id"])


def latest_per_pair(events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """The latest event per (rater, rated) pair, nulls kept as tombstones.

    ``max_by`` ordered by ``(rated_at, rating_id)`` picks the latest event,
    ties to the larger id, in one aggregation with a map-side partial step.
    Redelivered copies need no separate pass: identical rows give the same
    maximum.  A hot pair is collapsed on the map side before the shuffle.

    Spark does not prune fields inside an aggregate: name fewer ``columns`` where
    the others are not used, and the shuffle is smaller.
    """
    latest = events.groupBy("from_user_id", "to_user_id").agg(
        F.max_by(F.struct(*columns), F.struct("rated_at", "rating_id")).alias("latest"))
    return latest.select("from_user_id", "to_user_id", "latest.*")


def current_ratings(log: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Current ratings: latest event per pair, no self-ratings, no nulls.

    Columns: from_user_id, to_user_id, rating, rated_at, rating_id; of the last
    three only those in ``columns``, which must name the rating.
    """
    events = log.where(F.col("from_user_id") != F.col("to_user_id"))
    return latest_per_pair(events, columns).where(F.col("rating").isNotNull())


def is_accept(rating: Column | str = "rating") -> Column:
    col = F.col(rating) if isinstance(rating, str) else rating
    return col >= F.lit(ACCEPT_THRESHOLD)


def binarize_ratings(ratings: DataFrame, threshold: int = ACCEPT_THRESHOLD) -> DataFrame:
    """Map scores to accept (1) or reject (0)."""
    return ratings.select(
        "from_user_id", "to_user_id",
        (F.col("rating") >= F.lit(threshold)).cast("int").alias("rating"))


def accepted_edges(ratings: DataFrame, threshold: int = ACCEPT_THRESHOLD) -> DataFrame:
    """Directed accept edges ``(src, dst)``: rater to rated."""
    return ratings.where(F.col("rating") >= F.lit(threshold)).select(
        F.col("from_user_id").alias("src"), F.col("to_user_id").alias("dst"))


def positive_ratings(ratings_binary: DataFrame) -> DataFrame:
    """Rows of a 0/1 table whose rating is 1."""
    return ratings_binary.where(F.col("rating") == 1)


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """The (rater, rated) pairs of a ratings table, repeats kept."""
    return ratings.select("from_user_id", "to_user_id")


def train_test_split(ratings: DataFrame, weights=(0.8, 0.2), seed: int = 42,
                     names=("train", "test")) -> DataFrame:
    """Tag each row with a fold, repeatably for a seed.

    The fold is a function of ``(seed, from_user_id, to_user_id)`` only, so
    it does not change with partitioning or row order, and every repeat of
    a pair lands in the same fold.
    """
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative and not all zero")
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(int(seed)), "from_user_id", "to_user_id"), F.lit(buckets))
    fold = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        cond = u < F.lit(int(round(acc * buckets)))
        fold = F.when(cond, F.lit(name)) if fold is None else fold.when(cond, F.lit(name))
    last = F.lit(names[-1])
    fold = last if fold is None else fold.otherwise(last)
    return ratings.withColumn("fold", fold)


def unanswered_accepts(log: DataFrame, threshold: int = ACCEPT_THRESHOLD) -> DataFrame:
    """Accepts of people who never rated back: ``user_id, admirer_id, rating, rated_at``.

    Any event of the user for the admirer is an answer, a withdrawn rating too.
    Both directions of a pair meet in one aggregation, which has a map-side
    partial step, instead of a join of the log with itself.
    """
    low, high = F.least("from_user_id", "to_user_id"), F.greatest("from_user_id", "to_user_id")
    forward = F.col("from_user_id") < F.col("to_user_id")
    latest = lambda direction: F.max_by(
        F.struct("rated_at", "rating_id", "rating"),
        F.when(direction, F.struct("rated_at", "rating_id")))
    pairs = (log.where(F.col("from_user_id") != F.col("to_user_id"))
             .groupBy(low.alias("low"), high.alias("high"))
             .agg(latest(forward).alias("by_low"), latest(~forward).alias("by_high")))
    one_way = pairs.where(F.col("by_low").isNull() != F.col("by_high").isNull())
    given = F.coalesce("by_low", "by_high")
    by_low = F.col("by_low").isNotNull()
    return one_way.where(given["rating"] >= threshold).select(
        F.when(by_low, F.col("high")).otherwise(F.col("low")).alias("user_id"),
        F.when(by_low, F.col("low")).otherwise(F.col("high")).alias("admirer_id"),
        given["rating"].alias("rating"), given["rated_at"].alias("rated_at"))


def rerating_changes(log: DataFrame) -> DataFrame:
    """Per rater: ``n_reratings`` and ``n_changed``, those that changed the score.

    Withdrawn ratings are skipped, so an event is compared with the last score
    before it.  Events are cut into ranges of the order (pair, time, id), so a
    pair with very many events spreads over many tasks; where a pair crosses
    from one range to the next, only the scores at the border meet.  Redelivered
    copies stand next to each other there and do not count.
    """
    pair, time = ["from_user_id", "to_user_id"], ["rated_at", "rating_id"]
    events = log.where((F.col("from_user_id") != F.col("to_user_id")) & F.col("rating").isNotNull())
    placed = cut_lineage(events.select(*pair, *time, "rating").repartitionByRange(*pair, *time)
                         .withColumn("place", F.spark_partition_id()))
    inside = Window.partitionBy("place", *pair).orderBy(*time)
    again = F.coalesce(F.col("rating_id") != F.lag("rating_id").over(inside), F.lit(False))
    changed = F.coalesce(F.col("rating") != F.lag("rating").over(inside), F.lit(False))
    steps = (placed.withColumns({"again": again, "changed": changed}).groupBy("place", *pair)
             .agg(F.count_if("again").alias("again"), F.count_if("changed").alias("changed"),
                  F.min_by("rating", F.struct(*time)).alias("first"), F.max_by("rating", F.struct(*time)).alias("last")))
    before = F.lag("last").over(Window.partitionBy(*pair).orderBy("place"))
    return (steps.withColumn("before", before).groupBy("from_user_id")
            .agg((F.sum("again") + F.count("before")).alias("n_reratings"),
                 (F.sum("changed") + F.count_if(F.col("before") != F.col("first"))).alias("n_changed")))


def rater_consistency(log: DataFrame) -> DataFrame:
    """Per rater: spread of current scores, and how often a repeated rating changed the score."""
    spread = current_ratings(log).groupBy("from_user_id").agg(
        F.count("*").alias("n_rated"), F.stddev_pop("rating").alias("rating_stddev"))
    again = F.coalesce("n_reratings", F.lit(0)).cast("long")
    return spread.join(rerating_changes(log), "from_user_id", "left").select(
        "from_user_id", "n_rated", "rating_stddev", again.alias("n_reratings"),
        F.when(again > 0, F.col("n_changed") / again).alias("changed_share"))
