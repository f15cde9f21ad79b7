"""Checks on rating events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Valid score range of the rating scale.
MIN_SCORE, MAX_SCORE = 1, 10


def rating_problems(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every event with its first problem, or a null ``reason`` when clean.

    Reasons in order: ``null_rating``, ``out_of_range``, ``self_rating``,
    ``unknown_user`` (rater or rated user without a profile).  Profile ids
    are reduced to a distinct set before the two lookups.
    """
    ids = profiles.select("user_id").distinct()
    known_from = ids.select(F.col("user_id").alias("from_user_id"), F.lit(True).alias("from_known"))
    known_to = ids.select(F.col("user_id").alias("to_user_id"), F.lit(True).alias("to_known"))
    tagged = log.join(known_from, "from_user_id", "left").join(known_to, "to_user_id", "left")
    r = F.col("rating")
    reason = (F.when(r.isNull(), F.lit("null_rating"))
              .when((r < MIN_SCORE) | (r > MAX_SCORE), F.lit("out_of_range"))
              .when(F.col("from_user_id") == F.col("to_user_id"), F.lit("self_rating"))
              .when(F.col("from_known").isNull() | F.col("to_known").isNull(), F.lit("unknown_user")))
    return tagged.select(*log.columns, reason.alias("reason"))
