"""Publishing ratings without the real user ids."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.operators.filters import clean_ratings
from ratelab.operators.profiles import gender_codes
from ratelab.operators.recommend import global_positions
from ratelab.session import cut_lineage


def publishable_ratings(current: DataFrame, min_ratings: int = 20) -> DataFrame:
    """Current ratings from 1 to 10 of raters with enough of them that are not all equal."""
    return clean_ratings(current.where(F.col("rating").between(1, 10)), min_ratings)


def numbered_users(published: DataFrame, genders: DataFrame) -> DataFrame:
    """The users of the published ratings: ``user_id, public_id, gender, n_given, n_received``.

    Raters get the numbers from 1, users who are only rated the following ones.  The
    order comes from a keyed hash whose key is drawn anew each time and not kept,
    so a number tells nothing about the id behind it.
    """
    ends = F.array(F.struct(F.col("from_user_id").alias("user_id"), F.lit(1).alias("given")),
                   F.struct(F.col("to_user_id").alias("user_id"), F.lit(0).alias("given")))
    users = published.select(F.inline(ends)).groupBy("user_id").agg(
        F.sum("given").alias("n_given"), F.sum(1 - F.col("given")).alias("n_received"))
    users = users.withColumn("rates", F.col("n_given") > 0)
    order = F.sha2(F.concat(F.lit(secrets.token_hex(16)), F.col("user_id").cast("string")), 256)
    placed = cut_lineage(global_positions(users.orderBy("rates", order), "rates"))
    raters = placed.where("rates").count()
    public_id = F.col("pos") + F.when(F.col("rates"), 1).otherwise(raters + 1)
    return placed.join(gender_codes(genders), "user_id", "left").select(
        "user_id", public_id.alias("public_id"), F.coalesce("gender", F.lit("U")).alias("gender"), "n_given", "n_received")


def publish_ratings(published: DataFrame, users: DataFrame, folder: str) -> None:
    """Write ``FromUserID,ToUserID,Rating`` and ``UserID,Gender`` lines, by public number.

    The ratings go to ``<folder>/ratings`` as gzip files, the users to
    ``<folder>/gender``.  Neither has a header.  Lines are sorted by the new numbers,
    so that their places do not depend on real ids either.
    """
    number = lambda side: users.select(F.col("user_id").alias(f"{side}_user_id"), F.col("public_id").alias(side))
    lines = published.join(number("from"), "from_user_id").join(number("to"), "to_user_id")
    lines = lines.select("from", "to", "rating").repartitionByRange("from", "to").sortWithinPartitions("from", "to")
    (lines.select(F.concat_ws(",", "from", "to", "rating").alias("value"))
     .write.mode("errorifexists").option("compression", "gzip").text(f"{folder}/ratings"))
    users = users.select("public_id", "gender").orderBy("public_id")
    users.select(F.concat_ws(",", "public_id", "gender").alias("value")).write.mode("errorifexists").text(f"{folder}/gender")
