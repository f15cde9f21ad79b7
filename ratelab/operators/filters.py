"""Dataset rules on raters: minimum activity and non-constant scores.

Each rule computes one row of statistics per rater (an aggregation with a
map-side partial step) and keeps matching rows with a ``left_semi`` join.
A hot rater sits on the large side of that join, where adaptive execution
splits its partition; the statistics side is one row per rater and is
broadcast at run time when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keep_raters(ratings: DataFrame, condition) -> DataFrame:
    stats = ratings.groupBy("from_user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("rating").alias("lo"),
        F.max("rating").alias("hi"))
    keep = stats.where(condition).select("from_user_id")
    return ratings.join(keep, "from_user_id", "left_semi")


def filter_min_ratings(ratings: DataFrame, n: int = 20) -> DataFrame:
    """Rows of raters with at least ``n`` rows (exactly ``n`` is kept)."""
    return _keep_raters(ratings, F.col("n") >= n)


def drop_constant_raters(ratings: DataFrame) -> DataFrame:
    """Rows of raters whose scores hold at least two distinct values."""
    return _keep_raters(ratings, F.col("lo") < F.col("hi"))


def clean_ratings(ratings: DataFrame, n: int = 20) -> DataFrame:
    """Both published rules at once: at least ``n`` rows and not constant."""
    return _keep_raters(ratings, (F.col("n") >= n) & (F.col("lo") < F.col("hi")))
