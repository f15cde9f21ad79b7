"""Comparing what several sources say about the same pair of users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contradicting_ratings(sources: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Pairs for which at least two sources hold different scores.

    ``sources`` maps a name to its ratings and the columns that order them.  What a
    source says about a pair is its last rating, which may be null.  Returns
    ``from_user_id, to_user_id`` and a column ``<name>_rating`` per source, null
    where it says nothing.

    All sources meet in one aggregation with a map-side partial step; none is
    joined with another.
    """
    last = lambda name: F.max_by("rating", F.col(f"order_{name}"))
    pair = ["from_user_id", "to_user_id"]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (
        ratings.select(*pair, "rating", F.struct(*order).alias(f"order_{name}")) for name, (ratings, order) in sources.items()))
    names = [f"{name}_rating" for name in sources]
    said = rows.groupBy(*pair).agg(*(last(name).alias(f"{name}_rating") for name in sources))
    return said.where(F.least(*names) < F.greatest(*names))
