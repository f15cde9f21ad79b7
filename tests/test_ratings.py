"""Current ratings, binarising, splitting and the rating statistics."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ratelab.operators import filters, ratings as R
from tests.conftest import rows

T0 = datetime(2026, 1, 1)
LOG_SCHEMA = "rating_id long, from_user_id long, to_user_id long, rating int, rated_at timestamp"


def at(hours):
    return T0 + timedelta(hours=hours)


def log_df(spark, data):
    return spark.createDataFrame(data, LOG_SCHEMA)


ODD_LOG = [
    (1, 10, 20, 7, at(1)),
    (1, 10, 20, 7, at(1)),       # redelivered copy
    (2, 10, 20, 3, at(5)),       # re-rating, later: wins
    (3, 10, 30, 8, at(2)),
    (4, 10, 30, None, at(3)),    # withdrawn: pair disappears
    (5, 20, 10, 9, at(4)),
    (6, 20, 10, 2, at(4)),       # same time, larger id wins
    (7, 30, 30, 10, at(1)),      # self-rating
    (8, 40, 10, 0, at(1)),       # old 0-based score stays
    (9, 40, 20, 6, at(9)),
    (10, 40, 20, 1, at(2)),      # arrives later but is older: loses
]


def test_dedupe_keeps_one_row_per_id(spark):
    out = R.dedupe_log(log_df(spark, ODD_LOG))
    assert out.count() == 10
    assert sorted(r[0] for r in out.collect()) == list(range(1, 11))


def test_current_ratings_rules(spark):
    cur = R.current_ratings(log_df(spark, ODD_LOG)).select("from_user_id", "to_user_id", "rating", "rating_id")
    assert rows(cur) == [(10, 20, 3, 2), (20, 10, 2, 6), (40, 10, 0, 8), (40, 20, 6, 9)]


def test_current_ratings_with_fewer_columns(spark):
    """Made-up events without a time, rater or person count as they do with all columns."""
    log = log_df(spark, ODD_LOG + [(11, 50, 10, 4, None), (12, None, 10, 4, at(1)), (13, 50, None, 4, at(1)), (14, 60, 10, 2, None), (15, 60, 10, 3, at(0))])
    scores = R.current_ratings(log, ["rating"])
    assert scores.columns == ["from_user_id", "to_user_id", "rating"]
    assert R.current_ratings(log).columns == list(R.CURRENT_COLUMNS)
    assert rows(scores) == rows(R.current_ratings(log).select(*scores.columns)) and scores.count() == 6


def test_binarize_and_accepts(spark):
    cur = R.current_ratings(log_df(spark, ODD_LOG))
    assert rows(R.binarize_ratings(cur)) == [(10, 20, 0), (20, 10, 0), (40, 10, 0), (40, 20, 1)]
    assert rows(R.accepted_edges(cur)) == [(40, 20)]
    scores = spark.createDataFrame([(1, 2, 5), (1, 3, 6), (1, 4, 10)], "from_user_id long, to_user_id long, rating int")
    assert rows(R.binarize_ratings(scores)) == [(1, 2, 0), (1, 3, 1), (1, 4, 1)]
    assert rows(R.positive_ratings(R.binarize_ratings(scores))) == [(1, 3, 1), (1, 4, 1)]


def test_split_is_disjoint_complete_and_repeatable(spark):
    data = [(i, j, (i * j) % 10 + 1) for i in range(60) for j in range(60) if i != j]
    df = spark.createDataFrame(data, "from_user_id long, to_user_id long, rating int")
    a = R.train_test_split(df, seed=42)
    b = R.train_test_split(df.repartition(7).orderBy(F.rand(3)), seed=42)
    c = R.train_test_split(df, seed=7)
    assert a.count() == len(data)
    assert rows(a) == rows(b)
    assert rows(a) != rows(c)
    share = a.where(F.col("fold") == "train").count() / len(data)
    assert abs(share - 0.8) < 0.02


def test_rater_filters_boundaries(spark):
    data = [(1, j, 5 + j % 2) for j in range(100, 120)]   # 20 ratings, two values
    data += [(2, j, 5 + j % 2) for j in range(100, 119)]  # 19 ratings
    data += [(3, j, 7) for j in range(100, 130)]           # constant
    data += [(4, 100, 9)]                                  # single rating
    df = spark.createDataFrame(data, "from_user_id long, to_user_id long, rating int")
    kept = {r[0] for r in filters.filter_min_ratings(df, 20).collect()}
    assert kept == {1, 3}
    assert {r[0] for r in filters.drop_constant_raters(df).collect()} == {1, 2}
    assert {r[0] for r in filters.clean_ratings(df, 20).collect()} == {1}
