"""Reports over the rating log and the current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.operators import activity, filters, ratings as R, stats
from ratelab.plans.sql_common import CURRENT_CTE, LOG_CTE, with_ctes
from ratelab.session import tasks_for
from ratelab.sources.tables import rating_log


def _log(spark, base_dir) -> DataFrame:
    return R.dedupe_log(rating_log(spark, base_dir))


def _current(spark, base_dir) -> DataFrame:
    return R.current_ratings(rating_log(spark, base_dir))


def dedupe_rating_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating log without redelivered copies (one row per rating_id)."""
    return _log(spark, base_dir)


DEDUPE_RATING_LOG_SQL = with_ctes(LOG_CTE, "SELECT * FROM log")


def current_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (rater, rated) pair: its latest, non-withdrawn rating."""
    return _current(spark, base_dir)


def most_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten users who gave the most ratings (re-ratings and nulls count)."""
    return stats.most_active_users(_log(spark, base_dir).select("from_user_id"))


MOST_ACTIVE_USERS_SQL = with_ctes(LOG_CTE, """
SELECT from_user_id, count(*) AS ct FROM log GROUP BY from_user_id
ORDER BY ct DESC, from_user_id LIMIT 10""")


def most_rated_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten users who received the most ratings, whatever the score."""
    return stats.most_rated_users(_log(spark, base_dir).select("to_user_id"))


MOST_RATED_USERS_SQL = with_ctes(LOG_CTE, """
SELECT to_user_id, count(*) AS ct FROM log GROUP BY to_user_id
ORDER BY ct DESC, to_user_id LIMIT 10""")


def rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of ratings and mean, lowest and highest non-null score."""
    return stats.rating_stats(_log(spark, base_dir))


RATING_STATS_SQL = with_ctes(LOG_CTE, """
SELECT count(*) AS ct, avg(rating)::DOUBLE AS average, min(rating) AS minimum,
       max(rating) AS maximum FROM log""")


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many ratings carry each score (null is its own row)."""
    return stats.rating_distribution(_log(spark, base_dir))


RATING_DISTRIBUTION_SQL = with_ctes(LOG_CTE, """
SELECT rating, count(*) AS ct FROM log GROUP BY rating""")


def daily_rating_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: ratings, distinct raters, distinct rated users, mean score."""
    return stats.daily_activity(_log(spark, base_dir), tasks_for(rating_log(spark, base_dir)))


DAILY_RATING_ACTIVITY_SQL = with_ctes(LOG_CTE, """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS rated_date, count(*) AS n_ratings,
       count(DISTINCT from_user_id) AS n_raters, count(DISTINCT to_user_id) AS n_rated,
       avg(rating) AS avg_rating
FROM log GROUP BY 1""")


def binarize_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings as accept (1, score 6 or more) or reject (0)."""
    return R.binarize_ratings(_current(spark, base_dir))


BINARIZE_RATINGS_SQL = with_ctes(CURRENT_CTE, """
SELECT from_user_id, to_user_id, CAST(rating >= 6 AS INTEGER) AS rating FROM cur""")


def accepted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed accept edges (src = rater, dst = rated)."""
    return R.accepted_edges(_current(spark, base_dir))


ACCEPTED_RATINGS_SQL = with_ctes(CURRENT_CTE, """
SELECT from_user_id AS src, to_user_id AS dst FROM cur WHERE rating >= 6""")


def rater_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rater: people rated, mean/min/max score, share of accepts."""
    return stats.rater_summary(_current(spark, base_dir))


RATER_SUMMARY_SQL = with_ctes(CURRENT_CTE, """
SELECT from_user_id, count(*) AS n_rated, avg(rating) AS avg_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, avg(CASE WHEN rating >= 6 THEN 1.0 ELSE 0.0 END) AS accept_share
FROM cur GROUP BY from_user_id""")


def rated_user_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rated user: raters, mean score, share of accepts."""
    return stats.rated_user_summary(_current(spark, base_dir))


RATED_USER_SUMMARY_SQL = with_ctes(CURRENT_CTE, """
SELECT to_user_id, count(*) AS n_raters, avg(rating) AS avg_rating,
       avg(CASE WHEN rating >= 6 THEN 1.0 ELSE 0.0 END) AS accept_share
FROM cur GROUP BY to_user_id""")


def given_received_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: current ratings given and received, 0 where none."""
    return stats.given_received_balance(_current(spark, base_dir))


GIVEN_RECEIVED_BALANCE_SQL = with_ctes(CURRENT_CTE, """
SELECT user_id, sum(g)::BIGINT AS n_given, sum(r)::BIGINT AS n_received FROM (
  SELECT from_user_id AS user_id, 1 AS g, 0 AS r FROM cur
  UNION ALL SELECT to_user_id, 0, 1 FROM cur) t GROUP BY user_id""")


def top_average_rated_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten best mean scores among users rated by at least 20 people."""
    return stats.top_average_rated_users(_current(spark, base_dir))


TOP_AVERAGE_RATED_USERS_SQL = with_ctes(CURRENT_CTE, """
SELECT to_user_id, avg(rating) AS avg_rating, count(*) AS n_raters FROM cur
GROUP BY to_user_id HAVING count(*) >= 20
ORDER BY avg_rating DESC, n_raters DESC, to_user_id LIMIT 10""")


def filter_min_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings of raters who gave at least 20."""
    cur = _current(spark, base_dir).select("from_user_id", "to_user_id", "rating")
    return filters.filter_min_ratings(cur, 20)


FILTER_MIN_RATINGS_SQL = with_ctes(CURRENT_CTE, """
SELECT from_user_id, to_user_id, rating FROM cur
WHERE from_user_id IN (SELECT from_user_id FROM cur GROUP BY 1 HAVING count(*) >= 20)""")


def drop_constant_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings of raters whose scores are not all equal."""
    cur = _current(spark, base_dir).select("from_user_id", "to_user_id", "rating")
    return filters.drop_constant_raters(cur)


DROP_CONSTANT_RATERS_SQL = with_ctes(CURRENT_CTE, """
SELECT from_user_id, to_user_id, rating FROM cur
WHERE from_user_id IN (SELECT from_user_id FROM cur GROUP BY 1 HAVING min(rating) < max(rating))""")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings tagged 'train' (about 80%) or 'test', fixed by seed 42."""
    cur = _current(spark, base_dir).select("from_user_id", "to_user_id", "rating")
    return R.train_test_split(cur, (0.8, 0.2), seed=42)


def predictions_with_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings joined with a stand-in prediction per pair.

    The stand-in is the mean current rating received by the rated user; the
    join itself is the same one used to score a factorisation model.
    """
    cur = _current(spark, base_dir).select("from_user_id", "to_user_id", "rating")
    return _with_stand_in(cur)


def _with_stand_in(cur: DataFrame) -> DataFrame:
    """Each current pair with its rating and the stand-in prediction.

    The stand-in for a pair depends only on its rated user, and current
    pairs are unique, so joining each pair with its rated user's mean is the
    pair join itself: one shuffle by rated user instead of two.
    """
    means = cur.groupBy("to_user_id").agg(F.avg("rating").alias("prediction"))
    return cur.join(means, "to_user_id").select("from_user_id", "to_user_id", "rating", "prediction")


PREDICTIONS_WITH_ACTUALS_SQL = with_ctes(CURRENT_CTE, """
SELECT c.from_user_id, c.to_user_id, c.rating, m.prediction FROM cur c
JOIN (SELECT to_user_id, avg(rating) AS prediction FROM cur GROUP BY 1) m USING (to_user_id)""")


def mean_absolute_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAE of the stand-in predictor over all current pairs, with the count."""
    cur = _current(spark, base_dir).select("from_user_id", "to_user_id", "rating")
    return stats.mean_absolute_error(_with_stand_in(cur))


MEAN_ABSOLUTE_ERROR_SQL = with_ctes(CURRENT_CTE, """
SELECT avg(abs(c.rating - m.prediction)) AS mae, count(*) AS n FROM cur c
JOIN (SELECT to_user_id, avg(rating) AS prediction FROM cur GROUP BY 1) m USING (to_user_id)""")


def unanswered_accepts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each user, the people who accepted them and whom they have not rated yet."""
    return R.unanswered_accepts(rating_log(spark, base_dir))


UNANSWERED_ACCEPTS_SQL = with_ctes(CURRENT_CTE, """
SELECT to_user_id AS user_id, from_user_id AS admirer_id, rating, rated_at FROM cur c
WHERE rating >= 6 AND NOT EXISTS (
  SELECT 1 FROM rating_log a WHERE a.from_user_id = c.to_user_id AND a.to_user_id = c.from_user_id)""")


def rater_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rater: spread of their current scores and share of repeated ratings that changed the score."""
    return R.rater_consistency(rating_log(spark, base_dir))


RATER_CONSISTENCY_SQL = with_ctes(CURRENT_CTE, """
, steps AS (
  SELECT from_user_id, rating, lag(rating) OVER (PARTITION BY from_user_id, to_user_id ORDER BY rated_at, rating_id) AS old
  FROM log WHERE from_user_id <> to_user_id AND rating IS NOT NULL),
again AS (SELECT from_user_id, count(*) AS n, avg(CASE WHEN rating <> old THEN 1.0 ELSE 0.0 END) AS share
          FROM steps WHERE old IS NOT NULL GROUP BY 1)
SELECT from_user_id, count(*) AS n_rated, stddev_pop(rating) AS rating_stddev, coalesce(any_value(n), 0) AS n_reratings,
       any_value(share) AS changed_share
FROM cur LEFT JOIN again USING (from_user_id) GROUP BY from_user_id""")


def busiest_hour_per_rater(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most ratings each rater gave within 60 minutes, which shows scripted accounts."""
    return activity.busiest_spans(_log(spark, base_dir), 60, tasks_for(rating_log(spark, base_dir)))


BUSIEST_HOUR_PER_RATER_SQL = with_ctes(LOG_CTE, """
, spans AS (
  SELECT a.from_user_id, a.rated_at, count(*) AS n_ratings, count(DISTINCT b.to_user_id) AS n_people
  FROM (SELECT DISTINCT from_user_id, rated_at FROM log) a JOIN log b ON a.from_user_id = b.from_user_id
    AND b.rated_at >= a.rated_at AND b.rated_at < a.rated_at + INTERVAL 60 MINUTE
  GROUP BY 1, 2)
SELECT from_user_id, n_ratings, rated_at AS started_at, n_people FROM spans
QUALIFY row_number() OVER (PARTITION BY from_user_id ORDER BY n_ratings DESC, rated_at) = 1""")


def rater_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the raters who started in a month, how many were still rating in each later month."""
    return activity.rater_retention(rating_log(spark, base_dir))


RATER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT from_user_id, date_trunc('month', rated_at)::DATE AS month FROM rating_log),
started AS (SELECT from_user_id, min(month) AS cohort_month FROM active GROUP BY 1),
cohorts AS (SELECT cohort_month, count(*) AS n_raters FROM started GROUP BY 1),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM active)
SELECT c.cohort_month, date_diff('month', c.cohort_month, m.month)::INT AS month_no, c.n_raters,
       count(a.from_user_id) AS n_active, count(a.from_user_id) / c.n_raters AS retention
FROM cohorts c JOIN months m ON m.month >= c.cohort_month JOIN started s ON s.cohort_month = c.cohort_month
LEFT JOIN active a ON a.from_user_id = s.from_user_id AND a.month = m.month GROUP BY 1, 2, 3"""
