"""Profile jobs: gender codes, favourite teams and rating checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.operators import erasure, profiles as P, publishing, ratings as R
from ratelab.operators.validation import rating_problems
from ratelab.plans.sql_common import CURRENT_CTE, LOG_CTE, with_ctes
from ratelab.session import cut_lineage, scratch_dir
from ratelab.sources import files
from ratelab.sources.tables import rating_log, read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def users_with_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole profile job: each user's gender code attached to their name."""
    return P.users_with_gender(_t(spark, base_dir, "profiles"), _t(spark, base_dir, "profile_genders"))


USERS_WITH_GENDER_SQL = """
SELECT p.user_id, p.name, g.gender FROM profiles p JOIN profile_genders g ON p.user_id = g.user_id"""


def gender_code_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid codes, conflicting repeats, codes of unknown users, users without a code."""
    return P.gender_code_problems(_t(spark, base_dir, "profile_genders"), _t(spark, base_dir, "profiles"))


GENDER_CODE_VALIDATION_SQL = """
SELECT DISTINCT user_id, 'invalid_code' AS reason FROM profile_genders
  WHERE gender IS NULL OR gender NOT IN ('M', 'F', 'U')
UNION ALL SELECT user_id, 'conflict' FROM profile_genders WHERE gender IN ('M', 'F', 'U')
  GROUP BY user_id HAVING count(DISTINCT gender) >= 2
UNION ALL SELECT DISTINCT user_id, 'no_profile' FROM profile_genders
  WHERE user_id NOT IN (SELECT user_id FROM profiles)
UNION ALL SELECT DISTINCT user_id, 'no_gender' FROM profiles
  WHERE user_id NOT IN (SELECT user_id FROM profile_genders)"""

# Team-name normalisation and the stacked favourite-team names.
TEAMS_CTE = """nt AS (
  SELECT league, team_id, team_name,
         trim(regexp_replace(regexp_replace(lower(team_name), '''', '', 'g'), '\\s+', ' ', 'g')) AS norm_name
  FROM team_lists),
names AS (
  SELECT user_id, 'nba' AS league, nba_team AS raw_name FROM profile_interests WHERE nba_team IS NOT NULL
  UNION ALL SELECT user_id, 'mlb', mlb_team FROM profile_interests WHERE mlb_team IS NOT NULL
  UNION ALL SELECT user_id, 'nfl', nfl_team FROM profile_interests WHERE nfl_team IS NOT NULL),
nn AS (
  SELECT *, trim(regexp_replace(regexp_replace(lower(raw_name), '''', '', 'g'), '\\s+', ' ', 'g')) AS norm_name
  FROM names),
resolved AS (
  SELECT nn.user_id, nn.league, nn.raw_name, nn.norm_name, nt.team_id
  FROM nn LEFT JOIN nt ON nt.league = nn.league AND nt.norm_name = nn.norm_name),
ut AS (
  SELECT user_id,
         CASE WHEN min(team_id) FILTER (WHERE league = 'nba') = max(team_id) FILTER (WHERE league = 'nba')
              THEN min(team_id) FILTER (WHERE league = 'nba') END AS nba_team_id,
         CASE WHEN min(team_id) FILTER (WHERE league = 'mlb') = max(team_id) FILTER (WHERE league = 'mlb')
              THEN min(team_id) FILTER (WHERE league = 'mlb') END AS mlb_team_id,
         CASE WHEN min(team_id) FILTER (WHERE league = 'nfl') = max(team_id) FILTER (WHERE league = 'nfl')
              THEN min(team_id) FILTER (WHERE league = 'nfl') END AS nfl_team_id
  FROM resolved WHERE team_id IS NOT NULL GROUP BY user_id)"""

# One gender code per user with rows: the single cleaned value if valid, else U.
CODES_CTE = """codes AS (
  SELECT user_id,
         CASE WHEN bool_and(c IS NOT NULL AND c IN ('M', 'F', 'U')) AND min(c) = max(c) THEN min(c)
              ELSE 'U' END AS gender
  FROM (SELECT user_id, upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) AS c FROM profile_genders) g
  GROUP BY user_id)"""


def resolve_interest_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Favourite-team names matched to team ids of the same league."""
    return P.resolve_interest_teams(_t(spark, base_dir, "profile_interests"),
                                    _t(spark, base_dir, "team_lists"))


RESOLVE_INTEREST_TEAMS_SQL = with_ctes(TEAMS_CTE, "SELECT user_id, league, raw_name, team_id FROM resolved")


def interest_team_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Favourite-team names that match no team of their league, with counts."""
    return P.interest_team_misses(_t(spark, base_dir, "profile_interests"),
                                  _t(spark, base_dir, "team_lists"))


INTEREST_TEAM_MISSES_SQL = with_ctes(TEAMS_CTE, """
SELECT league, norm_name, count(*) AS n_rows FROM resolved WHERE team_id IS NULL GROUP BY 1, 2""")


def team_fan_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct fans per team, teams without fans included."""
    return P.team_fan_counts(_t(spark, base_dir, "profile_interests"), _t(spark, base_dir, "team_lists"))


TEAM_FAN_COUNTS_SQL = with_ctes(TEAMS_CTE, """
SELECT t.team_id, t.league, t.team_name, count(DISTINCT r.user_id) AS n_fans
FROM team_lists t LEFT JOIN resolved r ON r.team_id = t.team_id
GROUP BY t.team_id, t.league, t.team_name""")


def profile_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per profile row with gender code and resolved team per league."""
    return P.profile_enrichment(_t(spark, base_dir, "profiles"), _t(spark, base_dir, "profile_genders"),
                                _t(spark, base_dir, "profile_interests"), _t(spark, base_dir, "team_lists"))


PROFILE_ENRICHMENT_SQL = with_ctes(TEAMS_CTE + ",\n" + CODES_CTE, """
SELECT p.user_id, p.name, coalesce(c.gender, 'U') AS gender, ut.nba_team_id, ut.mlb_team_id, ut.nfl_team_id
FROM profiles p LEFT JOIN codes c USING (user_id) LEFT JOIN ut USING (user_id)""")


def acceptance_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, mean score and accept share per pairing of genders."""
    cur = R.current_ratings(rating_log(spark, base_dir))
    return P.acceptance_by_gender(cur, _t(spark, base_dir, "profile_genders"))


ACCEPTANCE_BY_GENDER_SQL = with_ctes(CURRENT_CTE + ",\n" + CODES_CTE, """
SELECT coalesce(a.gender, 'U') AS from_gender, coalesce(b.gender, 'U') AS to_gender,
       count(*) AS n_ratings, avg(rating) AS avg_rating,
       avg(CASE WHEN rating >= 6 THEN 1.0 ELSE 0.0 END) AS accept_share
FROM cur LEFT JOIN codes a ON a.user_id = cur.from_user_id LEFT JOIN codes b ON b.user_id = cur.to_user_id
GROUP BY 1, 2""")


def shared_interest_acceptance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept share by number of leagues where rater and rated share a team."""
    cur = R.current_ratings(rating_log(spark, base_dir))
    return P.shared_interest_acceptance(cur, _t(spark, base_dir, "profile_interests"),
                                        _t(spark, base_dir, "team_lists"))


SHARED_INTEREST_ACCEPTANCE_SQL = with_ctes(CURRENT_CTE + ",\n" + TEAMS_CTE, """
SELECT CAST(coalesce(CAST(a.nba_team_id = b.nba_team_id AS INT), 0)
          + coalesce(CAST(a.mlb_team_id = b.mlb_team_id AS INT), 0)
          + coalesce(CAST(a.nfl_team_id = b.nfl_team_id AS INT), 0) AS INT) AS shared,
       count(*) AS n_ratings, avg(CASE WHEN rating >= 6 THEN 1.0 ELSE 0.0 END) AS accept_share
FROM cur LEFT JOIN ut a ON a.user_id = cur.from_user_id LEFT JOIN ut b ON b.user_id = cur.to_user_id
GROUP BY 1""")


def rating_log_validation(spark: SparkSession, base_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Flag events with a null or out-of-range score, a self-rating or an unknown user.

    Flagged and clean events are stored apart; the flagged ones are
    returned as ``(rating_id, reason)``.
    """
    work = work_dir or scratch_dir(spark, "log-validation")
    log = R.dedupe_log(rating_log(spark, base_dir))
    checked = cut_lineage(rating_problems(log, _t(spark, base_dir, "profiles")))
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{work}/clean")
    flagged = checked.where(F.col("reason").isNotNull())
    flagged.write.mode("errorifexists").parquet(f"{work}/flagged")
    return spark.read.parquet(f"{work}/flagged").select("rating_id", "reason")


RATING_LOG_VALIDATION_SQL = with_ctes(LOG_CTE, """
SELECT rating_id, reason FROM (
  SELECT rating_id,
         CASE WHEN rating IS NULL THEN 'null_rating'
              WHEN rating < 1 OR rating > 10 THEN 'out_of_range'
              WHEN from_user_id = to_user_id THEN 'self_rating'
              WHEN from_user_id NOT IN (SELECT user_id FROM profiles)
                OR to_user_id NOT IN (SELECT user_id FROM profiles) THEN 'unknown_user' END AS reason
  FROM log) t WHERE reason IS NOT NULL""")


# Fields and line ends of the profile files.
PROFILE_FILES = {
    "profiles": (files.USERS_FIELDS, "\n"),
    "profile_genders": (files.GENDERS_FIELDS, "\n"),
    "profile_links": (files.CONNECTIONS_FIELDS, "\n"),
    "profile_interests": (files.INTERESTS_FIELDS, "\n"),
    "team_lists": ((files.TEAMS_FIELDS[0], ("league", "string"), files.TEAMS_FIELDS[1]), "\r"),
}


def load_profile_files(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Whole loading job: profile text files into stored tables, and a report of each.

    ``folder`` holds one file or folder per table of ``PROFILE_FILES``; that of the
    team lists has a folder ``league=<name>`` for each league.  Each file is read
    once and stored as ``<work_dir>/<table>``, malformed records apart under
    ``rejected=true``.  The loaded tables are then queried by name: rows loaded and
    rejected, and distinct ids in the first column.
    """
    work = work_dir or scratch_dir(spark, "profile-files")
    tables = {}
    for name, (fields, line_end) in PROFILE_FILES.items():
        records = files.split_delimited(spark, f"{folder}/{name}", fields, line_end=line_end)
        records.write.mode("errorifexists").partitionBy("rejected").parquet(f"{work}/{name}")
        stored = spark.read.schema(records.schema).parquet(f"{work}/{name}")
        tables[name] = stored.where("not rejected").select(*(field for field, _ in fields))
        tables[f"{name}_rejected"] = stored.where("rejected").select("line")
    report = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS n_loaded, (SELECT count(*) FROM {name}_rejected) AS n_rejected, "
        f"count(DISTINCT {fields[0][0]}) AS n_ids FROM {name}" for name, (fields, _) in PROFILE_FILES.items())
    return files.sql_query(spark, report, tables)


def top_rated_users_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-rated users of each gender code, of those rated by at least 20 people."""
    return P.top_rated_by_gender(R.current_ratings(rating_log(spark, base_dir)), _t(spark, base_dir, "profile_genders"))


TOP_RATED_USERS_BY_GENDER_SQL = with_ctes(CURRENT_CTE + ",\n" + CODES_CTE, """
, rated AS (SELECT to_user_id, avg(rating) AS avg_rating, count(*) AS n_raters FROM cur GROUP BY 1 HAVING count(*) >= 20),
placed AS (SELECT coalesce(gender, 'U') AS gender, row_number() OVER (
                    PARTITION BY coalesce(gender, 'U') ORDER BY avg_rating DESC, n_raters DESC, to_user_id) AS position,
                  to_user_id, avg_rating, n_raters FROM rated LEFT JOIN codes ON user_id = to_user_id)
SELECT * FROM placed WHERE position <= 10""")

# The columns of each table that name users.
USER_COLUMNS = {
    "rating_log": ("from_user_id", "to_user_id"),
    "profile_genders": ("user_id",),
    "profile_links": ("src", "dst"),
    "profile_interests": ("user_id",),
}


def erase_deleted_profiles(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Whole erasure job: store each table without rows about users whose profile was deleted."""
    tables = {name: (_t(spark, base_dir, name), columns) for name, columns in USER_COLUMNS.items()}
    return erasure.erase_missing_users(spark, tables, _t(spark, base_dir, "profiles"), work_dir or scratch_dir(spark, "erased"))


ERASE_DELETED_PROFILES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, count(*) FILTER (NOT gone) AS n_kept, count(*) FILTER (gone) AS n_removed, (
         SELECT count(DISTINCT u) FROM (SELECT unnest([{", ".join(columns)}]) AS u FROM {name})
         WHERE u NOT IN (SELECT user_id FROM profiles)) AS n_users
FROM (SELECT {" OR ".join(f"{c} NOT IN (SELECT user_id FROM profiles)" for c in columns)} AS gone FROM {name})"""
    for name, columns in USER_COLUMNS.items())


def publish_ratings_dataset(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Whole export job: ratings and gender files with new user numbers, and who got which."""
    work = work_dir or scratch_dir(spark, "published")
    current = R.current_ratings(rating_log(spark, base_dir), ["rating"])
    published = cut_lineage(publishing.publishable_ratings(current))
    users = cut_lineage(publishing.numbered_users(published, _t(spark, base_dir, "profile_genders")))
    publishing.publish_ratings(published, users, work)
    return users
