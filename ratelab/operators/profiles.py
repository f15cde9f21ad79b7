"""Profile data: names, gender codes and favourite teams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratelab.functions.text import GENDER_CODES, clean_gender, norm_team_name
from ratelab.operators.ratings import is_accept
from ratelab.session import broadcast_if_small

# League of each favourite-team column of profile_interests.
LEAGUE_COLUMNS = (("nba", "nba_team"), ("mlb", "mlb_team"), ("nfl", "nfl_team"))

def users_with_gender(profiles: DataFrame, genders: DataFrame) -> DataFrame:
    """Inner join of names and gender codes on user_id; values unchanged."""
    return profiles.select("user_id", "name").join(
        genders.select("user_id", "gender"), "user_id", "inner")


def gender_codes(genders: DataFrame) -> DataFrame:
    """One code per user with gender rows: ``(user_id, gender)``.

    The cleaned (trimmed, upper-cased) values of all the user's rows; when
    they are all equal and one of M, F, U that value, otherwise ``U``.
    Users without rows are absent (callers default them to ``U``).
    """
    code = clean_gender(F.col("gender"))
    bad = code.isNull() | ~code.isin(*GENDER_CODES)
    per_user = genders.groupBy("user_id").agg(
        F.min(code).alias("lo"), F.max(code).alias("hi"),
        F.max(bad.cast("int")).alias("bad"))
    single = (F.col("bad") == 0) & (F.col("lo") == F.col("hi"))
    return per_user.select("user_id", F.when(single, F.col("lo")).otherwise(F.lit("U")).alias("gender"))


def gender_code_problems(genders: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(user_id, reason)`` for every problem with gender codes.

    Reasons: ``invalid_code`` (a value other than exactly M, F or U, null
    included), ``conflict`` (two or more different valid codes),
    ``no_profile`` (code for an unknown user), ``no_gender`` (profile
    without a code).  Both sides are reduced to one row per user first.
    """
    g = F.col("gender")
    valid = g.isin(*GENDER_CODES)
    per_user = genders.groupBy("user_id").agg(
        F.max((~F.coalesce(valid, F.lit(False))).cast("int")).alias("invalid"),
        F.count_distinct(F.when(valid, g)).alias("n_codes"))
    users = profiles.select("user_id").distinct().withColumn("has_profile", F.lit(True))
    both = per_user.withColumn("has_gender", F.lit(True)).join(users, "user_id", "full_outer")
    reasons = F.array(
        F.when(F.col("invalid") == 1, F.lit("invalid_code")),
        F.when(F.col("n_codes") >= 2, F.lit("conflict")),
        F.when(F.col("has_gender") & F.col("has_profile").isNull(), F.lit("no_profile")),
        F.when(F.col("has_profile") & F.col("has_gender").isNull(), F.lit("no_gender")))
    exploded = both.select("user_id", F.explode(F.array_compact(reasons)).alias("reason"))
    return exploded


def normalized_teams(teams: DataFrame) -> DataFrame:
    """``(league, norm_name, team_id, team_name)`` of the team lists."""
    return teams.select("league", norm_team_name(F.col("team_name")).alias("norm_name"),
                        "team_id", "team_name")


def interest_names(interests: DataFrame) -> DataFrame:
    """One row per non-null favourite-team name: ``(user_id, league, raw_name)``."""
    entries = F.array(*[F.struct(F.lit(league).alias("league"), F.col(col).alias("raw_name"))
                        for league, col in LEAGUE_COLUMNS])
    stacked = interests.select("user_id", F.explode(entries).alias("e"))
    return stacked.select("user_id", "e.league", "e.raw_name").where(F.col("raw_name").isNotNull())


def resolve_interest_teams(interests: DataFrame, teams: DataFrame) -> DataFrame:
    """Each favourite-team name with the team id it names in its league, or null.

    Names are compared after lower-casing, removing apostrophes and
    trimming and collapsing white space.
    """
    names = interest_names(interests).withColumn("norm_name", norm_team_name(F.col("raw_name")))
    lookup = broadcast_if_small(normalized_teams(teams).select("league", "norm_name", "team_id"))
    return names.join(lookup, ["league", "norm_name"], "left").select(
        "user_id", "league", "raw_name", "team_id")


def interest_team_misses(interests: DataFrame, teams: DataFrame) -> DataFrame:
    """Normalised names that match no team of their league, with counts."""
    names = interest_names(interests).withColumn("norm_name", norm_team_name(F.col("raw_name")))
    lookup = broadcast_if_small(normalized_teams(teams).select("league", "norm_name"))
    misses = names.join(lookup, ["league", "norm_name"], "left_anti")
    return misses.groupBy("league", "norm_name").agg(F.count(F.lit(1)).alias("n_rows"))


def team_fan_counts(interests: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct fans per team after name matching; teams without fans get 0."""
    resolved = resolve_interest_teams(interests, teams).where(F.col("team_id").isNotNull())
    fans = resolved.groupBy("team_id").agg(F.count_distinct("user_id").alias("n_fans"))
    return (teams.select("team_id", "league", "team_name").join(fans, "team_id", "left")
            .select("team_id", "league", "team_name",
                    F.coalesce("n_fans", F.lit(0)).cast("long").alias("n_fans")))


def user_teams(interests: DataFrame, teams: DataFrame) -> DataFrame:
    """Per user: the team each league's names resolve to, or null.

    A league's team is set when the user's resolved names there all give
    one team id; unresolved names are ignored.  Columns: user_id,
    nba_team_id, mlb_team_id, nfl_team_id.
    """
    resolved = resolve_interest_teams(interests, teams).where(F.col("team_id").isNotNull())
    aggs = []
    for league, _ in LEAGUE_COLUMNS:
        in_league = F.col("league") == league
        aggs += [F.min(F.when(in_league, F.col("team_id"))).alias(f"{league}_lo"),
                 F.max(F.when(in_league, F.col("team_id"))).alias(f"{league}_hi")]
    per_user = resolved.groupBy("user_id").agg(*aggs)
    return per_user.select("user_id", *[
        F.when(F.col(f"{league}_lo") == F.col(f"{league}_hi"), F.col(f"{league}_lo"))
        .alias(f"{league}_team_id") for league, _ in LEAGUE_COLUMNS])


def profile_enrichment(profiles: DataFrame, genders: DataFrame, interests: DataFrame,
                       teams: DataFrame) -> DataFrame:
    """One row per profile row: name, gender code and team per league."""
    codes = gender_codes(genders)
    team_ids = user_teams(interests, teams)
    out = (profiles.select("user_id", "name")
           .join(codes, "user_id", "left")
           .join(team_ids, "user_id", "left"))
    return out.select("user_id", "name", F.coalesce("gender", F.lit("U")).alias("gender"),
                      "nba_team_id", "mlb_team_id", "nfl_team_id")


def acceptance_by_gender(current: DataFrame, genders: DataFrame) -> DataFrame:
    """Volume, mean score and accept share per (rater gender, rated gender)."""
    codes = gender_codes(genders)
    rater = codes.select(F.col("user_id").alias("from_user_id"), F.col("gender").alias("from_gender"))
    rated = codes.select(F.col("user_id").alias("to_user_id"), F.col("gender").alias("to_gender"))
    tagged = (current.select("from_user_id", "to_user_id", "rating")
              .join(rater, "from_user_id", "left").join(rated, "to_user_id", "left"))
    return tagged.groupBy(
        F.coalesce("from_gender", F.lit("U")).alias("from_gender"),
        F.coalesce("to_gender", F.lit("U")).alias("to_gender")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.avg(is_accept().cast("double")).alias("accept_share"))


def shared_interest_acceptance(current: DataFrame, interests: DataFrame,
                               teams: DataFrame) -> DataFrame:
    """Accept share by the number of leagues where rater and rated share a team."""
    ut = user_teams(interests, teams)
    leagues = [league for league, _ in LEAGUE_COLUMNS]
    rater = ut.select(F.col("user_id").alias("from_user_id"),
                      *[F.col(f"{lg}_team_id").alias(f"f_{lg}") for lg in leagues])
    rated = ut.select(F.col("user_id").alias("to_user_id"),
                      *[F.col(f"{lg}_team_id").alias(f"t_{lg}") for lg in leagues])
    tagged = (current.select("from_user_id", "to_user_id", "rating")
              .join(rater, "from_user_id", "left").join(rated, "to_user_id", "left"))
    shared = sum(F.coalesce((F.col(f"f_{lg}") == F.col(f"t_{lg}")).cast("int"), F.lit(0))
                 for lg in leagues)
    return tagged.groupBy(shared.cast("int").alias("shared")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(is_accept().cast("double")).alias("accept_share"))


def between_fans(edges: DataFrame, interests: DataFrame, teams: DataFrame) -> DataFrame:
    """The edges ``(src, dst)`` whose two users follow the same team in a league."""
    followed = user_teams(interests, teams)
    same = reduce(Column.__or__, (F.col(f"a.{lg}_team_id") == F.col(f"b.{lg}_team_id") for lg, _ in LEAGUE_COLUMNS))
    return (edges.join(followed.alias("a"), F.col("src") == F.col("a.user_id"))
            .join(followed.alias("b"), F.col("dst") == F.col("b.user_id")).where(same).select("src", "dst"))


def top_rated_by_gender(current: DataFrame, genders: DataFrame, k: int = 10, min_raters: int = 20) -> DataFrame:
    """The ``k`` best-rated users of each gender code, of those with enough raters.

    Ties go to the user with more raters, then to the smaller id.  Each task keeps
    only its own best ``k`` per code before the shuffle.
    """
    rated = (current.groupBy("to_user_id").agg(F.avg("rating").alias("avg_rating"), F.count("*").alias("n_raters"))
             .where(F.col("n_raters") >= min_raters))
    coded = rated.join(gender_codes(genders), F.col("to_user_id") == F.col("user_id"), "left").withColumn(
        "gender", F.coalesce("gender", F.lit("U")))
    place = F.row_number().over(Window.partitionBy("gender").orderBy(F.desc("avg_rating"), F.desc("n_raters"), "to_user_id"))
    return (coded.withColumn("position", place).where(F.col("position") <= k)
            .select("gender", "position", "to_user_id", "avg_rating", "n_raters"))
