"""Gender codes, team matching and profile checks."""

from datetime import datetime

from ratelab.operators import profiles as P
from ratelab.operators.validation import rating_problems
from tests.conftest import rows


def test_users_with_gender_keeps_repeats_and_values(spark):
    prof = spark.createDataFrame([(1, " Ann "), (1, "ANN"), (2, None), (3, "Bo")], "user_id long, name string")
    gen = spark.createDataFrame([(1, "f"), (2, "M"), (2, "M"), (4, "U")], "user_id long, gender string")
    assert rows(P.users_with_gender(prof, gen)) == [(1, " Ann ", "f"), (1, "ANN", "f"), (2, None, "M"), (2, None, "M")]


def test_gender_codes_and_problems(spark):
    gen = spark.createDataFrame(
        [(1, "M"), (2, " f "), (3, "M"), (3, "F"), (4, "?"), (5, None), (6, "U"), (6, "U"), (7, "Male"), (9, "F")],
        "user_id long, gender string")
    prof = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 7, 8)], "user_id long")
    assert rows(P.gender_codes(gen)) == [(1, "M"), (2, "F"), (3, "U"), (4, "U"), (5, "U"), (6, "U"), (7, "U"), (9, "F")]
    assert rows(P.gender_code_problems(gen, prof)) == [
        (2, "invalid_code"), (3, "conflict"), (4, "invalid_code"), (5, "invalid_code"), (7, "invalid_code"),
        (8, "no_gender"), (9, "no_profile")]


TEAMS = [(1, "nba", "Amber Coast 49ers"), (2, "nba", "Stone Owls"), (3, "mlb", "Stone Owls"), (4, "nfl", "Iron Kites")]


def test_team_resolution_forgives_case_space_apostrophes(spark):
    teams = spark.createDataFrame(TEAMS, "team_id long, league string, team_name string")
    interests = spark.createDataFrame([
        (10, "amber  coast 49'ers", "STONE OWLS", None),
        (11, " Stone\tOwls ", "", "Kites"),
        (11, "Amber Coast 49ers", None, "iron kites"),
        (12, "Iron Kites", None, None),
    ], "user_id long, nba_team string, mlb_team string, nfl_team string")
    got = rows(P.resolve_interest_teams(interests, teams))
    assert got == [(10, "mlb", "STONE OWLS", 3), (10, "nba", "amber  coast 49'ers", 1),
                   (11, "mlb", "", None), (11, "nba", " Stone\tOwls ", 2), (11, "nba", "Amber Coast 49ers", 1),
                   (11, "nfl", "Kites", None), (11, "nfl", "iron kites", 4), (12, "nba", "Iron Kites", None)]
    assert rows(P.interest_team_misses(interests, teams)) == [("mlb", "", 1), ("nba", "iron kites", 1), ("nfl", "kites", 1)]
    assert rows(P.team_fan_counts(interests, teams)) == [
        (1, "nba", "Amber Coast 49ers", 2), (2, "nba", "Stone Owls", 1), (3, "mlb", "Stone Owls", 1), (4, "nfl", "Iron Kites", 1)]
    ut = {r[0]: tuple(r[1:]) for r in P.user_teams(interests, teams).collect()}
    assert ut == {10: (1, 3, None), 11: (None, None, 4)}


def test_profile_enrichment_one_row_per_profile_row(spark):
    teams = spark.createDataFrame(TEAMS, "team_id long, league string, team_name string")
    prof = spark.createDataFrame([(10, "A"), (10, "A"), (13, None)], "user_id long, name string")
    gen = spark.createDataFrame([(10, "m ")], "user_id long, gender string")
    interests = spark.createDataFrame([(10, "Stone Owls", None, None)],
                                      "user_id long, nba_team string, mlb_team string, nfl_team string")
    assert rows(P.profile_enrichment(prof, gen, interests, teams)) == [
        (10, "A", "M", 2, None, None), (10, "A", "M", 2, None, None), (13, None, "U", None, None, None)]


def test_rating_problems_first_reason_wins(spark):
    t = datetime(2026, 1, 1)
    log = spark.createDataFrame([(1, 1, 1, None, t), (2, 1, 1, 0, t), (3, 1, 1, 5, t), (4, 1, 9, 5, t), (5, 1, 2, 10, t)],
                                "rating_id long, from_user_id long, to_user_id long, rating int, rated_at timestamp")
    prof = spark.createDataFrame([(1,), (2,), (2,)], "user_id long")
    got = rows(rating_problems(log, prof).select("rating_id", "reason"))
    assert got == [(1, "null_rating"), (2, "out_of_range"), (3, "self_rating"), (4, "unknown_user"), (5, None)]
