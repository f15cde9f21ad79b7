"""Similar users, busy hours, retention, erasure, publishing and contradictions on made-up rows."""

import datetime as dt
import gzip
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from ratelab.operators import activity, erasure, publishing
from ratelab.operators.reconcile import contradicting_ratings

EVENTS = "from_user_id long, to_user_id long, rated_at timestamp"


def test_busiest_spans_equal_brute_force(spark):
    """Made-up times around midnight, with ties, events exactly an hour apart and times before 1970."""
    rng = random.Random(4)
    minute = lambda day: dt.datetime(*day) + dt.timedelta(minutes=rng.choice([0, 10, 30, 59, 60, 90, 120, 121]))
    rows = [(rng.randrange(5), rng.randrange(6), minute(rng.choice([(2026, 1, 1, 23), (2026, 3, 5, 22), (1969, 12, 31, 23)])))
            for _ in range(150)] + [(9, 9, dt.datetime(2026, 1, 1))]
    want = set()
    for rater in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == rater]
        spans = [(start, [r for r in own if start <= r[2] < start + dt.timedelta(hours=1)]) for start in {r[2] for r in own}]
        start, inside = min(spans, key=lambda s: (-len(s[1]), s[0]))
        want.add((rater, len(inside), start, len({r[1] for r in inside})))
    frame = spark.createDataFrame(rows, EVENTS)
    assert set(map(tuple, activity.busiest_spans(frame).collect())) == want


def test_busiest_spans_with_missing_and_repeated_values(spark):
    """Made-up events without rater, time or person: only those without a person count."""
    at = lambda minute: dt.datetime(2026, 1, 1, 12, minute)
    rows = [(None, 1, at(0)), (None, 1, at(1)), (1, 5, None), (2, 5, None), (2, None, at(3)), (2, 6, at(3)), (2, 6, at(3)), (3, None, at(9))]
    got = activity.busiest_spans(spark.createDataFrame(rows, EVENTS))
    assert sorted(map(tuple, got.collect())) == [(2, 3, at(3), 1), (3, 1, at(9), 0)]


def test_retention_counts_silent_months_and_returns(spark):
    on = lambda *day: dt.datetime(*day, 12)
    rows = [(1, 2, on(2025, 11, 3)), (1, 3, on(2026, 2, 1)), (2, 3, on(2025, 11, 30)), (3, 3, on(2026, 1, 9)), (1, 2, on(2025, 11, 3))]
    got = sorted(tuple(r) for r in activity.rater_retention(spark.createDataFrame(rows, EVENTS)).collect())
    november, january = dt.date(2025, 11, 1), dt.date(2026, 1, 1)
    assert got == [(november, 0, 2, 2, 1.0), (november, 1, 2, 0, 0.0), (november, 2, 2, 0, 0.0), (november, 3, 2, 1, 0.5),
                   (january, 0, 1, 1, 1.0), (january, 1, 1, 0, 0.0)]


def test_erasing_twice_removes_nothing_more(spark, workdir):
    """Made-up tables with repeated rows, null ids and a user who is named everywhere."""
    profiles = spark.createDataFrame([(1, None), (2, "B"), (2, "B")], "user_id long, name string")
    links = spark.createDataFrame([(1, 2, "x"), (1, 2, "x"), (1, 7, "y"), (7, 8, None), (None, 1, "z")], "src long, dst long, note string")
    codes = spark.createDataFrame([(1, "M"), (2, None)], "user_id long, gender string")
    tables = {"links": (links, ("src", "dst")), "codes": (codes, ("user_id",))}
    first = erasure.erase_missing_users(spark, tables, profiles, f"{workdir}/first")
    assert sorted(map(tuple, first.collect())) == [("codes", 2, 0, 0), ("links", 3, 2, 2)]
    cleaned = {name: (spark.read.parquet(f"{workdir}/first/{name}"), columns) for name, (_, columns) in tables.items()}
    assert cleaned["links"][0].schema == links.schema
    assert Counter(map(tuple, cleaned["links"][0].collect())) == Counter({(1, 2, "x"): 2, (None, 1, "z"): 1})
    second = erasure.erase_missing_users(spark, cleaned, profiles, f"{workdir}/second")
    assert sorted(map(tuple, second.collect())) == [("codes", 2, 0, 0), ("links", 3, 0, 0)]


def test_published_files_hold_the_ratings_under_new_numbers(spark, workdir):
    """Made-up ratings: raters 100 and 101 qualify, 102 rates everyone alike, 103 rates too few."""
    ratings = [(100 + r, u, 5 if r == 2 else 1 + (u + r) % 10) for r in range(4) for u in range(3 if r == 3 else 25)]
    ratings += [(100, 101, 3), (101, 900, 11)]
    current = spark.createDataFrame(ratings, "from_user_id long, to_user_id long, rating int")
    published = publishing.publishable_ratings(current)
    codes = spark.createDataFrame([(0, " m"), (1, "F"), (1, "M"), (100, "f")], "user_id long, gender string")
    users = publishing.numbered_users(published, codes)
    publishing.publish_ratings(published, users, workdir)
    found = {r.user_id: r for r in users.collect()}
    assert set(found) == {*range(25), 100, 101}
    assert {found[100].public_id, found[101].public_id} == {1, 2}
    assert sorted(r.public_id for r in found.values()) == list(range(1, 28))
    assert [found[u].gender for u in (0, 1, 2, 100)] == ["M", "U", "U", "F"]
    assert (found[101].n_given, found[101].n_received, found[0].n_given, found[0].n_received) == (25, 1, 0, 2)
    real = {r.public_id: u for u, r in found.items()}
    lines = [line for part in Path(workdir, "ratings").glob("*.gz") for line in gzip.open(part, "rt").read().splitlines()]
    back = [(real[int(a)], real[int(b)], int(c)) for a, b, c in (line.split(",") for line in lines)]
    assert sorted(back) == sorted(r for r in ratings if r[0] in (100, 101) and r[2] <= 10)
    people = [line for part in Path(workdir, "gender").glob("part-*") for line in part.read_text().splitlines()]
    assert sorted(people) == sorted(f"{r.public_id},{r.gender}" for r in found.values())


def test_contradictions_compare_last_ratings(spark):
    """Made-up sources: the last rating counts, a withdrawn one says nothing."""
    table = lambda rows: (spark.createDataFrame(rows, "from_user_id long, to_user_id long, rating int, at long"), ("at",))
    found = contradicting_ratings({"a": table([(1, 2, 3, 1), (1, 2, 4, 2), (5, 6, 1, 1), (5, 6, None, 2), (8, 8, 0, 1)]),
                                   "b": table([(1, 2, 4, 9), (5, 6, 2, 1), (8, 8, 99, 1)]),
                                   "c": table([(1, 2, 4, 1), (5, 6, 3, 1)])})
    assert sorted(map(tuple, found.collect())) == [(5, 6, None, 2, 3), (8, 8, 0, 99, None)]
