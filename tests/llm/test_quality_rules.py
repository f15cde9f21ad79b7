"""Measures against plain Python, cutoffs against the binomial bound."""

import math
import re
from collections import Counter

from ratelab.llm.quality_rules import (MAX_FALSE_REJECTION, apply_quality_rules, binomial_tail, certify, measure)
from pyspark.sql import functions as F
from tests.llm.documents import SCHEMA, sample, words


def plain(text):
    w, text = words(text), text or ""
    windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
    repeated = {k + j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if words(x)]
    base = len(w) < 20 or 100 * len(repeated) > 30 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), base)


def test_measures_equal_brute_force(spark):
    rows = sample(3) + [(9001, "a|b <c> # " * 30, "en", "s", 1), (9002, "one two three four five six seven eight " * 3, "en", "s", 1)]
    got = {r[0]: tuple(r)[1:] for r in measure(spark.createDataFrame(rows, SCHEMA), "doc_id").collect()}
    assert got == {r[0]: plain(r[1]) for r in rows}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100), (3, 1000), (5, 1000), (0, 0), (40, 20000)]
    frame = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.005).alias("p"))
    for k, n, p in frame.collect():
        exact = sum(math.comb(n, j) * 0.005**j * 0.995**(n - j) for j in range(k + 1)) if n <= 1000 else None
        assert exact is None or k > 0.005 * n or math.isclose(p, exact, rel_tol=1e-9)
        assert n <= 1000 or p < 1e-9


def test_cutoffs_spare_good_documents(spark):
    """Made-up measures: good texts have 0.0 to 0.4 symbols per word in one language."""
    rows = [("en", 100, 500, k % 41, 0, 0) for k in range(4000)] + [("xx", 100, 500, 0, 0, 0)] * 30
    holdout = spark.createDataFrame(rows, "lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    cutoffs = {r.lang: r for r in certify(holdout).collect()}
    assert cutoffs["en"].max_symbols_per_word == 0.5
    assert sum(r[3] > 100 * 0.5 for r in rows) <= MAX_FALSE_REJECTION * len(rows)
    assert all(v is None for k, v in cutoffs["xx"].asDict().items() if k != "lang")


def test_few_labels_certify_cutoffs(spark):
    """Made-up measures: a language with 320 good texts gets cutoffs, one with 250 none."""
    rows = ([("en", 100, 500, k % 41, 0, 0) for k in range(4000)] + [("de", 100, 500, k % 41, 0, 0) for k in range(320)]
            + [("xx", 100, 500, 0, 0, 0)] * 250)
    holdout = spark.createDataFrame(rows, "lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    cutoffs = {r.lang: r.max_symbols_per_word for r in certify(holdout).collect()}
    assert cutoffs == {"en": 0.5, "de": 0.5, "xx": None}


def test_verdicts_with_odd_rows(spark):
    rows = sample(4)
    docs = spark.createDataFrame(rows + rows[:3], SCHEMA).withColumn("kept", F.lit("clash"))
    labels = spark.createDataFrame([(r[0], 1, 0) for r in rows[:40]], "doc_id long, quality int, toxic int")
    got = apply_quality_rules(docs, labels).collect()
    assert len(got) == len(rows) + 3
    assert all(r.kept == (not r.base_failed) for r in got)
    assert apply_quality_rules(docs.limit(0), labels).count() == 0
    assert apply_quality_rules(docs, labels.limit(0)).count() == len(rows) + 3
