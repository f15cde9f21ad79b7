"""The letter model is a distribution and tells made-up junk from prose."""

import random

import numpy as np

from ratelab.llm.perplexity import classify, gram_probabilities
from tests.llm.documents import SCHEMA, sample


def code(text):
    return int.from_bytes(text.encode(), "big")


def test_probabilities_sum_to_one():
    rng = random.Random(3)
    seen = {}
    for _ in range(4000):
        gram = rng.choice("abc") + rng.choice("abcd") + "th" + rng.choice("aeiou" + "e" * 9)
        seen[code(gram)] = seen.get(code(gram), 0) + 1
    grams = np.array(sorted(seen), np.uint64)
    counts = np.array([seen[int(g)] for g in grams])
    for context in ("abth", "xyth", "cdth"):
        asked = np.array([(code(context) << 8) + k for k in range(256)], np.uint64)
        chance = gram_probabilities(grams, counts, asked)
        assert abs(chance.sum() - 1) < 1e-9 and (chance > 0).all()
    assert np.allclose(gram_probabilities(grams[:0], counts[:0], asked), 1 / 256)


def test_held_out_documents(spark):
    """Made-up syllable texts are trusted; made-up letter salad is not."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice(["the", "an", "er", "ion", "st", "re"]) for _ in range(rng.randrange(1, 4)))
    salad = lambda: "".join(rng.choice("qxzjkvw%&#") for _ in range(6))
    rows = [(k, " ".join((salad if k % 10 == 0 else word)() for _ in range(60)), "en", "s", 1) for k in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as perplexity")
    labels = spark.createDataFrame([(k, int(k % 10 > 0), 0) for k in range(300)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in classify(docs, labels).collect()}
    later = range(300, 600)
    assert not any(got[k].kept for k in later if k % 10 == 0)
    assert sum(got[k].kept for k in later if k % 10) >= 0.98 * 270


def test_few_odd_words_in_long_texts(spark):
    """Made-up syllable texts; one made-up odd word hardly moves the mean of 200 words."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["the", "an", "er", "ion", "st", "re"]) for _ in range(rng.randrange(1, 4)))
    rows = [(k, " ".join([word() for _ in range(199)] + ["qxzjkv" if k >= 400 and k % 2 else word()]), "en", "s", 1)
            for k in range(500)]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(400)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in classify(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    odd = [got[k] for k in range(401, 500, 2)]
    assert all(r.perplexity <= r.threshold for r in odd) and not any(r.kept for r in odd)
    assert sum(got[k].kept for k in range(400, 500, 2)) >= 49


def test_odd_rows(spark):
    docs = spark.createDataFrame(sample(2), SCHEMA)
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 9000, 2)], "doc_id long, quality int, toxic int")
    got = classify(docs, labels).collect()
    assert len(got) == docs.count()
    assert all(r.perplexity is None and not r.kept for r in got if r.doc_id in (60, 70, 80))
    assert classify(docs, labels.limit(0)).count() == docs.count()
    assert classify(docs.limit(0), labels).count() == 0
