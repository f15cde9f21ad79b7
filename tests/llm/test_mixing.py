"""Raked weights reach their targets; sampling keeps the asked share."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from ratelab.llm import mixing
from ratelab.llm.mixing import FLATTENING, MARGINS, mix_documents, rake, with_topics
from tests.llm.documents import SCHEMA, sample


def test_margins_reach_targets(spark):
    rng = random.Random(4)
    rows = [(s, l, t, rng.randrange(1, 1000) * (50 if s == "a" else 1)) for s in "abcd" for l in "xyz" for t in "pq"]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    wanted = spark.createDataFrame([("x", 0.5), ("y", 0.3), ("z", 0.2)], "lang string, share double")
    fitted = rake(cells, {"lang": wanted}).collect()
    total = sum(r[3] for r in rows)
    for value, share in (("x", 0.5), ("y", 0.3), ("z", 0.2)):
        assert abs(sum(r.weight for r in fitted if r.lang == value) / total - share) < 2e-3
    own = {s: (sum(r[3] for r in rows if r[0] == s) / total) ** FLATTENING for s in "abcd"}
    for s in "abcd":
        assert abs(sum(r.weight for r in fitted if r.source == s) / total - own[s] / sum(own.values())) < 2e-3


def test_sampling_share_and_repeated_rows(spark):
    rows = [(k, "w " * (1 + k % 50), "en" if k % 3 else None, "big" if k % 4 else "small", 1) for k in range(3000)]
    docs = spark.createDataFrame(rows + rows[:50], SCHEMA).withColumn("scaling", F.lit("clash"))
    got = mix_documents(docs, keep_share=0.4).collect()
    assert len(got) == 3050
    kept = sum(r.n_tokens for r in got if r.kept) / sum(r.n_tokens for r in got)
    assert abs(kept - 0.4) < 0.04
    assert abs(sum(r.n_tokens * r.probability for r in got) / sum(r.n_tokens for r in got) - 0.4) < 1e-3
    fate = {}
    assert all(fate.setdefault(r.doc_id, r.kept) == r.kept for r in got)


def test_odd_rows(spark):
    docs = spark.createDataFrame(sample(3), SCHEMA)
    got = mix_documents(docs).collect()
    assert len(got) == docs.count() and not any(r.kept for r in got if r.n_tokens == 0)
    assert mix_documents(docs.limit(0)).count() == 0
    assert len(MARGINS) == 3


def test_asked_shares_are_kept(spark):
    """Made-up documents, a tenth of them German: half of what is kept shall be German."""
    rows = [(k, "w " * (1 + k % 50), "de" if k % 10 == 0 else None if k % 10 == 1 else "en", "big" if k % 4 else "small", 1)
            for k in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    wanted = {"lang": spark.createDataFrame([("de", 0.5), (None, 0.1)], "lang string, share double")}
    langs = {r[0]: r[2] for r in rows}
    got = mix_documents(docs, targets=wanted).collect()
    total = sum(r.n_tokens * r.probability for r in got)
    share = lambda lang, of: sum(of(r) for r in got if langs[r.doc_id] == lang) / sum(map(of, got))
    for lang, goal in (("de", 0.5), (None, 0.1), ("en", 0.4)):
        assert abs(share(lang, lambda r: r.n_tokens * r.probability) - goal) < 5e-3
        assert abs(share(lang, lambda r: r.n_tokens * r.kept) - goal) < 0.05
    assert total > 0.15 * sum(r.n_tokens for r in got) and max(r.off_target for r in got) < 5e-3


def test_contradicting_targets_are_reported(spark):
    """All German cells are small ones, so half German and nothing small cannot both be."""
    rows = [("small", "de", "t", 100), ("big", "en", "t", 900)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    table = lambda name, values: spark.createDataFrame(values, f"{name} string, share double")
    fitted = rake(cells, {"lang": table("lang", [("de", 0.5), ("en", 0.5)]), "source": table("source", [("small", 0.1), ("big", 0.9)])}, 0.5)
    assert max(r.off for r in fitted.collect()) > 0.1


def test_topics_follow_words_not_length(spark):
    """Made-up texts from two word lists, in short and long versions."""
    rng = random.Random(3)
    lists = [["engine", "piston", "wheel", "brake", "clutch"], ["onion", "butter", "pepper", "garlic", "flour"]]
    rows = [(k, " ".join(rng.choice(lists[k % 2]) for _ in range(10 if k % 4 < 2 else 400)), "en", "s", 1) for k in range(200)]
    got = with_topics(spark.createDataFrame(rows + [(900, "", "en", "s", 1)], SCHEMA), topics=2).collect()
    topics = [{r.topic for r in got if r.doc_id % 2 == side and r.doc_id < 900} for side in (0, 1)]
    assert len(topics[0]) == len(topics[1]) == 1 and topics[0] != topics[1]
    assert [r.topic for r in got if r.doc_id == 900] == [None]


def test_topics_are_fitted_on_every_text(spark, monkeypatch):
    """Made-up texts: the number of texts that topics are learned from is that of all with words."""
    learned = []
    fit = mixing._centres
    monkeypatch.setattr(mixing, "_centres", lambda features, topics: learned.append(features.count()) or fit(features, topics))
    rows = [(k, f"w{k % 7} w{k % 5}" if k % 10 else " ", "en", "s", 1) for k in range(30_000)]
    assert with_topics(spark.createDataFrame(rows, SCHEMA), topics=2).count() == 30_000 and learned == [27_000]


def test_the_pipeline_learns_topics_from_every_text(spark, workdir, monkeypatch):
    """Made-up texts, more than 20,000 of them with words."""
    learned = []
    fit = mixing._centres
    monkeypatch.setattr(mixing, "_centres", lambda features, topics: learned.append(features.count()) or fit(features, 2))
    docs = spark.createDataFrame([(k, f"w{k % 7} w{k % 5}", "en", "s", 1) for k in range(25_000)], SCHEMA)
    assert 0 < corpus_pipeline.mix_sources(spark, docs, workdir).count() < 25_000 and learned == [25_000]
