"""The word model against plain Python, as a distribution, and on held-out texts."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelab.llm import word_model
from ratelab.llm.word_model import discounts, score_texts
from tests.llm.documents import SCHEMA, sample, words

HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 1"


def tokens(text):
    return [w.translate({k: k + 32 for k in range(65, 91)}) for w in words(text)] + [None]


class Plain:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            said = tokens(text)
            self.words.update(said)
            self.pairs.update(zip(["<start>", *said], said))
        self.before, self.after = Counter(w for _, w in self.pairs), defaultdict(list)
        for (v, _), n in self.pairs.items():
            self.after[v].append(n)
        sizes = lambda counts: np.array([sum(c == k for c in counts) for k in range(1, 5)])
        self.off, self.low_off = discounts(sizes(self.pairs.values())), discounts(sizes(self.before.values()))

    def chance(self, v, w):
        total = len(self.pairs)
        freed = sum(self.low_off[min(c, 3)] for c in self.before.values()) / total
        low = (self.before[w] - self.low_off[min(self.before[w], 3)]) / total + freed / (len(self.words) + 1)
        if v not in self.after:
            return low
        seen, n = sum(self.after[v]), self.pairs[v, w]
        return (n - self.off[min(n, 3)]) / seen + sum(self.off[min(c, 3)] for c in self.after[v]) / seen * low

    def score(self, text):
        said = tokens(text)
        return sum(math.log10(self.chance(v, w)) for v, w in zip(["<start>", *said], said))

    def base(self, text):
        every = sum(self.words.values()) + 0.5 * (len(self.words) + 1)
        return sum(math.log10((self.words[w] + 0.5) / every) for w in tokens(text))


@pytest.mark.parametrize("block", [4000, 5])
def test_scores_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(word_model, "BLOCK_DOCUMENTS", block)
    rows = sample(31)
    held = {r[0]: zlib.crc32(str(r[0]).encode()) % 5 == 1 for r in rows}
    model = Plain([r[1] for r in rows if not held[r[0]]])
    for v in ("<start>", "w1", "never seen"):
        assert math.isclose(sum(model.chance(v, w) for w in [*model.words, "other"]), 1)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' as score", "1 as block")
    got = {r.doc_id: r for r in score_texts(docs, F.expr(HELD_OUT)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        r, said = got[doc_id], tokens(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[doc_id], len(said), sum(model.words[w] > 0 for w in said), sum(model.words.values()))
        assert math.isclose(r.base_score, model.base(text), rel_tol=1e-9)
        assert math.isclose(r.score, model.score(text), rel_tol=1e-9)


def test_word_order_counts_in_held_out_texts(spark):
    """Made-up texts in which every word decides the next one, and the same words shuffled."""
    rng = random.Random(2)
    rows = []
    for k in range(400):
        at, said = rng.randrange(50), []
        for _ in range(60):
            at = (at * 7 + rng.randrange(3)) % 50
            said.append(f"w{at}")
        if k >= 300 and k % 2:
            rng.shuffle(said)
        rows.append((k, " ".join(said), "en", "s", 1))
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") >= 300).collect()}
    ordered, shuffled = [got[k] for k in range(300, 400, 2)], [got[k] for k in range(301, 400, 2)]
    assert max(r.perplexity for r in ordered) < 6 < 30 < min(r.perplexity for r in shuffled)
    assert all(r.score > r.base_score for r in ordered)


def test_odd_tables(spark):
    rows = sample(32)[:20]
    docs = spark.createDataFrame(rows + rows[:4] + [(None, "a b", None, None, None)], SCHEMA)
    assert score_texts(docs, F.expr(HELD_OUT)).count() == 25
    assert {r.score for r in score_texts(docs, F.lit(True)).collect()} == {0.0}
    assert score_texts(docs.limit(0), F.expr(HELD_OUT)).count() == 0
