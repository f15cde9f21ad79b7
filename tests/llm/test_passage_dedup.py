"""Passage removal against a plain set of all windows."""

import hashlib

import numpy as np
import pytest

from ratelab.llm import blocks
from ratelab.llm.passage_dedup import WINDOW, remove_repeated_passages
from tests.llm.documents import SCHEMA, sample, words


def expected(rows, window=WINDOW):
    first = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = set()
    for doc_id, text, *_ in rows:
        w = words(text)
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < doc_id:
                gone.update(range(k, k + window))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.add((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_DOCUMENTS", 5)
    rows = sample(seed)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as block", "'x' as n_words")
    got = {tuple(r) for r in remove_repeated_passages(docs).collect()}
    assert got == expected(rows)
    assert sum(r[2] for r in got) > 500


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_key_exchange_returns_shared_keys(spark):
    sent = [blocks.to_buckets(b, np.array(k, np.uint64), np.array(d), 3)
            for b, k, d in ((0, [1, 5, 9], [10, 11, 12]), (1, [5, 7], [3, 4]), (2, [5, 9], [8, 20]))]
    frame = spark.createDataFrame([tuple(r.values()) for t in sent for r in t.to_pylist()], blocks.KEYS_SCHEMA)
    got = sorted((r.block, int.from_bytes(r.keys[8 * i:8 * i + 8], "little"),
                  int.from_bytes(r.documents[8 * i:8 * i + 8], "little"))
                 for r in blocks.shared_keys(frame).collect() for i in range(len(r.keys) // 8))
    assert got == [(0, 5, 3), (0, 9, 12), (1, 5, 3), (2, 5, 3), (2, 9, 12)]
