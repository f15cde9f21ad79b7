"""Encoding against all segmentations and the model's own decoder."""

import os
import random
import tracemalloc

import numpy as np
import pytest

from ratelab.llm.pieces import (BYTE_SCORE, MARK, decode_documents, default_model_file, encode_documents,
                                encode_long_word, encode_words, load_vocabulary)
from tests.llm.documents import SCHEMA, prose, sample

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def best_score(word, scores):
    """Plain dynamic programme over all pieces, without shared prefixes."""
    best = [0.0] + [-1e300] * len(word)
    for end in range(1, len(word) + 1):
        for begin in range(max(0, end - 20), end):
            piece = word[begin:end]
            score = scores.get(piece, len(piece.encode()) * BYTE_SCORE if end - begin == 1 else None)
            if score is not None:
                best[end] = max(best[end], best[begin] + score)
    return best[-1]


def pieces_of(node, prefix=""):
    for letter, rest in node.items():
        if letter == "":
            yield prefix, rest
        else:
            yield from pieces_of(rest, prefix + letter)


def test_paths_are_best():
    vocabulary = load_vocabulary(default_model_file())
    known = dict(pieces_of(vocabulary.trie))
    scores = {piece: score for piece, (_, score) in known.items()}
    by_id = {k: score for k, score in known.values()}
    rng = random.Random(2)
    words = [MARK + "".join(rng.choice("thanerioñ梦\n.") for _ in range(rng.randrange(0, 14))) for _ in range(400)]
    for word, packed in encode_words(words, vocabulary).items():
        got = sum(by_id.get(k, BYTE_SCORE) for k in np.frombuffer(packed, np.int32).tolist())
        assert abs(got - best_score(word, scores)) < 1e-6, word


def test_round_trip_of_odd_texts(spark):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    rng = random.Random(5)
    texts = [r[1] for r in sample(12)] + [" two  spaces ", "▁ mark", "\u0000 � 🙂🙂 \r\n", prose(rng, 300)]
    rows = [(k, t, "en", "s", 1) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in encode_documents(spark.createDataFrame(rows, SCHEMA), default_model_file()).collect()}
    for k, text in enumerate(texts):
        if text is None:
            assert got[k].token_ids is None and got[k].n_tokens is None
        else:
            assert got[k].round_trip and got[k].n_tokens == len(got[k].token_ids)
            assert model.decode(list(got[k].token_ids)) == text
    assert encode_documents(spark.createDataFrame([], SCHEMA), default_model_file()).count() == 0


def test_long_words_in_little_memory():
    vocabulary, rng = load_vocabulary(default_model_file()), random.Random(7)
    words = [MARK + "".join(rng.choice("thanerioñ梦\n.") for _ in range(n)) for n in (1, 30, 3000)] + [MARK + "a" * 2500, MARK]
    assert {word: encode_long_word(word, vocabulary) for word in words} == encode_words(words, vocabulary)
    long = MARK + "".join(rng.choice("thanerio") for _ in range(200_000))
    tracemalloc.start()
    encode_long_word(long, vocabulary)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(long)


def test_stored_ids_give_the_texts_back(spark):
    texts = [r[1] for r in sample(15)] + ["x" * 12_000 + " y", " ", None]
    rows = [(k, t, "en", "s", 1) for k, t in enumerate(texts)]
    rows += rows[:3]
    encoded = encode_documents(spark.createDataFrame(rows, SCHEMA), default_model_file()).selectExpr("*", "'clash' as text")
    got = decode_documents(encoded, default_model_file()).collect()
    assert sorted(map(tuple, got), key=str) == sorted([r[:2] for r in rows], key=str)
    odd = spark.createDataFrame([(1, [-5, 10**9]), (2, []), (3, [None])], "doc_id long, token_ids array<int>")
    assert {r.text for r in decode_documents(odd, default_model_file()).collect()} == {""}
