"""Removal of passages that an earlier document already holds.

Texts are named by recompression.  Runs of one word, then adjacent pairs of
symbols, are replaced by new symbols, round after round.  Whether a pair is
joined depends on the two names alone, so equal passages get equal symbols
except at their rims, in whatever document they stand.  Names are hashes,
which makes them global without a dictionary.

For each window of words, the highest symbols that the window alone determines
must all occur in other documents if the window does.  Blocks of documents
compare those few symbols first; only windows that pass are compared word by
word, as hashes of the whole window.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratelab.llm import blocks
from ratelab.llm.textwords import U64, column_words, mix, sequence_names, text_slices, word_spans
from ratelab.sources.tables import read_table

WINDOW = 13
ROUNDS = 3
_FAR = np.int64(1) << np.int64(60)
_RUN = U64(0xD6E8FEB86659FD93)
_PAIR = U64(0xA0761D6478BD642F)

Symbols = tuple[np.ndarray, np.ndarray, np.ndarray]


def recompress(words: np.ndarray, ranges: np.ndarray, rounds: int = ROUNDS) -> list[Symbols]:
    """Symbols made in each round, from single words up.

    A symbol is (name, begin, end): any text holding the words begin..end-1
    makes that symbol at that place.
    """
    count = len(words)
    place = np.arange(count)
    levels = [(words, place, place + 1)]
    if not count:
        return levels
    text = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (text[1:] != text[:-1])])
    after = np.r_[first[1:], count]
    length = after - first
    name = np.where(length > 1, mix(words[first] * _RUN + length.astype(np.uint64)), words[first])
    text = text[first]
    same = np.r_[False, text[1:] == text[:-1], False]
    begin = np.where(same[:-1], first - 1, -_FAR)
    end = np.where(same[1:], after + 1, _FAR)
    for step in range(rounds):
        right = (mix(name + U64(step + 1)) & U64(1)).astype(bool)
        joined = np.flatnonzero(~right[:-1] & right[1:] & same[1:-1])
        # A symbol left alone also depends on the neighbour it might have joined.
        near_begin = np.where(right, np.where(same[:-1], np.r_[-_FAR, begin[:-1]], -_FAR), begin)
        near_end = np.where(right, end, np.where(same[1:], np.r_[end[1:], _FAR], _FAR))
        near_begin = np.minimum(near_begin, begin)
        near_end = np.maximum(near_end, end)
        near_begin[joined] = np.minimum(begin[joined], begin[joined + 1])
        near_end[joined] = np.maximum(end[joined], end[joined + 1])
        name = name.copy()
        name[joined] = mix(mix(name[joined]) * _PAIR + name[joined + 1])
        levels.append((name[joined], near_begin[joined], near_end[joined]))
        keep = np.ones(len(name), dtype=bool)
        keep[joined + 1] = False
        name, begin, end, text = name[keep], near_begin[keep], near_end[keep], text[keep]
        same = np.r_[False, text[1:] == text[:-1], False]
    return levels


def _windows_of(symbols: Symbols, window: int) -> Symbols:
    """Symbols that some window determines, with the first and last such window."""
    name, begin, end = symbols
    fits = (end - begin <= window) & (begin >= 0)
    return name[fits], np.maximum(end[fits] - window, 0), begin[fits]


def _spread(low: np.ndarray, high: np.ndarray, count: int) -> np.ndarray:
    """How many of the ranges low..high hold each position."""
    steps = np.bincount(low, minlength=count + 1)[:count + 1] - np.bincount(high + 1, minlength=count + 1)[:count + 1]
    return np.cumsum(steps)[:count]


def _valid_windows(ranges: np.ndarray, window: int) -> np.ndarray:
    """Word positions at which a whole window of one text starts."""
    valid = np.ones(int(ranges[-1]), dtype=bool)
    for back in range(1, window):
        at = ranges[1:] - back
        valid[at[at >= ranges[:-1]]] = False
    return valid


def deciding_symbols(words: np.ndarray, ranges: np.ndarray, window: int = WINDOW) -> tuple[list[Symbols], np.ndarray]:
    """Per level from the highest, the symbols that decide some window.

    A window is decided by all symbols of the highest level that has any
    which the window determines.  Also returns each window's level.
    """
    open_windows = _valid_windows(ranges, window)
    level_of = np.full(len(words), -1, dtype=np.int8)
    chosen = []
    for level, symbols in enumerate(reversed(recompress(words, ranges))):
        name, low, high = _windows_of(symbols, window)
        before = np.r_[0, np.cumsum(open_windows)]
        used = before[high + 1] > before[low]
        name, low, high = name[used], low[used], high[used]
        reached = open_windows & (_spread(low, high, len(words)) > 0)
        level_of[reached] = level
        open_windows &= ~reached
        chosen.append((name, low, high))
    return chosen, level_of


def _send_symbols(table: pa.Table, window: int, buckets: int) -> pa.Table:
    words, ranges = column_words(table["text"])
    chosen, _ = deciding_symbols(words, ranges, window)
    names = np.unique(np.concatenate([name for name, _, _ in chosen]))
    return blocks.to_buckets(table["block"][0].as_py(), names, None, buckets)


def _owners(table: pa.Table, ranges: np.ndarray) -> np.ndarray:
    ids = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    return np.repeat(ids, np.diff(ranges))


def _send_windows(table: pa.Table, answers: pa.Table, window: int, buckets: int) -> pa.Table:
    if not table.num_rows:
        return blocks.to_buckets(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), buckets)
    words, ranges = column_words(table["text"])
    owner = _owners(table, ranges)
    chosen, level_of = deciding_symbols(words, ranges, window)
    shared, _ = blocks.received(answers)
    candidate = np.zeros(len(words), dtype=bool)
    for level, (name, low, high) in enumerate(chosen):
        alone = ~blocks.is_in(name, shared)
        candidate |= (level_of == level) & (_spread(low[alone], high[alone], len(words)) == 0)
    names = sequence_names(words, window)
    at = np.flatnonzero(candidate[:len(names)])
    names, owner = names[at], owner[at]
    order = np.lexsort((owner, names))
    names, owner = names[order], owner[order]
    first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]]) if len(names) else np.zeros(0, np.int64)
    return blocks.to_buckets(table["block"][0].as_py(), names[first], owner[first], buckets)


RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _remove(table: pa.Table, answers: pa.Table, window: int, with_text: bool) -> pa.Table:
    """Drop every word that a window held by a smaller document covers."""
    words, ranges = column_words(table["text"])
    owner = _owners(table, ranges)
    names = sequence_names(words, window)
    valid = _valid_windows(ranges, window)[:len(names)]
    earliest = np.full(len(names), np.iinfo(np.int64).max)
    keys, documents = blocks.received(answers)
    known = blocks.is_in(names, keys)
    if known.any():
        earliest[known] = documents[np.searchsorted(keys, names[known])]
    at = np.flatnonzero(valid)
    at = at[np.argsort(names[at], kind="stable")]
    if len(at):
        first = np.flatnonzero(np.r_[True, names[at][1:] != names[at][:-1]])
        local = np.minimum.reduceat(owner[at], first)
        earliest[at] = np.minimum(earliest[at], np.repeat(local, np.diff(np.r_[first, len(at)])))
    hit = np.flatnonzero(valid & (earliest < owner[:len(names)]))
    removed = _spread(hit, hit + window - 1, len(words)) > 0
    counts = np.diff(ranges)
    dropped = np.diff(np.r_[0, np.cumsum(removed)][ranges])
    digests, kept_texts = [], []
    for low, _, data, bounds in text_slices(table["text"]):
        starts, ends, own = word_spans(data, bounds)
        body = data.tobytes()
        for k in range(len(bounds) - 1):
            gone = removed[ranges[low + k]:ranges[low + k + 1]]
            spans = zip(starts[own[k]:own[k + 1]][~gone].tolist(), ends[own[k]:own[k + 1]][~gone].tolist())
            kept = b" ".join([body[a:b] for a, b in spans])
            digests.append(hashlib.sha256(kept).hexdigest())
            kept_texts.append(kept.decode() if with_text else None)
    return pa.table({
        "doc_id": table["doc_id"], "n_words": pa.array(counts, pa.int64()),
        "n_removed": pa.array(dropped, pa.int64()), "kept_sha256": pa.array(digests, pa.string()),
        "kept_text": pa.array(kept_texts, pa.string()),
    })


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also occur,
    in that order, in a document with a smaller ``doc_id``.

    Windows are judged on the input texts.  Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the kept words joined by one space) and,
    if asked for, ``kept_text``.  Null and empty texts have no words.  A text
    shorter than the window is kept whole.  Rows that share a ``doc_id`` never
    remove words from each other; a null ``doc_id`` counts as the smallest.
    Other columns are ignored.
    """
    texts, count = blocks.in_blocks(docs)
    symbols = blocks.per_block(texts, lambda t: _send_symbols(t, window, count), blocks.KEYS_SCHEMA)
    windows = blocks.per_block_with(
        texts, blocks.shared_keys(symbols),
        lambda t, a: _send_windows(t, a, window, count), blocks.KEYS_SCHEMA)
    return blocks.per_block_with(
        texts, blocks.shared_keys(windows), lambda t, a: _remove(t, a, window, with_text), RESULT_SCHEMA)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words left in each stored document after repeated passages are removed."""
    docs = read_table(spark, base_dir, "documents")
    return remove_repeated_passages(docs, with_text=False).drop("kept_text")
