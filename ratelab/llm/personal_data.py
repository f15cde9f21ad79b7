"""Personal data in texts: fixed patterns, then a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Written
forms that the patterns miss are labelled by a conditional random field over
the tokens that hold a digit or an "@" (all other tokens are fixed to "none").
Its factors link each token to its shape, to the next token, and to the last
token with the same letters and digits anywhere before it in the document, so
that repeated mentions get one label.  Tokens inside pattern matches are
observed; loopy message passing infers the rest.

The factors are trained piecewise: each is the table of relative frequencies
of its labels over all documents, with the pattern matches as labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.llm.spans import Span, digest, joined
from ratelab.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Symbols that tell token shapes apart.
SHAPE_SYMBOLS = "@.-+:/"
# A label is reported when the field gives it at least this probability.
MIN_PROBABILITY = 0.95
MESSAGE_ROUNDS = 10

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
_DIGITS = re.compile(r"[0-9]+")
_LETTERS = re.compile(r"[A-Za-z]")
_NOT_ALNUM = re.compile(r"[^0-9a-z]+")


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        value = int(d) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Goes from "@" to "@", which keeps long words linear.
    done = 0
    while (at := text.find("@", done)) >= 0:
        before = text[done:at]
        start = at - len(before) + len(before.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, by kind as in ``KINDS``, then start."""
    found: list[Span] = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def _shape(token: str) -> str:
    """One of about 20,000 shapes: digits and runs of them, up to a limit, letters and symbols."""
    runs = [len(run) for run in _DIGITS.findall(token)]
    letters = "a" if _LETTERS.search(token) else "" if token.isascii() else "u"
    return f"{min(sum(runs), 20)} {min(len(runs), 5)} {letters}" + "".join(x for x in SHAPE_SYMBOLS if x in token)


def _tokens(text: str, spans: list[Span]) -> list[tuple[int, int, int]]:
    """(start, end, label) of the tokens with a digit or "@"; label 0 is none."""
    cover = sorted((a, b, KINDS.index(kind) + 1) for kind, a, b in spans)
    out, k = [], 0
    for m in _TOKEN.finditer(text):
        while k < len(cover) and cover[k][1] <= m.start():
            k += 1
        near = next((c for c in cover[k:k + 4] if c[0] < m.end() and c[1] > m.start()), None)
        out.append((m.start(), m.end(), near[2] if near else 0))
    return out


class Graph:
    """Tokens of many texts with their links, as arrays."""

    def __init__(self, texts: list[str], spans: list[list[Span]]):
        self.texts, self.tokens, self.shapes = [], [], []
        chain, skip = [], []
        for k, (text, found) in enumerate(zip(texts, spans)):
            last: dict[str, int] = {}
            previous_end = None
            for start, end, label in _tokens(text, found):
                node = len(self.tokens)
                token = text[start:end]
                if previous_end is not None and not text[previous_end:start].strip(" \t\n\v\f\r"):
                    chain.append((node - 1, node))
                key = _NOT_ALNUM.sub("", token.lower())
                if len(key) > 3:
                    if key in last:
                        skip.append((last[key], node))
                    last[key] = node
                self.texts.append(k)
                self.tokens.append((start, end, label))
                self.shapes.append(_shape(token))
                previous_end = end
        self.labels = np.array([t[2] for t in self.tokens], dtype=np.int64)
        self.chain = np.array(chain, dtype=np.int64).reshape(-1, 2)
        self.skip = np.array(skip, dtype=np.int64).reshape(-1, 2)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label counts of every factor: shape, next token, repeated token."""
    counts: Counter = Counter()
    for batch in batches:
        texts = [x for x in batch.column("text").to_pylist() if x]
        graph = Graph(texts, [pattern_spans(x) for x in texts])
        counts.update(("shape " + s, int(y), 0) for s, y in zip(graph.shapes, graph.labels))
        for name, links in (("chain", graph.chain), ("skip", graph.skip)):
            counts.update((name, int(a), int(b)) for a, b in graph.labels[links])
        if len(counts) > 100_000:
            yield _count_rows(counts)
            counts.clear()
    yield _count_rows(counts)


def _count_rows(counts: Counter) -> pa.RecordBatch:
    names, first, second = zip(*counts) if counts else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array(first, pa.int32()), pa.array(second, pa.int32()),
         pa.array(list(counts.values()), pa.int64())], ["factor", "y", "z", "n"])


def train(docs: DataFrame) -> dict[str, np.ndarray]:
    """Log factors from label counts over all documents, one for each possible shape."""
    counts = docs.select("text").mapInArrow(_count, "factor string, y int, z int, n long")
    tables = (counts.groupBy("factor", "y", "z").agg(F.sum("n").alias("n"))
              .groupBy("factor").agg(F.collect_list(F.struct("y", "z", "n")).alias("cells"))
              .collect())
    labels = len(KINDS) + 1
    size = {row.factor: np.zeros((labels, labels)) for row in tables}
    for row in tables:
        for y, z, n in row.cells:
            size[row.factor][y, z] = n
    shapes = {name: table[:, 0] for name, table in size.items() if name.startswith("shape ")}
    share = sum(shapes.values(), np.full(labels, 1.0))
    share = share / share.sum()
    model = {name: np.log((n + share) / (n.sum() + 1)) for name, n in shapes.items()}
    model["unknown"] = np.log(share)
    for name in ("chain", "skip"):
        pairs = size.get(name, np.zeros((labels, labels)))
        pairs = pairs + pairs.T if name == "skip" else pairs
        prior = np.outer(share, share)
        model[name] = np.log((pairs + 10 * prior) / (pairs.sum() + 10) / prior)
    return model


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def label_probabilities(graph: Graph, model: dict[str, np.ndarray]) -> np.ndarray:
    """Label probabilities of each token after loopy message passing."""
    labels = len(KINDS) + 1
    own = np.array([model.get("shape " + s, model["unknown"]) for s in graph.shapes]).reshape(-1, labels)
    seen = graph.labels > 0
    own[seen] = -50.0
    own[seen, graph.labels[seen]] = 0.0
    source = np.concatenate([graph.chain[:, 0], graph.chain[:, 1], graph.skip[:, 0], graph.skip[:, 1]])
    target = np.concatenate([graph.chain[:, 1], graph.chain[:, 0], graph.skip[:, 1], graph.skip[:, 0]])
    c, s = len(graph.chain), len(graph.skip)
    factor = np.concatenate([np.broadcast_to(table, (n, labels, labels)) for table, n in (
        (model["chain"], c), (model["chain"].T, c), (model["skip"], s), (model["skip"], s))])
    back = np.concatenate([np.arange(c) + c, np.arange(c), 2 * c + s + np.arange(s), 2 * c + np.arange(s)])
    messages = np.zeros((len(source), labels))
    belief = own
    for _ in range(MESSAGE_ROUNDS if len(source) else 0):
        out = _log_sum((belief[source] - messages[back])[:, :, None] + factor, axis=1)
        out -= _log_sum(out, axis=1)[:, None]
        messages = 0.5 * messages + 0.5 * out
        belief = own.copy()
        np.add.at(belief, target, messages)
    return np.exp(belief - _log_sum(belief, axis=1)[:, None]) if len(belief) else belief


def _added(graph: Graph, model: dict[str, np.ndarray], count: int) -> list[list[Span]]:
    """Spans of tokens outside the patterns that the field labels."""
    added: list[list[Span]] = [[] for _ in range(count)]
    if not graph.tokens or graph.labels.all():
        return added
    chance = label_probabilities(graph, model)
    best = chance.argmax(axis=1)
    linked = set(graph.chain[:, 1].tolist())
    last = -2
    for node in np.flatnonzero((graph.labels == 0) & (best > 0) & (chance.max(axis=1) >= MIN_PROBABILITY)).tolist():
        start, end, _ = graph.tokens[node]
        spans, kind = added[graph.texts[node]], KINDS[best[node] - 1]
        if last == node - 1 and node in linked and spans and spans[-1][0] == kind:
            spans[-1] = (kind, spans[-1][1], end)
        else:
            spans.append((kind, start, end))
        last = node
    return added


RESULT_SCHEMA = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                 "base_sha256 string, spans string, n_added long")


def _finder(model: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                texts = [x or "" for x in batch.column("text").to_pylist()]
                base = [pattern_spans(x) for x in texts]
                added = _added(Graph(texts, base), model, len(texts))
                order = {kind: k for k, kind in enumerate(KINDS)}
                every = [sorted(a + b, key=lambda s: (order[s[0]], s[1])) for a, b in zip(base, added)]
                counts = [Counter(kind for kind, _, _ in spans) for spans in base]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"),
                     *(pa.array([n[kind] for n in counts], pa.int64()) for kind in KINDS),
                     pa.array([digest(x) for x in base], pa.string()),
                     pa.array([joined(x) for x in every], pa.string()),
                     pa.array([len(x) for x in added], pa.int64())],
                    ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_added"])
    return find


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each document.

    Returns ``doc_id``, the number of pattern matches per kind, ``base_sha256``
    over the pattern matches, ``spans`` with all findings and ``n_added``, the
    number that only the random field found.  A null or empty text has none.
    Each input row gives one row; columns besides ``doc_id`` and ``text`` are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(_finder(train(docs)), RESULT_SCHEMA)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every stored document."""
    return find_personal_data(read_table(spark, base_dir, "documents"))
