"""Quality classifier: how surprising a text is to a model of trusted text.

The model is an interpolated n-gram model of letters (bytes) in words with
modified Kneser-Ney discounts, of orders 5, 4 and 3 over the uniform
distribution.  It is trained on documents labelled good.  A document is kept
if its perplexity is at most a high quantile among trusted documents of its
language that were held out of training.  The same holds for the perplexity of
its most surprising words alone, as a few bad words hardly move a whole text.

All n-grams with the same two letters before the last one lie in one shard,
which holds every count that their probabilities need.  Blocks of documents
send their distinct n-grams, with trusted counts, to the shards and get the
probabilities back; what they exchange grows with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.llm import blocks
from ratelab.llm.textwords import text_slices, word_names, word_spans
from ratelab.session import cut_lineage
from ratelab.sources.tables import read_table

ORDER = 5
BLOCK_DOCUMENTS = 4000
# One in so many trusted documents sets the thresholds instead of the model.
HOLDOUT = 5
QUANTILE = 0.998
# Thresholds lie this much above the quantile, as few documents may be held out.
SLACK = 1.1
# Share of a text's words, the most surprising ones, that are also judged alone.
STRANGE_PERCENT = 2
_SHARED_BITS = np.uint64(0xFFFF00)


class Words:
    """The distinct words of a block and where its texts use them."""

    def __init__(self, texts: pa.ChunkedArray):
        names, bodies, counts = [], [], []
        for _, _, data, bounds in text_slices(texts):
            starts, ends, ranges = word_spans(data, bounds)
            own = word_names(data, starts, ends)
            found, first = np.unique(own, return_index=True)
            names.append(own)
            counts.append(np.diff(ranges))
            bodies.append((found, starts[first], ends[first], data))
        every = np.concatenate(names) if names else np.zeros(0, np.uint64)
        self.names, self.used = np.unique(every, return_inverse=True)
        self.ranges = np.r_[0, np.cumsum(np.concatenate(counts))] if counts else np.zeros(1, np.int64)
        done = np.zeros(len(self.names), dtype=bool)
        grams, owner = [], []
        for found, starts, ends, data in bodies:
            place = np.searchsorted(self.names, found)
            new = ~done[place]
            done[place] = True
            place, starts, length = place[new], starts[new], (ends - starts)[new]
            if not len(place):
                continue
            # Each word stands after ORDER - 1 blanks and before one.
            room = length + ORDER
            begin = np.r_[0, np.cumsum(room)]
            padded = np.full(begin[-1], 32, dtype=np.uint64)
            inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            padded[np.repeat(begin[:-1] + ORDER - 1, length) + inside] = data[np.repeat(starts, length) + inside]
            codes = np.zeros(len(padded) - ORDER + 1, dtype=np.uint64)
            for k in range(ORDER):
                codes = (codes << np.uint64(8)) | padded[k:len(padded) - ORDER + 1 + k]
            at = np.arange((length + 1).sum()) - np.repeat(np.cumsum(length + 1) - length - 1, length + 1)
            grams.append(codes[np.repeat(begin[:-1], length + 1) + at])
            owner.append(np.repeat(place, length + 1))
        self.grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        self.owner = np.concatenate(owner) if owner else np.zeros(0, np.int64)


def _by_shard(grams: np.ndarray) -> np.ndarray:
    """Distinct n-grams in the order in which shards send answers."""
    found = np.unique(grams)
    return found[np.argsort(found & _SHARED_BITS, kind="stable")]


def _send(table: pa.Table, labels: pa.Table) -> pa.Table:
    if not table.num_rows:  # labels of documents that are not there
        return blocks.to_buckets(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), 1)
    words = Words(table["text"])
    trusted = pa.compute.is_in(table["doc_id"], value_set=labels["doc_id"].combine_chunks()).to_numpy()
    trained = trusted & (table["holdout"].to_numpy() != 0)
    uses = np.bincount(words.used[np.repeat(trained, np.diff(words.ranges))], minlength=len(words.names))
    found, place = np.unique(words.grams, return_inverse=True)
    counts = np.bincount(place, weights=uses[words.owner], minlength=len(found)).astype(np.int64)
    order = np.argsort(found & _SHARED_BITS, kind="stable")
    found, counts = found[order], counts[order]
    shard, first = np.unique(found & _SHARED_BITS, return_index=True)
    cuts = [*first.tolist(), len(found)]
    return pa.table({
        "bucket": pa.array(shard.astype(np.int64)), "block": pa.array([table["block"][0].as_py()] * len(shard), pa.int64()),
        "keys": pa.array([found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        "documents": pa.array([counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _discounted(grams: np.ndarray, counts: np.ndarray, asked: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Interpolated probability of ``asked`` n-grams given those of one order less."""
    if not len(grams):
        return lower
    n1, n2, n3, n4 = (max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    discount = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .1, .2, .3], [0, .9, 1.8, 2.7])
    off = discount[np.minimum(counts, 3)]
    contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
    total, freed = np.add.reduceat(counts, first), np.add.reduceat(off, first)
    context = asked >> np.uint64(8)
    at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
    known = contexts[at] == context
    place = np.minimum(np.searchsorted(grams, asked), len(grams) - 1)
    own = np.where(grams[place] == asked, counts[place] - off[place], 0.0)
    return np.where(known, (own + freed[at] * lower) / total[at], lower)


def gram_probabilities(grams: np.ndarray, counts: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Kneser-Ney probabilities of n-grams that share the letters before the last.

    ``grams`` are sorted and distinct with positive ``counts``.
    """
    levels = [(grams, counts)]
    for order in range(ORDER - 1, 2, -1):
        # Lower orders count in how many different contexts an n-gram continues.
        found, types = np.unique(levels[-1][0] & np.uint64((1 << 8 * order) - 1), return_counts=True)
        levels.append((found, types))
    chance = np.full(len(asked), 1 / 256)
    for order, (found, number) in zip(range(3, ORDER + 1), reversed(levels)):
        chance = _discounted(found, number, asked & np.uint64((1 << 8 * order) - 1), chance)
    return chance


def _answer(table: pa.Table) -> pa.Table:
    blobs = table["keys"].to_pylist()
    keys = np.frombuffer(b"".join(blobs), np.uint64)
    counts = np.frombuffer(b"".join(table["documents"].to_pylist()), np.int64)
    asked, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, weights=counts).astype(np.int64)
    chance = gram_probabilities(asked[total > 0], total[total > 0], asked)
    scores = np.log(chance).astype(np.float32)[place]
    cuts = np.r_[0, np.cumsum([len(x) // 8 for x in blobs])].tolist()
    return pa.table({"bucket": table["bucket"], "block": table["block"],
                     "scores": pa.array([scores[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _strangest(words: Words, score: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Perplexity of the most surprising words of each text."""
    count = np.diff(words.ranges)
    text = np.repeat(np.arange(len(count)), count)
    order = np.lexsort(((score / np.maximum(letters, 1))[words.used], text))
    place = np.arange(len(text)) - np.repeat(words.ranges[:-1], count)
    top = words.used[order[place < np.repeat(-(-STRANGE_PERCENT * count // 100), count)]]
    owner = np.repeat(np.arange(len(count)), -(-STRANGE_PERCENT * count // 100))
    total = np.bincount(owner, weights=score[top], minlength=len(count))
    return np.exp(-total / np.maximum(np.bincount(owner, weights=letters[top], minlength=len(count)), 1))


def _score(table: pa.Table, answers: pa.Table) -> pa.Table:
    words = Words(table["text"])
    grams = _by_shard(words.grams)
    scores = np.frombuffer(b"".join(answers.sort_by("bucket")["scores"].to_pylist()), np.float32)
    order = np.argsort(grams)
    each = scores[order][np.searchsorted(grams[order], words.grams)] if len(grams) else np.zeros(0)
    score = np.bincount(words.owner, weights=each, minlength=len(words.names))
    letters = np.bincount(words.owner, minlength=len(words.names))
    total = np.r_[0, np.cumsum(score[words.used])][words.ranges]
    length = np.r_[0, np.cumsum(letters[words.used])][words.ranges]
    length = np.diff(length)
    mean = np.exp(-np.diff(total) / np.maximum(length, 1))
    return pa.table({"doc_id": table["doc_id"], "lang": table["lang"], "holdout": table["holdout"],
                     "perplexity": pa.array(mean, pa.float64(), mask=length == 0),
                     "strangest": pa.array(_strangest(words, score, letters), pa.float64(), mask=length == 0)})


def score_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``holdout``, ``perplexity`` and ``strangest``, that of the
    most surprising words, of each document under a model of the documents in
    ``trusted`` (``doc_id``), the held-out ones aside."""
    held = F.pmod(F.xxhash64(F.lit(6), F.col("doc_id")), F.lit(HOLDOUT)).alias("holdout")
    texts, count = blocks.in_blocks(docs.select("doc_id", "text", "lang", held), "lang", "holdout",
                                    block_documents=BLOCK_DOCUMENTS)
    labels = trusted.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(count)).alias("block"))
    sent = blocks.per_block_with(texts, labels, _send, blocks.KEYS_SCHEMA)
    answers = sent.groupBy("bucket").applyInArrow(_answer, "bucket long, block long, scores binary")
    return blocks.per_block_with(texts, answers, _score,
                                 "doc_id long, lang string, holdout long, perplexity double, strangest double")


def classify(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Perplexity and verdict of each document.

    Trusted documents are those with ``quality`` 1 and ``toxic`` 0 in ``labels``.
    Returns ``doc_id``, ``lang``, ``perplexity``, ``threshold`` of its language and
    ``kept``, one row per input row.  A text below the threshold is still not kept
    if its most surprising words are above theirs.  Texts without words have no perplexity and
    are not kept.  A language without trusted documents (null is one, too) uses
    the threshold of all.  Other columns are ignored.
    """
    trusted = labels.filter("quality = 1 and toxic = 0").select("doc_id").distinct()
    scored = cut_lineage(score_documents(docs, trusted))
    held = scored.filter("holdout = 0").join(trusted, "doc_id", "left_semi")
    cuts = lambda group: [
        (SLACK * F.percentile_approx(name, F.lit(quantile), F.lit(10_000))).alias(f"{group}_{name}")
        for name in ("perplexity", "strangest")]
    own = F.broadcast(held.groupBy(F.col("lang").alias("of")).agg(*cuts("own")))
    every = F.broadcast(held.agg(*cuts("every")))
    below = lambda name: F.col(name) <= F.coalesce(f"own_{name}", f"every_{name}", F.lit(float("inf")))
    return (scored.join(own, F.col("lang").eqNullSafe(F.col("of")), "left").join(every)
            .withColumn("threshold", F.coalesce("own_perplexity", "every_perplexity"))
            .withColumn("kept", F.coalesce(below("perplexity") & below("strangest"), F.lit(False)))
            .select("doc_id", "lang", "perplexity", "threshold", "kept"))


def perplexity_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity and verdict of every stored document."""
    return classify(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
