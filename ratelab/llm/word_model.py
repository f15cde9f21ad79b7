"""How probable texts are under a word model of the training documents.

The model is an interpolated word-pair model with modified Kneser-Ney
discounts: a pair's discounted count, plus what the discounts free times the
chance of the word to follow any other.  Words and pairs are named by 64-bit
hashes and counted in shards.  A shard keeps its counts as sorted hash arrays
in a file that its worker maps into memory, and looks up there what each block
of documents asks for.

Blocks ask twice: for their distinct pairs, then for their distinct words.  The
first to ask for a pair also reports it as a follower of its first word, so the
sizes behind the discounts need no names of words in the pair shards.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.llm import blocks
from ratelab.llm.textwords import column_words, mix
from ratelab.sources.tables import read_table

BLOCK_DOCUMENTS = 4000
# Names of a text's start, which only precedes words, and of its end, a word of its own.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
_PAIRING = np.uint64(0xD1342543DE82EF95)

# A word's record: its count, different words before it, and different words
# after it that follow it once, twice, three, four and more times.
COUNT, BEFORE, AFTER, FIELDS = 0, 1, 2, 7

ASKED = "bucket long, block long, names binary, records binary"
ANSWERED = "bucket long, block long, records binary, totals array<long>"
SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double, perplexity double")


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(numbers, dtype=np.int64).tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 8 * count, codec="zstd", asbytes=True), np.int64)


def _mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in a file without a name, which goes when the array does."""
    with tempfile.TemporaryFile() as file:
        file.write(np.ascontiguousarray(values))
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class HashArrays:
    """Distinct names in order, and the sum of each one's records."""

    def __init__(self, names: np.ndarray, records: np.ndarray):
        order = np.argsort(names, kind="stable")
        names = names[order]
        first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        self.names = _mapped(names[first])
        self.sums = _mapped(np.add.reduceat(records[order], first, axis=0))

    def places(self, names: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.names, names)


class Block:
    """Every word of a block's texts with the one before it, ends of texts included."""

    def __init__(self, table: pa.Table):
        words, ranges = column_words(table["text"], lower=True)
        self.words, self.before = np.insert(words, ranges[1:], END), np.insert(words, ranges[:-1], START)
        self.starts = ranges[:-1] + np.arange(len(ranges) - 1)
        self.lengths = np.diff(ranges) + 1
        self.pairs, self.first, self.pair = np.unique(
            mix(self.before * _PAIRING + self.words), return_index=True, return_inverse=True)
        self.training = np.repeat(~table["held_out"].to_numpy(), self.lengths)
        self.vocabulary, self.word = np.unique(np.append(self.words, START), return_inverse=True)
        self.word, self.start = self.word[:-1], self.word[-1]

    def by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def _in_buckets(names: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of ``names``, and the order in which names are sent and answered."""
    bucket = (names % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return bucket[order], order


def _questions(block: int, names: np.ndarray, records: np.ndarray, buckets: int) -> pa.Table:
    bucket, order = _in_buckets(names, buckets)
    names, records = names[order], records[order]
    found, first = np.unique(bucket, return_index=True)
    parts = list(zip(first.tolist(), [*first[1:].tolist(), len(names)]))
    return pa.table({"bucket": found, "block": np.full(len(found), block),
                     "names": pa.array([names[a:b].tobytes() for a, b in parts], pa.binary()),
                     "records": pa.array([_packed(records[a:b]) for a, b in parts], pa.binary())})


def _received(answers: pa.Table, names: np.ndarray, fields: int, buckets: int) -> np.ndarray:
    """The answers' records in the order of ``names``."""
    bucket, order = _in_buckets(names, buckets)
    sizes = np.unique(bucket, return_counts=True)[1].tolist()
    parts = answers.sort_by("bucket")["records"].to_pylist()
    out = np.empty((len(names), fields), np.int64)
    out[order] = np.concatenate([_unpacked(part, n * fields).reshape(-1, fields) for part, n in zip(parts, sizes)])
    return out


def _shard(table: pa.Table, fields: int) -> tuple[HashArrays, list[np.ndarray]]:
    asked = [np.frombuffer(names, np.uint64) for names in table["names"].to_pylist()]
    records = [_unpacked(part, len(names) * fields).reshape(-1, fields)
               for part, names in zip(table["records"].to_pylist(), asked)]
    return HashArrays(np.concatenate(asked), np.concatenate(records)), asked


def _answers(table: pa.Table, records: list[bytes], totals: list | None = None) -> pa.Table:
    """A shard's answers to each block, and its totals on a row without a block."""
    extra = [] if totals is None else [None]
    return pa.table({
        "bucket": pa.array(table["bucket"].to_pylist() + extra, pa.int64()),
        "block": pa.array(table["block"].to_pylist() + extra, pa.int64()),
        "records": pa.array(records + extra, pa.binary()),
        "totals": pa.array([None] * len(records) + ([totals] if extra else []), pa.list_(pa.int64()))})


def _count_pairs(table: pa.Table) -> pa.Table:
    """Each pair's count in training texts, doubled, and one more for the first block to ask."""
    table = table.sort_by("block")  # the same block is first if the task runs again
    shard, asked = _shard(table, 1)
    reported, records = np.zeros(len(shard.names), bool), []
    for names in asked:
        places = shard.places(names)
        records.append(_packed(2 * shard.sums[places, 0] + ~reported[places]))
        reported[places] = True
    return _answers(table, records)


def _count_words(table: pa.Table) -> pa.Table:
    """Each word's record.  Totals: tokens, words, pairs, then words after exactly one
    to four others, then pairs that occur one to four times."""
    shard, asked = _shard(table, FIELDS)
    sums = np.asarray(shard.sums)
    own = sums[shard.names != START]
    sizes = np.bincount(np.minimum(own[:, BEFORE], 5), minlength=6)[1:5]
    totals = [own[:, COUNT].sum(), (own[:, COUNT] > 0).sum(), own[:, BEFORE].sum(), *sizes, *sums[:, AFTER:AFTER + 4].sum(axis=0)]
    return _answers(table, [_packed(sums[shard.places(names)]) for names in asked], [int(x) for x in totals])


def discounts(sizes: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, given how many things have counts of 1 to 4."""
    n1, n2, n3, n4 = np.maximum(sizes, 1)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .1, .2, .3], [0, .9, 1.8, 2.7])


def pair_chances(count: np.ndarray, first: np.ndarray, second: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Probability of ``second`` after ``first``, given the pairs' counts and the words' records."""
    words, pairs, sizes, pair_sizes = totals[1], max(totals[2], 1), totals[3:7], totals[7:11]
    off = discounts(sizes)
    freed = (off[1] * sizes[0] + off[2] * sizes[1] + off[3] * (words - sizes[0] - sizes[1])) / pairs if words else 1.0
    before = second[:, BEFORE]
    lower = (before - off[np.minimum(before, 3)]) / pairs + freed / (words + 1)
    off = discounts(pair_sizes)
    seen = np.maximum(first[:, COUNT], 1)
    after = first[:, AFTER:]
    freed = (off[1] * after[:, 0] + off[2] * after[:, 1] + off[3] * after[:, 2:].sum(axis=1)) / seen
    return np.where(first[:, COUNT] > 0, (count - off[np.minimum(count, 3)]) / seen + freed * lower, lower)


def _ask_pairs(buckets: int) -> Callable[[pa.Table], pa.Table]:
    def ask(table: pa.Table) -> pa.Table:
        block = Block(table)
        counts = np.bincount(block.pair, weights=block.training, minlength=len(block.pairs))
        return _questions(table["block"][0].as_py(), block.pairs, counts.reshape(-1, 1), buckets)
    return ask


def _ask_words(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        answer = _received(answers, block.pairs, 1, buckets)[:, 0]
        count, report = answer // 2, (answer % 2 == 1) & (answer > 1)
        size, at = len(block.vocabulary), block.first[report]
        records = np.zeros((size, FIELDS))
        records[:, COUNT] = np.bincount(block.word, weights=block.training, minlength=size)
        records[block.start, COUNT] = np.sum(~table["held_out"].to_numpy())
        records[:, BEFORE] = np.bincount(block.word[at], minlength=size)
        first = np.searchsorted(block.vocabulary, block.before[at])
        np.add.at(records, (first, AFTER + np.minimum(count[report], 5) - 1), 1)
        return _questions(table["block"][0].as_py(), block.vocabulary, records, buckets)
    return ask


def _score(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        for_words = pa.compute.is_valid(answers["totals"])
        words, pairs = answers.filter(for_words), answers.filter(pa.compute.invert(for_words))
        totals = np.array(words["totals"][0].as_py())
        records = _received(words, block.vocabulary, FIELDS, buckets)
        count = _received(pairs, block.pairs, 1, buckets)[:, 0] // 2
        first = np.searchsorted(block.vocabulary, block.before[block.first])
        chance = np.log10(pair_chances(count, records[first], records[block.word[block.first]], totals))
        seen = records[:, COUNT]
        alone = np.log10((seen + 0.5) / (totals[0] + 0.5 * (totals[1] + 1)))
        total = block.by_text(chance[block.pair])
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": block.lengths,
            "n_known": block.by_text((seen > 0).astype(np.int64)[block.word]),
            "train_tokens": np.full(table.num_rows, totals[0]),
            "base_score": block.by_text(alone[block.word]), "score": total, "perplexity": 10 ** (-total / block.lengths)})
    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of each text under a model of the texts that are not ``held_out``.

    Words are runs of other characters than blanks, with A-Z in lower case; the end
    of a text counts as a word.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that occur in training texts), ``train_tokens`` (all of
    those), ``base_score`` under smoothed counts of single words, ``score`` under the
    word-pair model, and ``perplexity`` a token.

    One row per input row, repeated ones included.  A null or empty text is an end
    alone, and a null ``held_out`` counts as false.  Without training texts every
    probability is 1.  Other columns are ignored.
    """
    texts, count = blocks.in_blocks(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")),
                                    "held_out", block_documents=BLOCK_DOCUMENTS)
    pairs = blocks.per_block(texts, _ask_pairs(count), ASKED).groupBy("bucket").applyInArrow(_count_pairs, ANSWERED)
    words = (blocks.per_block_with(texts, pairs, _ask_words(count), ASKED)
             .groupBy("bucket").applyInArrow(_count_words, ANSWERED))
    # One row of sums over the shards goes to every block.
    totals = words.where("block is null").agg(F.array(*(F.sum(F.col("totals")[k]) for k in range(11))).alias("totals"))
    for_words = words.where("block is not null").drop("totals").join(F.broadcast(totals))
    return blocks.per_block_with(texts, pairs.unionByName(for_words), _score(count), SCORED)


def word_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all stored documents; a hash holds a fifth of them out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read_table(spark, base_dir, "documents"), held_out)
