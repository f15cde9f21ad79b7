"""Mixing documents to target shares of sources, languages and topics.

Tokens are first summed per cell (source, language, topic).  Iterative
proportional fitting then scales the cells until the tokens to keep of every
source, every language and every topic match their targets.  A cell cannot give
more than it has, so the others make up for it.  Each document is kept with its
cell's share of tokens to keep as the probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelab.llm.textwords import column_words
from ratelab.session import broadcast_if_small, cut_lineage, stored
from ratelab.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
# Target share of a value: its token share to this power, rescaled.  Below 1,
# small sources, languages and topics gain weight.
FLATTENING = 0.7
KEEP_SHARE = 0.5
ROUNDS_PER_JOB = 3
TOLERANCE = 1e-3
# Fitting ends when this many rounds bring the worst margin less than a hundredth nearer.
PATIENCE = 2 * ROUNDS_PER_JOB
# Up to so many cells are fitted by one task; more are shuffled.
ONE_TASK_CELLS = 200_000
SEED = 20
# Topics are groups of texts with similar words.
TOPICS = 12
TOPIC_FEATURES = 512
TOPIC_ROUNDS = 10


def _features(texts: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Damped counts of each text's words, by the remainder of their hashes."""
    words, ranges = column_words(texts, lower=True)
    text = np.repeat(np.arange(len(texts)), np.diff(ranges))
    place = text * TOPIC_FEATURES + (words % np.uint64(TOPIC_FEATURES)).astype(np.int64)
    return np.log1p(np.bincount(place, minlength=len(texts) * TOPIC_FEATURES)).reshape(-1, TOPIC_FEATURES).astype(np.float32)


def _points(batch: pa.RecordBatch, rarity: np.ndarray) -> np.ndarray:
    """Stored features as vectors of length 1, rare words first."""
    points = np.frombuffer(b"".join(batch["features"].to_pylist()), np.float32).reshape(-1, TOPIC_FEATURES) * rarity
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _totals(features: DataFrame, work: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of the ``size`` numbers that ``work`` gives for a batch."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((work(batch) for batch in batches if batch.num_rows), np.zeros(size))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "value"])

    sums = features.mapInArrow(scan, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def _start(features: DataFrame, rarity: np.ndarray, centres: np.ndarray) -> np.ndarray | None:
    """A random text to start a cluster, likelier far from the others; none if all are near."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if batch.num_rows):
            points = _points(batch, rarity)
            far = 1 - (points @ centres.T).max(axis=1) if len(centres) else np.ones(len(points))
            order = np.log(batch["chance"].to_numpy()) / np.maximum(far, 1e-9)
            best = np.where(far > 1e-5, order, -np.inf).argmax()
            if far[best] > 1e-5:
                yield pa.RecordBatch.from_arrays([pa.array([order[best]]), pa.array([points[best].astype(np.float64).tobytes()])], ["first", "point"])

    chance = (F.pmod(F.xxhash64(F.lit(SEED + len(centres)), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    found = features.select("features", chance.alias("chance")).mapInArrow(scan, "first double, point binary")
    chosen = found.orderBy(F.desc("first"), "point").first()
    return chosen and np.frombuffer(chosen.point)


def _centres(features: DataFrame, topics: int) -> np.ndarray:
    """Weights with which a text's features tell its nearest cluster (spherical k-means over all texts)."""
    def present(batch: pa.RecordBatch) -> np.ndarray:
        found = _points(batch, np.float32(1)) > 0
        return np.append(found.sum(axis=0), len(found))

    *texts, count = _totals(features, present, TOPIC_FEATURES + 1)
    rarity = (np.log((count + 1) / (np.array(texts) + 1)) + 1e-3).astype(np.float32)
    centres = np.zeros((0, TOPIC_FEATURES))
    while len(centres) < topics and (start := _start(features, rarity, centres)) is not None:
        centres = np.vstack([centres, start])
    for _ in range(TOPIC_ROUNDS if len(centres) > 1 else 0):
        def summed(batch: pa.RecordBatch, centres: np.ndarray = centres) -> np.ndarray:
            points = _points(batch, rarity)
            own = (points @ centres.T).argmax(axis=1)
            return ((own == np.arange(len(centres))[:, None]).astype(np.float64) @ points).ravel()

        sums = _totals(features, summed, centres.size).reshape(centres.shape)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        moved = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
        still, centres = np.allclose(moved, centres, atol=1e-6), moved
        if still:
            break
    return centres * rarity if len(centres) else np.zeros((1, TOPIC_FEATURES))


def with_topics(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """``doc_id, text, source, lang`` and ``topic``, the group whose words are most like the text's.

    Groups are clusters of hashed, weighted word counts, fitted on all texts; their
    features are stored once and read in every round.  Texts without words have a
    null topic.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                found = _features(batch["text"])
                some = found.any(axis=1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].filter(pa.array(some)), pa.array([x.tobytes() for x in found[some]], pa.binary())],
                                                 ["doc_id", "features"])

    centres = _centres(stored(docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, features binary"), "features"), topics)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                features = _features(batch["text"])
                topic = (features @ centres.T).argmax(axis=1).astype(str)
                yield batch.append_column("topic", pa.array(topic, pa.string(), mask=~features.any(axis=1)))

    return docs.select("doc_id", "text", "source", "lang").mapInArrow(
        assign, "doc_id long, text string, source string, lang string, topic string")


def _known(column: Column) -> Column:
    """A null value as a value of its own, apart from any text."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def _measured(docs: DataFrame) -> DataFrame:
    docs = docs.select("doc_id", "text", "source", "lang", *(name for name in docs.columns if name == "topic"))
    docs = docs if "topic" in docs.columns else with_topics(docs)
    return docs.select("doc_id", *(_known(F.col(name)).alias(name) for name in MARGINS),
                       F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long").alias("n_tokens"))


def _goals(cells: DataFrame, margin: str, target: DataFrame | None) -> DataFrame:
    """Tokens of each value of a margin, and its share of those to keep as ``weight``."""
    own = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    total = own.agg(F.sum("tokens")).first()[0]
    share = F.col("tokens") / total
    if target is None:
        own = own.withColumn("weight", F.pow(share, F.lit(FLATTENING)))
    else:
        own = own.join(target.groupBy(margin).agg(F.max("share").alias("share")), margin, "left")
        given = own.agg(F.sum("share"), F.sum(F.when(F.col("share").isNull(), share))).first()
        # Values without a target divide what the targets leave.
        rest = max(1 - (given[0] or 0), 0) / given[1] if given[1] else 0
        own = own.select(margin, "tokens", F.coalesce("share", share * rest).alias("weight"))
    norm = own.agg(F.sum("weight")).first()[0]
    return cut_lineage(own.withColumn("weight", F.col("weight") / norm))


def rake(cells: DataFrame, targets: dict[str, DataFrame] | None = None, keep_share: float | None = None) -> DataFrame:
    """``cells`` (margins and ``tokens``) with ``weight``, the tokens to keep, and ``off``.

    ``targets`` may give, per margin, a table of its values and their ``share``;
    by default shares are flattened token shares.  Values without a target share
    what is left.  Without ``keep_share`` the weights sum to all tokens, and a cell
    may weigh more than it has.  With it, no cell does, and together they keep that
    share of all tokens, or less where a given target could not be met otherwise:
    half of the tokens can be German only if twice the German ones are kept.  ``off`` is the largest gap,
    relative to its goal, that fitting left in one of a cell's margins; it is
    above ``TOLERANCE`` only if the targets contradict each other or the cells.
    Cells without tokens are left out.
    """
    cells = cut_lineage(cells.filter("tokens > 0"))
    # A small table of cells goes to one partition, where nothing needs a shuffle.
    together = (lambda df: df.coalesce(1)) if cells.count() <= ONE_TASK_CELLS else (lambda df: df)
    cells = cut_lineage(together(cells))
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.select("*", F.lit(0.0).alias("weight"), F.lit(0.0).alias("off"))
    goals = {margin: _goals(cells, margin, (targets or {}).get(margin)) for margin in MARGINS}
    capped = keep_share is not None
    kept = keep_share * total if capped else total
    for margin in (targets or {}) if capped else ():
        kept = min(kept, goals[margin].filter("weight > 0").agg(F.min(F.col("tokens") / F.col("weight"))).first()[0])
    for margin, goal in goals.items():
        # A value cannot give more tokens than it has.
        reached = F.least("tokens", F.col("weight") * _calibrated(goal, kept / total)) if capped else F.col("weight") * total
        cells = cells.join(goal.select(margin, reached.alias(f"goal_{margin}")), margin)
    fitted = cut_lineage(together(cells.withColumn("weight", F.col("tokens") * (kept / total))))
    gaps: list[float] = []
    while True:
        fitted = together(fitted.drop("off"))
        for _ in range(ROUNDS_PER_JOB):
            for margin in MARGINS:
                now = F.sum("weight").over(Window.partitionBy(margin))
                scaled = F.when(now > 0, F.col("weight") * F.col(f"goal_{margin}") / now).otherwise(0.0)
                fitted = fitted.withColumn("weight", F.least("tokens", scaled) if capped else scaled)
        gap = lambda m: F.abs(F.sum("weight").over(Window.partitionBy(m)) - F.col(f"goal_{m}")) / F.greatest(F.col(f"goal_{m}"), F.lit(1.0))
        fitted = cut_lineage(fitted.withColumn("off", F.greatest(*(gap(m) for m in MARGINS))))
        gaps.append(fitted.agg(F.max("off")).first()[0])
        back = PATIENCE // ROUNDS_PER_JOB
        if gaps[-1] < TOLERANCE or (len(gaps) > back and gaps[-1] > 0.99 * gaps[-1 - back]):
            return fitted.drop(*(f"goal_{m}" for m in MARGINS))


def _calibrated(values: DataFrame, keep_share: float) -> float:
    """The factor for ``weight`` at which the values give ``keep_share`` of all tokens.

    Each gives at most its ``tokens``, so the factor is searched between bounds,
    50 candidates at a time.
    """
    least, total = values.filter("weight > 0").agg(F.min(F.col("weight") / F.col("tokens")), F.sum("tokens")).first()
    if not total:
        return 0.0
    low, high = 0.0, 1.0 / least
    for _ in range(5):
        factors = [low + (high - low) * k / 50 for k in range(51)]
        kept = values.agg(*(F.sum(F.least("tokens", F.col("weight") * f)) for f in factors)).first()
        above = next((k for k, n in enumerate(kept) if n >= keep_share * total), 50)
        low, high = factors[max(above - 1, 0)], factors[above]
    return high


def mix_documents(docs: DataFrame, keep_share: float = KEEP_SHARE, seed: int = SEED,
                  targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Sampling decision for each document.

    ``targets`` may hold, per margin, a table of its values (as in ``docs``) and
    their ``share`` of the kept tokens; see ``rake`` for how they and
    ``keep_share`` go together.  Without a ``topic`` column, topics come from the
    words (``with_topics``).

    Returns ``doc_id``, ``n_tokens``, ``topic``, ``probability``, ``kept`` and
    ``off_target``, how far a margin of its cell stays from its goal, one row per
    input row.
    The decision depends on ``doc_id`` and ``seed`` alone, so repeated rows fare
    alike.  Null values of source, language or topic form their own groups.
    Texts without words weigh nothing and are not kept.
    """
    measured = cut_lineage(_measured(docs))
    marked = {margin: table.select(_known(F.col(margin)).alias(margin), "share") for margin, table in (targets or {}).items()}
    cells = rake(measured.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), marked, keep_share)
    scaled = cells.select(*MARGINS, (F.col("weight") / F.col("tokens")).alias("probability"), F.col("off").alias("off_target"))
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 52)) / float(1 << 52)
    return (measured.join(broadcast_if_small(scaled), list(MARGINS), "left")
            .select("doc_id", "n_tokens", F.expr("nullif(substr(topic, 2), '')").alias("topic"),
                    F.when(F.col("n_tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0).alias("probability"),
                    F.coalesce("off_target", F.lit(0.0)).alias("off_target"))
            .withColumn("kept", chance < F.col("probability")))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling decision for every stored document."""
    return mix_documents(read_table(spark, base_dir, "documents"))
