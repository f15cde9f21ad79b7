"""Groups of documents whose word shingles overlap, by an exact Jaccard join.

Two documents can only reach the similarity if they share one of their first
shingles under any fixed order of all shingles.  Several orders are used; a
pair must pass all of them before its sets are compared.  The orders are
random except that frequent shingles come last, so a passage that many texts
hold does not bring them together.

Equal sets count as one text from the start.  Each remaining text first goes to
the hub of the rarest shingle group it belongs to, and is compared within that
cluster; then only pairs from different groups found so far are left to check.
No step lists all pairs of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelab.llm import blocks
from ratelab.llm.textwords import U64, column_words, mix, sequence_names
from ratelab.session import broadcast_if_small, cut_lineage, stored
from ratelab.sources.tables import read_table

SHINGLE = 4
PERCENT = 85
ORDERS = 3
# Shingles that come last in every order: the most frequent, this many at most.
FREQUENT_SHINGLES = 262_144
FREQUENT_FROM = 20
# Texts in one part of a cluster, and how many of its most typical texts every
# part holds besides.
CLUSTER_TEXTS = 600
CORE_TEXTS = 50


def shingle_sets(texts: pa.ChunkedArray | pa.Array, length: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted distinct shingle names of each text, A-Z taken as a-z."""
    words, ranges = column_words(texts, lower=True)
    names = sequence_names(words, length)
    for low, high in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
        if high - low >= length:
            yield np.unique(names[low:high - length + 1])
        else:
            yield sequence_names(words[low:high], high - low) if high > low else names[:0]


def _first(size: int, percent: int) -> int:
    """How many first shingles of a set must hold a shared one."""
    return size - -(-percent * size // 100) + 1 if size else 0


def _wide(size: int, percent: int) -> tuple[int, int]:
    """The length of a longer head, and how many shared shingles it must hold.

    The first m common shingles of two similar sets stand in the first
    ``_first(size) - 1 + m`` of each.  Here m is a share of the size; as a
    similar set may be smaller, a text can count on ``percent`` of that share.
    """
    more = 100 - percent
    return _first(size, percent) + more * size // 100, percent * more * size // 10_000 + 1


def _ordered(shingles: np.ndarray, frequent: np.ndarray, order: int) -> np.ndarray:
    """A set under the given order, frequent shingles last."""
    rank = shingles if order == 0 else mix(shingles + U64(order))
    return shingles[np.lexsort((rank, blocks.is_in(shingles, frequent)))]


def frequent_shingles(docs: DataFrame, buckets: int, length: int = SHINGLE) -> np.ndarray:
    """The most frequent shingles, sorted by name.

    Each slice of documents reports the shingles that several of its texts
    hold, which any shingle does in some slice once it is frequent enough.
    Orders stay valid whatever is found here; it only makes groups smaller.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, blocks.BLOCK_DOCUMENTS):
                sets = shingle_sets(batch.column("text").slice(low, blocks.BLOCK_DOCUMENTS), length)
                names, counts = np.unique(np.concatenate(list(sets)), return_counts=True)
                several = counts > 1
                yield from blocks.to_buckets(
                    0, names[several], counts[several].astype(np.int64), buckets).to_batches()

    def count(table: pa.Table) -> pa.Table:
        names = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        numbers = np.frombuffer(b"".join(table["documents"].to_pylist()), np.int64)
        found, place = np.unique(names, return_inverse=True)
        total = np.bincount(place, weights=numbers).astype(np.int64)
        often = total >= FREQUENT_FROM
        return pa.table({"name": found[often].view(np.int64), "total": total[often]})

    sent = docs.select("text").mapInArrow(send, blocks.KEYS_SCHEMA)
    counted = sent.groupBy("bucket").applyInArrow(count, "name long, total long")
    top = counted.orderBy(F.desc("total"), "name").limit(FREQUENT_SHINGLES).toPandas()
    return np.sort(top["name"].to_numpy(np.int64).view(np.uint64))


def _wide_heads(sets: list[np.ndarray], frequent: np.ndarray, percent: int) -> list[np.ndarray]:
    return [_ordered(x, frequent, 0)[:_wide(len(x), percent)[0]] for x in sets]


def _shared_places(head: np.ndarray, shared: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Places of shared shingles among the first ones; none if the longer head
    holds too few for any other text to be similar."""
    places = np.flatnonzero(blocks.is_in(head, shared))
    return places[places < _first(size, percent)] if len(places) >= _wide(size, percent)[1] else places[:0]


TEXT_SCHEMA = ("doc_id long, text_key long, size long, firsts array<long>, "
               "others array<array<long>>, shingles binary")


def _text_key(shingles: np.ndarray) -> int:
    """A name for a whole set; equal sets have equal names."""
    total = np.add.reduce(mix(shingles ^ U64(0x5851F42D4C957F2D)), dtype=np.uint64)
    return int(mix(np.array([total]) + U64(len(shingles)))[0].astype(np.int64))


def _heads(sets: list[np.ndarray], frequent: np.ndarray, percent: int, order: int = 0) -> list[np.ndarray]:
    return [_ordered(x, frequent, order)[:_first(len(x), percent)] for x in sets]


def described_texts(docs: DataFrame, percent: int, length: int = SHINGLE) -> DataFrame:
    """One row per document with the key and size of its shingle set.

    Only texts that may be similar to another one, by the number of shared
    shingles and the places and sizes at a common first one, also carry their first shingles and the whole set;
    of equal texts, one row does.
    """
    texts, count = blocks.in_blocks(docs)
    known = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, count, length))

    def send(table: pa.Table) -> pa.Table:
        names = np.unique(np.concatenate(_wide_heads(list(shingle_sets(table["text"], length)), known.value, percent)))
        return blocks.to_buckets(table["block"][0].as_py(), names, None, count)

    def common(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table["text"], length))
        heads = _wide_heads(sets, known.value, percent)
        names, counts = np.unique(np.concatenate(heads), return_counts=True)
        shared = np.union1d(blocks.received(answers)[0], names[counts > 1])
        return pa.table([
            table["block"], pa.array([_text_key(x) for x in sets], pa.int64()), pa.array(map(len, sets), pa.int64()),
            pa.array([[{"shingle": s, "place": p} for s, p in zip(head[at].view(np.int64).tolist(), at.tolist())]
                      for head, x in zip(heads, sets) for at in [_shared_places(head, shared, len(x), percent)]],
                     pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.int32())]))),
        ], names=["block", "text_key", "size", "firsts"])

    def describe(table: pa.Table, close: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table["text"], length))
        keys = [_text_key(x) for x in sets]
        near = set(close["text_key"].to_pylist())
        once = {key: row for row, key in reversed(list(enumerate(keys))) if key in near}
        kept = [x if once.get(key) == row else x[:0] for row, (x, key) in enumerate(zip(sets, keys))]
        heads = _heads(kept, known.value, percent)
        others = zip(*(_heads(kept, known.value, percent, k) for k in range(1, ORDERS)))
        return pa.table([
            table["doc_id"], pa.array(keys, pa.int64()), pa.array(map(len, sets), pa.int64()),
            pa.array([head.view(np.int64) for head in heads], pa.list_(pa.int64())),
            pa.array([[x.view(np.int64).tolist() for x in each] if len(head) else None
                      for each, head in zip(others, heads)], pa.list_(pa.list_(pa.int64()))),
            pa.array([x.tobytes() if len(x) else None for x in kept], pa.binary()),
        ], names=["doc_id", "text_key", "size", "firsts", "others", "shingles"])

    sent = blocks.per_block(texts, send, blocks.KEYS_SCHEMA)
    held = blocks.per_block_with(
        texts, blocks.shared_keys(sent), common,
        "block long, text_key long, size long, firsts array<struct<shingle: long, place: int>>")
    # Copies of a text count once, or each would be compared with all the others.
    # All this stays one query, so that the texts are shuffled once.  Both sides of
    # the join take the same struct, so the comparison with other blocks also runs once.
    first = held.select("block", "text_key", "size", F.inline("firsts")).groupBy("text_key", "shingle").agg(
        F.min(F.struct("block", "size", "place")).alias("at"))
    other = first.select(F.col("shingle").alias("s"), F.col("text_key").alias("k"), F.col("at").alias("o"))
    close = first.join(other, (F.col("shingle") == F.col("s")) & (F.col("text_key") != F.col("k"))
                       & _reach(F.col("at.size"), F.col("o.size"), F.col("at.place"), F.col("o.place"), percent),
                       "left_semi")
    close = close.groupBy("text_key").agg(F.min("at.block").alias("block"))
    return blocks.per_block_with(texts, close, describe, TEXT_SCHEMA)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _share(groups: list[np.ndarray]) -> np.ndarray:
    """Which pairs of arrays have an entry in common."""
    count = len(groups)
    owner = np.repeat(np.arange(count), [len(x) for x in groups])
    names = np.concatenate(groups)
    order = np.argsort(names, kind="stable")
    names, owner = names[order], owner[order]
    cuts = np.flatnonzero(np.r_[True, names[1:] != names[:-1], True])
    pairs = np.zeros((count, count), dtype=bool)
    for low, high in zip(cuts[:-1], cuts[1:]):
        if high - low > 1:
            pairs[np.ix_(owner[low:high], owner[low:high])] = True
    return pairs


def _compare_cluster(table: pa.Table, percent: int) -> pa.Table:
    """Links that join the similar texts of one cluster, at most one per text."""
    keys = table["text_key"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    order_lists = table["others"].to_pylist()
    passed = np.ones((len(keys), len(keys)), dtype=bool)
    for k in range(ORDERS - 1):
        passed &= _share([np.array(x[k], np.int64) for x in order_lists])
    group = np.arange(len(keys))
    links = []
    # Texts with the fewest rare shingles first: they link to most others.
    for i in np.argsort(table["rarity"].to_numpy(), kind="stable").tolist():
        for j in np.flatnonzero(passed[i]).tolist():
            if group[i] != group[j] and _similar(sets[i], sets[j], percent):
                group[group == group[j]] = group[i]
                links.append((keys[i], keys[j]))
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable by ``links`` (a, b).

    Every round each node takes the smallest root around it, then the root's
    own root, so long chains shorten quickly.
    """
    both = stored(links.union(links.select("b", "a")).distinct())
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    roots = stored(roots.select("node", F.least("node", "root").alias("root")))
    while True:
        near = (both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near")))
        better = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("best"))
        jump = better.select(F.col("node").alias("through"), F.col("best").alias("further"))
        stepped = stored(better.join(jump, F.col("best") == F.col("through"), "left").select(
            "node", F.least("best", F.coalesce("further", "best")).alias("best"), "root"))
        moved = stepped.filter("best < root").limit(1).count()
        roots = stepped.select("node", F.col("best").alias("root"))
        if not moved:
            return roots


def _reach(a: Column, b: Column, place_a: Column, place_b: Column, percent: int) -> Column:
    """Whether texts of sizes a and b can be similar with a first common
    shingle at these places."""
    needed = F.ceil(percent * (a + b) / (100 + percent))
    return (place_a <= a - needed) & (place_b <= b - needed) & (100 * F.least(a, b) >= percent * F.greatest(a, b))


def _with_both(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with the column of both texts.

    Only texts that stand in a pair are shuffled.
    """
    first = texts.select(F.col("text_key").alias("a"), F.col(column).alias(f"{column}_a"))
    second = texts.select(F.col("text_key").alias("b"), F.col(column).alias(f"{column}_b"))
    second = second.join(pairs.select("b"), "b", "left_semi")
    return pairs.join(first, "a").join(second, "b").select("a", "b", f"{column}_a", f"{column}_b")


def similar_groups(docs: DataFrame, percent: int = PERCENT, length: int = SHINGLE) -> DataFrame:
    """The group of each document under "shares ``percent`` of its shingles".

    A document's set holds its distinct runs of ``length`` words, or all its
    words as one run if it has fewer.  Two documents link when their common
    shingles are at least ``percent`` of all their shingles.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links.  Null texts and texts without words link with nothing.
    Each input row gives one row; other columns are ignored.
    """
    rows = cut_lineage(described_texts(docs, percent, length))
    texts = rows.filter("shingles is not null").select("text_key", "size", "firsts", "others", "shingles")
    first = texts.select("text_key", "size", F.posexplode("firsts").alias("place", "shingle"))
    # The hub of a shingle is the text that has it earliest, so with the fewest rarer ones.
    rarity = F.col("place") / F.col("size")
    hubs = (first.groupBy("shingle").agg(F.min(F.struct(rarity, "text_key")).alias("hub"), F.count("*").alias("texts"))
            .filter("texts > 1").select("shingle", F.col("hub.text_key").alias("hub")))
    first = cut_lineage(first.join(hubs, "shingle"))
    member = first.groupBy("text_key", "hub").agg(F.count("*").alias("votes"), F.min(rarity).alias("rarity"))
    member = member.groupBy("text_key").agg(
        F.max(F.struct("votes", -F.col("hub"), "hub")).alias("best"), F.min("rarity").alias("rarity"))
    member = cut_lineage(member.select("text_key", "rarity", F.col("best.hub").alias("hub")))
    sizes = member.groupBy("hub").agg(F.ceil(F.count("*") / CLUSTER_TEXTS).alias("parts"))
    # Texts with the fewest rare shingles link to most others.
    typical = Window.partitionBy("hub").orderBy("rarity", "text_key")
    core = (member.withColumn("place", F.row_number().over(typical)).filter(F.col("place") <= CORE_TEXTS)
            .select("text_key", F.lit(True).alias("core")))
    dealt = cut_lineage(member.join(sizes, "hub").join(core, "text_key", "left").select(
        "text_key", "rarity", "hub", "parts", F.coalesce("core", F.lit(False)).alias("core"),
        F.pmod(F.xxhash64("text_key"), "parts").alias("part")))
    own = dealt.filter("not core").select("text_key", "rarity", "hub", "part")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    hub_rows = dealt.filter("core").select("text_key", "rarity", "hub", everywhere)
    clusters = cut_lineage(own.union(hub_rows))
    links = cut_lineage(
        texts.select("text_key", "others", "shingles").join(broadcast_if_small(clusters), "text_key").groupBy("hub", "part")
        .applyInArrow(lambda table: _compare_cluster(table, percent), "a long, b long"))
    roots = components(links)

    found = dealt.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "text_key", "hub", "part", "core", F.coalesce("root", "text_key").alias("root"))
    placed = first.drop("hub").join(broadcast_if_small(cut_lineage(found)), "text_key")
    left, right = placed.alias("l"), placed.alias("r")
    met = F.coalesce((F.col("l.hub") == F.col("r.hub"))
                     & (F.col("l.core") | F.col("r.core") | (F.col("l.part") == F.col("r.part"))), F.lit(False))
    rest = (left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.text_key") < F.col("r.text_key"))
                      & (F.col("l.root") != F.col("r.root"))
                      & ~met
                      & _reach(F.col("l.size"), F.col("r.size"), F.col("l.place"), F.col("r.place"), percent))
            .select(F.col("l.text_key").alias("a"), F.col("r.text_key").alias("b")).distinct())
    rest = broadcast_if_small(cut_lineage(rest))
    rest = _with_both(rest, texts, "others")
    for k in range(ORDERS - 1):
        rest = rest.filter(F.arrays_overlap(F.col("others_a")[k], F.col("others_b")[k]))
    rest = broadcast_if_small(cut_lineage(rest.select("a", "b")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                    for x, y in zip(batch["shingles_a"].to_pylist(), batch["shingles_b"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    more = _with_both(rest, texts, "shingles").mapInArrow(verify, "a long, b long")
    roots = components(links.union(more))
    grouped = (rows.select("doc_id", "size", "text_key").join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
               .withColumn("root", F.when(F.col("size") > 0, F.coalesce("root", "text_key"))))
    smallest = grouped.filter("size > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of similar texts of every stored document."""
    return similar_groups(read_table(spark, base_dir, "documents"))
