"""A prefix trie of conversations: which openings they share, and what that saves.

Every turn has an id of fixed width, so a conversation is one byte string and
conversations with a common opening have a common prefix.  Spark orders the
distinct strings and cuts them into ranges of limited size.  Each task puts its
range into an adaptive radix tree, whose nodes grow with their number of
branches and skip bytes without one; only depths at the end of a turn are nodes
of the trie.

A node whose conversations lie in several ranges is a prefix of the string at
either end of a range.  Those few nodes carry a name and are summed afterwards;
the neighbours' strings tell a range which of them were already counted.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratelab.session import broadcast_if_small, cut_lineage

# Bytes of a turn id: a digest of role and text, then the length of the text.
DIGEST, LENGTH = 16, 4
WIDTH = DIGEST + LENGTH
# Distinct conversations per task, which holds them in one tree.
RANGE_SIZE = 100_000
# Conversation ids that are joined to one string at most.
IDS_PER_ROW = 512
NOTHING_ENDS = hashlib.sha256(b"").hexdigest()


class Few:
    """Up to 16 branches: their bytes in order, searched one by one."""

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int):
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node):
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) == 16:
            return _grown(Some(), self, byte, node)
        else:
            at = bisect(self.bytes, byte)
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)
        return self

    def all(self) -> list:
        return list(zip(self.bytes, self.nodes))


class Some:
    """Up to 48 branches: a table of 256 places into a short list."""

    def __init__(self):
        self.place, self.nodes = bytearray(256), []

    def get(self, byte: int):
        return self.nodes[self.place[byte] - 1] if self.place[byte] else None

    def put(self, byte: int, node):
        if self.place[byte]:
            self.nodes[self.place[byte] - 1] = node
        elif len(self.nodes) == 48:
            return _grown(Many(), self, byte, node)
        else:
            self.nodes.append(node)
            self.place[byte] = len(self.nodes)
        return self

    def all(self) -> list:
        return [(byte, self.nodes[at - 1]) for byte, at in enumerate(self.place) if at]


class Many:
    """More branches: one place for every byte."""

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node):
        self.nodes[byte] = node
        return self

    def all(self) -> list:
        return [(byte, node) for byte, node in enumerate(self.nodes) if node]


def _grown(larger, smaller, byte: int, node):
    for old in smaller.all():
        larger.put(*old)
    return larger.put(byte, node)


class Node:
    """All keys below share ``key[:end]``; ``value`` belongs to that key itself."""

    __slots__ = ("key", "end", "value", "below")

    def __init__(self, key: bytes, end: int, value=None):
        self.key, self.end, self.value, self.below = key, end, value, Few()


def _common(a: bytes, b: bytes, low: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, which agree up to ``low``."""
    high = min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class RadixTree:
    def __init__(self):
        self.root = Node(b"", 0)

    def add(self, key: bytes, value) -> None:
        node, above, at = self.root, None, 0
        while True:
            if key[at:node.end] != node.key[at:node.end]:
                fork = Node(key, _common(key, node.key[:node.end], at))
                fork.below = fork.below.put(node.key[fork.end], node)
                above.below = above.below.put(key[at], fork)
                node = fork
            at = node.end
            if len(key) == at:
                node.value = value
                return
            next_node = node.below.get(key[at])
            if next_node is None:
                node.below = node.below.put(key[at], Node(key, len(key), value))
                return
            node, above = next_node, node


class Members:
    """The conversations with one sequence of turns."""

    __slots__ = ("count", "smallest", "digest", "first", "last")

    def __init__(self):
        self.count, self.smallest, self.digest, self.first, self.last = 0, None, None, False, False

    def add(self, count: int, smallest: int, ids: str) -> None:
        if self.digest is None:
            self.smallest, self.digest = smallest, hashlib.sha256()
        else:
            self.digest.update(b",")
        self.count += count
        self.digest.update(ids.encode())


def _names(key: bytes, depth: int) -> dict[int, str]:
    """A name for each prefix of ``key`` that ends with a turn, up to ``depth`` bytes."""
    running, names = hashlib.md5(), {}
    for end in range(0, depth + 1, WIDTH):
        running.update(key[max(end - WIDTH, 0):end])
        names[end] = running.hexdigest()
    return names


COLUMNS = ("name", "parent_name", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
           "saved_tokens", "ends_sha256")
NODES_SCHEMA = ("name string, parent_name string, conv_id long, depth long, parent_conv_id long, n_convs long, "
                "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def trie_rows(tree: RadixTree, before: dict[int, str], after: dict[int, str]) -> list[list]:
    """Rows of ``COLUMNS`` for the trie nodes of one range, leaves before their parents.

    ``before`` and ``after`` name the prefixes, by length, that the range's first
    key shares with the key before it and its last key with the one after.
    """
    nodes = [(tree.root, -1)]
    for at, (node, _) in enumerate(nodes):
        nodes.extend((below, at) for _, below in node.below.all())
    # Per tree node: conversations, smallest id, leaves, saved, new child nodes, rows without a parent, first, last.
    sums = [[0, None, 0, 0, 0, [], False, False] for _ in nodes]
    rows: list[list] = []
    for at in range(len(nodes) - 1, -1, -1):
        node, up = nodes[at]
        count, smallest, leaves, saved, fresh, orphans, first, last = sums[at]
        own = node.value
        if own:
            count += own.count
            smallest = own.smallest if smallest is None else min(smallest, own.smallest)
            first, last = first or own.first, last or own.last
        start = nodes[up][0].end if up >= 0 else -1
        for end in range(node.end - node.end % WIDTH, start, -WIDTH):
            counted, goes_on = first and end in before, last and end in after
            leaves += not orphans and not goes_on
            length = int.from_bytes(node.key[end - LENGTH:end]) if end else 0
            saved += (count if counted else count - 1) * length
            name = before[end] if counted else after[end] if goes_on else None
            for row in orphans:
                rows[row][1], rows[row][4] = name, smallest
            ends = own.digest.hexdigest() if own and end == node.end else None
            orphans = [len(rows)]
            rows.append([name, None, smallest, end // WIDTH, None, count, fresh, leaves, saved, ends])
            fresh = int(not counted)
        if up >= 0:
            above = sums[up]
            above[0] += count
            above[1] = smallest if above[1] is None else min(above[1], smallest)
            above[2] += leaves
            above[3] += saved
            above[4] += fresh
            above[5] += orphans
            above[6], above[7] = above[6] or first, above[7] or last
    return rows


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes of one range of keys, which arrive in order."""
    tree, last_key, members = RadixTree(), None, Members()
    before, after = {}, None
    for batch in batches:
        for key, count, smallest, ids, previous, following in zip(*(batch.column(k).to_pylist() for k in range(6))):
            if key != last_key:
                members = Members()
                tree.add(key, members)
                if last_key is None:
                    members.first, after = True, following
                    before = _names(key, _common(key, previous)) if previous is not None else {}
                last_key = key
            members.add(count, smallest, ids)
    if last_key is None:
        return
    members.last = True
    rows = trie_rows(tree, before, _names(last_key, _common(last_key, after)) if after is not None else {})
    types = [pa.string() if name.endswith(("name", "sha256")) else pa.int64() for name in COLUMNS]
    for low in range(0, len(rows), 10_000):
        columns = zip(*rows[low:low + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list(COLUMNS))


def turn_id(role: Column, text: Column) -> Column:
    """The turn's id: equal for equal roles and texts, and as long as any other."""
    said = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.unhex(F.md5(said)), F.unhex(F.lpad(F.hex(F.char_length(text)), 2 * LENGTH, "0")))


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``key``, the ids of its turns in order.  Texts are not shuffled."""
    text = lambda name: F.coalesce(name, F.lit(""))
    ids = turns.select("conv_id", F.struct("turn", turn_id(text("role"), text("text")).alias("id")).alias("said"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("said")), lambda x: F.hex(x["id"])), "")
    return ids.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(joined).alias("key"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      range_size: int = RANGE_SIZE) -> DataFrame:
    """Every distinct opening of the conversations in ``turns``, as a node of a trie.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations``
    may list further ``conv_id``s, so that those without a turn count, too.  A
    node at depth d stands for the first d turns of its members; the root has
    depth 0.  Columns:

    * ``conv_id``: smallest member, which with ``depth`` identifies the node;
      ``parent_conv_id``: that of its parent, null for the root
    * ``n_convs``, ``n_children``, ``n_leaves``: members, child nodes, and nodes
      without children in its subtree (a leaf counts itself)
    * ``saved_tokens``: characters of text that need not be computed again if each
      node of the subtree is computed once instead of once per member
    * ``ends_sha256``: digest of the ids, ascending and joined by commas, of the
      members that have no further turn

    Turns are ordered by ``turn``, null first, then by their ids.  Null roles and
    texts are empty, repeated rows are turns of their own, and rows without a
    ``conv_id`` are left out.  An empty table gives no nodes; other columns are
    ignored.  One conversation's turn ids are held together, at 20 bytes a turn.
    """
    keys = conversation_keys(turns, conversations)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    # Conversations with the same turns, however many, come in rows of limited length.
    rows = cut_lineage(keys.groupBy("key", F.floor(F.col("conv_id") / IDS_PER_ROW).alias("part")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("smallest"), ids.alias("ids")))
    ranges = max(1, -(-rows.count() // range_size))
    ordered = cut_lineage(rows.repartitionByRange(ranges, "key").sortWithinPartitions("key", "part")
                          .withColumn("shard", F.spark_partition_id()))
    # One row per range: the keys just outside it.
    by_shard = Window.orderBy("shard")
    edges = (ordered.groupBy("shard").agg(F.min("key").alias("low"), F.max("key").alias("high"))
             .select("shard", "low", F.lag("high").over(by_shard).alias("before"), F.lead("low").over(by_shard).alias("after")))
    outside = lambda name: F.when(F.col("key") == F.col("low"), F.col(name)).alias(name)
    nodes = cut_lineage(ordered.join(F.broadcast(edges), "shard")
                        .select("key", "n", "smallest", "ids", outside("before"), outside("after"))
                        .mapInArrow(_range_nodes, NODES_SCHEMA))
    total = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    split = (nodes.where("name is not null").groupBy("name")
             .agg(F.first("parent_name", True).alias("parent_name"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                  F.lit(None).cast("long").alias("parent_conv_id"), *total, F.max("ends_sha256").alias("ends_sha256")))
    parents = broadcast_if_small(split.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("of_parent")))
    return (nodes.where("name is null").unionByName(split).join(parents, "parent_name", "left")
            .select("conv_id", "depth", F.coalesce("of_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NOTHING_ENDS)).alias("ends_sha256")))
