"""The trie of conversations against plain Python, with one range of keys and with many."""

import hashlib
import random
from collections import defaultdict

import pytest

from ratelab.llm.conversation_trie import RadixTree, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        childless = [x for x in below if not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in below)]
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(x) == len(node) + 1 for x in below), len(childless),
                    sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def made_up(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats: few different turns, so that openings repeat; some are copies, one is long."""
    rng = random.Random(seed)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "ü€𝄞", "yes", "no", "x" * 50]))
    chats = {k * 7: [say() for _ in range(rng.randrange(1, 5))] for k in range(count)}
    for k in range(0, count, 3):
        chats[k * 7] = chats[0]
    chats[5] = [("user", str(k % 3)) for k in range(300)]
    chats[6] = chats[5][:200]
    return chats


@pytest.mark.parametrize("range_size", [10_000, 7, 1])
def test_trie_equals_brute_force(spark, range_size):
    chats = made_up(range_size, 60)
    rows = [(c, k, *turn) for c, turns in chats.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n_convs", "'clash' as name")
    more = spark.createDataFrame([(3,), (0,), (900,)], "conv_id long")
    got = [tuple(r) for r in conversation_trie(turns, more, range_size).collect()]
    assert sorted(got, key=lambda r: r[:2]) == plain({3: [], 900: []} | chats)


def test_many_copies_are_digested_in_order(spark):
    rows = [(k * 3, 0, "user", "hello") for k in range(2000)]
    leaf = conversation_trie(spark.createDataFrame(rows, SCHEMA)).where("depth = 1").first()
    assert leaf.ends_sha256 == hashlib.sha256(",".join(str(k * 3) for k in range(2000)).encode()).hexdigest()


def test_odd_rows(spark):
    """Made-up turns: null turn first, null role and text as empty, a repeated row as a second turn."""
    rows = [(1, 0, "user", "b"), (1, None, None, None), (1, 0, "user", "b"), (None, 0, "user", "b"), (2, 1, "", "")]
    got = [tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=lambda r: r[:2]) == plain({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_nodes_grow():
    tree, rng = RadixTree(), random.Random(4)
    keys = {bytes([rng.randrange(256), *rng.choices(range(30), k=rng.randrange(3))]) for _ in range(9000)}
    for key in keys:
        tree.add(key, key)
    found, kinds, left = set(), set(), [tree.root]
    while left:
        node = left.pop()
        kinds.add(type(node.below).__name__)
        found |= {node.value} - {None}
        assert node.value in (None, node.key[:node.end])
        left += [below for _, below in node.below.all()]
    assert found == keys and kinds == {"Few", "Some", "Many"}
