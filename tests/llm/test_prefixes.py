"""The tree of shared conversation beginnings, against one dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from watchlake.llm import prefixes
from watchlake.llm.radix import Node, insert


def walk(node: Node, above: bytes = b""):
    key = above + node.path
    if node.value is not None:
        yield key, node.value
    for byte in range(256):
        if (child := node.child(byte)) is not None:
            yield from walk(child, key + bytes([byte]))


@pytest.mark.parametrize("fanout", [2, 12, 40, 256])
def test_radix_tree_holds_all_keys(fanout):
    rng = random.Random(fanout)
    keys = {bytes(rng.choices(range(fanout), k=rng.randint(0, 6))) for _ in range(3000)}
    root = Node(b"")
    for i, key in enumerate(rng.sample(sorted(keys), len(keys))):
        insert(root, key, (i, key))
    held = list(walk(root))
    assert [key for key, _ in held] == sorted(keys) and all(value[1] == key for key, value in held)


def expected(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below, own = children[node], members[node]
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = sum(saved[child] for child in below) + ((len(own) - 1) * len(node[-1][1].split()) if node else 0)
        ends = ",".join(map(str, sorted(conv for conv in own if len(talks[conv]) == len(node))))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below), leaves[node],
                  saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def talks():
    # Made-up turns that many conversations share.
    rng = random.Random(2)
    said = [("user", "a b"), ("assistant", ""), ("user", "c"), ("", "a b c d")]
    return {i: [] if i % 29 == 0 else rng.choices(said, weights=[9, 3, 1, 1], k=rng.randint(0, 7)) for i in range(400)}


def frames(spark, talks):
    rows = [(conv, turn if turn else None, role or None, text or None)
            for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return (spark.createDataFrame([*rows, (None, 1, "user", "x")], "conv_id long, turn long, role string, text string"),
            spark.createDataFrame([(conv,) for conv in talks], "conv_id long"))


def test_tree_matches_all_beginnings(spark, talks):
    assert {tuple(r) for r in prefixes.prefix_report(*frames(spark, talks)).collect()} == expected(talks)


def test_small_ranges_add_up_to_the_same_tree(spark, talks):
    keys = prefixes.conversation_keys(*frames(spark, talks)).checkpoint()
    whole, split = ({tuple(r) for r in prefixes.prefix_nodes(keys, chunk).collect()} for chunk in (10 ** 6, 3))
    assert whole == split and {row[:7] for row in whole} == {row[:7] for row in expected(talks)}


def test_long_conversation_and_no_conversation(spark):
    long = {1: [("user", "w")] * 3000, 2: [("user", "w")] * 2999}
    got = prefixes.prefix_report(*frames(spark, long))
    assert got.count() == 3001 and got.where("depth = 0").first()["saved_tokens"] == 2999
    assert prefixes.prefix_report(*(frame.limit(0) for frame in frames(spark, long))).count() == 0


def test_groups_are_hashed_in_order(spark):
    rows = spark.range(0, 250_000).selectExpr("CAST(if(id % 5 = 0, 'a', 'b') AS binary) AS `group`", "id AS conv_id")
    got = {tuple(r) for r in prefixes.listed_digests(rows).collect()}
    ids = [i for i in range(250_000) if i % 5], [i for i in range(250_000) if not i % 5]
    assert got == {(own[0], hashlib.sha256(",".join(map(str, own)).encode()).hexdigest()) for own in ids}
