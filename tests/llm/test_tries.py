"""The conversation trie on small made-up chats, against a plain dictionary of prefixes."""

import hashlib
import random

from triagelake.llm import tries

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, path string"


def plain(rows):
    members = {}
    paths = {c: tuple((r or "", t or "") for r, t in turns or []) for c, turns, *_ in rows}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    figures = {node: [0, 0, 0] for node in members}
    for node in members:
        if node:
            figures[node[:-1]][0] += 1
    for node, convs in members.items():
        saved = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            figures[node[:d]][1] += not figures[node][0]
            figures[node[:d]][2] += saved
    return {
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), *figures[node])
        + (hashlib.sha256(",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(node)))).encode()).hexdigest(),)
        for node, convs in members.items()
    }


def found(spark, rows):
    trie = tries.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(trie) == len(set(map(tuple, trie)))
    return set(map(tuple, trie))


def test_trie_equals_plain_version(spark):
    rng = random.Random(5)
    turns = [("user", "a"), ("user", "bb"), ("assistant", "ü"), (None, None), ("use", "ra")]
    rows = [(i * 3 % 200, [rng.choice(turns[: 1 + i % 5]) for _ in range(rng.randint(0, 7))] or None, "x", "y") for i in range(200)]
    assert found(spark, rows) == plain(rows)


def test_equal_conversations_spread_over_shards(spark):
    rows = [(i, [("user", "hello"), ("assistant", "hi")], "x", "y") for i in range(60)]
    assert found(spark, rows) == plain(rows)
    rows.append((60, [("user", "hello")] * 150, "x", "y"))
    assert found(spark, rows) == plain(rows)


def test_conversations_without_turns(spark):
    rows = [(3, None, "x", "y"), (1, [], "x", "y")]
    assert found(spark, rows) == plain(rows)
    assert found(spark, rows[:1]) == plain(rows[:1])
    assert tries.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
