"""The trie of conversations against a plain walk. All chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from vitalgrid.llm.prefix_trie import end_digests, ordered_turns, prefix_trie, trie_of

SCHEMA = "conv_id long, turn int, role string, text string, node int, size string, depth int"


def test_nodes_equal_walking_through_all_conversations(spark):
    rng = random.Random(7)
    rows, paths = [], {}
    for conv in range(-20, 160):
        length = 45 if conv == 3 else rng.choice([1, 2, 3, 4, 5, 8, 9, 13])
        same = rng.randrange(0, 15)
        texts = [f"turn {k}" if k < same else rng.choice(["yes", "no", None, "é" * 40]) for k in range(length)]
        paths[conv] = [("user" if k % 2 else None, t) for k, t in enumerate(texts)]
        rows += [(conv, k or None, role, text, 1, "x", None) for k, (role, text) in enumerate(paths[conv])]
    rows.append((None, 1, "user", "without a conversation", 1, "x", None))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(paths):
        path = tuple((role or "", text or "") for role, text in paths[conv])
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    expected = set()
    for key, convs in members.items():
        below = [k for k in members if k[: len(key)] == key]
        children = [k for k in below if len(k) == len(key) + 1]
        saved = sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in below if k)
        leaves = sum(not any(k == other[: len(k)] and k != other for other in below) for k in below)
        digest = hashlib.sha256(",".join(map(str, ends[key])).encode()).hexdigest() if key in ends else None
        parent = members[key[:-1]][0] if key else None
        expected.add((convs[0], len(key), parent, len(convs), len(children), leaves, saved, digest))
    rng.shuffle(rows)
    nodes, found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = nodes.join(end_digests(found), "node", "left").drop("node").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_conversations_without_turns_end_at_the_root(spark):
    turns = ordered_turns(spark.createDataFrame([(1, 1, "user", "hello", 1, "x", None)], SCHEMA))
    ids = spark.createDataFrame([(1,), (2,), (3,)], "conv_id long")
    nodes, ends = trie_of(turns, ids)
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_leaves) for r in nodes.collect()) == [(0, 1, 3, 1), (1, 1, 1, 1)]
    assert sorted(r.conv_id for r in ends.collect()) == [1, 2, 3]
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0
