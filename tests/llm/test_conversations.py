"""The tree of conversations against counts over all their beginnings.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from patfold.llm import conversations

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, path string"


def _plain(rows):
    """Every node by its definition."""
    members = defaultdict(list)
    for conv_id, turns, *_ in rows:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[x] for x in children[node])
    found = []
    for node, convs in members.items():
        ends = ",".join(str(x) for x, n in sorted(convs) if n == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        found.append((min(convs)[0], len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def _conversations(n, seed=5):
    """Many copies, shared beginnings of all lengths, nulls, and one very long conversation with a near copy."""
    rng = random.Random(seed)
    texts = ["Hello", "", None, "héllo wörld", "yes", "no"]
    made = [[(rng.choice(["user", "assistant", None]), rng.choice(texts)) for _ in range(rng.randint(0, 9))] for _ in range(n // 4)]
    rows = [made[0]] * (n // 4) + [rng.choice(made)[: rng.randint(0, 9)] + [("user", rng.choice(texts))] * rng.randint(0, 3) for _ in range(n // 2)]
    rows += made + [None, [("user", str(k)) for k in range(700)], [("user", str(k)) for k in range(650)] + [("user", "other")]]
    ids = rng.sample(range(-50, 10 * n), len(rows))
    return [(k, turns, "clash") for k, turns in zip(ids, rows, strict=True)]


@pytest.mark.parametrize(("n", "partitions", "batch"), [(40, 1, 1), (40, 3, 2), (800, 13, 7), (800, 2, 10_000)])
def test_tree_equals_counts_over_all_beginnings(spark, n, partitions, batch):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled")}
    for key, value in zip(before, (partitions, batch, "false"), strict=True):
        spark.conf.set(key, value)
    try:
        rows = _conversations(n)
        found = conversations.build_tree(spark.createDataFrame(rows, SCHEMA))
        assert found.columns == conversations.RESULT
        assert sorted(map(tuple, found.collect()), key=str) == _plain(rows)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_no_conversations(spark):
    assert conversations.build_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    assert conversations.build_tree(spark.createDataFrame([(None, [("user", "a")], "")], SCHEMA)).collect() == []


def test_repeated_ids_are_conversations_of_their_own(spark):
    rows = [(4, [("user", "a")], "")] * 2 + [(3, None, "")]
    assert sorted(map(tuple, conversations.build_tree(spark.createDataFrame(rows, SCHEMA)).collect()), key=str) == _plain(rows)


def test_exit_edge_is_found_in_few_lookups():
    """A path of 1000 turns takes about ten lookups, not one for each turn."""

    class Counted(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    trie = conversations.Trie()
    trie.handles = Counted()
    turn = lambda x: hashlib.md5(str(x).encode()).digest()
    base = b"".join(turn(k) for k in range(1000))
    for k in range(0, 1000, 50):
        trie.insert(base[: k * conversations.TURN] + turn("end"), [1] * (k + 1), k)
    trie.insert(base, [1] * 1000, 1000)
    trie.handles.asked = 0
    edge = trie.exit_edge(base[: 620 * conversations.TURN] + turn("new"))
    assert (edge.top, edge.depth) == (600, 650)
    assert trie.handles.asked <= 12
