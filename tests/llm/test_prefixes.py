"""The prefix trie against one that is built from all beginnings at once."""

import random
from collections import defaultdict

import pytest

from ordersync.llm import prefixes


def brute_force(conversations):
    """(depth, turns) of each beginning and its figures."""
    members = defaultdict(set)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(i)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node):
        found, stack = [], [node]
        while stack:
            found.append(stack.pop())
            stack += children[found[-1]]
        return found

    rows = []
    for node, who in members.items():
        inside = below(node)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in inside if x)
        rows.append((min(who), len(node), min(members[node[:-1]]) if node else None, len(who), len(children[node]),
                     sum(not children[x] for x in inside), saved, min((i for i in who if conversations[i] == node), default=None)))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def conversations():
    # Made-up turns: few different ones, so that many conversations begin alike.
    rng = random.Random(4)
    turns = [("user", "a"), ("user", "é"), ("", "a"), ("assistant", ""), ("assistant", "long " * 50)]
    found = {i * 7 % 1009: tuple(rng.choices(turns, [6, 2, 1, 1, 1], k=rng.randint(1, 7))) for i in range(400)}
    found |= {2000 + i: found[0] for i in range(60)} | {3000: (), 3001: (), 3002: tuple(turns * 60)}
    return found


@pytest.mark.parametrize("shard_turns", [1, 40, 100_000])
def test_nodes_and_members(spark, conversations, shard_turns):
    rows = [(i, None if at == 0 else at, role or None, text or None, "x") for i, turns in conversations.items()
            for at, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "a", "x")], "conv_id long, turn long, role string, text string, codes string")
    ids = spark.createDataFrame([(i,) for i in conversations] + [(None,)], "conv_id long")
    nodes, members = prefixes.prefix_trie(table.repartition(3), ids, shard_turns)
    named = {r["conv_id"]: bytes(r["sequence"]) for r in members.collect()}
    assert sorted(named) == sorted(conversations)
    smallest = {}
    for i in sorted(named):
        smallest.setdefault(named[i], i)
    assert all(conversations[i] == conversations[smallest[s]] for i, s in named.items())
    got = [(*r[:7], r["sequence"] and smallest[bytes(r["sequence"])]) for r in nodes.collect()]
    assert sorted(got, key=str) == brute_force(conversations)


def test_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(1, 0, "user", "a")] * 2 + [(2, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    nodes, _ = prefixes.prefix_trie(table)
    assert sorted(tuple(r[:7]) for r in nodes.drop("parent_conv_id").collect()) == [
        (1, 0, 2, 1, 1, 1, None), (1, 1, 2, 1, 1, 1, nodes.where("depth = 1").first()["sequence"]),
        (1, 2, 1, 0, 1, 0, nodes.where("depth = 2").first()["sequence"])]
    nodes, members = prefixes.prefix_trie(table.limit(0))
    assert nodes.count() == members.count() == 0
