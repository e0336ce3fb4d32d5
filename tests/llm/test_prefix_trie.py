"""The prefix trie against one built in plain Python."""

import hashlib
import random

import pytest

from tillroll.llm import prefix_trie


def brute_force(conversations):
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    rows = set()
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: [m for m in members if len(m) == len(n) + 1 and m[:-1] == n]
        rows.add((
            min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children(node)),
            sum(not children(n) for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        ))
    return rows


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations with shared openings, copies, prefixes of others and none at all."""
    draw = random.Random(11)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "é", "hi", "ok then"]))
    made = {c: [turn() for _ in range(draw.randint(0, 5))] for c in range(40)}
    made |= {c: made[3][: c % 4] + [turn()] for c in range(40, 50)} | {c: made[12] for c in range(50, 70)}
    return made | {-5: [], 70: [], 71: [("user", str(n)) for n in range(60)], 72: [("user", str(n)) for n in range(59)]}


@pytest.mark.parametrize("counters, parts", [(1 << 20, 4), (300, 4), (8, 40)])  # small sketches prove little
def test_equals_brute_force(spark, conversations, counters, parts):
    rows = [(c, n, role, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS depth", "2 AS part")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found = prefix_trie.prefix_trie(table, ids, counters).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(conversations)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "b"), (2, 1, "", ""), (None, 1, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]}
    assert {tuple(r) for r in prefix_trie.prefix_trie(table).collect()} == brute_force(expected)
    assert prefix_trie.prefix_trie(table.limit(0)).isEmpty()
