"""The prefix trie of conversations against a plain one, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from starmart.llm.prefix_trie import collect_turns, prefix_trie


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved, digest))
    return out


@pytest.mark.parametrize("rows_in_a_shard", [3, 10_000])
def test_prefix_trie_equals_a_plain_one(spark, rows_in_a_shard):
    draw = random.Random(rows_in_a_shard)
    conversations = {7: (), 3: (), 8: (("user", ""),), 9: (("", "hello you"),)}
    for conv in range(10, 110):
        start = (("user", "hello there"),) if conv % 3 else ()
        conversations[conv] = start + tuple((draw.choice(["user", "bot"]), "so " * draw.randrange(3)) for _ in range(draw.randrange(5)))
    conversations |= {conv: conversations[11] for conv in range(200, 240)}
    conversations[300] = tuple(("user", str(i)) for i in range(60))
    rows = [(conv, [{"role": r or None, "text": t or None} for r, t in turns], 0) for conv, turns in conversations.items()]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, depth int")
    option = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(option)
    spark.conf.set(option, rows_in_a_shard)
    try:
        found = [tuple(r) for r in prefix_trie(table).collect()]
    finally:
        spark.conf.set(option, before)
    expected = plain_trie(conversations)
    assert len(found) == len(expected) and set(found) == expected
    assert prefix_trie(table.limit(0)).count() == 0


def test_turns_are_collected_in_order(spark):
    rows = [(1, 2, "bot", "b", 0), (1, None, None, None, 0), (1, 2, "bot", "a", 0), (None, 1, "user", "lost", 0), (2, 1, "user", "c", 0)]
    found = collect_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == {1: [("", ""), ("bot", "a"), ("bot", "b")], 2: [("user", "c")]}
