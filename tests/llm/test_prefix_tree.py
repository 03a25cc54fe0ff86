"""The prefix tree against one built from dictionaries, on made-up conversations with copies and odd turns."""

import hashlib
import random

import pytest

from sectorscope.llm import prefix_tree
from sectorscope.llm.jobs import conversation_prefixes
from sectorscope.llm.prefix_tree import gathered

CONVERSATIONS = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_tree(conversations):
    members, ends = {}, {}
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        ))
    return rows


def made_up_conversations():
    rng = random.Random(2)
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "日本 é"), (None, "hi"), ("user", None), ("user", "1:x"), ("us", "er")]
    some = [(i, [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 3, 6]))]) for i in range(150)]
    return some + [(1000 + i, turns[:4]) for i in range(40)] + [(2000, turns[:4] + turns * 5)]


@pytest.mark.parametrize("shard_turns", [1, 7, 60, 100_000])
def test_tree_equals_a_plain_one(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", shard_turns)
    rows = made_up_conversations()
    found = conversation_prefixes(spark.createDataFrame(rows, CONVERSATIONS)).collect()
    expected = plain_tree(rows)
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_turnless_and_no_conversations(spark):
    one = spark.createDataFrame([(4, [])], CONVERSATIONS)
    assert {tuple(r) for r in conversation_prefixes(one).collect()} == plain_tree([(4, [])])
    assert conversation_prefixes(one.limit(0)).collect() == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x", 0), (1, None, "z", None, 0), (1, 1, None, "y", 0), (1, 1, None, "y", 0), (None, 1, "q", "q", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gathered(turns).collect()}
    assert found == {1: [("z", ""), ("", "y"), ("", "y"), ("b", "x")], None: [("q", "q")]}
