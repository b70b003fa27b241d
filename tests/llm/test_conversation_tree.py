"""The prefix trie and its building blocks against plain versions.

All conversations are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplytics.llm.conversation_tree import conversation_tree
from shoplytics.llm.list_ranking import distances_to_end
from shoplytics.llm.running import in_slices, running_totals


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Keep all partitions, so that even these small tables fill several slices."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def plain_trie(turns):
    """All nodes by walking every prefix of every rebuilt conversation."""
    told = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            told[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    told = {c: [t[1:] for t in sorted(rows)] for c, rows in told.items()}
    rebuilt = {}
    for c, own in told.items():
        shared = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(told.get(c - c % 5, [])[:shared] + own[shared:])
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(rebuilt):
        for depth in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:depth]].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below)
        if node:
            children[node[:-1]].append(node)
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(rebuilt[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((convs[0], len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest))
    return rows


def test_trie_of_odd_conversations(spark):
    """Shared and missing openings, empty and null fields, repeated rows, one very long conversation."""
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice("abc") * t) for c in range(60) for t in range(rng.randint(1, 12)) if c % 7]
    turns += [(80, t, "user", "same") for t in range(400)] + [(c, 0, "user", "same") for c in range(100, 300)]
    turns += [(61, None, None, None), (61, None, None, None), (61, 0, "", ""), (61, 1, "user", "ü 🤖"), (None, 1, "user", "lost")]
    frame = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn int, role string, text string, depth int")
    got = [tuple(r) for r in conversation_tree(frame.repartition(4)).collect()]
    want = plain_trie(turns)
    assert len(got) == len(want) and set(got) == want
    assert conversation_tree(frame.filter("false")).count() == 0


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_list_ranks(spark, block):
    order = list(range(50))
    random.Random(block).shuffle(order)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None], strict=True)), "member long, next long")
    got = {r.member: r.distance for r in distances_to_end(links, block).collect()}
    assert got == {m: 49 - i for i, m in enumerate(order)}


def test_running_totals_carry_over_slices(spark):
    """One group fills several slices; its neighbours start anew."""
    rows = [(1, i) for i in range(5)] + [(2, i) for i in range(300)] + [(3, i) for i in range(5)]
    frame = spark.createDataFrame(rows, "g long, v long").withColumn("w", F.col("v"))
    sliced = in_slices(frame, ["g", "v"], ["g", "v"], ["g", "v", "w"])
    assert sliced.select("_slice").distinct().count() > 3
    for r in running_totals(sliced, {"w": "total"}, group="g").collect():
        assert r.total == r.v * (r.v + 1) // 2
    everything = running_totals(sliced, {"w": "total"}).orderBy("g", "v").collect()
    assert everything[-1].total == sum(v for _, v in rows)
