"""The prefix trie of conversations, and what sharing prefixes saves.

Conversations that start with the same turns share the nodes of those turns. Each node
is known by a hash of its whole sequence, so no step walks down the trie. Sums over
subtrees come from an Euler tour: every node has an arc in and an arc out, the arcs form
one list in depth-first order, list ranking gives their places, and a subtree's sum is
the difference of two running totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.list_ranking import distances_to_end
from shoplytics.llm.running import in_slices, running_totals
from shoplytics.operators.ranking import global_positions
from shoplytics.sources.storage import cut_lineage

#: Characters of a text that decide where its row is dealt; the whole text is sorted by.
DEALT_CHARS = 64
#: Members whose ids are joined to one text before hashing.
IDS_PER_CHUNK = 4096
_KEY = ["_a", "_b"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns numbered from 1, as `conv_id`, `k`, text hashes `_s`, `_t` and `bytes`.

    Turns are ordered by number, null first, and equal numbers by role and text.
    """
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    small = turns.select(
        "*", F.xxhash64("role", "text").alias("_s"), F.xxhash64(F.lit("second"), "text", "role").alias("_t"),
        F.octet_length("text").cast("long").alias("bytes"), F.lit(1).cast("long").alias("_one"),
    )
    first = ["conv_id", F.col("turn").asc_nulls_first(), "role"]
    sliced = in_slices(
        small, [*first, F.substring("text", 1, DEALT_CHARS)], [*first, "text"], ["conv_id", "_s", "_t", "bytes", "_one"]
    )
    return running_totals(sliced, {"_one": "k"}, group="conv_id").drop("_one")


def with_shared_openings(turns: DataFrame, group_size: int, shared: Column, most: int) -> DataFrame:
    """Let conversations whose ids lie in one run of `group_size` share the opening of the run's first.

    Conversation c takes the first `shared` turns (at most `most`) of conversation
    c - c % group_size, then its own turns after as many. Returns one row for each
    conversation and turn, and one with place 0 for each conversation.
    """
    sizes = turns.groupBy("conv_id").agg(F.max("k").alias("_n"))
    opener = (F.col("conv_id") - F.col("conv_id") % group_size).alias("_opener")
    convs = sizes.select("conv_id", opener, shared.cast("long").alias("_shared")).join(
        sizes.select(F.col("conv_id").alias("_opener"), "_n"), "_opener", "left"
    )
    convs = cut_lineage(convs.withColumn("_taken", F.least("_shared", F.coalesce("_n", F.lit(0)))), "conversations")
    kept = ["conv_id", "place", "_s", "_t", "bytes"]
    openings = turns.filter((F.col("k") <= most) & (F.col("conv_id") % group_size == 0)).withColumnRenamed("conv_id", "_opener")
    taken = convs.join(openings, "_opener").filter("k <= _shared").withColumn("place", F.col("k"))
    own = turns.join(convs, "conv_id").filter("k > _shared").withColumn("place", F.expr("_taken + k - _shared"))
    zero = F.lit(0).cast("long")
    starts = convs.select("conv_id", *[zero.alias(c) for c in kept[1:]])
    return taken.select(kept).unionByName(own.select(kept)).unionByName(starts)


def sequence_keys(turns: DataFrame) -> DataFrame:
    """Each turn with a key (`_a`, `_b`) of the sequence that it ends, and that before it (`_pa`, `_pb`).

    A key combines one random number for each place and turn by exclusive or; two
    different sequences share it with a probability of 2^-128. The empty one has zeros.
    """
    tags = {
        "_ta": F.when(F.col("place") > 0, F.xxhash64("place", "_s", "_t")).otherwise(0),
        "_tb": F.when(F.col("place") > 0, F.xxhash64("_t", "place", "_s")).otherwise(0),
    }
    order = ["conv_id", "place"]
    sliced = in_slices(turns.withColumns(tags), order, order, [*order, "_ta", "_tb", "bytes"])
    keyed = running_totals(sliced, {"_ta": "_a", "_tb": "_b"}, "xor", group="conv_id")
    return keyed.select(
        *order, "bytes", *_KEY, F.col("_a").bitwiseXOR(F.col("_ta")).alias("_pa"), F.col("_b").bitwiseXOR(F.col("_tb")).alias("_pb")
    )


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending decimal ids of the conversations that end with each key.

    Ids are joined in chunks by many tasks, and a key's chunks are hashed one after
    another, so a key with any number of members needs little memory.
    """
    placed = global_positions(ends.select(*_KEY, "conv_id"), [F.col(c) for c in [*_KEY, "conv_id"]], "_place")
    chunks = placed.groupBy(*_KEY, F.floor(F.col("_place") / IDS_PER_CHUNK).alias("_chunk")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, key, running = [*_KEY, "ends_sha256"], None, None
        for batch in batches:
            done: list[tuple] = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) != key:
                    if running:
                        done.append((*key, running.hexdigest()))
                    key, running = (a, b), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done], schema=schema)
        if running:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*key, running.hexdigest()), strict=True))], schema=schema)

    schema = pa.schema([("_a", pa.int64()), ("_b", pa.int64()), ("ends_sha256", pa.string())])
    ordered = chunks.repartition(*_KEY).sortWithinPartitions(*_KEY, "_chunk")
    return ordered.select(*_KEY, "ids").mapInArrow(digest, "_a long, _b long, ends_sha256 string")


def tour_links(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """The Euler tour of a tree as a linked list of arcs: 2 * id goes into a node, 2 * id + 1 out of it.

    `nodes` holds `id` and `parent` (null for the root), `families` the first and last
    child of each parent. Siblings follow each other by id.
    """
    into, out = 2 * F.col("id"), 2 * F.col("id") + 1

    def link(rows: DataFrame, member: Column, following: Column) -> DataFrame:
        return rows.select(member.cast("long").alias("member"), following.cast("long").alias("next"))

    placed = cut_lineage(
        global_positions(nodes.filter("parent is not null"), [F.col("parent"), F.col("id")], "_place").select("id", "parent", "_place"),
        "siblings",
    )
    before = placed.select(F.col("id").alias("_before"), "parent", (F.col("_place") + 1).alias("_place"))
    parents = families.withColumnRenamed("parent", "id")
    return (
        link(parents, into, 2 * F.col("first"))
        .unionByName(link(parents, 2 * F.col("last") + 1, out))
        .unionByName(link(nodes.join(parents, "id", "left_anti"), into, out))
        .unionByName(link(placed.join(before, ["parent", "_place"]), 2 * F.col("_before") + 1, into))
        .unionByName(link(nodes.filter("parent is null"), out, F.lit(None)))
    )


def subtree_sums(nodes: DataFrame, families: DataFrame, values: list[str]) -> DataFrame:
    """Each node's `id` and the sums of its `values` over its subtree, itself included."""
    places = distances_to_end(tour_links(nodes, families))
    arcs = places.select(F.shiftright("member", 1).alias("id"), (F.col("member") % 2 == 0).alias("into"), (-F.col("distance")).alias("place"))
    valued = arcs.join(nodes.select("id", *values), "id").withColumns({v: F.when(F.col("into"), F.col(v)).otherwise(0) for v in values})
    sliced = in_slices(valued, ["place"], ["place"], ["id", "into", *values])
    totals = running_totals(sliced, {v: f"_{v}" for v in values})
    # The total on the way out, less that before the way in.
    return totals.groupBy("id").agg(
        *[F.sum(F.when(F.col("into"), F.col(v) - F.col(f"_{v}")).otherwise(F.col(f"_{v}"))).alias(v) for v in values]
    )


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns, with its members and what sharing it saves.

    `turns` holds each conversation's turns by `place` from 1, with a row of place 0 for
    each conversation, as `with_shared_openings` returns them. Returns one row for each
    node: `conv_id` (its smallest member), `depth`, `parent_conv_id` (null for the root),
    `n_convs`, `n_children`, `n_leaves` (childless nodes in its subtree), `saved_tokens`
    (over its subtree, bytes of the last text for each member but one) and
    `ends_sha256` (of the comma-joined ids of members that end there).
    """
    keyed = cut_lineage(sequence_keys(turns), "sequence-keys")
    found = keyed.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.max("place").alias("depth"), F.count("*").alias("n_convs"),
        F.max("bytes").alias("bytes"), F.max("_pa").alias("_pa"), F.max("_pb").alias("_pb"),
    )
    # A conversation is the smallest member of at most one node of each depth.
    ided = cut_lineage(global_positions(found, [F.col("conv_id"), F.col("depth")], "id"), "trie-nodes")
    above = ided.select(
        F.col("_a").alias("_pa"), F.col("_b").alias("_pb"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    below = ided.filter("depth > 0").join(above, ["_pa", "_pb"]).select("id", "parent", "parent_conv_id")
    placed = cut_lineage(ided.join(below, "id", "left"), "trie")
    families = cut_lineage(
        placed.filter("parent is not null").groupBy("parent").agg(
            F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n_children")
        ),
        "families",
    )
    nodes = placed.join(families.select(F.col("parent").alias("id"), "n_children"), "id", "left").fillna(0, ["n_children"])
    nodes = cut_lineage(
        nodes.withColumns(
            {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}
        ),
        "valued-nodes",
    )
    sums = subtree_sums(nodes, families, ["n_leaves", "saved_tokens"])
    ends = keyed.groupBy("conv_id").agg(F.max_by(F.struct(*_KEY), "place").alias("_end")).select("conv_id", "_end.*")
    return (
        nodes.drop("n_leaves", "saved_tokens")
        .join(sums, "id")
        .join(member_digests(ends), _KEY, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )


def conversation_tree(conversations: DataFrame, group_size: int = 5, most_shared: int = 8) -> DataFrame:
    """The prefix trie of conversations that open like the first of their group.

    `conversations` holds `conv_id`, `turn`, `role` and `text`; other columns are not
    read. Null roles and texts are empty, null turns come first, repeated rows are turns
    of their own, and rows without a conversation's id are left out. How many turns a
    conversation shares, 0 to `most_shared`, follows from its id. A conversation left
    without turns is a member of the root alone; an empty table gives an empty result.
    """
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most_shared + 1)
    turns = cut_lineage(numbered_turns(conversations), "numbered-turns")
    return prefix_trie(with_shared_openings(turns, group_size, shared, most_shared))
