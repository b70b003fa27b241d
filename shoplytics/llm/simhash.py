"""SimHash near-duplicates, linked exactly through vantage-point trees.

Every text gets a 64-bit fingerprint from the hashes of its word shingles; texts
whose fingerprints differ in few bits are near copies. A vantage-point tree
splits fingerprints by their Hamming distance to a chosen fingerprint. By the
triangle inequality two fingerprints within r bits differ by at most r in that
distance, so copying the points at most r beyond a boundary to the near side
brings every close pair together in some leaf, and nothing is missed.

The top of the tree is built from a bounded sample and deals the fingerprints
to a bounded number of shards; each shard grows the rest of the tree over its own
points, however many there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.textblocks import TextBlock, map_texts
from shoplytics.operators.graph import connected_components, undirected
from shoplytics.sources.storage import cut_lineage

#: Fingerprints a shard should hold, and how many are sampled for each shard to build the tree.
SHARD_ROWS = 1 << 15
SAMPLE_PER_SHARD = 64
#: Levels of the tree above the shards at most, which bounds the sample to 262,144 fingerprints.
MOST_LEVELS = 12
#: Points that a leaf compares with one another.
LEAF_ROWS = 512
#: A fingerprint is frequent if more than one row in so many has it.
FREQUENT = 1000
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a lower-cased text, as a signed 64-bit integer.

    A bit is set if more than half of the shingles' XXH64 values have it set.
    Fewer words than a shingle form one shingle; no words give zero.
    """
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in spans), np.uint64, n)
    set_bits = np.zeros(64, np.int64)
    for first in range(0, n, _CHUNK):
        part = hashes[first : first + _CHUNK].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.int64)[0])


def fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Columns `id_col` and `print` for every row; null and empty texts have print zero."""

    def compute(block: TextBlock) -> list:
        low = block.lower()
        return [[fingerprint(low.text(i), shingle_words) for i in range(low.n)]]

    return map_texts(docs, compute, "print long", id_col, text_col)


@dataclass
class Split:
    """An inner node: points within `radius` bits of `vantage` go to `near`, others to `far`."""

    vantage: np.uint64
    radius: int
    near: Split | int
    far: Split | int


def _best_split(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """The vantage and radius among a few that leave the larger side, with its overlap, smallest."""
    best = None
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        distance = np.bitwise_count(points ^ vantage).astype(np.int64)
        radius = int(np.median(distance))
        for r in (radius - 1, radius):
            near, far = np.count_nonzero(distance <= r + max_bits), np.count_nonzero(distance > r)
            if far and max(near, far) < len(points) and (best is None or max(near, far) < best[0]):
                best = (max(near, far), vantage, r)
    return best and best[1:]


def build_tree(sample: np.ndarray, levels: int, max_bits: int) -> tuple[Split | int, int]:
    """A tree of at most `levels` levels over sampled fingerprints, and its number of leaves."""
    leaves = 0

    def grow(points: np.ndarray, left: int) -> Split | int:
        nonlocal leaves
        found = _best_split(points, max_bits) if left and len(points) > 1 else None
        if found is None:
            leaves += 1
            return leaves - 1
        distance = np.bitwise_count(points ^ found[0])
        return Split(
            *found, grow(points[distance <= found[1]], left - 1), grow(points[distance > found[1]], left - 1)
        )

    return grow(np.sort(sample), levels), leaves


def route(points: np.ndarray, tree: Split | int, max_bits: int) -> list[tuple[int, np.ndarray]]:
    """For each leaf, the indices of the points it needs so that all close pairs meet."""
    out: list[tuple[int, np.ndarray]] = []
    pending = [(tree, np.arange(len(points)))]
    while pending:
        node, rows = pending.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            out.append((node, rows))
            continue
        distance = np.bitwise_count(points[rows] ^ node.vantage).astype(np.int64)
        pending.append((node.near, rows[distance <= node.radius + max_bits]))
        pending.append((node.far, rows[distance > node.radius]))
    return out


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = int(parent[i])
    return i


def _link_leaf(points: np.ndarray, rows: np.ndarray, max_bits: int, parent: np.ndarray) -> None:
    """Join the close points among `rows` in the union-find forest `parent`."""
    for first in range(0, len(rows), LEAF_ROWS):
        some = points[rows[first : first + LEAF_ROWS]]
        for other in range(first, len(rows), LEAF_ROWS):
            close = np.bitwise_count(some[:, None] ^ points[rows[other : other + LEAF_ROWS]]) <= max_bits
            i, j = np.nonzero(close)
            for a, b in set(zip(parent[rows[first + i]].tolist(), parent[rows[other + j]].tolist(), strict=True)):
                a, b = _root(parent, a), _root(parent, b)
                if a != b:
                    parent[max(a, b)] = min(a, b)


def link_points(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct points, the index of the representative of its linked group."""
    parent = np.arange(len(points))
    pending = [np.arange(len(points))]
    while pending:
        rows = pending.pop()
        found = _best_split(points[rows], max_bits) if len(rows) > LEAF_ROWS else None
        if found is None:
            _link_leaf(points, rows, max_bits, parent)
            continue
        distance = np.bitwise_count(points[rows] ^ found[0]).astype(np.int64)
        pending.append(rows[distance <= found[1] + max_bits])
        pending.append(rows[distance > found[1]])
    return np.array([_root(parent, i) for i in range(len(points))], dtype=np.int64)


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (`src`, `dst`) that connect exactly the distinct `print` values reachable
    from one another by steps of at most `max_bits` bits.

    A shard gives at most one link for each of its fingerprints, never all pairs.
    """
    n = prints.count()
    levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(max(1, n) / SHARD_ROWS))))
    sample = np.zeros(0, np.uint64)
    if levels:
        modulus = max(1, n // (SAMPLE_PER_SHARD << levels))
        chosen = prints.filter(F.pmod(F.xxhash64("print"), F.lit(modulus)) == 0)
        sample = np.array([r[0] for r in chosen.collect()], np.int64).view(np.uint64)
    tree, leaves = build_tree(sample, levels, max_bits)

    def deal(batches):
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for shard, rows in route(points, tree, max_bits):
                yield pa.RecordBatch.from_pydict(
                    {"shard": pa.array(np.full(len(rows), shard, np.int32)), "print": points[rows].view(np.int64)}
                )

    def link(table: pa.Table) -> pa.Table:
        points = table.column("print").to_numpy().view(np.uint64)
        group = link_points(points, max_bits)
        linked = np.flatnonzero(group != np.arange(len(points)))
        return pa.table({"src": points[linked].view(np.int64), "dst": points[group[linked]].view(np.int64)})

    dealt = prints.select("print").mapInArrow(deal, "shard int, print long")
    return dealt.groupBy("shard").applyInArrow(link, "src long, dst long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each row's fingerprint and the smallest id it reaches over near-copy links.

    Returns `id_col`, `fingerprint` (16 hexadecimal digits) and `component_id`.
    Fingerprints link at `max_bits` or fewer differing bits. Null and empty
    texts share fingerprint zero and link like any other; repeated rows each get
    a row; a null id never names a component unless no other id is in it.
    """
    rows = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = cut_lineage(
        rows.groupBy("print").agg(F.min(id_col).alias("_first"), F.count("*").alias("_rows")),
        "distinct-fingerprints",
    )
    links = cut_lineage(close_links(distinct, max_bits).distinct(), "fingerprint-links")
    both = undirected(links, "src", "dst")
    groups = connected_components(both.select(F.col("src").alias("id")).distinct(), both)
    linked = groups.join(distinct.withColumnRenamed("print", "id"), "id")
    smallest = linked.groupBy("label").agg(F.min("_first").alias("_smallest"))
    named = linked.join(smallest, "label").select(F.col("id").alias("print"), "_smallest")
    component = cut_lineage(
        distinct.join(named, "print", "left").select(
            "print", "_rows", F.coalesce("_smallest", "_first").alias("component_id")
        ),
        "fingerprint-components",
    )
    # Fewer than FREQUENT prints can each have more than that share of the rows, so
    # their components go to the rows instead of their rows to one task.
    total = distinct.agg(F.sum("_rows")).first()[0] or 0
    is_frequent = F.col("_rows") * FREQUENT > total
    frequent = F.broadcast(component.filter(is_frequent))
    others = rows.join(frequent, "print", "left_anti").join(component.filter(~is_frequent), "print")
    return rows.join(frequent, "print").unionByName(others).select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
