"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers cover a text's bytes without gaps, so the places where a token
of each ends cut the text into groups, and within a group every overlapping pair
of tokens is a link. The groups are found by diagonal run skipping: as long as
token i of one side ends where token i + shift of the other does, the stretch is
one-to-one, and probes of doubling width jump it by comparing slices of both end
arrays. Where a probe fails, the irregular group is resolved token by token and the
shift updated. Many stretches of a block are walked side by side.

How often each pair of ids is linked is counted over all texts. Most links belong
to a few pairs: a table of bounded size holds those and travels to every task, and
links of the other pairs are joined with their counts.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplytics.llm.frequent import most_frequent, size_step
from shoplytics.llm.packing import load_tokenizer
from shoplytics.llm.pieces import SPACE, load_codec
from shoplytics.llm.textblocks import TextBlock, gather_runs, string_column, text_blocks
from shoplytics.sources.storage import cut_lineage, drop_cut

BLOCK_BYTES = 2 << 20
#: Tokens between the places where a new stretch may start.
STRETCH = 64
#: Most id pairs whose counts are sent to every task (16 bytes each).
TABLE_PAIRS = 1 << 20

RESULT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
LINKS = "array<struct<pair: bigint, n: bigint>>"


@dataclass
class Alignment:
    """Linked token positions of both sides, and which tokens end a group."""

    link_a: np.ndarray
    link_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray, stretch: int = STRETCH) -> Alignment:
    """Align two rising arrays of token ends that share their last value (or are both empty)."""
    last_a, last_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    links_a, links_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if not len(ends_a):
        return Alignment(links_a[0], links_b[0], last_a, last_b)
    # Every so many tokens, an end that both sides share starts a stretch of its own.
    tried = np.arange(stretch - 1, len(ends_a) - 1, stretch)
    met = np.searchsorted(ends_b, ends_a[tried])
    shared = ends_b[met] == ends_a[tried]
    i = np.concatenate([[0], tried[shared] + 1])
    j = np.concatenate([[0], met[shared] + 1])
    stop_i, stop_j = np.append(i[1:], len(ends_a)), np.append(j[1:], len(ends_b))
    width = np.ones(len(i), np.int64)
    while len(i):
        # Probe: how far do both sides end together at the present shift?
        sizes = np.minimum(width, np.minimum(stop_i - i, stop_j - j))
        begins = np.cumsum(sizes) - sizes
        within = np.arange(int(sizes.sum())) - np.repeat(begins, sizes)
        at_a, at_b = np.repeat(i, sizes) + within, np.repeat(j, sizes) + within
        differs = np.where(ends_a[at_a] == ends_b[at_b], len(ends_a), within)
        run = np.minimum(np.minimum.reduceat(differs, begins), sizes)
        kept = within < np.repeat(run, sizes)
        at_a, at_b = at_a[kept], at_b[kept]
        links_a.append(at_a)
        links_b.append(at_b)
        last_a[at_a] = last_b[at_b] = True
        i, j = i + run, j + run
        irregular = np.flatnonzero(run < sizes)
        width *= 2
        width[irregular] = 1
        # Resolve the group where it failed: the side that ends first moves on until both meet.
        while len(irregular):
            a, b = i[irregular], j[irregular]
            links_a.append(a)
            links_b.append(b)
            end_a, end_b = ends_a[a], ends_b[b]
            i[irregular] += end_a <= end_b
            j[irregular] += end_b <= end_a
            meet = end_a == end_b
            last_a[a[meet]] = last_b[b[meet]] = True
            irregular = irregular[~meet]
        live = i < stop_i
        if not live.all():
            i, j, stop_i, stop_j, width = (x[live] for x in (i, j, stop_i, stop_j, width))
    return Alignment(np.concatenate(links_a), np.concatenate(links_b), last_a, last_b)


def _digits(n: int) -> np.ndarray:
    """The decimal digits of the numbers below `n`, padded with zero bytes, and a free last column."""
    width = len(str(n))
    return np.array([str(i).encode() for i in range(n)], f"S{width + 1}").view(np.uint8).reshape(n, width + 1)


class TokenPairs:
    """Both tokenizers of one alignment, as a Python worker holds them."""

    def __init__(self, byte_tokenizer_file: str, piece_model_file: str):
        self.a, self.b = load_tokenizer(byte_tokenizer_file), load_codec(piece_model_file)
        self.lengths_a = self.a.token_lengths()
        self.digits = _digits(max(len(self.lengths_a), self.b.n))

    def tokens(self, block: TextBlock) -> tuple[np.ndarray, ...]:
        """Ids and edges of both sides; texts whose tokens don't give back their bytes have none."""
        ids_a, edges_a = self.a.encode_block(block)
        read = block
        texts = pa.Array.from_buffers(
            pa.large_string(), block.n, [None, pa.py_buffer(block.offsets.astype(np.int64)), pa.py_buffer(block.data)]
        )
        if pc.any(pc.match_substring(texts, SPACE)).as_py():
            (read,) = text_blocks(pc.replace_substring(texts, SPACE, " "), max(1, len(block.data)))
        ids_b, edges_b = self.b.encode_block(read, check=False)
        sizes = np.concatenate([[0], np.cumsum(self.b.surface_lengths[ids_b])])[edges_b]
        bytes_b = gather_runs(self.b.surface_flat, self.b.surface_starts[ids_b], self.b.surface_lengths[ids_b])
        whole = np.diff(sizes) == np.diff(block.offsets)
        if not (whole.all() and np.array_equal(bytes_b, block.data)):
            for k in np.flatnonzero(whole).tolist():
                whole[k] = bytes_b[sizes[k] : sizes[k + 1]].tobytes() == block.text(k)
            ids_a, edges_a = _of_texts(ids_a, edges_a, whole)
            ids_b, edges_b = _of_texts(ids_b, edges_b, whole)
        return ids_a, edges_a, ids_b, edges_b

    def groups_text(self, ids_a, ids_b, found: Alignment) -> tuple[np.ndarray, np.ndarray]:
        """All groups written as `a1,a2|b1;a3|b2,b3;`, and where each token of that order begins."""
        closed_a, closed_b = np.flatnonzero(found.last_a) + 1, np.flatnonzero(found.last_b) + 1
        group_a, group_b = np.cumsum(found.last_a) - found.last_a, np.cumsum(found.last_b) - found.last_b
        place_a = np.arange(len(ids_a)) + np.concatenate([[0], closed_b])[group_a]
        place_b = np.arange(len(ids_b)) + (closed_a[group_b] if len(ids_b) else 0)
        written = np.empty((len(ids_a) + len(ids_b), self.digits.shape[1]), np.uint8)
        written[place_a], written[place_b] = self.digits[ids_a], self.digits[ids_b]
        written[place_a, -1] = np.where(found.last_a, ord("|"), ord(","))
        written[place_b, -1] = np.where(found.last_b, ord(";"), ord(","))
        begins = np.concatenate([[0], np.cumsum(np.count_nonzero(written, axis=1))])
        flat = written.ravel()
        return flat[flat > 0], begins

    def columns(self, block: TextBlock) -> list[pa.Array]:
        """The columns of `RESULT` and the distinct links of each text."""
        ids_a, edges_a, ids_b, edges_b = self.tokens(block)
        ends_a, ends_b = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.b.surface_lengths[ids_b])
        found = align(ends_a, ends_b)
        n_a, n_b = np.diff(edges_a), np.diff(edges_b)
        n_groups = np.diff(np.concatenate([[0], np.cumsum(found.last_a)])[edges_a])
        text, begins = self.groups_text(ids_a, ids_b, found)
        marks = begins[edges_a + edges_b].tolist()
        digests = [
            hashlib.sha256(text[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(marks[:-1], marks[1:], strict=True)
        ]
        n_pairs = len(self.lengths_a) * self.b.n
        doc = np.repeat(np.arange(block.n), n_a)
        keys = doc[found.link_a] * n_pairs + ids_a[found.link_a].astype(np.int64) * self.b.n + ids_b[found.link_b]
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.diff(np.append(first, len(keys)))
        edges = np.searchsorted(keys[first], np.arange(block.n + 1) * n_pairs)
        links = pa.StructArray.from_arrays([pa.array(keys[first] % n_pairs), pa.array(times)], ["pair", "n"])
        counts = [pa.array(c.astype(np.int64)) for c in (n_a, n_b, n_groups, n_a + n_b - n_groups)]
        return [*counts, pa.array(digests, pa.string()), pa.ListArray.from_arrays(edges.astype(np.int32), links)]


def _of_texts(ids: np.ndarray, edges: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the kept texts only, and every text's edges among them."""
    sizes = np.diff(edges)
    return ids[np.repeat(kept, sizes)], np.concatenate([[0], np.cumsum(np.where(kept, sizes, 0))])


def linked_texts(
    docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str, id_col: str, text_col: str
) -> DataFrame:
    """Each text's token, group and link counts, digest and distinct linked id pairs."""
    schema = StructType([docs.schema[id_col], *StructType.fromDDL(f"{RESULT}, links {LINKS}").fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        pairs = TokenPairs(byte_tokenizer_file, piece_model_file)
        for batch in batches:
            texts = string_column(batch.column(1))
            spaced = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))
            )
            for block in text_blocks(spaced, BLOCK_BYTES):
                made = [batch.column(0).slice(block.first, block.n), *pairs.columns(block)]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(made, arrow, strict=True)], schema=arrow)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def align_tokens(
    docs: DataFrame,
    byte_tokenizer_file: str,
    piece_model_file: str,
    table_pairs: int = TABLE_PAIRS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Align a byte-level BPE tokenizer's tokens (A) with a SentencePiece model's (B), text by text.

    Both read a text behind one space, special tokens as plain text. Returns one row
    for each row, repeated rows and null ids included: `id_col`, `n_a` and `n_b`
    (tokens), `n_groups`, `n_links` (overlapping pairs of tokens), `n_best` (links
    whose id pair is the one most often linked for its B id, ties included),
    `count_sum` (how often each link's id pair is linked in all texts, summed) and
    `groups_sha256`, the digest of the groups written as `a1,a2|b1;a3|b2,b3`. Null
    and empty texts, and texts that B doesn't give back byte for byte, have zeros and
    an empty digest. Other columns of `docs` are not read. An empty table gives an
    empty result.
    """
    linked = cut_lineage(
        linked_texts(docs, byte_tokenizer_file, piece_model_file, id_col, text_col).withColumn(
            "_row", F.monotonically_increasing_id()
        ),
        "linked-texts",
    )
    n_b = load_codec(piece_model_file).n
    counted = cut_lineage(
        linked.select(F.inline("links")).groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts"
    ).withColumn("_b", F.col("pair") % n_b)
    top = counted.groupBy("_b").agg(F.max("count").alias("_top"))
    counts = counted.join(top, "_b").select("pair", "count", (F.col("count") == F.col("_top")).alias("best"))
    least, table = most_frequent(counts, "count", table_pairs)
    pairs, times, best = (c.to_numpy() for c in table.sort_by("pair").columns)

    kept = [id_col, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "_row"]
    schema = StructType(
        [*[linked.schema[c] for c in kept], *StructType.fromDDL(f"known_best long, known_sum long, rest {LINKS}").fields]
    )
    arrow = to_arrow_schema(schema)

    def add_known(batches):
        for batch in batches:
            lists = batch.column(len(kept))
            edges = lists.offsets.to_numpy().astype(np.int64)
            edges, links = edges - edges[0], lists.flatten()
            pair, n = links.field(0).to_numpy(), links.field(1).to_numpy()
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
            sums = [
                np.concatenate([[0], np.cumsum(np.where(known, n * value[at], 0))]) if len(pairs) else np.zeros(len(n) + 1, np.int64)
                for value in (best, times)
            ]
            rest = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(~known)])[edges].astype(np.int32), links.filter(pa.array(~known))
            )
            made = [*batch.columns[: len(kept)], *[pa.array(np.diff(s[edges]).astype(np.int64)) for s in sums], rest]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(made, arrow, strict=True)], schema=arrow)

    scored = cut_lineage(linked.select(*kept, "links").mapInArrow(add_known, schema), "aligned-texts")
    drop_cut(linked)
    others = (
        scored.select("_row", F.inline("rest"))
        .join(counts.filter(size_step("count") < least), "pair")
        .groupBy("_row")
        .agg(
            F.sum(F.col("n") * F.col("best").cast("long")).alias("_best"), F.sum(F.col("n") * F.col("count")).alias("_sum")
        )
    )
    return scored.join(others, "_row", "left").select(
        id_col, "n_a", "n_b", "n_groups", "n_links",
        (F.col("known_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("known_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
