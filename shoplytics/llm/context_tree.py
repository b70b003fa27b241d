"""Language-model scores of texts by context-tree weighting over bytes.

Every byte is predicted bit by bit. For each bit and each number of preceding
bytes, from none to `DEPTH`, a Krichevsky-Trofimov estimate is learned from the
training texts, and the estimates of all depths are mixed by how well each depth
would have predicted the training texts. A text's score is the log10 probability
of its lower-cased bytes and an end symbol.

Neither the counts nor the finished model ever lie in one place. Texts are
grouped into blocks of a set size. A block sends each of its distinct byte
sequences once, with its count, to the part of the model that owns it, and gets
one log probability back for each; its texts are then scored from those. Word
counts for the unigram baseline travel the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplytics.llm.textblocks import NOT_SPACE, TextBlock, mix64, text_blocks, word_keys, words
from shoplytics.sources.storage import cut_lineage

DEPTH = 5
#: Text bytes in a block.
BLOCK_BYTES = 32 << 20
#: Most parts of the model, and how many blocks' requests one task answers.
MOST_PARTS = 512
BLOCKS_TOGETHER = 128
_END = 0xFF
_GRAMS, _WORDS = 0, 1
_HALF = np.log(0.5)
_REQUEST = "kind int, part int, block int, keys binary, counts binary"


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, which compress well."""
    return np.diff(keys, prepend=0).astype(np.int64).tobytes()


def _unpack(keys: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(keys, np.int64))


def sequences(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """A key for each predicted byte of lower-cased texts, and where each text's keys begin.

    A key holds the `DEPTH` bytes before, the latest first, and then the byte
    itself. Before and after a text stand end symbols, which no UTF-8 text holds.
    """
    n, sizes = block.n, np.diff(block.offsets) + 1
    padded = np.full(len(block.data) + (n + 1) * DEPTH, _END, np.uint8)
    doc = np.repeat(np.arange(n), sizes - 1)
    padded[np.arange(len(block.data)) + (doc + 1) * DEPTH] = block.data
    keys = np.zeros(len(padded) - DEPTH, np.int64)
    for back in range(1, DEPTH + 1):
        keys = (keys << 8) | padded[DEPTH - back : len(padded) - back]
    keys = (keys << 8) | padded[DEPTH:]
    kept = np.arange(sizes.sum()) + np.repeat(np.arange(n) * (DEPTH - 1), sizes)
    return keys[kept], np.cumsum(sizes) - sizes


def _count(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and how many of each are learned from."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    marked = np.sort((keys << 1) | learn)
    keys = marked >> 1
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(marked & 1, first)


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal keys."""
    if len(parts) == 1:
        return parts[0]
    keys, back = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(back, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _word_numbers(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """A non-negative key for each word, and the text of each."""
    found = words(block, NOT_SPACE)
    return (word_keys(block.data, found) >> np.uint64(2)).astype(np.int64), found.doc


def _part_of(kind: int, keys: np.ndarray, parts: int) -> np.ndarray:
    """The part that owns each key: a sequence's follows from its last two context bytes,
    so that all longer contexts of those two lie together."""
    owner = keys >> (8 * (DEPTH - 1)) if kind == _GRAMS else keys
    return (mix64(owner.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Γ(x) for x > 0 by Stirling's series at x + 7."""
    product = x.copy()
    for i in range(1, 7):
        product *= x + i
    y = x + 7
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(product)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class _Level:
    """The nodes of one depth for one bit: estimates and weights, learned bottom up."""

    def __init__(self, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        own = log_kt(zeros, ones)
        self.node, self.seen = node, zeros + ones > 0
        self.one = (ones + 0.5) / (zeros + ones + 1.0)
        self.log_weighted = own if below is None else np.logaddexp(own, below) + _HALF
        self.stop = np.ones(len(own)) if below is None else np.exp(_HALF + own - self.log_weighted)

    def mix(self, deeper: np.ndarray | None, deeper_seen: np.ndarray | None) -> np.ndarray:
        """The chance of a one for each key: this depth's estimate mixed with the deeper ones'.

        A longer context that training never met has nothing to add.
        """
        own = self.one[self.node]
        if deeper is None:
            return own
        stop = self.stop[self.node]
        return np.where(deeper_seen, stop * own + (1 - stop) * deeper, own)


def _bit_levels(
    keys: np.ndarray, counts: np.ndarray, bit: int
) -> tuple[np.ndarray, np.ndarray, list[_Level], tuple[np.ndarray, ...]]:
    """Levels from depth `DEPTH` to 2 for one bit of the predicted byte.

    Also gives each key's bit, its place in the byte's binary tree, and the sums
    over depth 2 that depth 1 builds on.
    """
    byte = keys & 0xFF
    value, place = (byte >> (7 - bit)) & 1, (1 << bit) | (byte >> (8 - bit))
    levels: list[_Level] = []
    first = None
    for depth in range(DEPTH, 1, -1):
        name = ((keys >> (8 * (DEPTH - depth + 1))) << 8) | place
        _, index, node = np.unique(name, return_index=True, return_inverse=True)
        ones = np.bincount(node, counts * value, len(index))
        zeros = np.bincount(node, counts, len(index)) - ones
        below = None if first is None else np.bincount(node[first], levels[-1].log_weighted, len(index))
        levels.append(_Level(node, zeros, ones, below))
        first = index
    latest = (keys[first] >> (8 * DEPTH)) << 8 | place[first]
    return value, place, levels, (latest, zeros, ones, levels[-1].log_weighted)


def top_sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node of depth 1 (last byte and place in the binary tree): zeros, ones and
    the summed log probabilities of the depth below."""
    found = [_bit_levels(keys, counts, bit)[3] for bit in range(8)]
    name, *sums = (np.concatenate(x) for x in zip(*found, strict=True))
    nodes, back = np.unique(name, return_inverse=True)
    return nodes, *(np.bincount(back, s, len(nodes)) for s in sums)


def top_levels(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[_Level, _Level]:
    """Depths 0 and 1 over all (last byte, place) pairs, from the sums of all parts."""
    full = np.zeros((3, 1 << 16))
    full[:, nodes] = zeros, ones, below
    one = _Level(np.arange(1 << 16), *full)
    by_place = [x.reshape(256, 256).sum(axis=0) for x in (full[0], full[1], one.log_weighted)]
    return _Level(np.arange(1 << 16) & 0xFF, *by_place), one


def log_probabilities(
    keys: np.ndarray, counts: np.ndarray, zero: _Level, one: _Level
) -> np.ndarray:
    """log10 of the probability of each sequence's last byte after the bytes before it."""
    total = np.zeros(len(keys))
    for bit in range(8):
        value, place, levels, _ = _bit_levels(keys, counts, bit)
        chance = seen = None
        for level in levels:
            chance, seen = level.mix(chance, seen), level.seen[level.node]
        at = (keys >> (8 * DEPTH)) << 8 | place
        own, stop = one.one[at], one.stop[at]
        chance = np.where(seen, stop * own + (1 - stop) * chance, own)
        own, stop = zero.one[place], zero.stop[place]
        chance = np.where(one.seen[at], stop * own + (1 - stop) * chance, own)
        total += np.log10(np.where(value == 1, chance, 1 - chance))
    return total


def _requests(parts: int):
    """For a block of texts: its distinct sequences and words with their training counts, by part."""

    def gather(table: pa.Table) -> pa.Table:
        found: dict[int, list] = {_GRAMS: [], _WORDS: []}
        learn = table.column("learn").to_numpy()
        for block in text_blocks(table.column("text")):
            low, own = block.lower(), learn[block.first : block.first + block.n]
            keys, _ = sequences(low)
            found[_GRAMS].append(_count(keys, np.repeat(own, np.diff(low.offsets) + 1)))
            keys, doc = _word_numbers(low)
            found[_WORDS].append(_count(keys, own[doc]))
        number, rows = table.column("block")[0].as_py(), []
        for kind, counted in found.items():
            keys, counts = _merge(counted)
            part = _part_of(kind, keys, parts)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
            for p, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                if a < b:
                    some = order[a:b]
                    rows.append((kind, p, number, _pack(keys[some]), counts[some].astype(np.int32).tobytes()))
        names = [field.split()[0] for field in _REQUEST.split(", ")]
        types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)})

    return gather


def _add_up(table: pa.Table) -> pa.Table:
    """One row with the summed counts of a part."""
    width = np.int32 if "block" in table.column_names else np.int64
    packed = zip(table.column("keys").to_pylist(), table.column("counts").to_pylist(), strict=True)
    keys, counts = _merge([(_unpack(k), np.frombuffer(n, width).astype(np.int64)) for k, n in packed])
    return pa.table(
        {
            "kind": table.column("kind").slice(0, 1),
            "part": table.column("part").slice(0, 1),
            "grp": table.column("grp").slice(0, 1),
            "keys": pa.array([_pack(keys)], pa.binary()),
            "counts": pa.array([counts.tobytes()], pa.binary()),
        }
    )


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each part: the sums for depth 1, or under node -1 the words learned and how many are distinct."""
    for batch in batches:
        for kind, keys, counts in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            counts = np.frombuffer(counts, np.int64)
            if kind == _GRAMS:
                columns = top_sums(_unpack(keys), counts)
            else:
                columns = [np.array([x]) for x in (-1, counts.sum(), np.count_nonzero(counts), 0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.float64()) for c in columns[1:])],
                names=["node", "zeros", "ones", "below"],
            )


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """For each request the values of its keys, in order."""
    if not model.num_rows or not asked.num_rows:
        return pa.table({"block": pa.array([], pa.int32()), "kind": pa.array([], pa.int32()),
                         "keys": pa.array([], pa.binary()), "vals": pa.array([], pa.binary())})
    keys, values = _unpack(model.column("keys")[0].as_py()), np.frombuffer(model.column("vals")[0].as_py(), np.float64)
    found = [values[np.searchsorted(keys, _unpack(k))].tobytes() for k in asked.column("keys").to_pylist()]
    return pa.table(
        {
            "block": asked.column("block"),
            "kind": asked.column("kind"),
            "keys": asked.column("keys"),
            "vals": pa.array(found, pa.binary()),
        }
    )


def _lookup(answers: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """All of a block's keys of one kind, sorted, and their values."""
    some = answers.filter(pc.equal(answers.column("kind"), kind))
    keys = np.concatenate([np.zeros(0, np.int64), *map(_unpack, some.column("keys").to_pylist())])
    values = np.concatenate([np.zeros(0), *(np.frombuffer(v, np.float64) for v in some.column("vals").to_pylist())])
    order = np.argsort(keys)
    return keys[order], values[order]


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums over each text of a block, from the block's answers."""
    keys, values = _lookup(answers, _GRAMS)
    word_keys_, word_counts = _lookup(answers, _WORDS)
    out: list[list[np.ndarray]] = []
    for block in text_blocks(docs.column("text")) if docs.num_rows else []:
        low = block.lower()
        own, first = sequences(low)
        score = np.add.reduceat(values[np.searchsorted(keys, own)], first)
        number, doc = _word_numbers(low)
        counts = word_counts[np.searchsorted(word_keys_, number)] if len(number) else np.zeros(0)
        out.append(
            [
                np.bincount(doc, minlength=low.n) + 1,
                np.bincount(doc[counts > 0], minlength=low.n),
                np.bincount(doc, np.log10(counts + 0.5), low.n),
                score,
            ]
        )
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0)] * 4
    types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
    made = dict(zip(("n_tokens", "_known", "_base", "score"), map(pa.array, columns, types), strict=True))
    return pa.table({"id": docs.column("id"), "learn": docs.column("learn"), **made})


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row's whole text by a model learned from the rows where `learn` is true.

    Returns `id_col`, `held_out` (not learned from), `n_tokens` (words between
    white space and one end), `n_known` (those met in training), `train_tokens`,
    `base_score` (log10 probability under smoothed token counts) and `score`
    (log10 probability under the context tree). Null and empty texts are an end
    alone; without any training text every estimate is even.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    n, size, learned = rows.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("learn")
    ).first()
    blocks = max(1, -(-(size + 16 * n) // BLOCK_BYTES))
    parts = min(blocks, MOST_PARTS)
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    requests = cut_lineage(blocked.groupBy("block").applyInArrow(_requests(parts), _REQUEST), "requests")
    requests = requests.withColumn("grp", F.floor(F.col("block") / BLOCKS_TOGETHER).cast("int"))

    counts, groups = requests, -(-blocks // BLOCKS_TOGETHER)
    fields = "kind int, part int, grp int, keys binary, counts binary"
    while True:
        counts = counts.groupBy("kind", "part", "grp").applyInArrow(_add_up, fields)
        if groups == 1:
            break
        groups = -(-groups // BLOCKS_TOGETHER)
        counts = counts.withColumn("grp", F.floor(F.col("grp") / BLOCKS_TOGETHER).cast("int"))
    counts = cut_lineage(counts, "model-counts")
    sums = counts.select("kind", "keys", "counts").mapInArrow(_sums, "node long, zeros double, ones double, below double")
    # One row for each last byte and place in the binary tree: 65,537 at most.
    top = sums.groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).toArrow()
    node, *of_node = (c.to_numpy() for c in top.columns)
    is_tree = node >= 0
    word_tokens, distinct = (int(x[~is_tree].sum()) for x in of_node[:2])
    zero, one = top_levels(node[is_tree], *(x[is_tree] for x in of_node))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, keys, ns = (batch.column(i).to_pylist() for i in (0, 2, 3))
            found = []
            for kind, k, n in zip(kinds, keys, ns, strict=True):
                n = np.frombuffer(n, np.int64)
                found.append((log_probabilities(_unpack(k), n, zero, one) if kind == _GRAMS else n.astype(float)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.binary())], names=["kind", "part", "keys", "vals"]
            )

    model = counts.select("kind", "part", "keys", "counts").mapInArrow(values, "kind int, part int, keys binary, vals binary")
    everywhere = model.withColumn("grp", F.explode(F.sequence(F.lit(0), F.lit((blocks - 1) // BLOCKS_TOGETHER))))
    key = ["kind", "part", "grp"]
    answers = (
        requests.drop("counts").groupBy(*key).cogroup(everywhere.groupBy(*key))
        .applyInArrow(_answer, "block int, kind int, keys binary, vals binary")
    )
    scored_type = StructType(
        [rows.schema["id"], *StructType.fromDDL("learn boolean, n_tokens long, _known long, _base double, score double")]
    )
    scored = blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score, scored_type)

    # Every text ends in one end token, which training has met if it had any text.
    total, kinds = word_tokens + learned, distinct + (learned > 0)
    ends = np.log10(learned + 0.5)
    scale = np.log10(total + 0.5 * (kinds + 1))
    return scored.select(
        F.col("id").alias(id_col),
        (~F.col("learn")).alias("held_out"),
        "n_tokens",
        (F.col("_known") + F.lit(int(learned > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_base") + F.lit(float(ends)) - F.col("n_tokens") * F.lit(float(scale))).alias("base_score"),
        "score",
    )
