"""Texts of an Arrow batch as one byte buffer, for vectorised work inside tasks.

A batch may hold a few very long texts, so `text_blocks` cuts it into runs of
rows whose texts fill a bounded number of bytes; only a single text longer than
that makes a larger block. Null texts count as empty everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true for the bytes in the inclusive ranges."""
    mask = np.zeros(256, dtype=bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


#: Bytes of words that white space (space, tab to carriage return) separates.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Bytes of lower-cased alphanumeric words; every non-ASCII character belongs to a word.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class TextBlock:
    """`data[offsets[i]:offsets[i + 1]]` is text i of the rows `first` to `first + n - 1`."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> TextBlock:
        """The block with A-Z in lower case."""
        return TextBlock(_LOWER[self.data], self.offsets, self.first)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def string_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One contiguous string array without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_blocks(
    column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Cut a string column into blocks of at most `block_bytes`, or one longer text each."""
    texts = string_column(column)
    if not len(texts):
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(
            data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first
        )
        first = last


@dataclass
class Words:
    """Byte spans of words in a block, in order, and the text each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray

    def per_doc(self, n: int) -> np.ndarray:
        return np.bincount(self.doc, minlength=n).astype(np.int64)


def words(block: TextBlock, word_bytes: np.ndarray) -> Words:
    """Maximal runs of `word_bytes`, never crossing from one text into the next."""
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[block.data]
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(block.data))]
    starts_here[edges] |= inside[1:-1][edges]
    ends_here[edges - 1] |= inside[1:-1][edges - 1]
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_here) + 1
    doc = np.searchsorted(block.offsets, starts, "right") - 1
    return Words(starts, ends, doc)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPAN = 64
_BYTE_AT = mix64(np.arange(1, _SPAN * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def word_keys(data: np.ndarray, found: Words) -> np.ndarray:
    """A 64-bit key of each word's bytes.

    Sums one random number for each (position, byte). Two different words share
    a key with probability 2^-64, so keys stand for words in counts.
    """
    if not len(found.starts):
        return np.zeros(0, np.uint64)
    lengths = found.ends - found.starts
    ends = np.cumsum(lengths)
    within = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
    taken = data[within + np.repeat(found.starts, lengths)]
    values = _BYTE_AT[(within % _SPAN) * 256 + taken]
    far = within >= _SPAN
    if far.any():
        values[far] *= mix64((within[far] // _SPAN).astype(np.uint64)) | np.uint64(1)
    return mix64(np.add.reduceat(values, ends - lengths) + lengths.astype(np.uint64))


def map_texts(
    docs: DataFrame,
    compute: Callable[[TextBlock], list],
    fields: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    keep_null: str = "",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row for each row of `docs`: its id, then the columns that `compute` gives for a block.

    `fields` is the schema of those columns, which `compute` returns in order,
    each as long as the block. The column named `keep_null` is null where the
    text is. Of the other columns of `docs` only those in `carry` are read and
    follow unchanged.
    """
    made = StructType.fromDDL(fields).fields
    schema = StructType([docs.schema[id_col], *made, *[docs.schema[c] for c in carry]])
    types = list(to_arrow_schema(schema))[1 : len(made) + 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), block_bytes):
                ids = batch.column(0).slice(block.first, block.n)
                columns = [pa.array(c, f.type) for c, f in zip(compute(block), types, strict=True)]
                if keep_null:
                    at = [f.name for f in types].index(keep_null)
                    absent = batch.column(1).slice(block.first, block.n).is_null()
                    columns[at] = pc.if_else(absent, pa.scalar(None, types[at].type), columns[at])
                carried = [c.slice(block.first, block.n) for c in batch.columns[2:]]
                yield pa.RecordBatch.from_arrays([ids, *columns, *carried], names=schema.names)

    return docs.select(id_col, text_col, *carry).mapInArrow(run, schema)


def distinct_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Cut `data` at the given starts (the first is 0): a code for each span, and the spans' bytes."""
    if not len(starts):
        return np.zeros(0, np.int64), []
    ends = np.append(starts, len(data)).astype(np.int32)
    spans = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    return spans.indices.to_numpy().astype(np.int64), spans.dictionary.to_pylist()


def gather_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs `flat[starts[i]:starts[i] + lengths[i]]` one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class WordCache:
    """Ids of words encoded so far, so that a task encodes a common word once.

    `encode` gives the flat ids of a list of words with each one's start and
    length. The cache starts afresh when it would hold over `limit` words or, words
    and ids together, over `limit_bytes`.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], tuple[np.ndarray, ...]],
        limit: int = 500_000,
        limit_bytes: int = 32 << 20,
    ):
        self.encode, self.limit, self.limit_bytes = encode, limit, limit_bytes
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.word_bytes = 0
        self.flat = np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def lookup(self, distinct: list[bytes]) -> np.ndarray:
        """The slot of each word; its ids are `flat[starts[slot]:][:lengths[slot]]`."""
        slots = np.fromiter(map(self.slots.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(slots < 0)
        size = self.word_bytes + self.flat.nbytes + sum(len(distinct[i]) for i in new.tolist())
        if len(self.slots) + len(new) > self.limit or size > self.limit_bytes:
            self._clear()
            new = np.arange(len(distinct))
        if len(new):
            words_ = [distinct[i] for i in new.tolist()]
            self.word_bytes += sum(map(len, words_))
            flat, starts, lengths = self.encode(words_)
            slots[new] = np.arange(len(new)) + len(self.starts)
            self.slots.update(zip(words_, slots[new].tolist(), strict=True))
            self.starts = np.concatenate([self.starts, starts + len(self.flat)])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, flat])
        return slots

    def layout(self, codes: np.ndarray, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a sequence of words, and the position where each word's ids begin (and the end)."""
        slots = self.lookup(distinct)[codes] if len(codes) else np.zeros(0, np.int64)
        lengths = self.lengths[slots]
        return gather_runs(self.flat, self.starts[slots], lengths), np.concatenate([[0], np.cumsum(lengths)])
