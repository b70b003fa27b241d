"""Packs tokenised documents into training sequences of one fixed length.

A document longer than a sequence is cut into full sequences and a rest. The
rests are packed by shortest-pack-first over their length histogram: lengths are
placed from the longest down, each into the emptiest open packs that still have
room, and only counts of packing patterns are kept, never packs. The documents
are then joined to the patterns by their rank within each length, so the plan's
size depends on the sequence length and not on the number of documents.
"""

from __future__ import annotations

import heapq
import json
import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplytics.llm.textblocks import TextBlock, WordCache, byte_class, distinct_spans, text_blocks
from shoplytics.operators.ranking import global_positions
from shoplytics.sources.storage import cut_lineage

BLOCK_BYTES = 8 << 20
#: How byte-level BPE vocabularies of this family split text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
_OTHER_ASCII = byte_class((0x00, 0x7F)) & ~_LETTER
_PRINTED = byte_class((0x21, 0x7E))
#: The first byte of the accented Latin letters; after it, these bytes are the signs for times and divide.
_LATIN_LEAD = 0xC3
_LATIN_SIGN = byte_class((0x97, 0x97), (0xB7, 0xB7))


def _before_words(data: np.ndarray) -> np.ndarray:
    """Places of the spaces that a character other than white space follows, in any script."""
    at = np.flatnonzero(data[:-1] == 0x20)
    first, second, third = (data[np.minimum(at + k, len(data) - 1)] for k in (1, 2, 3))
    wide_space = (
        (first == 0xC2)
        | ((first == 0xE1) & (second == 0x9A))
        | ((first == 0xE2) & ((second == 0x80) | (second == 0x81)))
        | ((first == 0xE3) & (second == 0x80) & (third == 0x80))
    )
    return at[_PRINTED[first] | ((first >= 0x80) & ~wide_space)]


class ByteTokenizer:
    """Ids of texts under a byte-level BPE tokenizer file (JSON).

    The file's merges run in the tiktoken library, which gives the same ids as
    the tokenizers library several times faster.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            content = json.load(f)
        self.added = {t["content"].encode(): t["id"] for t in content["added_tokens"]}
        self.vocabulary = {
            self._raw(word): i for word, i in content["model"]["vocab"].items() if word.encode() not in self.added
        }
        self.encoding = tiktoken.Encoding(
            "file", pat_str=WORD_PATTERN, mergeable_ranks=self.vocabulary, special_tokens={}
        )
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self.caches = {False: WordCache(self._encode), True: WordCache(self._encode_with_added)}

    def token_lengths(self) -> np.ndarray:
        """The number of bytes that each id stands for."""
        sizes = np.zeros(max([*self.vocabulary.values(), *self.added.values()]) + 1, np.int64)
        for token, i in (self.vocabulary | self.added).items():
            sizes[i] = len(token)
        return sizes

    @staticmethod
    @lru_cache(maxsize=1)
    def _letters() -> dict[str, int]:
        """The printable character that stands for each byte in such vocabularies."""
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in plain]
        return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}

    def _raw(self, word: str) -> bytes:
        letters = self._letters()
        return bytes(letters[c] for c in word)

    def _encode(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = list(map(self.encoding.encode_ordinary, map(bytes.decode, distinct)))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        return flat, np.cumsum(lengths) - lengths, lengths

    def _encode_with_added(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat, starts, lengths = self._encode([b"" if w in self.added else w for w in distinct])
        added = [(i, self.added[w]) for i, w in enumerate(distinct) if w in self.added]
        for i, token in added:
            starts[i], lengths[i] = len(flat), 1
            flat = np.append(flat, np.uint32(token))
        return flat, starts, lengths

    def _added_spans(self, block: TextBlock) -> list[tuple[int, int]]:
        """Where the file's added tokens stand in the block's texts, from left to right."""
        data, spans, at = block.data.tobytes(), [], 0
        while found := self.added_pattern.search(data, at):
            start, end = found.span()
            text = np.searchsorted(block.offsets, start, "right")
            at = start + 1
            if end <= block.offsets[text]:
                spans.append((start, end))
                at = end
        return spans

    def encode_block(self, block: TextBlock, added_tokens: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end.

        The split pattern always ends a word between a letter and an ASCII
        character that is none, and before the last space in front of a word; a
        task encodes each distinct piece between such places once. With
        `added_tokens`, the strings of the file's added tokens get their own ids;
        without, they are plain text.
        """
        data = block.data
        cut = np.zeros(len(data) + 1, bool)
        letter, latin = _LETTER[data], data == _LATIN_LEAD
        ends_letter = letter.copy()
        ends_letter[1:] |= latin[:-1] & ~_LATIN_SIGN[data[1:]]
        cut[1:-1] = ends_letter[:-1] & _OTHER_ASCII[data[1:]]
        cut[_before_words(data)] = True
        if added_tokens:
            for start, end in self._added_spans(block):
                cut[start + 1 : end] = False
                cut[start] = cut[end] = True
        cut[block.offsets] = True
        starts = np.flatnonzero(cut[:-1])
        ids, ends = self.caches[added_tokens].layout(*distinct_spans(data, starts))
        return ids, ends[np.searchsorted(starts, block.offsets)]


@lru_cache(maxsize=2)
def load_tokenizer(tokenizer_file: str) -> ByteTokenizer:
    """The tokenizer of a file, built once in each Python worker."""
    return ByteTokenizer(tokenizer_file)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_col: str,
    text_col: str,
    added_tokens: bool = True,
) -> DataFrame:
    """The pieces of at most `capacity` ids that each document's ids and end id are cut into."""
    schema = StructType(
        [
            docs.schema[id_col],
            *StructType.fromDDL("start long, length long, ids_crc32 long, doc_tokens long").fields,
        ]
    )
    names = to_arrow_schema(schema).names

    def run(batches):
        tokenizer = load_tokenizer(tokenizer_file)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                ids, edges = tokenizer.encode_block(block, added_tokens)
                rows = []
                for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
                    own = np.concatenate([ids[a:b].astype("<u4"), end])
                    for at in range(0, len(own), capacity):
                        piece = own[at : at + capacity]
                        rows.append((block.first + i, at, len(piece), zlib.crc32(piece.tobytes()), len(own)))
                doc, *columns = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(doc), *columns], names=names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


@dataclass
class Pattern:
    """`count` packs that each hold, in order, the (length, how many) runs of `runs`."""

    count: int
    runs: tuple[tuple[int, int], ...]


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Pack `histogram` (length: number of items) into packs of `capacity`.

    Lengths are placed longest first. The items of one length go to the packs
    with the most room left, all packs of a pattern alike and as many items as
    fit each; what remains opens new packs.
    """
    opened: list[tuple[int, int, Pattern]] = []  # most room first
    closed: list[Pattern] = []
    serial = 0

    def put(room: int, pattern: Pattern) -> None:
        nonlocal serial
        serial += 1
        if room:
            heapq.heappush(opened, (-room, serial, pattern))
        else:
            closed.append(pattern)

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if opened and -opened[0][0] >= length:
                room, _, pattern = heapq.heappop(opened)
                room = -room
            else:
                room, pattern = capacity, Pattern(-(-left // (capacity // length)), ())
            # Spread over the pattern's packs evenly when there are too few items to fill them all.
            each = min(room // length, max(1, left // pattern.count))
            packs = min(pattern.count, left // each)
            if packs < pattern.count and pattern.runs:
                put(room, Pattern(pattern.count - packs, pattern.runs))
            put(room - each * length, Pattern(packs, (*pattern.runs, (length, each))))
            left -= each * packs
    return closed + [pattern for _, _, pattern in opened]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    added_tokens: bool = True,
) -> DataFrame:
    """Place every document's tokens in sequences of `capacity` tokens.

    Returns one row for each piece: `id_col`, `start` (ids of its document
    before it), `length`, `ids_crc32` (of the ids as little-endian unsigned
    32-bit integers), `doc_tokens` (with the end id), `sequence_id` and `offset`
    (the piece's place in that sequence, without gaps). A null or empty text is
    its end id alone. Repeated rows are packed as documents of their own. The
    strings of the file's added tokens, such as an end-of-text mark, get their own
    ids as in the tokenizers library; without `added_tokens` they are plain text.
    Other columns of `docs` are not read, and an empty table gives an empty result.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col, added_tokens), "pieces")
    # At most one row for each length up to the capacity.
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    first_rank, running = {}, 0
    for length in sorted(histogram):
        first_rank[length] = running
        running += histogram[length]
    slots, sequences = [], 0
    for pattern in shortest_pack_first(histogram, capacity):
        offset = 0
        for length, each in pattern.runs:
            slots.append((first_rank[length], length, each, sequences, offset))
            first_rank[length] += each * pattern.count
            offset += each * length
        sequences += pattern.count
    rank_from, length_of, each_of, sequence_from, offset_from = np.array(sorted(slots) or np.zeros((1, 5)), np.int64).T

    order = [F.col(c).asc_nulls_first() for c in ("length", id_col, "start", "ids_crc32")]
    ranked = global_positions(pieces, order, "_rank")
    schema = StructType([*pieces.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])
    names = to_arrow_schema(schema).names

    def place(batches):
        for batch in batches:
            rank = batch.column(len(names) - 2).to_numpy() - 1
            slot = np.searchsorted(rank_from, rank, "right") - 1
            pack, within = np.divmod(rank - rank_from[slot], each_of[slot])
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array(sequence_from[slot] + pack),
                    pa.array(offset_from[slot] + within * length_of[slot]),
                ],
                names=names,
            )

    return ranked.select(*pieces.columns, "_rank").mapInArrow(place, schema)
