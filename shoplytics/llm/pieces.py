"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of the
piece they would form. The best pair, the leftmost among equals, is merged and
its neighbours' pairs are scored anew until no pair forms a piece. Characters
outside the vocabulary fall back to byte pieces.

Where two neighbouring characters lie together in no piece, as before a space or
after most words, nothing is ever merged. A task cuts texts there, encodes each
distinct word once, many side by side, and lays the ids out in text order. In every Arrow batch the words encoded
are checked against the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import heapq
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from shoplytics.llm.textblocks import TextBlock, WordCache, distinct_spans, gather_runs, map_texts, text_blocks

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: Bytes of text whose distinct words are encoded together.
BLOCK_BYTES = 8 << 20
_NONE = np.iinfo(np.int32).max
_WIDTHS = (6, 10, 16, 32)


class PieceCodec:
    """Encoder and decoder for one model file."""

    def __init__(self, model_file: str):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = lib.get_piece_size()
        self.pieces = [lib.id_to_piece(i) for i in range(n)]
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i) or lib.is_byte(i) for i in range(n)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.byte_ids = {int(self.pieces[i][1:-1], 16): i for i in range(n) if lib.is_byte(i)}
        scores = np.array([lib.get_score(i) for i in range(n)])
        self.order = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.char_ids = np.full(0x110000, -1, np.int32)
        merges = {}
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left * n + right] = i
        self.merges, self.n = merges, n
        self.pair_keys = np.array(sorted(merges), np.int64)
        self.pair_ids = np.array([merges[k] for k in self.pair_keys.tolist()], np.int32)
        self.surface = [self._bytes(i) for i in range(n)]
        self.surface_flat = np.frombuffer(b"".join(self.surface), np.uint8)
        self.surface_lengths = np.array([len(s) for s in self.surface], np.int64)
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.joined = self._joined_bytes()
        self.caches = {False: WordCache(self.encode_words), True: WordCache(self.encode_checked)}

    def _bytes(self, i: int) -> bytes:
        if self.library.is_byte(i):
            return bytes([int(self.pieces[i][1:-1], 16)])
        return b"" if self.library.is_control(i) else self.pieces[i].replace(SPACE, " ").encode()

    def _joined_bytes(self) -> np.ndarray:
        """For each pair of bytes, whether they can lie side by side within a piece or a character.

        Between two bytes that no piece joins, nothing is ever merged.
        """
        joined = np.zeros((256, 256), bool)
        joined[:, 0x80:0xC0] = True
        for i in self.ids.values():
            surface = np.frombuffer(self._bytes(i), np.uint8)
            joined[surface[:-1], surface[1:]] = True
        return joined.ravel()

    def encode_one(self, symbols: str) -> list[int]:
        """Ids of one run of symbols (spaces written as U+2581), by a heap agenda."""
        ids = self.char_ids[[ord(c) for c in symbols]].tolist() if symbols else []
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(ids) and ids[left] >= 0 and ids[right] >= 0:
                merged = self.merges.get(ids[left] * self.n + ids[right])
                if merged is not None:
                    heapq.heappush(agenda, (int(self.order[merged]), left, right, ids[left], ids[right]))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        gone = [False] * len(ids)
        while agenda:
            _, left, right, a, b = heapq.heappop(agenda)
            if gone[left] or gone[right] or ids[left] != a or ids[right] != b or after[left] != right:
                continue
            ids[left], gone[right] = self.merges[a * self.n + b], True
            after[left] = after[right]
            if after[right] < len(ids):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        out: list[int] = []
        for i, piece in enumerate(ids):
            if not gone[i]:
                out += [piece] if piece >= 0 else [self.byte_ids[b] for b in symbols[i].encode()]
        return out

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece each pair forms, or -1."""
        keys = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self.n + right, -1)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ids[at], -1)

    def _encode_side_by_side(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every row of symbol ids (padded with -1): the final rows and their lengths."""
        done, lengths = symbols.copy(), np.count_nonzero(symbols >= 0, axis=1)
        rows = np.arange(len(symbols))
        columns = np.arange(symbols.shape[1])
        forms = self._merged(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(len(symbols), -1)
        agenda = np.where(forms >= 0, self.order[forms], _NONE)
        while len(rows):
            best = agenda.argmin(axis=1)
            live = agenda[np.arange(len(rows)), best] < _NONE
            if not live.all():
                done[rows[~live]] = symbols[~live]
                rows, symbols, forms, agenda, best = (x[live] for x in (rows, symbols, forms, agenda, best))
            here = np.arange(len(rows))
            piece = forms[here, best]
            later = np.minimum(columns + (columns > best[:, None]), len(columns) - 1)
            last = symbols[:, -1].copy()
            symbols = np.take_along_axis(symbols, later, axis=1)
            symbols[:, -1] = np.where(best == len(columns) - 2, -1, np.where(last >= 0, -1, symbols[:, -1]))
            symbols[here, best] = piece
            later = np.minimum(later[:, :-1], len(columns) - 2)
            forms, agenda = (np.take_along_axis(x, later, axis=1) for x in (forms, agenda))
            forms[:, -1], agenda[:, -1] = -1, _NONE
            for left in (np.maximum(best - 1, 0), np.minimum(best, len(columns) - 2)):
                formed = self._merged(symbols[here, left], symbols[here, left + 1])
                forms[here, left] = formed
                agenda[here, left] = np.where(formed >= 0, self.order[formed], _NONE)
            lengths[rows] -= 1
        return done, lengths

    def encode_words(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids of the words one after another, with each word's start and length."""
        texts = [w.decode().replace(" ", SPACE) for w in distinct]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        chars = self.char_ids[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        starts = np.cumsum(sizes) - sizes
        unknown = np.add.reduceat(chars < 0, starts) > 0 if len(texts) else np.zeros(0, bool)
        parts: list[np.ndarray] = []
        order: list[np.ndarray] = []
        lengths = np.zeros(len(texts), np.int64)
        low = 0
        for width in _WIDTHS:
            some = np.flatnonzero((sizes > low) & (sizes <= width) & ~unknown)
            low = width
            if len(some):
                columns = np.arange(width + 1)
                within = columns < sizes[some, None]
                symbols = np.where(within, chars[np.where(within, starts[some, None] + columns, 0)], -1)
                ids, lengths[some] = self._encode_side_by_side(symbols.astype(np.int32))
                parts.append(ids[columns < lengths[some, None]])
                order.append(some)
        rest = np.flatnonzero((sizes > low) | unknown)
        for i in rest.tolist():
            ids = self.encode_one(texts[i])
            lengths[i] = len(ids)
            parts.append(np.array(ids, np.int32))
        order.append(rest)
        where = np.concatenate(order)
        begins = np.zeros(len(texts), np.int64)
        begins[where] = np.cumsum(lengths[where]) - lengths[where]
        flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        return flat.astype(np.uint32), begins, lengths

    def check_words(
        self, distinct: list[bytes], flat: np.ndarray, begins: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Raise unless the library gives the same ids for every word.

        The library puts a space before a text. A word that has its own is sent
        without it; another is sent after a line feed, whose two ids are dropped.
        """
        spaced = np.array([w[:1] == b" " for w in distinct], bool)
        sent = [(w[1:] if s else b"\n" + w).decode() for w, s in zip(distinct, spaced.tolist(), strict=True)]
        bare = np.array([not s for s in sent], bool)  # a lone space: the library gives nothing for an empty text
        ids = self.library.encode(sent, num_threads=1)
        dropped = np.where(spaced, 0, 2)
        found = np.fromiter(map(len, ids), np.int64, len(ids))
        theirs = np.fromiter(chain.from_iterable(ids), np.uint32, int(found.sum()))
        found_at = np.cumsum(found) - found + dropped
        found = found - dropped
        if not (found == lengths)[~bare].all() or not np.array_equal(
            gather_runs(theirs, found_at[~bare], found[~bare]), gather_runs(flat, begins[~bare], lengths[~bare])
        ):
            raise ValueError("ids differ from the sentencepiece library's")

    def encode_checked(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.encode_words(distinct)
        self.check_words(distinct, *found)
        return found

    def encode_block(self, block: TextBlock, check: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end.

        The texts carry the leading space that the model asks for.
        """
        data, edges = block.data, block.offsets
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[data[:-1].astype(np.int64) * 256 + data[1:]]
        cut[edges] = True
        starts = np.flatnonzero(cut[:-1])
        ids, ends = self.caches[check].layout(*distinct_spans(data, starts))
        return ids, ends[np.searchsorted(starts, edges)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of one encoded text's ids; control ids are silent."""
        text = gather_runs(self.surface_flat, self.surface_starts[ids], self.surface_lengths[ids]).tobytes()
        return text.removeprefix(b" ")


@lru_cache(maxsize=2)
def load_codec(model_file: str) -> PieceCodec:
    """The codec of a model file, built once in each Python worker."""
    return PieceCodec(model_file)


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Texts as the model reads them: U+2581 is a space, and a text that isn't empty starts with one."""
    texts = pc.replace_substring(texts, SPACE, " ")
    spaced = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))
    return pc.if_else(pc.equal(texts, pa.scalar("", texts.type)), texts, spaced)


def encode_documents(
    docs: DataFrame, model_file: str, check: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts with begin and end ids, decode them again, and digest both.

    Returns `id_col`, `n_tokens` (begin and end included), `ids_sha256` (of the
    ids as little-endian unsigned 32-bit integers) and `decoded_sha256` (of the
    decoded text in UTF-8), one row for each row. A null text counts as empty
    and has the begin and end ids alone. With `check`, the words of every batch
    are also encoded by the sentencepiece library, and a difference raises.
    """

    def compute(block: TextBlock) -> list:
        codec = load_codec(model_file)
        texts = pa.Array.from_buffers(
            pa.large_string(), block.n, [None, pa.py_buffer(block.offsets.astype(np.int64)), pa.py_buffer(block.data)]
        )
        counts, ids_digests, text_digests = [], [], []
        begin = np.array([codec.library.bos_id()], "<u4").tobytes()
        end = np.array([codec.library.eos_id()], "<u4").tobytes()
        for part in text_blocks(with_leading_space(texts), BLOCK_BYTES):
            ids, edges = codec.encode_block(part, check)
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                own = ids[a:b]
                counts.append(b - a + 2)
                ids_digests.append(hashlib.sha256(begin + own.astype("<u4").tobytes() + end).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(own)).hexdigest())
        return [counts, ids_digests, text_digests]

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, compute, fields, id_col, text_col, BLOCK_BYTES)
