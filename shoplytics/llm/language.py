"""Language identification with bit-sliced Bloom filters of character n-grams.

Training counts four-byte n-grams for each language and keeps those that make up
at least a set share of the language's text, so each language has a bounded set.
All sets share one table: a slot holds one bit for each language, and a slot's
bits are looked up together. The bits common to an n-gram's slots name every
language that holds the n-gram. Counting them over a text, less the hits that a
filter as full as a language's gives by chance, decides the language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.textblocks import TextBlock, map_texts, mix64, text_blocks

GRAM = 4
#: The least share of a language's n-grams that one of its set has; at most 1 / MIN_SHARE are kept.
MIN_SHARE = 2e-5
SLOTS = 1 << 19
HASHES = 3
#: Languages whose bits fit one table.
TABLE_LANGUAGES = 63
_FLUSH = 1 << 21
UNKNOWN = "und"

_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_BLANK = 0x20202020


def grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block's folded texts and the text of each; those of spaces alone are left out.

    Folding lower-cases Latin letters, turns other ASCII characters into spaces
    and puts a space before and after each text.
    """
    low = _FOLD[block.data]
    capital = (low >= 0x80) & (low <= 0x9E) & (low != 0x97)
    capital[1:] &= low[:-1] == 0xC3
    capital[:1] = False
    low[capital] += 0x20
    doc = np.repeat(np.arange(block.n), np.diff(block.offsets))
    padded = np.full(len(low) + block.n + 1, 0x20, np.uint8)
    at = np.arange(len(low)) + doc + 1
    padded[at] = low
    n = max(0, len(padded) - GRAM + 1)
    keys = np.zeros(n, np.uint32)
    for i in range(GRAM):
        keys = (keys << np.uint32(8)) | padded[i : n + i]
    # A text's windows start at the space before it and end at the space after it.
    first = block.offsets[:-1] + np.arange(block.n)
    owner = np.full(n, -1, np.int32)
    sizes = np.maximum(np.diff(block.offsets) + 2 - GRAM + 1, 0)
    starts = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    owner[starts] = np.repeat(np.arange(block.n, dtype=np.int32), sizes)
    kept = (owner >= 0) & (keys != _BLANK)
    return keys[kept], owner[kept]


def count_grams(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """How often each n-gram occurs in the texts of each language: `lang`, `gram`, `n`.

    Every task adds up its own counts first, so a language with most of the
    texts sends no more rows than another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def rows(lang: str) -> pa.RecordBatch:
            keys, n = totals[lang]
            return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys)), "gram": keys.astype(np.int64), "n": n})

        for batch in batches:
            langs = batch.column(0).to_pylist()
            for block in text_blocks(batch.column(1)):
                keys, owner = grams(block)
                names, of_doc = np.unique(
                    np.array(langs[block.first : block.first + block.n], object).astype(str), return_inverse=True
                )
                for i, lang in enumerate(names.tolist()):
                    own, n = np.unique(keys[of_doc[owner] == i], return_counts=True)
                    if lang in totals:
                        before, before_n = totals[lang]
                        own, back = np.unique(np.concatenate([before, own]), return_inverse=True)
                        n = np.bincount(back, np.concatenate([before_n, n]), len(own)).astype(np.int64)
                    totals[lang] = own, n
                    if len(own) > _FLUSH:
                        yield rows(lang)
                        del totals[lang]
        for lang in totals:
            yield rows(lang)

    counted = docs.select(lang_col, text_col).mapInArrow(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageFilters:
    """The shared slot tables, each for `TABLE_LANGUAGES` languages, and how full each language's is."""

    languages: list[str]
    tables: list[np.ndarray]
    chance: np.ndarray


def _slots(gram: np.ndarray) -> Iterator[np.ndarray]:
    mixed = mix64(gram.astype(np.uint64) + np.uint64(1))
    for i in range(HASHES):
        yield ((mixed >> np.uint64(20 * i)) & np.uint64(SLOTS - 1)).astype(np.int64)


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageFilters:
    """Learn the filters from rows that have a language and a text.

    What reaches the driver is bounded: at most 1 / MIN_SHARE n-grams for each language.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = count_grams(known, lang_col, text_col)
    totals = {r[0]: r[1] for r in counts.groupBy("lang").agg(F.sum("n")).collect()}
    # Most text first: the order settles ties.
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    share = F.lit(None).cast("double")
    for lang in languages:
        share = F.when(F.col("lang") == lang, F.lit(totals[lang] * MIN_SHARE)).otherwise(share)
    kept = counts.filter(F.col("n") >= share).select("lang", "gram").toArrow()
    lang_of, gram = kept.column("lang").to_pylist(), kept.column("gram").to_numpy()
    index = {lang: i for i, lang in enumerate(languages)}
    of = np.fromiter((index[lang] for lang in lang_of), np.int64, len(lang_of))
    tables = [np.zeros(SLOTS, np.int64) for _ in range(0, len(languages), TABLE_LANGUAGES)]
    for i in range(len(languages)):
        for slots in _slots(gram[of == i]):
            tables[i // TABLE_LANGUAGES][slots] |= 1 << (i % TABLE_LANGUAGES)
    full = [np.mean((tables[i // TABLE_LANGUAGES] >> (i % TABLE_LANGUAGES)) & 1) for i in range(len(languages))]
    return LanguageFilters(languages, tables, np.array(full) ** HASHES)


def has_letter(text: bytes) -> bool:
    """Whether a text has a letter of any script."""
    return any(c.isalpha() for c in text.decode(errors="replace"))


def identify(
    docs: DataFrame,
    filters: LanguageFilters,
    carry: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each row's `lang_pred` and `score`, read from its whole text alone; columns in `carry` follow.

    `score` is the language's part of all languages' corrected hits. A null or
    letterless text is `und` with score 0. A text with letters but no n-gram of
    any language gets the language with the most training text, with score 0.
    """
    n_languages = len(filters.languages)

    def compute(block: TextBlock) -> list:
        keys, owner = grams(block)
        total = np.bincount(owner, minlength=block.n)
        hits = np.zeros((block.n, n_languages))
        for t, table in enumerate(filters.tables):
            common = np.full(len(keys), -1, np.int64)
            for slots in _slots(keys):
                common &= table[slots]
            for i in range(t * TABLE_LANGUAGES, min(n_languages, (t + 1) * TABLE_LANGUAGES)):
                held = (common >> (i % TABLE_LANGUAGES)) & 1 == 1
                hits[:, i] = np.bincount(owner[held], minlength=block.n)
        hits = np.maximum(hits - total[:, None] * filters.chance, 0) / (1 - filters.chance)
        letters = np.bincount(owner, (keys & 0xFF >= 0x61) & (keys & 0xFF <= 0x7A), block.n) > 0
        names, scores = [], []
        for i in range(block.n):
            if not n_languages or not (letters[i] or has_letter(block.text(i))):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            best = int(hits[i].argmax())
            names.append(filters.languages[best])
            scores.append(float(hits[i, best] / hits[i].sum()) if hits[i, best] else 0.0)
        return [names, scores]

    return map_texts(docs, compute, "lang_pred string, score double", id_col, text_col, carry=carry)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept out of training, by the CRC-32 of its id as text.

    A null id counts as held out, so it is never learned from.
    """
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(True))
