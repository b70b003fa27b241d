"""A ledger of quality rules: measure once, judge by versioned policies.

One pass over the texts takes every measurement. Each rule is then evaluated
once, and its failures are kept as one bit per rule beside the measurements. A
policy is a set of rules, so applying one, comparing versions or asking what a
single rule costs are bitwise operations on the stored ledger; the texts are
not read again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.textblocks import (
    NOT_SPACE,
    TextBlock,
    Words,
    byte_class,
    map_texts,
    mix64,
    word_keys,
    words,
)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_shouted long, n_cells long"
)
_NOT_FEED = ~byte_class((0x0A, 0x0A))
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CHARACTER = ~byte_class((0x80, 0xBF))
_CAPITAL = byte_class((0x41, 0x5A))
_SMALL = byte_class((0x61, 0x7A))


@dataclass(frozen=True)
class Rule:
    """A rule's name and the condition, over the measurements, under which a text fails it."""

    name: str
    fails: Column


def rules() -> list[Rule]:
    """All rules; the place in this list is the rule's bit, so new rules go at the end."""
    c = F.col
    return [
        Rule("few_words", c("n_words") < 50),
        Rule("repeated_phrases", 100 * c("n_repeat_words") > 50 * c("n_words")),
        Rule("symbol_noise", c("n_symbols") > c("n_words")),
        Rule("shouting", 100 * c("n_shouted") > 50 * c("n_words")),
        Rule("repeated_lines", 2 * c("n_dup_lines") > F.greatest(c("n_words") / 25, F.lit(6))),
        Rule("cell_fragments", 100 * c("n_cells") > 30 * c("n_words")),
        Rule("odd_word_length", (c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 20 * c("n_words"))),
    ]


#: Rules that each version of the policy applies.
POLICIES = {
    1: ("few_words", "repeated_phrases"),
    2: ("few_words", "repeated_phrases", "symbol_noise", "shouting", "cell_fragments", "odd_word_length"),
}


def policy_mask(version: int) -> int:
    """The bits of the rules that a policy version applies."""
    bit = {rule.name: 1 << i for i, rule in enumerate(rules())}
    return sum(bit[name] for name in POLICIES[version])


def _sums(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many true entries each text's bytes have."""
    return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[offsets])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs again among `keys`."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again


def _duplicate_lines(block: TextBlock) -> np.ndarray:
    lines = words(block, _NOT_FEED)
    wordy = np.concatenate([[0], np.cumsum(NOT_SPACE[block.data], dtype=np.int64)])
    kept = wordy[lines.ends] > wordy[lines.starts]
    lines = Words(lines.starts[kept], lines.ends[kept], lines.doc[kept])
    keys = word_keys(block.data, lines) ^ mix64(lines.doc.astype(np.uint64))
    doc_of_distinct = lines.doc[np.unique(keys, return_index=True)[1]]
    return lines.per_doc(block.n) - np.bincount(doc_of_distinct, minlength=block.n)


def _repeated_words(block: TextBlock, found: Words, keys: np.ndarray) -> np.ndarray:
    """Words inside three-word windows that occur at least twice in their text."""
    covered = np.zeros(len(keys), bool)
    if len(keys) >= 3:
        windows = np.flatnonzero(found.doc[2:] == found.doc[:-2])
        chained = mix64(keys[:-2] + np.uint64(1)) + keys[1:-1]
        chained = mix64(mix64(chained) + keys[2:]) ^ mix64(found.doc[2:].astype(np.uint64) + np.uint64(7))
        again = windows[_repeats(chained[windows])]
        for shift in range(3):
            covered[again + shift] = True
    return np.bincount(found.doc[covered], minlength=block.n)


def measure(block: TextBlock) -> list[np.ndarray]:
    """The columns of `MEASURES` for a block of texts."""
    data, offsets = block.data, block.offsets
    found = words(block, NOT_SPACE)
    inside = NOT_SPACE[data]
    capitals = np.concatenate([[0], np.cumsum(_CAPITAL[data], dtype=np.int32)])
    smalls = np.concatenate([[0], np.cumsum(_SMALL[data], dtype=np.int32)])
    shouted = (capitals[found.ends] - capitals[found.starts] > 1) & (smalls[found.ends] == smalls[found.starts])
    bars = (found.ends - found.starts == 1) & (data[found.starts] == ord("|"))
    return [
        found.per_doc(block.n),
        _sums(inside & _CHARACTER[data], offsets),
        _sums(_SYMBOLS[data], offsets),
        _duplicate_lines(block),
        _repeated_words(block, found, word_keys(data, found)),
        np.bincount(found.doc[shouted], minlength=block.n),
        np.bincount(found.doc[bars], minlength=block.n),
    ]


def ledger(
    docs: DataFrame, carry: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each row's measurements and `failures`, whose bit i says that rule i failed.

    A null or empty text has no words and zero for every measurement. Repeated
    rows each get a row; other columns follow if `carry` names them.
    """
    measured = map_texts(docs, measure, MEASURES, id_col, text_col, carry=carry)
    bits = [F.when(rule.fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(rules())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def passes(version: int) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablations(entries: DataFrame) -> DataFrame:
    """For each policy version and rule of it: texts that fail, and texts that fail nothing else.

    The ledger is first counted by its failure bits, of which there are few
    combinations; `lost_alone` is what the policy would keep without that rule.
    """
    counts = entries.groupBy("failures").agg(F.count("*").alias("texts"))
    spark = entries.sparkSession
    bit = {rule.name: 1 << i for i, rule in enumerate(rules())}
    wanted = spark.createDataFrame(
        [(v, policy_mask(v), name, bit[name]) for v, names in POLICIES.items() for name in names],
        "version int, mask long, rule string, bit long",
    )
    failed = F.col("failures").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failures").bitwiseAND(F.col("mask")) == F.col("bit")
    return (
        # One row for each combination of bits against one for each rule: both bounded by the rules.
        wanted.join(counts, failed, "left")
        .groupBy("version", "rule")
        .agg(
            F.coalesce(F.sum("texts"), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(alone, F.col("texts"))), F.lit(0)).alias("lost_alone"),
        )
    )


def judged(
    docs: DataFrame,
    version: int = max(POLICIES),
    carry: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The ledger with `base_failed` (the first policy's verdict) and `kept` (this version's)."""
    return ledger(docs, carry, id_col, text_col).withColumns(
        {"base_failed": ~passes(1), "kept": passes(1) & passes(version)}
    )
