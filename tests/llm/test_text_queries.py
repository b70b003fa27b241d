"""The named text results: their folds, thresholds and columns, against plain Python.

All texts and labels are made up for these tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from shoplytics.llm import queries

WORDS = {
    "en": "the of and to in that with from which there this have would about".split(),
    "de": "der die und das nicht auch eine wird durch sich über werden können".split(),
    "fr": "le les des une dans est pour avec cette être plus très après où".split(),
}


def fold(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents in three languages, half of them shouting junk, with labels that say so."""
    rng, folder, docs, labels = random.Random(8), tmp_path_factory.mktemp("corpus"), [], []
    for i in range(400):
        lang, good = rng.choice(list(WORDS)), rng.random() < 0.5
        words = [rng.choice(WORDS[lang]) for _ in range(rng.randint(30, 60))]
        text = " ".join(words) if good else " ".join(f"{w} BUY!!! $$$" for w in words)
        docs.append((i, text, lang if i % 9 else None, "s"))
        labels.append((i, int(good), 0))
    docs += [(400, None, "en", "s"), (401, "", None, None), (402, "12 34 !!", "de", "s")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder), docs, dict((i, q) for i, q, _ in labels)


def test_languages_of_held_out_documents(spark, corpus):
    folder, docs, _ = corpus
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert len(found) == len(docs)
    for i, text, lang, _ in docs:
        row = found[i]
        assert row.held_out == (fold(i, 3) == 1) and 0 <= row.score <= 1
        if re.search(r"[^\W\d_]", text or ""):
            assert lang in (None, row.lang_pred)
        else:
            assert row.lang_pred == "und"


def test_quality_of_held_out_documents(spark, corpus):
    folder, docs, good = corpus
    found = queries.document_quality(spark, folder).collect()
    assert len(found) == len(docs)
    for r in found:
        assert r.held_out == (fold(r.doc_id, 4) == 2) and r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1
    held = [r for r in found if r.held_out and r.doc_id in good]
    assert sum(r.predicted == good[r.doc_id] for r in held) > 0.95 * len(held)


def log_kt(zeros: int, ones: int) -> float:
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


class PlainContextTree:
    """Context-tree weighting with dictionaries: a node is the bytes before and the bits so far."""

    DEPTH = 5

    def __init__(self, texts):
        self.counts, self.longer = defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for before, bits in self.steps(text):
                for i, bit in enumerate(bits):
                    for depth in range(self.DEPTH + 1):
                        node = before[self.DEPTH - depth :], bits[:i]
                        self.counts[node][bit] += 1
                        if depth:
                            self.longer[node[0][1:], node[1]].add(node)
        self.weights = {}

    def steps(self, text):
        line = b"\xff" * self.DEPTH + text.encode() + b"\xff"
        for i in range(self.DEPTH, len(line)):
            yield line[i - self.DEPTH : i], tuple(line[i] >> k & 1 for k in range(7, -1, -1))

    def weight(self, node):
        """ln of the node's weighted probability of the training texts, and its share without longer contexts."""
        if node not in self.weights:
            own = log_kt(*self.counts[node])
            if len(node[0]) == self.DEPTH:
                self.weights[node] = own, 1.0
            else:
                below = sum(self.weight(n)[0] for n in self.longer[node])
                total = math.log(0.5) + max(own, below) + math.log1p(math.exp(-abs(own - below)))
                self.weights[node] = total, math.exp(math.log(0.5) + own - total)
        return self.weights[node]

    def one(self, before, bits):
        zeros, ones = self.counts.get((before, bits), (0, 0))
        return (ones + 0.5) / (zeros + ones + 1)

    def score(self, text):
        total = 0.0
        for before, bits in self.steps(text):
            for i, bit in enumerate(bits):
                chance = None
                for depth in range(self.DEPTH, -1, -1):
                    node = before[self.DEPTH - depth :], bits[:i]
                    if node in self.counts:
                        stop = self.weight(node)[1] if chance is not None else 1.0
                        chance = stop * self.one(*node) + (1 - stop) * (chance or 0.0)
                chance = 0.5 if chance is None else chance
                total += math.log10(chance if bit else 1 - chance)
        return total


def test_log_probabilities_match_a_plain_context_tree(spark, tmp_path):
    rng = random.Random(9)
    texts = ["".join(rng.choice("ab Bé") for _ in range(rng.randint(0, 25))) for _ in range(40)] + [None, "zz top"]
    docs = list(enumerate(texts))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    low = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in docs}
    learned = [t for i, t in low.items() if fold(i, 5) != 1]
    tree = PlainContextTree(learned)
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t), None] for i, t in low.items()}
    counts = Counter(w for i, ws in tokens.items() if fold(i, 5) != 1 for w in ws)
    for r in queries.document_log_probabilities(spark, str(tmp_path)).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for w in own)
        assert r.held_out == (fold(r.doc_id, 5) == 1)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), counts.total())
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(tree.score(low[r.doc_id]))


def test_pseudonym_key_comes_from_the_session(spark):
    """Without a setting, the key is made up anew in each process."""
    made = queries.pseudonym_key(spark)
    assert len(made) == 64 and made == queries.pseudonym_key(spark)
    spark.conf.set("spark.shoplytics.key", "mine")
    try:
        assert queries.pseudonym_key(spark) == b"mine"
    finally:
        spark.conf.unset("spark.shoplytics.key")
