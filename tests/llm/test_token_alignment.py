"""Token alignment against plain versions. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplytics.llm import token_alignment
from shoplytics.llm.packing import load_tokenizer
from shoplytics.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_file

TEXTS = [
    None, "", " ", "word", "  a  b ", "\n\n", "É ß ñ é", "🤖 ok", "<|endoftext|> <s>", "a ▁ b", "\x00z", "它是 好的。",
    "Привет, мир", "THE SAME text", "THE SAME text", "unbelievably long-windedness " * 40, "x" * 700,
]


def overlaps(ends_a, ends_b):
    """All pairs of tokens whose byte ranges overlap."""
    spans = [list(zip([0, *ends], ends, strict=False)) for ends in (ends_a, ends_b)]
    return [
        (i, j) for i, a in enumerate(spans[0]) for j, b in enumerate(spans[1]) if max(a[0], b[0]) < min(a[1], b[1])
    ]


@pytest.mark.parametrize("stretch", [1, 3, 64])
def test_links_are_all_overlaps(stretch):
    rng = random.Random(stretch)
    for share in (0.1, 0.6, 0.95):
        for _ in range(100):
            n = rng.randint(1, 90)
            a, b = ([*(x for x in range(1, n) if rng.random() < share), n] for _ in range(2))
            found = token_alignment.align(np.array(a), np.array(b), stretch)
            assert sorted(zip(found.link_a.tolist(), found.link_b.tolist(), strict=True)) == overlaps(a, b)
            for ends, last in ((a, found.last_a), (b, found.last_b)):
                assert [e for e, closes in zip(ends, last, strict=True) if closes] == sorted({*a} & {*b})


def plain_alignment(texts):
    """Tokens, groups and links of each text, one at a time."""
    plain = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    plain.encode_special_tokens = True
    sizes = load_tokenizer(tokenizer_file(BYTE_TOKENIZER)).token_lengths()
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))

    def piece_bytes(i):
        piece = library.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if library.is_byte(i) else piece.replace("▁", " ").encode()

    result = []
    for text in texts:
        a = plain.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = library.encode(text) if text else []
        if b"".join(map(piece_bytes, b)) != f" {text}".encode():
            a = b = []
        ends_a, ends_b = np.cumsum(sizes[a]).tolist(), np.cumsum([len(piece_bytes(i)) for i in b]).tolist()
        shared, groups = sorted({*ends_a} & {*ends_b}), []
        for start, end in zip([0, *shared], shared, strict=False):
            sides = [
                ",".join(str(i) for i, e in zip(ids, ends, strict=True) if start < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))
            ]
            groups.append("|".join(sides))
        result.append((a, b, groups, [(a[i], b[j]) for i, j in overlaps(ends_a, ends_b)]))
    return result


@pytest.mark.parametrize("table_pairs", [0, 30, 1 << 20])
def test_documents_match_a_plain_alignment(spark, table_pairs):
    """Also with repeated rows, a null id, a clashing column, and pairs that don't fit the table."""
    rows = [*enumerate(TEXTS), (3, "word"), (None, "word")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_a int").repartition(3)
    files = tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL)
    plain = plain_alignment([t for _, t in rows])
    counts = Counter(link for *_, links in plain for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = Counter()
    for (doc_id, _), (a, b, groups, links) in zip(rows, plain, strict=True):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        n_best = sum(counts[x] == best[x[1]] for x in links)
        want[doc_id, len(a), len(b), len(groups), len(links), n_best, sum(counts[x] for x in links), digest] += 1
    got = token_alignment.align_tokens(docs, *files, table_pairs=table_pairs)
    assert Counter(map(tuple, got.collect())) == want
    assert token_alignment.align_tokens(docs.filter("false"), *files, table_pairs=table_pairs).count() == 0
