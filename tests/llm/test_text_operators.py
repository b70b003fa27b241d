"""The text operators against plain versions on small tables built here.

All texts, numbers and credentials below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplytics.llm import (
    context_tree,
    inner_products,
    language,
    licenses,
    packing,
    passage_quality,
    pieces,
    pseudonyms,
    quality_rules,
    simhash,
)
from shoplytics.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_file
from shoplytics.llm.textblocks import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [
    None, "", " ", "\n\n", "word", "  a  b ", "tab\tand\r\nfeed", "É ß ñ é", "🤖 ok", "<|endoftext|> <s> ▁x", "\x00z",
    "it's we'll I'm'sab", "same line\nsame line\nother\nsame line", "THE SAME TEXT", "the same text", "the same text",
    "a b c a b c a b c", "x" * 700, "long text of words " * 3000, "100% #1 | <b> & $5 *",
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows with repeated ids and rows, a null id, and extra columns named like results."""
    rows = [(i, t, i % 3, "x") for i, t in enumerate(ODD)] + [(3, ODD[3], 0, "x"), (4, "word", 1, "x"), (None, "word two", 1, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, print string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def by_text(docs, result):
    """Each (text, result row), joined on unique ids."""
    texts = {r.doc_id: r.text for r in docs.collect()}
    return [(texts[r.doc_id], r) for r in result.collect() if r.doc_id not in (3, 4, None)]


def test_fingerprints_and_groups(docs, empty):
    result = simhash.near_duplicates(docs)
    prints = {}
    for text, row in by_text(docs, result):
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.fingerprint == f"{want:016x}"
        prints[row.doc_id] = want
    rows = result.collect()
    assert len(rows) == docs.count()
    component = {r.doc_id: r.component_id for r in rows}
    assert component[13] == component[14] == component[15] == 13
    assert component[0] == component[1] == component[3] == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_links_equal_comparing_all_pairs():
    rng = np.random.default_rng(5)
    points = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    points = np.unique(np.concatenate([points, points[:900] ^ np.uint64(5), points[:300] ^ np.uint64(9 << 20)]))
    group = simhash.link_points(points, 2)
    parent = list(range(len(points)))
    for i, j in zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 2), strict=True):
        a, b = simhash._root(np.array(parent), i), simhash._root(np.array(parent), j)
        parent[max(a, b)] = int(min(a, b))
    assert [int(simhash._root(np.array(parent), i)) for i in range(len(points))] == group.tolist()
    tree, leaves = simhash.build_tree(points[::7], 3, 2)
    together = set()
    for _, rows in simhash.route(points, tree, 2):
        together |= {(i, j) for i in rows for j in rows[np.bitwise_count(points[rows] ^ points[i]) <= 2]}
    close = zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 2), strict=True)
    assert leaves > 1 and set(close) <= together


def test_quality_measures(docs, empty):
    for text, row in by_text(docs, quality_rules.judged(docs)):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == want
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (row.base_failed and row.kept)
    assert quality_rules.judged(empty).count() == 0


def test_ablations_count_what_a_rule_alone_costs(docs):
    entries = quality_rules.ledger(docs)
    got = {(r.version, r.rule): r.lost_alone for r in quality_rules.ablations(entries).collect()}
    rows = [r.failures for r in entries.collect()]
    assert got[1, "few_words"] == sum(f & quality_rules.policy_mask(1) == 1 for f in rows)


def test_piece_ids_and_text(docs, empty):
    path = tokenizer_file(PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for text, row in by_text(docs, pieces.encode_documents(docs, path)):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert pieces.encode_documents(empty, path).count() == 0
    rng, codec = random.Random(1), pieces.load_codec(path)
    for _ in range(300):
        text = "".join(rng.choice("abehrst \n▁é🤖1.") for _ in range(rng.randint(1, 40))).replace("▁", " ")
        assert codec.encode_one(("▁" + text).replace(" ", "▁")) == library.encode(text)


@pytest.mark.parametrize("added_tokens", [True, False])
def test_packing_holds_every_id_once(docs, empty, added_tokens):
    path, capacity = tokenizer_file(BYTE_TOKENIZER), 64
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = not added_tokens
    rows = packing.pack_documents(docs, path, capacity=capacity, added_tokens=added_tokens).collect()
    ids = {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(piece.tobytes()), len(ids[r.doc_id]))
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= capacity and set(filled) == set(range(len(filled)))
    assert sum(filled.values()) == sum(len(ids[r.doc_id]) for r in docs.collect())
    assert packing.pack_documents(empty, path).count() == 0


def test_word_cache_stays_within_its_bytes():
    """Words of a script without spaces are long and rarely repeat."""
    tokenizer = packing.ByteTokenizer(tokenizer_file(BYTE_TOKENIZER))
    cache, rng = tokenizer.caches[True], random.Random(6)
    cache.limit_bytes = 1 << 16
    for _ in range(30):
        texts = pa.array(["".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(400)) for _ in range(10)])
        for block in text_blocks(texts):
            tokenizer.encode_block(block, added_tokens=True)
        assert cache.word_bytes + cache.flat.nbytes < 2 << 16


def test_ids_match_the_library_on_mixed_scripts():
    path = tokenizer_file(BYTE_TOKENIZER)
    tokenizer, library, rng = packing.ByteTokenizer(path), Tokenizer.from_file(path), random.Random(7)
    parts = ["a", "b ", "é", " ", "  ", "\n", "\u00a0", "\u3000", "\u2009", "Привет", "好的", "。", "2.", "'s", "<|endoftext|>", "<|endof", "🤖", "\u0085"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    for block in text_blocks(pa.array(texts)):
        ids, edges = tokenizer.encode_block(block, added_tokens=True)
        for i, want in enumerate(library.encode_batch(texts[block.first : block.first + block.n], add_special_tokens=False)):
            assert ids[edges[i] : edges[i + 1]].tolist() == want.ids


def test_shortest_pack_first_places_everything():
    rng = random.Random(2)
    for _ in range(50):
        histogram = {rng.randint(1, 100): rng.randint(1, 40) for _ in range(rng.randint(1, 30))}
        placed = Counter()
        for p in packing.shortest_pack_first(histogram, 100):
            assert p.count > 0 and sum(n * k for n, k in p.runs) <= 100
            for length, each in p.runs:
                placed[length] += each * p.count
        assert placed == histogram


def test_pseudonyms_keep_format_and_restore(spark, docs, empty):
    text = (
        "Call +1 (212) 555-0142 or mail jo.doe@example.com, card 4111 1111 1111 1111, born 1990-02-28 or 31.12.1989, "
        'IBAN DE89 3704 0044 0532 0130 00, ssn 123-45-6789, host 10.0.0.7, password=hunter2hunter, 1234 and 4111111111111112'
    )
    mine = spark.createDataFrame([(1, text), (2, f"again {text}")], "doc_id long, text string")
    one, two = pseudonyms.pseudonymise(mine, b"k").orderBy("doc_id").collect()
    assert two.text == f"again {one.text}" and one.text.endswith("1234 and 4111111111111112")
    for value in ("555-0142", "jo.doe", "4111 1111 1111 1111", "1990-02-28", "123-45-6789", "10.0.0.7", "hunter2"):
        assert value not in one.text
    card = re.sub(" ", "", re.search(r"card ([0-9 ]{19})", one.text)[1])
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    back = pseudonyms.pseudonymise(pseudonyms.pseudonymise(mine, b"k"), b"k", restore=True)
    assert {r.text for r in back.collect()} == {text, f"again {text}"}
    same = {(r.doc_id, r.text) for r in pseudonyms.pseudonymise(docs, b"k").select("doc_id", "text").collect()}
    assert same == {(r.doc_id, r.text) for r in docs.collect()}
    assert pseudonyms.pseudonymise(empty, b"k").count() == 0


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("card ", "4111 1111 1111 1111", " 12/26"),
        ("5 ", "4111 1111 1111 1111", ""),
        ("AB12 ", "4111 1111 1111 1111", ""),
        ("", "3782 822463 10005", " 12"),
        ("", "DE89 3704 0044 0532 0130 00", " CODE"),
        ("password=", "correcthorse", ""),
        ("token: ", "abcdefghij" * 30, "."),
    ],
)
def test_values_beside_other_numbers_and_long_ones_are_replaced(before, value, after):
    text = before + value + after
    new, found = pseudonyms.Pseudonymiser(b"k").replace(text)
    assert new.startswith(before) and new.endswith(after) and len(new) == len(text) and sum(found) == 1
    own = new[len(before) : len(new) - len(after)]
    assert sum(a == b for a, b in zip(own, value, strict=True)) < 0.6 * len(value)
    assert pseudonyms.Pseudonymiser(b"k", restore=True).replace(new)[0] == text


@pytest.mark.parametrize(
    "spellings",
    [
        ["+1 212 555 0142", "+12125550142", "+1 (212) 555-0142"],
        ["+49 30 1234567", "+49301234567", "+49-30-1234567"],
        ["1990-02-28", "28.02.1990", "28.2.1990", "02/28/1990", "28/02/1990"],
        ["1990-02-03", "03.02.1990", "02/03/1990", "2/3/1990"],
        ["2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8a2e:0370:7334"],
    ],
)
def test_one_value_has_one_pseudonym_in_every_spelling(spellings):
    """All spellings lead to the same value, and each restores to its own, but for leading zeros."""
    there, back = pseudonyms.Pseudonymiser(b"k"), pseudonyms.Pseudonymiser(b"k", restore=True)
    plain = set()
    for value in spellings:
        new, found = there.replace(f"on {value} it")
        assert sum(found) == 1 and value not in new
        own = new[3:-3]
        if ":" not in value:
            restored = back.replace(new)[0]
            assert f"on {value} it" in (restored, re.sub(r"\b0", "", restored))
        numbers = [int(n) for n in re.findall("[0-9]+", own)]
        if "-" in value[4:5]:
            plain.add(tuple(numbers))
        elif re.search("[./]", value):
            day_first = "." in value or int(value.split("/")[0]) > 12
            plain.add((numbers[2], *(numbers[1::-1] if day_first else numbers[:2])))
        else:
            plain.add(own if ":" in own else re.sub("[^0-9]", "", own))
    assert len(plain) == 1


@pytest.mark.parametrize(
    ("before", "value"),
    [
        ("password=", "p@ssw0rd!x"),
        ("ghp_", "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5P6q7R8"),
        ("Authorization: Bearer ", "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0NTYifQ.abcDEF123456_-xyz"),
        ("host ", "2001:db8::8a2e:370:7334"),
    ],
)
def test_tokens_and_long_addresses_are_replaced(before, value):
    new, found = pseudonyms.Pseudonymiser(b"k").replace(f"{before}{value} end")
    assert sum(found) == 1 and value not in new and new.startswith(before) and new.endswith(" end")
    assert pseudonyms.Pseudonymiser(b"k", restore=True).replace(new)[0] == f"{before}{value} end"


def test_clock_times_and_scoped_names_stay():
    for text in ("at 12:30:45 or 08:15", "std::sort and a::b", "fade::bead", "ratio 100:1", "v1.2.3.4.5"):
        assert pseudonyms.Pseudonymiser(b"k").replace(text)[0] == text


def test_texts_without_digits_still_have_their_secrets_replaced(spark):
    row = spark.createDataFrame([(1, "password=correcthorse")], "doc_id long, text string")
    assert pseudonyms.pseudonymise(row, b"k").first().text != "password=correcthorse"


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000])
def test_feistel_is_a_permutation(size):
    there, back = pseudonyms.Feistel(b"k"), pseudonyms.Feistel(b"k", restore=True)
    moved = [there.permute(i, size, "f") for i in range(size)]
    assert sorted(moved) == list(range(size)) and [back.permute(i, size, "f") for i in moved] == list(range(size))


def test_license_statements(spark, docs, empty):
    texts = [
        "Released under the MIT License.", "Apache License, Version 2.0 and CC BY-NC 4.0; cc-by-nc", "nothing here",
        "under the GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: BSD-3-Clause",
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["mit", "apache-2,cc-by-nc", "", "lgpl-2.1", "bsd-3"]
    assert [(r.n_base, r.first_word, r.last_word) for r in rows][:3] == [(1, 1, 1), (3, 0, 11), (0, None, None)]
    for text, row in by_text(docs, licenses.scan_licenses(docs)):
        assert row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))
    assert licenses.scan_licenses(empty).count() == 0


def test_a_keyword_that_begins_a_text_counts_whatever_text_is_before_it(spark):
    texts = ["ends in a letter", "cc by nc", "ends in é", "Apache License Version 2", "7"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = licenses.scan_licenses(table).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.labels) for r in rows] == [
        (0, None, ""), (1, 0, "cc-by-nc"), (0, None, ""), (1, 0, "apache-2"), (0, None, ""),
    ]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("SPDX-License-Identifier: MIT OR Apache-2.0", "apache-2 mit"),
        ("SPDX-License-Identifier: Apache-2.0 AND BSD-3-Clause", "apache-2 bsd-3"),
        ("dual licensed under MIT and GPL-2.0", "gpl-2 mit"),
        ("Licensed under the MIT or Apache License 2.0", "apache-2 mit"),
        ("licensed under the Apache License", "apache"),
        ("licensed under the Apache License, Version 2.0", "apache-2"),
        ("released under the BSD, MIT and ISC licenses", "bsd isc mit"),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC", "apache-2 isc mit"),
        (f"Neither the name of {'a very long company name ' * 20} may be used to endorse or promote products", "bsd-3"),
    ],
)
def test_all_licences_of_a_list(text, labels):
    spaced = " ".join(["", *re.findall("[0-9a-z]+", text.lower()), ""])
    assert " ".join(sorted({d.label for d in licenses.detect(spaced.encode())})) == labels


def test_short_licence_names():
    named = {
        "Licensed under the GPL version 2": "gpl-2", "released under the GNU GPL v3": "gpl-3", "license: GPL-3.0": "gpl-3",
        "licensed under LGPL 2.1": "lgpl-2.1", "licensed under MPL 2.0": "mpl-2", "released under the GNU GPLv3": "gpl-3",
        "the GPL license": "gpl", "licensed under the GPL License, Version 2": "gpl-2", "under the terms of the LGPL": "lgpl",
        "licensed under LGPLv2.1": "lgpl-2.1", "license: LGPLv3": "lgpl-3", "licensed under LGPLv2": "lgpl",
        "available under the AGPL": "agpl-3", "license: AGPL-3.0-only": "agpl-3", "license: AGPL-1.0": "agpl-1",
        "the MPL license": "mpl", "license: MPL-1.1": "mpl-1.1", "license: EPL-2.0": "epl-2", "licensed under EPL 1.0": "epl-1",
        "distributed under the EPL": "epl", "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2",
        "GNU General Public License (GPL) version 2": "gpl-2", "Mozilla Public License (MPL) 2.0": "mpl-2",
        "the GPL and the MPL differ": "",
    }
    for text, label in named.items():
        spaced = " " + " ".join(re.findall("[0-9a-z]+", text.lower())) + " "
        assert ",".join({d.label for d in licenses.detect(spaced.encode())}) == label, text


def test_detections_within_others_of_their_priority_go():
    rng = random.Random(4)
    for _ in range(500):
        found = {
            licenses.Detection(start := rng.randint(0, 12), start + rng.randint(1, 6), rng.randint(1, 9), rng.choice("ab"))
            for _ in range(rng.randint(0, 12))
        }
        want = {
            one for one in found
            if not any(
                o.start <= one.start and one.end <= o.end and o.priority >= one.priority
                and (o.start, o.end, o.priority) != (one.start, one.end, one.priority)
                for o in found
            )
        }
        assert set(licenses.without_contained(found)) == want


def test_language_on_held_out_documents(spark, sf_small, docs, empty):
    table = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    filters = language.train(table.filter(~language.held_out("doc_id", 3, 1)))
    kept_out = table.filter(language.held_out("doc_id", 3, 1)).select("doc_id", "lang")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert language.identify(table, filters).join(kept_out, "doc_id").agg(right).first()[0] > 0.95
    found = {text: row.lang_pred for text, row in by_text(docs, language.identify(docs, filters))}
    assert found[None] == found[""] == found[" "] == "und"
    nothing = language.train(table.filter("false"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(empty, filters).count() == 0


def test_quality_on_held_out_documents(spark, sf_small, docs, empty):
    table = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    model = passage_quality.train(table, labels.filter(~language.held_out("doc_id", 4, 2)))
    judged = passage_quality.score(table, model).join(labels.filter(language.held_out("doc_id", 4, 2)), "doc_id")
    right = F.avg(((F.col("score") >= 0.7).cast("int") == F.col("quality")).cast("int"))
    assert judged.agg(right).first()[0] > 0.9
    scores = [r.score for r in passage_quality.score(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert passage_quality.score(empty, model).count() == 0


def test_top_inner_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "SHARD_ROWS", 100)
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=4).astype(np.float32).round(1).tolist() for i in range(700)}
    odd = [(700, None), (800, [1.0, None, 0.0, 0.0]), (900, [float("nan")] * 4), (1000, [1.0]), (701, [])]
    repeated = [(100, vectors[100])] * 2
    table = spark.createDataFrame([*vectors.items(), *odd, *repeated], "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in inner_products.top_inner_products(table, F.col("vec_id") % 100 == 0).collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    want = {}
    for q in range(0, 700, 100):
        rows = [*whole.items(), *[(100, whole[100])] * 2]
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in rows if i != q)
        want |= {(q, k): (i, -s) for k, (s, i) in enumerate(scores[:10], 1)}
    assert got == want


def test_inner_products_among_many_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "SHARD_ROWS", 60)
    rng = np.random.default_rng(5)
    places = rng.integers(-4, 5, size=(6, 3))
    vectors = {i: ([2.0, 2.0, 1.0] if i % 3 == 0 else (places[i % 6] + rng.integers(0, 3, 3) / 4).tolist()) for i in range(900)}
    rows = [(i, v, i, "x") for i, v in vectors.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, region int, score string")
    found = inner_products.top_inner_products(table, F.col("vec_id") % 20 == 0, k=5)
    want = set()
    for q in range(0, 900, 20):
        scores = sorted((-sum(int(1024 * a) * int(1024 * b) for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found.collect()} == want
    assert inner_products.top_inner_products(table.filter("false"), F.lit(True)).count() == 0


def test_inner_products_of_large_vectors(spark):
    rows = [(0, [1e5] * 64), (1, [1e5] * 64), (2, [-7e4] * 64), (3, [0.5] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = inner_products.top_inner_products(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, int(64 * 1024**2 * 1e5 * x)) for i, x in ((1, 1e5), (3, 0.5), (2, -7e4))]
    with pytest.raises(Exception, match="(?i)overflow|too large|too big"):
        too_large = spark.createDataFrame([(0, [1e9]), (1, [1e9])], table.schema)
        inner_products.top_inner_products(too_large, F.col("vec_id") == 0).collect()


def test_baseline_scores_and_probabilities(docs, empty):
    result = context_tree.score_texts(docs, F.col("doc_id") % 5 != 1)
    rows = docs.collect()
    tokens = {(r.doc_id, r.text): [*WORD.findall(lower(r.text)), None] for r in rows}
    counts = Counter(t for r in rows if r.doc_id is not None and r.doc_id % 5 != 1 for t in tokens[r.doc_id, r.text])
    total = sum(counts.values())
    for text, row in by_text(docs, result):
        own = tokens[row.doc_id, text]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert row.base_score == pytest.approx(base) and row.score < 0
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
    assert context_tree.score_texts(empty, F.lit(True)).count() == 0


def test_chances_of_all_next_bytes_sum_to_one():
    block = next(context_tree.text_blocks(context_tree.pa.array(["abracadabra", "abra", "cabra"] * 3)))
    keys, counts = context_tree._count(context_tree.sequences(block)[0], 1)
    after = np.unique(keys >> 8)[0] << 8
    every = np.arange(256) | after
    keys, counts = context_tree._merge([(keys, counts), (every, np.zeros(256, np.int64))])
    tops = context_tree.top_levels(*context_tree.top_sums(keys, counts))
    logs = context_tree.log_probabilities(keys, counts, *tops)
    assert np.sum(10.0 ** logs[(keys >> 8 << 8) == after]) == pytest.approx(1)
