"""Finds licence statements by ordered signature rules.

Texts are reduced to their words, so punctuation and line breaks inside a
statement don't matter. Rules are regular expressions over those words, ordered
by how exact a statement they describe. A rule runs only on texts that hold its
keyword. Where detections overlap, one that lies within another of the same or
a higher priority is dropped: "GNU Lesser General Public License" names the
lesser licence and not the general one too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from shoplytics.llm.textblocks import ALPHANUMERIC, TextBlock, map_texts, words

#: Phrases that name a licence by themselves; each holds the first part of its label as a word.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: What may stand between a short name and its version: "GPL 2", "GPLv2", "GPL license, version 2".
_VERSION = r"(?: licen[sc]e)?(?: version| ?v)? ?"

#: Label, keywords, how the licence is named in running text, and its identifier in tags.
NAMES = [
    ("mit", "mit", r"(?:mit|expat)(?: x11)?", "mit"),
    ("apache-2", "apache", r"apache(?: software)?(?: public)?(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?", "apache 2 0"),
    ("apache", "apache", r"apache(?: software)?(?!(?: software)?(?: licen[sc]e)?(?: version| v)? ?[12])", "apache"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: licen[sc]e)?(?: version)? 1 1", "apache 1 1"),
    ("gpl-2", "general", r"gnu general public licen[sc]e(?: gpl)?(?: version| v)? ?2(?: 0)?", "gpl 2 0(?: only| or later)?"),
    ("gpl-3", "general", r"gnu general public licen[sc]e(?: gpl)?(?: version| v)? ?3(?: 0)?", "gpl 3 0(?: only| or later)?"),
    ("gpl", "general", r"gnu general public licen[sc]e", "gpl"),
    ("gpl-2", "gpl gpl2 gplv2", rf"(?:gnu )?gpl{_VERSION}2(?: 0)?", "gplv2"),
    ("gpl-3", "gpl gpl3 gplv3", rf"(?:gnu )?gpl{_VERSION}3(?: 0)?", "gplv3"),
    ("gpl", "gpl", r"(?:gnu )?gpl", "gpl"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public licen[sc]e(?: lgpl)?(?: version| v)? ?2 1", "lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", "lesser", r"gnu lesser general public licen[sc]e(?: lgpl)?(?: version| v)? ?3(?: 0)?", "lgpl 3 0(?: only| or later)?"),
    ("lgpl", "lesser", r"gnu (?:lesser|library) general public licen[sc]e", "lgpl"),
    ("agpl-3", "affero", r"gnu affero general public licen[sc]e(?: version| v)? ?(?:3(?: 0)?)?", "agpl 3 0(?: only| or later)?"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", rf"(?:gnu )?lgpl{_VERSION}2 1", "lgpl 2 1"),
    ("lgpl-3", "lgpl lgpl3 lgplv3", rf"(?:gnu )?lgpl{_VERSION}3(?: 0)?", "lgpl 3 0"),
    ("lgpl", "lgpl lgpl2 lgplv2", r"(?:gnu )?lgpl(?:v?2)?", "lgpl"),
    ("agpl-1", "agpl agplv1", rf"agpl{_VERSION}1(?: 0)?", "agpl 1 0(?: only| or later)?"),
    ("agpl-3", "agpl agpl3 agplv3", rf"(?:gnu )?agpl(?:{_VERSION}3(?: 0)?)?", "agpl 3 0"),
    ("gfdl", "documentation", r"gnu free documentation licen[sc]e", "gfdl 1 [123]"),
    ("bsd-2", "bsd", r"(?:simplified|2 clause|freebsd) bsd", "bsd 2 clause"),
    ("bsd-3", "bsd", r"(?:new|modified|revised|3 clause) bsd", "bsd 3 clause"),
    ("bsd-4", "bsd", r"(?:original|4 clause) bsd", "bsd 4 clause"),
    ("bsd", "bsd", r"bsd(?: style)?", "0?bsd"),
    ("isc", "isc", r"isc", "isc"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?1 1", "mpl 1 1"),
    ("mpl-2", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?", "mpl 2 0"),
    ("epl-1", "eclipse", r"eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?", "epl 1 0"),
    ("epl-2", "eclipse", r"eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?", "epl 2 0"),
    ("mpl-1.1", "mpl mpl1 mplv1", rf"mpl{_VERSION}1 1", "mpl 1 1"),
    ("mpl-2", "mpl mpl2 mplv2", rf"mpl{_VERSION}2(?: 0)?", "mpl 2 0"),
    ("mpl", "mpl", r"mpl", "mpl"),
    ("epl-1", "epl epl1 eplv1", rf"epl{_VERSION}1(?: 0)?", "epl 1 0"),
    ("epl-2", "epl epl2 eplv2", rf"epl{_VERSION}2(?: 0)?", "epl 2 0"),
    ("epl", "epl", r"epl", "epl"),
    ("cddl", "cddl", r"(?:common development and distribution licen[sc]e )?cddl", "cddl 1 [01]"),
    ("cpl-1", "common", r"common public licen[sc]e(?: version)?(?: 1 0)?", "cpl 1 0"),
    ("eupl", "european", r"european union public licen[sc]e", "eupl 1 [12]"),
    ("cecill", "cecill", r"cecill", "cecill 2 [01]"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] [05])?", "cc by nc sa [1-4] [05]"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] [05])?", "cc by nc nd [1-4] [05]"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] [05])?", "cc by nc [1-4] [05]"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] [05])?", "cc by sa [1-4] [05]"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] [05])?", "cc by nd [1-4] [05]"),
    ("cc-by", "cc", r"cc by(?: [1-4] [05])?", "cc by [1-4] [05]"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike", "cc by nc sa"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s", "cc by nc nd"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial", "cc by nc"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike", "cc by sa"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s", "cc by nd"),
    ("cc-by", "commons", r"creative commons attribution", "cc by"),
    ("unlicense", "unlicense", r"unlicense", "unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl", "wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)?", "zlib"),
    ("boost", "boost", r"boost software licen[sc]e(?: version)?(?: 1 0)?", "bsl 1 0"),
    ("artistic", "artistic", r"artistic licen[sc]e(?: version)?(?: [12] 0)?", "artistic [12] 0"),
    ("python", "python", r"python software foundation licen[sc]e(?: version)?(?: 2)?", "(?:psf|python) 2 0"),
    ("ofl-1.1", "sil", r"sil open font licen[sc]e(?: version)?(?: 1 1)?", "ofl 1 1"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e", "ms pl"),
    ("odbl", "odbl", r"(?:open database licen[sc]e )?odbl", "odbl 1 0"),
    ("afl-3", "academic", r"academic free licen[sc]e(?: version| v)?(?: ?3(?: 0)?)?", "afl 3 0"),
    ("apsl-2", "apple", r"apple public source licen[sc]e(?: version)?(?: 2 0)?", "apsl 2 0"),
    ("beerware", "beerware", r"beerware", "beerware"),
    ("blueoak", "oak", r"blue oak model licen[sc]e(?: 1 0 0)?", "blueoak 1 0 0"),
    ("busl-1.1", "business", r"business source licen[sc]e(?: version)?(?: 1 1)?", "busl 1 1"),
    ("cpal-1", "attribution", r"common public attribution licen[sc]e(?: version)?(?: 1 0)?", "cpal 1 0"),
    ("ecl-2", "educational", r"educational community licen[sc]e(?: version)?(?: 2 0)?", "ecl 2 0"),
    ("elastic-2", "elastic", r"elastic licen[sc]e(?: version| v)?(?: ?2(?: 0)?)?", "elastic 2 0"),
    ("freetype", "freetype", r"freetype(?: project)?", "ftl"),
    ("ipl-1", "ibm", r"ibm public licen[sc]e(?: version)?(?: 1 0)?", "ipl 1 0"),
    ("json", "json", r"json licen[sc]e", "json"),
    ("lppl", "latex", r"latex project public licen[sc]e(?: version)?(?: 1 3[ac]?)?", "lppl 1 [0-3][ac]?"),
    ("mit-0", "mit", r"mit no attribution", "mit 0"),
    ("mulan-2", "mulan", r"mulan (?:permissive software licen[sc]e|psl)(?: version| v)?(?: ?2)?", "mulanpsl 2 0"),
    ("ncsa", "illinois", r"university of illinois(?: ncsa)? open source licen[sc]e", "ncsa"),
    ("openrail", "openrail", r"(?:creativeml |bigcode |bigscience )?open ?rail(?: m)?", "openrail"),
    ("openssl", "openssl", r"openssl", "openssl"),
    ("osl-3", "open", r"open software licen[sc]e(?: version| v)?(?: ?3(?: 0)?)?", "osl 3 0"),
    ("php", "php", r"php(?: licen[sc]e)?(?: version)?(?: 3 01?)?", "php 3 01?"),
    ("postgresql", "postgresql", r"postgresql", "postgresql"),
    ("qpl", "qpl", r"(?:q public licen[sc]e )?qpl", "qpl 1 0"),
    ("ruby", "ruby", r"ruby", "ruby"),
    ("sspl-1", "side", r"server side public licen[sc]e(?: version| v)?(?: ?1)?", "sspl 1 0"),
    ("unicode", "unicode", r"unicode(?: data files)?", "unicode (?:dfs 201[56]|3 0)"),
    ("upl-1", "universal", r"universal permissive licen[sc]e(?: version| v)?(?: ?1 0)?", "upl 1 0"),
    ("vim", "vim", r"vim", "vim"),
    ("w3c", "w3c", r"w3c(?: software(?: notice)?)?(?: and document)?", "w3c"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e(?: version)?(?: 2 1)?", "zpl 2 1"),
]

_TAGGED = r"spdx licen[sc]e identifier"
_UNDER = (
    r"(?:licen[sc]ed|released|distributed|available|published|provided|redistributed|covered) under"
    r"(?: either)?(?: of)?(?: the)?(?: terms of)?(?: the)?"
)

#: How a name is used, from the most exact statement down: priority and form.
FORMS = [
    (9, _TAGGED + " {tag}"),
    (7, _UNDER + r" {name}(?: international| unported)?(?: licen[sc]e)?"),
    (6, r"under the terms of (?:the )?{name}(?: licen[sc]e)?"),
    (5, r"(?:the )?{name} licen[sc]e"),
    (4, r"licen[sc]e(?: is)?(?: the)? {name}"),
]

#: Sentences from licence texts and notices: priority, label, keyword, pattern.
SENTENCES = [
    (8, "mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    (8, "isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    (8, "bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    (9, "bsd-3", "endorse", r"neither the name of (?:(?! neither the name of ).)+? may be used to endorse or promote products"),
    (9, "bsd-4", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    (8, "apache-2", "apache", r"www apache org licen[sc]es licen[sc]e 2 0"),
    (8, "mpl-2", "mozilla", r"mozilla org mpl 2 0"),
    (8, "mpl-2", "mozilla", r"subject to the terms of the mozilla public licen[sc]e v ?2 0"),
    (8, "gpl", "gnu", r"www gnu org licen[sc]es gpl(?: html| txt)?"),
    (8, "lgpl", "gnu", r"www gnu org licen[sc]es lgpl(?: html| txt)?"),
    (8, "agpl-3", "gnu", r"www gnu org licen[sc]es agpl(?: html| txt)?"),
    (7, "gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e"),
    (8, "unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    (8, "zlib", "altered", r"altered source versions must be plainly marked as such"),
    (8, "boost", "boost", r"www boost org licen[sc]e 1 0 txt"),
    (8, "cc-by", "creativecommons", r"creativecommons org licen[sc]es by [1-4] [05]"),
    (8, "cc-by-sa", "creativecommons", r"creativecommons org licen[sc]es by sa [1-4] [05]"),
    (8, "cc-by-nc", "creativecommons", r"creativecommons org licen[sc]es by nc [1-4] [05]"),
    (8, "cc-by-nd", "creativecommons", r"creativecommons org licen[sc]es by nd [1-4] [05]"),
    (8, "cc-by-nc-sa", "creativecommons", r"creativecommons org licen[sc]es by nc sa [1-4] [05]"),
    (8, "cc-by-nc-nd", "creativecommons", r"creativecommons org licen[sc]es by nc nd [1-4] [05]"),
    (8, "cc0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    (5, "public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    (3, "all-rights-reserved", "reserved", r"all rights reserved"),
    (4, "proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
    (
        4, "proprietary", "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|use) (?:(?! unauthori[sz]ed ).)+? strictly prohibited",
    ),
    (8, "apache-2", "contributor", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free"),
    (8, "gpl", "copyleft", r"the gnu general public licen[sc]e is a free copyleft licen[sc]e"),
    (8, "agpl-3", "affero", r"the gnu affero general public licen[sc]e is a free copyleft licen[sc]e"),
    (8, "lgpl-3", "incorporates", r"this version of the gnu lesser general public licen[sc]e incorporates the terms"),
    (8, "epl-2", "agreement", r"the accompanying program is provided under the terms of this eclipse public licen[sc]e"),
    (8, "artistic", "artistic", r"the intent of this document is to state the conditions under which a package may be copied"),
    (8, "wtfpl", "fuck", r"do what the fuck you want to public licen[sc]e"),
    (8, "beerware", "beer", r"you can buy me a beer in return"),
    (8, "json", "evil", r"the software shall be used for good not evil"),
    (8, "postgresql", "documentation", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    (8, "ofl-1.1", "font", r"this font software is licen[sc]ed under the sil open font licen[sc]e"),
    (8, "odbl", "opendatacommons", r"opendatacommons org licen[sc]es odbl"),
    (8, "bsd-2", "binary", r"redistributions in binary form must reproduce the above copyright notice this list of conditions"),
    (6, "noncommercial", "commercial", r"for (?:non ?commercial|research) (?:use|purposes) only"),
]
_TOP = 9


@dataclass(frozen=True)
class Signature:
    """One rule: it runs on texts that have `keyword` among their words."""

    priority: int
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]


@dataclass(frozen=True)
class Detection:
    """Where a rule matched, in words from 0, the end excluded."""

    start: int
    end: int
    priority: int
    label: str


@lru_cache(maxsize=1)
def signatures() -> dict[bytes, list[Signature]]:
    """All rules in order of priority, by keyword. Patterns match whole words between single spaces."""
    made = [(_TOP, label, label.split("-")[0], phrase) for label, phrase in PHRASES.items()]
    made += SENTENCES
    for label, keywords, name, tag in NAMES:
        if "public licen" in name:  # such a name says enough by itself
            made.append((4, label, keywords, f"(?:{name})"))
        for priority, form in FORMS:
            either = "spdx" if "{tag}" in form else keywords
            made.append((priority, label, either, form.format(name=f"(?:{name})", tag=f"(?:{tag})")))
    by_keyword: dict[bytes, list[Signature]] = {}
    for priority, label, keywords, pattern in sorted(made, key=lambda rule: -rule[0]):
        compiled = re.compile(f"(?<= ){pattern}(?= )".encode())
        for keyword in keywords.encode().split():
            by_keyword.setdefault(keyword, []).append(Signature(priority, label, keyword, compiled))
    return by_keyword


@dataclass(frozen=True)
class NamedList:
    """Several licences named at one place: how the list and each item are found, and what an item may be."""

    priority: int
    pattern: re.Pattern[bytes]
    item: re.Pattern[bytes]
    names: list[tuple[str, re.Pattern[bytes]]]

    def detect(self, spaced: bytes, word_at: np.ndarray) -> Iterable[Detection]:
        for listed in self.pattern.finditer(spaced):
            for item in self.item.finditer(spaced, listed.start("list") - 1, listed.end() + 1):
                start, end = int(word_at[item.start()]), int(word_at[item.end()])
                for label, name in self.names:
                    if name.fullmatch(item[0]):
                        yield Detection(start, end, self.priority, label)


@lru_cache(maxsize=1)
def named_lists() -> list[NamedList]:
    """Identifier expressions ("MIT OR Apache-2.0") and lists in running text ("the BSD, MIT and GPL licences")."""
    made = []
    for priority, opening, column, item in (
        (9, _TAGGED, 3, "(?:{})"), (7, _UNDER, 2, "(?:the )?(?:{})(?: licen[sc]es?)?")
    ):
        # Longer patterns first, so that a version is read together with its name.
        either = item.format("|".join(sorted((row[column] for row in NAMES), key=len, reverse=True)))
        listed = f"(?<= ){opening} (?P<list>{either}(?:(?: and| or| with)* {either})+)(?= )"
        names = [(row[0], re.compile(item.format(row[column]).encode())) for row in NAMES]
        single = re.compile(f"(?<= ){either}(?= )".encode())
        made.append(NamedList(priority, re.compile(listed.encode()), single, names))
    return made


@lru_cache(maxsize=1)
def _gate() -> re.Pattern[bytes]:
    """Finds whether a lower-cased text has any rule's keyword as a word."""
    either = b"|".join(sorted(map(re.escape, signatures()), key=len, reverse=True))
    return re.compile(rb"(?<![0-9a-z\x80-\xff])(?:" + either + rb")(?![0-9a-z\x80-\xff])")


def without_contained(found: Iterable[Detection]) -> list[Detection]:
    """Drop detections that lie within another of the same or a higher priority.

    Of two with the same place and priority both stay. One pass in order of
    start finds them: it keeps how far detections of each priority have reached.
    """
    reach = [0] * (_TOP + 1)
    kept: list[Detection] = []
    for one in sorted(set(found), key=lambda d: (d.start, -d.end, -d.priority, d.label)):
        twin = kept and (kept[-1].start, kept[-1].end, kept[-1].priority) == (one.start, one.end, one.priority)
        if twin or max(reach[one.priority :]) < one.end:
            kept.append(one)
            reach[one.priority] = max(reach[one.priority], one.end)
    return kept


def detect(spaced: bytes) -> list[Detection]:
    """Detections in lower-cased words, each with a space before and after it."""
    present = set(spaced.split())
    before = np.cumsum(np.frombuffer(spaced, np.uint8) == 0x20)
    found = []
    for keyword, rules in signatures().items():
        if keyword in present:
            for rule in rules:
                for match in rule.pattern.finditer(spaced):
                    start, end = int(before[match.start()]) - 1, int(before[match.end()]) - 1
                    found.append(Detection(start, end, rule.priority, rule.label))
    if b" under " in spaced or b" spdx " in spaced:
        for named in named_lists():
            found += named.detect(spaced, before - 1)
    return without_contained(found)


def _places(spaced: bytes, phrase: str) -> list[int]:
    """Byte positions of all places of a phrase, overlapping ones too."""
    places, sought = [], f" {phrase} ".encode()
    at = spaced.find(sought)
    while at >= 0:
        places.append(at)
        at = spaced.find(sought, at + 1)
    return places


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence statements of every whole text.

    Returns `id_col`, `n_words`; for the phrases of `PHRASES` alone `n_base` (all
    places), `first_word` and `last_word` (smallest and largest start, words from
    0, null without any) and `base_labels`; and `labels`, which adds those of the
    rules. Both lists are distinct, sorted and comma-joined. `score` is the highest
    priority found over the highest there is, 0 without a detection. Null and
    empty texts have no words. Repeated rows each get a row, other columns of
    `docs` are not read, and an empty table gives an empty result.
    """

    def compute(block: TextBlock) -> list:
        low = block.lower()
        n_words = words(low, ALPHANUMERIC).per_doc(low.n).tolist()
        gate = _gate()
        rows: list[tuple] = [(0, None, None, "", "", 0.0)] * low.n
        for i in range(low.n):
            text = low.text(i)
            if not gate.search(text):
                continue
            spaced = b" " + b" ".join(re.findall(rb"[0-9a-z\x80-\xff]+", text)) + b" "
            base = {label: _places(spaced, phrase) for label, phrase in PHRASES.items()}
            before = np.cumsum(np.frombuffer(spaced, np.uint8) == 0x20) - 1
            starts = [int(before[at]) for places in base.values() for at in places]
            found = detect(spaced)
            named = {label for label, places in base.items() if places}
            rows[i] = (
                len(starts),
                min(starts, default=None),
                max(starts, default=None),
                ",".join(sorted(named)),
                ",".join(sorted(named | {d.label for d in found})),
                max((d.priority for d in found), default=0) / _TOP,
            )
        return [n_words, *zip(*rows, strict=True)]

    fields = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    return map_texts(docs, compute, fields, id_col, text_col)
