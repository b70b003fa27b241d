"""Replaces personal data by keyed pseudonyms of the same format.

Patterns find candidates and validators confirm them: card and account numbers
by their check digits, dates by the calendar, addresses by their ranges. The
value is then permuted by a keyed Feistel network within the set of valid values
of its format. Under one key equal values get equal pseudonyms in every
document, so records stay linked, and `restore=True` with the key undoes it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from bisect import bisect_left
from collections.abc import Sequence
from functools import lru_cache
from ipaddress import ip_address
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame

from shoplytics.llm.textblocks import TextBlock, byte_class, map_texts

ROUNDS = 8
KINDS = ("secret", "email", "iban", "address", "date", "phone", "ssn", "card")
#: Bytes of which every candidate has one: digits, `:`, `=` and `@`. Tokens without a name in front need a digit.
_TRIGGER = byte_class((0x30, 0x3A), (0x3D, 0x3D), (0x40, 0x40))
_FIND = re.compile(
    r"""
      (?P<secret>(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}(?![0-9A-Za-z])
        |(?=[A-Za-z_-]*[0-9])(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_(?:live|test)_|sk-)[0-9A-Za-z_-]{16,}
        |(?=[A-Za-z_-]*[0-9])eyJ[0-9A-Za-z_-]{8,}\.[0-9A-Za-z_-]{8,}\.[0-9A-Za-z_-]{8,}
        |(?i:bearer)[ ](?=[A-Za-z._~+/-]*[0-9])[0-9A-Za-z._~+/-]{16,}
        |(?i:password|passwd|secret|token|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?[^\s"'<>&,;]{7,}[^\s"'<>&,;.:)\]}]))
    | (?P<email>(?<![0-9A-Za-z._%+-])[0-9A-Za-z_%+-][0-9A-Za-z._%+-]{0,80}@[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*\.[A-Za-z]{2,})
    | (?P<iban>(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[ ]?[0-9A-Z]{4}){2,7}(?:[ ]?[0-9A-Z]{1,3})?(?![0-9A-Za-z]))
    | (?P<address>(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])
        |(?<![0-9A-Za-z:.])(?=[A-Fa-f:]*[0-9])[0-9A-Fa-f]{3,4}:[0-9A-Fa-f:]{1,34}[0-9A-Fa-f](?![0-9A-Za-z:]|\.[0-9]))
    | (?P<date>(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}(?P<mark>[./])[0-9]{1,2}(?P=mark)[0-9]{4})(?![0-9]|[./-][0-9]))
    | (?P<ssn>(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9]))
    | (?P<phone>(?<![0-9])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}
        |(?:\([0-9]{3}\)[ ]?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})(?![0-9]))
    | (?P<card>(?<![0-9])(?=[0-9]{4})[0-9](?:[ -]?[0-9]){12,18}(?![0-9]))
    """,
    re.VERBOSE,
)
#: Lengths of card numbers, the most usual first.
_CARD_DIGITS = (16, 15, 14, 13, 19, 18, 17)
#: For each digit character the digits of its double, added up.
_DOUBLED = bytes(sum(divmod(2 * max(0, c - 48), 10)) if c < 58 else 0 for c in range(256))
#: What stays in front of a secret: a known start of such tokens, or a name and what assigns it.
_TOKEN_START = re.compile(r"AKIA|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_(?:live|test)_|sk-|eyJ|(?i:bearer) ")
#: Country codes of phone numbers: 1 and 7, these, and otherwise three digits.
_TWO_DIGIT_COUNTRIES = (
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
    "81 82 84 86 90 91 92 93 94 95 98"
).split()
_ASSIGNED = re.compile(r"""(.*?[=:]\s{0,3}["']?)(.*)""", re.DOTALL)
#: First and last year of dates that are replaced.
_YEARS = 1900, 2099


class Feistel:
    """A keyed permutation of the integers below any size."""

    def __init__(self, key: bytes, restore: bool = False):
        self.key, self.restore = hashlib.blake2b(key).digest(), restore

    def permute(self, value: int, size: int, format_name: str) -> int:
        """The place `value` takes among the `size` values of a format.

        Both halves lie below the root of the size, rounded up; a result beyond
        the size is permuted again until it lies within, which keeps the map one to one.
        """
        if size < 2:
            return value
        half = isqrt(size - 1) + 1
        while True:
            left, right = divmod(value, half)
            for i in reversed(range(ROUNDS)) if self.restore else range(ROUNDS):
                if self.restore:
                    left, right = (right - self._mix(i, left, half, format_name)) % half, left
                else:
                    left, right = right, (left + self._mix(i, right, half, format_name)) % half
            value = left * half + right
            if value < size:
                return value

    def _mix(self, i: int, half: int, size: int, format_name: str) -> int:
        """A keyed number below `size`, as evenly spread for long values as for short ones."""
        said = self.key + f"{format_name}:{i}:{half}".encode()
        return int.from_bytes(hashlib.shake_256(said).digest(size.bit_length() // 8 + 16), "big") % size


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    digits = payload.encode()
    return str(-(sum(digits[::-2].translate(_DOUBLED)) + sum(digits[-2::-2]) - 48 * (len(digits) // 2)) % 10)


def _iban_check(country: str, account: str) -> str:
    number = "".join(str(int(c, 36)) for c in f"{account}{country}00")
    return f"{98 - int(number) % 97:02d}"


@lru_cache(maxsize=1)
def _late_days() -> list[int]:
    """The dates whose day can't be read as a month."""
    first, last = dt.date(_YEARS[0], 1, 1), dt.date(_YEARS[1], 12, 31)
    return [n for n in range(first.toordinal(), last.toordinal() + 1) if dt.date.fromordinal(n).day > 12]


class Pseudonymiser:
    """Replaces the confirmed values of a text."""

    def __init__(self, key: bytes, restore: bool = False):
        self.feistel = Feistel(key, restore)

    def _characters(self, value: str, name: str) -> str:
        """Permute ASCII letters among letters and digits among digits; all else and capitals stay."""
        number, size = 0, 1
        for c in value:
            if c.isascii() and c.isalnum():
                base = 10 if c.isdigit() else 26
                number, size = number * base + (int(c) if base == 10 else ord(c.lower()) - 97), size * base
        number, out = self.feistel.permute(number, size, f"{name}{size}"), []
        for c in reversed(value):
            if c.isascii() and c.isalnum():
                number, digit = divmod(number, 10 if c.isdigit() else 26)
                c = str(digit) if c.isdigit() else chr(digit + (65 if c.isupper() else 97))
            out.append(c)
        return "".join(reversed(out))

    @staticmethod
    def _openings(value: str) -> list[str]:
        """`value` and what is left of it as groups go from its end: a number may follow the one sought."""
        ends = [i for i, c in enumerate(value) if c in " -"]
        return [value, *(value[:i] for i in reversed(ends))]

    @staticmethod
    def _refill(pattern: str, characters: str) -> str:
        """`characters` in the places of the letters and digits of `pattern`."""
        rest = iter(characters)
        return "".join(next(rest) if c.isalnum() else c for c in pattern)

    def secret(self, value: str) -> str | None:
        start = _TOKEN_START.match(value)
        name, own = (start[0], value[start.end() :]) if start else _ASSIGNED.fullmatch(value).groups()
        return name + self._characters(own, "secret")

    def email(self, value: str) -> str | None:
        own, _, top = value.rpartition(".")
        return f"{self._characters(own, 'email')}.{top}"

    def iban(self, value: str) -> str | None:
        for part in self._openings(value):
            plain = part.replace(" ", "")
            country, check, account = plain[:2], plain[2:4], plain[4:]
            if len(account) >= 11 and _iban_check(country, account) == check:
                account = self._characters(account, f"iban{country}")
                return self._refill(part, country + _iban_check(country, account) + account) + value[len(part) :]
        return None

    def address(self, value: str) -> str | None:
        try:
            plain = ip_address(value if ":" in value else ".".join(str(int(p)) for p in value.split(".")))
        except ValueError:
            return None
        moved = self.feistel.permute(int(plain), 1 << plain.max_prefixlen, "address")
        return str(type(plain)(moved))

    def _moved_date(self, date: dt.date) -> dt.date:
        """The date's pseudonym. Days up to the 12th stay among themselves.

        So a date whose day can be told from its month keeps that, and a date reads the
        same way round before and after.
        """
        if date.day <= 12:
            at = (date.year - _YEARS[0]) * 144 + date.month * 12 + date.day - 13
            at = self.feistel.permute(at, (_YEARS[1] - _YEARS[0] + 1) * 144, "early date")
            return dt.date(_YEARS[0] + at // 144, at // 12 % 12 + 1, at % 12 + 1)
        days = _late_days()
        at = bisect_left(days, date.toordinal())
        return dt.date.fromordinal(days[self.feistel.permute(at, len(days), "late date")])

    def date(self, value: str) -> str | None:
        """The same pseudonym for a date in every format: with dots the day comes first, with strokes the
        month, unless only the other order is a date."""
        first, second, third = map(int, re.findall(r"[0-9]+", value))
        iso = value[4] == "-"
        day_first = not iso and (first > 12 or ("." in value and second <= 12))
        year, month, day = (first, second, third) if iso else (third, second, first) if day_first else (third, first, second)
        if not _YEARS[0] <= year <= _YEARS[1]:
            return None
        try:
            moved = self._moved_date(dt.date(year, month, day))
        except ValueError:
            return None
        if iso:
            return moved.isoformat()
        mark = "." if "." in value else "/"
        width = 2 if re.match(r"[0-9]{2}[./][0-9]{2}[./]", value) else 1
        first, second = (moved.day, moved.month) if day_first else (moved.month, moved.day)
        return f"{first:0{width}d}{mark}{second:0{width}d}{mark}{moved.year}"

    def phone(self, value: str) -> str | None:
        """Permutes the digits after the country's code, however they are grouped."""
        digits = re.sub(r"[^0-9]", "", value)
        code = ""
        if value[0] == "+":
            code = digits[: 1 if digits[0] in "17" else 2 if digits[:2] in _TWO_DIGIT_COUNTRIES else 3]
        own = digits[len(code) :]
        if not 7 <= len(own) <= 14:
            return None
        return self._refill(value, code + self._characters(own, "phone"))

    def ssn(self, value: str) -> str | None:
        if value[:3] in ("000", "666") or value[0] == "9" or value[4:6] == "00" or value[7:] == "0000":
            return None
        area, group, serial = map(int, value.split("-"))
        at = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        at, serial = divmod(self.feistel.permute(at, 898 * 99 * 9999, "ssn"), 9999)
        area, group = divmod(at, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def card(self, value: str) -> str | None:
        parts = {len(plain := p.replace(" ", "").replace("-", "")): (p, plain) for p in self._openings(value)}
        for part, plain in filter(None, map(parts.get, _CARD_DIGITS)):
            if luhn_digit(plain[:-1]) == plain[-1]:
                payload = plain[0] + self._characters(plain[1:-1], f"card{plain[0]}")
                return self._refill(part, payload + luhn_digit(payload)) + value[len(part) :]
        return None

    def replace(self, text: str) -> tuple[str, list[int]]:
        """The text with every confirmed value replaced, and how many of each of `KINDS`."""
        found, out, done, at = [0] * len(KINDS), [], 0, 0
        while match := _FIND.search(text, at):
            kind = next(k for k in KINDS if match[k] is not None)
            new = getattr(self, kind)(match[0])
            if new is None:  # a value may begin inside what only looked like one
                at = match.start() + 1
                continue
            found[KINDS.index(kind)] += 1
            out += text[done : match.start()], new
            done = at = match.end()
        return "".join([*out, text[done:]]), found


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    restore: bool = False,
    carry: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each row's text with pseudonyms for its personal data, and `n_<kind>` counts of what was replaced.

    Columns named in `carry` follow unchanged; none of them may be named like a count.
    Repeated rows each get a row, and an empty table gives an empty result.

    A phone number, date or address has one pseudonym in all its spellings. Texts keep
    their length but for addresses and dates, whose numbers vary in width. A null text
    stays null with zero counts. The key is the only secret: whoever holds it can
    restore the values (IPv6 addresses in their shortest spelling, some dates with
    leading zeros that they lacked), except where digits
    beside a value form another valid one with its pseudonym.
    """

    def compute(block: TextBlock) -> list:
        swap = Pseudonymiser(key, restore)
        hits = np.concatenate([[0], np.cumsum(_TRIGGER[block.data], dtype=np.int64)])[block.offsets]
        texts, counts = [], []
        for i, some in enumerate(np.diff(hits).tolist()):
            text = block.text(i).decode()
            text, found = swap.replace(text) if some else (text, [0] * len(KINDS))
            texts.append(text)
            counts.append(found)
        return [texts, *np.array(counts).T]

    fields = "_replaced string, " + ", ".join(f"n_{kind} long" for kind in KINDS)
    replaced = map_texts(docs, compute, fields, id_col, text_col, keep_null="_replaced", carry=carry)
    return replaced.withColumnRenamed("_replaced", text_col)
