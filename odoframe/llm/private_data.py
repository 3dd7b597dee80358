"""Personal data in texts, found from anchors.

One Aho-Corasick pass finds the characters and cues that any match must hold: the
at-sign, a plus or digit, a URL's scheme end, the word IBAN.  From each anchor a
small parser expands to both sides and validates what it finds, so text without
anchors costs one pass, and no input makes a parser go back over long stretches.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import chain

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans that start together are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban")

SPAN_TYPE = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()))
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
FOUR_NUMBERS = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@:]++:[^\s/?#@]++@")
IBAN = re.compile(r"[ :#.]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor, kind in chain([("@", "at"), ("+", "plus"), ("://", "scheme"), ("IBAN", "iban"), ("Iban", "iban"), ("iban", "iban")], ((d, "digit") for d in "0123456789")):
        automaton.add_word(anchor, kind)
    automaton.make_automaton()
    return automaton


def _run_start(text: str, end: int, least: int, allowed: frozenset[str]) -> int:
    while end > least and text[end - 1] in allowed:
        end -= 1
    return end


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def valid_iban(code: str) -> bool:
    code = code.replace(" ", "")
    return len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans as (start, index in KINDS, end), sorted; code points, end exclusive.

    Matches of one kind don't overlap: each kind looks on from the end of its last match,
    valid or not.
    """
    found = []
    after = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        after[kind] = end
        if valid:
            found.append((start, KINDS.index(kind), end))

    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= after["ip"]:
                if m := FOUR_NUMBERS.match(text, last):
                    take("ip", last, m.end(), all(map(_is_byte, m[0].split("."))))
                else:
                    after["ip"] = DIGITS.match(text, last).end()
            if last >= after["card"] and (m := SPACED_DIGITS.match(text, last)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", last, m.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "at":
            start = _run_start(text, last, after["email"], LOCAL_PART)
            if start < last and (m := DOMAIN.match(text, last + 1)):
                take("email", start, m.end(), True)
        elif anchor == "plus":
            if last >= after["phone"] and (m := PHONE.match(text, last)):
                take("phone", last, m.end(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "scheme":
            if last >= after["login"] and (m := LOGIN.match(text, last + 1)):
                take("login", _run_start(text, last - 2, after["login"], SCHEME), m.end(), True)
        elif last >= after["iban"] and (m := IBAN.match(text, last + 1)):
            take("iban", m.start(1), m.end(1), valid_iban(m[1]))
    return sorted(found)


@F.pandas_udf(SPAN_TYPE)
def private_spans(texts: pd.Series) -> pd.Series:
    """Spans of every text, by start, then kind as in ``KINDS``; none for null."""
    return texts.map(lambda t: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_spans(t)] if t else [])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def list_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_private_data(docs: DataFrame, *, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with the personal data of every whole text in ``spans_col``, which replaces a column of that name.

    Kinds: email addresses, IPv4 addresses, payment card numbers, international phone
    numbers, URLs with a login, and account numbers (IBAN) after that word.  Null and
    empty texts have no spans.
    """
    return docs.withColumn(spans_col, private_spans(F.col(text_col)))
