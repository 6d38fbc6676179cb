"""Find and mask personal data, disguised data included, at exact places of the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.columns import small_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# Possessive parts and the look-behind keep the time linear in the length of digit and letter runs.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?+[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> Iterator[Span]:
    """Undisguised data: leftmost matches of each kind that don't overlap, in the order of KINDS."""
    end = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) < 3 or len(part) == 3 and part <= "255" for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            yield "phone", *m.span()


# Cyrillic and Greek letters that look like Latin ones, each above its likeness.
_LIKE = str.maketrans("аеорсухіјѕԁһквмнтАВЕКМНОРСТУХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcyxijsdhkbmhtABEKMHOPCTYXIJSaopvikABEZHIKMNOPTYX")
_DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
           "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = "|".join(_DIGITS)
#: Scripts and symbols with look-alikes of ASCII characters, and characters without width.
_ODD = re.compile("[­Ͱ-ԯ٠-٩۰-۹​-―⁠-⁤﻿！-～\U0001d400-\U0001d7ff]")
_UNSEEN = "­​-‏⁠-⁤﻿"
#: What any disguise of at, dot, digits or plus has; most texts have none of it. A spelled digit by itself is none:
#: in numbers and addresses the next digit, spelled or not, follows after signs that may separate them.
_HINT = re.compile(rf"""dot | \sat\s++(?:[a-z0-9-]++\.)++[a-z]{{2}} | [\[({{<]\s*+(?:at|\.)\s*+[\])}}>] | \bplus[\s-]++(?:[0-9]|(?:{_WORD})\b)
  | \b(?:{_WORD})\b[ ().,-]++(?:[0-9]|(?:{_WORD})\b) | [0-9][ ().,-]++(?:{_WORD})\b
  | [0-9][oil][0-9] | [{_UNSEEN}]""", re.VERBOSE)
_EDIT = re.compile(rf"""
    (?P<at>[\[({{<]\s*+at\s*+[\])}}>] | (?<=\s)at(?=\s++[a-z0-9-]++(?:\.[a-z0-9-]++)*+\s*+(?:[\[({{<]\s*+)?+dot\b))
  | (?P<bare_at>(?<=\s)at(?=\s++(?:[a-z0-9-]++\.)++[a-z]{{2}}))
  | (?P<dot>[\[({{<]\s*+(?:dot|\.)\s*+[\])}}>] | (?<=\s)dot(?=\s))
  | (?P<plus>\bplus(?=[\s-]++(?:[0-9]|(?:{_WORD})\b)))
  | (?P<digit>\b(?:{_WORD})\b)
  | (?P<zero>(?<=[0-9])o(?=[0-9])) | (?P<one>(?<=[0-9])[il](?=[0-9]))
  | (?P<unseen>[{_UNSEEN}]+)""", re.VERBOSE)
#: Ends in what can hardly be a plain word: a name with a digit, a sign or a spelled dot inside.
_NAME = re.compile(r"[a-z][a-z-]*+(?=[._%+0-9]|\W+dot\W)(?:\W+dot\W+)?[a-z0-9._%+-]*(?<=[a-z0-9])\Z")
_SPOKEN = re.compile(r"[0-9](?:[ .,-]{0,3}[0-9]){8,14}(?![0-9])")


def ascii_likeness(text: str) -> str:
    """Each look-alike character replaced by the ASCII character it looks like; places stay the same."""
    def likeness(m: re.Match) -> str:
        if "‐" <= m[0] <= "―":
            return "-"
        c = unicodedata.normalize("NFKC", m[0]).translate(_LIKE)
        return str(unicodedata.decimal(c)) if len(c) == 1 and c.isdecimal() else c if len(c) == 1 else m[0]

    return _ODD.sub(likeness, text)


def small_letters(text: str) -> str:
    """The text in lower case; places stay the same."""
    return text.replace("İ", "I").lower()  # the only letter that would become two


class Normalised:
    """A text with disguises undone, and the way back from its places to those of the source."""

    def __init__(self, source: str) -> None:
        self.source = source
        seen = ascii_likeness(source)
        self.at: list[int] = []  # where each piece starts in the normalised text
        self.pieces: list[tuple[int, int, bool]] = []  # its source span, and whether it was rewritten
        out, length, done = [], 0, 0

        def add(text: str, start: int, end: int, rewritten: bool) -> None:
            nonlocal length
            if text:
                self.at.append(length)
                self.pieces.append((start, end, rewritten))
                out.append(text)
                length += len(text)

        small = small_letters(seen)
        for m in _EDIT.finditer(small):
            start, end = m.span()
            kind = m.lastgroup
            if kind == "bare_at":
                if not _NAME.search(small[max(0, start - 80):start].rstrip()):
                    continue
                kind = "at"
            left, right = start, end
            if kind in ("at", "dot"):  # the blanks around go too
                while left > done and seen[left - 1].isspace():
                    left -= 1
            if kind in ("at", "dot", "plus"):
                while right < len(seen) and seen[right].isspace():
                    right += 1
            add(seen[done:left], done, left, False)
            to = {"at": "@", "dot": ".", "plus": "+", "zero": "0", "one": "1", "unseen": ""}.get(kind)
            add(_DIGITS[m[0]] if to is None else to, start, end, True)
            done = right
        add(seen[done:], done, len(seen), False)
        self.text = "".join(out)

    def to_source(self, start: int, end: int) -> tuple[int, int]:
        def piece(place: int) -> tuple[int, int]:
            k = bisect_right(self.at, place) - 1
            first, last, rewritten = self.pieces[k]
            return (first, last) if rewritten else (first + place - self.at[k], first + place - self.at[k] + 1)

        return piece(start)[0], piece(end - 1)[1]

    def spoken_digits(self, start: int, end: int) -> int:
        """Rewritten pieces within a span of the normalised text."""
        return sum(p[2] for p in self.pieces[bisect_right(self.at, start) - 1:bisect_right(self.at, end - 1)])


def disguised_spans(text: str, plain: list[Span]) -> Iterator[Span]:
    """Data that shows only when disguises are undone, at its places in the source."""
    if not _ODD.search(text) and not _HINT.search(small_letters(text)):
        return
    normal = Normalised(text)
    found = list(plain_spans(normal.text))
    # Numbers read out aloud often lack the plus sign.
    found += [("phone", *m.span()) for m in _SPOKEN.finditer(normal.text) if normal.spoken_digits(*m.span()) >= 7
              and not any(s < m.end() and m.start() < e for _, s, e in found)]
    for kind, start, end in found:
        first, last = normal.to_source(start, end)
        if text[first:last] != normal.text[start:end] and not any(
                k == kind and s <= first and last <= e for k, s, e in plain):
            yield kind, first, last


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add found: an array of (kind, start, end, plain), in code points with the end exclusive.

    plain spans match a pattern as they stand; the others were disguised by look-alike letters, spelled
    digits or words for the signs. Before a domain with real dots, "at" stands for the sign only after a name
    with a digit, a sign or a spelled dot inside (ann.lee at example.com): after a plain word it can't be told
    from "meet at example.com", and nothing is found. Spans are sorted by kind as in KINDS, then by start. A null or empty
    text has none. Other columns and repeated rows stay as they are.
    """
    small_batches(docs)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,plain:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([_all_spans(t or "") for t in texts], dtype="object")

    return docs.withColumn("found", spans("text"))


def _all_spans(text: str) -> list[dict]:
    plain = list(plain_spans(text))
    every = [(*s, True) for s in plain] + [(*s, False) for s in sorted(set(disguised_spans(text, plain)))]
    every.sort(key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
    return [dict(zip(("kind", "start", "end", "plain"), s)) for s in every]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every span found by its kind in angle brackets; overlapping spans become one, named by the first."""
    small_batches(docs)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _mask(t) for t in texts], dtype="object")

    return docs.withColumn("text", masked("text"))


def _mask(text: str) -> str:
    out, done = [], 0
    for s in sorted(_all_spans(text), key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= done:
            out += [text[done:s["start"]], f"<{s['kind'].upper()}>"]
        done = max(done, s["end"])
    return "".join([*out, text[done:]])


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and a checksum of the plain spans of each document, and all its spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("found", lambda s: s.plain)
    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
