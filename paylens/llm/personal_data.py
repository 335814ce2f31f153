"""Personal data in texts, including disguised identifiers, as spans of the source text.

Plain identifiers are matched in the text itself. Then a chain of rewriting steps undoes disguises:
look-alike characters, spelled digits, and written-out "at" and "dot". Each step remembers which source
characters its output stands for, so identifiers found in the rewritten text are reported where
they really are. A disguised find is added unless a plain one already covers it.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, with the letter each stands for.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТУХЅІЈаеорсухѕіјԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοικνρυα",
                       "ABEKMHOPCTYXSIJaeopcyxsijdqwABEZHIKMNOPTYXoiknpua"))
INVISIBLE = "­͏​‌‍⁠﻿"
# Full-width forms, mathematical letters and digits, and digits of other scripts are folded by Unicode's own tables.
FOLDABLE = re.compile(f"[{''.join(LOOK_ALIKES)}{INVISIBLE}٠-٩۰-۹०-९＀-･𝐀-𝟿]")

# Digits in English, German, French and Spanish.
SPELLED = {word: str(digit) for digit, words in enumerate((
    "zero oh null zéro cero", "one eins un uno", "two zwei zwo deux dos", "three drei trois tres", "four vier quatre cuatro",
    "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho",
    "nine neun neuf nueve")) for word in words.split()}
_DIGIT = "|".join(sorted(SPELLED, key=len, reverse=True))
SPELLED_RUN = re.compile(rf"(?:{_DIGIT})(?:[ ,-]{{1,2}}(?:double |triple )?(?:{_DIGIT}|[0-9]+)(?!\w)){{3,}}")
PLUS = re.compile(r"(?<!\w)(?:plus|más) $")
SPELLED_PART = re.compile(r"(double |triple )?(\w+)")

_OPEN, _CLOSE = r"\s?[\[({<]\s?", r"\s?[\])}>]\s?"
_DOT, _AT = "dot|punkt|point|punto", "at|ät|arroba|arobase"
DOTS = re.compile(rf"(?<=\w)(?:{_OPEN}(?:{_DOT}|\.){_CLOSE}|[ _](?:{_DOT})[ _]| \. )(?=\w)")
DOT_SIGNS = (*_DOT.split("|"), " . ", ".]", ".)", ".}", ".>")
ATS = re.compile(rf"(?<=\w)(?:{_OPEN}(?:{_AT}|@|a){_CLOSE}|[ _](?:{_AT})[ _]| ?@ ?)(?=\w)")
HOST_SIGN = re.compile(r"\.[A-Za-z]")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers written plainly: (kind, start, end), leftmost and without overlap within a kind."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, last := domain.end()))
        at = text.find("@", max(at + 1, last))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


class Rewritten:
    """A text with some parts replaced, which can tell where its characters come from."""

    def __init__(self, text: str, changes: list[tuple[int, int, str]]):
        """``changes`` are (start, end, replacement) in ascending order."""
        parts, at, size, self.starts, self.changes = [], 0, 0, [], []
        for start, end, new in changes:
            parts += [text[at:start], new]
            size += start - at
            self.starts.append(size)
            self.changes.append((size + len(new), start, end))
            size, at = size + len(new), end
        self.text = "".join([*parts, text[at:]])

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span of the source that this text's characters from start to end stand for."""
        return self._at(start)[0], self._at(end - 1)[1]

    def _at(self, position: int) -> tuple[int, int]:
        k = bisect_right(self.starts, position) - 1
        while k >= 0 and self.changes[k][0] == self.starts[k]:  # nothing is left of a removed part
            if self.changes[k][0] <= position:
                break
            k -= 1
        if k < 0:
            return position, position + 1
        stop, start, end = self.changes[k]
        return (start, end) if position < stop else (end + position - stop, end + position - stop + 1)


def _folds(text: str) -> list[tuple[int, int, str]]:
    """Look-alike characters; invisible ones go."""
    return [(m.start(), m.end(), "" if m[0] in INVISIBLE else LOOK_ALIKES.get(m[0]) or unicodedata.normalize(
        "NFKC", m[0] if unicodedata.digit(m[0], None) is None else str(unicodedata.digit(m[0])))) for m in FOLDABLE.finditer(text)]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Runs of at least four spelled digits, not all the same. One as long as a phone number gets a leading plus."""
    found = []
    for m in SPELLED_RUN.finditer(text):
        start, parts = m.start(), SPELLED_PART.findall(m[0])
        if len({d for _, d in parts}) == 1 or start and text[start - 1].isalnum():
            continue
        digits = "".join(SPELLED.get(d, d) * {"double ": 2, "triple ": 3}.get(times, 1) for times, d in parts)
        plus = PLUS.search(text[max(0, start - 6):start])
        plain_phone = 9 <= len(digits) <= 15 and not (len(digits) >= 13 and _luhn(digits))
        found.append((start - len(plus[0]) if plus else start, m.end(), "+" * bool(plus or plain_phone) + digits))
    return found


def _dots(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), ".") for m in DOTS.finditer(text)] if any(w in text for w in DOT_SIGNS) else []


def _ats(text: str, before_dots: Rewritten) -> list[tuple[int, int, str]]:
    """Written-out "at" before a host name. The bare word counts only beside another sign of an address."""
    found = []
    for m in ATS.finditer(text) if HOST_SIGN.search(text) else ():
        host = HOST.match(text, m.end())
        if host and m[0] != "@":
            bare = m[0].strip(" _").isalpha() and m[0][0] in " _"
            start, end = before_dots.source(*host.span())
            name = re.search(r"[A-Za-z0-9._%+-]{1,64}$", text[max(0, m.start() - 64):m.start()])
            if not bare or end - start > len(host[0]) or name and re.search(r"[0-9._]", name[0]):
                found.append((*m.span(), "@"))
    return found


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All identifiers of a text: (kind, start, end, whether plain), by kind in the order of KINDS, then start."""
    text = text or ""
    plain = plain_spans(text)
    chain, now = [], text
    for step in (_folds, _spelled_digits, _dots, _ats):
        low = now if step is _folds else now.lower()
        changes = step(low if len(low) == len(now) else now, *chain[-1:] if step is _ats else ())
        chain.append(Rewritten(now, changes) if changes or step is _dots else None)
        now = chain[-1].text if chain[-1] else now
    found = {(*span, True) for span in plain}
    if now != text:
        for kind, start, end in plain_spans(now):
            for step in reversed(chain):
                start, end = step.source(start, end) if step else (start, end)
            if not any(k == kind and a <= start and end <= b for k, a, b in plain):
                found.add((kind, start, end, False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), *s[1:3]))


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType()), T.StructField("plain", T.BooleanType())]))


def personal_data() -> Callable[[Column | str], Column]:
    """A function of a text column that gives all its identifiers as an array of spans.

    Positions count code points and ends are exclusive. Null and empty texts have none.
    """
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "plain")
        return pa.array([[dict(zip(names, s)) for s in find_spans(t.as_py())] for t in texts],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])))

    return F.arrow_udf(find, SPANS)
