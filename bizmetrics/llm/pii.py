"""Personal data in texts, also when it is written in disguise.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
by pattern.  A second search looks for disguised ones: look-alike letters,
digits of other scripts, invisible characters, digits spelled as words, and
"at" and "dot" written out.  It rewrites the text step by step, keeps for each
rewritten part the characters it came from, finds identifiers in the result and
reports the characters of the original text.

Offsets count code points, ends are exclusive.  A null text counts as empty.
"""

from __future__ import annotations

import bisect
import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")


def _emails(text: str):
    """Leftmost addresses; looks at each ``@`` once, so long runs of letters stay cheap."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    total = sum(int(d) for d in digits[::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of identifiers written plainly, in order."""
    spans = [(a, kind, b) for kind, a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append((m.start(), "ip", m.end()))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), "card", m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                    spans.append((m.start(), "phone", m.end()))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


#: Cyrillic, Greek and rare Latin letters, and the Latin letters that they look like.
_ALIKE = dict(zip("ſıİасеорхуіјѕԁһАВСЕНІКМОРТХУЅЈαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "siIaceopxyijsdhABCEHIKMOPTXYSJaopvikABEZHIKMNOPTYX"))
_DIGITS = {c: str(unicodedata.decimal(c)) for c in map(chr, range(0x0660, sys.maxunicode + 1)) if c.isdecimal()}
#: Other forms of one ASCII character: full-width, bold, circled, raised and so on.
_FORMS = {c: n for c in map(chr, range(0xA1, 0x20000)) if len(n := unicodedata.normalize("NFKC", c)) == 1 and "!" <= n <= "~"}
_LETTERS = str.maketrans(_FORMS | _ALIKE | _DIGITS)
_HIDDEN = "­​-‍⁠﻿"

#: Digits as words in English, French, German and Spanish.
_SPELLED = {
    word: str(k)
    for words in (
        "zero one two three four five six seven eight nine",
        "oh",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for k, word in enumerate(words.split())
}
_NUMBER = rf"\b(?:{'|'.join(sorted(_SPELLED, key=len, reverse=True))})\b"
_GAP = r"[ \t]{1,3}"
_OPEN, _CLOSE = r"[ \t]{0,3}[\[({<][ \t]{0,3}", r"[ \t]{0,3}[\])}>][ \t]{0,3}"
#: Words for "@" that mean nothing else, in Spanish, Portuguese, French and German, and words for ".".
_SIGN, _POINT = "(?:arroba|arobase|klammeraffe)", "(?:dot|punkt|point|punto)"
#: After such a word, the parts of a domain may be joined by free-standing words.
_NAMED = re.compile(rf"(?<=\w){_GAP}{_SIGN}{_GAP}([a-z0-9-]+(?:(?:{_GAP}{_POINT}{_GAP}|\.)[a-z0-9-]+)+)", re.I)
_WORD_POINT = re.compile(rf"{_GAP}{_POINT}{_GAP}", re.I)

#: Steps of the rewriting in order: what is replaced, by what, and strings of which a text must hold one
#: (in lower case) for the step to apply; with none it always does.
_STEPS = (
    (re.compile(f"[{_HIDDEN}]+"), lambda m: "", ()),
    (re.compile(rf"{_NUMBER}(?:(?:{_GAP}|-){_NUMBER})*", re.I), lambda m: "".join(_SPELLED[w] for w in re.split(r"[ \t-]+", m[0].lower())), ()),
    (re.compile(rf"\bplus{_GAP}(?=[0-9])", re.I), lambda m: "+", ("plus",)),
    (_NAMED, lambda m: "@" + _WORD_POINT.sub(".", m[1]), ("arroba", "arobase", "klammeraffe")),
    (re.compile(rf"(?<=[\w]){_OPEN}{_POINT}{_CLOSE}(?=\w)|(?<=\w){_GAP}dot{_GAP}(?=\w)", re.I), lambda m: ".", ("dot", "punkt", "point", "punto")),
    (re.compile(rf"(?<=\w){_OPEN}(?:at|@|{_SIGN}){_CLOSE}(?=\w)", re.I), lambda m: "@", ("(", "[", "{", "<")),
    (re.compile(rf"(?<=\w){_GAP}@{_GAP}(?=[A-Za-z0-9-]+\.[A-Za-z0-9])"), lambda m: "@", ("@",)),
)
#: "at" alone is a common word; it counts only if the text after it had a written "dot".
_AT = re.compile(rf"(?<=\w){_GAP}at{_GAP}(?=[A-Za-z0-9-]+\.[A-Za-z0-9])", re.I)
#: Ranges that cover all letters and digits that ``_LETTERS`` replaces; wide ranges are fast to search.
_ODD = re.compile("[ª²³¹ºĲ-ŉſıİǀ-ԯ٠-῿⁰-₟․℀-⓿⨀-⿿꘠-꯿﬩︐-\U0001ffff]")


class Rewritten:
    """A text with replaced parts, each of which knows the characters it came from."""

    def __init__(self, text: str):
        odd = not text.isascii() and _ODD.search(text)
        self.text, self.parts = text.translate(_LETTERS) if odd else text, [(0, 0, len(text), True)]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The original characters behind ``text[start:end]``."""
        at = lambda k: self.parts[bisect.bisect_right(self.parts, k, key=lambda p: p[0]) - 1]
        first, last = at(start), at(end - 1)
        return (first[1] + (start - first[0]) * first[3], last[1] + end - last[0] if last[3] else last[2])

    def replace(self, pattern: re.Pattern, by, allowed=lambda m: True) -> None:
        found = [m for m in pattern.finditer(self.text) if allowed(m)]
        if not found:
            return
        text, parts, length, done = [], [], 0, 0

        def keep(start: int, end: int) -> None:
            """Copy ``self.text[start:end]`` with the parts it consists of."""
            nonlocal length
            k = bisect.bisect_right(self.parts, start, key=lambda p: p[0]) - 1
            while start < end:
                begin, a, b, plain = self.parts[k]
                stop = min(end, self.parts[k + 1][0] if k + 1 < len(self.parts) else end)
                if stop > start:
                    parts.append((length, a + (start - begin) * plain, b, plain))
                    text.append(self.text[start:stop])
                    length += stop - start
                start, k = max(start, stop), k + 1

        for m in found:
            keep(done, m.start())
            new = by(m)
            if new:
                parts.append((length, *self.source(m.start(), m.end()), False))
                text.append(new)
                length += len(new)
            done = m.end()
        keep(done, len(self.text))
        self.text, self.parts = "".join(text), parts


def disguised_spans(text: str, plain: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Identifiers that only the rewritten text shows, at their original places.

    A find that overlaps a plain one of its kind is the same identifier and is left out.
    """
    new = Rewritten(text)
    known, lower = None, ""
    for pattern, by, needs in _STEPS:
        if needs and known is not new.text:
            known, lower = new.text, new.text.lower()
        if not needs or any(n in lower for n in needs):
            new.replace(pattern, by)
    written_dots = [p[0] for p in new.parts if not p[3] and new.text[p[0]] == "."]

    def before_written_dot(m: re.Match) -> bool:
        k = bisect.bisect_left(written_dots, m.end())
        return k < len(written_dots) and bool(re.fullmatch(r"[A-Za-z0-9.-]+", new.text[m.end() : min(written_dots[k], m.end() + 255)]))

    new.replace(_AT, lambda m: "@", before_written_dot)
    if new.text == text:
        return []
    out = []
    for start, kind, end in plain_spans(new.text):
        a, b = new.source(start, end)
        if not any(k == kind and a < e and s < b for s, k, e in plain):
            out.append((a, kind, b))
    return out


def _listed(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, kind, b in spans)


def find_spans(text: Column) -> Column:
    """A struct of ``plain`` and ``spans``, each ``kind:start:end`` joined by commas, and counts of plain ones."""

    @F.pandas_udf("struct<n_email: bigint, n_ip: bigint, n_card: bigint, n_phone: bigint, plain: string, spans: string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain = plain_spans(text or "")
            more = disguised_spans(text or "", plain)
            every = sorted(plain + more, key=lambda s: (s[0], KINDS.index(s[1]), s[2])) if more else plain
            kinds = [kind for _, kind, _ in plain]
            rows.append((*map(kinds.count, KINDS), _listed(plain), _listed(every)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "plain", "spans"])

    return find(text)


def redact_text(text: str | None) -> str | None:
    """Replace each identifier by its kind in capitals; overlapping ones by the kind of the first."""
    if not text:
        return text
    plain = plain_spans(text)
    parts, done = [], 0
    for start, kind, end in sorted(plain + disguised_spans(text, plain), key=lambda s: (s[0], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with identifiers in ``text`` replaced; all rows and columns stay."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact_text(t) for t in texts], dtype=object)

    return df.withColumn(text, clean(F.col(text)))
