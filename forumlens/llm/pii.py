"""Personal data in text, disguised forms included.

Email addresses, IP addresses, payment cards and phone numbers are first found
as they are written.  Then a chain of transducers undoes common disguises:
look-alike letters from other scripts, digits written as words, and "at" or
"dot" in place of the signs.  Each rewrite records which source characters it
stands for, so that what is found in the rewritten text maps back to exact
places in the original.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind string, start int, end int, disguised boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where its digits start: later starts in the same digits fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """Characters ``start`` up to, not including, ``end``."""

    kind: str
    start: int
    end: int
    disguised: bool


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after, at = 0, text.find("@")
    while at >= 0:
        before = text[after:at]
        start = after + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        after = domain.end() if domain else at + 1
        at = text.find("@", after)


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    digits = _NOT_DIGIT.sub("", text)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_NOT_DIGIT.sub("", text)) <= 15


def find_plain(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of everything written without disguise."""
    for start, end in _emails(text):
        yield "email", start, end
    for kind, pattern, accept in (("ip", _IP, _is_ip), ("card", _CARD, _is_card),
                                  ("phone", _PHONE, _is_phone)):
        if kind != "phone" or "+" in text:
            for match in pattern.finditer(text):
                if accept(match[0]):
                    yield kind, *match.span()


#: Letters of other scripts that look like the Latin ones below them.
_LOOKALIKES = dict(zip(
    "АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXo", strict=True))
#: Full-width forms of the printable ASCII characters.
_LOOKALIKES |= {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
_LOOKALIKE = re.compile("[" + "".join(map(re.escape, _LOOKALIKES)) + "]")
_LOOKALIKE_TABLE = str.maketrans(_LOOKALIKES)

#: Digits as words in English, German, French and Spanish, zero to nine.
_DIGIT_WORDS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for digit, word in enumerate(words.split())}
_DIGIT = "(?:" + "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True)) + ")"
_BETWEEN = r"[ ,-]{1,2}"
_AT, _DOT = "(?:at|arroba|chez|bei)", "(?:dot|punkt|point|punto)"
_SPELLED = re.compile(rf"\b(plus )?({_DIGIT}(?:{_BETWEEN}{_DIGIT})*)\b", re.I)
#: One or two digit words count as digits only next to other parts of a number.
_GAP = r"[][ (){}<>.,-]{0,4}"
_NUMBER_BEFORE = re.compile(rf"(?:[0-9+]|\b(?:{_DIGIT}|{_DOT})){_GAP}$", re.I)
_NUMBER_AFTER = re.compile(rf"{_GAP}(?:[0-9]|(?:{_DIGIT}|{_DOT})\b)", re.I)
# Both start with a plain character: such patterns are searched for fast.
_WRAPPED = re.compile(rf"[\[({{<] ?(?:({_AT}|@)|{_DOT}|\.) ?[\])}}>] ?", re.I)
_SPOKEN = re.compile(rf" (?<=[A-Za-z0-9] )(?:{_DOT} (?=[A-Za-z0-9])"
                     rf"|({_AT}) (?=[A-Za-z0-9-]+(?: {_DOT} [A-Za-z0-9-]+)+))", re.I)


def _signs(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, sign) of every wrapped or spoken "at" and "dot"."""
    end = 0
    for match in _WRAPPED.finditer(text):
        start = match.start()
        yield start - (start > end and text[start - 1] == " "), match.end(), "@" if match[1] else "."
        end = match.end()
    for match in _SPOKEN.finditer(text):
        yield *match.span(), "@" if match[1] else "."


class Rewritten:
    """A text with some stretches replaced, and the way back to its source."""

    def __init__(self, source: str, replacements: list[tuple[int, int, str]]) -> None:
        """``replacements`` are (start, end, by), in order and without overlap."""
        self._starts: list[int] = []                     # of each piece in ``text``
        self._pieces: list[tuple[int, int, bool]] = []   # its source, and whether it is a copy
        written, size, at = [], 0, 0
        for start, end, by in [*replacements, (len(source), len(source), "")]:
            for piece, begin, stop, copied in ((source[at:start], at, start, True),
                                               (by, start, end, False)):
                if piece:
                    self._starts.append(size)
                    self._pieces.append((begin, stop, copied))
                    written.append(piece)
                    size += len(piece)
            at = end
        self.text = "".join(written)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """The source characters that ``text[start:end]`` stands for."""
        first = bisect_right(self._starts, start) - 1
        last = bisect_right(self._starts, end - 1) - 1
        begin, _, copied = self._pieces[first]
        begin += (start - self._starts[first]) * copied
        stop_begin, stop, copied = self._pieces[last]
        return begin, stop_begin + end - self._starts[last] if copied else stop


def undisguise(text: str) -> Rewritten | None:
    """The text without disguises, or None if it has none."""
    plain = text
    if not text.isascii() and _LOOKALIKE.search(text):
        plain = text.translate(_LOOKALIKE_TABLE)  # one character for one
    found = []
    for match in _SPELLED.finditer(plain):
        digits = [_DIGIT_WORDS[w] for w in re.findall(_DIGIT, match[2].lower())]
        if len(digits) > 2 or match[1] or _NUMBER_AFTER.match(plain, match.end()) \
                or _NUMBER_BEFORE.search(plain[max(0, match.start() - 12):match.start()]):
            found.append((*match.span(), "+" * bool(match[1]) + "".join(digits)))
    found += _signs(plain)
    if plain is text and not found:
        return None
    apart, end = [], 0
    for replacement in sorted(found):
        if replacement[0] >= end:
            apart.append(replacement)
            end = replacement[1]
    return Rewritten(plain, apart)


def find_spans(text: str | None) -> list[Span]:
    """Everything found, by kind and then start.  Null and empty texts have none.

    Plain finds always stay.  A disguised one is added where it overlaps none
    of them, or wholly contains those it overlaps: they are fragments of it.
    """
    if not text:
        return []
    spans = [Span(*found, False) for found in find_plain(text)]
    rewritten = undisguise(text)
    if rewritten:
        plain = [[s for s in spans if s.kind == kind] for kind in KINDS]
        for kind, start, end in find_plain(rewritten.text):
            start, end = rewritten.source_span(start, end)
            # Finds of one kind lie apart and in order.
            overlapped = [s for of_kind in plain for s in of_kind[
                bisect_right(of_kind, start, key=lambda s: s.end):
                bisect_left(of_kind, end, key=lambda s: s.start)]]
            if all(start <= s.start and s.end <= end and s.end - s.start < end - start
                   for s in overlapped):
                spans.append(Span(kind, start, end, True))
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def redact(text: str | None) -> str | None:
    """The text with every find replaced by its kind, as in ``[EMAIL]``."""
    pieces, at = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            pieces += [text[at:span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*pieces, text[at:]]) if pieces else text


def personal_data(text: Column) -> Column:
    """The spans of a text column: an array of (kind, start, end, disguised),
    in characters from 0, the end exclusive."""

    @F.pandas_udf(SPAN_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[span._asdict() for span in find_spans(t)] for t in texts])

    return spans(text)


def redacted(text: Column) -> Column:
    """A text column with its personal data replaced; null stays null."""

    @F.pandas_udf("string")
    def redaction(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) for t in texts], dtype=object)

    return redaction(text)
