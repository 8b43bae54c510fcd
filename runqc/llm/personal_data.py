"""Personal identifiers in texts, also behind common disguises.

E-mail addresses, IP addresses, card numbers and phone numbers are found as
they stand, and once more in a normalised text.  Its transducers map letters and
digits of other scripts to the ones they look like, drop invisible characters,
write spelled digits as digits, and undo "(at)" and "(dot)".  Each remembers
where its output came from, so that finds are reported as places in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.llm.tasks import map_batches, text_key

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Whole runs of digits only, so that a long run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = re.compile("[^0-9]+")

# Letters of other scripts and the Latin letters that they look like.
_LOOKALIKES = {
    "АВЕЅІЈКМНОРСТУХ": "ABESIJKMHOPCTYX",  # Cyrillic capitals
    "аеорсухіјѕһԁԛԝ": "aeopcyxijshdqw",  # Cyrillic small letters
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",  # Greek capitals
    "ανορ": "avop",  # Greek small letters
}
# Digits from zero to nine in the languages of the corpus.
_SPELLED = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
_DIGITS = {word: str(digit) for line in _SPELLED for digit, word in enumerate(line.split())}
_DIGITS |= {"plus": "+", "más": "+", "dot": ".", "point": ".", "punkt": ".", "punto": "."}
_DIGIT_WORD = rf"\b(?:{'|'.join(sorted(_DIGITS, key=len, reverse=True))})\b"

_UNUSUAL = re.compile("[­Ͱ-ԯ٠-῿​-‏⁠-⁤꘠-꯿︀-￯\U00010000-\U0001ffff]")
_INVISIBLE = re.compile("[­​-‏⁠-⁤﻿]+")
_WORDS = re.compile(_DIGIT_WORD, re.IGNORECASE)
# Three spelled digits in a row are a number; fewer are prose.
_NUMBER = re.compile(rf"{_DIGIT_WORD}(?:[ ,-]{{1,2}}{_DIGIT_WORD}){{2,}}", re.IGNORECASE)
_LOWER_NUMBER = re.compile(_NUMBER.pattern)
_BRACKETED = re.compile(r"[(\[{<] ?(at|dot|punkt|point|punto|arroba|@|\.) ?[)\]}>] ?", re.IGNORECASE)
# Without brackets, "at" counts only before a host that ends in a spelled dot and one of these.
_TOP_DOMAINS = "com|org|net|edu|gov|info|io|de|fr|es|uk|eu"
_PLAIN = re.compile(
    rf"(?<=[A-Za-z0-9])( at )[A-Za-z0-9-]+(?: dot [A-Za-z0-9-]+)*? dot (?:{_TOP_DOMAINS})\b", re.IGNORECASE
)
_DOT = re.compile(" dot ", re.IGNORECASE)


def _lookalikes() -> dict[int, str]:
    """Characters to what they look like: digits of any script, full-width forms and the letters above."""
    table = {ord(a): b for other, latin in _LOOKALIKES.items() for a, b in zip(other, latin, strict=True)}
    for code in range(0x80, 0x20000):
        digit = unicodedata.decimal(chr(code), None)
        if digit is not None:
            table[code] = str(digit)
    return table | {code: chr(code - 0xFEE0) for code in range(0xFF01, 0xFF5F)}


_TABLE = _lookalikes()


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # The longest local part before each "@", which no other search start could better.
    begin, at = 0, text.find("@")
    while at >= 0:
        start = begin + len(text[begin:at].rstrip(_LOCAL))
        host = _DOMAIN.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        begin = host.end() if host else at + 1
        at = text.find("@", begin)


def _is_card(number: str) -> bool:
    digits = [int(c) for c in reversed(number)]
    return sum(digits[::2]) % 10 == -sum(2 * d - 9 * (d > 4) for d in digits[1::2]) % 10


def find_plain(text: str) -> set[tuple[int, int, int]]:
    """(start, end, index of the kind) of all identifiers that stand undisguised in ``text``."""
    found = {(start, end, 0) for start, end in _emails(text)}
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts):
            found.add((*match.span(), 1))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            number = _NO_DIGITS.sub("", match[0])
            if 12 <= len(number) <= 19 and _is_card(number):
                found.add((*match.span(), 2))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGITS.sub("", match[0])) <= 15:
                found.add((*match.span(), 3))
    return found


class Rewritten:
    """A text after edits (start, end, new character or nothing), with the way back to the source."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        parts, self._starts, self._sources, self._made, done, length = [], [0], [0], {}, 0, 0
        for start, end, new in sorted(edits):
            if start < done:
                continue
            parts += [text[done:start], new]
            length += start - done
            if new:
                self._made[length] = start, end
                length += 1
            self._starts.append(length)
            self._sources.append(end)
            done = end
        self.text = "".join([*parts, text[done:]])

    def _source(self, i: int) -> tuple[int, int]:
        if i in self._made:
            return self._made[i]
        at = bisect_right(self._starts, i) - 1
        start = self._sources[at] + i - self._starts[at]
        return start, start + 1

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Where the characters from ``start`` to ``end`` stood before the edits."""
        return self._source(start)[0], self._source(end - 1)[1]


def _undisguise(text: str) -> list[tuple[int, int, str]]:
    edits, lower = [], text.lower()
    # Most texts have no spelled number, which is found out faster in lower case.
    for number in _NUMBER.finditer(text) if _LOWER_NUMBER.search(lower) else ():
        end = number.start()
        for word in _WORDS.finditer(text, *number.span()):
            # What separates the digits goes.
            edits += [(end, word.start(), "")] * (end < word.start()) + [(*word.span(), _DIGITS[word[0].lower()])]
            end = word.end()
    for match in _BRACKETED.finditer(text):
        before = text.startswith(" ", match.start() - 1, match.start())
        edits.append((match.start() - before, match.end(), "@" if match[1].lower() in ("at", "arroba", "@") else "."))
    for match in _PLAIN.finditer(text) if " dot " in lower else ():
        edits.append((*match.span(1), "@"))
        edits += [(*dot.span(), ".") for dot in _DOT.finditer(text, match.end(1), match.end())]
    return edits


def find_disguised(text: str) -> set[tuple[int, int, int]]:
    """(start, end, index of the kind) of what is found after normalisation, as places in ``text``."""
    unusual = _UNUSUAL.search(text)
    # One character stands for one here, so places stay the same.
    alike = text.translate(_TABLE) if unusual else text
    visible = Rewritten(alike, [(*m.span(), "") for m in _INVISIBLE.finditer(alike)] if unusual else [])
    edits = _undisguise(visible.text)
    if not edits and alike == text == visible.text:
        return set()
    plain = Rewritten(visible.text, edits)
    return {(*visible.source(*plain.source(start, end)), kind) for start, end, kind in find_plain(plain.text)}


def find_identifiers(documents: DataFrame) -> DataFrame:
    """The personal identifiers in every document, by place.

    Columns: doc_id, text_key and spans, an array of structs in order of start and
    kind: kind, start, end (in code points, end exclusive) and disguised.  A
    disguised find is left out if it lies within an undisguised one of its kind.
    Null, empty and clean texts have an empty array; repeated rows are all kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text in batch.column(2).to_pylist():
                plain = find_plain(text or "")
                more = {
                    (start, end, kind)
                    for start, end, kind in find_disguised(text or "") - plain
                    if not any(k == kind and s <= start and end <= e for s, e, k in plain)
                }
                ordered = sorted([(s, k, e, False) for s, e, k in plain] + [(s, k, e, True) for s, e, k in more])
                spans.append([{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for s, k, e, d in ordered])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, types)], names)

    types = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))
    names = ["doc_id", "text_key", "spans"]
    source = documents.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    spans = "array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>"
    return map_batches(source, run, f"doc_id long, text_key long, spans {spans}")
