"""Personal data found by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, ``://`` and the cues of account
numbers. A small parser for each anchor then expands it to the exact bounds of an address or number
and validates it. Text without anchors is never looked at twice, and every parser moves forward only,
so very long texts take time in proportion to their length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.wordhash import chunks

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "link", "account")
#: Words before an account number, in lower case; they also count in upper case and capitalised.
ACCOUNT_CUES = ("account", "acct", "iban", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+(?::[^\s/?#@]*)?@[A-Za-z0-9.-]+")
_ACCOUNT = re.compile(r"(?: ?(?:no|nr|number|num))?\.? ?[:#=]? ?((?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})|[0-9](?:[ -]?[0-9]){7,17})")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _email(text: str, at: int, after: int) -> tuple[int, Span | None]:
    """Expand an at-sign to both sides, not before ``after``."""
    start = at
    while start > after and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return (domain.end(), (start, domain.end(), "email")) if domain else (at + 1, None)


def _ip(text: str, first: int, _: int) -> tuple[int, Span | None]:
    """Four groups of digits with single dots, from the start of a group."""
    group, ends = _DIGITS.match(text, first), []
    parts = []
    while group and len(parts) < 4:
        parts.append(group[0])
        ends.append(group.end())
        group = _DIGITS.match(text, group.end() + 1) if text[group.end():group.end() + 1] == "." else None
    if len(parts) < 4:
        return ends[0], None
    small = all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in parts))
    return ends[3], (first, ends[3], "ip") if small else None


def _card(text: str, first: int, _: int) -> tuple[int, Span | None]:
    """Digits with at most one space or hyphen between two."""
    found = _CARD.match(text, first)
    if not found:
        return first + 1, None
    digits = found[0].replace(" ", "").replace("-", "")
    return found.end(), (first, found.end(), "card") if 14 <= len(digits) <= 19 and luhn(digits) else None


def _phone(text: str, plus: int, _: int) -> tuple[int, Span | None]:
    """A plus sign and 10 to 15 digits with spaces, dots, hyphens and brackets."""
    found = _PHONE.match(text, plus)
    if not found:
        return plus + 1, None
    digits = sum(map(str.isdigit, found[0]))
    return found.end(), (plus, found.end(), "phone") if 10 <= digits <= 15 else None


def _link(text: str, colon: int, after: int) -> tuple[int, Span | None]:
    """A link that carries a login before its host."""
    start = colon
    while start > after and text[start - 1].isascii() and text[start - 1].isalpha():
        start -= 1
    login = _LOGIN.match(text, colon + 3) if start < colon else None
    return (login.end(), (start, login.end(), "link")) if login else (colon + 3, None)


def _account(text: str, after_cue: int, _: int) -> tuple[int, Span | None]:
    """The number behind a cue; one with a country code must have the right check digits."""
    found = _ACCOUNT.match(text, after_cue)
    if not found:
        return after_cue, None
    number = found[1].replace(" ", "")
    if number[0].isalpha() and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 != 1:
        return after_cue, None
    return found.end(), (found.start(1), found.end(1), "account")


_PARSERS: dict[str, tuple[Callable[[str, int, int], tuple[int, Span | None]], ...]] = {
    "at": (_email,), "plus": (_phone,), "digit": (_ip, _card), "scheme": (_link,), "cue": (_account,),
}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    """Anchors and what they are; one automaton per Python worker."""
    automaton = ahocorasick.Automaton()
    for anchor, kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((digit, "digit") for digit in "0123456789")]:
        automaton.add_word(anchor, (kind, len(anchor)))
    for cue in ACCOUNT_CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(form, ("cue", 0))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) in code points, end exclusive, by start and then kind.

    Spans of one kind never overlap; spans of different kinds may."""
    done: dict[Callable, int] = {}
    spans = []
    for last, (anchor, length) in _anchors().iter(text):
        at = last + 1 - length
        for parse in _PARSERS[anchor]:
            after = done.get(parse, 0)
            if at >= after:
                done[parse], span = parse(text, at, after)
                if span:
                    spans.append(span)
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    for batch in chunks(batches, "text"):
        found = [
            [dict(zip(("start", "end", "kind"), span)) for span in find_spans(text)] if text else []
            for text in batch.column("text").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every document and ``spans``, an array of (start, end, kind) over its whole text.

    Kinds: ``email``; ``ip``, four numbers to 255; ``card``, 14 to 19 digits with a right check digit;
    ``phone``, a plus sign and 10 to 15 digits; ``link``, one that carries a login; ``account``, a
    number behind a cue. A null or empty text has no spans."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _span_batches, f"id {kind}, spans array<struct<start: int, end: int, kind: string>>"
    ).withColumnRenamed("id", id_col)
