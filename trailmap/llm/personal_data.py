"""Find personal data in texts by growing anchors to whole spans.

One Aho-Corasick pass over a text finds the places where personal data can stand: at-signs,
digits next to a dot, a plus or another digit, ends of URL schemes, and words that announce
an identifier. From each anchor, a small parser for its kind walks to the borders of the
span and checks it. A parser never looks at text that an earlier span of its kind has
taken, so spans are the leftmost ones and do not overlap within a kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from string import ascii_letters, digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: All kinds, in the order in which a document's spans are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")

#: Words that announce an identifier of a person or their account.
CUES = (
    "account", "compte", "cuenta", "customer", "iban", "identity", "konto", "kunde", "passport", "pasaporte",
    "passeport", "patient", "reisepass", "social security", "ssn", "tax id",
)

_ROWS = 256
_SPANS = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
_LOCAL = frozenset(ascii_letters + digits + "._%+-")
_DIGITS = frozenset(digits)
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@[A-Za-z0-9])")
_MARK = re.compile(r" ?(?:(?:number|no\.?|nr\.?|nummer|id|code)(?![A-Za-z]) ?[:#=]?|[:#=]) ?", re.IGNORECASE)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NUMBER = re.compile(r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,}+(?![A-Za-z0-9])")


def passes_luhn(number: str) -> bool:
    """Whether the digits have a valid check digit by the Luhn rule."""
    values = [int(d) for d in reversed(number)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def passes_iban(code: str) -> bool:
    """Whether an account number has valid check digits: the remainder by 97 is 1."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _back(text: str, at: int, first: int, allowed: frozenset[str]) -> int:
    """The start of the run of ``allowed`` characters that ends before ``at``, not before ``first``."""
    while at > first and text[at - 1] in allowed:
        at -= 1
    return at


# Each parser gets the text, the anchor's first and last place, and where the last span of its kind
# ended. It returns where a span starts and ends and whether it is valid, or None.
Found = tuple[int, int, bool] | None


def _email(text: str, at: int, last: int, free: int) -> Found:
    start, domain = _back(text, at, free, _LOCAL), _DOMAIN.match(text, at + 1)
    return (start, domain.end(), True) if domain and start < at else None


def _ip(text: str, at: int, last: int, free: int) -> Found:
    found = _IP.match(text, _back(text, at, free, _DIGITS))
    return found and (*found.span(), all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in found[0].split(".")))


def _card(text: str, at: int, last: int, free: int) -> Found:
    found = _CARD.match(text, at)
    number = found[0].replace(" ", "").replace("-", "")
    return *found.span(), 16 <= len(number) <= 19 and passes_luhn(number)


def _phone(text: str, at: int, last: int, free: int) -> Found:
    found = _PHONE.match(text, at)
    return found and (*found.span(), 8 <= sum(c in _DIGITS for c in found[0]) <= 15)


def _login(text: str, at: int, last: int, free: int) -> Found:
    found = _LOGIN.match(text, last + 1)
    return found and (*found.span(), True)


def _account(text: str, at: int, last: int, free: int) -> Found:
    mark = _MARK.match(text, last + 1)
    if not mark or text[at - 1 : at].isalnum():
        return None
    found = _IBAN.match(text, mark.end())
    if found and passes_iban(found[0].replace(" ", "")):
        return *found.span(), True
    found = _NUMBER.match(text, mark.end())
    return found and (*found.span(), True)


_PARSERS = dict(zip(KINDS, (_email, _ip, _card, _phone, _login, _account), strict=True))


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """The automaton that finds all anchors; each has its kind and its length."""
    found = {"@": "email", "://": "login"}
    found |= {f"{d}.": "ip" for d in digits} | {f"+{d}": "phone" for d in digits}
    found |= {"".join(pair): "card" for pair in product(digits, ("", " ", "-"), digits)}
    found |= {spelled: "account" for cue in CUES for spelled in (cue, cue.capitalize(), cue.upper())}
    automaton = ahocorasick.Automaton()
    for anchor, kind in found.items():
        automaton.add_word(anchor, (kind, len(anchor) - 1))
    automaton.make_automaton()
    return automaton


def spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in characters) of all personal data in ``text``."""
    free, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, length) in anchors().iter(text):
        if last - length >= free[kind]:
            span = _PARSERS[kind](text, last - length, last, free[kind])
            if span:
                start, free[kind], valid = span
                if valid:
                    found.append((kind, start, free[kind]))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of each row of ``docs``, by kind and start.

    Places count code points and ends are exclusive. Kinds: e-mail addresses, IP addresses,
    payment cards with a valid check digit, international phone numbers, logins inside
    URLs, and numbers of accounts and papers behind a word that announces them. Null and
    empty texts have no spans; repeated rows and null ids stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                found = [
                    [{"kind": k, "start": a, "end": b} for k, a, b in spans(text.as_py() or "")] for text in batch[1]
                ]
                kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
                yield pa.record_batch([batch[0], pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SPANS)
