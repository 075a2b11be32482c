"""Personal data against whole-text patterns. All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from trailmap.llm.personal_data import find_personal_data, passes_luhn, spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            numbers = re.sub(r"[^0-9]", "", match[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p) < 256 for p in match[0].split(".")),
                "card": 16 <= len(numbers) <= 19 and passes_luhn(numbers),
                "phone": 8 <= len(numbers) <= 15,
            }[kind]
            if valid:
                found.append((kind, *match.span()))
    return found


def base(text):
    return [span for span in spans(text) if span[0] in PATTERNS]


def test_anchored_spans_equal_whole_text_patterns():
    draw = random.Random(6)
    parts = [*"0123456789", *"0123", *"....@@++--  ()a_Zé🙂\n", "4111 1111 1111 1111", "10.0.0.1", "a.b@c.de", "+49 30 1234"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(20_000)]
    for text in texts:
        assert base(text) == by_pattern(text), text
    assert sum(len(base(text)) for text in texts) > 5000


def test_announced_identifiers_and_logins_are_found():
    text = "see https://kim:pw1@host.example/x, IBAN: DE89 3704 0044 0532 0130 00. Account no. 1234-5678, account 7"
    found = {(kind, text[a:b]) for kind, a, b in spans(text)}
    assert {("login", "kim:pw1"), ("account", "DE89 3704 0044 0532 0130 00"), ("account", "1234-5678")} <= found
    plain = "The account of 1234567 sheep: accountable on 2021-03-04. IBAN: DE00 3704 0044 0532 0130 00x http://a:80/b"
    assert spans(plain) == []


def test_odd_rows_keep_their_place(spark):
    rows = [(1, None), (2, ""), (None, "é a@b.cd"), (3, "a" * 200_000 + "@b.cd"), (3, "@" * 100_000)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, [tuple(s) for s in r.spans]) for r in found] == [
        (1, []), (2, []), (None, [("email", 2, 8)]), (3, [("email", 0, 200_005)]), (3, []),
    ]
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
