"""Token alignment against a walk over each whole text."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trailmap.llm import alignment
from trailmap.llm.tokens import byte_level_tokens, piece_tokens

# Made-up texts at the edges of both vocabularies.
ODD = [
    None, "", " ", "x ", "a\n\n  b", "a▁b", "<|endoftext|> hi", "<s> </s> <unk>", "\x1c!\x1c a", "日本語 テスト　x",
    "é   x", "\t\t", "can't  'll", "🙂🙂 a🙂", "\x00a", "x" * 3000, " " * 5000, "\n" * 5000 + "a", "1234 5678  90",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walked(text, whole, pieces, spelled):
    """Groups as text, and the linked id pairs of one document, by comparing all byte ranges in order."""
    if not text:
        return "", Counter()
    ids = whole.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)
    parts = [[spelled[side][i] for i in ids[side]] for side in (0, 1)]
    if any(b"".join(p) != f" {text}".encode() for p in parts):
        return "", Counter()
    ends = [list(accumulate(map(len, p))) for p in parts]
    starts = [[0, *e[:-1]] for e in ends]
    links, j = Counter(), 0
    for i, a in enumerate(ids[0]):
        while ends[1][j] <= starts[0][i]:
            j += 1
        for k in range(j, len(ids[1])):
            if starts[1][k] >= ends[0][i]:
                break
            links[a, ids[1][k]] += 1
    groups, before = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        own = [[str(x) for x, e in zip(ids[side], ends[side]) if before < e <= end] for side in (0, 1)]
        groups.append("|".join(map(",".join, own)))
        before = end
    return ";".join(groups), links


@pytest.mark.parametrize("frequent_share", [1 << 20, 50])
def test_links_groups_and_counts_equal_a_plain_walk(spark, files, frequent_share):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdeé 漢", k=draw.randint(1, 9))) for _ in range(200)]
    texts = ODD + [" ".join(draw.choices(words, k=draw.choice([3, 30, 300]))) for _ in range(40)]
    rows = [*enumerate(texts), (None, "a null id"), (30, texts[30])]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = alignment.link_statistics(alignment.align_tokens(table, *files), frequent_share).collect()

    whole, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    whole.encode_special_tokens = True
    spelled = byte_level_tokens(whole), piece_tokens(pieces)
    plain = [(doc_id, *walked(text, whole, pieces, spelled)) for doc_id, text in rows]
    count = Counter(pair for _, _, links in plain for pair in links)
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    expected = [
        (
            doc_id, groups, links.total(), sum(n for pair, n in links.items() if count[pair] == best[pair[0]]),
            sum(n * count[pair] for pair, n in links.items()),
        )
        for doc_id, groups, links in plain
    ]
    assert sorted(map(repr, expected)) == sorted(
        repr((r.doc_id, r.groups, r.n_links, r.n_best, r.count_sum)) for r in found
    )
    for r in found:
        groups = [g.split("|") for g in r.groups.split(";") if g]
        assert r.n_groups == len(groups)
        assert [r.n_a, r.n_b] == [sum(len(g[side].split(",")) for g in groups) for side in (0, 1)]


def test_an_empty_table_stays_empty(spark, files):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_statistics(alignment.align_tokens(table, *files)).count() == 0
