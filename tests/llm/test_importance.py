"""Importance resampling against a calculation over whole word lists."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from trailmap.llm.importance import resample


def plain(docs, target, percent, longest, buckets, least):
    """Ranks and weights by counting all features of all texts in one place."""

    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % buckets for run in runs]

    corpus = Counter(b for _, text in docs for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    s, t = corpus.total() + buckets, wanted.total() + buckets
    rows = []
    for doc_id, text in docs:
        n, own = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, n, len(own), weight, score))
    order = sorted((-score, doc_id) for doc_id, n, _, _, score in rows if n >= least)
    rank = {doc_id: i for i, (_, doc_id) in enumerate(order[: len(order) * percent // 100], 1)}
    return sorted((doc_id, size, weight, score, rank.get(doc_id)) for doc_id, _, size, weight, score in rows)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draws_equal_a_plain_calculation(spark, longest):
    draw = random.Random(longest)
    words = ["".join(draw.choices("abcDEÉß漢09", k=draw.randint(1, 5))) for _ in range(150)]
    texts = [draw.choice(" _-").join(draw.choices(words, k=draw.choice([1, 19, 20, 90]))) for _ in range(120)]
    docs = list(enumerate([None, "", "...", "many " * 20_000, *texts]))
    target = [None, *texts[:5]]
    found = resample(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame([(t, 0) for t in target], "text string, score int"),
        percent=30, longest=longest, buckets=500,
    ).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == plain(docs, target, 30, longest, 500, 20)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    empty = spark.createDataFrame([], schema)
    assert resample(empty, empty).count() == 0
    twice = spark.createDataFrame([(None, "word " * 30)] * 2 + [(1, "word " * 30)] * 8, schema)
    assert sorted(r["rank"] or 0 for r in resample(twice, empty, percent=50).collect()) == [0] * 5 + [1, 2, 3, 4, 5]
