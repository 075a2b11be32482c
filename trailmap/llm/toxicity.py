"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of word beginnings that mark toxic rows is learned from labelled texts, beside a
few words given as a start. Every whole text then becomes a short row of features: how
densely it uses the lexicon, how close to second-person words, and its capitals,
punctuation and obfuscated spellings. Boosted trees score the features, and isotonic
regression on rows that the trees have not seen turns scores into probabilities.

Lexicon, trees and calibration each learn from rows of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.llm.tables import hashed_sample, stored

#: Insults that count as toxic whether or not labelled rows hold them.
INSULTS = ("idiot", "moron", "stupid", "pathetic", "worthless", "scum")

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu toi ton ta tes vous votre vos tú te ti tus usted".split()
)

#: Digits and signs that stand for letters in obfuscated words.
LOOKALIKES = str.maketrans("01345789@$!", "oieastbgasi")

FEATURES = (
    "words", "hits", "hit_density", "distinct_hits", "hits_near_person", "person_density",
    "capitals", "shouted_words", "exclamations", "punctuation", "obfuscated_words", "obfuscated_hits",
)

_SHORTEST, _LONGEST = 4, 7
_NEAR = 5
_PARTS = re.compile(r"[^\W_]+(?:[@$!*'-]+[^\W_]+)*")
_PUNCTUATION = re.compile(r"[^\w\s]")


def beginnings(word: str) -> list[str]:
    """The lexicon entries that could match ``word``: its beginnings, and ``word$`` itself."""
    return [word[:n] for n in range(_SHORTEST, min(_LONGEST, len(word)) + 1)] + [f"{word}$"]


def features(text: str, lexicon: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one text; all 0 for an empty one."""
    words = _PARTS.findall(text)
    if not words:
        return [0.0] * len(FEATURES)
    hits, persons, shouted, masked, masked_hits = [], [], 0, 0, 0
    for i, raw in enumerate(words):
        word = raw.lower()
        if len(raw) > 2 and raw.isupper():
            shouted += 1
        if word in SECOND_PERSON:
            persons.append(i)
        elif len(word) >= _SHORTEST:
            plain = word
            if not word.isalpha():
                plain = word.translate(LOOKALIKES).replace("*", "").replace("-", "")
                masked += not word.isdigit()
            if not lexicon.isdisjoint(beginnings(plain)):
                hits.append((i, plain))
                masked_hits += plain != word
    at = np.array([i for i, _ in hits])
    near = 0
    if hits and persons:
        gap = np.searchsorted(persons, at)
        you = np.array([-(10**9), *persons, 10**9])
        near = int((np.minimum(at - you[gap], you[gap + 1] - at) <= _NEAR).sum())
    n, size = len(words), len(text)
    letters = sum(map(len, words))
    capitals = sum(map(str.isupper, text))
    return [
        float(np.log1p(n)), float(len(hits)), len(hits) / n, float(len({w for _, w in hits})), float(near),
        len(persons) / n, capitals / letters, shouted / n, text.count("!") / size,
        len(_PUNCTUATION.findall(text)) / size, masked / n, float(masked_hits),
    ]


def learn_lexicon(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> frozenset[str]:
    """Entries whose presence in toxic rows is far beyond chance.

    ``counts`` has, for each entry, the toxic and the clean rows that hold it. An entry
    stays if toxic rows hold it at least five times as often, with a log-likelihood gain
    that random entries of a large vocabulary do not reach.
    """
    share = toxic / max(1, toxic + clean)
    kept = {f"{w}$" for w in INSULTS}
    for entry, (a, b) in counts.items():
        p = a / (a + b)
        gain = a * np.log(p / share) + (b * np.log((1 - p) / (1 - share)) if b else 0) if a and 0 < share < 1 else 0
        if gain > 14 and a * clean > 5 * b * toxic:
            kept.add(entry)
    return frozenset(kept)


@dataclass
class BoostedTrees:
    """Complete trees of logistic boosting, stored level by level."""

    depth: int = 3
    rounds: int = 80
    rate: float = 0.15
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) for c in x.T]
        bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)])
        base = (y.sum() + 0.5) / (len(y) + 1)
        self.start = float(np.log(base / (1 - base)))
        score = np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p)
            feature, cut, node = [], [], np.zeros(len(y), int)
            for level in range(self.depth):
                n = 2**level
                best = np.full(n, 1e-9)
                f, c = np.zeros(n, int), np.full(n, np.inf)
                for k, points in enumerate(cuts):
                    place = node * 33 + bins[k]
                    g = np.bincount(place, slope, n * 33).reshape(n, 33)
                    h = np.bincount(place, curve, n * 33).reshape(n, 33)
                    left, left_h = g.cumsum(1)[:, : len(points)], h.cumsum(1)[:, : len(points)]
                    all_, all_h = g.sum(1)[:, None], h.sum(1)[:, None]
                    gain = left**2 / (left_h + 1) + (all_ - left) ** 2 / (all_h - left_h + 1) - all_**2 / (all_h + 1)
                    if len(points):
                        top = gain.argmax(1)
                        better = gain.max(1) > best
                        best = np.where(better, gain.max(1), best)
                        f, c = np.where(better, k, f), np.where(better, points[top], c)
                feature.append(f)
                cut.append(c)
                node = 2 * node + (x[np.arange(len(y)), f[node]] > c[node])
            n = 2**self.depth
            leaf = self.rate * np.bincount(node, slope, n) / (np.bincount(node, curve, n) + 1)
            self.trees.append((np.concatenate(feature), np.concatenate(cut), leaf))
            score += leaf[node]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, cut, leaf in self.trees:
            node = np.zeros(len(x), int)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = 2 * node + (x[rows, feature[at]] > cut[at])
            total += leaf[node]
        return total


def isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve from scores to label rates, by pooling adjacent violators."""
    order = np.argsort(score, kind="stable")
    blocks: list[list[float]] = []  # label sum, rows, score sum
    for s, label in zip(score[order], y[order], strict=True):
        blocks.append([float(label), 1.0, float(s)])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    labels, rows, scores = np.array(blocks).T
    return scores / rows, labels / rows


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    trees: BoostedTrees
    scores: np.ndarray
    rates: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.score(x), self.scores, self.rates)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> ToxicityModel:
    """Fit to at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1, or null to ignore). The sample is the
    labels whose hashed ids come first: half of it for the lexicon, a third for the trees
    and the rest for the calibration. Texts are read in tasks; the driver gets counts of
    lexicon candidates beyond chance and feature rows. Without labels, every score is 0.
    """
    marked = labels.where("toxic is not null").select("doc_id", "toxic").distinct()
    drawn = hashed_sample(marked, "doc_id", sample).withColumn("part", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(6)))
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(stored(drawn)), "doc_id").dropDuplicates(["text"]))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch[0], batch[1].to_pylist(), strict=True):
                words = {w.lower() for w in _PARTS.findall(text.as_py() or "")}
                found = pa.array({b for w in words if len(w) >= _SHORTEST for b in beginnings(w)}, pa.string())
                yield pa.record_batch([found, pa.array([toxic] * len(found), pa.int32())], ["entry", "toxic"])

    learning = rows.where("part < 3").select("text", F.col("toxic").cast("int"))
    entries = learning.mapInArrow(candidates, "entry string, toxic int").groupBy("entry")
    counted = entries.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    sizes = {r["toxic"]: r["count"] for r in learning.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    likely = counted.where((F.col("a") >= 4) & (F.col("a") * clean > F.col("b") * 5 * toxic)).collect()
    lexicon = learn_lexicon({r["entry"]: (r["a"], r["b"]) for r in likely}, toxic, clean)

    known = with_features(rows.where("part >= 3"), lexicon).select("part", "toxic", "features").toPandas()
    x = np.array(known["features"].tolist(), float).reshape(-1, len(FEATURES))
    y, held = known["toxic"].to_numpy(float), known["part"].to_numpy() == 5
    trees = BoostedTrees().fit(x[~held], y[~held]) if (~held).any() else BoostedTrees()
    if not held.any():
        return ToxicityModel(lexicon, trees, np.zeros(1), np.full(1, y.mean() if len(y) else 0.0))
    return ToxicityModel(lexicon, trees, *isotonic(trees.score(x[held]), y[held]))


def with_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``docs`` with an array of the values of ``FEATURES`` for each text."""

    @F.pandas_udf("array<double>")
    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t or "", lexicon) for t in texts])

    return docs.withColumn("features", extract("text"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Whole texts are scored; null counts as empty. Columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.array([features(t or "", model.lexicon) for t in texts]).reshape(-1, len(FEATURES))))

    docs = docs.drop("score", "predicted")
    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
