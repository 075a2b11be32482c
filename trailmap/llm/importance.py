"""Draw documents that resemble a target text collection, by importance resampling.

Features are runs of consecutive words, hashed by CRC-32 to buckets. A bucket's gain is the
logarithm of how much likelier its features are in the target than in the corpus. Documents
are drawn without replacement by the mean gain of their features plus Gumbel noise, which
depends only on the seed and the document's id.

The vocabulary is split in two. The CRC states of frequent words and of frequent word pairs
are looked up in a table of bounded size that every task has; features of all other words
take their CRC directly. Both give the same numbers, so bucket totals are exact.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.llm.ordering import running_totals
from trailmap.llm.tables import stored

#: Lower-cases A to Z and blanks all other ASCII characters that are no letter or digit.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

_ROWS = 256
_MOST_FREQUENT = 1 << 16
_SCORES = "doc_id long, n_words long, n_features long, weight long, score long"


class WordStates(dict):
    """CRC states of frequent words; those of other words are calculated."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairStates(dict):
    """CRC states of frequent pairs of words, joined by a space; those of other pairs are calculated."""

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b"%s %s" % pair)


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def _texts(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[list[bytes | None]]:
    for whole in batches:
        for at in range(0, whole.num_rows, _ROWS):
            yield whole.slice(at, _ROWS)[column].to_pylist()


def frequent_runs(docs: DataFrame, length: int, most: int = _MOST_FREQUENT) -> list[list[bytes]]:
    """Runs of ``length`` words that are frequent in ``docs``, at most ``most``.

    A run counts where it makes up more than one in 16,384 of a stretch of texts, so a
    task sends few of them, however many words there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _texts(batches):
            seen: Counter[tuple[bytes, ...]] = Counter()
            for text in texts:
                found = words(text)
                seen.update(zip(*(found[i:] for i in range(length))))
            least = seen.total() >> 14
            often = [(b" ".join(run), n) for run, n in seen.items() if n > least]
            columns = [pa.array([r for r, _ in often], pa.binary()), pa.array([n for _, n in often], pa.int64())]
            yield pa.record_batch(columns, ["run", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(run, "run binary, n long")
    top = counts.groupBy("run").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "run").limit(most)
    return [bytes(row["run"]).split(b" ") for row in top.collect()]


class Features:
    """The buckets of all runs of up to ``longest`` words of a text."""

    def __init__(self, docs: DataFrame, longest: int, buckets: int):
        self.longest, self.buckets = longest, buckets
        self.words = WordStates({run[0]: crc32(run[0]) for run in frequent_runs(docs, 1)})
        pairs = frequent_runs(docs, 2) if longest > 1 else []
        self.pairs = PairStates({tuple(run): crc32(b" ".join(run)) for run in pairs})

    def of(self, found: list[bytes]) -> np.ndarray:
        states = list(map(self.words.__getitem__, found))
        every = states
        if self.longest > 1:
            states = list(map(self.pairs.__getitem__, zip(found, found[1:])))
            every = every + states
        for i in range(2, self.longest):
            states = [crc32(b" " + word, state) for state, word in zip(states, found[i:])]
            every += states
        return np.array(every, np.int64) % self.buckets


def bucket_totals(docs: DataFrame, features: Features) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for texts in _texts(batches):
            for text in texts:
                total += np.bincount(features.of(words(text)), minlength=features.buckets)
        filled = np.flatnonzero(total)
        yield pa.record_batch([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    sums = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(features.buckets, np.int64)
    total[sums["bucket"].to_numpy(np.int64)] = sums["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the smoothed log-likelihood ratio of target to corpus, rounded down."""
    spread = float(len(corpus))
    all_corpus, all_target = float(corpus.sum()) + spread, float(target.sum()) + spread
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate, rounded down, fixed by the seed and the id; a null id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words, those most like ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row; rows
    that are not drawn have a null rank. Ties go to the smaller id. Texts without words,
    null ones included, weigh 0. Repeated rows are drawn one by one. With an empty target
    or corpus every gain comes from smoothing alone.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    features = Features(docs, longest, buckets)
    gains = bucket_gains(bucket_totals(docs, features), bucket_totals(target, features))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                found = words(text.as_py())
                own = features.of(found)
                weight = int(gains[own].sum()) // max(1, len(own))
                rows.append((doc_id, len(found), len(own), weight, weight + gumbel_noise(doc_id, seed)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            names = ["doc_id", "n_words", "n_features", "weight", "score"]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

    scored = stored(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, _SCORES))
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    placed = running_totals(scored.where(long_enough).withColumn("_one", F.lit(1)), order, {"_before": "_one"})
    rank = F.when(F.col("_before") < drawn, F.col("_before") + 1).cast("long")
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return placed.withColumn("rank", rank).select(columns).unionByName(rest.select(columns))
