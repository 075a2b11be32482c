"""Language-model scores of documents by stupid backoff over n-grams.

A word scores the relative frequency of the longest n-gram that ends with it and occurs in
another text, times a discount for each word by which that is shorter than it could be.
N-grams of all lengths are counted over the whole corpus, less the document's own, so no
text vouches for itself. A word found nowhere else counts as seen once.

Documents are dealt by hash to groups of bounded size. The work takes three steps:

* Each group lists its distinct n-grams with their counts, as one packed row for each length
  and bucket of hashes. However frequent an n-gram is, a group sends it once.
* There is a count table for each length of n-grams, and each bucket is a part of one. It adds
  the counts up and answers every group with the totals of what the group has sent, in the
  same order.
* Each group joins the totals to the n-grams of its documents and sums the scores by document.

So a document is scored in one place, and what moves grows with the number of n-grams.
Hashes have as many bits as it takes to number all words of the corpus, and 22 more, so at
most one n-gram in four million shares the count of another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SCORE = "doc_id long, n_words long, log_score double"
_COUNTS = "group long, bucket long, grams binary, times binary"
_TOTALS = "group long, bucket long, totals binary"


class WordHashes(dict):
    """64-bit hashes of words, each worked out once; None stands for the start of a text."""

    def __missing__(self, word: str | None) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word or "")
        return found


def words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def corpus_words(docs: DataFrame) -> int:
    """The number of words in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([sum(len(words(t.as_py())) for t in batch[0])], pa.int64())], ["n"])

    return docs.select("text").mapInArrow(run, "n long").agg(F.sum("n")).first()[0] or 0


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers with all their lowest bytes first, so that high bytes, mostly zero, compress away."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]


def text_grams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, one row for each length up to ``order``.

    Also the number of the text that each word is in, and the word's place there. Every text
    starts with a mark at place 0. An n-gram is whole where the place is at least its row.
    """
    hashes = WordHashes()
    found = [np.array([*map(hashes.__getitem__, [None, *words(t.as_py())])], np.uint64) for t in texts]
    sizes = np.array([len(f) for f in found])
    grams = np.zeros((order, sizes.sum()), np.uint64)
    grams[0] = np.concatenate(found)
    for shorter, longer in zip(grams, grams[1:]):
        longer[1:] = shorter[:-1] * _MIX + grams[0][1:]
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return grams, np.repeat(np.arange(len(sizes)), sizes), place


def score_documents(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.4,
    words_in_group: int = 1_000_000,
    grams_in_bucket: int = 1_000_000,
) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (natural) and its mean for each word, for every row.

    Texts are lower-cased and split at white space; ``order`` is the number of words in the
    longest n-grams. Documents without words, null texts included, have ``log_score`` 0 and a
    null mean. Rows that repeat a ``doc_id``, or have none, are texts of their own. An empty
    table gives an empty result. The last two arguments set how the work is spread, not the
    result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total = max(1, corpus_words(docs))
    groups = math.ceil(total / words_in_group)
    bits = max(1, math.ceil(math.log2(total / grams_in_bucket)))
    kept = min(64, math.ceil(math.log2(total)) + 22)

    def count(table: pa.Table) -> pa.Table:
        grams, _, place = text_grams(table["text"], order)
        rows = []
        for n in range(order):
            distinct, times = np.unique(grams[n][place >= n], return_counts=True)
            distinct >>= np.uint64(64 - kept)
            buckets, starts = np.unique(distinct >> np.uint64(kept - bits), return_index=True)
            parts = np.split(distinct, starts[1:]), np.split(times, starts[1:])
            for bucket, part, held in zip(buckets.tolist(), *parts):
                rows.append((n << bits | bucket, packed(np.diff(part, prepend=np.uint64(0))), packed(held)))
        group = pa.array([table["group"][0].as_py()] * len(rows), pa.int64())
        return pa.table([group, *map(pa.array, zip(*rows))], ["group", "bucket", "grams", "times"])

    def add_up(table: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpacked(part.as_py()), dtype=np.uint64) for part in table["grams"]]
        times = np.concatenate([unpacked(part.as_py()) for part in table["times"]])
        distinct, at = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.bincount(at, times, len(distinct)).astype(np.int64)[at]
        answers = np.split(totals, np.cumsum([len(part) for part in parts])[:-1])
        answers = pa.array(map(packed, answers), pa.binary())
        return table.select(["group", "bucket"]).append_column("totals", answers)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        grams, text, place = text_grams(table["text"], order)
        totals = np.concatenate([unpacked(part.as_py()) for part in answers.sort_by("bucket")["totals"]])
        elsewhere = np.zeros(grams.shape)
        for n in range(order):
            found = grams[n][place >= n]
            distinct, at = np.unique(found, return_inverse=True)
            in_text = found * _MIX + text[place >= n].astype(np.uint64)
            _, same, own = np.unique(in_text, return_inverse=True, return_counts=True)
            elsewhere[n][place >= n] = totals[: len(distinct)].astype(np.int64)[at] - own[same]
            totals = totals[len(distinct) :]
        share = np.maximum(elsewhere[0], 1) / total
        for n in range(1, order):
            context = np.maximum(np.roll(elsewhere[n - 1], 1), 1)
            shorter = np.where(place >= n, discount * share, share)
            share = np.where(elsewhere[n] > 0, elsewhere[n] / context, shorter)
        scores = np.bincount(text, np.where(place > 0, np.log(share), 0), table.num_rows)
        n_words = np.bincount(text, minlength=table.num_rows) - 1
        return pa.table([table["doc_id"], pa.array(n_words), pa.array(scores)], ["doc_id", "n_words", "log_score"])

    dealt = docs.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))
    counts = dealt.groupBy("group").applyInArrow(count, _COUNTS)
    totals = counts.groupBy("bucket").applyInArrow(add_up, _TOTALS)
    scored = dealt.groupBy("group").cogroup(totals.groupBy("group")).applyInArrow(score, _SCORE)
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
