"""Align the tokens of two vocabularies over the same texts.

Both token sequences of a text spell the same bytes. Each document is walked with one
pointer for each sequence: the pointed tokens overlap, so they are linked, and the one that
ends first moves on. Where both end together, the text is cut into groups that can be
exchanged between the vocabularies. One state vector holds the pointers of all documents of
a batch, long ones in several stretches, and every step moves all of them; finished ones
are compacted away.

``link_statistics`` then tells how usual the links of a document are in the whole corpus.
Pairs of ids that hold more than a millionth of all counts are at most a million, so their
counts go to every task; the documents of all other pairs meet their counts in a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.llm import tokens
from trailmap.llm.tables import stored

_ROWS = 256
_TOKENS_AT_ONCE = 64
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
_RATED = "row long, n_best long, count_sum long, rest array<long>, rest_times array<int>"

#: A pair of ids is frequent with more than one in this many of all counts.
FREQUENT_SHARE = 1 << 20


class Vocabularies:
    """Both vocabularies with what the alignment needs of them: token lengths and printed ids."""

    def __init__(self, byte_file: str, piece_file: str):
        both = tokens.ByteTokenizer(byte_file, plain=True), tokens.PieceTokenizer(piece_file)
        self.spelled = [one.spelled for one in both]
        self.lengths = [np.fromiter(map(len, s), np.int64, len(s)) for s in self.spelled]
        self.stretches = tokens.Stretches(*(one.encode for one in both))
        self.whole = np.zeros(0, bool)
        self.printed = [f"{i}{end}" for i in range(len(self.spelled[0])) for end in ",|"]
        self.printed += [f"{i}{end}" for i in range(len(self.spelled[1])) for end in ",;"]

    def _spelled_alike(self, new: list[str]) -> np.ndarray:
        """Whether both vocabularies give back the bytes of each of the stretches last numbered."""
        alike, sizes = np.ones(len(new), bool), [len(stretch.encode()) for stretch in new]
        for spelled, lengths, offsets, ids in zip(
            self.spelled, self.lengths, self.stretches.offsets, self.stretches.ids, strict=True
        ):
            offsets = offsets[len(self.stretches) - len(new) :]
            ids = ids[offsets[0] :]
            ends = np.concatenate([[0], np.cumsum(lengths[ids])])[offsets - offsets[0]]
            if (np.diff(ends) == sizes).all() and b"".join(map(spelled.__getitem__, ids.tolist())) == "".join(new).encode():
                continue
            for i, stretch in enumerate(new):
                own = ids[offsets[i] - offsets[0] : offsets[i + 1] - offsets[0]]
                alike[i] &= b"".join(map(spelled.__getitem__, own.tolist())) == stretch.encode()
        return alike

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids in both vocabularies, and how many of each a text has; none where the bytes are not those of the text."""
        numbers, counts, new = self.stretches.number(texts)
        self.whole = np.concatenate([self.whole[: len(self.stretches) - len(new)], self._spelled_alike(new)])
        text = np.repeat(np.arange(len(texts)), counts)
        whole = np.bincount(text, ~self.whole[numbers], len(texts)) == 0
        numbers, text = numbers[whole[text]], text[whole[text]]
        found = []
        for offsets, ids in zip(self.stretches.offsets, self.stretches.ids, strict=True):
            values, lengths = tokens.take_lists(offsets, ids, numbers)
            found += [values, np.bincount(text, lengths, len(texts)).astype(np.int64)]
        return tuple(found)


@lru_cache(maxsize=1)
def vocabularies(byte_file: str, piece_file: str) -> Vocabularies:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Vocabularies(byte_file, piece_file)


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions of linked tokens in both sequences, and of the tokens that end a group.

    ``ends_a`` and ``ends_b`` are where tokens end, rising through all documents.
    ``starts`` are tokens of the first sequence at which a pointer pair sets out; each
    pair walks up to the next one's start.
    """
    begins = np.concatenate([[0], ends_a])[starts]
    a, stop = starts, np.append(starts[1:], len(ends_a))
    b = np.searchsorted(ends_b, begins, side="right")
    links, cuts = [(a[:0], b[:0])], [(a[:0], b[:0])]
    while len(a):
        links.append((a, b))
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cuts.append((a[cut], b[cut]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        a, b, stop = a[going], b[going], stop[going]
    return *map(np.concatenate, zip(*links, strict=True)), *(np.sort(np.concatenate(c)) for c in zip(*cuts, strict=True))


def _print_order(cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokens of both sequences stand when each group lists the first sequence's before the second's."""
    size_a, size_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
    before_a, before_b = np.cumsum(size_b) - size_b, np.cumsum(size_a)
    place_a = np.arange(size_a.sum()) + np.repeat(before_a, size_a)
    return place_a, np.arange(size_b.sum()) + np.repeat(before_b, size_b)


def _aligned(doc_ids: pa.Array, texts: list[str | None], both: Vocabularies) -> pa.RecordBatch:
    a, n_a, b, n_b = both.encode([f" {t}" if t else "" for t in texts])
    ends_a, ends_b = np.cumsum(both.lengths[0][a]), np.cumsum(both.lengths[1][b])
    document = np.repeat(np.arange(len(texts)), n_a)
    in_document = np.arange(len(a)) - np.repeat(np.cumsum(n_a) - n_a, n_a)
    link_a, link_b, cut_a, cut_b = merge_in_lockstep(ends_a, ends_b, np.flatnonzero(in_document % _TOKENS_AT_ONCE == 0))
    n_links = np.bincount(document[link_a], minlength=len(texts))
    n_groups = np.bincount(document[cut_a], minlength=len(texts))

    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[cut_a], last_b[cut_b] = 1, 1
    order = np.empty(len(a) + len(b), np.int64)
    place_a, place_b = _print_order(cut_a, cut_b)
    order[place_a], order[place_b] = 2 * a + last_a, 2 * (b + len(both.spelled[0])) + last_b
    ends = np.cumsum(n_a + n_b)
    printed = [
        "".join(map(both.printed.__getitem__, order[start:end].tolist()))[:-1]
        for start, end in zip(ends - n_a - n_b, ends, strict=True)
    ]

    linked = np.sort(document[link_a] << 32 | a[link_a] << 16 | b[link_b])
    first = np.flatnonzero(np.diff(linked, prepend=-1))
    ids, owner = linked[first] & 0xFFFFFFFF, linked[first] >> 32
    times = np.diff(np.append(first, len(linked))).astype(np.int32)
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (ids, times)]
    columns = [doc_ids, *map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(printed, pa.string()), *lists]
    return pa.record_batch(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Links and groups between a byte-level vocabulary (A) and a word-piece vocabulary (B).

    Both files must be readable by every task. A text is encoded with a space before it.
    Returns a row for each document: ``doc_id``, the numbers of tokens, groups and links,
    ``groups`` as ``a1,a2|b1;a3|b2,b3``, and the distinct linked id pairs (A's id times 65,536
    plus B's) with how often each occurs. Null and empty texts, and those that a vocabulary
    cannot spell, have no tokens. Repeated rows and null ids stay as they are; an empty
    table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(byte_file, piece_file)
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                yield _aligned(batch[0], batch[1].to_pylist(), both)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ALIGNED)


def link_statistics(aligned: DataFrame, frequent_share: int = FREQUENT_SHARE) -> DataFrame:
    """Add how usual a document's links are: ``n_best`` and ``count_sum``.

    The count of an id pair is the number of documents that hold it. ``n_best`` counts links
    whose pair has the highest count among those of its A id, ties included; ``count_sum``
    adds the counts of all links. ``frequent_share`` sets how the work is spread, not the result.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    first_id = F.shiftright("pair", 16)
    # One row for each id of the vocabulary, and at most ``frequent_share`` pairs.
    top = counts.groupBy(first_id.alias("a")).agg(F.max("n").alias("n")).toPandas()
    highest = np.zeros(1 << 16, np.int64)
    highest[top["a"].to_numpy(np.int64)] = top["n"]
    frequent = counts.where(F.col("n") > total / frequent_share).toPandas().sort_values("pair")
    pairs, numbers = frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, times = batch[1].flatten().to_numpy(), batch[2].flatten().to_numpy()
            offsets = batch[1].offsets.to_numpy() - batch[1].offsets[0].as_py()
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            at = np.searchsorted(pairs, pair)
            known = np.append(pairs, -1)[at] == pair
            n = np.append(numbers, 0)[at] * known
            best = known & (n == highest[pair >> 16])
            # Sums of whole numbers, kept whole: a document's running total is taken apart at its ends.
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (times * best, times * n, ~known)]
            n_best, count_sum, rest = (x[offsets[1:]] - x[offsets[:-1]] for x in sums)
            ends = pa.array(np.concatenate([[0], np.cumsum(rest)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x[~known])) for x in (pair, times)]
            names = ["row", "n_best", "count_sum", "rest", "rest_times"]
            yield pa.record_batch([batch[0], pa.array(n_best), pa.array(count_sum), *lists], names)

    rated = stored(rows.select("row", "pairs", "times").mapInArrow(rate, _RATED))
    others = rated.select("row", F.inline(F.arrays_zip(F.col("rest").alias("pair"), F.col("rest_times").alias("often"))))
    tops = F.broadcast(counts.groupBy(first_id.alias("a")).agg(F.max("n").alias("most")))
    found = others.join(counts, "pair").join(tops, first_id == F.col("a"))
    sums = found.groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("most"), F.col("often")).otherwise(0)).alias("_best"),
        F.sum(F.col("n") * F.col("often")).alias("_sum"),
    )
    whole = rated.select("row", "n_best", "count_sum").join(sums, "row", "left").select(
        "row",
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
    )
    return rows.drop("pairs", "times").join(whole, "row").drop("row")
