"""Pack tokenised documents into sequences of fixed length by best fit.

Documents are tokenised in tasks, and only those longer than a sequence are cut. Pieces of
equal length are interchangeable, so best fit needs only the number of pieces of each
length. Packing goes in synchronous rounds, one for each length, longest first. A round
sweeps the sorted gaps of open sequences for successors, the smallest gaps that still take
the length, gives each as many pieces as fit, and updates the gaps. Rank settles which
piece goes where: pieces of one length have a global order, and each gap takes the next
ranks. The outcome equals best-fit decreasing over single documents.

The driver sees one count for each length, never a document. Ranks come from counts over
equal ranges of a hash key, so a length that a third of all pieces share is ranked in as
many tasks as the others.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmap.llm.ordering import EARLIER
from trailmap.llm.tables import stored
from trailmap.llm.tokens import ByteTokenizer, Stretches, take_lists

END_OF_DOCUMENT = 0

_RANGE_BITS = 12
_ROWS = 256
_PIECES = "doc_id long, piece int, start long, length long, tokens binary"
_PLACE = "sequence_id long, offset long"


@lru_cache(maxsize=1)
def _stretches(path: str) -> Stretches:
    return Stretches(ByteTokenizer(path, plain=False).encode)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``tokens``.

    ``tokenizer`` is a byte-level vocabulary file that every task can read; its special
    tokens keep their ids where a text holds them. A document is its ids and
    a closing id 0; null and empty texts are that id alone. A document of more than
    ``capacity`` ids is cut into pieces of that length, of which the first may be shorter.
    ``tokens`` holds ids as little-endian unsigned 32-bit numbers. Repeated rows repeat
    their pieces.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = _stretches(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch, rows = whole.slice(at, _ROWS), []
                numbers, counts, _ = stretches.number(text or "" for text in batch[1].to_pylist())
                every, lengths = take_lists(stretches.offsets[0], stretches.ids[0], numbers)
                sizes = np.bincount(np.repeat(np.arange(len(counts)), counts), lengths, len(counts)).astype(np.int64)
                for doc_id, own in zip(batch[0].to_pylist(), np.split(every, np.cumsum(sizes)[:-1]), strict=True):
                    ids = np.append(own, END_OF_DOCUMENT).astype("<u4")
                    total = len(ids)
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_id, i, a, b - a, ids[a:b].tobytes()))
                columns = zip(*rows, strict=True)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["doc_id", "piece", "start", "length", "tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, _PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Placements as rows of (length, first rank, first sequence, pieces in each, offset).

    A row places the ranks from its first one up to the next row of the same length.
    """
    gaps: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    placed, opened = [], 0

    def keep(gap: int, run: tuple[int, int]) -> None:
        if gap and run[1]:
            if gap not in runs:
                bisect.insort(gaps, gap)
            runs.setdefault(gap, []).append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            successor = bisect.bisect_left(gaps, length)
            if successor < len(gaps):
                gap = gaps[successor]
                first, n = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[successor]
            else:
                gap, first, n = capacity, opened, max(1, left // (capacity // length))
                opened += n
            each = min(left, gap // length)
            used = min(n, left // each)
            placed.append((length, rank, first, each, capacity - gap))
            keep(gap, (first + used, n - used))
            keep(gap - each * length, (first, used))
            rank, left = rank + used * each, left - used * each
    return np.array(placed, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other
    columns pass through. It is read twice, so pass a stored table. Sequences hold their
    pieces without gaps from offset 0. Equal rows get places of their own, and an empty
    table gives an empty result.
    """
    key = F.xxhash64("doc_id", "piece")
    keyed = pieces.drop("sequence_id", "offset").withColumns(
        {"_key": key, "_range": F.shiftrightunsigned(key, 64 - _RANGE_BITS)}
    )
    counts = stored(keyed.groupBy("length", "_range").count())
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    placed = best_fit(by_length, capacity)
    placed = placed[np.lexsort((placed[:, 1], placed[:, 0]))]
    most = max(by_length.values(), default=0) + 1

    @F.pandas_udf(_PLACE)
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(placed[:, 0] * most + placed[:, 1], length * most + rank, side="right") - 1
        _, first_rank, sequence, each, offset = placed[at].T
        nth = rank.to_numpy() - first_rank
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * length})

    by_range = Window.partitionBy("length").orderBy("_range").rowsBetween(*EARLIER)
    starts = counts.select(
        "length", "_range", F.coalesce(F.sum("count").over(by_range), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy("length", "_range").orderBy("_key", "doc_id", "piece")
    return (
        keyed.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(starts, ["length", "_range"])
        .withColumn("_place", place("length", F.col("_start") + F.col("_inside")))
        .select(*[c for c in keyed.columns if c not in ("_key", "_range")], "_place.*")
    )
