"""Near-duplicate texts by SimHash, found through segment popcounts.

A fingerprint of 64 bits is embedded as the 32 bit counts of its two-bit segments. The
Manhattan distance of two embeddings never exceeds the number of differing bits. Cutting
the embedding into more than half as many parts as bits may differ leaves at least one
part in which two linked fingerprints are at most 1 apart. So each part is a grid: a
fingerprint stands in the cell of its counts and visits the cells one step below, and
linked fingerprints share a cell. There the differing bits are counted exactly.

Equal fingerprints count as one node, so thousands of copies cost as much as one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.llm.components import components
from trailmap.llm.groups import bounded_groups, pairs, unite, whole_groups
from trailmap.llm.tables import stored

_SEED = 42
_AT_ONCE = 1 << 16
_LOW_BITS = 0x5555555555555555


def simhash(text: str, shingle: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space. Each bit is set if over
    half of the XXH64 values of the word shingles, repeats included, have it set.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, _AT_ONCE):
        shingles = (b" ".join(words[i : i + shingle]) for i in range(at, min(last, at + _AT_ONCE)))
        values = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in shingles], "<u8")
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py() or "", shingle) for t in batch[1]]
            yield pa.record_batch([batch[0], pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _signed(bits: int) -> int:
    """A 64-bit pattern as the signed number that Spark's long type holds."""
    return (bits + (1 << 63)) % (1 << 64) - (1 << 63)


def fingerprint_links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``id`` whose fingerprints differ in few bits.

    ``nodes`` has ``id`` and distinct ``fingerprint`` values. Not every pair is returned,
    but two ids are connected by links exactly if they are by pairs of at most
    ``max_bits`` differing bits.
    """
    parts = max_bits // 2 + 1
    bits, above = F.col("fingerprint"), F.shiftright("fingerprint", 1)
    twos = F.shiftleft(bits.bitwiseAND(above).bitwiseAND(F.lit(_LOW_BITS)), 1)
    counts = twos.bitwiseOR(bits.bitwiseXOR(above).bitwiseAND(F.lit(_LOW_BITS)))
    edges = [round(32 * i / parts) * 2 for i in range(parts + 1)]
    cells = []
    for part, (low, high) in enumerate(zip(edges, edges[1:])):
        cell = F.col("counts").bitwiseAND(F.lit(_signed((1 << high) - (1 << low))))
        cells.append(F.struct(F.lit(part).alias("part"), cell.alias("cell"), F.lit(True).alias("home")))
        for bit in range(low, high, 2):
            segment = F.shiftrightunsigned("counts", bit).bitwiseAND(F.lit(3))
            step = F.when(segment == 1, F.lit(_signed(1 << bit))).otherwise(F.lit(_signed(3 << bit)))
            below = cell.bitwiseXOR(step).alias("cell")
            below = F.struct(F.lit(part).alias("part"), below, F.lit(False).alias("home"))
            cells.append(F.when(segment > 0, below))
    rows = (
        nodes.withColumn("counts", counts)
        .withColumn("at", F.explode(F.array(*cells)))
        .where("at is not null")
        .select("id", "fingerprint", F.xxhash64("at.part", "at.cell").alias("cell"), "at.home")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches):
            ids, node = np.unique(table["id"].to_numpy(), return_inverse=True)
            bits = table["fingerprint"].to_numpy()
            home = table["home"].to_numpy()
            roots = np.arange(len(ids))
            for a, b in pairs(groups):
                near = (home[a] | home[b]) & (np.bitwise_count((bits[a] ^ bits[b]).view(np.uint64)) <= max_bits)
                roots = unite(roots, node[a[near]], node[b[near]])
            linked = np.flatnonzero(roots != np.arange(len(ids)))
            yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])

    return bounded_groups(rows, "cell", "id").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the row's own included. Texts without words have
    fingerprint 0 and are linked like others. ``doc_id`` must not be null; repeated rows
    each return a row. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    reached = components(fingerprint_links(nodes, max_bits))
    labels = stored(
        nodes.join(reached, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    )
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest ``doc_id`` of each group.

    Rows are told apart by a key of their own, so different texts stay even if they share a
    ``doc_id`` or have none. A null ``doc_id`` comes after all others.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (
        groups.select(F.col("doc_id").alias("_row"), "component_id")
        .join(rows.select("_row", "doc_id"), "_row")
        .groupBy("component_id")
        .agg(first.alias("first"))
        .select("first._row")
    )
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
