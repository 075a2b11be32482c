"""Near-duplicate vectors through a pivot-permutation index.

A bounded sample of vectors serves as reference points. Every vector is described by its
nearest reference points in order, and stands in the inverted list of each of them. Vectors
that are close see the reference points in nearly the same order, so candidates are those
that share enough of them; their cosine is then computed in double precision.

Equal vectors are one entry with a multiplicity, and long lists are split into blocks that
meet pairwise, so neither copies nor popular reference points gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.llm.components import components
from trailmap.llm.groups import bounded_groups, pairs, unite, whole_groups
from trailmap.llm.tables import hashed_sample, stored

_AT_ONCE = 1 << 16


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct ``label, embedding`` with ``id``, the smallest ``vec_id``, and ``copies``.

    Left out are null labels, and vectors that are null, empty, zero, or hold a null or
    non-finite component.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return (
        vectors.where("label is not null and embedding is not null")
        .where(F.expr(finite) & F.expr("exists(embedding, x -> x != 0)"))
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )


def reference_points(entries: DataFrame, count: int) -> np.ndarray:
    """Unit vectors of at most ``count`` entries, those whose hashed ids come first."""
    rows = stored(hashed_sample(entries.select("id", "embedding"), "id", count)).orderBy("id").collect()
    if not rows:
        return np.zeros((0, 0), np.float32)
    width = max(len(r["embedding"]) for r in rows)
    points = np.array([r["embedding"] for r in rows if len(r["embedding"]) == width], float).reshape(-1, width)
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def inverted_lists(entries: DataFrame, points: np.ndarray, depth: int) -> DataFrame:
    """One row for each entry and each of its ``depth`` nearest reference points.

    ``nearest`` has their numbers in order. Vectors of another width than the points' are
    described by their leading components.
    """
    width = points.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                x = np.array([(v + [0.0] * width)[:width] for v in batch["embedding"].to_pylist()], np.float32)
                nearest = np.argsort(-(x @ points.T), axis=1, kind="stable")[:, :depth].astype(np.int32)
                flat = pa.array(nearest.ravel())
                offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * nearest.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(offsets, flat)], [*batch.schema.names, "nearest"]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in entries.schema)
    described = entries.mapInArrow(run, f"{fields}, nearest array<int>")
    return described.withColumn("point", F.explode("nearest"))


def compare_lists(lists: DataFrame, points: int, least_cosine: float, least_shared: int) -> DataFrame:
    """Verified links of each entry: ``id``, ``links`` (copies counted) and a ``root`` to join.

    Two entries may meet in several lists; only the list of the smallest shared reference
    point counts them.
    """
    single = np.zeros((points, -(-points // 64)), np.uint64)
    number = np.arange(points)
    single[number, number // 64] = np.uint64(1) << (number % 64).astype(np.uint64)
    lower = np.bitwise_or.accumulate(single) ^ single

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches):
            ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
            point, block, alone = (table[c].to_numpy() for c in ("point", "_block", "_alone"))
            nearest = np.array(table["nearest"].to_pylist()).reshape(len(ids), -1)
            sets = np.bitwise_or.reduce(single[nearest], axis=1)
            vectors = table["embedding"].to_pylist()
            width = max(map(len, vectors))
            x = np.array([v + [0.0] * (width - len(v)) for v in vectors], float)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            nodes, node = np.unique(ids, return_inverse=True)
            links, roots = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
            for first, second in pairs(groups):
                for at in range(0, len(first), _AT_ONCE):
                    a, b = first[at : at + _AT_ONCE], second[at : at + _AT_ONCE]
                    both = sets[a] & sets[b]
                    near = np.bitwise_count(both).sum(1) >= least_shared
                    near &= ~(both & lower[point[a]]).any(1)
                    near &= alone[a] | (block[a] != block[b])
                    a, b = a[near], b[near]
                    near = np.einsum("ij,ij->i", x[a], x[b]) >= least_cosine
                    a, b = a[near], b[near]
                    np.add.at(links, node[a], copies[b])
                    np.add.at(links, node[b], copies[a])
                    roots = unite(roots, node[a], node[b])
            found = links > 0
            yield pa.record_batch(
                [pa.array(nodes[found]), pa.array(links[found]), pa.array(nodes[roots[found]])], ["id", "links", "root"]
            )

    return lists.mapInArrow(run, "id long, links long, root long")


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float = 0.98, points: int = 128, depth: int = 8, least_shared: int = 2
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Vectors link if their labels are equal and their cosine is at least ``least_cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable, and ``kept`` marks the row that stands for its group. Vectors
    that cannot be compared (see ``usable_vectors``) link with nothing. ``vec_id`` must
    not be null. The index may miss links whose order of reference points differs much;
    more ``depth`` finds more of them.
    """
    entries = stored(usable_vectors(vectors))
    reference = reference_points(entries, points)
    if len(reference):
        shared = min(least_shared, depth, len(reference))
        lists = inverted_lists(entries, reference, depth).withColumn("list", F.xxhash64("label", "point"))
        found = stored(compare_lists(bounded_groups(lists, "list", "id"), len(reference), least_cosine, shared))
    else:
        found = entries.select("id", F.col("copies").alias("links"), F.col("id").alias("root"))
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = stored(
        entries.join(linked, "id", "left")
        .join(reached, "id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(groups, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
