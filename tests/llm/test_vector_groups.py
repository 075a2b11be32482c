"""The vector index against all cosines, with vectors that cannot be compared."""

from __future__ import annotations

import numpy as np

from trailmap.llm.vector_groups import near_duplicate_vectors


def test_tables_without_usable_vectors_have_no_links(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    found = near_duplicate_vectors(spark.createDataFrame([(1, None, 1), (2, [0.0, 0.0], 1)], schema)).collect()
    assert sorted((r.vec_id, r.n_links, r.kept) for r in found) == [(1, 0, True), (2, 0, True)]


def test_links_and_groups_equal_brute_force(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(60, 16))
    vectors = np.concatenate([centres, centres[:20] + 0.02 * random.normal(size=(20, 16)), centres[:5]])
    rows = [(i, v.tolist(), i % 5 % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows += [(100 + i, v, 1) for i, v in enumerate(odd)] + [(110, vectors[0].tolist(), None)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    found = {r.vec_id: r for r in found.collect()}
    x = vectors.astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(len(x)) % 5 % 2
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    group = np.arange(len(x))
    for _ in range(5):
        group = np.array([group[row].min() for row in linked])
    assert [found[i].n_links for i in range(len(x))] == (linked.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(len(x))] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(100, 105), 110])
