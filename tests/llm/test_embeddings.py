"""Near-duplicate vectors against a comparison of all pairs. Vectors are made up."""

import numpy as np
import pytest

from feedlens.llm import embeddings


def plain(rows, threshold):
    """Number of links and smallest reachable id of every row."""

    def cosine(x, y):
        x, y = np.array(x, float), np.array(y, float)
        return x @ y / (np.linalg.norm(x) * np.linalg.norm(y))

    def sound(v, label):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    good = [(i, v, label) for i, v, label in rows if sound(v, label)]
    near = {i: set() for i, *_ in rows}
    for a, (i, v, label) in enumerate(good):
        for j, w, other in good[:a]:
            if label == other and len(v) == len(w) and (v == w or cosine(v, w) >= threshold):
                near[i].add(j)
                near[j].add(i)
    group = {i: i for i in near}
    for _ in near:
        group = {i: min([group[i], *(group[j] for j in near[i])]) for i in near}
    return {i: (len(near[i]), group[i]) for i in near}


@pytest.mark.parametrize("tile_values", [embeddings.TILE_VALUES, 100])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile_values):
    monkeypatch.setattr(embeddings, "TILE_VALUES", tile_values)
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1, None):
        for _ in range(12):
            centre = rng.normal(size=16)
            rows += [(centre + rng.normal(size=16) * s, label) for s in (0, 0, 0.02, 0.1, 0.15, 0.2, 0.3)]
    rows = [([float(np.float32(x)) for x in v], label) for v, label in rows]
    rows += [([3.0 * x for x in rows[0][0]], 0), ([0.0] * 16, 0), (None, 0), ([], 0), ([1.0, None], 0), ([float("nan")] * 16, 0), ([float("inf")] + [1.0] * 15, 0), ([1.0, 2.0], 0), ([2.0, 4.0], 0), ([-1.0, -2.0], 0), ([5.0], 1), ([1e-38] * 16, 1), ([1e38] * 16, 1)]
    order = rng.permutation(len(rows))
    rows = [(int(i), v, label) for i, (v, label) in zip(order, rows)]
    table = spark.createDataFrame([(*r, "mine") for r in rows], "vec_id long, embedding array<float>, label int, kept string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(table).collect()}
    assert got == plain(rows, 0.98)
    assert all(r.kept == (r.vec_id == r.component_id) for r in embeddings.near_duplicates(table).collect())


def test_pairs_are_dropped_only_when_they_cannot_reach_the_threshold():
    rng = np.random.default_rng(1)
    a = embeddings._units(rng.normal(size=(600, 8)))
    i, j = embeddings.close_pairs(a, a[::-1], 0.7)
    assert set(zip(i, j)) == set(zip(*np.nonzero(a @ a[::-1].T >= 0.7)))


def test_empty_table(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
