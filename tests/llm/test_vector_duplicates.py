"""Near-duplicate vectors against all pairs. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from liftlab.llm import vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, v string, entry int, copies int"


def all_pairs(rows):
    """(id, n_links, component, kept) per row, by comparing every two rows."""
    vectors = [np.array(v, float) if v and None not in v and np.isfinite(v).all() and np.any(v) else None for _, v in rows]
    alike = [[j for j, b in enumerate(vectors) if i != j and a is not None and b is not None and len(a) == len(b)
              and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.95] for i, a in enumerate(vectors)]
    result = []
    for i, (own, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = [j for j in alike[todo.pop()] if j not in seen]
            seen.update(new)
            todo += new
        least = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        result.append((own, len(alike[i]), least, own is not None and own == least))
    return sorted(result, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    # Unrelated vectors, a tight group, a chain whose ends are far apart, and copies.
    made = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 16)).astype(np.float32))]
    made += [(100 + i, (np.array(made[5][1]) + rng.normal(size=16) * 0.1).tolist()) for i in range(40)]
    angle = np.arange(12) * 0.25
    made += [(200 + i, [float(np.cos(a)), float(np.sin(a))] + [0.0] * 14) for i, a in enumerate(angle)]
    made += [(300 + i, made[9][1]) for i in range(5)] + [(310, (np.array(made[9][1]) * 3).tolist())]
    # Odd rows: no vector, missing or non-finite parts, zeros, another length, a repeated id, missing ids.
    return [*made, (400, None), (401, []), (402, [1.0, None]), (403, [float("nan")] * 16), (404, [0.0] * 16),
            (405, [float("inf")] + [1.0] * 15), (406, [1.0, 0.0]), (407, [2.0, 0.0]), (5, made[30][1]),
            (None, made[9][1]), (None, [0.0, 1.0]), (None, None)]


@pytest.mark.parametrize("block", [2048, 8])
def test_groups_match_all_pairs(spark, rows, block, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    vectors = spark.createDataFrame([(i, v, "x", 1, 1) for i, v in rows], SCHEMA).repartition(4)
    found = vector_duplicates.near_duplicate_vectors(vectors, recall=0.999999)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect()), key=repr) == all_pairs(
        [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows])


def test_empty_table(spark):
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_near_the_threshold_are_found(spark):
    rng = np.random.default_rng(8)
    a = rng.normal(size=(2000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    b = 0.951 * a + np.sqrt(1 - 0.951 ** 2) * side
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))], "vec_id long, embedding array<double>")
    found = vector_duplicates.near_duplicate_vectors(vectors).where("n_links > 0").count()
    assert found >= 0.99 * 4000
