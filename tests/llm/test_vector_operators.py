"""Operators on vectors, against brute force.  All vectors and labels are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from addrlabel.llm import vector_forest

SCHEMA = "vec_id long, label int, embedding array<float>"
ODD_ROWS = [(None, 1, [0.5, 0.5]), (9001, None, [0.5, 0.5]), (9002, 1, None), (9003, 1, [0.5, None]),
            (9004, 1, [math.nan, 0.5]), (9005, 1, [math.inf, 0.5]), (9006, 1, [])]


def _vectors(count, width=6, labels=3, seed=3):
    draw = np.random.default_rng(seed)
    return [(k, int(draw.integers(labels)), draw.normal(size=width).astype(np.float32).tolist()) for k in range(count)]


def _mined(rows, every, positives=5, negatives=3, low=50, high=95):
    """The rule of the operator, pair by pair."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in whole.items() if i != anchor)
        own = [(-s, i) for s, i in scored if whole[i][0] == label][:positives]
        for score, positive in own:
            fits = [(-s, i) for s, i in scored if whole[i][0] != label and low * score <= -100 * s <= high * score]
            out += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def _nearest(rows, query, k):
    own = dict((i, np.array(v, np.float64)) for i, _, v in rows)
    scored = sorted((-float((own[query] * v).sum()), i) for i, v in own.items() if i != query)
    return [(i, -s) for s, i in scored[:k]]


def test_small_tables_are_searched_exactly(spark):
    rows = _vectors(120) + [(500 + k, 0, _vectors(1)[0][2]) for k in range(40)]     # 41 equal vectors
    table = spark.createDataFrame(rows + ODD_ROWS[:1] + ODD_ROWS[2:] + [(9007, 1, [0.0] * 6)] + rows[:5], SCHEMA)
    got = vector_forest.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    for query in range(0, 120, 20):
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        assert [r[0] for r in found] == list(range(1, 21))
        expected = _nearest(rows, query, 20)
        assert [r[1] for r in found] == [i for i, _ in expected]
        assert [r[2] for r in found] == pytest.approx([s for _, s in expected], abs=1e-12)


def test_forest_finds_most_neighbours_and_returns_exact_scores(spark):
    # Vectors of different lengths, in single precision.
    rows = [(i, label, (np.float32(1 + i % 3) * np.float32(v)).tolist()) for i, label, v in _vectors(3000, width=16)]
    got = vector_forest.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, leaf=64).collect()
    hits = 0
    for query in range(0, 3000, 50):
        expected = dict(_nearest(rows, query, 20))
        found = {r["vec_id"]: r["score"] for r in got if r["query_id"] == query}
        assert len(found) == 20 and query not in found
        hits += len(found.keys() & expected.keys())
        for i in found.keys() & expected.keys():
            assert found[i] == pytest.approx(expected[i], abs=1e-10)
    assert hits >= 0.9 * 60 * 20


def test_search_of_empty_tables_and_single_rows(spark):
    assert vector_forest.nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
    one = spark.createDataFrame([(0, 1, [1.0, 2.0])], SCHEMA)
    assert vector_forest.nearest_vectors(one, F.col("vec_id") == 0).collect() == []


def test_deeper_nodes_continue_where_the_sample_ends():
    points = np.random.default_rng(1).normal(size=(4000, 8))
    forest = vector_forest.Forest(points[:200], 4000, leaf=64)
    assert forest.sampled < forest.depth
    leaves = forest.leaves(points)
    for tree in range(vector_forest.TREES):
        assert np.bincount(leaves[:, tree]).max() < 6 * 64
    # The nearest leaf of a vector is its own, and each leaf is visited once.
    order = list(forest.visits(points[:1])[0])
    assert {(t, leaf) for t, leaf in enumerate(leaves[0].tolist())} == set(order[:vector_forest.TREES])
    assert len(order) == len(set(order)) == vector_forest.TREES << forest.depth


def test_best_rows_are_merged_within_bounds():
    best = vector_forest.Best(2, limit=8)
    found = [(7, [1, 2, 3], [0.5, 0.9, 0.9]), (8, [4], [0.1]), (7, [3, 5], [0.9, 0.2]), (7, [6, 9, 8], [1.0, 0.3, 0.4])]
    for query, ids, scores in found:
        best.add(iter([(query, np.array(ids), np.array(scores))]))
    assert best.size <= 8
    assert best.batch().to_pydict() == {"query_id": [7, 7, 8], "vec_id": [6, 2, 4], "score": [1.0, 0.9, 0.1]}
    assert best.batch().num_rows == 0
