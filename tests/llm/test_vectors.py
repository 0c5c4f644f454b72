"""Nearest neighbours against brute force on random vectors."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from showpulse.llm import nearest
from showpulse.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, v string"


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 16)) + 3 * rng.normal(size=(12, 16))[rng.integers(0, 12, 9000)]
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)]
    bad = [(10000, None, ""), (10020, [0.0] * 16, ""), (10040, [float("nan")] * 16, ""), (10060, [1.0, None], ""), (None, [1.0] * 16, "")]
    found = nearest_neighbours(spark.createDataFrame(rows + bad, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    exact, hits = np.array([r[1] for r in rows], np.float32).astype(float), 0
    for query in range(0, 9000, 100):
        score = exact @ exact[query]
        score[query] = -np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert [(r.score, r.vec_id) for r in own] == sorted(((r.score, r.vec_id) for r in own), key=lambda x: (-x[0], x[1]))
        assert np.allclose([r.score for r in own], [score[r.vec_id] for r in own])
        hits += sum(r.score >= np.sort(score)[-20] - 1e-9 for r in own)
    assert hits >= 0.9 * 20 * 90
    assert {r.query_id for r in found} == set(range(0, 9000, 100))


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.5, 0.5], "")], SCHEMA)
    assert [tuple(r)[:3] for r in nearest_neighbours(few, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1), (1, 1, 0)]
    assert nearest_neighbours(few.limit(0), F.lit(True)).count() == 0


def test_one_overlong_vector_removes_no_other(spark):
    rows = [(i, [float(i + 1), 1.0]) for i in range(30)] + [(99, [1.0, 2.0, 900.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, F.col("vec_id") == 0, 3).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [29, 28, 27]


def test_many_groups_equal_brute_force(spark, monkeypatch):
    """Cells in several parts, queries in several blocks, a hot vector, and an id that stands twice."""
    monkeypatch.setattr(nearest, "CELL_ROWS", 50)
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 40)
    monkeypatch.setattr(nearest, "ROUNDS", (1, 3, None))
    vectors = np.random.default_rng(5).normal(size=(900, 6)).round(2)
    vectors[300:600] = vectors[300]
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)]
    found = nearest_neighbours(spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<double>, cell string"),
                               F.col("vec_id") % 3 == 0, 5).collect()
    got, hits = {}, 0
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, 900, 3):
        score = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(900), -score)).tolist() if i != query]
        order = [i for i in order[:5] for _ in range(1 + (i == 0))][:5]
        hits += got[query] == order
    assert len(got) == 300 and hits >= 285


def test_leaves_are_searched_until_the_test_holds():
    rng = np.random.default_rng(7)
    v = rng.normal(size=(6000, 8)) * 0.1 + rng.normal(size=(8, 8))[rng.integers(0, 8, 6000)]
    v /= np.sqrt((v * v).sum(axis=1))[:, None]
    p = v @ rng.normal(size=(8, nearest.PROJECTIONS))
    held = pd.DataFrame({"vec_id": range(6000), "v": list(v), "p": list(p)})
    asked = pd.DataFrame({"query_id": range(700), "q": list(v[:700]), "qp": list(p[:700]), "bound": np.inf})
    found = nearest._search(held, asked, 1.0, 20).groupby("query_id").vec_id.apply(set)
    score = v[:700] @ v.T
    score[np.arange(700), np.arange(700)] = -np.inf
    exact = np.argsort(-score, axis=1)[:, :20].tolist()
    assert sum(len(found[i] & set(exact[i])) for i in range(700)) >= 0.95 * 20 * 700
