"""Nearest vectors against comparing every pair. All vectors are made up."""

import numpy as np
import pytest

from shelfline.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "replaced") for i, v in vectors], SCHEMA)


def plain(vectors, query_id, k):
    own = np.array(dict(vectors)[query_id], dtype=np.float32).astype(float)
    near = []
    for i, v in vectors:
        if v and i != query_id and len(v) == len(own):
            v = np.array(v, dtype=np.float32).astype(float)
            near.append((-(v @ own) / np.sqrt((v @ v) * (own @ own)), i))
    return [(i, -c) for c, i in sorted((round(c, 12), i) for c, i in near)[:k]]


def found(vectors, k=5, **how):
    forest = neighbours.build_forest(vectors)
    answers = {}
    for r in neighbours.find_nearest(vectors.where("vec_id % 50 = 0"), forest, k, **how).orderBy("query_id", "rank").collect():
        answers.setdefault(r.query_id, []).append((r.vec_id, pytest.approx(r.score, abs=1e-9)))
    return answers


def test_small_tables_are_searched_completely(spark):
    chance = np.random.default_rng(1)
    vectors = [(i, chance.normal(size=12).tolist()) for i in range(300)]
    # A third of all vectors are the same, and some differ only in length.
    vectors += [(i, [1.0] * 12) for i in range(300, 500)] + [(i, [float(i)] * 12) for i in range(500, 510)]
    vectors += [(600, [0.5, 1.0]), (601, [1.0, 2.0])]
    odd = [(650, None), (700, []), (701, [0.0] * 12), (750, [None] + [1.0] * 11), (800, [float("nan")] * 12), (850, [float("inf")] * 12)]
    answers = found(table(spark, vectors + odd))
    assert set(answers) == {i for i, _ in vectors if i % 50 == 0}
    for query, near in answers.items():
        assert plain(vectors, query, 5) == near


def test_recall_on_vectors_without_any_order(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 1500)
    chance = np.random.default_rng(2)
    vectors = [(i, chance.normal(size=48).tolist()) for i in range(6000)]
    answers = found(table(spark, vectors), least=1)
    hits = [len({i for i, _ in near} & {i for i, _ in plain(vectors, query, 5)}) for query, near in answers.items()]
    assert len(hits) == 120 and sum(hits) >= 0.9 * 5 * 120


def test_rounds_of_queries_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROUND_BYTES", 64)
    vectors = [(i, [1.0, float(i)]) for i in range(0, 400, 10)]
    assert found(table(spark, vectors), k=2) == {q: plain(vectors, q, 2) for q in range(0, 400, 50)}
    assert found(table(spark, [])) == {}
