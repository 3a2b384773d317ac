"""Vector search against every inner product, with odd vectors."""

from __future__ import annotations

import numpy as np

from tickerlake.llm import vector_search


def test_search_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 6)]) for i in range(300)]
    rows += [(300, rows[4][1]), (301, rows[4][1]), (302, [100.0, 1.0]), (303, [])]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (5, rows[5][1])]
    vectors = spark.createDataFrame(rows + odd, "id bigint, vector array<double>")
    found = vector_search.top_inner_products(vectors, vectors.where("id % 10 = 0"), k=5, pivots=4).collect()
    full = {i: np.array(v + [0.0] * (6 - len(v))) for i, v in rows}
    wanted = {(q, rank, i, s) for q in full if q % 10 == 0 for rank, (s, i) in enumerate(
        [(-s, i) for s, i in sorted((-float(full[q] @ v), i) for i, v in full.items() if i != q)][:5], 1)}
    assert {tuple(r) for r in found} == wanted


def test_queries_are_not_broadcast(spark):
    """Each task has its own copy of the queries; together they may be far larger than the queries."""
    vectors = spark.range(200).selectExpr("id", "array(double(id), 1D) vector")
    found = vector_search.top_inner_products(vectors, vectors.where("id % 10 = 0"))
    assert len(found.collect()) == 100
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_few_or_no_vectors(spark):
    schema = "id bigint, vector array<double>"
    two = spark.createDataFrame([(1, [1.0]), (2, [2.0])], schema)
    assert {tuple(r) for r in vector_search.top_inner_products(two, two).collect()} == {(1, 1, 2, 2.0), (2, 1, 1, 2.0)}
    none = two.where("id < 0")
    assert vector_search.top_inner_products(none, none).count() == 0
