"""Top-k inner products against a full product, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import vector_search


@pytest.mark.parametrize("spread", [1, 40])
def test_matches_full_product(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "SHARD", 150)
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread + 1, (6, 5))
    vectors = centres[rng.integers(0, 6, 700)] + rng.integers(-2, 3, (700, 5))
    vectors[100:300] = vectors[0]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(-20, None, "x"), (-40, [1.0, None, 1.0, 1.0, 1.0], "x"), (-60, [float("nan")] * 5, "x"), (-80, [float("inf")] * 5, "x"), (-100, [], "x")]
    frame = spark.createDataFrame(rows, "id long, vector array<double>, score string")
    got = {}
    for r in vector_search.top_k(frame, F.col("id") % 20 == 0, 7).collect():
        got.setdefault(r.query, {})[r.rank] = (r.id, r.score)
    assert set(got) == set(range(0, 700, 20))
    for q, found in got.items():
        scores = vectors @ vectors[q]
        want = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:7]
        assert [found[k] for k in range(1, 8)] == [(i, scores[i]) for i in want]


def test_few_rows(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (20, [3.0, 1.0])], "id long, vector array<double>")
    assert [tuple(r) for r in vector_search.top_k(frame, F.col("id") % 20 == 0, 5).collect()] == [(0, 1, 1, 2.0)]
    assert vector_search.top_k(frame.limit(0), F.lit(True), 5).count() == 0
