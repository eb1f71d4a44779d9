"""Exact search against all products."""

import math

import numpy as np
import pytest
from calyx.llm.products import embedding_products, largest_products, segment_statistics


def test_statistics_bound_every_product():
    rng = np.random.default_rng(8)
    a, b = rng.integers(-300, 300, (40, 50)), rng.integers(-300, 300, (30, 50))
    products = a @ b.T
    bounds = [x @ y.T for x, y in zip(segment_statistics(a), segment_statistics(b))]
    assert len(bounds) == 3
    assert all((bound >= products - 1e-6).all() for bound in bounds)
    assert bounds[0].mean() > bounds[-1].mean()


def test_large_components_stay_exact():
    rng = np.random.default_rng(9)
    vectors = rng.integers(-2**28, 2**28, (300, 9))
    ids = np.arange(300)
    want = [(0, int(i), int(vectors[i] @ vectors[0])) for i in np.lexsort((ids[1:], -(vectors[1:] @ vectors[0])))[:4] + 1]
    assert largest_products(ids, vectors, ids[:1], vectors[:1], 4) == want
    with pytest.raises(OverflowError):
        largest_products(ids, vectors << 10, ids[:1], vectors[:1] << 10, 4)


def rows(n=1300, size=24):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(n, size)) / 4, 2)  # few values, so products tie
    vectors[60:90] = vectors[50]
    odd = [(5000, None), (5050, []), (5100, [math.nan] * size), (5150, [None] * size), (5200, [0.0] * size), (5250, [1.0] * 3), (5251, [-1.0] * 3), (None, [1.0] * size)]
    return [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(50, vectors[50].tolist())]


def test_search_matches_all_products(spark, scratch):
    data = rows()
    spark.createDataFrame([(*r, 1, 2) for r in data], "vec_id long, embedding array<double>, rank int, part int").write.parquet(f"{scratch}/embeddings.parquet")
    usable = {i: [math.floor(256 * x) for x in v] for i, v in data if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in usable:
        if q % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(v, usable[q])), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    got = [tuple(r) for r in embedding_products(spark, scratch).collect()]
    assert len(got) == len(want) and set(got) == want


def test_no_vectors_give_no_rows(spark, scratch):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert embedding_products(spark, scratch).count() == 0
