"""Vector searches on small made-up vectors, against brute force."""

import numpy as np

from textops.llm.nearest import nearest_neighbours
from textops.llm.topk import top_inner_products
from textops.llm.vectors import usable_vectors


def _table(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((400, 8)) * rng.uniform(0.2, 3, 400)[:, None]
    x[50:90] = x[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] + [0.0] * 7)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def _brute(x, every, k):
    out = {}
    for q in range(0, len(x), every):
        scores = np.einsum("ij,ij->i", np.tile(x[q], (len(x), 1)), x)
        out[q] = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:k]
    return out


def _found(rows):
    out = {}
    for r in sorted(rows.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_exact_search(spark):
    x, table = _table(spark)
    vectors = usable_vectors(table, lambda v: np.floor(256 * v))
    found = top_inner_products(vectors.filter("vec_id % 10 = 0"), vectors, k=5, chunk_rows=64, query_block=16)
    assert _found(found) == _brute(np.floor(256 * x), 10, 5)


def test_posting_lists(spark):
    x, table = _table(spark)
    vectors = usable_vectors(table, skip_zero=True)
    found = _found(nearest_neighbours(vectors.filter("vec_id % 10 = 0"), vectors, k=10, list_rows=32, shelf_rows=100))
    truth = _brute(x, 10, 10)
    assert np.mean([len(set(found[q]) & set(truth[q])) / 10 for q in truth]) >= 0.9


def test_recall_holds_with_many_lists(spark):
    # Vectors without any structure are the hardest: their neighbours lie in lists far apart.
    x = np.random.default_rng(2).standard_normal((6000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    vectors = usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    found = _found(nearest_neighbours(vectors.filter("vec_id % 60 = 0"), vectors, k=10, list_rows=6))
    truth = _brute(x, 60, 10)
    assert np.mean([len(set(found[q]) & set(truth[q])) / 10 for q in truth]) >= 0.9


def test_no_vectors(spark):
    none = usable_vectors(_table(spark)[1].limit(0))
    assert top_inner_products(none, none, k=5).count() == 0 and nearest_neighbours(none, none, k=5).count() == 0
