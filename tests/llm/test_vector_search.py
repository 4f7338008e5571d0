"""Vector search against scores of all rows."""

import numpy as np
import pytest

from courtline.llm.graph_search import nearest_vectors
from courtline.llm.impact_search import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, id int, block int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    rows = [centres[i % 12] + draw.normal(size=16) for i in range(1500)]
    rows[100:400] = [rows[100]] * 300  # a large group of copies
    return np.array([r / np.linalg.norm(r) for r in rows], np.float32)


def _frame(spark, vectors):
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    return spark.createDataFrame(rows + [(5000 + 50 * i, v, 0, 0) for i, v in enumerate(odd)], SCHEMA)


def _best(scores, own, k):
    order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != own]
    return order[:k]


def test_top_products_are_exact(spark, vectors):
    df = _frame(spark, vectors)
    found = top_inner_products(df, df.where("vec_id % 50 = 0"), block_rows=400).collect()
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    whole = np.vstack([whole, np.zeros(16, int)])  # the zero vector takes part
    numbers = [*range(len(vectors)), 5100]
    for own in [*range(0, 1500, 50), 5100]:
        at = numbers.index(own)
        scores = whole @ whole[at]
        rows = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == own)
        assert rows == [(n + 1, numbers[i], scores[i]) for n, i in enumerate(_best(scores, at, 5))]
    assert len(found) == 31 * 5


def test_neighbours_by_graph(spark, vectors):
    df = _frame(spark, vectors)
    found = nearest_vectors(df, df.where("vec_id % 50 = 0"), shard_rows=600).collect()
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for own in range(0, 1500, 50):
        scores = np.round(exact @ exact[own], 12)
        rows = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == own)
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert np.allclose([r[2] for r in rows], [scores[r[1]] for r in rows], atol=1e-9)
        hits += len({r[1] for r in rows} & set(_best(scores, own, 5)))
    assert len(found) == 150 and hits >= 0.9 * 150


@pytest.mark.parametrize("search", [top_inner_products, nearest_vectors])
def test_few_rows_and_none(spark, search):
    df = spark.createDataFrame([(1, [1.0, 0.0], 0, 0), (2, [1.0, 0.5], 0, 0)], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in search(df, df.where("vec_id = 1")).collect()] == [(1, 2)]
    assert search(df, df.where("vec_id > 9")).count() == 0
    assert search(df.where("vec_id > 9"), df).count() == 0
