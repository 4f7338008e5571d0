"""Exact top-k inner products with an index ordered by impact.

Every dimension is a posting list sorted by value. For a query, a posting's
impact is its value times the query's; all lists are read together in descending
order of the quantised impact and added to each vector's score. A vector's unread
postings are worth at most the present impact each, which bounds its final score.
Reading stops once the vectors that the bound still allows among the best are
cheaper to score exactly than more postings are to read; no other can belong.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.vector_blocks import (best_of_blocks, block_of, matrix, smallest_first,
                                         usable_vectors)

#: Vectors in one index.
BLOCK_ROWS = 16_384
#: Component x is indexed as the integer floor(SCALE * x).
SCALE = 256
#: Impacts are read in halving levels from the highest down to this share of it.
LOWEST_LEVEL = 1 / 256


class ImpactIndex:
    """Posting lists of integer vectors; ``ids`` and ``vectors`` by row."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.int64)
        self.rows = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.rows, axis=1).astype(np.float64)

    def top(self, query: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best rows other than ``own_id``."""
        query = query.astype(np.int64)
        dims = np.flatnonzero(query)
        allowed = np.flatnonzero(self.ids != own_id)
        scores = np.zeros(len(self.ids))
        unread = np.full(len(self.ids), float(len(dims)))
        # unread part of each list: its high values serve a positive query value,
        # its low values a negative one
        low, high = np.zeros(len(dims), int), np.full(len(dims), len(self.ids))
        level = max((np.abs(query[d]) * max(abs(self.values[d][0]), abs(self.values[d][-1]))
                     for d in dims), default=0)
        lowest = level * LOWEST_LEVEL
        while level > lowest and len(allowed) > k:
            level /= 2
            rows, impacts = [], []
            for i, d in enumerate(dims):
                weight, values = query[d], self.values[d]
                if weight > 0:
                    end = np.searchsorted(values, level / weight, "right")
                    part = slice(min(end, high[i]), high[i])
                    high[i] = part.start
                else:
                    end = np.searchsorted(values, level / weight, "left")
                    part = slice(low[i], max(end, low[i]))
                    low[i] = part.stop
                rows.append(self.rows[d][part])
                impacts.append(values[part] * weight)
            rows = np.concatenate(rows)
            if not len(rows):
                continue
            scores += np.bincount(rows, np.concatenate(impacts), len(scores))
            unread -= np.bincount(rows, minlength=len(scores))
            # k exact scores are a proven floor for membership
            ahead = allowed[np.argpartition(-scores[allowed], k - 1)[:k]]
            floor = (self.vectors[ahead] @ query).min()
            allowed = allowed[scores[allowed] + unread[allowed] * level >= floor]
            if len(allowed) * len(dims) <= (high - low).sum() / 4:
                break
        exact = self.vectors[allowed] @ query
        best = smallest_first(exact, self.ids[allowed], k)
        return self.ids[allowed[best]], exact[best]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each query's ``k`` highest integer inner products with all rows of
    ``vectors`` but its own id: query_id, rank, vec_id, score (long).

    All vectors have one length. Those that are null, empty or hold a null or
    non-finite component take no part. Equal scores go to the smaller id; fewer
    than ``k`` other rows are all returned.
    """
    def whole(df: DataFrame) -> DataFrame:
        return usable_vectors(df, key, vector).withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x * SCALE)))

    stored = whole(vectors)
    blocks = stored.count() // block_rows + 1

    def search(rows: pa.Table, query_ids: np.ndarray, asked: np.ndarray) -> tuple:
        index = ImpactIndex(rows["id"].to_numpy(), matrix(rows["vector"]))
        found = [index.top(q, k, i) for i, q in zip(query_ids, asked)]
        return (np.repeat(query_ids, [len(ids) for ids, _ in found]),
                np.concatenate([ids for ids, _ in found]),
                np.concatenate([scores for _, scores in found]))

    return best_of_blocks(stored.withColumn("block", block_of(blocks)), blocks, whole(queries),
                          k, "long", search)


def embedding_top_products(spark: SparkSession, base_dir: str, every: int = 50) -> DataFrame:
    """The five highest inner products of every 50th embedding with all others."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % every == 0))
