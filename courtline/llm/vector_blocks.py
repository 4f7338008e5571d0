"""Search a set of query vectors in all vectors, block by block.

Both sides are dealt into blocks of bounded size and every query block meets
every block of vectors once, in a task of its own that returns only each query's
best. The best of all blocks are then ranked for each query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries in one block.
QUERY_ROWS = 16_384


def usable_vectors(df: DataFrame, key: str, vector: str, nonzero: bool = False) -> DataFrame:
    """(id, vector) of the rows whose vector is neither null nor empty and holds
    finite numbers only, and not only zeros if ``nonzero``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = df.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
    if nonzero:
        rows = rows.where(F.exists(vector, lambda x: x != 0))
    return rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))


def block_of(rows: int) -> Column:
    """The block, of ``rows``, that an id belongs to."""
    return F.pmod(F.xxhash64("id"), F.lit(rows)).cast("int")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def best_of_blocks(stored: DataFrame, blocks: int, queries: DataFrame, k: int, score: str,
                   search: Callable[[pa.Table, np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """The ``k`` best (query_id, rank, vec_id, score) of each query.

    ``stored`` has rows with a ``block`` below ``blocks``; ``queries`` has (id,
    vector). ``search`` gets the rows of one block, query ids and query matrix and
    returns three arrays: query id, id and score of the block's best, where a
    query doesn't find itself. Equal scores are ranked by the smaller id.
    """
    query_blocks = queries.count() // QUERY_ROWS + 1
    left = stored.withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = queries.select("id", "vector", block_of(query_blocks).alias("queries"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()),
                        ("score", pa.int64() if score == "long" else pa.float64())])

    def meet(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(rows) or not len(asked):
            return schema.empty_table()
        found = search(rows, asked["id"].to_numpy(), matrix(asked["vector"]))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(found, schema.types)],
                                    schema=schema)

    found = left.groupBy("block", "queries").cogroup(right.groupBy("block", "queries")).applyInArrow(
        meet, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def smallest_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]
