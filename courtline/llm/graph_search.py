"""Approximate nearest neighbours with a navigable small-world graph per shard.

Each shard of vectors gets its own hierarchy of graphs: every layer holds a
random share of the layer below, and each node's neighbours are chosen near it
but apart from one another, so a search walks from the sparse top to the query's
surroundings in few steps. Nodes are numbered from the highest layer down, which
lets a layer be one flat array of neighbour numbers. Shards are searched
independently and their results merged with exact scores.

Equal vectors are one node that knows its smallest ids: a large group of copies
can't fill the neighbour lists of a region.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.vector_blocks import (best_of_blocks, block_of, matrix, smallest_first,
                                         usable_vectors)
from courtline.session import scratch_path

#: Vectors in one graph.
SHARD_ROWS = 8192
#: Neighbours of a node, and the share of a layer's nodes that the next one holds.
NEIGHBOURS, LAYER_SHARE = 24, 1 / 16
#: Nodes kept in view while linking and while searching.
BUILD_WIDTH, SEARCH_WIDTH = 48, 256
#: Nodes linked, or queries searched, together, and nodes visited per step of each.
BATCH, STEP = 256, 4


class Graph:
    """Unit vectors in node order and, for each layer from the lowest up, the
    neighbours of its nodes (-1: none)."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Link the nodes in their order, which must be random."""
        sizes = [len(vectors)]
        while sizes[-1] > BATCH:
            sizes.append(max(1, int(sizes[-1] * LAYER_SHARE)))
        graph = cls(vectors, [np.full((n, NEIGHBOURS), -1, np.int32) for n in sizes])
        start = 0
        while start < len(vectors):
            # the first nodes see little of each other's links, so they come in small steps
            end = min(len(vectors), start + max(16, min(BATCH, start // 4)))
            graph._link(start, end)
            start = end
        return graph

    def _link(self, start: int, end: int) -> None:
        new = np.arange(start, end)
        near = self.search(self.vectors[start:end], BUILD_WIDTH, start) if start else None
        for layer in range(len(self.layers)):
            size = len(self.layers[layer])
            if start >= size:
                break
            mine = new[new < size]
            if start and layer:
                near = self.search(self.vectors[mine], BUILD_WIDTH, start, layer)
            # nodes of one batch are candidates for each other
            among = np.broadcast_to(mine, (len(mine), len(mine)))
            seen = among if near is None else np.hstack([near[:len(mine)], among])
            alike = np.einsum("bd,bkd->bk", self.vectors[mine], self.vectors[seen])
            alike[(seen == mine[:, None]) | (seen < 0)] = -np.inf
            order = np.argsort(-alike, axis=1)[:, :BUILD_WIDTH]
            seen, alike = np.take_along_axis(seen, order, 1), np.take_along_axis(alike, order, 1)
            chosen = self._apart(seen, alike, NEIGHBOURS // 2)
            self.layers[layer][mine, :chosen.shape[1]] = chosen
            self._link_back(layer, mine, chosen)

    def _apart(self, seen: np.ndarray, alike: np.ndarray, most: int) -> np.ndarray:
        """Of each row's candidates, nearest first, up to ``most`` that are nearer to
        the row's node than to any chosen before them, then the nearest others."""
        vectors = self.vectors[seen]
        between = np.einsum("bid,bjd->bij", vectors, vectors)
        kept = np.zeros(seen.shape, bool)
        for i in range(seen.shape[1]):
            covered = (kept & (between[:, i] > alike[:, i, None])).any(axis=1)
            kept[:, i] = ~covered & (alike[:, i] > -np.inf) & (kept.sum(axis=1) < most)
        order = np.argsort(~kept, axis=1, kind="stable")[:, :most]
        return np.where(np.take_along_axis(alike, order, 1) > -np.inf,
                        np.take_along_axis(seen, order, 1), -1)

    def _link_back(self, layer: int, mine: np.ndarray, chosen: np.ndarray) -> None:
        """Add each new node to its neighbours' lists; full lists are chosen anew."""
        to = chosen.ravel()
        source = np.repeat(mine, chosen.shape[1])[to >= 0]
        to = to[to >= 0]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
        added = np.full((len(nodes), counts.max(initial=0)), -1, np.int64)
        added[np.repeat(np.arange(len(nodes)), counts),
              np.arange(len(to)) - np.repeat(first, counts)] = source
        lists = self.layers[layer]
        seen = np.hstack([lists[nodes], added])
        alike = np.einsum("bd,bkd->bk", self.vectors[nodes], self.vectors[seen])
        alike[seen < 0] = -np.inf
        order = np.argsort(-alike, axis=1)
        seen, alike = np.take_along_axis(seen, order, 1), np.take_along_axis(alike, order, 1)
        full = (seen >= 0).sum(axis=1) > NEIGHBOURS
        lists[nodes[~full]] = seen[~full, :NEIGHBOURS]
        if full.any():
            lists[nodes[full]] = self._apart(seen[full], alike[full], NEIGHBOURS)

    def search(self, queries: np.ndarray, width: int, size: int | None = None,
               lowest: int = 0) -> np.ndarray:
        """The ``width`` nearest nodes found for each query, nearest first (-1: none),
        among the first ``size`` nodes and in layers from ``lowest`` up."""
        size = len(self.vectors) if size is None else size
        top = len(self.layers) - 1
        entries = np.arange(min(len(self.layers[top]), size))
        alike = queries @ self.vectors[entries].T
        order = np.argsort(-alike, axis=1)[:, :width]
        nodes, alike = entries[order], np.take_along_axis(alike, order, 1)
        for layer in range(top - 1, lowest - 1, -1):
            nodes, alike = self._walk(queries, nodes, alike, self.layers[layer],
                                      width if layer == lowest else STEP * 2)
        return nodes

    def _walk(self, queries: np.ndarray, nodes: np.ndarray, alike: np.ndarray,
              links: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Visit the neighbours of the nearest unvisited nodes until none of the
        ``width`` nearest is left."""
        rows = np.arange(len(queries))[:, None]
        met = np.zeros((len(queries), len(links) + 1), bool)  # the last column is for -1
        met[:, -1] = True
        met[rows, nodes] = True
        nodes, alike = nodes[:, :width], alike[:, :width]
        visited = np.zeros(nodes.shape, bool)
        while True:
            open_ = np.where(visited | (nodes < 0), -np.inf, alike)
            step = np.argsort(-open_, axis=1)[:, :STEP]
            going = np.take_along_axis(open_, step, 1) > -np.inf
            if not going.any():
                return nodes, alike
            visited[rows, step] = True
            near = np.where(going[:, :, None], links[np.take_along_axis(nodes, step, 1)], -1)
            near = np.sort(near.reshape(len(queries), -1), axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[met[rows, near]] = -1
            met[rows, near] = True
            found = np.einsum("bd,bkd->bk", queries, self.vectors[near])
            found[near < 0] = -np.inf
            nodes, alike = np.hstack([nodes, near]), np.hstack([alike, found])
            visited = np.hstack([visited, near < 0])
            best = np.argsort(-alike, axis=1)[:, :width]
            nodes, alike, visited = (np.take_along_axis(a, best, 1)
                                     for a in (nodes, alike, visited))


def build_shard(ids: np.ndarray, vectors: np.ndarray, copies: int) -> dict[str, np.ndarray]:
    """A shard's flat arrays: vectors by node, the ids of each node (at most
    ``copies``, the smallest; padded with -1) and the layers' neighbours."""
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    new = np.ones(len(ids), bool)
    new[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
    starts, node = np.flatnonzero(new), np.cumsum(new) - 1
    place = np.arange(len(ids)) - starts[node]
    members = np.full((len(starts), copies), -1, np.int64)
    members[node[place < copies], place[place < copies]] = ids[place < copies]
    mixed = np.random.default_rng(0).permutation(len(starts))
    vectors, members = vectors[starts][mixed], members[mixed]
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    layers = Graph.build(unit).layers
    return {"vectors": vectors, "members": members, "neighbours": np.concatenate(layers),
            "layer_sizes": np.array([len(x) for x in layers])}


def search_shard(shard: dict[str, np.ndarray], query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, id and exact cosine of each query's ``k`` nearest found in a shard."""
    vectors, members = shard["vectors"], shard["members"]
    norms = np.linalg.norm(vectors, axis=1)
    unit = (vectors / norms[:, None]).astype(np.float32)
    graph = Graph(unit, np.split(shard["neighbours"], np.cumsum(shard["layer_sizes"])[:-1]))
    out: list[tuple] = []
    for start in range(0, len(queries), BATCH):
        asked = queries[start:start + BATCH]
        lengths = np.linalg.norm(asked, axis=1)
        found = graph.search((asked / lengths[:, None]).astype(np.float32), SEARCH_WIDTH)
        for own, query, length, nodes in zip(query_ids[start:], asked, lengths, found):
            nodes = nodes[nodes >= 0]
            ids = members[nodes]
            scores = np.repeat((vectors[nodes] * query).sum(axis=1) / (norms[nodes] * length),
                               ids.shape[1])
            ids = ids.ravel()
            others = (ids >= 0) & (ids != own)
            best = smallest_first(scores[others], ids[others], k)
            out.append((np.full(len(best), own), ids[others][best], scores[others][best]))
    return tuple(np.concatenate(column) for column in zip(*out))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
                    vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's ``k`` nearest rows found by cosine, its own id left out:
    query_id, rank, vec_id, score (the cosine in double precision).

    All vectors have one length; those that are null, empty, zero or hold a null
    or non-finite component take no part. Equal scores go to the smaller id. The
    graphs are written once as flat arrays, then read for every block of queries.
    """
    rows = usable_vectors(vectors, key, vector, nonzero=True)
    shards = rows.count() // shard_rows + 1
    kinds = {"vectors": np.float64, "members": np.int64, "neighbours": np.int32,
             "layer_sizes": np.int64}

    def build(table: pa.Table) -> pa.Table:
        made = build_shard(table["id"].to_numpy(), matrix(table["vector"]), k + 1)
        return pa.table({"block": table["block"][:1], "nodes": pa.array([len(made["members"])]),
                         **{n: pa.array([a.astype(kinds[n]).tobytes()]) for n, a in made.items()}})

    path = scratch_path(vectors.sparkSession, "vector-graphs")
    schema = "block int, nodes long, " + ", ".join(f"{n} binary" for n in kinds)
    (rows.withColumn("block", block_of(shards)).groupBy("block").applyInArrow(build, schema)
     .write.parquet(path))

    def search(table: pa.Table, query_ids: np.ndarray, asked: np.ndarray) -> tuple:
        nodes = table["nodes"][0].as_py()
        flat = {n: np.frombuffer(table[n][0].as_py(), t) for n, t in kinds.items()}
        shard = {"vectors": flat["vectors"].reshape(nodes, -1),
                 "members": flat["members"].reshape(nodes, -1),
                 "neighbours": flat["neighbours"].reshape(-1, NEIGHBOURS),
                 "layer_sizes": flat["layer_sizes"]}
        return search_shard(shard, query_ids, asked, k)

    stored = vectors.sparkSession.read.schema(schema).parquet(path)
    return best_of_blocks(stored, shards, usable_vectors(queries, key, vector, nonzero=True), k,
                          "double", search)


def embedding_neighbours(spark: SparkSession, base_dir: str, every: int = 50) -> DataFrame:
    """The five nearest neighbours found of every 50th embedding."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0))
