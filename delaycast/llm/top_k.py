"""Exact search for the largest inner products with ball trees.

Vectors are dealt into shards and queries into blocks, and every block meets every
shard once.  In a shard, a ball tree is searched by branch and bound: a node is
entered by the queries whose upper bound, ``query . centre + |query| * radius``, reaches
their kth score so far, and the better of two nodes comes first.  A first search of one
shard for each block finds scores that all other shards start from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.shared import write_once

#: Vectors of a shard, queries of a block and vectors of a leaf, about.
SHARD, BLOCK, LEAF = 8_192, 1_024, 256
NONE = np.iinfo(np.int64).min


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows, filled up with zeros."""
    lists = vectors.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


class _Search:
    """The best scores of a block of queries among the vectors of one shard."""

    def __init__(self, names: np.ndarray, places: np.ndarray, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> None:
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
        kind = np.float64 if largest < 2**53 else np.int64  # both are exact; floats are faster
        self.names, self.places, self.vectors, self.queries, self.own, self.k = names, places, vectors.astype(kind), queries.astype(kind), own, k
        self.length = np.sqrt((self.queries.astype(np.float64) ** 2).sum(1))
        self.floor = floor.copy()
        self.scores = np.full((len(queries), k), NONE)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(self, rows: np.ndarray, active: np.ndarray) -> None:
        """Search the node that holds ``rows`` for the ``active`` queries."""
        if len(rows) <= LEAF:
            return self._leaf(rows, active)
        points = self.vectors[rows].astype(np.float64)
        far = points[((points - points[0]) ** 2).sum(1).argmax()]
        side = points @ (far - points[((points - far) ** 2).sum(1).argmax()])
        order = np.argsort(side, kind="stable")
        nodes = []
        for half in np.array_split(order, 2):
            centre = points[half].mean(0)
            radius = np.sqrt(((points[half] - centre) ** 2).sum(1).max())
            bound = self.queries[active] @ centre + self.length[active] * radius
            nodes.append((bound.mean(), rows[half], bound * (1 + 1e-9) + 1))
        for _, half, bound in sorted(nodes, key=lambda x: -x[0]):
            if (reached := bound >= self.floor[active]).any():
                self.visit(half, active[reached])

    def _leaf(self, rows: np.ndarray, active: np.ndarray) -> None:
        scores = (self.queries[active] @ self.vectors[rows].T).astype(np.int64)
        scores[self.own[active][:, None] == self.places[rows]] = NONE
        scores = np.hstack([self.scores[active], scores])
        names = np.hstack([self.found[active], np.broadcast_to(self.names[rows], (len(active), len(rows)))])
        best = np.lexsort((names, -np.maximum(scores, NONE + 1)), axis=1)[:, : self.k]
        self.scores[active] = np.take_along_axis(scores, best, 1)
        self.found[active] = np.take_along_axis(names, best, 1)
        self.floor[active] = np.maximum(self.floor[active], self.scores[active, -1])


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Search each shard for the queries that are sent to it, block by block."""

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        columns = ["query", "query_id", "vec_id", "score"]
        if not block.num_rows or not shard.num_rows:
            return pa.table([pa.array([], pa.int64())] * 4, columns)
        lists = block.column("vector"), shard.column("vector")
        width = max(int(np.diff(x.combine_chunks().offsets.to_numpy()).max()) for x in lists)
        own, names = (block.column(x).to_numpy() for x in ("query", "query_id"))
        state = _Search(*(shard.column(x).to_numpy() for x in ("vec_id", "place")), _matrix(lists[1], width), _matrix(lists[0], width), own, block.column("floor").to_numpy(), k)
        state.visit(np.arange(shard.num_rows), np.arange(len(own)))
        row, at = np.nonzero((state.scores > NONE) & (state.scores >= block.column("floor").to_numpy()[:, None]))
        return pa.table([own[row], names[row], state.found[row, at], state.scores[row, at]], columns)

    sides = [x.groupBy("shard", "block") for x in (queries, vectors)]
    return sides[0].cogroup(sides[1]).applyInArrow(search, "query long, query_id long, vec_id long, score long")


def top_inner_products(vectors: DataFrame, asked: Column | str, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each row that is ``asked`` for with all other rows.

    Rows have ``vec_id`` and ``vector``, an array of whole numbers whose products fit
    in 64 bits.  Rows with one id are rows of their own: each gets its own answer, in which
    the others may stand.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller id, and a query gets fewer rows if there are fewer vectors.  Null ids
    or vectors take no part, and a shorter vector counts as filled up with zeros.
    """
    known = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    rows = vectors.filter(known).select("vec_id", "vector", F.expr(asked) if isinstance(asked, str) else asked).toDF("vec_id", "vector", "asked")
    vectors = write_once(rows.withColumn("place", F.monotonically_increasing_id()), "vectors")
    queries = write_once(vectors.filter("asked").drop("asked"), "vectors")
    shards, blocks = -(-max(vectors.count(), 1) // SHARD), -(-max(queries.count(), 1) // BLOCK)
    name = F.xxhash64("place")
    dealt = vectors.withColumn("shard", F.pmod(name, F.lit(shards)).cast("int"))
    everywhere = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.select(F.col("place").alias("query"), F.col("vec_id").alias("query_id"), "vector", F.pmod(name, F.lit(blocks)).cast("int").alias("block"))

    first = asked.withColumns({"shard": F.col("block") % shards, "floor": F.lit(NONE)})
    near = everywhere.filter(F.col("shard") == F.col("block") % shards)
    floors = _search(first, near, k).groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    floors = floors.select("query", F.when(F.col("n") >= k, F.col("least")).alias("floor"))
    asked = asked.join(floors, "query", "left").na.fill(NONE, ["floor"])

    spread = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = _search(spread, everywhere, k)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
