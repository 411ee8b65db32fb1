"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks. A block keeps a list of its vectors per dimension, sorted
by component. The queries read all lists from both ends, score whatever is met for the
first time, and a query stops when a vector made of the components at the present
depth, which bounds all unseen ones, cannot beat its kth result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.frames import pick

BLOCK = 4096  # vectors, about, whose lists are searched at a time
QUERIES = 1024  # queries, about, that go through a block together
FIRST_DEPTH = 16  # of the lists; doubles until the bound ends the search
SAFE = 1 << 50  # scores below this leave room for a position in the same 64 bits


def grid(vector: Column, steps: int = 256) -> Column:
    """Components as whole numbers of steps, rounded down; null if any is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the block and scores of the k best vectors of each query; position -1 where there are fewer.

    ``ids`` ascend, and a query never finds its ``own``. Score and position share one integer, which settles
    ties. Products are taken in doubles where no score reaches ``SAFE``. Otherwise they are 64-bit
    integers, and what they share with a position is a Python integer, slower but of any size.
    """
    reach = int(np.abs(vectors).max(initial=0)) * int(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind, nothing = (np.int64, -(1 << 62)) if reach < SAFE else (object, -(1 << 80))
    if reach < SAFE:
        vectors, queries = vectors.astype(float), queries.astype(float)
    order = np.argsort(vectors, axis=0)  # a sorted list per dimension
    listed = np.take_along_axis(vectors, order, axis=0)
    n = len(vectors)
    best = np.full((len(queries), k), nothing, kind)
    searching, unseen, done, depth = np.arange(len(queries)), np.ones(n, bool), 0, min(FIRST_DEPTH, n)
    while len(searching):
        met = np.zeros(n, bool)
        met[order[done:depth]] = met[order[n - depth : n - done]] = True
        new = np.flatnonzero(met & unseen)
        unseen[new] = False
        q = queries[searching]
        score = (q @ vectors[new].T).astype(np.int64).astype(kind) * n + (n - 1 - new)
        score[own[searching, None] == ids[new]] = nothing
        best[searching] = np.partition(np.hstack((best[searching], score)), -k, axis=1)[:, -k:]
        bound = np.maximum(q, 0) @ listed[n - depth] + np.minimum(q, 0) @ listed[depth - 1]
        searching = searching[(best[searching].min(axis=1) // n <= bound) & unseen.any()]
        done, depth = depth, min(n, 2 * depth)
    best = -np.sort(-best, axis=1)
    found = best > nothing
    return np.where(found, n - 1 - best % n, -1).astype(np.int64), np.where(found, best // n, 0).astype(np.int64)


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of greatest inner product for each query: query_id, rank from 1, vec_id and score.

    Both tables hold vec_id and ``vector``, an array of whole numbers. A query's own id is no
    candidate, ties go to the smaller id, and a row that is repeated counts once. Null and empty
    vectors take no part, and vectors of different lengths never meet. With fewer than k candidates,
    all are returned. Every query passes every block, so the work is that of comparing all pairs
    unless the bound ends it earlier.
    """

    def block_of(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        df = pick(df, vec_id="vec_id", vector="vector").where("vec_id is not null and size(vector) > 0").distinct()
        n = max(1, -(-df.count() // size))
        packed = df.groupBy(F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias("block"))
        return packed.agg(F.array_sort(F.collect_list(F.struct("vec_id", "vector"))).alias("rows")), n

    blocks, n_blocks = block_of(rows, BLOCK)
    groups, _ = block_of(queries, QUERIES)
    groups = groups.select("dims", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), F.col("rows").alias("queries"))

    def unpack(cell: pa.ListScalar, dims: int) -> tuple[np.ndarray, np.ndarray]:
        ids, vectors = cell.values.flatten()
        return ids.to_numpy(), vectors.flatten().to_numpy().reshape(-1, dims)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dims = batch.column("dims")[i].as_py()
                ids, vectors = unpack(batch.column("rows")[i], dims)
                own, wanted = unpack(batch.column("queries")[i], dims)
                at, score = search_block(vectors, ids, wanted, own, k)
                found = at >= 0
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, found.sum(axis=1))), pa.array(ids[at[found]]), pa.array(score[found])], names=["query_id", "vec_id", "score"])

    # The queries are there once for each block, which Spark's estimate of their size leaves out: it would broadcast them.
    near = groups.hint("merge").join(blocks, ["dims", "block"]).select("dims", "rows", "queries").mapInArrow(task, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
