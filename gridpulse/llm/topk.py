"""Exact top-k search by inner product, with vectors stored by dimension.

Vectors stand in blocks, one array per dimension.  For a few queries at once,
scores are added up a few dimensions at a time.  What the other dimensions can
still add is at most the product of the remaining lengths of both vectors, so
candidates that cannot reach the k-th best of any of these queries any more are
dropped, and the rest are moved together before the next dimensions are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.shared import read, saved

#: Vectors in a block of candidates, and of queries.
CANDIDATES, QUERIES = 8192, 256
#: Dimensions read at a time, and queries that read them together; with more queries, fewer candidates can be dropped.
STEP, TOGETHER = 16, 16
#: Groups of candidate blocks for each core of the cluster, at most; a group gets every query block once.
CELLS = 4


def usable(embedding: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False)) & (F.size(embedding) > 0)


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most `rows` vectors of equal length: `dims, ids, columns`, a column after the other."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list] = {}

        def block(dims: int) -> pd.DataFrame:
            ids, own = zip(*held.pop(dims), strict=True)
            return pd.DataFrame({"dims": [dims], "ids": [np.array(ids, np.int64).tobytes()],
                                 "columns": [np.ascontiguousarray(np.stack(own).T).tobytes()]})

        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"].array, batch["vector"].array, strict=True):
                held.setdefault(len(vector), []).append((vec_id, vector))
                if len(held[len(vector)]) == rows:
                    yield block(len(vector))
        for dims in list(held):
            yield block(dims)

    return vectors.mapInPandas(build, "dims int, ids binary, columns binary")


def best_products(ids: np.ndarray, columns: np.ndarray, own: np.ndarray, queries: np.ndarray, k: int,
                  rest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and scores of the k largest inner products, ties to smaller ids, without its own id.

    `columns` has a row per dimension, `queries` a row per query; `rest[i]` are
    the candidates' lengths over the dimensions from the i-th step on.
    """
    alive = np.arange(len(ids))
    scores = np.where(own[:, None] == ids, -np.inf, 0.0)
    for step, at in enumerate(range(0, len(columns), STEP)):
        part = columns[at:at + STEP]
        scores += queries[:, at:at + STEP] @ (part if len(alive) == len(ids) else part[:, alive])
        ahead = np.sqrt((queries[:, at + STEP:] ** 2).sum(axis=1))
        if len(alive) > k and ahead.any():
            reach = np.outer(ahead, rest[step + 1][alive] * (1 + 1e-9))  # covers rounding of the lengths
            needed = np.partition(scores - reach, -k, axis=1)[:, -k]
            kept = (scores + reach >= needed[:, None]).any(axis=0)
            if not kept.all():
                alive, scores = alive[kept], scores[:, kept]
    least = np.partition(scores, -k, axis=1)[:, -k] if len(alive) > k else np.full(len(own), -np.inf)
    for sums, lowest in zip(scores, least, strict=True):
        best = np.flatnonzero((sums >= lowest) & (sums > -np.inf))
        best = best[np.lexsort((ids[alive[best]], -sums[best]))[:k]]
        yield ids[alive[best]], sums[best]


def exact_products(ids: np.ndarray, columns: np.ndarray, own: np.ndarray, queries: np.ndarray,
                   k: int) -> Iterator[tuple[np.ndarray, list[int]]]:
    """The same for sums beyond 2^53, in Python's integers, limited to the long range."""
    for query_id, query in zip(own, queries, strict=True):
        sums = [sum(int(a) * int(b) for a, b in zip(query, c, strict=True)) for c in columns.T]
        order = [i for i in sorted(range(len(ids)), key=lambda i: (-sums[i], ids[i])) if ids[i] != query_id][:k]
        yield ids[order], [max(-(1 << 63), min((1 << 63) - 1, sums[i])) for i in order]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the k vectors with the largest inner product: `query_id, rank, vec_id, score`.

    Both inputs have `vec_id` and `vector`, whole numbers as doubles; a query
    is compared with vectors of its length, except those of its own id.  Sums
    beyond 2^53 are computed in exact integers and limited to the long range.
    """
    blocks = saved(_blocks(vectors, CANDIDATES), "candidate-blocks")
    # Few blocks need few copies of the queries, and many are spread over all cores.
    cells = max(1, min(2 * blocks.count(), CELLS * vectors.sparkSession.sparkContext.defaultParallelism))
    blocks = blocks.withColumn("cell", F.pmod(F.xxhash64("ids"), F.lit(cells)))
    asked = _blocks(queries, QUERIES).select("dims", F.col("ids").alias("query_ids"), F.col("columns").alias("query_columns"))
    every = asked.withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))))
    pairs = blocks.join(every, ["dims", "cell"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, query_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
                columns = np.frombuffer(row.columns).reshape(row.dims, -1)
                asked = np.frombuffer(row.query_columns).reshape(row.dims, -1).T
                squares = np.add.reduceat(columns ** 2, np.arange(0, row.dims, STEP))  # of each step
                rest = np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, len(ids)))]))
                exact = rest[0].max() * np.sqrt((asked ** 2).sum(axis=1)).max() < 2**53
                if exact:
                    lists = [best for at in range(0, len(asked), TOGETHER) for best in best_products(
                        ids, columns, query_ids[at:at + TOGETHER], asked[at:at + TOGETHER], k, rest)]
                else:
                    lists = list(exact_products(ids, columns, query_ids, asked, k))
                yield pd.DataFrame({
                    "query_id": np.repeat(query_ids, [len(best) for best, _ in lists]),
                    "vec_id": np.concatenate([best for best, _ in lists]),
                    "score": np.concatenate([np.asarray(scores, np.int64) for _, scores in lists])})

    found = pairs.select("dims", "ids", "columns", "query_ids", "query_columns").mapInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 largest inner products of every 50th embedding with all others, in steps of 1/256.

    Components are rounded down to whole multiples of 1/256 and counted in
    these.  Returns `query_id, rank, vec_id, score`.
    """
    vectors = read(spark, base_dir, "embeddings").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.expr("transform(embedding, x -> cast(floor(256 * cast(x as double)) as double))").alias("vector"))
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
