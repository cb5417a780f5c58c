"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

A neighbour of a neighbour is likely a neighbour.  Each round joins every
node's list with the vectors of its members, forwards and backwards, compares
the members with each other, and offers each one those nearer than what it
has.  The lists start from blocks of vectors that lie on the same side of
random planes, and settle after few rounds.

Equal vectors share one node, so a large group of copies is one point to the
graph.  All per-node lists have a fixed length.  The search is widened until it
finds enough of the true neighbours of some queries, which are compared with
all vectors; the further places it then starts from come from new blocks of
the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gridpulse.llm.shared import read, saved
from gridpulse.llm.topk import usable

#: Neighbours kept of each node.
NEIGHBOURS = 24
#: Members of each direction that a node brings together in a round.
MEMBERS = 12
#: Random orders of the vectors for the first lists, planes in each, and vectors compared in a block.
ORDERS, PLANES, BLOCK = 12, 24, 1024
#: Neighbours that a node takes from each of its first blocks.
FIRST = 10
#: Rounds end when fewer than this share of the list entries change.
SETTLED, ROUNDS = 0.03, 6
#: Nodes that a search keeps, and those it expands at a time, before it is widened.
KEPT, EXPANDED = 192, 64
#: Share of the true neighbours that a search must find, and queries whose true neighbours are compared with it.
#: The share lies above 0.9, so that the chance in the choice of queries does not take the rest below it.
RECALL, COMPARED = 0.93, 200


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of `a` and `b`."""
    d = (a * a).sum(axis=-1)[..., :, None] + (b * b).sum(axis=-1)[..., None, :] - 2 * a @ np.swapaxes(b, -1, -2)
    return np.maximum(d, 0)


def _nearest_per_node(edges: DataFrame, k: int) -> DataFrame:
    """The k nearest distinct neighbours of each node, from `node, other, distance, fresh`."""
    once = edges.groupBy("node", "other").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("distance", "other"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _block_edges(nodes: DataFrame, dims: int, orders: int, near: int, seed: int) -> DataFrame:
    """Of each `asked` node, the nearest ones within blocks of vectors that random planes put side by side.

    `node, other, distance, fresh`: at most `near` edges of a node in each of the orders.
    """
    random = np.random.default_rng(seed)
    planes = random.normal(size=(orders, PLANES, dims))
    bits = 1 << np.arange(PLANES, dtype=np.int64)[::-1]

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.stack([np.frombuffer(v, np.float32) for v in batch["vector"]]).astype(np.float64)
            for order in range(orders):
                yield batch.assign(order=order, side=((vectors @ planes[order].T > 0) * bits).sum(axis=1))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in [*batches, None]:
            if batch is not None:
                held = pd.concat([held, batch], ignore_index=True)
            while len(held) >= BLOCK or (batch is None and len(held)):
                # The last block takes a short rest along, so that no vector is left with few others.
                size = len(held) if len(held) < 2 * BLOCK else BLOCK
                if batch is not None and size != BLOCK:
                    break
                own, held = held.iloc[:size], held.iloc[size:]
                ids, asked = own["node"].to_numpy(), own["asked"].to_numpy(bool)
                if not asked.any():
                    continue
                vectors = np.stack([np.frombuffer(v, np.float32) for v in own["vector"]]).astype(np.float64)
                distances = _distances(vectors[asked], vectors)
                distances[ids[asked][:, None] == ids] = np.inf
                nearest = np.argpartition(distances, min(near, size - 1), axis=1)[:, :near]
                found = np.take_along_axis(distances, nearest, axis=1)
                real = np.isfinite(found)
                yield pd.DataFrame({"node": np.repeat(ids[asked], nearest.shape[1])[real.ravel()], "other": ids[nearest][real],
                                    "distance": found[real], "fresh": True})

    placed = nodes.select("node", "vector", "asked").mapInPandas(
        keyed, "node long, vector binary, asked boolean, `order` int, side long")
    placed = placed.repartitionByRange("order", "side", "node").sortWithinPartitions("order", "side", "node")
    return placed.select("node", "vector", "asked").mapInPandas(compare, "node long, other long, distance double, fresh boolean")


def _round(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """New edges between members of the same node's list."""
    worst = edges.groupBy("node").agg(F.max("distance").alias("worst"), F.count("*").alias("n"))
    worst = worst.select("node", F.when(F.col("n") >= NEIGHBOURS, F.col("worst")).otherwise(float("inf")).alias("worst"))
    members = edges.select(F.col("node").alias("center"), F.col("other").alias("member"), "fresh", "distance", F.lit(0).alias("way"))
    members = members.unionByName(edges.select(
        F.col("other").alias("center"), F.col("node").alias("member"), "fresh", "distance", F.lit(1).alias("way")))
    rank = F.row_number().over(Window.partitionBy("center", "way").orderBy(F.desc("fresh"), "distance", "member"))
    members = members.withColumn("rank", rank).where(F.col("rank") <= MEMBERS).groupBy("center", "member").agg(
        F.max("fresh").alias("fresh"))
    known = members.join(nodes.join(worst, "node").withColumnRenamed("node", "member"), "member")
    lists = known.groupBy("center").agg(F.collect_list(F.struct("member", "fresh", "worst", "vector")).alias("m"))
    lists = lists.select("m.member", "m.fresh", "m.worst", "m.vector")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                ids, fresh = np.asarray(row.member), np.asarray(row.fresh, bool)
                vectors = np.frombuffer(b"".join(row.vector), np.float32).reshape(len(ids), -1).astype(np.float64)
                distances = _distances(vectors, vectors)
                nearer = (distances < np.asarray(row.worst)[:, None]) & (fresh[:, None] | fresh)
                np.fill_diagonal(nearer, False)
                a, b = np.nonzero(nearer)
                found.append((ids[a], ids[b], distances[a, b]))
            node, other, distance = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pd.DataFrame({"node": node, "other": other, "distance": distance, "fresh": True})

    return lists.mapInPandas(compare, "node long, other long, distance double, fresh boolean")


def neighbour_graph(nodes: DataFrame, dims: int) -> DataFrame:
    """`node, other, distance`: near neighbours of each node, at most `NEIGHBOURS`; distances are squared.

    `nodes` has `node` and `vector`, single-precision components in binary.
    """
    # Few edges a node, so they can be brought together before equal ones are merged.
    first = _block_edges(nodes.withColumn("asked", F.lit(True)), dims, ORDERS, FIRST, seed=11).repartition("node")
    edges = saved(_nearest_per_node(first, NEIGHBOURS), "neighbours")
    total = edges.count()
    for _ in range(ROUNDS):
        old = edges.withColumn("fresh", F.lit(False))
        edges = saved(_nearest_per_node(old.unionByName(_round(nodes, edges)), NEIGHBOURS), "neighbours")
        if edges.where("fresh").count() <= SETTLED * total:
            break
    return edges.drop("fresh")


@F.pandas_udf(DoubleType())
def _distance(a: pd.Series, b: pd.Series) -> pd.Series:
    left, right = (np.frombuffer(b"".join(x), np.float32).reshape(len(x), -1).astype(np.float64) for x in (a, b))
    return pd.Series(((left - right) ** 2).sum(axis=1))


def search_links(graph: DataFrame) -> DataFrame:
    """`node, other`: each node's own neighbours, and the nearest of the nodes that have it as theirs."""
    own = graph.select("node", "other")
    nearest = F.row_number().over(Window.partitionBy("node").orderBy("distance", "other"))
    listed = graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance")
    listed = listed.join(own, ["node", "other"], "left_anti").withColumn("rank", nearest).where(F.col("rank") <= NEIGHBOURS)
    return own.union(listed.select("node", "other"))


def greedy_search(nodes: DataFrame, links: DataFrame, queries: DataFrame, starts: DataFrame, kept: int = KEPT,
                  expanded: int = EXPANDED) -> DataFrame:
    """`query, node, distance`: nodes found near each query by following the links from its starts.

    `queries` has `query, vector`, and `starts` has `query, node, distance`.
    Each step follows the nearest nodes not yet followed, until all of the
    `kept` nearest are; `distance` is squared.
    """
    asked = queries.select("query", F.col("vector").alias("wanted"))
    nearest = Window.partitionBy("query").orderBy("distance", "node")
    found = starts.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= kept).drop("rank")
    found = saved(found.withColumn("followed", F.lit(False)), "found")
    while not found.where("not followed").isEmpty():
        ahead = found.where("not followed").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= expanded)
        ahead = ahead.select("query", "node")
        reached = ahead.join(links, "node").select("query", F.col("other").alias("node")).distinct()
        new = reached.join(found, ["query", "node"], "left_anti").join(nodes, "node").join(asked, "query").select(
            "query", "node", _distance("wanted", "vector").alias("distance"), F.lit(False).alias("followed"))
        followed = found.join(ahead.withColumn("now", F.lit(True)), ["query", "node"], "left").select(
            "query", "node", "distance", (F.col("followed") | F.coalesce("now", F.lit(False))).alias("followed"))
        every = followed.unionByName(new).withColumn("rank", F.row_number().over(nearest))
        found = saved(every.where(F.col("rank") <= kept).drop("rank"), "found")
    return found.drop("followed")


def true_reach(nodes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """`query, reach, n`: squared distance of the k-th nearest node, itself included, for `COMPARED` of the queries.

    They are compared with all nodes; `n` is k, or the number of nodes if there are fewer.
    """
    chosen = queries.orderBy(F.xxhash64("query"), "query").limit(COMPARED).select("query", "vector").collect()
    ids = np.array([row.query for row in chosen], np.int64)
    wanted = np.array([np.frombuffer(row.vector, np.float32) for row in chosen], np.float64)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.stack([np.frombuffer(v, np.float32) for v in batch["vector"]]).astype(np.float64)
            near = np.argsort(_distances(wanted, vectors), axis=1)[:, :k]
            exact = np.stack([((vectors[own] - q) ** 2).sum(axis=1) for own, q in zip(near, wanted, strict=True)])
            yield pd.DataFrame({"query": np.repeat(ids, near.shape[1]), "distance": exact.ravel()})

    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance"))
    near = nodes.select("vector").mapInPandas(compare, "query long, distance double").withColumn("rank", rank)
    return near.where(F.col("rank") <= k).groupBy("query").agg(F.max("distance").alias("reach"), F.count("*").alias("n"))


def recall(found: DataFrame, truth: DataFrame) -> float:
    """Share of the true neighbours in `truth` that `found` has, 1 if there are none; equally near ones stand for each other."""
    hits = found.join(F.broadcast(truth), "query").where(F.col("distance") <= F.col("reach") * (1 + 1e-9))
    hits = hits.groupBy("query", "n").agg(F.count("*").alias("hits")).agg(F.sum(F.least("hits", "n"))).first()[0]
    wanted = truth.agg(F.sum("n")).first()[0]
    return (hits or 0) / wanted if wanted else 1.0


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, k: int, kept: int = KEPT, expanded: int = EXPANDED) -> DataFrame:
    """`query, node, distance`: nodes near each query, among them at least `RECALL` of its k nearest on average.

    The queries are nodes.  While too few true neighbours are found, the search
    keeps twice as many nodes, and also starts from the nearest ones within new
    blocks; it ends when there is room for all nodes.
    """
    links = saved(search_links(graph), "graph-links")
    truth = saved(true_reach(nodes, queries, k), "true-neighbours")
    kept, total, seed = max(kept, k), nodes.count(), 12
    found = greedy_search(nodes, links, queries, queries.select("query", F.col("query").alias("node"), F.lit(0.0).alias("distance")),
                          kept, expanded)
    marked = nodes.join(queries.select(F.col("query").alias("node"), F.lit(True).alias("asked")), "node", "left").select(
        "node", "vector", F.coalesce("asked", F.lit(False)).alias("asked"))
    while recall(found, truth) < RECALL and kept < 2 * total:
        kept, expanded, seed = 2 * kept, 2 * expanded, seed + 1
        dims = queries.select(F.length("vector")).first()[0] // 4
        more = _block_edges(marked, dims, ORDERS, min(kept, BLOCK), seed).select(
            F.col("node").alias("query"), F.col("other").alias("node"), "distance")
        found = greedy_search(nodes, links, queries, found.union(more).dropDuplicates(["query", "node"]), kept, expanded)
    return found


def nearest_vectors(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The k nearest other vectors of each query row: `query_id, rank, vec_id, score`.

    `vectors` has `vec_id, embedding`; `is_query` is a condition on them.  The
    score is the Euclidean distance in double precision, ties go to smaller
    ids.  Vectors that are null, zero, or hold null or non-finite components
    take no part, nor do those of another length than most.
    """
    embedding = F.col("embedding")
    good = vectors.where(usable(embedding) & F.col("vec_id").isNotNull() & F.exists(embedding, lambda x: x != 0))
    good = good.select(F.col("vec_id").cast("long"), embedding.cast("array<double>").alias("embedding"))
    lengths = good.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dims = lengths["dims"]
    good = good.where(F.size("embedding") == dims)
    points = saved(good.groupBy("embedding").agg(F.min("vec_id").alias("node")), "distinct-vectors")
    # Of each group of equal vectors, as many rows as a result can hold, and the query's own.
    member = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    members = good.withColumn("member", member).where(F.col("member") <= k + 1).join(points, "embedding").select("node", "vec_id")
    members = saved(members, "members")

    @F.pandas_udf("binary")
    def single(x: pd.Series) -> pd.Series:
        return x.map(lambda v: np.asarray(v, np.float32).tobytes())

    nodes = saved(points.select("node", single("embedding").alias("vector")), "nodes")
    graph = neighbour_graph(nodes, dims)
    asked = saved(good.where(is_query).join(points, "embedding").select(F.col("vec_id").alias("query_id"), "node"), "queries")
    queries = saved(asked.select("node").distinct().join(nodes, "node").select(F.col("node").alias("query"), "vector"), "query-vectors")
    found = search(nodes, graph, queries, k + 1)

    exact = F.sqrt(F.aggregate(F.zip_with("a", "b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, d: s + d))
    near = found.join(points.select(F.col("node").alias("query"), F.col("embedding").alias("a")), "query").join(
        points.select("node", F.col("embedding").alias("b")), "node").select("query", "node", exact.alias("score"))
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    best = near.join(members, "node").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    each = asked.withColumnRenamed("node", "query").join(best.drop("rank"), "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every 100th one: `query_id, rank, vec_id, score`."""
    return nearest_vectors(read(spark, base_dir, "embeddings").select("vec_id", "embedding"), "vec_id % 100 = 0", 10)
