"""Shards of near-equal byte size, by histogram sort.

Documents are ordered by a hash of their text, then by id, so equal texts
stand together.  The places where one shard ends and the next begins are found
by counting: probe keys divide the order, the exact bytes below each probe are
summed over all partitions, and new probes are drawn between the two that
enclose each target, until a probe is near enough or none is left between
them.  Only then do the documents move, once.

A shard boundary falls between two different texts where one is near enough to
the target, and inside a group of equal texts only where the group is too
large for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.shared import read, saved

#: Keys drawn for the next count, over all targets; each target gets eight at least.
DRAWN = 2048
#: How far a boundary may be from its target, as a share of the mean shard size.
TOLERANCE = 0.002
#: A shard larger than this is written by several tasks, each taking a range of its keys.
TASK_BYTES = 1 << 30

Key = tuple[int, int, int]
#: In place of an id: the key before all documents of a text.
GROUP_START = -(1 << 63)


def _positions(keys: pd.DataFrame, probes: list[Key]) -> np.ndarray:
    """For each row, how many of the sorted probes are at or below its key (hash, doc_id, twin)."""
    hashes = np.array([p[0] for p in probes], np.int64)
    own = keys["hash"].to_numpy(np.int64)
    place = np.searchsorted(hashes, own, side="left")
    for hashed in np.unique(own[np.isin(own, hashes)]):  # probes inside a group of equal texts
        first, last = np.searchsorted(hashes, hashed, "left"), np.searchsorted(hashes, hashed, "right")
        rows = np.flatnonzero(own == hashed)
        ids, twins = keys["id"].to_numpy(np.int64)[rows], keys["twin"].to_numpy(np.int64)[rows]
        inside = probes[first:last]
        at = np.searchsorted(np.array([p[1] for p in inside], np.int64), ids, side="left")
        for i in np.flatnonzero(np.isin(ids, [p[1] for p in inside])):
            at[i] = sum(p[1:] <= (ids[i], twins[i]) for p in inside)
        place[rows] = first + at
    return place


def _count(keys: DataFrame, probes: list[Key], drawn: int) -> list[tuple]:
    """Exact bytes and rows between neighbouring probes, and keys drawn at random from there."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["slot"] = _positions(batch, probes)
            batch["lot"] = batch["draw"] % drawn
            order = batch.sort_values("draw").groupby(["slot", "lot"], sort=False)
            yield order.agg(bytes=("size", "sum"), rows=("size", "size"), draw=("draw", "first"), hash=("hash", "first"),
                            id=("id", "first"), twin=("twin", "first")).reset_index()

    parts = keys.mapInPandas(
        sums, "slot int, lot int, bytes long, rows long, draw long, hash long, id long, twin long")
    found = parts.groupBy("slot", "lot").agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"), F.min(F.struct("draw", "hash", "id", "twin")).alias("key"))
    return found.groupBy("slot").agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"), F.collect_list("key").alias("keys")).collect()


def _nearest(edges: np.ndarray, target: float) -> int:
    """Index of the sorted edge nearest to the target."""
    i = int(np.searchsorted(edges, target))
    return min((j for j in (i - 1, i) if 0 <= j < len(edges)), key=lambda j: abs(edges[j] - target))


def find_splitters(keys: DataFrame, n_ranges: int, tolerance: float = TOLERANCE) -> list[tuple[Key, int]]:
    """The keys where ranges of near-equal bytes begin, each with the number of rows before it.

    `keys` has `hash, id, twin, size, draw`: the sort key, its weight, and a
    random number.  Returns fewer than `n_ranges - 1` keys if rows are few.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / n_ranges for i in range(1, n_ranges)]
    near = tolerance * total / n_ranges
    below: dict[Key, tuple[int, int]] = {}  # of each probe: exact bytes and rows before it
    probes: list[Key] = []
    while total:
        slots = {r["slot"]: r for r in _count(keys, probes, max(8, DRAWN // n_ranges))}
        bytes_below, rows_below = 0, 0
        for i, probe in enumerate(probes):
            row = slots.get(i)
            bytes_below += row["bytes"] if row else 0
            rows_below += row["rows"] if row else 0
            below[probe] = bytes_below, rows_below
        new: set[Key] = set()
        edges = np.array([below[p][0] for p in probes], np.float64)
        for target in targets:
            if probes and abs(edges[_nearest(edges, target)] - target) <= near:
                continue
            slot = int(np.searchsorted(edges, target, side="right"))
            for key in slots[slot]["keys"] if slot in slots else ():
                # The first key of a text's group, unless that is a probe already: then one inside the group.
                first = key["hash"], GROUP_START, 0
                new.add(first if first not in below else (key["hash"], key["id"], key["twin"]))
        new -= below.keys()
        if not new:
            break
        probes = sorted(below.keys() | new)
    chosen = []
    for target in targets if probes else ():
        first, last = np.searchsorted(edges, [target - near, target + near])
        groups = [i for i in range(first, last) if probes[i][1] == GROUP_START]
        chosen.append(probes[min(groups, key=lambda i: abs(edges[i] - target)) if groups else _nearest(edges, target)])
    return [(p, below[p][1]) for p in sorted(chosen)]


def shard_documents(docs: DataFrame, n_shards: int, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Adds `size`, `shard` and `slot`, the place in the shard, to documents with `doc_id, text`.

    A document weighs the UTF-8 bytes of its text plus 8; a null text has no
    bytes.  Rows that repeat an id and text are told apart by their content,
    and wholly equal rows share a range, so no row is lost.  `slot` counts from
    0 without gaps in key order.  Input columns named like the added ones are
    replaced.
    """
    docs = docs.drop("size", "shard", "slot", "range", "start", "_hash", "_id", "_twin", "_place")
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long") + 8
    others = [F.col(c).cast("string") for c in docs.columns if c not in ("doc_id", "text")]
    keyed = docs.select(
        "*", size.alias("size"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("_id"), F.xxhash64(F.lit(1), *others).alias("_twin"))
    keys = saved(keyed.select(
        F.col("_hash").alias("hash"), F.col("_id").alias("id"), F.col("_twin").alias("twin"), "size",
        F.pmod(F.xxhash64("_id", "_hash", "_twin", F.lit(7)), F.lit(1 << 40)).alias("draw")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    tasks = max(1, -(-total // (n_shards * task_bytes)))  # per shard
    splitters = find_splitters(keys, n_shards * tasks)
    begins = [p for p, _ in splitters]
    before = [0, *(n for _, n in splitters)]
    before += [before[-1]] * (n_shards * tasks - len(before))

    shard_rows = np.array([before[r] - before[r // tasks * tasks] for r in range(n_shards * tasks)], np.int64)

    @F.pandas_udf("range int, start long")
    def range_of(hashed: pd.Series, doc_id: pd.Series, twin: pd.Series) -> pd.DataFrame:
        ranges = _positions(pd.DataFrame({"hash": hashed, "id": doc_id, "twin": twin}), begins)
        return pd.DataFrame({"range": ranges, "start": shard_rows[ranges]})

    ranged = keyed.withColumn("_place", range_of("_hash", "_id", "_twin")).select("*", "_place.range", "_place.start")
    place = F.row_number().over(Window.partitionBy("range").orderBy("_hash", "_id", "_twin")) - 1
    return (ranged.withColumn("shard", F.floor(F.col("range") / tasks).cast("int"))
            .withColumn("slot", F.col("start") + place)
            .drop("_hash", "_id", "_twin", "_place", "range", "start"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes.

    Returns `doc_id, size, text_crc32, law, shard, slot, grown_shard`; the law
    is `bytes`, which promises nothing about one more shard, so the last is null.
    """
    sharded = shard_documents(read(spark, base_dir, "documents").select("doc_id", "text"), 24)
    return sharded.select(
        "doc_id", "size", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
