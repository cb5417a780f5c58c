"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint's bit is set if it is set in over half of the hashes of the
document's word shingles.  Two fingerprints within the radius have a point
between them that both reach by flipping about half of the bits, so every
fingerprint emits all variants within half the radius, and those that share a
variant meet in the middle.

All fingerprints that reach a variant link to its nearest one.  That keeps the
links linear in the variants, however many near copies there are: instead of
all pairs, each group gives a star, whose links the triangle inequality, or a
check of the bits, proves.  Components of the links are found by hooking each
fingerprint to the smallest one it can see and contracting, in few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.shared import read, row_slices, saved

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Fingerprints whose variants, up to 2081 each, one task makes.
VARIED_AT_ONCE = 1000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: words split at ASCII white space, A-Z in lower case; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):  # bounds the unpacked bits of very long texts
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id, fp`: each document's fingerprint as a signed 64-bit integer."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(compute, "doc_id long, fp long")


def _masks(flips: int) -> list[int]:
    """All ways to flip so many of the 64 bits, as signed integers."""
    found = [sum(1 << b for b in bits) for bits in combinations(range(BITS), flips)]
    return np.array(found, np.uint64).view(np.int64).tolist()


def _crowded(points: DataFrame, radius: int) -> DataFrame:
    """Fingerprints that may have another one within the radius; the others need no variants.

    Cut into twice as many blocks as the radius, two such fingerprints agree in
    at least half of the blocks.
    """
    blocks = 2 * radius
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keeps = []
    for kept in combinations(range(blocks), radius):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in kept)
        keeps.append(int(np.array([mask], np.uint64).view(np.int64)[0]))
    keys = points.select("fp", F.posexplode(F.array(*[F.lit(m).bitwiseAND(F.col("fp")) for m in keeps])).alias("mask", "key"))
    shared = keys.groupBy("mask", "key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    return keys.join(shared.select("mask", "key"), ["mask", "key"], "left_semi").select("fp").distinct()


def near_links(points: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links `a, b` between distinct fingerprints `fp`, whose components are those of all pairs within the radius.

    Every link joins two fingerprints within the radius.
    """
    near, far = radius // 2, radius - radius // 2
    candidates = saved(_crowded(points, radius), "crowded-fingerprints") if radius else points
    few, all_masks = (F.array(*[F.lit(m) for flips in range(most + 1) for m in _masks(flips)]) for most in (near, far))
    # Two fingerprints an odd number of bits apart differ in parity, so only one of them need go the longer way.
    masks = F.when(F.bit_count("fp") % 2 == 1, all_masks).otherwise(few)
    # A small file of fingerprints makes very many variants, so they are dealt out before they grow.
    dealt = candidates.repartition(candidates.count() // VARIED_AT_ONCE + 1, "fp")
    variants = dealt.select("fp", F.explode(masks).alias("mask")).select(F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"), "fp")
    # No more fingerprints than there are masks reach a variant, so each window is small.
    nearest = Window.partitionBy("variant").orderBy(F.bit_count(F.col("variant").bitwiseXOR(F.col("fp"))), "fp")
    met = variants.select(F.col("fp").alias("a"), F.first("fp").over(nearest).alias("b")).where("a != b")
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).distinct()


def components(links: DataFrame) -> DataFrame:
    """`node, root` for every node of the links `a, b`; the root is the smallest node of its component.

    Each round links every node to the smallest neighbour and the neighbours to
    it, until all links lead to a root.  A round's links go to the shared
    folder, so a lost executor repeats one round at most.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small_least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(small_least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("e")).select("e.a", "e.b").where("a != b").distinct()
        new = saved(small, "links")
        changed = new.exceptAll(edges).limit(1).count() + edges.exceptAll(new).limit(1).count()
        edges = new
        if not changed:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """`doc_id, fp, component_id` per document; a component's id is its smallest document id.

    Documents are in one component if a chain of fingerprints, each within
    `radius` bits of the next, joins them.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Documents with a null id
    keep it, and count for a component id only where all its ids are null.
    """
    found = saved(fingerprints(docs, shingle_words), "fingerprints")
    points = saved(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(points.select("fp"), radius))
    grouped = points.join(roots, points.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    # Stored first, so that the join below reads two plain exchanges and Spark can split a component with very many members.
    smallest = saved(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    named = grouped.join(smallest, "root").select("fp", "component_id")
    return found.join(named, "fp").select("doc_id", "fp", "component_id")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all documents: `doc_id, fingerprint, component_id`."""
    found = near_duplicates(read(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of another one: one row of each component stays.

    It is the one with the smallest id, a null id last; among rows that share
    the id, their texts decide.
    """
    # Numbered once, so that each row has a number of its own; the document travels as one column.
    keyed = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    found = near_duplicates(keyed.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    ids = keyed.select("row", F.col("doc.doc_id").alias("id"), F.xxhash64("doc.text").alias("text"))
    rows = found.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
    first = F.min(F.struct(F.col("id").isNull(), "id", "text", "row"))
    kept = rows.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return keyed.join(kept, "row", "left_semi").select("doc.*")
