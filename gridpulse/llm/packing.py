"""Packs tokenised documents into as few training sequences of a fixed capacity as it can.

Only the number of pieces of each length matters for how they are combined, so
the plan is made on the length histogram, whose size the capacity bounds.  The
plan is a configuration program: a configuration lists the lengths that share
one sequence, and the fewest sequences must cover the number of pieces of each
length.  Multiplicative weights solve it: a length's price starts at its share
of the capacity and falls the more it is covered compared with others, and a
knapsack table finds the configurations worth most at these prices.  Each
pricing adds a small step of these; their average is the fractional solution.
Rounding takes whole sequences of each configuration; the few pieces left are
combined longest first.  The prices also prove how many sequences any plan
needs, which tells when to stop.

The pieces never meet: each one's rank among the pieces of its length decides
its sequence and place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.shared import batches_of, read, row_slices, saved, tokenizer_file
from gridpulse.llm.tokenizing import part_encoder

#: Price updates that are averaged, averages made at most, and configurations taken at each set of prices.
PRICINGS, AVERAGES, COLUMNS = 60, 6, 48
#: Configurations worth less than this share of the best one are not taken.
NEAR_BEST = 0.99
#: How much a price falls when its length is covered once by the steps of an average, at first.
RATE = 1.0
#: A plan is good enough with this share of sequences above the proven least number.
EXCESS = 0.0002
#: Rank table rows (24 bytes each) up to which it is sent to every task; beyond, the join shuffles.
BROADCAST_ROWS = 1_000_000
#: Whole texts that go to a Python worker together; many would take more memory than the tokenizer.
TEXTS_AT_ONCE = 500


def _knapsack(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room: the most that lengths within it are worth, and the length to take first (0: none)."""
    worth, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    backwards = np.zeros(capacity + 1)  # worth, from the end: makes the candidates of a room one slice
    for room in range(1, capacity + 1):
        values = backwards[capacity + 1 - room:] + prices[1:room + 1]
        best = int(values.argmax())
        worth[room] = values[best]
        if values[best] > worth[room - 1]:
            first[room] = best + 1
        else:
            worth[room] = worth[room - 1]
        backwards[capacity - room] = worth[room]
    return worth, first


def _best_configurations(prices: np.ndarray, weight: np.ndarray, worth: np.ndarray, first: np.ndarray) -> set[tuple[int, ...]]:
    """The configurations worth most that hold each of the lengths with the greatest weight, if near the best of all."""
    capacity = len(prices) - 1
    held = np.flatnonzero(prices > 0)
    held = held[prices[held] + worth[capacity - held] >= NEAR_BEST * worth[capacity]]
    found = set()
    for length in held[np.argsort(-weight[held], kind="stable")[:COLUMNS]].tolist():
        taken, room = [length], capacity - length
        while room > 0:
            if first[room]:
                taken.append(int(first[room]))
                room -= taken[-1]
            else:
                room -= 1
        found.add(tuple(sorted(taken)))
    return found


def _rounded(fractional: dict[tuple[int, ...], float], demand: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Whole sequences of each configuration, most used first, and one more where a fraction was left and its pieces are.

    What is still left is combined longest first.
    """
    rest = demand.astype(np.int64).copy()
    capacity, plan = len(demand) - 1, []
    ordered = sorted(fractional.items(), key=lambda x: (-x[1], x[0]))
    for taken, share in [(taken, share + 1e-6) for taken, share in ordered] + [(taken, 1) for taken, _ in ordered]:
        kinds, copies = np.unique(taken, return_counts=True)
        times = int(min(share, (rest[kinds] // copies).min()))
        if times:
            rest[kinds] -= times * copies
            plan.append((dict(zip(kinds.tolist(), copies.tolist(), strict=True)), times))
    while rest[1:].any():
        taken, room, free = {}, capacity, np.flatnonzero(rest[1:]) + 1
        while True:
            free = free[:np.searchsorted(free, room, side="right")]
            if not len(free):
                break
            length, free = int(free[-1]), free[:-1]
            taken[length] = int(min(rest[length], room // length))
            room -= taken[length] * length
        times = min(int(rest[n]) // c for n, c in taken.items())
        for n, c in taken.items():
            rest[n] -= times * c
        plan.append((taken, times))
    return plan


def plan_sequences(demand: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Configurations (copies by length) and how many sequences take each; they cover `demand` exactly.

    `demand[n]` is the number of pieces of length n, for n from 0 to `capacity`.
    """
    def size(plan: list[tuple[dict[int, int], int]]) -> int:
        return sum(times for _, times in plan)

    demand = np.where(np.arange(capacity + 1) > 0, demand, 0)
    present, lengths = demand > 0, np.arange(capacity + 1)
    if not present.any():
        return []
    best, priced, least = _rounded({}, demand), False, (demand * lengths).sum() / capacity
    fall, rate = np.zeros(capacity + 1), RATE
    for _ in range(AVERAGES):
        fractional: dict[tuple[int, ...], float] = {}
        covered = np.zeros(capacity + 1)
        for _ in range(PRICINGS):
            if priced and size(best) <= np.ceil(least * (1 + EXCESS) - 1e-6):
                return best
            prices = np.where(present, lengths / capacity * np.exp(fall[present].min(initial=0) - fall), -1.0)
            worth, first = _knapsack(prices, capacity)
            least = max(least, float((prices * demand).sum() / worth[capacity]))
            added, steps = np.zeros(capacity + 1), []
            for taken in _best_configurations(prices, prices * demand, worth, first):
                kinds, copies = np.unique(taken, return_counts=True)
                steps.append((taken, float((demand[kinds] / copies).min())))
                added[kinds] += copies * steps[-1][1] / demand[kinds]
            for taken, step in steps:
                fractional[taken] = fractional.get(taken, 0) + step / added.max()
            covered += added / added.max()
            fall += rate * added / added.max()
        # The pieces as a whole are covered so many times.
        times = (covered * demand * lengths).sum() / (demand * lengths).sum()
        own = _rounded({taken: share / times for taken, share in fractional.items()}, demand)
        best, priced = min(own, best, key=size), True
        rate /= 2
    return best


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first rank, copies, first sequence, offset), sorted: where the pieces of each length go."""
    rows, ranks, sequence = [], {}, 0
    for taken, times in plan:
        offset = 0
        for length, copies in sorted(taken.items(), reverse=True):
            rows.append((length, ranks.get(length, 0), copies, sequence, offset))
            ranks[length] = ranks.get(length, 0) + copies * times
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, encode: Callable[[], Callable[[str], bytes]], end_id: int | None,
                  capacity: int) -> DataFrame:
    """Tokenised pieces: `doc_id, piece, start, length, ids`, and `part, nth`, their rank by length in a task.

    Only documents longer than `capacity` are cut.  A null text is an empty
    one; a document without any id has no piece.
    """
    end = b"" if end_id is None else np.uint32(end_id).tobytes()

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("part", pa.int32()), ("nth", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, part, seen = encode(), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in row_slices(batches):
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = to_ids(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, own, part, int(seen[length])))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)],
                                                 schema=schema)
        pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary, part int, nth long")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds `sequence_id` and `offset` to saved pieces; sequences are filled without gaps from 0."""
    counts = pieces.groupBy("part", "length").agg((F.max("nth") + 1).alias("n"))
    counts = saved(counts, "piece-lengths")
    demand = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # a row per length: the capacity bounds them
        demand[length] = n
    places = _places(plan_sequences(demand, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if counts.count() <= BROADCAST_ROWS:
        ranks = F.broadcast(ranks)
    ranked = pieces.join(ranks, ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        part_encoder.cache_clear()  # all texts are tokenised: the words remembered for that are of no more use
        first_of = np.searchsorted(places[:, 0], np.arange(capacity + 2))
        shift = int(places[:, 1].max(initial=0)) + 1
        keys = places[:, 0].astype(object) * shift + places[:, 1] if shift > 1 << 48 else places[:, 0] * shift + places[:, 1]
        for length, rank in ((length.to_numpy(), rank.to_numpy()) for length, rank in batches):
            row = np.searchsorted(keys, length * shift + np.minimum(rank, shift - 1), side="right") - 1
            row = np.maximum(row, first_of[length])
            nth, copies = rank - places[row, 1], places[row, 2]
            yield pd.DataFrame({"sequence_id": places[row, 3] + nth // copies, "offset": places[row, 4] + nth % copies * length})

    # Only lengths and ranks go to Python: the ids are most of the data.
    kept = ["length", "doc_id", "piece", "start", "ids"]
    return ranked.select(*kept, place("length", "rank").alias("place")).select(*kept, "place.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int | None, capacity: int = 4096) -> DataFrame:
    """Tokenises, cuts and packs documents: `doc_id, piece, start, length, ids, sequence_id, offset`."""
    with batches_of(docs.sparkSession, TEXTS_AT_ONCE):
        pieces = saved(cut_documents(docs, lambda: part_encoder(tokenizer_path).encode, end_id, capacity), "pieces")
    return pack_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of at most 4096 word-level ids, each document ended by id 1.

    Returns `doc_id, piece, start, length, ids_crc32, sequence_id, offset`, a row per piece.
    """
    packed = pack_documents(read(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), end_id=1)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
