"""Token ids in files: 64-bit words that each hold as many ids as their width allows.

A word's low four bits name a layout, the other sixty hold one to sixty ids of
equal width (word-aligned Simple-8b coding).  Ids of sixty bits and more are
escaped: the word then holds a position in a list of full-width values.  No
word spans two blocks of `BLOCK` ids, and the place where each block's words
begin is stored, so a reader decodes all blocks at once, or any block alone.

A token file set is a Parquet folder.  Each row is a segment: the coded ids of
neighbouring documents, with their document ids and lengths.  `part` and
`first_token` order the segments; documents stand in ascending `doc_id` order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.shared import read, saved, tokenizer_file
from gridpulse.llm.tokenizing import part_encoder

BLOCK = 512
#: A segment is closed once it holds so many ids; a longer document makes a longer segment.
SEGMENT_IDS = 1 << 18
#: (ids in a word, bits of each) by layout number; layout 0 is the escape.
LAYOUTS = ((1, 60), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
           (3, 20), (2, 30), (1, 60))
_COUNTS = np.array([n for n, _ in LAYOUTS])

SEGMENT_SCHEMA = ("part int, first_token long, doc_ids array<bigint>, lengths array<bigint>, n_ids long, "
                  "words binary, block_starts array<int>, escapes binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes unsigned 64-bit ids; returns the words, where each block's words begin, and the escaped ids."""
    n_blocks = -(-len(ids) // BLOCK)
    top = int(ids.max(initial=0)).bit_length()
    narrow = np.uint16 if top <= 16 else np.uint32 if top <= 32 else np.uint64
    grid = np.zeros((n_blocks, BLOCK + 60), narrow)  # zeros pad a block's last word
    padded = np.zeros(n_blocks * BLOCK, narrow)
    padded[: len(ids)] = ids
    grid[:, :BLOCK] = padded.reshape(n_blocks, BLOCK)
    # The densest layout that holds the ids from each position on, tried from the widest to the densest.
    widest = next((i for i, (_, bits) in enumerate(LAYOUTS) if i and bits >= top), 0)
    layout = np.full((n_blocks, BLOCK), widest, np.int8)
    blocks, held = np.arange(n_blocks), grid
    for number in range((widest or len(LAYOUTS)) - 1, 0, -1):
        count, bits = LAYOUTS[number]
        fits, span = held < narrow(1 << bits), 1
        while span < count:  # fits[i]: the next `span` ids are narrow enough
            step = min(span, count - span)
            fits, span = fits[:, :-step] & fits[:, step:], span + step
        fits = fits[:, :BLOCK]
        layout[blocks] = np.where(fits, np.int8(number), layout[blocks])
        dense = fits.any(axis=1)  # a block where this layout fits nowhere has no place for a denser one
        blocks, held = blocks[dense], held[dense]
    # Walk all blocks at once, a word a step.
    at, live, steps = np.zeros(n_blocks, np.int64), np.arange(n_blocks), []
    while len(live):
        chosen = layout[live, at[live]]
        steps.append((live, at[live], chosen))
        at[live] += _COUNTS[chosen]
        live = live[at[live] < BLOCK]
    if not steps:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint64)
    block, place, chosen = (np.concatenate(x) for x in zip(*steps, strict=True))
    used = block * BLOCK + place < len(ids)
    order = np.lexsort((place[used], block[used]))
    block, place, chosen = block[used][order], place[used][order], chosen[used][order]
    words = np.zeros(len(block), np.uint64)
    escaped = np.flatnonzero(chosen == 0)
    escapes = grid[block[escaped], place[escaped]].astype(np.uint64)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64) << np.uint64(4)
    for number in np.unique(chosen[chosen > 0]):
        count, bits = LAYOUTS[number]
        rows = np.flatnonzero(chosen == number)
        values = grid[block[rows][:, None], place[rows][:, None] + np.arange(count)].astype(np.uint64)
        shifts = (4 + bits * np.arange(count)).astype(np.uint64)
        words[rows] = np.bitwise_or.reduce(values << shifts, axis=1) | np.uint64(number)
    return words, np.searchsorted(block, np.arange(n_blocks)).astype(np.int32), escapes


def unpack(words: np.ndarray, block_starts: np.ndarray, escapes: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that `pack` coded, all blocks at once."""
    layout = (words & np.uint64(15)).astype(np.int64)
    counts = _COUNTS[layout]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(block_starts)), np.diff(np.append(block_starts, len(words))))
    place = before - before[block_starts][block] + block * BLOCK if len(words) else before
    ids = np.zeros(n_ids, np.uint64)
    ends = np.minimum((block + 1) * BLOCK, n_ids)
    for number in np.unique(layout):
        rows = np.flatnonzero(layout == number)
        if number == 0:
            ids[place[rows]] = escapes[(words[rows] >> np.uint64(4)).astype(np.int64)]
            continue
        count, bits = LAYOUTS[number]
        shifts = (4 + bits * np.arange(count)).astype(np.uint64)
        to = place[rows][:, None] + np.arange(count)
        real = to < ends[rows][:, None]
        ids[to[real]] = ((words[rows][:, None] >> shifts) & np.uint64((1 << bits) - 1))[real]
    return ids


def write_token_files(docs: DataFrame, encode: Callable[[], Callable[[str], bytes]], end_id: int | None) -> DataFrame:
    """Encodes `text` and writes token files in ascending `doc_id` order; returns their segments.

    `encode()` gives, on a worker, the function from a text to its ids as
    little-endian unsigned 32-bit integers.  A null text is an empty one; each
    document ends with `end_id`, if given.  Null document ids come first, and
    documents with the same id stand together, ordered by text.
    """
    end = b"" if end_id is None else np.uint32(end_id).tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to_ids, part = encode(), TaskContext.get().partitionId()
        doc_ids, coded, held, written = [], [], 0, 0

        def segment() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(coded), np.uint32)
            words, starts, escapes = pack(ids)
            return pd.DataFrame({
                "part": [part], "first_token": [written], "doc_ids": [doc_ids], "lengths": [[len(x) // 4 for x in coded]],
                "n_ids": [len(ids)], "words": [words.tobytes()], "block_starts": [starts], "escapes": [escapes.tobytes()]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array, strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                coded.append(to_ids(text or "") + end)
                held += len(coded[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield segment()
                    written += held
                    doc_ids, coded, held = [], [], 0
        if doc_ids:
            yield segment()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return saved(ordered.mapInPandas(segments, SEGMENT_SCHEMA), "token-files")


def read_token_files(segments: DataFrame) -> DataFrame:
    """Documents of token files: `doc_id, start, n_tokens, ids`.

    `start` counts the ids of all documents before it; `ids` are little-endian
    unsigned 32-bit integers.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = unpack(np.frombuffer(row.words, np.uint64), np.asarray(row.block_starts, np.int64),
                             np.frombuffer(row.escapes, np.uint64), row.n_ids).astype(np.uint32)
                lengths = np.asarray(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], "Int64"),
                    "start": row.before + row.first_token + ends - lengths, "n_tokens": lengths,
                    "ids": [ids[e - n:e].tobytes() for e, n in zip(ends, lengths, strict=True)]})

    # One row per written part, so numbering them in one task stays small however long the texts are.
    # Sent to all tasks, they let the coded ids stay where they are read.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.coalesce(F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = segments.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    return placed.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_stream(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes every document's ids to token files and lists the documents as read back.

    Byte-level ids with end id 2.  Returns `doc_id, start, n_tokens, ids_crc32`.
    """
    path = tokenizer_file("byte_bpe_50k.json", tokenizers)
    segments = write_token_files(read(spark, base_dir, "documents"), lambda: part_encoder(path).encode, end_id=2)
    return read_token_files(segments).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
