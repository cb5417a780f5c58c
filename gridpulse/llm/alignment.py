"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut every text into tokens.  Where tokens of both end at the
same byte, a group ends, and the two last tokens of a group are linked.  A
pair of ids counts as often as the corpus links it.

Most groups are one token against one with the same bytes.  A map from each id
of the first vocabulary to the id with the same bytes in the second tells the
partner of these, so one vector of the vocabulary's length counts them all.
Only the pairs of other groups are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.sentencepieces import piece_texts
from gridpulse.llm.shared import char_slices, read, saved, tokenizer_file
from gridpulse.llm.tokenizing import _byte_letters
from gridpulse.llm.words import spaced_words

#: Words remembered per worker process with their groups; when full, the memory starts afresh.
REMEMBERED = 400_000
#: Groups of a word: tokens of both, groups, the groups as text, first ids of exact groups, id pairs of the others.
Groups = tuple[int, int, int, str, bytes, bytes]
#: A word whose tokens don't give its bytes back; its whole text then has no tokens.
UNFAITHFUL: Groups = (0, 0, -1, "", b"", b"")
NO_TOKENS: Groups = (0, 0, 0, "", b"", b"")


class Aligner:
    """Aligns byte-level tokens (A) of a space and a text with the pieces (B) of the text."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(byte_level)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._pieces = SentencePieceProcessor(model_file=pieces)
        letters = {ord(letter): byte for byte, letter in _byte_letters().items()}
        spelled = {i: t for t, i in self._tokenizer.get_vocab(with_added_tokens=False).items()}
        self._a = [spelled.get(i, "").translate(letters).encode("latin-1") for i in range(self._tokenizer.get_vocab_size())]
        self._b = piece_texts(pieces)
        by_bytes = {text: i for i, text in reversed(list(enumerate(self._b))) if text}
        for i, text in enumerate(self._b):  # a piece comes before the bare byte of the same value
            if text and not self._pieces.is_byte(i):
                by_bytes[text] = i
        #: For each A id the B id with the same bytes, or -1.
        self.same = np.array([by_bytes.get(text, -1) for text in self._a], np.int64)
        self._a_bytes, self._b_bytes = np.array(list(map(len, self._a))), np.array(list(map(len, self._b)))
        self._marked = [f"{i}{mark}" for i in range(max(len(self._a), len(self._b))) for mark in ",|;\n"]
        self._known: dict[str, Groups] = {}

    def _faithful(self, words: list[str], tokens: list[list[int]], texts: list[bytes]) -> list[bool]:
        """For each word, whether its tokens give back a space and the word."""
        if b"".join(map(texts.__getitem__, chain.from_iterable(tokens))) == (" " + " ".join(words)).encode():
            return [True] * len(words)
        return [b"".join(map(texts.__getitem__, own)) == (" " + w).encode() for w, own in zip(words, tokens, strict=True)]

    def _groups(self, words: list[str]) -> list[Groups]:
        """Groups of a space and each word."""
        in_a = [e.ids for e in self._tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        in_b = self._pieces.encode(words, num_threads=1)
        good = [x and y for x, y in zip(self._faithful(words, in_a, self._a), self._faithful(words, in_b, self._b), strict=True)]
        found = iter(self._aligned([x for x, ok in zip(in_a, good, strict=True) if ok], [x for x, ok in zip(in_b, good, strict=True) if ok]))
        return [next(found) if ok else UNFAITHFUL for ok in good]

    def _aligned(self, in_a: list[list[int]], in_b: list[list[int]]) -> Iterator[Groups]:
        """Groups of words whose tokens have the same bytes, all words in one pass."""
        if not in_a:
            return
        n_a, n_b = np.array(list(map(len, in_a))), np.array(list(map(len, in_b)))
        a, b = np.fromiter(chain.from_iterable(in_a), np.int64), np.fromiter(chain.from_iterable(in_b), np.int64)
        end_a, end_b = np.cumsum(self._a_bytes[a]), np.cumsum(self._b_bytes[b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)  # where groups end
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        last_a, last_b = np.flatnonzero(np.diff(group_a, append=len(ends))), np.flatnonzero(np.diff(group_b, append=len(ends)))
        word_ends = np.searchsorted(ends, end_a[np.cumsum(n_a) - 1], "right")  # groups up to the end of each word

        # Each token with the mark after it: one in a group, one at its end, and a line end after the last of a word.
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a], mark_b[last_b], mark_b[np.cumsum(n_b) - 1] = 1, 2, 3
        marked = np.concatenate([a * 4 + mark_a, b * 4 + mark_b])
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        texts = "".join(map(self._marked.__getitem__, marked[order].tolist())).split("\n")

        single = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
        exact = single & (self.same[a[last_a]] == b[last_b])
        exact_ids, pairs = a[last_a][exact].astype(np.uint32), (a[last_a] << 32 | b[last_b])[~exact]
        exact_ends = np.concatenate([[0], np.cumsum(exact)[word_ends - 1]]).tolist()
        groups = np.concatenate([[0], word_ends]).tolist()
        exact_bytes, pair_bytes = exact_ids.tobytes(), pairs.tobytes()
        for i, (own_a, own_b) in enumerate(zip(n_a.tolist(), n_b.tolist(), strict=True)):
            e, f = exact_ends[i], exact_ends[i + 1]
            g, h = groups[i], groups[i + 1]
            yield own_a, own_b, h - g, texts[i], exact_bytes[4 * e:4 * f], pair_bytes[8 * (g - e):8 * (h - f)]

    def align(self, texts: Sequence[str]) -> list[Groups]:
        """Groups of whole texts; none if a text is empty or its tokens don't give its bytes back."""
        cut = [spaced_words(t) if t else [] for t in texts]
        different = set(chain.from_iterable(cut))
        new = different - self._known.keys()
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = different
        ordered = list(new)
        self._known.update(zip(ordered, self._groups(ordered), strict=True))
        found = []
        for words in cut:
            parts = list(zip(*map(self._known.__getitem__, words), strict=True))
            if not parts or -1 in parts[2]:
                found.append(NO_TOKENS)
            else:
                n_a, n_b, n_groups, groups, exact, others = parts
                found.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(exact), b"".join(others)))
        return found


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner per worker process; the words it remembers serve later tasks as well."""
    return Aligner(byte_level, pieces)


ALIGNED_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, exact binary, "
                  "pairs array<long>, times array<long>")


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each document's tokens and groups, written once: `ALIGNED_SCHEMA` and a number `row` for each row.

    `exact` has the A ids of groups of one token against one with the same
    bytes, as unsigned 32-bit integers.  `pairs` has the different linked pairs
    of the other groups (A id in the upper half, B id in the lower), `times`
    how often each occurs.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(byte_level, pieces)
        for batch in batches:
            for rows in char_slices(batch["text"]):
                part = batch.iloc[rows]
                found = []
                for doc_id, groups in zip(part["doc_id"].array, own.align(part["text"].tolist()), strict=True):
                    n_a, n_b, n_groups, groups, exact, others = groups
                    pairs, times = np.unique(np.frombuffer(others, np.int64), return_counts=True)
                    digest = sha256(groups.encode()).hexdigest() if n_a else ""
                    found.append((doc_id, n_a, n_b, n_groups, digest, exact, pairs, times))
                yield pd.DataFrame(found, columns=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "exact", "pairs", "times"])

    # Ids travel as text: pandas would turn a column with nulls into floating-point numbers.
    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    aligned = texts.mapInPandas(align, ALIGNED_SCHEMA.replace("doc_id long", "doc_id string"))
    return saved(aligned.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn(
        "row", F.monotonically_increasing_id()), "aligned-documents")


def exact_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each A id makes an exact group: each task fills one vector of the vocabulary's length."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch["exact"]), np.uint32), minlength=size)
        yield pd.DataFrame({"counts": [counts]})

    vectors = aligned.select("exact").mapInPandas(count, "counts array<long>")
    summed = vectors.select(F.posexplode("counts").alias("id", "n")).where("n > 0").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(size, np.int64)
    for row in summed.collect():  # as many rows as the vocabulary has ids, at most
        counts[row["id"]] = row["n"]
    return counts


def link_scores(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """`doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256` for each row of `align_documents`.

    `count_sum` adds up, over a document's links, how often the corpus links
    the same two ids; `n_best` counts the links that are their B id's most
    frequent, ties included.
    """
    by_a = exact_counts(aligned, len(same))
    pairs = saved(aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("n")),
                  "linked-pairs")
    b_id = F.col("pairs").bitwiseAND(0xFFFFFFFF)
    best = np.zeros(1 + max(same.max(initial=0), 1 << 16), np.int64)
    top = pairs.groupBy(b_id.alias("b")).agg(F.max("n").alias("n")).collect()  # a row for each B id, at most
    if top:
        best = np.zeros(1 + max(int(same.max(initial=0)), max(r["b"] for r in top)), np.int64)
    for row in top:
        best[row["b"]] = row["n"]
    np.maximum.at(best, same[same >= 0], by_a[same >= 0])
    is_best = (by_a == best[same]).astype(np.int64)

    @F.pandas_udf("n_best long, count_sum long")
    def exact_scores(exact: pd.Series) -> pd.DataFrame:
        ids = [np.frombuffer(own, np.uint32) for own in exact]
        return pd.DataFrame({"n_best": [is_best[own].sum() for own in ids], "count_sum": [by_a[own].sum() for own in ids]})

    highest = aligned.sparkSession.createDataFrame(
        pd.DataFrame({"b": np.arange(len(best)), "highest": best}))  # bounded by the vocabulary
    counted = pairs.withColumn("b", b_id).join(F.broadcast(highest), "b").select(
        "pairs", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    others = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).join(counted, "pairs").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("other_best"), F.sum(F.col("times") * F.col("n")).alias("other_sum"))
    exact = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", exact_scores("exact").alias("exact"))
    return exact.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        (F.col("exact.n_best") + F.coalesce("other_best", F.lit(0))).alias("n_best"),
        (F.col("exact.count_sum") + F.coalesce("other_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def token_alignment(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens under the byte-level and the piece vocabulary, aligned and scored over the corpus.

    Texts that are null or empty, or whose tokens don't give their bytes back, have no tokens.
    """
    paths = tokenizer_file("byte_bpe_50k.json", tokenizers), tokenizer_file("piece_bpe_32k.model", tokenizers)
    return link_scores(align_documents(read(spark, base_dir, "documents"), *paths), aligner(*paths).same)
