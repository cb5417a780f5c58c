"""Token counts of whole texts, without a shuffle of their words.

A tokenizer starts anew at each space that a non-space character follows, so a
text's count is the sum over its words (with the marks after them).  Two tiers
hold the lengths of words: a compact hash table of frequent ones, built once
and sent to all workers, and each worker's own memory of the rest.  Only a word
that neither knows is encoded.

The table has a fixed number of slots.  All texts decide what stands in a slot:
each task counts its words in bounded memory and passes on the most frequent,
and the most frequent word of a slot stays.  The table saves time; counts are
the same whatever it holds.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.shared import char_slices, read, tokenizer_file
from gridpulse.llm.tokenizing import _PLAIN, _byte_letters
from gridpulse.llm.words import spaced_words

#: Slots of the shared table: at most so many words, each with its length, are sent to a worker.
SLOTS = 1 << 16
#: Words that one task proposes for the table, and words that it counts at once before it forgets the rarest.
PROPOSED, COUNTED = 10_000, 1_000_000
#: Words remembered by a worker process besides the table; when full, its memory starts afresh.
REMEMBERED = 800_000
#: Longer words are never proposed.
LONGEST_PROPOSED = 60
#: Pieces inside words (marks, line ends and what follows them) whose lengths a worker keeps at hand.
INNER_PIECES = 1 << 14
LIMIT = 512

#: A plain word, and maybe a line end and another one: each group is a piece of its own to the split pattern.
_PLAIN_LINES = re.compile(rf"{_PLAIN.pattern}(?:(\n){_PLAIN.pattern})?")


class TokenCounter:
    """Counts the tokens that a `tokenizers` file gives for texts, special strings handled as by default."""

    def __init__(self, path: str, frequent: Mapping[str, int] | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._frequent = frequent or {}
        self._known = dict(self._frequent)
        # Byte-level vocabularies split a plain word the same way everywhere, so its pieces can be merged directly.
        splits = self._tokenizer.pre_tokenizer
        self._direct = isinstance(splits, ByteLevel) and splits.use_regex and self._tokenizer.normalizer is None
        self._merge, letters = self._tokenizer.model.tokenize, _byte_letters()
        self._letters = [letters.get(byte, chr(byte)) for byte in range(256)]
        self._inner = lru_cache(INNER_PIECES)(self._merged)

    def encoded(self, texts: Sequence[str]) -> list[int]:
        """The library's own counts."""
        return [len(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, piece: str) -> int:
        """Tokens of one piece of the split pattern."""
        return len(self._merge("".join(map(self._letters.__getitem__, piece.encode()))))

    def _length(self, word: str) -> int:
        """Tokens of a space and a word; of a plain word only its letters are remembered, as it comes with many marks."""
        plain = _PLAIN_LINES.fullmatch(word) if self._direct else None
        first, *others = plain.groups("") if plain else [word]
        length = self._known.get(first)
        if length is None:
            if len(self._known) >= len(self._frequent) + REMEMBERED:
                self._known = dict(self._frequent)
            length = self._known[first] = self._merged(" " + first) if plain else self.encoded([" " + word])[0]
        return length + sum(map(self._inner, filter(None, others)))

    def counts(self, texts: Sequence[str]) -> list[int]:
        # Special strings are found before a text is split into words, so texts with one are encoded whole.
        cut = [[t] if any(s in t for s in self._special) else spaced_words(t) for t in texts]
        totals = self.encoded([words[0] for words in cut])
        for i, (_, *words) in enumerate(cut):
            lengths = list(map(self._known.get, words))
            if None in lengths:
                lengths = [self._length(w) if n is None else n for w, n in zip(words, lengths, strict=True)]
            totals[i] += sum(lengths)
        return totals


def frequent_lengths(docs: DataFrame, tokenizer: str, slots: int = SLOTS) -> dict[str, int]:
    """The shared table: frequent words of all texts with their numbers of tokens, one word a slot at most."""
    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].array:
                counts.update(spaced_words(text)[1:])
                if len(counts) > COUNTED:
                    counts = Counter(dict(counts.most_common(COUNTED // 2)))
        best = [(w, n) for w, n in counts.most_common(PROPOSED) if len(w) <= LONGEST_PROPOSED]
        yield pd.DataFrame(best, columns=["word", "n"])

    @F.pandas_udf("int")
    def length(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer)
        for own in words:
            yield pd.Series(counter.encoded(list(" " + own)))

    proposed = docs.select(F.col("text").cast("string").alias("text")).where("text is not null").mapInPandas(
        frequent, "word string, n long")
    slot = F.pmod(F.xxhash64("word"), F.lit(slots))
    table = proposed.groupBy("word").agg(F.sum("n").alias("n")).groupBy(slot.alias("slot")).agg(
        F.max(F.struct("n", "word"))["word"].alias("word"))
    return {r["word"]: r["length"] for r in table.select("word", length("word").alias("length")).collect()}


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`doc_id, n_bytes, n_tokens` of every row's whole text; a null text is an empty one.

    One row per row of `docs`, repeated and null ids included; other columns
    are neither read nor returned.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer))

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer, frequent.value)
        for own in texts:
            yield pd.Series([n for rows in char_slices(own) for n in counter.counts(own.iloc[rows].tolist())], dtype="int64")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """`doc_id, n_bytes, n_tokens, over_limit` of every document, with the byte-level vocabulary."""
    counts = count_tokens(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
