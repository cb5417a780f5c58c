"""Phrases whose words occur together more often than apart, for each language.

Texts are parsed into overlapping chunks that start where the content itself
triggers a cut, so passages that many documents share give the same chunks
wherever they stand.  The different chunks and how often each was parsed form
a dictionary.  Phrases are counted inside the different chunks only, each time
as often as the chunk was parsed.  A chunk reaches far enough into the next for
the phrases that start in it, and every phrase belongs to the chunk it starts
in, so overlaps count once.

A phrase is at most as frequent as any two neighbouring words in it.  Counting
those first, by hash, leaves few phrases to be counted by text.  The hashes of
frequent pairs go to the workers as a bit map of fixed size; a full one would
only let more phrases be counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.shared import char_slices, read, saved

LONGEST = 5
#: One word in so many starts a chunk, on average.
CHUNK_WORDS = 32
#: Bits of the map of frequent words and pairs: 8 MB.
FILTER_BITS = 1 << 26
MIN_COUNT, TOP = 100, 2000
UNKNOWN_LANGUAGE = "und"

_SPACE, _BREAK = 0x20, 0x0A
#: Letters A to Z become lower case, marks and line ends end a piece, a tab is a space.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = _BREAK
_FOLDED[ord("\t")] = _SPACE
_BITS_A_ROW = 32768  # of Spark's bitmap functions


@dataclass
class Words:
    """The words of several texts, in lower case, each after one space or, at the start of a piece, a line end."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Number of the text that a word stands in, and of its piece (over all texts).
    row: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        data = [t.encode() for t in texts]
        folded = _FOLDED[np.frombuffer(b"\n" + b"\n".join(data) + b"\n", np.uint8)]
        is_word = (folded != _SPACE) & (folded != _BREAK)
        change = np.flatnonzero(np.diff(is_word))
        starts, ends = change[::2] + 1, change[1::2] + 1
        piece = np.cumsum(folded == _BREAK, dtype=np.int64)[starts]
        text_starts = np.cumsum([1] + [len(d) + 1 for d in data])
        row = np.searchsorted(text_starts, starts, "right") - 1
        new = np.diff(piece, prepend=-1) > 0
        folded[starts - 1] = np.where(new, _BREAK, _SPACE)
        is_word[starts - 1] = True
        lengths = ends - starts
        own_ends = np.cumsum(lengths + 1)
        return cls(folded[is_word], own_ends - lengths, own_ends, row, np.cumsum(new) - 1)

    def __len__(self) -> int:
        return len(self.starts)

    def codes(self) -> tuple[np.ndarray, np.ndarray]:
        """A number for each word, equal for equal words, and the different words."""
        text = self.text.copy()
        text[self.starts - 1] = _SPACE
        offsets = np.append(self.starts - 1, len(text)).astype(np.int64)
        coded = pa.Array.from_buffers(pa.large_binary(), len(self), [None, pa.py_buffer(offsets), pa.py_buffer(text)]).dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False)


def _chunks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last words of the chunks, and how many are a chunk's own; the rest overlap with the next."""
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    text = np.append(words.text, np.zeros(8, np.uint8))
    windows = np.ndarray(len(text) - 7, "<u8", text.tobytes(), strides=(1,))[words.starts]  # eight bytes from each word on
    trigger = (windows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(CHUNK_WORDS) == 0
    first = np.flatnonzero(trigger | (np.diff(words.row, prepend=-1) > 0))
    following = np.append(first[1:], len(words))
    piece_end = np.searchsorted(words.piece, words.piece[following - 1], "right")
    return first, np.minimum(following + LONGEST - 1, piece_end) - 1, following - first


def parse(docs: DataFrame) -> DataFrame:
    """The dictionary `lang, chunk, own, parsed`: different chunks, their own words, and how often each was parsed."""
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in char_slices(batch["text"]):
                part = batch.iloc[rows]
                words = Words.of(part["text"].tolist())
                first, last, own = _chunks(words)
                text = words.text.tobytes()
                yield pd.DataFrame({
                    "lang": part["lang"].to_numpy()[words.row[first]], "own": own,
                    "chunk": [text[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist(), strict=True)]})

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.col("text").cast("string").alias("text")).where("text is not null")
    return saved(texts.mapInPandas(chunks, "lang string, own int, chunk string").groupBy("lang", "chunk", "own").agg(
        F.count(F.lit(1)).alias("parsed")), "chunks")


def _pair_hashes(words: Words, codes: np.ndarray, different: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each word and of it with the next, with their language."""
    own = pd.util.hash_array(different, categorize=False)[codes] + pd.util.hash_array(langs, categorize=True)[words.row]
    own *= np.uint64(0xBF58476D1CE4E5B9)
    pairs = (own ^ own >> np.uint64(29)) * np.uint64(0x94D049BB133111EB) + np.append(own[1:], np.uint64(0))
    return own, (pairs ^ pairs >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)


def _in_chunks(dictionary: DataFrame, count: Callable[[pd.DataFrame, Words, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """What `count` makes of the words of neighbouring chunks; its last argument marks the chunks' own words."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in char_slices(batch["chunk"]):
                own = batch.iloc[part]
                words = Words.of(own["chunk"].tolist())
                nth = np.arange(len(words)) - np.searchsorted(words.row, words.row)
                yield count(own, words, nth < own["own"].to_numpy()[words.row])

    return dictionary.mapInPandas(rows, schema)


def frequent_bits(dictionary: DataFrame, min_count: int) -> np.ndarray:
    """A bit map of the hashes of words and neighbouring pairs that occur `min_count` times, as bytes."""
    def hashes(chunks: pd.DataFrame, words: Words, own: np.ndarray) -> pd.DataFrame:
        single, pairs = _pair_hashes(words, *words.codes(), chunks["lang"].to_numpy())
        paired = own & (np.diff(words.piece, append=-1) == 0)
        times = chunks["parsed"].to_numpy()[words.row]
        found = np.concatenate([single[own], pairs[paired]]).view(np.int64)
        different, at = np.unique(found, return_inverse=True)
        return pd.DataFrame({"hash": different, "n": np.bincount(
            at, np.concatenate([times[own], times[paired]]), len(different)).astype(np.int64)})

    counts = _in_chunks(dictionary, hashes, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    bit = F.pmod("hash", F.lit(FILTER_BITS))
    rows = counts.where(F.col("n") >= min_count).groupBy(F.floor(bit / _BITS_A_ROW).alias("at")).agg(
        F.bitmap_construct_agg(bit % _BITS_A_ROW).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.collect():  # at most FILTER_BITS bits in all
        at = row["at"] * _BITS_A_ROW // 8
        bits[at:at + _BITS_A_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def phrase_counts(dictionary: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """`lang, phrase, words, n` of all phrases of up to `LONGEST` words that occur `min_count` times, exactly counted."""
    frequent = dictionary.sparkSession.sparkContext.broadcast(frequent_bits(dictionary, min_count))

    def phrases(chunks: pd.DataFrame, words: Words, own: np.ndarray) -> pd.DataFrame:
        def maybe(hashes: np.ndarray) -> np.ndarray:
            at = hashes % np.uint64(FILTER_BITS)
            return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        bits = frequent.value
        codes, different = words.codes()
        single, pairs = _pair_hashes(words, codes, different, chunks["lang"].to_numpy())
        joined = maybe(pairs) & (np.diff(words.piece, append=-1) == 0)
        langs, lang = np.unique(chunks["lang"].to_numpy().astype(str), return_inverse=True)
        times, text, found = chunks["parsed"].to_numpy()[words.row], words.text.tobytes(), []
        starts = np.flatnonzero(own & maybe(single))
        keys = lang[words.row[starts]] * len(different) + codes[starts]
        for length in range(1, LONGEST + 1):
            different_keys, at, same = np.unique(keys, return_index=True, return_inverse=True)
            example = starts[at]
            found.append(pd.DataFrame({
                "lang": langs[lang[words.row[example]]], "words": length,
                "phrase": [text[a:b].decode() for a, b in zip(
                    words.starts[example].tolist(), words.ends[example + length - 1].tolist(), strict=True)],
                "n": np.bincount(same, times[starts], len(at)).astype(np.int64)}))
            longer = np.flatnonzero(joined[starts + length - 1])
            starts = starts[longer]
            keys = same[longer] * len(different) + codes[starts + length]
        return pd.concat(found)

    counts = _in_chunks(dictionary, phrases, "lang string, words int, phrase string, n long")
    return saved(counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "phrases")


def _score(a: Column, rest: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (l * r)) in whole numbers of up to 38 digits."""
    a, n, left, right = (c.cast("decimal(19,0)") for c in (a, rest, left, right))
    return F.call_function("div", (a * n).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)"), left * right)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The `top` phrases of 2 to 5 words of each language: `lang, rank, phrase, a, l, r, n, score`.

    A phrase that occurs `a` times is cut in two where the parts, which occur
    `l` and `r` times, explain it best; `n` is the number of words of the
    language.  The score is 1000 times the ratio of `a` to what the parts would
    give by chance.  Phrases that only occur inside one longer phrase are left
    out.  Null texts have no words, a null language is `und`, repeated rows
    count each time.
    """
    dictionary = parse(docs)
    counts = phrase_counts(dictionary, min_count)
    candidates = counts.where("words > 1").withColumnRenamed("n", "a")

    # A longer phrase as frequent as a shorter one in it makes all phrases between them as frequent, so one more word tells.
    last = F.length(F.substring_index("phrase", " ", -1)) + 1
    first = F.length(F.substring_index("phrase", " ", 1)) + 1
    inside = candidates.where("words > 2").select("lang", "a", F.explode(F.array(
        F.expr("phrase").substr(F.lit(1), F.length("phrase") - last), F.expr("phrase").substr(first + 1, F.length("phrase")))).alias("phrase"))
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = candidates.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = free.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    left = F.expr("substring_index(phrase, ' ', k)")
    cuts = cuts.select("lang", "phrase", "a", "k", left.alias("left"), F.expr("phrase").substr(F.length(left) + 2, F.length("phrase")).alias("right"))
    parts = counts.select("lang", "phrase", "n")
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("parsed")).alias("n"))
    scored = cuts.join(totals, "lang").withColumn("score", _score(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(read(spark, base_dir, "documents"))
