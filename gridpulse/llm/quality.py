"""Quality scores from a factorisation machine over hashed words, structure statistics and length.

The machine weighs each feature and each pair of features; a pair's weight is
the product of two short vectors, so all pairs together cost no more than the
features do: half the difference between the squared sum and the sum of
squares, per vector component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.shared import kept_rows, read

WORD_BUCKETS = 2048
STRUCTURE = ("upper-case letters", "digits", "marks", "bytes beyond ASCII", "spaces", "words ending in marks",
             "different words", "words equal to the one before", "different lines", "word length", "lone marks",
             "words", "characters", "no words")
FEATURES = WORD_BUCKETS + len(STRUCTURE)
FACTORS = 8
#: Labelled documents to learn from, at most: those with the smallest hashes of their id.
TRAINING_ROWS = 8000
THRESHOLD = 0.5

#: Of each byte value: 0 lower-case letter, 1 upper-case, 2 digit, 3 mark, 4 beyond ASCII, 5 white space or control.
_KINDS = np.array([5 if b <= 32 or b == 127 else 4 if b > 127 else 2 if chr(b).isdigit() else
                   1 if chr(b).isupper() else 0 if chr(b).islower() else 3 for b in range(256)], np.uint8)


@lru_cache(maxsize=100_000)
def _bucket(word: str) -> int:
    """Bucket of a word, negative if it ends in two marks and more."""
    bucket = crc32(word.encode()) % WORD_BUCKETS
    return -1 - bucket if len(word) > 2 and not (word[-1].isalnum() or word[-2].isalnum()) else bucket


def features(text: str | None, n_chars: float | None = None) -> np.ndarray:
    """Feature vector of a whole text; `n_chars` is the recorded length, by default that of the text."""
    text = text or ""
    x = np.zeros(FEATURES, np.float32)
    words = text.split()
    n = len(words)
    if n_chars is None or not n_chars >= 0:
        n_chars = len(text)
    stats = np.zeros(len(STRUCTURE))
    if n:
        buckets = np.fromiter(map(_bucket, words), np.int64, n)
        marked = buckets < 0
        counts = np.bincount(np.where(marked, -1 - buckets, buckets), minlength=WORD_BUCKETS)
        x[:WORD_BUCKETS] = np.sqrt(counts / n)  # a vector of length 1, whatever the text's length
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        kinds = np.bincount(_KINDS[raw], minlength=6) / len(raw)
        lines = text.split("\n")
        stats[:] = (*kinds[1:], marked.mean(), len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
                    len(set(lines)) / len(lines), min(len(text) / n, 50) / 10, words.count("|") / n,
                    np.log1p(n) / 10, 0, 0)
    stats[-2:] = np.log1p(n_chars) / 12, not n
    x[WORD_BUCKETS:] = stats
    return x


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        summed = x @ self.factors
        squares = (x * x) @ (self.factors * self.factors)
        return self.bias + x @ self.weights + 0.5 * (summed * summed - squares).sum(axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, steps: int = 1200, batch: int = 512, rate: float = 0.02,
        decay: float = 1e-5) -> FactorisationMachine:
    """Logistic fit by Adam on random batches; without rows of both labels, a constant score."""
    positive = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(positive / (1 - positive)))
    random = np.random.default_rng(7)
    n = x.shape[1]
    table = np.zeros((n + 1, 1 + FACTORS), np.float32)  # weights and factors; the bias in the last row
    table[:n, 1:] = random.normal(0, 0.05, (n, FACTORS))
    table[n, 0] = start
    if len(np.unique(y)) < 2:
        return FactorisationMachine(start, np.zeros(n, np.float32), np.zeros((n, FACTORS), np.float32))
    first, second = np.zeros_like(table), np.zeros_like(table)
    for step in range(1, steps + 1):
        rows = random.integers(0, len(y), min(batch, len(y)))
        own, target = x[rows], y[rows]
        machine = FactorisationMachine(table[n, 0], table[:n, 0], table[:n, 1:])
        error = ((machine.scores(own) - target) / len(rows)).astype(np.float32)
        gradient = np.zeros_like(table)
        gradient[:n, 0] = error @ own
        gradient[n, 0] = error.sum()
        summed = own @ machine.factors
        gradient[:n, 1:] = own.T @ (error[:, None] * summed) - (error @ (own * own))[:, None] * machine.factors
        gradient[:n] += decay * table[:n]
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient * gradient - second)
        table -= rate * (1 - 0.9 * step / steps) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(table[n, 0]), table[:n, 0].copy(), table[:n, 1:].copy())


def _with_length(docs: DataFrame) -> DataFrame:
    length = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    return docs.select(F.col("doc_id").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       length.alias("n_chars"))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fits the machine on at most `rows` documents with a `quality` label (1 good, 0 bad)."""
    order = F.xxhash64("doc_id")
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(order, "doc_id").limit(rows))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t, n) for t, n in zip(batch["text"].array, batch["n_chars"].array, strict=True)]
            places = [np.flatnonzero(x) for x in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "places": [p.tobytes() for p in places],
                                "values": [x[p].tobytes() for x, p in zip(found, places, strict=True)], "quality": batch["quality"]})

    texts = _with_length(docs).withColumn("doc_id", F.col("doc_id").cast("long")).join(F.broadcast(chosen), "doc_id")  # `rows` bounds it
    # One row for each id, and all in an order that the data alone decide: the fit is the same however the table is cut.
    sample = texts.withColumn("key", F.xxhash64("doc_id", "text")).mapInPandas(
        vectors, "doc_id long, key long, places binary, values binary, quality int").groupBy("doc_id").agg(
        F.min(F.struct("key", "places", "values", "quality")).alias("row")).select("doc_id", "row.*").collect()
    sample.sort(key=lambda row: (row.key, row.doc_id))
    x, y = np.zeros((len(sample), FEATURES), np.float32), np.zeros(len(sample))
    for i, row in enumerate(sample):
        x[i, np.frombuffer(row.places, np.int64)], y[i] = np.frombuffer(row["values"], np.float32), row.quality
    return fit(x, y)


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """`doc_id, score` of each document's whole text; null and empty texts get a score too."""
    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                own = batch.iloc[at:at + 256]
                x = np.stack([features(t, n) for t, n in zip(own["text"].array, own["n_chars"].array, strict=True)])
                yield pd.DataFrame({"doc_id": own["doc_id"], "score": machine.scores(x).astype(float)})

    return _with_length(docs).mapInPandas(scores, "doc_id string, score double").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def with_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """The documents that score at least `THRESHOLD`."""
    def keep(batch: pa.RecordBatch) -> np.ndarray:
        texts = batch.column("text").to_pylist()
        lengths = batch.column("n_chars").to_pylist() if "n_chars" in batch.schema.names else [None] * len(texts)
        kept = np.zeros(len(texts), bool)
        for at in range(0, len(texts), 256):
            part = slice(at, at + 256)
            x = np.stack([features(t, n) for t, n in zip(texts[part], lengths[part], strict=True)])
            kept[part] = machine.scores(x) >= THRESHOLD
        return kept

    return kept_rows(docs, keep)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in a fold, by the checksum of its id's decimal text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned outside fold 1 of 3: `doc_id, held_out, score, predicted`."""
    docs = read(spark, base_dir, "documents")
    machine = learn_quality(docs, read(spark, base_dir, "labels").where(~in_fold(3, 1)))
    return score_quality(docs, machine).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
