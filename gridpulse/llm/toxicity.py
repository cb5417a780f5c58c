"""Toxic spans and document scores from a linear-chain conditional random field.

Every word is clean or toxic.  The field weighs what a word looks like (itself
and its first letters) and which tags follow each other.  It learns from
labelled tokens: in documents marked toxic, those words whose form occurs in
many different contexts there and hardly in clean documents.

Forward-backward passes give each word's probability of being toxic.  All texts
of a batch form one chain, which restarts at each document; the chain is cut
into equal blocks that are worked side by side.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from hashlib import blake2b
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.quality import in_fold
from gridpulse.llm.shared import char_slices, kept_rows, read

WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6)
#: Training passages of each label, at most, and words in each.
TRAINING_PASSAGES = 1500
PASSAGE_WORDS = 150
#: Passages taken from one document at most, clean or toxic: an insult may stand in any passage of a toxic one.
PASSAGES_A_TEXT = (4, 16)
#: Clean passages, for each of these, in which the contexts of forms are counted: they tell rare insults from rare words.
CLEAN_PASSAGES = 4
#: A form is toxic if toxic documents have it in so many different contexts, clean ones in at most this share of as many,
#: and chance alone would put them all in toxic passages less often than this.
CONTEXTS, CLEAN_SHARE, CHANCE = 4, 0.02, 1e-4
#: Words at or above this probability count as toxic; less likely ones don't add up over a long text.
SPAN_PROBABILITY = 0.3
THRESHOLD = 0.3
REMEMBERED = 150_000
LONGEST = 40


def spelled(word: str) -> str:
    """The word itself; a very long one as its first letters and a digest of all, so that it takes little room."""
    return word if len(word) <= LONGEST else word[:PREFIXES[-1]] + blake2b(word.lower().encode(), digest_size=16).hexdigest()


def forms(word: str) -> list[str]:
    """What the field sees of a word: the word and its first letters, in lower case."""
    word = word.lower()
    return ["=" + word, *(word[:n] for n in PREFIXES if len(word) > n)]


def _scaled(m: np.ndarray) -> np.ndarray:
    return m / m.sum(axis=-1, keepdims=True)


def marginals(emission: np.ndarray, first: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and that each pair of neighbouring tags occurs.

    `emission` is each word's log-odds of toxic, `first` marks the first words
    of documents, `transition` holds log-weights of tag pairs.
    """
    n = len(emission)
    width = max(1, int(np.sqrt(n)))
    blocks = -(-n // width)
    own = np.zeros((blocks * width, 2))
    own[:n, 1] = emission
    own = np.exp(own - own.max(axis=1, keepdims=True)).reshape(blocks, width, 2)
    start = np.ones(blocks * width, bool)
    start[:n] = first
    start = start.reshape(blocks, width)
    follow = np.exp(transition)
    step = np.where(start[..., None, None], 1.0, follow) * own[..., None, :]  # a restart forgets the tag before it
    # The product of each block's steps, then the state at each block's edge, then the states inside.
    product = step[:, 0]
    for i in range(1, width):
        product = product @ step[:, i]
        product /= product.sum(axis=(1, 2), keepdims=True)
    entry, leaving = np.full((blocks, 2), 0.5), np.full((blocks, 2), 0.5)
    for b in range(1, blocks):
        entry[b] = _scaled(entry[b - 1] @ product[b - 1])
    for b in range(blocks - 2, -1, -1):
        leaving[b] = _scaled(product[b + 1] @ leaving[b + 1])
    before, after = np.empty((blocks, width, 2)), np.empty((blocks, width, 2))
    state, ahead = entry, leaving
    for i in range(width):
        before[:, i] = state
        state = _scaled((state[:, None, :] @ step[:, i])[:, 0])
    for i in range(width - 1, -1, -1):
        after[:, i] = ahead
        ahead = _scaled((step[:, i] @ ahead[:, :, None])[:, :, 0])
    pairs = before[..., :, None] * step * after[..., None, :]
    pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).reshape(-1, 2, 2)[:n]
    return pairs[:, :, 1].sum(axis=1), pairs


@dataclass
class ToxicField:
    weights: dict[str, float]
    bias: float
    transition: np.ndarray
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "transition": self.transition, "_known": {}}

    def _emission(self, word: str) -> float:
        odds = self.bias + sum(self.weights.get(f, 0.0) for f in forms(word))
        if len(self._known) >= REMEMBERED:
            self._known.clear()
        self._known[word] = odds
        return odds

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """Probability of being toxic for each word of each text."""
        found, sizes = [], []
        for text in texts:
            words = WORD.findall(text)
            if max(map(len, words), default=0) > LONGEST:
                words = list(map(spelled, words))
            odds = list(map(self._known.get, words))
            for i in [i for i, known in enumerate(odds) if known is None]:
                odds[i] = self._emission(words[i])
            found.append(np.array(odds, float))
            sizes.append(len(words))
        ends = np.cumsum(sizes)
        first = np.zeros(ends[-1] if len(ends) else 0, bool)
        first[[e - n for e, n in zip(ends, sizes, strict=True) if n]] = True
        toxic = marginals(np.concatenate(found), first, self.transition)[0] if len(first) else first
        return np.split(toxic, ends[:-1])


def _contexts(passages: Iterable[Sequence[str]], number: dict[str, int], add: bool = False) -> np.ndarray:
    """In how many different contexts (the word before) each numbered form stands; `add` numbers new forms.

    Words are kept as hashes, so that large samples take little room.
    """
    seen, contexts = array("q"), array("q")
    for words in passages:
        for before, word in zip(["", *words], words, strict=False):
            for f in forms(word):
                i = number.setdefault(f, len(number)) if add else number.get(f)
                if i is not None:
                    seen.append(i)
                    contexts.append(hash(before))
    form, context = np.array(seen, np.int64), np.array(contexts, np.int64)
    order = np.lexsort((context, form))
    form, context = form[order], context[order]
    different = np.append(True, (np.diff(form) != 0) | (np.diff(context) != 0))[:len(form)]
    return np.bincount(form[different], minlength=len(number))


def learn_field(passages: list[tuple[list[str], int]], clean: Sequence[str] = (), steps: int = 40,
                rate: float = 0.3) -> ToxicField:
    """Fits the field to passages, each a list of words and its document's label (1 toxic).

    Further `clean` passages, words with spaces between, only help to judge which forms are toxic.
    """
    number: dict[str, int] = {}
    in_toxic = _contexts((words for words, label in passages if label), number, add=True)
    in_clean = _contexts((words for words, label in passages if not label), number, add=True)
    in_toxic = np.pad(in_toxic, (0, len(number) - len(in_toxic)))
    possible = {f: i for f, i in number.items() if in_toxic[i] >= CONTEXTS}
    elsewhere = _contexts(chain((words for words, label in passages if not label), (p.split(" ") for p in clean)), possible)
    n_toxic = sum(len(words) for words, label in passages if label)
    n_words = sum(len(words) for words, _ in passages) + sum(p.count(" ") + 1 for p in clean)
    toxic = {f for f, i in possible.items() if (i >= len(elsewhere) or elsewhere[i] <= CLEAN_SHARE * in_toxic[i])
             and (n_toxic / n_words) ** in_toxic[i] < CHANCE}
    common = {f for f, i in number.items() if max(in_toxic[i], in_clean[i]) >= 3 * CONTEXTS} | toxic
    number = {f: i for i, f in enumerate(sorted(common))}
    places, rows, tags, first = array("q"), array("q"), [], []
    for words, label in passages:
        for i, word in enumerate(words):
            own = forms(word)
            known = [number[f] for f in own if f in number]
            places.extend(known)
            rows.extend([len(tags)] * len(known))
            tags.append(bool(label) and any(f in toxic for f in own))
            first.append(i == 0)
    if not any(tags):
        return ToxicField({}, -12.0, np.zeros((2, 2)))
    places, rows, tags, first = (np.array(x) for x in (places, rows, tags, first))
    truth = tags.astype(int)
    follows = np.flatnonzero(~first)
    pairs_seen = np.bincount(2 * truth[follows - 1] + truth[follows], minlength=4).reshape(2, 2)
    # Weights of forms, the bias, the tag pairs; gradients are seen less expected counts, scaled by their own size.
    table = np.zeros(len(number) + 5)
    table[-5] = -4.0
    size = np.full(len(table), 1e-3)
    for _ in range(steps):
        odds = table[-5] + np.bincount(rows, table[places], minlength=len(tags))
        expected, pairs = marginals(odds, first, table[-4:].reshape(2, 2))
        off = tags - expected
        gradient = np.concatenate([np.bincount(places, off[rows], minlength=len(number)), [off.sum()],
                                   (pairs_seen - pairs[follows].sum(axis=0)).ravel()]) - 0.02 * table
        size = np.maximum(0.9 * size, np.abs(gradient))
        table += rate * gradient / size
    weights = {f: float(table[i]) for f, i in number.items() if abs(table[i]) > 0.01}
    return ToxicField(weights, float(table[-5]), table[-4:].reshape(2, 2))


def _passages(text: str, most: int) -> list[str]:
    """Some passages of a text, words with spaces between: those with the smallest checksums."""
    words = [spelled(w) for w in WORD.findall(text)]
    parts = [" ".join(words[i:i + PASSAGE_WORDS]) for i in range(0, len(words), PASSAGE_WORDS)]
    return sorted(parts, key=lambda p: (crc32(p.encode()), p))[:most]


def learn_toxicity(docs: DataFrame, labels: DataFrame, passages: int = TRAINING_PASSAGES) -> ToxicField:
    """Learns from labelled documents (`toxic` 1 or 0), fitted to at most `passages` passages of each label.

    The documents are chosen by a hash of their id, as many of each label as
    passages are wanted, before any text is read.  Texts are not shuffled, and
    what reaches the driver is bounded by `passages`.
    """
    wanted = (passages * CLEAN_PASSAGES, passages)
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = reduce(DataFrame.unionAll, [known.where(F.col("toxic") == label).orderBy(*order).limit(n) for label, n in enumerate(wanted)])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, label in zip(batch["text"].array, batch["toxic"].array, strict=True):
                yield pd.DataFrame({"passage": _passages(text, PASSAGES_A_TEXT[label])}).assign(toxic=label)

    texts = docs.where("text is not null").join(F.broadcast(chosen), "doc_id")  # `passages` bounds the broadcast side
    found = texts.select("text", "toxic").mapInPandas(cut, "passage string, toxic int").collect()
    clean, toxic = (sorted({r.passage for r in found if r.toxic == label}, key=lambda p: (crc32(p.encode()), p))[:n]
                    for label, n in enumerate(wanted))
    # Each different word is held once.
    fitted = [([sys.intern(w) for w in words.split(" ")], label) for label, own in enumerate((clean[:passages], toxic)) for words in own]
    return learn_field(fitted, clean[passages:])


def toxic_score(toxic: np.ndarray) -> float:
    """Probability that any suspicious word is toxic; without one, that of the likeliest word."""
    suspicious = toxic[toxic >= SPAN_PROBABILITY]
    return 1 - float(np.prod(1 - suspicious)) if len(suspicious) else float(toxic.max(initial=0))


def tag_toxicity(docs: DataFrame, model: ToxicField) -> DataFrame:
    """`doc_id, score, spans` of each document's whole text; null and empty texts have score 0 and no span.

    The score is the probability that any suspicious word is toxic.  `spans`
    are the places of these words, in characters, the end exclusive.
    """
    def tag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in char_slices(batch["text"]):
                own = batch.iloc[rows]
                texts = own["text"].tolist()
                scores, spans = [], []
                for text, toxic in zip(texts, model.tag(texts), strict=True):
                    found = set(np.flatnonzero(toxic >= SPAN_PROBABILITY).tolist())
                    places = [m.span() for i, m in enumerate(WORD.finditer(text)) if i in found] if found else []
                    scores.append(toxic_score(toxic))
                    spans.append([{"start": a, "end": b} for a, b in places])
                yield pd.DataFrame({"doc_id": own["doc_id"], "score": scores, "spans": spans})

    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(tag, "doc_id string, score double, spans array<struct<start: int, end: int>>").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def without_toxic(docs: DataFrame, model: ToxicField) -> DataFrame:
    """The documents whose score stays below `THRESHOLD`, null and empty texts among them."""
    def keep(batch: pa.RecordBatch) -> np.ndarray:
        texts = batch.column("text").to_pandas().fillna("")
        parts = (model.tag(texts.iloc[rows].tolist()) for rows in char_slices(texts))
        return np.array([toxic_score(toxic) < THRESHOLD for part in parts for toxic in part], bool)

    return kept_rows(docs, keep)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learned outside fold 2 of 4: `doc_id, held_out, score, predicted, spans`."""
    docs = read(spark, base_dir, "documents")
    model = learn_toxicity(docs, read(spark, base_dir, "labels").where(~in_fold(4, 2)))
    return tag_toxicity(docs, model).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
