"""Encodes and decodes texts with a SentencePiece merge-type (BPE) model, through a table of prefixes.

A sequence of pieces is what merging gives for a text exactly if each pair of
neighbours is what merging gives for the pair's own text.  So every prefix of
a text has one last piece: of the pieces that end there, which an automaton
finds, the one compatible with the last piece of the prefix before it.  The
table of last pieces is filled from left to right, and the pieces are read off
it backwards, in time linear in the text.

No piece of a vocabulary spans two characters that never stand together in
any piece.  Texts are cut at such places, above all before each word, and the
ids of the parts are remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.shared import read, tokenizer_file

SPACE = "▁"
#: Entries kept of each memory in a worker process; a full one starts afresh.
REMEMBERED = 300_000
REMEMBERED_PARTS = 500_000
LONGEST_REMEMBERED = 60
_BPE, _NORMAL, _UNUSED, _BYTE = 2, 1, 5, 6
#: A word and the marks after it.
_MARKED = re.compile(r"([^\W_]+)([^\w\s]+)")


def _read_model(path: str):
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


class PieceModel:
    """A merge-type model with byte fallback and unchanged input characters."""

    def __init__(self, path: str):
        import ahocorasick

        model = _read_model(path)
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != _BPE or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or not rules.add_dummy_prefix or rules.remove_extra_whitespaces or not rules.escape_whitespaces):
            raise ValueError("the model must be of merge type, with byte fallback and an identity normalizer")
        self.end_id = next(i for i, p in enumerate(model.pieces) if p.piece == (model.trainer_spec.eos_piece or "</s>"))
        pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (_NORMAL, _UNUSED)}
        self._ids = pieces
        self._scores = {p: model.pieces[i].score for p, i in pieces.items()}
        self._bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self._automaton = ahocorasick.Automaton()
        for piece in pieces:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._together = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}
        self._compatible: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}
        self._runs: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best-scored neighbours again and again, leftmost first."""
        parts = list(text)
        while True:
            best = max(((self._scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                        if a + b in self._scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _fit(self, left: str, right: str) -> bool:
        """Whether `left` and `right` stay apart, and whole, when their joined text is merged."""
        pair = left, right
        fit = self._compatible.get(pair)
        if fit is None:
            if len(self._compatible) >= REMEMBERED:
                self._compatible.clear()
            fit = self._compatible[pair] = self._merged(left + right) == ([left, right] if left else [right])
        return fit

    def pieces(self, run: str) -> list[str]:
        """The pieces of a text, unknown characters as they are."""
        last, compatible = [], self._compatible
        for end, piece in self._automaton.iter(run):  # by end, the longest first
            done = len(last)
            if done > end:
                continue
            if done < end:  # no piece ends at these characters: they stand alone
                last.extend(run[done:end])
            start = end - len(piece)
            left = last[start] if start >= 0 else ""
            fit = compatible.get((left, piece))
            if self._fit(left, piece) if fit is None else fit:
                last.append(piece)
        last.extend(run[len(last):])
        found, end = [], len(run)
        while end:
            found.append(last[end - 1])
            end -= len(last[end - 1])
        return found[::-1]

    def _piece_ids(self, run: str) -> bytes:
        found = array("I")
        for piece in self.pieces(run):
            own = self._ids.get(piece)
            found.extend([own] if own is not None else [self._bytes[b] for b in piece.encode()])
        return found.tobytes()

    def _run(self, run: str) -> bytes:
        ids = self._runs.get(run)
        if ids is None:
            ids = self._piece_ids(run)
            if len(self._runs) >= REMEMBERED:
                self._runs.clear()
            if len(run) <= LONGEST_REMEMBERED:
                self._runs[run] = ids
        return ids

    def _part(self, part: str) -> bytes:
        """Ids of a part that a space comes before, cut where no piece reaches across."""
        marked = _MARKED.fullmatch(part)
        if marked and part[marked.end(1) - 1:marked.end(1) + 1] not in self._together:
            word, marks = marked.groups()
            ids = (self._known.get(word) or self._part(word)) + self._run(marks)
        else:
            text, ids, start = SPACE + part, b"", 0
            for i in range(1, len(text)):
                if text[i - 1:i + 1] not in self._together:
                    ids += self._run(text[start:i])
                    start = i
            ids += self._run(text[start:]) if start else self._piece_ids(text)
        if len(self._known) >= REMEMBERED_PARTS:
            self._known.clear()
        if len(part) <= LONGEST_REMEMBERED:
            self._known[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, without an end id."""
        if not text:
            return b""
        parts = text.split(" ")
        if "" in parts or SPACE in text:  # runs of spaces have pieces of their own
            parts = re.split(f"(?<=[^{SPACE}]){SPACE}", text.replace(" ", SPACE))
        ids = list(map(self._known.get, parts))
        if None in ids:
            for i in [i for i, known in enumerate(ids) if known is None]:
                ids[i] = self._part(parts[i])
        return b"".join(ids)


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model per file and worker process; what it remembers serves later tasks as well."""
    return PieceModel(path)


@lru_cache(maxsize=2)
def piece_texts(path: str) -> list[bytes]:
    """What each id decodes to, in UTF-8; control pieces decode to nothing."""
    return [p.piece.replace(SPACE, " ").encode() if p.type in (_NORMAL, _UNUSED) else
            bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE else b"" for p in _read_model(path).pieces]


def decode_ids(ids: np.ndarray, texts: list[bytes]) -> str:
    """The text of ids, without the space that encoding puts first."""
    return b"".join(map(texts.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """`doc_id, ids` of each document's whole text (null: empty), ended by the model's end id."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = piece_model(model_path)
        end = np.uint32(model.end_id).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):  # small results keep memory low
                own = batch.iloc[at:at + 500]
                ids = [np.frombuffer(model.encode(text or "") + end, np.int32) for text in own["text"].array]
                yield pd.DataFrame({"doc_id": own["doc_id"], "ids": pd.Series(ids, index=own.index, dtype=object)})

    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(encode, "doc_id string, ids array<int>").withColumn("doc_id", F.col("doc_id").cast("long"))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds the decoded `text` to rows with `doc_id, ids`."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        texts = piece_texts(model_path)
        return ids.map(lambda own: decode_ids(own, texts))

    return encoded.withColumn("text", decode("ids"))


def piece_round_trip(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: `doc_id, n_tokens, ids_sha256, decoded_sha256`.

    The first digest is of the decimal ids joined by a space, the second of
    the decoded text in UTF-8.
    """
    path = tokenizer_file("piece_bpe_32k.model", tokenizers)
    both = decode_pieces(encode_pieces(read(spark, base_dir, "documents"), path), path)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
