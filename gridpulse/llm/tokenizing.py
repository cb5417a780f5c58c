"""Token ids of whole texts, remembering the ids of words seen before.

The supported tokenizers start a new word at every space that a non-space
character follows, whatever stands before it: their split patterns take a
space only as the first character of a word, or drop it.  So a text can be
cut there, each part encoded on its own, and the ids joined; the result is
the same as for the whole text.  Natural text repeats its words, and a
remembered part costs a dictionary look-up instead of a run of merges.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Parts remembered per worker process; when full, the memory starts afresh.
REMEMBERED_PARTS = 500_000
#: Longer parts (text without spaces) are encoded each time they occur.
LONGEST_REMEMBERED = 60

_WORD_START = re.compile(r" (?=\S)")
#: A run of Latin letters and the ASCII punctuation after it: two words to the split patterns.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell each byte: printable ones as themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(0x100 + i) for i, b in enumerate(rest)}


class PartEncoder:
    """Encodes texts with a `tokenizers` file; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._normalize = self._tokenizer.normalizer.normalize_str if self._tokenizer.normalizer else None
        self._letters = _byte_letters()
        self._ascii = str.maketrans({c: self._spelled(c) for c in map(chr, range(0x20, 0x7F))})
        self._space = " " if self._library("a") != self._library(" a") else ""
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._line_end = self._library("a\nb")[len(self._library("a")):-len(self._library("b"))]
        self._known: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _library(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _spelled(self, word: str) -> str:
        """A normalised word in the letters of the vocabulary."""
        text = self._normalize(word) if self._normalize else word
        return text.encode().decode("latin-1").translate(self._letters)

    def _merged(self, word: str) -> bytes:
        """Ids of one word of the split pattern, which the vocabulary's merges alone decide."""
        spelled = word.translate(self._ascii) if word.isascii() else self._spelled(word)
        return array("I", [t.id for t in self._merge(spelled)]).tobytes()

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            ids = self._merged(word)
            if len(self._words) >= REMEMBERED_PARTS:
                self._words.clear()
            if len(word) <= LONGEST_REMEMBERED:
                self._words[word] = ids
        return ids

    def _plain(self, space: str, part: str) -> bytes | None:
        found = _PLAIN.fullmatch(part)
        if not found:
            return None
        word, marks = found.groups()
        return self._word(space + word) + self._word(marks) if marks else self._word(space + word)

    def _part(self, part: str) -> bytes:
        """Ids of a part and the space before it."""
        ids = self._plain(self._space, part)
        if ids is None and part.count("\n") == 1:
            before, after = part.split("\n")
            ids, more = self._plain(self._space, before), self._plain("", after)
            ids = None if ids is None or more is None else ids + self._line_end + more
        return self._library(" " + part) if ids is None else ids

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self._special):  # found before the text is split into words
            return self._library(text)
        parts = text.split(" ")
        known, words, space = self._known, self._words, self._space
        if len(known) >= REMEMBERED_PARTS:
            known.clear()
        ids = list(map(known.get, parts))
        ids[0] = self._plain("", parts[0]) or self._library(parts[0])
        if None in ids:
            for i in [i for i, own in enumerate(ids) if own is None]:
                part = parts[i]
                plain = _PLAIN.fullmatch(part)
                if plain:  # a word, maybe with marks: only the word is remembered, pairs are many and rare
                    word, marks = plain.groups()
                    own = known.get(word)
                    if own is None:
                        own = self._merged(space + word)
                        if len(word) <= LONGEST_REMEMBERED:
                            known[word] = own
                    ids[i] = own + (words.get(marks) or self._word(marks)) if marks else own
                    continue
                if not part or part[0].isspace():  # a space before white space starts no word
                    return self._irregular(text)
                else:
                    own = self._part(part)
                ids[i] = own
                if len(part) <= LONGEST_REMEMBERED:
                    known[part] = own
        return b"".join(ids)

    def _irregular(self, text: str) -> bytes:
        first, *parts = _WORD_START.split(text)
        return b"".join([self._library(first), *[self._known.get(p) or self._part(p) for p in parts]])


@lru_cache(maxsize=2)
def part_encoder(path: str) -> PartEncoder:
    """One encoder per file and worker process; the words it remembers serve later tasks as well."""
    return PartEncoder(path)
