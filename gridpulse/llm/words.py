"""Cutting texts where no token of a space-aware tokenizer reaches across."""

from __future__ import annotations

import re

_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
#: A space that starts no word.
_GAP = re.compile(r" (?:\s|\Z)")


def spaced_words(text: str) -> list[str]:
    """The text cut at each space between two words, those spaces left out.

    Marks, line ends and runs of white space stay with the word before or
    after them.  Tokenizers that start a token at each such space give for the
    text what they give for the first word and, one by one, for a space and
    each further word.
    """
    return _CUT.split(text) if text[:1] == " " or _GAP.search(text) else text.split(" ")
