"""Token counts and alignments against the tokenizer libraries, on texts made up here."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridpulse.llm import alignment, token_counts
from gridpulse.llm.shared import tokenizer_file

SCHEMA = "doc_id long, text string, row string, pairs string, n_tokens string, word int"
PARTS = ["ab", "The", "thonher", " ", "  ", "\n", ".", "'s", "é", "É", "1", "_", "²", "\t", "!!", "日本", "🙂", "<|endoftext|>", "</s>", "\x00"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = ["".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(400)]
    return [None, "", " ", "▁", "one ▁ two", "same text", "same text", "long " * 20_000, "x" * 5_000, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 3 else i // 2, t, "r", "p", "n", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_counts_equal_the_library(docs, texts, vocabulary):
    found = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    want = Counter((None if i == 3 else i // 2, len((t or "").encode()), len(vocabulary.encode(t or "", add_special_tokens=False).ids))
                   for i, t in enumerate(texts))
    assert Counter(map(tuple, found.collect())) == want


def test_table_holds_one_frequent_word_a_slot(docs, vocabulary):
    table = token_counts.frequent_lengths(docs, tokenizer_file("byte_bpe_50k.json"), slots=4)
    assert 0 < len(table) <= 4 and "long" in table
    assert all(n == len(vocabulary.encode(" " + w, add_special_tokens=False).ids) for w, n in table.items())


def test_full_memory_starts_afresh(monkeypatch, texts, vocabulary):
    monkeypatch.setattr(token_counts, "REMEMBERED", 5)
    counter = token_counts.TokenCounter(tokenizer_file("byte_bpe_50k.json"), {"ab": len(vocabulary.encode(" ab").ids)})
    for text in texts[1:80]:
        assert counter.counts([text]) == [len(vocabulary.encode(text, add_special_tokens=False).ids)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_with_marks_count_as_in_the_library(texts, name):
    from tokenizers import Tokenizer

    library, counter = Tokenizer.from_file(tokenizer_file(name)), token_counts.TokenCounter(tokenizer_file(name))
    joined = ["a " + w + m + w + n for w in ("word", "Über", "naïve", "don", "ÿ×÷", "s") for m in ("\n", ".\n", "'", ",-", "_", "\n\n", "\r\n")
              for n in ("", ".", "\n", "'s", " ", "\n x")]
    for text in [*joined, " ".join(joined), *filter(None, texts)]:
        assert counter.counts([text]) == [len(library.encode(text, add_special_tokens=False).ids)], text[:100]


def test_plain_words_are_merged_once_whatever_marks_follow(monkeypatch):
    counter, whole = token_counts.TokenCounter(tokenizer_file("byte_bpe_50k.json")), []
    merge, merged = counter._merge, []
    monkeypatch.setattr(counter, "_merge", lambda piece: merged.append(piece) or merge(piece))
    monkeypatch.setattr(counter, "encoded", lambda texts: whole.extend(texts) or [1] * len(texts))
    counter.counts(["The thonher, thonher. thonher.\nthonher"])
    assert whole == ["The"] and merged.count("Ġthonher") == 1


def plain_alignment(texts):
    """Groups and links as stated, text by text: the tokens' byte ranges from the libraries' own outputs."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    own = alignment.aligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    rows, links = [], []
    for text in texts:
        full = (" " + text).encode() if text else b""
        sides = []
        for ids, spelled in ((tokenizer.encode(" " + text).ids, own._a), (pieces.encode(text), own._b)) if text else ():
            ends, at = [], 0
            for i in ids:
                at += len(spelled[i])
                ends.append((at, i))
            sides.append(ends if b"".join(spelled[i] for i in ids) == full else [])
        a, b = sides if sides and all(sides) else ([], [])
        cuts = [0, *sorted({e for e, _ in a} & {e for e, _ in b})]
        groups = [([i for e, i in a if lo < e <= hi], [i for e, i in b if lo < e <= hi]) for lo, hi in zip(cuts, cuts[1:])]
        links.append([(x[-1], y[-1]) for x, y in groups])
        digest = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((len(a), len(b), len(groups), len(groups), sha256(digest.encode()).hexdigest() if a else ""))
    counts = Counter(link for own_links in links for link in own_links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(*row[:4], sum(counts[x] == best[x[1]] for x in own_links), sum(counts[x] for x in own_links), row[4])
            for row, own_links in zip(rows, links)]


def test_alignment_equals_byte_ranges(docs, texts):
    short = [t for t in texts if not t or len(t) < 3_000]  # the plain form takes the square of a text's length
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_documents(docs.where((F.length("text") < 3_000) | F.col("text").isNull()), *paths)
    found = alignment.link_scores(aligned, alignment.aligner(*paths).same)
    ids = [None if i == 3 else i // 2 for i, t in enumerate(texts) if not t or len(t) < 3_000]
    assert Counter(map(tuple, found.collect())) == Counter((i, *row) for i, row in zip(ids, plain_alignment(short), strict=True))


def test_long_texts_and_no_rows_align(spark, docs):
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    long = alignment.align_documents(docs.where(F.length("text") >= 3_000), *paths)
    assert long.where("n_a > 0 and n_b > 0").count() == 2
    none = spark.createDataFrame([], SCHEMA)
    assert alignment.link_scores(alignment.align_documents(none, *paths), alignment.aligner(*paths).same).count() == 0
    assert token_counts.count_tokens(none, paths[0]).count() == 0
