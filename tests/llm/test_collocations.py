"""Phrases against a plain count of every phrase, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gridpulse.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int, own int"


def plain_collocations(rows, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in frequent.items():
            if any(b >= a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in frequent.items() if len(q) > len(p)):
                continue
            score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("min_count, top", [(3, 50), (20, 5)])
def test_phrases_equal_a_plain_count(spark, min_count, top):
    rng = random.Random(3)
    words = ["the", "The", "a", "New", "york", "city", "of", "é", "\x01x", "日本", "x.", "y,", "z\n", "\tq", " ", "end!"]
    rows = [(" ".join(rng.choices(words, range(16, 0, -1), k=rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(300)]
    shared = " ".join(rng.choices(words, k=200))
    rows += [(shared + f" own{i}", "en") for i in range(40)] + [(None, "en"), ("", "fr"), ("...", None), ("word " * 3000, "en")]
    docs = spark.createDataFrame([(i % 7, t, lang, "x", 1, 2) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    found = collocations.collocations(docs, min_count, top).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, min_count, top)


def test_no_rows_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_score_is_exact_beyond_64_bits(spark):
    a, n, left, right = 10**12 + 1, 10**15 + 7, 10**12 + 3, 10**13 + 9
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long").select(
        collocations._score(*map(collocations.F.col, "anlr"))).first()
    assert row[0] == 1000 * a * n // (left * right)


def test_shared_passages_are_parsed_once(spark):
    rng = random.Random(5)
    passage = " ".join(f"w{rng.randrange(5000)}" for _ in range(2000))
    rows = [(i, f"{' '.join(f'o{rng.randrange(10**6)}' for _ in range(i))} {passage}", "en", "", 1, 1) for i in range(1, 21)]
    dictionary = collocations.parse(spark.createDataFrame(rows, SCHEMA))
    assert dictionary.agg({"parsed": "sum"}).first()[0] > 10 * dictionary.count()
