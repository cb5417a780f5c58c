"""Corpus operators against brute force, library results and round trips, on rows made up here."""

from __future__ import annotations

import itertools
import os
import random
import re
from array import array
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridpulse.llm import (
    neighbours, packing, privacy, quality, sentencepieces, sharding, simhash, token_files, topk, toxicity,
)
from gridpulse.llm.shared import kept_rows, tokenizer_file
from gridpulse.llm.tokenizing import PartEncoder, part_encoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, score string, spans string"
#: Made-up texts: null, empty, white space, odd characters, a long one, ties and repeats.
TEXTS = [None, "", " ", "one", "one two", "a  b \n c", "é 🙂 日本 don't", "x <|endoftext|> y", "same text here now", "same text here now",
         "word " * 9000, "mail joe@example.org or +1 (234) 567-8901", "Mixed CASE\tand\r\nlines"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "s", None if t is None else len(t), i, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_library_ids(name):
    from tokenizers import Tokenizer

    path = tokenizer_file(name)
    own, library = PartEncoder(path), Tokenizer.from_file(path)
    rng = random.Random(1)
    made = ["".join(rng.choice(["ab", "The", " ", "  ", "\n", ".", "'s", "é", "É", "1", "_", "²", "ß", "\t", "!!"]) for _ in range(12))
            for _ in range(3000)]
    for text in [t or "" for t in TEXTS] + made + made[:50]:
        assert own.encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes(), text


def test_packed_words_hold_any_ids():
    rng = np.random.default_rng(1)
    for n, high in itertools.product((0, 1, 511, 512, 513, 4000), (2, 300, 60000, 2**31, 2**59, 2**63)):
        ids = rng.integers(0, high, n).astype(np.uint64)
        ids[n // 2:n // 2 + 70] = 0
        assert (token_files.unpack(*token_files.pack(ids), n) == ids).all()


def test_token_files_return_every_document_in_order(spark, docs, empty):
    encode = PartEncoder(tokenizer_file("byte_bpe_50k.json")).encode
    path = tokenizer_file("byte_bpe_50k.json")
    rows = token_files.read_token_files(token_files.write_token_files(
        docs, lambda: token_files.part_encoder(path).encode, 2)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = encode(text or "") + b"\x02\0\0\0"
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids) // 4, ids)
        start += row.n_tokens
    segments = token_files.write_token_files(empty, lambda: token_files.part_encoder(path).encode, 2)
    assert token_files.read_token_files(segments).count() == 0


def test_reading_token_files_moves_no_coded_ids(spark):
    segments = spark.createDataFrame([], token_files.SEGMENT_SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        plan = token_files.read_token_files(segments)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_token_files_keep_null_and_repeated_ids_in_order(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    made = [(2, "b"), (None, "z"), (2, "a a"), (1, None), (None, None), (2, "a a")]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(3)
    segments = token_files.write_token_files(docs, lambda: token_files.part_encoder(path).encode, 2)
    found = sorted(token_files.read_token_files(segments).collect(), key=lambda row: row.start)
    assert [(row.doc_id, row.start, row.n_tokens) for row in found] == [
        (None, 0, 1), (None, 1, 2), (1, 3, 1), (2, 4, 3), (2, 7, 3), (2, 10, 2)]


@pytest.mark.parametrize("seed, capacity", [(1, 64), (2, 100), (3, 4096)])
def test_sequence_plan_covers_each_length_exactly(seed, capacity):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(capacity, rng.lognormal(np.log(capacity / 6), 1, 4000).astype(int) + 1)
    demand = np.bincount(lengths, minlength=capacity + 1)
    used, n = np.zeros(capacity + 1, int), 0
    for taken, times in packing.plan_sequences(demand, capacity):
        assert sum(a * b for a, b in taken.items()) <= capacity
        n += times
        for length, copies in taken.items():
            used[length] += copies * times
    assert (used == demand).all()
    assert n <= 1.02 * lengths.sum() / capacity + 1


@pytest.mark.parametrize("capacity, demand, fewest", [
    (4096, {2500: 10000, 1024: 10000}, 10000),  # no two long pieces fit together
    (4096, {2000: 10000, 1300: 10000, 700: 10000}, 10000),  # one of each fills 4000
    (100, {51: 6000, 27: 6000, 26: 6000, 23: 12000}, 9000),  # full sequences only: 51 26 23, and 27 27 23 23
])
def test_few_lengths_take_the_fewest_sequences(capacity, demand, fewest):
    counts = np.zeros(capacity + 1, int)
    counts[list(demand)] = list(demand.values())
    assert sum(times for _, times in packing.plan_sequences(counts, capacity)) == fewest


def test_packed_sequences_have_no_gaps(spark, docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, 1, 512).collect()
    whole = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(whole.get(row.doc_id, b"")) // 4
        whole[row.doc_id] = whole.get(row.doc_id, b"") + bytes(row.ids)
    encode = PartEncoder(path).encode
    assert whole == {i: encode(t or "") + b"\x01\0\0\0" for i, t in enumerate(TEXTS)}
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for row in own:
            assert row.offset == end
            end += row.length
        assert end <= 512
    assert packing.pack_documents(empty, path, 1).count() == 0


def test_packing_hands_few_texts_to_a_worker_at_once(spark, monkeypatch):
    def slices(batches):
        for batch in batches:
            assert batch.num_rows <= 500
            yield batch

    monkeypatch.setattr(packing, "row_slices", slices)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(1200).coalesce(1).selectExpr("id AS doc_id", "'one two' AS text")
    assert packing.pack_documents(texts, tokenizer_file("word_bpe_49k.json"), 1).count() == 1200
    assert spark.conf.get(setting) == before


def test_pieces_are_those_of_the_library(spark, docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    model, library = sentencepieces.PieceModel(path), SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    made = ["".join(rng.choice("abeinorst  .,-=1é\n▁🙂") for _ in range(rng.randint(1, 40))) for _ in range(5000)]
    texts = sentencepieces.piece_texts(path)
    for text in [t or "" for t in TEXTS] + made:
        ids = library.encode(text, add_eos=True)
        assert np.frombuffer(model.encode(text), np.int32).tolist() == ids[:-1], text
        assert sentencepieces.decode_ids(np.array(ids), texts) == library.decode(ids)
    rows = sentencepieces.decode_pieces(sentencepieces.encode_pieces(docs, path), path).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert sentencepieces.encode_pieces(empty, path).count() == 0


def test_shards_are_near_equal_and_split_only_large_groups(spark, docs, empty):
    made = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy " * 20).otherwise(F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    for task_bytes in (1 << 30, 9000):
        rows = sharding.shard_documents(made, 7, task_bytes).toPandas()
        sizes = rows.groupby("shard")["size"].sum()
        assert len(rows) == 4000 and len(sizes) == 7 and sizes.max() - sizes.min() <= 3 * rows["size"].max()
        assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
        assert (rows[rows.doc_id % 3 > 0].groupby("text")["shard"].nunique() == 1).all()
    assert sharding.shard_documents(docs, 24).count() == len(TEXTS)
    assert sharding.shard_documents(docs.union(docs), 24).count() == 2 * len(TEXTS)
    assert sharding.shard_documents(empty, 24).count() == 0


def test_fingerprint_components_are_those_of_all_pairs(spark, docs, empty):
    rng = np.random.default_rng(3)
    points = set(rng.integers(0, 2**63, 20).tolist())
    for base in list(points):
        for _ in range(20):
            base ^= sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 6), replace=False))
            points.add(base)
    points = sorted(points)
    group = {p: p for p in points}
    for a, b in itertools.combinations(points, 2):
        if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {p: new if g == old else g for p, g in group.items()}
    rows = simhash.components(simhash.near_links(spark.createDataFrame([(p,) for p in points], "fp long"))).collect()
    found = {r.node: r.root for r in rows}
    assert {p: found.get(p, p) for p in points} == group
    ids = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert ids[9] == 8 and ids[0] == ids[1] == ids[2] == 0 and len(ids) == len(TEXTS)
    kept = simhash.first_of_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (1, 2, 9)").count() == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_variants_are_dealt_out_and_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(simhash, "VARIED_AT_ONCE", 10)
    points = spark.createDataFrame([(p,) for i in range(30) for p in (i << 32, (i << 32) + 1)], "fp long").coalesce(1)
    links = simhash.near_links(points)
    plan = links._jdf.queryExecution().toString()
    assert "Join" not in plan and "RepartitionByExpression [fp" in plan and "], 7" in plan
    assert {(r.a, r.b) for r in links.collect()} >= {((i << 32) + 1, i << 32) for i in range(30)}


def test_documents_are_judged_few_at_a_time(spark):
    def keep(batch):
        assert batch.num_rows <= 512
        return np.array(batch.column("id")) % 2 == 0

    assert sorted(r.id for r in kept_rows(spark.range(3000).coalesce(1), keep).collect()) == list(range(0, 3000, 2))


def test_judging_documents_frees_what_tokenising_left():
    def keep(batch):
        assert batch.num_rows <= 128 and not part_encoder.cache_info().currsize
        return np.ones(batch.num_rows, bool)

    part_encoder(tokenizer_file("word_bpe_49k.json"))
    judge = kept_rows(SimpleNamespace(schema=None, mapInArrow=lambda rows, schema: rows), keep)
    assert sum(b.num_rows for b in judge(iter([pa.RecordBatch.from_pydict({"id": range(300)})]))) == 300


def test_different_texts_stay_though_they_share_an_id(spark):
    # Made up: two different texts under one id, and copies without an id.
    rows = [(1, "the quick brown fox jumps over the lazy dog today"), (1, "nine large ships sailed north before winter came back"),
            (None, "a letter about bread and butter on the kitchen table"), (None, "a letter about bread and butter on the kitchen table")]
    kept = simhash.first_of_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted({text for _, text in rows})


def _plain_spans(text: str) -> str:
    """Personal data by plain patterns, for texts short enough for them."""
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "ip" and max(map(int, m.group().split("."))) > 255 or kind == "phone" and not 10 <= len(digits) <= 15
                    or kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits))):
                continue
            found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(found))


def test_personal_data_is_found_as_by_plain_patterns(spark, empty):
    # Made-up addresses and test card numbers, joined at random.
    parts = ["a@b.c", "_", "x.y@z-q.com", ".", "..", "@", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111",
             "+1 (234) 567-8901", " ", "-", "7", "é", "🙂", "\n", "%", "+", "0", "001.2.3.4", "5500005555555559"]
    rng = random.Random(5)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    rows = privacy.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = rows.select("doc_id", privacy._joined(F.col("spans"))).collect()
    assert {i: s for i, s in found} == {i: _plain_spans(t) for i, t in enumerate(texts)}
    assert privacy.find_private(empty).count() == 0


def test_sanitised_texts_lose_only_revealing_terms(spark, docs):
    # Made up: one word stands near one address wherever it occurs.
    rows = [(i, f"{'abcde'[i % 5] * 6} {i} Quixotic wrote from joe@x.org about {'vwxyz'[i % 5] * 6} today") for i in range(12)]
    rows += [(100 + i, f"about common words today {i}") for i in range(300)]
    texts = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("joe@x.org" in t or "Quixotic" in t for t in texts.values())
    assert all("today" in t for t in texts.values()) and texts[100] == rows[12][1]
    clean = privacy.sanitise(docs)
    assert clean.schema["text"] == docs.schema["text"] and clean.columns == docs.columns and clean.count() == len(TEXTS)
    assert clean.where("doc_id = 11").first().text == "mail [email] or [phone]"


def test_names_seen_with_an_address_once_are_taken_out_everywhere(spark):
    # Made up: two names, one short, that stand with an address once; one also stands in a text without it.
    rows = [(i, f"about common words today {i}") for i in range(2000)]
    far = "about common words today " * 20
    rows += [(3000, f"Li {far} li.q@x.org"), (3001, "about Quixotic words +1 (234) 567-8901"), (3002, "common words by QUIXOTIC")]
    texts = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[3000] == f"[term] {far} [email]" and texts[3001] == "about [term] words [phone]"
    assert texts[3002] == "common words by [term]" and all(texts[i] == t for i, t in rows[:2000])


def test_words_far_from_an_address_are_judged(spark):
    # Made up: one name is always far from the address it comes with, one word is far from a number in the only text that has it.
    far = "about common words today " * 20
    rows = [(i, f"about common words today {i}") for i in range(2000)]
    rows += [(3000 + i, f"Quixotic {far} joe@x.org") for i in range(3)] + [(3003, "common words by Quixotic")]
    rows += [(3004, f"+1 (234) 567-8901 {far} Dulcinea")]
    # As often without the value as with it, and never beside it: no sign of it.
    rows += [(3005, f"10.1.2.3 {far} windmill"), (3006, "about a windmill")]
    texts = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [texts[3000 + i] for i in range(3)] == [f"[term] {far} [email]"] * 3 and texts[3003] == "common words by [term]"
    assert texts[3004] == f"[phone] {far} [term]"
    assert texts[3005] == f"[ip] {far} windmill" and all(texts[i] == t for i, t in rows[:2000] + rows[-1:])


def test_tag_probabilities_are_those_of_all_tag_sequences():
    rng = np.random.default_rng(1)
    odds, transition = rng.normal(size=9), rng.normal(size=(2, 2))
    first = np.isin(np.arange(9), (0, 3, 7))
    weights = {tags: np.exp(sum(odds[i] * tags[i] + (0 if first[i] else transition[tags[i - 1], tags[i]]) for i in range(9)))
               for tags in itertools.product((0, 1), repeat=9)}
    wanted = [sum(w for tags, w in weights.items() if tags[i]) / sum(weights.values()) for i in range(9)]
    assert np.allclose(toxicity.marginals(odds, first, transition)[0], wanted)


def test_rare_insults_are_learned():
    # Made up: of 1000 toxic passages, 9 hold only a rare invented insult, the others a frequent one.
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    passages = [([*rng.choices(words, k=8)], 0) for _ in range(2000)]
    passages += [([words[i % 300], "snurfel" if i < 9 else "grobnik", *rng.choices(words, k=6)], 1) for i in range(1000)]
    model = toxicity.learn_field(passages)
    tagged = model.tag([f"{words[40]} {insult} {words[50]}" for insult in ("snurfel", "grobnik", words[60])])
    assert [toxicity.toxic_score(t) >= toxicity.THRESHOLD for t in tagged] == [True, True, False]


def test_classifiers_find_unseen_bad_documents(spark, docs, empty):
    # Made up: toxic documents hold one of two invented insults, bad ones end their words in marks.
    rng = random.Random(7)
    words = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        text = [rng.choice(words) for _ in range(60)]
        toxic, good = int(i % 5 == 0), int(i % 4 != 0)
        if toxic:
            text[rng.randrange(60)] = rng.choice(["grobnik", "Snurfel"]) + rng.choice(["", "s", "ia"])
        rows.append((i, " ".join(w if good else w + rng.choice(["!!!", "***"]) for w in text)))
        labels.append((i, good, toxic))
    made, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = toxicity.learn_toxicity(made, labels.where("doc_id < 400"))
    tagged = toxicity.tag_toxicity(made, model).where("doc_id >= 400").collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == (r.doc_id % 5 == 0) for r in tagged]) > 0.97
    span = next(r for r in tagged if r.spans)
    assert rows[span.doc_id][1][span.spans[0].start:span.spans[0].end].lower()[:7] in ("grobnik", "snurfel")
    machine = quality.learn_quality(made, labels.where("doc_id < 400"))
    scored = quality.score_quality(made, machine).where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in scored]) > 0.97
    for kept in (toxicity.without_toxic(docs, model), quality.with_quality(docs, machine)):
        assert kept.schema == docs.schema
        kept.collect()
    assert toxicity.tag_toxicity(docs, model).count() == quality.score_quality(docs, machine).count() == len(TEXTS)
    assert toxicity.tag_toxicity(empty, toxicity.learn_toxicity(empty, labels)).count() == 0
    assert quality.score_quality(empty, quality.learn_quality(empty, labels)).count() == 0


def _vectors(spark, n):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(rng.normal(size=(n, 12)))]
    rows += [(n + i, rows[5][1]) for i in range(30)]  # copies of one vector
    odd = [(n + 100, None), (n + 101, [None] * 12), (n + 102, [float("nan")] * 12), (n + 103, []), (n + 104, [0.0] * 12)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


def test_near_vectors_are_mostly_the_nearest(spark):
    rows, frame = _vectors(spark, 3000)
    found = neighbours.nearest_vectors(frame.withColumn("score", F.lit("x")), "vec_id % 50 = 5", 10).collect()
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits, queries = 0, ids[ids % 50 == 5]
    for q in queries:
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and np.allclose([r.score for r in own], [d[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(ids[np.lexsort((ids, d))[:10]].tolist()))
    assert hits >= 0.9 * 10 * len(queries)
    assert neighbours.nearest_vectors(frame.limit(0), "vec_id > 0", 10).count() == 0


def _line_of_nodes(spark, n):
    """Nodes on a line, a graph that links each to the next ones only, and queries at every 40th."""
    nodes = spark.createDataFrame([(i, np.float32([i, 0]).tobytes()) for i in range(n)], "node long, vector binary")
    return nodes, nodes.where("node % 40 = 0").withColumnRenamed("node", "query")


def test_search_widens_until_it_finds_the_true_neighbours(spark):
    nodes, queries = _line_of_nodes(spark, 400)
    # Even and odd nodes are not linked, so that following links finds half of the neighbours.
    graph = nodes.select("node", F.explode(F.array(*[F.col("node") + i for i in (-2, 2)])).alias("other")).where(
        "other between 0 and 399").withColumn("distance", F.lit(4.0))
    found = neighbours.search(nodes, graph, queries, 11, kept=16, expanded=4)
    assert neighbours.recall(found, neighbours.true_reach(nodes, queries, 11)) >= neighbours.RECALL


def test_search_follows_links_to_the_end(spark):
    nodes, queries = _line_of_nodes(spark, 100)
    links = nodes.select("node", (F.col("node") + 1).alias("other")).where("other < 100")
    starts = queries.where("query = 80").select("query", F.lit(68).cast("long").alias("node"), F.lit(144.0).alias("distance"))
    found = neighbours.greedy_search(nodes, links, queries, starts, kept=8, expanded=4).collect()
    assert {r.node for r in found} >= set(range(77, 84))


def test_hubs_keep_their_own_neighbours(spark):
    # Node 0 has 24 neighbours of its own, and 500 others have it as theirs.
    own = [(0, i, float(i)) for i in range(1, 25)]
    graph = spark.createDataFrame(own + [(i, 0, float(i)) for i in range(100, 600)], "node long, other long, distance double")
    links = {r.other for r in neighbours.search_links(graph).where("node = 0").collect()}
    assert links == set(range(1, 25)) | set(range(100, 124))


def test_largest_products_are_exact(spark):
    rows, frame = _vectors(spark, 2000)
    whole = frame.where(topk.usable(F.col("embedding"))).select(
        "vec_id", F.expr("transform(embedding, x -> cast(floor(9 * x) as double))").alias("vector"))
    found = topk.largest_products(whole, whole.where("vec_id % 40 = 5"), 5).orderBy("query_id", "rank").collect()
    rows = [*rows, (2104, [0.0] * 12)]
    ids, x = np.array([i for i, _ in rows]), np.floor(9 * np.array([v for _, v in rows])).astype(int)
    wanted = []
    for i in np.flatnonzero(ids % 40 == 5):
        scores = x @ x[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        wanted += [(ids[i], k + 1, ids[j], scores[j]) for k, j in enumerate(order)]
    assert [tuple(r) for r in found] == wanted
    huge = spark.createDataFrame([(1, [2.0**60, 1.0]), (2, [1.0, 3.0]), (3, [2.0**60, 2.0])], "vec_id long, vector array<double>")
    assert [r.vec_id for r in topk.largest_products(huge, huge.where("vec_id = 2"), 5).orderBy("rank").collect()] == [3, 1]


@pytest.mark.parametrize("n, dims, falling", [(1, 3, 1.0), (4, 16, 1.0), (300, 40, 1.0), (300, 70, 0.8)])
def test_queries_searched_together_get_their_own_largest_products(n, dims, falling):
    rng = np.random.default_rng(n + dims)
    vectors = np.floor(rng.normal(size=(n, dims)) * 20 * falling ** np.arange(dims))
    vectors[n // 2:] = vectors[:n - n // 2]  # ties
    ids = rng.permutation(n) // 2  # most ids twice
    squares = np.cumsum((vectors.T ** 2)[::-1], axis=0)[::-1]
    rest = np.sqrt(np.vstack([squares[::topk.STEP], np.zeros((1, n))]))
    found = topk.best_products(ids, np.ascontiguousarray(vectors.T), ids[:9], vectors[:9], 5, rest)
    for own, query, (best, scores) in zip(ids[:9], vectors[:9], found, strict=True):
        wanted = sorted((-int(query @ v), int(i)) for i, v in zip(ids, vectors, strict=True) if i != own)[:5]
        assert [(-int(s), int(i)) for i, s in zip(best, scores, strict=True)] == wanted


def test_pipeline_keeps_the_document_columns(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = corpus_pipeline.saved(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns and 0.5 * n < docs.count() <= n
