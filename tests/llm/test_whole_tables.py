"""Each corpus job over whole tables: its columns, its rows, and what must hold between them."""

from __future__ import annotations

from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridpulse.llm import (
    alignment, collocations, neighbours, packing, privacy, quality, sentencepieces, sharding, simhash, token_counts, token_files,
    topk, toxicity,
)

PER_DOCUMENT = {
    toxicity.document_toxicity: "doc_id long, held_out boolean, score double, predicted int",
    sharding.document_shards: "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
    sentencepieces.piece_round_trip: "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    privacy.document_privacy: "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string",
    simhash.document_duplicates: "doc_id long, fingerprint string, component_id long",
    token_files.token_stream: "doc_id long, start long, n_tokens long, ids_crc32 long",
    quality.document_quality: "doc_id long, held_out boolean, score double, predicted int",
    alignment.token_alignment: "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    token_counts.document_token_counts: "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
}


def types(schema) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema}


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_every_document_has_one_row(spark, request, job, tables):
    base = request.getfixturevalue(tables)
    found = job(spark, base)
    wanted = dict(c.split(" ") for c in PER_DOCUMENT[job].split(", "))
    assert {n: t.replace("bigint", "long") for n, t in types(found.schema).items() if n in wanted} == wanted
    ids = [r[0] for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id").collect()]
    assert sorted(r[0] for r in found.select("doc_id").collect()) == sorted(ids)


@pytest.mark.parametrize("job, folds, fold, threshold", [(toxicity.document_toxicity, 4, 2, 0.3), (quality.document_quality, 3, 1, 0.5)])
def test_scores_say_what_is_held_out(spark, sf_small, job, folds, fold, threshold):
    for row in job(spark, sf_small).collect():
        assert row.held_out == (crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= threshold)


def test_quality_scores_do_not_depend_on_partitions(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "labels"))
    repeated = docs.unionByName(docs.withColumn("text", F.upper("text")))
    one, seven = (quality.learn_quality(repeated.repartition(n), labels.repartition(n)) for n in (1, 7))
    assert one.bias == seven.bias and (one.weights == seven.weights).all() and (one.factors == seven.factors).all()


def test_margin_is_a_sum_over_pairs():
    rng = np.random.default_rng(2)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=7), rng.normal(size=(7, 3)))
    for x in rng.normal(size=(5, 7)):
        pairs = sum(machine.factors[i] @ machine.factors[j] * x[i] * x[j] for i, j in combinations(range(7), 2))
        assert np.isclose(machine.margins(x[None])[0], 0.3 + machine.weights @ x + pairs)


def test_packed_documents_fill_sequences_without_gaps(spark, sf_small):
    sequences, documents = {}, {}
    for r in packing.packed_documents(spark, sf_small).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    for pieces in documents.values():
        assert [(p, s) for p, s, _ in sorted(pieces)] == [(i, 4096 * i) for i in range(len(pieces))]
    assert len(documents) == spark.read.parquet(f"{sf_small}/documents.parquet").count()


def test_priced_configurations_share_in_the_plan(monkeypatch):
    lengths = np.minimum(4096, np.random.default_rng(3).lognormal(6, 1, 20_000).astype(int) + 1)
    seen, rounded = [], packing._rounded
    monkeypatch.setattr(packing, "_rounded", lambda f, d: seen.append(len(f)) or rounded(f, d))
    plan = packing.plan_sequences(np.bincount(lengths, minlength=4097), 4096)
    assert max(seen) > 48  # configurations found by pricing were rounded
    assert sum(n for _, n in plan) <= np.ceil(lengths.sum() / 4096 * 1.001)


@pytest.mark.parametrize("search, factor, per_query", [(neighbours.embedding_neighbours, 100, 10), (topk.embedding_products, 50, 5)])
def test_searches_rank_other_vectors(spark, sf_small, search, factor, per_query):
    vectors = {r.vec_id: np.array(r[1], float) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()}
    found = {}
    for r in search(spark, sf_small).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert found.keys() == {i for i in vectors if i % factor == 0}
    for query, own in found.items():
        if search is topk.embedding_products:
            whole = {i: np.floor(256 * v) for i, v in vectors.items()}
            best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:per_query]
            assert sorted(own) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
        else:
            assert [n for n, _, _ in sorted(own)] == list(range(1, 1 + min(per_query, len(vectors) - 1)))
            assert all(np.isclose(s, np.linalg.norm(vectors[query] - vectors[i])) for _, i, s in own)


def test_columns_with_helper_names_survive(spark):
    rows = [(1, "mail joe@example.org", "a", 7, [1.5], 20), (2, None, "b", 8, None, None)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string, _spans int, doc array<double>, n_chars int")
    for job in (privacy.sanitise, simhash.first_of_duplicates):
        out = job(docs)
        assert types(out.schema) == types(docs.schema)
        assert sorted((r.doc_id, r._row, r._spans, r.doc) for r in out.collect()) == [(r[0], r[2], r[3], r[4]) for r in rows]
    assert privacy.sanitise(docs).where("doc_id = 1").first().text == "mail [email]"


def test_pipeline_takes_out_words_far_from_personal_data(spark, sf_small):
    # Made up: a name that always comes with one address, but never beside it.
    far = "about common words today " * 20
    rows = [(i, f"about common words today {i}") for i in range(500)] + [(1000 + i, f"Quixotic {far} joe@x.org") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in dict(corpus_pipeline.STAGES)["personal_data"](spark, docs, sf_small).collect()}
    assert clean == {i: t if i < 1000 else f"[term] {far} [email]" for i, t in rows}


def test_phrases_and_pipeline_cover_the_tables(spark, sf_small):
    assert types(collocations.document_collocations(spark, sf_small).schema) == {
        "lang": "string", "rank": "bigint", "phrase": "string", "a": "bigint", "l": "bigint", "r": "bigint", "n": "bigint", "score": "bigint"}
    docs = corpus_pipeline.read(spark, sf_small, "documents")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, kept, sf_small), f"test-{name}")
        assert after.columns == docs.columns
        assert {r[0] for r in after.select("doc_id").collect()} <= {r[0] for r in kept.select("doc_id").collect()}
        kept = after
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf_small)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in kept.select("doc_id").collect()}
    assert 0.3 * docs.count() < kept.count() < docs.count()
