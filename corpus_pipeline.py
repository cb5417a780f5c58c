"""From raw documents to packed training sequences, stage by stage.

Toxic and low-quality documents go, one document of each group of near
duplicates stays, personal data is taken out of the texts, and what is left is
tokenised and packed.  Each stage reads what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.llm.packing import pack_documents
from gridpulse.llm.privacy import sanitise
from gridpulse.llm.quality import learn_quality, with_quality
from gridpulse.llm.shared import read, saved, tokenizer_file
from gridpulse.llm.simhash import first_of_duplicates
from gridpulse.llm.toxicity import learn_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a field learned from the labels finds toxic."""
    model = learn_toxicity(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return without_toxic(docs, model)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a machine learned from the labels finds bad."""
    machine = learn_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return with_quality(docs, machine)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return first_of_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and terms that reveal it, in the texts."""
    return sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of at most 4096: `doc_id, piece, start, length, ids, sequence_id, offset`."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1).select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
