"""Helpers that several operators share: table access, saved intermediate results, tokenizer paths."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridpulse.llm.tokenizing import part_encoder
from gridpulse.session import work_dir
from gridpulse.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def saved(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Writes a result once under the shared checkpoint folder and returns it as read back.

    Later steps start from the files: nothing is computed twice, and a lost
    executor costs no more than the tasks that were running on it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started inside send at most `rows` rows at once to Python workers; then the session's own setting is back."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= rows:  # zero and less mean no limit
        spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that a worker never turns a large batch of texts into objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def kept_rows(docs: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows that `keep` marks, batch by batch, with all their columns and types; nothing is shuffled."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_encoder.cache_clear()  # a worker that tokenised before still holds hundreds of thousands of words
        for batch in row_slices(batches, 128):
            yield batch.filter(pa.array(keep(batch)))
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(rows, docs.schema)


def char_slices(texts: pd.Series, size: int = 2_000_000) -> Iterator[slice]:
    """Neighbouring texts of about `size` characters together, so that memory doesn't grow with their lengths."""
    start = held = 0
    for at, text in enumerate(texts.array):
        held += len(text)
        if held >= size:
            yield slice(start, at + 1)
            start, held = at + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
