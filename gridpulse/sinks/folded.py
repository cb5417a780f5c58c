"""Durable tables whose rows can be condensed at any time without changing what they say.

A counter is a sum, but other running results merge as well: sketches of
distinct values or of quantiles, or spans of time that grow together.  Each
batch adds its own rows; readers `fold` what all batches wrote into one, and
compaction stores the folded rows instead.  A fold must give the
same for any order and grouping of its input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridpulse.sinks.commits import COMPACTION, CommittedBatches, new_attempt


class FoldedTable(CommittedBatches):
    """A table of committed batches (see `gridpulse.sinks.commits`) that a fold condenses."""

    def __init__(self, spark: SparkSession, root: str, schema: str, fold: Callable[[DataFrame], DataFrame]):
        super().__init__(spark, root)
        self.schema = T.StructType.fromDDL(schema)
        self.fold = fold

    def write(self, rows: DataFrame, batch_id: int, attempt: str) -> None:
        """Writes a batch's rows; readers see them once the attempt is committed."""
        rows.select(*self.schema.names).write.mode("errorifexists").parquet(self.batch_path(batch_id, attempt))

    def current(self, through: int | None = None) -> DataFrame:
        """What all committed batches say together."""
        return self.fold(self.read_committed(self.schema, through))

    def compact(self, through: int) -> int | None:
        """Folds committed batches up to `through`, or to the first missing one, into one snapshot; None if nothing is new."""
        upto = self.contiguous_through(through)
        if upto is None:
            return None
        attempt = new_attempt("c")
        self.write(self.current(upto), upto, attempt)
        self.commit(upto, attempt, COMPACTION)
        return upto
