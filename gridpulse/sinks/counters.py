"""Durable counter tables built from per-batch deltas.

The service keeps running totals (clicks per day and course, outages per year
and household, ...).  A streaming job adds to them once per micro-batch, as a
committed batch (see `gridpulse.sinks.commits`): a half-written batch
contributes nothing, and a batch written twice counts once.

A batch writes the deltas of all its tables in one job, partitioned by
`counter`, however many tables it feeds.  All tables share one dataset; a table
is its `counter` partition, and each row carries the columns of every table of
the store (null where they do not apply), so a reader of one table prunes the
other partitions and columns.  Totals are a `groupBy(keys).sum(delta)` over the
committed deltas, planned as a partial and a final aggregate; `all_totals`
reads every table in one scan and one shuffle.  Compaction replaces the deltas
of batches up to some id with one snapshot; it never touches later batches and
can run while the stream writes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.sinks.commits import COMPACTION, CommittedBatches, new_attempt


@dataclass(frozen=True)
class CounterSpec:
    """A counter table: its key columns (with types) and one BIGINT measure."""

    name: str
    keys: tuple[tuple[str, T.DataType], ...]
    measure: str

    @property
    def key_names(self) -> list[str]:
        return [k for k, _ in self.keys]

    @property
    def delta_schema(self) -> T.StructType:
        fields = [T.StructField(k, t) for k, t in self.keys]
        fields.append(T.StructField(self.measure, T.LongType()))
        return T.StructType(fields)


def _shared_columns(specs: Sequence[CounterSpec]) -> dict[str, T.DataType]:
    """Every key and measure column of the store, in first-seen order; one type per name."""
    columns: dict[str, T.DataType] = {}
    for spec in specs:
        for f in spec.delta_schema.fields:
            if columns.setdefault(f.name, f.dataType) != f.dataType:
                raise ValueError(f"column {f.name} has two types: {columns[f.name]} and {f.dataType}")
    return columns


class CounterStore(CommittedBatches):
    """Counter tables, their commit log and the feeding stream's checkpoint under one root."""

    def __init__(self, spark: SparkSession, root: str, specs: Sequence[CounterSpec]):
        super().__init__(spark, root)
        self.specs = {s.name: s for s in specs}
        self.columns = _shared_columns(list(self.specs.values()))
        self.measures = list(dict.fromkeys(s.measure for s in self.specs.values()))
        self.keys = [c for c in self.columns if c not in self.measures]
        both = {k for s in self.specs.values() for k in s.key_names} & set(self.measures)
        if both:
            raise ValueError(f"columns used as key and as measure: {sorted(both)}")

    # -- layout -------------------------------------------------------------------
    @property
    def stored_schema(self) -> T.StructType:
        fields = [T.StructField(c, t) for c, t in self.columns.items()]
        fields += [
            T.StructField("batch_id", T.LongType()),
            T.StructField("attempt", T.StringType()),
            T.StructField("counter", T.StringType()),
        ]
        return T.StructType(fields)

    def create(self) -> CounterStore:
        """Creates the empty commit log and delta dataset; safe to call again."""
        super().create()
        # A partitioned write of no rows makes the folder and no data files.
        empty = self.spark.range(0).select(
            *[F.lit(None).cast(t).alias(c) for c, t in self.columns.items()], F.lit("").alias("counter")
        )
        empty.write.mode("append").partitionBy("counter").parquet(self.delta_root)
        return self

    # -- writing ------------------------------------------------------------------
    def _aligned(self, frame: DataFrame) -> list:
        """The store's columns in order; null where a column is not part of the row's table."""
        present = set(frame.columns)
        out = []
        for c, t in self.columns.items():
            owners = [n for n, spec in self.specs.items() if c in spec.delta_schema.fieldNames()]
            value = F.when(F.col("counter").isin(owners), F.col(c)) if c in present else F.lit(None)
            out.append(value.cast(t).alias(c))
        return out

    def write_deltas(self, frame: DataFrame, batch_id: int, attempt: str) -> None:
        """Writes one batch's deltas of several tables in one job.

        `frame` has a `counter` column naming the table of each row, plus the
        key and measure columns of those tables; rows of other tables are
        left out.
        """
        frame = frame.where(F.col("counter").isin(list(self.specs)))
        frame.select(*self._aligned(frame), F.col("counter")).write.mode("errorifexists").partitionBy(
            "counter"
        ).parquet(self.batch_path(batch_id, attempt))

    def write_delta(self, name: str, deltas: DataFrame, batch_id: int, attempt: str) -> None:
        """Writes one table's deltas of a batch."""
        spec = self.specs[name]
        cols = spec.key_names + [spec.measure]
        deltas.select(*cols).write.mode("errorifexists").parquet(
            f"{self.batch_path(batch_id, attempt)}/counter={name}"
        )

    # -- reading ------------------------------------------------------------------
    def _committed(self, names: Sequence[str], through: int | None = None) -> DataFrame:
        return self.read_committed(self.stored_schema, through).where(F.col("counter").isin(list(names)))

    def deltas(self, name: str, through: int | None = None) -> DataFrame:
        """Committed deltas of one table, with their batch_id."""
        spec = self.specs[name]
        return self._committed([name], through).select("batch_id", *spec.key_names, spec.measure)

    def totals(self, name: str) -> DataFrame:
        """Current totals: one row per key with the summed measure."""
        spec = self.specs[name]
        return (
            self.deltas(name)
            .groupBy(*spec.key_names)
            .agg(F.sum(spec.measure).cast("bigint").alias(spec.measure))
        )

    def _summed(self, names: Sequence[str], through: int | None = None) -> DataFrame:
        """counter, every key and measure column: one row per table and key.

        One scan and one aggregate for all tables.  Each table's rows have
        null in other tables' keys, so grouping on all keys groups each table
        on its own keys; a measure a table lacks sums to null.
        """
        return (
            self._committed(names, through)
            .groupBy("counter", *self.keys)
            .agg(*[F.sum(m).cast("bigint").alias(m) for m in self.measures])
        )

    def all_totals(self) -> DataFrame:
        """Totals of every table in one frame: counter, keys and measures of all tables."""
        return self._summed(list(self.specs)).select("counter", *self.columns)

    # -- compaction ---------------------------------------------------------------
    def compact(self, through: int) -> int | None:
        """Folds committed deltas up to `through` into one snapshot of every table.

        Batches still missing below `through` stop the compaction just before
        them.  Returns the id compacted through, or None when nothing new
        could be compacted.  Totals are unchanged.  All tables are folded by
        one aggregate and written by one job.
        """
        upto = self.contiguous_through(through)
        if upto is None:
            return None
        attempt = new_attempt("c")
        self.write_deltas(self._summed(list(self.specs), through=upto), upto, attempt)
        self.commit(upto, attempt, COMPACTION)
        return upto
