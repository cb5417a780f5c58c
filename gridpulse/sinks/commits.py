"""Batches that count once, however often they are written.

Micro-batches run at least once: one that dies after writing can run again
with the same id.  So nothing is updated in place:

* each run of a batch writes a fresh folder `deltas/batch_id=<n>/attempt=<a>`,
* once it is complete, one commit row publishes the attempt,
* readers open only the latest committed attempt of each batch.

Compaction folds all batches up to some id into one snapshot, committed the
same way.  The commit log is partitioned by range of batch ids and by batch:
readers find the latest snapshot by its folder's name, list the ranges from
there on, and open only commits of later batches, so a read costs the same
after a year of micro-batches as after a day.

The stream's checkpoint lies under the same root: batch ids restart with a new
checkpoint, so the two must never be separated.  Nothing here deletes files;
superseded attempts and folded batches stay until a retention job removes them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
COMPACTION = "compaction"
#: Batches whose commits share a folder.
RANGE = 100
_COMMIT_SCHEMA = "attempt string, committed_at timestamp_ntz, batch_range string, batch_id long"
_COMPACTION_SCHEMA = "attempt string, committed_at timestamp_ntz, batch_id long"


def new_attempt(prefix: str = "a") -> str:
    return f"{prefix}{uuid.uuid4().hex}"


def _range_name(batch_id: int) -> str:
    return f"{batch_id // RANGE:012d}"


def _names_from(name: str) -> str:
    """A path pattern for all names of digits as long as this one and not below it."""
    above = [f"{name[:i]}[{int(digit) + 1}-9]*" for i, digit in enumerate(name) if digit != "9"]
    return "{" + ",".join([name, *above]) + "}"


class CommittedBatches:
    """Written batches, their commit log and the feeding stream's checkpoint under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- layout -------------------------------------------------------------------
    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    @property
    def compaction_log(self) -> str:
        return f"{self.root}/_compactions"

    @property
    def delta_root(self) -> str:
        return f"{self.root}/deltas"

    def batch_path(self, batch_id: int, attempt: str) -> str:
        return f"{self.delta_root}/batch_id={int(batch_id)}/attempt={attempt}"

    def create(self) -> CommittedBatches:
        """Creates the empty logs; safe to call again."""
        for log in (self.commit_log, self.compaction_log):  # a partitioned write of no rows makes the folder and no files
            self.spark.range(0).select("id", F.lit("").alias("part")).write.mode("append").partitionBy("part").parquet(log)
        return self

    # -- writing ------------------------------------------------------------------
    def commit(self, batch_id: int, attempt: str, kind: str = BATCH) -> None:
        """Publishes a written batch (or compaction) to readers.

        The row is built in the JVM (no Python rows to ship), one file per
        commit.  It is stamped in UTC, so no daylight-saving or session zone
        change reorders commits.
        """
        zone = self.spark.conf.get("spark.sql.session.timeZone")
        row = self.spark.range(1).select(
            F.lit(attempt).alias("attempt"),
            F.convert_timezone(F.lit(zone), F.lit("UTC"), F.localtimestamp()).alias("committed_at"),
            F.lit(_range_name(batch_id)).alias("batch_range"),
            F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
        )
        if kind == COMPACTION:
            row.drop("batch_range").write.mode("append").partitionBy("batch_id").parquet(self.compaction_log)
        else:
            row.write.mode("append").partitionBy("batch_range", "batch_id").parquet(self.commit_log)

    # -- reading ------------------------------------------------------------------
    def _compactions(self) -> DataFrame:
        return self.spark.read.schema(_COMPACTION_SCHEMA).parquet(self.compaction_log)

    def _batches_after(self, batch_id: int | None) -> DataFrame:
        """Commits of batches after `batch_id`, which is a committed one; all if None.  Earlier commits are not opened."""
        reader = self.spark.read.schema(_COMMIT_SCHEMA).option("basePath", self.commit_log)
        if batch_id is None:
            return reader.parquet(self.commit_log)
        later = reader.parquet(f"{self.commit_log}/batch_range={_names_from(_range_name(batch_id))}")
        return later.where(F.col("batch_id") > batch_id)

    def commits(self) -> DataFrame:
        """The whole log: batch_id, attempt, kind, committed_at."""
        both = [df.select("batch_id", "attempt", F.lit(kind).alias("kind"), "committed_at")
                for df, kind in ((self._batches_after(None), BATCH), (self._compactions(), COMPACTION))]
        return both[0].unionByName(both[1])

    def compacted_through(self) -> int | None:
        """Highest batch id folded into a committed compaction, if any; read off the folders' names."""
        ids = [re.search(r"/batch_id=(\d+)/", path) for path in self._compactions().inputFiles()]
        return max((int(found[1]) for found in ids if found), default=None)

    def valid_attempts(self, through: int | None = None) -> DataFrame:
        """`(batch_id, attempt)` pairs that readers count.

        The latest compaction snapshot plus, for every later batch, its latest
        committed attempt.  With `through`, only batches up to that id.
        """
        compacted = self.compacted_through()
        chosen = self._batches_after(compacted).drop("batch_range")
        if compacted is not None:
            chosen = chosen.unionByName(self._compactions().where(F.col("batch_id") == compacted))
        if through is not None:
            chosen = chosen.where(F.col("batch_id") <= through)
        return chosen.groupBy("batch_id").agg(F.max(F.struct("committed_at", "attempt"))["attempt"].alias("attempt"))

    def read_committed(self, schema: T.StructType | str, through: int | None = None) -> DataFrame:
        """Rows of the valid attempts only, read from their own folders.

        Only those folders are listed, never superseded attempts or batches
        folded into a snapshot.  The folder list is one (batch_id, attempt)
        pair per batch since the last compaction; no data passes through the
        driver.
        """
        chosen = self.valid_attempts(through).collect()
        if not chosen:
            return self.spark.createDataFrame([], schema)
        paths = [self.batch_path(r["batch_id"], r["attempt"]) for r in chosen]
        return self.spark.read.schema(schema).option("basePath", self.delta_root).parquet(*paths)

    def contiguous_through(self, through: int) -> int | None:
        """Largest id <= `through` such that every batch after the last compaction up to it is committed.

        The first missing id is found with an anti-join of the committed ids
        against themselves shifted by one; only that one number reaches the
        driver, however many batches there are.
        """
        start = self.compacted_through()
        lower = -1 if start is None else start
        ids = self._batches_after(start).where(F.col("batch_id") <= through).select("batch_id").distinct()
        if ids.where(F.col("batch_id") == lower + 1).limit(1).count() == 0:
            return None
        following = ids.select((F.col("batch_id") + 1).alias("batch_id"))
        first_missing = following.join(ids, "batch_id", "left_anti").agg(F.min("batch_id")).first()[0]
        return min(first_missing - 1, through)
