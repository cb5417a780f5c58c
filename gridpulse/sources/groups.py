"""Reading successive topic exports as a named group, each message once.

Exports of a topic overlap: a later one begins before the earlier one ended.
A group remembers how far it has read each topic partition and takes only what
lies beyond.  The lines it read and its new positions are committed together,
so a run that dies in between is repeated as a whole.  Groups are independent.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.sinks.commits import CommittedBatches, new_attempt
from gridpulse.sources.tables import subscribed

LINES = ["topic", "kafka_partition", "kafka_offset", "line"]


class ExportGroup(CommittedBatches):
    """The positions of one group, and the lines it has read so far."""

    SCHEMA = "topic string, kafka_partition int, kafka_offset long, line string, batch_id long, attempt string, part string"

    def __init__(self, spark: SparkSession, root: str, name: str):
        super().__init__(spark, f"{root.rstrip('/')}/{quote(name, safe='')}")
        self.create()

    def positions(self) -> DataFrame:
        """topic, kafka_partition, read_through: the last offset read, or passed over, of each partition."""
        saved = self.read_committed(self.SCHEMA).where(F.col("part") == "positions")
        return saved.groupBy("topic", "kafka_partition").agg(F.max("kafka_offset").alias("read_through"))

    def lines(self) -> DataFrame:
        """topic, kafka_partition, kafka_offset, line of every message that the group has read."""
        return self.read_committed(self.SCHEMA).where(F.col("part") == "lines").select(*LINES)

    def read(self, messages: DataFrame, topics: Iterable[str] | None = None) -> None:
        """Reads what an export has beyond the saved positions.

        On its first run a group starts after the newest message of each
        partition, and reads none.  A partition that appears later is read from
        its beginning.
        """
        last = self.valid_attempts().agg(F.max("batch_id")).first()[0]
        batch_id, attempt = 0 if last is None else last + 1, new_attempt()
        own = subscribed(messages, topics).select("topic", "kafka_partition", "kafka_offset", F.col("payload").alias("line"))
        path = self.batch_path(batch_id, attempt)
        if last is not None:
            # One row for each topic partition: its size is bounded by their number.
            saved = F.broadcast(self.positions())
            new = own.join(saved, ["topic", "kafka_partition"], "left").where(
                F.col("read_through").isNull() | (F.col("kafka_offset") > F.col("read_through")))
            new.select(*LINES).write.parquet(f"{path}/part=lines")
        own.groupBy("topic", "kafka_partition").agg(F.max("kafka_offset").alias("kafka_offset")).write.parquet(f"{path}/part=positions")
        self.commit(batch_id, attempt)
