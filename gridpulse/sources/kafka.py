"""Subscribing to the message topics on a Kafka cluster.

Two subscription modes of the service:

* from the oldest offset of every partition (the outage stream), and
* as a named consumer group that resumes from its saved position, or from the
  newest offset when it has none (the click stream).

With Structured Streaming the saved position is the query checkpoint, so a
group resumes exactly after its last committed micro-batch.  The output
columns are renamed to the message export layout, so the same cleaning and
counting code runs on a live topic and on an export.  The Kafka connector
jar must be on the classpath for `format("kafka")`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.sources.tables import parse_topic_list


def kafka_options(
    brokers: str,
    topics: str | Iterable[str],
    starting: str = "earliest",
    group: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Reader options for a subscription.

    `max_offsets_per_trigger` is a total over all partitions, shared out by
    backlog: a partition that lags gets more than its even share.  Only a
    total of N guarantees that no partition gives more than N records a batch.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(parse_topic_list(topics)),
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
    if group is not None:
        options["groupIdPrefix"] = group
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return options


def _as_messages(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.lit(None).cast("bigint").alias("msg_id"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("arrival_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def subscribe_earliest(spark: SparkSession, brokers: str, topics: str | Iterable[str],
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream of every message of the topics from the oldest offset."""
    options = kafka_options(brokers, topics, "earliest", None, max_offsets_per_trigger)
    return _as_messages(spark.readStream.format("kafka").options(**options).load())


def subscribe_group(spark: SparkSession, brokers: str, group: str, topics: str | Iterable[str],
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream for a named group: newest offset on first start, then the checkpoint."""
    options = kafka_options(brokers, topics, "latest", group, max_offsets_per_trigger)
    return _as_messages(spark.readStream.format("kafka").options(**options).load())
