"""Reading the raw input tables.

The message tables are topic exports: one row per message with its topic,
partition, offset, arrival time, key and payload.  The archive is a table of
text lines with the export file they came from.  Readers select only the
columns a job needs so that Parquet scans prune the rest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLICK_TOPICS = ("weblog", "weblog-mobile")
OUTAGE_TOPICS = ("outage-log",)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampNTZType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_messages")


def outage_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "outage_messages")


def outage_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "outage_archive")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as `line, source_file`, one row per line (the archive layout)."""
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.input_file_name().alias("source_file")
    )


def subscribed(messages: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    """Messages of the listed topics; every topic when `topics` is None."""
    if topics is None:
        return messages
    return messages.where(F.col("topic").isin(list(topics)))


def parse_topic_list(topics: str | Iterable[str]) -> list[str]:
    """A comma-separated topic list (or a sequence) as exact topic names."""
    if isinstance(topics, str):
        names = [t for t in topics.split(",") if t != ""]
    else:
        names = list(topics)
    if not names:
        raise ValueError("no topic given")
    return names
