"""Message landing zones: a topic export laid out as a folder of Parquet files.

A connector that copies a topic to files writes, per topic partition, files
that each hold a contiguous offset range.  `land_messages` writes an export
table in that layout, and `landing_stream` reads such a folder as a stream,
one or more files per micro-batch.  The stream keeps its position (the set of
files already processed) in the query checkpoint, so a restarted query
continues with the files it has not yet committed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.sources.tables import MESSAGE_SCHEMA, subscribed, table_path

#: A century; the file source skips files older than this, seven days by default.
ANY_AGE = "36500d"
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def land_messages(messages: DataFrame, path: str, max_rows_per_file: int | None = None,
                  files: int | None = None, mode: str = "errorifexists") -> None:
    """Writes messages in (topic, partition, offset) order, at most `max_rows_per_file` per file, if given.

    Each file covers a contiguous offset range of one or two neighbouring
    partitions, so a micro-batch of one file never reads more than
    `max_rows_per_file` messages of any partition.
    """
    spark = messages.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["topic", "kafka_partition", "kafka_offset"]
    (
        messages.select(*MESSAGE_COLUMNS)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .option("maxRecordsPerFile", int(max_rows_per_file or 0))
        .parquet(path)
    )


def landing_stream(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming messages from a folder of message files, oldest files first.

    By default a batch takes all files that are there.  Files of any age are
    read, so a late backfill counts; the price is that the checkpoint's list
    of files seen keeps growing.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return subscribed(reader.parquet(path), topics)


def tables_stream(spark: SparkSession, base_dir: str, names: Iterable[str], topics: Iterable[str] | None = None) -> DataFrame:
    """Several message tables read as one stream."""
    return landing_stream(spark, table_path(base_dir, "{" + ",".join(names) + "}"), topics)


def table_stream(spark: SparkSession, base_dir: str, name: str, topics: Iterable[str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A message table read as a stream, straight from its file or folder of files."""
    path = table_path(base_dir, name)
    # The source takes folders and patterns; the last letter as a class makes a pattern of one file's name.
    return landing_stream(spark, f"{path[:-1]}[{path[-1]}]", topics, max_files_per_trigger)


def offset_window(messages: DataFrame, lower: float, upper: float) -> DataFrame:
    """Messages whose offset lies in a fraction range of their partition's offsets.

    Used to land a topic in stages (the first half now, the rest later) the
    way a live topic grows; every message falls in exactly one of a set of
    adjoining windows.
    """
    bounds = messages.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("_lo"), F.max("kafka_offset").alias("_hi")
    )
    rel = (F.col("kafka_offset") - F.col("_lo")) / F.greatest(F.col("_hi") - F.col("_lo") + 1, F.lit(1))
    # One row per topic partition: its size is bounded by the partition count,
    # so it is broadcast and the message table is never shuffled for the join.
    return (
        messages.join(F.broadcast(bounds), ["topic", "kafka_partition"])
        .where((rel >= lower) & (rel < upper))
        .select(*MESSAGE_COLUMNS)
    )


def land_in_rounds(messages: DataFrame, path: str, cap: int, staging: str) -> Iterator[int]:
    """Lands messages round by round; yields each round's number once its files are there.

    Round r holds the offsets `[first + r * cap, first + (r + 1) * cap)` of
    every partition, `first` being the partition's oldest offset.  A stream
    that is drained after each round reads at most `cap` messages of any
    partition at once, and each partition in offset order.

    The rows are staged once under `staging`, partitioned by round, so the
    input is read once however many rounds there are.  A round is written by
    as many tasks as there are topic partitions to deal out.
    """
    spark = messages.sparkSession
    first = messages.groupBy("topic", "kafka_partition").agg(F.min("kafka_offset").alias("_first"))
    # One row per topic partition: broadcast, so the messages are not shuffled for the join.
    numbered = messages.join(F.broadcast(first), ["topic", "kafka_partition"]).select(
        *MESSAGE_COLUMNS,
        F.floor((F.col("kafka_offset") - F.col("_first")) / int(cap)).cast("int").alias("_round"),
    )
    numbered.write.mode("errorifexists").partitionBy("_round").parquet(staging)
    staged = spark.read.schema(numbered.schema).parquet(staging)
    last = staged.agg(F.max("_round")).first()[0]
    for r in range(0 if last is None else last + 1):
        own = staged.where(F.col("_round") == r).select(*MESSAGE_COLUMNS)
        own.repartition("topic", "kafka_partition").sortWithinPartitions("topic", "kafka_partition", "kafka_offset").write.mode(
            "append").parquet(path)
        yield r
