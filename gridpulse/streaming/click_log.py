"""A durable typed click log that holds every click line once.

Exports overlap and producers send lines again, at any distance in time.  The
stream keeps a digest of every line it has let through, as state under its
checkpoint, spread by hash over the shuffle partitions; without a watermark none
is ever forgotten.  Files written by a batch that runs again count once,
because readers follow the log of completed batches that the sink keeps.

The state grows with the log.  On a cluster set
`spark.sql.streaming.stateStore.providerClass` to the RocksDB provider, which
keeps it on disk instead of in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpulse.operators.clicks import triage_clicks
from gridpulse.streaming.jobs import Trigger

LOG_COLUMNS = ["ip", "ts", "request", "path", "course_id", "status", "referrer"]
LOG_SCHEMA = ("ip string, ts timestamp_ntz, request string, path string, course_id int, status int, referrer string, day date")


def start_click_log(stream: DataFrame, root: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Writes each different accepted line of a click message stream once, partitioned by day."""
    accepted = triage_clicks(stream).where(F.col("reason").isNull())
    once = accepted.withColumn("_line", F.unhex(F.sha2("payload", 256))).dropDuplicates(["_line"])
    log = once.select(*LOG_COLUMNS, F.to_date("ts").alias("day"))
    writer = log.writeStream.format("parquet").partitionBy("day").option("path", f"{root}/log").option(
        "checkpointLocation", f"{root}/_checkpoint")
    return trigger.apply(writer).start()


def click_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").select(*LOG_COLUMNS)
