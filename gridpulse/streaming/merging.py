"""Streaming jobs whose results are more than sums.

Distinct visitors, quantiles of lengths and joined spans cannot be added up,
but each has a compact form that merges: a sketch, or the spans themselves.
Every micro-batch adds its own to a durable table (see
`gridpulse.sinks.folded`), and readers merge what all batches wrote.  Batches
may be cut anywhere, run again, or hold lines of any age.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpulse.functions.times import elapsed_seconds
from gridpulse.operators import clicks as ck
from gridpulse.operators import outages as og
from gridpulse.operators.interruptions import interruptions
from gridpulse.sinks.folded import FoldedTable
from gridpulse.streaming.jobs import Trigger, run_batches

#: Visitor sketches have 2 to this power registers: a standard error of 1.6 %.
VISITOR_LG_K = 12
#: Size of the length sketches: about 0.5 % of rank error.
LENGTH_K = 800

# ---- visitors of courses ------------------------------------------------------------


def _merged_visitors(rows: DataFrame) -> DataFrame:
    return rows.groupBy("course_id", "day").agg(F.hll_union_agg("visitors").alias("visitors"))


def visitor_table(spark: SparkSession, root: str) -> FoldedTable:
    """A sketch of the visitors of each course and day."""
    return FoldedTable(spark, root, "course_id int, day date, visitors binary", _merged_visitors)


def start_course_visitors(stream: DataFrame, table: FoldedTable, trigger: Trigger = Trigger(), **hooks) -> StreamingQuery:
    """Adds a click message stream to the visitor sketches; `hooks` as for the counter jobs."""
    def body(batch: DataFrame, batch_id: int, attempt: str) -> None:
        clicks = ck.course_clicks(ck.parse_clicks(batch))
        table.write(clicks.groupBy("course_id", F.to_date("ts").alias("day")).agg(
            F.hll_sketch_agg("ip", VISITOR_LG_K).alias("visitors")), batch_id, attempt)

    return run_batches(stream, table, body, trigger, **hooks)


def course_visitors(table: FoldedTable) -> DataFrame:
    """course_id, day, visitor_count: distinct visitors by day, and over the whole log where `day` is null."""
    days = table.current()
    ever = days.groupBy("course_id").agg(F.hll_union_agg("visitors").alias("visitors")).withColumn("day", F.lit(None).cast("date"))
    return days.unionByName(ever).select("course_id", "day", F.hll_sketch_estimate("visitors").alias("visitor_count"))


# ---- lengths of outages --------------------------------------------------------------


def _merged_lengths(rows: DataFrame) -> DataFrame:
    return rows.groupBy("year", "region").agg(F.kll_merge_agg_bigint("lengths", LENGTH_K).alias("lengths"))


def length_table(spark: SparkSession, root: str) -> FoldedTable:
    """A sketch of the outage lengths of each region and year; its size does not grow with the outages."""
    return FoldedTable(spark, root, "year int, region string, lengths binary", _merged_lengths)


def start_outage_lengths(stream: DataFrame, table: FoldedTable, trigger: Trigger = Trigger(), **hooks) -> StreamingQuery:
    """Adds an outage message stream to the length sketches."""
    def body(batch: DataFrame, batch_id: int, attempt: str) -> None:
        clean = og.clean_outages(batch).select(
            F.year("off_ts").alias("year"), "region", elapsed_seconds(F.col("off_ts"), F.col("on_ts")).alias("length"))
        table.write(clean.groupBy("year", "region").agg(F.kll_sketch_agg_bigint("length", LENGTH_K).alias("lengths")), batch_id, attempt)

    return run_batches(stream, table, body, trigger, **hooks)


def outage_length_quantiles(table: FoldedTable) -> DataFrame:
    """year, region, outage_count, median_s, p90_s, p99_s: the count is exact, the lengths within the sketches' rank error."""
    quantile = partial(F.kll_sketch_get_quantile_bigint, "lengths")
    return table.current().select(
        "year", "region", F.kll_sketch_get_n_bigint("lengths").alias("outage_count"),
        *[quantile(F.lit(q)).alias(name) for q, name in ((0.5, "median_s"), (0.9, "p90_s"), (0.99, "p99_s"))])


# ---- interruptions of households -----------------------------------------------------


def _joined_spans(rows: DataFrame) -> DataFrame:
    return interruptions(rows, ["household_id"]).select("household_id", "off_ts", "on_ts")


def interruption_table(spark: SparkSession, root: str) -> FoldedTable:
    """The spans each household was without power; a late report may join spans of earlier batches."""
    return FoldedTable(spark, root, "household_id string, off_ts timestamp_ntz, on_ts timestamp_ntz", _joined_spans)


def start_interruptions(stream: DataFrame, table: FoldedTable, trigger: Trigger = Trigger(), **hooks) -> StreamingQuery:
    """Adds an outage message stream to the interruptions."""
    def body(batch: DataFrame, batch_id: int, attempt: str) -> None:
        table.write(_joined_spans(og.clean_outages(batch)), batch_id, attempt)

    return run_batches(stream, table, body, trigger, **hooks)


def household_reliability(table: FoldedTable) -> DataFrame:
    """household_id, year, interruption_count, off_seconds, longest_seconds, by the year in which an interruption began."""
    length = elapsed_seconds(F.col("off_ts"), F.col("on_ts"))
    return table.current().groupBy("household_id", F.year("off_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("interruption_count"), F.sum(length).alias("off_seconds"), F.max(length).alias("longest_seconds"))
