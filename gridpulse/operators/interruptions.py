"""Interruptions: what overlapping and repeated outage reports say together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.times import SECONDS_PER_DAY, elapsed_seconds, second_of_day


def _joined(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans with equal keys that overlap or touch, directly or through others, as one; their reports added up."""
    in_order = Window.partitionBy(*keys).orderBy("off_ts", "on_ts")
    reach = F.max("on_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("_new", F.when(reach >= F.col("off_ts"), 0).otherwise(1)).withColumn(
        "_nth", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_nth").agg(
        F.min("off_ts").alias("off_ts"), F.max("on_ts").alias("on_ts"), F.sum("report_count").alias("report_count")
    ).drop("_nth")


def interruptions(outages: DataFrame, keys: list[str]) -> DataFrame:
    """keys, off_ts, on_ts, report_count: the spans without power of each key.

    Reports are joined within the day of the cut first.  What is left of a day
    lies apart and lasts minutes at least, so however often one household
    reports, few spans per day remain to be joined over the whole log.
    """
    spans = outages.groupBy(*keys, "off_ts").agg(F.max("on_ts").alias("on_ts"), F.count(F.lit(1)).alias("report_count"))
    return _joined(_joined(spans.withColumn("_day", F.to_date("off_ts")), [*keys, "_day"]), keys)


def household_interruptions(outages: DataFrame) -> DataFrame:
    """household_id, off_ts, on_ts, duration_s, report_count: the interruptions each household had."""
    return interruptions(outages, ["household_id"]).select(
        "household_id", "off_ts", "on_ts", elapsed_seconds(F.col("off_ts"), F.col("on_ts")).alias("duration_s"), "report_count")


def region_outage_load(outages: DataFrame) -> DataFrame:
    """day, region, household_count, lost_seconds, peak_households, peak_ts: households without power by day.

    A household is off from the cut up to, but not at, its restoration.  The
    load changes only where an interruption starts or ends; changes are summed
    per second before they are put in order, so a day of a region has at most
    as many rows as seconds.
    """
    off, on = F.col("off_ts"), F.col("on_ts")
    last_day = F.to_date(F.timestamp_add("SECOND", F.lit(-1), on))
    days = interruptions(outages, ["region", "household_id"]).withColumn(
        "day", F.explode(F.sequence(F.to_date(off), last_day)))
    pieces = days.select(
        "region", "household_id", "day",
        F.when(F.to_date(off) == F.col("day"), second_of_day(off)).otherwise(0).alias("start"),
        F.when(F.to_date(on) == F.col("day"), second_of_day(on)).otherwise(SECONDS_PER_DAY).alias("end"))
    nth = F.row_number().over(Window.partitionBy("region", "household_id", "day").orderBy("start"))
    pieces = pieces.withColumn("new", F.when(nth == 1, 1).otherwise(0))

    def change(second: str, by: int, lost: F.Column, new: F.Column) -> F.Column:
        return F.struct(F.col(second).alias("second"), F.lit(by).alias("by"), lost.alias("lost"), new.alias("new"))

    changes = pieces.select("day", "region", F.inline(F.array(
        change("start", 1, F.col("end") - F.col("start"), F.col("new")), change("end", -1, F.lit(0), F.lit(0)))))
    changes = changes.groupBy("day", "region", "second").agg(*[F.sum(c).alias(c) for c in ("by", "lost", "new")])
    so_far = Window.partitionBy("day", "region").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loads = changes.withColumn("load", F.sum("by").over(so_far))
    return loads.groupBy("day", "region").agg(
        F.sum("new").alias("household_count"), F.sum("lost").alias("lost_seconds"),
        F.max(F.struct("load", (-F.col("second")).alias("before"))).alias("peak"),
    ).select("day", "region", "household_count", "lost_seconds", F.col("peak.load").alias("peak_households"),
             F.timestamp_add("SECOND", -F.col("peak.before"), F.col("day").cast("timestamp_ntz")).alias("peak_ts"))
