"""Visits: runs of one visitor's clicks without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.times import SECONDS_PER_DAY, day_number, elapsed_seconds, second_of_day

#: A click later than this after the visitor's previous one starts a new visit.
LONGEST_PAUSE_S = 1_800


def visits(clicks: DataFrame, longest_pause_s: int = LONGEST_PAUSE_S) -> DataFrame:
    """ip, start_ts, end_ts, click_count, course_count, entry_referrer: one row per visit.

    All clicks of a visitor within one time slot as long as the pause belong to
    one visit, so they are first summed up per slot.  Only slots are put in
    order, and a crawler has no more of them than the log has half hours.
    `course_count` leaves out course 0 (other pages); `entry_referrer` is that
    of the earliest click, the lowest `msg_id` if several.
    """
    epoch = day_number(F.col("ts")).cast("bigint") * SECONDS_PER_DAY + second_of_day(F.col("ts"))
    slots = clicks.groupBy("ip", F.floor(epoch / longest_pause_s).alias("_slot")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("_clicks"),
        F.collect_set(F.when(F.col("course_id") != 0, F.col("course_id"))).alias("_courses"),
        F.min(F.struct("ts", "msg_id", "referrer")).alias("_entry"))
    in_order = Window.partitionBy("ip").orderBy("_slot")
    pause = elapsed_seconds(F.lag("end_ts").over(in_order), F.col("start_ts"))
    numbered = slots.withColumn("_new", F.when(pause <= longest_pause_s, 0).otherwise(1)).withColumn(
        "_visit", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    by_course = numbered.select("ip", "_visit", "start_ts", "end_ts", "_clicks", "_entry",
                                F.posexplode_outer("_courses").alias("_at", "_course"))
    first = F.coalesce("_at", F.lit(0)) == 0  # a slot's clicks count once, not once per course
    return by_course.groupBy("ip", "_visit").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum(F.when(first, F.col("_clicks"))).alias("click_count"), F.count_distinct("_course").alias("course_count"),
        F.min("_entry").alias("_entry"),
    ).select("ip", "start_ts", "end_ts", "click_count", "course_count", F.col("_entry.referrer").alias("entry_referrer"))
