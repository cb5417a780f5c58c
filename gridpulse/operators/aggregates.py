"""Keyed counters and coefficient totals.

Every aggregate is a count or an exact BIGINT sum, so Spark plans it as a
partial aggregate before the shuffle and a final one after it.  A hot key
(one crawler, one household, one feeder) is collapsed to one row per map task
before it is shuffled; no task ever holds all rows of a key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.coefficient import FIXED_POINT_SCALE, to_coefficient, to_fixed_point
from gridpulse.functions.times import elapsed_seconds
from gridpulse.functions.web import referrer_host, search_text
from gridpulse.session import work_dir


def _count(df: DataFrame, keys: list[Column], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def daily_course_clicks(course_clicks: DataFrame) -> DataFrame:
    """day, course_id, click_count."""
    return _count(course_clicks, [F.to_date("ts").alias("day"), F.col("course_id")], "click_count")


def daily_distinct_course_clicks(course_clicks: DataFrame) -> DataFrame:
    """day, course_id, click_count with each distinct line (`payload`) counted once.

    The distinct count is planned as an aggregate on (day, course_id, line)
    and then a count per (day, course_id): the first shuffle is keyed by the
    line as well, so a hot course is spread over many tasks, and each
    distinct line moves once per map task.
    """
    return course_clicks.groupBy(F.to_date("ts").alias("day"), F.col("course_id")).agg(
        F.count_distinct("payload").cast("bigint").alias("click_count")
    )


def course_search_terms(course_clicks: DataFrame) -> DataFrame:
    """course_id, search_text, click_count: what people searched for before they clicked on a course."""
    searched = course_clicks.select("course_id", search_text(F.col("referrer")).alias("search_text"))
    return _count(searched.where(F.col("search_text").isNotNull()), [F.col("course_id"), F.col("search_text")], "click_count")


def click_day_completeness(course_clicks: DataFrame) -> DataFrame:
    """day, days_late, click_count, total_so_far, share_so_far: how much of a day's clicks had arrived so many days later.

    Only the counts per day and delay are put in order, at most one row for each pair of dates.
    """
    day = F.to_date("ts")
    counts = _count(course_clicks, [day.alias("day"), F.date_diff(F.to_date("arrival_ts"), day).alias("days_late")], "click_count")
    by_day = Window.partitionBy("day")
    so_far = F.sum("click_count").over(by_day.orderBy("days_late").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("day", "days_late", "click_count", so_far.alias("total_so_far"),
                         (so_far / F.sum("click_count").over(by_day)).alias("share_so_far"))


def daily_referrer_clicks(referred: DataFrame) -> DataFrame:
    """day, referrer_host, click_count (the course is not part of the key)."""
    return _count(referred, [F.to_date("ts").alias("day"), F.col("referrer_host")], "click_count")


def daily_course_referrer_clicks(referred: DataFrame) -> DataFrame:
    """day, course_id, referrer_host, click_count; summing out the course gives the host counts."""
    return _count(
        referred,
        [F.to_date("ts").alias("day"), F.col("course_id"), F.col("referrer_host")],
        "click_count",
    )


def yearly_outages(outages: DataFrame, entity: str) -> DataFrame:
    """year (of the cut), entity, outage_count: records, not distinct incidents."""
    return _count(outages, [F.year("off_ts").alias("year"), F.col(entity)], "outage_count")


def daily_units(outages: DataFrame, entity: str) -> DataFrame:
    """day (of the cut), entity, units: every outage booked wholly to its first day."""
    return outages.groupBy(F.to_date("off_ts").alias("day"), F.col(entity)).agg(
        F.sum("units").cast("bigint").alias("units")
    )


def daily_coefficient(outages: DataFrame, entity: str) -> DataFrame:
    """day, entity, coefficient from exact unit sums divided once."""
    return daily_units(outages, entity).select(
        "day", entity, to_coefficient(F.col("units")).alias("coefficient")
    )


def yearly_summary(outages: DataFrame, entity: str) -> DataFrame:
    """year, entity, outage_count, coefficient, total_seconds."""
    return outages.groupBy(F.year("off_ts").alias("year"), F.col(entity)).agg(
        F.count(F.lit(1)).alias("outage_count"),
        F.sum("units").cast("bigint").alias("_units"),
        F.sum(elapsed_seconds(F.col("off_ts"), F.col("on_ts"))).cast("bigint").alias("total_seconds"),
    ).select(
        "year", entity, "outage_count",
        to_coefficient(F.col("_units")).alias("coefficient"),
        "total_seconds",
    )


def category_frequency(categories: DataFrame) -> DataFrame:
    """category, row_count."""
    return _count(categories, [F.col("category")], "row_count")


def global_rank(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """1-based position of each row in a total order, computed without a single-task sort.

    Rows are range-partitioned on the order, numbered inside each range, and
    shifted by the row count of all earlier ranges.  Only one row per range
    (a number bounded by the partition count) is gathered to compute the
    shifts, and that table is what gets broadcast.  `order` must be total
    (ties broken), or positions inside a tie are arbitrary.

    Range bounds come from a sample and may differ when computed again, so the
    rows are written once with their range number, and both sizes and
    positions come from that copy.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, "ranges")
    placed = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    placed.write.parquet(path)
    ranged = spark.read.schema(placed.schema).parquet(path)
    numbered = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    shifts = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_shift"),
    )
    return (
        numbered.join(F.broadcast(shifts), "_range")
        .withColumn(name, (F.col("_shift") + F.col("_pos")).cast("int"))
        .drop("_range", "_pos", "_shift")
    )


def frequency_ranking(frequency: DataFrame) -> DataFrame:
    """freq_rank, category, row_count: most frequent first, ties by category bytes."""
    order = [F.col("row_count").desc(), F.col("category").asc()]
    return global_rank(frequency, order, "freq_rank").select("freq_rank", "category", "row_count")


def fixed_point_total(scaled: Column) -> Column:
    """A fixed-point counter (coefficient x 10,000) read back as a coefficient."""
    return scaled.cast("double") / FIXED_POINT_SCALE


# The original service took at most 6,000 messages of a partition at a time.
ORIGINAL_BATCH_MESSAGES = 6_000


def first_offsets(messages: DataFrame) -> DataFrame:
    """topic, kafka_partition, first_offset: one row per topic partition."""
    return messages.groupBy("topic", "kafka_partition").agg(F.min("kafka_offset").alias("first_offset"))


def with_original_batch(messages: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Adds `original_batch`, the number of the batch in which the original service read a message.

    It follows from the offset alone, so it doesn't depend on how the messages
    are read now.  `first` has a row per topic partition, and is sent to every
    task; a partition that it lacks starts at offset 0.
    """
    if first is None:
        return messages.withColumn("original_batch", F.floor(F.col("kafka_offset") / ORIGINAL_BATCH_MESSAGES))
    since = F.col("kafka_offset") - F.coalesce("first_offset", F.lit(0))
    return (messages.join(F.broadcast(first), ["topic", "kafka_partition"], "left")
            .withColumn("original_batch", F.floor(since / ORIGINAL_BATCH_MESSAGES)).drop("first_offset"))


def fixed_point_loss(outages: DataFrame) -> DataFrame:
    """day, household_id, coefficient, batch_count, stored_total of outages with `units` and `original_batch`.

    `stored_total` adds up each batch's coefficient in whole ten-thousandths,
    as the original store kept it; what it lacks to the exact one was cut off.
    """
    per_batch = outages.groupBy(F.to_date("off_ts").alias("day"), "household_id", "original_batch").agg(
        F.sum("units").cast("bigint").alias("units"))
    return per_batch.groupBy("day", "household_id").agg(
        to_coefficient(F.sum("units")).alias("coefficient"), F.count(F.lit(1)).alias("batch_count"),
        F.sum(to_fixed_point(F.col("units"))).alias("stored_total"))


# ---- several counters from one pass ------------------------------------------------------
#
# A job that keeps several counters over the same input computes them as
# grouping sets of one aggregate: the input is scanned and parsed once, each
# row is expanded once per set before the partial aggregate, and a single
# shuffle carries all counters.  `grouping_id()` tells the sets apart, so a
# null key in the data is never confused with "not part of this set".

def click_counter_sets(course_clicks: DataFrame, counters: Iterable[str] = ("course", "referrer")) -> DataFrame:
    """Daily course and daily referrer counts in one pass, or only one of them.

    counter is 'course' (key day, course_id) or 'referrer' (key day,
    referrer_host); the key column of the other counter is null.
    """
    staged = course_clicks.select(
        F.to_date("ts").alias("day"), "course_id", referrer_host(F.col("referrer")).alias("referrer_host")
    )
    # grouping_id bits follow (day, course_id, referrer_host): 1 = not grouped
    keys = {"course": ["day", "course_id"], "referrer": ["day", "referrer_host"]}
    grouped = staged.groupingSets(
        [k for c, k in keys.items() if c in set(counters)], "day", "course_id", "referrer_host"
    ).agg(F.count(F.lit(1)).alias("click_count"), F.grouping_id().alias("_set"))
    host = F.col("referrer_host")
    kept = (F.col("_set") == 1) | ((F.col("_set") == 2) & host.isNotNull() & (host != ""))
    return grouped.where(kept).select(
        F.when(F.col("_set") == 1, "course").otherwise("referrer").alias("counter"),
        "day", "course_id", "referrer_host", "click_count",
    )


def outage_counter_sets(outages: DataFrame,
                        counters: Iterable[str] = ("household_year", "region_year", "household_day"),
                        day_keys: tuple[str, ...] = ()) -> DataFrame:
    """Yearly household and region counts and daily household units in one pass, or only some of them.

    counter is 'household_year' (year, household_id), 'region_year' (year,
    region) or 'household_day' (day, household_id, with `units`).  `day_keys`
    are further key columns of the daily units.
    """
    staged = outages.select(
        *day_keys, F.year("off_ts").alias("year"), F.to_date("off_ts").alias("day"), "household_id", "region", "units"
    )
    # grouping_id's low bits follow (year, day, household_id, region): 8, 4, 2, 1
    keys = {"household_year": ["year", "household_id"], "region_year": ["year", "region"],
            "household_day": [*day_keys, "day", "household_id"]}
    grouped = staged.groupingSets(
        [k for c, k in keys.items() if c in set(counters)],
        *day_keys, "year", "day", "household_id", "region",
    ).agg(
        F.count(F.lit(1)).alias("outage_count"),
        F.sum("units").cast("bigint").alias("units"),
        F.grouping_id().alias("_set"),
    ).withColumn("_set", F.col("_set").bitwiseAND(15))
    counter = (
        F.when(F.col("_set") == 5, "household_year")
        .when(F.col("_set") == 6, "region_year")
        .otherwise("household_day")
    )
    is_day = F.col("_set") == 9
    return grouped.select(
        counter.alias("counter"), *day_keys, "year", "day", "household_id", "region",
        F.when(~is_day, F.col("outage_count")).alias("outage_count"),
        F.when(is_day, F.col("units")).alias("units"),
    )
