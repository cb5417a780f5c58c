"""Batch queries over the raw tables, each a function of (spark, base_dir).

`base_dir` holds the tables as `<name>.parquet`.  Every function reads only
what it needs and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.coefficient import to_coefficient
from gridpulse.functions.times import period_prefix
from gridpulse.operators import aggregates as agg
from gridpulse.operators import archive as ar
from gridpulse.operators import audiences
from gridpulse.operators import clicks as ck
from gridpulse.operators import interruptions as ir
from gridpulse.operators import outages as og
from gridpulse.operators.visits import visits
from gridpulse.sources import tables as tb
from gridpulse.sources.messages import five_field_lines, message_lines

# ---- the click log ---------------------------------------------------------------


def course_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed clicks on course pages: msg_id, ip, ts, course_id, status, referrer."""
    clicks = ck.course_clicks(ck.parse_clicks(tb.click_messages(spark, base_dir)))
    return clicks.select("msg_id", "ip", "ts", "course_id", "status", "referrer")


def daily_course_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per day and course."""
    return agg.daily_course_clicks(ck.course_clicks(ck.parse_clicks(tb.click_messages(spark, base_dir))))


def daily_course_clicks_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per day and course, each distinct click line counted once.

    A producer retry repeats a line under a new offset, and the counters count
    it again; here it counts once, as do two requests of the same second whose lines are equal.
    """
    accepted = ck.triage_clicks(tb.click_messages(spark, base_dir)).where(F.col("reason").isNull())
    return agg.daily_distinct_course_clicks(ck.course_clicks(accepted))


def daily_referrer_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Course clicks per day and referring host."""
    clicks = ck.course_clicks(ck.parse_clicks(tb.click_messages(spark, base_dir)))
    return agg.daily_referrer_clicks(ck.referred_clicks(clicks))


def course_referrer_daily_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Course clicks per day, course and referring host."""
    clicks = ck.course_clicks(ck.parse_clicks(tb.click_messages(spark, base_dir)))
    return agg.daily_course_referrer_clicks(ck.referred_clicks(clicks))


def referrer_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host of every course click that has one ('' for direct visits)."""
    clicks = ck.course_clicks(ck.parse_clicks(tb.click_messages(spark, base_dir)))
    return ck.with_referrer_host(clicks).select("msg_id", "referrer", "referrer_host")


def referred_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Course clicks from another site: msg_id, ts, course_id, referrer_host."""
    clicks = ck.course_clicks(ck.parse_clicks(tb.click_messages(spark, base_dir)))
    return ck.referred_clicks(clicks).select("msg_id", "ts", "course_id", "referrer_host")


def click_request_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request and path of every five-field click line."""
    return ck.request_paths(tb.click_messages(spark, base_dir))


def click_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click messages that do not parse into a typed click, with a reason."""
    return ck.click_rejects(tb.click_messages(spark, base_dir))


def click_log_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted click message as a typed row (course 0 included)."""
    return ck.parse_clicks(tb.click_messages(spark, base_dir))


def visitor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visitor's clicks split into visits at pauses of over half an hour."""
    return visits(ck.parse_clicks(tb.click_messages(spark, base_dir)))


def related_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every course, the ten other courses that most of its visitors also viewed."""
    return audiences.related_courses(ck.course_clicks(ck.parse_clicks(tb.click_messages(spark, base_dir))))


def referrer_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every two referring hosts, the visitors who reached courses through both."""
    clicks = ck.course_clicks(ck.parse_clicks(tb.click_messages(spark, base_dir)))
    return audiences.audience_overlap(ck.referred_clicks(clicks))


def course_search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """What people searched for before they clicked on a course."""
    return agg.course_search_terms(ck.course_clicks(ck.parse_clicks(tb.click_messages(spark, base_dir))))


def click_day_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How complete each day's course clicks are after so many days."""
    return agg.click_day_completeness(ck.course_clicks(ck.parse_clicks(tb.click_messages(spark, base_dir))))


# ---- messages ---------------------------------------------------------------------


def message_payloads(spark: SparkSession, base_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Payload lines of both message tables: source, msg_id, topic, line."""
    clicks = message_lines(tb.click_messages(spark, base_dir), "click", topics)
    outages = message_lines(tb.outage_messages(spark, base_dir), "outage", topics)
    return clicks.unionByName(outages)


def split_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-field lines of both message tables: source, msg_id, fields."""
    clicks = five_field_lines(tb.click_messages(spark, base_dir), "click")
    outages = five_field_lines(tb.outage_messages(spark, base_dir), "outage")
    return clicks.unionByName(outages)


# ---- the outage log -----------------------------------------------------------------


def _outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return og.parse_outages(tb.outage_messages(spark, base_dir))


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return og.clean_outages(tb.outage_messages(spark, base_dir))


def outage_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed outage reports before any filter."""
    return _outages(spark, base_dir).select(*og.OUTAGE_COLUMNS)


def forward_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return og.forward_intervals(_outages(spark, base_dir)).select(*og.OUTAGE_COLUMNS)


def sustained_outages(spark: SparkSession, base_dir: str, min_seconds: int = og.MIN_OUTAGE_SECONDS) -> DataFrame:
    return og.sustained_outages(_outages(spark, base_dir), min_seconds).select(*og.OUTAGE_COLUMNS)


def valid_status_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return og.valid_status(_outages(spark, base_dir)).select(*og.OUTAGE_COLUMNS)


def outage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed seconds from cut to restoration of every well-formed report."""
    return _outages(spark, base_dir).select("msg_id", "household_id", "duration_s")


def event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Off and on texts of five-field reports and their strict timestamps."""
    return og.five_field_reports(tb.outage_messages(spark, base_dir)).select(
        "msg_id", "off_text", "on_text", "off_ts", "on_ts"
    )


def compact_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return og.compact_times(_clean(spark, base_dir))


def outage_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outage messages that are not clean outages, with a reason."""
    return og.outage_rejects(tb.outage_messages(spark, base_dir))


def outage_log_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean outages as typed rows with their duration."""
    return _clean(spark, base_dir).select(
        "msg_id", "arrival_ts", "household_id", "region", "off_ts", "on_ts", "status", "duration_s"
    )


def yearly_household_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.yearly_outages(_clean(spark, base_dir), "household_id")


def yearly_region_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.yearly_outages(_clean(spark, base_dir), "region")


def outage_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted duration of every clean outage."""
    return og.with_units(_clean(spark, base_dir)).select("msg_id", "household_id", "units", "coefficient")


def same_day_coefficient(spark: SparkSession, base_dir: str) -> DataFrame:
    return og.with_units(og.same_day(_clean(spark, base_dir))).select("msg_id", "units", "coefficient")


def overnight_coefficient(spark: SparkSession, base_dir: str) -> DataFrame:
    return og.with_units(og.overnight(_clean(spark, base_dir))).select("msg_id", "units", "coefficient")


def daily_household_coefficient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted outage duration per day and household."""
    return agg.daily_coefficient(og.with_units(_clean(spark, base_dir)), "household_id")


def daily_region_coefficient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted outage duration per day and region."""
    return agg.daily_coefficient(og.with_units(_clean(spark, base_dir)), "region")


def household_outage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year and household: outages, summed coefficient, summed seconds."""
    return agg.yearly_summary(og.with_units(_clean(spark, base_dir)), "household_id")


def household_interruptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlapping and repeated outage reports merged into the interruptions each household had."""
    return ir.household_interruptions(_clean(spark, base_dir))


def region_outage_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and region: households without power, the time they lost, and the most off at once."""
    return ir.region_outage_load(_clean(spark, base_dir))


def fixed_point_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily household coefficients next to totals truncated per original batch."""
    messages = tb.outage_messages(spark, base_dir)
    numbered = agg.with_original_batch(messages, agg.first_offsets(messages))
    return agg.fixed_point_loss(og.with_units(og.clean_outages(numbered, also=("original_batch",))))


def counter_row_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five counters under their text row keys `<period>_<entity>`.

    Each log is scanned once: its counters are grouping sets of one aggregate.
    """
    clicks = agg.click_counter_sets(ck.course_clicks(ck.parse_clicks(tb.click_messages(spark, base_dir))))
    outages = agg.outage_counter_sets(og.with_units(_clean(spark, base_dir)))
    day = period_prefix(F.col("day"), "day")
    year = F.lpad(F.col("year").cast("string"), 4, "0")
    click_keys = clicks.select(
        F.when(F.col("counter") == "course", "course_day").otherwise("referrer_day").alias("counter"),
        F.concat(day, F.lit("_"), F.coalesce(F.col("course_id").cast("string"), F.col("referrer_host"))).alias("row_key"),
        F.col("click_count").cast("bigint").alias("total_count"),
        F.lit(None).cast("double").alias("coefficient"),
    )
    is_day = F.col("counter") == "household_day"
    outage_keys = outages.select(
        "counter",
        F.concat(
            F.when(is_day, day).otherwise(year), F.lit("_"),
            F.when(F.col("counter") == "region_year", F.col("region")).otherwise(F.col("household_id")),
        ).alias("row_key"),
        F.col("outage_count").cast("bigint").alias("total_count"),
        to_coefficient(F.col("units")).alias("coefficient"),
    )
    return click_keys.unionByName(outage_keys)


# ---- the original 12-hour clock -------------------------------------------------------


def event_times_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Off and on times as the original parser read them (hour 12 as hour 0)."""
    reports = og.five_field_reports(tb.outage_messages(spark, base_dir))
    return og.legacy_clock(reports).select("msg_id", "off_text", "on_text", "off_ts", "on_ts")


def forward_intervals_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    outages = og.parse_outages_legacy(tb.outage_messages(spark, base_dir))
    return og.forward_intervals(outages).select(*og.OUTAGE_COLUMNS)


def sustained_outages_legacy(spark: SparkSession, base_dir: str,
                             min_seconds: int = og.MIN_OUTAGE_SECONDS) -> DataFrame:
    outages = og.parse_outages_legacy(tb.outage_messages(spark, base_dir))
    return og.sustained_outages(outages, min_seconds).select(*og.OUTAGE_COLUMNS)


def yearly_household_outages_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.yearly_outages(og.clean_outages_legacy(tb.outage_messages(spark, base_dir)), "household_id")


def yearly_region_outages_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.yearly_outages(og.clean_outages_legacy(tb.outage_messages(spark, base_dir)), "region")


def compact_times_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    return og.compact_times_legacy(og.clean_outages_legacy(tb.outage_messages(spark, base_dir)))


def same_day_coefficient_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-date outages weighted by the original case table (24-hour clock)."""
    return og.with_legacy_units(og.same_day(_clean(spark, base_dir))).select("msg_id", "units", "coefficient")


def overnight_coefficient_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overnight outages weighted by the original case table (24-hour clock)."""
    return og.with_legacy_units(og.overnight(_clean(spark, base_dir))).select("msg_id", "units", "coefficient")


def daily_household_coefficient_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The original daily household coefficient: legacy clock, then hour mod 12 weights."""
    clean = og.with_legacy_stream_units(og.clean_outages_legacy(tb.outage_messages(spark, base_dir)))
    return agg.daily_coefficient(clean, "household_id")


def outage_coefficients_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-record coefficients exactly as the original jobs computed them.

    `source` is 'stream' for outage messages (legacy clock for the checks,
    hour mod 12 for the weights) and 'archive' for archive lines (legacy
    clock, reversed intervals kept).
    """
    stream = og.with_legacy_stream_units(og.clean_outages_legacy(tb.outage_messages(spark, base_dir)))
    stream = stream.select(
        F.lit("stream").alias("source"), "msg_id", F.col("household_id").alias("entity_id"),
        "off_ts", "on_ts", "units", "coefficient",
    )
    archive = ar.with_archive_units(ar.archive_outages_legacy(tb.outage_archive(spark, base_dir)), legacy=True)
    archive = archive.select(
        F.lit("archive").alias("source"), F.lit(None).cast("bigint").alias("msg_id"), "entity_id",
        "off_ts", "on_ts", "units", "coefficient",
    )
    return stream.unionByName(archive)


# ---- the archive ------------------------------------------------------------------------


def archive_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return ar.archive_records(tb.outage_archive(spark, base_dir))


def archive_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive lines usable for the coefficient, typed."""
    return ar.archive_outages(tb.outage_archive(spark, base_dir))


def daily_archive_coefficient(spark: SparkSession, base_dir: str) -> DataFrame:
    records = ar.with_archive_units(ar.archive_outages(tb.outage_archive(spark, base_dir)))
    return agg.daily_coefficient(records, "entity_id")


def daily_archive_coefficient_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily feeder coefficient with each distinct archive line weighed once.

    An export delivered twice repeats its lines; a line carries its record
    id, so equal lines are one record.  The lines are deduplicated by a
    shuffle on the line itself, which also spreads them for parsing; a hot feeder does not make a hot key there.
    """
    archive = tb.outage_archive(spark, base_dir).dropDuplicates(["line"])
    records = ar.with_archive_units(ar.archive_outages(archive))
    return agg.daily_coefficient(records, "entity_id")


def daily_archive_coefficient_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    records = ar.with_archive_units(ar.archive_outages_legacy(tb.outage_archive(spark, base_dir)), legacy=True)
    return agg.daily_coefficient(records, "entity_id")


def category_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.category_frequency(ar.archive_categories(tb.outage_archive(spark, base_dir)))


def frequency_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.frequency_ranking(category_frequency(spark, base_dir))


def archive_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive lines unusable for the coefficient: line, source_file, reason."""
    return ar.archive_rejects(tb.outage_archive(spark, base_dir))


def daily_category_coefficient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted outage duration per day and cause category, from the archive.

    The same records and weights as the feeder coefficient, keyed by cause, so
    causes can be compared by their impact rather than by their row counts.
    """
    records = ar.with_archive_units(ar.archive_outages(tb.outage_archive(spark, base_dir)))
    return agg.daily_coefficient(records, "category")
