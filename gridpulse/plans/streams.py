"""Streaming queries over a topic export, each a function of (spark, base_dir).

Each run reads the export table as a stream, works through everything
available, and returns the totals read back from its counter tables.  On a
live cluster the same jobs take a Kafka subscription
(`gridpulse.sources.kafka`) and a processing-time trigger.  Queries that stop
and resume land the export in stages, as a topic grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators.aggregates import first_offsets
from gridpulse.session import work_dir
from gridpulse.sinks.counters import CounterSpec, CounterStore
from gridpulse.sources import tables as tb
from gridpulse.sources.groups import ExportGroup
from gridpulse.sources.landing import (
    land_in_rounds, land_messages, landing_stream, offset_window, table_stream, tables_stream,
)
from gridpulse.streaming import jobs, merging
from gridpulse.streaming.click_log import click_log, start_click_log

# The capped rate of the outage stream: 100 messages per second and partition,
# so at most one minute of that per partition in a 60-second micro-batch.
RATE_PER_PARTITION = 100
RATE_WINDOW_SECONDS = 60
CAP_PER_PARTITION = RATE_PER_PARTITION * RATE_WINDOW_SECONDS


def run_click_counters(spark: SparkSession, base_dir: str, name: str = "click-counters",
                       counters: tuple[CounterSpec, ...] = jobs.CLICK_COUNTERS,
                       files_per_batch: int | None = None,
                       compact_every: int | None = jobs.COMPACT_EVERY) -> CounterStore:
    """Drains the click export through the click counter job, for the given counters only."""
    store = jobs.click_store(spark, work_dir(spark, name), counters)
    stream = table_stream(spark, base_dir, "click_messages", tb.CLICK_TOPICS, files_per_batch)
    jobs.run_to_end(jobs.start_click_counters(stream, store, jobs.DRAIN, compact_every=compact_every))
    return store


def run_outage_counters(spark: SparkSession, base_dir: str, legacy: bool = False, name: str = "outage-counters",
                        counters: tuple[CounterSpec, ...] | None = None) -> CounterStore:
    """Drains the outage export through the outage counter job, for the given counters only."""
    store = jobs.outage_store(spark, work_dir(spark, name), legacy, counters)
    stream = table_stream(spark, base_dir, "outage_messages", tb.OUTAGE_TOPICS)
    first = first_offsets(tb.outage_messages(spark, base_dir)) if legacy else None
    jobs.run_to_end(jobs.start_outage_counters(stream, store, jobs.DRAIN, legacy=legacy, first_offsets=first))
    return store


# ---- click counters ---------------------------------------------------------------


def stream_daily_course_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.course_totals(run_click_counters(spark, base_dir, counters=(jobs.COURSE_DAY,)))


def stream_daily_referrer_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.referrer_totals(run_click_counters(spark, base_dir, counters=(jobs.REFERRER_DAY,)))


def click_stream_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.click_counter_rows(run_click_counters(spark, base_dir))


def stream_late_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily course totals keyed by event time; no watermark, days never close."""
    return jobs.course_totals(run_click_counters(spark, base_dir, "late-totals", counters=(jobs.COURSE_DAY,)))


def stream_batch_deltas(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Each committed micro-batch's own course deltas; a batch takes all files there are, or so many."""
    return jobs.batch_deltas(run_click_counters(spark, base_dir, "batch-deltas", (jobs.COURSE_DAY,), files_per_batch,
                                                compact_every=None))


def counter_totals_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of the course counter table, completed batches only."""
    return jobs.course_totals(run_click_counters(spark, base_dir, "totals-read", counters=(jobs.COURSE_DAY,)))


def counter_compaction(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Course totals after folding the first half of the batches into one snapshot."""
    store = run_click_counters(spark, base_dir, "compaction", (jobs.COURSE_DAY,), files_per_batch, compact_every=None)
    last = store.commits().agg({"batch_id": "max"}).first()[0]
    if last is not None:
        store.compact(last // 2)
    return jobs.course_totals(store)


# ---- outage counters ----------------------------------------------------------------


def stream_yearly_household_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.household_year_totals(
        run_outage_counters(spark, base_dir, counters=(jobs.HOUSEHOLD_YEAR,)))


def stream_yearly_region_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.region_year_totals(run_outage_counters(spark, base_dir, counters=(jobs.REGION_YEAR,)))


def stream_daily_household_coefficient(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.household_day_coefficients(
        run_outage_counters(spark, base_dir, counters=(jobs.HOUSEHOLD_DAY_UNITS,)))


def outage_stream_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.outage_counter_rows(run_outage_counters(spark, base_dir))


def stream_yearly_household_outages_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.household_year_totals(
        run_outage_counters(spark, base_dir, legacy=True, counters=(jobs.HOUSEHOLD_YEAR,)))


def stream_yearly_region_outages_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.region_year_totals(run_outage_counters(spark, base_dir, legacy=True, counters=(jobs.REGION_YEAR,)))


def stream_daily_household_coefficient_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each original batch's sums scaled by 10,000 and truncated, as the original store kept them."""
    return jobs.household_day_fixed_point(
        run_outage_counters(spark, base_dir, legacy=True, counters=(jobs.HOUSEHOLD_DAY_FIXED,)))


def outage_stream_counters_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.outage_counter_rows(run_outage_counters(spark, base_dir, legacy=True), legacy=True)


def fixed_point_counter_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed-point coefficient counter: day, household_id, scaled total, coefficient."""
    store = run_outage_counters(spark, base_dir, legacy=True, name="fixed-point",
                                counters=(jobs.HOUSEHOLD_DAY_FIXED,))
    totals = jobs.household_day_scaled(store)
    return totals.select(
        "day", "household_id", "scaled",
        (totals["scaled"].cast("double") / 10_000).alias("coefficient"),
    )


def stream_rate_limited_outages(spark: SparkSession, base_dir: str,
                                rate_per_partition: int = RATE_PER_PARTITION,
                                window_seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """Yearly household counts from a stream read at most `rate x window` messages per partition per batch.

    The export lands in rounds of at most that many offsets per partition, and
    each round is drained before the next one lands (`land_in_rounds`).
    """
    root = work_dir(spark, "rate-limited")
    landing = f"{root}/_landing"
    store = jobs.outage_store(spark, root, counters=(jobs.HOUSEHOLD_YEAR,))
    for _ in land_in_rounds(tb.outage_messages(spark, base_dir), landing, rate_per_partition * window_seconds, f"{root}/_rounds"):
        stream = landing_stream(spark, landing, tb.OUTAGE_TOPICS)
        jobs.run_to_end(jobs.start_outage_counters(stream, store, jobs.DRAIN))
    return jobs.household_year_totals(store.create())


def outage_stream_drain_resume(spark: SparkSession, base_dir: str, stages: int = 2) -> DataFrame:
    """Drains the outage stream, stops, lets the topic grow, and resumes, `stages` times.

    Every run starts from the saved position; the totals count each message once.
    """
    messages = tb.outage_messages(spark, base_dir)
    root = work_dir(spark, "drain-resume")
    landing = f"{root}/_landing"
    store = jobs.outage_store(spark, root)
    for i in range(stages):
        part = offset_window(messages, i / stages, (i + 1) / stages)
        land_messages(part, landing, mode="append")
        stream = landing_stream(spark, landing, tb.OUTAGE_TOPICS)
        jobs.run_to_end(jobs.start_outage_counters(stream, store, jobs.DRAIN))
    return jobs.household_year_totals(store)


def counter_replay_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly household counts of a stream that may die at any point and is started again until it is through.

    Deltas, commits and the stream's position share one folder; a batch that
    runs again replaces its earlier attempt.
    """
    return outage_stream_drain_resume(spark, base_dir, stages=3)


def click_stream_resume(spark: SparkSession, base_dir: str, stages: int = 2) -> DataFrame:
    """Runs the click stream, stops it, lets the topic grow and resumes, `stages` times: daily course totals."""
    messages = tb.click_messages(spark, base_dir)
    root = work_dir(spark, "click-resume")
    landing = f"{root}/_landing"
    store = jobs.click_store(spark, root, (jobs.COURSE_DAY,))
    for i in range(stages):
        land_messages(offset_window(messages, i / stages, (i + 1) / stages), landing, mode="append")
        jobs.run_to_end(jobs.start_click_counters(landing_stream(spark, landing, tb.CLICK_TOPICS), store, jobs.DRAIN))
    return jobs.course_totals(store)


# ---- results that merge -----------------------------------------------------------------


def stream_course_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct visitors per course, by day and over the whole log."""
    table = merging.visitor_table(spark, work_dir(spark, "course-visitors"))
    stream = table_stream(spark, base_dir, "click_messages", tb.CLICK_TOPICS)
    jobs.run_to_end(merging.start_course_visitors(stream, table, jobs.DRAIN))
    return merging.course_visitors(table)


def stream_outage_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of outages and their typical and extreme lengths, per region and year."""
    table = merging.length_table(spark, work_dir(spark, "outage-lengths"))
    stream = table_stream(spark, base_dir, "outage_messages", tb.OUTAGE_TOPICS)
    jobs.run_to_end(merging.start_outage_lengths(stream, table, jobs.DRAIN))
    return merging.outage_length_quantiles(table)


def stream_household_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how long each household was without power, by year."""
    table = merging.interruption_table(spark, work_dir(spark, "reliability"))
    stream = table_stream(spark, base_dir, "outage_messages", tb.OUTAGE_TOPICS)
    jobs.run_to_end(merging.start_interruptions(stream, table, jobs.DRAIN))
    return merging.household_reliability(table)


def stream_click_log_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed click log of both exports, every different line once."""
    root = work_dir(spark, "click-log")
    stream = tables_stream(spark, base_dir, ("click_messages", "click_messages_later"), tb.CLICK_TOPICS)
    jobs.run_to_end(start_click_log(stream, root, jobs.DRAIN))
    return click_log(spark, root)


# ---- message sources ------------------------------------------------------------------


def kafka_source_earliest(spark: SparkSession, base_dir: str,
                          topics: str = "weblog,weblog-mobile,outage-log") -> DataFrame:
    """Every message of the listed topics from the oldest offset, as text lines.

    One stream reads both export tables; its position is kept in the checkpoint.
    """
    root = work_dir(spark, "earliest")
    names = tb.parse_topic_list(topics)
    stream = table_stream(spark, base_dir, "click_messages", names).unionByName(
        table_stream(spark, base_dir, "outage_messages", names))
    lines = stream.select("topic", "kafka_partition", "kafka_offset", stream["payload"].alias("line"))
    out = f"{root}/lines"
    query = (
        lines.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start(out)
    )
    jobs.run_to_end(query)
    return spark.read.schema(lines.schema).parquet(out)


def kafka_source_resume(spark: SparkSession, base_dir: str, group: str = "course-reports",
                        topics: str | None = None) -> DataFrame:
    """What a group reads that subscribed when the first click export was all there was, and then got the later one."""
    names = None if topics is None else tb.parse_topic_list(topics)
    root = work_dir(spark, "groups")
    for export in ("click_messages", "click_messages_later"):
        ExportGroup(spark, root, group).read(tb.read_table(spark, base_dir, export), names)
    return ExportGroup(spark, root, group).lines()
