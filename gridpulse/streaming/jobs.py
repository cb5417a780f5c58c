"""Streaming counter jobs over message streams.

Each job reads a message stream (a Kafka subscription or a landing folder),
cleans every micro-batch with the same transforms as the batch jobs, and adds
the batch's per-key deltas to durable counter tables (see
`gridpulse.sinks.counters`).  Keys come from event time, so a line of any age
adds to its own day or year: there is no watermark and periods never close.

One micro-batch = one parse, one aggregate for all its counters (grouping
sets), one partitioned write of all their deltas, then one commit row.  A
batch that runs again writes a new attempt and replaces the earlier one for
readers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridpulse.functions.coefficient import to_coefficient, to_fixed_point
from gridpulse.operators import aggregates as agg
from gridpulse.operators import clicks as ck
from gridpulse.operators import outages as og
from gridpulse.sinks.commits import CommittedBatches, new_attempt
from gridpulse.sinks.counters import CounterSpec, CounterStore

DEFAULT_TRIGGER = "60 seconds"
#: Every so many batches, earlier deltas are folded into one snapshot.
COMPACT_EVERY = 100

COURSE_DAY = CounterSpec("course_day", (("day", T.DateType()), ("course_id", T.IntegerType())), "click_count")
REFERRER_DAY = CounterSpec(
    "referrer_day", (("day", T.DateType()), ("referrer_host", T.StringType())), "click_count"
)
HOUSEHOLD_YEAR = CounterSpec(
    "household_year", (("year", T.IntegerType()), ("household_id", T.StringType())), "outage_count"
)
REGION_YEAR = CounterSpec("region_year", (("year", T.IntegerType()), ("region", T.StringType())), "outage_count")
HOUSEHOLD_DAY_UNITS = CounterSpec(
    "household_day", (("day", T.DateType()), ("household_id", T.StringType())), "units"
)
#: Exact units by original batch: each batch's share is truncated when the totals are read.
HOUSEHOLD_DAY_FIXED = CounterSpec(
    "household_day_fixed",
    (("day", T.DateType()), ("household_id", T.StringType()), ("original_batch", T.LongType())), "units"
)

CLICK_COUNTERS = (COURSE_DAY, REFERRER_DAY)
OUTAGE_COUNTERS = (HOUSEHOLD_YEAR, REGION_YEAR, HOUSEHOLD_DAY_UNITS)
OUTAGE_COUNTERS_LEGACY = (HOUSEHOLD_YEAR, REGION_YEAR, HOUSEHOLD_DAY_FIXED)

BatchHook = Callable[[int, str], None]


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run: every `processing_time`, or all available data then stop."""

    processing_time: str | None = DEFAULT_TRIGGER
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.processing_time)


DRAIN = Trigger(processing_time=None, available_now=True)


def click_store(spark: SparkSession, root: str,
                counters: tuple[CounterSpec, ...] = CLICK_COUNTERS) -> CounterStore:
    """Counter tables of the click job; it computes and writes only these."""
    return CounterStore(spark, root, counters)


def outage_store(spark: SparkSession, root: str, legacy: bool = False,
                 counters: tuple[CounterSpec, ...] | None = None) -> CounterStore:
    """Counter tables of the outage job, by default all; it computes and writes only these."""
    return CounterStore(spark, root, counters or (OUTAGE_COUNTERS_LEGACY if legacy else OUTAGE_COUNTERS))


def run_batches(stream: DataFrame, store: CommittedBatches, body: Callable[[DataFrame, int, str], None],
                trigger: Trigger, before_commit: BatchHook | None = None, query_name: str | None = None,
                after_commit: BatchHook | None = None, compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Feeds a stream to a store of committed batches; `body` writes one batch under a given attempt."""
    def process(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        body(batch, batch_id, attempt)
        if before_commit is not None:
            before_commit(batch_id, attempt)
        store.commit(batch_id, attempt)
        if after_commit is not None:
            after_commit(batch_id, attempt)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            # Between micro-batches nothing else writes, so every earlier batch
            # is committed; folding them keeps the totals read bounded.
            store.compact(batch_id)

    store.create()
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", store.checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return trigger.apply(writer).start()


# Counter names of the grouping-set rows, and the tables they feed.
CLICK_SET_TABLES = {"course": COURSE_DAY.name, "referrer": REFERRER_DAY.name}


def click_counter_batch(store: CounterStore, batch: DataFrame, batch_id: int, attempt: str,
                        counters: tuple[str, ...] = ("course_day", "referrer_day")) -> None:
    """Writes one micro-batch's course and referrer deltas.

    Both counters come from one aggregate (grouping sets) and are written by
    one job, partitioned by table: the batch is read and parsed once.
    """
    wanted = [s for s, t in CLICK_SET_TABLES.items() if t in counters]
    sets = agg.click_counter_sets(ck.course_clicks(ck.parse_clicks(batch)), wanted)
    table = F.col("counter")
    for set_name, table_name in CLICK_SET_TABLES.items():
        table = F.when(F.col("counter") == set_name, F.lit(table_name)).otherwise(table)
    store.write_deltas(sets.withColumn("counter", table), batch_id, attempt)


def start_click_counters(stream: DataFrame, store: CounterStore, trigger: Trigger = Trigger(),
                         before_commit: BatchHook | None = None,
                         query_name: str | None = None,
                         after_commit: BatchHook | None = None,
                         compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Daily course clicks and daily referrer clicks from a click message stream.

    `before_commit` and `after_commit` are called around a batch's commit
    (for metrics or alerts); an exception there stops the query.  With
    `compact_every=n`, every n-th batch folds all earlier deltas into one
    snapshot, so reading the totals costs the same after a year as after a day.
    """
    counters = tuple(store.specs)

    def body(batch: DataFrame, batch_id: int, attempt: str) -> None:
        click_counter_batch(store, batch, batch_id, attempt, counters)

    return run_batches(stream, store, body, trigger, before_commit, query_name, after_commit, compact_every)


def outage_counter_batch(store: CounterStore, batch: DataFrame, batch_id: int, attempt: str,
                         legacy: bool = False, first_offsets: DataFrame | None = None) -> None:
    """Writes one micro-batch's household, region and coefficient deltas in one job."""
    original = ("original_batch",) if HOUSEHOLD_DAY_FIXED.name in store.specs else ()
    if legacy:
        if original:
            batch = agg.with_original_batch(batch, first_offsets)
        clean = og.with_legacy_stream_units(og.clean_outages_legacy(batch, also=original))
    else:
        clean = og.with_units(og.clean_outages(batch))
    wanted = [HOUSEHOLD_DAY_UNITS.name if t == HOUSEHOLD_DAY_FIXED.name else t for t in store.specs]
    sets = agg.outage_counter_sets(clean, wanted, day_keys=original)
    if legacy:
        is_day = F.col("counter") == HOUSEHOLD_DAY_UNITS.name
        sets = sets.withColumn("counter", F.when(is_day, HOUSEHOLD_DAY_FIXED.name).otherwise(F.col("counter")))
    store.write_deltas(sets, batch_id, attempt)


def start_outage_counters(stream: DataFrame, store: CounterStore, trigger: Trigger = Trigger(),
                          legacy: bool = False, before_commit: BatchHook | None = None,
                          query_name: str | None = None,
                          after_commit: BatchHook | None = None,
                          compact_every: int | None = COMPACT_EVERY,
                          first_offsets: DataFrame | None = None) -> StreamingQuery:
    """Yearly household and region outage counts and the daily household coefficient.

    The legacy coefficient is truncated per original batch, which the offsets
    decide: `first_offsets` has the first one of each topic partition (`topic,
    kafka_partition, first_offset`), by default 0.
    """

    def body(batch: DataFrame, batch_id: int, attempt: str) -> None:
        outage_counter_batch(store, batch, batch_id, attempt, legacy, first_offsets)

    return run_batches(stream, store, body, trigger, before_commit, query_name, after_commit, compact_every)


def run_to_end(query: StreamingQuery) -> None:
    """Waits for a drain trigger to finish; raises the stream's failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# ---- reading the counters back ---------------------------------------------------


def course_totals(store: CounterStore) -> DataFrame:
    return store.totals("course_day").select("day", "course_id", "click_count")


def referrer_totals(store: CounterStore) -> DataFrame:
    return store.totals("referrer_day").select("day", "referrer_host", "click_count")


def household_year_totals(store: CounterStore) -> DataFrame:
    return store.totals("household_year").select("year", "household_id", "outage_count")


def region_year_totals(store: CounterStore) -> DataFrame:
    return store.totals("region_year").select("year", "region", "outage_count")


def household_day_coefficients(store: CounterStore) -> DataFrame:
    """Exact unit totals scaled to the coefficient on read."""
    return store.totals("household_day").select(
        "day", "household_id", to_coefficient(F.col("units")).alias("coefficient")
    )


def household_day_scaled(store: CounterStore) -> DataFrame:
    """day, household_id, scaled: each original batch's coefficient x 10,000, truncated, then added up."""
    return store.totals("household_day_fixed").groupBy("day", "household_id").agg(
        F.sum(to_fixed_point(F.col("units"))).alias("scaled"))


def household_day_fixed_point(store: CounterStore) -> DataFrame:
    """The fixed-point counter (x 10,000, truncated per original batch) as a coefficient."""
    return household_day_scaled(store).select(
        "day", "household_id", agg.fixed_point_total(F.col("scaled")).alias("coefficient")
    )


def click_counter_rows(store: CounterStore) -> DataFrame:
    """Both click counters in one frame: counter, day, course_id, referrer_host, click_count.

    Read with one scan and one aggregate over both tables.
    """
    counter = F.col("counter")
    for set_name, table_name in CLICK_SET_TABLES.items():
        counter = F.when(F.col("counter") == table_name, F.lit(set_name)).otherwise(counter)
    return store.all_totals().select(
        counter.alias("counter"), "day", "course_id", "referrer_host", "click_count"
    )


def outage_counter_rows(store: CounterStore, legacy: bool = False) -> DataFrame:
    """All three outage counters in one frame, unused columns null.

    Read with one scan and one aggregate over the three tables.
    """
    totals = store.all_totals()
    if legacy:
        totals = totals.groupBy("counter", "year", "day", "household_id", "region").agg(
            F.sum("outage_count").alias("outage_count"), F.sum(to_fixed_point(F.col("units"))).alias("scaled"))
        coefficient = agg.fixed_point_total(F.col("scaled"))
        counter = F.when(F.col("counter") == HOUSEHOLD_DAY_FIXED.name, F.lit(HOUSEHOLD_DAY_UNITS.name))
    else:
        coefficient = to_coefficient(F.col("units"))
        counter = F.lit(None)
    return totals.select(
        F.coalesce(counter, F.col("counter")).alias("counter"), "year", "day", "household_id", "region",
        "outage_count", coefficient.cast("double").alias("coefficient"),
    )


def batch_deltas(store: CounterStore) -> DataFrame:
    """Committed per-batch course deltas: batch_id, day, course_id, click_count."""
    return store.deltas("course_day").select("batch_id", "day", "course_id", "click_count")
