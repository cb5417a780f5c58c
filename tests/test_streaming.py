"""Counter streams: accumulation, late rows, replays, resumes, compaction and rate caps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridpulse.session import work_dir
from gridpulse.sinks.counters import CounterStore
from gridpulse.sources.landing import land_messages, landing_stream, table_stream
from gridpulse.sources.tables import CLICK_TOPICS, OUTAGE_TOPICS
from gridpulse.plans import jobs as batch_jobs
from gridpulse.streaming import jobs
from tests.support import message_frame
from tests.test_golden_rows import CLICKS, OUTAGES, click, outage

MARCH_1 = dt.date(2022, 3, 1)


def land_file(spark, landing, payloads, topic, start_id):
    message_frame(spark, payloads, topic=topic, start_id=start_id).coalesce(1).write.mode("append").parquet(landing)


def run_clicks(spark, store, landing, **hooks):
    stream = landing_stream(spark, landing, CLICK_TOPICS, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_click_counters(stream, store, jobs.DRAIN, **hooks))


def run_outages(spark, store, landing, legacy=False, **hooks):
    stream = landing_stream(spark, landing, OUTAGE_TOPICS, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_outage_counters(stream, store, jobs.DRAIN, legacy=legacy, **hooks))


def as_dict(df, key_cols, value_col):
    def key(r):
        k = tuple(r[c] for c in key_cols)
        return k[0] if len(k) == 1 else k
    return {key(r): r[value_col] for r in df.collect()}


def test_three_files_accumulate_to_batch_totals(spark):
    root = work_dir(spark, "t-accumulate")
    landing = f"{root}/_landing"
    for i, part in enumerate([CLICKS[:5], CLICKS[5:10], CLICKS[10:]]):
        land_file(spark, landing, part, "weblog", 1 + 100 * i)
    store = jobs.click_store(spark, root)
    run_clicks(spark, store, landing)
    assert jobs.batch_deltas(store).select("batch_id").distinct().count() == 3
    totals = as_dict(jobs.course_totals(store), ["course_id"], "click_count")
    assert totals == {112: 4, 7: 1, -3: 1, 113: 1}


def test_late_row_adds_to_its_own_day(spark):
    root = work_dir(spark, "t-late")
    landing = f"{root}/_landing"
    land_file(spark, landing, [OUTAGES[7]], "outage-log", 1)
    land_file(spark, landing, [OUTAGES[0]], "outage-log", 2)
    store = jobs.outage_store(spark, root)
    run_outages(spark, store, landing)
    days = as_dict(jobs.household_day_coefficients(store), ["day", "household_id"], "coefficient")
    assert days == pytest.approx({(dt.date(2022, 12, 31), "H3"): 0.0875, (MARCH_1, "H1"): 0.0875})


def test_duplicate_lines_count_twice(spark):
    root = work_dir(spark, "t-dup")
    landing = f"{root}/_landing"
    land_file(spark, landing, [CLICKS[0], CLICKS[0]], "weblog", 1)
    store = jobs.click_store(spark, root)
    run_clicks(spark, store, landing)
    assert as_dict(jobs.course_totals(store), ["course_id"], "click_count") == {112: 2}


def _failing_once():
    state = {"armed": True}

    def hook(batch_id, attempt):
        if state["armed"]:
            state["armed"] = False
            raise RuntimeError("stop for the test")

    return hook


@pytest.mark.parametrize("where", ["before_commit", "after_commit"])
def test_replayed_batch_leaves_totals_unchanged(spark, where):
    root = work_dir(spark, "t-replay")
    landing = f"{root}/_landing"
    land_file(spark, landing, CLICKS[:6], "weblog", 1)
    land_file(spark, landing, CLICKS[6:], "weblog", 100)
    store = jobs.click_store(spark, root)
    with pytest.raises(StreamingQueryException):
        run_clicks(spark, store, landing, **{where: _failing_once()})
    run_clicks(spark, store, landing)
    assert as_dict(jobs.course_totals(store), ["course_id"], "click_count") == {112: 4, 7: 1, -3: 1, 113: 1}
    # the first batch was written twice, but counts once
    assert store.commits().where("batch_id = 0").count() == (2 if where == "after_commit" else 1)


def test_resume_adds_only_new_files(spark):
    root = work_dir(spark, "t-resume")
    landing = f"{root}/_landing"
    land_file(spark, landing, [CLICKS[0]], "weblog", 1)
    store = jobs.click_store(spark, root)
    run_clicks(spark, store, landing)
    land_file(spark, landing, [CLICKS[4]], "weblog", 2)
    run_clicks(spark, store, landing)
    assert as_dict(jobs.course_totals(store), ["course_id"], "click_count") == {112: 1, 7: 1}


def test_fixed_point_truncates_per_batch(spark):
    one_hour = outage("H1", "east", "01:00:00", "02:00:00")
    totals = {}
    for legacy in (False, True):
        root = work_dir(spark, "t-fixed")
        landing = f"{root}/_landing"
        land_file(spark, landing, [one_hour], "outage-log", 1)
        land_file(spark, landing, [one_hour], "outage-log", 6_002)  # the original service's next batch
        store = jobs.outage_store(spark, root, legacy=legacy)
        run_outages(spark, store, landing, legacy=legacy)
        read = jobs.household_day_scaled(store) if legacy else store.totals("household_day")
        totals[legacy] = read.first()[-1]
    assert totals[False] * 10_000 // 1_152_000 == 875
    assert totals[True] == 874


def test_uncommitted_batch_is_ignored_and_compaction_keeps_totals(spark):
    root = work_dir(spark, "t-store")
    store = CounterStore(spark, root, [jobs.COURSE_DAY]).create()
    rows = lambda n: spark.createDataFrame([(MARCH_1, 1, n)], "day date, course_id int, click_count bigint")
    for b in range(4):
        store.write_delta("course_day", rows(10 ** b), b, f"a{b}")
        store.commit(b, f"a{b}")
    store.write_delta("course_day", rows(10_000), 4, "a4")  # written, never committed
    total = lambda: store.totals("course_day").first()["click_count"]
    assert total() == 1111
    assert store.compact(2) == 2
    assert total() == 1111
    assert store.compact(2) is None  # again: nothing new to fold
    assert total() == 1111
    store.write_delta("course_day", rows(7), 6, "a6")
    store.commit(6, "a6")
    assert store.compact(6) == 3  # batch 4 and 5 are missing: stop before them
    assert total() == 1118


def test_rate_cap_per_partition(spark):
    root = work_dir(spark, "t-rate")
    landing = f"{root}/_landing"
    payloads = [click("/class/1.html")] * 23
    rows = []
    frame = message_frame(spark, payloads)
    for p in range(3):
        rows.append(frame.withColumn("kafka_partition", F.lit(p)).withColumn("msg_id", F.col("msg_id") + 100 * p))
    messages = rows[0].unionByName(rows[1]).unionByName(rows[2])
    land_messages(messages, landing, max_rows_per_file=5, files=3)
    seen = []

    def record(batch, batch_id):
        seen.extend((batch_id, r["kafka_partition"], r["n"], r["lo"], r["hi"])
                    for r in batch.groupBy("kafka_partition").agg(
                        F.count(F.lit(1)).alias("n"), F.min("kafka_offset").alias("lo"),
                        F.max("kafka_offset").alias("hi")).collect())

    stream = landing_stream(spark, landing, CLICK_TOPICS, max_files_per_trigger=1)
    q = stream.writeStream.foreachBatch(record).option("checkpointLocation", f"{root}/_checkpoint").trigger(
        availableNow=True).start()
    jobs.run_to_end(q)
    assert max(n for _, _, n, _, _ in seen) <= 5
    assert sum(n for _, _, n, _, _ in seen) == 69
    for _, _, n, lo, hi in seen:
        assert hi - lo + 1 == n  # each batch reads a contiguous offset range of a partition


def test_stream_compacts_as_it_goes(spark):
    root = work_dir(spark, "t-autocompact")
    landing = f"{root}/_landing"
    for i in range(5):
        land_file(spark, landing, [CLICKS[0], CLICKS[4]], "weblog", 1 + 10 * i)
    store = jobs.click_store(spark, root)
    stream = landing_stream(spark, landing, CLICK_TOPICS, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_click_counters(stream, store, jobs.DRAIN, compact_every=2))
    assert store.compacted_through() == 4
    assert as_dict(jobs.course_totals(store), ["course_id"], "click_count") == {112: 5, 7: 5}
    assert store.deltas("course_day").select("batch_id").distinct().count() == 1


@pytest.mark.parametrize("partitions", [2, 16])
def test_legacy_totals_follow_original_batches_however_the_stream_is_cut(spark, sf_small, partitions):
    """The whole outage table in several micro-batches, against SQL that truncates per original batch.

    Offsets are spread out for the test, so that a small table spans several original batches.
    """
    import duckdb

    from gridpulse.operators.aggregates import first_offsets
    from gridpulse.plans.batch_sql import FIXED_POINT_COUNTER_SQL
    from gridpulse.sources import tables as tb

    messages = tb.outage_messages(spark, sf_small).withColumn("kafka_offset", F.col("kafka_offset") * 150)
    root = work_dir(spark, "t-fixed-whole")
    landing = f"{root}/_landing"
    land_messages(messages, landing, max_rows_per_file=partitions * 50, files=4)
    store = jobs.outage_store(spark, root, legacy=True)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        run_outages(spark, store, landing, legacy=True, first_offsets=first_offsets(messages), compact_every=3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert store.commits().where("kind = 'batch' and batch_id >= 0").count() >= 2

    con = duckdb.connect()
    con.execute(f"CREATE VIEW outage_messages AS SELECT * REPLACE (kafka_offset * 150 AS kafka_offset) "
                f"FROM read_parquet('{sf_small}/outage_messages.parquet')")
    want = {(r[0], r[1]): r[2] for r in con.sql(FIXED_POINT_COUNTER_SQL).fetchall()}
    assert len(want) > 100
    assert as_dict(jobs.household_day_scaled(store), ["day", "household_id"], "scaled") == want
    coefficients = {k: v / 10_000 for k, v in want.items()}
    assert as_dict(jobs.household_day_fixed_point(store), ["day", "household_id"], "coefficient") == coefficients
    rows = jobs.outage_counter_rows(store, legacy=True)
    assert as_dict(rows.where("counter = 'household_day'"), ["day", "household_id"], "coefficient") == coefficients
    years = as_dict(rows.where("counter = 'household_year'"), ["year", "household_id"], "outage_count")
    assert years == as_dict(jobs.household_year_totals(store), ["year", "household_id"], "outage_count")


def test_one_write_feeds_every_table_and_all_totals_agree(spark):
    root = work_dir(spark, "t-shared")
    store = jobs.outage_store(spark, root).create()
    assert store.all_totals().count() == 0  # a new store reads as empty
    day = dt.date(2026, 12, 3)
    rows = spark.createDataFrame(
        [
            ("household_year", 2026, day, "H1", "east", 2, 99),  # units do not belong to this table
            ("region_year", 2026, None, None, "east", 3, None),
            ("household_day", None, day, "H1", "north", None, 1_152_000),  # nor does a region here
            ("not_a_table", 2026, day, "H9", "west", 7, 7),
        ],
        "counter string, year int, day date, household_id string, region string, outage_count bigint, units bigint",
    )
    for batch_id in (0, 1):
        store.write_deltas(rows, batch_id, f"a{batch_id}")
        store.commit(batch_id, f"a{batch_id}")
    assert store.totals("household_year").collect() == [(2026, "H1", 4)]
    assert store.totals("region_year").collect() == [(2026, "east", 6)]
    assert store.totals("household_day").collect() == [(day, "H1", 2_304_000)]
    every = {r["counter"]: r.asDict() for r in store.all_totals().collect()}
    assert set(every) == {"household_year", "region_year", "household_day"}
    assert every["household_year"]["units"] is None and every["household_year"]["day"] is None
    assert every["household_day"]["region"] is None and every["household_day"]["outage_count"] is None
    assert store.compact(1) == 1
    assert {r["counter"]: r.asDict() for r in store.all_totals().collect()} == every


def test_tables_of_a_store_agree_on_column_types(spark):
    from pyspark.sql import types as T

    from gridpulse.sinks.counters import CounterSpec

    clash = CounterSpec("by_day_text", (("day", T.StringType()),), "n")
    with pytest.raises(ValueError, match="day"):
        CounterStore(spark, work_dir(spark, "t-clash"), [jobs.COURSE_DAY, clash])
    keyed_by_a_measure = CounterSpec("by_count", (("click_count", T.LongType()),), "n")
    with pytest.raises(ValueError, match="click_count"):
        CounterStore(spark, work_dir(spark, "t-clash"), [jobs.COURSE_DAY, keyed_by_a_measure])


def test_commit_times_are_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    store = CounterStore(spark, work_dir(spark, "t-utc"), [jobs.COURSE_DAY]).create()
    try:
        for batch_id, zone in enumerate(("America/Los_Angeles", "Asia/Tokyo")):
            spark.conf.set("spark.sql.session.timeZone", zone)
            store.commit(batch_id, f"a{batch_id}")
            stamp = store.commits().where(F.col("batch_id") == batch_id).first()["committed_at"]
            utc_now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            assert abs((utc_now - stamp).total_seconds()) < 120, (zone, stamp, utc_now)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_batch_deltas_sum_to_the_daily_totals(spark, sf_small):
    from gridpulse.plans import batch_sql, streams
    from tests.support import duck

    base = work_dir(spark, "t-folder-table")
    spark.read.parquet(f"{sf_small}/click_messages.parquet").repartition(3).write.parquet(f"{base}/click_messages.parquet")
    deltas = streams.stream_batch_deltas(spark, base, files_per_batch=1)
    assert deltas.select("batch_id").distinct().count() > 1
    assert deltas.where("click_count <= 0").count() == 0
    summed = as_dict(deltas.groupBy("day", "course_id").agg(F.sum("click_count").alias("n")), ["day", "course_id"], "n")
    want = {(r[0], r[1]): r[2] for r in duck(sf_small).sql(batch_sql.DAILY_COURSE_CLICKS_SQL).fetchall()}
    assert summed == want


def test_rounds_cap_every_partition_and_keep_offset_order(spark):
    from gridpulse.sources.landing import land_in_rounds

    root = work_dir(spark, "t-rounds")
    landing = f"{root}/_landing"
    frame = message_frame(spark, [click("/class/1.html")] * 23)
    sizes = {0: 23, 1: 7, 2: 12}  # partitions of unequal length, offsets from 101
    parts = [
        frame.where(F.col("msg_id") < F.lit(1 + n).cast("bigint"))
        .withColumn("kafka_partition", F.lit(p))
        .withColumn("kafka_offset", F.col("kafka_offset") + 100)
        .withColumn("msg_id", F.col("msg_id") + 100 * p)
        for p, n in sizes.items()
    ]
    messages = parts[0].unionByName(parts[1]).unionByName(parts[2])
    seen = []

    def record(batch, batch_id):
        seen.extend((batch_id, r["kafka_partition"], r["n"], r["lo"], r["hi"])
                    for r in batch.groupBy("kafka_partition").agg(
                        F.count(F.lit(1)).alias("n"), F.min("kafka_offset").alias("lo"),
                        F.max("kafka_offset").alias("hi")).collect())

    rounds = 0
    for _ in land_in_rounds(messages, landing, 5, f"{root}/_rounds"):
        rounds += 1
        stream = landing_stream(spark, landing, CLICK_TOPICS)
        q = stream.writeStream.foreachBatch(record).option("checkpointLocation", f"{root}/_checkpoint").trigger(
            availableNow=True).start()
        jobs.run_to_end(q)
    assert rounds == 5
    assert max(n for _, _, n, _, _ in seen) <= 5
    for p, n in sizes.items():
        ranges = sorted((b, lo, hi) for b, part, _, lo, hi in seen if part == p)
        # batch after batch, each partition's offsets follow on without a gap or a step back
        assert [lo for _, lo, _ in ranges] == list(range(101, 101 + n, 5))
        assert all(hi == lo + min(5, 101 + n - lo) - 1 for _, lo, hi in ranges)


def test_readers_never_open_uncommitted_folders(spark):
    import os

    root = work_dir(spark, "t-unlisted")
    store = CounterStore(spark, root, [jobs.COURSE_DAY]).create()
    rows = spark.createDataFrame([(MARCH_1, 1, 5)], "day date, course_id int, click_count bigint")
    store.write_delta("course_day", rows, 0, "a0")
    store.commit(0, "a0")
    # an attempt that died mid-write, leaving a broken file behind (made up for the test)
    broken = store.batch_path(1, "dead").removeprefix("file:")
    os.makedirs(f"{broken}/counter=course_day")
    with open(f"{broken}/counter=course_day/part-00000.parquet", "wb") as f:
        f.write(b"not parquet")
    assert store.totals("course_day").collect() == [(MARCH_1, 1, 5)]


def test_a_file_of_any_age_counts(spark, tmp_path):
    import os
    import time

    table = str(tmp_path / "click_messages.parquet")
    store = jobs.click_store(spark, work_dir(spark, "t-age"), (jobs.COURSE_DAY,))

    def run():
        stream = table_stream(spark, str(tmp_path), "click_messages", CLICK_TOPICS)
        jobs.run_to_end(jobs.start_click_counters(stream, store, jobs.DRAIN))
        return store.totals("course_day").agg(F.sum("click_count")).first()[0]

    land_file(spark, table, [click("/class/1.html")] * 2, "weblog", 1)
    assert run() == 2
    before = set(os.listdir(table))
    land_file(spark, table, [click("/class/1.html")] * 3, "weblog", 10)
    old = time.time() - 8 * 86400
    for name in set(os.listdir(table)) - before:
        os.utime(os.path.join(table, name), (old, old))
    assert run() == 5


def test_only_the_wanted_counter_is_written(spark, sf_small):
    from gridpulse.plans import streams

    store = streams.run_outage_counters(spark, sf_small, counters=(jobs.REGION_YEAR,))
    assert [r[0] for r in store.all_totals().select("counter").distinct().collect()] == ["region_year"]


def test_archive_reports_from_path_to_path(spark, tmp_path):
    """Lines made up for the test, in two files with different line ends."""
    (tmp_path / "in").mkdir()
    line = "1\tFDR-{}\tNorth, upper\t{}\t20270101010000\t20270101020000\tnote\t2"
    (tmp_path / "in" / "a.txt").write_bytes("\r\n".join([line.format("1", "storm"), line.format("1", "storm"), "x"]).encode())
    (tmp_path / "in" / "b.txt").write_bytes((line.format("a,b", "tree") + "\n").encode())
    out = str(tmp_path / "out")
    batch_jobs.write_archive_reports(spark, str(tmp_path / "in"), out)
    hour = 3600 * 14 / 1_152_000
    got = {(r.report, r.entry): r.amount for r in batch_jobs.read_archive_reports(spark, out).collect()}
    assert got == {("coefficient", "20270101_FDR-1"): 2 * hour, ("coefficient", "20270101_FDR-a,b"): hour,
                   ("category", "storm"): 2.0, ("category", "tree"): 1.0}
    with pytest.raises(FileExistsError):
        batch_jobs.write_archive_reports(spark, str(tmp_path / "in"), out)
