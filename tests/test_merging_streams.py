"""Streams whose results merge: visitor and length sketches, joined spans, a log without repeats, group positions."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridpulse.plans import streams, streams_sql
from gridpulse.session import work_dir
from gridpulse.sinks.counters import CounterStore
from gridpulse.sources.groups import ExportGroup
from gridpulse.sources.landing import landing_stream
from gridpulse.streaming import jobs, merging
from gridpulse.streaming.click_log import click_log, start_click_log
from tests.support import assert_same_rows, duck, message_frame
from tests.test_golden_rows import click


def land(spark, landing, payloads, start_id, topic="weblog"):
    message_frame(spark, payloads, topic=topic, start_id=start_id).coalesce(1).write.mode("append").parquet(landing)


def drain(spark, landing, start, table, **hooks):
    jobs.run_to_end(start(landing_stream(spark, landing, max_files_per_trigger=1), table, jobs.DRAIN, **hooks))


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name, sql", [
    ("stream_household_reliability", streams_sql.HOUSEHOLD_RELIABILITY_SQL),
    ("stream_click_log_once", streams_sql.CLICK_LOG_ONCE_SQL),
    ("kafka_source_resume", streams_sql.RESUMED_MESSAGES_SQL),
])
def test_stream_equals_reference_sql(spark, request, name, sql, tables):
    base = request.getfixturevalue(tables)
    assert assert_same_rows(getattr(streams, name)(spark, base), duck(base), sql) > 0


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_visitor_counts_are_within_ten_percent(spark, request, tables):
    base = request.getfixturevalue(tables)
    want = {(r[0], r[1]): r[2] for r in duck(base).sql(streams_sql.COURSE_VISITORS_SQL).fetchall()}
    got = {(r.course_id, r.day): r.visitor_count for r in streams.stream_course_visitors(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(3, 0.1 * n) for k, n in want.items())


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_length_quantiles_are_within_two_percent_of_rank(spark, request, tables):
    from gridpulse.plans.batch_sql import OUTAGE_LINES_CTE

    base = request.getfixturevalue(tables)
    lengths = {}
    for year, region, length in duck(base).sql(f"WITH {OUTAGE_LINES_CTE} SELECT year(off_ts), region, duration_s FROM clean").fetchall():
        lengths.setdefault((year, region), []).append(length)
    rows = streams.stream_outage_length_quantiles(spark, base).collect()
    assert {(r.year, r.region): r.outage_count for r in rows} == {k: len(v) for k, v in lengths.items()}
    for r in rows:
        own = lengths[r.year, r.region]
        for q, value in ((0.5, r.median_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert sum(x < value for x in own) <= (q + 0.02) * len(own)
            assert sum(x <= value for x in own) >= (q - 0.02) * len(own)


def failing_once():
    armed = [True]

    def hook(batch_id, attempt):
        if armed:
            armed.clear()
            raise RuntimeError("stop for the test")

    return hook


@pytest.mark.parametrize("where", ["before_commit", "after_commit"])
def test_visitors_merge_over_replays_late_lines_and_compaction(spark, where):
    """Visitors are made up for the test; half come back in each later file, the last file is a month late."""
    root = work_dir(spark, "t-visitors")
    line = "10.0.{}.{}\t2022-0{}-01 10:00:00\tGET /class/5.html HTTP/1.1\t200\t-"
    for i, month in enumerate((3, 3, 2)):
        land(spark, f"{root}/_landing", [line.format(v // 250, v % 250, month) for v in range(500 * i, 500 * i + 1000)], 1 + 2000 * i)
    table = merging.visitor_table(spark, root)
    with pytest.raises(StreamingQueryException):
        drain(spark, f"{root}/_landing", merging.start_course_visitors, table, **{where: failing_once()})
    drain(spark, f"{root}/_landing", merging.start_course_visitors, table, compact_every=1)
    assert table.compacted_through() == 2
    got = {r.day: r.visitor_count for r in merging.course_visitors(table).collect()}
    want = {dt.date(2022, 3, 1): 1500, dt.date(2022, 2, 1): 1000, None: 2000}
    assert got.keys() == want.keys() and all(abs(got[k] - n) < 0.1 * n for k, n in want.items())


def test_a_late_report_bridges_two_interruptions(spark):
    root = work_dir(spark, "t-bridge")
    report = "H1\teast\t2022-12-31 {}\t{}\t0"
    first = [report.format("20:00:00", "2022-12-31 21:00:00"), report.format("23:00:00", "2023-01-01 01:00:00"),
             report.format("10:00:00", "2022-12-31 10:02:59")]  # too short to count
    table = merging.interruption_table(spark, root)
    land(spark, f"{root}/_landing", first, 1)
    drain(spark, f"{root}/_landing", merging.start_interruptions, table)
    assert merging.household_reliability(table).collect() == [("H1", 2022, 2, 3 * 3600, 2 * 3600)]
    land(spark, f"{root}/_landing", [report.format("21:00:00", "2022-12-31 23:00:00")] * 2, 100)  # touches both
    drain(spark, f"{root}/_landing", merging.start_interruptions, table, compact_every=1)
    assert merging.household_reliability(table).collect() == [("H1", 2022, 1, 5 * 3600, 5 * 3600)]


def test_log_keeps_lines_once_over_restarts(spark):
    root = work_dir(spark, "t-log")
    one, two = click("/class/1.html"), click("/class/2.html")
    for i, lines in enumerate(([one, one, two], [two, one + "\t", "broken"], [one])):
        land(spark, f"{root}/_landing", lines, 1 + 10 * i)
        jobs.run_to_end(start_click_log(landing_stream(spark, f"{root}/_landing"), root, jobs.DRAIN))
    assert sorted(r.course_id for r in click_log(spark, root).collect()) == [1, 1, 2]  # a trailing tab makes another line


def test_groups_keep_their_own_positions(spark):
    root = work_dir(spark, "t-groups")
    export = lambda first, n, **parts: message_frame(spark, [f"line {i}" for i in range(first, first + n)], start_id=first).withColumns(
        {c: F.lit(v).cast("int") for c, v in parts.items()})
    read = lambda group: sorted(r.kafka_offset for r in group.lines().collect())
    early, late = ExportGroup(spark, root, "a/b"), ExportGroup(spark, root, "late")
    early.read(export(1, 5))
    assert read(early) == []  # nothing is newer than the newest message
    early.read(export(4, 5))
    late.read(export(4, 5))
    assert read(early) == [6, 7, 8] and read(late) == []
    early.read(export(4, 5))  # the same export again
    again = ExportGroup(spark, root, "a/b")
    again.read(export(7, 3).unionByName(export(1, 2, kafka_partition=9)))  # a partition that is new
    assert read(again) == [1, 2, 6, 7, 8, 9]
    late.read(export(1, 9), topics=["another"])
    assert read(late) == []


def test_totals_read_opens_no_commit_before_the_snapshot(spark, monkeypatch):
    from gridpulse.sinks import commits

    monkeypatch.setattr(commits, "RANGE", 3)
    store = CounterStore(spark, work_dir(spark, "t-commits"), [jobs.COURSE_DAY]).create()
    rows = spark.createDataFrame([(dt.date(2022, 3, 1), 1, 1)], "day date, course_id int, click_count bigint")
    for b in range(12):
        store.write_delta("course_day", rows, b, f"a{b}")
        store.commit(b, f"a{b}")
        if b == 7:
            assert store.compact(7) == 7
    later = store._batches_after(store.compacted_through())
    listed = {int(re.search(r"/batch_range=(\d+)/", f)[1]) for f in later.inputFiles()}
    assert listed == {2, 3}  # from the snapshot's range on
    plan = later._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan  # and of these only later batches are opened
    assert store.totals("course_day").first()["click_count"] == 12


@pytest.mark.parametrize("first", [0, 9, 10, 199, 12345, 999])
def test_range_pattern_takes_this_and_later_names(first):
    from fnmatch import fnmatchcase

    from gridpulse.sinks.commits import _names_from

    patterns = _names_from(f"{first:06d}")[1:-1].split(",")
    for n in [*range(0, 2100, 7), 9, 10, 198, 199, 200, 12344, 12345, 12346, 20000, 999999]:
        assert any(fnmatchcase(f"{n:06d}", p) for p in patterns) == (n >= first)
