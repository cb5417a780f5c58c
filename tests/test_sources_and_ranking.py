"""Subscription options, staged landing windows and the distributed ranking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridpulse.functions.times import compact_stamp, compact_stamp_12h
from gridpulse.operators.aggregates import global_rank
from gridpulse.sources.kafka import kafka_options
from gridpulse.sources.landing import offset_window
from gridpulse.sources.tables import parse_topic_list
from tests.support import message_frame


def test_earliest_subscription_options():
    opts = kafka_options("b1:9092,b2:9092", "weblog,weblog-mobile", "earliest")
    assert opts["subscribe"] == "weblog,weblog-mobile"
    assert opts["startingOffsets"] == "earliest"
    assert "groupIdPrefix" not in opts


def test_group_subscription_starts_at_newest_and_caps_per_trigger():
    opts = kafka_options("b:9092", ["weblog"], "latest", group="click-counters", max_offsets_per_trigger=6000 * 8)
    assert opts["startingOffsets"] == "latest"
    assert opts["groupIdPrefix"] == "click-counters"
    assert opts["maxOffsetsPerTrigger"] == "48000"


def test_topic_list_is_exact_and_non_empty():
    assert parse_topic_list("weblog,,outage-log") == ["weblog", "outage-log"]
    with pytest.raises(ValueError):
        parse_topic_list("")
    with pytest.raises(ValueError):
        kafka_options("b:9092", "weblog", "oldest")


def test_offset_windows_split_every_partition_exactly_once(spark):
    frame = message_frame(spark, [f"line {i}" for i in range(50)])
    parts = frame.unionByName(frame.withColumn("kafka_partition", F.lit(1)))
    halves = [offset_window(parts, 0.0, 0.5), offset_window(parts, 0.5, 1.0)]
    ids = [sorted((r["kafka_partition"], r["kafka_offset"]) for r in h.collect()) for h in halves]
    assert len(ids[0]) + len(ids[1]) == 100
    assert not set(ids[0]) & set(ids[1])
    assert max(o for _, o in ids[0]) < min(o for _, o in ids[1])


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_rank_matches_a_full_sort(spark, partitions):
    rng = random.Random(partitions)
    rows = [(f"k{i:03d}", rng.randrange(0, 20)) for i in range(300)]
    df = spark.createDataFrame(rows, "category string, row_count bigint")
    ranked = global_rank(df, [F.col("row_count").desc(), F.col("category").asc()], "rank", partitions)
    got = sorted((r["rank"], r["category"]) for r in ranked.collect())
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, c) for i, (c, _) in enumerate(want)]


def test_global_rank_does_not_rely_on_a_reused_exchange(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(100_000).select(F.xxhash64("id").alias("k"), (F.col("id") % 7).alias("more"))
        ranks = global_rank(df, [F.col("k").asc()], "rank").agg(
            F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(ranks) == (100_000, 1, 100_000)


def test_stamps_keep_hours_that_the_session_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.lit("2027-03-14 02:30:00").cast("timestamp_ntz")
        row = spark.range(1).select(compact_stamp(ts), compact_stamp_12h(ts)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("20270314023000", "20270314023000")


def test_archive_text_files_feed_the_export(spark, tmp_path):
    """Archive lines read straight from exported text files, then the coefficient export."""
    from gridpulse.plans.jobs import write_archive_coefficients
    from gridpulse.session import work_dir
    from gridpulse.sinks.text import read_tuple_text
    from gridpulse.sources.tables import read_text_lines

    # Made-up export files for the test.
    (tmp_path / "export_a.tsv").write_text(
        "1\tE1\tS\tplanned\t20220301010000\t20220301030000\tnote\t2\n\n"
        "2\tE1\tS\tplanned\t20220301050000\t20220301230000\tnote\t2\n"
    )
    (tmp_path / "export_b.tsv").write_text("3\tE2\tS\tfault\t20220301080000\t20220301080036\n4\tE3\tS\n")
    lines = read_text_lines(spark, str(tmp_path))
    assert lines.count() == 5
    assert {r["source_file"].rsplit("/", 1)[-1] for r in lines.collect()} == {"export_a.tsv", "export_b.tsv"}
    out = f"{work_dir(spark, 'text-export')}/out"
    write_archive_coefficients(lines, out)
    got = {r["entity_id"]: r["coefficient"] for r in read_tuple_text(spark, out).collect()}
    assert got == pytest.approx({"E1": 0.825, "E2": 0.00040625})
