"""Hand-checked rows for every filter boundary and parsing quirk."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpulse.operators import aggregates as agg
from gridpulse.operators import archive as ar
from gridpulse.operators import clicks as ck
from gridpulse.operators import outages as og
from gridpulse.plans import jobs
from gridpulse.session import work_dir
from gridpulse.sinks.text import read_tuple_text
from tests.support import archive_frame, message_frame

DAY = dt.date(2022, 3, 9)

# All log lines below are made up for the test; many are malformed on purpose.


def click(path, status="200", referrer="-", tail=""):
    return f"192.0.2.1\t2022-03-09 14:05:00\tGET {path} HTTP/1.1\t{status}\t{referrer}{tail}"


CLICKS = [
    click("/class/112.html", referrer="https://a.example.com/s?q=x"),          # c1
    click("/class/112.html", status="404"),                                    # c2 errors count
    click("/learn/821", referrer="https://a.example.com/s"),                   # c3 not a course
    click("/class/0.html", referrer="https://a.example.com/s"),                # c4 sentinel id
    click("/classes/007.html", referrer="http://B.example.com:8080/x"),        # c5 bare prefix
    click("/class/112.html?x=1", referrer="a.example.com/find"),               # c6 no scheme
    click("/class/-3.html", referrer="file:///x"),                             # c7 empty host
    click("/class/112"),                                                       # c8 no dot
    click("/class/112.html?v=1.2"),                                            # c9 dot in query
    click("/class/112.html", status="OK"),                                     # c10 bad status
    click("/class/113.html", referrer="direct"),                               # c11 no host
    click("/class/112.html", referrer="https://a.example.com/s?q=x", tail="\t"),   # trailing tab
    click("/class/112.html", referrer="https://a.example.com/s?q=x", tail="\tx"),  # sixth field
    click("/class/112.html", referrer=""),                                     # empty referrer
    None,                                                                      # no payload
    click("/class/112.html", status=" 200"),                                   # spaced status
    "192.0.2.1\t2022-02-30 14:05:00\tGET /class/5.html HTTP/1.1\t200\t-",      # no such date
    "192.0.2.1\t2022-03-09 24:00:00\tGET /class/5.html HTTP/1.1\t200\t-",      # hour 24
    "192.0.2.1\t2022-03-09T14:05:00\tGET /class/5.html HTTP/1.1\t200\t-",      # T separator
    "192.0.2.1\t2022-03-09 14:05:00\t-\t200\t-",                               # request without path
]


@pytest.fixture(scope="module")
def clicks(spark):
    return ck.parse_clicks(message_frame(spark, CLICKS))


def test_click_acceptance(clicks):
    ids = sorted(r["msg_id"] for r in clicks.collect())
    # c1-c7, c11, the trailing-tab variant
    assert ids == [1, 2, 3, 4, 5, 6, 7, 11, 12]


def test_course_and_referrer_counts(clicks):
    courses = ck.course_clicks(clicks)
    a1 = {(r["day"], r["course_id"]): r["click_count"] for r in agg.daily_course_clicks(courses).collect()}
    assert a1 == {(DAY, 112): 4, (DAY, 7): 1, (DAY, -3): 1, (DAY, 113): 1}
    a2 = {(r["day"], r["referrer_host"]): r["click_count"]
          for r in agg.daily_referrer_clicks(ck.referred_clicks(courses)).collect()}
    assert a2 == {(DAY, "a.example.com"): 2, (DAY, "B.example.com:8080"): 1, (DAY, "find"): 1}


def test_referrer_hosts_keep_empty_and_drop_missing(clicks):
    hosts = {r["msg_id"]: r["referrer_host"] for r in ck.with_referrer_host(ck.course_clicks(clicks)).collect()}
    assert hosts[2] == "" and hosts[7] == ""
    assert 11 not in hosts


def test_click_rejects_partition_the_input(spark, clicks):
    rejects = ck.click_rejects(message_frame(spark, CLICKS))
    reasons = {r["msg_id"]: r["reason"] for r in rejects.collect()}
    assert set(reasons) | {r["msg_id"] for r in clicks.collect()} == set(range(1, len(CLICKS) + 1))
    assert not set(reasons) & {r["msg_id"] for r in clicks.collect()}
    assert reasons[15] == "null_payload" and reasons[13] == "field_count"
    assert reasons[10] == "bad_status" and reasons[17] == "bad_time" and reasons[8] == "bad_course_path"


def outage(hh, region, off, on, status="0"):
    def full(t):
        return t if len(t) > 8 else f"2022-03-01 {t}"
    return f"{hh}\t{region}\t{full(off)}\t{full(on)}\t{status}"


OUTAGES = [
    outage("H1", "east", "01:00:00", "03:00:00"),                                  # o1
    outage("H1", "east", "04:00:00", "08:00:00", "1"),                             # o2
    outage("H2", "east", "08:00:00", "08:03:00", "3"),                             # o3 exactly 180 s
    outage("H2", "east", "08:00:00", "08:02:59"),                                  # o4 179 s
    outage("H2", "east", "08:00:00", "08:00:00"),                                  # o5 zero length
    outage("H2", "east", "09:00:00", "08:00:00"),                                  # o6 reversed
    outage("H2", "east", "08:00:00", "09:00:00", "2"),                             # o7 invalid status
    outage("H3", "west", "2022-12-31 23:00:00", "2023-01-01 01:00:00"),            # o8 year boundary
    outage("H4", "west", "11:00:00", "12:30:00"),                                  # o9
    outage("H5", "west", "12:30:00", "09:00:00"),                                  # o10
    outage("H6", "west", "unknown", "09:00:00"),                                   # o11
]


def test_outage_standard(spark):
    clean = og.with_units(og.clean_outages(message_frame(spark, OUTAGES, topic="outage-log")))
    coef = {r["msg_id"]: r["coefficient"] for r in clean.collect()}
    assert coef == pytest.approx({1: 0.0875, 2: 0.16875, 3: 0.00203125, 8: 0.0875, 9: 0.0609375})
    a3 = {(r["year"], r["household_id"]): r["outage_count"] for r in agg.yearly_outages(clean, "household_id").collect()}
    assert a3 == {(2022, "H1"): 2, (2022, "H2"): 1, (2022, "H3"): 1, (2022, "H4"): 1}
    a4 = {(r["year"], r["region"]): r["outage_count"] for r in agg.yearly_outages(clean, "region").collect()}
    assert a4 == {(2022, "east"): 3, (2022, "west"): 2}
    a5 = {(r["day"], r["household_id"]): r["coefficient"] for r in agg.daily_coefficient(clean, "household_id").collect()}
    assert a5[(dt.date(2022, 3, 1), "H1")] == pytest.approx(0.25625)
    assert a5[(dt.date(2022, 12, 31), "H3")] == pytest.approx(0.0875)
    assert len(a5) == 4


def test_outage_legacy(spark):
    clean = og.with_legacy_stream_units(og.clean_outages_legacy(message_frame(spark, OUTAGES, topic="outage-log")))
    coef = {r["msg_id"]: r["coefficient"] for r in clean.collect()}
    assert coef == pytest.approx({1: 0.0875, 2: 0.16875, 3: 0.00203125, 8: 0.578125, 10: 0.3625})
    a3 = {r["household_id"] for r in agg.yearly_outages(clean, "household_id").collect()}
    assert a3 == {"H1", "H2", "H3", "H5"}


def test_outage_rejects_tell_reasons_apart(spark):
    rejects = {r["msg_id"]: r["reason"] for r in og.outage_rejects(message_frame(spark, OUTAGES, topic="outage-log")).collect()}
    assert rejects == {4: "too_short", 5: "reversed_or_zero_length", 6: "reversed_or_zero_length",
                       7: "invalid_status", 10: "reversed_or_zero_length", 11: "bad_off_time"}


def archive_line(entity, category, off, on, rid="1"):
    return f"{rid}\t{entity}\tSubstation 10kV\t{category}\t{off}\t{on}\tcrew note\t3"


ARCHIVE = [
    archive_line("E1", "planned", "20220301010000", "20220301030000"),   # b1
    archive_line("E1", "planned", "20220301050000", "20220301230000"),   # b2
    archive_line("E2", "fault", "20220301080000", "20220301080036"),     # b3
    archive_line("E3", "storm", "20220301090000", "20220301080000"),     # b4 reversed
    "",                                                                  # empty line
    "9\tE9\tS\tstorm",                                                   # category only
    archive_line("E4", "planned", "2022-03-01 01", "20220301030000"),    # dashed time
]


def test_archive_standard_and_legacy(spark):
    archive = archive_frame(spark, ARCHIVE)
    std = agg.daily_coefficient(ar.with_archive_units(ar.archive_outages(archive)), "entity_id")
    got = {r["entity_id"]: r["coefficient"] for r in std.collect()}
    assert got == pytest.approx({"E1": 0.825, "E2": 0.00040625})
    legacy = agg.daily_coefficient(ar.with_archive_units(ar.archive_outages_legacy(archive), legacy=True), "entity_id")
    got = {r["entity_id"]: r["coefficient"] for r in legacy.collect()}
    assert got == pytest.approx({"E1": 0.175, "E2": 0.00040625, "E3": -0.040625})


def test_category_ranking(spark):
    archive = archive_frame(spark, ARCHIVE)
    ranked = agg.frequency_ranking(agg.category_frequency(ar.archive_categories(archive)))
    rows = [(r["freq_rank"], r["category"], r["row_count"]) for r in ranked.orderBy("freq_rank").collect()]
    assert rows == [(1, "planned", 3), (2, "storm", 2), (3, "fault", 1)]


def test_tuple_text_export_round_trip(spark):
    archive = archive_frame(spark, ARCHIVE)
    path = f"{work_dir(spark, 'golden-export')}/out"
    jobs.write_archive_coefficients(archive, path)
    lines = sorted(r["value"] for r in spark.read.text(path).collect())
    assert "(20220301_E1,0.825)" in lines
    back = {r["entity_id"]: r["coefficient"] for r in read_tuple_text(spark, path).collect()}
    assert back == pytest.approx({"E1": 0.825, "E2": 0.00040625})
    with pytest.raises(Exception):
        jobs.write_archive_coefficients(archive, path)


def test_category_report_order(spark):
    archive = archive_frame(spark, ARCHIVE)
    path = f"{work_dir(spark, 'golden-report')}/out"
    jobs.write_category_report(archive, path)
    files = sorted(spark.read.text(path).select(F.input_file_name().alias("f"), "value").collect(),
                   key=lambda r: r["f"])
    assert [r["value"] for r in files] == ["planned\t3", "storm\t2", "fault\t1"]


@pytest.mark.parametrize("kind", ["click", "outage", "archive"])
def test_ingest_writes_both_sides_in_one_pass(spark, kind):
    if kind == "click":
        data, write = message_frame(spark, CLICKS), jobs.write_click_ingest
        typed, quarantine = jobs.CLICK_TYPED, jobs.CLICK_QUARANTINE
        accepted = ck.parse_clicks(data)
        rejected = ck.click_rejects(data)
    elif kind == "outage":
        data, write = message_frame(spark, OUTAGES, topic="outage-log"), jobs.write_outage_ingest
        typed, quarantine = jobs.OUTAGE_TYPED, jobs.OUTAGE_QUARANTINE
        accepted = og.clean_outages(data)
        rejected = og.outage_rejects(data)
    else:
        data, write = archive_frame(spark, ARCHIVE), jobs.write_archive_ingest
        typed, quarantine = jobs.ARCHIVE_TYPED, jobs.ARCHIVE_QUARANTINE
        accepted = ar.archive_outages(data)
        rejected = ar.archive_rejects(data)
    path = f"{work_dir(spark, 'golden-ingest')}/out"
    write(data, path)
    rows = lambda df, cols: sorted(map(tuple, df.select(*cols).collect()), key=repr)
    assert rows(jobs.read_outcome(spark, path, jobs.ACCEPTED, typed), typed) == rows(accepted, typed)
    assert rows(jobs.read_outcome(spark, path, jobs.REJECTED, quarantine), quarantine) == rows(rejected, quarantine)
