"""Parsing against a plain-Python statement of the rules, on generated lines.

All lines here are generated for the test from deliberately awkward pieces.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridpulse.functions.web import referrer_host
from gridpulse.operators import clicks as ck
from gridpulse.operators import outages as og
from tests.support import message_frame

INT_RE = re.compile(r"[+-]?[0-9]+")
DASHED_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")


def split_dropping_trailing(text: str, sep: str) -> list[str]:
    """Split on every `sep`; trailing empty pieces are dropped, "" stays [""]."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def as_int(text: str):
    if not INT_RE.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** 31) <= value < 2 ** 31 else None


def as_time(text: str):
    if not DASHED_RE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def model_click(payload):
    """(ts, course_id, status, host-or-'none') of an accepted line, else None."""
    if payload is None:
        return None
    f = split_dropping_trailing(payload, "\t")
    if len(f) != 5:
        return None
    ts, status = as_time(f[1]), as_int(f[3])
    tokens = split_dropping_trailing(f[2], " ")
    path = tokens[1] if len(tokens) > 1 else None
    if ts is None or status is None or path is None:
        return None
    course = 0
    if path.startswith("/class"):
        segments = split_dropping_trailing(path, "/")
        if len(segments) < 3 or "." not in segments[2]:
            return None
        course = as_int(segments[2][: segments[2].rfind(".")])
        if course is None:
            return None
    if f[4] == "-":
        host = ""
    else:
        pieces = split_dropping_trailing(f[4].replace("//", "/"), "/")
        host = pieces[1] if len(pieces) > 1 else "none"
    return ts, course, status, host


TIMES = ["2026-12-01 10:00:00", "2026-12-1 10:00:00", "2026-12-01T10:00:00", "2026-02-30 10:00:00",
         "2026-12-01 24:00:00", " 2026-12-01 10:00:00", "2026-12-01 10:00:00.5", "-", "", "2024-02-29 23:59:59"]
PATHS = ["/class/131.html", "/classes/0131.html", "/class/0.html", "/class/131", "/class/1.2.html",
         "/class/-7.html", "/class/+8.htm", "/Class/5.html", "/class/5.html?q=1.2", "/class/5.html?x=1",
         "/class/", "/class", "/learn/3", "/", "/class//9.html", "/class/99999999999.html", "/class/007."]
REQUESTS = ["GET {p} HTTP/1.1", "POST {p} HTTP/1.0", "GET  {p} HTTP/1.1", "GET {p}", "{p}", "-", "GET {p}  "]
STATUSES = ["200", "404", " 200", "OK", "", "01", "+5", "-1", "99999999999"]
REFERRERS = ["-", "direct", "https://a.example.com/s?q=x", "http://B.Example.com:8080/x", "a.example.com/find",
             "file:///x", "https://", "//host/p", "x/", "https://h//p", "https://müller.example/s?q=ä", ""]

line = st.builds(
    lambda ip, t, r, p, s, ref, tail: f"{ip}\t{t}\t{r.format(p=p)}\t{s}\t{ref}{tail}",
    st.sampled_from(["192.0.2.1", "2001:db8::1", ""]),
    st.sampled_from(TIMES), st.sampled_from(REQUESTS), st.sampled_from(PATHS),
    st.sampled_from(STATUSES), st.sampled_from(REFERRERS),
    st.sampled_from(["", "\t", "\t\t", "\tx", "\t\tx"]),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(line, st.none()), min_size=150, max_size=300))
def test_click_parsing_matches_the_rules(spark, payloads):
    frame = message_frame(spark, payloads)
    parsed = ck.parse_clicks(frame).withColumn("host", referrer_host(F.col("referrer")))
    got = {r["msg_id"]: (r["ts"], r["course_id"], r["status"], "none" if r["host"] is None else r["host"])
           for r in parsed.collect()}
    want = {i + 1: m for i, p in enumerate(payloads) if (m := model_click(p)) is not None}
    assert got == want


def model_outage(payload):
    if payload is None:
        return None
    f = split_dropping_trailing(payload, "\t")
    if len(f) != 5:
        return None
    off, on, status = as_time(f[2]), as_time(f[3]), as_int(f[4])
    if off is None or on is None or status is None:
        return None
    seconds = int((on - off).total_seconds())
    return (f[0], f[1], seconds) if seconds >= 180 and status != 2 else None


outage_line = st.builds(
    lambda hh, region, off, on, status, tail: f"{hh}\t{region}\t{off}\t{on}\t{status}{tail}",
    st.sampled_from(["7100000001", " 7100000001", "7100000001 ", ""]),
    st.sampled_from(["QX04", "qx04", "QX04 ", "", "东湖区"]),
    st.sampled_from(TIMES[:5] + ["2026-12-01 10:02:59", "2026-12-01 10:03:00", "2026-11-30 23:00:00"]),
    st.sampled_from(TIMES[:5] + ["2026-12-01 10:02:59", "2026-12-01 10:03:00", "2027-03-01 00:00:00"]),
    st.sampled_from(["0", "1", "2", "3", "01", "02", "N", "", " 1", "-2"]),
    st.sampled_from(["", "\t", "\tx"]),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(outage_line, st.none()), min_size=150, max_size=300))
def test_clean_outages_match_the_rules(spark, payloads):
    clean = og.clean_outages(message_frame(spark, payloads, topic="outage-log"))
    got = {r["msg_id"]: (r["household_id"], r["region"], r["duration_s"]) for r in clean.collect()}
    want = {i + 1: m for i, p in enumerate(payloads) if (m := model_outage(p)) is not None}
    assert got == want
