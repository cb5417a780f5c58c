"""Web access log: raw messages to typed clicks, course clicks and hosts.

A payload is `ip<TAB>time<TAB>request<TAB>status<TAB>referrer`.  A line is
accepted when it has exactly five fields, a strict `yyyy-MM-dd HH:mm:ss`
time, an integer status and a request with a path; a path under `/class`
must also carry a course id.  Anything else is rejected with a reason, so the
accepted and rejected rows together are the whole message table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.fields import evaluate_once, field, parse_int, split_fields
from gridpulse.functions.times import parse_dashed
from gridpulse.functions.web import COURSE_PREFIX, course_id, referrer_host, request_path

CLICK_COLUMNS = ["msg_id", "topic", "arrival_ts", "ip", "ts", "request", "path",
                 "course_id", "status", "referrer"]


def _parsed(messages: DataFrame, prefix: str) -> DataFrame:
    keep = ["msg_id", "topic", "arrival_ts", "payload"]
    staged = evaluate_once(messages, keep, {"_fields": split_fields(F.col("payload"))})
    f = F.col("_fields")
    typed = evaluate_once(staged, keep, {
        "_n": F.size(f),
        "ip": field(f, 0),
        "ts": parse_dashed(field(f, 1)),
        "request": field(f, 2),
        "status": parse_int(field(f, 3)),
        "referrer": field(f, 4),
        "path": request_path(field(f, 2)),
    })
    return evaluate_once(
        typed, keep + ["_n", "ip", "ts", "request", "status", "referrer", "path"],
        {"course_id": course_id(F.col("path"), prefix)},
    )


def _reject_reason() -> Column:
    return (
        F.when(F.col("payload").isNull(), "null_payload")
        .when(F.col("_n") != 5, "field_count")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("status").isNull(), "bad_status")
        .when(F.col("path").isNull(), "no_path")
        .when(F.col("course_id").isNull(), "bad_course_path")
    )


def _accepted() -> Column:
    return (
        F.col("payload").isNotNull()
        & (F.col("_n") == 5)
        & F.col("ts").isNotNull()
        & F.col("status").isNotNull()
        & F.col("path").isNotNull()
        & F.col("course_id").isNotNull()
    )


def parse_clicks(messages: DataFrame, prefix: str = COURSE_PREFIX) -> DataFrame:
    """Accepted click lines, one typed row per message (course 0 included)."""
    return _parsed(messages, prefix).where(_accepted()).select(*CLICK_COLUMNS)


def click_rejects(messages: DataFrame, prefix: str = COURSE_PREFIX) -> DataFrame:
    """Messages that are not a typed click: msg_id, payload, reason."""
    return (
        _parsed(messages, prefix)
        .withColumn("reason", _reject_reason())
        .where(F.col("reason").isNotNull())
        .select("msg_id", "payload", "reason")
    )


def course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks on course pages; course 0 marks other pages.  Status is not filtered."""
    return clicks.where(F.col("course_id") != 0)


def with_referrer_host(clicks: DataFrame) -> DataFrame:
    """Adds `referrer_host`; rows whose referrer yields no host are left out."""
    return clicks.withColumn("referrer_host", referrer_host(F.col("referrer"))).where(
        F.col("referrer_host").isNotNull()
    )


def referred_clicks(clicks: DataFrame) -> DataFrame:
    """Course clicks that came from another site (a non-empty host)."""
    return with_referrer_host(clicks).where(F.col("referrer_host") != "")


def request_paths(messages: DataFrame) -> DataFrame:
    """Path of each five-field line's request; only the field count is checked."""
    fields = split_fields(F.col("payload"))
    return (
        messages.where(F.col("payload").isNotNull())
        .select("msg_id", fields.alias("_fields"))
        .where(F.size("_fields") == 5)
        .select("msg_id", field(F.col("_fields"), 2).alias("request"))
        .withColumn("path", request_path(F.col("request")))
        .where(F.col("path").isNotNull())
    )


def triage_clicks(messages: DataFrame, prefix: str = COURSE_PREFIX) -> DataFrame:
    """Every message once: the typed click columns, its payload and a reject reason.

    `reason` is null exactly for accepted clicks, so one pass can feed both
    the typed table and the quarantine.
    """
    return _parsed(messages, prefix).withColumn("reason", _reject_reason()).select(
        *CLICK_COLUMNS, "payload", "reason"
    )
