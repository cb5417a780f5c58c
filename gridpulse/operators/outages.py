"""Power-outage log: raw messages to typed outage reports and clean outages.

A payload is `household_id<TAB>region<TAB>off<TAB>on<TAB>status`: power went
off at `off` and came back at `on`.  A report is well formed with exactly five
fields, two strict `yyyy-MM-dd HH:mm:ss` times and an integer status.  A clean
outage also lasts at least `min_seconds` (180 by default) and has a status
other than 2, the invalid-row marker.  Keys are kept exactly as written.

The legacy variants read both times on a 12-hour clock without AM/PM (hour 12
becomes hour 0 of the same date) before the duration check, as the original
service did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.coefficient import (
    standard_units,
    to_coefficient,
)
from gridpulse.functions.coefficient import with_legacy_units as add_legacy_units
from gridpulse.functions.fields import evaluate_once, field, parse_int, split_fields
from gridpulse.functions.times import (
    compact_stamp,
    compact_stamp_12h,
    elapsed_seconds,
    fold_afternoon,
    fold_noon,
    parse_dashed,
)

MIN_OUTAGE_SECONDS = 180
INVALID_STATUS = 2
OUTAGE_COLUMNS = ["msg_id", "household_id", "region", "off_ts", "on_ts", "status"]


def _parsed(messages: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    keep = ["msg_id", "arrival_ts", "payload", *also]
    staged = evaluate_once(messages, keep, {"_fields": split_fields(F.col("payload"))})
    f = F.col("_fields")
    return evaluate_once(staged, keep, {
        "_n": F.size(f),
        "household_id": field(f, 0),
        "region": field(f, 1),
        "off_text": field(f, 2),
        "on_text": field(f, 3),
        "off_ts": parse_dashed(field(f, 2)),
        "on_ts": parse_dashed(field(f, 3)),
        "status": parse_int(field(f, 4)),
    })


def _well_formed() -> Column:
    return (
        F.col("payload").isNotNull()
        & (F.col("_n") == 5)
        & F.col("off_ts").isNotNull()
        & F.col("on_ts").isNotNull()
        & F.col("status").isNotNull()
    )


def five_field_reports(messages: DataFrame) -> DataFrame:
    """Five-field lines with their time texts and strictly typed times (null if bad)."""
    return _parsed(messages).where(F.col("payload").isNotNull() & (F.col("_n") == 5))


def parse_outages(messages: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed reports before any order, duration or status filter.

    Columns: msg_id, arrival_ts, household_id, region, off_ts, on_ts, status,
    the message columns named in `also`, and duration_s (signed seconds from
    cut to restoration).
    """
    return (
        _parsed(messages, also)
        .where(_well_formed())
        .select("msg_id", "arrival_ts", "household_id", "region", "off_ts", "on_ts", "status", *also)
        .withColumn("duration_s", elapsed_seconds(F.col("off_ts"), F.col("on_ts")))
    )


def forward_intervals(outages: DataFrame) -> DataFrame:
    """Reports restored strictly after the cut."""
    return outages.where(F.col("on_ts") > F.col("off_ts"))


def sustained_outages(outages: DataFrame, min_seconds: int = MIN_OUTAGE_SECONDS) -> DataFrame:
    """Reports lasting at least `min_seconds`."""
    return outages.where(elapsed_seconds(F.col("off_ts"), F.col("on_ts")) >= min_seconds)


def valid_status(outages: DataFrame) -> DataFrame:
    """Reports whose status is not the invalid marker 2."""
    return outages.where(F.col("status") != INVALID_STATUS)


def clean_outages(messages: DataFrame, min_seconds: int = MIN_OUTAGE_SECONDS,
                  also: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed reports lasting at least `min_seconds` with a valid status."""
    return valid_status(sustained_outages(parse_outages(messages, also), min_seconds))


def outage_rejects(messages: DataFrame, min_seconds: int = MIN_OUTAGE_SECONDS) -> DataFrame:
    """Messages that are not clean outages: msg_id, payload, reason."""
    return (
        triage_outages(messages, min_seconds)
        .where(F.col("reason").isNotNull())
        .select("msg_id", "payload", "reason")
    )


def with_units(outages: DataFrame) -> DataFrame:
    """Adds exact weighted `units` and the `coefficient` of each outage."""
    return outages.withColumn(
        "units", standard_units(F.col("off_ts"), F.col("on_ts"))
    ).withColumn("coefficient", to_coefficient(F.col("units")))


def same_day(outages: DataFrame) -> DataFrame:
    """Outages restored on the calendar date of the cut."""
    return outages.where(F.to_date("on_ts") == F.to_date("off_ts"))


def overnight(outages: DataFrame) -> DataFrame:
    """Outages shorter than 24 hours restored on a later date."""
    return outages.where(
        (elapsed_seconds(F.col("off_ts"), F.col("on_ts")) < 86400)
        & (F.to_date("on_ts") > F.to_date("off_ts"))
    )


def compact_times(outages: DataFrame) -> DataFrame:
    """Both times as 14-digit `yyyyMMddHHmmss` stamps."""
    return outages.select(
        "msg_id",
        compact_stamp(F.col("off_ts")).alias("off_compact"),
        compact_stamp(F.col("on_ts")).alias("on_compact"),
    )


# ---- the original 12-hour clock -------------------------------------------------


def legacy_clock(outages: DataFrame) -> DataFrame:
    """Both times as the original parser read them: hour 12 taken as hour 0."""
    return outages.withColumn("off_ts", fold_noon(F.col("off_ts"))).withColumn(
        "on_ts", fold_noon(F.col("on_ts"))
    )


def parse_outages_legacy(messages: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed reports with both times on the legacy clock."""
    return legacy_clock(parse_outages(messages, also)).withColumn(
        "duration_s", elapsed_seconds(F.col("off_ts"), F.col("on_ts"))
    )


def clean_outages_legacy(messages: DataFrame, min_seconds: int = MIN_OUTAGE_SECONDS,
                         also: tuple[str, ...] = ()) -> DataFrame:
    """Clean outages judged on the legacy clock (times returned folded)."""
    return valid_status(sustained_outages(parse_outages_legacy(messages, also), min_seconds))


def with_legacy_stream_units(outages: DataFrame) -> DataFrame:
    """Legacy `units` as the stream computed them.

    The stream rewrote validated times as 12-hour stamps and read them back,
    so the weights see every hour modulo 12.
    """
    staged = evaluate_once(outages, outages.columns, {
        "_off12": fold_afternoon(F.col("off_ts")),
        "_on12": fold_afternoon(F.col("on_ts")),
    })
    return (
        add_legacy_units(staged, F.col("_off12"), F.col("_on12"))
        .drop("_off12", "_on12")
        .withColumn("coefficient", to_coefficient(F.col("units")))
    )


def with_legacy_units(outages: DataFrame) -> DataFrame:
    """Legacy `units` of the times as given (the original case table)."""
    return add_legacy_units(outages, F.col("off_ts"), F.col("on_ts")).withColumn(
        "coefficient", to_coefficient(F.col("units"))
    )


def compact_times_legacy(outages: DataFrame) -> DataFrame:
    """Times as 14-digit stamps with the hour on a 12-hour clock, no AM/PM."""
    return outages.select(
        "msg_id",
        compact_stamp_12h(F.col("off_ts")).alias("off_compact"),
        compact_stamp_12h(F.col("on_ts")).alias("on_compact"),
    )


def triage_outages(messages: DataFrame, min_seconds: int = MIN_OUTAGE_SECONDS) -> DataFrame:
    """Every message once: typed outage columns, duration, payload and a reject reason.

    `reason` is null exactly for clean outages.
    """
    duration = elapsed_seconds(F.col("off_ts"), F.col("on_ts"))
    reason = (
        F.when(F.col("payload").isNull(), "null_payload")
        .when(F.col("_n") != 5, "field_count")
        .when(F.col("off_ts").isNull(), "bad_off_time")
        .when(F.col("on_ts").isNull(), "bad_on_time")
        .when(F.col("status").isNull(), "bad_status")
        .when(duration <= 0, "reversed_or_zero_length")
        .when(duration < min_seconds, "too_short")
        .when(F.col("status") == INVALID_STATUS, "invalid_status")
    )
    return _parsed(messages).select(
        "msg_id", "arrival_ts", "household_id", "region", "off_ts", "on_ts", "status",
        duration.alias("duration_s"), "payload", reason.alias("reason"),
    )
