"""Wall-clock times: strict parsing, clock folding and compact stamps.

Times in the logs carry no zone.  They are typed as TIMESTAMP_NTZ and all
arithmetic is done on calendar fields (day number and second of day), so no
session time zone or daylight-saving rule can shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Two-digit month, day, hour 00-23, minute and second 00-59; nothing around it.
DASHED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
COMPACT_PATTERN = r"^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"

DASHED_LAYOUT = "yyyy-MM-dd HH:mm:ss"


def _from_parts(text: Column, starts: tuple[int, ...], widths: tuple[int, ...]) -> Column:
    parts = [F.substring(text, s, w).cast("int") for s, w in zip(starts, widths)]
    return F.try_make_timestamp_ntz(*parts)


def parse_dashed(text: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` read strictly (real calendar date), else null."""
    return F.when(
        text.rlike(DASHED_PATTERN),
        _from_parts(text, (1, 6, 9, 12, 15, 18), (4, 2, 2, 2, 2, 2)),
    )


def parse_compact(text: Column) -> Column:
    """`yyyyMMddHHmmss` read strictly (real calendar date), else null."""
    return F.when(
        text.rlike(COMPACT_PATTERN),
        _from_parts(text, (1, 5, 7, 9, 11, 13), (4, 2, 2, 2, 2, 2)),
    )


def day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the wall-clock date."""
    return F.unix_date(F.to_date(ts))


def second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Signed whole seconds from `start` to `end`."""
    days = (day_number(end) - day_number(start)).cast("bigint")
    return days * SECONDS_PER_DAY + (second_of_day(end) - second_of_day(start))


def fold_noon(ts: Column) -> Column:
    """A 12-hour clock without AM/PM: hour 12 is read as hour 0 of the same date."""
    return F.when(F.hour(ts) == 12, F.timestamp_add("HOUR", F.lit(-12), ts)).otherwise(ts)


def fold_afternoon(ts: Column) -> Column:
    """Hour taken modulo 12 on the same date (a 12-hour stamp read back)."""
    return F.timestamp_add("HOUR", -12 * F.floor(F.hour(ts) / 12).cast("int"), ts)


def _digits(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _stamp(ts: Column, hour: Column) -> Column:
    """Calendar fields as digits; no session zone takes part, so an hour that a zone skips stays as it is."""
    date = [_digits(F.year(ts), 4), _digits(F.month(ts), 2), _digits(F.dayofmonth(ts), 2)]
    return F.concat(*date, _digits(hour, 2), _digits(F.minute(ts), 2), _digits(F.second(ts), 2))


def compact_stamp(ts: Column) -> Column:
    """14-digit `yyyyMMddHHmmss` on a 24-hour clock."""
    return _stamp(ts, F.hour(ts))


def compact_stamp_12h(ts: Column) -> Column:
    """14-digit stamp with the hour on a 12-hour clock (00 and 12 give 12)."""
    return _stamp(ts, (F.hour(ts) + 11) % 12 + 1)


def period_prefix(ts_or_date: Column, grain: str) -> Column:
    """`yyyyMMdd` for daily keys, `yyyy` for yearly keys."""
    year = _digits(F.year(ts_or_date), 4)
    if grain == "day":
        return F.concat(year, _digits(F.month(ts_or_date), 2), _digits(F.dayofmonth(ts_or_date), 2))
    if grain == "year":
        return year
    raise ValueError(f"unknown period grain: {grain}")
