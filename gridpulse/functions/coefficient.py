"""The outage duration coefficient: interval length weighted by time of day.

A whole day is worth 1.0.  The eight night hours (00:00-06:00 and
22:00-24:00) share 0.35 of it and the sixteen day hours share 0.65.  Both
rates are whole numbers per second when 1.0 is 1,152,000 units: a night
second weighs 14 units and a day second 13.  Sums are kept in exact BIGINT
units and divided once at the end, so a total never depends on partitioning,
summation order or micro-batch boundaries.

Two forms are provided:

* `standard_units` - the weights applied to every second of `[off, on)`.
* `legacy_units`   - the original service's case table, kept to reproduce its
  published numbers.  It books whole days at 1.0, then weights the remainder
  by the bands of the cut and restoration hours.  Two of its cases are wrong
  (a same-day night-to-late-night outage skips the day hours; a late-evening
  cut restored next daytime counts 00:00-06:00 twice) and its "same day" test
  compares the day of year without the year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.fields import evaluate_once
from gridpulse.functions.times import (
    SECONDS_PER_DAY,
    day_number,
    elapsed_seconds,
    second_of_day,
)

UNITS_PER_DAY = 1_152_000
NIGHT_RATE = 14  # units per second, 00:00-06:00 and 22:00-24:00
DAY_RATE = 13  # units per second, 06:00-22:00
DAY_START = 6 * 3600  # 06:00 as second of day
NIGHT_START = 22 * 3600  # 22:00 as second of day
FIXED_POINT_SCALE = 10_000  # stored fixed-point counters keep four decimals


def _cumulative_units(ts: Column) -> Column:
    """Units accumulated from 1970-01-01 00:00 up to `ts`.

    Within a day: 14 per second, minus one for every second past 06:00 up to
    22:00 (a day second weighs 13).
    """
    s = second_of_day(ts)
    day_part = F.least(F.greatest(s - DAY_START, F.lit(0)), F.lit(NIGHT_START - DAY_START))
    return day_number(ts).cast("bigint") * UNITS_PER_DAY + NIGHT_RATE * s - day_part


def standard_units(off: Column, on: Column) -> Column:
    """Weighted seconds of `[off, on)`; negative when `on` precedes `off`."""
    return _cumulative_units(on) - _cumulative_units(off)


def to_coefficient(units: Column) -> Column:
    """Units to the coefficient (1.0 = one whole day)."""
    return units.cast("double") / UNITS_PER_DAY


def to_fixed_point(units: Column) -> Column:
    """Coefficient times 10,000, truncated toward zero (units * 5 div 576).

    10,000 / 1,152,000 = 5 / 576, so the division is exact integer arithmetic.
    """
    scaled = units.cast("bigint") * 5
    magnitude = F.abs(scaled)
    quotient = ((magnitude - F.pmod(magnitude, F.lit(576))) / 576).cast("bigint")
    return F.when(scaled < 0, -quotient).otherwise(quotient)


def _band(s: Column) -> Column:
    """0 for 00:00-06:00, 1 for 06:00-22:00, 2 for 22:00-24:00."""
    return F.when(s < DAY_START, 0).when(s < NIGHT_START, 1).otherwise(2)


def legacy_units(off: Column, on: Column) -> Column:
    """Units as the original case table computes them, for any interval.

    `off` and `on` are the times the original code saw (already folded where
    it folded them).  Reversed intervals get a value too, as they did.
    """
    return _legacy_from_parts(
        second_of_day(off), second_of_day(on), elapsed_seconds(off, on),
        F.dayofyear(off) == F.dayofyear(on),
    )


def with_legacy_units(df: DataFrame, off: Column, on: Column, name: str = "units") -> DataFrame:
    """Adds `legacy_units(off, on)` as a column, with its inputs computed once per row."""
    staged = evaluate_once(df, df.columns, {
        "_a": second_of_day(off),
        "_b": second_of_day(on),
        "_delta": elapsed_seconds(off, on),
        "_same": F.dayofyear(off) == F.dayofyear(on),
    })
    units = _legacy_from_parts(F.col("_a"), F.col("_b"), F.col("_delta"), F.col("_same"))
    return staged.withColumn(name, units).drop("_a", "_b", "_delta", "_same")


def _legacy_from_parts(a: Column, b: Column, delta: Column, same: Column) -> Column:
    """The case table on second of day of cut (a) and restoration (b), elapsed
    seconds and whether both fall on the same day of the year."""
    whole = F.when(same | (delta < SECONDS_PER_DAY), F.lit(0).cast("bigint")).otherwise(
        F.floor(delta / SECONDS_PER_DAY).cast("bigint")
    )
    r = delta - whole * SECONDS_PER_DAY
    band_off = _band(a)
    band_on = _band(b)
    n, d = NIGHT_RATE, DAY_RATE

    same_day_case = (
        F.when((band_off == 0) & (band_on == 0), n * r)
        .when(band_off == 0, F.when(band_on == 1, n * (DAY_START - a) + d * (b - DAY_START))
              .otherwise(n * (DAY_START - a) + n * (b - NIGHT_START)))
        .when(band_off == 1, F.when(band_on == 1, d * r)
              .otherwise(d * (NIGHT_START - a) + n * (b - NIGHT_START)))
        .otherwise(n * r)
    )
    overnight_case = (
        F.when(band_off == 0, UNITS_PER_DAY - n * (SECONDS_PER_DAY - r))
        .when(band_off == 1, F.when(band_on == 0, d * (NIGHT_START - a) + n * (7200 + b))
              .otherwise(UNITS_PER_DAY - d * (SECONDS_PER_DAY - r)))
        .otherwise(
            F.when(band_on == 0, n * (SECONDS_PER_DAY - a + b))
            .when(band_on == 1, n * (129600 - a) + d * (b - DAY_START))
            .otherwise(UNITS_PER_DAY - n * (SECONDS_PER_DAY - r))
        )
    )
    use_same_day = same | ((whole > 0) & (b >= a))
    row = F.when(use_same_day, same_day_case).otherwise(overnight_case)
    return (whole * UNITS_PER_DAY + row).cast("bigint")
