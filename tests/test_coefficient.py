"""The weighted outage duration: fixed vectors, both legacy readings, and properties."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gridpulse.functions.coefficient import UNITS_PER_DAY, legacy_units, standard_units, to_fixed_point
from gridpulse.functions.times import fold_afternoon, fold_noon

# (off clock, days later, on clock, standard, legacy batch, legacy stream or None when dropped)
VECTORS = [
    ("01:00", 0, "03:00", 0.0875, 0.0875, 0.0875),
    ("04:00", 0, "08:00", 0.16875, 0.16875, 0.16875),
    ("05:00", 0, "23:00", 0.7375, 0.0875, 0.246875),
    ("09:00", 0, "14:00", 0.203125, 0.203125, -0.346875),
    ("20:00", 0, "23:00", 0.125, 0.125, 0.121875),
    ("22:00", 0, "23:30", 0.065625, 0.065625, 0.0609375),
    ("05:00", 1, "03:00", 0.9125, 0.9125, 0.9125),
    ("20:00", 1, "02:00", 0.25625, 0.25625, 0.74375),
    ("10:00", 1, "08:00", 0.91875, 0.91875, 0.91875),
    ("23:00", 1, "01:00", 0.0875, 0.0875, 0.578125),
    ("23:00", 1, "07:00", 0.346875, 0.609375, 0.8375),
    ("23:00", 1, "22:30", 0.978125, 0.978125, 0.9796875),
    ("08:00", 1, "08:00", 1.0, 1.0, 1.0),
    ("08:00", 2, "10:00", 2.08125, 2.08125, 2.08125),
    ("23:00", 2, "07:00", 1.346875, 1.609375, 1.8375),
    ("12:00", 0, "13:00", 0.040625, 0.546875, 0.04375),
    ("11:00", 0, "12:30", 0.0609375, -0.49375, None),
    ("08:00", 365, "08:00", 365.0, 355.875, 355.875),
]


def _at(day: dt.date, clock: str) -> dt.datetime:
    h, m = map(int, clock.split(":"))
    return dt.datetime(day.year, day.month, day.day, h, m)


@pytest.fixture(scope="module")
def vectors(spark):
    cut_day = dt.date(2022, 3, 1)
    rows = []
    for i, (off, days, on, *_rest) in enumerate(VECTORS):
        rows.append((i, _at(cut_day, off), _at(cut_day + dt.timedelta(days=days), on)))
    df = spark.createDataFrame(rows, "i int, off timestamp_ntz, on timestamp_ntz")
    off, on = F.col("off"), F.col("on")
    folded_off, folded_on = fold_noon(off), fold_noon(on)
    out = df.select(
        "i",
        standard_units(off, on).alias("standard"),
        legacy_units(folded_off, folded_on).alias("legacy_batch"),
        legacy_units(fold_afternoon(folded_off), fold_afternoon(folded_on)).alias("legacy_stream"),
        ((F.unix_timestamp(folded_on) - F.unix_timestamp(folded_off)) >= 180).alias("kept"),
    )
    return {r["i"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(VECTORS)))
def test_vector(vectors, i):
    _, _, _, standard, batch, stream = VECTORS[i]
    got = vectors[i]
    assert got["standard"] / UNITS_PER_DAY == pytest.approx(standard, abs=1e-12)
    assert got["legacy_batch"] / UNITS_PER_DAY == pytest.approx(batch, abs=1e-12)
    if stream is None:
        assert not got["kept"]
    else:
        assert got["kept"]
        assert got["legacy_stream"] / UNITS_PER_DAY == pytest.approx(stream, abs=1e-12)


def _brute_units(off: dt.datetime, on: dt.datetime) -> int:
    """Sum of per-second weights, walked hour by hour."""
    total = 0
    t = off
    while t < on:
        nxt = min(on, (t.replace(minute=0, second=0) + dt.timedelta(hours=1)))
        rate = 14 if (t.hour < 6 or t.hour >= 22) else 13
        total += rate * int((nxt - t).total_seconds())
        t = nxt
    return total


def test_standard_equals_per_second_weights(spark):
    rng = random.Random(7)
    start = dt.datetime(2026, 12, 1)
    rows = []
    for i in range(400):
        off = start + dt.timedelta(seconds=rng.randrange(0, 40 * 86400))
        length = rng.choice([rng.randrange(0, 3600), rng.randrange(0, 86400 * 3), rng.randrange(0, 86400 * 40)])
        rows.append((i, off, off + dt.timedelta(seconds=length)))
    df = spark.createDataFrame(rows, "i int, off timestamp_ntz, on timestamp_ntz")
    got = {r["i"]: r["u"] for r in df.select("i", standard_units(F.col("off"), F.col("on")).alias("u")).collect()}
    for i, off, on in rows:
        assert got[i] == _brute_units(off, on), (off, on)


def test_standard_is_additive_and_a_day_is_one(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        a = dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rng.randrange(0, 365 * 86400))
        b = a + dt.timedelta(seconds=rng.randrange(0, 5 * 86400))
        c = b + dt.timedelta(seconds=rng.randrange(0, 5 * 86400))
        rows.append((i, a, b, c))
    df = spark.createDataFrame(rows, "i int, a timestamp_ntz, b timestamp_ntz, c timestamp_ntz")
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    checks = df.select(
        (standard_units(a, c) == standard_units(a, b) + standard_units(b, c)).alias("additive"),
        (standard_units(a, F.timestamp_add("DAY", F.lit(1), a)) == UNITS_PER_DAY).alias("day"),
        (standard_units(c, a) == -standard_units(a, c)).alias("antisymmetric"),
    )
    assert checks.where(~(F.col("additive") & F.col("day") & F.col("antisymmetric"))).count() == 0


def test_fixed_point_truncates_toward_zero(spark):
    df = spark.createDataFrame([(100800,), (-46800,), (50400,), (0,), (115,), (-115,)], "u bigint")
    got = [r[0] for r in df.select(to_fixed_point(F.col("u"))).collect()]
    assert got == [875, -406, 437, 0, 0, 0]
