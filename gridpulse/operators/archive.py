"""Outage archive: exported text lines to typed outage records.

A line has tab-separated fields; the service reads field 1 (the feeder, our
`entity_id`), field 3 (the cause `category`) and fields 4 and 5 (cut and
restoration as `yyyyMMddHHmmss`), all 0-based.  Positions are parameters.
Repeated lines are distinct records: an export delivered twice counts twice,
as it always has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.coefficient import standard_units, to_coefficient
from gridpulse.functions.coefficient import with_legacy_units as add_legacy_units
from gridpulse.functions.fields import evaluate_once, field, split_fields
from gridpulse.functions.times import fold_noon, parse_compact


@dataclass(frozen=True)
class ArchiveLayout:
    """0-based field positions of an archive line."""

    entity: int = 1
    category: int = 3
    off: int = 4
    on: int = 5

    @property
    def record_fields(self) -> int:
        return max(self.entity, self.category, self.off, self.on) + 1

    @property
    def category_fields(self) -> int:
        return self.category + 1


DEFAULT_LAYOUT = ArchiveLayout()


def _fields(archive: DataFrame) -> DataFrame:
    staged = evaluate_once(archive, ["line", "source_file"], {"_fields": split_fields(F.col("line"))})
    return staged.withColumn("_n", F.size("_fields"))


def archive_records(archive: DataFrame, layout: ArchiveLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Lines with all four fields present; texts as written, times strictly typed or null."""
    f = F.col("_fields")
    records = (
        _fields(archive)
        .where(F.col("_n") >= layout.record_fields)
        .select(
            field(f, layout.entity).alias("entity_id"),
            field(f, layout.category).alias("category"),
            field(f, layout.off).alias("off_text"),
            field(f, layout.on).alias("on_text"),
            "source_file",
        )
    )
    records = evaluate_once(
        records, ["entity_id", "category", "off_text", "on_text", "source_file"],
        {"off_ts": parse_compact(F.col("off_text")), "on_ts": parse_compact(F.col("on_text"))},
    )
    return records.select(
        "entity_id", "category", "off_text", "on_text", "off_ts", "on_ts", "source_file"
    )


def archive_outages(archive: DataFrame, layout: ArchiveLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Records with both times valid and restoration not before the cut.

    Zero-length and short outages are kept: the archive is never filtered on
    duration or status.
    """
    return (
        archive_records(archive, layout)
        .where(F.col("off_ts").isNotNull() & F.col("on_ts").isNotNull())
        .where(F.col("on_ts") >= F.col("off_ts"))
        .select("entity_id", "category", "off_ts", "on_ts", "source_file")
    )


def triage_archive(archive: DataFrame, layout: ArchiveLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every line once: typed record columns, the line and a reject reason.

    `reason` is null exactly for lines usable by the coefficient job.
    """
    f = F.col("_fields")
    staged = evaluate_once(_fields(archive), ["line", "source_file", "_n", "_fields"], {
        "off_ts": parse_compact(field(f, layout.off)),
        "on_ts": parse_compact(field(f, layout.on)),
    })
    reason = (
        F.when(F.col("_n") < layout.record_fields, "field_count")
        .when(F.col("off_ts").isNull(), "bad_off_time")
        .when(F.col("on_ts").isNull(), "bad_on_time")
        .when(F.col("on_ts") < F.col("off_ts"), "reversed")
    )
    return staged.select(
        field(f, layout.entity).alias("entity_id"),
        field(f, layout.category).alias("category"),
        "off_ts", "on_ts", "source_file", "line", reason.alias("reason"),
    )


def archive_rejects(archive: DataFrame, layout: ArchiveLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Lines that are not usable outage records: line, source_file, reason."""
    return (
        triage_archive(archive, layout)
        .where(F.col("reason").isNotNull())
        .select("line", "source_file", "reason")
    )


def archive_outages_legacy(archive: DataFrame, layout: ArchiveLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Records as the original batch job weighted them.

    Times are read on a 12-hour clock without AM/PM (hour 12 is hour 0), and
    reversed intervals are kept.
    """
    return (
        archive_records(archive, layout)
        .where(F.col("off_ts").isNotNull() & F.col("on_ts").isNotNull())
        .select(
            "entity_id", "category",
            fold_noon(F.col("off_ts")).alias("off_ts"),
            fold_noon(F.col("on_ts")).alias("on_ts"),
            "source_file",
        )
    )


def archive_categories(archive: DataFrame, layout: ArchiveLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The category of every line that reaches the category field."""
    return (
        _fields(archive)
        .where(F.col("_n") >= layout.category_fields)
        .select(field(F.col("_fields"), layout.category).alias("category"))
    )


def with_archive_units(records: DataFrame, legacy: bool = False) -> DataFrame:
    if legacy:
        with_units = add_legacy_units(records, F.col("off_ts"), F.col("on_ts"))
    else:
        with_units = records.withColumn("units", standard_units(F.col("off_ts"), F.col("on_ts")))
    return with_units.withColumn("coefficient", to_coefficient(F.col("units")))
