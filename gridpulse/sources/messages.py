"""Message values as text lines, and their fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.fields import split_fields
from gridpulse.sources.tables import subscribed


def message_lines(messages: DataFrame, source: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Payloads of the listed topics as lines; message keys are discarded.

    Null payloads carry no line and are left out.
    """
    return (
        subscribed(messages, topics)
        .where(F.col("payload").isNotNull())
        .select(
            F.lit(source).alias("source"),
            "msg_id",
            "topic",
            F.col("payload").alias("line"),
        )
    )


def five_field_lines(lines: DataFrame, source: str) -> DataFrame:
    """Lines of exactly five tab-separated fields, trailing tabs ignored."""
    fields = split_fields(F.col("payload"))
    return (
        lines.where(F.col("payload").isNotNull())
        .select(F.lit(source).alias("source"), "msg_id", fields.alias("fields"))
        .where(F.size("fields") == 5)
    )
