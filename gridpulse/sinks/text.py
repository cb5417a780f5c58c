"""Text outputs of the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.times import period_prefix


def tuple_lines(keyed: DataFrame, key: str, value: str) -> DataFrame:
    """`(key,value)` text lines, the value in Spark's decimal text for its type."""
    return keyed.select(
        F.concat(F.lit("("), F.col(key), F.lit(","), F.col(value).cast("string"), F.lit(")")).alias("value")
    )


def write_tuple_text(keyed: DataFrame, key: str, value: str, path: str) -> None:
    """Writes `(key,value)` lines to a new folder; fails if the folder exists."""
    tuple_lines(keyed, key, value).write.mode("errorifexists").text(path)


def write_tsv(df: DataFrame, columns: list[str], path: str) -> None:
    """Writes `a<TAB>b...` lines in the frame's order; fails if the folder exists."""
    df.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in columns]).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def day_entity_key(day_col: str, entity_col: str) -> F.Column:
    """`yyyyMMdd_<entity>`, the row key of a daily counter."""
    return F.concat(period_prefix(F.col(day_col), "day"), F.lit("_"), F.col(entity_col))


def read_tuple_text(spark, path: str) -> DataFrame:
    """Reads `(yyyyMMdd_entity,value)` lines back as day, entity_id, coefficient.

    The value follows the last comma, so an entity containing commas survives.
    """
    body = F.expr("substring(value, 2, length(value) - 2)")
    staged = spark.read.text(path).select(body.alias("body"))
    value = F.substring_index(F.col("body"), ",", -1)
    key = F.expr("left(body, length(body) - length(substring_index(body, ',', -1)) - 1)")
    return staged.select(
        F.to_date(F.substring(key, 1, 8), "yyyyMMdd").alias("day"),
        key.substr(F.lit(10), F.length(key)).alias("entity_id"),
        value.cast("double").alias("coefficient"),
    )
