"""Splitting raw tab-separated lines into fields, and strict integer fields.

Every input of the service is a tab-separated text line without header or
quoting.  Producers sometimes append stray tabs, so trailing tabs are removed
before splitting; empty fields inside the line are kept.  All helpers return
Column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A signed run of ASCII digits, nothing before or after.
INT_PATTERN = r"^[+-]?[0-9]+\z"


def strip_trailing(text: Column, char: str) -> Column:
    """Remove every trailing occurrence of one character."""
    return F.rtrim(text, F.lit(char))


def split_fields(line: Column) -> Column:
    """Trailing tabs removed, then split on every tab, empty inner fields kept."""
    return F.split(strip_trailing(line, "\t"), "\t", -1)


def split_tokens(text: Column, sep: str) -> Column:
    """Split on every `sep`, ignoring trailing empty tokens (Java split semantics)."""
    return F.split(strip_trailing(text, sep), sep, -1)


def field(fields: Column, index: int) -> Column:
    """0-based field, null when the line is shorter."""
    return F.get(fields, index)


def parse_int(text: Column) -> Column:
    """A 32-bit integer written as optional sign and digits, else null.

    Spaces, words and out-of-range values give null; leading zeros are allowed.
    """
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def evaluate_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Adds computed columns that later filters read instead of re-deriving.

    Catalyst pushes filters below projections by substituting each alias with
    its expression, and filters get no common-subexpression elimination: a
    line split referenced by five checks would be split five times, and the
    generated code can outgrow the JVM method limit.  Emitting the columns
    through a one-row generator (`inline` of a one-element array) makes them
    plain inputs to everything above, so each is computed once per row while
    the whole chain stays in one code-generated stage.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))
