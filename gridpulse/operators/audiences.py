"""What sets share members: courses with the same visitors, sites that refer the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A member of more sets than this is worked on by several tasks.
SETS_A_TASK = 1_000


def shared_members(memberships: DataFrame, member: str, of: str) -> DataFrame:
    """`of, other, shared`: members that two sets have in common, both ways round; pairs without any are left out.

    Sets meet where a member is in both, and each task adds up its own pairs
    before they are shuffled.  A member of very many sets (a crawler) is dealt
    out: each of its sets goes to one part, where it meets all the others.
    """
    distinct = memberships.select(member, of).distinct()
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(member)) / SETS_A_TASK).cast("int")
    dealt = distinct.withColumn("_parts", parts)
    one = dealt.select(member, of, F.pmod(F.xxhash64(of), "_parts").cast("int").alias("_part"))
    others = dealt.select(member, F.col(of).alias("other"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    pairs = one.join(others, [member, "_part"]).where(F.col(of) < F.col("other")).groupBy(of, "other").agg(
        F.count(F.lit(1)).alias("shared"))
    both = F.array(F.struct(F.col(of), F.col("other")), F.struct(F.col("other").alias(of), F.col(of).alias("other")))
    return pairs.select(F.inline(both), "shared")


def related_courses(clicks: DataFrame, top: int = 10) -> DataFrame:
    """course_id, course_rank, related_course_id, shared_visitors: for each course those that most of its visitors also saw."""
    shared = shared_members(clicks, "ip", "course_id")
    order = Window.partitionBy("course_id").orderBy(F.desc("shared"), "other")
    return shared.withColumn("course_rank", F.row_number().over(order)).where(F.col("course_rank") <= top).select(
        "course_id", "course_rank", F.col("other").alias("related_course_id"), F.col("shared").alias("shared_visitors"))


def audience_overlap(referred: DataFrame) -> DataFrame:
    """referrer_host, other_host, visitor_count, shared_visitors: visitors that came through both hosts, each host with itself too."""
    visitors = referred.select("ip", "referrer_host").distinct().groupBy("referrer_host").agg(F.count(F.lit(1)).alias("visitor_count"))
    shared = shared_members(referred, "ip", "referrer_host").withColumnsRenamed({"other": "other_host", "shared": "shared_visitors"})
    itself = visitors.select("referrer_host", F.col("referrer_host").alias("other_host"), F.col("visitor_count").alias("shared_visitors"))
    return shared.unionByName(itself).join(visitors, "referrer_host").select(
        "referrer_host", "other_host", "visitor_count", "shared_visitors")
