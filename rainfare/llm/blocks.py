"""Comparing all members of a group with each other when a group may be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, group: list[str], member: str, block_size: int) -> DataFrame:
    """Deal groups out to tasks of at most about two blocks each.

    A group of up to ``block_size`` members is one task. A larger one is cut
    into blocks, and every two blocks meet in one task. Adds ``task`` (a struct
    to group by) and ``block``. Within a task whose two blocks differ, only
    members of different blocks need comparing.
    """
    blocks = F.ceil(F.col("group_size") / block_size).cast("int")
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    dealt = members.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
    meetings = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(*group, F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    return dealt.withColumn("task", F.explode(meetings)).drop("group_size")
