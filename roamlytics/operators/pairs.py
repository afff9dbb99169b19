"""Pairs of items that share a group, with large groups split into blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 1000


def pairs_within(rows: DataFrame, group: Sequence[str], item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Every two items of each group once: the ``group`` columns, ``a`` and ``b`` (a < b).

    ``rows`` holds an item at most once per group.  A group's items are dealt to blocks, and a task joins
    two blocks, so that a group with a large share of all items is spread over many tasks.  Groups of
    one item are dropped before anything is copied.
    """
    sizes = rows.groupBy(*group).agg(F.count("*").alias("_n")).where("_n > 1").select(
        *group, F.ceil(F.col("_n") / block_items).alias("_blocks"))
    dealt = rows.join(sizes, list(group)).withColumn("_own", F.pmod(F.xxhash64(item), F.col("_blocks")))
    # Blocks i <= j meet once: as (i, j), items of i on the left and of j on the right.
    left = dealt.select(*group, F.col(item).alias("_l"), F.col("_own").alias("_i"),
                        F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_j"))
    right = dealt.select(*group, F.col(item).alias("_r"), F.col("_own").alias("_j"),
                         F.explode(F.sequence(F.lit(0).cast("long"), "_own")).alias("_i"))
    met = left.join(right, [*group, "_i", "_j"]).where((F.col("_i") < F.col("_j")) | (F.col("_l") < F.col("_r")))
    return met.select(*group, F.least("_l", "_r").alias("a"), F.greatest("_l", "_r").alias("b"))
