"""Split rows into groups of bounded size by prefixes of a byte string, longer ones only where many rows share them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlytics.llm.storage import saved


class PrefixSplit:
    """Prefix lengths at which the groups of ``rows`` weigh ``most`` or less.

    Starts with prefixes of ``first`` bytes.  Where the rows that share one weigh more, their prefixes
    get the next ``longer`` length, until none is too heavy or no string is longer.  The heavy prefixes
    are a small table: each stands for more than ``most`` of the data.
    """

    def __init__(self, rows: DataFrame, string: str, weight: Column, most: int, first: int, longer: Callable[[int], int]):
        self.string, self.levels, self.last = string, [], first
        rows = rows.select(F.col(string), weight.alias("weight"))
        while True:
            prefix = F.substring(string, 1, self.last).alias("key")
            heavy = rows.groupBy(prefix).agg(F.sum("weight").alias("weight"), F.max(F.octet_length(string)).alias("longest"))
            heavy = saved(heavy.where((F.col("weight") > most) & (F.col("longest") > self.last)).select("key"), "heavy-prefixes")
            if heavy.isEmpty():
                return
            rows = rows.join(heavy, prefix == heavy["key"], "left_semi")
            self.levels.append((self.last, heavy))
            self.last = longer(self.last)

    def keyed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``key``, the prefix that names the row's group; equal strings have equal keys."""
        lengths = [length for length, _ in self.levels] + [self.last]
        rows = rows.withColumn("key", F.substring(self.string, 1, lengths[0]))
        for (_, heavy), longer in zip(self.levels, lengths[1:], strict=True):
            rows = (rows.join(heavy.withColumn("heavy", F.lit(True)), "key", "left")
                    .withColumn("key", F.when(F.col("heavy"), F.substring(self.string, 1, longer)).otherwise(F.col("key"))).drop("heavy"))
        return rows
