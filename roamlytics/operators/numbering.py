"""Numbers of rows in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlytics.session import checkpoint_root


def numbered_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with each row's place (from 0) in ``order``, a total order.

    The sort is spread over range partitions and stored; a window only adds up the partitions' sizes,
    so no task sees the whole table.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    parted = ordered.withColumn("_part", F.shiftright("_id", 33))  # the id's upper bits number the partition
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parted.groupBy("_part").agg(F.count("*").alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    own = F.col("_id").bitwiseAND((1 << 33) - 1)
    return parted.join(starts, "_part").select(*df.columns, (own + F.col("_start")).alias(name))
