"""Each row's neighbours in a per-key time series, without holding a key's rows in one task.

One key may hold a third of all rows, so a window over a whole key would not finish.  The series is
cut into time buckets and shuffled once by ``(key, bucket)``.  Inside a bucket an ordered window finds
the neighbours; across buckets they come from a summary with one row per active bucket, which holds
the bucket's first and last value.  Only these summaries are ever ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlytics.functions import epoch_seconds
from roamlytics.operators.runs import DEFAULT_BUCKET_SECONDS


def _in_buckets(rows: DataFrame, key: str, time: str, bucket_seconds: int) -> DataFrame:
    return rows.withColumn("_bucket", F.floor(epoch_seconds(time) / F.lit(bucket_seconds))).repartition(key, "_bucket")


def with_neighbours(rows: DataFrame, key: str, order: Sequence[str], value: str,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``rows`` with ``before`` and ``after``: the nearest values of earlier and of later rows of the same key.

    ``order`` names the columns that order a key's rows; the first is a TIMESTAMP_NTZ.  Rows without a
    ``value`` get neighbours but are none.  Of rows that tie in all of ``order`` the smallest value counts.
    """
    bucketed = _in_buckets(rows, key, order[0], bucket_seconds)
    tied = Window.partitionBy(key, "_bucket", *order)
    over = f"OVER (PARTITION BY `{key}`, _bucket ORDER BY {', '.join(f'`{c}`' for c in order)})"
    inside = (bucketed.withColumn("_value", F.min(value).over(tied))
              .withColumns({"_before": F.expr(f"lag(_value) IGNORE NULLS {over}"),
                            "_after": F.expr(f"lead(_value) IGNORE NULLS {over}")}))

    least = bucketed.groupBy(key, "_bucket", *order).agg(F.min(value).alias("_value"))
    placed = F.when(F.col("_value").isNotNull(), F.struct(*order, "_value"))
    ends = least.groupBy(key, "_bucket").agg(F.min(placed).alias("_first"), F.max(placed).alias("_last"))
    per_key = f"OVER (PARTITION BY `{key}` ORDER BY _bucket)"
    carried = ends.select(key, "_bucket", F.expr(f"lag(_last._value) IGNORE NULLS {per_key}").alias("_earlier"),
                          F.expr(f"lead(_first._value) IGNORE NULLS {per_key}").alias("_later"))
    return (inside.join(carried, [key, "_bucket"], "left")
            .withColumns({"before": F.coalesce("_before", "_earlier"), "after": F.coalesce("_after", "_later")})
            .select(*rows.columns, "before", "after"))


def nearest_in_time(points: DataFrame, anchors: DataFrame, key: str, time: str,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``points`` with ``near``: the anchor of the same key nearest in time, before or after.

    ``near`` is a struct of the other columns of ``anchors`` after their ``time``; it is null for a key
    without anchors.  Of two anchors as near the earlier counts, of those of one time the smallest.
    """
    value = F.struct(time, *(c for c in anchors.columns if c not in (key, time)))
    both = (points.select("*", F.lit(1).alias("_kind")).unionByName(
        anchors.select(key, time, F.lit(0).alias("_kind"), value.alias("_anchor")), allowMissingColumns=True))
    found = with_neighbours(both, key, [time, "_kind"], "_anchor", bucket_seconds).where("_kind = 1")
    to_before = epoch_seconds(time) - epoch_seconds(F.col("before")[time])
    to_after = epoch_seconds(F.col("after")[time]) - epoch_seconds(time)
    near = F.when(F.col("after").isNull() | (to_before <= to_after), F.col("before")).otherwise(F.col("after"))
    return found.select(*points.columns, near.alias("near"))


def numbered(rows: DataFrame, key: str, order: Sequence[str], name: str,
             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``rows`` with their number per key (from 1) in ``order``, whose first column is a TIMESTAMP_NTZ."""
    bucketed = _in_buckets(rows, key, order[0], bucket_seconds)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (bucketed.groupBy(key, "_bucket").agg(F.count("*").alias("_n"))
             .select(key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n")))
    own = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order))
    return (bucketed.withColumn("_own", own).join(sizes, [key, "_bucket"])
            .select(*rows.columns, (F.col("_own") + F.col("_n")).cast("int").alias(name)))
