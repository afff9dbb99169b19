"""Maximal runs of one state in per-key time series, split into time buckets.

A run ("visit") is a maximal sequence of consecutive observations of one key in the same
state, ordered by time then state.  It lasts from its first observation to the first
observation of the next run, and the key's last run ends at the key's last observation.

A plain ``Window.partitionBy(key)`` would put every observation of a key in one task; one
key may hold a third of all rows, so that task would not finish.  Instead the series is
cut into fixed time buckets and partitioned by ``(key, bucket)``:

1. observations are shuffled once by ``(key, bucket)`` and deduplicated per
   ``(time, state)`` with a distinct item count;
2. one ordered pass per bucket marks the bucket's first observation and every in-bucket
   change of state ("candidates"), with the running item count and the next candidate;
3. the first candidate of each bucket doubles as the bucket summary (last state, item
   total, first change); a scan of these summaries per key (one row per active bucket)
   gives each bucket the state just before it, the items before it and the first run
   start after it;
4. candidates joined to their bucket's summary become run starts, and each start ends
   at the next start, within the bucket or after it, or at the key's last observation.

Only the per-bucket summaries are shuffled by key; their size per key is bounded by the
number of active buckets, never by the number of observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlytics.functions import epoch_seconds

# One day: a key's busiest day bounds the largest window task.
DEFAULT_BUCKET_SECONDS = 86400
ROWS_PER_TASK = 200_000


def tasks_for(rows: DataFrame) -> int | None:
    """Into how many tasks to deal ``rows``, so that a task's memory stays the same however many there are.

    None for so few rows that one task per core suffices.  Stored tables are counted from their files' metadata.
    """
    tasks = rows.count() // ROWS_PER_TASK
    return tasks if tasks > rows.sparkSession.sparkContext.defaultParallelism else None


def detect_runs(points: DataFrame, key: str, time: str, state: str, item: str,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS, tasks: int | None = None) -> DataFrame:
    """Runs of ``state`` per ``key`` ordered by (``time``, ``state``).

    ``points`` holds one row per observation (copies allowed) with a TIMESTAMP_NTZ
    ``time``, a non-null ``state`` and an ``item`` id; copies of an item never change
    the result.  Returns one row per run with columns: key, state, start_at, end_at,
    seconds, items (distinct items in the run) and next_state (state of the following
    run, null for the last).  A run is identified by (key, start_at, state).  ``tasks`` is the
    number of tasks that share the observations; without it the session's settings decide.
    """
    obs = (points.select(F.col(key).alias("k"), F.col(time).alias("t"), F.col(state).alias("s"),
                         F.col(item).alias("i"))
           .withColumn("e", epoch_seconds("t"))
           .withColumn("b", F.floor(F.col("e") / F.lit(bucket_seconds)))
           # Stated here so both uses of the shuffle below carry the same filters and
           # Spark reuses one shuffle instead of inferring them differently per branch.
           .where(F.col("k").isNotNull() & F.col("b").isNotNull() & F.col("s").isNotNull())
           .repartition(*([tasks] if tasks else []), "k", "b"))
    # Distinct items per observed (time, state); copies of an item collapse here.
    pts = obs.groupBy("k", "b", "e", "s").agg(F.min("t").alias("t"), F.count_distinct("i").alias("n"))

    ordered = Window.partitionBy("k", "b").orderBy("e", "s")
    whole_bucket = Window.partitionBy("k", "b")
    point = F.struct("e", "t", "s", "cum")
    candidates = (pts.select(
        "k", "b", "e", "t", "s",
        F.lag("s").over(ordered).alias("prev"),
        F.coalesce(F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("cum"),
        F.max(F.struct("e", "s", "t")).over(whole_bucket).alias("bucket_last"),
        F.sum("n").over(whole_bucket).alias("bucket_n"))
        .where(F.col("prev").isNull() | (F.col("prev") != F.col("s")))
        .withColumn("next", F.lead(point).over(ordered)))

    per_key = Window.partitionBy("k").orderBy("b")
    whole_key = Window.partitionBy("k")
    later_first = Window.partitionBy("k").orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    first_start = (F.when(F.col("prev_last").isNull() | (F.col("prev_last") != F.col("s")),
                          F.struct("e", "t", "s", F.col("n_before").alias("cum")))
                   .otherwise(F.struct(F.col("next.e").alias("e"), F.col("next.t").alias("t"),
                                       F.col("next.s").alias("s"),
                                       (F.col("n_before") + F.col("next.cum")).alias("cum"))))
    summary = (candidates.where(F.col("prev").isNull())
               .select("k", "b", "e", "t", "s", "next",
                       F.lag("bucket_last.s").over(per_key).alias("prev_last"),
                       F.coalesce(F.sum("bucket_n").over(per_key.rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)).alias("n_before"),
                       F.max("bucket_last").over(whole_key).alias("key_last"),
                       F.sum("bucket_n").over(whole_key).alias("key_n"))
               .withColumn("first_start", F.when(F.col("next").isNotNull() | (
                   F.col("prev_last").isNull() | (F.col("prev_last") != F.col("s"))), first_start))
               .withColumn("after", F.last("first_start", ignorenulls=True).over(later_first))
               .select("k", "b", "prev_last", "n_before", "key_last", "key_n", "after"))

    starts = (candidates.join(summary, ["k", "b"])
              .where(F.col("prev").isNotNull() | F.col("prev_last").isNull() | (F.col("prev_last") != F.col("s"))))
    local_next = F.when(F.col("next").isNotNull(), F.struct(
        F.col("next.e").alias("e"), F.col("next.t").alias("t"), F.col("next.s").alias("s"),
        (F.col("n_before") + F.col("next.cum")).alias("cum")))
    nxt = F.coalesce(local_next, F.col("after"))
    return starts.select(
        F.col("k").alias(key), F.col("s").alias(state),
        F.col("t").alias("start_at"),
        F.coalesce(nxt["t"], F.col("key_last.t")).alias("end_at"),
        (F.coalesce(nxt["e"], F.col("key_last.e")) - F.col("e")).alias("seconds"),
        (F.coalesce(nxt["cum"], F.col("key_n")) - F.col("n_before") - F.col("cum")).alias("items"),
        nxt["s"].alias("next_state"))
