"""Run a user's own function over each key's rows in time order, without holding a key in one task.

Some questions need a step from row to row that no window expresses, such as "how far is this photo from
where the current stay began?".  One key may hold a third of all rows, so its rows are cut into time
buckets that run at the same time.  What a bucket needs from the one before it is only a small state.
At first every bucket runs without one.  Where the state that the previous bucket then hands over is
another than the one assumed, the bucket runs again, together with its neighbours, one after the other;
such stretches get eight times longer each time, until all buckets agree.  A function that soon forgets
where it came from runs about twice over a busy key's rows, in many tasks; one that never forgets ends as
one pass over each key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

import roamlytics
from roamlytics.functions import epoch_seconds
from roamlytics.operators.runs import DEFAULT_BUCKET_SECONDS
from roamlytics.session import checkpoint_root, saved

# Functions sent to the executors carry their code along, so the library need not be installed there.
register_pickle_by_value(roamlytics)

LONGER = 8  # by this factor the stretches of buckets grow that run one after the other

Step = Callable[[dict[str, Any] | None, dict[str, Any]], tuple[dict[str, Any] | None, Any]]


def _folded(step: Step, key: str, schema: StructType, each_row: bool):
    """Run ``step`` over sorted stretches of buckets; gives a result for each row, or each bucket's states.

    A row with ``_given`` only tells the state before its bucket, whose rows follow.
    """
    arrow = to_arrow_schema(schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, stretch, before, state = None, None, None, None
        told, given = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                own, there = (row[key], row.pop("_bucket")), row.pop("_state")
                if row.pop("_given"):
                    told, given = own, there
                    continue
                if own != bucket:
                    if bucket is not None and not each_row:
                        found.append({key: bucket[0], "_bucket": bucket[1], "_state": before, "_out": state})
                    if (row[key], row["_stretch"]) != stretch:
                        state = given if told == own else None
                    bucket, stretch, before = own, (row[key], row["_stretch"]), state
                del row["_stretch"]
                state, result = step(state, row)
                if each_row:
                    found.append({**row, "result": result})
            yield pa.RecordBatch.from_pylist(found, arrow)
        if bucket is not None and not each_row:
            yield pa.RecordBatch.from_pylist([{key: bucket[0], "_bucket": bucket[1], "_state": before, "_out": state}], arrow)
    return work


def fold_in_order(rows: DataFrame, key: str, order: Sequence[str], step: Step, state: str, result: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``rows`` with ``result``, what ``step`` says of each row.

    ``step(state, row)`` gets the state after the key's previous row (None at its first) and the row as a
    dictionary, and returns the new state and the row's result.  It must depend on nothing else.  ``state`` and
    ``result`` are their Spark types.  ``order`` is a total order of a key's rows; its first column is a
    TIMESTAMP_NTZ.  Copies of a row count once.  Keep out of the state what never stops changing, such as a running number, or no
    bucket can do without the one before it.
    """
    checkpoint_root(rows.sparkSession)
    # Stored in order, since neighbouring rows are much alike and so take little room in every later shuffle.
    bucketed = saved(rows.withColumn("_bucket", F.floor(epoch_seconds(order[0]) / F.lit(bucket_seconds))).repartition(key, "_bucket")
                     .dropDuplicates([key, "_bucket", *order]).sortWithinPartitions(key, "_bucket", *order), "bucketed")

    def run(some: DataFrame, given: DataFrame | None, width: int, each_row: bool) -> DataFrame:
        # States travel as rows of their own, so the rows are shuffled once and not joined.
        both = some.select("*", F.lit(None).cast(state).alias("_state"), F.lit(False).alias("_given"))
        if given is not None:
            both = both.unionByName(given.select(key, "_bucket", "_state", F.lit(True).alias("_given")), allowMissingColumns=True)
        stretches = (both.withColumn("_stretch", F.floor(F.col("_bucket") / width)).repartition(key, "_stretch")
                     .sortWithinPartitions(key, "_stretch", "_bucket", F.desc("_given"), *order))
        if each_row:
            schema = StructType([*rows.schema, StructField("result", DataType.fromDDL(result))])
        else:
            kind = DataType.fromDDL(state)
            schema = StructType([rows.schema[key], bucketed.schema["_bucket"], StructField("_state", kind), StructField("_out", kind)])
        return stretches.select(*rows.columns, "_bucket", "_stretch", "_state", "_given").mapInArrow(_folded(step, key, schema, each_row), schema)

    states = run(bucketed, None, 1, False).checkpoint()
    width = 1
    while True:
        width *= LONGER
        judged = (states.withColumn("_true", F.expr(f"lag(_out) OVER (PARTITION BY `{key}` ORDER BY _bucket)"))
                  .withColumn("_stretch", F.floor(F.col("_bucket") / width)))
        wrong = judged.where(~F.col("_true").eqNullSafe(F.col("_state"))).select(key, "_stretch").distinct()
        again = judged.join(wrong, [key, "_stretch"]).select(key, "_bucket", F.col("_true").alias("_state")).checkpoint()
        if again.isEmpty():
            return run(bucketed, states, 1, True)
        some = bucketed.join(again.select(key, "_bucket"), [key, "_bucket"], "left_semi")
        states = states.join(again.select(key, "_bucket"), [key, "_bucket"], "left_anti").unionByName(run(some, again, width, False)).checkpoint()
