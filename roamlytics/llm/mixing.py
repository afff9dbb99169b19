"""Mix documents of several sources so that each source fills its share of the words.

A source's share and size give each of its documents an expected number of copies.  The
fractional parts are settled by pivotal rounding: two documents trade expected words, in a
random direction, until one of them has a whole number of copies; the other goes on.  Documents
of similar size trade first, in blocks of bounded size, and each block leaves one unsettled
document.  A source's unsettled documents trade in turn, and what remains of each size class is
rounded from the largest to the smallest, each making up for the rounding before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamlytics.llm.groups import whole_groups
from roamlytics.llm.set_join import columns_of, row_key
from roamlytics.llm.storage import saved
from roamlytics.sources.tables import read_table

BLOCK_ROWS = 1 << 16
MOST_COPIES = 3


def word_count(text: str | Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Words to take from each source: columns source, source_size, target.

    ``sizes`` has a row for each source (source, source_size).  Sources by code point, null last,
    weigh ``weights``, repeating.  They share the sum of all sizes; a source gives at most
    MOST_COPIES times its size, and what it can't give the others share by weight.  One task
    handles this table, which has one small row for each source.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1)
    most = F.col("source_size") * F.lit(float(MOST_COPIES))
    rows = sizes.withColumn("weight", weight).withColumn("most", most).withColumn("level", F.col("most") / F.col("weight"))
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    given = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Were all sources before this one exhausted, the others would get this much for each unit of weight.
    rows = rows.withColumn("each", (F.sum("source_size").over(every) - given) / left)
    each = F.min(F.when(F.col("each") <= F.col("level"), F.struct("level", "each"))).over(every)["each"]
    return rows.withColumn("target", F.least("most", F.coalesce(each, F.lit(0.0)) * F.col("weight"))).select("source", "source_size", "target")


def _trade(sizes: list[int], parts: list[float], draws: list[float]) -> int | None:
    """Settle all but one of the fractional ``parts`` in place; return which one is left."""
    left = None
    for i in range(len(parts)):
        if not 1e-9 < parts[i] < 1 - 1e-9:
            parts[i] = round(parts[i])
            continue
        if left is None:
            left = i
            continue
        a, b = sizes[left], sizes[i]
        to_left = min(parts[i] * b, (1 - parts[left]) * a)
        to_this = min(parts[left] * a, (1 - parts[i]) * b)
        moved = to_left if draws[i] * (to_left + to_this) < to_this else -to_this
        parts[left] += moved / a
        parts[i] -= moved / b
        done = [k for k in (left, i) if not 1e-9 < parts[k] < 1 - 1e-9]
        for k in done:
            parts[k] = round(parts[k])
        left = {left, i}.difference(done).pop() if len(done) == 1 else None
    return left


def _with_parts(rows: pa.Table, parts: list[float], settled: np.ndarray) -> Iterator[pa.RecordBatch]:
    for name, values in (("part", pa.array(parts, pa.float64())), ("settled", pa.array(settled))):
        rows = rows.set_column(rows.schema.get_field_index(name), name, values)
    yield from rows.to_batches()


def _settle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, offsets in whole_groups(batches, ["source_hash", "size_class", "block"]):
        sizes, parts, draws = (rows.column(c).to_pylist() for c in ("size", "part", "draw"))
        settled = np.ones(len(parts), bool)
        for low, high in zip(offsets[:-1], offsets[1:], strict=True):
            own = parts[low:high]
            left = _trade(sizes[low:high], own, draws[low:high])
            parts[low:high] = own
            if left is not None:
                settled[low + left] = False
        yield from _with_parts(rows, parts, settled)


def _settle_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like _settle_blocks for what the blocks left, sorted by source and falling size class; settles everything."""
    for rows, offsets in whole_groups(batches, ["source_hash"]):
        sizes, parts, draws, wholes, classes = (rows.column(c).to_pylist() for c in ("size", "part", "draw", "whole", "size_class"))
        for low, high in zip(offsets[:-1], offsets[1:], strict=True):
            missing = 0.0
            while low < high:
                end = next((k for k in range(low, high) if classes[k] != classes[low]), high)
                own = parts[low:end]
                left = _trade(sizes[low:end], own, draws[low:end])
                if left is not None:
                    wanted = own[left] + missing / sizes[low + left]
                    copies = min(MOST_COPIES - wholes[low + left], max(-wholes[low + left], round(wanted)))
                    missing = (wanted - copies) * sizes[low + left]
                    own[left] = copies
                parts[low:end] = own
                low = end
        yield from _with_parts(rows, parts, np.ones(len(parts), bool))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), keys: dict[str, Column] | None = None) -> DataFrame:
    """How often a mix takes each row of ``docs`` (doc_id, text, source).

    Columns: ``keys`` (by default doc_id), source, size (words), source_size, target (words to take
    from the source), copies and taken (size times copies).  Copies lie between 0 and MOST_COPIES.
    The result depends on the rows alone, not on how they are stored.  A text without words is
    taken 0 times; rows that repeat each other are settled one by one.
    """
    keys = keys or {"doc_id": F.col("doc_id")}
    key = row_key()
    size_class = F.when(F.col("size") > 0, F.floor(F.log2(F.col("size").cast("double"))).cast("int")).otherwise(-1)
    rows = docs.select(*(c.alias(k) for k, c in keys.items()), F.col("source"), word_count("text").alias("size"),
                       key["_text_key_1"].alias("order"), key["_text_key_2"].alias("shuffled")).withColumn("size_class", size_class)
    rows = saved(rows, "sizes")
    classes = rows.groupBy("source", "size_class").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    plan = (classes.select(F.col("source").alias("_source"), F.col("size_class").alias("_class"), F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
            .join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source"))
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.least(F.floor(expected + 1e-9), F.lit(MOST_COPIES)).cast("long")
    ready = (rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size_class") == F.col("_class"))).drop("_source", "_class")
             .withColumns({"whole": whole, "part": F.greatest(expected - whole, F.lit(0.0)), "settled": F.lit(False),
                           "draw": F.pmod("shuffled", F.lit(1 << 30)) / float(1 << 30),
                           "block": F.pmod(F.col("order"), F.col("blocks")), "source_hash": F.xxhash64(F.col("source").isNull(), "source")}))
    group = ["source_hash", "size_class", "block"]
    blocks = saved(ready.repartition(*group).sortWithinPartitions(*group, "order", "shuffled")
                   .mapInArrow(_settle_blocks, ready.schema), "blocks")
    rest = (blocks.where("not settled").repartition("source_hash")
            .sortWithinPartitions("source_hash", F.desc("size_class"), "order", "shuffled").mapInArrow(_settle_sources, ready.schema))
    copies = (F.col("whole") + F.round("part").cast("long"))
    return blocks.where("settled").unionByName(rest).select(
        *keys, "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix`` takes it, with ``copy`` counting from 1.

    An own column ``copy`` of ``docs`` is replaced.
    """
    key = row_key()
    taken = (mix(docs, weights, {"_text_key_1": key["_text_key_1"], "_text_key_2": key["_text_key_2"]}).where("copies > 0")
             .groupBy("_text_key_1", "_text_key_2").agg(F.sum("copies").alias("_copies")))
    number = F.row_number().over(Window.partitionBy("_text_key_1", "_text_key_2").orderBy("_text_key_1"))
    keyed = docs.select("*", key.alias("_key")).select(*columns_of(docs, "copy"), "_key.*").join(taken, ["_text_key_1", "_text_key_2"])
    # Of rows that repeat each other, the first gets the copies of all.
    return (keyed.withColumn("_number", number).where("_number = 1")
            .select(*columns_of(docs, "copy"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("copy")))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Copies and words that the mix takes of all stored documents."""
    docs = read_table(spark, folder, "documents")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
