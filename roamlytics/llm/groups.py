"""Work on groups of rows without ever holding an unbounded group: blocks, whole-group batches, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlytics.llm.storage import saved


def block_pairs(rows: DataFrame, row: str, blocks: str) -> DataFrame:
    """Deal each group's rows to ``blocks`` blocks by a hash of ``row``, and copy each row to all pairs its block is in.

    A pair holds about 2/blocks of the group.  Adds ``pair`` (long, names the pair of blocks),
    ``block`` (the row's own block) and ``inner`` (whether this pair is the one in which the rows
    of that block are compared with each other), so that any two rows are compared exactly once.
    """
    n = F.greatest(F.col(blocks), F.lit(1)).cast("long")
    dealt = (rows.withColumn("block", F.pmod(F.xxhash64(row), n))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
             .where((n == 1) | (F.col("block") != F.col("other"))))
    return (dealt.withColumn("pair", F.least("block", "other") * n + F.greatest("block", "other"))
            .withColumn("inner", (n == 1) | (F.col("other") == F.pmod(F.col("block") + 1, n)))
            .drop("other"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that none cuts a group; with each come its groups' n+1 offsets."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = _changes(batch, keys)
        if rest and _same(rest[-1], batch, keys) and len(changes) == 1:
            rest.append(batch)
            continue
        cut = int(changes[-1])
        ready = pa.Table.from_batches([*rest, batch.slice(0, cut)]).combine_chunks() if rest or cut else None
        rest = [batch.slice(cut)]
        if ready is not None and ready.num_rows:
            yield ready, np.append(_changes(ready, keys), ready.num_rows)
    if rest:
        ready = pa.Table.from_batches(rest).combine_chunks()
        yield ready, np.append(_changes(ready, keys), ready.num_rows)


def _changes(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    """Positions where a group begins."""
    new = np.zeros(rows.num_rows, bool)
    new[0] = True
    for key in keys:
        values = np.asarray(rows.column(key))
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _same(before: pa.RecordBatch, after: pa.RecordBatch, keys: list[str]) -> bool:
    return all(before.column(k)[-1].as_py() == after.column(k)[0].as_py() for k in keys)


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``size`` items and links between them, the smallest item that each reaches."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b: long): one row per item, with the smallest item it reaches.

    Alternates two steps that hang each item under the smallest neighbour, first its larger
    neighbours, then its smaller ones, until nothing changes.  Minima are combined before each
    shuffle and hot items are joined, never gathered.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        new = saved(small, "links")
        # Stars only: every item hangs under one root, and no root hangs under another item.
        unfinished = new.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a").unionByName(
            new.select("a").join(new.select(F.col("b").alias("a")).distinct(), "a", "left_semi"))
        edges = new
        if unfinished.isEmpty():
            break
    roots = edges.select(F.col("b").alias("item"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("item"), F.col("b").alias("root")).unionByName(roots)
