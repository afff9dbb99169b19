"""Group near-duplicate vectors by cosine similarity with cross-polytope hashing.

A hash rotates the unit vector pseudo-randomly (sign flips and fast Hadamard transforms, three
times) and takes the closest of the positive and negative axes.  A table joins two such hashes;
a vector also goes to the buckets of its second choices.  Vectors that share a bucket are
compared, which yields groups; within a group, exact similarities in double precision decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.llm.groups import block_pairs, components, local_roots, whole_groups
from roamlytics.llm.storage import saved
from roamlytics.sources.tables import read_table

BLOCK_ROWS = 1024


def _unit(embeddings: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray]]:
    """Position and unit vector of each usable embedding: all numbers finite, not all zero."""
    for i, value in enumerate(embeddings):
        if value.is_valid and len(value.values) and not value.values.null_count:
            v = value.values.to_numpy().astype(np.float64)
            if np.isfinite(v).all() and (most := np.abs(v).max()) > 0:
                v = v / most
                yield i, v / np.linalg.norm(v)


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of the rows, whose length is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), -1)
        step *= 2
    return x


def _buckets(x: np.ndarray, tables: int) -> np.ndarray:
    """For each row of ``x``, its buckets: three in each table."""
    width = 1 << max(1, int(np.ceil(np.log2(x.shape[1]))))
    padded = np.zeros((len(x), width))
    padded[:, :x.shape[1]] = x
    out = []
    for table in range(tables):
        choices = []
        for k in range(2):
            rng = np.random.default_rng([width, table, k])
            y = padded
            for _ in range(3):
                y = _hadamard(y * rng.choice((-1.0, 1.0), width))
            best = np.argsort(-np.abs(y), axis=1)[:, :2]
            choices.append(best * 2 + (np.take_along_axis(y, best, axis=1) < 0))
        (a, b), first = choices, (table * 2 * width) * 2 * width
        out += [first + a[:, i] * 2 * width + b[:, j] for i, j in ((0, 0), (1, 0), (0, 1))]
    return np.stack(out, axis=1)


def _hashes(tables: int):
    def hashes(embeddings: pa.Array) -> pa.Array:
        out: list[list[int] | None] = [None] * len(embeddings)
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for i, v in _unit(embeddings):
            by_length.setdefault(len(v), []).append((i, v))
        for length, rows in by_length.items():
            for (i, _), own in zip(rows, _buckets(np.stack([v for _, v in rows]), tables).tolist(), strict=True):
                out[i] = [length << 40 | b for b in own]
        return pa.array(out, pa.list_(pa.int64()))
    return hashes


def _near(least: float):
    """Of sorted buckets, links that connect all items which similar pairs connect."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in whole_groups(batches, ["bucket", "pair"]):
            items, x = np.asarray(rows.column("item")), np.stack([v for _, v in _unit(rows.column("embedding"))])
            links = [(low + a, low + b) for low, high in zip(offsets[:-1], offsets[1:], strict=True)
                     for a, b in _spanning(x[low:high], least)]
            left, right = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({"a": items[left], "b": items[right]})
    return near


def _spanning(x: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Compare each item of a group with those outside the group, until no item is left."""
    outside = np.arange(len(x))
    while len(outside) > 1:
        waiting, outside = [int(outside[0])], outside[1:]
        while waiting and len(outside):
            item = waiting.pop()
            alike = x[outside] @ x[item] >= least
            yield from ((item, int(k)) for k in outside[alike])
            waiting.extend(map(int, outside[alike]))
            outside = outside[~alike]


def _exact(least: float):
    """Of sorted groups, each item's links (copies counted) and the least item that it is connected to."""
    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in whole_groups(batches, ["root", "pair"]):
            items, copies, blocks = (np.asarray(rows.column(c)) for c in ("item", "copies", "block"))
            inner, x = rows.column("inner").to_numpy(), np.stack([v for _, v in _unit(rows.column("embedding"))])
            links, roots = np.zeros(len(items), np.int64), items.copy()
            for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                near = x[low:high] @ x[low:high].T >= least
                near &= (blocks[low:high, None] != blocks[None, low:high]) | inner[low:high, None]
                np.fill_diagonal(near, False)
                links[low:high] = near @ copies[low:high]
                roots[low:high] = items[low:high][local_roots(high - low, *np.nonzero(near))]
            yield pa.RecordBatch.from_pydict({"item": items, "links": links, "root": roots})
    return exact


def similar_vectors(vectors: DataFrame, least: float = 0.95, tables: int = 8) -> DataFrame:
    """Link vectors whose cosine similarity is ``least`` or more.

    ``vectors`` holds vec_id (long) and embedding (array of numbers).  Returns a row for each row:
    vec_id, n_links (other rows linked directly), component_id (smallest vec_id that links reach)
    and kept (whether that is the row's own).  A vector that is null, empty, zero, or has a null
    or non-finite number links with nothing, nor do vectors of different lengths.  Equal vectors
    are compared as one.
    """
    key = [F.xxhash64(F.lit(k), "embedding").alias(f"k{k}") for k in (1, 2)]
    rows = saved(vectors.select("vec_id", "embedding", *key, F.monotonically_increasing_id().alias("row"),
                                F.arrow_udf(_hashes(tables), "array<long>").asNondeterministic()("embedding").alias("buckets")), "vectors")
    usable = rows.where("buckets is not null")
    distinct = saved(usable.groupBy("k1", "k2").agg(F.min("row").alias("item"), F.count("*").alias("copies"),
                                                    F.min("vec_id").alias("first_id")), "distinct-vectors")
    values = usable.select(F.col("row").alias("item"), "embedding", "buckets").join(distinct.select("item", "copies"), "item")
    met = saved(values.select("item", F.explode("buckets").alias("bucket")), "buckets")
    sizes = met.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    near = (block_pairs(met.join(sizes, "bucket"), "item", "blocks").select("bucket", "pair", "item")
            .join(usable.select(F.col("row").alias("item"), "embedding"), "item")
            .repartition("bucket", "pair").sortWithinPartitions("bucket", "pair").mapInArrow(_near(least), "a long, b long"))
    groups = components(near)
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    exact = saved(block_pairs(groups.join(sizes, "root").join(values.drop("buckets"), "item"), "item", "blocks")
                  .select("root", "pair", "item", "copies", "block", "inner", "embedding")
                  .repartition("root", "pair").sortWithinPartitions("root", "pair", "item")
                  .mapInArrow(_exact(least), "item long, links long, root long"), "exact-vectors")
    linked = exact.groupBy("item").agg(F.sum("links").alias("links")).join(
        components(exact.select(F.col("item").alias("a"), F.col("root").alias("b"))), "item", "left")
    named = distinct.join(linked, "item", "left").withColumn("root", F.coalesce("root", "item"))
    named = named.join(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    named = named.select("k1", "k2", "copies", "links", "component_id", F.lit(True).alias("usable"))
    found = rows.select("vec_id", "k1", "k2", F.col("buckets").isNotNull().alias("usable")).join(named, ["k1", "k2", "usable"], "left")
    return found.select("vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
