"""Find the vectors with the largest inner products with a forest of hash strings.

Each tree turns a vector at random and writes down the axes it lies closest to, the closest first.  Near
vectors have strings that begin alike, so a sorted array of the strings serves as a tree: the longest
matching prefix of a query is a range of it, and a shorter prefix is a wider range around that one.  All
trees go up from there together, one symbol at a time, until a query has enough candidates; their inner
products decide.  Vectors get one more component first, which makes all of them as long as the longest, so
the nearest ones by direction are those with the largest inner products.

The arrays are dealt by string prefixes, longer ones where many strings begin alike, so each task holds a
bounded piece.  Equal vectors are searched for and found as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.llm.prefixes import PrefixSplit
from roamlytics.llm.storage import saved
from roamlytics.operators.topk import top_k_per_group
from roamlytics.sources.tables import read_table

AXES = 64  # of a turned vector, those that have symbols
SYMBOLS = 8  # in a string
HEAD = 5  # bytes before them: length of the vector (4) and tree
PIECE_ROWS = 16384  # of an array in one task
PIECE_VISITS = 65536


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of the same length as rows of double precision."""
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _symbols(x: np.ndarray, tree: int, opposite: bool) -> np.ndarray:
    """Axes by closeness to each row of ``x``, as 2 * axis + (1 if negative); with ``opposite`` also the far ends."""
    turn = np.linalg.qr(np.random.default_rng([x.shape[1], tree]).normal(size=(x.shape[1], x.shape[1])))[0][:, :AXES]
    y = x @ turn
    order = np.argsort(-np.abs(y), axis=1, kind="stable")
    near = order * 2 + (np.take_along_axis(y, order, axis=1) < 0)
    return np.concatenate((near, near[:, ::-1] ^ 1), axis=1) if opposite else near


def _strings(symbols: np.ndarray, length: int, tree: int) -> list[bytes]:
    out = np.zeros((len(symbols), HEAD + SYMBOLS), np.uint8)
    out[:, :HEAD] = [*length.to_bytes(4, "big"), tree]
    out[:, HEAD:HEAD + symbols.shape[1]] = symbols[:, :SYMBOLS]
    return [row.tobytes() for row in out]


def _hashed(trees: int, probes: int, longest: float):
    """Each vector's string in every tree and, if it is asked for, the strings at which to look in each tree."""
    def hashed(vectors: pa.Array, asked: pa.Array) -> pa.Array:
        own, visits = [[] for _ in vectors], [[] for _ in vectors]
        lengths, wanted = np.asarray(vectors.value_lengths()), asked.to_numpy(zero_copy_only=False)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            x = _matrix(vectors.take(pa.array(rows))) / longest
            rest = np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))
            x, q = np.column_stack((x, rest)), np.column_stack((x, np.zeros(len(x))))[wanted[rows]]
            for tree in range(trees):
                for row, string in zip(rows.tolist(), _strings(_symbols(x, tree, False), length, tree), strict=True):
                    own[row].append(string)
                near = _symbols(q, tree, True)
                half = near.shape[1] // 2
                for k in range(min(probes, 2 * half)):  # the k-th closest end first, then the other axes
                    others = np.delete(near[:, :half], k if k < half else 2 * half - 1 - k, axis=1)
                    strings = _strings(np.column_stack((near[:, k], others)), length, tree)
                    for row, string in zip(rows[wanted[rows]].tolist(), strings, strict=True):
                        visits[row].append(string)
        kind = pa.list_(pa.binary())
        return pa.StructArray.from_arrays([pa.array(own, kind), pa.array(visits, kind)], ["own", "visits"])
    return hashed


def _visited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch]]:
    """Visits of each piece of a sorted array, in batches, with the whole piece."""
    current, piece, whole = None, [], None
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("key", "block", "level")), strict=True))
        low = 0
        for high in range(1, len(keys) + 1):
            if high < len(keys) and keys[high][:2] == keys[low][:2] and (keys[high][2] is None) == (keys[low][2] is None):
                continue
            if keys[low][:2] != current:
                current, piece, whole = keys[low][:2], [], None
            if keys[low][2] is None:
                piece.append(batch.slice(low, high - low))
            elif piece:
                whole = whole or pa.Table.from_batches(piece)
                yield whole, batch.slice(low, high - low)
            low = high


def _numbers(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The symbols of each string as one number; numbers sort as the strings do."""
    data = np.frombuffer(b"".join(strings.to_pylist()), np.uint8).reshape(-1, HEAD + SYMBOLS)
    return np.ascontiguousarray(data[:, HEAD:]).view(">u8")[:, 0].astype(np.uint64)


def _range(array: np.ndarray, strings: np.ndarray, level: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where in the sorted array the strings begin that share the first ``level`` symbols, and where they end."""
    free = np.where(np.asarray(level) == 0, np.uint64(2**64 - 1), (np.uint64(1) << (np.uint64(8) * (SYMBOLS - np.maximum(level, 1)).astype(np.uint64))) - np.uint64(1))
    return np.searchsorted(array, strings & ~free), np.searchsorted(array, strings | free, "right")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many strings each visit finds for every length of the shared prefix."""
    for piece, visits in _visited(batches):
        array, strings = _numbers(piece.column("string")), _numbers(visits.column("string"))
        ranges = [_range(array, strings, np.int64(level)) for level in range(1, SYMBOLS + 1)]
        yield pa.RecordBatch.from_pydict({"item": visits.column("item"), **{f"n{k + 1}": high - low for k, (low, high) in enumerate(ranges)}})


def _compared(k: int):
    """The ``k`` largest inner products that each visit finds; of equal ones those with smaller items."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, visits in _visited(batches):
            items, x, q = np.asarray(piece.column("item")), _matrix(piece.column("embedding")), _matrix(visits.column("embedding"))
            lows, highs = _range(_numbers(piece.column("string")), _numbers(visits.column("string")), np.asarray(visits.column("level")))
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for query, vector, low, high in zip(np.asarray(visits.column("item")), q, lows, highs, strict=True):
                scores, near = (x[low:high] * vector).sum(axis=1), items[low:high]
                if len(scores) > k:
                    kept = scores >= np.partition(scores, -k)[-k]
                    scores, near = scores[kept], near[kept]
                best = np.lexsort((near, -scores))[:k]
                found.append((np.full(len(best), query), near[best], scores[best]))
            yield pa.RecordBatch.from_pydict({n: np.concatenate(c) for n, c in zip(("query", "item", "score"), zip(*found, strict=True), strict=True)})
    return compared


def _longest(items: DataFrame) -> float:
    """Length of the longest vector."""
    most = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    squares = F.aggregate(F.transform("embedding", lambda x: F.pow(x.cast("double") / F.col("most"), 2)), F.lit(0.0), lambda total, x: total + x)
    return items.withColumn("most", most).agg(F.max(F.col("most") * F.sqrt(squares))).first()[0]


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 20, trees: int = 16, candidates: int = 24000, probes: int = 10) -> DataFrame:
    """For each row of ``vectors`` (vec_id: long, embedding) that meets ``asked``, the ``k`` others with the largest inner products.

    ``asked`` is a condition on vec_id.  Returns query_id, rank (from 1), vec_id and score, ties to the
    smaller vec_id.  Each tree is searched at its ``probes`` likeliest branches, as far up as it takes to
    find ``candidates`` rows in all.  That finds over 90 % of the nearest even of vectors without any
    clusters, up to millions of them; larger such tables need more candidates.
    Rows without vec_id and vectors that are null, empty, zero, or hold a null or non-finite number take
    no part.  Vectors of different lengths never meet.  Repeated rows count once; a vec_id with several
    vectors is as near as the nearest of them.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding", asked.alias("asked"), *[F.xxhash64(F.lit(k), "embedding").alias(f"k{k}") for k in (1, 2)])
    names = saved(rows.select("k1", "k2", "vec_id", "asked").distinct(), "vector-names")
    items = saved(rows.groupBy("k1", "k2").agg(F.min("vec_id").alias("item"), F.max("asked").alias("asked"), F.first("embedding").alias("embedding")), "different-vectors")
    if items.isEmpty():
        return rows.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score")
    strings = F.arrow_udf(_hashed(trees, probes, _longest(items)), "struct<own array<binary>, visits array<binary>>").asNondeterministic()
    hashed = saved(items.select("item", "embedding", strings("embedding", "asked").alias("s")).select("item", "embedding", "s.*"), "hash-strings")

    arrays = hashed.select("item", "embedding", F.explode("own").alias("string"))
    split = PrefixSplit(arrays, "string", F.lit(1), PIECE_ROWS, first=HEAD + 1, longer=lambda n: n + 1)
    visits = split.keyed(hashed.select("item", "embedding", F.explode("visits").alias("string")))
    busy = visits.groupBy("key").agg(F.ceil(F.count("*") / PIECE_VISITS).alias("blocks")).where("blocks > 1")
    busy = saved(busy, "busy-pieces")
    one = F.coalesce("blocks", F.lit(1).cast("long"))
    arrays = split.keyed(arrays).join(busy, "key", "left").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), one - 1))).drop("blocks")
    visits = visits.join(busy, "key", "left").withColumn("block", F.pmod(F.xxhash64("item"), one)).drop("blocks")

    def search(visits: DataFrame, columns: list[str], work, schema: str) -> DataFrame:
        both = arrays.withColumn("level", F.lit(None).cast("int")).select(*columns).unionByName(visits.select(*columns))
        order = ["key", "block", F.col("level").isNotNull(), "string"]
        return both.repartition("key", "block").sortWithinPartitions(*order).mapInArrow(work, schema)

    levels = [f"n{level + 1}" for level in range(SYMBOLS)]
    counted = search(visits.withColumn("level", F.lit(0)), ["key", "block", "level", "string", "item"], _counted,
                     "item long, " + ", ".join(f"{n} long" for n in levels))
    enough = [(F.sum(n) >= candidates).cast("int") for n in levels]
    stops = saved(counted.groupBy("item").agg(sum(enough[1:], enough[0]).alias("level")), "search-levels")
    found = search(visits.join(stops, "item"), ["key", "block", "level", "string", "item", "embedding"], _compared(k + 1),
                   "query long, item long, score double")
    best = top_k_per_group(found.distinct(), ["query"], [F.desc("score"), F.asc("item")], k + 1).drop("rank")

    known = items.select("k1", "k2", "item")
    copies = top_k_per_group(names.select("k1", "k2", "vec_id"), ["k1", "k2"], [F.asc("vec_id")], k + 1).join(known, ["k1", "k2"])
    near = best.join(copies.select("item", "vec_id"), "item").groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    near = top_k_per_group(near, ["query"], [F.desc("score"), F.asc("vec_id")], k + 1).drop("rank")
    queries = names.where("asked").join(known, ["k1", "k2"]).select(F.col("vec_id").alias("query_id"), F.col("item").alias("query")).distinct()
    answers = queries.join(near, "query").where("query_id <> vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return top_k_per_group(answers, ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all stored embeddings for every 20th."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
