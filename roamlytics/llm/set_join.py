"""Similarity join of texts on their sets of word shingles, by chosen paths.

Every distinct set gets a signature of min-hash values.  A run splits the sets again and again
on sampled signature positions - sets that agree there share a sampled token - until a bucket
is small or has been split ``max_depth`` times.  Sets of one bucket are compared by signature,
and those that may be similar are grouped; within each group exact Jaccard similarities decide.
Runs are repeated until a pair at the threshold is found with the target recall.

Equal texts are joined as one set with a count of copies, so a group of copies costs one row.
Large buckets and groups are compared in blocks, each block pair a task's bounded work; no
pair is ever written out, only each set's number of links and the set its group hangs under.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.llm.groups import block_pairs, components, local_roots, whole_groups
from roamlytics.llm.storage import saved
from roamlytics.llm.words import mix, shingle_hashes, slices
from roamlytics.sources.tables import read_table

POSITIONS = 64
SLACK = 0.2  # four standard deviations of a similarity estimated from POSITIONS values
BUCKET_ROWS = 1024
BLOCK_SHINGLES = 1_000_000
_SEEDS = np.random.default_rng(7).integers(1, 1 << 32, (2, POSITIONS), np.uint64).astype(np.uint32)
_MULTIPLY, _ADD = (_SEEDS[0] | np.uint32(1))[:, None], _SEEDS[1][:, None]


def _sketch(texts: pa.Array, size: int) -> Iterator[dict]:
    for part in slices(texts):
        hashes, offsets = shingle_hashes(part, size)
        for low, high in zip(offsets[:-1], offsets[1:], strict=True):
            if low == high:
                yield None
                continue
            own = np.unique(hashes[low:high])
            short = (own >> np.uint64(32)).astype(np.uint32)
            least = np.full(POSITIONS, 0xFFFFFFFF, np.uint32)
            for k in range(0, len(short), 4096):
                np.minimum(least, (short[k:k + 4096] * _MULTIPLY + _ADD).min(axis=1), out=least)
            yield {"set_a": int(np.bitwise_xor.reduce(own).view(np.int64)), "set_b": int(mix(own).sum(dtype=np.uint64).view(np.int64)),
                   "size": len(own), "signature": least.tobytes(), "shingles": np.unique(short).tobytes()}


_SKETCH = pa.struct([("set_a", pa.int64()), ("set_b", pa.int64()), ("size", pa.int64()),
                     ("signature", pa.binary()), ("shingles", pa.binary())])


def sketches(text: F.Column, shingle_words: int) -> F.Column:
    """Struct of a text's shingle set: two hashes of the whole set, size, signature, sorted 32-bit shingle hashes."""
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array(_sketch(texts, shingle_words), _SKETCH)

    kind = "set_a long, set_b long, size long, signature binary, shingles binary"
    return F.arrow_udf(sketch, f"struct<{kind}>").asNondeterministic()(F.lower(text))


def runs_needed(threshold: float, recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met in a bucket ``depth`` splits deep with this probability."""
    second, alive = 1 / threshold - 1, 1.0
    for _ in range(depth):  # a pair follows one sampled position, and a second one with probability ``second``
        alive = 1 - (1 - threshold * alive) * (1 - second * threshold * alive)
    return math.ceil(math.log(1 - recall) / math.log(1 - alive))


def _split(rows: DataFrame, threshold: float) -> DataFrame:
    """Send each set of a bucket (path, item, signature) to the buckets of its tokens at the sampled positions."""
    def child(k: int) -> F.Column:
        at = F.pmod(F.xxhash64("path", F.lit(k)), F.lit(POSITIONS)).cast("int")
        return F.xxhash64("path", F.lit(k), F.substring("signature", at * 4 + 1, F.lit(4)))

    second = F.pmod(F.xxhash64("path", F.lit("second")), F.lit(1000)) < int(1000 * (1 / threshold - 1))
    return rows.withColumn("path", F.explode(F.when(second, F.array(child(0), child(1))).otherwise(F.array(child(0)))))


def _near_signatures(threshold: float):
    """Of sorted buckets (path, pair, item, signature, block), the items that may be similar to a smaller one, with it."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in whole_groups(batches, ["path", "pair"]):
            items = np.asarray(rows.column("item"))
            values = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint32).reshape(-1, POSITIONS)
            left, right = [], []
            twos = offsets[:-1][np.diff(offsets) == 2]
            alike = (values[twos] == values[twos + 1]).mean(axis=1) >= threshold
            left.append(twos[alike])
            right.append(twos[alike] + 1)
            for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                if high - low > 2:
                    a, b = _star_links(values[low:high], threshold)
                    left.append(a + low)
                    right.append(b + low)
            yield pa.RecordBatch.from_pydict({"a": items[np.concatenate(left)], "b": items[np.concatenate(right)]})
    return near


def _star_links(values: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what similar pairs connect: each item is compared with those not yet in its group."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    outside = np.arange(len(values))
    while len(outside) > 1:
        waiting, outside = [outside[0]], outside[1:]
        while waiting and len(outside):
            item = waiting.pop()
            alike = (values[outside] == values[item]).mean(axis=1) >= threshold
            found, outside = outside[alike], outside[~alike]
            left.append(np.full(len(found), item))
            right.append(found)
            waiting.extend(found)
    return np.concatenate(left), np.concatenate(right)


def _exact_links(threshold: float):
    """Of sorted groups of sets, each set's links to others (copies counted) and the least set it is connected to."""
    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in whole_groups(batches, ["root", "pair"]):
            items, copies = np.asarray(rows.column("item")), np.asarray(rows.column("copies"))
            blocks, inner = np.asarray(rows.column("block")), rows.column("inner").to_numpy()
            sets = [np.frombuffer(x, np.uint32) for x in rows.column("shingles").to_pylist()]
            links, roots = np.zeros(len(items), np.int64), items.copy()
            for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                near = _jaccard(sets[low:high]) >= threshold
                near &= (blocks[low:high, None] != blocks[None, low:high]) | inner[low:high, None]
                np.fill_diagonal(near, False)
                links[low:high] = near @ copies[low:high]
                roots[low:high] = items[low:high][local_roots(high - low, *np.nonzero(near))]
            yield pa.RecordBatch.from_pydict({"item": items, "links": links, "root": roots})
    return exact


def _jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Similarity of each two of the sets."""
    sizes = np.array([len(s) for s in sets])
    tokens, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    step = max(64, 4_000_000 // len(sets))  # tokens in a slice of the incidence matrix: 16 MB at most
    for low in range(0, len(tokens), step):
        a, b = np.searchsorted(token, [low, low + step])
        has = np.zeros((len(sets), min(step, len(tokens) - low)), np.float32)
        has[owner[a:b], token[a:b] - low] = 1
        both += has @ has.T
    return both / (sizes[:, None] + sizes[None, :] - both)


def similar_texts(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99, shingle_words: int = 5,
                  max_depth: int = 6) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of ``threshold`` or more.

    ``docs`` holds doc_id (long) and text; other columns are ignored.  Returns a row for each
    row of ``docs``: doc_id, class_id (the smallest doc_id that links reach), n_links (other
    rows linked directly, copies included), n_shingles, and kept (whether the row is, or repeats,
    the one document that stands for its class).

    A text without words (null, empty, punctuation only) links with nothing and is its own class.
    A text of fewer than ``shingle_words`` words has one shingle of all its words.  Repeated rows
    count as copies.  A null doc_id takes part, but names a class only if no row there has an id.
    """
    return _classes(docs, threshold, recall, shingle_words, max_depth).drop("row_key")


def columns_of(docs: DataFrame, without: str | None = None) -> list[F.Column]:
    """The columns of ``docs``, whatever characters their names hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns if c != without]


def row_key() -> F.Column:
    """128 bits that name a document by its doc_id and text."""
    return F.struct(*(F.xxhash64(F.lit(k), "doc_id", F.col("doc_id").isNull(), "text").alias(f"_text_key_{k}") for k in (1, 2)))


def _classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99, shingle_words: int = 5,
             max_depth: int = 6) -> DataFrame:
    rows = saved(docs.select("doc_id", row_key().alias("row_key"), sketches(F.col("text"), shingle_words).alias("s"))
                 .select("doc_id", "row_key", "s.*", F.monotonically_increasing_id().alias("row")), "sketches")
    key = ["set_a", "set_b", "size"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    sets = saved(rows.where("size > 0").groupBy(*key, "signature")
                 .agg(F.min("row").alias("item"), F.count("*").alias("copies"), first.alias("first")), "sets")
    candidates = _candidates(sets, threshold, recall, max_depth)
    grouped = (components(candidates).withColumnRenamed("root", "candidate_root")
               .join(sets.select("item", "copies", "size"), "item"))
    blocks = (grouped.groupBy("candidate_root").agg(F.sum("size").alias("total"), F.count("*").alias("n"))
              .select("candidate_root", F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("n") / BUCKET_ROWS)).alias("blocks")))
    members = (rows.where("size > 0").select(F.col("row").alias("item"), "shingles")
               .join(grouped.join(blocks, "candidate_root"), "item"))
    exact = saved(block_pairs(members, "item", "blocks")
                  .select(F.col("candidate_root").alias("root"), "pair", "item", "copies", "block", "inner", "shingles")
                  .repartition("root", "pair").sortWithinPartitions("root", "pair", "item")
                  .mapInArrow(_exact_links(threshold), "item long, links long, root long"), "exact")
    linked = (exact.groupBy("item").agg(F.sum("links").alias("links"))
              .join(components(exact.select(F.col("item").alias("a"), F.col("root").alias("b"))), "item", "left"))
    named = sets.join(linked, "item", "left").select(
        *key, "copies", "first", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "item").alias("root"))
    named = named.join(named.groupBy("root").agg(F.min("first").alias("class")), "root").drop("root", "first")
    return rows.select("doc_id", "row_key", *key).join(named, key, "left").select(
        "doc_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class.doc_id")).alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("size", F.lit(0)).alias("n_shingles"),
        F.coalesce(F.col("row_key") == F.col("class.row_key"), F.lit(True)).alias("kept"), "row_key")


def _candidates(sets: DataFrame, threshold: float, recall: float, max_depth: int) -> DataFrame:
    """Pairs (a, b) that connect all sets which met in a bucket and look similar by signature."""
    runs = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs_needed(threshold, recall, max_depth)).cast("long")))
    rows = _split(sets.select(runs.alias("path"), "item", "signature"), threshold).drop("signature")
    found = None
    for depth in range(1, max_depth + 1):
        rows = saved(rows, "paths")
        sizes = rows.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        met = rows.join(sizes, "path").join(sets.select("item", "signature"), "item")
        if depth < max_depth:
            met = saved(met, "buckets")
        ready = met if depth == max_depth else met.where(F.col("n") <= BUCKET_ROWS)
        near = (block_pairs(ready.withColumn("blocks", F.ceil(F.col("n") / BUCKET_ROWS)), "item", "blocks")
                .select("path", "pair", "item", "signature")
                .repartition("path", "pair").sortWithinPartitions("path", "pair")
                .mapInArrow(_near_signatures(threshold - SLACK), "a long, b long"))
        found = near if found is None else found.unionByName(near)
        large = met.where(F.col("n") > BUCKET_ROWS)
        if depth == max_depth or large.isEmpty():
            return found
        rows = _split(large.select("path", "item", "signature"), threshold).drop("signature")


def drop_similar(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each class of ``similar_texts``: the one with the smallest doc_id.

    Options are those of ``similar_texts``.  Of rows that repeat both doc_id and text one stays.
    Columns are those of ``docs``.
    """
    keep = _classes(docs, **options).where("kept").select("row_key.*").distinct()
    keyed = docs.select("*", row_key().alias("_key")).select(*columns_of(docs), "_key.*")
    return keyed.join(keep, ["_text_key_1", "_text_key_2"], "left_semi").dropDuplicates(["_text_key_1", "_text_key_2"]).select(columns_of(docs))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all stored documents: word 5-shingles, Jaccard similarity 0.8 or more."""
    return similar_texts(read_table(spark, folder, "documents"))
