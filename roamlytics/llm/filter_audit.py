"""Audit how document filters interact: what each removes, alone, after others, and in every order.

Repeated texts are found with radix tries.  Each batch first keeps one row for each different text, so
a text that is everywhere is read by one task only a few times.  The rest is range-partitioned by text
prefixes, longer ones where many texts begin alike, and each prefix gets a compressed trie of its whole
texts, whose terminals hold the smallest id.  Filters a document fails are letters; documents with the same letters
are counted together, and those few counts answer for every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.llm.prefixes import PrefixSplit
from roamlytics.llm.storage import saved
from roamlytics.sources.tables import read_table

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT = 80  # percent of the words
MOST_CAPITALS = 10  # percent of the characters
MARKUP = b"#$%&*|"
TRIE_BYTES = 32 << 20

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that don't begin a character


def _failed(text: bytes) -> str:
    """Letters of the filters that a text fails by itself."""
    words = text.split()  # at spaces and the control characters 9 to 13
    return "".join(letter for letter, fails in (
        ("A", len(words) < LEAST_WORDS),
        ("B", 100 * len(set(words)) < LEAST_DISTINCT * len(words)),
        ("C", 100 * (len(text) - len(text.translate(None, _CAPITALS))) > MOST_CAPITALS * len(text.translate(None, _CONTINUATION))),
        ("D", len(text.translate(None, MARKUP)) < len(text))) if fails)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Failed letters of all rows; only rows that may be the first with their text keep it."""
    for batch in batches:
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()
        least: dict[bytes, int] = {}
        failed: dict[bytes, str] = {}
        texts = [text or b"" for text in texts]
        for i, text in zip(ids, texts, strict=True):
            if text not in failed:
                failed[text] = _failed(text)
            if i is not None:
                least[text] = min(i, least.get(text, i))
        repeats = [i is not None and i > least[text] for i, text in zip(ids, texts, strict=True)]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "part": batch.column("part"),
            "failed": [failed[text] + "E" * again for text, again in zip(texts, repeats, strict=True)],
            "text": pa.array([None if again or i is None else text for i, text, again in zip(ids, texts, repeats, strict=True)], pa.binary())})


class _Node:
    """A place in a compressed trie: edges by their first byte, and the rows whose text ends here."""

    __slots__ = ("edges", "rows")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, _Node]] = {}
        self.rows: list[tuple[int, str, str]] = []


def _common(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` the text has from ``at`` on."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if text.startswith(label[low:middle], at + low) else (low, middle - 1)
    return low


def _terminal(node: _Node, text: bytes) -> _Node:
    """The node where ``text`` ends, added if it is new."""
    at = 0
    while at < len(text):
        if text[at] not in node.edges:
            leaf = _Node()
            node.edges[text[at]] = text[at:], leaf
            return leaf
        label, child = node.edges[text[at]]
        if not text.startswith(label, at):
            same = _common(label, text, at)
            fork = _Node()
            fork.edges[label[same]] = label[same:], child
            node.edges[text[at]] = label, child = label[:same], fork
        node, at = child, at + len(label)
    return node


def _marked(trie: _Node) -> pa.RecordBatch:
    """All rows of a trie; those above their terminal's smallest id also fail as repeated."""
    found, waiting = [], [trie]
    while waiting:
        node = waiting.pop()
        waiting.extend(child for _, child in node.edges.values())
        least = min((row[0] for row in node.rows), default=0)
        found += [(i, part, failed + "E" * (i > least)) for i, part, failed in node.rows]
    ids, parts, failed = zip(*found, strict=True)
    return pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "part": parts, "failed": failed})


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert the texts of each key into a trie of its own, and let it go when the next key begins."""
    current, trie = None, _Node()
    for batch in batches:
        for key, text, *row in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "doc_id", "part", "failed")), strict=True):
            if key != current:
                if current is not None:
                    yield _marked(trie)
                current, trie = key, _Node()
            _terminal(trie, text).rows.append(tuple(row))
    if current is not None:
        yield _marked(trie)


def failed_filters(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, lang) its doc_id, part (lang; null as '') and failed letters.

    A: under 100 words.  B: fewer than 80 % different words.  C: more than 10 % capitals A to Z.  D: any
    of ``#$%&*|``.  E: the same text as a row with a smaller doc_id.  A null text counts as empty.  Rows
    without doc_id never fail E, nor do rows that repeat the smallest doc_id of their text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    judged = saved(texts.mapInArrow(_judged, "doc_id long, part string, failed string, text binary"), "judged-texts")
    first = judged.where("text is not null")
    split = PrefixSplit(first, "text", F.octet_length("text"), TRIE_BYTES, first=4, longer=lambda n: 4 * n)
    size = first.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keyed = split.keyed(first).repartitionByRange(ceil(size / TRIE_BYTES) + 1, "key").sortWithinPartitions("key")
    marked = keyed.select("key", "text", "doc_id", "part", "failed").mapInArrow(_repeated, "doc_id long, part string, failed string")
    return judged.where("text is null").select("doc_id", "part", "failed").unionByName(marked)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does to each language part of ``docs`` in every order of the filters.

    One row per part, filter_order (such as ``BADCE``) and step (1 to 5), with document counts: kept,
    removed, redundant (fails this filter, removed earlier), unique_fails (fails no other), good_lost and toxic_lost
    (removed here, with quality or toxic 1 in ``labels``: doc_id, quality, toxic) and shapley (what the filter removes,
    summed over all orders).  Repeated labels count once; a document without labels is neither good nor toxic.
    An empty table has no parts, so no rows.  See ``failed_filters`` for the filters.
    """
    known = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("long")).alias(c) for c in ("quality", "toxic")])
    counts = (failed_filters(docs).join(known, "doc_id", "left").groupBy("part", "failed")
              .agg(F.count("*").alias("n"), F.sum("quality").alias("good"), F.sum("toxic").alias("toxic")))
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = (counts.withColumn("filter_order", F.explode(F.lit(orders))).withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
             .withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
             .withColumn("before", F.substring("filter_order", F.lit(1), F.col("step") - 1)))
    fails = F.contains("failed", "letter")
    earlier = F.exists(F.split("failed", ""), lambda letter: (letter != "") & F.contains("before", letter))

    def total(condition: F.Column, column: str | F.Column = "n") -> F.Column:
        value = F.col(column) if isinstance(column, str) else column
        return F.sum(F.when(condition, F.coalesce(value, F.lit(0))).otherwise(0)).cast("long")

    share = F.col("n") * F.floor(F.lit(len(orders)) / F.greatest(F.length("failed"), F.lit(1)))  # each failed filter comes first equally often
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("failed") == F.col("letter")).alias("unique_fails"), total(fails & ~earlier, "good").alias("good_lost"),
        total(fails & ~earlier, "toxic").alias("toxic_lost"), total(fails, share).alias("shapley"))


def run_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How five filters interact on all stored documents."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
