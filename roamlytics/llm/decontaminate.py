"""Find passages of benchmark items in documents, also after small edits.

Texts are sequences of words.  A random walk copies a sequence into one of up to twice its
length, at each step repeating or leaving the current word as a hash of step and word says, so
that few edits change few places of the copy (the embedding of Chakraborty, Goldenberg and
Koucky).  A table samples places of that copy: an item-sized window of a document is a candidate
if the sampled places agree.  Every table starts its windows at another of the item's rarest
words, so that only windows which can agree are walked.  Repeated tables reach the recall, and
the exact edit distance of words decides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.llm.words import mix, slices, text_bytes, word_hashes
from roamlytics.sources.tables import read_table

TABLES = 8
SAMPLES = 2
WALKS = 1 << 14  # walked together: as many as a processor's cache holds
LEAST_WORDS = 5
BENCHMARK_BYTES = 32 << 20
_LEAK = pa.struct([("item_id", pa.int64()), ("edits", pa.int64()), ("item_words", pa.int64()),
                   ("start", pa.int64()), ("end", pa.int64())])
_LEAK_SQL = "array<struct<item_id long, edits long, item_words long, start long, end long>>"


def _stays(words: np.ndarray, table: np.ndarray, step: int) -> np.ndarray:
    """Whether a walk of a table leaves its current word (1) or repeats it (0)."""
    seeds = mix((np.arange(table.max(initial=0) + 1, dtype=np.uint64) << np.uint64(32)) + np.uint64(step))
    return (((words ^ seeds[table]) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(63)).astype(np.int64)


def _walk(words: np.ndarray, start: np.ndarray, stop: np.ndarray, table: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Words at the given steps (one row of them for each walk) of walks over ``words[start:stop]``; 0 beyond the end."""
    at, seen = start.copy(), np.zeros(steps.shape, np.uint64)
    for step in range(int(steps.max(initial=-1)) + 1):
        word = np.where(at < stop, words[np.minimum(at, len(words) - 1)], np.uint64(0))
        np.copyto(seen, word[:, None], where=steps == step)
        at += _stays(word, table, step)
    return seen


def _agreeing(words: np.ndarray, start: np.ndarray, stop: np.ndarray, table: np.ndarray, steps: np.ndarray,
              seen: np.ndarray) -> np.ndarray:
    """Which of the walks see ``seen`` at ``steps``; a walk ends at its first other word."""
    agree = []
    for low in range(0, len(start), WALKS):
        left = np.arange(low, min(low + WALKS, len(start)))
        at, end, kind, when, want = start[left], stop[left], table[left], steps[left].T.copy(), seen[left].T.copy()
        for step in range(int(when.max()) + 1):
            word = np.where(at < end, words[np.minimum(at, len(words) - 1)], np.uint64(0))
            good = None
            for places, wanted in zip(when, want, strict=True):
                if (due := places == step).any():
                    good = ~due | (wanted == word) if good is None else good & (~due | (wanted == word))
            at += _stays(word, kind, step)
            if good is not None and not good.all():
                left, at, end, kind, when, want = left[good], at[good], end[good], kind[good], when[:, good], want[:, good]
        agree.append(left)
    return np.concatenate(agree) if agree else np.zeros(0, np.int64)


@dataclass
class Items:
    """Benchmark items, and for each item and table where its window starts and what the sampled places hold."""

    ids: list[int | None]
    words: list[np.ndarray]
    sets: list[frozenset[int]]
    anchor: np.ndarray
    item: np.ndarray
    table: np.ndarray
    offset: np.ndarray
    steps: np.ndarray
    seen: np.ndarray


def _prepare(ids: list[int | None], texts: list[str | None], tables: int) -> Items:
    words, offsets, _ = word_hashes(pa.array(texts, pa.string()))
    known, counts = np.unique(words, return_counts=True)
    rows = []
    for item, (low, high) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if high - low < LEAST_WORDS:
            continue
        may_start = words[low:low + max(1, (high - low) // 2)]
        rarest = np.lexsort((mix(may_start), counts[np.searchsorted(known, may_start)]))
        rows += [(item, t, low, low + o, high) for t, o in enumerate(rarest[:tables])]
    item, table, low, start, stop = np.array(rows, np.int64).reshape(-1, 5).T
    # The first place lies just beyond the start, which ends most walks early, the others in equal parts of the rest.
    spread = np.maximum(SAMPLES, (stop - start) * 3 // 2 - 6)[:, None]
    u = np.stack([mix((item << 8 | table).astype(np.uint64) * np.uint64(SAMPLES) + np.uint64(k)) for k in range(SAMPLES)], axis=1)
    u = (u >> np.uint64(40)) / (1 << 24)
    steps = np.concatenate((3 + u[:, :1] * 3, 6 + (np.arange(SAMPLES - 1) + u[:, 1:]) * spread / (SAMPLES - 1)), axis=1).astype(np.int64)
    seen = _walk(words, start, stop, table, steps) if len(item) else np.zeros((0, SAMPLES), np.uint64)
    order = np.argsort(words[start], kind="stable")
    each = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return Items(ids, each, [frozenset(w.tolist()) for w in each], words[start][order], item[order], table[order], (start - low)[order], steps[order], seen[order])


def _closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into a run of ``text``, and that run's bounds."""
    place = np.arange(len(text) + 1)
    cost, begin = np.zeros(len(text) + 1, np.int64), place.copy()
    width = len(text) + 2  # cost and begin in one number, so that one minimum keeps both
    best = cost * width + begin
    for word in item:
        new = np.concatenate(([best[0] + width], np.minimum(best[1:] + width, best[:-1] + width * (text != word))))
        best = np.minimum.accumulate(new - place * width) + place * width
    end = int(np.argmin(best // width))
    return int(best[end] // width), int(best[end] % width), end


def _leaks(texts: pa.Array, items: Items, most_edits: float):
    hinted = np.zeros(1 << 16, bool)
    hinted[(items.anchor & np.uint64(0xFFFF)).astype(np.int64)] = True
    lengths = np.array([len(w) for w in items.words], np.int64)
    for part in slices(texts):
        words, offsets, firsts = word_hashes(part)
        hits = np.flatnonzero(hinted[(words & np.uint64(0xFFFF)).astype(np.int64)])
        low, high = (np.searchsorted(items.anchor, words[hits], side) for side in ("left", "right"))
        hits, low, high = hits[high > low], low[high > low], high[high > low]
        entry = np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())
        start = np.repeat(hits, high - low)
        doc = np.searchsorted(offsets, start, "right") - 1
        stop = np.minimum(offsets[doc + 1], start + lengths[items.item[entry]] - items.offset[entry])
        agree = _agreeing(words, start, stop, items.table[entry], items.steps[entry], items.seen[entry])
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        begins = start - items.offset[entry]
        for d, i, begin in sorted(set(zip(doc[agree].tolist(), items.item[entry][agree].tolist(), begins[agree].tolist(), strict=True))):
            item = items.words[i]
            most = int(most_edits * len(item))
            a, b = max(offsets[d], begin - most), min(offsets[d + 1], begin + len(item) + most)
            if (d, i) in found and found[d, i][0] == 0:
                continue
            if len(items.sets[i].difference(words[a:b].tolist())) > most:  # each missing word takes an edit
                continue
            edits, s, e = _closest(item, words[a:b])
            if edits <= most and edits < found.get((d, i), (len(item),))[0]:
                found[d, i] = edits, a + s, a + e
        data, bytes_at = text_bytes(part)
        out: list[list[dict]] = [[] for _ in range(len(part))]
        for (d, i), (edits, s, e) in sorted(found.items()):
            ends = firsts[e] if e < offsets[d + 1] else bytes_at[d + 1]
            chars = [int(np.count_nonzero((data[bytes_at[d]:x] & 0xC0) != 0x80)) for x in (firsts[s], ends)]
            out[d].append({"item_id": items.ids[i], "edits": edits, "item_words": len(items.words[i]), "start": chars[0], "end": chars[1]})
        yield from out


def _item_sets(benchmark: DataFrame, tables: int) -> list[Items]:
    """The benchmark in parts of about BENCHMARK_BYTES of text, so that what reaches a task has a bound."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / BENCHMARK_BYTES)
    part = F.pmod(F.xxhash64("text"), F.lit(max(1, parts)))
    sets = []
    for k in range(parts):
        rows = benchmark.where(F.col("text").isNotNull() & (part == k)).select("item_id", F.lower("text").alias("text")).collect()
        sets.append(_prepare([r.item_id for r in rows], [r.text for r in rows], tables))
    return sets


def leaks_in(text: str | F.Column, items: Items, most_edits: float = 0.2) -> F.Column:
    """The benchmark items found in a text, each once: item, word edits, its words, and where it lies (characters, end exclusive)."""
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(_leaks(texts, items, most_edits), pa.list_(_LEAK))

    return F.arrow_udf(find, _LEAK_SQL).asNondeterministic()(F.lower(text))


def find_leaks(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.2, tables: int = TABLES) -> DataFrame:
    """One row for each document and benchmark item of which the document holds a passage.

    A passage counts if at most ``most_edits`` times the item's number of words are inserted,
    deleted or replaced; case and punctuation don't matter.  ``docs`` holds doc_id and text,
    ``benchmark`` item_id and text.  Null and empty texts hold nothing; an item of fewer than
    LEAST_WORDS words is not told from ordinary prose and is not searched for.  Repeated rows
    are reported once each.  Columns: doc_id, item_id, edits, item_words, start, end.
    """
    leaks = [leaks_in("text", items, most_edits) for items in _item_sets(benchmark, tables)]
    if not leaks:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits long, item_words long, start long, end long")
    # All parts of the benchmark are searched for in one pass over the documents.
    found = docs.select("doc_id", *(leak.alias(f"part_{k}") for k, leak in enumerate(leaks)))
    return found.select("doc_id", F.explode(F.concat(*(f"part_{k}" for k in range(len(leaks))))).alias("leak")).select("doc_id", "leak.*")


def drop_leaking(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.2, tables: int = TABLES) -> DataFrame:
    """Documents that hold no passage of a benchmark item; columns are those of ``docs``."""
    for items in _item_sets(benchmark, tables):
        docs = docs.where(F.size(F.coalesce(leaks_in("text", items, most_edits), F.array())) == 0)
    return docs


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in all stored documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
